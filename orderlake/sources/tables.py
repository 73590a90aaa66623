"""Read raw Parquet inputs with their declared schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from orderlake.operators.cleaning import normalize_headers
from orderlake.operators.gates import require_columns


def read_with_schema(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet file or directory with ``schema``, normalizing header-style column names such as "Order ID".

    Missing columns raise an error instead of being read as nulls.
    """
    raw_df = spark.read.parquet(path)
    normalized_df = normalize_headers(raw_df)
    require_columns(normalized_df, schema.names, path)
    source_names = dict(zip(normalized_df.columns, raw_df.columns))
    read_schema = StructType(
        [StructField(source_names[field.name], field.dataType) for field in schema]
    )
    return spark.read.schema(read_schema).parquet(path).toDF(*schema.names)


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores if its input partitions would leave most of them idle.

    Decoding and cleaning cost far more per row than a shuffle does. Large inputs are returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if df.rdd.getNumPartitions() * 2 < parallelism
        else df
    )
