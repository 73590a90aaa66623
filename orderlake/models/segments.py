"""Supplier segmentation by clustering on performance KPIs."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.operators.checkpoints import settle
from orderlake.operators.cleaning import drop_null_rows
from orderlake.operators.parallel import repartition_before_explode

FEATURE_COLUMNS = (
    "fulfillment_rate",
    "avg_delivery_delay_days",
    "avg_defect_rate",
    "quality_issue_rate",
)


def supplier_segments(
    performance: DataFrame, segments: int = 5, seed: int = 1
) -> DataFrame:
    """Assign each supplier in the KPI table a 1-based ``segment`` using k-means on standardized ``FEATURE_COLUMNS``."""
    suppliers = drop_null_rows(performance, "supplier_id").select(
        "supplier_id", *FEATURE_COLUMNS
    )
    # Initial centroids are sampled by row position, so row order must not depend on the storage layout.
    suppliers = settle(
        repartition_before_explode(suppliers, "supplier_id").sortWithinPartitions(
            "supplier_id"
        )
    )
    stats = suppliers.agg(
        *[F.struct(F.avg(column), F.stddev_pop(column)) for column in FEATURE_COLUMNS]
    ).first()
    z_scores = [
        (F.col(column) - mean) / stddev
        for column, (mean, stddev) in zip(FEATURE_COLUMNS, stats)
        if stddev
    ]
    if not z_scores:
        return suppliers.withColumn("segment", F.lit(1))
    features = suppliers.withColumn("features", array_to_vector(F.array(*z_scores)))
    model = KMeans(k=segments, seed=seed, maxIter=30, tol=0.01).fit(features)
    return model.transform(features).select(
        "supplier_id", *FEATURE_COLUMNS, (F.col("prediction") + 1).alias("segment")
    )
