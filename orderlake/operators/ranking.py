"""Global row ranking without a single-partition window."""

from collections.abc import Sequence
from decimal import Context, Decimal
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from orderlake.functions.numbers import total
from orderlake.operators.checkpoints import settle

_DECIMAL_CONTEXT = Context(prec=38)


def rank_rows(
    df: DataFrame, order_by: Sequence[Column], running: str | None = None
) -> DataFrame:
    """Add ``ranking``, a 1-based global row number sorted by ``order_by``, which must have no ties.

    If ``running`` is given, also add that column's ``running_total``, including the current row, and ``grand_total``.

    Rows are range-partitioned, numbered within each partition and offset by the row count of preceding partitions.
    Range bounds come from a sample, so the partitions are checkpointed before they are counted. Only one summary row
    per partition is collected to the driver.
    """
    partitioned = settle(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    )
    amount = F.lit(0) if running is None else F.col(running)
    partition_totals = partitioned.groupBy("_range").agg(
        F.count("*").alias("rows"), total(amount).alias("amount")
    )
    summaries = {summary["_range"]: summary for summary in partition_totals.collect()}
    num_partitions = max(summaries, default=0) + 1

    def build_offsets(metric: str) -> Column:
        """Return an array with the sum of ``metric`` before each partition, followed by its grand total."""
        values = [
            Decimal(summaries[index][metric] if index in summaries else 0)
            for index in range(num_partitions)
        ]
        prefix_sums = " ".join(
            map(str, accumulate(values, _DECIMAL_CONTEXT.add, initial=0))
        )
        return F.split(F.lit(prefix_sums), " ").cast(
            ArrayType(partition_totals.schema[metric].dataType)
        )

    window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    new_columns = {
        "ranking": build_offsets("rows")[F.col("_range")] + F.row_number().over(window)
    }
    if running is not None:
        new_columns["running_total"] = build_offsets("amount")[F.col("_range")] + F.sum(
            amount
        ).over(window)
        new_columns["grand_total"] = build_offsets("amount")[num_partitions]
    return partitioned.withColumns(new_columns).drop("_range")


def rank_descending(
    df: DataFrame, measure: Column, tiebreaker: str, top: int | None = None
) -> DataFrame:
    """Rank by ``measure`` descending, then ``tiebreaker`` ascending, with nulls last in both."""
    order_by = [measure.desc_nulls_last(), F.asc_nulls_last(tiebreaker)]
    return rank_rows(df if top is None else df.orderBy(*order_by).limit(top), order_by)
