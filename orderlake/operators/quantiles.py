"""Exact quantiles computed from value counts, without shuffling all of a group's rows to one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.operators.joins import join_on

_BINS_PER_DECADE = 2_000


def _cumulative_row_count(keys: Sequence[str], value_col: str) -> Column:
    window = Window.partitionBy(*keys).orderBy(value_col)
    return F.sum("row_count").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percents: Mapping[str, int]
) -> DataFrame:
    """Compute each group's ``row_count`` n and, for each named percentile p, the value at rank ceil(p * n / 100).

    Intended for low-cardinality values such as whole days: each group is reduced to one row per distinct value.
    """
    counts = df.groupBy(*keys, value_col).agg(F.count("*").alias("row_count"))
    ranked = counts.withColumns(
        {
            "_place": _cumulative_row_count(keys, value_col),
            "_size": F.sum("row_count").over(Window.partitionBy(*keys)),
        }
    )
    percentile_exprs = [
        F.min(
            F.when(F.col("_place") * 100 >= F.col("_size") * percent, F.col(value_col))
        ).alias(name)
        for name, percent in percents.items()
    ]
    return ranked.groupBy(*keys).agg(
        F.sum("row_count").alias("row_count"), *percentile_exprs
    )


def lower_median(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute each group's ``row_count`` n and ``median``, the value at rank ceil(n / 2). Values must be positive.

    Intended for high-cardinality values such as prices. A log-scale histogram with bins about 0.1% wide locates the
    median's bin, and only the distinct values in that bin are sorted. ``df`` is read twice.
    """
    binned = df.select(
        *keys, value_col, F.floor(F.log10(value_col) * _BINS_PER_DECADE).alias("_band")
    )
    histogram = binned.groupBy(*keys, "_band").agg(F.count("*").alias("row_count"))
    group_size = F.sum("row_count").over(Window.partitionBy(*keys))
    rows_before = _cumulative_row_count(keys, "_band") - F.col("row_count")
    median_bins = (
        histogram.withColumns(
            {"_size": group_size, "_wanted": F.ceil(group_size / 2) - rows_before}
        )
        .filter(F.col("_wanted").between(1, F.col("row_count")))
        .drop("row_count")
    )
    counts = binned.groupBy(*keys, "_band", value_col).agg(
        F.count("*").alias("row_count")
    )
    return (
        join_on(counts, median_bins, [*keys, "_band"])
        .withColumn("_place", _cumulative_row_count(keys, value_col))
        .filter(F.col("_place") >= F.col("_wanted"))
        .groupBy(*keys)
        .agg(F.max("_size").alias("row_count"), F.min(value_col).alias("median"))
    )
