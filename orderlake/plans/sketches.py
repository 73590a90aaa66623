"""Approximate distinct counts that can be rolled up.

The exact order counts in the KPI tables are not additive across groups. HyperLogLog sketches are mergeable, so one
small summary per warehouse and month supports any coarser grain without rescanning the fact table.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.dates import month_key
from orderlake.functions.shapes import grouping_set_label, alias_columns

GRAIN = ("warehouse_id", "order_month")

# 2^13 registers: at most 8 KiB per sketch, and a standard error of 1.15%.
_LG_CONFIG_K = 13


def order_sketches(fact: DataFrame) -> DataFrame:
    """Return the exact row count and HLL sketches of distinct orders and products per warehouse and month."""

    def to_sketch(column: str) -> Column:
        # Hash first so that empty strings are counted; the sketch would otherwise ignore them.
        return F.hll_sketch_agg(
            F.when(F.isnotnull(column), F.xxhash64(column)), _LG_CONFIG_K
        )

    metrics = {
        "row_count": F.count("*"),
        "orders": to_sketch("order_id"),
        "products": to_sketch("product_id"),
    }
    return (
        fact.withColumn("order_month", month_key(F.col("order_date")))
        .groupBy(*GRAIN)
        .agg(*alias_columns(metrics))
    )


def approx_order_counts(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct counts per warehouse and month, per warehouse, per month and overall."""
    metrics = {
        "row_count": F.sum("row_count"),
        "approx_orders": F.hll_sketch_estimate(F.hll_union_agg("orders")),
        "approx_products": F.hll_sketch_estimate(F.hll_union_agg("products")),
    }
    cubed = sketches.cube(*GRAIN).agg(
        grouping_set_label(GRAIN).alias("grouped_by"), *alias_columns(metrics)
    )
    return cubed.select("grouped_by", *GRAIN, *metrics)
