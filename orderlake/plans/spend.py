"""Spend analysis and unit cost trends."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.dates import (
    to_calendar_date,
    month_key,
    month_index,
    month_start,
)
from orderlake.functions.numbers import sum_money, ratio, safe_ratio
from orderlake.operators.calendar import fill_gaps
from orderlake.operators.checkpoints import settle
from orderlake.operators.cleaning import drop_null_rows
from orderlake.operators.joins import join_on
from orderlake.operators.quantiles import lower_median
from orderlake.operators.ranking import rank_rows
from orderlake.plans.kpis import totals

# A supplier is in class A if higher-ranked suppliers account for less than 80% of spend, or class B if less than 95%.
CLASS_A_PERCENT = 80
CLASS_B_PERCENT = 95


def _spend() -> Column:
    return sum_money("procurement_cost").alias("spend")


def _monthly_category_spend(silver: DataFrame) -> DataFrame:
    """Aggregate ``spend`` by ``category`` and ``month`` (a ``month_index``). Months without rows are omitted."""
    month = month_index(F.col("order_date")).alias("month")
    return drop_null_rows(silver, "order_date").groupBy("category", month).agg(_spend())


def spend_growth(silver: DataFrame) -> DataFrame:
    """Return each category's spend for every month, with YTD spend and month-over-month and year-over-year growth."""
    category_window = Window.partitionBy("category").orderBy("month")
    ytd_window = Window.partitionBy("category", F.floor(F.col("month") / 12)).orderBy(
        "month"
    )

    def compute_growth(lag_months: int) -> Column:
        previous_spend = F.lag("spend", lag_months).over(category_window)
        return F.when(
            previous_spend > 0, ratio(F.col("spend") - previous_spend, previous_spend)
        )

    return fill_gaps(_monthly_category_spend(silver), ["category"], "month").select(
        "category",
        month_key(month_start(F.col("month"))).alias("order_month"),
        "spend",
        F.sum("spend").over(ytd_window).alias("spend_ytd"),
        compute_growth(1).alias("month_growth"),
        compute_growth(12).alias("year_growth"),
    )


def top_suppliers_by_category(silver: DataFrame, top: int = 5) -> DataFrame:
    """Return the ``top`` suppliers by spend in each category and year, with their share of the group's spend.

    Spark applies the rank limit within each task before the shuffle, so no task sorts a whole category.
    """
    group_keys = ["order_year", "category"]
    suppliers = settle(
        drop_null_rows(silver, "supplier_id", "order_date")
        .groupBy(F.year("order_date").alias("order_year"), "category", "supplier_id")
        .agg(_spend(), *totals("total_orders"))
    )
    rank = F.row_number().over(
        Window.partitionBy(*group_keys).orderBy(F.desc("spend"), "supplier_id")
    )
    top_suppliers = suppliers.withColumn("ranking", rank).filter(
        F.col("ranking") <= top
    )
    group_spend = suppliers.groupBy(*group_keys).agg(
        F.sum("spend").alias("group_spend")
    )
    return join_on(top_suppliers, group_spend, group_keys).select(
        *group_keys,
        F.col("ranking").cast("long"),
        "supplier_id",
        "spend",
        "total_orders",
        safe_ratio(F.col("spend"), F.col("group_spend")).alias("spend_share"),
    )


def supplier_spend_concentration(fact: DataFrame) -> DataFrame:
    """Rank all suppliers with positive spend and add their cumulative share and ABC class."""
    suppliers = (
        drop_null_rows(fact, "supplier_id")
        .groupBy("supplier_id")
        .agg(_spend())
        .filter(F.col("spend") > 0)
    )
    running_total = F.col("running_total")
    grand_total = F.col("grand_total")
    scaled_preceding_spend = (running_total - F.col("spend")) * 100
    spend_class = (
        F.when(scaled_preceding_spend < grand_total * CLASS_A_PERCENT, "A")
        .when(scaled_preceding_spend < grand_total * CLASS_B_PERCENT, "B")
        .otherwise("C")
    )
    return rank_rows(
        suppliers, [F.desc("spend"), F.asc("supplier_id")], running="spend"
    ).select(
        "supplier_id",
        "spend",
        "ranking",
        ratio(running_total, grand_total).alias("cumulative_share"),
        spend_class.alias("spend_class"),
    )


def unit_cost_changes(fact: DataFrame) -> DataFrame:
    """Return the days on which a supplier's maximum price for a product differs from the previous purchase day.

    The window runs over daily aggregates, so even a high-volume product has at most one row per supplier and day.
    """
    price_window = Window.partitionBy("supplier_id", "product_id").orderBy("order_day")
    price = F.col("unit_cost")
    previous_price = F.col("previous_unit_cost")
    return (
        drop_null_rows(fact, "supplier_id", "product_id", "order_date")
        .filter(price > 0)
        .groupBy(
            "supplier_id",
            "product_id",
            to_calendar_date(F.col("order_date")).alias("order_day"),
        )
        .agg(F.max(price).alias("unit_cost"))
        .withColumn("previous_day", F.lag("order_day").over(price_window))
        .withColumn("previous_unit_cost", F.lag(price).over(price_window))
        .filter(price != previous_price)
        .withColumn("price_change", ratio(price - previous_price, previous_price))
    )


def unit_cost_outliers(
    fact: DataFrame, factor: int = 5, min_rows: int = 5
) -> DataFrame:
    """Return rows priced more than ``factor`` times above or below the product's median.

    Only positive prices are considered, and products with fewer than ``min_rows`` of them are skipped.
    """
    price = F.col("unit_cost")
    median_price = F.col("usual_unit_cost")
    priced = drop_null_rows(fact, "product_id").filter(price > 0)
    priced = settle(
        priced.select(
            "order_id", "order_date", "supplier_id", "product_id", "unit_cost"
        )
    )
    medians = (
        lower_median(priced, ["product_id"], "unit_cost")
        .filter(F.col("row_count") >= min_rows)
        .select("product_id", F.col("median").alias("usual_unit_cost"))
    )
    direction = F.when(price > median_price * factor, "high").when(
        price * factor < median_price, "low"
    )
    return drop_null_rows(
        join_on(priced, medians, ["product_id"]).withColumn("direction", direction),
        "direction",
    )
