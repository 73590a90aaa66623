"""Statistical model queries. Predictive models train on orders before ``cutoff`` and score the rest."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from orderlake.models import attribution, forecast, orders, segments
from orderlake.queries.gold import agg_supplier_performance
from orderlake.queries.inputs import read_cleaned_columns, read_order_lines

CUTOFF_DATE = date(2024, 7, 1)


def late_delivery_risk(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF_DATE
) -> DataFrame:
    """Return each new order's predicted probability of late delivery, with the actual outcome."""
    return orders.late_delivery_risk(
        read_cleaned_columns(spark, data_dir, *orders.INPUT_COLUMNS), cutoff
    )


def lead_time_prediction(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF_DATE
) -> DataFrame:
    """Return each new order's predicted, promised and actual lead time in days."""
    return orders.lead_time_prediction(
        read_cleaned_columns(spark, data_dir, *orders.INPUT_COLUMNS), cutoff
    )


def inspection_rejection_risk(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF_DATE
) -> DataFrame:
    """Return each new order's predicted probability of failing inspection, with the actual outcome."""
    return orders.inspection_rejection_risk(
        read_cleaned_columns(spark, data_dir, *orders.INPUT_COLUMNS), cutoff
    )


def category_spend_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF_DATE
) -> DataFrame:
    """Return a six-month spend forecast per category, with actual and prior-year spend."""
    return forecast.category_spend_forecast(
        read_order_lines(spark, data_dir, "category"), cutoff
    )


def supplier_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster suppliers into five segments by fulfillment, delay, defect and quality metrics."""
    return segments.supplier_segments(agg_supplier_performance(spark, data_dir))


def delay_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the days of delay due to each supplier, transport mode and warehouse, controlling for the other two."""
    return attribution.delay_attribution(
        read_order_lines(spark, data_dir, *attribution.FACTORS)
    )
