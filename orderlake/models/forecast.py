"""Forecast monthly spend as a per-category level multiplied by a trend and seasonality shared across categories.

A category has only a few observations per calendar month, and one misplaced decimal point can double a month's spend.
Trend and seasonality are therefore pooled across categories, and every estimate is a median.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.dates import month_key, month_index, month_start
from orderlake.functions.numbers import sum_money, ratio, total
from orderlake.operators.checkpoints import settle
from orderlake.operators.cleaning import drop_null_rows
from orderlake.schemas import MONEY


def category_spend_forecast(
    silver: DataFrame, cutoff: date, horizon: int = 6, booked_on: date | None = None
) -> DataFrame:
    """Forecast category spend for ``horizon`` months starting at the ``cutoff`` month, using all earlier spend.

    Each row also has the month's actual spend and the spend a year earlier, the seasonal naive baseline to beat.
    Spend counts goods received, so a month's total keeps growing after month end. With ``booked_on``, the forecast
    is the spend booked by the end of that date's month, which excludes orders still in transit.
    """
    cutoff_month = cutoff.year * 12 + cutoff.month - 1
    month = F.col("month")
    deliveries = settle(
        drop_null_rows(silver, "order_date")
        .withColumn("month", month_index(F.col("order_date")))
        .groupBy(
            "category",
            month,
            (month_index(F.col("actual_delivery")) - month).alias("months_to_arrive"),
        )
        .agg(F.count("*").alias("lines"), sum_money("procurement_cost").alias("spend"))
    )
    history = _build_spend_histories(deliveries, cutoff_month)
    growth = _estimate_monthly_growth(history)
    seasonality = F.lit(_estimate_seasonality(history, growth, cutoff_month))
    delivery_shares = F.lit([1.0] * horizon)
    if booked_on is not None:
        max_lags = [
            booked_on.year * 12 + booked_on.month - 1 - order_month
            for order_month in range(cutoff_month, cutoff_month + horizon)
        ]
        delivery_shares = F.lit(
            _cumulative_delivery_shares(
                deliveries.filter(month < cutoff_month), max_lags
            )
        )

    def seasonal_trend(month_col: Column) -> Column:
        return F.exp((month_col - cutoff_month) * growth) * seasonality[month_col % 12]

    last_month = cutoff_month + horizon - 1
    forecast = (
        F.col("level") * seasonal_trend(month) * delivery_shares[month - cutoff_month]
    )
    return (
        history.withColumn(
            "level",
            _median(
                F.transform("past_months", lambda m: _spend(m) / seasonal_trend(m))
            ),
        )
        .withColumn(
            "month", F.explode(F.sequence(F.lit(cutoff_month), F.lit(last_month)))
        )
        .select(
            "category",
            month_key(month_start(month)).alias("order_month"),
            _exact_spend(month).alias("actual_spend"),
            _exact_spend(month - 12).alias("last_year_spend"),
            F.greatest(forecast, F.lit(0.0)).alias("forecast_spend"),
        )
    )


def _build_spend_histories(deliveries: DataFrame, cutoff_month: int) -> DataFrame:
    """Return ``past_months`` and a ``by_month`` spend map (bounded by the month count) per category with history."""
    spend_by_month = F.map_from_entries(F.collect_list(F.struct("month", "spend")))
    return (
        deliveries.groupBy("category", "month")
        .agg(F.sum("spend").alias("spend"))
        .groupBy("category")
        .agg(F.min("month").alias("first"), spend_by_month.alias("by_month"))
        .filter(F.col("first") < cutoff_month)
        .withColumn("past_months", F.sequence("first", F.lit(cutoff_month - 1)))
    )


def _cumulative_delivery_shares(
    deliveries: DataFrame, max_lags: list[int]
) -> list[float]:
    """For each lag, return the share of delivered lines that arrived within that many months of their order month."""
    lag = F.col("months_to_arrive")
    lines = F.col("lines")
    shares = [
        ratio(total(F.when(lag <= max_lag, lines)), F.sum(lines))
        for max_lag in max_lags
    ]
    return [
        1.0 if share is None else share
        for share in deliveries.filter(lag >= 0).agg(*shares).first()
    ]


def _exact_spend(month: Column) -> Column:
    return F.zeroifnull(F.try_element_at("by_month", month)).cast(MONEY)


def _spend(month: Column) -> Column:
    return _exact_spend(month).cast("double")


def _median(values: Column) -> Column:
    sorted_values = F.sort_array(values)
    size = F.size(values)
    return (
        sorted_values[F.floor((size - 1) / 2)] + sorted_values[F.floor(size / 2)]
    ) / 2


def _estimate_monthly_growth(history: DataFrame) -> float:
    """Return the median year-over-year log growth divided by 12, or 0 if no months are comparable."""
    month = F.col("month")
    current = _spend(month)
    prior_year = _spend(month - 12)
    comparable = history.withColumn("month", F.explode("past_months")).filter(
        (current > 0) & (prior_year > 0)
    )
    return (
        comparable.agg(F.percentile_approx(F.log(current / prior_year), 0.5)).first()[0]
        or 0.0
    ) / 12


def _estimate_seasonality(
    history: DataFrame, growth: float, cutoff_month: int
) -> list[float]:
    """Return seasonal factors for January to December: the median ratio of detrended spend to its category median."""

    def detrended_spend(month_col: Column) -> Column:
        return _spend(month_col) / F.exp((month_col - cutoff_month) * growth)

    month = F.col("month")
    factors = (
        history.withColumn(
            "usual", _median(F.transform("past_months", detrended_spend))
        )
        .filter(F.col("usual") > 0)
        .withColumn("month", F.explode("past_months"))
        .filter(_spend(month) > 0)
        .groupBy(month % 12)
        .agg(F.percentile_approx(detrended_spend(month) / F.col("usual"), 0.5))
    )
    factors_by_month = dict(factors.collect())
    return [factors_by_month.get(calendar_month, 1.0) for calendar_month in range(12)]
