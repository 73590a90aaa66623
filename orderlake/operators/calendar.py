"""Date spines, calendar dimensions and gap filling for series."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.dates import date_key, to_calendar_date
from orderlake.functions.numbers import total
from orderlake.functions.shapes import alias_columns
from orderlake.operators.checkpoints import settle
from orderlake.operators.joins import union_all
from orderlake.operators.parallel import repartition_before_explode


def date_bounds(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Compute ``first_day`` and ``last_day`` across ``columns`` in one scan. Both are null if there are no dates."""
    return df.groupBy(*keys).agg(
        to_calendar_date(F.array_min(F.array(*map(F.min, columns)))).alias("first_day"),
        to_calendar_date(F.array_max(F.array(*map(F.max, columns)))).alias("last_day"),
    )


def date_spine(bounds: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Generate one row per ``date`` between the bounds, inclusive."""
    return bounds.select(
        *keys, F.explode(F.sequence("first_day", "last_day")).alias("date")
    )


def calendar_columns(day: Column) -> dict[str, Column]:
    """Return the date dimension attributes. ``week`` is the ISO week, while ``year`` is the calendar year."""
    return {
        "date_id": date_key(day),
        "date": day,
        "year": F.year(day),
        "quarter": F.concat(F.lit("Q"), F.quarter(day).cast("string")),
        "month": F.month(day),
        "month_name": F.date_format(day, "MMMM"),
        "week": F.weekofyear(day),
        "day": F.dayofmonth(day),
        "day_name": F.date_format(day, "EEEE"),
    }


def build_calendar(spine: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Derive the calendar attributes for each ``date`` in a date spine."""
    return spine.select(*keys, *alias_columns(calendar_columns(F.col("date"))))


def fill_gaps(series: DataFrame, keys: Sequence[str], index_col: str) -> DataFrame:
    """Return a row per group for every ``index_col`` value (date or integer) from the table's minimum to its maximum.

    All other columns are summed as measures and are 0 on added rows. A row with a null ``index_col`` only ensures that
    its group is included.
    """
    series = settle(series)
    measures = [column for column in series.columns if column not in (*keys, index_col)]
    bounds = {
        "_first": series.agg(F.min(index_col)).scalar(),
        "_last": series.agg(F.max(index_col)).scalar(),
    }
    groups = repartition_before_explode(
        series.select(*keys).distinct(), *keys
    ).withColumns(bounds)
    grid = groups.select(
        *keys, F.explode(F.sequence("_first", "_last")).alias(index_col)
    )
    return (
        union_all([series.filter(F.col(index_col).isNotNull()), grid])
        .groupBy(*keys, index_col)
        .agg(*[total(measure).alias(measure) for measure in measures])
    )
