"""Partition layouts for incrementally updated tables."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Layout:
    """A partition spec. Rows are upserted by ``key`` and partitioned by period; large periods are hash-bucketed by key.

    ``period`` is an integer SQL expression. Updates mostly affect recent periods, so older ones are rarely rewritten.
    """

    key: tuple[str, ...] = ()
    period: str | None = None

    def partition(self, buckets: Mapping[str, int]) -> Column:
        """Build the ``<period>_<bucket>`` partition column, given the bucket count of each bucketed period."""
        period = F.coalesce(F.expr(self.period or "0"), F.lit(0)).cast("string")
        if not buckets:
            return F.concat(period, F.lit("_0"))
        bucket_counts = F.str_to_map(
            F.lit(",".join(f"{name}:{count}" for name, count in buckets.items()))
        )
        num_buckets = F.coalesce(
            F.try_element_at(bucket_counts, period).cast("int"), F.lit(1)
        )
        return F.concat_ws("_", period, F.pmod(F.xxhash64(*self.key), num_buckets))


UNPARTITIONED = Layout()
DEFAULT_PARTITION = "0_0"


def partition_period(partition_name: str) -> str:
    """Extract the period from a partition name."""
    return partition_name.partition("_")[0]


def layout_by_key(*key_cols: str) -> Layout:
    """Return a keyed layout with no time partitioning."""
    return Layout(key_cols)


def layout_by_week(date_col: str, *key_cols: str) -> Layout:
    """Return a layout partitioned by seven-day periods of a date or timestamp column."""
    return Layout(key_cols, f"unix_date(date({date_col})) div 7")


def layout_by_month(date_col: str, *key_cols: str) -> Layout:
    """Return a layout partitioned by the calendar month of a date or timestamp column."""
    return Layout(key_cols, f"year({date_col}) * 100 + month({date_col})")
