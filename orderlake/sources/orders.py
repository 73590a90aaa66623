"""Order-level upserts for order line tables partitioned by order month."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.operators.checkpoints import Stage
from orderlake.operators.parallel import run_concurrently
from orderlake.sources.lake import Draft, index_table_name
from orderlake.sources.layout import layout_by_key, layout_by_month

ORDER_LAYOUT = layout_by_key("order_id")
ORDER_MONTH_LAYOUT = layout_by_month("order_date", "order_id")


def locate_orders(
    draft: Draft, table: str, lines: DataFrame, stage: Stage
) -> DataFrame:
    """Return the distinct (order, month) pairs for the orders in ``lines``, across both incoming and existing lines.

    A correction may move an order to another month, so a narrow index maps orders to months. The first call after the
    table is overwritten builds the index from two columns. Later calls do not scan the table.
    """
    if not draft.has(index_table_name(table)):
        draft.replace(
            index_table_name(table),
            _distinct_order_months(draft.read(table)),
            ORDER_LAYOUT,
        )
    incoming_df = _distinct_order_months(lines)
    return stage(
        draft.read(index_table_name(table), only=incoming_df.select("order_id"))
        .union(incoming_df)
        .distinct()
    )


def read_stored_orders(draft: Draft, table: str, places: DataFrame) -> DataFrame:
    """Read the existing lines of the orders in ``places``, scanning only their partitions."""
    return draft.read(table, only=places, key=ORDER_LAYOUT.key)


def exchange_orders(
    draft: Draft, table: str, lines: DataFrame, places: DataFrame
) -> None:
    """Upsert ``lines``, replacing all existing lines of the same orders, and update the index to match."""
    writes = [
        partial(draft.replace_groups, {table: lines}, places, ORDER_MONTH_LAYOUT),
        partial(
            draft.replace_groups,
            {index_table_name(table): _distinct_order_months(lines)},
            places,
            ORDER_LAYOUT,
        ),
    ]
    run_concurrently(lines.sparkSession, writes)


def _distinct_order_months(lines: DataFrame) -> DataFrame:
    month = F.trunc(F.col("order_date").cast("date"), "month").alias("order_date")
    return lines.select("order_id", month).dropna(subset="order_id").distinct()
