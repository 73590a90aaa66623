"""The four KPI tables and the measure definitions they share with the dashboard.

Every measure is derived from totals that are additive across orders. The same definitions therefore support both a full
rebuild and an incremental merge, which subtracts an order's previous contribution and adds its new one.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.dates import month_key
from orderlake.functions.numbers import sum_money, ratio, safe_ratio, total
from orderlake.functions.shapes import explode_rows
from orderlake.functions.tuning import built_once, on_columns
from orderlake.operators.checkpoints import settle
from orderlake.operators.cleaning import drop_null_rows
from orderlake.operators.gates import require_columns
from orderlake.operators.joins import union_all
from orderlake.schemas import FACT_COLUMNS

_TOTALS = {
    "fact_rows": lambda: F.count("*"),
    "total_orders": lambda: F.count_distinct("order_id"),
    "total_quantity_ordered": lambda: total("quantity_ordered"),
    "total_quantity_received": lambda: total("quantity_received"),
    "total_procurement_cost": lambda: sum_money("procurement_cost"),
    "total_shipping_cost": lambda: sum_money("shipping_cost"),
    "total_cost": lambda: sum_money("total_cost"),
    "total_defects": lambda: total("defect_count"),
    "quality_issue_orders": lambda: F.count_if("has_quality_issue"),
    "delay_days": lambda: total("delivery_delay_days"),
    "delay_rows": lambda: F.count("delivery_delay_days"),
    "lead_days": lambda: total("lead_time_days"),
    "lead_rows": lambda: F.count("lead_time_days"),
    # Sum as a decimal so that subtracting a rate later introduces no rounding error.
    "defect_rates": lambda: total(
        F.nullif(F.col("defect_rate"), F.lit(0.0)).cast("decimal(38,18)")
    ),
}

_RATIOS = {
    "avg_defect_rate": (ratio, "defect_rates", "fact_rows"),
    "avg_delivery_delay_days": (ratio, "delay_days", "delay_rows"),
    "avg_lead_time_days": (ratio, "lead_days", "lead_rows"),
    "fulfillment_rate": (
        safe_ratio,
        "total_quantity_received",
        "total_quantity_ordered",
    ),
    "quality_issue_rate": (safe_ratio, "quality_issue_orders", "total_orders"),
}


@built_once
def totals(*names: str) -> list[Column]:
    """Return aggregate expressions for the named additive totals over fact rows."""
    return [_TOTALS[name]().alias(name) for name in names]


def aggregate_totals(
    fact: DataFrame, keys: Sequence[str], orders: DataFrame | None = None
) -> DataFrame:
    """Compute all additive totals per group. Spark prunes the unused ones.

    The distinct order count shuffles on group and order, which spreads a skewed group across partitions. The sums are
    aggregated separately, or each would be shuffled once per order. This scans ``fact`` twice; if it is expensive to
    compute, pass a cheaper DataFrame with the same group and ``order_id`` pairs as ``orders``.
    """
    sums = fact.groupBy(*keys).agg(
        *totals(*[name for name in _TOTALS if name != "total_orders"])
    )
    order_counts = (
        (fact if orders is None else orders).groupBy(*keys).agg(*totals("total_orders"))
    )
    return _sum_partial_totals([sums, order_counts], keys)


def _sum_partial_totals(
    partial_totals: Sequence[DataFrame], keys: Sequence[str]
) -> DataFrame:
    return (
        union_all(partial_totals)
        .groupBy(*keys)
        .agg(*[F.sum(name).alias(name) for name in _TOTALS])
    )


@built_once
def measure(name: str) -> Column:
    """Derive a measure from totals. ``quality_issue_orders`` counts rows, so its rate per order may exceed 1."""
    if name not in _RATIOS:
        return F.col(name)
    divide, numerator, denominator = _RATIOS[name]
    return divide(F.col(numerator), F.col(denominator)).alias(name)


@dataclass(frozen=True)
class KpiTable:
    """A KPI table definition: its grouping key, measures in column order, and averages that are 0 when undefined."""

    name: str
    key: str
    measures: tuple[str, ...]
    zero_if_undefined: tuple[str, ...] = ()

    @property
    def source(self) -> str:
        """The fact column that the grouping key is derived from."""
        return "order_date" if self.key == "order_month" else self.key

    def keyed(self, df: DataFrame) -> DataFrame:
        """Return ``df`` with the grouping key. Null keys are kept, except that monthly tables exclude undated rows."""
        return with_order_month(df) if self.key == "order_month" else df

    @property
    def totals_table(self) -> str:
        """The name of the table where incremental merges store the underlying additive totals."""
        return f"totals_by_{self.key}"


_VOLUME_MEASURES = ("total_orders", "total_quantity_ordered", "total_quantity_received")
_COST_MEASURES = ("total_procurement_cost", "total_shipping_cost", "total_cost")
_DURATION_MEASURES = ("avg_delivery_delay_days", "avg_lead_time_days")
_SERVICE_MEASURES = ("quality_issue_orders", "fulfillment_rate")

SUPPLIER_PERFORMANCE = KpiTable(
    "agg_supplier_performance",
    "supplier_id",
    (
        *_VOLUME_MEASURES,
        *_COST_MEASURES,
        "total_defects",
        "avg_defect_rate",
        *_DURATION_MEASURES,
        *_SERVICE_MEASURES,
        "quality_issue_rate",
    ),
    zero_if_undefined=_DURATION_MEASURES,
)
WAREHOUSE_PERFORMANCE = KpiTable(
    "agg_warehouse_performance",
    "warehouse_id",
    (
        *_VOLUME_MEASURES,
        "total_cost",
        "total_shipping_cost",
        "total_defects",
        "avg_defect_rate",
        "avg_delivery_delay_days",
        *_SERVICE_MEASURES,
    ),
)
MONTHLY_PROCUREMENT = KpiTable(
    "agg_monthly_procurement",
    "order_month",
    (
        *_VOLUME_MEASURES,
        *_COST_MEASURES,
        "total_defects",
        "avg_delivery_delay_days",
        *_SERVICE_MEASURES,
    ),
)
TRANSPORT_PERFORMANCE = KpiTable(
    "agg_transport_performance",
    "transport_mode",
    (
        *_VOLUME_MEASURES,
        "total_shipping_cost",
        "total_cost",
        *_DURATION_MEASURES,
        "total_defects",
        *_SERVICE_MEASURES,
    ),
)
KPI_TABLES = (
    SUPPLIER_PERFORMANCE,
    WAREHOUSE_PERFORMANCE,
    MONTHLY_PROCUREMENT,
    TRANSPORT_PERFORMANCE,
)


def with_order_month(fact: DataFrame) -> DataFrame:
    """Drop rows with a null ``order_date`` and add ``order_month``."""
    return drop_null_rows(fact, "order_date").withColumn(
        "order_month", on_columns(month_key, "order_date")
    )


def group_totals(
    fact: DataFrame,
    kpi: KpiTable,
    scope_columns: Sequence[str] = (),
    orders: DataFrame | None = None,
) -> DataFrame:
    """Compute ``aggregate_totals`` for each group of a KPI table."""
    return aggregate_totals(
        kpi.keyed(fact),
        [*scope_columns, kpi.key],
        None if orders is None else kpi.keyed(orders),
    )


def kpis_from_totals(
    totals_df: DataFrame, kpi: KpiTable, scope_columns: Sequence[str] = ()
) -> DataFrame:
    """Derive KPI rows from the output of ``group_totals``."""
    kpi_df = totals_df.select(*scope_columns, kpi.key, *map(measure, kpi.measures))
    return kpi_df.fillna(0.0, list(kpi.zero_if_undefined))


def kpi_table(
    fact: DataFrame,
    kpi: KpiTable,
    scope_columns: Sequence[str] = (),
    orders: DataFrame | None = None,
) -> DataFrame:
    """Build one KPI table. See ``aggregate_totals`` for ``orders``."""
    return kpis_from_totals(
        group_totals(fact, kpi, scope_columns, orders), kpi, scope_columns
    )


def all_group_totals(
    fact: DataFrame,
    kpis: Sequence[KpiTable] = KPI_TABLES,
    scope_columns: Sequence[str] = (),
) -> dict[KpiTable, DataFrame]:
    """Compute ``group_totals`` for multiple KPI tables, sharing the same two scans of the fact table."""

    def grouping_exprs(kpi: KpiTable) -> dict[str, Column]:
        key = (
            on_columns(month_key, kpi.source)
            if kpi.key == "order_month"
            else F.col(kpi.key)
        )
        return {"kpi": F.lit(kpis.index(kpi)), "key": key}

    combined_totals = settle(
        aggregate_totals(
            fact.select("*", explode_rows(map(grouping_exprs, kpis))),
            [*scope_columns, "kpi", "key"],
        )
    )

    def select_kpi_totals(kpi: KpiTable) -> DataFrame:
        kpi_totals = (
            combined_totals.filter(F.col("kpi") == kpis.index(kpi))
            .drop("kpi")
            .withColumnRenamed("key", kpi.key)
        )
        return (
            drop_null_rows(kpi_totals, kpi.key)
            if kpi.key == "order_month"
            else kpi_totals
        )

    return {kpi: select_kpi_totals(kpi) for kpi in kpis}


def all_kpi_tables(
    fact: DataFrame, scope_columns: Sequence[str] = ()
) -> dict[str, DataFrame]:
    """Return the four KPI tables by name, each sorted by its grouping key."""
    require_columns(fact, FACT_COLUMNS, "The fact")
    return sorted_kpi_tables(
        all_group_totals(fact, KPI_TABLES, scope_columns), scope_columns
    )


def sorted_kpi_tables(
    totals_by_kpi: Mapping[KpiTable, DataFrame], scope_columns: Sequence[str] = ()
) -> dict[str, DataFrame]:
    """Derive KPI tables from ``all_group_totals`` and return them by name, each sorted by its grouping key."""
    return {
        kpi.name: kpis_from_totals(totals_df, kpi, scope_columns).orderBy(
            *scope_columns, F.asc_nulls_last(kpi.key)
        )
        for kpi, totals_df in totals_by_kpi.items()
    }


def totals_delta(removed: DataFrame, added: DataFrame, kpi: KpiTable) -> DataFrame:
    """Compute the change in each affected group's totals when the fact rows of whole orders are replaced."""
    negated_totals = group_totals(removed, kpi).withColumns(
        {name: -F.col(name) for name in _TOTALS}
    )
    return _sum_partial_totals([negated_totals, group_totals(added, kpi)], [kpi.key])


def apply_totals_delta(
    existing_totals: DataFrame, delta: DataFrame, kpi: KpiTable
) -> DataFrame:
    """Add ``delta`` to ``existing_totals`` and drop groups with no remaining fact rows."""
    return _sum_partial_totals([existing_totals, delta], [kpi.key]).filter(
        F.col("fact_rows") > 0
    )
