"""Report jobs that read only the columns they need from stored lake tables instead of re-cleaning raw rows."""

from collections.abc import Callable, Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from orderlake.jobs.gold import ORDER_SKETCHES
from orderlake.jobs.silver import SILVER
from orderlake.models import attribution, forecast, orders, segments
from orderlake.plans import (
    audits,
    dashboard,
    delivery,
    quality,
    sketches,
    spend,
    suppliers,
)
from orderlake.plans.kpis import SUPPLIER_PERFORMANCE
from orderlake.plans.star import FACT, add_fact_columns
from orderlake.schemas import SUPPLIER
from orderlake.sources.lake import Draft, Lake

# Maps each report name to its plan function and input tables, in argument order.
REPORTS: dict[str, tuple[Callable[..., DataFrame], tuple[str, ...]]] = {
    "executive_overview": (dashboard.executive_overview, (FACT,)),
    "spend_by_category": (dashboard.spend_by_category, (SILVER,)),
    "orders_by_supplier": (dashboard.orders_by_supplier, (FACT, SUPPLIER.table)),
    "issues_by_supplier": (dashboard.issues_by_supplier, (FACT, SUPPLIER.table)),
    "procurement_trend": (dashboard.procurement_trend, (FACT,)),
    "ordered_vs_received": (dashboard.ordered_vs_received, (SILVER,)),
    "delay_by_transport": (dashboard.delay_by_transport, (FACT,)),
    "defect_rate_by_category": (dashboard.defect_rate_by_category, (SILVER,)),
    "status_distribution": (dashboard.status_distribution, (FACT,)),
    "dashboard_slices": (dashboard.dashboard_slices, (SILVER,)),
    "approx_order_counts": (sketches.approx_order_counts, (ORDER_SKETCHES,)),
    "fact_audit": (audits.fact_audit, (FACT,)),
    "repeated_order_ids": (audits.repeated_order_ids, (FACT,)),
    "dimension_conflicts": (audits.dimension_conflicts, (SILVER,)),
    "quality_rule_summary": (quality.quality_rule_summary, (SILVER,)),
    "supplier_rolling_quality": (quality.supplier_rolling_quality, (FACT,)),
    "quality_issue_drivers": (quality.quality_issue_patterns, (SILVER,)),
    "spend_growth": (spend.spend_growth, (SILVER,)),
    "top_suppliers_by_category": (spend.top_suppliers_by_category, (SILVER,)),
    "supplier_spend_concentration": (spend.supplier_spend_concentration, (FACT,)),
    "unit_cost_changes": (spend.unit_cost_changes, (FACT,)),
    "unit_cost_outliers": (spend.unit_cost_outliers, (FACT,)),
    "supplier_on_time_in_full": (delivery.supplier_on_time_in_full, (FACT,)),
    "open_order_backlog": (delivery.open_order_backlog, (FACT,)),
    "lane_performance": (delivery.lane_performance, (SILVER,)),
    "lead_time_percentiles": (delivery.lead_time_percentiles, (FACT,)),
    "supplier_alias_candidates": (suppliers.supplier_alias_candidates, (SILVER,)),
    "supplier_identity_groups": (suppliers.supplier_identity_groups, (SILVER, SILVER)),
    "supplier_segments": (segments.supplier_segments, (SUPPLIER_PERFORMANCE.name,)),
    "delay_attribution": (attribution.delay_attribution, (FACT,)),
}

# Models that train on Silver data up to a cutoff date and predict the period after it.
PREDICTIONS: dict[str, Callable[[DataFrame, date], DataFrame]] = {
    "late_delivery_risk": orders.late_delivery_risk,
    "lead_time_prediction": orders.lead_time_prediction,
    "inspection_rejection_risk": orders.inspection_rejection_risk,
    "category_spend_forecast": forecast.category_spend_forecast,
}


def publish_reports(
    spark: SparkSession, root: str, names: Iterable[str]
) -> dict[str, DataFrame]:
    """Compute the named reports from a single lake snapshot and publish them together as ``report_<name>``."""
    draft = Lake(spark, root).draft()
    reports = draft.replace_all(
        {f"report_{name}": _build_report(draft, name) for name in names}
    )
    draft.publish()
    return reports


def publish_prediction(
    spark: SparkSession, root: str, name: str, cutoff: date
) -> DataFrame:
    """Fit one of the prediction models and publish its result as ``report_<name>``."""
    lake = Lake(spark, root)
    return lake.write(f"report_{name}", PREDICTIONS[name](lake.read(SILVER), cutoff))


def _build_report(draft: Draft, name: str) -> DataFrame:
    plan, tables = REPORTS[name]
    return plan(
        *[
            (
                add_fact_columns(draft.read(table))
                if table == SILVER
                else draft.read(table)
            )
            for table in tables
        ]
    )
