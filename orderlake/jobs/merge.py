"""Jobs that merge order update sheets into a lake, keeping the latest version of each order."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from orderlake.jobs.gold import FACT_AUDIT, ORDER_SKETCHES, JobResult, replace_fact
from orderlake.jobs.incremental import merge_into_star
from orderlake.jobs.orders import merge_orders, start_totals
from orderlake.jobs.silver import LATEST_MEMBERS, LATEST_VERSIONS, SILVER
from orderlake.operators.checkpoints import Stage, staging
from orderlake.plans.kpis import KPI_TABLES, KpiTable
from orderlake.plans.narrow import narrow_silver
from orderlake.plans.star import PASSTHROUGH_COLUMNS, DIM_DATE, procurement_fact
from orderlake.rules import STANDARD_RULES, Rulebook
from orderlake.schemas import BRONZE, ORDER_UPDATES
from orderlake.sources.lake import Draft, Lake
from orderlake.sources.tables import read_with_schema, repartition_small_scan


def seed_fact(
    spark: SparkSession,
    bronze_path: str,
    root: str,
    kpis: Sequence[KpiTable] = KPI_TABLES,
    rules: Rulebook = STANDARD_RULES,
) -> None:
    """Initialize a lake from Bronze with only the fact table and the given KPI tables, skipping key validation."""
    draft = Lake(spark, root).draft()
    bronze = repartition_small_scan(read_with_schema(spark, bronze_path, BRONZE))
    replace_fact(
        draft, procurement_fact(narrow_silver(bronze, PASSTHROUGH_COLUMNS, rules))
    )
    draft.forget(LATEST_VERSIONS)
    start_totals(draft, kpis)
    draft.publish()


def merge_updates(
    spark: SparkSession, updates_path: str, root: str, rules: Rulebook = STANDARD_RULES
) -> Mapping[str, DataFrame]:
    """Merge a table of update sheets into whichever of the Silver, fact and KPI tables exist in the lake.

    Returns the replaced group keys for each KPI table. Rows without an ``order_id`` are quarantined. The merge is
    idempotent, and sheets may arrive in any order. If Gold was published through a quality gate, this runs the same
    merge as ``refresh_incrementally``. Otherwise no gate applies, and null ids form their own groups.
    """
    draft = Lake(spark, root).draft()
    with staging(spark) as stage:
        affected_groups = apply_updates(
            draft, read_with_schema(spark, updates_path, ORDER_UPDATES), stage, rules
        )
    draft.publish()
    return affected_groups


def refresh_incrementally(
    spark: SparkSession, updates_path: str, root: str, rules: Rulebook = STANDARD_RULES
) -> JobResult:
    """Validate update sheets, merge them into Silver, and refresh all nine Gold tables and the fact audit.

    A sheet with a null id or conflicting attributes for an id is quarantined with the reason. Silver is always
    published; Gold is published with it only if every fact row matches the dimensions. Stale sketches are dropped.
    """
    draft = Lake(spark, root).draft()
    with staging(spark) as stage:
        result, _ = merge_into_star(
            draft, read_with_schema(spark, updates_path, ORDER_UPDATES), stage, rules
        )
    draft.publish()
    return result


def apply_updates(
    draft: Draft, updates: DataFrame, stage: Stage, rules: Rulebook
) -> Mapping[str, DataFrame]:
    """Apply the changes described in ``merge_updates`` to a draft without publishing it."""
    if draft.has(SILVER) and (draft.has(DIM_DATE) or draft.has(FACT_AUDIT)):
        result, change = merge_into_star(draft, updates, stage, rules)
        return change.groups if result.published else {}
    change = merge_orders(draft, updates, stage, rules)
    for stale_table in (ORDER_SKETCHES, LATEST_MEMBERS):
        draft.forget(stale_table)
    return change.groups if change else {}
