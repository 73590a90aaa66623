"""Upsert the latest order versions into the Silver, fact and KPI tables.

Only partitions containing the updated orders are read and rewritten, and only the affected KPI groups are
recomputed.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.jobs.silver import LATEST_VERSIONS, SILVER
from orderlake.operators.checkpoints import Stage, settle
from orderlake.operators.cleaning import drop_duplicate_rows
from orderlake.operators.joins import union_all
from orderlake.operators.parallel import run_concurrently
from orderlake.operators.versions import drop_superseded
from orderlake.plans.kpis import (
    KPI_TABLES,
    KpiTable,
    all_group_totals,
    kpis_from_totals,
    apply_totals_delta,
    totals_delta,
)
from orderlake.plans.silver import enrich_orders, standardize_orders
from orderlake.plans.star import FACT, procurement_fact
from orderlake.plans.updates import (
    VERSION_COLUMNS,
    latest_order_versions,
    select_version_rows,
)
from orderlake.rules import Rulebook
from orderlake.schemas import SILVER_COLUMNS
from orderlake.sources.lake import Draft
from orderlake.sources.layout import layout_by_key
from orderlake.sources.orders import (
    ORDER_LAYOUT,
    exchange_orders,
    locate_orders,
    read_stored_orders,
)
from orderlake.sources.tables import repartition_small_scan

UPDATES_WITHOUT_ORDER_TABLE = "updates_without_order"
BY_SHEET_ROW = layout_by_key("upload_id", "sheet_row")


@dataclass(frozen=True)
class FactChange:
    """The fact rows removed and added by a merge, and the replaced group keys for each KPI table."""

    withdrawn: DataFrame
    added: DataFrame
    groups: Mapping[str, DataFrame]


def merge_orders(
    draft: Draft, updates: DataFrame, stage: Stage, rules: Rulebook
) -> FactChange | None:
    """Merge updates into the draft's existing tables. Return the fact changes, or None if there is no fact table."""
    if not draft.has(SILVER) and not draft.has(FACT):
        raise LookupError("The lake holds neither Silver nor a fact to merge into")
    spark = updates.sparkSession
    kpis = [kpi for kpi in KPI_TABLES if draft.has(kpi.name) and draft.has(FACT)]
    quarantined = (
        updates.filter(F.isnull("order_id"))
        .distinct()
        .withColumn("reason", F.lit("null_order_id"))
    )
    orders, *_ = run_concurrently(
        spark,
        [
            partial(_upsert_latest_versions, draft, updates, stage, rules),
            partial(
                draft.upsert, UPDATES_WITHOUT_ORDER_TABLE, quarantined, BY_SHEET_ROW
            ),
            partial(
                start_totals,
                draft,
                [kpi for kpi in kpis if not draft.has(kpi.totals_table)],
            ),
        ],
    )
    silver = enrich_orders(orders, rules).select(*SILVER_COLUMNS, "upload_id")

    def merge_silver() -> None:
        if draft.has(SILVER):
            exchange_orders(
                draft, SILVER, silver, locate_orders(draft, SILVER, silver, stage)
            )

    def merge_fact() -> FactChange | None:
        return (
            _merge_into_fact(draft, procurement_fact(silver), kpis, stage)
            if draft.has(FACT)
            else None
        )

    return run_concurrently(spark, [merge_fact, merge_silver])[0]


def start_totals(draft: Draft, kpis: Sequence[KpiTable]) -> None:
    """Build KPI tables from the full fact table, along with the additive totals used for incremental updates."""
    if kpis:
        totals_by_kpi = all_group_totals(draft.read(FACT), kpis)
        tables = {
            kpi.name: kpis_from_totals(totals, kpi)
            for kpi, totals in totals_by_kpi.items()
        }
        draft.replace_all(
            tables | {kpi.totals_table: totals for kpi, totals in totals_by_kpi.items()}
        )


def _upsert_latest_versions(
    draft: Draft, updates: DataFrame, stage: Stage, rules: Rulebook
) -> DataFrame:
    """Upsert and return all cleaned rows of the orders whose latest version appears in ``updates``.

    A version's rows may arrive across several merges, so previously stored rows are unioned with the incoming ones.
    """
    latest_versions = latest_order_versions(updates)
    existing_rows = []
    if draft.has(LATEST_VERSIONS):
        stored = stage(
            draft.read(LATEST_VERSIONS, only=latest_versions.select("order_id"))
        )
        latest_versions = stage(
            drop_superseded(
                latest_versions, stored, ["order_id"], VERSION_COLUMNS, keep_ties=True
            )
        )
        existing_rows = [select_version_rows(stored, latest_versions)]
    new_rows = standardize_orders(
        select_version_rows(repartition_small_scan(updates), latest_versions), rules
    )
    return draft.upsert(
        LATEST_VERSIONS,
        drop_duplicate_rows(union_all([new_rows, *existing_rows])),
        ORDER_LAYOUT,
    )


def _merge_into_fact(
    draft: Draft, added: DataFrame, kpis: Sequence[KpiTable], stage: Stage
) -> FactChange:
    locations = locate_orders(draft, FACT, added, stage)
    withdrawn = stage(read_stored_orders(draft, FACT, locations))
    kpi_tasks = [partial(_update_kpi, draft, kpi, withdrawn, added) for kpi in kpis]
    results = run_concurrently(
        added.sparkSession,
        [*kpi_tasks, partial(exchange_orders, draft, FACT, added, locations)],
    )
    return FactChange(
        withdrawn, added, {kpi.name: groups for kpi, groups in zip(kpis, results)}
    )


def _update_kpi(
    draft: Draft, kpi: KpiTable, withdrawn: DataFrame, added: DataFrame
) -> DataFrame:
    delta = settle(totals_delta(withdrawn, added, kpi))
    groups = delta.select(kpi.key)
    totals = apply_totals_delta(draft.read(kpi.totals_table, only=groups), delta, kpi)
    draft.replace_groups(
        {kpi.totals_table: totals, kpi.name: kpis_from_totals(totals, kpi)},
        groups,
        layout_by_key(kpi.key),
    )
    return groups
