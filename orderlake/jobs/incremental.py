"""Incrementally merge sheets into the full star schema, ensuring that published Gold always passes its quality gates.

Dimension keys are never deleted, and the audit and calendar bounds are derived from additive order aggregates. Once
Gold is in sync with Silver, it can therefore be maintained from the changed rows alone, without a fact table scan.
"""

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.dates import to_calendar_date
from orderlake.functions.shapes import alias_columns
from orderlake.jobs.dimensions import BY_MEMBER
from orderlake.jobs.gold import (
    DATE_REFERENCE_COUNTS,
    FACT_AUDIT,
    FACT_SUMMARIES,
    GOLD_SOURCE,
    ORDER_SKETCHES,
    JobResult,
    build_kpis,
    build_star_schema,
    is_published,
)
from orderlake.jobs.orders import FactChange, merge_orders
from orderlake.jobs.silver import LATEST_MEMBERS, SILVER
from orderlake.operators.calendar import build_calendar, date_bounds, date_spine
from orderlake.operators.checkpoints import Stage
from orderlake.operators.joins import join_on, union_all
from orderlake.operators.parallel import run_concurrently
from orderlake.operators.versions import latest_per_key
from orderlake.plans.audits import (
    fact_audit,
    update_audit,
    table_sizes,
    count_unmatched_rows,
)
from orderlake.plans.kpis import KPI_TABLES
from orderlake.plans.silver import standardize_orders
from orderlake.plans.star import (
    DIM_DATE,
    DIMENSION_COLUMNS,
    FACT,
    DIMENSION_KEY_BY_TABLE,
    dimension_from_members,
    gate_failure_reason,
    key_gate_report,
)
from orderlake.plans.updates import (
    MEMBER_ATTRIBUTES,
    MEMBER_KEY,
    VERSION_COLUMNS,
    dimension_updates,
    latest_members,
    summarize_dimension_updates,
    extract_dimension_updates,
    with_null_version,
)
from orderlake.rules import Rulebook
from orderlake.schemas import DATE_COLUMNS, DIMENSIONS, Dimension
from orderlake.sources.lake import Draft
from orderlake.sources.layout import layout_by_key

REJECTED_SHEETS = "rejected_sheets"
GOLD_TABLES = (*DIMENSION_KEY_BY_TABLE, FACT, *[kpi.name for kpi in KPI_TABLES])

log = logging.getLogger(__name__)


def merge_into_star(
    draft: Draft, updates: DataFrame, stage: Stage, rules: Rulebook
) -> tuple[JobResult, FactChange]:
    """Validate the sheets and merge those that pass. Roll back Gold changes if referential integrity is violated."""
    spark = updates.sparkSession
    gold_in_sync = draft.has(SILVER) and draft.mark(GOLD_SOURCE) == draft.fingerprint(
        SILVER
    )
    (accepted, sheet_counts), baseline = run_concurrently(
        spark,
        [
            partial(_validate_sheets, draft, updates, stage, rules),
            partial(_prepare_merge_baseline, draft, gold_in_sync),
        ],
    )
    merges = [
        partial(merge, draft, accepted, stage, rules)
        for merge in (merge_orders, _merge_members)
    ]
    change, _ = run_concurrently(spark, merges)
    audit = update_audit(draft.read(FACT_AUDIT), change.withdrawn, change.added)
    run_concurrently(
        spark,
        [
            partial(draft.replace, FACT_AUDIT, audit),
            partial(_update_date_dimension, draft, change),
        ],
    )
    draft.forget(ORDER_SKETCHES)

    tables = {name: draft.read(name) for name in baseline}
    dimensions = {name: tables[name] for name in DIMENSION_KEY_BY_TABLE}
    unmatched_counts = count_unmatched_rows(
        change.added if gold_in_sync else tables[FACT], dimensions
    )
    failures = tuple(
        f"{name} lacks the key of {count} fact row(s)"
        for name, count in unmatched_counts.items()
        if count
    )
    report = _build_merge_report(baseline, tables, unmatched_counts).withColumn(
        "published", is_published(failures)
    )
    report = report.withColumns(
        {name: F.lit(count).cast("long") for name, count in sheet_counts.items()}
    )
    result = JobResult({**tables, FACT_AUDIT: draft.read(FACT_AUDIT)}, report, failures)
    if failures:
        log.warning("Gold stays as it was: %s", "; ".join(failures))
        draft.undo([*GOLD_TABLES, *FACT_SUMMARIES])
    else:
        draft.set_mark(GOLD_SOURCE, draft.fingerprint(SILVER))
    return result, change


def _validate_sheets(
    draft: Draft, updates: DataFrame, stage: Stage, rules: Rulebook
) -> tuple[DataFrame, dict[str, int]]:
    """Quarantine sheets that fail a key check, with the reason. Return the accepted rows and the sheet counts."""
    cleaned = standardize_orders(updates.select("upload_id", *DIMENSION_COLUMNS), rules)
    gate_results = stage(
        key_gate_report(cleaned, ["upload_id"]).select(
            "upload_id", gate_failure_reason().alias("failed_gate")
        )
    )
    failed = gate_results.dropna(subset="failed_gate")
    rejected = join_on(updates, failed, ["upload_id"]).distinct()
    draft.append_unseen(
        REJECTED_SHEETS,
        rejected,
        layout_by_key("upload_id"),
        ["upload_id", "sheet_row"],
    )
    counts = {
        "accepted_sheets": F.count_if(F.isnull("failed_gate")),
        "rejected_sheets": F.count("failed_gate"),
    }
    return (
        join_on(updates, failed, ["upload_id"], "left_anti"),
        gate_results.agg(*alias_columns(counts)).first().asDict(),
    )


def _prepare_merge_baseline(draft: Draft, in_step: bool) -> dict[str, DataFrame]:
    """Return the pre-merge Silver and Gold tables, rebuilding stale Gold and initializing missing state tables."""
    if not in_step:
        build_star_schema(draft)
        build_kpis(draft)
    tables = {name: draft.read(name) for name in (SILVER, *GOLD_TABLES)}
    state_builders = {
        LATEST_MEMBERS: lambda: latest_members(
            summarize_dimension_updates(
                extract_dimension_updates(with_null_version(tables[SILVER]))
            )
        ),
        FACT_AUDIT: lambda: fact_audit(tables[FACT]),
        DATE_REFERENCE_COUNTS: lambda: _count_date_references(tables[FACT], 1),
    }
    draft.replace_all(
        {name: build() for name, build in state_builders.items() if not draft.has(name)}
    )
    if not in_step:
        draft.replace_all(
            {
                dimension.table: dimension_from_members(
                    draft.read(LATEST_MEMBERS), dimension
                )
                for dimension in DIMENSIONS
            }
        )
    return tables


def _merge_members(
    draft: Draft, sheets: DataFrame, stage: Stage, rules: Rulebook
) -> None:
    incoming = stage(
        latest_members(summarize_dimension_updates(dimension_updates(sheets, rules)))
    )
    existing = draft.read(LATEST_MEMBERS, only=incoming.select(*MEMBER_KEY))
    members = latest_per_key(
        union_all([incoming, existing]), MEMBER_KEY, VERSION_COLUMNS, MEMBER_ATTRIBUTES
    )
    members = draft.upsert(LATEST_MEMBERS, members, BY_MEMBER)

    def upsert_dimension(dimension: Dimension) -> None:
        dimension_df = dimension_from_members(members, dimension)
        draft.replace_groups(
            {dimension.table: dimension_df}, dimension_df, layout_by_key(dimension.key)
        )

    run_concurrently(
        sheets.sparkSession,
        [partial(upsert_dimension, dimension) for dimension in DIMENSIONS],
    )


def _count_date_references(fact: DataFrame, sign: int) -> DataFrame:
    dates = fact.select(
        F.explode(
            F.array(*[to_calendar_date(F.col(column)) for column in DATE_COLUMNS])
        ).alias("date")
    )
    return dates.dropna().groupBy("date").agg((sign * F.count("*")).alias("mentions"))


def _update_date_dimension(draft: Draft, change: FactChange) -> None:
    """Rebuild the date dimension. Its range shrinks if corrections remove all references to its first or last date."""
    count_dfs = [
        draft.read(DATE_REFERENCE_COUNTS),
        _count_date_references(change.withdrawn, -1),
        _count_date_references(change.added, 1),
    ]
    date_counts = (
        union_all(count_dfs)
        .groupBy("date")
        .agg(F.sum("mentions").alias("mentions"))
        .filter(F.col("mentions") > 0)
    )
    draft.replace(
        DIM_DATE,
        build_calendar(
            date_spine(
                date_bounds(draft.replace(DATE_REFERENCE_COUNTS, date_counts), ["date"])
            )
        ),
    )


def _build_merge_report(
    before: Mapping[str, DataFrame],
    after: Mapping[str, DataFrame],
    unmatched_counts: Mapping[str, int],
) -> DataFrame:
    sizes_before = table_sizes(before).select(
        "table_name", F.col("row_count").alias("rows_before")
    )
    unmatched_expr = F.coalesce(
        *[
            F.when(F.col("table_name") == name, count)
            for name, count in unmatched_counts.items()
        ]
    )
    return sizes_before.join(table_sizes(after), "table_name").withColumn(
        "unmatched_rows", unmatched_expr.cast("long")
    )
