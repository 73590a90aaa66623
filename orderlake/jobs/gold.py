"""Build and publish Gold from stored Silver. Quality gates run on the written files before readers can see them."""

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.numbers import total
from orderlake.jobs.silver import (
    SILVER,
    load_silver,
    publish_silver,
    with_gate_failures,
    build_workbook_log,
)
from orderlake.operators.checkpoints import settle, staging
from orderlake.operators.cleaning import drop_duplicate_rows
from orderlake.operators.gates import (
    QualityGateError,
    key_report,
    require_columns,
    require_not_null,
    require_unique,
)
from orderlake.operators.joins import join_on, union_all
from orderlake.operators.parallel import run_concurrently
from orderlake.plans.audits import fact_audit, table_sizes
from orderlake.plans.kpis import KPI_TABLES, all_group_totals, sorted_kpi_tables
from orderlake.plans.silver import enrich_orders, standardize_orders
from orderlake.plans.sketches import order_sketches
from orderlake.plans.star import (
    FACT,
    DIMENSION_KEY_BY_TABLE,
    all_dimensions,
    procurement_fact,
)
from orderlake.rules import STANDARD_RULES, Rulebook
from orderlake.schemas import DIMENSION_KEYS, FACT_COLUMNS
from orderlake.sources.lake import Draft, Lake
from orderlake.sources.orders import ORDER_MONTH_LAYOUT
from orderlake.sources.tables import repartition_small_scan
from orderlake.sources.workbooks import (
    bronze_rows,
    decode_workbooks,
    read_workbook_files,
)

FACT_AUDIT = "audit_of_fact"
BACKFILL_LOG = "backfill_log"
ORDER_SKETCHES = "agg_order_sketches"
DATE_REFERENCE_COUNTS = "mentions_by_day"
# Tables derived from the fact table that become stale when it is replaced.
FACT_SUMMARIES = (
    FACT_AUDIT,
    ORDER_SKETCHES,
    DATE_REFERENCE_COUNTS,
    *[kpi.totals_table for kpi in KPI_TABLES],
)

# Metadata key for the fingerprint of the Silver version that all Gold tables are consistent with.
GOLD_SOURCE = "gold_source"

# Measures shared by all four KPI tables. The aggregation job reports their sums for reconciliation.
_SHARED_SUMS = (
    "total_orders",
    "total_quantity_ordered",
    "total_quantity_received",
    "total_shipping_cost",
    "total_cost",
    "total_defects",
    "quality_issue_orders",
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class JobResult:
    """A job's output tables, its report, and any quality gate failures that blocked publishing."""

    tables: Mapping[str, DataFrame]
    report: DataFrame
    failures: tuple[str, ...] = ()

    @property
    def published(self) -> bool:
        return not self.failures

    def raise_if_blocked(self) -> None:
        """Raise ``QualityGateError`` if any quality gate failed."""
        if self.failures:
            raise QualityGateError("; ".join(self.failures))


def publish_dimensions(spark: SparkSession, root: str) -> JobResult:
    """Build the four dimensions from stored Silver and publish them if all their keys are unique."""
    draft = Lake(spark, root).draft()
    tables = draft.replace_all(all_dimensions(draft.read(SILVER)))
    report = settle(
        union_all(
            key_report(tables[name], key).select(F.lit(name).alias("table_name"), "*")
            for name, key in DIMENSION_KEY_BY_TABLE.items()
        )
    )
    failures = tuple(
        f"{row.table_name} has {row.repeated_keys} repeated key(s)"
        for row in report.collect()
        if row.repeated_keys
    )
    return _finalize_job(
        draft,
        JobResult(
            tables, report.withColumn("published", F.lit(not failures)), failures
        ),
    )


def publish_fact(spark: SparkSession, root: str) -> JobResult:
    """Build the fact table from stored Silver and publish it with its audit unless a dimension key is null."""
    draft = Lake(spark, root).draft()
    fact = replace_fact(draft, procurement_fact(draft.read(SILVER)), regroup=False)
    audit = draft.replace(FACT_AUDIT, fact_audit(fact))
    failures = _run_quality_gates(
        spark, [partial(require_not_null, fact, DIMENSION_KEYS)]
    )
    return _finalize_job(draft, JobResult({FACT: fact}, audit, failures))


def publish_aggregations(spark: SparkSession, root: str) -> JobResult:
    """Build and publish the four KPI tables from the fact table. Keys are not validated: null keys form groups."""
    draft = Lake(spark, root).draft()
    tables = build_kpis(draft)
    agg_exprs = [
        F.count("*").alias("row_count"),
        *[total(column).alias(column) for column in _SHARED_SUMS],
    ]
    report = union_all(
        table.agg(F.lit(name).alias("table_name"), *agg_exprs)
        for name, table in tables.items()
    )
    return _finalize_job(draft, JobResult(tables, report))


def publish_sketches(spark: SparkSession, root: str) -> DataFrame:
    """Publish mergeable sketches of the fact table's order and product counts, per warehouse and month."""
    lake = Lake(spark, root)
    return lake.write(ORDER_SKETCHES, order_sketches(lake.read(FACT)))


def refresh_gold(spark: SparkSession, root: str) -> JobResult:
    """Rebuild all nine Gold tables from stored Silver and publish them atomically if both key checks pass."""
    draft = Lake(spark, root).draft()
    star_tables = build_star_schema(draft)
    gates = [partial(require_not_null, star_tables[FACT], DIMENSION_KEYS)]
    gates += [
        partial(require_unique, star_tables[name], key)
        for name, key in DIMENSION_KEY_BY_TABLE.items()
    ]
    failures, kpis = run_concurrently(
        spark, [partial(_run_quality_gates, spark, gates), partial(build_kpis, draft)]
    )
    tables = star_tables | kpis
    report = table_sizes(tables).withColumn("published", is_published(failures))
    draft.set_mark(GOLD_SOURCE, draft.fingerprint(SILVER))
    return _finalize_job(draft, JobResult(tables, report, failures))


def build_star_schema(draft: Draft) -> dict[str, DataFrame]:
    """Rebuild the dimension and fact tables in a draft and return them, along with Silver, keyed by table name."""
    silver = draft.read(SILVER)
    write_fact = partial(replace_fact, draft, procurement_fact(silver), regroup=False)
    write_dimensions = partial(draft.replace_all, all_dimensions(silver))
    fact, dimensions = run_concurrently(
        silver.sparkSession, [write_fact, write_dimensions]
    )
    return {SILVER: silver, **dimensions, FACT: fact}


def build_kpis(draft: Draft) -> dict[str, DataFrame]:
    """Rebuild the four KPI tables from a draft's fact table, also storing their totals for incremental merges."""
    fact = draft.read(FACT)
    require_columns(fact, FACT_COLUMNS, "The fact")
    totals = all_group_totals(fact)
    tables = draft.replace_all(
        sorted_kpi_tables(totals) | {kpi.totals_table: df for kpi, df in totals.items()}
    )
    return {kpi.name: tables[kpi.name] for kpi in KPI_TABLES}


def replace_fact(draft: Draft, fact: DataFrame, regroup: bool = True) -> DataFrame:
    """Overwrite the fact table and drop all tables derived from it, except the KPI tables."""
    for table in FACT_SUMMARIES:
        draft.forget(table)
    draft.set_mark(GOLD_SOURCE, -1)
    return draft.replace(FACT, fact, ORDER_MONTH_LAYOUT, regroup)


def is_published(failures: Sequence[str]) -> Column:
    """Return the published flag for a ``table_sizes`` row: always true for Silver, and for Gold if no gate failed."""
    return (F.col("table_name") == SILVER) | F.lit(not failures)


def refresh_lake(
    spark: SparkSession, bronze_path: str, root: str, rules: Rulebook = STANDARD_RULES
) -> JobResult:
    """Run the full pipeline: load and store Silver from a Bronze table, then refresh Gold."""
    load_silver(spark, bronze_path, root, rules)
    return refresh_gold(spark, root)


def backfill(
    spark: SparkSession, source: str, root: str, rules: Rulebook = STANDARD_RULES
) -> JobResult:
    """Backfill Silver and Gold from a single workbook or an archive of workbooks.

    Files that cannot be loaded or whose rows fail a key check are skipped and logged with the reason. Rows are
    deduplicated across accepted files, and the quality gates then run again on the combined data. A source
    with no valid workbook never overwrites an existing Silver table.
    """
    draft = Lake(spark, root).draft()
    is_accepted = F.isnull("problem") & F.isnull("failed_gate")
    with staging(spark) as stage:
        blocks = stage(
            decode_workbooks(repartition_small_scan(read_workbook_files(spark, source)))
        )
        orders = stage(standardize_orders(bronze_rows(blocks).drop("sheet_row"), rules))
        workbook_log = draft.replace(
            BACKFILL_LOG, with_gate_failures(build_workbook_log(blocks), orders)
        )
        if draft.has(SILVER) and workbook_log.filter(is_accepted).isEmpty():
            raise QualityGateError(f"{source} holds no acceptable workbook")
        accepted = join_on(
            orders,
            workbook_log.filter(is_accepted).select("workbook_id"),
            ["workbook_id"],
            "left_semi",
        )
        publish_silver(
            draft,
            enrich_orders(drop_duplicate_rows(accepted.drop("workbook_id")), rules),
        )
    result = refresh_gold(spark, root)
    counts = workbook_log.agg(
        F.count_if(is_accepted).alias("accepted_workbooks"),
        F.count_if(~is_accepted).alias("rejected_workbooks"),
    ).first()
    count_columns = {
        name: F.lit(count).cast("long") for name, count in counts.asDict().items()
    }
    return replace(result, report=result.report.withColumns(count_columns))


def _run_quality_gates(
    spark: SparkSession, gates: Iterable[Callable[[], None]]
) -> tuple[str, ...]:
    """Run every gate and return the failure messages, so that a single run reports all problems."""

    def run_gate(gate: Callable[[], None]) -> str | None:
        try:
            gate()
        except QualityGateError as error:
            return str(error)
        return None

    return tuple(
        filter(
            None, run_concurrently(spark, [partial(run_gate, gate) for gate in gates])
        )
    )


def _finalize_job(draft: Draft, result: JobResult) -> JobResult:
    if result.published:
        draft.publish()
    else:
        log.warning("Gold stays as it was: %s", "; ".join(result.failures))
    return result
