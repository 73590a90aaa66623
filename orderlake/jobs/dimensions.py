"""Update the supplier, product and warehouse dimensions from follow-up sheets, keeping one row per key.

The latest sheet containing an id takes precedence. If a source has conflicting records for an id, those records are
not applied and are quarantined for manual review.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.shapes import alias_columns
from orderlake.operators.checkpoints import staging
from orderlake.operators.cleaning import drop_null_rows
from orderlake.operators.joins import union_all
from orderlake.operators.parallel import run_concurrently
from orderlake.operators.versions import drop_superseded
from orderlake.plans.history import member_versions
from orderlake.plans.star import as_member, dimension_from_members
from orderlake.plans.updates import (
    MEMBER_KEY,
    VERSION_COLUMNS,
    find_conflicting_updates,
    dimension_updates,
    member_changes,
    latest_members,
    summarize_dimension_updates,
    with_null_version,
)
from orderlake.rules import STANDARD_RULES, Rulebook
from orderlake.schemas import BRONZE, DIMENSIONS, ORDER_UPDATES
from orderlake.sources.lake import Draft, Lake
from orderlake.sources.layout import layout_by_key
from orderlake.sources.tables import read_with_schema

CONFLICTS_TABLE = "dimension_contradictions"
HISTORY_TABLE = "dim_member_history"
# Holds every accepted record, including no-op updates, because a late-arriving sheet may fall between two of them.
MEMBER_RECORDS_TABLE = "member_statements"

BY_MEMBER = layout_by_key(*MEMBER_KEY)
BY_MEMBER_VERSION = layout_by_key(*MEMBER_KEY, *VERSION_COLUMNS)


def seed_dimensions(
    spark: SparkSession, bronze_path: str, root: str, rules: Rulebook = STANDARD_RULES
) -> None:
    """Rebuild the three dimensions from the order history, which is treated as older than any sheet."""
    draft = Lake(spark, root).draft()
    history = with_null_version(read_with_schema(spark, bronze_path, BRONZE))
    with staging(spark) as stage:
        updates = stage(dimension_updates(history, rules))
        summary = summarize_dimension_updates(updates)
        members = summary.filter(F.col("variants") == 1)
        tables = {
            dimension.table: dimension_from_members(members, dimension, VERSION_COLUMNS)
            for dimension in DIMENSIONS
        }
        draft.replace_all(
            {**tables, CONFLICTS_TABLE: find_conflicting_updates(updates, summary)}
        )
    draft.publish()


def merge_dimensions(
    spark: SparkSession, updates_path: str, root: str, rules: Rulebook = STANDARD_RULES
) -> DataFrame:
    """Upsert complete sheets into the stored dimensions and return every member with its change status."""
    draft = Lake(spark, root).draft()
    existing_members = _read_members(draft)
    with staging(spark) as stage:
        updates = stage(
            dimension_updates(
                read_with_schema(spark, updates_path, ORDER_UPDATES), rules
            )
        )
        summary = summarize_dimension_updates(updates)
        upserts = stage(
            drop_superseded(
                latest_members(summary), existing_members, MEMBER_KEY, VERSION_COLUMNS
            )
        )
        writes = [
            partial(
                draft.upsert,
                dimension.table,
                dimension_from_members(upserts, dimension, VERSION_COLUMNS),
                layout_by_key(dimension.key),
            )
            for dimension in DIMENSIONS
        ]
        write_conflicts = partial(
            draft.upsert,
            CONFLICTS_TABLE,
            find_conflicting_updates(updates, summary),
            BY_MEMBER_VERSION,
        )
        run_concurrently(spark, [*writes, write_conflicts])
    draft.publish()
    return member_changes(existing_members, _read_members(draft))


def seed_history(
    spark: SparkSession, bronze_path: str, root: str, rules: Rulebook = STANDARD_RULES
) -> None:
    """Initialize the version history of the three dimensions from the order history."""
    draft = Lake(spark, root).draft()
    for table in (HISTORY_TABLE, MEMBER_RECORDS_TABLE):
        draft.forget(table)
    _update_member_history(
        draft, with_null_version(read_with_schema(spark, bronze_path, BRONZE)), rules
    )


def merge_history(
    spark: SparkSession, updates_path: str, root: str, rules: Rulebook = STANDARD_RULES
) -> None:
    """Merge complete sheets into the dimensions' version history. The merge is idempotent and order-independent."""
    _update_member_history(
        Lake(spark, root).draft(),
        read_with_schema(spark, updates_path, ORDER_UPDATES),
        rules,
    )


def _update_member_history(draft: Draft, df: DataFrame, rules: Rulebook) -> None:
    """Store the dimension updates in ``df`` and recompute the versions of the affected members."""
    with staging(df.sparkSession) as stage:
        updates = stage(dimension_updates(df, rules))
        summary = summarize_dimension_updates(updates)
        accepted = summary.filter(F.col("variants") == 1).drop("variants")
        new_records, _ = run_concurrently(
            df.sparkSession,
            [
                partial(
                    draft.append_unseen,
                    MEMBER_RECORDS_TABLE,
                    accepted,
                    BY_MEMBER,
                    BY_MEMBER_VERSION.key,
                ),
                partial(
                    draft.upsert,
                    CONFLICTS_TABLE,
                    find_conflicting_updates(updates, summary),
                    BY_MEMBER_VERSION,
                ),
            ],
        )
        affected_keys = new_records.select(*MEMBER_KEY).distinct()
        draft.replace_groups(
            {
                HISTORY_TABLE: member_versions(
                    draft.read(MEMBER_RECORDS_TABLE, only=affected_keys)
                )
            },
            affected_keys,
            BY_MEMBER,
        )
    draft.publish()


def _read_members(draft: Draft) -> DataFrame:
    member_dfs = [
        with_null_version(draft.read(dimension.table)).select(
            *alias_columns(as_member(dimension)), *VERSION_COLUMNS
        )
        for dimension in DIMENSIONS
    ]
    return drop_null_rows(union_all(member_dfs), "key_value")
