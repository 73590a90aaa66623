"""Compute the changes that update sheets make to stored orders and dimensions.

A sheet contains every line of each order it updates, so orders are replaced as a whole. Precedence between sheets is
determined by upload time and upload ID, never by processing order.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.numbers import sum_money
from orderlake.functions.shapes import alias_columns
from orderlake.operators.checkpoints import settle
from orderlake.operators.cleaning import drop_duplicate_rows, drop_null_rows
from orderlake.operators.joins import join_on
from orderlake.operators.versions import latest_per_key
from orderlake.plans.narrow import deduplicate_with_counts, comparable_orders
from orderlake.plans.silver import add_measures, flag_orders, standardize_orders
from orderlake.plans.star import DIMENSION_COLUMNS, MEMBER_COLUMNS, dimension_members
from orderlake.rules import STANDARD_RULES, Rulebook
from orderlake.schemas import ORDER_COLUMNS, ORDER_UPDATES

VERSION_COLUMNS = ("uploaded_at", "upload_id")
ORDER_VERSION_KEY = ("order_id", *VERSION_COLUMNS)
MEMBER_KEY = MEMBER_COLUMNS[:2]
MEMBER_ATTRIBUTES = MEMBER_COLUMNS[2:]


def with_null_version(df: DataFrame) -> DataFrame:
    """Add any missing version columns as nulls, for rows that did not come from an update sheet."""
    missing_fields = [
        ORDER_UPDATES[name] for name in VERSION_COLUMNS if name not in df.columns
    ]
    return df.withColumns(
        {field.name: F.lit(None).cast(field.dataType) for field in missing_fields}
    )


def latest_order_versions(updates: DataFrame) -> DataFrame:
    """Return the latest version of each order in ``updates``."""
    return latest_per_key(
        drop_null_rows(updates, "order_id"), ["order_id"], VERSION_COLUMNS
    )


def select_version_rows(df: DataFrame, versions: DataFrame) -> DataFrame:
    """Select the order and version columns of the rows that match ``versions``."""
    version_keys = versions.select(*ORDER_VERSION_KEY)
    return join_on(
        df.select(*ORDER_COLUMNS, *VERSION_COLUMNS),
        version_keys,
        ORDER_VERSION_KEY,
        "left_semi",
    )


def build_version_lines(
    updates: DataFrame, versions: DataFrame, rules: Rulebook = STANDARD_RULES
) -> DataFrame:
    """Clean and deduplicate the order lines for ``versions``, then add quality flags and measures."""
    cleaned = standardize_orders(select_version_rows(updates, versions), rules)
    return add_measures(flag_orders(drop_duplicate_rows(cleaned), rules))


def order_change_report(
    bronze: DataFrame, updates: DataFrame, rules: Rulebook = STANDARD_RULES
) -> DataFrame:
    """Dry-run the merge, classifying each order in ``updates`` as ``new``, ``changed`` or ``unchanged``.

    History is filtered to the affected orders before cleaning. Existing and incoming rows are then grouped by content,
    so orders of any size can be compared without collecting their lines.
    """
    latest_versions = settle(
        drop_null_rows(updates, "order_id")
        .select(*ORDER_VERSION_KEY)
        .distinct()
        .groupBy("order_id")
        .agg(
            F.count("*").alias("versions"),
            F.max(F.struct(*VERSION_COLUMNS)).alias("newest"),
        )
        .select("order_id", "versions", "newest.*")
    )
    existing = join_on(
        bronze.select(*ORDER_COLUMNS),
        latest_versions.select("order_id"),
        ["order_id"],
        "left_semi",
    )
    incoming = select_version_rows(updates, latest_versions).drop(*VERSION_COLUMNS)
    true, false = F.lit(True), F.lit(False)
    combined = existing.withColumns({"before": true, "after": false}).union(
        incoming.withColumns({"before": false, "after": true})
    )
    before, after = F.col("before"), F.col("after")
    change_type = (
        F.when(~F.bool_or(before), "new")
        .when(F.bool_and(before & after), "unchanged")
        .otherwise("changed")
    )
    metrics = {
        "rows_before": F.count_if(before),
        "rows_after": F.count_if(after),
        "cost_before": sum_money(F.when(before, F.col("total_cost"))),
        "cost_after": sum_money(F.when(after, F.col("total_cost"))),
    }
    return (
        add_measures(
            deduplicate_with_counts(
                comparable_orders(combined, rules=rules),
                ["order_id"],
                ["before", "after"],
            )
        )
        .groupBy("order_id")
        .agg(change_type.alias("change_type"), *alias_columns(metrics))
        .join(latest_versions, "order_id")
        .select("order_id", "change_type", "versions", "upload_id", *metrics)
    )


def dimension_updates(
    updates: DataFrame, rules: Rulebook = STANDARD_RULES
) -> DataFrame:
    """Return one row per upload, non-null dimension key and distinct set of cleaned attributes."""
    return extract_dimension_updates(
        standardize_orders(updates.select(*VERSION_COLUMNS, *DIMENSION_COLUMNS), rules)
    )


def extract_dimension_updates(cleaned: DataFrame) -> DataFrame:
    """Extract the same records as ``dimension_updates`` from rows that are already cleaned."""
    return drop_null_rows(
        dimension_members(cleaned, VERSION_COLUMNS), "key_value"
    ).distinct()


def summarize_dimension_updates(member_updates: DataFrame) -> DataFrame:
    """Count attribute ``variants`` per upload and key. Attributes are null unless there is exactly one variant."""
    variant_count = F.count("*")
    attributes = [
        F.when(variant_count == 1, F.max(name)).alias(name)
        for name in MEMBER_ATTRIBUTES
    ]
    return member_updates.groupBy(*MEMBER_KEY, *VERSION_COLUMNS).agg(
        variant_count.alias("variants"), *attributes
    )


def latest_members(summary: DataFrame) -> DataFrame:
    """Return each key's attributes from the latest upload that has no conflicting values for that key."""
    return latest_per_key(
        summary.filter(F.col("variants") == 1),
        MEMBER_KEY,
        VERSION_COLUMNS,
        MEMBER_ATTRIBUTES,
    )


def find_conflicting_updates(
    member_updates: DataFrame, summary: DataFrame
) -> DataFrame:
    """Return the dimension updates where a single upload has conflicting attributes for the same key."""
    join_keys = [*MEMBER_KEY, *VERSION_COLUMNS]
    return join_on(
        member_updates,
        summary.filter(F.col("variants") > 1).select(*join_keys),
        join_keys,
        "left_semi",
    )


def member_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Label each member in ``after`` as ``inserted``, ``updated`` or ``unchanged`` relative to ``before``."""
    attributes = F.struct(*MEMBER_ATTRIBUTES)
    previous = F.col("earlier")
    change_type = (
        F.when(previous.isNull(), "inserted")
        .when(previous == attributes, "unchanged")
        .otherwise("updated")
    )
    joined = join_on(
        after,
        before.select(*MEMBER_KEY, attributes.alias("earlier")),
        MEMBER_KEY,
        "left",
    )
    return joined.select(*MEMBER_COLUMNS, "upload_id", change_type.alias("change_type"))
