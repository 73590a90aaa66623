"""Build Silver from raw orders: clean, deduplicate, add quality flags and compute costs.

Text standardization, spelling mappings, date parsing and defaults are applied before deduplication, so rows that
differ only in how they were entered are treated as duplicates.
"""

from collections.abc import Collection, Mapping
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.dates import elapsed_days
from orderlake.functions.tuning import built_once
from orderlake.operators.cleaning import (
    coerce_dates,
    drop_duplicate_rows,
    fill_defaults,
    drop_null_rows,
    map_values,
    map_values_from_table,
    standardize_text,
)
from orderlake.operators.flags import any_flag, flag_rows
from orderlake.operators.gates import require_columns
from orderlake.operators.lineage import Run, stamp_lineage
from orderlake.operators.versions import latest_per_key
from orderlake.rules import REJECTED, STANDARD_RULES, Rulebook
from orderlake.schemas import (
    DATE_COLUMNS,
    MONEY,
    ORDER_COLUMNS,
    RULE_COLUMNS,
    SILVER_COLUMNS,
    TEXT_COLUMNS,
)

# Late delivery is a quality issue. A missing warehouse city is not, because it is a gap in our own records.
QUALITY_ISSUES = tuple(rule for rule in RULE_COLUMNS if rule != "warehouse_missing")


def standardize_orders(
    bronze: DataFrame, rules: Rulebook = STANDARD_RULES
) -> DataFrame:
    """Clean the order columns present in ``bronze`` without deduplicating. Other columns pass through."""
    return apply_rules(
        standardize_text(bronze, _existing_columns(TEXT_COLUMNS, bronze)), rules
    )


def apply_rules(orders: DataFrame, rules: Rulebook) -> DataFrame:
    """Map spelling variants, parse dates and fill in defaults. Expects text to be standardized already."""

    def filter_to_existing(by_column: Mapping) -> dict:
        return {
            column: by_column[column] for column in _existing_columns(by_column, orders)
        }

    return (
        orders.transform(map_values, filter_to_existing(rules.spellings))
        .transform(
            coerce_dates, _existing_columns(DATE_COLUMNS, orders), rules.date_layouts
        )
        .transform(fill_defaults, filter_to_existing(rules.defaults))
    )


def _existing_columns(columns: Collection[str], df: DataFrame) -> list[str]:
    return [column for column in df.columns if column in columns]


def clean_orders(
    bronze: DataFrame, rules: Rulebook = STANDARD_RULES, period: Column | None = None
) -> DataFrame:
    """Clean and deduplicate orders. Deduplication compares all columns, not just the 25 order columns."""
    require_columns(bronze, ORDER_COLUMNS, "Bronze")
    return drop_duplicate_rows(standardize_orders(bronze, rules), period)


def clean_orders_with_aliases(
    bronze: DataFrame,
    aliases: DataFrame,
    rules: Rulebook = STANDARD_RULES,
    period: Column | None = None,
) -> DataFrame:
    """Clean and deduplicate like ``clean_orders``, using the ``aliases`` table instead of ``rules.spellings``."""
    require_columns(bronze, ORDER_COLUMNS, "Bronze")
    mapped = map_values_from_table(
        standardize_text(bronze, TEXT_COLUMNS), effective_aliases(aliases)
    )
    return drop_duplicate_rows(
        apply_rules(mapped, replace(rules, spellings={})), period
    )


def effective_aliases(aliases: DataFrame) -> DataFrame:
    """Return the latest alias per column and standardized variant, breaking ties by smallest ``canonical_text``."""
    valid = drop_null_rows(aliases, "variant_text", "canonical_text").filter(
        F.col("field_name").isin(*TEXT_COLUMNS)
    )
    alias_versions = (
        standardize_text(valid, ["variant_text"])
        .groupBy("field_name", "variant_text", "added_at")
        .agg(F.min("canonical_text").alias("canonical_text"))
    )
    return latest_per_key(
        alias_versions, ["field_name", "variant_text"], ["added_at"], ["canonical_text"]
    )


@built_once
def quality_rules(mismatch_status: str = REJECTED) -> dict[str, Column]:
    """Return the ten validation conditions for cleaned rows, keyed by flag name."""
    ordered_at, due_at, arrived_at = map(F.col, DATE_COLUMNS)
    inspection = F.col("inspection_status")
    return {
        "quantity_issue": F.col("quantity_received") > F.col("quantity_ordered"),
        "invalid_unit_cost": F.col("unit_cost") <= 0,
        "invalid_shipping_cost": F.col("shipping_cost") < 0,
        "date_issue": arrived_at < ordered_at,
        "is_delayed": arrived_at > due_at,
        "supplier_missing": F.isnull("supplier_name"),
        "warehouse_missing": F.isnull("warehouse_city"),
        "product_missing": F.isnull("product_name"),
        "defect_mismatch": (inspection == mismatch_status)
        & (F.col("defect_count") == 0),
        "inspection_failed": inspection == REJECTED,
    }


def flag_orders(orders: DataFrame, rules: Rulebook = STANDARD_RULES) -> DataFrame:
    """Add the ten validation flags and ``has_quality_issue``."""
    return any_flag(
        flag_rows(orders, quality_rules(rules.mismatch_status)),
        QUALITY_ISSUES,
        "has_quality_issue",
    )


@built_once
def _measures() -> dict[str, Column]:
    ordered_at, due_at, arrived_at = map(F.col, DATE_COLUMNS)
    procurement_cost = (F.col("quantity_received") * F.col("unit_cost")).cast(MONEY)
    return {
        "delivery_delay_days": elapsed_days(arrived_at, due_at),
        "lead_time_days": elapsed_days(arrived_at, ordered_at),
        "procurement_cost": procurement_cost,
        "total_cost": (procurement_cost + F.col("shipping_cost")).cast(MONEY),
    }


def add_measures(orders: DataFrame) -> DataFrame:
    """Add delivery delay and lead time in days, and the cost of goods received.

    ``procurement_cost`` covers goods only, even if the unit cost is flagged as invalid. ``total_cost`` adds shipping.
    """
    return orders.withColumns(_measures())


def enrich_orders(
    orders: DataFrame,
    rules: Rulebook = STANDARD_RULES,
    run: Run | None = None,
    per: str | None = None,
) -> DataFrame:
    """Add flags, lineage and measures to cleaned, deduplicated orders. Extra columns follow the 42 Silver columns."""
    extra_columns = [column for column in orders.columns if column not in ORDER_COLUMNS]
    return (
        orders.transform(flag_orders, rules)
        .transform(stamp_lineage, run, per)
        .transform(add_measures)
        .select(
            *SILVER_COLUMNS,
            *[f"`{column.replace('`', '``')}`" for column in extra_columns],
        )
    )


def build_silver(
    bronze: DataFrame,
    rules: Rulebook = STANDARD_RULES,
    run: Run | None = None,
    aliases: DataFrame | None = None,
    period: Column | None = None,
) -> DataFrame:
    """Build the full Silver table. A single shuffle both deduplicates rows and co-locates them by ``period``."""
    if aliases is None:
        return enrich_orders(clean_orders(bronze, rules, period), rules, run)
    return enrich_orders(
        clean_orders_with_aliases(bronze, aliases, rules, period), rules, run
    )


def workbook_silver(
    sheet_rows: DataFrame, rules: Rulebook = STANDARD_RULES, run: Run | None = None
) -> DataFrame:
    """Build Silver for multiple workbooks at once. Each is deduplicated separately and gets its own load ID."""
    metadata = [
        column
        for column in sheet_rows.columns
        if column not in (*ORDER_COLUMNS, "sheet_row", "extra_cells")
    ]
    silver = enrich_orders(
        clean_orders(sheet_rows.drop("sheet_row"), rules), rules, run, per="workbook_id"
    )
    return silver.select(*metadata, *SILVER_COLUMNS, "extra_cells")
