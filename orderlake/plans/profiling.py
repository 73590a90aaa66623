"""Data profiling reports that show how cleaning affects raw rows, so that issues can be fixed at the source."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.dates import parse_date
from orderlake.functions.numbers import total
from orderlake.functions.shapes import explode_rows
from orderlake.functions.text import replace_values, standardize
from orderlake.operators.checkpoints import settle
from orderlake.operators.cleaning import drop_null_rows
from orderlake.operators.gates import null_counts
from orderlake.operators.joins import join_on, union_all
from orderlake.plans.narrow import (
    STRING_COLUMNS,
    deduplicate_with_counts,
    comparable_orders,
)
from orderlake.rules import STANDARD_RULES, Rulebook
from orderlake.schemas import DATE_COLUMNS, ORDER_COLUMNS
from orderlake.sources.xlsx import DATE_CELL, TEXT_CELL

# Formats tried when inferring a column's date format. Ambiguous dates are parsed month first.
CANDIDATE_DATE_FORMATS = (
    "yyyy-M-d",
    "yyyy-M-d HH:mm:ss",
    "yyyy-M-d HH:mm",
    "yyyy-M-dTHH:mm:ss",
    "yyyy/M/d",
    "yyyyMMdd",
    "M/d/yyyy",
    "d/M/yyyy",
    "M/d/yyyy HH:mm:ss",
    "d/M/yyyy HH:mm:ss",
    "M-d-yyyy",
    "d-M-yyyy",
    "M.d.yyyy",
    "d.M.yyyy",
)


def duplicate_report(bronze: DataFrame, rules: Rulebook = STANDARD_RULES) -> DataFrame:
    """Return a one-row deduplication summary, counting exact duplicates and those found only after cleaning."""
    raw_counts = deduplicate_with_counts(bronze).agg(
        total("copies").alias("before"), F.count("*").alias("distinct")
    )
    cleaned_counts = deduplicate_with_counts(
        comparable_orders(bronze, rules=rules)
    ).agg(F.count("*").alias("after"))
    before, distinct, after = map(total, ("before", "distinct", "after"))
    return union_all([raw_counts, cleaned_counts]).agg(
        before.alias("rows_before"),
        after.alias("rows_after"),
        (before - after).alias("rows_removed"),
        (before - distinct).alias("exact_copies"),
        (distinct - after).alias("respelled_copies"),
    )


def null_profile(bronze: DataFrame, rules: Rulebook = STANDARD_RULES) -> DataFrame:
    """Count missing values per order column in the raw data, after cleaning, and after deduplication."""

    def build_bitmask(conditions: dict[str, Column]) -> Column:
        return sum(
            F.when(cond, 1 << ORDER_COLUMNS.index(name)).otherwise(0)
            for name, cond in conditions.items()
        )

    def count_rows_with_bit(mask_column: str, count_column: str) -> Column:
        return total(F.getbit(mask_column, "position") * F.col(count_column))

    masks = {
        "null_bits": build_bitmask(
            {column: F.isnull(column) for column in ORDER_COLUMNS}
        ),
        "empty_bits": build_bitmask(
            {column: F.col(column) == "" for column in STRING_COLUMNS}
        ),
    }
    mask_counts = (
        deduplicate_with_counts(
            comparable_orders(bronze, rules=rules).withColumns(masks), derived=masks
        )
        .groupBy(*masks)
        .agg(F.sum("copies").alias("raw_rows"), F.count("*").alias("silver_rows"))
        .select(
            "*",
            F.posexplode(F.lit(list(ORDER_COLUMNS))).alias("position", "field_name"),
        )
    )
    return (
        union_all([null_counts(bronze, ORDER_COLUMNS), mask_counts])
        .groupBy("field_name")
        .agg(
            total("null_rows").alias("raw_nulls"),
            count_rows_with_bit("null_bits", "raw_rows").alias("cleaned_nulls"),
            count_rows_with_bit("null_bits", "silver_rows").alias("silver_nulls"),
            count_rows_with_bit("empty_bits", "silver_rows").alias("silver_empty"),
        )
    )


def unparsed_dates(bronze: DataFrame, rules: Rulebook = STANDARD_RULES) -> DataFrame:
    """Return the date strings that fail to parse, with row and order counts for each."""
    raw_dates = drop_null_rows(
        bronze.unpivot("order_id", DATE_COLUMNS, "field_name", "raw_text"), "raw_text"
    )
    return (
        raw_dates.filter(parse_date(F.col("raw_text"), rules.date_layouts).isNull())
        .groupBy("field_name", "raw_text")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("order_id").alias("order_count"),
        )
    )


def spelling_variants(bronze: DataFrame, rules: Rulebook = STANDARD_RULES) -> DataFrame:
    """Summarize the raw variants of each cleaned value, for columns that have spelling mappings.

    Variants are aggregated first, so cleaning runs once per distinct value instead of once per row.
    """
    standardized = F.col("titled")
    row_count = F.col("row_count")
    replacements = [
        F.when(F.col("field_name") == name, replace_values(standardized, mapping))
        for name, mapping in rules.spellings.items()
    ]
    return (
        drop_null_rows(
            bronze.unpivot([], list(rules.spellings), "field_name", "raw_text"),
            "raw_text",
        )
        .groupBy("field_name", "raw_text")
        .agg(F.count("*").alias("row_count"))
        .withColumn("titled", standardize(F.col("raw_text")))
        .withColumn("clean_text", F.coalesce(*replacements))
        .groupBy("field_name", "clean_text")
        .agg(
            F.sum(row_count).alias("row_count"),
            F.count("*").alias("spellings"),
            total(F.when(standardized != F.col("clean_text"), row_count)).alias(
                "replaced_rows"
            ),
            F.min(F.struct((-row_count).alias("rarity"), "raw_text"))["raw_text"].alias(
                "commonest_spelling"
            ),
        )
    )


def infer_date_formats(
    cells: DataFrame,
    formats: Sequence[str] = CANDIDATE_DATE_FORMATS,
    rules: Rulebook = STANDARD_RULES,
) -> DataFrame:
    """Parse the dates in ``sheet_cells`` using inferred formats, returning one row per non-null date cell.

    The first non-null cell in each workbook column determines the ``inferred_layout`` for all its text cells; text in
    any other format parses to null. If that cell is not text in a known format, each value is parsed independently.
    Cells stored as dates keep their value. ``declared_date`` is parsed with the formats in ``rules``, and ``differs``
    flags rows where the two results disagree.
    """
    column_key = ["workbook_id", "field_name"]
    dates = explode_rows(
        {
            "field_name": F.lit(name),
            "raw_text": F.col(name),
            "kind": F.col(f"{name}_kind"),
        }
        for name in DATE_COLUMNS
    )
    non_null_cells = settle(
        drop_null_rows(cells.select("workbook_id", "sheet_row", dates), "raw_text")
    )
    parsed_by_format = {fmt: parse_date(F.col("raw_text"), [fmt]) for fmt in formats}
    first_match = F.coalesce(
        *[F.when(date.isNotNull(), fmt) for fmt, date in parsed_by_format.items()]
    )
    column_formats = (
        non_null_cells.groupBy(*column_key)
        .agg(F.min(F.struct("sheet_row", "raw_text", "kind")).alias("topmost"))
        .select(*column_key, "topmost.*")
        .select(
            *column_key,
            F.when(F.col("kind") == TEXT_CELL, first_match).alias("inferred_layout"),
        )
    )
    inferred = F.col("inferred_layout")
    allow_any_format = inferred.isNull() | (F.col("kind") == DATE_CELL)
    parsed = F.coalesce(
        *[
            F.when(allow_any_format | (inferred == fmt), date)
            for fmt, date in parsed_by_format.items()
        ]
    )
    return (
        join_on(non_null_cells, column_formats, column_key)
        .withColumns(
            {
                "parsed_date": parsed,
                "declared_date": parse_date(F.col("raw_text"), rules.date_layouts),
            }
        )
        .withColumn("differs", ~F.col("parsed_date").eqNullSafe(F.col("declared_date")))
        .drop("kind")
    )
