"""Column-pruned Silver for reports that run directly on Bronze and need only a few string columns.

Deduplication uses every column, but most only need to be compared. Not cleaning them or carrying their full values
halves the work and cuts the shuffle size to a third. The cleaning rules are the same as in ``plans.silver``.
"""

from collections.abc import Collection
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.text import (
    comparison_key,
    get_comparison_key,
    digest,
    standardize,
)
from orderlake.functions.tuning import on_columns
from orderlake.operators.gates import require_columns
from orderlake.operators.parallel import deal_out
from orderlake.plans.silver import add_measures, apply_rules, flag_orders
from orderlake.rules import STANDARD_RULES, Rulebook
from orderlake.schemas import (
    BRONZE,
    DATE_COLUMNS,
    ORDER_COLUMNS,
    RULE_COLUMNS,
    TEXT,
    TEXT_COLUMNS,
)

STRING_COLUMNS = tuple(
    field.name
    for field in BRONZE
    if field.dataType == TEXT and field.name not in DATE_COLUMNS
)


def narrow_silver(
    bronze: DataFrame,
    string_columns: Collection[str] = (),
    rules: Rulebook = STANDARD_RULES,
) -> DataFrame:
    """Return the rows of ``build_silver`` without lineage, keeping only the id and text columns in ``string_columns``.

    Dates, numbers, flags and measures are all kept. ``copies`` counts the Bronze rows deduplicated into each row.
    """
    flagged_orders = flag_orders(
        comparable_orders(bronze, {*string_columns, "inspection_status"}, rules), rules
    )
    return add_measures(
        deduplicate_with_counts(
            flagged_orders, string_columns, (*RULE_COLUMNS, "has_quality_issue")
        )
    )


def comparable_orders(
    bronze: DataFrame,
    columns_to_standardize: Collection[str] = (),
    rules: Rulebook = STANDARD_RULES,
) -> DataFrame:
    """Clean like ``standardize_orders``, but use comparison keys for text columns not in ``columns_to_standardize``.

    Keys are equal, null or empty if and only if the cleaned values are.
    """
    require_columns(bronze, ORDER_COLUMNS, "Bronze")
    comparison_key_columns = [
        column for column in TEXT_COLUMNS if column not in columns_to_standardize
    ]

    def encode_value(column: str, value: str | int) -> str | int:
        return get_comparison_key(value) if column in comparison_key_columns else value

    spellings = {
        column: {
            encode_value(column, variant): encode_value(column, canonical)
            for variant, canonical in replacements.items()
        }
        for column, replacements in rules.spellings.items()
    }
    defaults = {
        column: encode_value(column, value) for column, value in rules.defaults.items()
    }
    text_exprs = {
        column: on_columns(
            comparison_key if column in comparison_key_columns else standardize, column
        )
        for column in TEXT_COLUMNS
    }
    return apply_rules(
        bronze.withColumns(text_exprs),
        replace(rules, spellings=spellings, defaults=defaults),
    )


def deduplicate_with_counts(
    orders: DataFrame,
    string_columns: Collection[str] = (),
    derived: Collection[str] = (),
) -> DataFrame:
    """Deduplicate rows, count occurrences in ``copies``, and drop the id and text columns not in ``string_columns``.

    The dropped columns are shuffled as a single digest. ``derived`` columns are flags or masks excluded from the
    deduplication key so that Spark can prune the unused ones. Each takes its maximum value across the duplicates.
    """
    hashed_columns = [
        column for column in STRING_COLUMNS if column not in string_columns
    ]
    key_columns = [
        column for column in orders.columns if column not in (*hashed_columns, *derived)
    ]
    return (
        deal_out(
            orders.withColumn("_rest", on_columns(digest, *hashed_columns)),
            [*key_columns, "_rest"],
        )
        .groupBy(*key_columns, "_rest")
        .agg(
            F.count("*").alias("copies"),
            *[F.max(column).alias(column) for column in derived]
        )
        .drop("_rest")
    )
