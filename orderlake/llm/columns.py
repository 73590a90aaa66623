"""Column expressions and joins shared by the text operators. All run in the JVM."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with the Unicode replacement character."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inlined in an array function, it is evaluated per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def array_sum(values: Column, data_type: str = "long") -> Column:
    """Return the sum of an array's elements."""
    return F.aggregate(values, F.lit(0).cast(data_type), lambda acc, value: acc + value)


def prefix_sums(values: Column) -> Column:
    """Return an array's inclusive prefix sums. The stride doubles on each pass, for O(n log n) total work."""

    def scan_step(sums: Column, power: Column) -> Column:
        stride = F.pow(F.lit(2), power).cast("int")
        return F.transform(
            sums,
            lambda value, index: value
            + F.coalesce(F.get(sums, index - stride), F.lit(0)),
        )

    def scan(initial: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.floor(F.log2(F.size(initial) + 1))),
            initial,
            scan_step,
        )

    return bind(values, scan)


def row_key() -> Column:
    """Build a composite key of id and text hash that identifies a document even if its id is null or duplicated."""
    return F.struct(
        F.col("doc_id"), F.xxhash64(F.col("text").cast("string")).alias("text_hash")
    ).alias("row_key")


def drop_rows_by_key(documents: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the documents whose ``row_key`` is not in ``keys``, preserving all columns."""
    return (
        _pack_with_row_key(documents)
        .join(keys.select("row_key"), "row_key", "left_anti")
        .select("document.*")
    )


def keep_rows_by_key(
    documents: DataFrame, keys: DataFrame, once: bool = False
) -> DataFrame:
    """Return the documents whose ``row_key`` is in ``keys``, preserving all columns. ``once`` deduplicates by key."""
    matched = _pack_with_row_key(documents).join(
        keys.select("row_key"), "row_key", "left_semi"
    )
    return (matched.dropDuplicates(["row_key"]) if once else matched).select(
        "document.*"
    )


def _pack_with_row_key(documents: DataFrame) -> DataFrame:
    return documents.select(row_key(), F.struct("*").alias("document"))
