"""Small test corpora. All words, insults and PII in this directory are synthetic."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

# Column names the operators use internally. Input columns with these names must be ignored.
CONFLICTING_COLUMNS = "row_key document words score spans n_tokens rate host draw set_id digest toxic".split()


def generate_text(
    seed: int, num_words: int = 60, alphabet: str = "abcdefghijklmnop"
) -> str:
    """Generate sentences of random words from the given seed."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(alphabet, k=rng.randint(3, 7))) for _ in range(num_words)
    ]
    return " ".join(
        word + "." * (i % 10 == 9 or i == num_words - 1) for i, word in enumerate(words)
    )


# Exclude vowels, otherwise this many random words would contain the stems of real insults.
LONG_TEXT = generate_text(-1, 60_000, "bcdfgjkmpqvwxz")
# Covers null and duplicate IDs, a duplicate row, and null, empty, blank, short, non-ASCII and very long texts.
EDGE_CASE_ROWS = [
    (5, None),
    (3, ""),
    (4, " \t\r\n\x0b\x0c"),
    (-9, "One"),
    (None, generate_text(101)),
    (None, None),
    (7, generate_text(102)),
    (7, generate_text(102)),
    (7, generate_text(103)),
    (2**62, "ÉTÉ e\u0301te\u0301\u00a0中文 👍🏽 <|endoftext|> it's\x00\x1c\u2028 ΟΔΟΣ"),
    (1, LONG_TEXT),
]


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns that collide with internal column names and must not affect results."""
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("clash")))


def create_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame from rows that may omit trailing columns."""
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    return add_conflicting_columns(create_df(spark, rows, schema).coalesce(2))


def create_pages_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a pages DataFrame from rows that may omit trailing columns."""
    return add_conflicting_columns(
        create_df(
            spark, rows, "page_id long, url string, html string, text string"
        ).coalesce(2)
    )


def write_tables(folder: Path, **tables: DataFrame) -> str:
    """Write each table to a Parquet file in `folder` and return the folder path."""
    for name, df in tables.items():
        pq.write_table(df.toArrow(), folder / f"{name}.parquet")
    return str(folder)


def sort_nulls_last(rows: Iterable[tuple]) -> list[tuple]:
    """Return the rows in ascending order with nulls last."""
    return sorted(
        rows,
        key=lambda row: [
            (value is None, 0 if value is None else value) for value in row
        ],
    )
