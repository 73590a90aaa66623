"""Helpers for building small test tables and comparing results."""

import itertools
import math
import os
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderlake.queries import statements
from orderlake.queries.inputs import RAW_SCHEMAS
from orderlake.schemas import BRONZE
from orderlake.sources.lake import Draft

# A synthetic order line that passes every data quality rule.
VALID_ORDER_LINE = {
    "order_id": "PO1",
    "order_date": "2024-01-05",
    "expected_delivery": "2024-01-10",
    "actual_delivery": "2024-01-09",
    "supplier_id": "S1",
    "supplier_name": "Acme Tools",
    "supplier_country": "India",
    "product_id": "P1",
    "product_name": "Bolt",
    "category": "Hardware",
    "warehouse_id": "W1",
    "warehouse_city": "Pune",
    "quantity_ordered": 10,
    "quantity_received": 10,
    "unit_cost": Decimal(2),
    "shipping_cost": Decimal(5),
    "defect_count": 0,
    "carrier": "Swift Haul",
    "transport_mode": "Road",
    "order_status": "Delivered",
    "payment_terms": "Net 30",
    "buyer_name": "A Buyer",
    "priority": "Low",
    "inspection_status": "Passed",
    "remarks": "Fine",
}


def make_order_line(**overrides) -> dict:
    """Return a copy of ``VALID_ORDER_LINE`` with overrides applied. Prices may be given as plain numbers."""
    row = {**VALID_ORDER_LINE, **overrides}
    prices = {
        name: Decimal(str(row[name]))
        for name in ("unit_cost", "shipping_cost")
        if row[name] is not None
    }
    return {**row, **prices}


def make_sheet_rows(
    upload_id: int, uploaded_at: str, *lines: Mapping, first_row: int = 2
) -> list[dict]:
    """Build the rows of one update sheet, adding upload metadata and row numbers."""
    upload_metadata = {
        "upload_id": upload_id,
        "uploaded_at": datetime.fromisoformat(uploaded_at),
    }
    return [
        {**upload_metadata, "sheet_row": row_number, **line}
        for row_number, line in enumerate(lines, first_row)
    ]


def create_df(
    spark: SparkSession,
    rows: Iterable[Mapping | Sequence],
    schema: StructType | str = BRONZE,
) -> DataFrame:
    """Create a DataFrame from dictionaries or tuples."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_create_arrow_table(rows, schema), schema)


def _create_arrow_table(
    rows: Iterable[Mapping | Sequence], schema: StructType
) -> pa.Table:
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def write_raw_file(
    data_dir: Path, table: str, rows: Iterable[Mapping | Sequence], days_old: int = 0
) -> str:
    """Append a Parquet file, backdated by ``days_old`` days, to a raw table and return the table's path."""
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    temp_file = table_dir / f".{uuid.uuid4().hex}"
    pq.write_table(_create_arrow_table(rows, RAW_SCHEMAS[table]), temp_file)
    backdate_file(temp_file, days_old)
    temp_file.rename(table_dir / f"{uuid.uuid4().hex}.parquet")
    return str(table_dir)


def backdate_file(path: Path, days: int) -> None:
    """Move a file's modification time back by the given number of days."""
    os.utime(path, (path.stat().st_mtime - days * 86_400,) * 2)


def read_rows(data_dir: Path, table: str) -> list[dict]:
    """Read a raw table as a list of dictionaries."""
    return pq.read_table(data_dir / f"{table}.parquet").to_pylist()


def run_duckdb_statement(data_dir: Path, name: str) -> list[dict]:
    """Run one of the library's SQL statements in DuckDB and return its rows. Missing tables are treated as empty."""
    with duckdb.connect() as connection:
        for table, schema in RAW_SCHEMAS.items():
            path = data_dir / f"{table}.parquet"
            connection.register(
                table,
                (
                    pq.read_table(path)
                    if path.exists()
                    else _create_arrow_table([], schema)
                ),
            )
        result = connection.sql(statements.build_sql(name))
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect the rows of a DataFrame as dictionaries."""
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls last."""
    return sorted(
        (
            tuple(row.values())
            for row in collect_dicts(df.select(*columns) if columns else df)
        ),
        key=_nulls_last_key,
    )


def _nulls_last_key(values: Sequence) -> tuple:
    return tuple((value is None, value if value is not None else 0) for value in values)


def assert_same_rows(
    actual: DataFrame | Sequence[Mapping],
    expected: DataFrame | Sequence[Mapping],
    tolerance: float = 1e-14,
) -> None:
    """Assert that rows and column order match, ignoring row order. Floats are compared within a tolerance."""
    actual, expected = (
        collect_dicts(rows) if isinstance(rows, DataFrame) else rows
        for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    if not expected:
        return
    assert list(actual[0]) == list(expected[0])
    float_columns = {
        name
        for row in expected
        for name, value in row.items()
        if isinstance(value, float)
    }
    columns = sorted(expected[0], key=lambda name: name in float_columns)
    sorted_rows = [
        sorted(rows, key=lambda row: _nulls_last_key([row[name] for name in columns]))
        for rows in (actual, expected)
    ]
    for actual_row, expected_row in zip(*sorted_rows):
        pairs = {name: (actual_row[name], expected_row[name]) for name in columns}
        mismatches = {
            name: pair
            for name, pair in pairs.items()
            if not _values_match(*pair, tolerance)
        }
        assert not mismatches, f"{mismatches} in {actual_row}"


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-12, abs_tol=tolerance)
    return type(actual) is type(expected) and actual == expected


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in changed}
    try:
        for name, value in changed.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def stop_before_publishing(skip: int = 0) -> Iterator[None]:
    """Allow ``skip`` publishes, inject a failure just before the next, and assert that the block raises it."""
    original_publish = Draft.publish
    attempts = itertools.count()

    def publish_or_fail(draft: Draft, *args) -> None:
        if next(attempts) >= skip:
            raise RuntimeError("stopped by the test")
        original_publish(draft, *args)

    with mock.patch.object(Draft, "publish", publish_or_fail), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


@contextmanager
def stop_after_publishing() -> Iterator[None]:
    """Inject a failure between publishing and Spark's micro-batch commit, and assert that the block raises it."""
    original_publish = Draft.publish

    def publish_then_fail(draft: Draft, *args) -> None:
        original_publish(draft, *args)
        raise RuntimeError("stopped by the test")

    with mock.patch.object(Draft, "publish", publish_then_fail), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


def edit_distance(left: str, right: str, limit: int = 3) -> int:
    """Return the Levenshtein distance between two strings, capped at ``limit``."""
    prefix_length = len(os.path.commonprefix([left, right]))
    left = left[prefix_length:]
    right = right[prefix_length:]
    if not limit or not left or not right:
        return min(limit, len(left) + len(right))
    suffix_pairs = ((left[1:], right), (left, right[1:]), (left[1:], right[1:]))
    return 1 + min(edit_distance(*pair, limit - 1) for pair in suffix_pairs)
