"""Read Excel workbooks into typed Bronze rows.

Executors unzip each file into blocks of cell text. Header validation, column alignment, null handling and numeric
casting are Spark expressions over those blocks. Files are not splittable, so the scan is parallelized across files,
and each task holds the bytes and shared strings of one file at a time.
"""

from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderlake.functions.dates import to_utc_timestamp_ntz
from orderlake.functions.numbers import parse_count, parse_price
from orderlake.functions.text import header_name
from orderlake.functions.tuning import built_once
from orderlake.schemas import BRONZE, COUNT, ORDER_COLUMNS, PRICE, WORKBOOK_FILES
from orderlake.sources import files, xlsx
from orderlake.sources.folders import list_files, read_files
from orderlake.sources.tables import read_with_schema

cloudpickle.register_pickle_by_value(xlsx)

# Strings treated as null when they match the entire cell value.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

LOADABLE = "loadable"
WORKBOOK_SUFFIX = ".xlsx"

# Keep blocks small because Spark reads staged blocks back in batches of several thousand.
_BLOCK_ROWS = 128
_BLOCK_FIELDS = (
    "error string, raw_headers array<string>, "
    "rows array<struct<sheet_row: bigint, cells: array<string>, kinds: string>>"
)
# Decoded blocks are buffered up to this size until the whole file is validated. Larger files are decoded twice.
HELD_BYTES = 64 << 20


def is_upload_table(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a Parquet table of uploads rather than .xlsx files. Raises if it does not exist."""
    if not files.exists(spark, path):
        raise FileNotFoundError(f"{path} does not exist")
    for file_path in files.iter_files(spark, path):
        if file_path.lower().endswith(WORKBOOK_SUFFIX):
            return False
        if (
            file_path.endswith(".parquet")
            and "file_bytes" in spark.read.parquet(file_path).columns
        ):
            return True
    return path.rstrip("/").endswith(".parquet")


def read_workbook_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per upload from a Parquet table, a single .xlsx file or a directory tree of .xlsx files.

    A directory with no workbooks is treated as a user error and raises ``FileNotFoundError``.
    """
    if is_upload_table(spark, path):
        return read_with_schema(spark, path, WORKBOOK_FILES)
    listing = list_landed_workbooks(spark, path)
    if listing.isEmpty():
        raise FileNotFoundError(f"{path} holds no {WORKBOOK_SUFFIX} file")
    return with_file_bytes(listing)


def list_landed_workbooks(spark: SparkSession, landing: str) -> DataFrame:
    """List upload metadata, plus ``path``, ``modified_ns`` and ``length``, for the .xlsx files under ``landing``.

    The workbook ID is a hash of the path, so a corrected file replaces the earlier version. Each subdirectory of
    ``landing`` is a bucket; top-level files belong to the ``default`` bucket.
    """
    landing = files.qualify_path(spark, landing)
    rel_path = F.substr("path", F.lit(len(landing) + 2))
    bucket = F.substring_index(rel_path, "/", 1)
    key = F.regexp_replace(rel_path, r"\A[^/]*/", "")
    return list_files(spark, landing, WORKBOOK_SUFFIX).select(
        F.xxhash64("path").alias("workbook_id"),
        F.when(rel_path.contains("/"), bucket)
        .otherwise("default")
        .alias("bucket_name"),
        F.when(rel_path != "", key)
        .otherwise(F.substring_index("path", "/", -1))
        .alias("object_key"),
        to_utc_timestamp_ntz(F.timestamp_micros(F.expr("modified_ns div 1000"))).alias(
            "uploaded_at"
        ),
        "*",
    )


def with_file_bytes(listing: DataFrame) -> DataFrame:
    """Load the file contents for the output of ``list_landed_workbooks`` and return complete upload rows."""
    metadata = listing.select(*WORKBOOK_FILES.names[:-1], "path")
    return read_files(metadata).withColumnRenamed("content", "file_bytes").drop("path")


def decode_workbooks(uploads: DataFrame) -> DataFrame:
    """Decode the first sheet of each upload into row blocks. Every file yields at least one block, even if corrupt.

    Each block has the upload's columns except ``file_bytes``, the file's ``status``, ``error``, ``raw_headers``,
    ``headers``, ``missing_columns`` and ``extra_columns``, and its own ``rows``.
    """
    required_columns = _order_columns()
    non_null_headers = F.array_compact("headers")
    return (
        _parse_xlsx_files(uploads)
        .withColumn(
            "headers",
            F.transform(
                "raw_headers", lambda header: F.nullif(header_name(header), F.lit(""))
            ),
        )
        .withColumns(
            {
                "missing_columns": F.sort_array(
                    F.array_except(required_columns, non_null_headers)
                ),
                "extra_columns": F.sort_array(
                    F.array_except(non_null_headers, required_columns)
                ),
            }
        )
        .withColumn(
            "status",
            F.when(F.col("error").isNotNull(), "unreadable")
            .when(
                F.size(F.array_distinct(non_null_headers)) < F.size(non_null_headers),
                "duplicate_header",
            )
            .when(F.size("missing_columns") > 0, "missing_columns")
            .otherwise(LOADABLE),
        )
    )


def _parse_xlsx_files(uploads: DataFrame) -> DataFrame:
    """Parse workbooks in Python. Helpers are nested so they are pickled by value and executors need no install."""
    schema = StructType(
        [*uploads.drop("file_bytes").schema, *StructType.fromDDL(_BLOCK_FIELDS)]
    )
    arrow_schema = to_arrow_schema(schema)
    blank_cell = (None, xlsx.TEXT_CELL)

    def iter_blocks(content: bytes) -> Iterator[dict]:
        """Yield row blocks from the first sheet, dropping columns without a header."""
        columns, headers, rows = [], [], []
        for row_number, cells in xlsx.read_first_sheet(content):
            if row_number == 1:
                columns = sorted(cells)
                headers = [cells[column][0] for column in columns]
            elif cells and headers:
                texts, kinds = zip(
                    *[cells.get(column, blank_cell) for column in columns]
                )
                rows.append((row_number, texts, "".join(kinds)))
            if len(rows) == _BLOCK_ROWS:
                yield {"raw_headers": headers, "rows": rows}
                rows = []
        yield {"raw_headers": headers, "rows": rows}

    def decode_upload(upload: dict) -> Iterable[pa.RecordBatch]:
        content = upload.pop("file_bytes")
        buffer = []
        total_bytes = 0

        def to_record_batch(block: dict) -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([{**upload, **block}], arrow_schema)

        try:
            for batch in map(to_record_batch, iter_blocks(content)):
                if (
                    total_bytes := total_bytes + batch.get_total_buffer_size()
                ) <= HELD_BYTES:
                    buffer.append(batch)
        except MemoryError:
            raise
        except Exception as error:
            # A corrupt file can raise almost any exception from zipfile, zlib or the XML parser.
            return [to_record_batch({"error": f"{type(error).__name__}: {error}"})]
        return (
            buffer
            if total_bytes <= HELD_BYTES
            else map(to_record_batch, iter_blocks(content))
        )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index in range(batch.num_rows):
                yield from decode_upload(batch.slice(index, 1).to_pylist()[0])

    return uploads.mapInArrow(decode_batches, schema)


def _has_value(cell: Column) -> Column:
    return ~cell.isin(*MISSING_MARKERS)


@built_once
def _order_columns() -> Column:
    return F.lit(list(ORDER_COLUMNS))


@built_once
def _data_rows() -> Column:
    """Return a block's rows that have a value in at least one named column, or null if the file is not loadable."""

    def has_data(row: Column) -> Column:
        populated = F.zip_with(
            "headers",
            row["cells"],
            lambda header, cell: header.isNotNull() & _has_value(cell),
        )
        return F.array_contains(populated, True)

    return F.when(F.col("status") == LOADABLE, F.filter("rows", has_data))


def intake_report(
    blocks: DataFrame, passthrough_columns: Sequence[str] = ("workbook_id",)
) -> DataFrame:
    """Return one row per file with its load status, missing and extra columns, and data row count."""
    return blocks.groupBy(
        *passthrough_columns, "status", "missing_columns", "extra_columns"
    ).agg(F.sum(F.array_size(_data_rows())).alias("data_rows"))


def sheet_cells(
    blocks: DataFrame, passthrough_columns: Sequence[str] = ("workbook_id",)
) -> DataFrame:
    """Return the data rows of loadable files as strings, aligned by header. ``<column>_kind`` holds the cell type."""

    def header_position(name: Column) -> Column:
        return F.array_position("headers", name).cast("int")

    position_columns = {
        "positions": F.transform(_order_columns(), header_position),
        "extra_positions": F.transform("extra_columns", header_position),
    }
    value_exprs = [
        f"try_element_at(cells, positions[{index}]) AS {name}"
        for index, name in enumerate(ORDER_COLUMNS)
    ]
    kind_exprs = [
        f"substring(kinds, positions[{index}], 1) AS {name}_kind"
        for index, name in enumerate(ORDER_COLUMNS)
    ]
    extras_expr = "zip_with(extra_columns, extra_positions, (name, at) -> concat(name, '=', try_element_at(cells, at)))"
    return (
        blocks.withColumns({**position_columns, "rows": _data_rows()})
        .select(
            *passthrough_columns,
            *position_columns,
            "extra_columns",
            F.inline_outer("rows"),
        )
        .where(F.isnotnull("sheet_row"))
        .withColumn(
            "cells", F.transform("cells", lambda text: F.when(_has_value(text), text))
        )
        .selectExpr(
            *passthrough_columns,
            "sheet_row",
            *value_exprs,
            *kind_exprs,
            f"sort_array(array_compact({extras_expr})) AS extra_cells",
        )
    )


def bronze_rows(
    blocks: DataFrame, passthrough_columns: Sequence[str] = ("workbook_id",)
) -> DataFrame:
    """Return the data rows of loadable files in the Bronze schema, with ``sheet_row`` and ``extra_cells``."""
    typed_rows = sheet_cells(blocks, passthrough_columns).withColumns(
        _parse_numeric_columns()
    )
    return typed_rows.select(
        *passthrough_columns, "sheet_row", *ORDER_COLUMNS, "extra_cells"
    )


@built_once
def _parse_numeric_columns() -> dict[str, Column]:
    parsers = {COUNT: parse_count, PRICE: parse_price}
    return {
        field.name: parsers[field.dataType](
            F.col(field.name), F.col(f"{field.name}_kind") == xlsx.NUMBER_CELL
        )
        for field in BRONZE
        if field.dataType in parsers
    }
