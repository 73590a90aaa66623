"""Compare every query that has a SQL equivalent against DuckDB on sample, messy and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from orderlake.queries import statements
from orderlake.queries.catalog import QUERIES
from orderlake.queries.inputs import RAW_SCHEMAS
from orderlake.schemas import LINEAGE_COLUMNS
from tests.messy import generate_messy_tables
from tests.support import (
    assert_same_rows,
    write_raw_file,
    collect_dicts,
    run_duckdb_statement,
)

QUERIES_WITH_SQL = sorted(statements.names() & set(QUERIES))
QUERIES_WITH_SQL_EXCLUDING_LINEAGE = {
    "silver_orders": "silver_rows",
    "silver_orders_literal": "legacy_silver_rows",
    "silver_upsert": "merged_silver_rows",
    "stream_silver_append": "update_silver_rows",
}


@pytest.fixture(scope="module", params=["sample", "messy", "empty"])
def data_dir(request, data_root, tmp_path_factory):
    if request.param == "sample":
        return data_root / "sf0.01"
    directory = tmp_path_factory.mktemp(request.param)
    tables = (
        generate_messy_tables(seed=1)
        if request.param == "messy"
        else dict.fromkeys(RAW_SCHEMAS, [])
    )
    for table, rows in tables.items():
        write_raw_file(directory, table, rows)
    return directory


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Yield a future per selected query. Queries run concurrently because small ones leave most cores idle."""

    def run_query(name: str) -> list[dict]:
        return collect_dicts(QUERIES[name](spark, str(data_dir)))

    selected_queries = [
        test.callspec.params["name"]
        for test in request.session.items
        if test.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        name: pool.submit(run_query, name) for name in dict.fromkeys(selected_queries)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(results, data_dir, name):
    assert_same_rows(results[name].result(), run_duckdb_statement(data_dir, name))


@pytest.mark.parametrize("name", QUERIES_WITH_SQL_EXCLUDING_LINEAGE)
def test_silver_matches_reference_sql_and_has_lineage(results, data_dir, name):
    rows = results[name].result()
    lineage_values = [row.pop(column) for row in rows for column in LINEAGE_COLUMNS]
    assert None not in lineage_values
    assert_same_rows(
        rows, run_duckdb_statement(data_dir, QUERIES_WITH_SQL_EXCLUDING_LINEAGE[name])
    )
