import duckdb
import pytest

from orderlake.llm.corpus import TOKENIZER
from orderlake.llm.tokenizing import Vocabulary


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.load(TOKENIZER)


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return data_root / "sf0.01"


@pytest.fixture(scope="session")
def sample_sql(sample_dir):
    """Return a function that runs a DuckDB query against the sample documents and pages tables."""

    def run_query(query: str) -> list[dict]:
        with duckdb.connect() as connection:
            for table in ("documents", "pages"):
                connection.read_parquet(
                    str(sample_dir / f"{table}.parquet")
                ).create_view(table)
            result = connection.sql(query)
            return [dict(zip(result.columns, row)) for row in result.fetchall()]

    return run_query
