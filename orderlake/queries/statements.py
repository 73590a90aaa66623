"""Independent DuckDB SQL reference implementations over the raw tables, used by the tests to verify the queries.

Each statement is a file in ``sql/``. It can read other statements as tables by declaring them in a ``-- uses:`` line.
"""

import re
from importlib import resources

_SQL_DIR = resources.files(__package__) / "sql"


def names() -> set[str]:
    """Return the names of all SQL statements."""
    return {
        file.name.removesuffix(".sql")
        for file in _SQL_DIR.iterdir()
        if file.name.endswith(".sql")
    }


def build_sql(name: str) -> str:
    """Build a self-contained query with the named statement and its transitive dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = (_SQL_DIR / f"{cte_name}.sql").read_text(encoding="utf-8")
        for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
