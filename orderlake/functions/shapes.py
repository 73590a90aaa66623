"""Helpers for aliasing, exploding and unpivoting columns."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key, for use in ``select`` and ``agg``."""
    return [column.alias(name) for name, column in columns.items()]


def explode_rows(rows: Iterable[Mapping[str, Column]]) -> Column:
    """Explode each input row into one row per mapping, in a ``select``. Mappings must have the same keys and types.

    This computes several groupings with a single scan and aggregation.
    """
    return F.inline(F.array(*[F.struct(*alias_columns(row)) for row in rows]))


def unpivot_columns(columns: Iterable[str], name_col: str, value_col: str) -> Column:
    """Unpivot to one row per column, with its name in ``name_col`` and its value as a string in ``value_col``."""
    return explode_rows(
        {name_col: F.lit(column), value_col: F.col(column).cast("string")}
        for column in columns
    )


def grouping_set_label(columns: Iterable[str]) -> Column:
    """Label each row of a cube over ``columns`` with its comma-separated grouping columns, or ``all`` if none."""
    label = F.concat_ws(
        ",", *[F.when(F.grouping(column) == 0, column) for column in columns]
    )
    return F.when(label == "", "all").otherwise(label)
