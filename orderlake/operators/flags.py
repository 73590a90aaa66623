"""Row-level validation. Flags annotate rows and never remove them."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.tuning import on_columns


def flag_rows(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Add one non-null boolean column per rule. A rule that evaluates to null yields false."""
    default = F.lit(False)
    return df.withColumns(
        {name: F.coalesce(rule, default) for name, rule in rules.items()}
    )


def any_flag(df: DataFrame, flags: Iterable[str], output_col: str) -> DataFrame:
    """Add ``output_col``, which is true where any of ``flags`` is true."""
    return df.withColumn(output_col, on_columns(_any_of, *flags))


def _any_of(*flags: Column) -> Column:
    return reduce(or_, flags)
