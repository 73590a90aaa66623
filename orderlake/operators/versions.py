"""Select the latest version of each key by aggregation, which avoids sorting a key's rows in a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.operators.joins import join_on


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    version_columns: Sequence[str],
    value_columns: Sequence[str] = (),
) -> DataFrame:
    """Return each key's latest version and its ``value_columns``. Versions compare column by column; null is oldest."""
    return (
        df.groupBy(*keys)
        .agg(F.max(F.struct(*version_columns, *value_columns)).alias("_newest"))
        .select(*keys, "_newest.*")
    )


def drop_superseded(
    incoming: DataFrame,
    existing: DataFrame,
    keys: Sequence[str],
    version_columns: Sequence[str],
    keep_ties: bool = False,
) -> DataFrame:
    """Return the incoming rows that have a new key or are newer than every existing version of their key.

    With ``keep_ties``, also keep rows whose version equals the latest existing version.
    """
    latest_versions = existing.groupBy(*keys).agg(
        F.max(F.struct(*version_columns)).alias("_stored")
    )
    incoming_version = F.struct(*version_columns)
    existing_version = F.col("_stored")
    should_replace = (
        incoming_version >= existing_version
        if keep_ties
        else incoming_version > existing_version
    )
    return (
        join_on(incoming, latest_versions, keys, "left")
        .filter(existing_version.isNull() | should_replace)
        .drop("_stored")
    )
