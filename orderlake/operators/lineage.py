"""Lineage columns that identify the ETL run that wrote each row."""

import uuid
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.schemas import TIMESTAMP


@dataclass(frozen=True)
class Run:
    """Metadata for one job run: a batch UUID and a UTC timestamp, both set before any task starts."""

    batch_id: str = field(default_factory=lambda: str(uuid.uuid4()))
    processed_at: datetime = field(
        default_factory=lambda: datetime.now(timezone.utc).replace(tzinfo=None)
    )


def stamp_lineage(
    frame: DataFrame, run: Run | None = None, per: str | None = None
) -> DataFrame:
    """Add ``etl_batch_id`` and ``etl_processed_timestamp``.

    If ``per`` is given, each value of that column is a separate batch with its own UUID. The UUID is a hash of the
    run's batch ID and the value, so it is stable across task retries.
    """
    run = run or Run()
    batch_id = F.lit(run.batch_id)
    if per is not None:
        digest = F.md5(F.concat(batch_id, F.col(per).cast("string")))
        batch_id = F.regexp_replace(
            digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-4$3-8$4-$5"
        )
    processed_at = F.lit(run.processed_at.isoformat()).cast(TIMESTAMP)
    return frame.withColumns(
        {"etl_batch_id": batch_id, "etl_processed_timestamp": processed_at}
    )
