"""Maintain a log of the changes each upload made to its file, handling versions that arrive out of order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.jobs.silver import BY_WORKBOOK
from orderlake.operators.checkpoints import Stage
from orderlake.operators.joins import union_all
from orderlake.plans.corrections import (
    FILE_KEY,
    correction_log,
    sequence_uploads,
    row_digests,
    count_retained_rows,
    upload_summaries,
)
from orderlake.sources.lake import Draft
from orderlake.sources.layout import layout_by_key

CORRECTION_LOG = "workbook_corrections"
ROW_DIGESTS = "workbook_row_digests"

_PAIR_KEY = ["workbook_id", "previous_workbook_id"]


def log_corrections(
    draft: Draft, entries: DataFrame, silver: DataFrame, stage: Stage
) -> None:
    """Add a batch's uploads to the correction log and recompute the version numbers of the affected files.

    Rows are diffed only for uploads with a new predecessor: new uploads and any that directly follow a late arrival.
    """
    draft.append_unseen(ROW_DIGESTS, row_digests(silver), BY_WORKBOOK, ["workbook_id"])
    summaries = upload_summaries(entries, silver)
    existing_log = (
        draft.read(CORRECTION_LOG, only=entries.select(*FILE_KEY))
        if draft.has(CORRECTION_LOG)
        else None
    )
    if existing_log is not None:
        summaries = summaries.union(existing_log.select(*summaries.columns)).distinct()
    versions = stage(sequence_uploads(summaries))
    pairs = versions.select(*_PAIR_KEY).dropna()
    reused_counts = []
    if existing_log is not None:
        unchanged = existing_log.join(pairs, _PAIR_KEY, "left_semi")
        reused_counts = [
            unchanged.select(
                "workbook_id",
                (F.col("silver_rows") - F.col("rows_added")).alias("rows_kept"),
            )
        ]
        pairs = pairs.join(existing_log, _PAIR_KEY, "left_anti")
    digests = draft.read(
        ROW_DIGESTS,
        only=pairs.select(F.explode(F.array(*_PAIR_KEY)).alias("workbook_id")),
    )
    updated_log = correction_log(
        versions, union_all([count_retained_rows(pairs, digests), *reused_counts])
    )
    draft.replace_groups(
        {CORRECTION_LOG: updated_log}, versions, layout_by_key(*FILE_KEY)
    )
