"""Compare each workbook upload with the previous loadable upload of the same file."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.dates import to_calendar_date
from orderlake.functions.numbers import sum_money
from orderlake.functions.text import digest
from orderlake.schemas import MONEY, ORDER_COLUMNS
from orderlake.sources.workbooks import LOADABLE

FILE_KEY = ("bucket_name", "object_key")


def row_digests(silver: DataFrame) -> DataFrame:
    """Hash the content of each workbook's Silver rows. The digests are sufficient to compare versions."""
    values = [
        *[F.col(column).cast("string") for column in ORDER_COLUMNS],
        F.to_json("extra_cells"),
    ]
    return silver.select("workbook_id", digest(*values).alias("row_digest"))


def upload_summaries(log_entries: DataFrame, silver: DataFrame) -> DataFrame:
    """Summarize each upload in a workbook log with its ``status`` and, if loadable, its row count and total cost."""
    workbook_totals = silver.groupBy("workbook_id").agg(
        F.count("*").alias("silver_rows"), sum_money("total_cost").alias("cost")
    )
    is_loadable = F.isnull("problem")
    return log_entries.join(workbook_totals, "workbook_id", "left").select(
        "workbook_id",
        *FILE_KEY,
        "uploaded_at",
        F.coalesce("problem", F.lit(LOADABLE)).alias("status"),
        F.when(is_loadable, F.zeroifnull("silver_rows")).alias("silver_rows"),
        F.when(is_loadable, F.zeroifnull("cost")).cast(MONEY).alias("cost"),
    )


def sequence_uploads(summaries: DataFrame) -> DataFrame:
    """Number all uploads of each file and add the id, row count and cost of the ``previous`` loadable upload.

    A file can be overwritten any number of times, so uploads are sorted per day and combined with the state carried
    forward from earlier days.
    """
    file_day_keys = [*FILE_KEY, "day"]
    preceding_rows = (Window.unboundedPreceding, -1)
    loadable_upload = F.when(
        F.col("status") == LOADABLE,
        F.struct("uploaded_at", "workbook_id", "silver_rows", "cost"),
    )
    prior_days_window = (
        Window.partitionBy(*FILE_KEY).orderBy("day").rowsBetween(*preceding_rows)
    )
    intraday_window = (
        Window.partitionBy(*file_day_keys)
        .orderBy("uploaded_at", "workbook_id")
        .rowsBetween(*preceding_rows)
    )
    dated_uploads = summaries.withColumn("day", to_calendar_date(F.col("uploaded_at")))
    day_start_state = dated_uploads.groupBy(*file_day_keys).agg(
        F.sum(F.count("*")).over(prior_days_window).alias("uploads"),
        F.max(F.max(loadable_upload)).over(prior_days_window).alias("loaded"),
    )
    version = F.zeroifnull("uploads") + F.count("*").over(intraday_window) + 1
    previous_upload = F.coalesce(F.max(loadable_upload).over(intraday_window), "loaded")
    versioned_uploads = dated_uploads.join(day_start_state, file_day_keys).withColumns(
        {"version": version, "previous": previous_upload}
    )
    previous_workbook_id = F.col("previous.workbook_id").alias("previous_workbook_id")
    return versioned_uploads.select(
        *summaries.columns, "version", "previous", previous_workbook_id
    )


def count_retained_rows(upload_pairs: DataFrame, digests: DataFrame) -> DataFrame:
    """Count the rows shared by each ``workbook_id`` and its ``previous_workbook_id``, omitting pairs with none."""
    previous_digests = digests.withColumnRenamed("workbook_id", "previous_workbook_id")
    retained_rows = upload_pairs.join(digests, "workbook_id").join(
        previous_digests, ["previous_workbook_id", "row_digest"]
    )
    return retained_rows.groupBy("workbook_id").agg(F.count("*").alias("rows_kept"))


def correction_log(uploads: DataFrame, retained_counts: DataFrame) -> DataFrame:
    """Compute each loadable upload's row and cost changes from ``sequence_uploads`` and ``count_retained_rows``."""
    row_count = F.col("silver_rows")
    retained_row_count = F.zeroifnull("rows_kept")
    change_exprs = {
        "rows_added": row_count - retained_row_count,
        "rows_withdrawn": F.when(
            row_count.isNotNull(),
            F.zeroifnull("previous.silver_rows") - retained_row_count,
        ),
        "cost_change": (F.col("cost") - F.zeroifnull("previous.cost")).cast(MONEY),
    }
    return (
        uploads.join(retained_counts, "workbook_id", "left")
        .withColumns(change_exprs)
        .drop("previous", "rows_kept")
    )
