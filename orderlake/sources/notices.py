"""Parse S3 upload notifications and extract job state changes from the event bus."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.dates import to_utc_timestamp_ntz

UPLOAD_KEY = ("bucket_name", "object_key", "event_time")

# Notification schemas. Records are first read as JSON strings and their fields as variants, so a type mismatch
# invalidates only that value. If a JSON key is duplicated, the last value wins.
NOTICE_SCHEMA = "Records array<string>"
RECORD_SCHEMA = "eventTime variant, s3 struct<bucket: struct<name: variant>, object: struct<key: variant>>"
RECORD_FIELDS = {
    "bucket_name": "s3.bucket.name",
    "object_key": "s3.object.key",
    "event_time": "eventTime",
}

# Event bus attributes that identify a state change of the Silver job.
JOB_SOURCE = "aws.glue"
JOB_DETAIL_TYPE = "Glue Job State Change"
SILVER_JOB = "Orders-Silver-ETL"
SUCCEEDED = "SUCCEEDED"
FAILED_STATES = ("FAILED", "TIMEOUT", "STOPPED")

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_ISO_TIMESTAMP_PATTERN = r"\A(\d{4})-?(\d\d)-?(\d\d)T(\d\d):?(\d\d)(?::?(\d\d(?:[.,]\d+)?))?(Z|[+-]\d\d(?::?\d\d)?)?\z"


def parse_notice_records(notices_df: DataFrame) -> DataFrame:
    """Explode notifications into one row per record, keeping one row for each notification without records.

    For invalid rows, ``problem`` holds the error code and ``evidence`` holds the raw record or payload. Where
    ``problem`` is null, all ``UPLOAD_KEY`` columns are non-null.
    """
    # Wrap the payload in an array so that trailing text after the message is also a parse error.
    wrapped_payload = F.concat(F.lit("["), F.col("payload"), F.lit("]"))
    is_json = F.size(
        F.from_json(wrapped_payload, "array<string>", _STRICT_JSON_OPTIONS)
    ).eqNullSafe(1)
    records = F.when(
        F.col("is_json"),
        F.from_json("payload", NOTICE_SCHEMA, _STRICT_JSON_OPTIONS)["Records"],
    )
    string_fields = {
        name: _as_text(F.col(f"fields.{path}")) for name, path in RECORD_FIELDS.items()
    }
    error_code = (
        F.when(~F.col("is_json"), "not_json")
        .when(F.col("record_index").isNull(), "no_records")
        .when(F.col("bucket_name").isNull(), "bad_bucket")
        .when(F.col("object_key").isNull(), "bad_key")
        .when(F.col("event_time").isNull(), "bad_time")
    )
    return (
        notices_df.withColumn("is_json", is_json)
        .select("*", F.posexplode_outer(records).alias("record_index", "record"))
        .withColumn(
            "fields", F.from_json("record", RECORD_SCHEMA, _STRICT_JSON_OPTIONS)
        )
        .withColumns(string_fields)
        .withColumns(
            {
                "object_key": _url_decode(F.col("object_key")),
                "event_time": _parse_utc_timestamp(F.col("event_time")),
            }
        )
        .withColumn("problem", error_code)
        .withColumn(
            "evidence",
            F.when(F.col("problem").isNotNull(), F.coalesce("record", "payload")),
        )
        .select(
            "notice_id",
            "received_at",
            "record_index",
            *UPLOAD_KEY,
            "problem",
            "evidence",
        )
    )


def _as_text(value: Column) -> Column:
    """Cast a variant to string if it holds a non-empty JSON string; otherwise return null."""
    return F.when(
        F.schema_of_variant(value) == "STRING",
        F.nullif(value.cast("string"), F.lit("")),
    )


def _url_decode(key: Column) -> Column:
    """URL-decode a key. Return null for malformed escapes or invalid UTF-8, which would silently decode to U+FFFD."""
    has_invalid_escape = key.rlike(r"%(?!\p{XDigit}{2})")
    has_invalid_utf8 = F.try_url_decode(
        F.regexp_replace(key, "(?i)%EF%BF%BD|\ufffd", "_")
    ).contains("\ufffd")
    return F.when(~has_invalid_escape & ~has_invalid_utf8, F.try_url_decode(key))


def _parse_utc_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, with or without separators, to UTC. Assume UTC if it has no offset."""
    prefix = F.when(
        text.rlike(_ISO_TIMESTAMP_PATTERN),
        F.regexp_replace(text, _ISO_TIMESTAMP_PATTERN, "$1-$2-$3T$4:$5:"),
    )
    seconds, offset = (
        F.nullif(F.regexp_extract(text, _ISO_TIMESTAMP_PATTERN, group), F.lit(""))
        for group in (6, 7)
    )
    iso_text = F.concat(
        prefix,
        F.coalesce(F.translate(seconds, ",", "."), F.lit("00")),
        F.coalesce(offset, F.lit("Z")),
    )
    return to_utc_timestamp_ntz(iso_text.try_cast("timestamp_ltz"))


def job_state_changes(events_df: DataFrame, job_name: str = SILVER_JOB) -> DataFrame:
    """Return the flattened state change events of one job. The event source and job name must match exactly."""
    is_job_state_change = (
        (F.col("event_source") == JOB_SOURCE)
        & (F.col("detail_type") == JOB_DETAIL_TYPE)
        & (F.col("detail.job_name") == job_name)
    )
    return events_df.filter(is_job_state_change).select(
        "event_id",
        "event_time",
        "detail.run_id",
        "detail.run_state",
        "detail.bucket_name",
        "detail.object_key",
    )
