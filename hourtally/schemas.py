"""Schemas, column orders and defaults shared by every step."""

from __future__ import annotations

from pyspark.sql import types as T

# The six keys of one event object, in declared order.
EVENT_FIELDS = ("a_unique_identifier", "another_id", "event_type", "occurred_at", "source", "raw")

# Partition columns of the lake, in directory order (day / hour / origin).
LAKE_PARTITIONS = ("occurred_at_date_utc", "occurred_at_hour_utc", "event_origin")

LAKE_SCHEMA = T.StructType(
    [
        T.StructField("a_unique_identifier", T.IntegerType()),
        T.StructField("another_id", T.IntegerType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("occurred_at", T.TimestampType()),
        T.StructField("source", T.StringType()),
        T.StructField("raw", T.StringType()),
        T.StructField("occurred_at_date_utc", T.StringType()),
        T.StructField("occurred_at_hour_utc", T.StringType()),
        T.StructField("event_origin", T.StringType()),
    ]
)
LAKE_COLUMNS = tuple(f.name for f in LAKE_SCHEMA.fields)
# Lake files also keep the day folder that each row was read from, so that reading one
# folder again replaces that folder's rows only.
FOLDER_DAY = "folder_day"
STORED_LAKE_SCHEMA = T.StructType(
    [f for f in LAKE_SCHEMA.fields if f.name not in LAKE_PARTITIONS]
    + [T.StructField(FOLDER_DAY, T.StringType())]
    + [f for f in LAKE_SCHEMA.fields if f.name in LAKE_PARTITIONS]
)

# The rollup table's nine columns in table order.
ROLLUP_COLUMNS = (
    "occurred_at_date_utc",
    "occurred_at_hour_utc",
    "a_unique_identifier",
    "another_id",
    "event_type",
    "event_count",
    "event_origin",
    "_pipeline_received_at",
    "_surrogate_key",
)
ROLLUP_SCHEMA = T.StructType(
    [T.StructField(c, T.LongType() if c == "event_count" else T.StringType()) for c in ROLLUP_COLUMNS]
)
# As staged files carry them: every column as text.
ROLLUP_TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in ROLLUP_COLUMNS])

# Grouping keys of the hourly rollup; the identity of a rollup row.
ROLLUP_KEYS = (
    "occurred_at_date_utc",
    "occurred_at_hour_utc",
    "a_unique_identifier",
    "another_id",
    "event_type",
    "event_origin",
)

# One row per line of an event file.
LINES_SCHEMA = T.StructType(
    [
        T.StructField("object_key", T.StringType(), False),
        T.StructField("line_no", T.IntegerType(), False),
        T.StructField("body", T.StringType(), False),
    ]
)

# Load ledger: one record per file version load attempt.
LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("stage_path", T.StringType()),
        T.StructField("content_md5", T.StringType()),
        T.StructField("last_load_time", T.TimestampType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("row_parsed", T.LongType()),
        T.StructField("file_size", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("first_error_message", T.StringType()),
        T.StructField("table_name", T.StringType()),
    ]
)

# The configured origins, in order.
DEFAULT_ORIGINS = ("prod-app", "something-else", "a-third-place", "why-not-a-fourth")
# Root under which each origin's day folders live.
DEFAULT_LISTING_ROOT = "some-partition/"

# The hourly job's partition space: first data hour and default last data hour.
FIRST_DATA_HOUR = "2024-01-01 00:00:00"
DEFAULT_LAST_DATA_HOUR = "2024-03-31 23:00:00"
DEFAULT_FIRST_DAY = "2024-01-01"
DEFAULT_LAST_DAY = "2024-03-31"

# Scheduler name of the hourly job and its backfill batch size.
HOURLY_JOB_NAME = "hourly_rollup_job"
BACKFILL_MAX_SLICES_PER_RUN = 12

ROLLUP_TABLE = "rollup_daily_activity"
EVENTS_RAW_TABLE = "events_raw"
