"""Data-quality audits of event files and lines: duplicates, lateness, drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourtally.functions.eventtime import hour_start, seconds_between
from hourtally.functions.payload import parse_body
from hourtally.operators.events import UNIT, event_file_lines, parsed_event_lines, valid_lines
from hourtally.schemas import EVENT_FIELDS
from hourtally.sources.listing import attach_origin_folder


def _timed_valid_lines(lines: DataFrame, origins: DataFrame) -> DataFrame:
    return valid_lines(lines, origins, payload=False).where(F.col("occurred_at").isNotNull())


def _with_file_times(df: DataFrame, listing: DataFrame) -> DataFrame:
    """Attach each line's file ``last_modified``; the join is left to the planner,
    which broadcasts the listing only while it stays under the size threshold."""
    return df.join(listing.select("object_key", "last_modified"), "object_key")


def duplicate_event_lines(lines: DataFrame, origins: DataFrame) -> DataFrame:
    """Identical valid line texts seen twice or more within one origin."""
    v = valid_lines(lines, origins, payload=False)
    return (
        v.groupBy("event_origin", "body")
        .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct("object_key").alias("files"))
        .where(F.col("copies") >= 2)
    )


def redelivered_files(listing: DataFrame) -> DataFrame:
    """Non-empty event files whose etag (content) is listed under two or more keys."""
    files = listing.where(F.col("object_key").endswith(".json.gz") & (F.col("size_bytes") > 0))
    return (
        files.groupBy("etag")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.sort_array(F.collect_list("object_key")).alias("object_keys"),
            F.min("last_modified").alias("first_modified"),
            F.max("last_modified").alias("last_modified"),
        )
        .where(F.col("copies") >= 2)
    )


def late_arriving_events(lines: DataFrame, origins: DataFrame) -> DataFrame:
    """Valid timed lines whose UTC date differs from their folder's date."""
    t = _timed_valid_lines(lines, origins)
    days_off = F.datediff(F.col("occurred_at_date_utc").cast("date"), F.col("folder_day").cast("date"))
    return t.where(F.col("occurred_at_date_utc") != F.col("folder_day")).select(
        "object_key", "line_no", "event_origin", "folder_day", "occurred_at_date_utc",
        days_off.cast("int").alias("days_off"),
    )


def future_dated_events(lines: DataFrame, listing: DataFrame, origins: DataFrame) -> DataFrame:
    """Events stamped later than their file was written (client clock skew)."""
    t = _with_file_times(_timed_valid_lines(lines, origins), listing)
    return t.where(F.col("occurred_at") > F.col("last_modified")).select(
        "object_key", "line_no", "occurred_at", "last_modified",
        seconds_between("occurred_at", "last_modified").alias("ahead_seconds"),
    )


def arrival_lag_profile(lines: DataFrame, listing: DataFrame, origins: DataFrame,
                        late_after_s: int = 7200) -> DataFrame:
    """Arrival lag (file write time minus event time) per origin and folder day.

    Exact nearest-rank p50/p95: lines are first counted per distinct lag
    second, and only that histogram is sorted, so a busy day never sorts its
    raw events in one task.
    """
    t = _with_file_times(_timed_valid_lines(lines, origins), listing)
    lag = seconds_between("last_modified", "occurred_at")
    hist = t.groupBy(*UNIT, lag.alias("lag")).agg(F.count(F.lit(1)).alias("c"))
    unit_w = Window.partitionBy(*UNIT)
    cum_w = unit_w.orderBy("lag").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hist = hist.withColumn("cum", F.sum("c").over(cum_w)).withColumn("n", F.sum("c").over(unit_w))

    def nearest_rank(p: float):
        return F.min(F.when(F.col("cum") >= F.ceil(F.col("n") * F.lit(p)), F.col("lag")))

    return hist.groupBy(*UNIT).agg(
        F.sum("c").alias("events"),
        nearest_rank(0.5).alias("p50_lag_s"),
        nearest_rank(0.95).alias("p95_lag_s"),
        F.max("lag").alias("max_lag_s"),
        F.sum(F.when(F.col("lag") > late_after_s, F.col("c")).otherwise(0)).alias("late_events"),
    ).select(
        "event_origin", "folder_day", "events",
        F.col("p50_lag_s").cast("bigint"), F.col("p95_lag_s").cast("bigint"),
        F.col("max_lag_s").cast("bigint"), F.col("late_events").cast("bigint"),
    )


def late_file_affected_slices(lines: DataFrame, listing: DataFrame, origins: DataFrame) -> DataFrame:
    """Slices that got events from files written after the slice's scheduled run (h + 1 hour)."""
    t = _with_file_times(_timed_valid_lines(lines, origins), listing)
    run_at = F.timestamp_micros(F.unix_micros(hour_start("occurred_at_hour_utc")) + F.lit(3_600_000_000))
    late = t.where(F.col("last_modified") > run_at)
    return late.groupBy("occurred_at_hour_utc", "event_origin").agg(
        F.count(F.lit(1)).alias("late_events"),
        F.count_distinct("object_key").alias("late_files"),
        F.max("last_modified").alias("last_arrival"),
    )


def unknown_field_report(lines: DataFrame, origins: DataFrame) -> DataFrame:
    """Top-level keys beyond the six declared ones, per origin: lines and day span."""
    ev = event_file_lines(lines, origins)
    obj = ev.where(parse_body("body", payload=False).isNotNull())
    keys = obj.select(
        "event_origin", "folder_day", F.explode(F.array_distinct(F.json_object_keys("body"))).alias("field_name")
    ).where(~F.col("field_name").isin(*EVENT_FIELDS))
    return keys.groupBy("event_origin", "field_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.min("folder_day").alias("first_day"),
        F.max("folder_day").alias("last_day"),
    )


def file_validation_status(lines: DataFrame, listing: DataFrame, origins: DataFrame) -> DataFrame:
    """Per listed event file: its lines, invalid lines, and whether its unit fails.

    Line counts are aggregated per file before meeting the listing, so only one
    row per file is joined.
    """
    files = attach_origin_folder(listing, origins).where(F.col("object_key").endswith(".json.gz")).select(
        "object_key", "event_origin", "folder_day"
    )
    per_file = parsed_event_lines(lines, origins, payload=False).groupBy("object_key").agg(
        F.count(F.lit(1)).alias("lines"), F.count(F.col("reason")).alias("invalid_lines")
    )
    status = files.join(per_file, "object_key", "left").fillna(0, ["lines", "invalid_lines"])
    unit_w = Window.partitionBy(*UNIT)
    return status.withColumn("unit_failed", F.max(F.col("invalid_lines") > 0).over(unit_w)).select(
        "object_key", "event_origin", "folder_day",
        F.col("lines").cast("bigint"), F.col("invalid_lines").cast("bigint"), "unit_failed",
    )


def unit_quality_summary(lines: DataFrame, listing: DataFrame, origins: DataFrame) -> DataFrame:
    """One row per origin folder day that has listed objects, with every quality signal.

    files: non-empty '.json.gz' objects; redelivered_files: those whose etag is
    listed under another non-empty event file too; lines and invalid_lines;
    and over valid lines: repeated_lines (lines beyond the first copy of each
    identical text in the unit), late_lines (UTC date differs from the folder),
    future_lines (stamped after the file was written) and null_time_lines.
    Lines are aggregated per file first, so the listing meets one row per file.
    """
    listed = attach_origin_folder(listing, origins)
    event = F.col("object_key").endswith(".json.gz") & (F.col("size_bytes") > 0)
    shared = (
        listing.where(F.col("object_key").endswith(".json.gz") & (F.col("size_bytes") > 0))
        .groupBy("etag").agg(F.count(F.lit(1)).alias("_copies"))
        .where(F.col("_copies") >= 2).select("etag", F.lit(True).alias("_shared"))
    )
    files = listed.join(shared, "etag", "left").groupBy(*UNIT).agg(
        F.count(F.when(event, 1)).alias("files"),
        F.count(F.when(event & F.coalesce(F.col("_shared"), F.lit(False)), 1)).alias("redelivered_files"),
    )
    parsed = parsed_event_lines(lines, origins, payload=False).join(
        listing.select("object_key", "last_modified"), "object_key", "left"
    )
    valid = F.col("reason").isNull()
    timed = valid & F.col("occurred_at").isNotNull()
    per_file = parsed.groupBy(*UNIT, "object_key").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count("reason").alias("invalid_lines"),
        F.count(F.when(timed & (F.col("occurred_at_date_utc") != F.col("folder_day")), 1)).alias("late_lines"),
        F.count(F.when(timed & (F.col("occurred_at") > F.col("last_modified")), 1)).alias("future_lines"),
        F.count(F.when(valid & F.col("occurred_at").isNull(), 1)).alias("null_time_lines"),
    )
    per_unit = per_file.groupBy(*UNIT).agg(*[F.sum(c).alias(c) for c in
                                             ("lines", "invalid_lines", "late_lines", "future_lines", "null_time_lines")])
    repeats = (
        parsed.where(valid).groupBy(*UNIT, "body").agg(F.count(F.lit(1)).alias("_n"))
        .groupBy(*UNIT).agg(F.sum(F.col("_n") - 1).alias("repeated_lines"))
    )
    out = files.join(per_unit, list(UNIT), "left").join(repeats, list(UNIT), "left")
    counts = ["files", "redelivered_files", "lines", "invalid_lines", "repeated_lines", "late_lines", "future_lines",
              "null_time_lines"]
    return out.select(*UNIT, *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts])
