"""Event lines of the configured origins: tagging, validation and lake rows.

A *unit* is one origin's folder day.  Ingest is all-or-nothing per unit: one
invalid line fails the whole unit.  Failed units are found in one pass that
only keeps (origin, day) pairs, a set bounded by origins x days, which is then
broadcast into an anti join; event rows are never shuffled to decide it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourtally.functions.eventtime import utc_day, utc_hour
from hourtally.schemas import FOLDER_DAY, LAKE_COLUMNS
from hourtally.sources.lines import parse_lines
from hourtally.sources.listing import attach_origin_folder

UNIT = ("event_origin", "folder_day")


def tag_origin(lines: DataFrame, origins: DataFrame) -> DataFrame:
    """Each line under a configured origin's day folder, tagged with that origin.

    The origin comes from the folder the file was collected from, never from the
    event's own ``source`` field.  Invalid lines are kept.
    """
    return attach_origin_folder(lines, origins)


def event_file_lines(lines: DataFrame, origins: DataFrame) -> DataFrame:
    """Lines of event files ('.json.gz') in configured origins' day folders."""
    return tag_origin(lines, origins).where(F.col("object_key").endswith(".json.gz"))


def parsed_event_lines(lines: DataFrame, origins: DataFrame, payload: bool = True) -> DataFrame:
    """Event-file lines with parsed values, ``reason`` and UTC day/hour texts."""
    parsed = parse_lines(event_file_lines(lines, origins), payload)
    return parsed.withColumn("occurred_at_date_utc", utc_day("occurred_at")).withColumn(
        "occurred_at_hour_utc", utc_hour("occurred_at")
    )


def valid_lines(lines: DataFrame, origins: DataFrame, payload: bool = True) -> DataFrame:
    """Lines that are valid one by one, whatever their unit's outcome."""
    return parsed_event_lines(lines, origins, payload).where(F.col("reason").isNull())


def quarantine_bad_lines(lines: DataFrame, origins: DataFrame) -> DataFrame:
    """Every invalid line with the first reason it fails, body unchanged."""
    return parsed_event_lines(lines, origins, payload=False).where(F.col("reason").isNotNull()).select(
        "object_key", "line_no", "event_origin", "reason", "body"
    )


def failed_units(parsed: DataFrame) -> DataFrame:
    """(event_origin, folder_day) pairs holding at least one invalid line."""
    return parsed.where(F.col("reason").isNotNull()).select(*UNIT).distinct()


def in_days(first_day: str, last_day: str, col: str = "folder_day") -> F.Column:
    return F.col(col).between(F.lit(first_day), F.lit(last_day))


def scope_lines(lines: DataFrame, origins: DataFrame, first_day: str, last_day: str, late_days: int = 0,
                units: DataFrame | None = None) -> DataFrame:
    """Event-file lines of the folders an ingest reads.

    The folders of the requested days (plus ``late_days`` more), optionally
    only the given units (event_origin, folder_day), a set bounded by origins x
    days and therefore broadcast.
    """
    last_folder = F.date_format(F.date_add(F.lit(last_day).cast("date"), late_days), "yyyy-MM-dd")
    scoped = event_file_lines(lines, origins).where(F.col("folder_day").between(F.lit(first_day), last_folder))
    if units is not None:
        scoped = scoped.join(F.broadcast(units.select(*UNIT).distinct()), list(UNIT), "left_semi")
    return scoped


def ingest_rows(lines: DataFrame, origins: DataFrame, first_day: str, last_day: str, late_days: int = 0,
                units: DataFrame | None = None, same_day_only: bool = False,
                failed: DataFrame | None = None, with_folder: bool = False, payload: bool = True) -> DataFrame:
    """The lake rows of an ingest of the requested days [first_day, last_day].

    Reads the folders of the requested days, drops every failed unit whole,
    then keeps rows with a time that falls in the requested days.  With
    ``same_day_only`` a row is kept only in its own folder's day, which is how
    a single-unit run sees the data.  Repeats are kept.  ``failed`` may pass
    the failed-unit set when it was computed already.  ``with_folder`` adds the
    day folder that each row comes from.  Without ``payload`` the rows hold only
    ids, type, time and origin, which takes less parsing.
    """
    scoped = scope_lines(lines, origins, first_day, last_day, late_days, units)
    bad = failed if failed is not None else failed_units(parse_lines(scoped, payload=False))
    kept = scoped.join(F.broadcast(bad.select(*UNIT)), list(UNIT), "left_anti")
    rows = dated_rows(parse_lines(kept, payload), first_day, last_day)
    if same_day_only:
        rows = rows.where(F.col("occurred_at_date_utc") == F.col("folder_day"))
    return rows if with_folder else rows.select(*LAKE_COLUMNS)


def dated_rows(parsed: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Lake rows, with their day folder, of the parsed lines whose time falls in the days."""
    timed = parsed.where(F.col("occurred_at").isNotNull()).withColumn("occurred_at_date_utc", utc_day("occurred_at"))
    rows = timed.withColumn("occurred_at_hour_utc", utc_hour("occurred_at"))
    return rows.where(in_days(first_day, last_day, "occurred_at_date_utc")).select(*LAKE_COLUMNS, FOLDER_DAY)


def event_time_buckets(lines: DataFrame, origins: DataFrame) -> DataFrame:
    """Instant, UTC day and UTC hour of every valid line that has a time."""
    return valid_lines(lines, origins, payload=False).where(F.col("occurred_at").isNotNull()).select(
        "object_key", "line_no", "occurred_at", "occurred_at_date_utc", "occurred_at_hour_utc"
    )


def normalize_raw_payload(lines: DataFrame, origins: DataFrame) -> DataFrame:
    """Each valid line's raw value as JSON text (NULL for absent or JSON null)."""
    return valid_lines(lines, origins).select("object_key", "line_no", "raw")


def unit_line_stats(lines: DataFrame, origins: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Per unit: lines, invalid lines, and the lines an ingest would write or drop.

    ``rows_written`` counts valid lines with a time in the requested days;
    ``rows_null_time`` lines without a time; ``rows_out_of_range`` lines dated
    outside the requested days.  The last three assume the unit passes.
    """
    p = parsed_event_lines(lines, origins, payload=False)
    valid = F.col("reason").isNull()
    has_time = valid & F.col("occurred_at").isNotNull()
    in_range = in_days(first_day, last_day, "occurred_at_date_utc")
    return p.groupBy(*UNIT).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.col("reason")).alias("invalid_lines"),
        F.count(F.when(has_time & in_range, 1)).alias("rows_written"),
        F.count(F.when(valid & F.col("occurred_at").isNull(), 1)).alias("rows_null_time"),
        F.count(F.when(has_time & ~in_range, 1)).alias("rows_out_of_range"),
    )
