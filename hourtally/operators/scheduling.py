"""The hourly job's partition space and the scheduler's run history as tables.

A slice is one (UTC data hour, origin).  Its partition key names the hour
*after* the data hour ('yyyy-MM-dd-HH:mm').  Grids are generated per origin
with ``explode(sequence(...))``, never with a cross join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourtally.functions.eventtime import hour_start, seconds_between, utc_day, utc_hour
from hourtally.functions.keys import (
    export_path,
    partition_key_for_hour,
    partition_key_instant,
    previous_complete_hour,
)
from hourtally.operators.events import UNIT
from hourtally.schemas import DEFAULT_LAST_DATA_HOUR, FIRST_DATA_HOUR, HOURLY_JOB_NAME
from hourtally.sources.listing import attach_origin_folder, is_event_file


def slice_grid(origins: DataFrame, last_hour: str = DEFAULT_LAST_DATA_HOUR,
               first_hour: str = FIRST_DATA_HOUR) -> DataFrame:
    """Every (hour, origin) slice from ``first_hour`` to ``last_hour`` inclusive, with its key."""
    hours = F.sequence(hour_start(F.lit(first_hour)), hour_start(F.lit(last_hour)), F.expr("INTERVAL 1 HOUR"))
    g = origins.select(F.col("origin").alias("event_origin"), F.explode(hours).alias("_h"))
    return g.select(
        utc_day("_h").alias("occurred_at_date_utc"),
        utc_hour("_h").alias("occurred_at_hour_utc"),
        "event_origin",
        partition_key_for_hour("_h").alias("partition_key"),
    )


def slice_export_paths(origins: DataFrame, stage_root: str = "stage/", last_hour: str = DEFAULT_LAST_DATA_HOUR,
                       first_hour: str = FIRST_DATA_HOUR) -> DataFrame:
    """Each slice's staged export location root/aggregates/rollups/{key}/{origin}.parquet."""
    g = slice_grid(origins, last_hour, first_hour)
    return g.select(
        "occurred_at_hour_utc", "event_origin",
        export_path(stage_root, hour_start("occurred_at_hour_utc"), F.col("event_origin")).alias("export_path"),
    )


def unit_grid(origins: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Every (origin, folder day) unit in the day range."""
    days = F.sequence(F.lit(first_day).cast("date"), F.lit(last_day).cast("date"), F.expr("INTERVAL 1 DAY"))
    return origins.select(F.col("origin").alias("event_origin"), F.explode(days).alias("_d")).select(
        "event_origin", F.date_format("_d", "yyyy-MM-dd").alias("folder_day")
    )


def unit_listing_stats(listing: DataFrame, origins: DataFrame) -> DataFrame:
    """Per unit: listed objects of any name, and non-empty '.json.gz' event files."""
    objs = attach_origin_folder(listing, origins)
    return objs.groupBy(*UNIT).agg(
        F.count(F.lit(1)).alias("total_target_files"),
        F.count(F.when(is_event_file("object_key", "size_bytes"), 1)).alias("event_files"),
    )


def empty_input_runs(listing: DataFrame, origins: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Units with no listed object at all; ingest skips them and reports zero files."""
    grid = unit_grid(origins, first_day, last_day)
    present = unit_listing_stats(listing, origins).select(*UNIT)
    return grid.join(present, list(UNIT), "left_anti").select(
        *UNIT, F.lit(0).cast("bigint").alias("total_target_files")
    )


def run_metrics(listing: DataFrame, line_stats: DataFrame, origins: DataFrame, first_day: str,
                last_day: str) -> DataFrame:
    """What ingest finds and does per unit: files, lines, outcome, rows written and dropped.

    ``line_stats`` is ``unit_line_stats`` of the same run.  Written and dropped
    counts are zero unless the unit's status is 'ok'.
    """
    grid = unit_grid(origins, first_day, last_day)
    m = (
        grid.join(unit_listing_stats(listing, origins), list(UNIT), "left")
        .join(line_stats, list(UNIT), "left")
        .fillna(0, ["total_target_files", "event_files", "lines", "invalid_lines", "rows_written",
                    "rows_null_time", "rows_out_of_range"])
    )
    status = (
        F.when(F.col("total_target_files") == 0, "empty").when(F.col("invalid_lines") > 0, "failed").otherwise("ok")
    )
    ok = status == "ok"

    def only_ok(c):
        return F.when(ok, F.col(c)).otherwise(0).cast("bigint").alias(c)

    return m.select(
        *UNIT,
        F.col("total_target_files").cast("bigint"), F.col("event_files").cast("bigint"),
        F.col("lines").cast("bigint"), F.col("invalid_lines").cast("bigint"),
        status.alias("status"),
        only_ok("rows_written"), only_ok("rows_null_time"), only_ok("rows_out_of_range"),
    )


def slice_coverage_gaps(grid: DataFrame, lake: DataFrame, metrics: DataFrame) -> DataFrame:
    """Slices of the grid with no lake rows and why: unit_failed, no_files or no_events."""
    filled = lake.select("occurred_at_hour_utc", "event_origin").distinct()
    gaps = grid.join(filled, ["occurred_at_hour_utc", "event_origin"], "left_anti")
    unit = metrics.select(
        F.col("event_origin"), F.col("folder_day").alias("occurred_at_date_utc"), "invalid_lines",
        "total_target_files",
    )
    g = gaps.join(unit, ["event_origin", "occurred_at_date_utc"], "left").fillna(
        0, ["invalid_lines", "total_target_files"]
    )
    cause = (
        F.when(F.col("invalid_lines") > 0, "unit_failed")
        .when(F.col("total_target_files") == 0, "no_files")
        .otherwise("no_events")
    )
    return g.select("occurred_at_hour_utc", "event_origin", cause.alias("cause"))


def resolve_partition_keys(run_requests: DataFrame) -> DataFrame:
    """Each distinct partition key resolved to the previous complete hour it stands for."""
    keys = run_requests.select("partition_key").distinct()
    h = previous_complete_hour("partition_key")
    valid = partition_key_instant("partition_key").isNotNull()
    return keys.select(
        "partition_key",
        valid.alias("valid"),
        F.when(valid, utc_day(h)).alias("target_date"),
        F.when(valid, utc_hour(h)).alias("target_hour"),
    )


def _job_runs(run_requests: DataFrame, origins: DataFrame, job_name: str) -> DataFrame:
    """Distinct runs of the hourly job with a valid key and a known origin, with their slice."""
    known = F.broadcast(origins.select(F.col("origin").alias("data_origin")))
    runs = (
        run_requests.where(F.col("job_name") == job_name)
        .where(partition_key_instant("partition_key").isNotNull())
        .join(known, "data_origin", "left_semi")
        .distinct()
    )
    return runs.withColumn("occurred_at_hour_utc", utc_hour(previous_complete_hour("partition_key")))


def invalid_run_requests(run_requests: DataFrame, origins: DataFrame, job_name: str = HOURLY_JOB_NAME) -> DataFrame:
    """Runs of the hourly job whose key does not parse or whose origin is unknown, with the problem."""
    known = F.broadcast(origins.select(F.col("origin").alias("data_origin"), F.lit(True).alias("_known")))
    cols = run_requests.columns
    r = run_requests.where(F.col("job_name") == job_name).distinct().join(known, "data_origin", "left")
    problem = F.when(partition_key_instant("partition_key").isNull(), "bad_partition_key").when(
        F.col("_known").isNull(), "unknown_origin"
    )
    return r.withColumn("problem", problem).where(F.col("problem").isNotNull()).select(*cols, "problem")


def _slice_runs(run_requests: DataFrame, origins: DataFrame, job_name: str) -> DataFrame:
    runs = _job_runs(run_requests, origins, job_name)
    latest = F.max(F.struct("start_time", "run_id", "status"))
    latest_finished = F.max(F.when(F.col("end_time").isNotNull(), F.struct("start_time", "run_id", "end_time")))
    return runs.groupBy("occurred_at_hour_utc", "data_origin").agg(
        latest.alias("_last"),
        latest_finished.alias("_fin"),
        F.count_distinct("run_id").alias("runs"),
        F.count_distinct(F.when(F.col("status") == "SUCCESS", F.col("run_id"))).alias("successes"),
    )


def rerun_stopped_slices(run_requests: DataFrame, origins: DataFrame, job_name: str = HOURLY_JOB_NAME) -> DataFrame:
    """Slices whose latest run (greatest start_time, then run_id) did not succeed."""
    s = _slice_runs(run_requests, origins, job_name)
    return s.where(F.col("_last.status") != "SUCCESS").select(
        "occurred_at_hour_utc",
        "data_origin",
        partition_key_for_hour(hour_start("occurred_at_hour_utc")).alias("partition_key"),
        F.col("_last.status").alias("last_status"),
        F.col("_last.run_id").alias("last_run_id"),
        F.col("runs").alias("attempts"),
    )


def slice_status_board(run_requests: DataFrame, origins: DataFrame, job_name: str = HOURLY_JOB_NAME) -> DataFrame:
    """Per requested slice: latest status, runs, successes, last finished run's duration."""
    s = _slice_runs(run_requests, origins, job_name)
    return s.select(
        "occurred_at_hour_utc",
        "data_origin",
        F.col("_last.status").alias("last_status"),
        "runs",
        "successes",
        seconds_between(F.col("_fin.end_time"), F.col("_fin.start_time")).alias("last_duration_s"),
    )
