"""Ready-to-run jobs over a folder of input tables, one function per job.

Every function takes ``(spark, folder)`` where ``folder`` holds the input
tables as ``{name}.parquet``: ``activity_lines`` (one row per line of each
delivered event file), ``object_listing`` (the storage listing),
``data_origins`` (configured origins), ``rollup_stage_rows`` (rows of staged
rollup file versions), ``load_history`` and ``run_requests``.  Jobs that write
files put them in a fresh folder under the session's checkpoint root and
return what they read back.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourtally.operators import events as ev
from hourtally.operators import audience, ledger, quality, run_history, scheduling, sessions
from hourtally.plans.funnel import conversion_funnel as _funnel
from hourtally.plans.raw_events import load_events_raw as _load_events_raw
from hourtally.schemas import (
    DEFAULT_FIRST_DAY,
    DEFAULT_LAST_DATA_HOUR,
    DEFAULT_LAST_DAY,
    FIRST_DATA_HOUR,
    LAKE_COLUMNS,
    ROLLUP_COLUMNS,
)
from hourtally.session import scratch_path
from hourtally.sources.lines import parse_lines, spread_lines, strict_events
from hourtally.sources.listing import source_file_manifest
from hourtally.sources.tables import read_table


def _lines(spark, folder):
    return spread_lines(read_table(spark, folder, "activity_lines"))


def _listing(spark, folder):
    return read_table(spark, folder, "object_listing")


def _origins(spark, folder):
    return read_table(spark, folder, "data_origins")


def lake_rows(spark: SparkSession, folder: str, payload: bool = True) -> DataFrame:
    """The rows an ingest of the default days writes, computed without writing; without ``payload`` only ids, type, time and origin."""
    return ev.ingest_rows(_lines(spark, folder), _origins(spark, folder), DEFAULT_FIRST_DAY, DEFAULT_LAST_DAY, payload=payload)


def _failed_units(spark: SparkSession, folder: str) -> DataFrame:
    """The refused folder days of the default days, for jobs that read the lines several times."""
    lines = ev.scope_lines(_lines(spark, folder), _origins(spark, folder), DEFAULT_FIRST_DAY, DEFAULT_LAST_DAY)
    kept = scratch_path(spark, "failed-units")
    ev.failed_units(parse_lines(lines, payload=False)).write.parquet(kept)
    return spark.read.parquet(kept)


# ---- event lines ---------------------------------------------------------------------------

def tag_origin(spark: SparkSession, folder: str) -> DataFrame:
    """Lines under configured origins' day folders, tagged with the folder's origin."""
    return ev.tag_origin(_lines(spark, folder), _origins(spark, folder)).select("object_key", "line_no", "event_origin")


def quarantine_bad_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Invalid event lines with their first failing check, written apart from the lake."""
    out = scratch_path(spark, "quarantine")
    ev.quarantine_bad_lines(_lines(spark, folder), _origins(spark, folder)).write.parquet(out)
    return spark.read.parquet(out)


def event_time_buckets(spark: SparkSession, folder: str) -> DataFrame:
    return ev.event_time_buckets(_lines(spark, folder), _origins(spark, folder))


def normalize_raw_payload(spark: SparkSession, folder: str) -> DataFrame:
    return ev.normalize_raw_payload(_lines(spark, folder), _origins(spark, folder))


def read_events_json(spark: SparkSession, folder: str) -> DataFrame:
    """All event files of the configured origins as six typed columns; fails on any invalid line."""
    return strict_events(ev.event_file_lines(_lines(spark, folder), _origins(spark, folder)))


def duplicate_event_lines(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_event_lines(_lines(spark, folder), _origins(spark, folder))


def late_arriving_events(spark: SparkSession, folder: str) -> DataFrame:
    return quality.late_arriving_events(_lines(spark, folder), _origins(spark, folder))


def future_dated_events(spark: SparkSession, folder: str) -> DataFrame:
    return quality.future_dated_events(_lines(spark, folder), _listing(spark, folder), _origins(spark, folder))


def arrival_lag_profile(spark: SparkSession, folder: str) -> DataFrame:
    return quality.arrival_lag_profile(_lines(spark, folder), _listing(spark, folder), _origins(spark, folder))


def late_file_affected_slices(spark: SparkSession, folder: str) -> DataFrame:
    return quality.late_file_affected_slices(_lines(spark, folder), _listing(spark, folder), _origins(spark, folder))


def unknown_field_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.unknown_field_report(_lines(spark, folder), _origins(spark, folder))


def file_validation_status(spark: SparkSession, folder: str) -> DataFrame:
    return quality.file_validation_status(_lines(spark, folder), _listing(spark, folder), _origins(spark, folder))


def unit_quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Every quality signal of each origin folder day in one row."""
    return quality.unit_quality_summary(_lines(spark, folder), _listing(spark, folder), _origins(spark, folder))


# ---- listing and units ---------------------------------------------------------------------

def list_source_files(spark: SparkSession, folder: str) -> DataFrame:
    return source_file_manifest(_listing(spark, folder), _origins(spark, folder))


def redelivered_files(spark: SparkSession, folder: str) -> DataFrame:
    return quality.redelivered_files(_listing(spark, folder))


def empty_input_runs(spark: SparkSession, folder: str) -> DataFrame:
    return scheduling.empty_input_runs(_listing(spark, folder), _origins(spark, folder), DEFAULT_FIRST_DAY,
                                       DEFAULT_LAST_DAY)


def run_metrics(spark: SparkSession, folder: str) -> DataFrame:
    lines, origins = _lines(spark, folder), _origins(spark, folder)
    stats = ev.unit_line_stats(lines, origins, DEFAULT_FIRST_DAY, DEFAULT_LAST_DAY)
    return scheduling.run_metrics(_listing(spark, folder), stats, origins, DEFAULT_FIRST_DAY, DEFAULT_LAST_DAY)


# ---- lake analytics ------------------------------------------------------------------------


def activity_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Each identifier's sessions, parted by more than half an hour of silence."""
    return sessions.activity_sessions(lake_rows(spark, folder))


def conversion_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """How many sessions view a page, then fill a cart, then buy, per origin and day."""
    return _funnel(spark, lake_rows(spark, folder))


def rolling_active_identifiers(spark: SparkSession, folder: str) -> DataFrame:
    """Daily, weekly and monthly active identifiers of each origin, for every day."""
    return audience.rolling_active_identifiers(lake_rows(spark, folder, payload=False), _origins(spark, folder), DEFAULT_FIRST_DAY, DEFAULT_LAST_DAY)


def identifier_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many of a week's new identifiers are active in each later week."""
    return audience.identifier_retention(lake_rows(spark, folder), DEFAULT_LAST_DAY)


def slice_coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    lines, origins = _lines(spark, folder), _origins(spark, folder)
    stats = ev.unit_line_stats(lines, origins, DEFAULT_FIRST_DAY, DEFAULT_LAST_DAY)
    metrics = scheduling.run_metrics(_listing(spark, folder), stats, origins, DEFAULT_FIRST_DAY, DEFAULT_LAST_DAY)
    grid = scheduling.slice_grid(origins)
    return scheduling.slice_coverage_gaps(grid, lake_rows(spark, folder), metrics)


# ---- lake writes ---------------------------------------------------------------------------


def _raw_table(spark: SparkSession) -> tuple[str, str, str]:
    work = scratch_path(spark, "events_raw")
    return "events_raw_" + work.rsplit("-", 1)[-1], f"{work}/table", f"{work}/ledger"


# ---- the hourly job ------------------------------------------------------------------------

def _job_roots(spark: SparkSession, name: str) -> tuple[str, str, str, str, str]:
    work = scratch_path(spark, name)
    return f"{work}/lake", f"{work}/stage", f"{work}/ledger", "rollup_" + work.rsplit("-", 1)[-1], f"{work}/table"


# ---- stage and load history ----------------------------------------------------------------

def _stage_rows(spark, folder):
    return read_table(spark, folder, "rollup_stage_rows")


def _history(spark, folder):
    return read_table(spark, folder, "load_history")


def load_new_files_only(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.load_new_files_only(_stage_rows(spark, folder), _history(spark, folder))


def stage_load_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.stage_load_reconciliation(_stage_rows(spark, folder), _history(spark, folder))


def load_history_summary(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.load_history_summary(_history(spark, folder))


def double_loaded_slices(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.double_loaded_slices(_stage_rows(spark, folder), _history(spark, folder))


def rollup_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The corrections that each re-exported rollup file brings; refused files are listed beside them."""
    out = scratch_path(spark, "change-feed")
    ledger.refused_versions(_stage_rows(spark, folder)).write.parquet(f"{out}/refused")
    ledger.rollup_change_feed(_stage_rows(spark, folder)).write.parquet(f"{out}/changes")
    return spark.read.parquet(f"{out}/changes")


def surrogate_key_collisions(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.surrogate_key_collisions(_stage_rows(spark, folder))


# ---- scheduler -----------------------------------------------------------------------------

def slice_grid(spark: SparkSession, folder: str) -> DataFrame:
    return scheduling.slice_grid(_origins(spark, folder))


def slice_export_paths(spark: SparkSession, folder: str) -> DataFrame:
    return scheduling.slice_export_paths(_origins(spark, folder))


def resolve_partition_keys(spark: SparkSession, folder: str) -> DataFrame:
    return scheduling.resolve_partition_keys(read_table(spark, folder, "run_requests"))


def rerun_stopped_slices(spark: SparkSession, folder: str) -> DataFrame:
    return scheduling.rerun_stopped_slices(read_table(spark, folder, "run_requests"), _origins(spark, folder))


def invalid_run_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly-job requests set aside because their key does not parse or their origin is unknown."""
    return scheduling.invalid_run_requests(read_table(spark, folder, "run_requests"), _origins(spark, folder))


def slice_status_board(spark: SparkSession, folder: str) -> DataFrame:
    return scheduling.slice_status_board(read_table(spark, folder, "run_requests"), _origins(spark, folder))


def hourly_run_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """How many input files each hourly run found when it started."""
    return run_history.hourly_run_inputs(read_table(spark, folder, "run_requests"), _listing(spark, folder), _origins(spark, folder))


def unit_ingest_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every ingest run's outcome in the order of its folder day, with the flips between ok and failed."""
    return run_history.unit_ingest_history(read_table(spark, folder, "ingest_runs"), _origins(spark, folder))


# ---- SQL entry point -----------------------------------------------------------------------

def run_sql(spark: SparkSession, folder: str) -> DataFrame:
    """The packaged hourly-counts SQL file over the default days' lake rows, bound by name."""
    from hourtally.plans.sql_runner import packaged_sql
    from hourtally.plans.sql_runner import run_sql as _run

    view = "lake_rows_" + uuid.uuid4().hex[:12]
    lake_rows(spark, folder).createOrReplaceTempView(view)
    return _run(spark, packaged_sql("hourly_activity_counts"),
                {"lake": view, "first_day": DEFAULT_FIRST_DAY, "last_day": DEFAULT_LAST_DAY})
