"""Stage file versions and the load history: what is new, loaded, doubled or colliding.

A file version is (stage_path, file_md5).  The load history records load
attempts per version; exact repeated records count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourtally.functions.eventtime import utc_day
from hourtally.schemas import ROLLUP_KEYS

VERSION = ("stage_path", "file_md5")
PLAIN_DIGITS = r"^[0-9]+$"


def file_versions(stage_rows: DataFrame) -> DataFrame:
    """One row per version: stage_path, file_md5, file_modified, rows."""
    return stage_rows.groupBy(*VERSION).agg(
        F.max("file_modified").alias("file_modified"), F.count(F.lit(1)).alias("rows")
    )


def current_versions(stage_rows: DataFrame) -> DataFrame:
    """Each path's newest version (latest file_modified; ties to the larger md5)."""
    v = file_versions(stage_rows)
    w = Window.partitionBy("stage_path").orderBy(F.col("file_modified").desc(), F.col("file_md5").desc())
    return v.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r")


def version_quality(stage_rows: DataFrame) -> DataFrame:
    """Per version: rows and whether every non-null event_count is plain digits."""
    bad = F.col("event_count").isNotNull() & ~F.col("event_count").rlike(PLAIN_DIGITS)
    return stage_rows.groupBy(*VERSION).agg(
        F.max("file_modified").alias("file_modified"),
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(bad, 1)).alias("bad_counts"),
        F.min(F.when(bad, F.col("event_count"))).alias("first_bad_value"),
    ).withColumn("good", F.col("bad_counts") == 0)


def loaded_versions(history: DataFrame) -> DataFrame:
    """(stage_path, file_md5) pairs with a successful load on record."""
    return (
        history.where(F.col("status") == "LOADED")
        .select("stage_path", F.col("content_md5").alias("file_md5"))
        .distinct()
    )


def load_new_files_only(stage_rows: DataFrame, history: DataFrame) -> DataFrame:
    """Current versions with no LOADED record: what the next load must read."""
    cur = current_versions(stage_rows)
    return cur.join(loaded_versions(history), list(VERSION), "left_anti").select(
        "stage_path", "file_md5", "file_modified", F.col("rows").cast("bigint")
    )


def stage_load_reconciliation(stage_rows: DataFrame, history: DataFrame) -> DataFrame:
    """Each version against the history: record count, latest loaded row count, state."""
    v = file_versions(stage_rows)
    h = history.distinct().withColumnRenamed("content_md5", "file_md5")
    latest_loaded = F.max(
        F.when(F.col("status") == "LOADED", F.struct("last_load_time", F.col("row_count").alias("rc")))
    )
    per = h.groupBy(*VERSION).agg(F.count(F.lit(1)).alias("load_records"), latest_loaded.alias("_l"))
    j = v.join(per, list(VERSION), "left")
    loaded_rows = F.col("_l.rc")
    state = (
        F.when(F.col("_l").isNull(), "not_loaded")
        .when(~F.coalesce(loaded_rows == F.col("rows"), F.lit(False)), "mismatch")
        .otherwise("ok")
    )
    return j.select(
        "stage_path", "file_md5",
        F.col("rows").cast("bigint").alias("stage_rows"),
        F.coalesce(F.col("load_records"), F.lit(0)).cast("bigint").alias("load_records"),
        loaded_rows.cast("bigint").alias("loaded_rows"),
        state.alias("state"),
    )


def load_history_summary(history: DataFrame) -> DataFrame:
    """Per UTC load day and status: distinct files, rows loaded, first error text."""
    h = history.distinct()
    return h.groupBy(utc_day("last_load_time").alias("load_day"), "status").agg(
        F.count_distinct("stage_path", "content_md5").alias("files"),
        F.sum(F.coalesce(F.col("row_count"), F.lit(0))).cast("bigint").alias("rows_loaded"),
        F.min("first_error_message").alias("first_error"),
    )


def double_loaded_slices(stage_rows: DataFrame, history: DataFrame) -> DataFrame:
    """Paths appended in two or more versions: inflated and correct totals."""
    appended = stage_rows.join(loaded_versions(history), list(VERSION), "left_semi")
    per_version = appended.groupBy(*VERSION).agg(
        F.max("file_modified").alias("file_modified"),
        F.sum(F.col("event_count").try_cast("bigint")).alias("events"),
    )
    newest = F.max(F.struct("file_modified", "file_md5", "events"))
    return (
        per_version.groupBy("stage_path")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.sum("events").alias("appended_events"),
            newest.alias("_n"),
        )
        .where(F.col("versions") >= 2)
        .select(
            "stage_path",
            F.col("versions").cast("bigint"),
            F.coalesce(F.col("appended_events"), F.lit(0)).cast("bigint").alias("appended_events"),
            F.coalesce(F.col("_n.events"), F.lit(0)).cast("bigint").alias("correct_events"),
        )
    )


def surrogate_key_collisions(stage_rows: DataFrame) -> DataFrame:
    """Surrogate keys shared by several rows of a path's current version."""
    cur = current_versions(stage_rows).select(*VERSION)
    rows = stage_rows.join(cur, list(VERSION), "left_semi")
    return (
        rows.groupBy("stage_path", "_surrogate_key")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("another_id").alias("another_ids"))
        .where(F.col("rows") >= 2)
    )


def rollup_change_feed(stage_rows: DataFrame) -> DataFrame:
    """What each good version of a staged file changed against the good version before it.

    One row per version and rollup key whose count differs: old_count is NULL for a key
    the version adds, new_count for one it removes.  A path's first good version adds all
    its keys.  Each count is told to its own version as new and to the next one as old,
    so the two meet in one aggregation, without joining versions with each other.
    """
    in_order = Window.partitionBy("stage_path").orderBy("file_modified", "file_md5")
    version = F.struct("file_md5", "file_modified")
    good = version_quality(stage_rows).where("good").select(*VERSION, version.alias("own"), F.lead(version).over(in_order).alias("next"))
    count = F.sum(F.coalesce(F.col("event_count").try_cast("bigint"), F.lit(0)))
    counts = stage_rows.select(*VERSION, *ROLLUP_KEYS, "event_count").join(good, list(VERSION)).groupBy("stage_path", "own", "next", *ROLLUP_KEYS).agg(count.alias("count"))
    nothing = F.lit(None).cast("bigint")
    told = F.array(F.struct(F.col("own").alias("version"), nothing.alias("old"), F.col("count").alias("new")),
                   F.struct(F.col("next").alias("version"), F.col("count").alias("old"), nothing.alias("new")))
    sides = counts.select("stage_path", *ROLLUP_KEYS, F.inline(told)).where("version is not null")
    both = sides.groupBy("stage_path", "version", *ROLLUP_KEYS).agg(F.max("old").alias("old_count"), F.max("new").alias("new_count"))
    return both.where(~F.col("old_count").eqNullSafe(F.col("new_count"))).select("stage_path", "version.*", *ROLLUP_KEYS, "old_count", "new_count")


def refused_versions(stage_rows: DataFrame) -> DataFrame:
    """The versions that no load takes, with the first event_count that is no whole number."""
    return version_quality(stage_rows).where(~F.col("good")).select(*VERSION, "file_modified", "rows", "bad_counts", "first_bad_value")
