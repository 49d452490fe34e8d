"""What the scheduled runs found and did over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourtally.functions.eventtime import utc_day, utc_hour
from hourtally.functions.keys import previous_complete_hour
from hourtally.schemas import HOURLY_JOB_NAME

#: The first day folder of a key, at any depth: '{prefix}{yyyy-MM-dd}/'.
_DAY_FOLDER = r"^(.*?/)([0-9]{4}-[0-9]{2}-[0-9]{2})/"


def hourly_run_inputs(run_requests: DataFrame, listing: DataFrame, origins: DataFrame) -> DataFrame:
    """How many objects each hourly run's day folder held when it started, 0 included.

    Runs and objects are put into one order of time per folder, and the objects
    are counted along it; an object written at the very moment of the start
    counts.  Objects written at the same time are one entry, so a folder's
    entries are few.  Repeated requests are one run.
    """
    hour = previous_complete_hour("partition_key")
    run = ("run_id", "partition_key", "data_origin", "start_time")
    runs = (
        run_requests.where(F.col("job_name") == HOURLY_JOB_NAME).select(*run).distinct()
        .withColumn("hour", hour).where(F.col("hour").isNotNull())
        .join(F.broadcast(origins.select(F.col("origin").alias("data_origin"), "listing_prefix")), "data_origin")
    )
    folder = ("listing_prefix", "folder_day")
    objects = listing.select(
        F.regexp_extract("object_key", _DAY_FOLDER, 1).alias("listing_prefix"),
        F.regexp_extract("object_key", _DAY_FOLDER, 2).alias("folder_day"),
        F.col("last_modified").alias("at"),
    ).groupBy(*folder, "at").agg(F.count("*").alias("objects"))
    events = runs.withColumns({"folder_day": utc_day("hour"), "at": F.col("start_time"), "objects": F.lit(0).cast("long")}).unionByName(
        objects, allowMissingColumns=True)
    so_far = Window.partitionBy(*folder).orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    counted = events.withColumn("total_target_files", F.sum("objects").over(so_far)).where(F.col("run_id").isNotNull())
    hour_text = utc_hour("hour")
    return counted.select(
        *run, F.replace(hour_text, F.lit(" "), F.lit("T")).alias("adjusted_datetime"), "total_target_files",
        F.when(F.col("total_target_files") > 0, hour_text).alias("target_hour"),
    )


def unit_ingest_history(ingest_runs: DataFrame, origins: DataFrame) -> DataFrame:
    """Every ingest run in the order of its unit, with its outcome and how often the unit has flipped.

    A flip is a change from 'ok' to 'failed' or back.  Stopped and empty runs are
    passed over: they keep the state that the runs before them left.
    """
    outcome = (
        F.when(F.col("finished_at").isNull(), "stopped").when(F.col("error_message").isNotNull(), "failed")
        .when(F.col("total_target_files") == 0, "empty").otherwise("ok")
    )
    runs = ingest_runs.dropDuplicates(["run_id"]).join(
        F.broadcast(origins.select(F.col("origin").alias("data_origin"))), "data_origin", "left_semi"
    ).select(
        F.col("data_origin").alias("event_origin"), F.substring("adjusted_datetime", 1, 10).alias("folder_day"), "run_id", "started_at",
        outcome.alias("outcome"),
    )
    unit = Window.partitionBy("event_origin", "folder_day").orderBy("started_at", "run_id")
    state = F.when(F.col("outcome").isin("ok", "failed"), F.col("outcome"))
    before = F.last(state, ignorenulls=True).over(unit.rowsBetween(Window.unboundedPreceding, -1))
    flipped = runs.withColumns({"run_no": F.row_number().over(unit), "flip": F.coalesce((state != before).cast("long"), F.lit(0))})
    return flipped.select(
        "event_origin", "folder_day", "run_no", "run_id", "started_at", "outcome", F.sum("flip").over(unit).alias("flips"),
    )
