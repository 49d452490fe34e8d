"""The typed daily activity table, made from the loaded hourly rollup table whose columns are text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourtally.functions.payload import is_int32_text

IDS = ("a_unique_identifier", "another_id")
DAILY_KEYS = ("activity_date", *IDS, "event_type", "event_origin")


def unreadable_columns() -> Column:
    """The names of a rollup row's columns that are neither NULL nor readable as a date or a 32-bit id."""
    day = F.col("occurred_at_date_utc")
    bad = {"occurred_at_date_utc": ~day.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z") | day.try_cast("date").isNull()}
    bad |= {c: ~F.col(c).rlike(r"\A-?[0-9]+\z") | ~is_int32_text(c) for c in IDS}
    return F.array_compact(F.array(*(F.when(F.col(c).isNotNull() & wrong, F.lit(c)) for c, wrong in bad.items())))


def daily_activity(rollup: DataFrame) -> DataFrame:
    """Readable rollup rows summed to days: activity_date, both ids as numbers, event_type, event_origin, event_count."""
    readable = rollup.where(F.size(unreadable_columns()) == 0)
    typed = readable.withColumns({"activity_date": F.col("occurred_at_date_utc").cast("date"), **{c: F.col(c).cast("int") for c in IDS}})
    return typed.groupBy(*DAILY_KEYS).agg(F.sum(F.coalesce("event_count", F.lit(0))).alias("event_count"))


def write_daily_activity(spark: SparkSession, rollup: DataFrame, root: str) -> DataFrame:
    """Write the daily table to ``root``/activity and return it.

    Rows that cannot be read go to ``root``/unreadable as they are, with the names of
    the columns at fault.  Neither folder may exist yet.
    """
    faults = rollup.withColumn("unreadable", unreadable_columns())
    faults.where(F.size("unreadable") > 0).write.parquet(f"{root}/unreadable")
    daily_activity(rollup).write.parquet(f"{root}/activity")
    return spark.read.parquet(f"{root}/activity")
