"""How far sessions get through a sequence of event types."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourtally.functions.eventtime import utc_day
from hourtally.operators.sessions import WHO, cell_of, funnel_progress, session_cells
from hourtally.session import scratch_path

PURCHASE_STEPS = ("page_view", "add_to_cart", "purchase")


def conversion_funnel(spark: SparkSession, lake: DataFrame, steps: Sequence[str] = PURCHASE_STEPS, silence_minutes: int = 30) -> DataFrame:
    """One row per origin, day and step: event_origin, session_day, step, event_type, sessions, share.

    A session reaches a step with an event of that type later than the event that
    reached the step before; other events may lie between.  It counts on the UTC day
    on which it starts.  Every day with sessions has a row for every step.

    Sessions are found from half-hour cells, and an event belongs to the session of its
    cell.  Only the steps' own events, each time once, are kept for the search.
    """
    work = scratch_path(spark, "funnel")
    lake.select(*WHO, "event_type", "occurred_at").write.parquet(f"{work}/events")  # read twice below
    lake = spark.read.parquet(f"{work}/events")
    whole = Window.partitionBy(*WHO, "session")
    session_cells(lake, silence_minutes).select(*WHO, "cell", F.min("first").over(whole).alias("session_start")).write.parquet(f"{work}/cells")
    cells = spark.read.parquet(f"{work}/cells")
    touches = lake.where(F.col("event_type").isin(list(steps))).select(*WHO, cell_of("occurred_at", silence_minutes).alias("cell"), "event_type", "occurred_at")
    touches.distinct().join(cells, [*WHO, "cell"]).drop("cell").write.parquet(f"{work}/touches")

    sessions = cells.select(*WHO, "session_start").distinct()
    progress = funnel_progress(sessions, spark.read.parquet(f"{work}/touches"), steps)
    days = progress.groupBy("event_origin", utc_day("session_start").alias("session_day")).agg(
        F.count("*").alias("all_sessions"), *(F.count(f"at_{n}").alias(f"reached_{n}") for n in range(1, len(steps) + 1)))
    by_step = F.array(*(F.struct(F.lit(n).alias("step"), F.lit(step).alias("event_type"), F.col(f"reached_{n}").alias("sessions")) for n, step in enumerate(steps, 1)))
    return days.select("event_origin", "session_day", "all_sessions", F.inline(by_step)).select(
        "event_origin", "session_day", "step", "event_type", "sessions", (F.col("sessions") / F.col("all_sessions")).alias("share"))
