"""Sessions of activity: an identifier's events without a long silence between them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WHO = ("event_origin", "a_unique_identifier")
MINUTE = 60_000_000  # in microseconds


def session_cells(lake: DataFrame, silence_minutes: int = 30) -> DataFrame:
    """Each identifier's busy cells of time with their first and last event and the number of their session.

    Time is cut into cells as long as the silence.  Two events of one cell always
    share a session, so each cell is first reduced to its first and last event
    and their number, wherever the rows lie.  Only these cells are then put in
    order, at most 48 a day for half an hour, however busy an identifier is.
    """
    known = lake.where(F.col("a_unique_identifier").isNotNull() & F.col("occurred_at").isNotNull())
    cells = known.groupBy(*WHO, cell_of("occurred_at", silence_minutes).alias("cell")).agg(
        F.min("occurred_at").alias("first"), F.max("occurred_at").alias("last"), F.count("*").alias("events"))
    in_order = Window.partitionBy(*WHO).orderBy("cell")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    starts = F.coalesce((pause > silence_minutes * MINUTE).cast("int"), F.lit(1))
    return cells.withColumn("starts", starts).withColumn("session", F.sum("starts").over(in_order)).drop("starts")


def cell_of(time: str, silence_minutes: int) -> Column:
    return F.floor(F.unix_micros(time) / (silence_minutes * MINUTE))


def activity_sessions(lake: DataFrame, silence_minutes: int = 30) -> DataFrame:
    """One row per session: event_origin, a_unique_identifier, session_start, session_end, events.

    An event more than ``silence_minutes`` after the one before it starts a new
    session.  Events without an identifier or a time belong to none.
    """
    return session_cells(lake, silence_minutes).groupBy(*WHO, "session").agg(
        F.min("first").alias("session_start"), F.max("last").alias("session_end"), F.sum("events").alias("events")
    ).drop("session")


def funnel_progress(sessions: DataFrame, touches: DataFrame, steps: Sequence[str]) -> DataFrame:
    """When each session reached each step: the columns of ``sessions`` and ``at_1``, ``at_2``, ... (NULL: never).

    ``sessions`` has a row per event_origin, a_unique_identifier and session_start;
    ``touches`` has these and event_type and occurred_at of the steps' events.  A step
    is reached at its first event after the step before it was reached, so each step
    is one join and one minimum, and no session's events are put in order.
    """
    key = [*WHO, "session_start"]
    for n, step in enumerate(steps, 1):
        events = touches.where(F.col("event_type") == step).select(*key, "occurred_at")
        in_turn = F.lit(True) if n == 1 else F.col("occurred_at") > F.col(f"at_{n - 1}")
        sessions = sessions.join(events, key, "left").groupBy(*sessions.columns).agg(F.min(F.when(in_turn, F.col("occurred_at"))).alias(f"at_{n}"))
    return sessions
