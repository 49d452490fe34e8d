"""How many identifiers are active over time, and how many come back."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourtally.operators.scheduling import unit_grid
from hourtally.operators.sessions import WHO


def rolling_active_identifiers(lake: DataFrame, origins: DataFrame, first_day: str, last_day: str, windows: Sequence[int] = (1, 7, 30)) -> DataFrame:
    """Exact distinct identifiers in the days up to each day: event_origin, activity_date, active_1d, active_7d, ...

    Every origin has a row for every day.  An active day keeps an identifier in a
    window until the window's length has passed or its next active day takes over.
    So each active day adds one and takes one away later, and a running sum over the
    days' changes gives the counts; nothing is counted once per window it lies in.
    """
    active = lake.where(F.col("a_unique_identifier").isNotNull() & F.col("occurred_at_date_utc").between(first_day, last_day)).select(*WHO, F.col("occurred_at_date_utc").cast("date").alias("day")).distinct()
    following = F.lead("day").over(Window.partitionBy(*WHO).orderBy("day"))
    joins = F.struct(F.col("day").alias("at"), *(F.lit(1).alias(f"w{w}") for w in windows))
    leaves = [F.struct(F.least("following", F.date_add("day", w)).alias("at"), *(F.lit(-1 if v == w else 0).alias(f"w{v}") for v in windows)) for w in windows]
    changes = active.withColumn("following", following).select("event_origin", F.inline(F.array(joins, *leaves)))
    per_day = changes.groupBy("event_origin", F.date_format("at", "yyyy-MM-dd").alias("folder_day")).agg(*(F.sum(f"w{w}").alias(f"w{w}") for w in windows))
    so_far = Window.partitionBy("event_origin").orderBy("folder_day")  # one row a day
    return unit_grid(origins, first_day, last_day).join(per_day, ["event_origin", "folder_day"], "left").select(
        "event_origin", F.col("folder_day").alias("activity_date"), *(F.coalesce(F.sum(f"w{w}").over(so_far), F.lit(0)).alias(f"active_{w}d") for w in windows))


def identifier_retention(lake: DataFrame, last_day: str) -> DataFrame:
    """How many of the identifiers first seen in a week are active in each later week, up to that of ``last_day``.

    One row per event_origin, cohort_week (its Monday) and weeks_later, from 0 on, with
    cohort_size, active and retention, their quotient.  Weeks without a return have their row.
    """
    seen = lake.where("a_unique_identifier is not null").select(*WHO, F.trunc(F.col("occurred_at_date_utc").cast("date"), "week").alias("week")).distinct()
    first = F.min("week").over(Window.partitionBy(*WHO))
    returns = seen.withColumn("cohort", first).groupBy("event_origin", "cohort", (F.date_diff("week", "cohort") / 7).cast("int").alias("later")).count()
    cohorts = returns.groupBy("event_origin", "cohort").agg(F.map_from_entries(F.collect_list(F.struct("later", "count"))).alias("active"))  # an entry a week
    last = (F.date_diff(F.trunc(F.lit(last_day).cast("date"), "week"), "cohort") / 7).cast("int")
    weeks = cohorts.where(last >= 0).select("*", F.explode(F.sequence(F.lit(0), last)).alias("weeks_later"))
    size, active = F.try_element_at("active", F.lit(0)), F.coalesce(F.try_element_at("active", "weeks_later"), F.lit(0))
    return weeks.select("event_origin", F.date_format("cohort", "yyyy-MM-dd").alias("cohort_week"), "weeks_later",
                        size.alias("cohort_size"), active.alias("active"), (active / size).alias("retention"))
