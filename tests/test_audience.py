"""Funnels, active identifiers and returning identifiers on small made-up events."""

import datetime as dt

from hourtally.operators.audience import identifier_retention, rolling_active_identifiers
from hourtally.plans.funnel import conversion_funnel
from hourtally.sources.listing import origins_frame

SCHEMA = "event_origin string, a_unique_identifier int, event_type string, occurred_at timestamp, occurred_at_date_utc string"


def _events(spark, *events):
    start = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    times = [(who, kind, start + dt.timedelta(minutes=minute)) for who, kind, minute in events]
    return spark.createDataFrame([("prod-app", who, kind, t, f"{t:%Y-%m-%d}") for who, kind, t in times], SCHEMA)


def test_steps_count_only_in_turn_and_within_a_session(spark):
    lake = _events(
        spark,
        (1, "a", 0), (1, "b", 1), (1, "a", 2), (1, "a", 2),  # a, b, a: all three steps
        (2, "a", 0), (2, "b", 0), (2, "a", 5),  # equal times are not later
        (3, "b", 0), (3, "a", 5), (3, "b", 31), (3, "A", 32),  # the first b comes too early
        (4, "a", 0), (4, "b", 31),  # two sessions
        (5, "a", 1439), (5, "x", 1450), (5, "b", 1460), (5, "a", 1470),  # over midnight
        (None, "a", 0),
    )
    found = conversion_funnel(spark, lake, ["a", "b", "a"]).collect()
    assert {(r.session_day, r.step, r.event_type, r.sessions, round(r.share, 4)) for r in found} == {
        ("2024-01-01", 1, "a", 5, 0.8333), ("2024-01-01", 2, "b", 3, 0.5), ("2024-01-01", 3, "a", 2, 0.3333)}
    assert conversion_funnel(spark, lake.where("false"), ["a"]).count() == 0


def test_identifiers_count_once_in_each_window(spark):
    day = 1440
    lake = _events(spark, (1, "a", 0), (1, "a", 1), (1, "b", 2 * day), (2, "a", day), (2, "a", 4 * day), (None, "a", 0))
    found = rolling_active_identifiers(lake, origins_frame(spark), "2024-01-01", "2024-01-06", windows=(1, 3))
    own = sorted((r.activity_date[-1], r.active_1d, r.active_3d) for r in found.where("event_origin = 'prod-app'").collect())
    assert own == [("1", 1, 1), ("2", 1, 2), ("3", 1, 2), ("4", 0, 2), ("5", 1, 2), ("6", 0, 1)]
    assert found.where("event_origin <> 'prod-app'").agg({"active_3d": "sum", "*": "count"}).first()[:] == (0, 18)


def test_returns_may_skip_weeks(spark):
    week = 7 * 1440
    lake = _events(spark, (1, "a", 0), (2, "a", week - 1), (1, "a", 2 * week), (3, "a", week), (3, "a", week))
    found = identifier_retention(lake, "2024-01-21").collect()
    assert sorted((r.cohort_week, r.weeks_later, r.cohort_size, r.active, r.retention) for r in found) == [
        ("2024-01-01", 0, 2, 2, 1.0), ("2024-01-01", 1, 2, 0, 0.0), ("2024-01-01", 2, 2, 1, 0.5),
        ("2024-01-08", 0, 1, 1, 1.0), ("2024-01-08", 1, 1, 0, 0.0)]
