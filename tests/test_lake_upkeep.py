"""Jobs that keep the lake and its tables right: loading, erasing, compacting, removing copies."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from hourtally.operators.run_history import unit_ingest_history
from hourtally.operators.sessions import activity_sessions
from hourtally.sources.listing import origins_frame

TEN, ELEVEN = "2024-01-01 10:00:00", "2024-01-01 11:00:00"


def test_sessions_equal_a_plain_loop(spark):
    rng, start = random.Random(6), dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    half = dt.timedelta(minutes=30)
    times = {1: [start, start + half, start + 2 * half + dt.timedelta(microseconds=1)], 2: [start - dt.timedelta(days=30000)]}
    times |= {n: [start + dt.timedelta(seconds=rng.randrange(300_000)) for _ in range(150)] * 2 for n in (3, 4)}
    want = set()
    for who, own in times.items():
        own = sorted(own)
        cuts = [0, *(i for i in range(1, len(own)) if own[i] - own[i - 1] > half), len(own)]
        want |= {(who, own[a].replace(tzinfo=None), own[b - 1].replace(tzinfo=None), b - a) for a, b in zip(cuts, cuts[1:], strict=False)}
    rows = [(who, t, "o") for who, own in times.items() for t in own] + [(None, start, "o"), (5, None, "o")]
    found = activity_sessions(spark.createDataFrame(rows, "a_unique_identifier int, occurred_at timestamp, event_origin string"))
    texts = found.select("a_unique_identifier", *(F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS") for c in ("session_start", "session_end")), "events")
    assert {tuple(r) for r in texts.collect()} == {(w, f"{a:%Y-%m-%d %H:%M:%S.%f}", f"{b:%Y-%m-%d %H:%M:%S.%f}", n) for w, a, b, n in want}


def test_flips_pass_over_stopped_and_empty_runs(spark):
    # ok, stopped, failed is one flip; rows of one run are copies.
    at = [dt.datetime(2024, 1, 1, h) for h in range(9)]
    runs = [("a", at[0], at[0], 5, None), ("b", at[1], None, 5, None), ("c", at[2], at[2], None, "broken"), ("c", at[2], at[2], None, "broken"),
            ("d", at[3], at[3], 0, None), ("f", at[4], at[4], 5, "broken"), ("e", at[4], at[4], 5, None)]
    rows = [(r, "prod-app", "2024-01-01T05:00:00", s, f, n, e) for r, s, f, n, e in runs] + [("x", "elsewhere", "2024-01-01T05:00:00", at[0], at[0], 1, None)]
    table = spark.createDataFrame(rows, "run_id string, data_origin string, adjusted_datetime string, started_at timestamp, finished_at timestamp, "
                                        "total_target_files long, error_message string")
    found = unit_ingest_history(table, origins_frame(spark)).orderBy("run_no").collect()
    assert [(r.run_no, r.run_id, r.outcome, r.flips) for r in found] == [
        (1, "a", "ok", 0), (2, "b", "stopped", 0), (3, "c", "failed", 1), (4, "d", "empty", 1), (5, "e", "ok", 2), (6, "f", "failed", 3)]
