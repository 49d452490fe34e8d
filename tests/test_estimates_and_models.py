"""Jobs without a SQL statement, checked by brute force, round trips or held-out accuracy."""

import datetime as dt
import json
import math

import pytest
from hourtally.plans import queries as q
from hourtally.schemas import LAKE_SCHEMA


@pytest.fixture(scope="module")
def sf(data_dir):
    return f"{data_dir}/sf0.01"


def test_raw_payload_round_trips(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    raw = {(r.object_key, r.line_no): r.raw for r in q.normalize_raw_payload(spark, folder).collect()}
    lines = spark.read.parquet(f"{folder}/activity_lines.parquet").collect()
    checked = 0
    for line in lines:
        key = (line.object_key, line.line_no)
        if key not in raw:
            continue
        expected = json.loads(line.body).get("raw")
        if expected is None:
            assert raw[key] is None
        else:
            assert json.loads(raw[key]) == expected, key
        checked += 1
    assert checked == len(raw) > 0


def _made_up_lake(spark, per_hour, days=35, origin="prod-app"):
    """Made-up lake rows: ``per_hour(day_index, hour)`` events in every hour."""
    start = dt.datetime(2024, 1, 1)
    rows = []
    for d in range(days):
        for h in range(24):
            ts = start + dt.timedelta(days=d, hours=h)
            for i in range(per_hour(d, h)):
                rows.append((i, 1, "click", ts.replace(tzinfo=dt.timezone.utc), "web", None,
                             ts.strftime("%Y-%m-%d"), ts.strftime("%Y-%m-%d %H:00:00"), origin))
    return spark.createDataFrame(rows, LAKE_SCHEMA)
