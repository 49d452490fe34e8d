"""Jobs read and parse large inputs once, however often they use the result."""

import os

from hourtally.operators.events import ingest_rows
from hourtally.schemas import LAKE_SCHEMA, LINES_SCHEMA
from hourtally.sources.lines import parse_lines
from hourtally.sources.listing import origins_frame
from hourtally.streaming.events import placed_lines

from tests.golden import FILE_A, FOLDER
from tests.test_lake_writes import _row


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def _stored_lake(spark, workdir, ids):
    path = os.path.join(workdir, "rows")
    rows = [_row(i, "2024-01-01", "2024-01-01 10:00:00", "prod-app") for i in ids]
    spark.createDataFrame(rows, LAKE_SCHEMA).write.parquet(path)
    return spark.read.parquet(path)


def test_one_json_pass_checks_a_line(spark):
    plan = _plan(parse_lines(spark.createDataFrame([("k", 1, "{}")], LINES_SCHEMA), payload=False))
    assert plan.count("from_json(") == 1 and "json_array_length(" not in plan


def test_stream_places_lines_without_a_shuffle(spark):
    batch = spark.createDataFrame([("{}", f"file:/in/{FOLDER}/a.json.gz")], "body string, file_path string")
    lines = placed_lines(batch, "/in")
    assert "Window" not in _plan(lines) and lines.first().object_key == f"{FOLDER}/a.json.gz"


def test_rows_of_ids_and_times_leave_payloads_unparsed(spark):
    lines = spark.createDataFrame([(f"{FOLDER}/a.json.gz", n, body) for n, body in enumerate(FILE_A, 1)], LINES_SCHEMA)
    whole, narrow = (ingest_rows(lines, origins_frame(spark), "2024-01-01", "2024-01-01", payload=p) for p in (True, False))
    assert "StructField(raw," in _plan(whole) and "StructField(raw," not in _plan(narrow)
    kept = ["a_unique_identifier", "occurred_at", "event_origin"]
    assert sorted(narrow.select(kept).collect(), key=str) == sorted(whole.select(kept).collect(), key=str)
