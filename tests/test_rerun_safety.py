"""Runs that are repeated, interrupted or fed with unusual lines."""

import json
import os

from pyspark.sql import functions as F

from hourtally.functions.payload import invalid_reason, json_payload, parse_body
from hourtally.sources.listing import origins_frame
from hourtally.streaming.events import StreamTargets, read_stream_lake, run_event_stream

from tests.golden import FOLDER, write_lines


def test_text_after_the_object_is_not_json(spark):
    # made-up lines with text after the object
    bodies = ['{"a_unique_identifier":1}] junk', '{"a_unique_identifier":1}]{}', '{"raw":[{"a":1}],"another_id":2}']
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    got = [r.reason for r in df.select(invalid_reason("body", parse_body("body")).alias("reason")).collect()]
    assert got == ["not_json", "not_json", None]


def test_long_numbers_in_range_are_valid(spark):
    bodies = ['{"a_unique_identifier":"00000000123"}', '{"another_id":"00000000003000000000"}',
              '{"occurred_at":"2024-01-01T10:00:00.123456789012Z"}']
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    got = [r.reason for r in df.select(invalid_reason("body", parse_body("body")).alias("reason")).collect()]
    assert got == [None, "bad_id", None]


def test_raw_strings_stay_strings(spark):
    bodies = ['{"raw":"[1]"}', '{"raw":"[1]] x"}', '{"raw":5,"source":{"raw":"y"}}', '{"raw":{"raw":"y"}}', '{"raw":"{}"}', '{"raw":""}']
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    for r in df.select("body", json_payload(parse_body("body")["raw"], F.col("body")).alias("raw")).collect():
        assert json.loads(r.raw) == json.loads(r.body)["raw"], r.body


def test_stream_reads_files_far_older_than_the_newest(spark, workdir):
    landing = os.path.join(workdir, "landing")
    event = '{{"a_unique_identifier":{0},"occurred_at":"2024-01-01T10:00:00Z"}}'
    for n, age_days in ((1, 30), (2, 0)):
        write_lines(landing, f"{FOLDER}/{n}.json.gz", [event.format(n)])
        at = 1_704_200_000 - age_days * 86_400
        os.utime(os.path.join(landing, FOLDER, f"{n}.json.gz"), (at, at))
    targets = StreamTargets(lake_root=os.path.join(workdir, "lake"))
    for _ in range(2):
        run_event_stream(spark, landing, origins_frame(spark), os.path.join(workdir, "checkpoint"), targets, max_files_per_trigger=1)
    assert sorted(r.a_unique_identifier for r in read_stream_lake(spark, targets.lake_root).collect()) == [1, 2]
