import datetime as dt

from pyspark.sql import functions as F

from hourtally.functions import (
    parse_event_time,
    partition_key_for_hour,
    previous_complete_hour,
    surrogate_key,
    utc_day,
    utc_hour,
)
from hourtally.functions.payload import invalid_reason, json_payload, parse_body
from hourtally.functions.keys import folder_day, partition_key_instant
from hourtally.schemas import LINES_SCHEMA
from hourtally.sources.lines import parse_lines


def _rows(spark, data, schema):
    return spark.createDataFrame(data, schema)


def test_event_time_offsets_and_buckets(spark):
    cases = [
        ("2024-01-01T10:00:00Z", "2024-01-01", "2024-01-01 10:00:00"),
        ("2024-01-01T05:59:59.999999-05:00", "2024-01-01", "2024-01-01 10:00:00"),
        ("2024-01-01T16:00:00+05:30", "2024-01-01", "2024-01-01 10:00:00"),
        ("2024-01-01 10:15:00", "2024-01-01", "2024-01-01 10:00:00"),
        ("2024-01-01T00:30:00+02:00", "2023-12-31", "2023-12-31 22:00:00"),
        ("2024-02-29T23:59:59Z", "2024-02-29", "2024-02-29 23:00:00"),
    ]
    df = _rows(spark, [(c[0],) for c in cases], "t string").select(
        "t", utc_day(parse_event_time("t")).alias("d"), utc_hour(parse_event_time("t")).alias("h")
    )
    got = {r.t: (r.d, r.h) for r in df.collect()}
    for text, day, hour in cases:
        assert got[text] == (day, hour), text


def test_results_do_not_depend_on_session_time_zone(spark):
    texts = [("2024-03-10 07:30:00",), ("2024-11-03T05:30:00Z",), ("2024-01-01T05:59:59.999999-05:00",)]
    df = _rows(spark, texts, "t string")
    expr = [utc_hour(parse_event_time("t")).alias("h"), F.unix_micros(parse_event_time("t")).alias("u")]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        ny = sorted(tuple(r) for r in df.select(*expr).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    utc = sorted(tuple(r) for r in df.select(*expr).collect())
    assert ny == utc
    assert ("2024-03-10 07:00:00", 1710055800000000) in utc


def test_bad_times_do_not_parse(spark):
    bad = [("bad",), ("01/02/2024",), ("2024-02-30T10:00:00Z",), ("1704103200",), ("2024-01-01",)]
    got = _rows(spark, bad, "t string").select(parse_event_time("t").alias("p")).collect()
    assert all(r.p is None for r in got)


def test_partition_keys(spark):
    keys = [("2023-12-01-11:15",), ("2024-01-01-01:00",), ("2024-03-01-00:00",), ("2024-02-30-07:00",), ("oops",)]
    df = _rows(spark, keys, "k string").select(
        "k", utc_day(previous_complete_hour("k")).alias("d"), utc_hour(previous_complete_hour("k")).alias("h"),
        partition_key_instant("k").isNotNull().alias("valid"),
    )
    got = {r.k: (r.d, r.h, r.valid) for r in df.collect()}
    assert got["2023-12-01-11:15"] == ("2023-12-01", "2023-12-01 10:00:00", True)
    assert got["2024-01-01-01:00"] == ("2024-01-01", "2024-01-01 00:00:00", True)
    assert got["2024-03-01-00:00"] == ("2024-02-29", "2024-02-29 23:00:00", True)
    assert got["2024-02-30-07:00"] == (None, None, False)
    assert got["oops"] == (None, None, False)


def test_partition_key_for_hour_round_trips(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 2, 29, 23, 0),)], "h timestamp").select(
        partition_key_for_hour("h").alias("k")
    )
    assert df.first().k == "2024-03-01-00:00"


def test_surrogate_key_leaves_out_nulls(spark):
    df = _rows(
        spark,
        [("prod-app", "click", "2024-01-01", "2024-01-01 10:00:00", "1"),
         ("prod-app", None, "2024-01-01", "2024-01-01 10:00:00", "4"),
         ("prod-app", "view", "2024-01-01", "2024-01-01 10:00:00", None),
         ("prod-app", "", "2024-01-01", "2024-01-01 10:00:00", "2")],
        "o string, e string, d string, h string, i string",
    ).select(surrogate_key("o", "e", "d", "h", "i").alias("k"))
    assert [r.k for r in df.collect()] == [
        "prod-app|click|2024-01-01|2024-01-01 10:00:00|1",
        "prod-app|2024-01-01|2024-01-01 10:00:00|4",
        "prod-app|view|2024-01-01|2024-01-01 10:00:00",
        "prod-app||2024-01-01|2024-01-01 10:00:00|2",
    ]


def test_line_validation_reasons(spark):
    lines = [
        ('{"a_unique_identifier":1,"another_id":10,"occurred_at":"2024-01-01T10:00:00Z"}', None),
        ('{"a_unique_identifier":"4","another_id":null,"event_type":null}', None),
        ('{"another_id":10,"extra":true}', None),
        ("{oops", "not_json"),
        ('{"a_unique_identifier":1,"event_type":"cli', "not_json"),
        ("[1,2]", "not_json"),
        ('{"a":1} trailing', "not_json"),
        ("{'a_unique_identifier':1}", "not_json"),
        ('{"a_unique_identifier":"abc"}', "bad_id"),
        ('{"a_unique_identifier":3.7}', "bad_id"),
        ('{"another_id":3000000000}', "bad_id"),
        ('{"a_unique_identifier":-2147483648,"another_id":2147483647}', None),
        ('{"a_unique_identifier":"abc","occurred_at":"bad"}', "bad_id"),
        ('{"occurred_at":"bad"}', "bad_time"),
        ('{"occurred_at":1704103200}', "bad_time"),
        ('{"occurred_at":"02/01/2024 10:00"}', "bad_time"),
        ('{"occurred_at":null}', None),
    ]
    df = _rows(spark, [(b,) for b, _ in lines], "body string")
    got = [r.reason for r in df.select(invalid_reason("body", parse_body("body")).alias("reason")).collect()]
    assert got == [reason for _, reason in lines]


def test_raw_payload_keeps_json_types(spark):
    import json

    lines = [
        '{"raw":{"k":1,"a":[1,2]}}',
        '{"raw":[1,2]}',
        '{"raw":"abc"}',
        '{"raw":"123"}',
        '{"raw":123}',
        '{"raw":true}',
        '{"raw":null}',
        '{"x":1}',
        '{"raw":"caf\\u00e9 \\"quoted\\""}',
    ]
    df = _rows(spark, [(b,) for b in lines], "body string")
    out = df.select("body", json_payload(parse_body("body")["raw"], F.col("body")).alias("raw")).collect()
    for r in out:
        expected = json.loads(r.body).get("raw")
        if expected is None:
            assert r.raw is None
        else:
            assert json.loads(r.raw) == expected, r.body


def test_folder_day_rejects_impossible_dates(spark):
    keys = [("some-partition/prod-app/2024-02-29/a.json.gz",), ("some-partition/prod-app/2024-02-30/a.json.gz",),
            ("some-partition/prod-app/a.json.gz",)]
    got = [r.d for r in _rows(spark, keys, "k string").select(folder_day("k").alias("d")).collect()]
    assert got == ["2024-02-29", None, None]


def test_slice_paths(spark):
    from hourtally.functions import slice_paths

    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 10, 0), "prod-app")], "h timestamp, o string")
    got = df.select(slice_paths("stage/", "h", "o").alias("p")).first().p
    assert got.export_path == "stage/aggregates/rollups/2024-01-01-11:00/prod-app.parquet"
    assert got.input_prefix == "some-partition/prod-app/2024-01-01/"


def test_filters_do_not_parse_a_line_again(spark):
    lines = spark.createDataFrame([("k", 1, '{"a_unique_identifier": 1, "occurred_at": "2024-01-01T00:00:00Z"}')], LINES_SCHEMA)
    good = parse_lines(lines, payload=False).where("reason is null and occurred_at is not null and a_unique_identifier = 1")
    assert good._jdf.queryExecution().optimizedPlan().toString().count("from_json(") == 1
    assert good.count() == 1


def test_event_time_offsets_and_long_fractions(spark):
    texts = ["2024-01-02 03:04:05.123456789012", "2024-01-02T03:04:05.1234567Z", "2024-01-02T08:34:05.123456999+05:30", "2024-01-01T22:04:05.1234569-05:00"]
    micros = spark.createDataFrame([(t,) for t in texts], "t string").select(F.unix_micros(parse_event_time("t")))
    assert {r[0] for r in micros.collect()} == {1_704_164_645_123_456}
