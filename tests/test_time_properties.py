"""Property test: any instant written as ISO-8601 text with any offset parses back to itself."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hourtally.functions import parse_event_time, utc_day, utc_hour

instants = st.datetimes(min_value=dt.datetime(1971, 1, 1), max_value=dt.datetime(2100, 1, 1))
offsets = st.integers(min_value=-14 * 60, max_value=14 * 60).map(lambda m: dt.timedelta(minutes=m))


def _text(utc: dt.datetime, offset: dt.timedelta, style: int) -> str:
    local = utc + offset
    base = local.strftime("%Y-%m-%dT%H:%M:%S") if style % 2 == 0 else local.strftime("%Y-%m-%d %H:%M:%S")
    if local.microsecond:
        base += f".{local.microsecond:06d}"
    if offset == dt.timedelta(0) and style >= 2:
        return base if style == 2 else base + "Z"
    sign = "+" if offset >= dt.timedelta(0) else "-"
    minutes = abs(int(offset.total_seconds())) // 60
    return f"{base}{sign}{minutes // 60:02d}:{minutes % 60:02d}"


@settings(max_examples=1, deadline=None)
@given(st.lists(st.tuples(instants, offsets, st.integers(min_value=0, max_value=3)), min_size=50, max_size=50))
def test_iso_text_round_trips(spark, cases):
    rows = [(_text(u, o, s), u) for u, o, s in cases]
    df = spark.createDataFrame(rows, "t string, expected timestamp_ntz")
    got = df.select(
        "t", "expected",
        F.unix_micros(parse_event_time("t")).alias("u"),
        utc_day(parse_event_time("t")).alias("d"),
        utc_hour(parse_event_time("t")).alias("h"),
    ).collect()
    epoch = dt.datetime(1970, 1, 1)
    for r in got:
        assert r.u == (r.expected - epoch) // dt.timedelta(microseconds=1), r.t
        assert r.d == r.expected.strftime("%Y-%m-%d")
        assert r.h == r.expected.strftime("%Y-%m-%d %H:00:00")
