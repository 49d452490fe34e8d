"""Partition keys, slice paths, surrogate keys and folder parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hourtally.functions.eventtime import utc_day, utc_hour

# Scheduler partition key: the hour after the data hour, 'yyyy-MM-dd-HH:mm'.
PARTITION_KEY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}-[0-9]{2}:[0-9]{2}$"
# '{prefix}{yyyy-MM-dd}/{name}': an object directly inside an origin's day folder.
FOLDER_KEY_PATTERN = r"^(.*/)([0-9]{4}-[0-9]{2}-[0-9]{2})/([^/]+)$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def partition_key_instant(key) -> Column:
    """Parse 'yyyy-MM-dd-HH:mm' as a UTC instant; NULL when it does not parse."""
    k = _col(key)
    text = F.concat(F.substring(k, 1, 10), F.lit("T"), F.substring(k, 12, 5), F.lit(":00Z"))
    parsed = text.try_cast("timestamp")
    # Round trip guards against impossible dates that a lenient cast might shift.
    return F.when(k.rlike(PARTITION_KEY_PATTERN) & (utc_day(parsed) == F.substring(k, 1, 10)), parsed)


def previous_complete_hour(key) -> Column:
    """Data hour a partition key stands for: minutes zeroed, minus one hour."""
    ts = partition_key_instant(key)
    return F.timestamp_micros(
        F.unix_micros(ts) - F.pmod(F.unix_micros(ts), F.lit(3_600_000_000)) - F.lit(3_600_000_000)
    )


def partition_key_for_hour(hour_ts) -> Column:
    """Partition key of a data hour: the hour after it as 'yyyy-MM-dd-HH:00'."""
    nxt = F.timestamp_micros(F.unix_micros(_col(hour_ts)) + F.lit(3_600_000_000))
    return F.concat(utc_day(nxt), F.lit("-"), F.substring(utc_hour(nxt), 12, 2), F.lit(":00"))


def export_path(stage_root: str, hour_ts, origin) -> Column:
    """Staged export location of a slice: root/aggregates/rollups/{key}/{origin}.parquet."""
    return F.concat(
        F.lit(stage_root), F.lit("aggregates/rollups/"), partition_key_for_hour(hour_ts), F.lit("/"),
        _col(origin), F.lit(".parquet"),
    )


def slice_paths(stage_root: str, hour_ts, origin, listing_root: str = "some-partition/") -> Column:
    """A slice's paths: where its rollup is exported, and the folder its events are read from.

    ``export_path`` is stage_root/aggregates/rollups/{partition key}/{origin}.parquet;
    ``input_prefix`` is listing_root/{origin}/{yyyy-MM-dd}/, the whole day folder
    of the data hour.
    """
    h = _col(hour_ts)
    o = _col(origin)
    return F.struct(
        export_path(stage_root, h, o).alias("export_path"),
        F.concat(F.lit(listing_root), o, F.lit("/"), utc_day(h), F.lit("/")).alias("input_prefix"),
    )


def surrogate_key(origin, event_type, day, hour, identifier) -> Column:
    """Origin, event type, day, hour and identifier joined by '|', NULL parts left out.

    The key omits ``another_id`` and is therefore not unique per rollup row.
    """
    return F.concat_ws("|", _col(origin), _col(event_type), _col(day), _col(hour), _col(identifier))


def ids_to_string(c) -> Column:
    """An integer id as decimal text; NULL stays NULL."""
    return _col(c).try_cast("string")


def folder_prefix(key) -> Column:
    """What stands before the day folder of an object key, with its last slash."""
    k = _col(key)
    return F.left(k, F.length(k) - F.length(F.substring_index(k, "/", -2)))


def folder_day(key) -> Column:
    """The 'yyyy-MM-dd' folder of an object key, NULL if it has none or it is no real date.

    Plain text steps, since the key of every event line passes here.
    """
    k = _col(key)
    day = F.substring_index(F.substring_index(k, "/", -2), "/", 1)
    inside = (folder_prefix(k) != "") & ~k.endswith("/")
    return F.when(inside & (day.try_cast("date").cast("string") == day), day)


def object_name(key) -> Column:
    return F.regexp_extract(_col(key), FOLDER_KEY_PATTERN, 3)
