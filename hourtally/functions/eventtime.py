"""Event-time parsing and UTC bucketing.

All texts are computed from the instant's epoch microseconds, so results never
depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000

# ISO-8601 date-time: 'T' or space, seconds, optional fraction, optional 'Z' or +hh:mm offset.
ISO_INSTANT_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?$"
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_time(text) -> Column:
    """Parse ISO-8601 text as an instant; text without an offset is UTC.

    Returns NULL for NULL or for text that is not an ISO-8601 date-time.  Digits
    beyond microseconds are cut off.
    """
    t = _col(text)
    has_offset = t.endswith("Z") | F.substring(t, -6, 1).isin("+", "-")  # plain text tests, since every event passes here
    with_zone = F.when(has_offset, t).otherwise(F.concat(t, F.lit("Z")))
    return F.when(t.rlike(ISO_INSTANT_PATTERN), with_zone.try_cast("timestamp"))


def _epoch_day(ts: Column) -> Column:
    micros = F.unix_micros(ts)
    return ((micros - F.pmod(micros, F.lit(_MICROS_PER_DAY))) / F.lit(_MICROS_PER_DAY)).cast("int")


def utc_day(ts) -> Column:
    """UTC calendar day of an instant as 'yyyy-MM-dd'."""
    return F.date_from_unix_date(_epoch_day(_col(ts))).cast("string")


def utc_hour_of_day(ts) -> Column:
    """UTC hour of day (0-23) of an instant."""
    micros = F.unix_micros(_col(ts))
    return (F.pmod(micros, F.lit(_MICROS_PER_DAY)) / F.lit(_MICROS_PER_HOUR)).cast("int")


def utc_hour(ts) -> Column:
    """Start of the UTC hour of an instant as 'yyyy-MM-dd HH:00:00'."""
    t = _col(ts)
    return F.when(t.isNotNull(), F.concat(
        utc_day(t), F.lit(" "), F.lpad(utc_hour_of_day(t).cast("string"), 2, "0"), F.lit(":00:00"),
    ))


def utc_text(ts) -> Column:
    """An instant as UTC text 'yyyy-MM-dd HH:mm:ss.SSSSSS'."""
    t = _col(ts)
    micros_of_day = F.pmod(F.unix_micros(t), F.lit(_MICROS_PER_DAY))
    return F.when(t.isNotNull(), F.format_string(
        "%s %02d:%02d:%02d.%06d",
        utc_day(t),
        (micros_of_day / F.lit(_MICROS_PER_HOUR)).cast("int"),
        F.pmod((micros_of_day / F.lit(60_000_000)).cast("long"), F.lit(60)),
        F.pmod((micros_of_day / F.lit(1_000_000)).cast("long"), F.lit(60)),
        F.pmod(micros_of_day, F.lit(1_000_000)),
    ))


def hour_start(hour_text) -> Column:
    """'yyyy-MM-dd HH:00:00' UTC text back to an instant."""
    return F.concat(_col(hour_text), F.lit("Z")).try_cast("timestamp")


def received_at(fixed: str | None = None) -> Column:
    """Processing-time stamp as UTC text, one value per query; fixed for tests."""
    if fixed is not None:
        return F.lit(fixed)
    return utc_text(F.current_timestamp())


def seconds_between(later, earlier) -> Column:
    """Whole seconds from ``earlier`` to ``later``, rounded down (may be negative)."""
    diff = F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))
    return F.floor(diff / F.lit(1_000_000)).cast("long")
