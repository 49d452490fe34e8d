"""Column functions: event time, ids, keys, paths and payloads."""

from hourtally.functions.eventtime import (
    hour_start,
    parse_event_time,
    received_at,
    seconds_between,
    utc_day,
    utc_hour,
    utc_hour_of_day,
    utc_text,
)
from hourtally.functions.keys import (
    export_path,
    folder_day,
    ids_to_string,
    partition_key_for_hour,
    partition_key_instant,
    previous_complete_hour,
    slice_paths,
    surrogate_key,
)
from hourtally.functions.payload import invalid_reason, json_payload, parse_body

__all__ = [
    "export_path",
    "folder_day",
    "hour_start",
    "ids_to_string",
    "invalid_reason",
    "json_payload",
    "parse_body",
    "parse_event_time",
    "partition_key_for_hour",
    "partition_key_instant",
    "previous_complete_hour",
    "received_at",
    "seconds_between",
    "slice_paths",
    "surrogate_key",
    "utc_day",
    "utc_hour",
    "utc_hour_of_day",
    "utc_text",
]
