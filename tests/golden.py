"""Nine hand-written events in two gzipped files, and helpers to lay them out as files.

The events are made up for the tests: offsets, hour edges, NULLs, an exact
duplicate line and a quoted id.
"""

import gzip
import os

FILE_A = [
    '{"a_unique_identifier":1,"another_id":10,"event_type":"click","occurred_at":"2024-01-01T10:00:00Z","source":"web","raw":{"k":1}}',
    '{"a_unique_identifier":1,"another_id":10,"event_type":"click","occurred_at":"2024-01-01T05:59:59.999999-05:00","source":"ios","raw":[1,2]}',
    '{"a_unique_identifier":1,"another_id":11,"event_type":"click","occurred_at":"2024-01-01T16:00:00+05:30","raw":"abc"}',
    '{"another_id":10,"event_type":"view","occurred_at":"2024-01-01 10:15:00","extra":true}',
    '{"a_unique_identifier":2,"another_id":20,"event_type":"view","occurred_at":"2024-01-01T11:00:00Z"}',
    '{"a_unique_identifier":2,"another_id":20,"event_type":"view","occurred_at":"2024-01-01T00:30:00+02:00"}',
    '{"a_unique_identifier":3,"another_id":30,"event_type":"view","occurred_at":null}',
]
FILE_B = [
    '{"a_unique_identifier":1,"another_id":10,"event_type":"click","occurred_at":"2024-01-01T10:00:00Z","source":"web","raw":{"k":1}}',
    '{"event_type":null,"occurred_at":"2024-01-01T10:45:00Z","another_id":null,"a_unique_identifier":"4"}',
]
FOLDER = "some-partition/prod-app/2024-01-01"

EXPECTED_HOUR_10 = {
    ("1", "10", "click", 3, "prod-app|click|2024-01-01|2024-01-01 10:00:00|1"),
    ("1", "11", "click", 1, "prod-app|click|2024-01-01|2024-01-01 10:00:00|1"),
    (None, "10", "view", 1, "prod-app|view|2024-01-01|2024-01-01 10:00:00"),
    ("4", None, None, 1, "prod-app|2024-01-01|2024-01-01 10:00:00|4"),
}


def write_lines(root: str, key: str, lines: list[str]) -> str:
    path = os.path.join(root, key)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with gzip.open(path, "wb") as fh:
        fh.write(("\n".join(lines) + "\n").encode())
    return path


def write_golden(root: str) -> None:
    write_lines(root, f"{FOLDER}/a.json.gz", FILE_A)
    write_lines(root, f"{FOLDER}/b.json.gz", FILE_B)
