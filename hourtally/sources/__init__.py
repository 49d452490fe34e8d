"""Sources: listings, event lines, the lake and the stage."""
from hourtally.sources.lines import parse_lines, read_event_lines, read_events_json, strict_events
from hourtally.sources.listing import (
    attach_origin_folder,
    list_objects,
    origins_frame,
    source_file_manifest,
)
from hourtally.sources.tables import path_exists, read_table

__all__ = [
    "attach_origin_folder",
    "list_objects",
    "origins_frame",
    "parse_lines",
    "path_exists",
    "read_event_lines",
    "read_events_json",
    "read_table",
    "source_file_manifest",
    "strict_events",
]
