"""Parsing and validating one event line.

A line is valid when it is exactly one JSON object, both ids are absent, null
or 32-bit integers (numbers or integer text), and ``occurred_at`` is absent,
null or ISO-8601 text.  All checks are built-in expressions, evaluated in the
JVM inside whole-stage code generation where Spark allows it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hourtally.functions.eventtime import ISO_INSTANT_PATTERN, parse_event_time

CORRUPT_FIELD = "_corrupt_line"
# Every declared key read as text, so ids and times can be checked before casting.
# For ``raw`` the reader returns objects, arrays, numbers and booleans as their
# JSON text in source key order, and strings without their quotes.
PARSE_KEYS = (
    "a_unique_identifier: string, another_id: string, event_type: string, occurred_at: string, "
    "source: string, raw: string"
)
# The keys the checks need, and the short event type; passes that need no payload parse this narrower shape.
CHECK_KEYS = "a_unique_identifier: string, another_id: string, event_type: string, occurred_at: string"
PARSE_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_FIELD,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "maxNestingDepth": "1001",  # a line may nest as deep as other JSON functions allow, although it is read inside a list
}

REASON_NOT_JSON = "not_json"
REASON_BAD_ID = "bad_id"
REASON_BAD_TIME = "bad_time"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_body(body, payload: bool = True) -> Column:
    """The line's declared keys as a struct (missing keys are NULL, others dropped).

    NULL unless the text is exactly one JSON object with nothing after it.  The
    text is read as the only item of a list, so one pass over it tells both.
    Without ``payload`` only ``CHECK_KEYS`` are extracted, so large ``raw``
    values are skipped rather than copied.
    """
    b = _col(body)
    schema = f"v array<struct<{PARSE_KEYS if payload else CHECK_KEYS}>>, {CORRUPT_FIELD} string"
    listed = F.from_json(F.concat(F.lit('{"v":['), b, F.lit("]}")), schema, PARSE_OPTIONS)
    # Text after the object can only end that list early with a bracket, which no object would take.
    in_object = F.json_object_keys(F.concat(F.lit('{"v":'), b, F.lit("}"))).isNotNull()
    nothing_after = F.when(b.contains("]") & b.rlike(r"\}\s*\]"), in_object).otherwise(F.lit(True))

    def only_item(line: Column) -> Column:
        return F.when(line[CORRUPT_FIELD].isNull() & (F.size(line["v"]) == 1) & nothing_after, line["v"][0])

    return F.transform(F.array(listed), only_item)[0]


def is_int32_text(c) -> Column:
    t = _col(c)
    return F.coalesce(t.rlike(r"^-?[0-9]+$") & t.try_cast("int").isNotNull(), F.lit(False))


def bad_id(c) -> Column:
    return _col(c).isNotNull() & ~is_int32_text(c)


def bad_time(c) -> Column:
    t = _col(c)
    return t.isNotNull() & (~F.coalesce(t.rlike(ISO_INSTANT_PATTERN), F.lit(False)) | parse_event_time(t).isNull())


def invalid_reason(body, parsed: Column, parsed_time: Column | None = None) -> Column:
    """First failed check: 'not_json', 'bad_id', 'bad_time'; NULL for a valid line.

    ``parsed_time`` may pass the already parsed time so it is not parsed twice.
    """
    t = parsed["occurred_at"]
    time_bad = bad_time(t) if parsed_time is None else (t.isNotNull() & parsed_time.isNull())
    return (
        F.when(parsed.isNull(), F.lit(REASON_NOT_JSON))
        .when(bad_id(parsed["a_unique_identifier"]) | bad_id(parsed["another_id"]), F.lit(REASON_BAD_ID))
        .when(time_bad, F.lit(REASON_BAD_TIME))
    )


def json_string_literal(text) -> Column:
    """Text as a JSON string literal (quoted and escaped)."""
    return F.regexp_extract(F.to_json(F.struct(_col(text).alias("v"))), r'^\{"v":(.*)\}$', 1)


def json_payload(raw_text, body) -> Column:
    """The ``raw`` value as JSON text; JSON null and absence are SQL NULL.

    ``raw_text`` is the reader's text of the value.  Non-string values already
    are JSON text; a string value comes back unquoted and is quoted again.  The
    value's type is looked up only in lines that spell some "raw" with a quote,
    or that may spell the key with escapes.
    """
    t = _col(raw_text)
    one_value = F.coalesce(F.json_array_length(F.concat(F.lit("["), t, F.lit("]"))) == 1, F.lit(False))
    quoted_in_line = _col(body).rlike(r'"raw"\s*:\s*"')
    kind = F.schema_of_variant(F.from_json(_col(body), "raw variant")["raw"])
    is_string = F.when(quoted_in_line, F.coalesce(kind == "STRING", ~one_value)).otherwise(
        _col(body).contains("\\u") & ~one_value
    )
    return F.when(t.isNotNull(), F.when(is_string, json_string_literal(t)).otherwise(t))
