"""Column expressions shared by the operators. All run JVM-side, with no Python UDF."""

from questlog.functions.jsonvals import (
    integer_text,
    is_json,
    json_object,
    utf8_status,
)
from questlog.functions.text import first_code_points, strip_space, words
from questlog.functions.timecodes import (
    iso_instant,
    offset_to_seconds,
    seconds_to_offset,
    utc_date,
    utc_iso_micros,
)

__all__ = [
    "first_code_points",
    "integer_text",
    "is_json",
    "iso_instant",
    "json_object",
    "offset_to_seconds",
    "seconds_to_offset",
    "strip_space",
    "utc_date",
    "utc_iso_micros",
    "utf8_status",
    "words",
]
