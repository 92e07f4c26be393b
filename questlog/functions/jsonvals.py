"""Typing loosely-structured JSON values.

Producers write JSON by hand, so a field may be missing, an explicit null, a
string, or any other JSON value, and a key may come twice. Fields are read as the
text they have in the message, not as values that are written out again.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def utf8_status(value: Column) -> tuple[Column, Column]:
    """``(text, valid)`` for a binary column: its UTF-8 text and whether the bytes are valid."""
    text = value.cast("string")
    return text, F.is_valid_utf8(text)


def is_json(text: Column) -> Column:
    """Whether text holds exactly one JSON value, with or without white space around it.

    Spark's parser ignores what follows a value. In brackets, such a rest is an error or
    a second element, unless it closes the bracket itself; then it is an error in braces.
    """
    listed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", _STRICT)
    member = F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), "v string", _STRICT)
    closes = text.contains("]") & member["v"].isNull()
    return F.coalesce((F.size(listed) == 1) & ~closes, F.lit(False))


def starts_object(text: Column) -> Column:
    return text.rlike(r"^[ \t\r\n]*\{")


def _as_written(text: Column, name: str, value: Column) -> Column:
    """``value``, with the digits it has in ``text`` where it is a number with a fraction or exponent."""
    written = F.regexp_extract_all(text, F.lit(rf'"{name}"\s*:\s*(-?[0-9][0-9.eE+-]*)'), F.lit(1))
    same = F.filter(written, lambda x: x.try_cast("double") == value.try_cast("double"))
    return F.when(value.rlike(r"^-?[0-9.]+(E-?[0-9]+)?\z") & value.contains("."), F.coalesce(F.try_element_at(same, F.lit(-1)), value)).otherwise(value)


def json_object(text: Column, fields: Sequence[str]) -> Column:
    """The ``fields`` of a JSON object as a struct of texts; of a repeated key the last value counts.

    A JSON string is taken as is, any other value as compact JSON text, missing or null
    as null. ``text`` must hold one JSON object. Numbers inside nested values are in
    their shortest form.
    """
    schema = ", ".join(f"`{name}` string" for name in fields)
    # The lambda keeps the parse from being repeated for each field.
    parsed = F.transform(F.array(F.from_json(text, schema, _STRICT)), lambda o: F.struct(*[_as_written(text, n, o[n]).alias(n) for n in fields]))
    return F.get(parsed, F.lit(0))


def integer_text(text: Column) -> Column:
    """An optional sign and ASCII digits within INT range as an integer, anything else as null."""
    return F.when(text.rlike(r"^[+-]?[0-9]+\z"), text.try_cast("int")).cast("int")
