"""Decoding and encoding of broker records and alert messages.

Keys and values travel as UTF-8 bytes.  A reading's value is a JSON object
``{"id", "timestamp", "temperature", "humidity", ...}``; alert messages are
JSON objects too.  Everything here is a Spark column expression, so decoding
stays inside whole-stage code generation and works on streams.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roomwatch.functions.numbers import DECIMAL_PATTERN, strip_ascii_space
from roomwatch.functions.timeutil import floor_seconds_to_time
from roomwatch.sources.schemas import READING_PAYLOAD_SCHEMA


def utf8_text(data: Column) -> Column:
    """Bytes as UTF-8 text; invalid sequences become U+FFFD, null stays null."""
    return F.make_valid_utf8(data.cast("string"))


def unquote(text: Column) -> Column:
    """Remove one pair of surrounding double quotes, if present."""
    quoted = text.startswith('"') & text.endswith('"') & (F.length(text) >= 2)
    return F.when(quoted, text.substr(F.lit(2), F.length(text) - 2)).otherwise(text)


# Only what the JSON standard allows.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _only_value(data: Column, schema: T.DataType) -> Column:
    """Parse bytes that hold exactly one JSON value; null for anything else.

    The text is parsed as the only element of an array, so a second value or
    other text after the first makes the whole invalid instead of being ignored.
    A text that closes the array itself would hide what follows; it is found
    by a second element, which the parser then doesn't reach.
    """
    text = data.cast("string")

    def elements(end: str) -> Column:
        return F.from_json(F.concat(F.lit("["), text, F.lit(end)), T.ArrayType(schema), STRICT_JSON)

    wrapped = elements("]")
    alone = (F.size(wrapped) == 1) & (~F.contains(text, F.lit("]")) | (F.size(elements(",{}]")) == 2))
    return F.when(F.is_valid_utf8(text) & alone, F.get(wrapped, F.lit(0)))


def json_value_text(data: Column) -> Column:
    """The value's text if the bytes are valid UTF-8 JSON other than ``null``, else null.

    Objects and arrays come back as JSON text, so an object begins with a brace.
    """
    return _only_value(data, T.StringType())


def parse_object(data: Column, schema: T.StructType) -> Column:
    """Parse a JSON object value with a fixed schema.

    Null, invalid UTF-8, invalid JSON and JSON that is not an object give a
    null struct, so every field reads as null.  Within a valid object a field
    that does not fit its type is null and the other fields survive.
    """
    return _only_value(data, schema)


def parse_reading(value: Column, schema: T.StructType = READING_PAYLOAD_SCHEMA) -> Column:
    """The reading payload struct of a record value."""
    return parse_object(value, schema)


def number_text_to_seconds(text: Column) -> Column:
    """A JSON number, or a string holding a decimal number, as double seconds.

    ``from_json`` renders number tokens into string fields as their double
    text, so both forms arrive here as text.
    """
    clean = strip_ascii_space(text)
    return F.when(clean.rlike(DECIMAL_PATTERN), clean.try_cast("double"))


def event_time_from_seconds(seconds: Column) -> Column:
    """Epoch seconds to a whole-second UTC timestamp, null beyond range."""
    return floor_seconds_to_time(seconds)


def json_string(text: Column) -> Column:
    """Encode text as a JSON string literal (quotes and escapes added)."""
    array_json = F.to_json(F.array(text))  # ["..."]
    return F.when(text.isNotNull(), array_json.substr(F.lit(2), F.length(array_json) - 2))


def to_json_object(*cols: Column) -> Column:
    """JSON object of the given named columns, in order; null fields omitted."""
    return F.to_json(F.struct(*cols))


def encode_messages(df, key: Column | str | None, fields) -> "DataFrame":
    """Keyed JSON messages: ``key`` as a JSON string (null stays null) and
    ``value`` as a JSON object of ``fields`` in order, null fields omitted.

    ``fields`` are column names or named columns.  Returns ``key, value``.
    """
    key_col = F.col(key) if isinstance(key, str) else key
    encoded_key = json_string(key_col) if key_col is not None else F.lit(None).cast("string")
    cols = [F.col(f) if isinstance(f, str) else f for f in fields]
    return df.select(encoded_key.alias("key"), F.to_json(F.struct(*cols)).alias("value"))
