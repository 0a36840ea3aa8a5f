"""Typed access to JSON objects through Spark's variant type.

On its own, ``from_json`` coerces numbers to strings and ignores trailing content, so it cannot
distinguish valid records from malformed ones. A variant preserves the JSON type of every value.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    schema_of_variant,
    sha2,
    transform,
    when,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_damage",
}


def parse_object(text: Column, keys: Sequence[str]) -> Column:
    """Parse ``keys`` into a struct of variants; null unless ``text`` is exactly one JSON object.

    Other keys are ignored. For duplicate keys, the last value is used.
    """
    # The parser stops after the first value, so wrap it in an array with a sentinel that is parsed
    # next only if just whitespace follows. The sentinel is the input's hash, so it can't be spoofed.
    sentinel = sha2(text, 256)
    wrapped = concat(lit('{"items":['), text, lit(',{"_end":"'), sentinel, lit('"}]}'))
    fields = ", ".join(f"`{key}` variant" for key in keys)
    schema = f"items array<struct<{fields}, _end string>>, _damage string"

    def extract_if_valid(parsed: Column) -> Column:
        is_valid = parsed["_damage"].isNull() & (
            get(parsed["items"], 1)["_end"] == sentinel
        )
        return when(is_valid, get(parsed["items"], 0))

    return transform(
        array(from_json(wrapped, schema, _STRICT_JSON_OPTIONS)), extract_if_valid
    )[0]


def as_text(value: Column) -> Column:
    """Cast any JSON value to a string; JSON null becomes null."""
    return value.try_cast("string")


def as_string(value: Column) -> Column:
    """Return the value if it is a JSON string, otherwise null."""
    return when(schema_of_variant(value) == "STRING", as_text(value))


def as_number(value: Column) -> Column:
    """Return the value as a double if it is a JSON number, otherwise null."""
    is_number = schema_of_variant(value).rlike("^(BIGINT|DOUBLE|DECIMAL)")
    return when(is_number, value.try_cast("double"))


def as_integer(value: Column) -> Column:
    """Return the value as a bigint if it is a whole JSON number, otherwise null."""
    return when(as_number(value) % 1 == 0, value.try_cast("bigint"))
