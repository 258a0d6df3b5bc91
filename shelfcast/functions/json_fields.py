"""Strictly typed JSON field extraction. For duplicate keys, the last value is used.

``from_json`` with a schema cannot distinguish a missing field from an explicit null and coerces
between types, and the variant type rejects duplicate keys. Objects are therefore parsed into
key-value entries with string values. Every JSON string is first prefixed with a marker to
distinguish ``"7"`` from ``7``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    map_entries,
    regexp_replace,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from shelfcast.functions.numbers import NUMBER_PATTERN, parse_integer

_JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'
_MARKER = "@"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_json_object(text: Column) -> Column:
    """Parse exactly one JSON object into its entries, or return null for any other input.

    Spark stops parsing after the first value and would accept ``{"a": 1} junk``. To reject trailing
    content, the text is wrapped in an array with its own hash as a sentinel, which must be parsed
    as the second element.
    """
    sentinel = xxhash64(text).cast("string")
    marked_json = regexp_replace(text, _JSON_STRING_PATTERN, f'"{_MARKER}$1"')
    wrapped_json = concat(lit("["), marked_json, lit(","), sentinel, lit("]"))
    items = from_json(wrapped_json, "array<string>", _STRICT_JSON_OPTIONS)
    validated = F.filter(array(items), lambda pair: get(pair, 1) == sentinel)
    return as_object(get(get(validated, 0), 0))


def get_field(entries: Column, key: str) -> Column:
    """Return a field's value. Only a missing field gives SQL null; JSON null counts as a value."""
    matches = F.filter(entries, lambda entry: entry["key"] == _MARKER + key)
    values = transform(matches, lambda entry: coalesce(entry["value"], lit("null")))
    return try_element_at(values, lit(-1))


def as_object(value: Column) -> Column:
    """Parse a JSON object into its ordered entries, or return null."""
    return map_entries(from_json(value, "map<string, string>", _STRICT_JSON_OPTIONS))


def as_integer(value: Column, data_type: str = "bigint") -> Column:
    """Parse a JSON integer that fits ``data_type``; null for ``7.0``, ``"7"``, ``true``, etc."""
    return parse_integer(value).try_cast(data_type)


def as_number(value: Column) -> Column:
    """Parse any JSON number as a double, or return null."""
    return when(value.rlike(NUMBER_PATTERN), value.try_cast("double"))


def as_list(value: Column) -> Column:
    """Parse a JSON array into its elements, or return null."""
    return from_json(value, "array<string>", _STRICT_JSON_OPTIONS)
