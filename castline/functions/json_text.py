"""Strict JSON parsing.

By default, ``from_json`` accepts single quotes and trailing text, coerces an object to a single-element
array, and returns partial results for truncated documents. These functions reject such input.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    from_json,
    lit,
    regexp_replace,
    substr,
    to_json,
    transform,
    when,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
}
_END_SENTINEL = "end of the document"

# Prefix added to every JSON string, including keys, to distinguish 7 from "7" when both are parsed as strings.
_TAG = "~"
_STRING_PATTERN = r'"([^"\\]*+(?:\\.[^"\\]*+)*+")'


def _is_json_document(text: Column, opening_bracket: str) -> Column:
    """Check for exactly one complete JSON value: an appended sentinel must parse as the second and last element."""
    elements = from_json(
        concat(lit("["), text, lit(f',"{_END_SENTINEL}"]')),
        "array<string>",
        _STRICT_JSON_OPTIONS,
    )
    is_complete = F.slice(elements, 2, 2) == lit([_END_SENTINEL])
    return coalesce(
        text.rlike(rf"^[ \t\r\n]*\{opening_bracket}") & is_complete, lit(False)
    )


def is_json_object(text: Column) -> Column:
    return _is_json_document(text, "{")


def is_json_array(text: Column) -> Column:
    return _is_json_document(text, "[")


def parse_validated_json(text: Column, schema: str) -> Column:
    """Parse JSON that is already known to be well-formed."""
    return from_json(text, schema, _STRICT_JSON_OPTIONS)


def parse_object(text: Column, schema: str) -> Column:
    """Parse a single well-formed JSON object into a struct with ``schema``. Return null for any other input."""
    return when(is_json_object(text), parse_validated_json(text, schema))


def parse_array(text: Column, element_type: str) -> Column:
    """Parse a single well-formed JSON array into an array of ``element_type``. Return null for any other input."""
    return when(
        is_json_array(text), parse_validated_json(text, f"array<{element_type}>")
    )


def _tag_strings(text: Column) -> Column:
    return regexp_replace(text, _STRING_PATTERN, f'"{_TAG}$1')


def _parse_tagged_fields(tagged_json: Column, keys: Iterable[str]) -> Column:
    return parse_validated_json(
        tagged_json, ", ".join(f"`{_TAG}{key}` string" for key in keys)
    )


def parse_untyped_object(text: Column, keys: Iterable[str]) -> Column:
    """Parse object fields of any JSON type for use with ``typed_field``. Duplicate keys keep the last value."""
    return when(is_json_object(text), _parse_tagged_fields(_tag_strings(text), keys))


def parse_untyped_array(text: Column, keys: Iterable[str]) -> Column:
    """Parse each element of a well-formed JSON array like ``parse_untyped_object``. Non-objects become null."""
    elements = when(
        is_json_array(text), parse_validated_json(_tag_strings(text), "array<string>")
    )
    return transform(
        elements,
        lambda element: when(
            element.startswith("{"), _parse_tagged_fields(element, keys)
        ),
    )


def typed_field(fields: Column, key: str, sql_type: str) -> Column:
    """Extract a string or numeric field from an untyped object, or null if it is missing or has another JSON type."""
    value = fields[_TAG + key]
    if sql_type == "string":
        return when(value.startswith(_TAG), substr(value, lit(2)))
    return value.try_cast(sql_type)


def to_json_with_nulls(value: Column) -> Column:
    return to_json(value, {"ignoreNullFields": "false"})
