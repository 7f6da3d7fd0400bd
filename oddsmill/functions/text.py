"""Column expressions for handling empty strings and parsing numbers and JSON from strings."""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
_DECIMAL_NUMBER_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*\z"
_LEADING_INTEGER_PATTERN = r"(?U)^\s*([+-]?[0-9]+)"


def empty_to_null(text: Column) -> Column:
    return F.when(text != "", text)


def is_non_empty(text: Column) -> Column:
    """Return true if the string is neither null nor empty, otherwise false."""
    return empty_to_null(text).isNotNull()


def starts_with_integer(text: Column) -> Column:
    """Check whether the string starts with digits, after optional whitespace and sign."""
    return text.rlike(_LEADING_INTEGER_PATTERN)


def leading_integer(text: Column) -> Column:
    """Extract the leading integer, e.g. 12 from "12ab". Return null if absent or on overflow."""
    return F.regexp_extract(text, _LEADING_INTEGER_PATTERN, 1).try_cast("long")


def finite_number(text: Column) -> Column:
    """Parse a decimal string as a double; anything else, including NaN and infinity, is null."""
    number = text.try_cast("double")
    return F.when(
        text.rlike(_DECIMAL_NUMBER_PATTERN) & (F.abs(number) <= sys.float_info.max),
        number,
    )


def parse_strict_json(text: Column, sql_type: str) -> Column:
    """Parse the string as exactly one JSON value of the given type, or return null.

    On its own, ``from_json`` ignores trailing content after the first value and returns partial
    results for malformed values. Wrapping the text in a single-element array followed by a
    sentinel field detects both cases.
    """
    wrapped = F.concat(F.lit('{"items":['), text, F.lit('],"complete":true}'))
    schema = f"items ARRAY<{sql_type}>, complete BOOLEAN, corrupt STRING"

    def extract_single_item(parsed: Column) -> Column:
        is_valid = (
            parsed["complete"]
            & parsed["corrupt"].isNull()
            & (F.size(parsed["items"]) == 1)
        )
        return F.when(is_valid, F.get(parsed["items"], 0))

    # Bind the parsed value to a lambda variable so the text is parsed once, not once per reference.
    return F.get(
        F.transform(
            F.array(F.from_json(wrapped, schema, _STRICT_JSON_OPTIONS)),
            extract_single_item,
        ),
        0,
    )


def json_list(text: Column) -> Column:
    """Parse a JSON array into an array of strings; return null if the text is not a JSON array."""
    return parse_strict_json(text, "ARRAY<STRING>")
