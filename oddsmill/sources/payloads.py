"""Parse the JSON payloads of raw feed lines into typed columns using a declared schema."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsmill.functions.text import parse_strict_json
from oddsmill.functions.times import parse_date_sql

_WORD_BOUNDARY = re.compile(r"(?<=[a-z])(?=[A-Z0-9])")


@dataclass(frozen=True)
class Field:
    """A mapping from a payload key to its target column.

    An invalid value in a checked field invalidates the whole record. In an unchecked field, it
    only results in a null column value.
    """

    key: str
    column: str
    sql_type: str
    checked: bool = True

    @property
    def json_type(self) -> str:
        return (
            self.sql_type if self.checked and self.sql_type != "TIMESTAMP" else "STRING"
        )

    def value_sql(self, parent_sql: str) -> str:
        raw_sql = f"{parent_sql}.`{self.key}`"
        if self.sql_type == "TIMESTAMP":
            return parse_date_sql(raw_sql)
        return (
            raw_sql
            if self.json_type == self.sql_type
            else f"try_cast({raw_sql} AS {self.sql_type})"
        )


def fields(sql_type: str, keys: str, *, checked: bool = True) -> list[Field]:
    """Build fields of a single type from whitespace-separated keys.

    Column names default to the key in snake case. Use ``key:column`` to override the name.
    """
    parsed_specs = (spec.partition(":") for spec in keys.split())
    return [
        Field(key, column or _WORD_BOUNDARY.sub("_", key).lower(), sql_type, checked)
        for key, _, column in parsed_specs
    ]


@dataclass(frozen=True)
class PayloadSchema:
    """The schema of a JSON object: scalar fields, nested objects and arrays of objects.

    If `tells_null_from_absent` is set, the parsed object includes ``null_columns``, which lists the
    columns explicitly set to null in the payload. Objects with checked timestamp fields also
    include a ``bad_date`` flag.
    """

    fields: list[Field]
    objects: Mapping[str, PayloadSchema] = field(default_factory=dict)
    lists: Mapping[str, PayloadSchema] = field(default_factory=dict)
    tells_null_from_absent: bool = False

    @property
    def columns(self) -> dict[str, str]:
        return {f.column: f.sql_type for f in self.fields}

    def columns_of_type(self, sql_type: str) -> list[str]:
        return [f.column for f in self.fields if f.sql_type == sql_type]

    def for_checking(self) -> PayloadSchema:
        """Return the subset of the schema needed to validate a record."""
        return PayloadSchema(
            [f for f in self.fields if f.checked],
            {key: schema.for_checking() for key, schema in self.objects.items()},
            {key: schema.for_checking() for key, schema in self.lists.items()},
        )

    @property
    def json_type(self) -> str:
        field_types = {f.key: f.json_type for f in self.fields}
        field_types |= {key: schema.json_type for key, schema in self.objects.items()}
        field_types |= {
            key: f"ARRAY<{schema.json_type}>" for key, schema in self.lists.items()
        }
        return _struct_type(field_types)

    @property
    def is_verbatim(self) -> bool:
        """Whether the object needs no transformation after JSON parsing."""
        is_passthrough = all(
            (f.key, f.json_type) == (f.column, f.sql_type) for f in self.fields
        )
        return is_passthrough and not (
            self.objects or self.lists or self.tells_null_from_absent
        )


def is_record() -> Column:
    """Return a predicate for lines with a record, excluding failed requests and empty pages."""
    return F.col("fetch_error").isNull() & F.col("payload").isNotNull()


def parse_lines(lines_df: DataFrame, schema: PayloadSchema) -> DataFrame:
    """Add ``line_kind`` and the schema's columns, which are null unless the line is readable.

    ``line_kind`` is 'failed_request', 'empty_page', 'unreadable' or 'readable'. Checked fields must
    match their declared types: numbers must be finite, integers must be written without a
    fractional part, and strings accept any scalar value but not objects or arrays.
    """
    payload = F.when(is_record(), F.col("payload"))
    # A generator blocks predicate pushdown. With a projection, each filter would reparse the JSON.
    parsed_record = F.explode(F.array(parse_strict_json(payload, schema.json_type)))
    # Detecting explicit nulls requires a second, untyped parse, which most payloads can skip.
    raw_map = F.when(
        payload.contains("null"), F.from_json(payload, "MAP<STRING, STRING>")
    )
    line_kind_sql = """CASE
        WHEN fetch_error IS NOT NULL THEN 'failed_request'
        WHEN payload IS NULL THEN 'empty_page'
        WHEN record IS NULL THEN 'unreadable'
        ELSE 'readable'
    END"""
    # Schemas have up to 170 fields, and SQL strings are much faster to send to the JVM than Columns.
    column_exprs = {
        "line_kind": line_kind_sql,
        **_columns_sql(schema, "record", "untyped"),
    }
    type_mismatch_sql = (
        f"{_has_nested_text_sql(schema)} OR {_has_infinity_sql(schema, 'parsed')}"
    )
    return (
        lines_df.select("*", parsed_record.alias("parsed"))
        .select(
            "*",
            F.expr(f"explode(array(IF({type_mismatch_sql}, NULL, parsed))) AS record"),
        )
        .select("*", raw_map.alias("untyped"))
        .selectExpr(
            *lines_df.columns,
            *(f"{sql} AS `{name}`" for name, sql in column_exprs.items()),
        )
    )


def _has_nested_text_sql(schema: PayloadSchema) -> str:
    """Return SQL that detects objects or arrays in checked fields that are parsed as strings.

    Spark coerces such values to JSON strings, so the check needs the raw payload. A regex selects
    candidate payloads, and only those are reparsed to restrict the check to declared keys.
    """
    all_string_keys: set[str] = set()

    def build_variant_schema(node: PayloadSchema) -> str:
        string_keys = [
            f.key for f in node.fields if f.checked and f.json_type == "STRING"
        ]
        all_string_keys.update(string_keys)
        field_types = dict.fromkeys(string_keys, "VARIANT")
        field_types |= {
            key: build_variant_schema(child) for key, child in node.objects.items()
        }
        field_types |= {
            key: f"ARRAY<{build_variant_schema(child)}>"
            for key, child in node.lists.items()
        }
        return _struct_type(field_types)

    pruned_json_sql = f"to_json(from_json(payload, '{build_variant_schema(schema)}'))"
    rlike_clause = rf"""RLIKE r'"({"|".join(sorted(all_string_keys))})"\s*:\s*[\[{{]'"""
    return (
        f"(payload {rlike_clause} AND {pruned_json_sql} {rlike_clause})"
        if all_string_keys
        else "false"
    )


def _has_infinity_sql(schema: PayloadSchema, parent_sql: str) -> str:
    abs_exprs = (
        f"abs({parent_sql}.`{f.key}`)" for f in schema.fields if f.json_type == "DOUBLE"
    )
    # Spark orders NaN above infinity, so this comparison also catches NaN.
    checks = [f"greatest({', '.join(['0D', '0D', *abs_exprs])}) >= double('inf')"]
    checks += [
        _has_infinity_sql(child, f"{parent_sql}.{key}")
        for key, child in schema.objects.items()
    ]
    for key, child in schema.lists.items():
        checks.append(
            f"exists({parent_sql}.{key}, item -> {_has_infinity_sql(child, 'item')})"
        )
    return " OR ".join(checks)


def _struct_type(field_types: Mapping[str, str]) -> str:
    return (
        "STRUCT<"
        + ", ".join(f"`{key}`: {sql_type}" for key, sql_type in field_types.items())
        + ">"
    )


def _columns_sql(
    schema: PayloadSchema, parent_sql: str, raw_map_sql: str
) -> dict[str, str]:
    """Return SQL for each column of an object, given SQL for its typed struct and untyped map."""
    column_exprs = {f.column: f.value_sql(parent_sql) for f in schema.fields}
    for key, child in schema.objects.items():
        child_map_sql = f"from_json({raw_map_sql}['{key}'], 'MAP<STRING, STRING>')"
        column_exprs[key] = _struct_sql(child, f"{parent_sql}.{key}", child_map_sql)
    for key, child in schema.lists.items():
        column_exprs[key] = _list_sql(
            child, f"{parent_sql}.{key}", f"{raw_map_sql}['{key}']"
        )
    if schema.tells_null_from_absent:
        key_column_pairs = ",".join(f"{f.key}:{f.column}" for f in schema.fields)
        null_keys_sql = (
            f"map_keys(map_filter({raw_map_sql}, (name, sent) -> sent IS NULL))"
        )
        null_columns_sql = f"array_compact(transform({null_keys_sql}, name -> str_to_map('{key_column_pairs}')[name]))"
        column_exprs["null_columns"] = f"coalesce({null_columns_sql}, array())"
    timestamp_fields = [
        f for f in schema.fields if f.checked and f.sql_type == "TIMESTAMP"
    ]
    if timestamp_fields:
        invalid_date_checks = (
            f"{parent_sql}.`{f.key}` != '' AND {column_exprs[f.column]} IS NULL"
            for f in timestamp_fields
        )
        column_exprs["bad_date"] = (
            f"coalesce({' OR '.join(invalid_date_checks)}, false)"
        )
    return column_exprs


def _struct_sql(schema: PayloadSchema, parent_sql: str, raw_map_sql: str) -> str:
    struct_fields = (
        f"'{name}', {sql}"
        for name, sql in _columns_sql(schema, parent_sql, raw_map_sql).items()
    )
    return f"named_struct({', '.join(struct_fields)})"


def _list_sql(schema: PayloadSchema, array_sql: str, json_sql: str) -> str:
    if schema.is_verbatim:
        return array_sql
    item_sql = _struct_sql(schema, "item", "untyped_item")
    if not schema.tells_null_from_absent:
        return f"transform({array_sql}, item -> {item_sql})"
    raw_maps_sql = (
        f"coalesce(from_json({json_sql}, 'ARRAY<MAP<STRING, STRING>>'), array())"
    )
    return f"zip_with({array_sql}, {raw_maps_sql}, (item, untyped_item) -> {item_sql})"
