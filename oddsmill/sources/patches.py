"""Partial updates for wide rows, represented as one map column per record.

A record contains a subset of a large set of keys. Its patch maps only those keys to their string
values, with timestamps encoded as Unix milliseconds and explicit nulls preserved. Patches are
validated, persisted, shuffled and merged as maps, so the query plans are independent of the column
count. Only the final merged patch for each row is cast and expanded into columns.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsmill.functions.times import parse_date_sql
from oddsmill.operators.joins import union_all
from oddsmill.sources.payloads import Field

_OBJECT = "MAP<STRING, VARIANT>"
_DATE = "timestamp_millis(bigint({}))"


def parse_patch(
    payload: Column, fields: Sequence[Field], always: Collection[str] = ()
) -> Column:
    """Parse a well-formed payload into a patch map. Missing keys in `always` are set to null."""
    epoch_millis_sql = f"string(unix_millis({parse_date_sql('text')}))"
    value_sql = f"IF({_is_among('key', _get_timestamp_fields(fields))}, {epoch_millis_sql}, text)"
    payload_map = F.call_function(
        "map_zip_with",
        F.from_json(payload, "MAP<STRING, STRING>"),
        F.expr(f"str_to_map('{','.join(always)}')"),
        F.expr(f"(key, text, absent) -> {value_sql}"),
    )
    is_declared = F.expr(f"(key, text) -> {_is_among('key', fields)}")
    return F.call_function("map_filter", payload_map, is_declared)


def apply_patches(
    stored_df: DataFrame,
    updates_df: DataFrame,
    key_column: str,
    fields: Sequence[Field],
    defaults: Mapping[str, str],
    derived: Mapping[str, Column],
) -> DataFrame:
    """Upsert each ``patch`` in `updates_df` into `stored_df`, in ``seq`` order.

    The result has the columns of `stored_df`. New rows are initialized from the SQL expressions in
    `defaults`, with nulls in the other columns. The `derived` columns are set on every patched row
    and may reference ``patch``. ``is_void`` is true for keys with no stored row and only null
    patches.

    The latest value is selected per field, so partial aggregation reduces hot keys before the
    shuffle. Each stored row is packed into a single VARIANT value for the merge.
    """
    column_types = dict(stored_df.dtypes)
    patch_fields = [field for field in fields if field.column in column_types]
    column_to_key = dict(zip(column_types, column_types)) | {
        field.column: field.key for field in patch_fields
    }
    del column_to_key[key_column]

    def to_variant_sql(column_exprs: Mapping[str, str]) -> str:
        struct_fields = (
            f"{sql} AS `{column_to_key[name]}`"
            for name, sql in column_exprs.items()
            if name in column_to_key
        )
        return f"to_variant_object(struct({', '.join(struct_fields)}))"

    latest_values_df = (
        updates_df.selectExpr(
            key_column, "seq", "explode_outer(patch) AS (field, text)"
        )
        .filter(f"field IS NULL OR {_is_among('field', patch_fields)}")
        .groupBy(key_column, "field")
        .agg(F.expr("max_by(text, seq) AS text"))
    )
    packed_df = stored_df.selectExpr(
        key_column,
        f"{to_variant_sql(dict(zip(column_to_key, column_to_key)))} AS stored",
    )
    entries_sql = "collect_list(IF(field IS NULL, NULL, struct(field, text)))"
    merged_df = (
        union_all([latest_values_df, packed_df])
        .groupBy(key_column)
        .agg(
            F.expr(f"map_from_entries({entries_sql}) AS patch"),
            F.expr("first(stored, true) AS stored"),
        )
    )
    derived_struct = F.struct(
        *(
            derived[name].alias(column_to_key[name])
            for name in column_to_key
            if name in derived
        )
    )
    layers = [
        f"CAST(coalesce(stored, {to_variant_sql(defaults)}) AS {_OBJECT})",
        f"""transform_values(patch, (field, text) -> CASE
            WHEN text IS NULL THEN parse_json('null')
            WHEN {_is_among('field', _get_timestamp_fields(patch_fields))} THEN CAST({_DATE.format('text')} AS VARIANT)
            ELSE CAST(text AS VARIANT) END)""",
        f"CAST(IF(size(patch) = 0, parse_json('{{}}'), derived) AS {_OBJECT})",
    ]
    merge_template = (
        "map_zip_with({}, {}, (field, below, above) -> coalesce(above, below))"
    )
    row_schema = ", ".join(
        f"`{column_to_key[name]}`: {column_types[name]}" for name in column_to_key
    )
    row_sql = f"try_cast(to_variant_object({reduce(merge_template.format, layers)}) AS STRUCT<{row_schema}>)"
    return merged_df.withColumn(
        "derived", F.to_variant_object(derived_struct)
    ).selectExpr(
        key_column,
        f"inline(array({row_sql})) AS ({', '.join(column_to_key)})",
        "stored IS NULL AND size(patch) = 0 AS is_void",
    )


def patch_has_field_sql(field: Field) -> str:
    return f"map_contains_key(patch, '{field.key}')"


def patch_value_sql(field: Field) -> str:
    """Return SQL that extracts a typed value from ``patch``, or null if missing or invalid."""
    raw_sql = f"patch['{field.key}']"
    if field.sql_type == "TIMESTAMP":
        return _DATE.format(raw_sql)
    return (
        raw_sql
        if field.sql_type == "STRING"
        else f"try_cast({raw_sql} AS {field.sql_type})"
    )


def _get_timestamp_fields(fields: Sequence[Field]) -> list[Field]:
    return [field for field in fields if field.sql_type == "TIMESTAMP"]


def _is_among(key_sql: str, fields: Sequence[Field]) -> str:
    return (
        f"{key_sql} IN ({', '.join(repr(field.key) for field in fields)})"
        if fields
        else "false"
    )
