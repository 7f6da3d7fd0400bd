"""CSV dumps of a collector's database: one directory of CSV files, with headers, per table.

The format matches PostgreSQL's ``COPY ... CSV``. An unquoted empty field is null and a quoted one
is an empty string. Embedded quotes are doubled, booleans are ``t`` or ``f``, timestamps are UTC,
and arrays are enclosed in braces. Strings may contain newlines, so files are not splittable: each
is read by a single task, and large tables should be exported as many files.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmill.functions.times import parse_date_sql
from oddsmill.sources.feeds import to_ddl_schema

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    # Set explicitly, or the reader normalizes line endings inside string values.
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_TIMESTAMP_OPTIONS = {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSS"}
_ARRAY_ITEM_PATTERN = r'"(?:[^"\\]++|\\.)*+"|[^,"\\{}]++'


def write_dump(df: DataFrame, columns: Mapping[str, str], dump_dir: str) -> None:
    """Write the given columns as CSV to `dump_dir`, which must not already exist."""
    serialized_columns = (
        _serialize_column(name, sql_type).alias(name)
        for name, sql_type in columns.items()
    )
    df.select(*serialized_columns).write.options(
        **_CSV_OPTIONS, **_TIMESTAMP_OPTIONS
    ).csv(dump_dir)


def read_dump(
    spark: SparkSession, columns: Mapping[str, str], dump_dir: str
) -> DataFrame:
    """Read a dump into typed records, each with its source ``file`` and any rejection ``reason``.

    ``reason`` is 'malformed' for a wrong field count, or 'bad_<column>' for the first column that
    cannot be parsed as its declared type. ``record`` holds the raw record. The read fails unless
    the header lists exactly the declared columns, in order.
    """
    options = {
        "multiLine": "true",
        "enforceSchema": "false",
        # If unset, the reader defaults this to the NUL character and drops it from the data.
        "charToEscapeQuoteEscaping": '"',
        "columnNameOfCorruptRecord": "malformed",
        # The reader substitutes this sentinel for unquoted empty fields, so only those become null.
        "nullValue": uuid.uuid4().hex,
    }
    schema = to_ddl_schema(dict.fromkeys([*columns, "malformed"], "STRING"))
    raw_df = spark.read.schema(schema).options(**_CSV_OPTIONS, **options).csv(dump_dir)
    parsed_df = raw_df.select(
        *(
            _parse_column(name, sql_type).alias(name)
            for name, sql_type in columns.items()
        ),
        F.struct("*").alias("texts"),
        F.col("_metadata.file_path").alias("file"),
    )
    parse_error_cases = " ".join(
        f"WHEN {name} IS NULL AND texts.{name} IS NOT NULL THEN 'bad_{name}'"
        for name, sql_type in columns.items()
        if sql_type != "STRING"
    )
    return parsed_df.selectExpr(
        *columns,
        "file",
        f"CASE WHEN texts.malformed IS NOT NULL THEN 'malformed' {parse_error_cases} END AS reason",
        "coalesce(texts.malformed, to_json(texts)) AS record",
    )


def _serialize_column(name: str, sql_type: str) -> Column:
    if sql_type == "BOOLEAN":
        return F.when(F.col(name), "t").when(~F.col(name), "f")
    if sql_type != "ARRAY<STRING>":
        return F.col(name)

    def quote_item(item: Column) -> Column:
        escaped = F.regexp_replace(item, r'["\\]', r"\\$0")
        return F.coalesce(F.concat(F.lit('"'), escaped, F.lit('"')), F.lit("NULL"))

    return F.concat(
        F.lit("{"), F.array_join(F.transform(name, quote_item), ","), F.lit("}")
    )


def _parse_column(name: str, sql_type: str) -> Column:
    raw_value = F.col(name)
    if sql_type == "BOOLEAN":
        return F.when(raw_value == "t", True).when(raw_value == "f", False)
    if sql_type == "TIMESTAMP":
        extended_year_ts = F.when(
            raw_value.rlike(r"^[+-]?\d{5,6}-"), F.concat(raw_value, F.lit("Z"))
        )
        return F.coalesce(
            F.expr(parse_date_sql(name)), extended_year_ts.try_cast("timestamp")
        )
    if sql_type != "ARRAY<STRING>":
        return raw_value.try_cast(sql_type)

    def unquote_item(item: Column) -> Column:
        unescaped = F.regexp_replace(
            item.substr(F.lit(2), F.length(item) - 2), r"(?s)\\(.)", "$1"
        )
        return F.when(item.startswith('"'), unescaped).when(item != "NULL", item)

    is_array = raw_value.rlike(
        rf"(?s)^\{{(?:(?:{_ARRAY_ITEM_PATTERN})(?:,(?:{_ARRAY_ITEM_PATTERN}))*+)?\}}\z"
    )
    items = F.regexp_extract_all(raw_value, F.lit(f"(?s){_ARRAY_ITEM_PATTERN}"), 0)
    return F.when(is_array, F.transform(items, unquote_item))
