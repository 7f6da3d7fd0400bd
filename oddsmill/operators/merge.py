"""Deduplication and upsert logic for merging incoming rows into stored tables.

Each function returns only the rows to write. Arrival order is an explicit column, and rows are
deduplicated by aggregation, which reduces hot keys before the shuffle.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Sentinel that sorts existing rows before all incoming rows.
MIN_ORDER_VALUE = -(2**63)
_NUM_ID_BUCKETS = 1024


def first_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Deduplicate by key, keeping the first row by `order`."""
    return _select_row_per_key("min_by", df, key, order)


def last_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Deduplicate by key, keeping the last row by `order` (last write wins)."""
    return _select_row_per_key("max_by", df, key, order)


def _select_row_per_key(
    agg_function: str, df: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    value_cols = ", ".join(f"`{name}`" for name in df.columns if name not in key)
    selected_row = F.expr(
        f"{agg_function}(struct({value_cols}), struct({', '.join(order)}))"
    )
    return df.groupBy(*key).agg(selected_row.alias("picked")).select(*key, "picked.*")


def insert_if_absent(
    existing: DataFrame, incoming: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first incoming row for each new key. Existing rows are never replaced."""
    return first_per_key(incoming, key, order).join(
        existing.select(*key), list(key), "left_anti"
    )


def upsert_earliest(
    existing: DataFrame, incoming: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Like `insert_if_absent`, but for rows that can arrive out of `order`.

    An existing row stores its position in the first `order` column, or null if the row is final.
    If a key's earliest incoming row precedes it, that row is also returned, with ``displaces`` true.
    """
    order_value = F.coalesce(order[0], F.lit(MIN_ORDER_VALUE))
    existing_order = existing.groupBy(*key).agg(F.min(order_value).alias("rival"))
    earliest = first_per_key(incoming, key, order).join(
        existing_order, list(key), "left"
    )
    upserts = earliest.filter(f"rival IS NULL OR {order[0]} < rival")
    return upserts.withColumn("displaces", F.col("rival").isNotNull()).drop("rival")


def find_new_links(existing: DataFrame, links: DataFrame) -> DataFrame:
    """Return the distinct links that are not in `existing`. Links are append-only."""
    return links.distinct().join(existing, links.columns, "left_anti")


def with_defaults(df: DataFrame, defaults: Mapping[str, str]) -> DataFrame:
    """Fill missing values from SQL expressions. Columns listed in ``null_columns`` stay null."""
    return df.withColumns(
        {
            name: F.expr(f"IF({_is_supplied_sql(name)}, `{name}`, {default})")
            for name, default in defaults.items()
        }
    )


def patch_rows(
    existing: DataFrame,
    updates: DataFrame,
    key: str,
    order: Sequence[str],
    *,
    always: Collection[str] = (),
    frozen: Collection[str] = (),
    defaults: Mapping[str, str] | None = None,
) -> DataFrame:
    """Apply partial updates to the `existing` rows in `order`, and return one row per key.

    An update sets a column if its value is non-null, or if the column is listed in the update's
    ``null_columns`` or in `always`. Columns in `frozen` are only set on insert. New rows are
    initialized from the SQL expressions in `defaults`, and otherwise with nulls. The result has
    the columns of `existing`, which only needs to contain the rows being updated.
    """
    defaults = defaults or {}
    value_cols = [name for name in existing.columns if name != key]
    update_cols = [name for name in value_cols if name in updates.columns]

    def build_latest_update(name: str) -> Column:
        is_set = "true" if name in always else _is_supplied_sql(name)
        ordered_value = f"struct({', '.join(order)}, {name} AS value)"
        return F.expr(f"max(IF({is_set}, {ordered_value}, NULL)) AS _last_{name}")

    def build_merged_value_sql(name: str) -> str:
        value = (
            f"IF(_is_stored, {name}, {defaults[name]})" if name in defaults else name
        )
        if name in update_cols:
            value = f"IF(_last_{name} IS NULL, {value}, _last_{name}.value)"
        if name in frozen:
            value = f"IF(_is_stored, {name}, {value})"
        return f"{value} AS {name}"

    patches = updates.groupBy(key).agg(*map(build_latest_update, update_cols))
    joined = patches.join(existing.selectExpr("*", "true AS _is_stored"), key, "full")
    return joined.selectExpr(key, *map(build_merged_value_sql, value_cols))


def _is_supplied_sql(name: str) -> str:
    return f"`{name}` IS NOT NULL OR array_contains(null_columns, '{name}')"


def generate_unique_numbers(unique_key: str) -> Column:
    """Return a column of unique non-negative integers with few gaps.

    Rows are bucketed by a hash of `unique_key` and numbered within each bucket. This avoids both a
    global sort and the collisions of a plain hash, and is deterministic across reruns.
    """
    bucket = F.pmod(F.xxhash64(unique_key), F.lit(_NUM_ID_BUCKETS))
    row_index = (
        F.row_number().over(Window.partitionBy(bucket).orderBy(unique_key)).cast("long")
        - 1
    )
    return row_index * _NUM_ID_BUCKETS + bucket


def generate_surrogate_ids(unique_key: str, existing_ids: DataFrame) -> Column:
    """Return a column of unique surrogate IDs greater than all `existing_ids`."""
    max_id = existing_ids.toDF("id").agg(F.coalesce(F.max("id"), F.lit(0))).scalar()
    return max_id + 1 + generate_unique_numbers(unique_key)
