"""Join and union helpers shared by the other operators."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_KEY_HASH = "_key_hash"
# Size of the key bitmap in 64-bit words. Only nonzero words are broadcast, at 16 bytes each.
_SIEVE_WORDS = 1 << 21
_SMALL_KEY_SET_THRESHOLD = 100_000


def skew_join(
    df: DataFrame, other: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Equi-join two DataFrames where `df` may be heavily skewed on the join key.

    Adaptive query execution splits a skewed join partition over many tasks, but only if both sides
    come straight from a shuffle and nothing downstream relies on their partitioning. An
    aggregation on the join key, before or after the join, silently disables this. Joining on the
    key's hash as well gives the join its own partitioning, so it can always be split.
    Spark still broadcasts a side that it measures to be small.
    """
    key_hash = f"hash({', '.join(f'`{name}`' for name in on)}) AS {_KEY_HASH}"
    left = df.selectExpr("*", key_hash)
    right = other.selectExpr("*", key_hash)
    return left.join(right, [*on, _KEY_HASH], how).drop(_KEY_HASH)


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Add a sort-merge hint so that neither side of the next join is broadcast.

    A broadcast passes through the driver. That is cheap once, but not for a table that grows with
    the data and is joined again in every iteration of a job.
    """
    return df.hint("merge")


def matching(
    df: DataFrame, keys_df: DataFrame, key: Sequence[str], at_most: int | None = None
) -> DataFrame:
    """Semi-join a large table against the keys in `keys_df`.

    The table is not shuffled as long as Spark can broadcast the keys. `at_most` is an optional
    upper bound on the row count of `keys_df`; if it is small, the keys are broadcast directly,
    without Spark measuring them first.
    """
    if at_most is not None and at_most <= _SMALL_KEY_SET_THRESHOLD:
        return df.join(F.broadcast(keys_df), list(key), "left_semi")
    return skew_join(df, keys_df.select(*key).distinct(), key, "left_semi")


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, key: Sequence[str | Column]
) -> DataFrame:
    """Return all rows of a large table whose key is in `keys_df`, plus some false positives.

    The keys are broadcast as a bounded-size bitmap (a single-hash Bloom filter), so the table is
    never shuffled, regardless of key count. Ten million keys give a false positive rate of 7%.
    """
    return _join_key_bitmap(df, keys_df, key, "left_semi")


def exclude_keys(df: DataFrame, keys_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Anti-join a large table against the keys in `keys_df`.

    The table is scanned twice so that only rows matching the key bitmap are shuffled.
    """
    false_positives = skew_join(
        prefilter_by_keys(df, keys_df, key), keys_df, key, "left_anti"
    )
    return _join_key_bitmap(df, keys_df, key, "left_anti").unionByName(false_positives)


def _join_key_bitmap(
    df: DataFrame, keys_df: DataFrame, key: Sequence[str | Column], how: str
) -> DataFrame:
    def hash_to_bit_index(*values: str | Column) -> Column:
        return F.pmod(F.xxhash64(*values), F.lit(64 * _SIEVE_WORDS)).alias("_place")

    # Equal values have the same hash only if their types match.
    key_type = df.select(F.struct(*key)).schema[0].dataType.toNullable()
    word_index = "_place DIV 64"
    bit_mask = "shiftleft(1L, int(_place % 64))"
    bitmap = (
        keys_df.select(hash_to_bit_index(F.struct(*key).try_cast(key_type)))
        .groupBy(F.expr(f"{word_index} AS _word"))
        .agg(F.expr(f"bit_or({bit_mask}) AS _bits"))
    )
    is_set = F.expr(f"{word_index} = _word AND _bits & {bit_mask} != 0")
    hashed = df.select("*", hash_to_bit_index(*key))
    return hashed.join(F.broadcast(bitmap), is_set, how).drop("_place")


def remap_column(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace `column` values using a two-column (old, new) `mapping`, dropping unmapped rows."""
    joined = skew_join(df, mapping.toDF(column, "_new_label"), [column], "inner")
    return joined.withColumn(column, F.col("_new_label")).select(*df.columns)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
