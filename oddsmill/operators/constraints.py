"""Batch validation of relational constraints, such as NOT NULL, CHECK and UNIQUE."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsmill.operators.joins import skew_join, union_all
from oddsmill.operators.merge import MIN_ORDER_VALUE, first_per_key

CLAIM_COLUMNS = ("key_name", "key_value", "owner")
UNIQUE_KEY_COLUMNS = ("key_name", "key_value")


def first_rejection_reason(**checks: Column) -> Column:
    """Return the name of the first check that evaluates to true, or null if none does."""
    return F.coalesce(
        *(F.when(is_violated, reason) for reason, is_violated in checks.items())
    )


def any_null(columns: Iterable[str]) -> Column:
    return F.expr(" OR ".join(f"{name} IS NULL" for name in columns))


def is_null_or_not_in(value: Column, allowed: Iterable[str]) -> Column:
    """Return true if the value is null or not in `allowed`, and false otherwise."""
    return value.isNull() | ~value.isin(*allowed)


def build_claim(key_name: str, value: Column, owner: Column) -> Column:
    """Build a claim: a struct linking `owner` to a value of the unique key `key_name`."""
    fields = zip((F.lit(key_name), value, owner), CLAIM_COLUMNS)
    return F.struct(*(field.alias(name) for field, name in fields))


def extract_claims(
    df: DataFrame, key_name: str, value_col: str, owner_col: str, *extra_cols: str
) -> DataFrame:
    """Extract a claim (see `build_claim`) from each row, skipping null values and owners."""
    claims = df.selectExpr(
        f"'{key_name}' AS key_name",
        f"{value_col} AS key_value",
        f"{owner_col} AS owner",
        *extra_cols,
    )
    return claims.dropna(subset=list(CLAIM_COLUMNS))


def find_conflicting_claims(
    incoming: DataFrame, existing: DataFrame, candidates: DataFrame | None = None
) -> DataFrame:
    """Return the `incoming` claims whose unique key value belongs to a different owner.

    A value belongs to its `existing` owners or, if it has none, to the owner of the earliest claim
    in `candidates` by ``seq`` and ``position``. `candidates` defaults to `incoming`.
    """
    order = ["seq", "position"]
    all_claims = union_all(
        [
            (incoming if candidates is None else candidates).select(
                *CLAIM_COLUMNS, *order
            ),
            existing.withColumn("seq", F.lit(MIN_ORDER_VALUE)),
        ]
    )
    valid_claims = existing.union(
        first_per_key(all_claims, UNIQUE_KEY_COLUMNS, order).select(*CLAIM_COLUMNS)
    )
    return skew_join(incoming, valid_claims, CLAIM_COLUMNS, "left_anti")
