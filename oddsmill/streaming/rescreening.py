"""Revalidation for streams in which late data can change an earlier validation result.

These streams store their record history. A micro-batch is normally applied to the current rows
along with the few stored records that sort after it, so history is read only from the batch's
earliest line onward.

A unique value, such as a slug, belongs to the record with the lowest ``seq`` that claims it. If a
lower ``seq`` arrives late, the value is reassigned. Only then are the affected entities rebuilt
from their full history, on top of the base rows that the stream did not write.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsmill.operators.constraints import CLAIM_COLUMNS, UNIQUE_KEY_COLUMNS
from oddsmill.operators.joins import matching, skew_join
from oddsmill.runtime.scratch import materialize_with_metrics
from oddsmill.sources.tables import Table, columns
from oddsmill.sources.warehouse import TableChange, Snapshot, append, replace
from oddsmill.streaming.runner import BatchContext


class RowHistory:
    """A batch's rows (`arrived`) and the history stored in the table `name` (`earlier`).

    `recent` holds the stored rows at or above the batch's minimum `order` value; Parquet statistics
    let Spark skip older files. `new` holds the incoming rows not seen in any previous batch.
    """

    def __init__(
        self, name: str, tables: Snapshot, batch: DataFrame, order: str = "seq"
    ):
        versioned_df = batch.withColumn(
            "streamed_in", F.lit(tables.version + 1).cast("long")
        )
        self.arrived, metrics = materialize_with_metrics(
            versioned_df, first=F.min(order)
        )
        self._table = Table(name, dict(self.arrived.dtypes), ("seq",))
        self.earlier = tables.read(self._table)
        self.recent = self.earlier.filter(F.col(order) >= F.lit(metrics["first"]))
        duplicate_seqs = self.recent.select("seq").join(
            self.arrived, "seq", "left_semi"
        )
        self.new = self.arrived.join(duplicate_seqs, "seq", "left_anti")

    def change(self) -> TableChange:
        return append(self._table, self.new)


class FirstClaims:
    """The earliest claim per unique value in the table `name`, merged with one batch's claims."""

    def __init__(self, name: str, tables: Snapshot, incoming_claims: DataFrame):
        schema = dict.fromkeys(CLAIM_COLUMNS, "STRING") | columns(
            "BIGINT", "seq position"
        )
        self._table = Table(name, schema, UNIQUE_KEY_COLUMNS)
        self._earlier = tables.read(self._table)
        competing_claims = matching(
            self._earlier, incoming_claims, UNIQUE_KEY_COLUMNS
        ).withColumn("was_first", F.lit(True))
        earliest_claims = (
            incoming_claims.select(*schema, F.lit(False).alias("was_first"))
            .union(competing_claims)
            .groupBy(*UNIQUE_KEY_COLUMNS)
            .agg(
                F.expr("min(struct(seq, position, owner)) AS first"),
                F.expr("max(IF(was_first, owner, NULL)) AS former_owner"),
            )
            .select(*UNIQUE_KEY_COLUMNS, "first.*", "former_owner")
        )
        owner_changed = F.col("owner") != F.col("former_owner")
        self._touched, metrics = materialize_with_metrics(
            earliest_claims, moved=F.count_if(owner_changed)
        )
        self.changed_hands = (
            self._touched.filter(owner_changed) if metrics["moved"] else None
        )

    def rivals(self) -> DataFrame:
        """Return the stored and updated claims, which include the earliest claim for each value."""
        return self._earlier.union(self._touched.select(*self._earlier.columns))

    def change(self) -> TableChange:
        return replace(self._table, self._touched)


class SharedTable:
    """A table with interleaved writes from a stream and other loads.

    `own` holds the keys last written by the stream. `base` holds the latest rows it did not write:
    those from its initial snapshot, or from a later load, which it backs up before overwriting. If
    a key can end up with no rows, pass as `marker` a table that is written together with this one
    and always has a row for that key.
    """

    def __init__(
        self, table: Table, tables: BatchContext, marker: SharedTable | None = None
    ):
        self._table, self._tables, self._marker = table, tables, marker or self
        backup_columns = {**table.columns, "base_version": "BIGINT"}
        self._saved = Table(f"overwritten_{table.name}", backup_columns, table.key)
        self.base = tables.start.read(table)
        # Rows written by other loads since the stream first started; None if no other load wrote.
        self._reloaded = None
        if tables.now.writers_after(tables.start.version, self._marker._table) - {
            tables.stream
        }:
            backup_df = matching(tables.now.read(self._saved), self.own, table.key)
            self._reloaded = self._foreign.unionByName(backup_df)
            unchanged_df = self.base.join(
                self._marker._reloaded, list(table.key), "left_anti"
            )
            self.base = unchanged_df.unionByName(self._reloaded.drop("base_version"))

    @cached_property
    def own(self) -> DataFrame:
        return self._marker._written.filter(F.col("_stream") == self._tables.stream)

    @cached_property
    def _foreign(self) -> DataFrame:
        external_df = self._written.filter(
            ~F.col("_stream").eqNullSafe(self._tables.stream)
        )
        return external_df.selectExpr(*self._table.columns, "_version AS base_version")

    @cached_property
    def _written(self) -> DataFrame:
        return self._tables.now.read_with_origin(
            self._table, after=self._tables.start.version
        )

    def save(self, overwritten_keys: DataFrame) -> list[TableChange]:
        """Back up the rows that other loads wrote for `overwritten_keys`."""
        if self._reloaded is None:
            return []
        external_dfs = self._foreign, self._marker._foreign
        rows, keys = (
            matching(df, overwritten_keys, self._table.key) for df in external_dfs
        )
        return [append(self._saved, rows, cleared=keys)]

    def merged(
        self,
        records: DataFrame,
        accepted: DataFrame,
        apply_patches: Callable[[DataFrame, DataFrame], DataFrame],
        from_base: bool,
    ) -> list[TableChange]:
        """Apply `accepted` records to the current rows, or rebuild from `base` if `from_base`.

        A rebuild deletes the rows that the stream created from records that are now rejected.
        """
        table, key = self._table, self._table.key
        accepted = self.outstanding(accepted)
        target_df = self._tables.now.read(table)
        affected_keys = accepted.select(*key)
        reverted_keys = None
        if from_base:
            reverted_keys = matching(self.own.select(*key), records, key)
            target_df = self.base
            affected_keys = affected_keys.union(reverted_keys)
        patched_df = apply_patches(matching(target_df, affected_keys, key), accepted)
        return [replace(table, patched_df, cleared=reverted_keys), *self.save(accepted)]

    def outstanding(self, accepted: DataFrame) -> DataFrame:
        """Drop records another load superseded: up to the key's max ``seq`` streamed before it."""
        if self._reloaded is None:
            return accepted
        key = list(self._table.key)
        seq_cutoffs = (
            skew_join(
                accepted, self._reloaded.select(*key, "base_version"), key, "inner"
            )
            .filter("streamed_in < base_version")
            .groupBy(*key)
            .agg(F.max("seq").alias("settled_seq"))
        )
        joined_df = skew_join(accepted, seq_cutoffs, key, "left")
        return joined_df.filter("settled_seq IS NULL OR seq > settled_seq").drop(
            "settled_seq"
        )
