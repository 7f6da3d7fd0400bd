"""An incrementally maintained index that lets loads avoid scanning the stored trades.

Each batch needs to look up every wallet's latest trade and which incoming transactions already
exist. The first lookup uses a per-wallet aggregate, and the second uses a key table bucketed by
transaction hash. Both are written in the same commit as the trades, so they stay consistent. They
are built from the full trades table only for a new warehouse or after another job has written to
that table.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace as with_fields

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsmill.operators.joins import matching, union_all
from oddsmill.runtime.scratch import materialize_with_metrics
from oddsmill.sources.buckets import BucketedTable, choose_bucket_count
from oddsmill.sources.tables import TRADES, Table, columns
from oddsmill.sources.warehouse import TableChange, Commit, Snapshot, replace

_LAST_TRADE_SCHEMA = "ts TIMESTAMP, transaction_hash STRING, side STRING, price DOUBLE"
WALLET_TOTALS = Table(
    "wallet_trade_totals",
    {
        "proxy_wallet": "STRING",
        "trades": "BIGINT",
        "last": f"STRUCT<{_LAST_TRADE_SCHEMA}>",
    },
    ("proxy_wallet",),
)

_INDEX_MARKER = "trade-index"
# The key table is append-only. A row with `displaces` set supersedes the rows for the same
# transaction in earlier versions.
_KEY_COLUMNS = (
    columns("STRING", "transaction_hash asset side proxy_wallet")
    | columns("BIGINT", "seq version")
    | {"displaces": "BOOLEAN"}
)


def aggregate_wallet_totals(trades_df: DataFrame) -> DataFrame:
    """Return each wallet's ``trades`` count and ``last`` trade, breaking ties by highest hash."""
    return _aggregate_wallet_totals(_to_wallet_totals(trades_df))


def read_wallet_totals(snapshot: Snapshot) -> DataFrame:
    """Read wallet totals from the index if it is up to date; otherwise aggregate all trades."""
    if is_indexed(snapshot):
        return snapshot.read(WALLET_TOTALS)
    return aggregate_wallet_totals(snapshot.read(TRADES))


def is_indexed(snapshot: Snapshot) -> bool:
    marker = snapshot.marks.get(_INDEX_MARKER)
    return marker is not None and not snapshot.writers_after(marker["version"], TRADES)


def rebuild_index_if_stale(snapshot: Snapshot) -> Snapshot:
    """If the index is stale, rebuild it in a single directory and publish it."""
    if _INDEX_MARKER not in snapshot.marks or is_indexed(snapshot):
        return snapshot
    commit = Commit(snapshot)
    index = TradeIndex(commit)
    index.make_room(0)
    commit.write([index.totals_change(index.totals)])
    return commit.publish()


class TradeIndex:
    """The trade index at a commit's base snapshot, with methods to add that commit's trades."""

    def __init__(self, commit: Commit):
        self._commit, self._tables = commit, commit.base
        self._is_new = not is_indexed(self._tables)
        self.totals = read_wallet_totals(self._tables)
        if self._is_new:
            self.totals, metrics = materialize_with_metrics(
                self.totals, trades=F.sum("trades")
            )
            marker = {"size": metrics["trades"] or 0, "buckets": 0, "loads": ()}
        else:
            marker = self._tables.marks[_INDEX_MARKER]
        root = f"{self._tables.warehouse.root}/tables/trade_keys"
        loads = tuple(marker["loads"])
        self._keys = BucketedTable(
            root, _KEY_COLUMNS, "transaction_hash", marker["buckets"], loads
        )
        self._size = marker["size"]

    def make_room(self, incoming_count: int) -> None:
        """Rebucket the key table if needed to fit the stored keys plus `incoming_count` more."""
        num_buckets = choose_bucket_count(self._size + incoming_count)
        if num_buckets <= self._keys.buckets:
            return
        resized_table = with_fields(self._keys, buckets=num_buckets, loads=())
        if self._keys.loads:
            with self._keys.opened(self._tables.warehouse.spark) as keys_df:
                self._use(resized_table.with_rows(keys_df))
        else:
            keys_df = self._tables.read(TRADES).selectExpr(
                "*", "0 AS version", "false AS displaces"
            )
            self._use(resized_table.with_rows(keys_df))

    @contextmanager
    def stored_keys(self, lookup_df: DataFrame, count: int) -> Iterator[DataFrame]:
        """Yield the ``asset``, ``side``, ``proxy_wallet`` and ``seq`` of matching stored trades.

        `lookup_df` must have a ``transaction_hash`` column and at most `count` rows. Use the result
        only inside the ``with`` block.
        """
        self.make_room(count)
        latest_version_sql = "max(IF(displaces, version, 0)) OVER (PARTITION BY transaction_hash) AS latest"
        with self._keys.matching(lookup_df, count) as keys_df:
            current_df = keys_df.selectExpr("*", latest_version_sql).filter(
                "version >= latest"
            )
            yield current_df.drop("latest", "displaces")

    def add_keys(self, trades_df: DataFrame, count: int) -> None:
        """Index `count` new trades. ``displaces`` flags those that replace a stored transaction."""
        self._size += count
        keys_df = trades_df.withColumn("version", F.lit(self._commit.version))
        self._use(self._keys.with_rows(keys_df) if count else self._keys)

    def totals_with(
        self, trades_df: DataFrame, deleted_keys_df: DataFrame | None = None
    ) -> DataFrame:
        """Return the wallet totals changed by inserting `trades_df` and deleting `deleted_keys_df`.

        A maximum cannot be updated incrementally on delete. A wallet's stored trades are therefore
        rescanned, but only if its latest trade is deleted and no new trade is at least as recent.
        """
        added_df = _to_wallet_totals(trades_df)
        if deleted_keys_df is None:
            return _aggregate_wallet_totals(
                union_all([self._totals_of(added_df), added_df])
            )
        removed_df = deleted_keys_df.selectExpr("proxy_wallet", "-1L AS trades")
        totals_df = _aggregate_wallet_totals(
            union_all(
                [
                    self._totals_of(union_all([added_df, removed_df])),
                    added_df,
                    removed_df,
                ]
            )
        )
        unchanged_last_df = totals_df.join(
            added_df, ["proxy_wallet", "last"], "left_anti"
        )
        last_keys_df = unchanged_last_df.select("proxy_wallet", "last.transaction_hash")
        stale_wallets_df = matching(
            last_keys_df, deleted_keys_df, last_keys_df.columns
        ).selectExpr("proxy_wallet", "0L trades")
        stale_wallets_df, metrics = materialize_with_metrics(
            stale_wallets_df, wallets=F.count("*")
        )
        if not metrics["wallets"]:
            return totals_df
        stored_df = matching(
            self._tables.read(TRADES), stale_wallets_df, WALLET_TOTALS.key
        )
        retained_df = _to_wallet_totals(
            stored_df.join(deleted_keys_df, "transaction_hash", "left_anti")
        )
        partial_totals_df = union_all(
            [
                stale_wallets_df,
                retained_df,
                matching(added_df, stale_wallets_df, WALLET_TOTALS.key),
            ]
        )
        return totals_df.join(stale_wallets_df, "proxy_wallet", "left_anti").union(
            _aggregate_wallet_totals(partial_totals_df)
        )

    def totals_change(self, totals_df: DataFrame) -> TableChange:
        """Build the table change that persists the result of `totals_with`."""
        if self._is_new:
            return TableChange(WALLET_TOTALS, totals_df, "false", is_whole_table=True)
        return replace(WALLET_TOTALS, totals_df)

    def _totals_of(self, wallets_df: DataFrame) -> DataFrame:
        return (
            self.totals
            if self._is_new
            else matching(self.totals, wallets_df, WALLET_TOTALS.key)
        )

    def _use(self, key_table: BucketedTable) -> None:
        self._keys = key_table
        metadata = {
            "buckets": key_table.buckets,
            "loads": key_table.loads,
            "size": self._size,
        }
        self._commit.marks[_INDEX_MARKER] = {
            "version": self._commit.version,
            **metadata,
        }


def _to_wallet_totals(trades_df: DataFrame) -> DataFrame:
    last_trade_sql = "struct(ts, transaction_hash, side, price) AS last"
    return trades_df.selectExpr("proxy_wallet", "1L AS trades", last_trade_sql)


def _aggregate_wallet_totals(totals_df: DataFrame) -> DataFrame:
    return totals_df.groupBy("proxy_wallet").agg(
        F.expr("sum(trades) trades"), F.expr("max(last) last")
    )
