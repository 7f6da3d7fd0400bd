"""Builders for small test inputs. All markets, users, wallets and comments are synthetic."""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta, timezone
from functools import cache
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from oddsmill.lookups.reads import READ_REQUESTS
from oddsmill.sources.feeds import FEEDS, RUN_LOG, TRADE_FEED, to_ddl_schema
from oddsmill.sources.tables import PRIOR_POSITIONS, PRIOR_TAGS, STORED_TABLES, Table
from oddsmill.sources.warehouse import Warehouse

Row = dict[str, Any]

# Sentinel value that omits its key from a payload.
ABSENT = object()
BASE_TIME = datetime(2025, 1, 1, tzinfo=timezone.utc)

_COLUMNS_BY_TABLE = (
    {table.name: table.columns for table in STORED_TABLES}
    | {
        table.name: table.columns
        for table in (PRIOR_POSITIONS, PRIOR_TAGS, READ_REQUESTS)
    }
    | {source.table: source.columns for source in (*FEEDS, RUN_LOG)}
    | {TRADE_FEED.table: {**TRADE_FEED.columns, "feed": "STRING"}}
)


def at(**offset: float) -> datetime:
    """Return `BASE_TIME` plus an offset given as `timedelta` keyword arguments."""
    return BASE_TIME + timedelta(**offset)


@cache
def _arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def create_df(spark: SparkSession, schema: str, values: Iterable[tuple]) -> DataFrame:
    pa_schema = _arrow_schema(schema)
    table = pa.Table.from_pylist(
        [dict(zip(pa_schema.names, row)) for row in values], pa_schema
    )
    return spark.createDataFrame(table)


def read_published_table(
    spark: SparkSession, output_dir: str, table: Table
) -> DataFrame:
    return Warehouse(spark, output_dir).snapshot().read(table)


def corrupt_parquet_files(files: Iterable[Path]) -> None:
    """Corrupt the row data in Parquet files so that any job that reads it fails.

    The footer statistics remain readable.
    """
    files = list(files)
    assert files
    for file in files:
        content = file.read_bytes()
        footer_size = int.from_bytes(content[-8:-4], "little") + 8
        file.write_bytes(
            content[:4]
            + b"\xff" * (len(content) - footer_size - 4)
            + content[-footer_size:]
        )
        # Hadoop treats a checksum file with no header as missing.
        file.with_name(f".{file.name}.crc").write_bytes(b"")


class Folder:
    """A test data directory containing all feed and stored tables, plus any landing files."""

    def __init__(self, path: Path):
        path.mkdir(parents=True)
        self.path = str(path)
        self._files_landed = 0
        self.write(**dict.fromkeys(_COLUMNS_BY_TABLE, ()))

    def write(self, **tables: Iterable[Row]) -> str:
        for name, table_rows in tables.items():
            table = pa.Table.from_pylist(
                list(table_rows), _arrow_schema(to_ddl_schema(_COLUMNS_BY_TABLE[name]))
            )
            pq.write_table(table, f"{self.path}/{name}.parquet")
        return self.path

    def land(self, source: str, *batches: Iterable[Row]) -> str:
        """Write each batch as one landing file. Streams read the files in the order given."""
        for batch in batches:
            self._files_landed += 1
            file = Path(self.path, source, f"{self._files_landed}.json")
            file.parent.mkdir(exist_ok=True)
            lines = (json.dumps(row, default=datetime.isoformat) for row in batch)
            file.write_text("\n".join(lines))
            os.utime(file, (at(minutes=self._files_landed).timestamp(),) * 2)
        return self.path


def _drop_absent_fields(value: Any) -> Any:
    if isinstance(value, Mapping):
        return {
            key: _drop_absent_fields(item)
            for key, item in value.items()
            if item is not ABSENT
        }
    return (
        [_drop_absent_fields(item) for item in value]
        if isinstance(value, list)
        else value
    )


def feed_line(
    seq: int, payload: Mapping | str | None = None, key: str = "", **envelope: Any
) -> Row:
    """Build a raw feed line. String payloads are passed through unchanged."""
    text = (
        json.dumps(_drop_absent_fields(payload))
        if isinstance(payload, Mapping)
        else payload
    )
    defaults = {
        "run_id": 1,
        "page_offset": 0,
        "page_limit": 100,
        "pos": seq,
        "landed_at": BASE_TIME,
    }
    return {"seq": seq, "request_key": key, "payload": text, **defaults, **envelope}


def comment_line(
    seq: int, comment_id: str, parent: Any = ABSENT, event: str = "1", **keys: Any
) -> Row:
    defaults = {
        "body": "text",
        "parentEntityType": "Event",
        "profile": {"baseAddress": "ann"},
    }
    return feed_line(
        seq, {"id": comment_id, "parentCommentID": parent, **defaults, **keys}, event
    )


def price_line(seq: int, token: str, *points: tuple[Any, Any], **envelope: Any) -> Row:
    return feed_line(
        seq, {"history": [{"t": t, "p": p} for t, p in points]}, token, **envelope
    )


def _position_payload(wallet: str) -> Row:
    text_fields = dict.fromkeys(
        ("conditionId", "title", "slug", "eventSlug", "outcome"), "x"
    )
    return {
        "proxyWallet": wallet,
        "asset": "yes",
        "outcomeIndex": 0,
        "size": 1.0,
        **text_fields,
    }


def position_line(seq: int, wallet: str, run_id: int = 1, **keys: Any) -> Row:
    numeric_fields = """avgPrice initialValue currentValue cashPnl percentPnl totalBought realizedPnl
        percentRealizedPnl curPrice"""
    payload = (
        _position_payload(wallet)
        | dict.fromkeys(numeric_fields.split(), 1.0)
        | dict.fromkeys(("oppositeOutcome", "oppositeAsset", "endDate"), "x")
        | dict.fromkeys(("redeemable", "mergeable", "negativeRisk"), False)
    )
    return feed_line(seq, payload | keys, wallet, run_id=run_id, feed="positions")


def trade_line(
    seq: int, wallet: str, hour: float, page: int = 0, limit: int = 100, **keys: Any
) -> Row:
    trade = {"side": "BUY", "transactionHash": f"h{seq}", "price": 0.5}
    payload = (
        _position_payload(wallet)
        | trade
        | {"timestamp": int(at(hours=hour).timestamp())}
        | keys
    )
    return feed_line(
        seq, payload, wallet, page_offset=page, page_limit=limit, feed="trades"
    )


def log_entry(
    entry_id: int, run_id: int, second: float, kind: str, **values: Any
) -> Row:
    logged_at = at(seconds=second)
    return {
        "entry_id": entry_id,
        "run_id": run_id,
        "logged_at": logged_at,
        "kind": kind,
        **values,
    }


def market(market_id: str, **values: Any) -> Row:
    defaults = {
        "scraped_at": BASE_TIME,
        "created_in_db": BASE_TIME,
        "event_ids": [],
        "tag_ids": [],
    }
    return {"market_id": market_id, **defaults, **values}


def event(event_id: str, **values: Any) -> Row:
    return {
        "event_id": event_id,
        "scraped_at": BASE_TIME,
        "created_in_db": BASE_TIME,
        **values,
    }


def outcome(outcome_id: int, token_id: str, market_id: str = "m", **values: Any) -> Row:
    defaults = {"market_id": market_id, "outcome_text": "Yes", "prices_count": 0}
    return {"outcome_id": outcome_id, "token_id": token_id, **defaults, **values}


def price(outcome_id: int, ts: datetime, value: float) -> Row:
    return {"outcome_id": outcome_id, "ts": ts, "price": value}


def profile(address: str, wallet: str | None = None, **values: Any) -> Row:
    flags = dict.fromkeys(("display_username_public", "is_mod", "is_creator"), False)
    return {"address": address, "proxy_wallet": wallet, **flags, **values}


def comment(
    comment_id: str, parent: str | None = None, author: str = "ann", **values: Any
) -> Row:
    return {
        "comment_id": comment_id,
        "event_id": "1",
        "parent_comment_id": parent,
        "user_address": author,
        "parent_entity_type": "Event",
        "body": "stored text",
        "reaction_count": 0,
        "report_count": 0,
        "scraped_at": BASE_TIME,
        "reactions": [],
        **values,
    }


def trade(transaction_hash: str, wallet: str = "w", **values: Any) -> Row:
    return {
        "transaction_hash": transaction_hash,
        "proxy_wallet": wallet,
        "side": "BUY",
        "asset": "yes",
        "shares": 1.0,
        "price": 0.5,
        "ts": BASE_TIME,
        "outcome_index": 0,
        "scraped_at": BASE_TIME,
        **dict.fromkeys(
            ("condition_id", "outcome", "title", "slug", "event_slug"), "x"
        ),
        **values,
    }
