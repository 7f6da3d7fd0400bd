"""Validation and record selection rules for position and trade polls.

A poll is all the data fetched for one wallet in one fetch run. Only wallets with a stored profile
are loaded, and each poll is accepted or rejected as a whole. Tables with one row per wallet or poll
are joined again for every delivery, so they are not broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oddsmill.functions.text import empty_to_null
from oddsmill.functions.times import from_epoch_seconds, timestamp_literal
from oddsmill.operators.constraints import (
    any_null,
    first_rejection_reason,
    is_null_or_not_in,
)
from oddsmill.operators.joins import matching, skew_join, disable_broadcast
from oddsmill.operators.merge import insert_if_absent
from oddsmill.runtime.scratch import materialize, materialize_with_metrics
from oddsmill.sources import shapes
from oddsmill.sources.feeds import deduplicate_lines
from oddsmill.sources.payloads import PayloadSchema, parse_lines
from oddsmill.sources.tables import POSITIONS

POLL_KEY = ["request_key", "run_id"]
SIDES = ("BUY", "SELL")
# Only the highest-value open positions are stored for each wallet.
MAX_POSITIONS_PER_WALLET = 500
# Text columns that are stored but not used by any rule or report.
DESCRIPTIVE_COLUMNS = (
    "title",
    "slug",
    "icon",
    "event_slug",
    "opposite_outcome",
    "opposite_asset",
)


def get_known_wallets(profiles: DataFrame) -> DataFrame:
    return profiles.select("proxy_wallet").dropna().distinct()


def _build_common_checks(schema: PayloadSchema) -> dict[str, Column]:
    """Build the validation checks shared by positions and trades. Empty pages pass all of them."""
    required_columns = [name for name in schema.columns if name != "icon"]
    return {
        "failed_request": F.col("line_kind") == "failed_request",
        "unreadable": F.col("line_kind") == "unreadable",
        "missing_key": (F.col("line_kind") == "readable") & any_null(required_columns),
    }


def _filter_known_wallets(lines: DataFrame, profiles: DataFrame) -> DataFrame:
    wallets = disable_broadcast(get_known_wallets(profiles).toDF("request_key"))
    return deduplicate_lines(skew_join(lines, wallets, ["request_key"], "left_semi"))


def validate_positions(lines: DataFrame, profiles: DataFrame) -> DataFrame:
    """Parse position lines for known wallets, setting ``reason`` on lines that fail their poll."""
    records = parse_lines(_filter_known_wallets(lines, profiles), shapes.POSITION).drop(
        "payload"
    )
    return records.withColumns(
        {
            "reason": first_rejection_reason(**_build_common_checks(shapes.POSITION)),
            "icon": empty_to_null(F.col("icon")),
        }
    )


def summarize_position_polls(validated: DataFrame) -> DataFrame:
    """Return each poll with ``failed_at``: the seq of its first failing line, or null on success."""
    failing_seq = F.when(F.col("reason").isNotNull(), F.col("seq"))
    return validated.groupBy(*POLL_KEY).agg(F.min(failing_seq).alias("failed_at"))


def get_latest_position_polls(validated: DataFrame) -> DataFrame:
    """Return the successful poll with the highest run id for each wallet."""
    successful_polls = summarize_position_polls(validated).filter("failed_at IS NULL")
    return successful_polls.groupBy("request_key").agg(F.max("run_id").alias("run_id"))


def drop_stale_polls(polls: DataFrame, applied_polls: DataFrame) -> DataFrame:
    """Drop late-arriving polls for wallets that already have a newer poll in `applied_polls`."""
    applied_runs = disable_broadcast(applied_polls.toDF("request_key", "applied_run"))
    joined = polls.join(applied_runs, "request_key", "left")
    return joined.filter("applied_run IS NULL OR applied_run <= run_id").drop(
        "applied_run"
    )


def select_open_positions(validated: DataFrame, polls: DataFrame) -> DataFrame:
    """Return the polled wallet's own highest-value open positions for each poll in `polls`."""
    open_positions = validated.filter(
        "proxy_wallet = request_key AND NOT redeemable AND NOT mergeable AND shares >= 0"
    )
    # Rank before joining: Spark applies the limit before the shuffle, reducing skew from large polls.
    value_window = Window.partitionBy(*POLL_KEY).orderBy(
        F.desc("current_value"), "asset", "seq"
    )
    ranked = open_positions.withColumn("place", F.row_number().over(value_window))
    top_positions = ranked.filter(F.col("place") <= MAX_POSITIONS_PER_WALLET).drop(
        "place"
    )
    return top_positions.join(disable_broadcast(polls), POLL_KEY)


def build_position_rows(
    validated: DataFrame, polls: DataFrame, run_time: datetime
) -> DataFrame:
    """Build the position table rows for `polls`."""
    audit_columns = dict.fromkeys(
        ("scraped_at", "created_in_db"), timestamp_literal(run_time)
    )
    return POSITIONS.completed(
        select_open_positions(validated, polls).withColumns(audit_columns)
    )


def get_trade_watermarks(profiles: DataFrame, totals: DataFrame) -> DataFrame:
    """Return each known wallet with ``last_ts``, its latest trade timestamp in `totals`, if any."""
    last_trade_times = totals.selectExpr("proxy_wallet", "last.ts AS last_ts")
    return get_known_wallets(profiles).join(
        disable_broadcast(last_trade_times), "proxy_wallet", "left"
    )


def validate_trades(lines: DataFrame, watermarks: DataFrame) -> DataFrame:
    """Parse trade lines for known wallets and validate each line independently.

    ``reason`` holds the rejection reason, ``is_valid`` flags records that can be stored, and
    ``is_old`` flags records at or before the polled wallet's watermark.
    """
    request_watermarks = watermarks.withColumnRenamed("proxy_wallet", "request_key")
    matched_lines = deduplicate_lines(
        skew_join(
            lines, disable_broadcast(request_watermarks), ["request_key"], "inner"
        )
    )
    records = parse_lines(matched_lines, shapes.TRADE).drop("payload")
    traders = watermarks.select("proxy_wallet", F.lit(True).alias("trader_is_known"))
    records = skew_join(
        records, disable_broadcast(traders), ["proxy_wallet"], "left"
    ).withColumns(
        {
            "ts": from_epoch_seconds(F.col("timestamp")),
            "icon": empty_to_null(F.col("icon")),
        }
    )
    is_readable = F.col("line_kind") == "readable"
    reason = first_rejection_reason(
        **_build_common_checks(shapes.TRADE),
        bad_side=is_readable & is_null_or_not_in(F.col("side"), SIDES),
        unknown_trader=is_readable & F.col("trader_is_known").isNull(),
        bad_time=is_readable & F.col("ts").isNull(),
    )
    is_old = F.col("timestamp") <= F.floor(F.unix_millis("last_ts") / 1000)
    return records.withColumns(
        {
            "reason": reason,
            "is_valid": is_readable & reason.isNull(),
            "is_old": F.coalesce(is_old, F.lit(False)),
        }
    ).drop("timestamp", "last_ts", "trader_is_known")


def summarize_trade_polls(validated: DataFrame) -> DataFrame:
    """Return each poll with ``last_page``, the offset where pagination stops, and ``failed_at``.

    Pages are ordered newest first, so pagination stops at the first page that is partial or
    reaches the watermark. A failed request or an invalid new record on any page read fails the
    poll; ``failed_at`` is that line's seq, or null on success. A record whose only problem is an
    out-of-range timestamp is quarantined without failing the poll.
    """
    pages = validated.groupBy(*POLL_KEY, "page_offset").agg(
        F.expr(
            "bool_or(is_old) OR count_if(line_kind IN ('readable', 'unreadable')) < max(page_limit)"
        ).alias("stops"),
        F.expr("min(IF(reason != 'bad_time' AND NOT is_old, seq, NULL))").alias(
            "failed_at"
        ),
    )
    offset = F.col("page_offset")
    failing_page = F.when(F.col("failed_at").isNotNull(), offset)
    last_page = F.coalesce(F.min(F.when(F.col("stops"), offset)), F.max(offset))
    return pages.groupBy(*POLL_KEY).agg(
        last_page.alias("last_page"),
        F.when(
            F.min(failing_page) <= last_page, F.min_by("failed_at", failing_page)
        ).alias("failed_at"),
    )


class TradeBatch:
    """Incoming trade lines, validated per poll against watermarks fixed at the start of the batch.

    `screened` holds the requested `columns` from `validate_trades`, plus the poll's ``failed_at``,
    ``is_read`` (on or before the poll's last page) and ``is_taken`` (valid, new and read by a
    successful poll). `fresh` holds the valid new records of all polls; `fresh_count` is their count.
    """

    def __init__(
        self,
        lines: DataFrame,
        profiles: DataFrame,
        totals: DataFrame,
        columns: Sequence[str],
    ):
        self._columns = list(dict.fromkeys(("transaction_hash", "seq", *columns)))
        unused_columns = shapes.TRADE.columns.keys() - self._columns
        is_fresh = F.expr("is_valid AND NOT is_old")
        watermarks = materialize(get_trade_watermarks(profiles, totals))
        validated = validate_trades(lines, watermarks).drop(*unused_columns)
        validated, metrics = materialize_with_metrics(
            validated, fresh=F.count_if(is_fresh)
        )
        self.fresh = validated.filter(is_fresh)
        self.fresh_count = metrics["fresh"]
        self.polls = summarize_trade_polls(validated)
        is_accepted = F.expr("is_read AND failed_at IS NULL") & is_fresh
        self.screened = (
            skew_join(validated, self.polls, POLL_KEY, "inner")
            .withColumn("is_read", F.expr("page_offset <= last_page"))
            .withColumn("is_taken", is_accepted)
        )

    def repeated_in(self, trades: DataFrame) -> DataFrame:
        """Return the `trades` whose transaction hash is also in `fresh`, for jobs with no index."""
        return matching(trades, self.fresh, ["transaction_hash"])

    def new_trades(self, existing: DataFrame) -> DataFrame:
        """Return the first accepted record of each transaction that is not in `existing`."""
        accepted = self.screened.filter("is_taken").select(*self._columns)
        return insert_if_absent(existing, accepted, ["transaction_hash"], ["seq"])
