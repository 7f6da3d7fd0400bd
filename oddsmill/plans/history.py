"""SCD Type 2 history of the market attributes that the market load overwrites."""

from __future__ import annotations

from dataclasses import replace as with_fields
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmill.functions.times import DEFAULT_RUN_TIME
from oddsmill.ledger.progress import screened
from oddsmill.operators.joins import union_all
from oddsmill.operators.ordered import RunningAggregate, running
from oddsmill.plans.market_rules import MarketBatch
from oddsmill.plans.markets import MARKET_STAGE
from oddsmill.plans.runner import Counters, run_stage
from oddsmill.runtime.scratch import materialize, resolve_output_dir
from oddsmill.runtime.session import run_concurrently
from oddsmill.sources import shapes
from oddsmill.sources.feeds import MARKET_FEED
from oddsmill.sources.patches import patch_has_field_sql, patch_value_sql
from oddsmill.sources.tables import MARKETS, Table, columns
from oddsmill.sources.warehouse import Commit, Warehouse, replace

TRACKED_COLUMNS = (
    "slug",
    "question",
    "category",
    "active",
    "closed",
    "outcomes",
    "end_date",
    "closed_time",
)

MARKET_HISTORY = Table(
    "market_history",
    {"market_id": "STRING", "version": "INT", "from_seq": "BIGINT"}
    | columns("TIMESTAMP", "valid_from valid_to")
    | {name: MARKETS.columns[name] for name in TRACKED_COLUMNS},
    ("market_id", "version"),
)

# Sources of market state, in the order they are applied.
_LAST_VERSION, _STORED_ROW, _RECORD = range(3)
_MARKET = ["market_id"]
_ORDER = ["source", "from_seq"]


def build_history_versions(
    history_df: DataFrame, existing_df: DataFrame, accepted_df: DataFrame
) -> DataFrame:
    """Return the history versions that the accepted records add or close.

    An existing market also starts a version if it has no history yet or was changed by another
    load. A market's records are never collected or sorted in a single task.
    """
    current_df = history_df.filter("valid_to IS NULL")
    # Wrap values in a struct to distinguish an explicit null from an unset field.
    full_row_exprs = [f"struct({name} AS value) AS {name}" for name in TRACKED_COLUMNS]
    patch_exprs = (
        f"IF({patch_has_field_sql(field)}, struct({patch_value_sql(field)} AS value), NULL) AS {field.column}"
        for field in shapes.MARKET.fields
        if field.column in TRACKED_COLUMNS
    )
    sources = {
        _LAST_VERSION: (
            current_df,
            "from_seq",
            "valid_from",
            "version",
            *full_row_exprs,
        ),
        _STORED_ROW: (existing_df, "scraped_at AS valid_from", *full_row_exprs),
        _RECORD: (
            accepted_df,
            "seq AS from_seq",
            "landed_at AS valid_from",
            *patch_exprs,
        ),
    }
    updates_df = union_all(
        df.selectExpr("market_id", f"{source} AS source", *select_exprs)
        for source, (df, *select_exprs) in sources.items()
    )
    version_aggs = {
        "version": RunningAggregate(
            F.sum, F.coalesce("version", F.lit(1)).cast("long")
        ),
        "valid_from": RunningAggregate(F.max, F.col("valid_from")),
    }
    versions_df = materialize(
        running(
            _detect_state_changes(materialize(updates_df)),
            _MARKET,
            _ORDER,
            version_aggs,
        )
    )
    end_times_df = versions_df.selectExpr(
        "market_id", "version - 1 AS version", "valid_from AS valid_to"
    )
    intervals_df = versions_df.join(end_times_df, ["market_id", "version"], "left")
    return intervals_df.filter(f"source != {_LAST_VERSION} OR valid_to IS NOT NULL")


def _detect_state_changes(updates_df: DataFrame) -> DataFrame:
    """Return each market's first row and every row that changes its state, with the resulting state."""
    last_value_aggs = {
        f"last_{name}": RunningAggregate(
            F.max, F.when(F.col(name).isNotNull(), F.struct(*_ORDER, name))
        )
        for name in TRACKED_COLUMNS
    }
    aggregates = last_value_aggs | {"earlier": RunningAggregate(F.max, F.col("source"))}
    with_previous_df = running(
        updates_df, _MARKET, _ORDER, aggregates, include_current=False
    )

    def build_value_sql(name: str, *overrides: str) -> str:
        defaults = (
            ["struct(false AS value)"] if MARKETS.columns[name] == "BOOLEAN" else []
        )
        return f"coalesce({', '.join([*overrides, f'last_{name}.{name}', *defaults])}).value AS {name}"

    old_state_sql = (
        f"struct({', '.join(build_value_sql(name) for name in TRACKED_COLUMNS)})"
    )
    new_state_sql = f"struct({', '.join(build_value_sql(name, name) for name in TRACKED_COLUMNS)}) AS state"
    changed_df = with_previous_df.selectExpr("*", new_state_sql).filter(
        f"earlier IS NULL OR state != {old_state_sql}"
    )
    return materialize(
        changed_df.select(*_MARKET, *_ORDER, "valid_from", "version", "state.*")
    )


def _apply_markets_with_history(
    commit: Commit, lines: DataFrame, run_time: datetime
) -> Counters:
    tables = commit.base
    batch = MarketBatch(tables, lines, run_time)
    screened(batch.accepted)

    def write_history() -> None:
        versions_df = build_history_versions(
            tables.read(MARKET_HISTORY), tables.read(MARKETS), batch.accepted
        )
        commit.write(
            [
                replace(
                    MARKET_HISTORY, versions_df, only_where=f"source = {_LAST_VERSION}"
                )
            ]
        )

    run_concurrently(
        lines.sparkSession, write_history, lambda: commit.write(batch.changes())
    )
    return batch.counters()


HISTORY_STAGE = with_fields(
    MARKET_STAGE, apply=_apply_markets_with_history, variant="history"
)


def market_history(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Run the market load with SCD Type 2 tracking and return the full history.

    Each accepted record that changes the slug, question, category, flags, outcomes or closing dates
    starts a version, even if it reverts to an earlier state. A version is valid from its record's
    landing time (no earlier than the previous version's start) until the next version. Later
    deliveries extend the history; the most recently loaded delivery is not reloaded.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    tables = Warehouse(spark, output_dir).snapshot()
    last_request = tables.marks.get(HISTORY_STAGE.name, {}).get("request", {})
    feed_fingerprint = MARKET_FEED.locate(spark, input_dir).fingerprint()
    if (last_request.get("variant"), last_request.get("feed")) != (
        HISTORY_STAGE.variant,
        feed_fingerprint,
    ):
        tables = run_stage(spark, HISTORY_STAGE, input_dir, output_dir, run_time).after
    return tables.read(MARKET_HISTORY)
