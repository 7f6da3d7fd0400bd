"""Streaming updates to the market table from the market feed's landing directory.

The stream stores every record with its patch, and each slug with its owner. A micro-batch appends
to both tables, validates the records of the affected markets, and merges their patches. Applying a
record is idempotent, so no deduplication is needed. See `oddsmill.streaming.rescreening` for how a
change of slug owner is handled.
"""

from __future__ import annotations

from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from oddsmill.functions.times import DEFAULT_RUN_TIME
from oddsmill.operators.constraints import CLAIM_COLUMNS, UNIQUE_KEY_COLUMNS
from oddsmill.operators.joins import matching, skew_join, union_all
from oddsmill.operators.merge import MIN_ORDER_VALUE
from oddsmill.plans import market_rules as rules
from oddsmill.plans.markets import MARKET_STAGE
from oddsmill.runtime.scratch import materialize_with_metrics
from oddsmill.runtime.session import run_concurrently
from oddsmill.sources.feeds import MARKET_FEED, to_ddl_schema, deduplicate_lines
from oddsmill.sources.tables import MARKETS, Table, columns
from oddsmill.sources.warehouse import TableChange, append, replace
from oddsmill.streaming.rescreening import SharedTable
from oddsmill.streaming.runner import FILES_PER_BATCH, Stream, BatchContext

_CLAIM_COLUMNS = dict.fromkeys(CLAIM_COLUMNS, "STRING")
MARKET_RECORDS = Table(
    "streamed_markets",
    {**MARKET_FEED.columns, **columns("STRING", "market_id reason")}
    | {
        "slugs": f"ARRAY<STRUCT<{to_ddl_schema(_CLAIM_COLUMNS)}>>",
        "patch": "MAP<STRING, STRING>",
    },
    ("seq",),
)
# The earliest claim to each slug seen by the stream. A stored owner's claim takes precedence.
SLUG_OWNERS = Table(
    "streamed_slugs",
    _CLAIM_COLUMNS | columns("BIGINT", "seq position"),
    UNIQUE_KEY_COLUMNS,
)


def _merge_markets(
    batch: DataFrame, tables: BatchContext, run_time: datetime
) -> list[TableChange]:
    """Upsert the batch's markets and any markets affected by a change of slug owner."""
    spark, snapshot = batch.sparkSession, tables.now
    metric_exprs = (
        "min(seq) AS first",
        "count(*) AS records",
        "sum(size(slugs)) AS claims",
    )

    def load_markets_and_claims() -> tuple[SharedTable, DataFrame]:
        markets = SharedTable(MARKETS, tables)
        return markets, rules.get_stored_slug_claims(snapshot, markets.base)

    # The writes must run sequentially, so plan the next write's inputs while the current one runs.
    (
        metrics,
        (markets, stored_claims),
        immutable_owners,
        (prior_owners, current_markets),
    ) = run_concurrently(
        spark,
        lambda: _write_with_metrics(
            tables, append(MARKET_RECORDS, batch), *metric_exprs
        ),
        load_markets_and_claims,
        lambda: rules.get_immutable_owners(snapshot),
        lambda: (snapshot.read(SLUG_OWNERS), snapshot.read(MARKETS)),
    )
    incoming = tables.commit.so_far().written_after(snapshot.version, MARKET_RECORDS)
    changed_claims = _get_changed_first_claims(
        incoming, metrics["claims"], immutable_owners, stored_claims, prior_owners
    )
    owner_upsert = replace(SLUG_OWNERS, changed_claims, only_where="former IS NOT NULL")
    claim_metrics, history = run_concurrently(
        spark,
        lambda: _write_with_metrics(
            tables, owner_upsert, "count_if(owner != former.owner) AS overturned"
        ),
        lambda: tables.commit.so_far().read_with_origin(MARKET_RECORDS),
    )
    metrics |= claim_metrics

    records = _get_affected_records(incoming, history, prior_owners, metrics, tables)
    valid_claims = stored_claims.union(
        tables.commit.so_far().read(SLUG_OWNERS).select(*CLAIM_COLUMNS)
    )
    conflicts = skew_join(
        rules.get_incoming_slug_claims(records, immutable_owners),
        valid_claims,
        CLAIM_COLUMNS,
        "left_anti",
    )
    reason = F.coalesce(
        "reason", F.when(F.col("seq").isin(conflicts.select("seq")), "slug_taken")
    )
    validated, counts = materialize_with_metrics(
        records.withColumn("reason", reason), all=F.count("*")
    )

    def build_market_changes() -> list[TableChange]:
        accepted = markets.outstanding(validated.filter("reason IS NULL"))
        patches = accepted.select("market_id", "seq", "patch")
        if metrics["overturned"]:
            reverted = validated.filter("reason = 'slug_taken'").selectExpr(
                "market_id", "seq", "NULL"
            )
            patches = patches.union(reverted)
            target_df = markets.base
        else:
            target_df = current_markets
        existing_df = matching(target_df, patches, MARKETS.key, counts["all"])
        patched_df = rules.apply_market_patches(existing_df, patches, run_time)
        return [
            replace(MARKETS, patched_df).clearing("is_void"),
            *markets.save(patches),
        ]

    changes, quarantine_change = run_concurrently(
        spark, build_market_changes, lambda: _update_quarantine(validated, tables)
    )
    return [*changes, quarantine_change]


def _get_affected_records(
    incoming: DataFrame,
    history: DataFrame,
    prior_owners: DataFrame,
    metrics: dict[str, Any],
    tables: BatchContext,
) -> DataFrame:
    """Return the batch's records and those in `history` that must be revalidated and reapplied.

    `prior_owners` holds the slug owners before this batch.
    """
    history = history.withColumnRenamed("_version", "streamed_in")
    if metrics["overturned"]:
        new_claims = tables.commit.so_far().written_after(
            tables.now.version, SLUG_OWNERS
        )
        prior_claims = matching(
            prior_owners, new_claims, UNIQUE_KEY_COLUMNS, metrics["claims"]
        )
        reassigned_slugs = prior_claims.join(
            new_claims, list(CLAIM_COLUMNS), "left_anti"
        )
        claims = history.selectExpr("market_id", "inline(slugs)")
        recheck_ids = matching(
            claims, reassigned_slugs, UNIQUE_KEY_COLUMNS, metrics["overturned"]
        ).select("market_id")
        affected = matching(
            history, incoming.select("market_id").union(recheck_ids), MARKETS.key
        )
    else:
        recent = history.filter(F.col("seq") >= F.lit(metrics["first"]))
        affected = matching(recent, incoming, MARKETS.key, metrics["records"])
    return union_all([affected, incoming.filter("market_id IS NULL")])


def _get_changed_first_claims(
    incoming: DataFrame,
    claim_count: int | None,
    immutable_owners: DataFrame,
    stored_claims: DataFrame,
    prior_owners: DataFrame,
) -> DataFrame:
    """Return each batch slug's earliest claim if it differs from ``former`` in `prior_owners`."""
    claim_expr = "struct(seq, position, owner)"
    existing_claims = prior_owners.selectExpr(
        *UNIQUE_KEY_COLUMNS, f"{claim_expr} AS claim", f"{claim_expr} AS former"
    ).union(
        stored_claims.selectExpr(
            *UNIQUE_KEY_COLUMNS,
            f"struct({MIN_ORDER_VALUE}L seq, 0L position, owner)",
            "NULL",
        )
    )
    competing_claims = matching(
        existing_claims,
        incoming.selectExpr("inline(slugs)"),
        UNIQUE_KEY_COLUMNS,
        claim_count,
    )
    return (
        competing_claims.union(
            rules.get_incoming_slug_claims(incoming, immutable_owners).selectExpr(
                *UNIQUE_KEY_COLUMNS, claim_expr, "NULL"
            )
        )
        .groupBy(*UNIQUE_KEY_COLUMNS)
        .agg(F.expr("min(claim) AS claim"), F.expr("min(former) AS former"))
        .filter("NOT claim <=> former")
        .selectExpr(*UNIQUE_KEY_COLUMNS, "claim.*", "former")
    )


def _update_quarantine(validated: DataFrame, tables: BatchContext) -> TableChange:
    """Quarantine rejected records and release those that are now valid."""
    status_exprs = "market_id AS entity_id", "reason", "true AS is_error"
    lines = validated.selectExpr(*MARKET_FEED.columns, *status_exprs)
    quarantined = tables.now.read(rules.QUARANTINE)
    released = lines.filter("reason IS NULL").join(quarantined, "seq", "left_semi")
    updates = deduplicate_lines(lines.filter("reason IS NOT NULL").union(released))
    return replace(rules.QUARANTINE, updates).clearing("reason IS NULL")


def _write_with_metrics(
    tables: BatchContext, change: TableChange, *metric_exprs: str
) -> dict[str, Any]:
    observation = Observation()
    observed_df = change.rows.observe(observation, *map(F.expr, metric_exprs))
    tables.commit.write([TableChange(change.table, observed_df, change.supersedes)])
    return observation.get


MARKET_STREAM = Stream(
    "markets",
    MARKET_STAGE,
    _merge_markets,
    {"markets_scraped": MARKETS},
    rules.checked_records,
)


def stream_markets(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    seed_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    files_per_batch: int = FILES_PER_BATCH,
    log_dir: str | None = None,
) -> DataFrame:
    """Merge new market feed lines into the market table using the batch load's rules.

    A late line never overrides one with a higher ``seq``, and intervening writes by other loads are
    preserved. Events, tags, outcomes and links are updated by `scheduled_full_load`. Returns the
    main columns of all markets.
    """
    tables = MARKET_STREAM.run(
        spark, landing_dir, output_dir, seed_dir, run_time, files_per_batch, log_dir
    )
    return tables.now.read(MARKETS).select(
        "market_id",
        "slug",
        "question",
        "category",
        "active",
        "closed",
        "volume_num",
        "best_bid",
        "clob_token_ids",
        "end_date",
    )
