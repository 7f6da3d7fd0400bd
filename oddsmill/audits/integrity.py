"""Referential integrity, counter consistency and allowed-value checks for the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmill.ledger.recorder import FINAL_STATES, RUN_TYPES
from oddsmill.operators.constraints import is_null_or_not_in
from oddsmill.operators.joins import union_all
from oddsmill.plans.wallet_rules import SIDES
from oddsmill.runtime.scratch import materialize, resolve_output_dir
from oddsmill.sources.feeds import RUN_LOG
from oddsmill.sources.stored import TableReader
from oddsmill.sources.warehouse import Warehouse, overwrite


def _publish_findings(
    table_name: str, findings: DataFrame, data_dir: str, output_dir: str | None
) -> DataFrame:
    """Overwrite a warehouse table with this run's findings and read it back."""
    spark = findings.sparkSession
    change = overwrite(table_name, findings)
    snapshot = Warehouse(
        spark, resolve_output_dir(spark, output_dir), seed_dir=data_dir
    ).snapshot()
    return snapshot.publish([change]).read(change.table)


def audit_references(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count dangling references for ten foreign key relationships between the stored tables.

    The dangling values are written to the ``dangling_references`` table, each with its
    relationship and reference count.
    """
    tables = TableReader(spark, data_dir)
    comments, trades = tables.comments, tables.trades
    events = tables.events.select("event_id")
    users = tables.profiles.select("address")
    relations = {
        "outcome_market": (
            tables.outcomes.select("market_id"),
            tables.markets.select("market_id"),
        ),
        "price_outcome": (
            tables.prices.select("outcome_id"),
            tables.outcomes.select("outcome_id"),
        ),
        "market_event": (tables.event_links.select("event_id"), events),
        "comment_event": (comments.select("event_id"), events),
        "comment_author": (comments.select("user_address"), users),
        "comment_parent": (
            comments.select("parent_comment_id"),
            comments.select("comment_id"),
        ),
        "reaction_user": (tables.reactions.select("user_address"), users),
        "trade_wallet": (
            trades.select("proxy_wallet"),
            tables.profiles.select("proxy_wallet"),
        ),
        "trade_asset": (trades.select("asset"), tables.outcomes.select("token_id")),
        "trade_market": (
            trades.select("condition_id"),
            tables.markets.select("condition_id"),
        ),
    }
    # Union foreign and referenced keys into one aggregation, which reduces a hot key to one row.
    key_values = union_all(
        keys_df.toDF("value").selectExpr(
            f"'{relation}' AS relation",
            "CAST(value AS STRING) AS value",
            f"{is_foreign_key} AS is_use",
        )
        for relation, key_dfs in relations.items()
        for keys_df, is_foreign_key in zip(key_dfs, (True, False))
    )
    reference_counts = materialize(
        key_values.filter("value IS NOT NULL")
        .groupBy("relation", "value")
        .agg(
            F.count_if("is_use").alias("uses"),
            F.bool_and("is_use").alias("is_dangling"),
        )
        .filter("uses > 0")
    )
    dangling = reference_counts.filter("is_dangling").drop("is_dangling")
    _publish_findings("dangling_references", dangling, data_dir, output_dir)

    all_relations = spark.tvf.explode(F.lit(list(relations))).toDF("relation")
    return (
        union_all([reference_counts, all_relations])
        .groupBy("relation")
        .agg(
            F.sum("uses").alias("checked"),
            F.sum(F.when(F.col("is_dangling"), F.col("uses"))).alias("dangling"),
            F.count_if("is_dangling").alias("dangling_values"),
        )
        .fillna(0)
    )


def verify_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the outcomes, comments and events whose counter differs from the actual row count."""
    tables = TableReader(spark, data_dir)

    def select_counts(df: DataFrame, counter_column: str, id_column: str) -> DataFrame:
        return df.select(
            F.lit(counter_column).alias("counter"),
            F.col(id_column).alias("entity_id"),
            F.col(counter_column).cast("long").alias("stated"),
            F.coalesce("count", F.lit(0)).cast("long").alias("actual"),
        )

    price_counts = tables.prices.groupBy("outcome_id").count()
    outcomes = tables.outcomes.join(price_counts, "outcome_id", "left")
    events = tables.events.join(
        tables.comments.groupBy("event_id").count(), "event_id", "left"
    )
    reaction_counts = tables.reactions.groupBy("comment_id").agg(
        F.count_distinct("reaction_id").alias("count")
    )
    comments = tables.comments.join(reaction_counts, "comment_id", "left")
    counters = union_all(
        [
            select_counts(outcomes, "prices_count", "token_id"),
            select_counts(comments, "reaction_count", "comment_id"),
            select_counts(events, "comment_count", "event_id"),
        ]
    )
    return counters.filter("stated != actual").withColumn(
        "difference", F.expr("stated - actual")
    )


def check_allowed_values(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find run types, final states and trade sides that are null or outside their allowed sets.

    Violating rows are written to the ``offending_rows`` table, each serialized as JSON.
    """
    run_log = RUN_LOG.read(spark, data_dir)

    def find_violations(
        df: DataFrame, field: str, allowed: tuple[str, ...], ts_column: str
    ) -> DataFrame:
        return df.filter(is_null_or_not_in(F.col(field), allowed)).select(
            F.lit(field).alias("field"),
            F.col(field).alias("found"),
            F.col(ts_column).alias("occurred_at"),
            F.to_json(F.struct("*")).alias("row"),
        )

    violations = union_all(
        [
            find_violations(
                run_log.filter("kind = 'start'"), "run_type", RUN_TYPES, "logged_at"
            ),
            find_violations(
                run_log.filter("kind = 'complete'"), "status", FINAL_STATES, "logged_at"
            ),
            find_violations(TableReader(spark, data_dir).trades, "side", SIDES, "ts"),
        ]
    )
    published = _publish_findings(
        "offending_rows", violations.distinct(), data_dir, output_dir
    )
    return published.groupBy("field", "found").agg(
        F.count("*").alias("violations"),
        F.min("occurred_at").alias("first_at"),
        F.max("occurred_at").alias("last_at"),
    )
