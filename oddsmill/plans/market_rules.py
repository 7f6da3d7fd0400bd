"""Validation and merge rules for market records.

A record describes one market together with its events, tags and outcome tokens, and is accepted
or rejected as a whole. Markets are upserted. Events and tags are insert-only, links are
append-only, and a token belongs to the market that listed it last.

Records are wide, so validation uses only a few columns, and the market's own fields are carried in
a single patch column. Events and tags are fully parsed only at their first occurrence.
"""

from __future__ import annotations

from dataclasses import dataclass
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsmill.functions.text import json_list
from oddsmill.functions.times import epoch_ms, timestamp_literal
from oddsmill.operators.constraints import (
    CLAIM_COLUMNS,
    build_claim,
    extract_claims,
    first_rejection_reason,
    find_conflicting_claims,
)
from oddsmill.operators.joins import matching, prefilter_by_keys, skew_join, union_all
from oddsmill.operators.merge import (
    insert_if_absent,
    generate_surrogate_ids,
    find_new_links,
    patch_rows,
    with_defaults,
)
from oddsmill.plans.runner import quarantine, build_quarantine_rows
from oddsmill.runtime.scratch import materialize
from oddsmill.sources import shapes
from oddsmill.sources.feeds import MARKET_FEED, repartition_by_seq, deduplicate_lines
from oddsmill.sources.patches import parse_patch, apply_patches
from oddsmill.sources.payloads import PayloadSchema, parse_lines
from oddsmill.sources.tables import (
    EVENT_LINKS,
    EVENTS,
    MARKETS,
    OUTCOMES,
    TAG_LINKS,
    TAGS,
    Table,
    quarantine_table,
)
from oddsmill.sources.warehouse import TableChange, Snapshot, append, replace

QUARANTINE = quarantine_table(MARKET_FEED)


@dataclass(frozen=True)
class _NestedEntity:
    """An entity type nested in market records, in an array named after its table."""

    table: Table
    links: Table
    shape: PayloadSchema

    @property
    def id_column(self) -> str:
        return self.table.key[0]

    def mentions(self, records_df: DataFrame) -> DataFrame:
        """Explode the entity's id array into one row per record and id."""
        exploded_ids = F.posexplode(f"{self.id_column}s").alias(
            "position", self.id_column
        )
        return records_df.select("seq", "market_id", exploded_ids)

    def with_objects(self, lines: DataFrame) -> DataFrame:
        """Parse the entity's array from each line into a typed column."""
        return parse_lines(
            lines, PayloadSchema([], lists={self.table.name: self.shape})
        )


_NESTED_EVENTS = _NestedEntity(EVENTS, EVENT_LINKS, shapes.EVENT)
_NESTED_TAGS = _NestedEntity(TAGS, TAG_LINKS, shapes.TAG)

_TABLES_BY_SLUG_KEY = {"market_slug": MARKETS, "event_slug": EVENTS, "tag_slug": TAGS}
_LINE_COLUMNS = ("seq", "fetch_error", "payload")
_ALWAYS_OVERWRITTEN_KEYS = [
    "clobTokenIds",
    *(field.key for field in shapes.MARKET.fields if field.sql_type == "TIMESTAMP"),
]


def checked_records(lines: DataFrame) -> DataFrame:
    """Return records and failed requests, with a ``reason`` where row-level validation fails.

    Each row has the original line, its ids, slugs, tokens and outcome texts, and the market's
    ``patch``. Validation is stateless, so `lines` may be a stream; duplicates are not removed.
    """
    parsed_df = parse_lines(lines, shapes.MARKET.for_checking())
    records_df = parsed_df.filter("line_kind != 'empty_page'").withColumns(
        {
            "event_ids": F.col("events.event_id"),
            "tag_ids": F.col("tags.tag_id"),
            "slugs": _build_slug_claims(),
            "token_ids": json_list(F.col("clob_token_ids")),
            "outcome_texts": json_list(F.col("outcomes")),
        }
    )
    reason = first_rejection_reason(
        failed_request=F.col("line_kind") == "failed_request",
        unreadable=F.col("line_kind") == "unreadable",
        missing_id=F.col("market_id").isNull()
        | F.exists("event_ids", F.isnull)
        | F.exists("tag_ids", F.isnull),
        bad_date=F.col("bad_date")
        | F.array_contains("events.bad_date", True)
        | F.array_contains("tags.bad_date", True),
        bad_outcomes=(F.size("token_ids") > 0) & F.col("outcome_texts").isNull(),
    )
    extracted_cols = [
        "market_id",
        "event_ids",
        "tag_ids",
        "slugs",
        "token_ids",
        "outcome_texts",
    ]
    patch = parse_patch(
        F.col("payload"), shapes.MARKET.fields, always=_ALWAYS_OVERWRITTEN_KEYS
    ).alias("patch")
    return records_df.select(
        *lines.columns, *extracted_cols, patch, reason.alias("reason")
    )


def _build_slug_claims() -> Column:
    claim_arrays = F.array(
        F.array(build_claim("market_slug", F.col("slug"), F.col("market_id"))),
        F.transform(
            "events",
            lambda event: build_claim("event_slug", event["slug"], event["event_id"]),
        ),
        F.transform(
            "tags", lambda tag: build_claim("tag_slug", tag["slug"], tag["tag_id"])
        ),
    )
    return F.flatten(F.array_compact(claim_arrays))


def get_immutable_owners(tables: Snapshot) -> DataFrame:
    """Return existing events and tags. They are never updated, so their incoming slugs are ignored."""
    return union_all(
        tables.read(table).selectExpr(
            f"'{key_name}' AS key_name", f"{table.key[0]} AS owner"
        )
        for key_name, table in _TABLES_BY_SLUG_KEY.items()
        if table is not MARKETS
    )


def get_incoming_slug_claims(
    records_df: DataFrame, immutable_owners_df: DataFrame
) -> DataFrame:
    """Return slug claims from valid records, excluding the owners from `get_immutable_owners`."""
    explode_expr = "posexplode(slugs) AS (position, claim)"
    claims_df = records_df.filter("reason IS NULL").selectExpr(
        "seq", "market_id", explode_expr
    )
    claims_df = claims_df.selectExpr("claim.*", "seq", "position", "market_id").dropna(
        subset=list(CLAIM_COLUMNS)
    )
    return skew_join(claims_df, immutable_owners_df, ["key_name", "owner"], "left_anti")


def get_stored_slug_claims(
    tables: Snapshot, markets_df: DataFrame | None = None
) -> DataFrame:
    """Return slug claims from existing rows; `markets_df`, if given, overrides the market table."""
    owner_dfs = {
        name: tables.read(table)
        for name, table in _TABLES_BY_SLUG_KEY.items()
        if table is not MARKETS
    }
    owner_dfs["market_slug"] = (
        tables.read(MARKETS) if markets_df is None else markets_df
    )
    return union_all(
        extract_claims(df, name, "slug", _TABLES_BY_SLUG_KEY[name].key[0])
        for name, df in owner_dfs.items()
    )


def get_rejected_lines(
    records_df: DataFrame, slug_conflicts_df: DataFrame
) -> DataFrame:
    """Build quarantine rows for lines that are invalid or have a slug conflict."""
    invalid_df = records_df.filter("reason IS NOT NULL").select(
        "seq", "market_id", "reason"
    )
    conflict_reasons_df = slug_conflicts_df.select(
        "seq", "market_id", F.lit("slug_taken")
    )
    return materialize(
        build_quarantine_rows(
            invalid_df.union(conflict_reasons_df).distinct(), "market_id", is_error=True
        )
    )


def apply_market_patches(
    existing_df: DataFrame, accepted_df: DataFrame, run_time: datetime
) -> DataFrame:
    """Upsert accepted records into `existing_df`, which may be a subset of market rows and columns.

    A missing key keeps the previous value and an explicit null clears it, except that dates and
    tokens are always overwritten by the latest record.
    """
    token_ids = F.coalesce(json_list(F.col("patch.clobTokenIds")), F.array())
    return apply_patches(
        existing_df,
        accepted_df,
        "market_id",
        shapes.MARKET.fields,
        defaults=_get_column_defaults(shapes.MARKET, run_time),
        derived={
            "clob_token_ids": token_ids,
            "scraped_at": timestamp_literal(run_time),
        },
    )


def _get_boolean_defaults(schema: PayloadSchema) -> dict[str, str]:
    return dict.fromkeys(schema.columns_of_type("BOOLEAN"), "false")


def _get_column_defaults(schema: PayloadSchema, run_time: datetime) -> dict[str, str]:
    return _get_boolean_defaults(schema) | {
        "created_in_db": f"timestamp_millis({epoch_ms(run_time)})"
    }


class MarketBatch:
    """Validates market lines against `tables` and builds the change for each table."""

    def __init__(self, tables: Snapshot, lines: DataFrame, run_time: datetime):
        self._tables = tables
        self._run_time = run_time
        self._records = materialize(
            checked_records(deduplicate_lines(repartition_by_seq(lines)))
        )
        conflicts_df = find_conflicting_claims(
            get_incoming_slug_claims(self._records, get_immutable_owners(tables)),
            get_stored_slug_claims(tables),
        )
        self.rejects = get_rejected_lines(self._records, conflicts_df)
        self.accepted = self._records.join(
            self.rejects.select("seq"), "seq", "left_anti"
        )

    def changes(self) -> list[TableChange]:
        return [build_change() for build_change in self.parts()]

    def parts(self) -> list[Callable[[], TableChange]]:
        """Return the callables that build each table's change."""
        return [
            self.markets,
            self.events,
            self.tags,
            self.event_links,
            self.tag_links,
            self.outcomes,
            self.quarantine,
        ]

    def markets(self) -> TableChange:
        existing_df = matching(self._tables.read(MARKETS), self.accepted, MARKETS.key)
        return replace(
            MARKETS, apply_market_patches(existing_df, self.accepted, self._run_time)
        )

    def events(self) -> TableChange:
        return self._first_sights(_NESTED_EVENTS)

    def tags(self) -> TableChange:
        return self._first_sights(_NESTED_TAGS)

    def event_links(self) -> TableChange:
        return self._new_links(_NESTED_EVENTS)

    def tag_links(self) -> TableChange:
        return self._new_links(_NESTED_TAGS)

    def refreshed_events(self) -> TableChange:
        """Upsert events by applying every occurrence in order, as for markets.

        An existing event keeps its slug, because its incoming slug was not checked for uniqueness.
        """
        existing_df = self._tables.read(EVENTS)
        records_df = _NESTED_EVENTS.with_objects(self.accepted.select(*_LINE_COLUMNS))
        incoming_df = records_df.select(
            "seq", F.posexplode("events").alias("position", "event")
        )
        patched_df = patch_rows(
            matching(existing_df, _NESTED_EVENTS.mentions(self.accepted), EVENTS.key),
            incoming_df.select(
                "seq",
                "position",
                "event.*",
                timestamp_literal(self._run_time).alias("scraped_at"),
            ),
            "event_id",
            ["seq", "position"],
            frozen=["slug"],
            defaults=_get_column_defaults(shapes.EVENT, self._run_time),
        )
        return replace(EVENTS, patched_df)

    def outcomes(self) -> TableChange:
        """Insert new tokens with surrogate ids, and update existing tokens whose market changed."""
        existing_df = self._tables.read(OUTCOMES)
        incoming_df = self._listed_tokens()
        reassigned_df = (
            existing_df.join(
                incoming_df.selectExpr("token_id", "market_id AS listed_by"), "token_id"
            )
            .filter("listed_by != market_id")
            .withColumn("market_id", F.col("listed_by"))
        )
        new_df = incoming_df.join(existing_df, "token_id", "left_anti").withColumns(
            {
                "outcome_id": generate_surrogate_ids(
                    "token_id", existing_df.select("outcome_id")
                ),
                "prices_count": F.lit(0),
            }
        )
        return replace(OUTCOMES, union_all([reassigned_df, new_df]))

    def quarantine(self) -> TableChange:
        return quarantine(self._tables, MARKET_FEED, self._records, self.rejects)

    def counters(self) -> dict[str, int]:
        outcome_count = F.coalesce(F.sum(F.array_size("outcome_texts")), F.lit(0))
        totals_df = self.accepted.agg(
            F.count("*").alias("markets_scraped"),
            outcome_count.alias("outcomes_scraped"),
        )
        return totals_df.first().asDict()

    def _first_sights(self, entity: _NestedEntity) -> TableChange:
        """Insert the first occurrence of each event or tag that is not already stored."""
        existing_df = self._tables.read(entity.table)
        incoming_df = entity.mentions(self.accepted)
        first_occurrences_df = insert_if_absent(
            existing_df, incoming_df, entity.table.key, ["seq", "position"]
        )
        lines = prefilter_by_keys(
            self._records.select(*_LINE_COLUMNS), first_occurrences_df, ["seq"]
        )
        # Rebalance because first occurrences are heavily skewed towards the earliest files.
        lines = lines.join(first_occurrences_df, "seq").hint("rebalance")
        # Use a generator so the array is not rebuilt for each of the entity's columns.
        entity_cols = F.inline(F.slice(entity.table.name, F.col("position") + 1, 1))
        new_df = entity.with_objects(lines).select(entity_cols)
        audit_timestamps = dict.fromkeys(
            ("scraped_at", "created_in_db"), timestamp_literal(self._run_time)
        )
        return append(
            entity.table,
            with_defaults(new_df, _get_boolean_defaults(entity.shape)).withColumns(
                audit_timestamps
            ),
        )

    def _new_links(self, entity: _NestedEntity) -> TableChange:
        incoming_df = entity.mentions(self.accepted).select(*entity.links.key)
        return append(
            entity.links, find_new_links(self._tables.read(entity.links), incoming_df)
        )

    def _listed_tokens(self) -> DataFrame:
        """Return each incoming token with its latest market id and its earliest outcome text."""
        exploded_tokens = F.posexplode("token_ids").alias("position", "token_id")
        tokens_df = self.accepted.select(
            "seq", "market_id", "outcome_texts", exploded_tokens
        )
        outcome_text = F.coalesce(F.get("outcome_texts", "position"), F.lit(""))
        return (
            tokens_df.filter("token_id IS NOT NULL")
            .groupBy("token_id")
            .agg(
                F.max_by("market_id", "seq").alias("market_id"),
                F.min_by(outcome_text, F.struct("seq", "position")).alias(
                    "outcome_text"
                ),
            )
        )
