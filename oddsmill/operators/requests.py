"""Evaluate a batch of read requests, each with its own filters, in a single equi-join.

A request filters on any subset of the keys and an optional time range. Joining on "equal or null"
would compare every request with every row. Instead, each request gets a lookup strategy: its first
non-null key and the narrowest time bucket at least as long as its range, so that the range spans at
most two buckets. Each row is replicated once per strategy in use, with a hash of its key value and
time bucket as the join key. Rows are prefiltered against the requests before the shuffle, and all
filters are checked exactly after the join.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsmill.functions.times import HOUR_MS, WEEK_MS
from oddsmill.operators.joins import prefilter_by_keys, skew_join
from oddsmill.runtime.scratch import materialize_with_metrics

_TIME_BUCKET_WIDTHS_MS = (HOUR_MS, WEEK_MS)
# Placeholder lookup key for requests with no key filter.
_NO_KEY = "0"


class _LookupStrategy(NamedTuple):
    """A lookup key and a time bucket width. A width of 0 disables time bucketing."""

    lead: str
    cell_ms: int

    def probes(self, *time_cols: str | None) -> str:
        """Return SQL that hashes the lookup key with the time bucket of each given column."""
        buckets = [
            f"floor(unix_millis({time_col}) / {self.cell_ms})" for time_col in time_cols
        ]
        prefix = f"'{self.lead}', {self.cell_ms}, {self.lead}"
        return ", ".join(
            f"xxhash64({prefix}, {bucket})"
            for bucket in (buckets if self.cell_ms else [0])
        )


def match_requests(
    requests: DataFrame, df: DataFrame, keys: Sequence[str], time_col: str | None = None
) -> DataFrame:
    """Join each ``request_id`` to the rows of `df` that satisfy all its non-null filters.

    `keys` are equality filter columns present in both tables, most selective first. If `time_col`
    is given, it must be at or after a request's ``from_ts`` and before its ``to_ts``. A null in
    `df` never satisfies a filter. Skew is handled: one request or value may match most rows.
    """
    types = dict(df.dtypes)
    bounds = ("from_ts", "to_ts") if time_col else ()
    key_casts = (f"CAST({key} AS {types[key]}) AS {key}" for key in keys)
    planned = requests.selectExpr(
        "request_id", *key_casts, *bounds, _lookup_strategy_sql(keys, time_col)
    )
    planned, metrics = materialize_with_metrics(planned, routes=F.collect_set("_route"))
    strategies = [_LookupStrategy(*row) for row in sorted(metrics["routes"])] or [
        _LookupStrategy(_NO_KEY, 0)
    ]

    request_probes = " ".join(
        f"WHEN _route.lead = '{strategy.lead}' AND _route.cell_ms = {strategy.cell_ms} "
        f"THEN array({strategy.probes(*bounds)})"
        for strategy in strategies
    )
    keyed_requests = planned.select(
        F.struct("request_id", *keys, *bounds).alias("_request"),
        F.expr(f"explode(array_distinct(CASE {request_probes} END)) AS _probe"),
    )
    row_probes = ", ".join(strategy.probes(time_col) for strategy in strategies)
    keyed_rows = df.selectExpr("*", f"explode(array({row_probes})) AS _probe")
    candidates = skew_join(
        prefilter_by_keys(keyed_rows, keyed_requests, ["_probe"]),
        keyed_requests,
        ["_probe"],
        "inner",
    )

    comparisons = {key: f"= {key}" for key in keys} | dict(
        zip(bounds, (f"<= {time_col}", f"> {time_col}"))
    )
    predicates = (
        f"(_request.{name} IS NULL OR _request.{name} {comparison})"
        for name, comparison in comparisons.items()
    )
    return candidates.filter(" AND ".join(predicates)).select(
        "_request.request_id", *df.columns
    )


def _lookup_strategy_sql(keys: Sequence[str], time_col: str | None) -> str:
    key_cases = " ".join(f"WHEN {key} IS NOT NULL THEN '{key}'" for key in keys)
    range_ms = "unix_millis(to_ts) - unix_millis(from_ts)" if time_col else "NULL"
    bucket_cases = " ".join(
        f"WHEN {range_ms} <= {bucket_ms} THEN {bucket_ms}"
        for bucket_ms in _TIME_BUCKET_WIDTHS_MS
    )
    lookup_key = f"CASE {key_cases} ELSE '{_NO_KEY}' END"
    bucket_ms = f"CASE {bucket_cases} ELSE 0 END"
    return f"struct({lookup_key} AS lead, {bucket_ms} AS cell_ms) AS _route"
