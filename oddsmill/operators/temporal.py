"""Temporal joins that avoid a per-key cross product.

Both operators union the lookup timestamps and the series into one timeline and scan it partitioned
by day. Each side is first reduced to one row per millisecond, and days that are still large are
split into chunks.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oddsmill.functions.times import DAY_MS, bucket_start, add_millis
from oddsmill.operators.joins import prefilter_by_keys, skew_join, union_all
from oddsmill.operators.ordered import RunningAggregate, running
from oddsmill.runtime.scratch import materialize


def as_of_join(
    df: DataFrame, series_df: DataFrame, key: str, at: str, series_at: str
) -> DataFrame:
    """Join each row to the latest series point for its key at or before its timestamp `at`.

    `series_df` has one point per key and timestamp `series_at`. All its columns are added, and are
    null where no point matches. `df` is read several times, so it should be materialized.

    Series points are shuffled in full only for days that have a lookup. For other days, only the
    last point is shuffled.
    """
    point_cols = [
        series_at,
        *(name for name in series_df.columns if name not in (key, series_at)),
    ]
    day = bucket_start(at, DAY_MS)
    lookups_df = df.select(
        key, at, day.alias("day"), F.lit(True).alias("is_asked")
    ).dropna()
    points_df = series_df.withColumns({at: F.col(series_at), "is_asked": F.lit(False)})
    points_df = points_df.withColumn("day", day)

    latest_values = (F.max_by(name, series_at).alias(name) for name in point_cols)
    prior_days_window = (
        Window.partitionBy(key)
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carried_forward_df = (
        union_all([prefilter_by_keys(points_df, lookups_df, [key]), lookups_df])
        .groupBy(key, "day")
        .agg(F.bool_or("is_asked").alias("wanted"), *latest_values)
        .withColumn(
            "point", F.max_by(F.struct(*point_cols), series_at).over(prior_days_window)
        )
        .filter("wanted")
        .select(key, "day", "point")
    )
    same_day_df = prefilter_by_keys(points_df, lookups_df, [key, "day"]).select(
        *lookups_df.columns, F.struct(*point_cols).alias("point")
    )
    # A carried-forward point has a null timestamp, so it sorts first within its day.
    timeline_df = materialize(
        union_all([same_day_df, carried_forward_df, lookups_df.distinct()])
    )
    filled_df = running(
        timeline_df,
        [key, "day"],
        [at, "is_asked"],
        {"point": RunningAggregate(F.max, F.col("point"))},
    )
    return skew_join(
        df, filled_df.filter("is_asked").select(key, at, "point.*"), [key, at], "left"
    )


def with_time_window_totals(
    df: DataFrame,
    events_df: DataFrame,
    keys: Sequence[str],
    at: str,
    event_at: str,
    span_ms: int,
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Sum `amounts` over events that match a row's keys within `span_ms` of its timestamp `at`.

    For each amount, adds ``<name>_before`` for events strictly before the row and ``<name>_after``
    for events at or after it. A total is null if no events match, and rows whose totals are all
    null are dropped.

    Timestamps are grouped into buckets of `span_ms`. The window on each side of a row is then a
    suffix of one bucket plus a prefix of the next, so per-bucket running sums are sufficient.
    """
    # Tie-breakers that order a row's three probes relative to events in the same millisecond.
    before_rank, event_rank, after_rank = 0, 1, 2
    event_totals_df = events_df.groupBy(*keys, F.col(event_at).alias("instant")).agg(
        *(F.sum(amount).alias(name) for name, amount in amounts.items()),
        F.lit(event_rank).alias("turn"),
    )
    probes_df = (
        df.select(*keys, at)
        .dropna()
        .distinct()
        .withColumn("step", F.explode(F.lit([-1, 0, 1])))
        .withColumn("instant", add_millis(at, F.col("step").cast("long") * span_ms))
        .withColumn(
            "turn", F.when(F.col("step") == 1, after_rank).otherwise(before_rank)
        )
    )
    timeline_df = union_all([event_totals_df, probes_df]).withColumn(
        "bucket", bucket_start("instant", span_ms)
    )
    timeline_df = materialize(timeline_df)
    running_sums = {name: RunningAggregate(F.sum, F.col(name)) for name in amounts}
    output_specs = {
        f"{name}_{side}": (name, step_offset)
        for step_offset, side in enumerate(("before", "after"))
        for name in amounts
    }

    def compute_partial_sums(
        direction: Callable[[str], Column], first_step: int
    ) -> DataFrame:
        """Return the per-bucket running sums at each probe, in the given sort direction."""
        order_by = [direction("instant"), direction("turn")]
        probe_sums_df = running(
            timeline_df, [*keys, "bucket"], order_by, running_sums
        ).filter(F.col("turn") != event_rank)
        partial_sum_cols = (
            F.when(F.col("step") == first_step + step_offset, F.col(amount)).alias(name)
            for name, (amount, step_offset) in output_specs.items()
        )
        return probe_sums_df.select(*keys, at, *partial_sum_cols)

    suffix_sums_df = compute_partial_sums(F.desc, first_step=-1)
    prefix_sums_df = compute_partial_sums(F.asc, first_step=0)
    window_totals_df = (
        suffix_sums_df.union(prefix_sums_df)
        .groupBy(*keys, at)
        .agg(*(F.sum(name).alias(name) for name in output_specs))
    )
    return skew_join(
        df,
        window_totals_df.dropna(how="all", subset=list(output_specs)),
        [*keys, at],
        "inner",
    )
