"""A merged index over multiple web archives, sorted by URL key and capture time.

Each archive's captures are sorted within their input partition and materialized as a sorted run.
The runs are range-partitioned into partitions of bounded size, so a frequently captured URL can
span several. Each task merges its partition's run segments with a loser tree. Concatenating the
partitions in order gives the full index.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oddsmill.llm.arrays import offsets_to_parent_indices, run_offsets
from oddsmill.llm.loser_tree import merge_runs
from oddsmill.llm.tasks import Columns, map_partitions, compute_num_partitions
from oddsmill.operators.joins import skew_join
from oddsmill.runtime.scratch import materialize, materialize_with_metrics

CAPTURES_PER_RANGE = 50_000

_SORT_COLUMNS = ("url_key", "captured_at", "file", "offset")
# Skips an optional scheme and userinfo, then captures the host, port, path and query.
_URL_PATTERN = r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#]*@)?([^/?#]*?)(:\d+)?(?=[/?#]|$)([^?#]*)\??([^#]*)"


def url_key(url: Column) -> Column:
    """Canonicalize a URL to a SURT key: ``http://www.a.org/x?c&b#top`` becomes ``org,a)/x?b&c``.

    Ignores case, the scheme, userinfo, ``www.``, ports 80 and 443, the fragment and the order of
    query parameters.
    """
    host, port, path, query = (
        F.regexp_extract(F.lower(url), _URL_PATTERN, group) for group in (1, 2, 3, 4)
    )
    host_labels = F.split(F.regexp_replace(host, r"^www\d*\.|\.$", ""), r"\.")
    sorted_query = F.array_join(F.sort_array(F.split(query, "&")), "&")
    return F.concat(
        F.array_join(F.reverse(host_labels), ","),
        F.regexp_replace(port, "^:(80|443)$", ""),
        F.lit(")/"),
        F.substr(path, F.lit(2)),
        F.when(query != "", F.concat(F.lit("?"), sorted_query)).otherwise(""),
    )


def build_capture_index(
    captures: DataFrame, range_captures: int = CAPTURES_PER_RANGE
) -> DataFrame:
    """Build the merged index from the output of `read_archives`, dropping the payloads.

    Adds ``url_key``; ``part`` and ``position``, which order all captures by key and time, breaking
    ties by file and offset; and ``visit``, the 1-based capture number within each key.
    """
    keyed = captures.drop("payload").withColumn("url_key", url_key(F.col("url")))
    sorted_runs, metrics = materialize_with_metrics(
        keyed.sortWithinPartitions("file", *_SORT_COLUMNS).withColumn(
            "place_in_runs", F.monotonically_increasing_id()
        ),
        captures=F.count("*"),
    )
    num_partitions = compute_num_partitions(metrics["captures"], range_captures)
    run_segments = (
        sorted_runs.repartitionByRange(
            max(num_partitions, sorted_runs.rdd.getNumPartitions()), *_SORT_COLUMNS
        )
        .sortWithinPartitions("place_in_runs")
        .drop("place_in_runs")
    )
    schema = f"{run_segments.schema.toDDL()}, part int, position long, visit long"
    merged = materialize(map_partitions(run_segments, _merge_sorted_captures, schema))
    return (
        skew_join(
            merged, _count_prior_partition_visits(merged), ["part", "url_key"], "left"
        )
        .withColumn("visit", F.col("visit") + F.coalesce("earlier", F.lit(0)))
        .select(*merged.columns)
    )


def _merge_sorted_captures(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    if not (batch_list := list(batches)):
        return
    table = pa.Table.from_batches(batch_list)
    keys, files = (table[name].to_numpy() for name in ("url_key", "file"))
    times, offsets = (
        table[name].cast("int64").to_numpy() for name in ("captured_at", "offset")
    )

    def iter_segment(start: int, end: int) -> Iterator[tuple]:
        return (
            (keys[i], int(times[i]), files[i], int(offsets[i]), i)
            for i in range(start, end)
        )

    sorted_runs = [
        iter_segment(start, end) for start, end in pairwise(run_offsets(files))
    ]
    order = np.array([entry[-1] for entry in merge_runs(sorted_runs)], np.int64)
    key_offsets = run_offsets(keys[order])
    positions = np.arange(len(order))
    yield {
        **{name: table[name].take(order) for name in table.column_names},
        "part": np.full(len(order), TaskContext.get().partitionId()),
        "position": positions,
        "visit": positions - key_offsets[offsets_to_parent_indices(key_offsets)] + 1,
    }


def _count_prior_partition_visits(merged: DataFrame) -> DataFrame:
    """Count the captures of each partition's first key in earlier partitions.

    Only the first and last key of a partition can also appear in other partitions.
    """
    boundary_keys = merged.groupBy("part").agg(
        F.struct(
            F.min("url_key").alias("url_key"), F.lit(0).cast("long").alias("visit")
        ),
        F.max(F.struct("url_key", "visit")),
    )
    window = Window.partitionBy("url_key").orderBy("part")
    preceding_window = window.rangeBetween(Window.unboundedPreceding, -1)
    return (
        boundary_keys.toDF("part", "head", "tail")
        .selectExpr("part", "inline(array(head, tail))")
        .withColumn("earlier", F.sum("visit").over(preceding_window))
        .filter("visit = 0")
        .drop("visit")
    )
