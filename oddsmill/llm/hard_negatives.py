"""Mine hard negatives: rows with a different label that score close to an anchor's positives.

Scores are inner products of integer-quantized vectors, so scores and ties are exact. The result
matches a brute-force comparison of every anchor with every row, but pairs are pruned using bounds
from the stored segment statistics. A pair is scored only if it could fall in the target range and
beat the current top-k. The first search finds the positives and the second finds the negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsmill.llm.arrays import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
)
from oddsmill.llm.segment_bounds import SegmentStats, levels_for
from oddsmill.llm.tasks import Columns
from oddsmill.llm.vector_shards import (
    SHARD_VALUES,
    Shard,
    StoredShards,
    partition_vectors,
    rank_top_k,
)
from oddsmill.llm.vectors import (
    SearchResults,
    select_finite_vectors,
    lists_to_matrix,
    quantize,
    pad_or_truncate,
)
from oddsmill.runtime.scratch import materialize

POSITIVES, NEGATIVES = 5, 10
# A negative's score must lie between these percentages of its positive's score. Rows that score
# higher may be mislabelled positives.
LEAST_PERCENT, MOST_PERCENT = 30, 90
QUANTIZATION_SCALE = 256

# Number of anchors and rows whose bounds are held in memory at once.
_TILE_ANCHORS, _TILE_ROWS = 128, 2048
_UNBOUNDED_SCORE = 2**62
_SHARD_ARRAY_TYPES = {
    "ids": "long",
    "labels": "long",
    "values": "int",
    "means": "float",
    "deviations": "float",
}


def mine_hard_negatives(
    anchors: DataFrame,
    embeddings: DataFrame,
    *,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    least_percent: int = LEAST_PERCENT,
    most_percent: int = MOST_PERCENT,
    scale: float = QUANTIZATION_SCALE,
    shard_values: int = SHARD_VALUES,
) -> DataFrame:
    """Find the top `negatives` in the percentage range for each of an anchor's top `positives`.

    Both tables need an integer ``label``. Each component x is quantized to ``floor(scale * x)``. A
    positive is a row with the anchor's label and a different id. Results are ranked by descending
    score, then ascending id. Returns ``anchor_id``, ``positive_id``, a 1-based ``rank``,
    ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows are filtered as described in `oddsmill.llm.vectors` and must have a label. Shorter vectors
    are zero-padded. Anchors without positives produce no rows, nor do positives scoring below 0,
    whose range is empty. Scores that overflow 64 bits raise an error.
    """
    shards = StoredShards(
        partition_vectors(_select_labelled_vectors(embeddings), shard_values),
        partial(_build_shard, scale=scale),
        _SHARD_ARRAY_TYPES,
    )
    blocks = partition_vectors(
        materialize(_select_labelled_vectors(anchors)), shard_values
    )

    def search_top_k(queries: DataFrame, same_label: bool, count: int) -> DataFrame:
        """Return the top rows for each of an anchor's score ``ranges``, identified by ``tag``."""
        search = partial(_search, scale=scale, same_label=same_label, count=count)
        schema = "anchor_id long, tag long, vec_id long, score long"
        candidates = shards.search(blocks._replace(rows=queries), search, schema)
        return rank_top_k(candidates, ["anchor_id", "tag"], "score", "vec_id", count)

    full_range = F.expr(
        f"array(struct(0L AS tag, -{_UNBOUNDED_SCORE}L AS low, {_UNBOUNDED_SCORE}L AS high))"
    )
    positive_pairs = materialize(
        search_top_k(
            blocks.rows.withColumn("ranges", full_range), True, positives
        ).selectExpr("anchor_id", "vec_id AS tag", "score AS positive_score")
    )
    one_percent = "CAST(positive_score AS DECIMAL(21, 0)) / 100"
    low = f"ceil({least_percent} * {one_percent})"
    high = f"floor({most_percent} * {one_percent})"
    score_ranges = positive_pairs.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.expr(
            f"collect_list(struct(tag, bigint({low}) AS low, bigint({high}) AS high)) AS ranges"
        )
    )
    negative_pairs = search_top_k(
        blocks.rows.join(score_ranges, "vec_id"), False, negatives
    )
    return negative_pairs.join(positive_pairs, ["anchor_id", "tag"]).selectExpr(
        "anchor_id",
        "tag AS positive_id",
        "rank",
        "vec_id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )


def _select_labelled_vectors(embeddings: DataFrame) -> DataFrame:
    return select_finite_vectors(
        embeddings, F.col("label").cast("long"), where="label IS NOT NULL"
    )


def _quantize_rows(rows: pa.Table, scale: float) -> np.ndarray:
    vectors = quantize(lists_to_matrix(rows["vector"]), scale)
    return pad_or_truncate(vectors, max(vectors.shape[1], 1))


def _build_shard(rows: pa.Table, scale: float) -> Shard:
    """Build a shard sorted by label, so most row tiles have no positives for an anchor tile."""
    rows = rows.sort_by("label")
    vectors = _quantize_rows(rows, scale)
    return {
        "ids": rows["vec_id"].to_numpy(),
        "labels": rows["label"].to_numpy(),
        "values": vectors.astype(np.int32),
        **levels_for(vectors.shape[1]).summarize(vectors)._asdict(),
    }


def _search(
    block: pa.Table, shards: Iterator[Shard], scale: float, same_label: bool, count: int
) -> Columns:
    search = RangeSearch(block.sort_by("label"), scale, same_label, count)
    for shard in shards:
        search.scan(shard)
    return search.result()


class RangeSearch:
    """Tracks the running top-k rows per score range for a block of anchors."""

    def __init__(self, anchors: pa.Table, scale: float, same_label: bool, count: int):
        self._ids = anchors["vec_id"].to_numpy()
        self._labels = anchors["label"].to_numpy()
        self._vectors = _quantize_rows(anchors, scale)
        self._same_label, self._count = same_label, count
        score_ranges = pc.list_flatten(anchors["ranges"]).combine_chunks()
        self._tags, self._floors, self._ceilings = (
            np.array(score_ranges.field(name)) for name in ("tag", "low", "high")
        )
        self._first_range = lengths_to_offsets(
            pc.list_value_length(anchors["ranges"]).to_numpy()
        )
        self._best = SearchResults.nothing(np.int64)
        self.pairs_scored = 0

    def scan(self, shard: Shard) -> None:
        size = len(shard["ids"])
        vectors = shard["values"].reshape(size, -1).astype(np.int64)
        row_stats = SegmentStats(
            shard["means"].reshape(size, -1), shard["deviations"].reshape(size, -1)
        )
        levels = levels_for(vectors.shape[1])
        anchors = pad_or_truncate(self._vectors, vectors.shape[1])
        anchor_stats = levels.summarize(anchors)
        for rows in _iter_tile_slices(size, _TILE_ROWS):
            ids, tile_results = shard["ids"][rows], []
            low = np.minimum.reduceat(self._floors, self._first_range[:-1])
            high = np.maximum.reduceat(self._ceilings, self._first_range[:-1])
            for tile in _iter_tile_slices(len(anchors), _TILE_ANCHORS):
                is_candidate = (
                    self._labels[tile, None] == shard["labels"][rows]
                ) == self._same_label
                is_candidate &= self._ids[tile, None] != ids
                levels.narrow(
                    is_candidate,
                    anchor_stats.take(tile),
                    row_stats.take(rows),
                    low[tile],
                    high[tile],
                )
                scores = [
                    vectors[rows][mask] @ anchor
                    for anchor, mask in zip(anchors[tile], is_candidate)
                ]
                anchor_idx, row_idx = np.nonzero(is_candidate)
                scored = SearchResults(
                    anchor_idx + tile.start, ids[row_idx], np.concatenate(scores)
                )
                tile_results.append(
                    self._in_ranges(scored.take(scored.scores >= low[scored.searches]))
                )
                self.pairs_scored += len(row_idx)
            self._best = self._best.best_with(tile_results, self._count)
            self._best.raise_floors(self._floors, self._count)

    def result(self) -> Columns:
        best = self._best
        return {
            "anchor_id": self._ids[
                offsets_to_parent_indices(self._first_range)[best.searches]
            ],
            "tag": self._tags[best.searches],
            "vec_id": best.ids,
            "score": best.scores,
        }

    def _in_ranges(self, scored: SearchResults) -> SearchResults:
        """Expand each per-anchor result into one per range of that anchor containing its score."""
        lengths = np.diff(self._first_range)[scored.searches]
        expanded = scored.take(np.repeat(np.arange(len(lengths)), lengths))
        expanded = expanded._replace(
            searches=concat_ranges(self._first_range[scored.searches], lengths)
        )
        low = self._floors[expanded.searches]
        high = self._ceilings[expanded.searches]
        return expanded.take((low <= expanded.scores) & (expanded.scores <= high))


def _iter_tile_slices(size: int, step: int) -> Iterator[slice]:
    return (slice(start, start + step) for start in range(0, size, step))
