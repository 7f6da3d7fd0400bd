"""Exact Jaccard similarity join on word shingles, and near-duplicate grouping of documents.

Each document is represented by its set of word shingles, after splitting on ASCII whitespace and
lowercasing A-Z. A text shorter than the shingle width has a single shingle of all its words. Null
texts and texts without words have no shingles and never match. Shingles are compared by hash, with
a collision in about one of every 10**10 pairs of thousand-word texts.

Identical sets are deduplicated to one representative before the join. Sets are partitioned into
blocks of bounded size, with similar sets colocated. A join on prefix n-grams then determines which
other blocks each set must be compared with. Each such pair of blocks forms a tile, processed by one
task. A pair of sets belongs to one tile, so it is verified once and candidate pairs are never
shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsmill.llm.arrays import from_binary, lengths_to_offsets, concat_ranges
from oddsmill.llm.documents import (
    deduplicate_by_doc_id,
    select_texts,
    anti_join_on_keys,
)
from oddsmill.llm.overlap import SimilarityThreshold, Tile
from oddsmill.llm.rare_first import build_rare_first_sets
from oddsmill.llm.tasks import (
    Columns,
    rows_to_columns,
    map_groups,
    map_partitions,
    eager_shuffle_cleanup,
)
from oddsmill.llm.worker_memory import limit_arrow_batch_size
from oddsmill.operators.joins import prefilter_by_keys, skew_join
from oddsmill.operators.trees import connected_components
from oddsmill.runtime.scratch import (
    leaves_only_its_result,
    materialize,
    materialize_with_metrics,
)

SHINGLE_WORDS, SIMILARITY = 5, 0.8
# A block is full once it reaches either this many sets or this many n-grams.
BLOCK_SETS, _BLOCK_GRAMS = 512, 250_000


class SimilarPairs(NamedTuple):
    pairs: DataFrame
    """Matching representatives: ``doc_id``, a higher ``other_id``, ``n_shared`` and ``jaccard``."""
    members: DataFrame
    """Each ``doc_id`` with its ``n_shingles`` and ``representative`` (lowest id with that set)."""


def similar_pairs(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY,
    block_sets: int = BLOCK_SETS,
) -> SimilarPairs:
    """Return all pairs of distinct sets that meet `similarity`, and each document's representative.

    Rows with a null ``doc_id`` are ignored. For duplicate ids, the text that sorts last is used.
    """
    join = _BlockJoin(docs, width, SimilarityThreshold.of(similarity), block_sets)
    visits = materialize(join.visits(join.crossing, join.crossing))
    return SimilarPairs(
        join.links(join.first_tiles(visits), spanning=False), join.members
    )


@leaves_only_its_result
def near_duplicate_groups(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY,
    block_sets: int = BLOCK_SETS,
) -> DataFrame:
    """Assign each document to a group of near-duplicates.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the lowest id in the group.

    Groups are the connected components of `similar_pairs`, but already connected pairs are skipped.
    The first pass compares each block only with the lead block of each of its prefix n-grams, which
    connects a large group of near-duplicates at linear cost. The second pass searches the remaining
    tiles only for sets that are still outside an n-gram's largest group.

    Null texts and texts without words form singleton groups. Rows with a null ``doc_id`` are
    omitted, and duplicate ids produce a single row, using the text that sorts last.
    """
    join = _BlockJoin(docs, width, SimilarityThreshold.of(similarity), block_sets)
    lead = join.crossing.filter("block = lead")
    non_lead = join.crossing.filter("block != lead")
    first_pass = materialize(join.mutual_visits(lead, non_lead))
    edges = join.links(join.first_tiles(first_pass), spanning=True)
    groups = connected_components(edges.select("doc_id", "other_id"))

    non_lead = materialize(_with_group(non_lead, "doc_id", groups))
    second_pass, metrics = materialize_with_metrics(
        join.mutual_visits(_exclude_largest_group(non_lead), non_lead),
        visits=F.count("*"),
    )
    if metrics["visits"]:
        flagged = second_pass.join(
            first_pass.withColumn("again", F.lit(True)), first_pass.columns, "left"
        )
        tiles = join.tiles(_with_group(flagged.fillna(False), "doc_id", groups))
        new_edges = join.links(tiles, spanning=True)
        groups = connected_components(
            groups.union(new_edges.select("doc_id", "other_id"))
        )
    grouped = _with_group(join.members, "representative", groups)
    return grouped.selectExpr("doc_id", "n_shingles", "group AS component_id")


def drop_near_duplicates(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY,
    unedited: DataFrame | None = None,
) -> DataFrame:
    """Keep one row per near-duplicate group (the lowest ``doc_id``) and all rows with a null id.

    Removing shared lines can hide duplicates. Pass the texts from before such an edit as `unedited`
    to also group documents that were originally in the same group.
    """

    def find_duplicate_edges(texts: DataFrame) -> DataFrame:
        groups = near_duplicate_groups(texts, width, similarity)
        return groups.filter("doc_id != component_id").select("doc_id", "component_id")

    unique_docs = deduplicate_by_doc_id(docs)
    duplicates = find_duplicate_edges(unique_docs)
    if unedited is not None:
        components = connected_components(
            duplicates.union(find_duplicate_edges(unedited))
        ).toDF("doc_id", "group")
        # The document with a group's lowest id may since have been dropped from `docs`.
        members = components.union(components.select("group", "group").distinct())
        current_members = members.join(
            unique_docs.select("doc_id"), "doc_id", "left_semi"
        )
        min_ids = current_members.groupBy("group").agg(F.min("doc_id").alias("doc_id"))
        duplicates = current_members.join(min_ids, "doc_id", "left_anti")
    deduplicated = anti_join_on_keys(
        unique_docs, F.lit(0), duplicates.select("doc_id", F.lit(0))
    )
    return deduplicated.union(docs.filter(F.col("doc_id").isNull()))


class _BlockJoin:
    """Block-partitioned self-join of shingle sets.

    A visit is a (``doc_id``, ``host``) row that routes a set to block ``host`` for comparison.
    """

    def __init__(
        self,
        docs: DataFrame,
        width: int,
        threshold: SimilarityThreshold,
        block_sets: int,
    ):
        self._threshold = threshold
        with eager_shuffle_cleanup(docs.sparkSession), limit_arrow_batch_size(
            docs.sparkSession
        ):
            self.members, sets = build_rare_first_sets(
                select_texts(deduplicate_by_doc_id(docs)), width, threshold
            )
            self._sets = materialize(_assign_blocks(sets, threshold, block_sets))
            self.crossing = materialize(self._crossing_prefixes())

    def visits(self, probes: DataFrame, targets: DataFrame) -> DataFrame:
        """Join prefix n-grams to per-block bounds and apply the length and positional filters."""
        block_bounds = targets.groupBy("gram", F.col("block").alias("host")).agg(
            F.min("size").alias("smallest"),
            F.max("size").alias("largest"),
            F.max("remaining").alias("most_remaining"),
        )
        size, smallest = F.col("size"), F.col("smallest")
        return (
            skew_join(probes, block_bounds, ["gram"], "inner")
            .filter("block != host")
            .filter(self._threshold.length_allows(size, smallest, F.col("largest")))
            .filter(
                self._threshold.is_met(
                    F.least("remaining", "most_remaining"), size, smallest
                )
            )
            .select("doc_id", "host")
            .distinct()
        )

    def mutual_visits(self, left: DataFrame, right: DataFrame) -> DataFrame:
        return self.visits(left, right).union(self.visits(right, left)).distinct()

    def tiles(self, visits: DataFrame) -> DataFrame:
        """Join visits to their sets, keeping the set's ``group`` and the ``again`` repeat flag."""
        probe_sets = prefilter_by_keys(self._sets.drop("prefix"), visits, ["doc_id"])
        return skew_join(visits, probe_sets, ["doc_id"], "inner")

    def first_tiles(self, visits: DataFrame) -> DataFrame:
        """Build the first-pass `tiles`, including the tile that pairs each block with itself."""
        diagonal_tiles = self._sets.drop("prefix").withColumn("host", F.col("block"))
        tiles = self.tiles(visits).unionByName(diagonal_tiles)
        return tiles.selectExpr("*", "doc_id AS group", "false AS again")

    def links(self, tiles: DataFrame, spanning: bool) -> DataFrame:
        threshold = self._threshold
        keyed = tiles.selectExpr(
            "*", "least(block, host) AS low", "greatest(block, host) AS high"
        )

        def search_tile(tile: pa.Table) -> Columns:
            edges = list(_find_tile_links(tile.sort_by("doc_id"), threshold, spanning))
            return rows_to_columns(edges, "doc_id", "other_id", "n_shared", "jaccard")

        schema = "doc_id long, other_id long, n_shared long, jaccard double"
        return map_groups(keyed, ["low", "high"], search_tile, schema)

    def _crossing_prefixes(self) -> DataFrame:
        """Return postings for prefix n-grams in multiple blocks; ``lead`` is the lowest block."""
        postings = self._sets.selectExpr("doc_id", "block", "size", "inline(prefix)")
        cross_block_grams = (
            postings.groupBy("gram")
            .agg(F.min("block"), F.max("block"), F.min("size"))
            .toDF("gram", "lead", "last", "least_size")
            .filter("lead != last")
        )
        return (
            skew_join(postings, cross_block_grams, ["gram"], "inner")
            .filter(
                self._threshold.is_met(
                    F.col("remaining"), F.col("size"), F.col("least_size")
                )
            )
            .drop("last", "least_size")
        )


def _assign_blocks(
    sets: DataFrame, threshold: SimilarityThreshold, block_sets: int
) -> DataFrame:
    """Add ``prefix`` and ``block`` columns. A block's id is the ``doc_id`` of its first set."""

    def split_into_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        block, set_capacity, gram_capacity = 0, 0, 0
        for batch in batches:
            grams, offsets = from_binary(batch["grams"], "<i8")
            blocks = []
            for doc_id, length in zip(
                batch["doc_id"].to_pylist(), np.diff(offsets).tolist()
            ):
                if set_capacity <= 0 or gram_capacity <= 0:
                    block = doc_id
                    set_capacity = block_sets
                    gram_capacity = _BLOCK_GRAMS
                blocks.append(block)
                set_capacity = set_capacity - 1
                gram_capacity = gram_capacity - length
            lengths = (
                np.diff(offsets) - threshold.share_of(batch["size"].to_numpy()) + 1
            )
            indices = concat_ranges(offsets[:-1], lengths)
            postings = pa.StructArray.from_arrays(
                [grams[indices], np.repeat(offsets[1:], lengths) - indices],
                ["gram", "remaining"],
            )
            yield {
                **{name: batch[name] for name in ("doc_id", "size", "grams")},
                "block": blocks,
                "prefix": pa.ListArray.from_arrays(
                    lengths_to_offsets(lengths), postings
                ),
            }

    # Similar sets usually share their minimum hash. The rebalance hint splits skewed keys.
    clustered = sets.hint("rebalance", "min_hash").sortWithinPartitions(
        "min_hash", "doc_id"
    )
    schema = (
        "doc_id long, size long, grams binary, block long,"
        " prefix array<struct<gram: long, remaining: long>>"
    )
    return map_partitions(clustered, split_into_blocks, schema)


def _find_tile_links(
    rows: pa.Table, threshold: SimilarityThreshold, spanning: bool
) -> Iterator[tuple]:
    """Yield similar pairs across a tile's two blocks; if `spanning`, only those merging groups."""
    ids, sizes, blocks, target_blocks, groups, is_repeat = (
        rows[name].to_numpy().copy()
        for name in ("doc_id", "size", "block", "host", "group", "again")
    )
    tile = Tile(*from_binary(rows["grams"], "<i8"), sizes, threshold)
    for probe in range(1, len(ids)):
        is_eligible = (
            (blocks == target_blocks[probe])
            & (groups != groups[probe])
            & ~(is_repeat & is_repeat[probe])
        )
        is_eligible[probe:] = False
        if not is_eligible.any():
            continue
        candidates = tile.candidates(probe, is_eligible)
        # Lazy evaluation skips candidates that become connected during the loop below.
        unconnected = (other for other in candidates if groups[other] != groups[probe])
        for other, overlap in tile.verified(probe, unconnected):
            yield ids[other], ids[probe], overlap, overlap / (
                sizes[probe] + sizes[other] - overlap
            )
            if spanning:
                groups[groups == groups[probe]] = groups[other]


def _with_group(df: DataFrame, id_col: str, groups: DataFrame) -> DataFrame:
    joined = skew_join(df, groups.toDF(id_col, "group"), [id_col], "left")
    return joined.withColumn("group", F.coalesce("group", id_col))


def _exclude_largest_group(postings: DataFrame) -> DataFrame:
    sizes = postings.groupBy("gram", "group").count()
    largest = sizes.groupBy("gram").agg(
        F.max(F.struct("count", "group")).group.alias("main")
    )
    return skew_join(postings, largest, ["gram"], "inner").filter("group != main")
