"""Detect benchmark contamination in documents using MinHash containment search.

A document contains an item if most of the item's word shingles appear anywhere in it. Their Jaccard
similarity can still be near zero, so whole-document signatures cannot detect this. Instead, each
item gets a bottom-k sketch of its shingle hashes, which is a random sample of its shingles. The
fraction of the sketch found in a document estimates containment regardless of document length.

Items are partitioned by size. Each partition has its own index, sketch length and candidate hit
threshold, and is skipped for documents too small to contain its items. Candidates are verified by
comparing the actual tokens of each shingle. Items with fewer words than the shingle width get
separate partitions, for which documents are shingled using the item's word count as the width.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsmill.llm.arrays import HashLookup, group_indices_by_key
from oddsmill.llm.distributions import hypergeometric_lower_tail
from oddsmill.llm.documents import clean_text, select_texts, anti_join_on_keys
from oddsmill.llm.overlap import SimilarityThreshold
from oddsmill.llm.tasks import (
    Columns,
    rows_to_columns,
    map_slices,
    compute_num_partitions,
)
from oddsmill.llm.words import (
    TokenizedTexts,
    iter_shingle_sets,
    hash_shingles,
    tokenize_unicode,
)
from oddsmill.llm.worker_memory import limit_arrow_batch_size
from oddsmill.operators.joins import union_all
from oddsmill.runtime.scratch import materialize, materialize_with_metrics

SHINGLE_WORDS, CONTAINMENT = 5, 0.8
# Probability that candidate generation misses a contained item. At the default containment
# threshold it is 0 for items of up to 64 shingles.
FALSE_NEGATIVE_PROBABILITY = 1e-12
# Items are broadcast in blocks of about this size, and the documents are scanned once per block.
BLOCK_BYTES = 32 << 20
_DEFAULT_SKETCH_SIZE = 32


class Item(NamedTuple):
    item_id: int | None
    text: str
    width: int
    size: int
    sketch: bytes


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = SHINGLE_WORDS,
    containment: float = CONTAINMENT,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find (document, benchmark item) pairs that meet the containment threshold.

    `benchmark` must have ``item_id`` and ``text`` columns. Returns ``doc_id``, ``item_id``, the
    item's ``n_shingles``, ``n_shared`` and ``containment``.

    Words are case-insensitive runs of letters and digits. An item shorter than the shingle width
    matches any document that has all its words consecutively. Null texts and texts without words
    never match. Items are deduplicated, documents are not, and null ids are kept.
    """
    return _search(
        docs, benchmark, width, SimilarityThreshold.of(containment), block_bytes
    ).drop("text_hash")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = SHINGLE_WORDS,
    containment: float = CONTAINMENT,
) -> DataFrame:
    """Drop each row whose own text contains a benchmark item, preserving all columns."""
    matches = _search(
        docs, benchmark, width, SimilarityThreshold.of(containment), BLOCK_BYTES
    )
    return anti_join_on_keys(
        docs, F.xxhash64("text"), matches.select("doc_id", "text_hash")
    )


def size_partition_upper_bound(size: int) -> int:
    """Return the inclusive upper bound of the size partition that contains `size`."""
    return 1 << (size - 1).bit_length()


@cache
def sketch_length(partition: int, threshold: SimilarityThreshold) -> int:
    """Return a sketch length that makes missing a contained item in this partition negligible."""
    length = min(max(partition // 2, 1), _DEFAULT_SKETCH_SIZE)
    while not hits_needed(partition, length, threshold):
        length *= 2
    return length


@cache
def hits_needed(size: int, length: int, threshold: SimilarityThreshold) -> int:
    """Return the highest hit count that an item at the containment threshold reliably reaches."""
    min_overlap = threshold.share_of(size)
    return max(
        hits
        for hits in range(length + 1)
        if hypergeometric_lower_tail(hits, length, min_overlap, size)
        <= FALSE_NEGATIVE_PROBABILITY
    )


class _SizePartition:
    """Inverted index over the sketches of similarly sized items."""

    def __init__(self, items: list[Item], threshold: SimilarityThreshold):
        self._items = items
        sketches = [np.frombuffer(item.sketch, "<u8") for item in items]
        lengths = [len(sketch) for sketch in sketches]
        hashes = np.concatenate(sketches)
        order = np.argsort(hashes)
        self.lookup = HashLookup(hashes[order])
        self._owners = np.repeat(np.arange(len(items)), lengths)[order]
        self._needed = np.array(
            [
                hits_needed(item.size, length, threshold)
                for item, length in zip(items, lengths)
            ]
        )
        self.least_shingles = threshold.share_of(min(item.size for item in items))

    def candidates(self, hashes: np.ndarray) -> list[Item]:
        indices, hits = np.unique(
            self._owners[self.lookup.find(hashes)[1]], return_counts=True
        )
        return [self._items[i] for i in indices[hits >= self._needed[indices]]]


class _ItemIndex:
    """Size-partitioned index of items with the same shingle width."""

    def __init__(
        self, items: Iterable[Item], width: int, threshold: SimilarityThreshold
    ):
        self._width, self._threshold = width, threshold
        by_size = defaultdict(list)
        for item in items:
            by_size[size_partition_upper_bound(item.size)].append(item)
        self._partitions = [
            _SizePartition(members, threshold) for members in by_size.values()
        ]
        keys = [
            np.empty(0, np.uint64),
            *(partition.lookup.keys for partition in self._partitions),
        ]
        self._in_any_sketch = HashLookup(np.unique(np.concatenate(keys)))

    def contained_in(
        self, words: TokenizedTexts
    ) -> Iterator[tuple[int, int | None, int, int]]:
        """Yield (row index, item id, item shingle count, shared shingle count) for each match."""
        for row, candidates in self._candidates(words):
            doc_shingles = self._spelled_shingles(words, row)
            item_words = tokenize_unicode(pa.array([item.text for item in candidates]))
            for i, item in enumerate(candidates):
                item_shingles = self._spelled_shingles(item_words, i)
                if (
                    overlap := len(item_shingles & doc_shingles)
                ) >= self._threshold.share_of(len(item_shingles)):
                    yield row, item.item_id, len(item_shingles), overlap

    def _candidates(self, words: TokenizedTexts) -> Iterator[tuple[int, list[Item]]]:
        hashes, offsets = hash_shingles(words, self._width)
        hits, _ = self._in_any_sketch.find(hashes)
        for row, indices in group_indices_by_key(
            np.searchsorted(offsets, hits, "right") - 1
        ):
            size, hit_hashes = offsets[row + 1] - offsets[row], np.unique(
                hashes[hits[indices]]
            )
            eligible = (
                part for part in self._partitions if part.least_shingles <= size
            )
            if candidates := [
                item for part in eligible for item in part.candidates(hit_hashes)
            ]:
                yield row, candidates

    def _spelled_shingles(
        self, words: TokenizedTexts, text: int
    ) -> set[tuple[bytes, ...]]:
        tokens = words.spelled(text)
        return set(
            zip(*(tokens[offset:] for offset in range(min(self._width, len(tokens)))))
        )


def _search(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int,
    threshold: SimilarityThreshold,
    block_bytes: int,
) -> DataFrame:
    items, metrics = materialize_with_metrics(
        _sketch_benchmark(benchmark, width, threshold),
        size=F.sum(F.octet_length("text") + F.octet_length("sketch")),
    )
    texts = select_texts(docs, F.xxhash64("text").alias("text_hash"))
    num_blocks = compute_num_partitions(metrics["size"], block_bytes)
    matches = []
    for block in range(num_blocks):
        block_items = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block
        )
        by_width = defaultdict(list)
        for item in map(Item._make, block_items.collect()):
            by_width[item.width].append(item)
        indexes = [
            _ItemIndex(group, item_width, threshold)
            for item_width, group in by_width.items()
        ]
        matches.append(_search_block(texts, indexes))
    return union_all(matches).withColumn(
        "containment", F.col("n_shared") / F.col("n_shingles")
    )


def _sketch_benchmark(
    benchmark: DataFrame, width: int, threshold: SimilarityThreshold
) -> DataFrame:
    def sketch_batch(batch: pa.RecordBatch) -> Columns:
        words = tokenize_unicode(batch["text"])
        widths = np.clip(np.diff(words.offsets), 1, width).tolist()
        by_width = {w: list(iter_shingle_sets(words, w)) for w in set(widths)}
        sets = [by_width[w][row] for row, w in enumerate(widths)]
        sketches = (
            grams[: sketch_length(size_partition_upper_bound(len(grams)), threshold)]
            for grams in sets
        )
        return {
            "item_id": batch["item_id"],
            "text": batch["text"],
            "width": widths,
            "size": [len(grams) for grams in sets],
            "sketch": [hashes.tobytes() for hashes in sketches],
        }

    items = benchmark.select(
        F.col("item_id").cast("long"), clean_text().alias("text")
    ).distinct()
    schema = "item_id long, text string, width int, size long, sketch binary"
    return map_slices(items, sketch_batch, schema).filter("size > 0")


def _search_block(texts: DataFrame, indexes: list[_ItemIndex]) -> DataFrame:
    indexes_bc = texts.sparkSession.sparkContext.broadcast(indexes)

    def search_batch(batch: pa.RecordBatch) -> Columns:
        words = tokenize_unicode(batch["text"])
        matches = [
            match for index in indexes_bc.value for match in index.contained_in(words)
        ]
        rows = pa.array([match[0] for match in matches], pa.int64())
        return {
            "doc_id": batch["doc_id"].take(rows),
            "text_hash": batch["text_hash"].take(rows),
            **rows_to_columns(
                [match[1:] for match in matches], "item_id", "n_shingles", "n_shared"
            ),
        }

    schema = "doc_id long, text_hash long, item_id long, n_shingles long, n_shared long"
    with limit_arrow_batch_size(texts.sparkSession):
        result = materialize(map_slices(texts, search_batch, schema))
    indexes_bc.unpersist()
    return result
