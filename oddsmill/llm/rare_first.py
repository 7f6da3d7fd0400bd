"""Sort each document's shingles by corpus-wide document frequency, rarest first.

Shingles are shuffled as packed arrays: first to the bucket that counts them, then back to their
documents. Most occur in only one document and are dropped before the return shuffle. A document
whose prefix consists entirely of such shingles cannot match another and is pruned. For exact
duplicates, only the representative's shingles are shuffled.

The number of buckets grows with the corpus, so packing by bucket would degrade to one shingle per
array. Arrays are instead packed by a bounded number of routes, each covering a range of buckets. If
a range has more than one bucket, its arrays are merged and repacked in an intermediate shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsmill.llm.arrays import HashLookup, to_binary, from_binary, mix64, run_offsets
from oddsmill.llm.overlap import SimilarityThreshold
from oddsmill.llm.tasks import (
    Columns,
    rows_to_columns,
    map_cogroups,
    map_groups,
    map_partitions,
    map_slices,
    compute_num_partitions,
)
from oddsmill.llm.words import iter_shingle_sets, tokenize_on_whitespace
from oddsmill.operators.joins import exclude_keys, skew_join
from oddsmill.runtime.scratch import materialize, materialize_with_metrics

SHINGLES_PER_BUCKET = 1_000_000
# A shuffle cannot have millions of partitions. Above this cap, a task counts buckets sequentially.
_MOST_TASKS = 100_000
# Shingles found in at least this many texts of a slice are pre-counted, and the most frequent are
# broadcast with their counts. These hot keys are then partitioned by document to avoid bucket skew.
_WIDESPREAD_TEXTS, _MOST_WIDESPREAD = 4, 500_000
_SLICE_BYTES = 2 << 20
# Fan-out per hop: one hop reaches this many buckets, and two cover about 100 TB of text.
ROUTES = 4096
_POOLED_BYTES = 16 << 20
_POSTINGS_SCHEMA = "bucket int, doc_ids binary, grams binary"

_Address = Callable[[np.ndarray, np.ndarray], np.ndarray]
"""Maps each posting's document id and shingle to the hash that determines its bucket."""


class RareFirstSets(NamedTuple):
    members: DataFrame
    """``doc_id``, ``n_shingles`` and ``representative`` (the lowest id with the same shingle set)."""
    sets: DataFrame
    """Representatives that may have matches: ``doc_id``, ``size``, ``grams`` and ``min_hash``.

    ``grams`` packs the shingles shared with other documents as ascending 64-bit integers, each with
    a frequency class in the high byte followed by 56 bits of hash.
    """


def build_rare_first_sets(
    texts: DataFrame,
    width: int,
    threshold: SimilarityThreshold,
    bucket_shingles: int = SHINGLES_PER_BUCKET,
) -> RareFirstSets:
    """Build rare-first shingle sets. Rows need a unique, non-null ``doc_id`` and a non-null ``text``."""
    summaries, metrics = materialize_with_metrics(
        _summarize_documents(texts, width), shingles=F.sum("size")
    )
    min_id_doc = F.min(F.struct("doc_id", "doc_hash", "size", "min_hash")).alias(
        "lowest"
    )
    representatives = materialize(
        summaries.filter("size > 0")
        .groupBy("digest")
        .agg(min_id_doc)
        .select("digest", "lowest.*")
    )
    members = materialize(
        skew_join(
            summaries,
            representatives.selectExpr("digest", "doc_id AS lowest"),
            ["digest"],
            "left",
        ).selectExpr(
            "doc_id", "size AS n_shingles", "coalesce(lowest, doc_id) AS representative"
        )
    )
    texts = exclude_keys(
        texts, members.filter("doc_id != representative").select("doc_id"), ["doc_id"]
    )

    buckets = compute_num_partitions(metrics["shingles"], bucket_shingles)
    widespread = _broadcast_frequent_shingles(summaries)
    shared_postings = _count_shared_shingles(
        _build_postings(texts, width, buckets, widespread), buckets, widespread
    )
    bucketed_docs = representatives.withColumn(
        "bucket", (F.col("doc_hash") % buckets).cast("int")
    )
    return RareFirstSets(
        members, _assemble_sets(shared_postings, bucketed_docs, threshold)
    )


def _summarize_documents(texts: DataFrame, width: int) -> DataFrame:
    """Return one summary row per document. Each slice's first row also lists the slice's hot shingles."""

    def summarize_batch(batch: pa.RecordBatch) -> Columns:
        shingle_sets = list(
            iter_shingle_sets(tokenize_on_whitespace(batch["text"]), width)
        )
        digests = [xxhash.xxh3_128_digest(grams) for grams in shingle_sets]
        grams = np.sort(np.concatenate(list(dict(zip(digests, shingle_sets)).values())))
        offsets = run_offsets(grams)
        frequent = np.flatnonzero(np.diff(offsets) >= _WIDESPREAD_TEXTS)
        shingle_counts = pa.StructArray.from_arrays(
            [
                grams[offsets[frequent]].view(np.int64),
                offsets[frequent + 1] - offsets[frequent],
            ],
            ["gram", "texts"],
        )
        list_offsets = np.minimum(np.arange(len(shingle_sets) + 1), 1) * len(frequent)
        return {
            "doc_id": batch["doc_id"],
            "doc_hash": _hash_doc_ids(batch["doc_id"].to_numpy()),
            "size": [len(grams) for grams in shingle_sets],
            "digest": digests,
            "min_hash": [
                int(grams[0]) >> 1 if len(grams) else None for grams in shingle_sets
            ],
            "widespread": pa.ListArray.from_arrays(list_offsets, shingle_counts),
        }

    schema = (
        "doc_id long, doc_hash long, size long, digest binary, min_hash long,"
        " widespread array<struct<gram: long, texts: long>>"
    )
    return map_slices(texts, summarize_batch, schema, _SLICE_BYTES)


def _broadcast_frequent_shingles(summaries: DataFrame) -> Broadcast:
    top_shingles = (
        summaries.selectExpr("inline(widespread)")
        .groupBy("gram")
        .agg(F.sum("texts").alias("texts"))
        .orderBy(F.desc("texts"), "gram")
        .limit(_MOST_WIDESPREAD)
        .toArrow()
    )
    grams = top_shingles["gram"].to_numpy().view(np.uint64)
    order = np.argsort(grams)
    shingle_counts = HashLookup(grams[order]), top_shingles["texts"].to_numpy()[order]
    return summaries.sparkSession.sparkContext.broadcast(shingle_counts)


def _build_postings(
    texts: DataFrame, width: int, buckets: int, widespread: Broadcast
) -> DataFrame:
    def compute_bucket_hashes(doc_ids: np.ndarray, grams: np.ndarray) -> np.ndarray:
        hashes = (grams >> 1).view(np.int64)
        salted, _ = widespread.value[0].find(grams)
        hashes[salted] = _hash_doc_ids(doc_ids[salted])
        return hashes

    shingle_router = _PostingRouter(buckets, compute_bucket_hashes)

    def emit_postings(batch: pa.RecordBatch) -> Columns:
        shingle_sets = list(
            iter_shingle_sets(tokenize_on_whitespace(batch["text"]), width)
        )
        doc_ids = np.repeat(
            batch["doc_id"].to_numpy(), [len(grams) for grams in shingle_sets]
        )
        return shingle_router.packed(doc_ids, np.concatenate(shingle_sets))

    return shingle_router.delivered(
        map_slices(texts, emit_postings, _POSTINGS_SCHEMA, _SLICE_BYTES)
    )


def _count_shared_shingles(
    postings: DataFrame, buckets: int, widespread: Broadcast
) -> DataFrame:
    """Return the postings of shingles that occur in multiple documents, bucketed by document."""
    doc_router = _PostingRouter(buckets, lambda doc_ids, _grams: _hash_doc_ids(doc_ids))

    def count_shingles(bucket: pa.Table) -> Columns:
        grams, _ = from_binary(bucket["grams"], "<u8")
        order = np.argsort(grams)
        offsets = run_offsets(grams[order])
        doc_freqs = np.diff(offsets)
        lookup, precomputed_freqs = widespread.value
        salted, entries = lookup.find(grams[order[offsets[:-1]]])
        doc_freqs[salted] = precomputed_freqs[entries]
        freq_classes = np.empty(len(grams), np.uint8)
        freq_classes[order] = np.repeat(
            np.minimum(4 * np.log2(doc_freqs), 127), np.diff(offsets)
        )
        # Preserve input order so each document's postings stay contiguous and its id compresses well.
        shared = np.flatnonzero(freq_classes)
        sort_keys = (freq_classes[shared].astype(np.uint64) << 56) | (
            grams[shared] >> 8
        )
        doc_ids = from_binary(bucket["doc_ids"], "<i8")[0][shared]
        return doc_router.packed(doc_ids, sort_keys)

    partitioned = postings.repartitionById(min(buckets, _MOST_TASKS), "bucket")
    return doc_router.delivered(
        map_groups(partitioned, ["bucket"], count_shingles, _POSTINGS_SCHEMA)
    )


def _assemble_sets(
    shared_postings: DataFrame,
    representatives: DataFrame,
    threshold: SimilarityThreshold,
) -> DataFrame:
    def iter_candidate_sets(postings: pa.Table, docs: pa.Table) -> Iterator[tuple]:
        doc_ids, _ = from_binary(postings["doc_ids"], "<i8")
        order = np.argsort(doc_ids)
        doc_ids = doc_ids[order]
        grams = from_binary(postings["grams"], "<i8")[0][order]
        ids, sizes, min_hashes = (
            docs[name].to_numpy() for name in ("doc_id", "size", "min_hash")
        )
        starts = np.searchsorted(doc_ids, ids, "left")
        ends = np.searchsorted(doc_ids, ids, "right")
        for row in np.flatnonzero(ends - starts >= threshold.share_of(sizes)):
            doc_grams = np.sort(grams[starts[row] : ends[row]])
            yield ids[row], sizes[row], min_hashes[row], doc_grams.tobytes()

    def assemble_bucket(postings: pa.Table, docs: pa.Table) -> Columns:
        return rows_to_columns(
            list(iter_candidate_sets(postings, docs)),
            "doc_id",
            "size",
            "min_hash",
            "grams",
        )

    schema = "doc_id long, size long, min_hash long, grams binary"
    return map_cogroups(
        shared_postings, representatives, ["bucket"], assemble_bucket, schema
    )


class _PostingRouter:
    """Routes postings to their buckets. Before the last hop, ``bucket`` identifies a bucket range."""

    def __init__(self, buckets: int, address: _Address):
        self._buckets, self._address = buckets, address
        self._spans = [1]
        while self._spans[0] * ROUTES < buckets:
            self._spans.insert(0, self._spans[0] * ROUTES)

    def packed(self, doc_ids: np.ndarray, grams: np.ndarray, hop: int = 0) -> Columns:
        routes = self._address(doc_ids, grams) % self._buckets // self._spans[hop]
        order = np.argsort(
            routes.astype(np.min_scalar_type(routes.max(initial=0))), kind="stable"
        )
        offsets = run_offsets(routes[order])
        return {
            "bucket": routes[order[offsets[:-1]]],
            "doc_ids": to_binary(doc_ids[order], offsets),
            "grams": to_binary(grams[order], offsets),
        }

    def delivered(self, postings: DataFrame) -> DataFrame:
        """Run the remaining hops. The rebalance hint splits a skewed route across multiple tasks."""
        for hop in range(1, len(self._spans)):
            shuffled = postings.hint("rebalance", "bucket").sortWithinPartitions(
                "bucket"
            )
            postings = map_partitions(
                shuffled, partial(self._passed_on, hop=hop), _POSTINGS_SCHEMA
            )
        return postings

    def _passed_on(
        self, batches: Iterator[pa.RecordBatch], hop: int
    ) -> Iterator[Columns]:
        for table in map(pa.Table.from_batches, _group_batches_by_route(batches)):
            doc_ids = from_binary(table["doc_ids"], "<i8")
            grams = from_binary(table["grams"], "<u8")
            yield self.packed(doc_ids[0], grams[0], hop)


def _group_batches_by_route(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[list[pa.RecordBatch]]:
    """Yield size-bounded lists of batches, each for a single route. Input must be sorted by route."""
    buffer = []
    current_route = None
    buffered_bytes = 0
    for batch in batches:
        routes = batch["bucket"].to_numpy()
        for start, end in pairwise(run_offsets(routes).tolist()):
            if buffer and (
                routes[start] != current_route or buffered_bytes >= _POOLED_BYTES
            ):
                yield buffer
                buffer, buffered_bytes = [], 0
            buffer.append(batch.slice(start, end - start))
            current_route = routes[start]
            buffered_bytes = buffered_bytes + buffer[-1].nbytes
    if buffer:
        yield buffer


def _hash_doc_ids(doc_ids: np.ndarray) -> np.ndarray:
    return (mix64(doc_ids.view(np.uint64)) >> 1).view(np.int64)
