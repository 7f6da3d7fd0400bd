"""Best-two-fit bin packing of tokenized documents into training sequences.

Each sequence is filled greedily with the longest pieces that still fit. Its shortest piece is then
replaced with two unpacked pieces if that leaves less unused space (Friesen and Langston, 1991).
Only documents longer than a sequence are split.
"""

from __future__ import annotations

from bisect import bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsmill.llm.arrays import (
    to_binary,
    lengths_to_offsets,
    offsets_to_parent_indices,
    group_indices_by_key,
)
from oddsmill.llm.documents import select_texts
from oddsmill.llm.tasks import Columns, map_groups, map_slices, compute_num_partitions
from oddsmill.llm.tokens import TOKEN_SLICE_BYTES, Vocabulary
from oddsmill.llm.worker_memory import limit_arrow_batch_size
from oddsmill.operators.joins import skew_join
from oddsmill.runtime.scratch import materialize_with_metrics

SEQUENCE_TOKENS = 2048
# Target number of pieces per shard. Each shard is packed in one task and has the same length
# distribution as the full dataset, so sharding costs about one extra sequence per shard.
PIECES_PER_SHARD = 100_000


def split_into_pieces(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize each row, including the end token, and split it every `capacity` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
    and the binary ``ids``. Null or empty text yields one piece containing only the end token. Rows
    with a duplicate or null ``doc_id`` are treated as separate documents.
    """

    def split_batch(batch: pa.RecordBatch) -> Columns:
        token_ids, offsets = vocabulary.encode(batch["text"])
        piece_offsets = lengths_to_offsets(-(-np.diff(offsets) // capacity))
        doc_indices = offsets_to_parent_indices(piece_offsets)
        piece_numbers = np.arange(len(doc_indices)) - piece_offsets[doc_indices]
        bounds = np.append(
            offsets[doc_indices] + piece_numbers * capacity, len(token_ids)
        )
        return {
            "doc_id": batch["doc_id"].take(doc_indices),
            "piece": piece_numbers,
            "start": piece_numbers * capacity,
            "length": np.diff(bounds),
            "ids": to_binary(token_ids, bounds),
        }

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_slices(select_texts(docs), split_batch, schema, TOKEN_SLICE_BYTES)


def assign_pieces_to_sequences(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    shard_pieces: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Add or replace each piece's ``sequence_id`` and its ``offset`` within that sequence.

    Sequences have no gaps and hold at most `capacity` tokens. Pieces of equal length are packed in
    ``doc_id``, ``piece`` order. If those two columns form a unique key, the result is independent
    of the input partitioning.
    """
    keyed_df = pieces.drop("sequence_id", "offset").withColumn(
        "_piece_key", F.monotonically_increasing_id()
    )
    with limit_arrow_batch_size(pieces.sparkSession):
        keyed_df, metrics = materialize_with_metrics(keyed_df, pieces=F.count("*"))
    shards = compute_num_partitions(metrics["pieces"], shard_pieces)

    def pack_shard(shard: pa.Table) -> Columns:
        shard = shard.sort_by([("doc_id", "ascending"), ("piece", "ascending")])
        lengths = shard["length"].to_numpy()
        sequences = list(best_two_fit(lengths, capacity))
        order = np.concatenate(sequences)
        sequence_offsets = lengths_to_offsets([len(sequence) for sequence in sequences])
        sequence_indices = offsets_to_parent_indices(sequence_offsets)
        token_offsets = lengths_to_offsets(lengths[order])
        return {
            "_piece_key": shard["_piece_key"].take(order),
            "sequence_id": sequence_indices * shards + shard["shard"][0].as_py(),
            "offset": token_offsets[:-1]
            - token_offsets[sequence_offsets[sequence_indices]],
        }

    sharded_df = _assign_shards(
        keyed_df.select("_piece_key", "doc_id", "piece", "length"), shards
    )
    assignments_df = map_groups(
        sharded_df,
        ["shard"],
        pack_shard,
        "_piece_key long, sequence_id long, offset long",
    )
    return keyed_df.join(assignments_df, "_piece_key").drop("_piece_key")


def pack_documents(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Return packed training sequences: ``sequence_id``, binary ``ids`` and ordered ``pieces``."""
    assigned_df = assign_pieces_to_sequences(
        split_into_pieces(docs, vocabulary, capacity), capacity
    )
    sorted_parts = F.sort_array(
        F.collect_list(F.struct("offset", "length", "doc_id", "piece", "ids"))
    )
    return (
        assigned_df.groupBy("sequence_id")
        .agg(sorted_parts.alias("parts"))
        .select(
            "sequence_id",
            F.expr(
                "aggregate(parts.ids, X'', (so_far, more) -> concat(so_far, more)) AS ids"
            ),
            F.transform("parts", lambda part: part.dropFields("ids")).alias("pieces"),
        )
    )


def best_two_fit(lengths: np.ndarray, capacity: int) -> Iterator[list[int]]:
    """Pack items of the given lengths into bins, yielding the item indices of each bin."""
    if len(lengths) and not 0 < lengths.min() <= lengths.max() <= capacity:
        raise ValueError(f"pieces must be 1 to {capacity} ids long")
    remaining = _RemainingItems(lengths, capacity)
    while remaining.lengths:
        bin_items, free_space = [], capacity
        while length := remaining.longest_within(free_space):
            bin_items.append(remaining.take(length))
            free_space -= length
        shortest = int(lengths[bin_items[-1]])
        if free_space and (
            pair := remaining.tightest_pair(shortest + 1, shortest + free_space)
        ):
            remaining.put_back(shortest, bin_items.pop())
            bin_items += [remaining.take(length) for length in pair]
        yield bin_items


def _assign_shards(pieces: DataFrame, shards: int) -> DataFrame:
    """Add ``shard`` by hashing ``doc_id`` and ``piece``, or ``_piece_key`` for duplicate pairs."""
    hashed_df = pieces.withColumn("name", F.xxhash64("doc_id", "piece"))
    duplicate_keys_df = hashed_df.groupBy("name").count().filter("count > 1")
    shard_key = F.when(F.isnull("count"), F.col("name")).otherwise(
        F.xxhash64("_piece_key")
    )
    return skew_join(hashed_df, duplicate_keys_df, ["name"], "left").select(
        *pieces.columns, F.pmod(shard_key, F.lit(shards)).alias("shard")
    )


class _RemainingItems:
    """The items that have not been packed yet, grouped by length."""

    def __init__(self, lengths: np.ndarray, capacity: int):
        self._items = {
            length: indices[::-1].tolist()
            for length, indices in group_indices_by_key(lengths)
        }
        self._counts = np.bincount(lengths, minlength=capacity + 1)
        self.lengths = sorted(self._items)

    def longest_within(self, max_length: int) -> int:
        index = bisect_right(self.lengths, max_length)
        return self.lengths[index - 1] if index else 0

    def tightest_pair(self, least: int, most: int) -> tuple[int, int] | None:
        """Return the two item lengths with the largest sum in [`least`, `most`], or None.

        Ties go to the pair whose lengths are closest.
        """
        available_lengths = np.flatnonzero(self._counts[:most])
        shorter = available_lengths[2 * available_lengths <= most]
        longer = available_lengths[
            np.searchsorted(available_lengths, most - shorter, "right") - 1
        ]
        sums = (shorter + longer) * ((longer > shorter) | (self._counts[shorter] > 1))
        if sums.max(initial=0) < least:
            return None
        best_index = np.flatnonzero(sums == sums.max())[-1]
        return int(longer[best_index]), int(shorter[best_index])

    def take(self, length: int) -> int:
        self._counts[length] -= 1
        if not self._counts[length]:
            self.lengths.remove(length)
        return self._items[length].pop()

    def put_back(self, length: int, item: int) -> None:
        if not self._counts[length]:
            insort(self.lengths, length)
        self._counts[length] += 1
        self._items[length].append(item)
