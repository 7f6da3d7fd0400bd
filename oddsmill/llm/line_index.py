"""An index of the document frequency and lowest ``doc_id`` of each distinct line in a corpus.

Lines are identified by 128-bit hashes and hash-partitioned into shards. Within a shard, a minimal
perfect hash maps each line to a slot in the fingerprint and count arrays. Neither lines nor full
hashes are stored, so a line takes under 7 bytes, plus 8 if it occurs in multiple documents.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any, NamedTuple
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsmill.llm.documents import select_texts
from oddsmill.llm.perfect_hash import PerfectHash, RankedBits
from oddsmill.llm.storage import open_file
from oddsmill.llm.tasks import Columns, map_groups, map_slices, compute_num_partitions
from oddsmill.llm.worker_memory import held_while_used, limit_arrow_batch_size
from oddsmill.runtime.scratch import materialize_with_metrics

MIN_KEY_LENGTH = 10
LINES_PER_SHARD = 500_000
MAX_COUNT = np.iinfo(np.uint16).max


class KeyedLines(NamedTuple):
    """Texts split into lines. The arrays have one entry per line meeting the minimum key length."""

    lines: list[list[bytes]]
    rows: np.ndarray
    numbers: np.ndarray
    hashes: np.ndarray
    """The high and low 64-bit halves of each key's hash."""


class LineIndex(NamedTuple):
    shards: DataFrame
    """One row per ``shard``, with its arrays and ``uses``, its lines' total document frequency."""
    n_shards: int
    n_bytes: int
    min_length: int


class Shard:
    """A deserialized index shard, ready for probing."""

    def __init__(self, record: Mapping[str, Any]):
        bits = RankedBits(np.frombuffer(record["bits"], "<u8"))
        self._function = PerfectHash(record["level_sizes"], bits)
        self._fingerprints = np.frombuffer(record["fingerprints"], "<u4")
        self._counts = np.frombuffer(record["counts"], "<u2")
        self._repeated = RankedBits.of(self._counts > 1)
        self._owners = np.frombuffer(record["owners"], "<i8")

    def belong_elsewhere(
        self, hashes: np.ndarray, doc_ids: np.ndarray, min_documents: int
    ) -> np.ndarray:
        """Return indices of lines that reach `min_documents` and first occur in another document."""
        slots = self._function.slots(hashes)
        is_indexed = (slots >= 0) & (self._fingerprints[slots] == _fingerprints(hashes))
        frequent = np.flatnonzero(is_indexed & (self._counts[slots] >= min_documents))
        return frequent[
            self._owners[self._repeated.rank(slots[frequent])] != doc_ids[frequent]
        ]


def build_line_index(
    docs: DataFrame,
    min_length: int = MIN_KEY_LENGTH,
    shard_lines: int = LINES_PER_SHARD,
) -> LineIndex:
    """Index line keys of at least `min_length` code points from rows with a non-null ``doc_id``.

    Text is split on line feeds. A line's key is the line with leading and trailing ASCII whitespace
    stripped and A-Z lowercased. Rows that share a ``doc_id`` count as one document.
    """
    with limit_arrow_batch_size(docs.sparkSession):
        lines_df, metrics = materialize_with_metrics(
            extract_line_occurrences(docs, min_length)
            .groupBy("high", "low")
            .agg(
                F.count_distinct("doc_id").alias("documents"),
                F.min("doc_id").alias("owner"),
            ),
            lines=F.count("*"),
        )
    n_shards = compute_num_partitions(metrics["lines"], shard_lines)
    schema = (
        "shard long, uses long, level_sizes array<long>,"
        " bits binary, fingerprints binary, counts binary, owners binary"
    )
    shards_df = map_groups(
        lines_df.withColumn("shard", shard_id_column(n_shards)),
        ["shard"],
        _build_shard,
        schema,
    )
    total_bytes = F.expr(
        "sum(length(bits) + length(fingerprints) + length(counts) + length(owners))"
    )
    materialized_df, metrics = materialize_with_metrics(shards_df, size=total_bytes)
    return LineIndex(materialized_df, n_shards, metrics["size"] or 0, min_length)


@held_while_used
def load_shards(files: tuple[str, ...]) -> dict[int, Shard]:
    """Load all shards from an index's Parquet files. The result is cached per worker."""
    shards = {}
    for uri in files:
        with open_file(unquote(uri)) as file:
            for batch in pq.ParquetFile(file).iter_batches(
                batch_size=1, use_threads=False
            ):
                (record,) = batch.to_pylist()
                shards[record["shard"]] = Shard(record)
    return shards


def extract_line_occurrences(docs: DataFrame, min_length: int) -> DataFrame:
    """Return ``doc_id`` and hash (``high``, ``low``) for each line whose key meets `min_length`."""

    def hash_lines(batch: pa.RecordBatch) -> Columns:
        keyed = build_keyed_lines(batch["text"], min_length)
        high, low = keyed.hashes.T
        return {"doc_id": batch["doc_id"].take(keyed.rows), "high": high, "low": low}

    valid_df = select_texts(docs).filter("doc_id IS NOT NULL")
    return map_slices(valid_df, hash_lines, "doc_id long, high long, low long")


def build_keyed_lines(texts: pa.Array, min_length: int) -> KeyedLines:
    lines = [text.split(b"\n") for text in texts.cast(pa.large_binary()).to_pylist()]
    positions, hashes = [], []
    for row, doc_lines in enumerate(lines):
        for line_number, line in enumerate(doc_lines):
            key = line.strip().lower()
            if len(key) >= 4 * min_length or len(key.decode()) >= min_length:
                positions += row, line_number
                hashes.append(xxhash.xxh3_128_digest(key))
    rows, line_numbers = np.array(positions, np.int64).reshape(-1, 2).T
    return KeyedLines(
        lines, rows, line_numbers, np.frombuffer(b"".join(hashes), "<i8").reshape(-1, 2)
    )


def shard_id_column(n_shards: int) -> Column:
    return F.pmod("high", F.lit(n_shards))


def extract_hashes(rows: pa.Table) -> np.ndarray:
    return np.column_stack([rows["high"].to_numpy(), rows["low"].to_numpy()])


def _build_shard(lines: pa.Table) -> Columns:
    hashes = extract_hashes(lines)
    perfect_hash = PerfectHash.build(hashes)
    slot_order = np.argsort(perfect_hash.slots(hashes))
    doc_counts = lines["documents"].to_numpy()[slot_order]
    return {
        "shard": lines["shard"][:1],
        "uses": [doc_counts.sum()],
        "level_sizes": [perfect_hash.level_sizes],
        "bits": [perfect_hash.bits.words.tobytes()],
        "fingerprints": [_fingerprints(hashes[slot_order]).tobytes()],
        "counts": [np.minimum(doc_counts, MAX_COUNT).astype("<u2").tobytes()],
        "owners": [
            lines["owner"]
            .to_numpy()[slot_order[doc_counts > 1]]
            .astype("<i8")
            .tobytes()
        ],
    }


def _fingerprints(hashes: np.ndarray) -> np.ndarray:
    return hashes[:, 1].astype("<u4")
