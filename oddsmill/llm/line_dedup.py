"""Cross-document line deduplication using a line index.

If the index is within a size limit, each worker loads it from shared storage and probes it locally,
with no shuffle. A larger index stays distributed, and the documents' line hashes are shuffled to
its shards. Both strategies give the same result.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsmill.llm.arrays import group_indices_by_key
from oddsmill.llm.documents import quote_column_names, select_texts
from oddsmill.llm.line_index import (
    MAX_COUNT,
    KeyedLines,
    LineIndex,
    Shard,
    build_line_index,
    extract_hashes,
    build_keyed_lines,
    extract_line_occurrences,
    load_shards,
    shard_id_column,
)
from oddsmill.llm.tasks import Columns, map_cogroups, map_slices
from oddsmill.operators.joins import skew_join

# An index up to this size (about 20 million lines) is loaded into memory on every worker.
RESIDENT_BYTES = 128 << 20
# Shards with more probes than this are replicated, so a very common line cannot overload one task.
PROBES_PER_TASK = 1_000_000

_Probe = Callable[[pa.RecordBatch, KeyedLines], np.ndarray]
"""A function that returns a boolean mask of the keyed lines to drop from a batch slice."""


def drop_repeated_lines(docs: DataFrame, min_documents: int = 2) -> DataFrame:
    """Deduplicate lines in ``text`` with `clean_lines`, returning the same rows and columns."""
    other_columns = F.struct(*quote_column_names(docs.drop("text"))).alias("others")
    cleaned_df = clean_lines(
        docs.select("doc_id", "text", other_columns), min_documents=min_documents
    )
    return cleaned_df.select("others.*", "text").select(*quote_column_names(docs))


def clean_lines(
    docs: DataFrame,
    index: LineIndex | None = None,
    *,
    min_documents: int = 2,
    resident_bytes: int = RESIDENT_BYTES,
    probes_per_task: int = PROBES_PER_TASK,
) -> DataFrame:
    """Drop duplicate lines from ``text``, adding ``n_lines`` (original count) and ``n_dropped``.

    A line whose key occurs in at least `min_documents` indexed documents is kept only in the one
    with the lowest ``doc_id``. By default, the index is built from `docs`.

    Null text is treated as one empty line. Rows with a null ``doc_id`` keep all their lines, and
    rows that share a ``doc_id`` are each cleaned as that document. All rows and columns are
    preserved, except that existing ``n_lines`` and ``n_dropped`` columns are replaced.
    """
    if not 2 <= min_documents <= MAX_COUNT:
        raise ValueError(f"min_documents must be from 2 to {MAX_COUNT}")
    index = index or build_line_index(docs)
    docs = docs.drop("n_lines", "n_dropped")
    min_length = index.min_length
    texts_df = select_texts(
        docs, F.struct(*quote_column_names(docs.drop("text"))).alias("rest")
    )
    schema = texts_df.selectExpr(
        "rest", "text", "0L n_lines", "0L n_dropped"
    ).schema.toNullable()
    if index.n_bytes <= resident_bytes:
        probe = _build_local_probe(index, min_documents)
    else:
        probe_results_df = _probe_shards(docs, index, min_documents, probes_per_task)
        texts_df, probe = (
            skew_join(texts_df, probe_results_df, ["doc_id"], "left"),
            _read_probe_results,
        )

    def clean_batch(batch: pa.RecordBatch) -> Columns:
        keyed = build_keyed_lines(batch["text"], min_length)
        drop_mask = probe(batch, keyed)
        retained_lines = [dict(enumerate(lines)) for lines in keyed.lines]
        for row, line_number in zip(
            keyed.rows[drop_mask].tolist(), keyed.numbers[drop_mask].tolist()
        ):
            del retained_lines[row][line_number]
        return {
            "rest": batch["rest"],
            "text": [b"\n".join(lines.values()) for lines in retained_lines],
            "n_lines": [len(lines) for lines in keyed.lines],
            "n_dropped": np.bincount(
                keyed.rows[drop_mask], minlength=len(retained_lines)
            ),
        }

    cleaned_df = map_slices(texts_df, clean_batch, schema.toDDL()).select(
        "rest.*", *schema.names[1:]
    )
    return cleaned_df.select(*quote_column_names(docs), "n_lines", "n_dropped")


def _build_local_probe(index: LineIndex, min_documents: int) -> _Probe:
    files = tuple(index.shards.inputFiles())
    n_shards = index.n_shards

    def probe(batch: pa.RecordBatch, keyed: KeyedLines) -> np.ndarray:
        doc_ids = batch["doc_id"].fill_null(0).to_numpy()[keyed.rows]
        drop_mask = np.zeros(len(doc_ids), bool)
        for shard_id, line_indices in group_indices_by_key(
            keyed.hashes[:, 0] % n_shards
        ):
            if shard := load_shards(files).get(shard_id):
                duplicates = shard.belong_elsewhere(
                    keyed.hashes[line_indices], doc_ids[line_indices], min_documents
                )
                drop_mask[line_indices[duplicates]] = True
        return (
            drop_mask
            & batch["doc_id"].is_valid().to_numpy(zero_copy_only=False)[keyed.rows]
        )

    return probe


def _probe_shards(
    docs: DataFrame, index: LineIndex, min_documents: int, probes_per_task: int
) -> DataFrame:
    """For each document with lines to drop, return the low 64 bits of their hashes as ``going``."""
    shards_df = index.shards.withColumn(
        "copies", F.ceil(F.col("uses") / probes_per_task)
    )
    replicas_df = shards_df.selectExpr("*", "explode(sequence(0L, copies - 1)) AS copy")
    occurrences_df = extract_line_occurrences(docs, index.min_length).withColumn(
        "shard", shard_id_column(index.n_shards)
    )
    probes_df = skew_join(
        occurrences_df, shards_df.select("shard", "copies"), ["shard"], "inner"
    ).withColumn("copy", F.pmod(F.xxhash64("doc_id"), "copies"))

    def probe_shard(probes: pa.Table, shard_table: pa.Table) -> Columns:
        shard = Shard(shard_table.to_pylist()[0])
        doc_ids = probes["doc_id"].to_numpy()
        duplicates = shard.belong_elsewhere(
            extract_hashes(probes), doc_ids, min_documents
        )
        return {"doc_id": doc_ids[duplicates], "low": probes["low"].take(duplicates)}

    duplicates_df = map_cogroups(
        probes_df.drop("copies"),
        replicas_df,
        ["shard", "copy"],
        probe_shard,
        "doc_id long, low long",
    )
    return duplicates_df.groupBy("doc_id").agg(F.collect_set("low").alias("going"))


def _read_probe_results(batch: pa.RecordBatch, keyed: KeyedLines) -> np.ndarray:
    hashes_to_drop = [set(hashes or ()) for hashes in batch["going"].to_pylist()]
    lines = zip(keyed.rows.tolist(), keyed.hashes[:, 1].tolist())
    return np.array([low in hashes_to_drop[row] for row, low in lines], bool)
