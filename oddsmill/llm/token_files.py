"""Read and write token ids as compressed binary files, sorted by ascending ``doc_id``.

A folder contains the files ``part-00000000.ids``, ``part-00000001.ids`` and so on, plus a Parquet
table ``blocks`` that indexes their blocks. The index is written last, and readers rely on it. Each
file is a sequence of blocks, each of which holds whole documents and can be decoded independently:

======  ==================================================================================
header  magic, document count, token count, alphabet size, table size in bytes, coded size
        in bytes, CRC-32 of the token ids
table   zlib-compressed: delta-encoded document ids, document lengths, and a null id mask
coded   the token ids, encoded with `range_coder`
CRC-32  checksum of all the above
======  ==================================================================================

All numbers are little-endian.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmill.llm import range_coder
from oddsmill.llm.arrays import to_binary, lengths_to_offsets
from oddsmill.llm.documents import select_texts
from oddsmill.llm.storage import create_file, resolve_new_output_folder, open_file
from oddsmill.llm.tasks import Columns, rows_to_columns, map_partitions, slice_batches
from oddsmill.llm.tokens import TOKEN_ID_DTYPE, TOKEN_SLICE_BYTES, Vocabulary
from oddsmill.operators.ordered import RunningAggregate, running
from oddsmill.runtime.files import HadoopPath
from oddsmill.runtime.scratch import materialize

# A block is flushed once it has this many ids. Larger blocks let the coder's models adapt better.
IDS_PER_BLOCK = 2_000_000
# Range-partition on the id plus a text prefix of this length, so that a hot id can span files.
_BOUNDARY_CHARACTERS = 64

_MAGIC = b"IDS1"
_HEADER = struct.Struct("<4sIQIQQI")
_CHECKSUM = struct.Struct("<I")


class CorruptBlockError(ValueError):
    """Raised when a block's bytes or its decoded token ids fail checksum validation."""


class TokenBlock(NamedTuple):
    """A block of documents: nullable document ids, token counts and concatenated token ids."""

    doc_ids: pa.Array
    lengths: np.ndarray
    ids: np.ndarray

    def to_bytes(self) -> bytes:
        deltas = np.diff(self.doc_ids.fill_null(0).to_numpy(), prepend=0)
        null_mask = self.doc_ids.is_null().to_numpy(zero_copy_only=False)
        table = zlib.compress(
            np.array([deltas, self.lengths, null_mask], "<i8").tobytes()
        )
        alphabet_size = int(self.ids.max()) + 1
        encoded = range_coder.encode(self.ids, alphabet_size)
        sizes = (
            len(self.lengths),
            len(self.ids),
            alphabet_size,
            len(table),
            len(encoded),
        )
        body = _HEADER.pack(_MAGIC, *sizes, zlib.crc32(self.ids)) + table + encoded
        return body + _CHECKSUM.pack(zlib.crc32(body))

    @classmethod
    def from_bytes(cls, data: bytes) -> TokenBlock:
        body = data[: -_CHECKSUM.size]
        checksum = data[-_CHECKSUM.size :]
        if not body.startswith(_MAGIC) or _CHECKSUM.pack(zlib.crc32(body)) != checksum:
            raise CorruptBlockError("the block's bytes do not match their checksum")
        _, num_docs, num_tokens, alphabet_size, table_bytes, _, ids_checksum = (
            _HEADER.unpack_from(body)
        )
        table_end = _HEADER.size + table_bytes
        table = np.frombuffer(zlib.decompress(body[_HEADER.size : table_end]), "<i8")
        deltas, lengths, null_mask = table.reshape(3, num_docs)
        ids = range_coder.decode(body[table_end:], num_tokens, alphabet_size).astype(
            TOKEN_ID_DTYPE, copy=False
        )
        if zlib.crc32(ids) != ids_checksum:
            raise CorruptBlockError("the decoded ids do not match their checksum")
        return cls(pa.array(np.cumsum(deltas), mask=null_mask == 1), lengths, ids)


def write_token_files(
    docs: DataFrame,
    vocabulary: Vocabulary,
    folder: str | None = None,
    block_ids: int = IDS_PER_BLOCK,
) -> str:
    """Tokenize all rows, write them to a new folder and return its path.

    Each document ends with the vocabulary's end id; a null or empty text produces only that id.
    Rows with a null ``doc_id`` come first. Rows with duplicate ids are all written, sorted by text.
    """
    folder = resolve_new_output_folder(docs.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        blocks = _tokenize_into_blocks(batches, vocabulary, block_ids)
        if (first_block := next(blocks, None)) is None:
            return
        file_name = f"part-{TaskContext.get().partitionId():08d}.ids"
        index_rows = []
        with create_file(f"{folder}/{file_name}") as file:
            for block in chain([first_block], blocks):
                index_rows.append(
                    (
                        file_name,
                        file.tell(),
                        file.write(block.to_bytes()),
                        len(block.ids),
                    )
                )
        yield rows_to_columns(index_rows, "file", "offset", "bytes", "n_tokens")

    sorted_docs = (
        select_texts(docs)
        .repartitionByRange("doc_id", F.substring("text", 1, _BOUNDARY_CHARACTERS))
        .sortWithinPartitions("doc_id", "text")
    )
    block_index = materialize(
        map_partitions(
            sorted_docs,
            write_partition,
            "file string, offset long, bytes long, n_tokens long",
        )
    )
    with_end_offsets = running(
        block_index,
        [],
        ["file", "offset"],
        {"end": RunningAggregate(F.sum, F.col("n_tokens"))},
    )
    with_end_offsets.selectExpr(
        *block_index.columns, "end - n_tokens AS start"
    ).write.parquet(f"{folder}/blocks")
    return folder


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start``, ``n_tokens`` and the binary ``ids``.

    ``start`` is the document's global token offset. Blocks are decoded independently, and a corrupt
    block fails the read.
    """
    folder = HadoopPath(spark, folder).absolute()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_file(f"{folder}/{entry['file']}") as file:
                data = file.read_at(entry["bytes"], entry["offset"])
            try:
                block = TokenBlock.from_bytes(data)
            except CorruptBlockError as error:
                raise CorruptBlockError(
                    f"{entry['file']} at {entry['offset']}: {error}"
                ) from None
            offsets = lengths_to_offsets(block.lengths)
            yield {
                "doc_id": block.doc_ids,
                "start": entry["start"] + offsets[:-1],
                "n_tokens": block.lengths,
                "ids": to_binary(block.ids, offsets),
            }

    # The index is tiny relative to the decoding work, so set the partition count explicitly.
    block_index = spark.read.parquet(f"{folder}/blocks")
    num_partitions = max(
        1, min(block_index.count(), 8 * spark.sparkContext.defaultParallelism)
    )
    schema = "doc_id long, start long, n_tokens long, ids binary"
    return map_partitions(
        block_index.repartitionByRange(num_partitions, "start"), read_partition, schema
    )


def _tokenize_into_blocks(
    batches: Iterable[pa.RecordBatch], vocabulary: Vocabulary, block_ids: int
) -> Iterator[TokenBlock]:
    buffer: list[TokenBlock] = []

    def flush() -> TokenBlock:
        doc_ids, lengths, ids = zip(*buffer)
        buffer.clear()
        return TokenBlock(
            pa.concat_arrays(doc_ids), np.concatenate(lengths), np.concatenate(ids)
        )

    for batch in slice_batches(batches, min(TOKEN_SLICE_BYTES, block_ids)):
        ids, offsets = vocabulary.encode(batch["text"])
        buffer.append(TokenBlock(batch["doc_id"], np.diff(offsets), ids))
        if sum(len(part.ids) for part in buffer) >= block_ids:
            yield flush()
    if buffer:
        yield flush()
