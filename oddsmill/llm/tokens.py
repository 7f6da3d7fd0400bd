"""Encode texts as token ids using a vocabulary file from the ``tokenizers`` library.

Most words in a corpus repeat often. Texts are therefore split into chunks at known token
boundaries, and the tokenizer is called only for chunks that are not in the worker's cache.
"""

from __future__ import annotations

import os
from array import array
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from oddsmill.llm.arrays import to_binary, from_binary, hash_spans
from oddsmill.llm.worker_memory import held_while_used

TOKEN_ID_DTYPE = "<u4"
"""Binary ``ids`` columns hold little-endian unsigned 32-bit integers."""

# Larger slices contain more duplicate chunks, and each distinct chunk is looked up only once.
TOKEN_SLICE_BYTES = 2 << 20
_CACHE_SLOTS = 1 << 23
_ENCODE_BATCH_SIZE = 16

# Chunking is validated on this text first, and disabled for a vocabulary if it changes the tokens.
_PROBE_TEXT = "It's one of the  U.S. firms, e.g. in New York: 1,000.50!\r\n\n\tNo?   Été. 日本 \n end.\n"


def _build_byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


_WHITESPACE_MASK = _build_byte_mask(b" \t\n\v\f\r")
_PUNCTUATION_MASK = _build_byte_mask(b",.!?;:")
_LETTER_MASK = np.array([bytes([value]).isalpha() for value in range(256)])
_CHUNK_START_MASK = (_WHITESPACE_MASK | _PUNCTUATION_MASK).tobytes()
# The second-to-last UTF-8 bytes of the non-ASCII whitespace characters.
_MULTIBYTE_WHITESPACE_MASK = _build_byte_mask(b"\x80\x81\x9a\xa0\xc2")


@dataclass(frozen=True)
class Vocabulary:
    """A broadcast tokenizer definition and its end-of-document token id."""

    definition: Broadcast
    end_id: int
    special_tokens_as_text: bool

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids and per-text offsets, appending the end id to each text."""
        ids, offsets = _get_encoder(
            self.definition.value, self.special_tokens_as_text
        ).encode(texts)
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )


def load_vocabulary(
    spark: SparkSession,
    file_name: str,
    folder: str | None = None,
    *,
    end_id: int = 0,
    special_tokens_as_text: bool = False,
) -> Vocabulary:
    """Load a tokenizer's JSON file from a local folder, which defaults to ``$TOKENIZER_DIR``.

    No special tokens are added. A special token that appears literally in a text is encoded as its
    own id, unless `special_tokens_as_text` is set.
    """
    definition = Path(folder or os.environ["TOKENIZER_DIR"], file_name).read_text(
        "utf-8"
    )
    return Vocabulary(
        spark.sparkContext.broadcast(definition), end_id, special_tokens_as_text
    )


class ChunkEncoder:
    """A tokenizer wrapper that caches token ids per chunk without changing the output."""

    def __init__(self, tokenizer: Tokenizer, memory_bytes: int = 80 << 20):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._memory_bytes = memory_bytes
        self._forget()
        self.cuts_texts = True
        chunked_ids, _ = self.encode(pa.array([_PROBE_TEXT]))
        self.cuts_texts = np.array_equal(chunked_ids, self._ask([_PROBE_TEXT])[0])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids and per-text offsets."""
        if self._chunks.size + self._ids.size > self._memory_bytes:
            self._forget()
        data, text_offsets = from_binary(texts, "u1")
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        if self.cuts_texts:
            is_boundary[_find_token_ends(data)] = True
        boundaries = np.flatnonzero(is_boundary)
        chunks = to_binary(data, boundaries).dictionary_encode()
        entries = self._entries_of(chunks.dictionary).take(chunks.indices.to_numpy())
        ids, offsets = from_binary(self._ids.take(entries), TOKEN_ID_DTYPE)
        return ids, offsets[np.searchsorted(boundaries, text_offsets)]

    def _forget(self) -> None:
        self._chunks, self._ids = _ByteStringPool(), _ByteStringPool()
        self._slots = np.zeros(_CACHE_SLOTS, np.int32)

    def _entries_of(self, chunks: pa.Array) -> np.ndarray:
        """Return the cache entry index of each distinct chunk, encoding and inserting misses.

        Each chunk can occupy either of two hash slots.
        """
        data, offsets = from_binary(chunks, "u1")
        hashes = hash_spans(data, offsets[:-1], offsets[1:]).view(np.int64)
        primary = hashes & (_CACHE_SLOTS - 1)
        secondary = (hashes >> 32) & (_CACHE_SLOTS - 1)
        entries = np.zeros(len(chunks), np.int32)
        misses = np.arange(len(chunks))
        for slots in (primary, secondary):
            entries[misses] = self._slots[slots[misses]]
            is_miss = pc.not_equal(self._chunks.take(entries[misses]), chunks)
            misses = misses[is_miss.to_numpy(False)]
            chunks = chunks.filter(is_miss)
        entries[misses] = self._chunks.extend(*from_binary(chunks, "u1"))
        self._ids.extend(
            *self._ask(chunks.view(pa.large_string()).to_numpy(False).tolist())
        )
        is_free = self._slots[primary[misses]] == 0
        self._slots[np.where(is_free, primary[misses], secondary[misses])] = entries[
            misses
        ]
        return entries

    def _ask(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids, offsets = array("I"), [0]
        for start in range(0, len(chunks), _ENCODE_BATCH_SIZE):
            batch = chunks[start : start + _ENCODE_BATCH_SIZE]
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                ids.fromlist(encoding.ids)
                offsets.append(len(ids))
        return np.array(ids, TOKEN_ID_DTYPE), np.array(offsets)


class _ByteStringPool:
    """Byte strings stored contiguously and indexed in insertion order. Index 0 is empty."""

    def __init__(self) -> None:
        self._data = bytearray()
        self._offsets = array("q", [0, 0])

    @property
    def size(self) -> int:
        return len(self._data) + 8 * len(self._offsets)

    def extend(self, values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        indices = np.arange(len(offsets) - 1) + (len(self._offsets) - 1)
        self._offsets.frombytes(
            (offsets[1:] * values.itemsize + len(self._data)).tobytes()
        )
        self._data += values.tobytes()
        return indices

    def take(self, indices: np.ndarray) -> pa.Array:
        return to_binary(np.asarray(self._data), np.asarray(self._offsets)).take(
            indices
        )


def _find_token_ends(data: np.ndarray) -> np.ndarray:
    """Return offsets where whitespace follows non-whitespace, or punctuation follows a letter."""
    positions = np.flatnonzero(
        np.frombuffer(data[2:].tobytes().translate(_CHUNK_START_MASK), bool)
    )
    second_last = data[positions]
    last = data[1:][positions]
    following = data[2:][positions]
    after_whitespace = (last <= ord(" ")) | (
        (last >= 0x80) & _MULTIBYTE_WHITESPACE_MASK.take(second_last)
    )
    return (
        2
        + positions[
            np.where(
                _WHITESPACE_MASK.take(following),
                ~after_whitespace,
                _LETTER_MASK.take(last),
            )
        ]
    )


@held_while_used
def _get_encoder(definition: str, special_tokens_as_text: bool) -> ChunkEncoder:
    # Spark allocates one core per task, so disable tokenizer parallelism by default.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = special_tokens_as_text
    return ChunkEncoder(tokenizer)
