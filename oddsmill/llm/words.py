"""Vectorized tokenization and word shingling of text batches into arrays of 64-bit hashes."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex

from oddsmill.llm.arrays import (
    GOLDEN_RATIO_64,
    hash_spans,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)

SPACE = ord(" ")
NUM_CODE_POINTS = sys.maxunicode + 1

_ASCII_NORMALIZATION_TABLE = bytes.maketrans(b"\t\n\v\f\r", b"     ").lower()
_MIN_IDEOGRAPH_CODE_POINT = 0x2E80


class TokenizedTexts(NamedTuple):
    """The tokens of a batch of texts, stored in flat arrays."""

    units: np.ndarray
    """Lowercased bytes or code points, with spaces separating tokens and texts."""
    starts: np.ndarray
    ends: np.ndarray
    """Start and end offsets of each token in `units`."""
    hashes: np.ndarray
    offsets: np.ndarray
    """Text ``i`` contains the tokens from ``offsets[i]`` to ``offsets[i + 1]`` (exclusive)."""
    text_starts: np.ndarray
    """Start offset of each text in `units`."""

    def spelled(self, text_index: int) -> list[bytes]:
        """Return one text's tokens as bytes, for exact comparisons that cannot rely on hashes."""
        token_slice = slice(self.offsets[text_index], self.offsets[text_index + 1])
        units = memoryview(self.units)
        spans = zip(self.starts[token_slice].tolist(), self.ends[token_slice].tolist())
        return [units[start:end].tobytes() for start, end in spans]


def tokenize_on_whitespace(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace, lowercasing only A-Z."""
    encoded = texts.cast(pa.large_binary()).to_pylist()
    units = np.frombuffer(
        b" ".join(encoded).translate(_ASCII_NORMALIZATION_TABLE), np.uint8
    )
    return _build_tokenized_texts(
        units, *_find_token_boundaries(units), [len(text) for text in encoded]
    )


def tokenize_unicode(texts: pa.Array) -> TokenizedTexts:
    """Split texts into lowercased runs of Unicode letters, marks and digits.

    Chinese and Japanese are written without spaces, so each ideograph is a separate token.
    """
    strings = texts.to_pylist()
    units = _build_normalization_table().take(
        np.frombuffer(" ".join(strings).encode("utf-32-le"), "<u4")
    )
    starts, ends = _find_token_boundaries(units)
    if units.max(initial=0) >= _MIN_IDEOGRAPH_CODE_POINT:
        ideograph_positions = np.flatnonzero(_build_ideograph_mask()[units])
        boundaries = np.union1d(ideograph_positions, ideograph_positions + 1)
        new_boundaries = np.setdiff1d(boundaries, np.concatenate([starts, ends]))
        starts = np.union1d(starts, new_boundaries)
        ends = np.union1d(ends, new_boundaries)
    return _build_tokenized_texts(units, starts, ends, [len(text) for text in strings])


def hash_shingles(tokens: TokenizedTexts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all `width`-token shingles and each text's offset into them.

    A text shorter than `width` yields one shingle of all its tokens, or none if it has no tokens.
    """
    token_counts = np.diff(tokens.offsets)
    # Zero padding separates the texts and completes the shingle of a short text.
    padded_offsets = lengths_to_offsets(token_counts + width)
    padded = np.zeros(padded_offsets[-1] + width, np.uint64)
    padded[concat_ranges(padded_offsets[:-1], token_counts)] = tokens.hashes
    rolling_hashes = padded[:-width].copy()
    for step in range(1, width):
        rolling_hashes *= GOLDEN_RATIO_64
        rolling_hashes += padded[step : step - width]
    shingle_counts = np.maximum(token_counts - width + 1, token_counts > 0)
    return mix64(
        rolling_hashes[concat_ranges(padded_offsets[:-1], shingle_counts)]
    ), lengths_to_offsets(shingle_counts)


def iter_shingle_sets(tokens: TokenizedTexts, width: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingle hashes in ascending order."""
    hashes, offsets = hash_shingles(tokens, width)
    for start, end in pairwise(offsets.tolist()):
        sorted_hashes = np.sort(hashes[start:end])
        yield sorted_hashes[run_offsets(sorted_hashes)[:-1]]


def build_code_point_mask(character_class: str) -> np.ndarray:
    """Return a boolean mask of the code points that match a regex character class."""
    mask = np.zeros(NUM_CODE_POINTS, bool)
    for match in regex.finditer(character_class + "+", _build_all_code_points()):
        mask[match.start() : match.end()] = True
    return mask


@cache
def _build_all_code_points() -> str:
    """Return a string of all code points, with code point ``i`` at index ``i``."""
    return (
        np.arange(NUM_CODE_POINTS, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )


@cache
def _build_ideograph_mask() -> np.ndarray:
    return build_code_point_mask(r"\p{Han}") & build_code_point_mask(r"\p{L}")


@cache
def _build_normalization_table() -> np.ndarray:
    is_word_char = build_code_point_mask(r"[\p{L}\p{M}\p{N}]")
    table = np.where(is_word_char, np.arange(NUM_CODE_POINTS), SPACE).astype(np.uint32)
    for match in regex.finditer(r"[\p{Lu}\p{Lt}]", _build_all_code_points()):
        table[match.start()] = ord(match[0].lower()[0])
    return table


def _find_token_boundaries(units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    boundaries = np.flatnonzero(np.diff(units != SPACE, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def _build_tokenized_texts(
    units: np.ndarray, starts: np.ndarray, ends: np.ndarray, lengths: list[int]
) -> TokenizedTexts:
    text_starts = lengths_to_offsets([length + 1 for length in lengths])
    hashes = hash_spans(units, starts, ends)
    return TokenizedTexts(
        units, starts, ends, hashes, np.searchsorted(starts, text_starts), text_starts
    )
