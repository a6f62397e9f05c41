"""Vectorized word splitting and hashing for batches of texts, without a Python object per word."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from triptych.llm.arrays import (
    strings_to_buffers,
    sizes_to_indices,
    splitmix64,
    sizes_to_offsets,
)

SPACE = ord(" ")

_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
_NGRAM_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def build_translation_table(separators: str, fold_case: bool = False) -> bytes:
    """Build a `split_words` table that maps the ASCII ``separators`` to spaces and optionally lowercases A-Z."""
    upper, lower = (
        (string.ascii_uppercase, string.ascii_lowercase) if fold_case else ("", "")
    )
    return bytes.maketrans(
        (separators + upper).encode(), (" " * len(separators) + lower).encode()
    )


CASE_SENSITIVE_TABLE = build_translation_table(string.whitespace)
LOWERCASE_TABLE = build_translation_table(string.whitespace, fold_case=True)


@dataclass(frozen=True)
class WordBuffer:
    """Words stored contiguously in ``data``, each followed by one space.

    Word ``w`` starts at byte ``bounds[w]``, and text ``t`` starts at word ``first[t]``.
    """

    data: np.ndarray
    bounds: np.ndarray
    first: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.first)

    def sizes(self) -> np.ndarray:
        """Return the length of each word in bytes."""
        return np.diff(self.bounds) - 1

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word, computed in 8-byte chunks."""
        starts, sizes = self.bounds[:-1], self.sizes()
        padded = np.concatenate((self.data, np.zeros(8, np.uint8)))
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        hashes = splitmix64(
            uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
        ) + sizes.view(np.uint64)

        long_words = np.flatnonzero(sizes > 8)
        n_extra_chunks = (sizes[long_words] - 1) // 8
        rows, chunk_indices = sizes_to_indices(n_extra_chunks)
        word_indices = long_words[rows]
        byte_offsets = 8 * chunk_indices + 8
        chunks = (
            uint64_view[starts[word_indices] + byte_offsets]
            & _LOW_BYTE_MASKS[np.minimum(sizes[word_indices] - byte_offsets, 8)]
        )
        hashes[long_words] += np.add.reduceat(
            splitmix64(splitmix64(chunks) + byte_offsets.view(np.uint64)),
            sizes_to_offsets(n_extra_chunks)[:-1],
        )
        return splitmix64(hashes)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of each sliding window of ``width`` words within a text."""
        n_windows = np.maximum(self.counts() - width + 1, 0)
        text_indices = np.repeat(np.arange(len(n_windows)), n_windows)
        return text_indices, np.arange(len(text_indices)) + np.repeat(
            self.first[:-1] - sizes_to_offsets(n_windows)[:-1], n_windows
        )

    def phrases(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return the words in each range, joined by spaces. Ranges must be non-empty."""
        data = self.data.tobytes()
        byte_ranges = zip(
            self.bounds[starts].tolist(), (self.bounds[ends] - 1).tolist()
        )
        return pa.array(
            [data[start:end] for start, end in byte_ranges], pa.large_binary()
        )


def split_words(
    texts: pa.Array, translation_table: bytes = CASE_SENSITIVE_TABLE
) -> WordBuffer:
    """Apply ``translation_table`` to the bytes of ``texts`` and split on spaces. ``texts`` must not contain nulls."""
    empty, separator = pa.array(
        [b"", bytes([translation_table.index(SPACE)])], pa.large_binary()
    )
    terminated, offsets = strings_to_buffers(
        pc.binary_join_element_wise(texts.cast(pa.large_binary()), empty, separator)
    )
    data = np.frombuffer(terminated.tobytes().translate(translation_table), np.uint8)
    is_space = data == SPACE
    is_extra_space = is_space.copy()
    is_extra_space[1:] &= is_space[:-1]
    word_ends = np.flatnonzero(is_space ^ is_extra_space)
    first_word_indices = np.searchsorted(word_ends, offsets)
    if is_extra_space.any():
        data = data[~is_extra_space]
        word_ends = np.flatnonzero(data == SPACE)
    return WordBuffer(data, np.concatenate(([0], word_ends + 1)), first_word_indices)


def gram_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every n-gram of ``width`` words, including those that cross text boundaries."""
    n_ngrams = max(len(word_hashes) - width + 1, 0)
    hashes = word_hashes[:n_ngrams] + np.uint64(width)
    for offset in range(1, width):
        hashes *= _NGRAM_HASH_MULTIPLIER
        hashes += word_hashes[offset : offset + n_ngrams]
    return splitmix64(hashes)
