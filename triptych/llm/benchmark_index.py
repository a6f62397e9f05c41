"""An index for finding exact and fuzzy matches of benchmark items anywhere in a batch of texts.

Items are bucketed into size classes. A long item is covered by several chunks, at least one of which
has an edit rate no higher than the whole item's. For each class, sliding windows of that width are
CGK-embedded and looked up by their sampled keys. Each collision yields a candidate item and position,
which is verified by computing the exact edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from triptych.llm.arrays import sizes_to_indices, run_offsets
from triptych.llm.cgk import PADDING, RandomWalk, padded, sample_walks_for_recall
from triptych.llm.edit_distance import find_best_match
from triptych.llm.words import (
    WordBuffer,
    gram_hashes,
    build_translation_table,
    split_words,
)

MAX_PIECE_WIDTH = 64
MATCH_TYPE = pa.struct(
    [(name, pa.int64()) for name in ("item_id", "edits", "start", "end")]
)

_LETTERS_AND_DIGITS = build_translation_table(
    "".join(chr(code) for code in range(128) if not chr(code).isalnum())
)
_WINDOW_BATCH_SIZE = 4096


def _split_normalized_words(texts: pa.Array) -> WordBuffer:
    return split_words(pc.utf8_lower(texts), _LETTERS_AND_DIGITS)


class _BloomFilter:
    """A Bloom filter over hashes, with a false positive rate of at most about 1 in 64."""

    def __init__(self, hashes: np.ndarray) -> None:
        index_bits = max(20, (64 * hashes.size).bit_length())
        self.shift = 64 - index_bits + 3
        self.table = np.zeros(1 << index_bits - 3, np.uint8)
        np.bitwise_or.at(
            self.table, hashes >> self.shift, 1 << (hashes.astype(np.uint8) & 7)
        )

    def places(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that may be in the filter."""
        table_bytes = self.table[(hashes >> self.shift).view(np.int64)]
        return np.flatnonzero(
            (table_bytes >> (hashes.astype(np.uint8) & 7) & 1).view(bool)
        )


@dataclass(frozen=True)
class _SizeClass:
    """An index of ``width``-word chunks allowing up to ``edits`` edits. Sorted ``keys`` map to a chunk's item and offset."""

    width: int
    edits: int
    gram_words: int
    grams: _BloomFilter
    walks: list[RandomWalk]
    known_keys: _BloomFilter
    keys: np.ndarray
    key_pieces: np.ndarray
    items: np.ndarray
    offsets: np.ndarray

    @classmethod
    def build(
        cls,
        chunks: np.ndarray,
        items: np.ndarray,
        offsets: np.ndarray,
        max_edits: int,
        recall: float,
    ) -> _SizeClass:
        width = chunks.shape[1]
        ngram_size = min(3, width // (max_edits + 1))
        walks = sample_walks_for_recall(width, max_edits, recall)
        keys = np.concatenate([walk.keys(padded(chunks)) for walk in walks]).ravel()
        order = np.argsort(keys)
        ngram_filter = _BloomFilter(gram_hashes(chunks.ravel(), ngram_size))
        chunk_indices = (order % len(chunks)).astype(np.int32)
        return cls(
            width,
            max_edits,
            ngram_size,
            ngram_filter,
            walks,
            _BloomFilter(keys),
            keys[order],
            chunk_indices,
            items,
            offsets,
        )

    def viable_starts(self, ngram_hashes: np.ndarray) -> np.ndarray:
        """Return the start positions of windows that pass the n-gram count filter, to avoid embedding the rest.

        One edit changes at most ``gram_words`` n-grams, so a window within the edit threshold retains all the others.
        """
        min_hits = self.width - self.gram_words + 1 - self.gram_words * self.edits
        hits = self.grams.places(ngram_hashes)
        max_starts = hits[: max(len(hits) - min_hits + 1, 0)]
        min_starts = hits[min_hits - 1 :] + self.gram_words - self.width - self.edits
        min_starts = np.maximum(min_starts, np.concatenate(([0], max_starts + 1))[:-1])
        range_idx, range_offsets = sizes_to_indices(
            np.maximum(max_starts - min_starts + 1, 0)
        )
        return min_starts[range_idx] + range_offsets

    def collisions(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (window, chunk) index pairs that share a key."""
        pairs = []
        for walk in self.walks:
            keys = walk.keys(windows).ravel()
            hits = self.known_keys.places(keys)
            left, right = (
                np.searchsorted(self.keys, keys[hits], side)
                for side in ("left", "right")
            )
            hit_idx, bucket_offsets = sizes_to_indices(right - left)
            pairs.append(
                np.unique(
                    hits[hit_idx] % len(windows) * len(self.items)
                    + self.key_pieces[left[hit_idx] + bucket_offsets]
                )
            )
        return np.divmod(np.unique(np.concatenate(pairs)), len(self.items))


class BenchmarkIndex:
    """Finds items (``item_id``, ``text``) that occur in a text with up to ``edit_percent`` percent of their words edited."""

    def __init__(self, items: pa.Table, edit_percent: int, recall: float) -> None:
        words = _split_normalized_words(items["text"].combine_chunks())
        self.item_ids = items["item_id"].to_pylist()
        self.words = words.hashes()
        self.first = words.first
        self.lengths = words.counts()
        self.allowed = self.lengths * edit_percent // 100

        num_disjoint_chunks = np.maximum(-(-self.lengths // MAX_PIECE_WIDTH), 1)
        widths = self.lengths // num_disjoint_chunks
        # Round widths down to three significant bits, which gives four size classes per power of two.
        dropped_bits = np.maximum(np.frexp(widths)[1] - 3, 0)
        widths = widths >> dropped_bits << dropped_bits
        self.classes = []
        for width in np.unique(widths[widths > 0]).tolist():
            class_items = np.flatnonzero(widths == width)
            class_item_idx, chunk_idx = sizes_to_indices(
                -(-self.lengths[class_items] // width)
            )
            item_indices = class_items[class_item_idx]
            offsets = np.minimum(chunk_idx * width, self.lengths[item_indices] - width)
            chunks = self.words[
                (self.first[item_indices] + offsets)[:, None] + np.arange(width)
            ]
            max_edits = int(
                np.max(self.allowed[class_items] // num_disjoint_chunks[class_items])
            )
            self.classes.append(
                _SizeClass.build(chunks, item_indices, offsets, max_edits, recall)
            )

    def _candidates(
        self, hashes: np.ndarray, text_offsets: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield arrays with one column per collision: text index, item index and the item's estimated start position."""
        ngram_hashes = {
            size: gram_hashes(hashes, size)
            for size in {size_class.gram_words for size_class in self.classes}
        }
        for size_class in self.classes:
            candidate_starts = size_class.viable_starts(
                ngram_hashes[size_class.gram_words]
            )
            for batch_start in range(0, len(candidate_starts), _WINDOW_BATCH_SIZE):
                starts = candidate_starts[
                    batch_start : batch_start + _WINDOW_BATCH_SIZE
                ]
                text_indices = np.searchsorted(text_offsets, starts, side="right") - 1
                positions = starts[:, None] + np.arange(size_class.width)
                windows = np.where(
                    positions < text_offsets[text_indices + 1, None],
                    hashes.take(positions, mode="clip"),
                    PADDING,
                )
                window_idx, chunk_idx = size_class.collisions(padded(windows))
                yield np.stack(
                    (
                        text_indices[window_idx],
                        size_class.items[chunk_idx],
                        starts[window_idx] - size_class.offsets[chunk_idx],
                    )
                )

    def search(self, texts: pa.Array) -> pa.Array:
        """Return a list of `MATCH_TYPE` structs per text, with the best match for each item found in it."""
        words = _split_normalized_words(texts)
        hashes = words.hashes()
        candidates = np.concatenate(
            [np.zeros((3, 0), np.int64), *self._candidates(hashes, words.first)], axis=1
        )
        text_indices, item_indices, starts = candidates[:, np.lexsort(candidates[::-1])]
        is_new_region = np.diff(starts, prepend=0) > self.lengths[item_indices]

        best_matches: list[dict[int, tuple[int, int, int]]] = [
            {} for _ in range(len(texts))
        ]
        for run_start, run_end in pairwise(
            run_offsets(text_indices, item_indices, np.cumsum(is_new_region)).tolist()
        ):
            text_idx, item_idx = text_indices[run_start], item_indices[run_start]
            pattern = self.words[
                self.first[item_idx] : self.first[item_idx + 1]
            ].tolist()
            region_start = max(starts[run_start] - len(pattern), words.first[text_idx])
            region = hashes[
                region_start : min(
                    starts[run_end - 1] + 2 * len(pattern), words.first[text_idx + 1]
                )
            ].tolist()
            if region_match := find_best_match(pattern, region, self.allowed[item_idx]):
                region_offset = region_start - words.first[text_idx]
                text_match = (
                    region_match[0],
                    region_match[1] + region_offset,
                    region_match[2] + region_offset,
                )
                best_matches[text_idx][item_idx] = min(
                    text_match, best_matches[text_idx].get(item_idx, text_match)
                )
        matches = [
            [
                (self.item_ids[item_idx], *by_item[item_idx])
                for item_idx in sorted(by_item)
            ]
            for by_item in best_matches
        ]
        return pa.array(matches, pa.list_(MATCH_TYPE))
