"""Surface-level text statistics for any language that separates words with spaces."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from triptych.llm.arrays import strings_to_buffers, offsets_to_row_indices, run_offsets
from triptych.llm.batches import append_columns, make_text_udf, sanitize_text
from triptych.llm.words import LOWERCASE_TABLE, gram_hashes, split_words

# Byte classes whose ratios are computed. All other ASCII bytes count as symbols.
_BYTE_CLASSES = {
    "letters": string.ascii_lowercase.encode() + bytes(range(128, 256)),
    "capitals": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "spaces": b" \t\r",
    "line_breaks": b"\n",
    "stops": b".,;:",
    "exclamations": b"!?",
}
_BYTE_CLASS_TABLE = bytes(
    next(
        (
            class_id
            for class_id, members in enumerate(_BYTE_CLASSES.values())
            if byte in members
        ),
        len(_BYTE_CLASSES),
    )
    for byte in range(256)
)
_LINE_SPLIT_TABLE = bytes.maketrans(b" \n", b"\t ")

SHORT_WORD_BYTES = 3
LONG_WORD_BYTES = 20

STATISTIC_NAMES = (
    *("words", "word_bytes", "line_words"),
    *(*_BYTE_CLASSES, "symbols"),
    *(
        "short_words",
        "long_words",
        "repeated_words",
        "commonest_word",
        "repeated_triples",
        "repeated_lines",
    ),
)


def _compute_repetition_ratios(
    text_indices: np.ndarray, hashes: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per text, the fractions of items that repeat any earlier item and that repeat the most frequent one."""
    text_bits = n_texts.bit_length()
    keys = np.sort(
        text_indices.view(np.uint64) << (64 - text_bits) | hashes >> text_bits
    )
    group_offsets = run_offsets(keys)
    group_text_indices = text_indices[group_offsets[:-1]]
    repeat_counts = np.diff(group_offsets) - 1
    max_repeats = np.zeros(n_texts, np.int64)
    np.maximum.at(max_repeats, group_text_indices, repeat_counts)
    n_items = np.maximum(np.bincount(text_indices, minlength=n_texts), 1)
    return (
        np.bincount(group_text_indices, repeat_counts, n_texts) / n_items,
        max_repeats / n_items,
    )


def compute_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row per text in `STATISTIC_NAMES` order: ``log1p`` of the first three, then ``sqrt`` of the ratios."""
    n_texts = len(texts)
    n_classes = len(_BYTE_CLASSES) + 1
    data, offsets = strings_to_buffers(texts)
    class_ids = np.frombuffer(data.tobytes().translate(_BYTE_CLASS_TABLE), np.uint8)
    class_counts = np.array(
        [
            np.bincount(text_classes, minlength=n_classes)
            for text_classes in np.split(class_ids, offsets[1:-1])
        ]
    )

    words = split_words(texts, LOWERCASE_TABLE)
    lines = split_words(texts, _LINE_SPLIT_TABLE)
    text_indices = offsets_to_row_indices(words.first)
    sizes = words.sizes()
    hashes = words.hashes()
    n_words = np.maximum(words.counts(), 1)
    trigram_text_indices, trigram_starts = words.windows(3)
    length_stats = [
        words.counts(),
        np.bincount(text_indices, sizes, n_texts) / n_words,
        n_words / np.maximum(lines.counts(), 1),
    ]
    ratios = [
        *(class_counts.T / np.maximum(np.diff(offsets), 1)),
        np.bincount(text_indices[sizes <= SHORT_WORD_BYTES], minlength=n_texts)
        / n_words,
        np.bincount(text_indices[sizes >= LONG_WORD_BYTES], minlength=n_texts)
        / n_words,
        *_compute_repetition_ratios(text_indices, hashes, n_texts),
        _compute_repetition_ratios(
            trigram_text_indices, gram_hashes(hashes, 3)[trigram_starts], n_texts
        )[0],
        _compute_repetition_ratios(
            offsets_to_row_indices(lines.first), lines.hashes(), n_texts
        )[0],
    ]
    return np.concatenate((np.log1p(length_stats), np.sqrt(ratios))).T


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add or replace ``statistics``, an array in `STATISTIC_NAMES` order computed over the full ``text``.

    A null text is treated as empty.
    """

    def compute_batch(texts: pa.Array) -> pa.Array:
        return pa.FixedSizeListArray.from_arrays(
            compute_statistics(texts).ravel(), len(STATISTIC_NAMES)
        ).cast(pa.list_(pa.float64()))

    return append_columns(
        docs,
        statistics=make_text_udf(
            docs.sparkSession, lambda: compute_batch, "array<double>"
        )(sanitize_text()),
    )
