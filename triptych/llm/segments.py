"""Split texts at spaces that are always token boundaries for common tokenizers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from triptych.llm.arrays import strings_to_buffers, buffers_to_strings
from triptych.llm.words import SPACE


def _find_safe_split_points(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Find the interior spaces that follow a character which no tokenizer treats as whitespace.

    These characters are visible ASCII, U+00C0 to U+0FFF and U+4000 to U+D7FF, identified by their UTF-8 lead byte.
    """
    is_candidate = data == SPACE
    non_empty = np.flatnonzero(np.diff(offsets))
    is_candidate[offsets[non_empty]] = is_candidate[offsets[non_empty + 1] - 1] = False
    spaces = np.flatnonzero(is_candidate)
    prev1, prev2, prev3 = (data[np.maximum(spaces - lag, 0)] for lag in (1, 2, 3))
    is_safe_three_byte = (prev3 == 0xE0) | (prev3 >= 0xE4) & (prev3 <= 0xED)
    return spaces[
        (prev1 > 0x20) & (prev1 < 0x7F)
        | (prev2 >= 0xC3) & (prev2 <= 0xDF)
        | is_safe_three_byte
    ]


def segment_texts(
    texts: pa.Array, at_spaces: bool = True
) -> tuple[pa.Array, np.ndarray]:
    """Split non-null texts into segments, and return the segments with each text's offsets into them.

    Every text has at least one segment. Each segment after the first starts with the space it was split at.
    """
    data, offsets = strings_to_buffers(texts)
    split_points = _find_safe_split_points(data, offsets) if at_spaces else offsets[:0]
    splits_before = np.searchsorted(split_points, offsets)
    segments = buffers_to_strings(data, np.insert(split_points, splits_before, offsets))
    return segments.view(pa.large_string()), splits_before + np.arange(len(offsets))


def to_string_list(strings: pa.Array) -> list:
    """Convert an Arrow string array to a Python list, several times faster than `to_pylist`."""
    return strings.to_numpy(zero_copy_only=False).tolist()
