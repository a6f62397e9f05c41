"""Exact edit distance between a pattern and the best-matching span of a longer sequence."""

from __future__ import annotations

from collections.abc import Hashable, Sequence


def find_best_match_end(
    pattern: Sequence[Hashable], text: Sequence[Hashable]
) -> tuple[int, int]:
    """Return the minimum edit distance from ``pattern`` to any span of ``text``, and the earliest end of such a span.

    Uses Myers' bit-parallel algorithm (1999): ``vp`` and ``vn`` mark the positive and negative vertical deltas
    in a column of the dynamic programming matrix, ``hp`` and ``hn`` the horizontal ones, and ``d0`` the zero
    diagonal deltas.
    """
    position_masks: dict[Hashable, int] = {}
    for position, word in enumerate(pattern):
        position_masks[word] = position_masks.get(word, 0) | 1 << position
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << len(pattern) - 1
    vp, vn, distance = full_mask, 0, len(pattern)
    best = (distance, 0)
    for end, word in enumerate(text, 1):
        match_mask = position_masks.get(word, 0)
        d0 = ((match_mask & vp) + vp ^ vp) | match_mask | vn
        hp, hn = vn | ~(d0 | vp), vp & d0
        if hp & high_bit:
            distance += 1
        elif hn & high_bit:
            distance -= 1
            best = min(best, (distance, end))
        vp = (hn << 1 | ~(d0 | hp << 1)) & full_mask
        vn = hp << 1 & d0 & full_mask
    return best


def find_best_match(
    pattern: Sequence[Hashable], text: Sequence[Hashable], max_edits: int
) -> tuple[int, int, int] | None:
    """Return the edit distance, start and end of the best span of ``text``, or None if it exceeds ``max_edits``."""
    edits, end = find_best_match_end(pattern, text)
    if edits > max_edits:
        return None
    return edits, end - find_best_match_end(pattern[::-1], text[:end][::-1])[1], end
