"""Clusters (*families*) of highly similar sets, each stored as one pivot set plus per-member deltas.

A member's intersection sizes with other sets are derived from the pivot's by counting only the deltas.
A thousand near-duplicates are therefore indexed once, and cost little more to shuffle and compare than
a single set. The clustering affects only performance, never which links (similar pairs) are found.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from triptych.llm.arrays import (
    columns_to_numpy,
    sizes_to_indices,
    search_sorted,
    sizes_to_offsets,
    run_offsets,
)

FAMILY_SIMILARITY_THRESHOLD = 0.7

_MAX_BATCH_CELLS = 1 << 22


class SetFamily(NamedTuple):
    """A family's members (``ids``, ``copies``, ``sizes``), their delta-encoded shared shingles, and internal links.

    Relative to the pivot, member ``change_members[i]`` adds ``change_shingles[i]`` if ``change_signs[i]`` is 1,
    and removes it if the sign is -1. Within the family, ``links`` is the number of documents each member is
    linked to, and ``roots`` is the smallest member id in its connected component.
    """

    ids: np.ndarray
    copies: np.ndarray
    sizes: np.ndarray
    pivot: np.ndarray
    change_members: np.ndarray
    change_shingles: np.ndarray
    change_signs: np.ndarray
    roots: np.ndarray
    links: np.ndarray


def _struct_of_lists(*names: str) -> pa.StructType:
    return pa.struct([(name, pa.list_(pa.int64())) for name in names])


FAMILY_SCHEMA = pa.schema(
    {
        "family_id": pa.int64(),
        "anchor": pa.int64(),
        "family": _struct_of_lists(*SetFamily._fields),
        "entries": _struct_of_lists("shingle", "size", "reach"),
    }
)
LINK_SCHEMA = "set_id long, root long, links long"


def _group_by_pivot(
    shingles: np.ndarray, offsets: np.ndarray, unassigned: np.ndarray
) -> Iterator[np.ndarray]:
    """Cluster sets greedily: take the first unassigned set as the pivot, yield the sets similar to it, and repeat."""
    while len(unassigned):
        counts = offsets[unassigned + 1] - offsets[unassigned]
        member_idx, positions = sizes_to_indices(counts)
        member_shingles = shingles[offsets[unassigned][member_idx] + positions]
        overlap = np.bincount(
            member_idx[
                search_sorted(member_shingles, np.sort(member_shingles[: counts[0]]))[0]
            ],
            minlength=len(unassigned),
        )
        is_similar = overlap >= FAMILY_SIMILARITY_THRESHOLD * (
            counts + counts[0] - overlap
        )
        yield unassigned[is_similar]
        unassigned = unassigned[~is_similar]


def _diff_from_pivot(
    member_idx: np.ndarray, shingles: np.ndarray, pivot: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    in_pivot, positions = search_sorted(shingles, pivot)
    is_missing = np.ones((member_idx[-1] + 1, len(pivot)), bool)
    is_missing[member_idx[in_pivot], positions[in_pivot]] = False
    missing_members, missing_positions = np.nonzero(is_missing)
    signs = np.repeat([1, -1], [np.count_nonzero(~in_pivot), len(missing_members)])
    return (
        np.concatenate((member_idx[~in_pivot], missing_members)),
        np.concatenate((shingles[~in_pivot], pivot[missing_positions])),
        signs,
    )


def _build_prefix_index(
    shingles: np.ndarray, sizes: np.ndarray, remaining: np.ndarray, threshold_pct: int
) -> dict[str, np.ndarray]:
    """Build prefix filter entries for the shingles that could be the first a member shares with a similar set.

    ``remaining`` counts the shingles from each position onwards. The later the position, the smaller its
    ``reach``: the largest set size for which the remaining shingles could still meet the threshold. Each
    entry stores the minimum size and the maximum reach across the family's members.
    """
    prefix = np.flatnonzero(100 * remaining >= threshold_pct * sizes)
    prefix = prefix[np.argsort(shingles[prefix])]
    starts = run_offsets(shingles[prefix])[:-1]
    size_bounds = (
        remaining[prefix] * (100 + threshold_pct) // threshold_pct - sizes[prefix]
    )
    min_sizes = np.minimum.reduceat(sizes[prefix], starts)
    max_size_bounds = np.maximum.reduceat(size_bounds, starts)
    return {
        "shingle": shingles[prefix][starts],
        "size": min_sizes,
        "reach": max_size_bounds,
    }


def build_families(sets: pa.RecordBatch, threshold_pct: int) -> pa.RecordBatch:
    """Cluster sets sorted by ``group`` into `FAMILY_SCHEMA` rows. Only sets in the same group are compared.

    A cluster that is not connected is split into two families: its largest component and the rest.
    """
    ids, copies, sizes, anchors, groups = columns_to_numpy(
        sets, "set_id", "copies", "size", "anchor", "group"
    )
    shingles = sets["shared"].flatten().to_numpy()
    counts = sets["shared"].value_lengths().to_numpy()
    offsets, rows = sizes_to_offsets(counts), []

    def build_row(members: np.ndarray) -> dict:
        member_idx, positions = sizes_to_indices(counts[members])
        member_shingles = shingles[offsets[members][member_idx] + positions]
        pivot = np.sort(member_shingles[: counts[members[0]]])
        family = SetFamily(
            ids[members],
            copies[members],
            sizes[members],
            pivot,
            *_diff_from_pivot(member_idx, member_shingles, pivot),
            ids[members],
            0 * members,
        )
        family = (
            _with_internal_links(family, threshold_pct) if len(members) > 1 else family
        )
        entries = _build_prefix_index(
            member_shingles,
            sizes[members][member_idx],
            counts[members][member_idx] - positions,
            threshold_pct,
        )
        return {
            "family_id": ids[members[0]],
            "anchor": anchors[members[0]],
            "family": family._asdict(),
            "entries": entries,
        }

    for start, end in pairwise(run_offsets(groups)):
        for members in _group_by_pivot(shingles, offsets, np.arange(start, end)):
            row = build_row(members)
            components = np.unique(row["family"]["roots"], return_inverse=True)[1]
            in_largest = components == np.bincount(components).argmax()
            should_split = 1 < in_largest.sum() < len(members)
            rows += (
                [build_row(members[in_largest]), build_row(members[~in_largest])]
                if should_split
                else [row]
            )
    return pa.RecordBatch.from_pylist(rows, FAMILY_SCHEMA)


def _sum_deltas(family: SetFamily, shingles: np.ndarray) -> np.ndarray:
    """Return each member's overlap with the sorted ``shingles``, minus the pivot's overlap."""
    is_match = search_sorted(family.change_shingles, shingles)[0]
    return np.bincount(
        family.change_members[is_match], family.change_signs[is_match], len(family.ids)
    ).astype(np.int64)


def _build_delta_matrix(family: SetFamily, shingles: np.ndarray) -> np.ndarray:
    is_match, positions = search_sorted(family.change_shingles, shingles)
    matrix = np.zeros((len(family.ids), len(shingles)), np.float32)
    matrix[family.change_members[is_match], positions[is_match]] = family.change_signs[
        is_match
    ]
    return matrix


def count_intersections(left: SetFamily, right: SetFamily) -> np.ndarray:
    """Return the matrix of intersection sizes between every left member and every right member."""
    pivot_overlap = np.count_nonzero(
        search_sorted(left.pivot, right.pivot)[0]
    ) + _sum_deltas(right, left.pivot)
    overlap = pivot_overlap + _sum_deltas(left, right.pivot)[:, None]
    changed_in_both = np.intersect1d(left.change_shingles, right.change_shingles)
    batch_size = _MAX_BATCH_CELLS // max(overlap.shape)
    for start in range(0, len(changed_in_both), batch_size):
        shingles = changed_in_both[start : start + batch_size]
        overlap += (
            _build_delta_matrix(left, shingles) @ _build_delta_matrix(right, shingles).T
        ).astype(np.int64)
    return overlap


def _find_component_roots(
    adjacency: np.ndarray, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Label each row and column of an adjacency matrix with the smallest id in its connected component."""
    sentinel = np.iinfo(np.int64).max
    while True:
        right = np.minimum(
            right, np.where(adjacency, left[:, None], sentinel).min(axis=0)
        )
        new_left = np.minimum(left, np.where(adjacency, right, sentinel).min(axis=1))
        if np.array_equal(new_left, left):
            return left, right
        left = new_left


def _build_link_matrix(
    left: SetFamily, right: SetFamily, threshold_pct: int
) -> np.ndarray:
    return (100 + threshold_pct) * count_intersections(left, right) >= threshold_pct * (
        left.sizes[:, None] + right.sizes
    )


def _with_internal_links(family: SetFamily, threshold_pct: int) -> SetFamily:
    adjacency = _build_link_matrix(family, family, threshold_pct)
    np.fill_diagonal(adjacency, True)
    roots, _ = _find_component_roots(adjacency, family.ids, family.ids)
    return family._replace(roots=roots, links=adjacency @ family.copies - family.copies)


def summarise_links(
    left: SetFamily, right: SetFamily, threshold_pct: int, count_links: bool
) -> np.ndarray:
    """Summarise the links between two families as a small number of `LINK_SCHEMA` rows.

    Rows with ``links = 0`` are edges from a root of either family to a smaller root. With ``count_links``, each
    linked member also gets a row with itself as ``root`` and its number of linked documents in the other family.
    """
    adjacency = _build_link_matrix(left, right, threshold_pct)
    roots = np.concatenate((left.roots, right.roots))
    new_roots = np.concatenate(
        _find_component_roots(adjacency, left.roots, right.roots)
    )
    is_merged = new_roots < roots
    edges = np.array(
        sorted({*zip(roots[is_merged], new_roots[is_merged], repeat(0))}), np.int64
    ).reshape(-1, 3)
    if not count_links:
        return edges
    ids = np.concatenate((left.ids, right.ids))
    link_counts = np.concatenate((adjacency @ right.copies, left.copies @ adjacency))
    return np.concatenate(
        (edges, np.column_stack((ids, ids, link_counts))[link_counts > 0])
    )


def iter_families(column: pa.StructArray) -> Iterator[SetFamily]:
    """Iterate over the rows of a struct column as `SetFamily` views."""
    fields = [
        np.split(field.flatten().to_numpy(), np.cumsum(field.value_lengths())[:-1])
        for field in column.flatten()
    ]
    return map(SetFamily, *fields)
