"""Exact self-join of documents on the Jaccard similarity of their word shingles.

This is a prefix-filter join that uses relations between sets to prune work, following Wang, Qin, Lin,
Zhang and Chang, "Leveraging Set Relations in Exact Set Similarity Join" (2017):

* Each shingle's posting list is split into blocks of equal set size, each sorted by the position
  of the shingle. The first entry that fails the position filter prunes the rest of its block.
* Highly similar sets are grouped into a family, whose intersections are derived from those of its pivot.

Document pairs are never materialized. Exact duplicates collapse into one set, and comparing two families
emits only which of their components are connected and how many links each member has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    arrays_zip,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    signum,
    size,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from triptych.llm.arrays import (
    columns_to_numpy,
    sizes_to_indices,
    offsets_to_row_indices,
    run_offsets,
)
from triptych.llm.batches import (
    BATCH_BYTES,
    limit_arrow_batch_size,
    rebatch_by_key,
    sanitize_text,
)
from triptych.llm.components import connected_components
from triptych.llm.expressions import text_digest
from triptych.llm.parcels import HOP_BITS, choose_bucket_bits, materialize_and_free
from triptych.llm.set_families import (
    FAMILY_SCHEMA,
    LINK_SCHEMA,
    iter_families,
    build_families,
    summarise_links,
)
from triptych.llm.shingle_sets import build_shingle_sets
from triptych.operators.skew import join_dimension
from triptych.sources.storage import create_empty_df, materialize

SHINGLE_WORDS = 5
PERCENT = 80
FAMILY_MEMBERS = 1024
SLICE_ENTRIES = 128

# A set with more shared shingles than this counts as several members towards the family size limit.
_MEMBER_SHINGLES = 1024


def probe_tiles(entries: pa.RecordBatch) -> pa.RecordBatch:
    """Return the family pairs that pass the position filter. Entries must be sorted by tile, size and position."""
    tiles, sides, family_ids, sizes, max_match_sizes = columns_to_numpy(
        entries, "tile", "side", "family_id", "size", "reach"
    )
    tile_offsets = run_offsets(tiles)
    block_offsets = run_offsets(tiles, sizes)
    entry_block = offsets_to_row_indices(block_offsets)
    first_block = np.repeat(entry_block[tile_offsets[:-1]], np.diff(tile_offsets))

    # Each entry probes the blocks in its tile whose set size exceeds neither its own size nor its max match size.
    probe_idx, local_idx = sizes_to_indices(entry_block - first_block + 1)
    block_idx = first_block[probe_idx] + local_idx
    in_range = sizes[block_offsets[block_idx]] <= max_match_sizes[probe_idx]
    probe_idx = probe_idx[in_range]
    block_idx = block_idx[in_range]

    # Max match sizes descend within a block, so one binary search finds the first entry that cannot match the probe.
    stride = max(max_match_sizes.max(), sizes.max()) + 1
    cutoffs = np.searchsorted(
        entry_block * stride - max_match_sizes,
        block_idx * stride - sizes[probe_idx],
        side="right",
    )
    hit_idx, local_idx = sizes_to_indices(
        np.minimum(cutoffs, probe_idx) - block_offsets[block_idx]
    )
    probe_idx = probe_idx[hit_idx]
    match_idx = block_offsets[block_idx][hit_idx] + local_idx
    is_valid_pair = sides[probe_idx] == -sides[match_idx]
    pair_ids = (
        family_ids[probe_idx[is_valid_pair]],
        family_ids[match_idx[is_valid_pair]],
    )
    return pa.record_batch(
        {"left_id": np.minimum(*pair_ids), "right_id": np.maximum(*pair_ids)}
    )


def _build_families(
    shingle_sets: DataFrame, percent: int, family_members: int
) -> tuple[DataFrame, DataFrame]:
    """Build families from the sets that have the same minimum shingle hash (their ``anchor``).

    Anchors with too many sets for one family are salted into several groups. Returns the families and these
    skewed anchors.
    """
    linkable_sets = (
        shingle_sets.where(size("shared") > 0)
        .drop("digest")
        .withColumn("anchor", array_min("shared"))
    )
    num_salts = ceil(F.sum(ceil(size("shared") / _MEMBER_SHINGLES)) / family_members)
    skewed_anchors = materialize(
        linkable_sets.groupBy("anchor").agg(num_salts.alias("salts")).where("salts > 1")
    )
    salted_key = xxhash64("anchor", pmod(xxhash64("set_id"), col("salts")))
    salted_sets = (
        join_dimension(linkable_sets, skewed_anchors, "anchor", "left")
        .withColumn("group", salted_key)
        .repartition("group")
    )

    def build_partition_families(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            build_families(batch, percent) for batch in rebatch_by_key(batches, "group")
        )

    families = salted_sets.sortWithinPartitions("group", "set_id").mapInArrow(
        build_partition_families, from_arrow_schema(FAMILY_SCHEMA)
    )
    return materialize(families), skewed_anchors


def _candidates(families: DataFrame, slice_entries: int) -> DataFrame:
    """Generate the candidate pairs of families that may contain a link. Pairs with the same ``hub`` may be omitted.

    Long posting lists are split into slices. Each pair of slices forms a tile, whose entries have side 1 or -1.
    Each slice also forms a tile on its own, with side 0. Entries of the list's most frequent hub are assigned to
    slices with negative ids, which are never paired with each other.
    """
    entry_cols = [
        col(f"entries.{name}").alias(name) for name in ("shingle", "size", "reach")
    ]
    entries = families.select("family_id", "hub", inline(arrays_zip(*entry_cols)))
    hub_counts = entries.groupBy("shingle", "hub").agg(
        count("*").alias("entries"), count("hub").alias("joined")
    )
    list_stats = hub_counts.groupBy("shingle").agg(
        F.max(struct("joined", "hub"))["hub"].alias("commonest"),
        ceil(F.max("joined") / slice_entries).alias("hub_slices"),
        ceil((F.sum("entries") - F.max("joined")) / slice_entries).alias("slices"),
        F.sum("entries").alias("length"),
    )
    entries_with_stats = join_dimension(
        entries, list_stats.where("length > 1 AND slices > 0"), "shingle"
    )

    in_top_hub = col("hub") == col("commonest")
    family_hash = xxhash64("family_id")
    other_slice = col("other")
    own_slice = when(in_top_hub, -1 - pmod(family_hash, col("hub_slices"))).otherwise(
        pmod(family_hash, col("slices"))
    )
    other_slices = sequence(
        when(in_top_hub, 0).otherwise(-col("hub_slices")), col("slices") - 1
    )
    tiled_entries = entries_with_stats.withColumn(
        "other", explode(other_slices)
    ).select(
        xxhash64(
            "shingle", least(own_slice, other_slice), greatest(own_slice, other_slice)
        ).alias("tile"),
        signum(own_slice - other_slice).cast("int").alias("side"),
        *("family_id", "size", "reach"),
    )
    sorted_entries = tiled_entries.repartition("tile").sortWithinPartitions(
        "tile", "size", desc("reach")
    )
    pairs = sorted_entries.mapInArrow(
        lambda batches: map(probe_tiles, rebatch_by_key(batches, "tile")),
        "left_id long, right_id long",
    )
    return pairs.distinct()


def _links(
    families: DataFrame, pairs: DataFrame, percent: int, count_links: bool
) -> DataFrame:
    """Compare the members of each family pair, then aggregate and materialize the `summarise_links` output."""
    for side in ("left", "right"):
        pairs = join_dimension(
            pairs,
            families.select("family_id", "family").toDF(f"{side}_id", side),
            f"{side}_id",
        )

    def compare_families(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            family_pairs = zip(
                iter_families(batch["left"]), iter_families(batch["right"])
            )
            rows = np.concatenate(
                [
                    summarise_links(left, right, percent, count_links)
                    for left, right in family_pairs
                ]
            )
            yield pa.record_batch(list(rows.T.copy()), ["set_id", "root", "links"])

    summaries = pairs.select("left", "right").mapInArrow(compare_families, LINK_SCHEMA)
    return materialize(
        summaries.groupBy("set_id", "root").agg(F.sum("links").alias("links"))
    )


def _assign_hubs(
    families: DataFrame, skewed_anchors: DataFrame, percent: int, slice_entries: int
) -> DataFrame:
    """Assign the families of skewed anchors a ``hub``: a family they are known to be connected to.

    Each internally connected family is compared with the largest such family of its anchor. Those largest families
    are then compared with each other.
    """
    is_connected = array_min("family.roots") == array_max("family.roots")
    connected_families = families.where(is_connected).select(
        "family_id", "anchor", size("family.ids").alias("members")
    )
    skewed_families = join_dimension(
        connected_families, skewed_anchors, "anchor", "left_semi"
    )
    anchor_hubs = skewed_families.groupBy("anchor").agg(
        F.max(struct("members", "family_id"))["family_id"].alias("hub")
    )
    pairs = materialize(
        join_dimension(skewed_families, anchor_hubs, "anchor")
        .where("family_id <> hub")
        .select("family_id", "hub")
    )
    links = _links(
        families, pairs.toDF("left_id", "right_id"), percent, count_links=False
    )
    join_keys = {
        "set_id": greatest("family_id", "hub"),
        "root": least("family_id", "hub"),
    }
    linked_families = (
        pairs.withColumns(join_keys)
        .join(links, list(join_keys), "left_semi")
        .select("family_id", "hub")
    )
    hub_families = pairs.select(col("hub").alias("family_id"), "hub").distinct()
    hubs = materialize(linked_families.union(hub_families))
    if hub_families.count() < 2:
        return hubs
    hub_links = _links(
        families,
        _candidates(families.join(hub_families, "family_id"), slice_entries),
        percent,
        False,
    )
    hub_components = connected_components(hub_links.drop("links").toDF("a", "b")).toDF(
        "hub", "first"
    )
    return materialize(
        join_dimension(hubs, hub_components, "hub", "left").select(
            "family_id", coalesce("first", "hub").alias("hub")
        )
    )


def jaccard_components(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    percent: int = PERCENT,
    *,
    count_links: bool = True,
    block_bytes: int = BATCH_BYTES,
    hop_bits: int = HOP_BITS,
    family_members: int = FAMILY_MEMBERS,
    slice_entries: int = SLICE_ENTRIES,
) -> DataFrame:
    """Cluster near-duplicates, returning ``n_shingles``, ``component_id`` and ``n_links`` for each ``doc_id``.

    A document's shingle set holds its distinct sequences of ``width`` words, after splitting on ASCII whitespace and
    lowercasing A to Z. A shorter text forms a single shingle. Two documents are linked if their intersection is at
    least ``percent`` percent of their union. ``n_links`` is the number of other documents linked to this one, and
    ``component_id`` is the smallest id in its connected component, including its own.

    Counting links requires comparing every pair of families in a near-duplicate cluster. With ``count_links=False``
    that column is omitted and families already known to be connected are not compared, so the cost of a very large
    cluster is linear in its size. The components are the same either way.

    A text that is null or has no words has an empty set and no links. Rows with a null id are dropped. Rows with
    the same id are treated as one document, using the text with the greatest SHA-256 if they differ. Other columns
    are ignored. The remaining keyword arguments bound per-task memory and never affect the result.
    """
    if width < 1 or not 0 < percent <= 100:
        raise ValueError(
            "a shingle needs a word, and the similarity must be from 1 to 100 percent"
        )
    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select(
        col("doc_id").cast("long"),
        text_digest().alias("digest"),
        sanitize_text().alias("text"),
    )
    texts = texts.where(col("doc_id").isNotNull())
    doc_digests = materialize(
        texts.groupBy("doc_id").agg(F.max("digest").alias("digest"))
    )
    shingle_sets = materialize_and_free(
        build_shingle_sets(
            texts,
            doc_digests,
            width,
            percent,
            choose_bucket_bits(docs, block_bytes),
            hop_bits,
        )
    )
    families, skewed_anchors = _build_families(shingle_sets, percent, family_members)
    if count_links or skewed_anchors.isEmpty():
        hubs = create_empty_df(docs.sparkSession, "family_id long, hub long")
    else:
        hubs = _assign_hubs(families, skewed_anchors, percent, slice_entries)
    candidate_pairs = _candidates(
        families.join(hubs, "family_id", "left"), slice_entries
    )
    cross_family_links = _links(families, candidate_pairs, percent, count_links)
    components = connected_components(
        cross_family_links.where("set_id <> root")
        .select("set_id", "root")
        .union(hubs)
        .toDF("a", "b")
    )

    intra_family_links = families.select(
        inline(arrays_zip("family.ids", "family.roots", "family.links"))
    ).toDF(*cross_family_links.columns)
    link_counts = intra_family_links.union(cross_family_links.where("set_id = root"))
    links_per_set = link_counts.groupBy("set_id").agg(
        F.min("root").alias("node"), F.sum("links").alias("links")
    )
    clustered_sets = shingle_sets.join(
        join_dimension(links_per_set, components, "node", "left"), "set_id", "left"
    )
    has_words = col("size") > 0
    n_links = when(has_words, col("copies") - 1 + coalesce("links", lit(0))).otherwise(
        0
    )
    return join_dimension(doc_digests, clustered_sets, "digest").select(
        "doc_id",
        col("size").alias("n_shingles"),
        when(has_words, coalesce("component", "node", "set_id"))
        .otherwise(col("doc_id"))
        .alias("component_id"),
        *([n_links.alias("n_links")] if count_links else []),
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = SHINGLE_WORDS, percent: int = PERCENT
) -> DataFrame:
    """Keep one row, with all its columns, for the smallest ``doc_id`` in each `jaccard_components` cluster."""
    canonical_docs = jaccard_components(docs, width, percent, count_links=False).where(
        "doc_id = component_id"
    )
    canonical_rows = docs.select(
        col("doc_id").cast("long"), struct("*").alias("row")
    ).join(canonical_docs, "doc_id", "left_semi")
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(text_digest("row.text").desc())
    )
    return (
        canonical_rows.withColumn("place", row_number)
        .where(col("place") == 1)
        .select("row.*")
    )
