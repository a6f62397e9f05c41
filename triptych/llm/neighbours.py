"""Approximate nearest neighbour search by Euclidean distance, using balanced posting lists.

The design follows Chen et al., "SPANN" (2021). Centroids are fitted on a bounded sample and kept in
memory as a graph. Each vector is assigned to its nearest centroid, and boundary vectors are replicated
to centroids that are almost as close. A query probes the lists whose centroid distance is within a ratio
of the nearest centroid's. The required ratio depends on the data, so it is tuned against brute-force search.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    dense_rank,
    exists,
    explode,
    forall,
    lit,
    shiftrightunsigned,
    size,
    xxhash64,
)

from triptych.llm.arrays import (
    columns_to_numpy,
    sizes_to_indices,
    sizes_to_offsets,
    run_offsets,
)
from triptych.llm.batches import broadcast, limit_arrow_batch_size
from triptych.llm.centroid_graph import (
    CentroidGraph,
    fit_balanced_centroids,
    row_blocks,
    squared_distances,
)
from triptych.llm.model_files import load_arrays, save_arrays
from triptych.llm.parcels import materialize_and_free
from triptych.sources.storage import materialize, write_atomically

NUM_NEIGHBOURS = 10
TARGET_RECALL = 0.97
POSTING_LIST_SIZE = 256
REPLICAS = 3
BOUNDARY_RATIO = 1.2
MAX_SAMPLE_VALUES = 1 << 22
NUM_TUNING_QUERIES = 200
BLOCK_ROWS = 1024

_SAMPLES_PER_LIST = 16
_POSTING_BEAM_WIDTH = 8
_HITS_SCHEMA = "query_id long, vec_id long, distance double"


def filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Select ``vec_id`` and ``embedding`` from rows with a non-null id and a finite, non-zero vector without nulls."""
    is_finite = forall(
        "embedding", lambda value: coalesce(F.abs(value) < float("inf"), lit(False))
    )
    is_valid = (
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    return df.filter(is_valid).select(col("vec_id").cast("long"), "embedding")


def _to_padded_matrix(
    vectors: pa.Array, dimension: int, dtype: type | None = np.float64
) -> np.ndarray:
    """Stack vectors as matrix rows, zero-padding shorter ones to ``dimension``."""
    values = vectors.flatten().to_numpy()
    matrix = np.zeros((len(vectors), dimension), dtype or values.dtype)
    matrix[sizes_to_indices(vectors.value_lengths().to_numpy())] = values
    return matrix


def _positions_in_runs(*columns: np.ndarray) -> np.ndarray:
    return sizes_to_indices(np.diff(run_offsets(*columns)))[1]


def _top_k_hits(hits: list[pa.RecordBatch], k: int) -> pa.RecordBatch:
    """Keep the ``k`` nearest distinct hits for each query."""
    sorted_hits = pa.concat_batches(hits).sort_by(
        [(name, "ascending") for name in ("query_id", "distance", "vec_id")]
    )
    distinct_hits = sorted_hits.take(
        run_offsets(*[column.to_numpy() for column in sorted_hits.columns])[:-1]
    )
    return distinct_hits.filter(
        _positions_in_runs(distinct_hits["query_id"].to_numpy()) < k
    )


def _search_block(
    query_ids: np.ndarray,
    queries: np.ndarray,
    vec_ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
) -> pa.RecordBatch:
    """Return the exact top ``k`` hits within one block, as `_HITS_SCHEMA` rows.

    The matrix product is used only to select candidates, with a tolerance for its rounding error.
    """
    is_not_self = query_ids[:, None] != vec_ids
    approx_distances = np.where(
        is_not_self, squared_distances(queries, vectors), np.inf
    )
    tolerance = 1e-12 * (
        np.square(queries).sum(axis=1) + np.square(vectors).sum(axis=1).max()
    )
    cutoffs = (
        np.partition(approx_distances, min(k, len(vec_ids)) - 1, axis=1)[
            :, min(k, len(vec_ids)) - 1
        ]
        + tolerance
    )
    query_idx, vector_idx = np.nonzero(
        is_not_self & ~(approx_distances > cutoffs[:, None])
    )
    distances = np.zeros(len(query_idx))
    for chunk in row_blocks(len(query_idx), queries.shape[1]):
        distances[chunk] = np.sqrt(
            np.cumsum(
                np.square(queries[query_idx[chunk]] - vectors[vector_idx[chunk]]),
                axis=1,
            )[:, -1]
        )
    hits = pa.record_batch(
        {
            "query_id": query_ids[query_idx],
            "vec_id": vec_ids[vector_idx],
            "distance": distances,
        }
    )
    return _top_k_hits([hits], k)


def _merge_top_k(hits: DataFrame, k: int) -> DataFrame:
    """Merge the hits from all tasks. Spark limits each task's hits to ``k`` per query before the shuffle."""
    rank = dense_rank().over(
        Window.partitionBy("query_id").orderBy("distance", "vec_id")
    )
    return (
        hits.select("query_id", rank.alias("rank"), *hits.columns[1:])
        .filter(col("rank") <= k)
        .distinct()
    )


def _packed(batch: pa.RecordBatch, dimension: int, k: int) -> pa.RecordBatch:
    """Pack rows into blocks. The input must be sorted by ``list``, ``content`` and ``vec_id``.

    Ties are broken by the smaller id, so among identical vectors only the first ``k`` can be returned, plus one more
    in case the query itself is among them. Further duplicates go into ``spare`` blocks, which a search can skip.
    """
    batch = batch.take(
        run_offsets(*columns_to_numpy(batch, "list", "content", "vec_id"))[:-1]
    )
    (list_ids, vec_ids), matrix = columns_to_numpy(
        batch, "list", "vec_id"
    ), _to_padded_matrix(batch["embedding"], dimension, None)
    is_redundant = (
        _positions_in_runs(
            list_ids, sizes_to_offsets((matrix[1:] != matrix[:-1]).any(axis=1))
        )
        > k
    )
    order = np.lexsort((is_redundant, list_ids))
    list_ids = list_ids[order]
    is_redundant = is_redundant[order]
    block_offsets = run_offsets(
        list_ids, is_redundant, _positions_in_runs(list_ids, is_redundant) // BLOCK_ROWS
    ).astype(np.int32)
    return pa.record_batch(
        {
            "list": list_ids[block_offsets[:-1]],
            "spare": is_redundant[block_offsets[:-1]],
            "ids": pa.ListArray.from_arrays(block_offsets, vec_ids[order]),
            "values": pa.ListArray.from_arrays(
                block_offsets * dimension, matrix[order].ravel()
            ),
        }
    )


def _build_posting_blocks(
    vectors: DataFrame,
    graph: Broadcast,
    k: int,
    beam_width: int,
    ratio: float,
    min_lists: int,
    max_lists: int,
) -> DataFrame:
    """Assign vectors to posting lists, and pack each list into rows of up to `BLOCK_ROWS` ``ids`` and their ``values``.

    Each vector is assigned to its ``min_lists`` nearest centroids, and to at most ``max_lists`` in total if their
    squared distance is within ``ratio`` times the nearest. Lists are range-partitioned, so even a large number of
    identical vectors is spread across the cluster.
    """
    array_type = vectors.schema["embedding"].dataType.simpleString()

    def assign_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dimension = graph.value.centroids.shape[1]
        for batch in batches:
            for chunk in row_blocks(len(batch), max_lists * dimension):
                list_ids, distances = graph.value.search(
                    _to_padded_matrix(batch["embedding"][chunk], dimension), beam_width
                )
                rank = np.arange(list_ids.shape[1])
                is_assigned = (rank < min_lists) | (rank < max_lists) & (
                    distances <= ratio * distances[:, :1]
                )
                offsets = pa.array(
                    sizes_to_offsets(is_assigned.sum(axis=1)), pa.int32()
                )
                yield batch[chunk].append_column(
                    "lists", pa.ListArray.from_arrays(offsets, list_ids[is_assigned])
                )

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_packed(batch, graph.value.centroids.shape[1], k) for batch in batches)

    # Range partitioning reads its input twice, so materialize it to avoid repeating the graph search.
    assignments = materialize(
        vectors.mapInArrow(
            assign_lists, f"vec_id long, embedding {array_type}, lists array<long>"
        )
    )
    postings = assignments.select(
        explode("lists").alias("list"),
        xxhash64("embedding").alias("content"),
        *vectors.columns,
    )
    sort_keys = ["list", "content", "vec_id"]
    sorted_postings = postings.repartitionByRange(*sort_keys).sortWithinPartitions(
        sort_keys
    )
    return sorted_postings.mapInArrow(
        pack_blocks, f"list long, spare boolean, ids array<long>, values {array_type}"
    )


def _tune_search_params(
    vectors: DataFrame,
    graph: Broadcast,
    query_ids: np.ndarray,
    queries: np.ndarray,
    k: int,
    target_recall: float,
) -> tuple[int, float, float]:
    """Find the smallest beam width and ratio at which the queries reach the target recall against brute force."""

    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vec_ids = batch["vec_id"].to_numpy()
            hits = _search_block(
                query_ids,
                queries,
                vec_ids,
                _to_padded_matrix(batch["embedding"], queries.shape[1]),
                k,
            )
            order = np.argsort(vec_ids)
            row_idx = order[
                np.searchsorted(vec_ids, hits["vec_id"].to_numpy(), sorter=order)
            ]
            yield hits.append_column(
                "embedding",
                batch["embedding"].take(row_idx).cast(pa.list_(pa.float64())),
            )

    ground_truth = _merge_top_k(
        vectors.mapInArrow(
            brute_force_search, f"{_HITS_SCHEMA}, embedding array<double>"
        ),
        k,
    ).toArrow()
    if not len(ground_truth):
        return k + 1, 1.0, 1.0
    neighbour_lists, distances = graph.value.search(
        _to_padded_matrix(ground_truth["embedding"].combine_chunks(), queries.shape[1]),
        _POSTING_BEAM_WIDTH,
    )
    neighbour_lists = np.where(
        distances <= BOUNDARY_RATIO * distances[:, :1],
        neighbour_lists,
        neighbour_lists[:, :1],
    )[:, :REPLICAS]
    order = np.argsort(query_ids)
    query_idx = order[
        np.searchsorted(query_ids, ground_truth["query_id"].to_numpy(), sorter=order)
    ]

    beam_width = k + 1
    while True:
        beam_width *= 2
        list_ids, distances = graph.value.search(queries, beam_width)
        ratios = np.divide(
            distances,
            distances[:, :1],
            np.full_like(distances, np.inf),
            where=distances[:, :1] > 0,
        )
        ratios[:, : k + 1] = 1
        ratio_by_list = np.full((len(queries), len(graph.value.centroids)), np.inf)
        np.put_along_axis(ratio_by_list, list_ids, ratios, axis=1)
        required_ratios = ratio_by_list[query_idx[:, None], neighbour_lists].min(axis=1)
        ratio = np.quantile(required_ratios, target_recall, method="higher")
        if np.isfinite(ratio) or beam_width >= len(graph.value.centroids):
            ratio = min(ratio, ratios[np.isfinite(ratios)].max())
            return beam_width, float(ratio), float(np.mean(required_ratios <= ratio))


@dataclass(frozen=True)
class VectorIndex:
    """Posting lists, their centroid graph, and the search parameters that achieved ``tuned_recall`` at ``k``."""

    postings: DataFrame
    graph: Broadcast
    k: int
    beam: int
    ratio: float
    tuned_recall: float


def build_index(
    df: DataFrame,
    k: int = NUM_NEIGHBOURS,
    target_recall: float = TARGET_RECALL,
    list_size: int = POSTING_LIST_SIZE,
    sample_values: int = MAX_SAMPLE_VALUES,
) -> VectorIndex:
    """Index the vectors that pass `filter_valid_vectors`, zero-padding shorter ones.

    Centroids are fitted on the vectors with the smallest id hashes, up to ``sample_values`` elements in total. This
    also bounds the size of the broadcast graph: lists grow beyond ``list_size`` if the sample is too small to support
    more centroids. Search parameters are tuned by running the first `NUM_TUNING_QUERIES` sampled vectors as
    brute-force queries against all rows.
    """
    spark = df.sparkSession
    limit_arrow_batch_size(spark)
    vectors = filter_valid_vectors(df)
    num_vectors, dimension = vectors.agg(
        count("*"), coalesce(F.max(size("embedding")), lit(1))
    ).first()
    sample_size = max(sample_values // dimension, 1)
    # Filter before the limit so that each task does not have to return a full sample of its own.
    uniform_hash = shiftrightunsigned(xxhash64("vec_id"), 11) / 2.0**53
    sample_table = (
        vectors.filter(uniform_hash * num_vectors <= 2 * sample_size + 100)
        .orderBy(uniform_hash, "embedding")
        .limit(sample_size)
        .toArrow()
    )
    sample = _to_padded_matrix(sample_table["embedding"].combine_chunks(), dimension)

    num_lists = max(min(num_vectors // list_size, len(sample) // _SAMPLES_PER_LIST), 1)
    graph = broadcast(
        spark,
        CentroidGraph.connect(
            fit_balanced_centroids(sample, num_lists)
            if num_vectors
            else np.zeros((1, 1))
        ),
    )
    postings = materialize_and_free(
        _build_posting_blocks(
            vectors, graph, k, _POSTING_BEAM_WIDTH, BOUNDARY_RATIO, 1, REPLICAS
        )
    )
    tuning_queries = (
        sample_table["vec_id"].to_numpy()[:NUM_TUNING_QUERIES],
        sample[:NUM_TUNING_QUERIES],
    )
    return VectorIndex(
        postings,
        graph,
        k,
        *_tune_search_params(vectors, graph, *tuning_queries, k, target_recall),
    )


def save_index(index: VectorIndex, path: str) -> None:
    """Atomically write the posting lists, centroid graph and tuned search parameters to a new directory."""
    spark = index.postings.sparkSession
    search_params = {
        "k": index.k,
        "beam": index.beam,
        "ratio": index.ratio,
        "tuned_recall": index.tuned_recall,
    }

    def write_index(output_dir: str) -> None:
        index.postings.write.parquet(f"{output_dir}/postings")
        save_arrays(
            spark, vars(index.graph.value) | search_params, f"{output_dir}/graph"
        )

    write_atomically(spark, path, write_index)


def load_index(spark: SparkSession, path: str) -> VectorIndex:
    """Load an index written by `save_index`. Only the graph is collected; the posting lists are read lazily."""
    limit_arrow_batch_size(spark)
    arrays = load_arrays(spark, f"{path}/graph")
    graph = broadcast(
        spark, CentroidGraph(arrays["centroids"], arrays["edges"].astype(np.int64))
    )
    search_params = (
        int(arrays["k"]),
        int(arrays["beam"]),
        float(arrays["ratio"]),
        float(arrays["tuned_recall"]),
    )
    return VectorIndex(spark.read.parquet(f"{path}/postings"), graph, *search_params)


def search(index: VectorIndex, queries: DataFrame) -> DataFrame:
    """Return approximate nearest neighbours for each query that passes `filter_valid_vectors`, excluding its own id.

    Each row has ``query_id``, a 1-based ``rank``, ``vec_id`` and the exact ``distance`` in double precision. Ties are
    broken by the smaller id. Each query returns ``index.k`` rows, or all candidates if there are fewer. Duplicate rows
    count once, while different vectors with the same id count separately. A query with more dimensions than the index
    returns no rows. Other columns are ignored.
    """
    k = index.k
    dimension = index.graph.value.centroids.shape[1]
    valid_queries = filter_valid_vectors(queries).filter(size("embedding") <= dimension)
    probes = _build_posting_blocks(
        valid_queries, index.graph, k, index.beam, index.ratio, k + 1, index.beam
    ).drop("spare")

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hits = []
            for row in zip(
                batch["query_ids"], batch["queries"], batch["ids"], batch["values"]
            ):
                query_ids, query_vectors, vec_ids, vectors = (
                    cell.values.to_numpy() for cell in row
                )
                query_vectors, vectors = (
                    flat.reshape(-1, dimension).astype(np.float64)
                    for flat in (query_vectors, vectors)
                )
                hits.append(
                    _search_block(query_ids, query_vectors, vec_ids, vectors, k)
                )
            yield _top_k_hits(hits, k)

    # Force a sort-merge join: the planner counts each query once, not once per list, so it underestimates a broadcast.
    query_blocks = probes.toDF("list", "query_ids", "queries").hint("merge")
    block_pairs = query_blocks.join(index.postings.filter(~col("spare")), "list")
    return _merge_top_k(block_pairs.mapInArrow(search_partition, _HITS_SCHEMA), k)
