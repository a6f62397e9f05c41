"""Player clustering and cold-start imputation for players with few matches."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    desc,
    expr,
    greatest,
    inline,
    lit,
    row_number,
    struct,
    transform,
    try_divide,
    when,
)

from triptych.functions.numbers import coalesce_zero, population_stddev, divide_or_zero
from triptych.operators.chemistry import PAIR_KEY, symmetrize_pairs
from triptych.operators.formation import ROLES
from triptych.operators.metrics import PLACEHOLDER_PLAYER_ID
from triptych.operators.skew import ROWS_PER_TASK, join_dimension
from triptych.session import run_concurrently
from triptych.sources.storage import cached, materialize

STYLE_FEATURES = [
    "matches",
    "fouls",
    "own_goals",
    "pass_accuracy",
    "shot_effectiveness",
    "rating",
]
STYLE_SCORE_COLUMNS = [f"z_{name}" for name in STYLE_FEATURES]
# The standard clustering uses unscaled features and includes the player id as a feature.
STANDARD_FEATURES = [
    "matches",
    "player_id",
    "fouls",
    "own_goals",
    "pass_accuracy",
    "shot_effectiveness",
    "rating",
]
NUM_CLUSTERS = 5
SEED = 1
MIN_ESTABLISHED_MATCHES = 5

_MAX_ATTEMPTS = 10
_DISTANCES_SCHEMA = "array<struct<squared_distance: double, cluster: int>>"


@dataclass(frozen=True)
class ClusteringModel:
    """Fitted k-means centroids, with coordinates in the same order as ``features``."""

    features: Sequence[str]
    centres: Sequence[Sequence[float]]

    def nearest(self) -> Column:
        """Return a struct with the ``squared_distance`` to the nearest centroid and its ``cluster`` index."""
        candidates = []
        for cluster, centroid in enumerate(self.centres):
            distance_sql = " + ".join(
                f"pow(`{name}` - {value!r}D, 2)"
                for name, value in zip(self.features, centroid)
            )
            candidates.append(f"struct({distance_sql}, {cluster})")
        return array_min(
            expr(f"array({', '.join(candidates)})").cast(_DISTANCES_SCHEMA)
        )

    def assign(self, points: DataFrame) -> DataFrame:
        """Add a ``cluster`` column with the index of each point's nearest centroid."""
        return points.withColumn("cluster", self.nearest()["cluster"])

    def centre(self, feature: str) -> Column:
        """Return the centroid's value of ``feature`` for each row's ``cluster``."""
        coordinates = [
            centroid[self.features.index(feature)] for centroid in self.centres
        ]
        return lit(coordinates).cast("array<double>")[col("cluster")]

    def describe(self, points: DataFrame) -> DataFrame:
        """Return the size, sum of squared errors and centroid of each cluster."""
        return (
            points.select(inline(array(self.nearest())))
            .groupBy("cluster")
            .agg(
                count("*").alias("players"),
                F.sum("squared_distance").alias("squared_error"),
            )
            .withColumns(
                {f"centre_{name}": self.centre(name) for name in self.features}
            )
        )


def _choose_num_partitions(num_points: int) -> int:
    """Use few partitions for small inputs, as each iteration is a separate job, and at most a million rows in each."""
    return max(
        min(math.ceil(num_points / 10_000), 64), math.ceil(num_points / ROWS_PER_TASK)
    )


def fit_clusterings(
    points: DataFrame,
    features: Sequence[str],
    k_values: Sequence[int],
    seed: int = SEED,
) -> list[ClusteringModel]:
    """Fit one k-means model per value in ``k_values``, running concurrently on the same cached input.

    Clusters are never empty. A model has fewer than k clusters only if there are fewer than k distinct points.
    """
    num_partitions = _choose_num_partitions(points.count())
    if num_partitions == 0:
        return [ClusteringModel(features, []) for _ in k_values]
    # Initial centroids are sampled by position, so fix partitioning and row order to make a seed reproducible.
    partitioned = points.repartition(num_partitions, "player_id").sortWithinPartitions(
        "player_id"
    )
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    vectors = assembler.transform(partitioned).select("features")

    def fit_kmeans(k: int) -> ClusteringModel:
        for attempt in range(_MAX_ATTEMPTS):
            model = KMeans(k=k, seed=seed + attempt, initSteps=2 + attempt).fit(vectors)
            clusters = zip(model.clusterCenters(), model.summary.clusterSizes)
            centroids = [centroid.tolist() for centroid, size in clusters if size > 0]
            if len(centroids) == k or len(centroids) == vectors.distinct().count():
                return ClusteringModel(features, centroids)
        raise RuntimeError(
            f"k-means left one of {k} clusters empty in {_MAX_ATTEMPTS} attempts"
        )

    with cached(vectors):
        return run_concurrently(
            points.sparkSession, [partial(fit_kmeans, k) for k in k_values]
        )


def fit_clustering(
    points: DataFrame,
    features: Sequence[str] = STANDARD_FEATURES,
    clusters: int = NUM_CLUSTERS,
    seed: int = SEED,
) -> ClusteringModel:
    """Fit a single k-means model; see `fit_clusterings`."""
    return fit_clusterings(points, features, [clusters], seed)[0]


def compute_style_scores(totals: DataFrame) -> DataFrame:
    """Compute z-scores of season statistics, excluding the placeholder player. Constant features score 0."""
    players = materialize(totals.filter(col("player_id") != PLACEHOLDER_PLAYER_ID))
    feature_stats = players.agg(
        *[array(avg(name), population_stddev(name)) for name in STYLE_FEATURES]
    ).first()
    z_scores = [
        ((col(name) - mean) / stddev if stddev else lit(0.0)).alias(f"z_{name}")
        for name, (mean, stddev) in zip(STYLE_FEATURES, feature_stats)
    ]
    return players.select("player_id", *z_scores)


def cluster_by_style(
    totals: DataFrame, clusters: int = NUM_CLUSTERS, seed: int = SEED
) -> DataFrame:
    """Cluster players on the z-scores from `compute_style_scores`, so that no feature dominates by scale."""
    scores = compute_style_scores(totals)
    return fit_clustering(scores, STYLE_SCORE_COLUMNS, clusters, seed).assign(scores)


def assign_clusters_per_k(
    points: DataFrame, features: Sequence[str], k_values: Sequence[int]
) -> DataFrame:
    """Assign each point a ``cluster`` for every ``k``, skipping any ``k`` above the number of distinct points."""
    models = zip(k_values, fit_clusterings(points, features, k_values))
    labels = [
        struct(lit(k), model.nearest()["cluster"])
        for k, model in models
        if len(model.centres) == k
    ]
    return points.select(
        "*", inline(array(*labels).cast("array<struct<k: int, cluster: int>>"))
    )


def compare_cluster_counts(
    assignments: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compute squared error and silhouette for each ``k`` from `assign_clusters_per_k`, and flag the best ``k``.

    A point's mean squared distance to the members of a cluster equals its squared distance to the centroid
    plus the cluster's variance, so the exact silhouette can be computed without pairwise distances.
    """
    cluster_stats = assignments.groupBy("k", "cluster").agg(
        count("*").alias("size"),
        expr(" + ".join(f"var_pop(`{name}`)" for name in features)).alias("variance"),
        *[avg(name).alias(name) for name in features],
    )
    # Safe to broadcast: one row per k holding its k clusters, regardless of the number of points.
    stats_by_k = broadcast(
        cluster_stats.groupBy("k").agg(collect_list(struct("*")).alias("clusters"))
    )

    def mean_squared_distance(cluster: Column) -> Column:
        return sum(
            ((col(name) - cluster[name]) ** 2 for name in features), cluster["variance"]
        )

    own_cluster = col("own")
    other_clusters = F.filter(
        "clusters", lambda cluster: cluster["cluster"] != col("cluster")
    )
    distances = (
        assignments.join(stats_by_k, "k")
        .withColumn(
            "own",
            F.filter("clusters", lambda cluster: cluster["cluster"] == col("cluster"))[
                0
            ],
        )
        .select(
            "k",
            "own.variance",
            try_divide(
                mean_squared_distance(own_cluster) * own_cluster["size"],
                own_cluster["size"] - 1,
            ).alias("within"),
            array_min(transform(other_clusters, mean_squared_distance)).alias(
                "between"
            ),
        )
    )
    silhouette = divide_or_zero(
        col("between") - col("within"), greatest("between", "within")
    )
    scores = distances.groupBy("k").agg(
        count("*").alias("players"),
        F.sum("variance").alias("squared_error"),
        avg(silhouette).alias("silhouette"),
    )
    # The unpartitioned window is safe because there is only one row per k.
    return scores.withColumn(
        "chosen", row_number().over(Window.orderBy(desc("silhouette"), "k")) == 1
    )


def fill_cold_start(
    players: DataFrame,
    pairs: DataFrame,
    group_column: str,
    min_matches: int = MIN_ESTABLISHED_MATCHES,
) -> DataFrame:
    """Set each player's ``rating`` and ``chemistry``, imputing them from the peer group for cold-start players.

    ``players`` must contain season totals, ``group_column`` and the group's ``group_rating``. Players with
    fewer than ``min_matches`` get the group rating, and their chemistry is averaged over group members only.
    The original rating is preserved as ``own_rating``.
    """
    is_cold_start = col("matches") < min_matches
    symmetric_pairs = symmetrize_pairs(pairs.select(*PAIR_KEY, "coef"))
    overall_means = symmetric_pairs.groupBy("player_id").agg(
        avg("coef").alias("overall")
    )
    # Filter first: only the few pairs of cold-start players need the partner's group.
    cold_start_pairs = join_dimension(
        symmetric_pairs,
        players.filter(is_cold_start).select("player_id", group_column),
        "player_id",
    )
    partners = players.select(col("player_id").alias("partner_id"), group_column)
    peer_pairs = join_dimension(
        cold_start_pairs, partners, ["partner_id", group_column], "left_semi"
    )
    means = overall_means.join(
        peer_pairs.groupBy("player_id").agg(avg("coef").alias("with_peers")),
        "player_id",
        "left",
    )
    imputed_columns = {
        "own_rating": col("rating"),
        "cold_start": is_cold_start,
        "rating": when(is_cold_start, col("group_rating")).otherwise(col("rating")),
        "chemistry": coalesce_zero(
            when(is_cold_start, col("with_peers")).otherwise(col("overall"))
        ),
    }
    return (
        players.join(means, "player_id", "left")
        .withColumns(imputed_columns)
        .drop("group_rating", "overall", "with_peers")
    )


def fill_cold_start_by_cluster(
    totals: DataFrame, pairs: DataFrame, model: ClusteringModel
) -> DataFrame:
    """Apply `fill_cold_start` by cluster, using the centroid's rating as the group rating."""
    members = model.assign(totals).withColumn("group_rating", model.centre("rating"))
    return fill_cold_start(members, pairs, "cluster")


def fill_cold_start_by_role(
    totals: DataFrame, pairs: DataFrame, players: DataFrame
) -> DataFrame:
    """Apply `fill_cold_start` by role, using the role's mean rating. The result does not depend on a seed."""
    peer_group = when(col("player_role").isin(*ROLES), col("player_role")).otherwise(
        "other"
    )
    members = materialize(
        totals.filter(col("player_id") != PLACEHOLDER_PLAYER_ID)
        .join(players, "player_id", "left")
        .select("player_id", peer_group.alias("peer_group"), "matches", "rating")
    )
    # Safe to broadcast: one row for each of the four roles, plus one for "other".
    group_ratings = broadcast(
        members.groupBy("peer_group").agg(avg("rating").alias("group_rating"))
    )
    return fill_cold_start(
        members.join(group_ratings, "peer_group"), pairs, "peer_group"
    )
