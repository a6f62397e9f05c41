"""Jobs that refresh a season store's predictions table using a clustering model that is fitted once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from triptych.jobs.season_store import SeasonStore
from triptych.jobs.season_tables import SeasonTables
from triptych.operators import clustering
from triptych.operators.clustering import STANDARD_FEATURES, ClusteringModel
from triptych.sources.storage import materialize

STORE_TABLES = ("player_totals", "pair_chemistry")


def load_model(spark: SparkSession, model_root: str) -> ClusteringModel:
    """Load the cluster centres saved under ``model_root`` by `fit_predictions` or the clustering job."""
    centres = sorted(SeasonTables(spark, model_root).read("cluster_centres").collect())
    return ClusteringModel(
        STANDARD_FEATURES,
        [[row[f"centre_{name}"] for name in STANDARD_FEATURES] for row in centres],
    )


def fit_predictions(
    spark: SparkSession,
    store_root: str,
    model_root: str,
    *,
    clusters: int = clustering.NUM_CLUSTERS,
    seed: int = clustering.SEED,
) -> DataFrame:
    """Cluster all players in a season store, save the model, and write the store's predictions table.

    An existing model is reused, so an interrupted run is safe to retry.
    """
    model_tables = SeasonTables(spark, model_root)
    if not model_tables.has("cluster_centres"):
        totals_df = materialize(
            _open_recovered_store(spark, store_root)
            .read("player_totals")
            .select(STANDARD_FEATURES)
        )
        model_tables.write(
            "cluster_centres",
            clustering.fit_clustering(totals_df, clusters=clusters, seed=seed).describe(
                totals_df
            ),
        )
    return refresh_predictions(spark, store_root, model_root)


def refresh_predictions(
    spark: SparkSession, store_root: str, model_root: str
) -> DataFrame:
    """Refresh a season store's predictions table using a saved model, without refitting it.

    The table is written atomically as the revision for the store's version, so the refresh is idempotent and
    safe to interrupt. The request jobs read the latest revision when the store is their table root.
    """
    store = _open_recovered_store(spark, store_root)
    model = load_model(spark, model_root)
    totals_df = store.read("player_totals").select(STANDARD_FEATURES)
    predictions_df = clustering.fill_cold_start_by_cluster(
        totals_df, store.read("pair_chemistry"), model
    )
    return SeasonTables(spark, store_root).revise(
        "predictions", predictions_df, store.version()
    )


def _open_recovered_store(spark: SparkSession, store_root: str) -> SeasonStore:
    store = SeasonStore(spark, store_root)
    if missing_tables := set(STORE_TABLES) - set(store.tables):
        raise ValueError(
            f"the store {store_root} was started without {', '.join(sorted(missing_tables))}"
        )
    if {table.latest_version() for table in store.tables.values()} != {store.version()}:
        raise ValueError(f"finish the interrupted change of {store_root} first")
    return store
