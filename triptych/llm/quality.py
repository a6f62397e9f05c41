"""A quality classifier: kernel ridge regression over text statistics, calibrated to a probability.

Random Fourier features map the standardised statistics to vectors whose inner products approximate
a Gaussian kernel. Each partition accumulates the normal equations for its rows, Spark sums the
partial results, and the driver solves one small linear system. Isotonic regression then calibrates
ridge scores to the probability that a document is good. It is fitted on leave-one-out scores, which
have a closed form for ridge regression, so both steps use every labelled row without label leakage.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, avg, col, std, struct

from triptych.llm.batches import append_columns
from triptych.llm.model_files import load_arrays, save_arrays
from triptych.llm.text_statistics import STATISTIC_NAMES, with_statistics
from triptych.sources.storage import materialize

NUM_FEATURES = 512
BANDWIDTH = 2.0
RIDGE_PENALTY = 0.01
QUALITY_THRESHOLD = 0.7
CALIBRATION_STEPS = 1000

_MIN_STDDEV = 0.02
_MAX_Z_SCORE = 6.0
_BATCH_ROWS = 2048


@dataclass(frozen=True)
class FourierFeatures:
    """Maps statistics to random Fourier features, plus a constant feature for the intercept.

    Statistics are clipped to the range seen in training. Otherwise the kernel would decay to zero outside
    it, and a text that is merely longer than all labelled ones would get an arbitrary score.
    """

    mean: np.ndarray
    deviation: np.ndarray
    lowest: np.ndarray
    highest: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(cls, summary: np.ndarray, n_features: int, seed: int) -> FourierFeatures:
        """Sample features for ``n`` statistics, given their means, standard deviations, minima and maxima.

        They approximate ``exp(-d^2 / (2 n BANDWIDTH^2))``, where ``d`` is the distance between standardised statistics.
        """
        (mean, stddev, minimum, maximum), rng = summary, np.random.default_rng(seed)
        frequencies = rng.normal(
            scale=len(mean) ** -0.5 / BANDWIDTH, size=(len(mean), n_features)
        )
        phases = rng.uniform(0, 2 * np.pi, n_features)
        return cls(
            mean, np.maximum(stddev, _MIN_STDDEV), minimum, maximum, frequencies, phases
        )

    def blocks(self, statistics: pa.Array) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield ``(row slice, feature matrix)`` pairs of at most `_BATCH_ROWS` rows each."""
        matrix = (
            statistics.flatten()
            .to_numpy()
            .reshape(-1, len(self.mean))
            .clip(self.lowest, self.highest)
        )
        z_scores = np.clip(
            (matrix - self.mean) / self.deviation, -_MAX_Z_SCORE, _MAX_Z_SCORE
        )
        for start in range(0, len(matrix), _BATCH_ROWS):
            rows = slice(start, start + _BATCH_ROWS)
            cosines = np.sqrt(2 / len(self.phases)) * np.cos(
                z_scores[rows] @ self.frequencies + self.phases
            )
            yield rows, np.column_stack((cosines, np.ones(len(cosines))))


@dataclass(frozen=True)
class QualityModel:
    """Ridge ``weights`` over the features, and a monotonic calibration curve from ridge scores to probabilities."""

    features: FourierFeatures
    weights: np.ndarray
    ridge_scores: np.ndarray
    probabilities: np.ndarray

    def score(self, statistics: pa.Array) -> pa.Array:
        """Return the probability that each text is of good quality."""
        raw_scores = np.zeros(len(statistics))
        for rows, features in self.features.blocks(statistics):
            raw_scores[rows] = features @ self.weights
        return pa.array(
            np.interp(raw_scores.round(9), self.ridge_scores, self.probabilities)
        )


def fit_isotonic(positives: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Fit non-decreasing positive rates to ordered bins with the pool adjacent violators algorithm."""
    pools: list[tuple[float, float, int]] = []
    for n_pos, n_rows in zip(positives.tolist(), counts.tolist()):
        n_bins = 1
        while pools and pools[-1][0] * n_rows >= n_pos * pools[-1][1]:
            n_pos, n_rows, n_bins = (
                curr + prev for curr, prev in zip((n_pos, n_rows, n_bins), pools.pop())
            )
        pools.append((n_pos, n_rows, n_bins))
    return np.repeat(
        [n_pos / n_rows for n_pos, n_rows, _ in pools],
        [n_bins for _, _, n_bins in pools],
    )


def _compute_normal_equations(
    examples: DataFrame, features: FourierFeatures
) -> tuple[np.ndarray, np.ndarray]:
    """Compute ``X^T X`` and ``X^T y``. Partial sums are reduced on the executors, so only one matrix is collected."""
    dim = len(features.phases) + 1

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dim, dim + 1))
        for batch in batches:
            for rows, block in features.blocks(batch["statistics"]):
                total += block.T @ np.column_stack(
                    (block, batch["label"].to_numpy()[rows])
                )
        if total.any():
            yield pa.record_batch({"row": np.arange(dim), "terms": list(total)})

    partial_sums = examples.mapInArrow(sum_partition, "row long, terms array<double>")
    sums_by_row = dict(
        partial_sums.groupBy("row")
        .agg(Summarizer.sum(array_to_vector("terms")))
        .collect()
    )
    equations = np.array([sums_by_row[row].toArray() for row in range(dim)])
    return equations[:, :-1], equations[:, -1]


def _fit_calibration(
    examples: DataFrame,
    features: FourierFeatures,
    weights: np.ndarray,
    gram_inverse: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the calibration curve on the leave-one-out scores of all rows, in bins of width 1 / `CALIBRATION_STEPS`."""

    def score_leave_one_out(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, block in features.blocks(batch["statistics"]):
                labels = batch["label"].to_numpy()[rows]
                leverage = np.sum(block @ gram_inverse * block, axis=1)
                scores = np.clip(
                    (block @ weights - leverage * labels) / (1 - leverage), 0, 1
                )
                yield pa.record_batch(
                    {"step": np.rint(scores * CALIBRATION_STEPS), "label": labels}
                )

    scored = examples.mapInArrow(score_leave_one_out, "step double, label double")
    bins, positives, counts = np.array(
        sorted(scored.groupBy("step").agg(F.sum("label"), F.count("*")).collect())
    ).T
    return bins / CALIBRATION_STEPS, fit_isotonic(positives, counts)


def fit_quality_model(
    train_df: DataFrame,
    label_col: str = "quality",
    n_features: int = NUM_FEATURES,
    penalty: float = RIDGE_PENALTY,
    seed: int = 0,
) -> QualityModel:
    """Train on the ``statistics`` of all rows whose ``label_col`` is 1 (good) or 0 (bad).

    Rows with a null or any other label are ignored, and duplicate rows are not removed. If all labels are
    equal, every text gets that label as its score. With no labels, every text scores 1, so none is rejected.
    """
    valid_df = train_df.filter(col(label_col).isin(0, 1))
    examples = materialize(
        valid_df.select("statistics", col(label_col).cast("double").alias("label"))
    )
    stat_cols = [col("statistics")[i] for i in range(len(STATISTIC_NAMES))]
    summary_exprs = [
        array(*map(agg_fn, stat_cols)) for agg_fn in (avg, std, F.min, F.max)
    ]
    count, *summary = examples.agg(F.count("*"), *summary_exprs).first()
    features = FourierFeatures.draw(
        np.nan_to_num(np.array(summary, float)).round(9), n_features, seed
    )
    if not count:
        return QualityModel(features, np.zeros(n_features + 1), np.zeros(1), np.ones(1))

    gram, xty = _compute_normal_equations(examples, features)
    # Avoid `np.linalg.inv`: its threaded factorisation can deadlock in a process that has forked to start the JVM.
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    gram_inverse = (
        eigenvectors / (np.maximum(eigenvalues, 0) + penalty) @ eigenvectors.T
    )
    weights = gram_inverse @ xty
    return QualityModel(
        features, weights, *_fit_calibration(examples, features, weights, gram_inverse)
    )


def save_model(spark: SparkSession, model: QualityModel, path: str) -> None:
    """Save a model to a new directory, so that later batches of documents are scored consistently."""
    arrays = vars(model.features) | vars(model)
    del arrays["features"]
    save_arrays(spark, arrays, path)


def load_model(spark: SparkSession, path: str) -> QualityModel:
    """Load a model written by `save_model`. It reproduces the original scores exactly."""
    arrays = load_arrays(spark, path)
    features = FourierFeatures(
        *[arrays.pop(field.name) for field in fields(FourierFeatures)]
    )
    return QualityModel(features, **arrays)


def with_quality_score(
    stats_df: DataFrame, model: QualityModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Add ``score`` (0 to 1, computed from ``statistics``) and ``predicted`` (1 if ``score >= threshold``, else 0).

    The score depends only on the text, so identical texts get the same score, and null is treated as
    empty. All rows and other columns are preserved; existing columns with these two names are replaced.
    """

    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(model.score, batches)

    scored = append_columns(
        stats_df, score=arrow_udf(score_batches, "double")("statistics")
    )
    return append_columns(scored, predicted=(col("score") >= threshold).cast("int"))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Keep the rows whose ``text`` scores at least ``threshold``, with all columns unchanged."""
    scored = with_quality_score(
        with_statistics(docs.select(struct("*").alias("row"), "text")), model, threshold
    )
    return scored.filter(col("predicted") == 1).select("row.*")
