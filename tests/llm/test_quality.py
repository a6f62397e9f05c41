"""Tests for the quality classifier: components against closed-form results, and accuracy on held-out labels."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, when

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_df,
    create_docs_df,
    stored,
    with_conflicting_columns,
)
from triptych.llm import quality, queries
from triptych.llm.quality import (
    RIDGE_PENALTY,
    FourierFeatures,
    filter_by_quality,
    fit_quality_model,
    fit_isotonic,
    with_quality_score,
)
from triptych.llm.tables import load
from triptych.llm.text_statistics import (
    STATISTIC_NAMES,
    compute_statistics,
    with_statistics,
)

LABELLED_SCHEMA = "text string, quality int"


def compute_features(feature_map, matrix):
    return np.concatenate(
        [block for _, block in feature_map.blocks(pa.array(list(matrix)))]
    )


def test_statistics_match_hand_computed_values():
    stats = dict(
        zip(
            STATISTIC_NAMES,
            compute_statistics(pa.array(["other text", "Go go 42!\nGo go 42!", ""]))[1],
        )
    )
    assert np.expm1([stats[name] for name in STATISTIC_NAMES[:3]]) == pytest.approx(
        [6, 14 / 6, 3]
    )
    expected_ratios = {
        "letters": 6 / 19,
        "capitals": 2 / 19,
        "digits": 4 / 19,
        "exclamations": 2 / 19,
        "symbols": 0,
    }
    expected_ratios |= {
        "repeated_words": 4 / 6,
        "commonest_word": 3 / 6,
        "repeated_triples": 1 / 4,
        "repeated_lines": 1 / 2,
    }
    assert {name: stats[name] ** 2 for name in expected_ratios} == pytest.approx(
        expected_ratios
    )


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(1).normal(size=(30, 4))
    summary = np.repeat([[0], [1], [-9], [9]], 4, axis=1)
    cosines = compute_features(FourierFeatures.draw(summary, 20_000, 0), points)[:, :-1]
    kernel = np.exp(
        -np.square(points[:, None] - points).sum(axis=2)
        / (2 * 4 * quality.BANDWIDTH**2)
    )
    assert np.abs(cosines @ cosines.T - kernel).max() < 0.04


@given(
    st.lists(st.tuples(st.integers(0, 5), st.integers(1, 5)), min_size=1, max_size=12)
)
def test_isotonic_regression_matches_max_min_formula(groups):
    positives, negatives = np.array(groups).T
    totals = positives + negatives
    n_groups = len(groups)
    expected = [
        max(
            min(
                positives[low:high].sum() / totals[low:high].sum()
                for high in range(n + 1, n_groups + 1)
            )
            for low in range(n + 1)
        )
        for n in range(n_groups)
    ]
    assert fit_isotonic(positives, totals) == pytest.approx(expected)


def test_distributed_fit_matches_ridge_solution_and_learns_nonlinear_boundary(spark):
    points = np.zeros((1500, len(STATISTIC_NAMES)))
    points[:, :2] = np.random.default_rng(2).normal(size=(1500, 2))
    labels = (np.square(points).sum(axis=1) < 1.4).astype(int)
    train_df = create_df(
        spark,
        list(zip(points[:1000], labels[:1000])),
        "statistics array<double>, quality long",
    )
    model = fit_quality_model(train_df.repartition(5), n_features=128)
    features = compute_features(model.features, points[:1000])
    gradient = (
        features.T @ (features @ model.weights - labels[:1000])
        + RIDGE_PENALTY * model.weights
    )
    assert np.abs(gradient).max() < 1e-6
    assert (
        np.mean(
            (model.score(pa.array(list(points[1000:]))).to_numpy() >= 0.5)
            == labels[1000:]
        )
        > 0.9
    )


def test_model_save_load_round_trip_preserves_scores(spark, tmp_path):
    points = np.random.default_rng(3).normal(size=(300, len(STATISTIC_NAMES)))
    train_df = create_df(
        spark,
        [(point, int(point[0] > 0)) for point in points],
        "statistics array<double>, quality long",
    )
    model = fit_quality_model(train_df, n_features=32)
    path = str(tmp_path / "model")
    statistics = pa.array(list(points))
    quality.save_model(spark, model, path)
    scores = quality.load_model(spark, path).score(statistics)
    assert scores == model.score(statistics) and len(scores.unique()) > 2


def test_scores_edge_case_rows_and_preserves_columns(spark):
    # Synthetic high-quality and deliberately corrupted texts.
    examples = [
        (f"This is plain sentence {n}, with a few words.", 1) for n in range(20)
    ]
    examples += [(f"BUY!! NOW!! $$$ {n} ###", 0) for n in range(20)] + [
        (None, 0),
        ("x", None),
        ("y", 7),
    ]
    model = fit_quality_model(
        with_statistics(create_df(spark, examples, LABELLED_SCHEMA)), n_features=64
    )
    texts = [examples[0][0], examples[0][0], examples[20][0], *EDGE_CASE_TEXTS]
    docs_df = with_conflicting_columns(
        create_docs_df(spark, texts), "score", "predicted", "statistics", "row"
    )
    scored_rows = with_quality_score(with_statistics(docs_df), model).collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
        for row in scored_rows
    )
    assert [row.predicted for row in scored_rows[:3]] == [1, 1, 0] and scored_rows[
        3
    ].score == scored_rows[4].score
    accepted_rows = [
        row
        for row, scored_row in zip(docs_df.collect(), scored_rows)
        if scored_row.predicted
    ]
    assert filter_by_quality(docs_df, model).collect() == accepted_rows
    assert filter_by_quality(create_docs_df(spark, []), model).collect() == []


@pytest.mark.parametrize(
    ("examples", "score"), [([], 1), ([("a", 0)], 0), ([("a", 1), ("b c", 1)], 1)]
)
def test_empty_or_single_class_training_data(spark, examples, score):
    model = fit_quality_model(
        with_statistics(create_df(spark, examples, LABELLED_SCHEMA)), n_features=8
    )
    assert (
        with_quality_score(with_statistics(create_docs_df(spark, ["any text"])), model)
        .first()
        .score
        == score
    )


def test_accepts_high_quality_text_longer_than_any_training_example(spark, sample_data):
    labelled_df = load(spark, sample_data, "documents").join(
        queries.training_labels(spark, sample_data), "doc_id"
    )
    long_text = "\n".join(
        row.text for row in labelled_df.filter("quality = 1").collect()
    )
    assert (
        filter_by_quality(
            create_docs_df(spark, [long_text]),
            fit_quality_model(with_statistics(labelled_df)),
        ).count()
        == 1
    )


def test_predicts_held_out_labels_without_leakage(spark, sample_data, tmp_path):
    flipped_quality = when(queries.is_held_out(), 1 - col("quality")).otherwise(
        col("quality")
    )
    load(spark, sample_data, "labels").withColumn(
        "quality", flipped_quality
    ).write.parquet(f"{tmp_path}/labels.parquet")
    load(spark, sample_data, "documents").write.parquet(f"{tmp_path}/documents.parquet")
    scores, flipped_scores = (
        sorted(queries.quality_scores(spark, str(data_dir)).collect())
        for data_dir in (sample_data, tmp_path)
    )

    assert [row.score for row in flipped_scores] == pytest.approx(
        [row.score for row in scores], abs=1e-4
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in scores
    )
    labels = dict(stored(sample_data, "labels", "doc_id", "quality"))
    held_out_rows = [row for row in scores if row.held_out and row.doc_id in labels]
    assert (
        np.mean([row.predicted == labels[row.doc_id] for row in held_out_rows]) > 0.95
    )
