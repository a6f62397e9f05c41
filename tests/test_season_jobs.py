"""End-to-end tests for the football jobs, from ingestion to responses, including failure recovery."""

from __future__ import annotations

from pathlib import Path
from statistics import fmean

import numpy as np
import pytest

from tests import by_hand, odd_tables
from tests.building import create_df, read_part_files, write_text, read_output_json
from tests.comparing import (
    assert_matches_sql,
    assert_predictions,
    assert_rows_equal,
    run_sql,
)
from tests.failing import stop_before_writing
from triptych.jobs import answers, predictions, season
from triptych.jobs.refresh import merge_feed, store_archive
from triptych.jobs.run_book import run_book
from triptych.jobs.season_tables import SeasonTables
from triptych.operators.chemistry import pair_chemistry
from triptych.plans import (
    archive,
    feed_sql,
    models,
    players_sql,
    requests,
    requests_sql,
)
from triptych.sources.csv_files import write_csv
from triptych.sources.tables import get_table_path

_LOOKUP_COLUMNS = [
    "request_id",
    "route",
    "status",
    "player_id",
    "pass_accuracy",
    "match_id",
]
_LOOKUP_SQL = (
    f"SELECT {', '.join(_LOOKUP_COLUMNS)} FROM ({requests_sql.STREAM_LOOKUP_REQUESTS})"
)


@pytest.fixture(scope="module")
def tables(spark, odd_data) -> SeasonTables:
    """Output tables of all batch jobs run on the edge-case archive, plus the players and teams tables."""
    season_tables = archive.run_clustering_job(spark, odd_data)
    for name in ("players", "teams"):
        write_csv(
            create_df(spark, odd_tables.TABLES[name], name), season_tables.path(name)
        )
    return season_tables


@pytest.mark.parametrize("data", ["sample_data", "odd_data"])
def test_cold_start_players_use_cluster_averages(spark, request, data):
    data_dir = request.getfixturevalue(data)
    prediction_rows = models.player_clustering_job(spark, data_dir).collect()
    assert_rows_equal(
        [row[:7] for row in prediction_rows],
        run_sql(players_sql.PLAYER_TOTALS, data_dir),
    )
    assert {row.cold_start for row in prediction_rows} == {True, False}

    cluster_by_player = {row.player_id: row.cluster for row in prediction_rows}
    points = np.array([row[:7] for row in prediction_rows])
    clusters = np.array(list(cluster_by_player.values()))
    assert (
        set(clusters) == set(range(5))
        and by_hand.nearest_centroid_fraction(points, clusters) >= 0.9
    )

    pair_coefs = {player_id: {} for player_id in cluster_by_player}
    for player_a, player_b, *_, coef in run_sql(players_sql.PAIR_CHEMISTRY, data_dir):
        pair_coefs[player_a][player_b] = pair_coefs[player_b][player_a] = coef
    for row in prediction_rows:
        is_cold_start, partner_coefs = row.matches < 5, pair_coefs[row.player_id]
        coefs = [
            coef
            for partner_id, coef in partner_coefs.items()
            if not is_cold_start or cluster_by_player[partner_id] == row.cluster
        ]
        cluster_rating = fmean(
            peer.own_rating for peer in prediction_rows if peer.cluster == row.cluster
        )
        assert row.cold_start == is_cold_start
        assert row.chemistry == pytest.approx(fmean(coefs or [0]))
        assert row.rating == (
            pytest.approx(cluster_rating, abs=0.02) if is_cold_start else row.own_rating
        )


def test_win_predictions_match_stored_predictions_table(spark, odd_data, tables):
    assert_predictions(
        requests.win_prediction_requests(spark, odd_data),
        tables.read("predictions"),
        range(1, 10),
    )


def test_model_metrics_match_regression_on_stored_ratings(spark, odd_data, tables):
    ratings = dict(tables.read("predictions").select("player_id", "rating").collect())
    rated_players = [
        player for player in odd_tables.PLAYERS if player["player_id"] in ratings
    ]
    birth_dates = {
        player["player_id"]: player["birth_date"]
        for player in rated_players
        if player["birth_date"]
    }
    expected = []
    for name, penalty in {"penalized": 0.3, "plain": 0}.items():
        slope, intercept = by_hand.fit_age_regression(
            odd_tables.PLAYERS, ratings, penalty
        )
        residuals = [
            ratings[player_id] - intercept - slope * by_hand.squared_age(birth_date)
            for player_id, birth_date in birth_dates.items()
        ]
        expected.append(
            (
                name,
                len(birth_dates),
                slope,
                intercept,
                fmean(residual**2 for residual in residuals) ** 0.5,
            )
        )
    assert_rows_equal(models.rating_model_quality(spark, odd_data).drop("r2"), expected)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (requests.answer_requests, _LOOKUP_SQL),
        (requests.feed_to_answers, feed_sql.with_feed_source(_LOOKUP_SQL)),
    ],
    ids=["archive", "feed"],
)
def test_each_request_is_routed_and_answered_once(spark, sample_data, query, statement):
    answers_df = query(spark, sample_data)
    assert_matches_sql(
        answers_df.filter("route <> 'predict'").select(_LOOKUP_COLUMNS),
        statement,
        sample_data,
    )
    validation_sql = f"SELECT DISTINCT request_id, request_valid AS accepted FROM ({requests_sql.LINEUP_VALIDATION})"
    assert_matches_sql(
        answers_df.filter("route = 'predict'").select("request_id", "accepted"),
        validation_sql,
        sample_data,
    )
    assert all(
        (row.response is not None) == (row.status == "ok")
        for row in answers_df.collect()
    )


def test_each_request_file_gets_a_response_or_error_status(spark, tmp_path, tables):
    files = {
        f"100% request+{index}.json": [body]
        for index, body in enumerate(odd_tables.REQUESTS)
    }
    files |= {"empty.json": [], "_mine.json": odd_tables.REQUESTS[:1]}
    request_paths = [
        write_text(tmp_path / "requests" / name, lines) for name, lines in files.items()
    ]
    answers.answer_requests(
        spark, f"{tmp_path}/requests", tables.root, f"{tmp_path}/out"
    )

    responses = read_output_json(tmp_path / "out/responses")
    unanswered = read_output_json(tmp_path / "out/unanswered")
    assert sorted(line["request_id"] for line in responses + unanswered) == sorted(
        request_paths
    )
    first_keys = {(line["route"], next(iter(line["response"]))) for line in responses}
    assert first_keys == {("predict", "team1"), ("player", "name"), ("match", "date")}
    statuses = {line["status"] for line in unanswered}
    assert statuses == {
        "invalid_input",
        "invalid_team",
        "player_not_found",
        "invalid_match",
    }
    (model,) = read_output_json(tmp_path / "out/rating_model")
    assert model["rmse"] > 0 and model["r2"] >= 0


def test_jobs_fail_if_output_exists(spark, tmp_path, tables):
    for job in (season.compute_metrics, season.cluster_players):
        with pytest.raises(FileExistsError):
            job(spark, tables.root, tables.root)
    with pytest.raises(FileExistsError):
        answers.answer_requests(spark, "unread", tables.root, str(tmp_path))


def test_jobs_support_csv_intermediate_tables(spark, odd_data, tmp_path, tables):
    root = archive.run_ingest(spark, odd_data).root
    season.compute_metrics(spark, root, root, csv=True, single_file=True)
    season.cluster_players(spark, root, root, csv=True)
    (lines,) = read_part_files(f"{root}/final_ratings")
    assert lines[0] == "player_id,match_id,team_id,rating"
    assert_rows_equal(
        SeasonTables(spark, root, csv=True).read("predictions"),
        tables.read("predictions"),
    )

    request_path = write_text(tmp_path / "in.json", odd_tables.REQUESTS[:1])
    answers_df = answers.answer_requests(
        spark,
        request_path,
        root,
        f"{root}/out",
        players_path=tables.path("players"),
        routes=["predict"],
        csv=True,
    )
    assert_rows_equal(answers_df.select("request_id", "status"), [(request_path, "ok")])


def test_metrics_job_supports_carry_over_and_corrected_formulas(
    spark, odd_data, tmp_path, tables
):
    carry_over_tables = SeasonTables(spark, f"{tmp_path}/carried")
    corrected_tables = SeasonTables(spark, f"{tmp_path}/corrected")
    season.compute_metrics(spark, tables.root, carry_over_tables.root, carry_over=True)
    season.compute_metrics(spark, tables.root, corrected_tables.root, corrected=True)
    assert_matches_sql(
        pair_chemistry(carry_over_tables.read("match_chemistry")),
        players_sql.CARRIED_PAIR_CHEMISTRY,
        odd_data,
    )
    columns = ["match_id", "player_id", "team_id", "performance"]
    expected_sql = (
        f"SELECT {', '.join(columns)} FROM ({players_sql.CORRECTED_MATCH_METRICS})"
    )
    assert_matches_sql(
        corrected_tables.read("player_metrics").select(columns), expected_sql, odd_data
    )


def test_run_book_resumes_from_incomplete_stage(spark, odd_data, tmp_path):
    input_paths = [
        get_table_path(odd_data, name)
        for name in ("feed_lines", "request_files", "players", "teams")
    ]
    written_part_files: set[Path] = set()
    for output in ("minutes/batch=0", "final_ratings", "predictions", "replies"):
        with stop_before_writing(output):
            run_book(spark, *input_paths, str(tmp_path))
        written_part_files |= set(tmp_path.rglob("part-*"))
    answers_df = run_book(spark, *input_paths, str(tmp_path))

    assert {
        part_file
        for part_file in tmp_path.rglob("part-*")
        if "replies" not in part_file.parts
    } == written_part_files
    lookups_df = answers_df.filter("route <> 'predict'").select(_LOOKUP_COLUMNS)
    assert_matches_sql(lookups_df, feed_sql.with_feed_source(_LOOKUP_SQL), odd_data)
    predictions_df = SeasonTables(spark, str(tmp_path)).read("predictions")
    assert_predictions(
        answers_df.filter("route = 'predict'"), predictions_df, range(1, 10)
    )
    with pytest.raises(FileExistsError):
        run_book(spark, *input_paths, str(tmp_path))


def test_refreshed_predictions_reuse_archive_centroids(spark, sample_data):
    refreshed_rows = models.predictions_refresh(spark, sample_data).collect()
    centroids = np.array(
        [
            row[-7:]
            for row in sorted(models.cluster_centres(spark, sample_data).collect())
        ]
    )
    archive_totals = {
        row[0]: row for row in run_sql(players_sql.PLAYER_TOTALS, sample_data)
    }
    assert_rows_equal(
        [row[:7] for row in refreshed_rows],
        run_sql(
            feed_sql.with_archive_and_feed_sources(players_sql.PLAYER_TOTALS),
            sample_data,
        ),
    )

    def find_nearest_cluster(totals: tuple) -> int:
        return (
            np.square(centroids - [totals[1], totals[0], *totals[2:7]])
            .sum(axis=1)
            .argmin()
        )

    cluster_by_player = {row.player_id: row.cluster for row in refreshed_rows}
    coefs_by_player = {row.player_id: [] for row in refreshed_rows}
    for player_a, player_b, *_, coef in run_sql(
        feed_sql.with_archive_and_feed_sources(players_sql.PAIR_CHEMISTRY), sample_data
    ):
        for player_id in (player_a, player_b):
            coefs_by_player[player_id].append(
                (coef, cluster_by_player[player_a] == cluster_by_player[player_b])
            )
    for row in refreshed_rows:
        assert row.cluster == find_nearest_cluster(row) and row[-7:] == pytest.approx(
            centroids[row.cluster]
        )
        assert row.old_cluster == (
            find_nearest_cluster(archive_totals[row.player_id])
            if row.player_id in archive_totals
            else None
        )
        assert row.rating == (row.centre_rating if row.matches < 5 else row.own_rating)
        included_coefs = [
            coef
            for coef, same_cluster in coefs_by_player[row.player_id]
            if same_cluster or row.matches >= 5
        ]
        assert row.chemistry == pytest.approx(fmean(included_coefs or [0]))


def test_prediction_refresh_is_atomic_and_idempotent(spark, odd_data, tmp_path):
    root = f"{tmp_path}/store"
    model_root = f"{tmp_path}/model"
    feed_path = get_table_path(odd_data, "feed_lines")
    store_archive(spark, odd_data, root, tables=predictions.STORE_TABLES)
    archive_predictions = predictions.fit_predictions(spark, root, model_root).collect()
    model_files = set(Path(model_root).rglob("*"))
    with stop_before_writing("pair_chemistry/changes/1"):
        merge_feed(spark, feed_path, root)
    with pytest.raises(ValueError, match="interrupted change"):
        predictions.refresh_predictions(spark, root, model_root)
    merge_feed(spark, feed_path, root)
    with stop_before_writing("predictions/2"):
        predictions.refresh_predictions(spark, root, model_root)
    assert_rows_equal(
        SeasonTables(spark, root).read("predictions"), archive_predictions
    )

    first_run_df, second_run_df = (
        predictions.refresh_predictions(spark, root, model_root) for _ in range(2)
    )
    assert first_run_df.inputFiles() == second_run_df.inputFiles() and sorted(
        first_run_df.collect()
    ) != sorted(archive_predictions)
    assert set(Path(model_root).rglob("*")) == model_files
    request_path = get_table_path(odd_data, "request_files")
    players_path = get_table_path(odd_data, "players")
    answers_df = answers.answer_requests(
        spark,
        request_path,
        root,
        f"{root}/out",
        players_path=players_path,
        routes=["predict"],
    )
    assert_predictions(
        answers_df.filter("route = 'predict'"), first_run_df, range(1, 10)
    )
