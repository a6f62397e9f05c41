"""Naive Python reference implementations for results that cannot be expressed in SQL."""

from __future__ import annotations

import json
import math
from collections import Counter
from collections.abc import Iterable, Sequence
from datetime import date

import numpy as np


def round5(value: float) -> float:
    return math.floor(value * 1e5 + 0.5 + 1e-6) / 1e5


def running_ratings(performances: Iterable[float], rating: float = 0.5) -> list[float]:
    return [
        rating := round5((rating + performance) / 2) for performance in performances
    ]


def run_pagerank_iteration(
    edges: set[tuple[str, str]], ranks: dict[str, float]
) -> dict[str, float]:
    """Run one PageRank iteration. Source nodes missing from ``ranks`` default to rank 1."""
    out_degree = Counter(src for src, _ in edges)
    contributions = {node: 0.0 for edge in edges for node in edge}
    for src, dst in edges:
        contributions[dst] += ranks.get(src, 1) / out_degree[src]
    return {node: round5(0.15 + 0.85 * total) for node, total in contributions.items()}


def solve_exact_pagerank(edges: set[tuple[str, str]]) -> dict[str, float]:
    """Compute exact PageRank by solving the linear system."""
    nodes = sorted({node for edge in edges for node in edge})
    out_degree = Counter(src for src, _ in edges)
    matrix = np.identity(len(nodes))
    for src, dst in edges:
        matrix[nodes.index(dst), nodes.index(src)] -= 0.85 / out_degree[src]
    return dict(zip(nodes, np.linalg.solve(matrix, np.full(len(nodes), 0.15))))


def is_near_quantile(estimate: float, values: Sequence[float], quantile: float) -> bool:
    """Return whether the estimate is one of the values and within 1% rank error of the quantile."""
    num_lt = sum(value < estimate for value in values)
    num_le = sum(value <= estimate for value in values)
    return (
        num_lt < num_le
        and num_lt / len(values) <= quantile + 0.01
        and num_le / len(values) >= quantile - 0.01
    )


def squared_distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    return ((points[:, None, :] - other_points[None, :, :]) ** 2).sum(axis=2)


def cluster_means(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )


def squared_error(points: np.ndarray, labels: np.ndarray) -> float:
    clusters = [points[labels == label] for label in np.unique(labels)]
    return sum(((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters)


def nearest_centroid_fraction(points: np.ndarray, labels: np.ndarray) -> float:
    return (
        squared_distances(points, cluster_means(points, labels)).argmin(axis=1)
        == labels
    ).mean()


def best_kmeans_inertia(points: np.ndarray, k: int, num_runs: int = 10) -> float:
    """Return the lowest inertia over several k-means runs, each initialized with k-means++ and run to convergence."""
    rng, inertias = np.random.default_rng(0), []
    for _ in range(num_runs):
        centroids = rng.choice(points, 1)
        while len(centroids) < k:
            weights = squared_distances(points, centroids).min(axis=1)
            centroids = np.vstack(
                [centroids, rng.choice(points, 1, p=weights / weights.sum())]
            )
        prev_labels = None
        labels = squared_distances(points, centroids).argmin(axis=1)
        while not np.array_equal(prev_labels, labels):
            prev_labels = labels
            labels = squared_distances(points, cluster_means(points, labels)).argmin(
                axis=1
            )
        inertias.append(squared_error(points, labels))
    return min(inertias)


def silhouette(points: np.ndarray, labels: np.ndarray) -> float:
    """Return the mean silhouette score, computed from all pairwise squared Euclidean distances."""
    scores = []
    for distances, label in zip(squared_distances(points, points), labels):
        num_peers = (labels == label).sum() - 1
        intra_dist = distances[labels == label].sum() / max(num_peers, 1)
        inter_dist = min(
            distances[labels == other_label].mean()
            for other_label in set(labels) - {label}
        )
        scores.append(
            (inter_dist - intra_dist) / max(inter_dist, intra_dist)
            if num_peers
            else 0.0
        )
    return float(np.mean(scores))


def squared_age(birth_date: date) -> float:
    return ((date(2022, 6, 1) - birth_date).days / 365) ** 2


def fit_age_regression(
    players: Sequence[dict], ratings: dict[int, float], penalty: float
) -> tuple[float, float]:
    """Return the slope and intercept of an elastic net regression of rating on squared age."""
    training_players = [
        p for p in players if p["birth_date"] and p["player_id"] in ratings
    ]
    x, y = np.array(
        [
            (squared_age(p["birth_date"]), ratings[p["player_id"]])
            for p in training_players
        ]
    ).T
    correlation = np.corrcoef(x, y)[0, 1]
    soft_thresholded = np.sign(correlation) * max(
        abs(correlation) * y.std() - 0.8 * penalty, 0
    )
    slope = soft_thresholded / ((1 + 0.2 * penalty / y.std()) * x.std())
    return float(slope), float(y.mean() - slope * x.mean())


def expected_prediction(
    body: str, players: Sequence[dict], form_rows: Sequence[dict]
) -> dict:
    """Compute the expected response to a well-formed prediction request from the rows of a predictions table.

    Only the fields that apply to the response's status are included.
    """
    request = json.loads(
        "".join(char for char in body if char not in "\t\r\n").replace(",}", "}")
    )
    lineups = []
    for team in (request["team1"], request["team2"]):
        names = (
            [name for slot, name in team.items() if slot != "name" and name]
            if isinstance(team, dict)
            else []
        )
        lineups.append(
            [p for name in names for p in players if p["player_name"] == name]
        )
    role_counts = [Counter(p["player_role"] for p in lineup) for lineup in lineups]
    if not all(
        n["GK"] == 1 and n["DF"] >= 3 and n["MD"] >= 2 and n["FW"] >= 1
        for n in role_counts
    ):
        return {"status": "invalid_team"}

    slope, intercept = fit_age_regression(
        players, {row["player_id"]: row["rating"] for row in form_rows}, penalty=0.3
    )
    unused_chemistry = {row["player_id"]: row["chemistry"] for row in form_rows}
    response = {"status": "ok"}
    for team_number, lineup in enumerate(lineups, start=1):
        birth_dates = {
            p["player_id"]: p["birth_date"]
            for p in lineup
            if p["birth_date"] and p["player_id"] in unused_chemistry
        }
        ratings = {
            player_id: intercept + slope * squared_age(birth_date)
            for player_id, birth_date in birth_dates.items()
        }
        response[f"players{team_number}"] = len(ratings)
        response[f"strength{team_number}"] = (
            sum(
                unused_chemistry.pop(player_id) * rating
                for player_id, rating in ratings.items()
            )
            / 11
        )
        if any(rating < 0.2 for rating in ratings.values()):
            response["status"] = "retired_players"
    if response["status"] == "ok":
        win_chance = 50 + 50 * (response["strength1"] - response["strength2"])
        response |= {"chance1": int(win_chance), "chance2": int(100 - win_chance)}
    return response
