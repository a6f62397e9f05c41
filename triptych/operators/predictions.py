"""Answer prediction requests by computing each side's win probability from two lists of player names.

A name matches every player with that name. Player metrics are pre-aggregated by name before the join
with the requests, so a common, frequently requested name does not cause join fan-out.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_max,
    array_min,
    col,
    count,
    count_if,
    explode_outer,
    expr,
    inline,
    lit,
    size,
    struct,
    when,
)

from triptych.functions.numbers import exact, coalesce_zero
from triptych.functions.strict_json import to_json_with_nulls
from triptych.operators.age_model import RETIREMENT_THRESHOLD, AgeModel
from triptych.operators.formation import TEAM_SIZE, is_valid_formation
from triptych.operators.requests import CLUB_KEY, OK, filter_by_route
from triptych.operators.sheets import DRAW_WINNER_ID
from triptych.operators.skew import join_dimension

SIDES = (1, 2)
ROLE_COLUMNS = {
    "GK": "keepers",
    "DF": "defenders",
    "MD": "midfielders",
    "FW": "forwards",
}
INVALID_TEAM = "invalid_team"
RETIRED_PLAYERS = "retired_players"

_PLAYER_COUNT_COLUMNS = ["resolved", *ROLE_COLUMNS.values()]


def _explode_lineup_names(routed_requests: DataFrame) -> DataFrame:
    """Return one row per listed player name, or a single row with a null name if a request lists none.

    ``first_listing`` flags the first occurrence of a name within a request, with side 1 ordered before side 2.
    """

    def side_entries_sql(side: int) -> str:
        player_slots_sql = f"map_filter(team{side}, (slot, name) -> slot <> '{CLUB_KEY}' AND name IS NOT NULL)"
        entry_sql = f"struct({side} AS side, e.key AS slot, e.value AS player_name)"
        return f"transform(coalesce(map_entries({player_slots_sql}), array()), e -> {entry_sql})"

    return (
        filter_by_route(routed_requests, "predict")
        .selectExpr(
            "request_id", f"{' || '.join(map(side_entries_sql, SIDES))} AS entries"
        )
        .selectExpr("*", "entries.player_name AS names")
        .selectExpr(
            "request_id", "names", "posexplode_outer(entries) AS (position, entry)"
        )
        .selectExpr(
            "request_id",
            "entry.*",
            "array_position(names, entry.player_name) = position + 1 AS first_listing",
        )
    )


def resolve_lineups(routed_requests: DataFrame, players: DataFrame) -> DataFrame:
    """Join each listed name to every player with exactly that name. Unmatched names are dropped."""
    # Force a sort-merge join. Spark estimates the exploded names from the compressed requests and would broadcast them.
    player_lookup = players.select("player_name", "player_id", "player_role").hint(
        "merge"
    )
    resolved = join_dimension(
        _explode_lineup_names(routed_requests), player_lookup, "player_name"
    )
    return resolved.select("request_id", "side", "slot", "player_id", "player_role")


def audit_names(routed_requests: DataFrame, players: DataFrame) -> DataFrame:
    """Return requested names that match zero or multiple ``players``, with their listing and request counts."""
    request_counts = (
        _explode_lineup_names(routed_requests)
        .dropna(subset="player_name")
        .groupBy("player_name")
        .agg(count("*").alias("listings"), count_if("first_listing").alias("requests"))
    )
    player_counts = players.groupBy("player_name").agg(count("*").alias("players"))
    return (
        request_counts.join(player_counts, "player_name", "left")
        .fillna(0, "players")
        .filter(col("players") != 1)
    )


def _player_count_aggregates() -> list[Column]:
    role_counts = [
        count_if(col("player_role") == role).alias(name)
        for role, name in ROLE_COLUMNS.items()
    ]
    return [count("*").alias("resolved"), *role_counts]


def _sum_by_side(
    routed_requests: DataFrame,
    metrics_by_name: DataFrame,
    once_per_request: Sequence[str] = (),
) -> DataFrame:
    """Sum per-name metrics into ``side1`` and ``side2`` structs for each request, and validate both formations.

    Player counts include every occurrence of a name. Columns in ``once_per_request`` include only the first.
    """

    def side_totals(side: int) -> Column:
        side_filter = f"side = {side}"
        filters = dict.fromkeys(_PLAYER_COUNT_COLUMNS, side_filter) | dict.fromkeys(
            once_per_request, f"{side_filter} AND first_listing"
        )
        sum_exprs = [
            f"coalesce(sum({name}) FILTER (WHERE {condition}), 0) AS {name}"
            for name, condition in filters.items()
        ]
        return expr(f"struct({', '.join(sum_exprs)})").alias(f"side{side}")

    def is_side_valid(side: int) -> Column:
        return is_valid_formation(
            {role: col(f"side{side}.{name}") for role, name in ROLE_COLUMNS.items()}
        )

    return (
        join_dimension(
            _explode_lineup_names(routed_requests),
            metrics_by_name,
            "player_name",
            "left",
        )
        .groupBy("request_id")
        .agg(*map(side_totals, SIDES))
        .withColumns(
            {
                f"side{side}": col(f"side{side}").withField(
                    "side_valid", is_side_valid(side)
                )
                for side in SIDES
            }
        )
        .withColumn("request_valid", col("side1.side_valid") & col("side2.side_valid"))
    )


def validate_lineups(routed_requests: DataFrame, players: DataFrame) -> DataFrame:
    """Return the player counts and formation validity for both sides of every prediction request."""
    request_totals = _sum_by_side(
        routed_requests, players.groupBy("player_name").agg(*_player_count_aggregates())
    )
    sides = request_totals.selectExpr(
        "request_id", "stack(2, 1, side1, 2, side2) AS (side, totals)", "request_valid"
    )
    return sides.select("request_id", "side", "totals.*", "request_valid")


def rate_lineups(
    routed_requests: DataFrame,
    players: DataFrame,
    form: DataFrame,
    models: Mapping[str, AgeModel],
) -> DataFrame:
    """Rate both sides of every prediction request with each model.

    A player is included if they have a ``chemistry`` in ``form`` and a non-null predicted rating. A side's
    strength is the sum of chemistry * rating divided by eleven, regardless of how many players are included.
    Each output row has ``valid`` and, for each side, ``players``, ``strength`` and ``retired``.
    """
    aggregates = {}
    for model_index, model in enumerate(models.values()):
        rating = when(col("chemistry").isNotNull(), model.predict())
        aggregates[f"players_{model_index}"] = count(rating)
        aggregates[f"points_{model_index}"] = F.sum(exact(col("chemistry") * rating))
        aggregates[f"retired_{model_index}"] = count_if(rating < RETIREMENT_THRESHOLD)
    metrics_by_name = (
        players.join(form.select("player_id", "chemistry"), "player_id", "left")
        .groupBy("player_name")
        .agg(
            *_player_count_aggregates(),
            *[aggregate.alias(name) for name, aggregate in aggregates.items()],
        )
    )

    def model_struct(model_index: int, name: str) -> Column:
        fields = []
        for side in SIDES:
            fields += [
                f"side{side}.players_{model_index} AS players{side}",
                f"double(side{side}.points_{model_index}) / {TEAM_SIZE} AS strength{side}",
                f"side{side}.retired_{model_index} AS retired{side}",
            ]
        return struct(lit(name).alias("model"), *map(expr, fields))

    model_rows = inline(
        array(
            *[
                model_struct(model_index, name)
                for model_index, name in enumerate(models)
            ]
        )
    )
    request_totals = _sum_by_side(
        routed_requests, metrics_by_name, once_per_request=list(aggregates)
    )
    return request_totals.select(
        "request_id", col("request_valid").alias("valid"), model_rows
    )


def get_team_strengths(rated_lineups: DataFrame) -> DataFrame:
    """Unpivot the valid requests from `rate_lineups` to one row per model and side."""
    stack_sql = (
        "stack(2, 1, players1, strength1, retired1, 2, players2, strength2, retired2)"
    )
    unpivoted = rated_lineups.filter("valid").selectExpr(
        "request_id", "model", f"{stack_sql} AS (side, players, strength, retired)"
    )
    return unpivoted.select(
        "request_id", "side", "model", "players", "strength", "retired"
    )


def _first_side_win_chance() -> Column:
    return 50 + 50 * (col("strength1") - col("strength2"))


def with_win_chances(rated_lineups: DataFrame) -> DataFrame:
    """Add a ``status`` to the `rate_lineups` output and, if it is ok, both win percentages truncated toward zero."""
    has_retired = col("retired1") + col("retired2") > 0
    status = (
        when(~col("valid"), INVALID_TEAM)
        .when(has_retired, RETIRED_PLAYERS)
        .otherwise(OK)
    )
    chance = when(col("status") == OK, _first_side_win_chance())
    return rated_lineups.withColumn("status", status).withColumns(
        {
            "chance1": chance.try_cast("bigint"),
            "chance2": (100 - chance).try_cast("bigint"),
        }
    )


def answer_prediction_requests(
    routed_requests: DataFrame, players: DataFrame, form: DataFrame, model: AgeModel
) -> DataFrame:
    """Answer every prediction request using one model, adding a JSON ``response`` where the status is ok."""
    chances = with_win_chances(
        rate_lineups(routed_requests, players, form, {"model": model})
    )

    def team_struct(side: int) -> Column:
        name = col(f"team{side}_name")
        chance = col(f"chance{side}")
        return struct(name.alias("name"), chance.alias("winning chance")).alias(
            f"team{side}"
        )

    metric_columns = ("players1", "players2", "strength1", "strength2")
    return chances.join(
        filter_by_route(routed_requests, "predict"), "request_id"
    ).select(
        "request_id",
        "team1_name",
        "team2_name",
        "valid",
        "status",
        *[when(col("valid"), col(name)).alias(name) for name in metric_columns],
        "chance1",
        "chance2",
        when(col("status") == OK, to_json_with_nulls(*map(team_struct, SIDES))).alias(
            "response"
        ),
    )


def backtest(
    match_records: DataFrame, players: DataFrame, form: DataFrame, model: AgeModel
) -> DataFrame:
    """Predict matches with exactly two teams from their lineups, and compare the favourite with the actual winner."""
    team_ids = col("teams_data.team_id")
    two_team_matches = match_records.filter(
        (size(team_ids) == 2) & (size(array_compact(team_ids)) == 2)
    )
    starters = (
        two_team_matches.withColumns(
            {"team1_id": array_min(team_ids), "team2_id": array_max(team_ids)}
        )
        .select("match_id", "winner", "team1_id", "team2_id", inline("teams_data"))
        .withColumn("player_id", explode_outer(array_distinct("lineup.player_id")))
    )
    weighted_rating = exact(col("chemistry") * model.predict())
    player_points = players.join(form, "player_id").select(
        "player_id", weighted_rating.alias("points")
    )

    def side_strength(side: int) -> Column:
        total = F.sum(when(col("team_id") == col(f"team{side}_id"), col("points")))
        return (coalesce_zero(total.cast("double")) / TEAM_SIZE).alias(
            f"strength{side}"
        )

    chance = col("chance1")
    favourite = (
        when(chance > 50, col("team1_id"))
        .when(chance < 50, col("team2_id"))
        .otherwise(DRAW_WINNER_ID)
    )
    return (
        join_dimension(starters, player_points, "player_id", "left")
        .groupBy("match_id", "team1_id", "team2_id", "winner")
        .agg(*map(side_strength, SIDES))
        .withColumn("chance1", _first_side_win_chance())
        .withColumn("favourite", favourite)
        .select("match_id", "team1_id", "team2_id", "chance1", "favourite", "winner")
        .withColumn("correct", col("favourite") == col("winner"))
    )
