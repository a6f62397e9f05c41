"""Age model: an elastic-net regression of a player's rating on their squared age.

With a single feature, the optimum has a closed form in five moments. One aggregation therefore fits any
number of penalties exactly, whereas an iterative solver would need many passes to approximate each one.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    avg,
    broadcast,
    col,
    count,
    covar_pop,
    explode,
    inline,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    sqrt,
    struct,
    when,
)

from triptych.functions.dates import age_in_years
from triptych.functions.numbers import population_stddev
from triptych.sources.storage import materialize

SEASON_END = date(2022, 6, 1)
PENALTIES = {"penalized": 0.3, "plain": 0.0}
L1_RATIO = 0.8
RETIREMENT_THRESHOLD = 0.2
CANDIDATE_PENALTIES = (0, 0.003, 0.01, 0.03, 0.3)

_ERROR_TOLERANCE = 1e-9


@dataclass(frozen=True)
class AgeModel:
    """Fitted coefficients and training metrics. With no training data, the coefficients and predictions are null."""

    as_of: date
    players: int = 0
    slope: float | None = None
    intercept: float | None = None
    rmse: float | None = None
    r2: float | None = None

    def predict(self) -> Column:
        """Return the rating predicted from the ``birth_date`` column."""
        intercept, slope = (
            lit(value).cast("double") for value in (self.intercept, self.slope)
        )
        return intercept + slope * squared_age(self.as_of)


def squared_age(as_of: date) -> Column:
    """Return the squared age, the model's only feature, from the ``birth_date`` column."""
    return age_in_years("birth_date", as_of) ** 2


def build_training_set(
    ratings: DataFrame, players: DataFrame, as_of: date = SEASON_END
) -> DataFrame:
    """Return the feature ``x`` and label ``y`` (the rating) for each rated player with a birth date."""
    rated_players = ratings.join(
        players.filter(col("birth_date").isNotNull()), "player_id"
    )
    return rated_players.select(
        "player_id", squared_age(as_of).alias("x"), col("rating").alias("y")
    )


def fit_linear_models(
    training: DataFrame,
    penalties: Mapping[str, float] = PENALTIES,
    by: Sequence[str] = (),
) -> DataFrame:
    """Fit one model per named penalty and group, matching MLlib's ``LinearRegression`` with standardization."""
    moments = training.groupBy(*by).agg(
        count("*").alias("players"),
        avg("x").alias("mean_x"),
        avg("y").alias("mean_y"),
        population_stddev("x").alias("sx"),
        population_stddev("y").alias("sy"),
        covar_pop("x", "y").alias("covariance"),
    )
    penalty_by_model = map_from_arrays(
        lit(list(penalties)), lit([float(penalty) for penalty in penalties.values()])
    )
    return (
        moments.filter("players > 0")
        .select("*", explode(penalty_by_model).alias("model", "penalty"))
        .selectExpr(
            "*",
            f"if(sx > 0 AND sy > 0, abs(covariance) / sx - {L1_RATIO} * penalty, 0) AS shrunk",
            f"if(shrunk > 0, sign(covariance) * shrunk / ((1 + (1 - {L1_RATIO}) * penalty / sy) * sx), 0) AS slope",
            "mean_y - slope * mean_x AS intercept",
            "greatest(sy * sy - slope * (2 * covariance - slope * sx * sx), 0) AS mean_squared_error",
            "sqrt(mean_squared_error) AS rmse",
            "round(1 - try_divide(mean_squared_error, sy * sy), 6) AS r2",
        )
        .select(*by, "model", "players", "slope", "intercept", "rmse", "r2")
    )


def fit_age_models(
    ratings: DataFrame,
    players: DataFrame,
    as_of: date = SEASON_END,
    penalties: Mapping[str, float] = PENALTIES,
) -> dict[str, AgeModel]:
    """Fit a model for each named penalty on all rated players."""
    fit_results = {
        row["model"]: row[1:]
        for row in fit_linear_models(
            build_training_set(ratings, players, as_of), penalties
        ).collect()
    }
    return {name: AgeModel(as_of, *fit_results.get(name, ())) for name in penalties}


def fit_age_model(
    ratings: DataFrame,
    players: DataFrame,
    as_of: date = SEASON_END,
    penalty: float = PENALTIES["penalized"],
) -> AgeModel:
    """Fit a single model on all rated players."""
    return fit_age_models(ratings, players, as_of, {"model": penalty})["model"]


def predict_ratings(players: DataFrame, models: Mapping[str, AgeModel]) -> DataFrame:
    """Score each player with a birth date under each model, flagging ratings below `RETIREMENT_THRESHOLD` as retired."""
    prediction_structs = [
        struct(
            lit(name).alias("model"),
            squared_age(model.as_of).alias("squared_age"),
            model.predict().alias("predicted_rating"),
        )
        for name, model in models.items()
    ]
    predictions = players.select(
        "player_id", inline(array(*prediction_structs))
    ).dropna(subset="predicted_rating")
    return predictions.withColumn(
        "retired", col("predicted_rating") < RETIREMENT_THRESHOLD
    )


def cross_validate(
    training: DataFrame,
    penalties: Sequence[float] = CANDIDATE_PENALTIES,
    n_folds: int = 5,
) -> DataFrame:
    """Return each penalty's validation error and mark the one with the lowest RMSE. Ties go to the largest penalty.

    Folds are assigned by player id, and each player is predicted once by a model fitted on the other folds.
    """
    players = materialize(training).withColumn("fold", pmod("player_id", lit(n_folds)))
    other_folds = array_remove(
        sequence(lit(0), lit(n_folds - 1).cast("bigint")), col("fold")
    )
    training_by_fold = players.select("x", "y", explode(other_folds).alias("fold"))
    # Small enough to broadcast: one row per fold and penalty.
    fold_models = broadcast(
        fit_linear_models(
            training_by_fold,
            {f"{penalty:g}": penalty for penalty in penalties},
            by=["fold"],
        )
    )
    residual = col("y") - (col("intercept") + col("slope") * col("x"))
    rmse = sqrt(avg(residual * residual))
    mae = avg(F.abs(residual))
    scores = (
        players.join(fold_models, "fold")
        .groupBy(col("model").alias("penalty"))
        .agg(count("*").alias("players"), rmse.alias("rmse"), mae.alias("mae"))
    )
    # An unpartitioned window is safe here because there is only one row per penalty.
    global_window = Window.partitionBy()
    penalty_value = col("penalty").cast("double")
    scores = scores.withColumn(
        "chosen", col("rmse") <= F.min("rmse").over(global_window) + _ERROR_TOLERANCE
    )
    return scores.withColumn(
        "chosen",
        penalty_value == F.max(when(col("chosen"), penalty_value)).over(global_window),
    )
