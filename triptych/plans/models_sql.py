"""DuckDB SQL equivalents of the model queries. K-means queries are omitted because they have no unique result."""

from triptych.plans.feed_sql import LATEST_FEED_RECORDS
from triptych.plans.players_sql import (
    SYMMETRIC_PAIR_COLUMNS,
    FINAL_RATINGS,
    PAIR_CHEMISTRY,
    PLAYER_CHEMISTRY,
    PLAYER_FORM,
)
from triptych.plans.sql_terms import ROLES

COLD_START_BY_ROLE = f"""
WITH members AS MATERIALIZED (
    SELECT *, if(player_role IN {ROLES}, player_role, 'other') AS peer_group
    FROM ({PLAYER_FORM}) LEFT JOIN players USING (player_id) WHERE player_id <> 0
),
by_partner_group AS (
    SELECT pairs.player_id, peer_group, avg(coef) AS peer_chemistry
    FROM (SELECT {SYMMETRIC_PAIR_COLUMNS} FROM ({PAIR_CHEMISTRY})) AS pairs JOIN members ON members.player_id = partner_id
    GROUP BY ALL
)
SELECT player_id, peer_group, matches, matches < 5 AS cold_start,
       if(cold_start, avg(rating) OVER (PARTITION BY peer_group), rating) AS rating,
       if(cold_start, coalesce(peer_chemistry, 0), chemistry) AS chemistry
FROM members LEFT JOIN by_partner_group USING (player_id, peer_group)
"""

_SQUARED_AGE = "((DATE '2022-06-01' - birth_date) / 365) ** 2"

_TRAINING = f"""
SELECT player_id, {_SQUARED_AGE} AS x, rating AS y
FROM ({FINAL_RATINGS}) JOIN players USING (player_id) WHERE birth_date IS NOT NULL
"""

_REGRESSION_FIT = """
if(count(DISTINCT x) > 1 AND count(DISTINCT y) > 1,
   sign(corr(y, x)) * greatest(abs(corr(y, x)) * stddev_pop(y) - 0.8 * p, 0)
       / ((1 + 0.2 * p / stddev_pop(y)) * stddev_pop(x)),
   0) AS slope,
avg(y) - slope * avg(x) AS intercept
"""

RATING_AGE_MODEL = f"""
WITH training AS MATERIALIZED (
    SELECT *, unnest(['penalized', 'plain']) AS model, unnest([0.3, 0]) AS p FROM ({_TRAINING})
),
lines AS (SELECT model, {_REGRESSION_FIT} FROM training GROUP BY model, p)
SELECT model, count(*) AS players, slope, intercept, sqrt(avg((y - intercept - slope * x) ** 2)) AS rmse,
       CASE WHEN count(DISTINCT y) > 1 THEN round(1 - rmse ** 2 / var_pop(y), 6) END AS r2
FROM training JOIN lines USING (model) GROUP BY model, slope, intercept
"""

PREDICTED_RATINGS = f"""
SELECT player_id, model, {_SQUARED_AGE} AS squared_age, intercept + slope * squared_age AS predicted_rating,
       predicted_rating < 0.2 AS retired
FROM (SELECT *, unnest(['penalized', 'plain']) AS model FROM players WHERE birth_date IS NOT NULL)
JOIN ({RATING_AGE_MODEL}) USING (model)
"""

RATING_MODEL_CROSS_VALIDATION = f"""
WITH trials AS MATERIALIZED (
    SELECT *, penalty::DOUBLE AS p, (player_id % 5 + 5) % 5 AS fold, unnest(range(5)) AS held_out
    FROM (SELECT *, unnest(['0', '0.003', '0.01', '0.03', '0.3']) AS penalty FROM ({_TRAINING}))
),
lines AS (SELECT penalty, held_out, {_REGRESSION_FIT} FROM trials WHERE fold <> held_out GROUP BY penalty, p, held_out),
scores AS MATERIALIZED (
    SELECT penalty, count(*) AS players, sqrt(avg((y - intercept - slope * x) ** 2)) AS rmse,
           avg(abs(y - intercept - slope * x)) AS mae
    FROM trials JOIN lines USING (penalty, held_out) WHERE fold = held_out GROUP BY penalty
)
SELECT *, penalty::DOUBLE = (
    SELECT max(penalty::DOUBLE) FROM scores WHERE rmse <= (SELECT min(rmse) + 1e-9 FROM scores)
) AS chosen
FROM scores
"""

WIN_CHANCE_BACKTEST = f"""
WITH sides AS MATERIALIZED (
    SELECT match_id, winner, unnest(teams_data, max_depth := 2)
    FROM ({LATEST_FEED_RECORDS}) ANTI JOIN match_records USING (match_id) WHERE len(teams_data) = 2
),
strengths AS (
    SELECT match_id, team_id, sum(chemistry * predicted_rating) / 11 AS strength
    FROM (SELECT DISTINCT match_id, team_id, unnest([member.player_id FOR member IN lineup]) AS player_id FROM sides)
    JOIN ({PLAYER_CHEMISTRY}) USING (player_id) JOIN ({PREDICTED_RATINGS}) USING (player_id)
    WHERE model = 'plain' GROUP BY ALL
),
rated AS MATERIALIZED (FROM sides LEFT JOIN strengths USING (match_id, team_id))
SELECT a.match_id, a.team_id AS team1_id, b.team_id AS team2_id,
       50 + 50 * (coalesce(a.strength, 0) - coalesce(b.strength, 0)) AS chance1,
       CASE WHEN chance1 > 50 THEN a.team_id WHEN chance1 < 50 THEN b.team_id ELSE 0 END AS favourite,
       a.winner, favourite = a.winner AS correct
FROM rated AS a JOIN rated AS b ON a.match_id = b.match_id AND a.team_id < b.team_id
"""
