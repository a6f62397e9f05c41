"""DuckDB SQL equivalents of the metrics, ratings and chemistry queries."""

from triptych.plans.matches_sql import (
    MINUTES_PLAYED,
    PLAYER_MATCH_COUNTERS,
    MATCH_SIDES,
)
from triptych.plans.sql_terms import ROLES, round5


def _build_metrics_sql(
    accurate_key_pass_col: str, shot_attempts_col: str, scoring_condition: str
) -> str:
    return f"""
    SELECT * REPLACE (if(abs(performance) <= 1e-12, 0, performance) AS performance) FROM (
        SELECT match_id, player_id, team_id, coalesce(played, 90) AS minutes, fouls, own_goal,
               coalesce((accurate_normal_pass + 2 * {accurate_key_pass_col}) / nullif(normal_pass + 2 * key_pass, 0), 0)
                   AS pass_accuracy,
               coalesce((duels_won + neutral_duels / 2) / nullif(total_duels, 0), 0) AS duel_effectiveness,
               coalesce((effective_free_kicks + penalties_scored) / nullif(total_free_kicks, 0), 0)
                   AS free_kick_effectiveness,
               coalesce((on_target_goal + on_target_no_goal / 2) / nullif({shot_attempts_col}, 0), 0) AS shot_effectiveness,
               if({scoring_condition}, if(minutes = 90, 1.05, minutes / 90)
                   * (pass_accuracy + duel_effectiveness + free_kick_effectiveness + shot_effectiveness) / 4, 0)
                   AS contribution,
               if({scoring_condition}, contribution - 0.05 * fouls - 0.005 * own_goal, 0) AS performance
        FROM ({PLAYER_MATCH_COUNTERS})
        LEFT JOIN (SELECT * RENAME (minutes AS played) FROM ({MINUTES_PLAYED})) USING (match_id, player_id, team_id)
    )
    """


PLAYER_MATCH_METRICS = _build_metrics_sql(
    "key_pass", "total_free_kicks", "total_duels > 0 AND total_free_kicks > 0"
)

CORRECTED_MATCH_METRICS = _build_metrics_sql("accurate_key_pass", "total_shots", "true")

MATCH_RATINGS = f"""
SELECT match_id, player_id, team_id, {round5("(0.5 + performance) / 2")} AS rating,
       {round5("rating - 0.5")} AS rating_change
FROM ({PLAYER_MATCH_METRICS})
"""

RUNNING_RATINGS = f"""
WITH RECURSIVE ordered AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY match_id, team_id) AS appearance
    FROM ({PLAYER_MATCH_METRICS})
),
walk AS (
    SELECT DISTINCT player_id, 0::BIGINT AS appearance, 0.5::DOUBLE AS rating, NULL::DOUBLE AS previous FROM ordered
    UNION ALL
    SELECT walk.player_id, ordered.appearance, {round5("(rating + performance) / 2")}, rating
    FROM walk JOIN ordered ON ordered.player_id = walk.player_id AND ordered.appearance = walk.appearance + 1
)
SELECT match_id, player_id, team_id, appearance, rating, {round5("rating - previous")} AS rating_change
FROM ordered JOIN walk USING (player_id, appearance)
"""

FINAL_RATINGS = f"""
SELECT player_id, match_id, team_id, rating FROM ({MATCH_RATINGS})
QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY match_id DESC, team_id DESC) = 1
"""

PLAYER_TOTALS = f"""
SELECT player_id, count(*) AS matches, sum(fouls)::BIGINT AS fouls, sum(own_goal)::BIGINT AS own_goals,
       avg(pass_accuracy) AS pass_accuracy, avg(shot_effectiveness) AS shot_effectiveness, any_value(rating) AS rating
FROM ({PLAYER_MATCH_METRICS}) JOIN ({FINAL_RATINGS}) USING (player_id) GROUP BY player_id
"""

MATCH_CHEMISTRY = f"""
WITH present AS (
    FROM ({MATCH_RATINGS}) WHERE player_id <> 0 QUALIFY team_id = min(team_id) OVER (PARTITION BY match_id, player_id)
),
met AS (
    SELECT a.match_id, a.player_id AS player1, b.player_id AS player2, a.team_id = b.team_id AS same_team,
           sign(a.rating_change) * sign(b.rating_change) = 1 AS aligned,
           {round5("(abs(a.rating_change) + abs(b.rating_change)) / 2")} AS size
    FROM present AS a JOIN present AS b ON a.match_id = b.match_id AND a.player_id < b.player_id
)
SELECT match_id, player1, player2, same_team, {round5("if(same_team = aligned, 0.5 + size, 0.5 - size)")} AS coef
FROM met
"""

PAIR_CHEMISTRY = f"""
SELECT player1, player2, count(*) AS matches, count(*) FILTER (same_team) AS matches_together, avg(coef) AS coef
FROM ({MATCH_CHEMISTRY}) GROUP BY ALL
"""

CARRIED_PAIR_CHEMISTRY = PAIR_CHEMISTRY.replace(MATCH_RATINGS, RUNNING_RATINGS)

SYMMETRIC_PAIR_COLUMNS = "*, unnest([player1, player2]) AS player_id, unnest([player2, player1]) AS partner_id"

PLAYER_CHEMISTRY = f"""
SELECT player_id, count(coef) AS partners, coalesce(avg(coef), 0) AS chemistry
FROM (SELECT DISTINCT player_id FROM ({PLAYER_MATCH_COUNTERS}))
LEFT JOIN (SELECT {SYMMETRIC_PAIR_COLUMNS} FROM ({PAIR_CHEMISTRY})) USING (player_id) GROUP BY ALL
"""

PLAYER_FORM = f"""
SELECT player_id, matches, fouls, own_goals, pass_accuracy, shot_effectiveness, match_id, team_id, rating, partners,
       chemistry
FROM ({PLAYER_TOTALS}) JOIN ({FINAL_RATINGS}) USING (player_id, rating) JOIN ({PLAYER_CHEMISTRY}) USING (player_id)
"""

BEST_PARTNERS = f"""
SELECT player_id, (row_number() OVER (PARTITION BY player_id ORDER BY coef DESC, partner_id))::INT AS place,
       partner_id, matches_together, coef
FROM (
    SELECT player_id, partner_id, count(*) AS matches_together, {round5("avg(coef)")} AS coef
    FROM (SELECT {SYMMETRIC_PAIR_COLUMNS} FROM ({MATCH_CHEMISTRY}) WHERE same_team) GROUP BY ALL HAVING count(*) >= 3
)
QUALIFY place <= 3
"""

BEST_LINEUPS = f"""
WITH candidates AS (
    SELECT team_id, player_id, player_role, {round5("rating * chemistry")} AS score,
           row_number() OVER (PARTITION BY team_id, player_role ORDER BY score DESC, player_id)
               <= CASE player_role WHEN 'DF' THEN 3 WHEN 'MD' THEN 2 ELSE 1 END AS required
    FROM ({PLAYER_FORM}) JOIN players USING (player_id) WHERE player_role IN {ROLES}
),
picked AS (
    FROM candidates WHERE required
    UNION ALL
    FROM candidates WHERE NOT required AND player_role <> 'GK'
    QUALIFY row_number() OVER (PARTITION BY team_id ORDER BY score DESC, player_id) <= 4
)
FROM picked QUALIFY count(*) OVER (PARTITION BY team_id) = 11
"""

CARRIED_RATINGS = f"""
SELECT player_id, max(appearance) AS matches, arg_max(rating, appearance) AS rating
FROM ({RUNNING_RATINGS}) GROUP BY ALL
"""

TOP_PLAYERS_BY_ROLE = f"""
SELECT player_role, (row_number() OVER (PARTITION BY player_role ORDER BY rating DESC, player_id))::INT AS place,
       player_id, player_name, matches, rating
FROM ({CARRIED_RATINGS}) JOIN players USING (player_id)
WHERE matches >= 5 AND player_role IN {ROLES} QUALIFY place <= 10
"""

TEAM_SEASON_SUMMARY = f"""
WITH results AS (
    SELECT team_id, count(*) AS played, count(*) FILTER (winner = team_id AND winner <> 0) AS won,
           count(*) FILTER (winner = 0) AS drawn, count(winner) - won - drawn AS lost
    FROM (SELECT DISTINCT match_id, team_id, winner FROM ({MATCH_SIDES})) GROUP BY team_id
),
used AS (
    SELECT team_id, count(DISTINCT player_id) AS players, avg(rating) AS mean_rating
    FROM ({MATCH_RATINGS}) WHERE player_id <> 0 GROUP BY ALL
)
SELECT team_id, team_name, played, won, drawn, lost, coalesce(players, 0) AS players_used, mean_rating
FROM results LEFT JOIN used USING (team_id) LEFT JOIN teams USING (team_id)
"""

PLAYER_METRICS_JOB = f"""
SELECT match_id, player_id, team_id, minutes, contribution, performance, rating, rating_change, final_rating,
       count(coef) AS pairs, avg(coef) AS mean_coef
FROM ({PLAYER_MATCH_METRICS})
JOIN ({MATCH_RATINGS}) USING (match_id, player_id, team_id)
JOIN (SELECT player_id, rating AS final_rating FROM ({FINAL_RATINGS})) USING (player_id)
LEFT JOIN (SELECT {SYMMETRIC_PAIR_COLUMNS} FROM ({MATCH_CHEMISTRY})) USING (match_id, player_id)
GROUP BY ALL
"""
