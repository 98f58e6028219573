"""DuckDB reference queries that define the expected results of the exact analyses."""

from rookery.functions.sql import (
    DRAW_CODES,
    TITLE_TIER,
    WIN_RATE,
    month,
    rate,
    recency_segment,
    count_where,
    rounded_mean,
)
from rookery.star.sql import CURRENT_PLAYERS

GROWTH_ACCOUNTING = """
WITH active AS (
    SELECT DISTINCT player_key, activity_month AS month FROM fact_player_monthly_activity
    WHERE player_key IS NOT NULL AND activity_month IS NOT NULL
), careers AS (
    SELECT list(month) AS months, min(month) AS debut FROM active GROUP BY player_key
), states AS (
    SELECT month, month = debut AS is_new, month IN months AS now,
           (month - INTERVAL 1 MONTH)::DATE IN months AS earlier
    FROM (SELECT *, unnest(generate_series(
              debut, (SELECT max(month) FROM active), INTERVAL 1 MONTH))::DATE AS month
          FROM careers)
)
SELECT month AS activity_month, count(*) FILTER (now) AS active_players,
       count(*) FILTER (is_new) AS new_players,
       count(*) FILTER (now AND earlier) AS retained_players,
       count(*) FILTER (now AND NOT earlier AND NOT is_new) AS returned_players,
       count(*) FILTER (earlier AND NOT now) AS lost_players
FROM states GROUP BY ALL"""

RETENTION_BY_TIER = f"""
SELECT *, {rate("active_players", "cohort_size")} AS retention_rate
FROM (
    SELECT DISTINCT title_tier, cohort_month,
        count(DISTINCT player_key) OVER (PARTITION BY title_tier, cohort_month) AS cohort_size,
        months_since_join,
        count(DISTINCT player_key) OVER (PARTITION BY title_tier, cohort_month, months_since_join)
            AS active_players
    FROM fact_player_monthly_activity
    JOIN (SELECT player_key, {TITLE_TIER} AS title_tier FROM dim_players) USING (player_key)
    WHERE cohort_month IS NOT NULL)
WHERE cohort_size >= 3 AND months_since_join BETWEEN 0 AND 11"""

ROLLING_ACTIVE_PLAYERS = f"""
SELECT *, {rate("players_1d", "players_30d")} AS stickiness
FROM (
    SELECT date, count(DISTINCT player_key) FILTER (game_date = date) AS players_1d,
           count(DISTINCT player_key) FILTER (game_date > date - 7) AS players_7d,
           count(DISTINCT player_key) AS players_30d
    FROM dim_date LEFT JOIN (SELECT DISTINCT player_key, game_date FROM fact_games)
        ON game_date BETWEEN date - 29 AND date
    GROUP BY ALL)"""

_LATER_SEGMENT = recency_segment("last_online_at::DATE", "DATE '2025-10-06'")

SEGMENT_MIGRATION = f"""
SELECT *, {rate("players", "sum(players) OVER (PARTITION BY from_segment)")} AS share
FROM (
    SELECT coalesce(was, 'absent') AS from_segment, coalesce(became, 'absent') AS to_segment,
           count(*) AS players
    FROM (SELECT player_key, {recency_segment("last_online_date")} AS was FROM dim_players)
    FULL JOIN (SELECT player_id, {_LATER_SEGMENT} AS became FROM ({CURRENT_PLAYERS}))
        ON player_id = player_key
    GROUP BY ALL)"""

PLAYER_SUMMARY = f"""
WITH records AS (
    SELECT player_key, count(*) AS played, {WIN_RATE} AS win_rate,
           min(game_date) AS first_game_date, max(game_date) AS last_game_date,
           max(player_rating) FILTER (player_rating BETWEEN 100 AND 3600) AS peak_rating
    FROM fact_games GROUP BY ALL
), favourites AS (
    SELECT player_key, time_class AS top_time_class
    FROM fact_games JOIN dim_time_class USING (time_class_key) GROUP BY player_key, time_class
    QUALIFY row_number() OVER (PARTITION BY player_key ORDER BY count(*) DESC, time_class) = 1
)
SELECT player_key, username, coalesce(played, 0) AS games, win_rate, first_game_date,
       last_game_date, peak_rating, top_time_class,
       (SELECT max(activity_month) FROM fact_player_monthly_activity AS a
        WHERE a.player_key = dim_players.player_key) AS last_active_month
FROM dim_players LEFT JOIN records USING (player_key) LEFT JOIN favourites USING (player_key)"""

_RATED_GAMES = f"""(
    SELECT *, {month("game_date")} AS game_month
    FROM fact_games JOIN dim_time_class USING (time_class_key)
    WHERE player_rating BETWEEN 100 AND 3600 AND game_date IS NOT NULL)"""

RATING_MOVERS = f"""
WITH monthly AS (
    SELECT game_month, time_class, player_key, {rounded_mean("player_rating")} AS avg_rating
    FROM {_RATED_GAMES} GROUP BY ALL
)
SELECT later.*, later.avg_rating - earlier.avg_rating AS rating_gain,
       (rank() OVER (PARTITION BY later.game_month, time_class ORDER BY rating_gain DESC))::INT
           AS gain_rank
FROM monthly AS later JOIN monthly AS earlier USING (time_class, player_key)
WHERE later.game_month = earlier.game_month + INTERVAL 1 MONTH AND rating_gain > 0
QUALIFY gain_rank <= 10"""

RATING_QUANTILES = f"""
SELECT time_class, game_month, percentile, len(ratings) AS games,
       ratings[(percentile * len(ratings) + 99) // 100] AS rating
FROM (SELECT time_class, game_month, list(player_rating ORDER BY player_rating) AS ratings,
             unnest([10, 25, 50, 75, 90, 99]) AS percentile
      FROM {_RATED_GAMES} GROUP BY time_class, game_month)"""

WIN_STREAKS = """
WITH careers AS (
    SELECT player_key,
           string_agg(if(won, 'W', '-'), '' ORDER BY game_end_time, game_key) AS results,
           list(game_end_time ORDER BY game_end_time) AS times
    FROM (SELECT player_key, game_end_time, game_key, bool_or(result_bucket = 'win') AS won
          FROM fact_games WHERE player_key IS NOT NULL AND game_end_time IS NOT NULL GROUP BY ALL)
    GROUP BY ALL
), runs AS (
    SELECT *, list_max(string_split(results, '-')) AS longest FROM careers
)
SELECT player_key, len(times) AS games, length(longest) AS longest_streak,
       if(longest = '', NULL, times[strpos(results, longest)]) AS streak_start,
       length(string_split(results, '-')[-1]) AS current_streak
FROM runs"""

GAMES_CUBE = f"""
SELECT month_start_date, time_class, title_tier, count(*) AS games,
       count(DISTINCT player_key) AS distinct_players, {WIN_RATE} AS win_rate
FROM fact_games JOIN dim_time_class USING (time_class_key) JOIN dim_date ON date = game_date
JOIN (SELECT player_key, {TITLE_TIER} AS title_tier FROM dim_players) USING (player_key)
GROUP BY CUBE (month_start_date, time_class, title_tier) HAVING games > 0"""

_WINS, _DRAWS, _LOSSES = (
    count_where(f"result_bucket = '{b}'") for b in ("win", "draw", "loss")
)

RESULTS_BY_RATING_GAP = f"""
SELECT time_class, player_color,
       (floor((player_rating - opponent_rating) / 100) * 100)::INT AS gap_from, count(*) AS games,
       {_WINS} AS wins, {_DRAWS} AS draws, {_LOSSES} AS losses, {WIN_RATE} AS win_rate
FROM fact_games JOIN dim_time_class USING (time_class_key)
WHERE player_rating BETWEEN 100 AND 3600 AND opponent_rating BETWEEN 100 AND 3600
  AND result_bucket IN ('win', 'draw', 'loss')
GROUP BY ALL"""

HEAD_TO_HEAD = f"""
WITH decided AS (
    SELECT lower(username) AS own, lower(opponent_username) AS other, end_time,
           CASE WHEN player_result = 'win' THEN own
                WHEN player_result NOT IN {DRAW_CODES} THEN other END AS winner,
           least(own, other) AS player_a, greatest(own, other) AS player_b
    FROM (SELECT DISTINCT ON (game_id) * FROM processed_games
          ORDER BY player_color DESC, fetched_at DESC)
    WHERE player_result IS NOT NULL AND own <> other
)
SELECT player_a, player_b, count(*) AS games, {count_where("winner = player_a")} AS wins_a,
       {count_where("winner = player_b")} AS wins_b, {count_where("winner IS NULL")} AS draws,
       max(end_time) AS last_played
FROM decided GROUP BY ALL"""
