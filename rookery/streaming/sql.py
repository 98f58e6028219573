"""DuckDB reference queries for final streaming results that no batch query already covers."""

from rookery.functions.sql import rate, count_where
from rookery.star.sql import CURRENT_SIDES

_WINS = count_where("player_result = 'win'")

DAILY_FETCHED_GAMES = f"""
SELECT end_time::DATE AS game_date, count(*) AS games_played,
       count(DISTINCT lower(username)) AS distinct_players,
       {rate(_WINS, "count(player_result)")} AS win_rate
FROM ({CURRENT_SIDES}) GROUP BY ALL"""

CURRENT_RATINGS = """
SELECT player_key, time_class_key,
       last(player_rating ORDER BY game_end_time, game_key, player_rating) AS current_rating,
       max(game_end_time) AS last_game_time, max(player_rating) AS peak_rating
FROM fact_games
WHERE rated AND player_rating BETWEEN 100 AND 3600
  AND player_key IS NOT NULL AND time_class_key IS NOT NULL AND game_end_time IS NOT NULL
GROUP BY ALL"""

PLAY_SESSIONS = """
WITH paused AS (
    SELECT *, game_end_time - lag(game_end_time)
        OVER (PARTITION BY player_key ORDER BY game_end_time) AS pause
    FROM fact_games WHERE player_key IS NOT NULL AND game_end_time IS NOT NULL
), numbered AS (
    SELECT *, count(CASE WHEN pause > INTERVAL 30 MINUTE THEN 1 END)
        OVER (PARTITION BY player_key ORDER BY game_end_time) AS session
    FROM paused
)
SELECT player_key, min(game_end_time) AS session_start, max(game_end_time) AS session_end,
       count(DISTINCT game_key) AS games,
       count(DISTINCT CASE WHEN result_bucket = 'win' THEN game_key END) AS wins
FROM numbered GROUP BY player_key, session"""
