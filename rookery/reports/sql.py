"""Expected results of the standard reports, as DuckDB SQL reference queries."""

from rookery.functions.sql import (
    RUN_DATE,
    TITLE_TIER,
    WIN_RATE,
    completed_months,
    month,
    rate,
    count_where,
    rounded_mean,
)

TOP_TITLED_PLAYERS = """
SELECT player_key, username, title, country_code FROM dim_players WHERE title IN ('GM', 'IM')"""

INCOMPLETE_PROFILES = """
SELECT player_key, username, joined_date, last_online_date FROM dim_players
WHERE username IS NULL OR joined_date IS NULL OR last_online_date IS NULL"""

DISPLAY_NAMES = """
SELECT player_key,
       coalesce(nullif(trim(name, ' '), ''), username, player_key::VARCHAR) AS display_name
FROM dim_players"""

PLAYERS_BY_COUNTRY = """
SELECT country_code, count(*) AS players, count(title) AS titled_players
FROM dim_players GROUP BY ALL"""

TITLES_BY_TIER = f"""
SELECT {TITLE_TIER} AS title_tier, title, count(*) AS players FROM dim_players GROUP BY ALL"""

LEAGUE_PROFILES = f"""
SELECT league, {rate(count_where("is_streamer"), "count(is_streamer)")} AS streamer_share,
       {rounded_mean("followers")} AS avg_followers
FROM dim_players GROUP BY ALL"""

SIGNUPS_PER_MONTH = f"""
SELECT {month("joined_date")} AS signup_month, count(*) AS players FROM dim_players GROUP BY ALL"""

ACCOUNT_LIFETIMES = f"""
SELECT {completed_months("joined_date", "last_online_date")} AS lifetime_months, count(*) AS players
FROM dim_players GROUP BY ALL"""

PLAYERS_BY_FOLLOWERS = """
SELECT player_key, username, followers FROM dim_players
ORDER BY followers DESC NULLS LAST, player_key"""

MOST_FOLLOWED_PLAYERS = f"{PLAYERS_BY_FOLLOWERS} LIMIT 100"

FOLLOWER_DECILES = """
SELECT player_key, followers,
       (ntile(10) OVER (ORDER BY followers, player_key))::INT AS follower_decile
FROM dim_players WHERE followers IS NOT NULL"""

PLAYERS_WITHOUT_GAMES = """
SELECT player_key, username, joined_date FROM dim_players ANTI JOIN fact_games USING (player_key)"""

DAYS_SINCE_LAST_GAME = f"""
SELECT player_key, min({RUN_DATE} - game_date)::INT AS days_since_last_game
FROM fact_games WHERE game_date <= {RUN_DATE} AND player_key IS NOT NULL GROUP BY ALL"""

MONTHLY_ACTIVE_PLAYERS = """
SELECT activity_month, count(DISTINCT player_key) AS active_players
FROM fact_player_monthly_activity GROUP BY ALL"""

FIRST_YEAR_ACTIVITY = """
SELECT * FROM fact_player_monthly_activity
WHERE months_since_join BETWEEN 0 AND 11 AND cohort_month IS NOT NULL"""

FUNNEL_MEMBERS = """
SELECT cohort_month, player_key, coalesce(bool_or(months_since_join = 0), false) AS in_month0,
       coalesce(bool_or(months_since_join BETWEEN 1 AND 3), false) AS by_month3,
       coalesce(bool_or(months_since_join BETWEEN 1 AND 6), false) AS by_month6
FROM fact_player_monthly_activity GROUP BY ALL"""

ACTIVITY_IN_SEVERAL_COHORTS = """
SELECT *, count(DISTINCT cohort_month) OVER (PARTITION BY player_key) AS cohorts
FROM fact_player_monthly_activity WHERE player_key IS NOT NULL QUALIFY cohorts > 1"""

GAME_OVERVIEW = """
SELECT count(*) AS games, sum(rated::INT)::BIGINT AS rated_games, min(game_date) AS first_game_date,
       max(game_date) AS last_game_date
FROM fact_games"""

MISSING_RESULTS_ALERT = """
SELECT count(*) AS games, count(result_bucket) AS games_with_result
FROM fact_games HAVING games_with_result < games"""

GAMES_WITH_TIME_CONTROL = """
SELECT game_key, player_key, game_date, time_class, rules, result_bucket
FROM fact_games JOIN dim_time_class USING (time_class_key)"""

GAME_LOG = f"""
SELECT player_key, game_key, game_date, time_class, rules, result_bucket, username, title
FROM ({GAMES_WITH_TIME_CONTROL}) JOIN dim_players USING (player_key)"""

_RATED_OUTCOMES = """(
    SELECT * FROM fact_games WHERE result_bucket IN ('win', 'loss', 'draw')
        AND player_rating BETWEEN 100 AND 3600 AND opponent_rating BETWEEN 100 AND 3600)"""

UPSET_WINS = f"""
SELECT game_key, player_key, game_date, player_rating, opponent_rating
FROM {_RATED_OUTCOMES} WHERE result_bucket = 'win' AND opponent_rating >= player_rating + 200"""

WIN_RATE_BY_COLOR = f"""
SELECT player_color, count(*) AS games, {WIN_RATE} AS win_rate FROM fact_games GROUP BY ALL"""

RESULTS_PER_MONTH = f"""
SELECT {month("game_date")} AS game_month, count(*) FILTER (result_bucket = 'win') AS win_games,
       count(*) FILTER (result_bucket = 'loss') AS loss_games,
       count(*) FILTER (result_bucket = 'draw') AS draw_games
FROM fact_games GROUP BY ALL"""

MEAN_RATINGS_PER_MONTH = f"""
SELECT {month("game_date")} AS game_month, avg(player_rating) AS avg_player_rating,
       avg(opponent_rating) AS avg_opponent_rating
FROM {_RATED_OUTCOMES} GROUP BY ALL"""

GAMES_BY_WEEKDAY_AND_HOUR = """
SELECT isodow(game_end_time)::INT AS day_of_week, hour(game_end_time)::INT AS hour,
       count(*) AS games
FROM fact_games WHERE game_end_time IS NOT NULL GROUP BY ALL"""

_VOLUMES = """(
    SELECT player_key, count(*) AS games
    FROM fact_games WHERE player_key IS NOT NULL GROUP BY ALL)"""
_DAYS = """(
    SELECT game_date, count(*) AS games
    FROM fact_games WHERE game_date IS NOT NULL GROUP BY ALL)"""

GAMES_PER_PLAYER_HISTOGRAM = (
    f"SELECT games, count(*) AS players FROM {_VOLUMES} GROUP BY ALL"
)

REGULAR_PLAYERS = f"SELECT * FROM {_VOLUMES} QUALIFY games > avg(games) OVER ()"

BUSIEST_DAY = (
    f"SELECT * FROM {_DAYS} QUALIFY dense_rank() OVER (ORDER BY games DESC) = 1"
)

CALENDAR_COVERAGE = f"""
SELECT coalesce(date, game_date) AS game_date, date IS NOT NULL AS in_calendar,
       coalesce(games, 0) AS games
FROM dim_date FULL JOIN {_DAYS} ON game_date = date"""

PERFORMANCE_RATINGS = f"""
SELECT player_key, count(*) AS games, {rounded_mean("performance")} AS performance_rating
FROM (SELECT player_key, opponent_rating
          + CASE result_bucket WHEN 'win' THEN 400 WHEN 'loss' THEN -400 ELSE 0 END AS performance
      FROM {_RATED_OUTCOMES} WHERE player_key IS NOT NULL)
GROUP BY ALL"""
