"""DuckDB reference SQL defining the expected results of the mart queries."""

from rookery.functions.sql import (
    RUN_DATE,
    TITLE_TIER,
    WIN_RATE,
    completed_months,
    month,
    over,
    rate,
    recency_segment,
    union_all,
    rounded_mean,
)
from rookery.star.sql import GAME_FACTS, MERGED_GAMES, STAR_TABLES

PLAYERS = "SELECT * FROM dim_players"
TIME_CONTROLS = "SELECT * FROM dim_time_class"
CALENDAR = "SELECT * FROM dim_date"
GAMES = "SELECT * FROM fact_games"
ACTIVITY = "SELECT * FROM fact_player_monthly_activity"

SOURCE_ROW_COUNTS = union_all(
    *(
        f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}"
        for name in STAR_TABLES
    )
)

RETENTION = f"""
SELECT *, {rate("active_players", "cohort_size")} AS retention_rate
FROM (
    SELECT DISTINCT cohort_month,
        count(DISTINCT player_key) OVER (PARTITION BY cohort_month) AS cohort_size,
        months_since_join,
        count(DISTINCT player_key) OVER (PARTITION BY cohort_month, months_since_join)
            AS active_players
    FROM fact_player_monthly_activity WHERE cohort_month IS NOT NULL)
WHERE cohort_size >= 3 AND months_since_join BETWEEN 0 AND 11"""


def _count_members_sql(offset_predicate: str) -> str:
    """Return SQL that counts distinct members at the offsets matching ``offset_predicate``.

    The key is wrapped in a list so that a null key counts as one member.
    """
    return f"count(DISTINCT CASE WHEN months_since_join {offset_predicate} THEN [player_key] END)"


GROWTH_FUNNEL = f"""
SELECT *, {rate("active_by_month3", "players_joined")} AS pct_active_by_month3,
          {rate("active_by_month6", "players_joined")} AS pct_retained_month6
FROM (SELECT cohort_month, count(DISTINCT [player_key]) AS players_joined,
             {_count_members_sql("= 0")} AS activated_month0,
             {_count_members_sql("BETWEEN 1 AND 3")} AS active_by_month3,
             {_count_members_sql("BETWEEN 1 AND 6")} AS active_by_month6
      FROM fact_player_monthly_activity GROUP BY ALL)"""


def _player_segments_sql(run_date: str) -> str:
    return f"""
    SELECT player_key, username, title, country_code, status, n_active_months,
           {completed_months("joined_date", run_date)} AS tenure_months,
           date_diff('day', last_online_date, {run_date})::INT AS days_since_last_online,
           {recency_segment("last_online_date", run_date)} AS recency_segment,
           {TITLE_TIER} AS title_tier,
           (ntile(4) OVER (ORDER BY n_active_months NULLS LAST, player_key))::INT
               AS engagement_quartile
    FROM dim_players"""


PLAYER_SEGMENTS = _player_segments_sql(RUN_DATE)

TIME_CLASS_PERFORMANCE = f"""
SELECT time_class, rules, count(*) AS games, {WIN_RATE} AS win_rate,
       {rounded_mean("player_rating")} AS avg_player_rating
FROM fact_games JOIN dim_time_class USING (time_class_key) GROUP BY ALL"""

DAILY_GAMES = f"""
SELECT game_date, count(*) AS games_played, count(DISTINCT player_key) AS distinct_players,
       {WIN_RATE} AS win_rate
FROM fact_games GROUP BY ALL"""

RATING_TREND = f"""
SELECT username, title, {month("game_date")} AS game_month, time_class,
       {rounded_mean("player_rating")} AS avg_rating, count(*) AS games
FROM fact_games JOIN dim_players USING (player_key) JOIN dim_time_class USING (time_class_key)
GROUP BY ALL"""


def build_mart_queries(run_date: str) -> dict[str, str]:
    """Return the SQL for the six analytical marts, keyed by table name."""
    return {
        "mart_retention": RETENTION,
        "mart_growth_funnel": GROWTH_FUNNEL,
        "mart_player_segments": _player_segments_sql(run_date),
        "mart_time_class_performance": TIME_CLASS_PERFORMANCE,
        "mart_daily_games": DAILY_GAMES,
        "mart_rating_trend": RATING_TREND,
    }


def build_control_totals_sql(run_date: str) -> str:
    """Build the query for the row count and control total of each curated table."""
    control_columns = [
        ("dim_players", "followers"),
        ("dim_time_class", "speed_rank"),
        ("dim_date", "day"),
        ("fct_games", "player_rating"),
        ("fct_player_monthly_activity", "months_since_join"),
        ("mart_retention", "active_players"),
        ("mart_growth_funnel", "active_by_month6"),
        ("mart_player_segments", "tenure_months"),
        ("mart_time_class_performance", "games"),
        ("mart_daily_games", "distinct_players"),
        ("mart_rating_trend", "avg_rating"),
    ]
    totals_sql = union_all(
        *(
            f"""SELECT '{name}' AS table_name, count(*) AS row_count,
                   coalesce(sum({column}), 0)::BIGINT AS control_total FROM {name}"""
            for name, column in control_columns
        )
    )
    return over(
        totals_sql,
        fct_games=GAMES,
        fct_player_monthly_activity=ACTIVITY,
        **build_mart_queries(run_date),
    )


CONTROL_TOTALS = build_control_totals_sql(RUN_DATE)

REFRESHED_DAILY_GAMES = f"""
WITH incoming AS ({GAME_FACTS}), merged AS ({MERGED_GAMES}), affected AS (
    SELECT game_date AS day FROM incoming
    UNION
    SELECT game_date FROM fact_games SEMI JOIN incoming USING (game_key)
)
SELECT *, EXISTS (FROM affected WHERE day IS NOT DISTINCT FROM game_date) AS refreshed
FROM ({over(DAILY_GAMES, fact_games="FROM merged")})"""
