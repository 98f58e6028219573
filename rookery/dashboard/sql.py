"""DuckDB reference SQL defining the expected results of the dashboard queries."""

from rookery.functions.sql import union_all
from rookery.marts.sql import (
    GROWTH_FUNNEL,
    PLAYER_SEGMENTS,
    RATING_TREND,
    RETENTION,
    TIME_CLASS_PERFORMANCE,
)

TOTAL_GAMES = "SELECT nullif(count(*), 0) AS games FROM fact_games"

RETENTION_CURVE = f"""
SELECT months_since_join, avg(retention_rate) AS avg_retention
FROM ({RETENTION}) GROUP BY ALL ORDER BY ALL"""

GAMES_PER_DAY = """
SELECT game_date, count(*) AS games FROM fact_games
GROUP BY ALL ORDER BY game_date NULLS LAST LIMIT 5000"""

PLAYERS_BY_SEGMENT = f"""
SELECT recency_segment, count(*) AS players FROM ({PLAYER_SEGMENTS})
GROUP BY ALL ORDER BY players DESC"""

MONTH6_BY_COHORT = f"""
SELECT cohort_month, pct_retained_month6 AS pct_month6 FROM ({GROWTH_FUNNEL})
ORDER BY cohort_month NULLS LAST LIMIT 5000"""

TIME_CONTROL_TABLE = f"SELECT * FROM ({TIME_CLASS_PERFORMANCE}) ORDER BY games DESC"

LARGEST_SEGMENT = f"""
SELECT * FROM ({PLAYERS_BY_SEGMENT}) QUALIFY rank() OVER (ORDER BY players DESC) = 1"""

RETENTION_CHANGE = f"""
SELECT max(avg_retention) FILTER (months_since_join = 1) AS retention_month1,
       max(avg_retention) FILTER (months_since_join = 6) AS retention_month6,
       retention_month6 - retention_month1 AS retention_delta
FROM ({RETENTION_CURVE})"""

BEST_TIME_CONTROL = f"""
SELECT * FROM ({TIME_CLASS_PERFORMANCE}) WHERE games >= 50 AND win_rate IS NOT NULL
QUALIFY rank() OVER (ORDER BY win_rate DESC) = 1"""

MONTHLY_RATING_METRICS = f"""
SELECT game_month, time_class, sum(games)::BIGINT AS games, avg(avg_rating) AS avg_rating,
       count(username) AS players
FROM ({RATING_TREND}) GROUP BY ALL ORDER BY game_month NULLS LAST, time_class LIMIT 5000"""

PLAYER_LISTING = f"""
SELECT player_key, username, title, recency_segment FROM ({PLAYER_SEGMENTS})
ORDER BY player_key LIMIT 5000"""

_TIME_CONTROL_LABEL = "time_class || '/' || rules"

CHART_POINTS = union_all(
    *(
        f"""SELECT '{chart}' AS chart, ({point_expr})::VARCHAR AS point, '{measure}' AS measure,
               {measure}::DOUBLE AS value FROM ({chart_sql})"""
        for chart, chart_sql, point_expr, measure in [
            ("total_games", TOTAL_GAMES, "'all'", "games"),
            (
                "avg_retention_curve",
                RETENTION_CURVE,
                "months_since_join",
                "avg_retention",
            ),
            ("games_per_day", GAMES_PER_DAY, "game_date", "games"),
            ("players_by_segment", PLAYERS_BY_SEGMENT, "recency_segment", "players"),
            ("month6_by_cohort", MONTH6_BY_COHORT, "cohort_month", "pct_month6"),
            ("time_control_table", TIME_CONTROL_TABLE, _TIME_CONTROL_LABEL, "games"),
            ("time_control_table", TIME_CONTROL_TABLE, _TIME_CONTROL_LABEL, "win_rate"),
            (
                "time_control_table",
                TIME_CONTROL_TABLE,
                _TIME_CONTROL_LABEL,
                "avg_player_rating",
            ),
        ]
    )
)
