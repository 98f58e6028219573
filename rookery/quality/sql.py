"""DuckDB reference SQL defining the expected results of the data quality queries."""

from rookery import schemas
from rookery.functions.sql import DRAW_CODES, RUN_DATE, over, union_all
from rookery.marts.sql import DAILY_GAMES, TIME_CLASS_PERFORMANCE, build_mart_queries
from rookery.star.sql import CURRENT_SIDES, MERGED_GAMES

_ACTIVITY = "fact_player_monthly_activity"
_UNKNOWN_PLAYER = "NOT IN (SELECT player_key FROM dim_players)"
_UNKNOWN_TIME_CONTROL = "NOT IN (SELECT time_class_key FROM dim_time_class)"
_INVALID_BUCKET = "NOT IN ('win', 'loss', 'draw')"
_RATING_OUT_OF_RANGE = "NOT BETWEEN 100 AND 3600"
_FRACTION_OUT_OF_RANGE = "NOT BETWEEN 0 AND 1"
_RATING_DIFF_MISMATCH = "rating_diff <> player_rating::BIGINT - opponent_rating"


def _violations_sql(value_alias: str | None, *checks: tuple[str, str, str]) -> str:
    """Build SQL selecting the rows that match each (table, column, violation predicate)."""
    return union_all(
        *(
            f"""SELECT '{table}' AS table_name, '{column}' AS column_name, #1 AS row_key
                   {f", {column} AS {value_alias}" if value_alias else ""}
            FROM {table} WHERE {column} {predicate} AND ({column} IS NOT NULL) = {bool(value_alias)}"""
            for table, column, predicate in checks
        )
    )


MISSING_VALUES = _violations_sql(
    None,
    ("dim_players", "username", "IS NULL"),
    ("fact_games", "player_key", "IS NULL"),
    ("fact_games", "player_rating", "IS NULL"),
    (_ACTIVITY, "player_key", "IS NULL"),
)
ORPHANED_KEYS = _violations_sql(
    "missing_key",
    ("fact_games", "player_key", _UNKNOWN_PLAYER),
    ("fact_games", "time_class_key", _UNKNOWN_TIME_CONTROL),
    (_ACTIVITY, "player_key", _UNKNOWN_PLAYER),
)
OUT_OF_RANGE = _violations_sql(
    "bad_value",
    ("fact_games", "player_rating", _RATING_OUT_OF_RANGE),
    (_ACTIVITY, "months_since_join", "< 0"),
)
FUTURE_DATES = _violations_sql(
    "future_date",
    ("fact_games", "game_date", f"> {RUN_DATE}"),
    (_ACTIVITY, "activity_month", f"> {RUN_DATE}"),
)

INCONSISTENT_ROWS = f"""
SELECT 'dim_players' AS table_name, player_key AS row_key
FROM dim_players WHERE last_online_date < joined_date
UNION ALL
SELECT 'fact_games', game_key
FROM fact_games WHERE (player_result = 'win') <> (result_bucket = 'win')
UNION ALL
SELECT '{_ACTIVITY}', player_key FROM {_ACTIVITY} WHERE activity_month < cohort_month"""

DUPLICATE_GAME_KEYS = """
SELECT game_key, count(*) AS n_records FROM fact_games GROUP BY ALL HAVING count(game_key) > 1"""

DUPLICATE_PLAYER_MONTHS = f"""
SELECT player_key, activity_month, count(*) AS n_records
FROM {_ACTIVITY} GROUP BY ALL HAVING n_records > 1"""

INVALID_RESULT_BUCKETS = f"""
SELECT result_bucket, count(*) AS n_records
FROM fact_games WHERE result_bucket {_INVALID_BUCKET} GROUP BY ALL"""

JOIN_DATE_COMPLETENESS = """
SELECT count(*) AS total_rows, count(joined_date) AS filled_rows,
       filled_rows / nullif(total_rows, 0) AS filled_share,
       100 * filled_rows >= 99 * total_rows AS passed
FROM dim_players"""

RATING_DIFF_MISMATCHES = f"""
SELECT game_key, player_rating, opponent_rating, rating_diff FROM fact_games WHERE {_RATING_DIFF_MISMATCH}"""


def _daily_mismatches_sql(mart: str, facts: str) -> str:
    return f"""
    SELECT game_date, games_played, n_fact
    FROM ({mart})
    NATURAL FULL JOIN (SELECT game_date, count(*) AS n_fact FROM ({facts}) GROUP BY ALL)
    WHERE games_played IS DISTINCT FROM n_fact"""


def _unmatched_players_sql(segments: str, players: str) -> str:
    return f"""
    SELECT #1 AS player_key, 'segments' AS only_in FROM ({segments} EXCEPT {players})
    UNION ALL
    SELECT #1, 'players' FROM ({players} EXCEPT {segments})"""


STALE_DAYS = _daily_mismatches_sql(DAILY_GAMES, MERGED_GAMES)

UNMATCHED_PLAYERS = _unmatched_players_sql(
    "SELECT player_key FROM dim_players", "SELECT player_id FROM processed_players"
)

MISMATCHED_TOTALS = f"""
SELECT * FROM (SELECT sum(games)::BIGINT AS mart_total FROM ({TIME_CLASS_PERFORMANCE}))
POSITIONAL JOIN (SELECT count(*) AS fact_total FROM fact_games) WHERE mart_total <> fact_total"""


def _check_result_sql(table: str, column: str, kind: str, violations: str) -> str:
    return f"""SELECT '{table}' AS table_name, '{column}' AS column_name, '{kind}' AS kind,
        count(*) AS failures, count(*) = 0 AS passed FROM ({violations})"""


def _row_check_sql(table: str, column: str, kind: str, predicate: str) -> str:
    return _check_result_sql(
        table, column, kind, f"FROM {table} WHERE {column} {predicate}"
    )


def _not_null_check_sql(table: str, column: str) -> str:
    return _row_check_sql(table, column, "not_null", "IS NULL")


def _range_check_sql(table: str, column: str, predicate: str) -> str:
    return _row_check_sql(table, column, "accepted_range", predicate)


def _relationship_check_sql(table: str, column: str, predicate: str) -> str:
    return _row_check_sql(
        table, column, "relationships", f"IS NOT NULL AND {column} {predicate}"
    )


def _accepted_values_check_sql(table: str, column: str, predicate: str) -> str:
    invalid_values = f"SELECT DISTINCT {column} FROM {table} WHERE {column} {predicate}"
    return _check_result_sql(table, column, "accepted_values", invalid_values)


def _key(table: str, column: str) -> str:
    duplicate_keys = (
        f"SELECT {column} FROM {table} GROUP BY {column} HAVING count({column}) > 1"
    )
    return union_all(
        _check_result_sql(table, column, "unique", duplicate_keys),
        _not_null_check_sql(table, column),
    )


def _star_report_sql(run_date: str) -> str:
    completeness_failure = f"FROM ({JOIN_DATE_COMPLETENESS}) WHERE NOT passed"
    return union_all(
        _key("dim_players", "player_key"),
        _not_null_check_sql("dim_players", "username"),
        _check_result_sql(
            "dim_players", "joined_date", "not_null_proportion", completeness_failure
        ),
        _key("dim_time_class", "time_class_key"),
        _key("dim_date", "date"),
        _key("fact_games", "game_key"),
        _not_null_check_sql("fact_games", "player_key"),
        _relationship_check_sql("fact_games", "player_key", _UNKNOWN_PLAYER),
        _relationship_check_sql("fact_games", "time_class_key", _UNKNOWN_TIME_CONTROL),
        _accepted_values_check_sql("fact_games", "result_bucket", _INVALID_BUCKET),
        _not_null_check_sql("fact_games", "player_rating"),
        _range_check_sql("fact_games", "player_rating", _RATING_OUT_OF_RANGE),
        _row_check_sql("fact_games", "game_date", "not_in_future", f"> {run_date}"),
        _not_null_check_sql(_ACTIVITY, "player_key"),
        _relationship_check_sql(_ACTIVITY, "player_key", _UNKNOWN_PLAYER),
        _range_check_sql(_ACTIVITY, "months_since_join", "< 0"),
    )


def _mart_report_sql(run_date: str) -> str:
    retention, funnel, segments, performance, daily, _ = build_mart_queries(run_date)
    duplicate_keys = f"""SELECT count(*) AS n FROM {retention}
        GROUP BY cohort_month, months_since_join HAVING n > 1"""
    report = union_all(
        _check_result_sql(
            retention, "cohort_month", "unique_combination", duplicate_keys
        ),
        _not_null_check_sql(retention, "retention_rate"),
        _range_check_sql(retention, "retention_rate", _FRACTION_OUT_OF_RANGE),
        _range_check_sql(retention, "cohort_size", "< 3"),
        _range_check_sql(retention, "months_since_join", "NOT BETWEEN 0 AND 11"),
        _key(funnel, "cohort_month"),
        _range_check_sql(funnel, "players_joined", "< 1"),
        _row_check_sql(funnel, "activated_month0", "expression", "> players_joined"),
        _row_check_sql(funnel, "active_by_month6", "expression", "< active_by_month3"),
        _row_check_sql(
            funnel, "pct_retained_month6", "expression", "< pct_active_by_month3"
        ),
        _range_check_sql(funnel, "pct_retained_month6", _FRACTION_OUT_OF_RANGE),
        _range_check_sql(performance, "games", "< 1"),
        _range_check_sql(performance, "win_rate", _FRACTION_OUT_OF_RANGE),
        _range_check_sql(performance, "avg_player_rating", _RATING_OUT_OF_RANGE),
        _not_null_check_sql(daily, "game_date"),
        _row_check_sql(daily, "game_date", "not_in_future", f"> {run_date}"),
        _range_check_sql(daily, "games_played", "< 1"),
        _range_check_sql(daily, "win_rate", _FRACTION_OUT_OF_RANGE),
        _key(segments, "player_key"),
        _range_check_sql(segments, "tenure_months", "< 0"),
        _accepted_values_check_sql(
            segments,
            "recency_segment",
            "NOT IN ('active', 'lapsing', 'at_risk', 'churned')",
        ),
        _accepted_values_check_sql(
            segments, "title_tier", "NOT IN ('top_title', 'other_titled', 'untitled')"
        ),
        _accepted_values_check_sql(
            segments, "engagement_quartile", "NOT IN (1, 2, 3, 4)"
        ),
    )
    return over(report, **build_mart_queries(run_date))


def _reconciliation_report_sql(run_date: str) -> str:
    retention, _, segments, performance, daily, _ = build_mart_queries(run_date)
    daily_mismatches = _daily_mismatches_sql(f"FROM {daily}", "FROM fact_games")
    unmatched_keys = _unmatched_players_sql(
        *(f"SELECT player_key FROM {t}" for t in (segments, "dim_players"))
    )
    report = union_all(
        _check_result_sql(daily, "games_played", "daily_reconciles", daily_mismatches),
        _check_result_sql(
            "fact_games", "rating_diff", "rating_diff", RATING_DIFF_MISMATCHES
        ),
        _row_check_sql(retention, "active_players", "retention_bound", "> cohort_size"),
        _check_result_sql(segments, "player_key", "segments_cover", unmatched_keys),
        _check_result_sql(performance, "games", "totals_reconcile", MISMATCHED_TOTALS),
    )
    return over(report, **build_mart_queries(run_date))


def build_gate_report_sql(run_date: str) -> str:
    """Build SQL reporting failure counts for all 50 quality gate checks."""
    return union_all(
        _star_report_sql(run_date),
        _mart_report_sql(run_date),
        _reconciliation_report_sql(run_date),
    )


GATE_REPORT = build_gate_report_sql(RUN_DATE)
STAR_REPORT = _star_report_sql(RUN_DATE)
MART_REPORT = _mart_report_sql(RUN_DATE)
RECONCILIATION_REPORT = f"SELECT kind AS check_name, failures, passed FROM ({_reconciliation_report_sql(RUN_DATE)})"

_REJECTION_REASONS = f"""
    CASE WHEN player_key IS NULL OR player_key {_UNKNOWN_PLAYER} THEN 'unknown_player' END,
    CASE WHEN time_class_key IS NULL OR time_class_key {_UNKNOWN_TIME_CONTROL} THEN 'unknown_time_class' END,
    CASE WHEN result_bucket {_INVALID_BUCKET} THEN 'bad_result' END,
    CASE WHEN player_rating IS NULL OR player_rating {_RATING_OUT_OF_RANGE} THEN 'bad_rating' END,
    CASE WHEN {_RATING_DIFF_MISMATCH} THEN 'bad_rating_diff' END,
    CASE WHEN game_date IS NULL OR game_date > {RUN_DATE} THEN 'bad_date' END"""

_GAMES_WITH_REASONS = f"""
SELECT *, concat_ws(',',
    CASE WHEN count(*) OVER (PARTITION BY game_key) > 1 THEN 'repeated_key' END,
    {_REJECTION_REASONS}) AS reasons
FROM (SELECT DISTINCT * FROM fact_games)"""

QUARANTINED_GAMES = f"SELECT * FROM ({_GAMES_WITH_REASONS}) WHERE reasons <> ''"
ACCEPTED_GAMES = (
    f"SELECT * EXCLUDE (reasons) FROM ({_GAMES_WITH_REASONS}) WHERE reasons = ''"
)

OUTCOMES_PER_DAY = f"""
SELECT game_date, outcome, count(*) AS n_records
FROM (SELECT game_date, coalesce({_REJECTION_REASONS}, 'accepted') AS outcome FROM fact_games) GROUP BY ALL"""

CONFLICTING_SIDES = f"""
WITH sides AS (
    SELECT *, CASE WHEN player_result = 'win' THEN 1 WHEN player_result IN {DRAW_CODES} THEN 0
                   WHEN player_result IS NOT NULL THEN -1 END AS score
    FROM ({CURRENT_SIDES})
)
SELECT game_id, concat_ws(',',
    CASE WHEN lower(w.username) <> lower(b.opponent_username)
           OR lower(b.username) <> lower(w.opponent_username) THEN 'players' END,
    CASE WHEN w.player_rating <> b.opponent_rating
           OR b.player_rating <> w.opponent_rating THEN 'ratings' END,
    CASE WHEN w.score + b.score <> 0 THEN 'result' END,
    CASE WHEN w.end_time <> b.end_time THEN 'end_time' END,
    CASE WHEN w.time_class <> b.time_class OR w.rules <> b.rules THEN 'time_control' END
    ) AS disagreements
FROM sides AS w JOIN sides AS b USING (game_id)
WHERE w.player_color = 'white' AND b.player_color = 'black' AND disagreements <> ''"""

STALE_MONTH_COUNTS = f"""
SELECT player_key, n_active_months, count(DISTINCT activity_month) AS months_in_fact
FROM dim_players LEFT JOIN {_ACTIVITY} USING (player_key)
GROUP BY player_key, n_active_months HAVING n_active_months IS DISTINCT FROM months_in_fact"""

FETCH_LATENESS = """
WITH sides AS (
    SELECT max(fetched_at)::DATE - last(end_time ORDER BY fetched_at)::DATE AS days,
           count(DISTINCT fetched_at) AS fetches,
           count(DISTINCT (end_time, player_rating, opponent_rating, player_result)) AS versions
    FROM processed_games GROUP BY game_id, player_color
)
SELECT floor(days / 7)::INT AS weeks_to_settle, count(*) AS sides,
       count(*) FILTER (fetches > 1) AS refetched, count(*) FILTER (versions > 1) AS corrected
FROM sides GROUP BY ALL"""

COLUMN_PROFILE = union_all(
    *(
        f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
               count(*) FILTER ({column} IS NULL) AS null_count,
               min({column})::VARCHAR AS min_value, max({column})::VARCHAR AS max_value
        FROM {table}"""
        for table, schema in schemas.STAR_SCHEMAS.items()
        for column in schema.names
    )
)
