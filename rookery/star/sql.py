"""DuckDB reference SQL defining the expected results of the star-schema queries."""

from rookery.functions.sql import DRAW_CODES, month, over, count_where, union_all

CURRENT_SIDES = """
SELECT DISTINCT ON (game_id, player_color) * FROM processed_games ORDER BY fetched_at DESC"""

CURRENT_PLAYERS = (
    "SELECT DISTINCT ON (player_id) * FROM processed_players ORDER BY fetched_at DESC"
)

_USERNAME_OWNERS = """(
    SELECT lower(username) AS owned_name,
           first(player_id ORDER BY fetched_at DESC, player_id DESC) AS player_key
    FROM processed_players GROUP BY ALL)"""

MONTHLY_ACTIVITY = f"""
SELECT DISTINCT player_key, activity_month, {month("joined_at")} AS cohort_month,
       date_diff('month', joined_at::DATE, activity_month)::INT AS months_since_join,
       true AS is_active
FROM processed_months
JOIN {_USERNAME_OWNERS} ON owned_name = lower(processed_months.username)
JOIN ({CURRENT_PLAYERS}) ON player_id = player_key"""

PLAYER_DIMENSION = f"""
SELECT player_id AS player_key, lower(username) AS username, name, title, country_code, followers,
       status, league, is_streamer, joined_at::DATE AS joined_date,
       {month("joined_at")} AS joined_month, last_online_at::DATE AS last_online_date,
       (SELECT count(*) FROM ({MONTHLY_ACTIVITY}) AS a WHERE a.player_key = p.player_id)::INT
           AS n_active_months
FROM ({CURRENT_PLAYERS}) AS p"""

# These surrogate keys are ranks while Spark's are hashes, so results match up to a key remapping.
TIME_CONTROL_DIMENSION = f"""
SELECT row_number() OVER (ORDER BY time_class, rules) AS time_class_key, time_class, rules,
       list_position(['bullet', 'blitz', 'rapid', 'daily'], time_class) AS speed_rank
FROM (SELECT DISTINCT time_class, rules FROM ({CURRENT_SIDES}))
WHERE time_class IS NOT NULL AND rules IS NOT NULL"""


def _calendar_sql(dates_sql: str) -> str:
    return f"""
    SELECT date, year(date)::INT AS year, quarter(date)::INT AS quarter, month(date)::INT AS month,
           monthname(date) AS month_name, day(date)::INT AS day, isodow(date)::INT AS day_of_week,
           dayname(date) AS day_name, isodow(date) > 5 AS is_weekend,
           {month("date")} AS month_start_date
    FROM (SELECT unnest(generate_series(min(#1), max(#1), INTERVAL 1 DAY))::DATE AS date
          FROM ({dates_sql}))"""


_GAME_DAYS = f"SELECT end_time::DATE FROM ({CURRENT_SIDES})"
CALENDAR = _calendar_sql(_GAME_DAYS)


def _game_facts_sql(time_controls_sql: str, owners_sql: str = _USERNAME_OWNERS) -> str:
    return f"""
    SELECT 2 * game_id + (player_color = 'black')::INT AS game_key, player_key,
           end_time::DATE AS game_date, end_time AS game_end_time, time_class_key, rated,
           player_color, player_rating, player_result, opponent_rating,
           CASE WHEN player_result IN {DRAW_CODES} THEN 'draw'
                WHEN player_result <> 'win' THEN 'loss' ELSE player_result END AS result_bucket,
           player_rating - opponent_rating AS rating_diff
    FROM ({CURRENT_SIDES})
    LEFT JOIN ({time_controls_sql}) USING (time_class, rules)
    LEFT JOIN {owners_sql} ON owned_name = lower(username)"""


GAME_FACTS = _game_facts_sql(TIME_CONTROL_DIMENSION)

STAR_TABLES = {
    "dim_players": PLAYER_DIMENSION,
    "dim_time_class": TIME_CONTROL_DIMENSION,
    "dim_date": CALENDAR,
    "fact_games": GAME_FACTS,
    "fact_player_monthly_activity": MONTHLY_ACTIVITY,
}

_UNRESOLVED_KEY_FILTERS = {"fact_games": "player_key IS NULL OR time_class_key IS NULL"}

EXPORT_SUMMARY = union_all(*(f"""SELECT '{name}' AS table_name, count(*) AS row_count,
               {count_where(_UNRESOLVED_KEY_FILTERS.get(name, "false"))} AS unresolved_rows
        FROM ({query})""" for name, query in STAR_TABLES.items()))

PROFILE_HISTORY = """
WITH starts AS (
    SELECT *
    FROM (SELECT DISTINCT player_id, title, status, league, fetched_at FROM processed_players)
    QUALIFY [title, status, league] IS DISTINCT FROM
        lag([title, status, league]) OVER (PARTITION BY player_id ORDER BY fetched_at)
)
SELECT player_id AS player_key, title, status, league, fetched_at AS valid_from,
       lead(fetched_at) OVER (PARTITION BY player_id ORDER BY fetched_at) AS valid_to,
       valid_to IS NULL AS is_current
FROM starts"""

_EXTENDED_TIME_CONTROLS = f"""
SELECT * FROM dim_time_class
UNION ALL
SELECT (SELECT coalesce(max(time_class_key), 0) FROM dim_time_class)
           + row_number() OVER (ORDER BY time_class, rules), time_class, rules, speed_rank
FROM ({TIME_CONTROL_DIMENSION}) ANTI JOIN dim_time_class USING (time_class, rules)"""

MERGED_GAMES = over(
    """
    SELECT *, if(game_key IN (SELECT game_key FROM fact_games), 'replaced', 'inserted')
        AS merge_action
    FROM incoming
    UNION ALL
    SELECT *, 'kept' FROM fact_games ANTI JOIN incoming USING (game_key)""",
    incoming=_game_facts_sql(_EXTENDED_TIME_CONTROLS),
)

MERGED_PLAYERS = over(
    """
    SELECT *, 'inserted' AS merge_action FROM incoming ANTI JOIN dim_players USING (player_key)
    UNION ALL
    SELECT *, 'unchanged' FROM (FROM incoming INTERSECT FROM dim_players)
    UNION ALL
    SELECT *, 'updated'
    FROM (FROM incoming EXCEPT FROM dim_players) SEMI JOIN dim_players USING (player_key)
    UNION ALL
    SELECT *, 'kept' FROM dim_players ANTI JOIN incoming USING (player_key)""",
    incoming=PLAYER_DIMENSION,
)

NEW_PLAYER_MONTHS = f"""
SELECT * FROM ({MONTHLY_ACTIVITY})
ANTI JOIN fact_player_monthly_activity USING (player_key, activity_month)"""

# When merging a whole pull, usernames with no incoming profile fall back to dim_players.
_ALL_USERNAME_OWNERS = f"""(
    FROM {_USERNAME_OWNERS}
    UNION ALL
    SELECT lower(username), max(player_key)
    FROM dim_players ANTI JOIN {_USERNAME_OWNERS} ON owned_name = lower(username) GROUP BY ALL)"""

_PULLED_GAMES = _game_facts_sql(_EXTENDED_TIME_CONTROLS, _ALL_USERNAME_OWNERS)

_ADDED_MONTHS = f"""
SELECT DISTINCT player_key, activity_month, joined_month AS cohort_month,
       date_diff('month', joined_month, activity_month)::INT AS months_since_join, true AS is_active
FROM processed_months
JOIN {_ALL_USERNAME_OWNERS} ON owned_name = lower(processed_months.username)
JOIN ({MERGED_PLAYERS}) USING (player_key)
ANTI JOIN fact_player_monthly_activity USING (player_key, activity_month)"""

_MERGED_ACTIVITY = f"FROM fact_player_monthly_activity UNION ALL {_ADDED_MONTHS}"

MERGED_STAR_TABLES = {
    "dim_players": f"""
        SELECT * EXCLUDE (merge_action) REPLACE (
            if(merge_action <> 'kept' OR player_key IN (SELECT player_key FROM ({_ADDED_MONTHS})),
               (SELECT count(DISTINCT activity_month) FROM ({_MERGED_ACTIVITY}) AS seen
                WHERE seen.player_key = merged.player_key)::INT,
               n_active_months) AS n_active_months)
        FROM ({MERGED_PLAYERS}) AS merged""",
    "dim_time_class": _EXTENDED_TIME_CONTROLS,
    "dim_date": _calendar_sql(f"SELECT date FROM dim_date UNION ALL {_GAME_DAYS}"),
    "fact_games": over(
        "FROM pulled UNION ALL FROM fact_games ANTI JOIN pulled USING (game_key)",
        pulled=_PULLED_GAMES,
    ),
    "fact_player_monthly_activity": _MERGED_ACTIVITY,
}
