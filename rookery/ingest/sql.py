"""DuckDB reference SQL that defines the expected results of the ingest queries."""

from rookery.functions.sql import union_all

_SIDE = '{"username": "VARCHAR", "rating": "INT", "result": "VARCHAR"}'
_ARCHIVE = f"""{{"username": "VARCHAR", "year": "INT", "month": "INT", "games": [{{
    "game_id": "BIGINT", "end_time": "BIGINT", "rated": "BOOLEAN", "time_class": "VARCHAR",
    "rules": "VARCHAR", "white": {_SIDE}, "black": {_SIDE}}}]}}"""
_PROFILE = """{"player_id": "BIGINT", "username": "VARCHAR", "name": "VARCHAR", "title": "VARCHAR",
    "country_code": "VARCHAR", "followers": "BIGINT", "status": "VARCHAR", "league": "VARCHAR",
    "is_streamer": "BOOLEAN", "joined": "BIGINT", "last_online": "BIGINT"}"""


def _parse_and_validate(table: str, schema: str, validation_cases: str) -> str:
    return rf"""
    SELECT *, CASE WHEN regexp_full_match(coalesce(body, ''), '[ \t\r\n]*') THEN 'empty'
                   WHEN object IS NULL THEN 'malformed' {validation_cases} END AS reason
    FROM (SELECT *, json_transform(object, '{schema}') AS doc
          FROM (SELECT *, CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{{')
                               THEN body END AS object
                FROM {table}))"""


def _epoch_to_utc(seconds: str) -> str:
    return f"make_timestamp({seconds} * 1000000)"


_PROFILES = _parse_and_validate(
    "raw_profiles", _PROFILE, "WHEN doc.player_id IS NULL THEN 'missing_field'"
)
_ARCHIVES = _parse_and_validate(
    "raw_archives",
    _ARCHIVE,
    """WHEN doc.username IS NULL OR doc.year IS NULL OR doc.month IS NULL THEN 'missing_field'
       WHEN doc.month NOT BETWEEN 1 AND 12
         OR doc.year NOT BETWEEN 1970 AND 9999 THEN 'bad_month'""",
)
_USABLE_PROFILES = f"(SELECT * FROM ({_PROFILES}) WHERE reason IS NULL)"
_USABLE_ARCHIVES = f"(SELECT * FROM ({_ARCHIVES}) WHERE reason IS NULL)"

REJECTED_DOCUMENTS = f"""
SELECT 'raw_profiles' AS source_table, doc_id, reason FROM ({_PROFILES}) WHERE reason IS NOT NULL
UNION ALL
SELECT 'raw_archives', doc_id, reason FROM ({_ARCHIVES}) WHERE reason IS NOT NULL"""

CURRENT_PROFILES = f"""
SELECT doc.player_id, lower(doc.username) AS username, doc.name, doc.title, doc.country_code,
       doc.followers, doc.status, doc.league, doc.is_streamer, {_epoch_to_utc("doc.joined")} AS joined_at,
       {_epoch_to_utc("doc.last_online")} AS last_online_at, fetched_at
FROM {_USABLE_PROFILES}
QUALIFY row_number() OVER (PARTITION BY doc.player_id ORDER BY fetched_at DESC, doc_id DESC) = 1"""

GAME_SIDES = f"""
WITH listed AS (
    SELECT doc_id, fetched_at, lower(doc.username) AS owner, unnest(doc.games) AS game,
           generate_subscripts(doc.games, 1) AS place
    FROM {_USABLE_ARCHIVES}
), sides AS (
    SELECT *, 'white' AS player_color, game.white AS own, game.black AS other
    FROM listed WHERE lower(game.white.username) = owner
    UNION ALL
    SELECT *, 'black', game.black, game.white
    FROM listed
    WHERE lower(game.black.username) = owner AND lower(game.white.username) IS DISTINCT FROM owner
)
SELECT game.game_id, player_color, owner AS username, lower(other.username) AS opponent_username,
       {_epoch_to_utc("game.end_time")} AS end_time, game.time_class, game.rules, game.rated,
       own.rating AS player_rating, other.rating AS opponent_rating, own.result AS player_result,
       fetched_at
FROM sides WHERE game.game_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY game.game_id, player_color
                           ORDER BY fetched_at DESC, doc_id DESC, place DESC) = 1"""

ACTIVE_MONTHS = f"""
SELECT lower(doc.username) AS username, make_date(doc.year, doc.month, 1) AS activity_month,
       max(fetched_at) AS fetched_at
FROM {_USABLE_ARCHIVES} GROUP BY ALL"""

ARCHIVE_SIZES = f"""
SELECT doc_id, fetched_at, doc.username, doc.year, doc.month,
       coalesce(len(doc.games), 0)::INT AS games
FROM {_USABLE_ARCHIVES}"""

PULL_BACKLOG = f"""
WITH holders AS (
    SELECT lower(username) AS username, first(title ORDER BY fetched_at DESC, title) AS title
    FROM titled_players WHERE username IS NOT NULL GROUP BY ALL
), landed AS (
    SELECT *,
        EXISTS (FROM {_USABLE_PROFILES} WHERE lower(doc.username) = h.username) AS has_profile,
        EXISTS (FROM {_USABLE_ARCHIVES} WHERE lower(doc.username) = h.username) AS has_archive
    FROM holders AS h
)
SELECT * FROM landed WHERE NOT has_profile OR NOT has_archive"""

PROCESSED_TABLES = {
    "processed_players": CURRENT_PROFILES,
    "processed_games": GAME_SIDES,
    "processed_months": ACTIVE_MONTHS,
}

INGEST_SUMMARY = union_all(
    *(
        f"""SELECT '{name}' AS table_name, count(*) AS row_count,
               count(DISTINCT username) AS usernames, (SELECT count(*) FROM {source}) AS documents,
               (SELECT count(*) FROM ({REJECTED_DOCUMENTS}) WHERE source_table = '{source}')
                   AS rejected
        FROM ({PROCESSED_TABLES[name]})"""
        for name, source in [
            ("processed_players", "raw_profiles"),
            ("processed_games", "raw_archives"),
            ("processed_months", "raw_archives"),
        ]
    )
)
