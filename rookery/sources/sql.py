"""Expected results of the exports and loads, as DuckDB SQL reference queries."""

from rookery import schemas
from rookery.functions.sql import union_all

SOURCE_SIZES = union_all(
    *(
        f"""SELECT '{name}' AS table_name, count(*) AS row_count,
               (SELECT count(*) FROM (DESCRIBE {name}))::INT AS column_count FROM {name}"""
        for name in schemas.STAR_SCHEMAS
    )
)

UNCHANGED_FETCHES = "SELECT * FROM processed_games"
UNCHANGED_PLAYERS = "SELECT * FROM dim_players"
UNCHANGED_GAMES = "SELECT * FROM fact_games"
