"""Transform parsed documents into flat, typed tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rookery import schemas
from rookery.functions.dates import from_epoch_seconds
from rookery.functions.players import canonical_username
from rookery.ingest.documents import filter_valid_documents
from rookery.operators.latest import latest_per_key

# Deduplication key for one side of a game, and the ordering used to pick its latest record.
SIDE_KEY = ("game_id", "player_color")
DELIVERY_ORDER = ("fetched_at", "doc_id", "position")


def current_profiles(profiles: DataFrame) -> DataFrame:
    """Return one row per player, with all fields taken from their latest valid profile."""
    valid_profiles = filter_valid_documents(profiles).select(
        "doc.player_id",
        canonical_username("doc.username").alias("username"),
        *(f"doc.{attribute}" for attribute in schemas.PROFILE_ATTRIBUTES),
        from_epoch_seconds(F.col("doc.joined")).alias("joined_at"),
        from_epoch_seconds(F.col("doc.last_online")).alias("last_online_at"),
        "fetched_at",
        "doc_id",
    )
    return latest_per_key(valid_profiles, ["player_id"], ["fetched_at", "doc_id"]).drop(
        "doc_id"
    )


def explode_game_sides(archives: DataFrame) -> DataFrame:
    """Explode valid archives into one row per game, from the archive owner's perspective.

    Duplicates are retained. Games without an id, or in which the owner did not play, are dropped.
    If the owner played both sides, they are treated as white.
    """
    games = filter_valid_documents(archives).select(
        "doc_id",
        "fetched_at",
        canonical_username("doc.username").alias("username"),
        F.posexplode("doc.games").alias("position", "game"),
    )
    is_white = canonical_username("game.white.username") == F.col("username")
    is_black = canonical_username("game.black.username") == F.col("username")
    player = F.when(is_white, F.col("game.white")).otherwise(F.col("game.black"))
    opponent = F.when(is_white, F.col("game.black")).otherwise(F.col("game.white"))
    return games.filter(
        F.col("game.game_id").isNotNull() & (is_white | is_black)
    ).select(
        "game.game_id",
        F.when(is_white, "white").otherwise("black").alias("player_color"),
        "username",
        canonical_username(opponent["username"]).alias("opponent_username"),
        from_epoch_seconds(F.col("game.end_time")).alias("end_time"),
        "game.time_class",
        "game.rules",
        "game.rated",
        player["rating"].alias("player_rating"),
        opponent["rating"].alias("opponent_rating"),
        player["result"].alias("player_result"),
        *DELIVERY_ORDER,
    )


def latest_deliveries(sides: DataFrame) -> DataFrame:
    """Deduplicate game sides, keeping the latest record for each game and color."""
    return latest_per_key(sides, SIDE_KEY, DELIVERY_ORDER)


def flatten_games(archives: DataFrame) -> DataFrame:
    """Return one row per game and tracked side; a game in both players' archives yields two."""
    sides = latest_deliveries(explode_game_sides(archives))
    return sides.select(*schemas.PROCESSED_SCHEMAS["processed_games"].names)


def active_months(archives: DataFrame) -> DataFrame:
    """Return one row per player and archived month, whether or not its games were fetched."""
    return (
        filter_valid_documents(archives)
        .groupBy(
            canonical_username("doc.username").alias("username"),
            F.make_date("doc.year", "doc.month", F.lit(1)).alias("activity_month"),
        )
        .agg(F.max("fetched_at").alias("fetched_at"))
    )
