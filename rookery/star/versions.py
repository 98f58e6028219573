"""Deduplicate the processed tables, which retain every fetch, to their latest records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rookery.functions.players import canonical_username
from rookery.ingest.reshape import SIDE_KEY
from rookery.operators.latest import latest_per_key


def current_sides(game_fetches: DataFrame) -> DataFrame:
    """Return the latest record for each game side, since later fetches correct earlier ones."""
    return latest_per_key(game_fetches, SIDE_KEY, ["fetched_at"])


def get_latest_profiles(player_fetches: DataFrame) -> DataFrame:
    """Return the latest profile for each player. Nulls are not filled from older fetches."""
    return latest_per_key(player_fetches, ["player_id"], ["fetched_at"])


def resolve_username_owners(player_fetches: DataFrame) -> DataFrame:
    """Map each canonical ``username`` to the ``player_key`` of its owner.

    Games and archives identify players only by username, and usernames can be reassigned. Each one
    maps to the player most recently fetched with it, so a renamed player keeps their old games
    until another player takes that username.
    """
    candidates = player_fetches.dropna(subset="username").select(
        canonical_username("username").alias("username"),
        F.col("player_id").alias("player_key"),
        "fetched_at",
    )
    return latest_per_key(candidates, ["username"], ["fetched_at", "player_key"]).drop(
        "fetched_at"
    )
