"""Opponent graph analyses, covering both tracked players and their opponents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rookery.functions.games import result_bucket
from rookery.functions.players import canonical_username
from rookery.operators.components import connected_components
from rookery.operators.joins import lookup_join
from rookery.operators.latest import first_per_key
from rookery.sources.scratch import materialize, scratch_scope


def head_to_head(game_fetches: DataFrame) -> DataFrame:
    """Compute each player pair's head-to-head record. ``player_a`` is the name that sorts first.

    Games are deduplicated to the latest white-side row, falling back to the latest black-side row.
    """
    white_first = F.desc(F.col("player_color") == "white")
    games = first_per_key(
        game_fetches, ["game_id"], [white_first, F.desc("fetched_at")]
    ).select(
        canonical_username("username").alias("own"),
        canonical_username("opponent_username").alias("other"),
        result_bucket(F.col("player_result")).alias("result"),
        "end_time",
    )
    user = F.col("own")
    opponent = F.col("other")
    result = F.col("result")
    return (
        games.filter((user != opponent) & result.isNotNull())
        .groupBy(
            F.least(user, opponent).alias("player_a"),
            F.greatest(user, opponent).alias("player_b"),
        )
        .agg(
            F.count("*").alias("games"),
            F.count_if(
                result == F.when(user < opponent, "win").otherwise("loss")
            ).alias("wins_a"),
            F.count_if(
                result == F.when(user > opponent, "win").otherwise("loss")
            ).alias("wins_b"),
            F.count_if(result == "draw").alias("draws"),
            F.max("end_time").alias("last_played"),
        )
    )


def opponent_pools(sides: DataFrame) -> DataFrame:
    """Assign each player to a pool: their connected component in the opponent graph.

    Ratings are only comparable within a pool. The pool id is the username that sorts first.
    """
    edges = sides.select(
        canonical_username("username").alias("a"),
        canonical_username("opponent_username").alias("b"),
    )
    with scratch_scope(sides.sparkSession):
        members = materialize(
            connected_components(edges), "pool_members", outlive_scope=True
        )
    pools = members.groupBy("component").agg(
        F.min("vertex").alias("pool_id"), F.count("*").alias("pool_size")
    )
    player_pools = lookup_join(members, pools, "component")
    return player_pools.select(
        F.col("vertex").alias("username"), "pool_id", "pool_size"
    )
