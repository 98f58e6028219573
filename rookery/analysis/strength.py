"""Player strength estimation from game results using the Bradley-Terry model."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rookery.operators.joins import lookup_join
from rookery.session import compute_task_count
from rookery.sources.scratch import materialize, materialize_bucketed, scratch_scope

PAIRS_PER_BLOCK = 500_000
ITERATIONS_PER_CHECKPOINT = 4

# Lower than any player id, so the anchor sorts first in every block.
_ANCHOR_ID = -1


def player_strength(records: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute each player's games, points and strength from ``head_to_head`` records.

    A draw counts as half a win. The model is fitted with Hunter's minorise-maximise (MM) algorithm
    (2004). Each player gets one virtual win and loss against an anchor of strength 1, which keeps
    unbeaten players' strengths finite and fixes the scale. Each iteration scans the pairs once,
    regardless of their game counts.

    Pairs are materialized once in bounded-size blocks and never reshuffled. Each iteration sends a
    player's strength to every block containing their pairs and gets one partial sum back from each.
    """
    spark = records.sparkSession
    with scratch_scope(spark):
        points_a = F.col("wins_a") + F.col("draws") / 2
        pairs = records.select(
            "player_a", "player_b", "games", points_a.alias("points_a")
        )
        pairs = materialize(pairs, "pairs")
        tasks = compute_task_count(pairs, PAIRS_PER_BLOCK)
        players = _assign_player_ids(pairs)
        blocks = materialize_bucketed(
            _build_pair_blocks(pairs, players, tasks), "blocks", tasks, ["block"]
        )
        members = materialize_bucketed(
            _build_block_membership(players, blocks), "members", tasks, ["id"]
        )
        strengths = members.select("id", "blocks", F.lit(1.0).alias("strength"))
        for iteration in range(1, iterations + 1):
            strengths = _improve(blocks, members, strengths, tasks)
            if iteration % ITERATIONS_PER_CHECKPOINT == 0:
                strengths = materialize(strengths, "strengths")
        result = players.join(strengths, "id").select(
            "username", "games", "points", "strength"
        )
        return materialize(result, "player_strength", outlive_scope=True)


def _assign_player_ids(pairs: DataFrame) -> DataFrame:
    """Aggregate totals per player and assign each a numeric ``id``."""
    sides = pairs.selectExpr(
        "stack(2, player_a, points_a, player_b, games - points_a) AS (username, points)",
        "games",
    )
    totals = sides.groupBy("username").agg(
        F.sum("games").alias("games"),
        F.sum("points").alias("points"),
        F.count("*").alias("opponents"),
    )
    # Integer keys join faster than usernames. They are non-deterministic, so materialize them.
    return materialize(
        totals.withColumn("id", F.monotonically_increasing_id()), "players"
    )


def _build_pair_blocks(pairs: DataFrame, players: DataFrame, count: int) -> DataFrame:
    """Return one row per block with its player ids (``members``) and ``pairs``, anchor included.

    A pair's ``a`` and ``b`` are indices into the members sorted by id. Each pair goes to the block
    of the player with fewer opponents, which spreads a high-degree player's pairs over all blocks.
    """
    for side in ("a", "b"):
        key = f"player_{side}"
        ids = players.select("username", "id", "opponents").toDF(
            key, side, f"opponents_{side}"
        )
        counts = players.select("username", "opponents").toDF(key, "count")
        pairs = lookup_join(pairs.drop("points_a"), ids, key, key_counts=counts).drop(
            key
        )
    edges = pairs.selectExpr(
        "IF(opponents_a <= opponents_b, a, b) AS host", "a", "b", "games"
    )
    anchor_edges = players.selectExpr(
        "id AS host", "id AS a", f"{_ANCHOR_ID} AS b", "2 AS games"
    )
    block_keys = _find_partition_keys(pairs.sparkSession, count)
    block = F.lit(block_keys)[
        F.pmod(F.xxhash64("host"), F.lit(len(block_keys))).cast("int")
    ]
    all_edges = (
        edges.unionByName(anchor_edges)
        .withColumn("block", block.cast("bigint"))
        .drop("host")
    )
    sides = all_edges.repartition(count, "block").withColumn(
        "id", F.explode(F.array("a", "b"))
    )
    local_index = F.dense_rank().over(Window.partitionBy("block").orderBy("id")) - 1
    pair = F.struct(
        F.min("place").alias("a"),
        F.max("place").alias("b"),
        (F.sum("games") / 2).alias("games"),
    )
    return (
        sides.withColumn("place", local_index)
        .groupBy("block", "a", "b")
        .agg(pair.alias("pair"))
        .groupBy("block")
        .agg(
            F.array_union(F.collect_list("a"), F.collect_list("b")).alias("members"),
            F.collect_list("pair").alias("pairs"),
        )
    )


def _find_partition_keys(spark: SparkSession, buckets: int) -> list[int]:
    """Find integer keys that hash to distinct buckets. Consecutive keys would collide and skew."""
    candidates = spark.range(20 * buckets).groupBy(F.pmod(F.hash("id"), F.lit(buckets)))
    return sorted(key for _, key in candidates.min("id").collect())


def _build_block_membership(players: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return each player's points and the ``blocks`` that contain their pairs."""
    members = blocks.select("block", F.explode("members").alias("id"))
    return (
        members.join(players.select("id", "points").hint("merge"), "id")
        .groupBy("id", "points")
        .agg(F.collect_list("block").alias("blocks"))
    )


def _improve(
    blocks: DataFrame, members: DataFrame, strengths: DataFrame, tasks: int
) -> DataFrame:
    """Run one MM update. Blocks and members are read one bucket per task and are not shuffled."""
    sorted_strengths = F.sort_array(F.collect_list(F.struct("id", "strength")))
    anchor = F.expr(f"struct({_ANCHOR_ID}L AS id, 1D AS strength)")
    block_strengths = (
        strengths.selectExpr("explode(blocks) AS block", "id", "strength")
        .repartition(tasks, "block")
        .groupBy("block")
        .agg(F.array_prepend(sorted_strengths, anchor).alias("roster"))
    )
    # Look up players before exploding so the roster array is not copied into every pair row.
    pairs = "inline(transform(pairs, p -> struct(roster[p.a] AS a, roster[p.b] AS b, p.games)))"
    total_exposure = F.sum("exposure").alias("exposure")
    # Spark underestimates the size of exploded arrays; the merge hints prevent broadcast joins.
    exposures = (
        blocks.join(block_strengths.hint("merge"), "block")
        .selectExpr("block", pairs)
        .withColumn("exposure", F.expr("games / (a.strength + b.strength)"))
        .selectExpr("block", "explode(array(a.id, b.id)) AS id", "exposure")
        .groupBy("block", "id")
        .agg(total_exposure)
        .repartition(tasks, "id")
        .groupBy("id")
        .agg(total_exposure)
    )
    with_exposure = members.join(exposures.hint("merge"), "id")
    return with_exposure.selectExpr(
        "id", "blocks", "(points + 1) / exposure AS strength"
    )
