"""Metrics from bounded-size sketches, for when an exact scan per query is too expensive."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rookery.functions.dates import month_start
from rookery.functions.games import is_valid_rating
from rookery.operators.joins import reference_table_join

PERCENTILES = (10, 25, 50, 75, 90, 99)


def daily_player_sketches(games: DataFrame, precision: int = 14) -> DataFrame:
    """Build a HyperLogLog sketch of players and an exact game count for each day.

    At the default precision a sketch is at most 16 KB and has a standard error of 0.8%.
    """
    player_sketch = F.hll_sketch_agg("player_key", precision)
    return (
        games.dropna(subset=["player_key", "game_date"])
        .groupBy("game_date")
        .agg(F.count("*").alias("games"), player_sketch.alias("players"))
    )


def active_player_estimates(sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches to games and estimated distinct players by day, month and overall."""
    periods = F.map_from_arrays(
        F.lit(["day", "month", "all"]),
        F.array("game_date", month_start("game_date"), F.lit(None)),
    )
    return (
        sketches.select("*", F.explode(periods).alias("grain", "period_start"))
        .groupBy("grain", "period_start")
        .agg(
            F.sum("games").alias("games"),
            F.hll_sketch_estimate(F.hll_union_agg("players")).alias("approx_players"),
        )
    )


def rating_quantiles(
    games: DataFrame, time_classes: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute player rating percentiles per time class and month.

    There are only a few thousand valid ratings, so a histogram is as compact as a sketch. It is
    also mergeable across tasks and gives exact results.
    """
    group_cols = ["time_class", "game_month"]
    valid_games = games.filter(
        is_valid_rating("player_rating") & F.isnotnull("game_date")
    )
    histogram = (
        reference_table_join(valid_games, time_classes, "time_class_key")
        .withColumn("game_month", month_start("game_date"))
        .groupBy(*group_cols, F.col("player_rating").alias("rating"))
        .count()
    )
    group_window = Window.partitionBy(*group_cols)
    cumulative = histogram.withColumns(
        {
            "games": F.sum("count").over(group_window),
            "up_to": F.sum("count").over(group_window.orderBy("rating")),
        }
    )
    target = F.col("percentile") * F.col("games")
    count_below = F.col("up_to") - F.col("count")
    return (
        cumulative.withColumn("percentile", F.explode(F.lit(list(percentiles))))
        .filter((count_below * 100 < target) & (target <= F.col("up_to") * 100))
        .select(*group_cols, "percentile", "games", "rating")
    )


def engagement_quartiles(
    players: DataFrame, relative_error: float = 0.0001
) -> DataFrame:
    """Assign engagement quartiles from approximate quantiles, avoiding a global sort.

    Unlike in the segments mart, tied players share a quartile, so quartile sizes may differ.
    As in the mart, players with a null active month count go in the last quartile.
    """
    months = F.col("n_active_months")
    cutoffs = players.approxQuantile(
        "n_active_months", [0.25, 0.5, 0.75], relative_error
    )
    quartile = sum(((months > cutoff).cast("int") for cutoff in cutoffs), F.lit(1))
    quartile = F.when(months.isNull(), 4).otherwise(quartile)
    return players.select("player_key", months, quartile.alias("engagement_quartile"))


def busiest_players(games: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find heavy hitters with about ``min_share`` of games or more, without counting every player.

    Each task keeps a fixed-size frequent-items sketch and emits only its top k. This undercounts
    any account by less than ``min_share / 4`` of the task's rows, and hence of all rows. Every
    account at or above ``min_share`` is therefore returned, and none below half of it.
    """
    top_k = math.ceil(10 / min_share)
    max_tracked = math.ceil(40 / min_share)
    return (
        games.dropna(subset="player_key")
        .groupBy(F.spark_partition_id())
        .agg(
            F.expr(f"approx_top_k(player_key, {top_k}, {max_tracked})").alias("leaders")
        )
        .select(F.inline("leaders"))
        .groupBy(F.col("item").alias("player_key"))
        .agg(F.sum("count").alias("approx_games"))
        .withColumn("total_games", games.agg(F.count("player_key")).scalar())
        .filter(F.col("approx_games") >= F.col("total_games") * min_share * 0.75)
    )
