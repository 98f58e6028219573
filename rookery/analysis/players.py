"""Player-level metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rookery.functions.dates import month_start
from rookery.functions.games import is_valid_rating, won
from rookery.functions.ratios import rounded_mean
from rookery.marts.games import pooled_win_rate
from rookery.operators.joins import reference_table_join


def player_summary(
    players: DataFrame, games: DataFrame, time_classes: DataFrame, activity: DataFrame
) -> DataFrame:
    """Return one row per player with game stats, most played time class and last active month."""
    per_class = (
        reference_table_join(games, time_classes, "time_class_key", "left")
        .groupBy("player_key", "time_class")
        .agg(
            F.count("*").alias("games"),
            F.count_if(won()).alias("wins"),
            F.count("result_bucket").alias("results"),
            F.min("game_date").alias("first"),
            F.max("game_date").alias("last"),
            F.max(
                F.when(is_valid_rating("player_rating"), F.col("player_rating"))
            ).alias("peak"),
        )
    )
    class_sort_key = F.when(
        F.isnotnull("time_class"), F.struct(-F.col("games"), "time_class")
    )
    game_stats = per_class.groupBy("player_key").agg(
        F.sum("games").alias("games"),
        pooled_win_rate().alias("win_rate"),
        F.min("first").alias("first_game_date"),
        F.max("last").alias("last_game_date"),
        F.max("peak").alias("peak_rating"),
        F.min(class_sort_key)["time_class"].alias("top_time_class"),
    )
    last_month = F.max("activity_month").alias("last_active_month")
    return (
        players.select("player_key", "username")
        .join(game_stats, "player_key", "left")
        .join(activity.groupBy("player_key").agg(last_month), "player_key", "left")
        .fillna({"games": 0})
    )


def rating_movers(
    games: DataFrame, time_classes: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the top players by month-over-month gain in mean rating, per month and time class.

    Ties share a rank and are all kept. Each task prunes to its top ranks before the final shuffle.
    """
    monthly = (
        reference_table_join(games, time_classes, "time_class_key")
        .filter(is_valid_rating("player_rating"))
        .dropna(subset=["player_key", "game_date"])
        .groupBy(
            month_start("game_date").alias("game_month"), "time_class", "player_key"
        )
        .agg(rounded_mean("player_rating").alias("avg_rating"))
    )
    player_window = Window.partitionBy("player_key", "time_class").orderBy("game_month")
    is_consecutive = F.lag("game_month").over(player_window) == F.add_months(
        "game_month", -1
    )
    gain = F.when(
        is_consecutive, F.col("avg_rating") - F.lag("avg_rating").over(player_window)
    )
    rank_window = Window.partitionBy("game_month", "time_class").orderBy(
        F.desc("rating_gain")
    )
    return (
        monthly.withColumn("rating_gain", gain)
        .filter(F.col("rating_gain") > 0)
        .withColumn("gain_rank", F.rank().over(rank_window))
        .filter(F.col("gain_rank") <= top_n)
    )


def rating_updates(games: DataFrame) -> DataFrame:
    """Project rated games with a valid player rating to the ``current_ratings`` schema."""
    rated_games = games.filter(F.col("rated") & is_valid_rating("player_rating"))
    return rated_games.dropna(
        subset=["player_key", "time_class_key", "game_end_time"]
    ).select(
        "player_key",
        "time_class_key",
        F.col("game_end_time").alias("last_game_time"),
        F.col("game_key").alias("last_game_key"),
        F.col("player_rating").alias("current_rating"),
        F.col("player_rating").alias("peak_rating"),
    )


def current_ratings(updates: DataFrame) -> DataFrame:
    """Return each player's latest and peak rating per time control.

    The output schema matches the input, so earlier results can be merged incrementally with new
    updates in any order.
    """
    latest = F.max(F.struct("last_game_time", "last_game_key", "current_rating"))
    return (
        updates.groupBy("player_key", "time_class_key")
        .agg(latest.alias("latest"), F.max("peak_rating").alias("peak_rating"))
        .select("player_key", "time_class_key", "latest.*", "peak_rating")
    )
