"""Marts built on the games fact table.

Each mart pre-aggregates the facts by key before joining dimensions. This avoids shuffling raw game
rows and prevents skew, even if a single account has a third of all games.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rookery.functions.dates import month_start
from rookery.functions.games import win_rate, won
from rookery.functions.ratios import rate, rounded_quotient
from rookery.operators.joins import reference_table_join

MONTHLY_GRAIN = ("player_key", "time_class_key", "game_month")


def aggregate_game_totals(games: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Aggregate counts and sums per group. The measures are additive, so they roll up exactly."""
    return games.groupBy(*group_cols).agg(
        F.count("*").alias("games"),
        F.count_if(won()).alias("wins"),
        F.count("result_bucket").alias("results"),
        F.sum("player_rating").alias("rating_sum"),
        F.count("player_rating").alias("ratings"),
    )


def aggregate_monthly_totals(games: DataFrame) -> DataFrame:
    """Aggregate game totals per player, time control and month."""
    return aggregate_game_totals(
        games.withColumn("game_month", month_start("game_date")), *MONTHLY_GRAIN
    )


def pooled_win_rate() -> Column:
    """Roll up ``aggregate_game_totals`` output to the win rate among games with a result."""
    return rate(F.sum("wins"), F.sum("results"))


def pooled_rating() -> Column:
    """Roll up ``aggregate_game_totals`` output to the mean rating, rounded to an integer."""
    return rounded_quotient(F.sum("rating_sum"), F.sum("ratings")).cast("int")


def daily_games(games: DataFrame, player: str = "player_key") -> DataFrame:
    """Compute game count, distinct players and win rate per day, including null dates."""
    return games.groupBy("game_date").agg(
        F.count("*").alias("games_played"),
        F.count_distinct(player).alias("distinct_players"),
        win_rate().alias("win_rate"),
    )


def time_class_performance(games: DataFrame, time_classes: DataFrame) -> DataFrame:
    """Compute game count, win rate and mean rating per time control.

    Games with no matching time control are excluded.
    """
    return build_performance_from_totals(
        aggregate_game_totals(games, "time_class_key"), time_classes
    )


def build_performance_from_totals(
    totals: DataFrame, time_classes: DataFrame
) -> DataFrame:
    """Build the time-control mart from ``aggregate_game_totals`` grouped by ``time_class_key``."""
    return (
        reference_table_join(totals, time_classes, "time_class_key")
        .groupBy("time_class", "rules")
        .agg(
            F.sum("games").alias("games"),
            pooled_win_rate().alias("win_rate"),
            pooled_rating().alias("avg_player_rating"),
        )
    )


def rating_trend(
    games: DataFrame, players: DataFrame, time_classes: DataFrame
) -> DataFrame:
    """Compute mean rating and game count per username, title, month and time class.

    Rule variants of a time class are grouped together, as are accounts with the same name and
    title. Games with no matching player or time control are excluded.
    """
    return build_rating_trend_from_totals(
        aggregate_monthly_totals(games), players, time_classes
    )


def build_rating_trend_from_totals(
    totals: DataFrame, players: DataFrame, time_classes: DataFrame
) -> DataFrame:
    """Build the rating-trend mart from ``aggregate_monthly_totals`` output."""
    return (
        reference_table_join(totals, time_classes, "time_class_key")
        .join(players, "player_key")
        .groupBy("username", "title", "game_month", "time_class")
        .agg(pooled_rating().alias("avg_rating"), F.sum("games").alias("games"))
    )
