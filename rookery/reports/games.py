"""Common game reports. Each takes a SparkSession and a folder of warehouse tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery.functions.dates import month_start
from rookery.functions.games import (
    RESULT_BUCKETS,
    has_rated_outcome,
    rating_gap,
    win_rate,
    won,
)
from rookery.functions.ratios import rounded_mean
from rookery.marts.queries import dim_date, dim_players, dim_time_class, fct_games
from rookery.operators.joins import reference_table_join, lookup_join
from rookery.operators.ranking import top_with_ties


def _count_games_by(spark: SparkSession, folder: str, column: str) -> DataFrame:
    games = fct_games(spark, folder).dropna(subset=column)
    return games.groupBy(column).agg(F.count("*").alias("games"))


def game_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the game fact table in one row: total games, rated games and date range."""
    return fct_games(spark, folder).agg(
        F.count("*").alias("games"),
        F.sum(F.col("rated").cast("int")).alias("rated_games"),
        F.min("game_date").alias("first_game_date"),
        F.max("game_date").alias("last_game_date"),
    )


def missing_results_alert(spark: SparkSession, folder: str) -> DataFrame:
    """Return one alert row only if any game has a null result, which excludes it from win rates."""
    totals = fct_games(spark, folder).agg(
        F.count("*").alias("games"), F.count("result_bucket").alias("games_with_result")
    )
    return totals.filter(F.col("games_with_result") < F.col("games"))


def games_with_time_control(spark: SparkSession, folder: str) -> DataFrame:
    """Join games to their time class and rules, dropping games with an unknown time control."""
    games = fct_games(spark, folder).select(
        "game_key", "player_key", "time_class_key", "game_date", "result_bucket"
    )
    enriched = reference_table_join(
        games, dim_time_class(spark, folder), "time_class_key"
    )
    return enriched.select(
        "game_key", "player_key", "game_date", "time_class", "rules", "result_bucket"
    )


def game_log(spark: SparkSession, folder: str) -> DataFrame:
    """Return games enriched with the time control and the player's username and title."""
    players = dim_players(spark, folder).select("player_key", "username", "title")
    return lookup_join(games_with_time_control(spark, folder), players, "player_key")


def upset_wins(spark: SparkSession, folder: str, margin: int = 200) -> DataFrame:
    """Return games won against an opponent rated at least ``margin`` points higher."""
    is_upset = has_rated_outcome() & won() & (rating_gap() <= -margin)
    upsets = fct_games(spark, folder).filter(is_upset)
    return upsets.select(
        "game_key", "player_key", "game_date", "player_rating", "opponent_rating"
    )


def win_rate_by_color(spark: SparkSession, folder: str) -> DataFrame:
    """Return the game count and win rate by color to measure first-move advantage."""
    by_color = fct_games(spark, folder).groupBy("player_color")
    return by_color.agg(F.count("*").alias("games"), win_rate().alias("win_rate"))


def results_per_month(spark: SparkSession, folder: str) -> DataFrame:
    """Count games per month, with one column per result bucket."""
    counts = [
        F.count_if(F.col("result_bucket") == b).alias(f"{b}_games")
        for b in RESULT_BUCKETS
    ]
    month = month_start("game_date").alias("game_month")
    return fct_games(spark, folder).groupBy(month).agg(*counts)


def mean_ratings_per_month(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly mean ratings of tracked players and their opponents to show rating drift."""
    games = fct_games(spark, folder).filter(has_rated_outcome())
    return games.groupBy(month_start("game_date").alias("game_month")).agg(
        F.avg("player_rating").alias("avg_player_rating"),
        F.avg("opponent_rating").alias("avg_opponent_rating"),
    )


def games_by_weekday_and_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Count games by the weekday (Monday = 1) and hour of their UTC end time to show site load."""
    games = fct_games(spark, folder).dropna(subset="game_end_time")
    weekday = (F.weekday(F.col("game_end_time").cast("date")) + 1).alias("day_of_week")
    hour = F.hour("game_end_time").alias("hour")
    return games.groupBy(weekday, hour).agg(F.count("*").alias("games"))


def games_per_player_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Count players by number of games played."""
    game_counts = _count_games_by(spark, folder, "player_key")
    return game_counts.groupBy("games").agg(F.count("*").alias("players"))


def regular_players(spark: SparkSession, folder: str) -> DataFrame:
    """Return players with an above-average game count among players with at least one game."""
    game_counts = _count_games_by(spark, folder, "player_key")
    return game_counts.filter(F.col("games") > game_counts.agg(F.avg("games")).scalar())


def busiest_day(spark: SparkSession, folder: str) -> DataFrame:
    """Return the date with the most games, including ties."""
    return top_with_ties(_count_games_by(spark, folder, "game_date"), "games")


def calendar_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Full outer join the date dimension to daily game counts to show gaps in either."""
    calendar = dim_date(spark, folder).select(
        F.col("date").alias("game_date"), F.lit(True).alias("in_calendar")
    )
    coverage = calendar.join(
        _count_games_by(spark, folder, "game_date"), "game_date", "full"
    )
    return coverage.fillna({"in_calendar": False, "games": 0})


def performance_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each player's mean performance rating: opponent rating, +400 if won, -400 if lost."""
    is_loss = F.col("result_bucket") == "loss"
    performance = F.col("opponent_rating") + 400 * (
        won().cast("int") - is_loss.cast("int")
    )
    games = (
        fct_games(spark, folder).filter(has_rated_outcome()).dropna(subset="player_key")
    )
    return (
        games.withColumn("performance", performance)
        .groupBy("player_key")
        .agg(
            F.count("*").alias("games"),
            rounded_mean("performance").alias("performance_rating"),
        )
    )
