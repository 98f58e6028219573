"""Entry points that run each analysis on a folder of warehouse and processed tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery.analysis import (
    estimates,
    games,
    growth,
    network,
    players,
    sequences,
    strength,
)
from rookery.run_dates import PROCESSED_RUN_DATE, WAREHOUSE_RUN_DATE
from rookery.sources.scratch import materialize
from rookery.sources.tables import read_table
from rookery.star.versions import get_latest_profiles, current_sides

_ACTIVITY = "fact_player_monthly_activity"


def _read_tables(
    spark: SparkSession, folder: str, *table_names: str
) -> list[DataFrame]:
    return [read_table(spark, folder, name) for name in table_names]


def growth_accounting(spark: SparkSession, folder: str) -> DataFrame:
    """Count new, retained, returned and churned players per month."""
    return growth.growth_accounting(read_table(spark, folder, _ACTIVITY))


def retention_by_title_tier(spark: SparkSession, folder: str) -> DataFrame:
    """Compute cohort retention for top-titled, other titled and untitled players."""
    return growth.retention_by_title_tier(
        *_read_tables(spark, folder, _ACTIVITY, "dim_players")
    )


def rolling_active_players(spark: SparkSession, folder: str) -> DataFrame:
    """Count daily, weekly and monthly active players for every calendar day."""
    return growth.rolling_active_players(
        *_read_tables(spark, folder, "fact_games", "dim_date")
    )


def segment_migration(spark: SparkSession, folder: str) -> DataFrame:
    """Count recency segment transitions from the warehouse snapshot to the processed snapshot."""
    before, fetches = _read_tables(spark, folder, "dim_players", "processed_players")
    after = get_latest_profiles(fetches).select(
        F.col("player_id").alias("player_key"),
        F.col("last_online_at").cast("date").alias("last_online_date"),
    )
    return growth.segment_migration(
        before, WAREHOUSE_RUN_DATE, after, PROCESSED_RUN_DATE
    )


def player_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return one summary row per player."""
    table_names = "dim_players", "fact_games", "dim_time_class", _ACTIVITY
    return players.player_summary(*_read_tables(spark, folder, *table_names))


def rating_movers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten rating gains per month and time class."""
    return players.rating_movers(
        *_read_tables(spark, folder, "fact_games", "dim_time_class")
    )


def win_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each player's longest and current win streak."""
    return sequences.win_streaks(read_table(spark, folder, "fact_games"))


def games_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Build a cube of games, players and win rate by month, time class and title tier."""
    table_names = "fact_games", "dim_date", "dim_time_class", "dim_players"
    return games.games_cube(*_read_tables(spark, folder, *table_names))


def win_rate_by_rating_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate game results by rating gap, time class and colour."""
    return games.results_by_rating_gap(
        *_read_tables(spark, folder, "fact_games", "dim_time_class")
    )


def head_to_head(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the head-to-head record of every pair of opponents."""
    return network.head_to_head(read_table(spark, folder, "processed_games"))


def opponent_pools(spark: SparkSession, folder: str) -> DataFrame:
    """Group players into pools, the connected components of the opponent graph."""
    return network.opponent_pools(
        current_sides(read_table(spark, folder, "processed_games"))
    )


def player_strength(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each player's strength from game results alone."""
    return strength.player_strength(head_to_head(spark, folder))


def approx_active_players(spark: SparkSession, folder: str) -> DataFrame:
    """Materialize daily sketches and estimate active players per day, per month and overall."""
    sketches = estimates.daily_player_sketches(read_table(spark, folder, "fact_games"))
    return estimates.active_player_estimates(
        materialize(sketches, "daily_player_sketches")
    )


def approx_rating_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute rating percentiles per time class and month."""
    return estimates.rating_quantiles(
        *_read_tables(spark, folder, "fact_games", "dim_time_class")
    )


def approx_engagement_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Assign approximate engagement quartiles, with tied players in the same quartile."""
    return estimates.engagement_quartiles(read_table(spark, folder, "dim_players"))


def approx_busiest_players(spark: SparkSession, folder: str) -> DataFrame:
    """Find accounts with approximately 0.1% of all games or more."""
    return estimates.busiest_players(read_table(spark, folder, "fact_games"))
