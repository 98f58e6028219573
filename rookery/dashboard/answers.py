"""Queries that answer common stakeholder questions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rookery.dashboard.charts import players_by_segment
from rookery.operators.ranking import top_with_ties


def largest_segment(segments: DataFrame) -> DataFrame:
    """Return the recency segment with the most players, including ties."""
    return top_with_ties(players_by_segment(segments), "players")


def retention_change(retention: DataFrame, start: int = 1, end: int = 6) -> DataFrame:
    """Return average cohort retention ``start`` and ``end`` months after joining, and the delta."""

    def avg_retention_at(offset: int) -> Column:
        return F.avg(
            F.when(F.col("months_since_join") == offset, F.col("retention_rate"))
        )

    return retention.agg(
        avg_retention_at(start).alias(f"retention_month{start}"),
        avg_retention_at(end).alias(f"retention_month{end}"),
        (avg_retention_at(end) - avg_retention_at(start)).alias("retention_delta"),
    )


def best_time_control(performance: DataFrame, min_games: int = 50) -> DataFrame:
    """Return the top time control by win rate with at least ``min_games`` games, including ties."""
    return top_with_ties(performance.filter(F.col("games") >= min_games), "win_rate")
