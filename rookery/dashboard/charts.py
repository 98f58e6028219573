"""Queries for the six dashboard charts. Each reads a single mart."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rookery.dashboard.metrics import Metric, metric_query

_TIME_CONTROL_DIMENSIONS = ("time_class", "rules")
_TIME_CONTROL_MEASURES = ("games", "win_rate", "avg_player_rating")


def total_games(daily: DataFrame) -> DataFrame:
    """Return the total game count, or null if there are no games."""
    return metric_query(daily, [Metric("games", "sum", "games_played")])


def avg_retention_curve(retention: DataFrame) -> DataFrame:
    """Return average retention for each month since joining.

    Cohorts are weighted equally. A cohort with no row for a month is excluded from that month.
    """
    metric = Metric("avg_retention", "avg", "retention_rate")
    return metric_query(retention, [metric], axis="months_since_join")


def games_per_day(daily: DataFrame) -> DataFrame:
    """Return the game count per day."""
    return metric_query(
        daily, [Metric("games", "sum", "games_played")], axis="game_date"
    )


def players_by_segment(segments: DataFrame) -> DataFrame:
    """Return the player count per recency segment, in descending order."""
    metric = Metric("players", "count", "player_key")
    return metric_query(segments, [metric], series=["recency_segment"]).orderBy(
        F.desc("players")
    )


def month6_by_cohort(funnel: DataFrame) -> DataFrame:
    """Return each cohort's share of players who were active at any time in months 1 to 6."""
    metric = Metric("pct_month6", "avg", "pct_retained_month6")
    return metric_query(funnel, [metric], axis="cohort_month")


def time_control_table(performance: DataFrame) -> DataFrame:
    """Return the measures for each time control, sorted by game count descending."""
    sorted_df = performance.orderBy(F.desc("games"), *_TIME_CONTROL_DIMENSIONS)
    return sorted_df.select(*_TIME_CONTROL_DIMENSIONS, *_TIME_CONTROL_MEASURES)


class Chart(NamedTuple):
    """A chart definition: its query, source mart, dimension columns and source measure columns."""

    query: Callable[[DataFrame], DataFrame]
    mart: str
    keys: tuple[str, ...]
    figures: tuple[str, ...]


CHARTS = {
    "total_games": Chart(total_games, "mart_daily_games", (), ("games_played",)),
    "avg_retention_curve": Chart(
        avg_retention_curve,
        "mart_retention",
        ("months_since_join",),
        ("retention_rate",),
    ),
    "games_per_day": Chart(
        games_per_day, "mart_daily_games", ("game_date",), ("games_played",)
    ),
    "players_by_segment": Chart(
        players_by_segment,
        "mart_player_segments",
        ("recency_segment",),
        ("player_key",),
    ),
    "month6_by_cohort": Chart(
        month6_by_cohort,
        "mart_growth_funnel",
        ("cohort_month",),
        ("pct_retained_month6",),
    ),
    "time_control_table": Chart(
        time_control_table,
        "mart_time_class_performance",
        _TIME_CONTROL_DIMENSIONS,
        _TIME_CONTROL_MEASURES,
    ),
}
