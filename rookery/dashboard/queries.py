"""Entry points that run chart and stakeholder queries on a folder of warehouse tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rookery.dashboard import answers, charts
from rookery.dashboard.metrics import Metric, metric_query, raw_query
from rookery.dashboard.refresh import chart_points, refresh_charts
from rookery.marts import queries as marts
from rookery.marts.build import write_analytical_marts
from rookery.marts.segments import derive_segment_attributes
from rookery.run_dates import WAREHOUSE_RUN_DATE
from rookery.sources.scratch import new_scratch_path
from rookery.sources.store import TableStore
from rookery.sources.tables import TableFolder


def total_games(spark: SparkSession, folder: str) -> DataFrame:
    """Return the total game count."""
    return charts.total_games(marts.mart_daily_games(spark, folder))


def avg_retention_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Return average retention across cohorts for each month since joining."""
    return charts.avg_retention_curve(marts.mart_retention(spark, folder))


def games_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Return the game count per day."""
    return charts.games_per_day(marts.mart_daily_games(spark, folder))


def players_by_segment(
    spark: SparkSession, folder: str, run_date: date = WAREHOUSE_RUN_DATE
) -> DataFrame:
    """Return the player count per recency segment, in descending order."""
    return charts.players_by_segment(
        derive_segment_attributes(marts.dim_players(spark, folder), run_date)
    )


def month6_by_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """Return each cohort's share of players who were active in months 1 to 6."""
    return charts.month6_by_cohort(marts.mart_growth_funnel(spark, folder))


def time_control_table(spark: SparkSession, folder: str) -> DataFrame:
    """Return the measures for each time control, sorted by game count descending."""
    return charts.time_control_table(marts.mart_time_class_performance(spark, folder))


def largest_segment(
    spark: SparkSession, folder: str, run_date: date = WAREHOUSE_RUN_DATE
) -> DataFrame:
    """Return the recency segment with the most players."""
    return answers.largest_segment(
        derive_segment_attributes(marts.dim_players(spark, folder), run_date)
    )


def retention_change(spark: SparkSession, folder: str) -> DataFrame:
    """Return the change in average retention from month 1 to month 6."""
    return answers.retention_change(marts.mart_retention(spark, folder))


def best_time_control(spark: SparkSession, folder: str) -> DataFrame:
    """Return the time control with the highest win rate among those with at least 50 games."""
    return answers.best_time_control(marts.mart_time_class_performance(spark, folder))


def monthly_rating_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Return game count, average rating and player count by month and time class."""
    metrics = [
        Metric("games", "sum", "games"),
        Metric("avg_rating", "avg", "avg_rating"),
        Metric("players", "count", "username"),
    ]
    rating_trend = marts.mart_rating_trend(spark, folder)
    return metric_query(rating_trend, metrics, axis="game_month", series=["time_class"])


def player_listing(
    spark: SparkSession, folder: str, run_date: date = WAREHOUSE_RUN_DATE
) -> DataFrame:
    """List players and their segments, sorted by player key, up to the chart row limit."""
    segments = derive_segment_attributes(marts.dim_players(spark, folder), run_date)
    columns = ["player_key", "username", "title", "recency_segment"]
    return raw_query(segments, columns, order_by=["player_key"])


def dashboard_refresh(
    spark: SparkSession, folder: str, run_date: date = WAREHOUSE_RUN_DATE
) -> DataFrame:
    """Materialize the source marts, refresh all six charts and return their data points."""
    mart_store = TableStore(spark, new_scratch_path(spark, "marts"))
    mart_names = sorted({chart.mart for chart in charts.CHARTS.values()})
    write_analytical_marts(mart_store, TableFolder(spark, folder), run_date, mart_names)
    mart_store.commit()
    chart_store = TableStore(spark, new_scratch_path(spark, "dashboard"))
    refresh_charts(mart_store, chart_store)
    return chart_points(chart_store)
