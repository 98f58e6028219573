"""Model backtests that run on a folder of warehouse tables.

The default cutoffs hold out the warehouse's last quarter or month, so that predictions can be
compared with actuals.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rookery.models import clusters, forecast
from rookery.models.churn import predict_churn
from rookery.models.outcomes import predict_outcomes
from rookery.run_dates import WAREHOUSE_RUN_DATE
from rookery.sources.tables import read_table

LAST_QUARTER = date(2025, 4, 1)
LAST_MONTH = date(2025, 6, 1)


def churn_model(
    spark: SparkSession, folder: str, cutoff: date = LAST_QUARTER
) -> DataFrame:
    """Return each recently active player's three-month churn probability and actual outcome."""
    return predict_churn(
        read_table(spark, folder, "fact_player_monthly_activity"), cutoff
    )


def game_outcome_model(
    spark: SparkSession, folder: str, cutoff: date = LAST_QUARTER
) -> DataFrame:
    """Predict win, draw and loss probabilities for each game on or after the cutoff."""
    return predict_outcomes(read_table(spark, folder, "fact_games"), cutoff)


def player_clusters(
    spark: SparkSession, folder: str, run_date: date = WAREHOUSE_RUN_DATE
) -> DataFrame:
    """Cluster players into four segments with k-means."""
    return clusters.cluster_players(read_table(spark, folder, "dim_players"), run_date)


def daily_games_forecast(
    spark: SparkSession, folder: str, start: date = LAST_MONTH, days: int = 30
) -> DataFrame:
    """Return forecast and actual daily game counts, for one month by default."""
    return forecast.forecast_daily_games(
        read_table(spark, folder, "fact_games"), start, days
    )
