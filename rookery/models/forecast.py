"""A forecast of daily game volume."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rookery.sources.scratch import materialize

# Smoothing half-lives, in weeks. Volume drifts, while weekly seasonality is fairly stable.
LEVEL_HALF_LIFE = 6
WEEKDAY_HALF_LIFE = 52


def forecast_daily_games(games: DataFrame, start: date, horizon_days: int) -> DataFrame:
    """Return forecast and actual daily game counts for ``horizon_days`` days from ``start``.

    The model is seasonal exponential smoothing: the recent level times a long-run seasonal index
    for each weekday. It is fitted on all days before ``start``; days without games count as 0.
    """
    first_date = F.least(F.min("game_date"), F.lit(start))
    date_spine = F.sequence(first_date, F.lit(start + timedelta(horizon_days - 1)))
    daily_counts = games.groupBy("game_date").agg(F.count("*").alias("actual_games"))
    series = (
        daily_counts.select(F.explode(date_spine).alias("game_date"))
        .join(daily_counts, "game_date", "left")
        .fillna(0)
        .withColumn("weekday", F.weekday("game_date"))
    )
    series = materialize(series, "daily_series")
    history = series.filter(F.col("game_date") < F.lit(start))

    def compute_ewma(half_life: int) -> Column:
        weeks_ago = F.floor((F.datediff(F.lit(start), "game_date") - 1) / 7)
        weight = F.pow(0.5, weeks_ago / half_life)
        return F.try_divide(F.sum(weight * F.col("actual_games")), F.sum(weight))

    weekday_means = history.groupBy("weekday").agg(
        compute_ewma(WEEKDAY_HALF_LIFE).alias("usual")
    )
    level, long_run_mean = history.agg(
        compute_ewma(LEVEL_HALF_LIFE), compute_ewma(WEEKDAY_HALF_LIFE)
    ).first()
    forecast = F.coalesce(F.try_divide("usual", F.lit(long_run_mean)), F.lit(1.0)) * (
        level or 0.0
    )
    return (
        series.filter(F.col("game_date") >= F.lit(start))
        .join(weekday_means, "weekday", "left")
        .select("game_date", "actual_games", forecast.alias("forecast_games"))
    )
