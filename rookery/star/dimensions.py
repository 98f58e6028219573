"""Build the player, time-control and date dimensions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rookery import schemas
from rookery.functions.dates import month_start
from rookery.functions.games import speed_rank, time_class_key
from rookery.functions.players import canonical_username
from rookery.star.versions import get_latest_profiles

MONTH_NAMES = (
    "January February March April May June July August September October November December"
).split()
DAY_NAMES = "Monday Tuesday Wednesday Thursday Friday Saturday Sunday".split()


def dim_players(player_fetches: DataFrame, activity: DataFrame) -> DataFrame:
    """Return each player's latest profile along with their row count in ``activity``."""
    return with_active_months(profiles(player_fetches), activity)


def profiles(player_fetches: DataFrame) -> DataFrame:
    """Build the player dimension without the ``n_active_months`` column."""
    joined_date = F.col("joined_at").cast("date")
    return get_latest_profiles(player_fetches).select(
        F.col("player_id").alias("player_key"),
        canonical_username("username").alias("username"),
        *schemas.PROFILE_ATTRIBUTES,
        joined_date.alias("joined_date"),
        month_start(joined_date).alias("joined_month"),
        F.col("last_online_at").cast("date").alias("last_online_date"),
    )


def with_active_months(players: DataFrame, activity: DataFrame) -> DataFrame:
    """Add ``n_active_months``, each player's row count in ``activity``, to ``profiles`` output."""
    counts = activity.groupBy("player_key").agg(
        F.count("*").cast("int").alias("n_active_months")
    )
    return players.join(counts, "player_key", "left").fillna({"n_active_months": 0})


def dim_time_class(sides: DataFrame) -> DataFrame:
    """Return one row per time control (time class and rules pair) found in ``sides``."""
    time_class = F.col("time_class")
    rules = F.col("rules")
    time_controls = sides.select(time_class, rules).dropna().distinct()
    return time_controls.select(
        time_class_key(time_class, rules).alias("time_class_key"),
        time_class,
        rules,
        speed_rank(time_class).alias("speed_rank"),
    )


def dim_date(df: DataFrame, column: str) -> DataFrame:
    """Build a contiguous date dimension covering the range of a date or timestamp column."""
    date_col = F.col(column).cast("date")
    date_range = df.agg(F.sequence(F.min(date_col), F.max(date_col)).alias("span"))
    day_of_week = F.weekday("date") + 1
    return date_range.select(F.explode("span").alias("date")).select(
        "date",
        F.year("date").alias("year"),
        F.quarter("date").alias("quarter"),
        F.month("date").alias("month"),
        F.element_at(F.lit(MONTH_NAMES), F.month("date")).alias("month_name"),
        F.day("date").alias("day"),
        day_of_week.alias("day_of_week"),
        F.element_at(F.lit(DAY_NAMES), day_of_week).alias("day_name"),
        (day_of_week >= 6).alias("is_weekend"),
        month_start("date").alias("month_start_date"),
    )
