"""Player growth, retention and churn.

Per-player windows run over distinct days or months, so their size is bounded by the date range
regardless of how many games an account has.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rookery.functions.dates import days_since, calendar_months_between
from rookery.functions.players import recency_segment, title_tier
from rookery.functions.ratios import rate
from rookery.marts.cohorts import build_cohort_members, compute_retention_from_members
from rookery.sources.scratch import materialize

ROLLING_DAYS = (1, 7, 30)


def growth_accounting(activity: DataFrame) -> DataFrame:
    """Count new, retained and returned players per month, and those churned since the prior month.

    Months with no active players are included.
    """
    month = F.col("activity_month")
    prev_active_month = F.lag(month).over(
        Window.partitionBy("player_key").orderBy(month)
    )
    counts = (
        activity.select("player_key", month)
        .dropna()
        .distinct()
        .withColumn("previous", prev_active_month)
        .groupBy(month)
        .agg(
            F.count("*").alias("active"),
            F.count_if(F.isnull("previous")).alias("new"),
            F.count_if(F.col("previous") == F.add_months(month, -1)).alias("retained"),
        )
    )
    counts = materialize(counts, "monthly_counts")
    prev_counts = counts.select(
        F.add_months(month, 1).alias("activity_month"), "active"
    )
    offsets = F.sequence(F.lit(0), calendar_months_between(F.min(month), F.max(month)))
    return (
        counts.select(F.min(month).alias("first"), F.explode(offsets).alias("offset"))
        .select(F.add_months("first", "offset").alias("activity_month"))
        .join(counts, "activity_month", "left")
        .join(
            prev_counts.withColumnRenamed("active", "active_before"),
            "activity_month",
            "left",
        )
        .fillna(0)
        .select(
            month,
            F.col("active").alias("active_players"),
            F.col("new").alias("new_players"),
            F.col("retained").alias("retained_players"),
            F.expr("active - new - retained").alias("returned_players"),
            F.expr("active_before - retained").alias("lost_players"),
        )
    )


def retention_by_title_tier(activity: DataFrame, players: DataFrame) -> DataFrame:
    """Compute cohort retention per title tier, excluding players missing from ``players``."""
    tiers = players.select("player_key", title_tier(F.col("title")).alias("title_tier"))
    return compute_retention_from_members(
        build_cohort_members(activity).join(tiers, "player_key"), ["title_tier"]
    )


def rolling_active_players(games: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compute exact rolling DAU, WAU, MAU and stickiness for each calendar day.

    As of any date a player has one last active day, so grouping by that day counts each player
    once. Only the aggregated counts, not the player rows, are exploded over the following days.
    """
    max_days = max(ROLLING_DAYS)
    next_day = F.lead("game_date").over(
        Window.partitionBy("player_key").orderBy("game_date")
    )
    interval_days = F.least(F.datediff(next_day, "game_date"), F.lit(max_days))
    interval_counts = (
        games.select("player_key", "game_date")
        .dropna()
        .distinct()
        .withColumn("days", interval_days)
        .groupBy("game_date", "days")
        .count()
    )

    def count_active_players(days: int) -> Column:
        return F.sum(F.when(F.col("age") < days, F.col("count"))).alias(
            f"players_{days}d"
        )

    counts = (
        interval_counts.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.col("days") - 1))
        )
        .groupBy(F.date_add("game_date", "age").alias("date"))
        .agg(*map(count_active_players, ROLLING_DAYS))
    )
    return (
        calendar.select("date")
        .join(counts, "date", "left")
        .fillna(0)
        .withColumn("stickiness", rate(F.col("players_1d"), F.col("players_30d")))
    )


def segment_migration(
    before: DataFrame, before_date: date, after: DataFrame, after_date: date
) -> DataFrame:
    """Count recency segment transitions between two player snapshots.

    Each snapshot has one row per ``player_key`` with a ``last_online_date``. A player missing from
    a snapshot gets the segment ``absent`` for that snapshot.
    """

    def assign_segments(
        players: DataFrame, run_date: date, output_col: str
    ) -> DataFrame:
        segment = recency_segment(days_since("last_online_date", run_date))
        return players.select("player_key", segment.alias(output_col))

    transitions = (
        assign_segments(before, before_date, "from_segment")
        .join(assign_segments(after, after_date, "to_segment"), "player_key", "full")
        .fillna("absent")
        .groupBy("from_segment", "to_segment")
        .agg(F.count("*").alias("players"))
    )
    from_segment_total = F.sum("players").over(Window.partitionBy("from_segment"))
    return transitions.withColumn("share", rate(F.col("players"), from_segment_total))
