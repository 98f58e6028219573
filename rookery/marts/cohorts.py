"""Cohort marts: retention and the growth funnel.

Every activity row counts as activity, regardless of its ``is_active`` flag. Both marts first
aggregate to one row per cohort member, which avoids skew from large cohorts and removes duplicates.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rookery.functions.ratios import rate

# Retention is reported for a cohort's first twelve months, and for cohorts of three or more.
MAX_OFFSET = 11
MIN_COHORT_SIZE = 3


def retention(
    activity: DataFrame,
    max_offset: int = MAX_OFFSET,
    min_cohort_size: int = MIN_COHORT_SIZE,
) -> DataFrame:
    """Compute the share of each sign-up cohort that is active in each month after joining.

    Cohort size includes players at any offset, not just those active in month 0; otherwise players
    who activate later could push rates above 1. Offsets without activity have no row.
    """
    members = build_cohort_members(activity, max_offset)
    return compute_retention_from_members(
        members, max_offset=max_offset, min_cohort_size=min_cohort_size
    )


def build_cohort_members(
    activity: DataFrame, max_offset: int = MAX_OFFSET
) -> DataFrame:
    """Return one row per cohort and player, with an activity bitmask.

    Bit *n* of ``active_at`` is set if the player was active in month *n*.
    """
    if not 0 <= max_offset < 64:
        raise ValueError("max_offset must be between 0 and 63")
    offset = F.col("months_since_join")
    month_bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), offset)
    return (
        activity.dropna(subset="cohort_month")
        .groupBy("cohort_month", "player_key")
        .agg(
            F.bit_or(F.when(offset.between(0, max_offset), month_bit)).alias(
                "active_at"
            )
        )
    )


def compute_retention_from_members(
    members: DataFrame,
    group_cols: Sequence[str] = (),
    max_offset: int = MAX_OFFSET,
    min_cohort_size: int = MIN_COHORT_SIZE,
) -> DataFrame:
    """Compute retention per cohort and ``group_cols`` from ``build_cohort_members`` output.

    Cohort sizes and per-offset counts share one aggregation, avoiding a second scan and a join.
    """
    # A null player key still produces rows for its offsets, but is excluded from the counts.
    active_mask = F.when(F.col("player_key").isNotNull(), F.col("active_at")).otherwise(
        0
    )
    offset_counts = [
        F.sum(F.bit_get(active_mask, F.lit(offset))) for offset in range(max_offset + 1)
    ]
    cohorts = members.groupBy(*group_cols, "cohort_month").agg(
        F.count("player_key").alias("cohort_size"),
        F.bit_or("active_at").alias("occurring"),
        F.array(*offset_counts).alias("players"),
    )
    return (
        cohorts.filter(F.col("cohort_size") >= min_cohort_size)
        .select(
            "*", F.posexplode("players").alias("months_since_join", "active_players")
        )
        .filter(F.bit_get("occurring", "months_since_join") == 1)
        .select(
            *group_cols,
            "cohort_month",
            "cohort_size",
            "months_since_join",
            "active_players",
            rate(F.col("active_players"), F.col("cohort_size")).alias("retention_rate"),
        )
    )


def build_cohort_observations(
    activity: DataFrame, max_offset: int = MAX_OFFSET
) -> DataFrame:
    """Explode each row into a cohort observation (null offset) and a monthly one, if in range."""
    offset = F.col("months_since_join")
    offsets = F.array_distinct(
        F.array(F.lit(None), F.when(offset.between(0, max_offset), offset))
    )
    return activity.dropna(subset="cohort_month").select(
        "cohort_month", "player_key", F.explode(offsets).alias("months_since_join")
    )


def compute_retention_from_totals(
    totals: DataFrame, min_cohort_size: int = MIN_COHORT_SIZE
) -> DataFrame:
    """Compute retention from distinct ``players`` per offset in ``build_cohort_observations``."""
    offset = F.col("months_since_join")
    players = F.col("players")
    cohort_size = F.max(F.when(offset.isNull(), players)).over(
        Window.partitionBy("cohort_month")
    )
    return (
        totals.withColumn("cohort_size", cohort_size)
        .filter(offset.isNotNull() & (F.col("cohort_size") >= min_cohort_size))
        .select(
            "cohort_month",
            "cohort_size",
            offset,
            players.alias("active_players"),
            rate(players, F.col("cohort_size")).alias("retention_rate"),
        )
    )


def compute_member_milestones(activity: DataFrame) -> DataFrame:
    """Flag whether each cohort member was active in month 0, months 1 to 3 and months 1 to 6."""
    offset = F.col("months_since_join")
    return activity.groupBy("cohort_month", "player_key").agg(
        F.bool_or(offset == 0).alias("in_month0"),
        F.bool_or(offset.between(1, 3)).alias("by_month3"),
        F.bool_or(offset.between(1, 6)).alias("by_month6"),
    )


def growth_funnel(activity: DataFrame) -> DataFrame:
    """Count the members of each cohort who reach each milestone.

    The milestones are independent: a player can skip month 0 and still count by month 3. Despite
    its name, ``pct_retained_month6`` means active at any time in months 1 to 6.
    """
    member_count = F.count("*")
    return (
        compute_member_milestones(activity)
        .groupBy("cohort_month")
        .agg(
            member_count.alias("players_joined"),
            F.count_if("in_month0").alias("activated_month0"),
            F.count_if("by_month3").alias("active_by_month3"),
            F.count_if("by_month6").alias("active_by_month6"),
            rate(F.count_if("by_month3"), member_count).alias("pct_active_by_month3"),
            rate(F.count_if("by_month6"), member_count).alias("pct_retained_month6"),
        )
    )
