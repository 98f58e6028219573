"""The player segments mart."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rookery.functions.dates import completed_months, days_since
from rookery.functions.players import (
    RECENCY_DAYS,
    TOP_TITLES,
    recency_segment,
    title_tier,
)
from rookery.operators.ranking import with_ntile

QUARTILES = (1, 2, 3, 4)


def derive_segment_attributes(
    players: DataFrame,
    run_date: date,
    recency_days: Sequence[int] = RECENCY_DAYS,
    top_titles: Sequence[str] = TOP_TITLES,
) -> DataFrame:
    """Derive the mart's row-level columns: all except the engagement quartile."""
    days_offline = days_since("last_online_date", run_date)
    return players.select(
        "player_key",
        "username",
        "title",
        "country_code",
        "status",
        "n_active_months",
        completed_months(F.col("joined_date"), F.lit(run_date)).alias("tenure_months"),
        days_offline.alias("days_since_last_online"),
        recency_segment(days_offline, recency_days).alias("recency_segment"),
        title_tier(F.col("title"), top_titles).alias("title_tier"),
    )


def player_segments(
    players: DataFrame,
    run_date: date,
    recency_days: Sequence[int] = RECENCY_DAYS,
    top_titles: Sequence[str] = TOP_TITLES,
) -> DataFrame:
    """Compute each player's tenure, recency segment, title tier and engagement quartile.

    The quartiles are of equal size and 4 is the most active. Ties are broken by player key, so the
    result is deterministic.
    """
    attributes = derive_segment_attributes(players, run_date, recency_days, top_titles)
    order_cols = ["n_active_months", "player_key"]
    return with_ntile(attributes, "engagement_quartile", len(QUARTILES), order_cols)
