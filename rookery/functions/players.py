"""Column expressions that identify and classify players."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Recency segments, and the maximum days offline for each segment except the last.
RECENCY_SEGMENTS = ("active", "lapsing", "at_risk", "churned")
RECENCY_DAYS = (7, 30, 90)

# Title tiers, and the titles in the top tier.
TITLE_TIERS = ("top_title", "other_titled", "untitled")
TOP_TITLES = ("GM", "IM")


def canonical_username(username: Column | str) -> Column:
    """Normalize a username for comparison and storage: Unicode lowercase, without trimming."""
    return F.lower(username)


def recency_segment(
    days_offline: Column, thresholds: Sequence[int] = RECENCY_DAYS
) -> Column:
    """Return the first segment whose threshold covers ``days_offline``. Null maps to churned."""
    *labels, churned_label = RECENCY_SEGMENTS
    cases = [
        F.when(days_offline <= limit, label)
        for label, limit in zip(labels, thresholds, strict=True)
    ]
    return F.coalesce(*cases, F.lit(churned_label))


def title_tier(title: Column, top_titles: Sequence[str] = TOP_TITLES) -> Column:
    """Map a title to its tier by exact match. Only null counts as untitled."""
    top, other, untitled = TITLE_TIERS
    return (
        F.when(title.isin(*top_titles), top)
        .when(title.isNotNull(), other)
        .otherwise(untitled)
    )
