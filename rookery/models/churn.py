"""Predict which recently active players will be inactive for the next three months."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rookery.functions.dates import calendar_months_between
from rookery.models.logistic import fit_logistic

# Length of both the recent-activity lookback window and the churn prediction window.
HORIZON_MONTHS = 3

TRAINING_LAGS = (3, 6, 9, 12)


def predict_churn(
    activity: DataFrame, cutoff: date, training_lags: Sequence[int] = TRAINING_LAGS
) -> DataFrame:
    """Score the players who were active in the three months before the month of ``cutoff``.

    Features and training use only months before the cutoff. The three months starting at the cutoff
    are used only for the ``churned`` label, against which the scores can be evaluated.

    Training examples are player snapshots taken at each of ``training_lags`` months before the
    cutoff, so each player contributes at most one example per lag.
    """
    if not all(HORIZON_MONTHS <= lag <= 48 for lag in training_lags):
        raise ValueError(
            f"training lags must be between {HORIZON_MONTHS} and 48 months"
        )
    months_ago = calendar_months_between(F.col("activity_month"), F.lit(cutoff))
    # Bit n of the history bitmask is set if the player was active n + 1 months before the cutoff.
    month_bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), months_ago - 1)
    players = (
        activity.dropna(subset=["player_key", "activity_month"])
        .groupBy("player_key")
        .agg(
            F.bit_or(F.when(months_ago.between(1, 63), month_bit)).alias("history"),
            F.max(months_ago).alias("months_known"),
            F.bool_and(~months_ago.between(1 - HORIZON_MONTHS, 0)).alias("churned"),
        )
    )
    snapshots = [
        F.struct(
            F.shiftright("history", lag).alias("history"),
            (F.col("months_known") - lag).alias("months_known"),
            (_count_active_months(lag - HORIZON_MONTHS, lag) == 0).alias("churned"),
        )
        for lag in training_lags
    ]
    recently_active = _count_active_months(0, HORIZON_MONTHS) > 0
    examples = players.select(F.inline(F.array(*snapshots))).filter(recently_active)
    weighted_examples = examples.groupBy("churned", *_build_features()).count()
    features = [
        F.col(name)
        for name in weighted_examples.columns
        if name not in ("churned", "count")
    ]
    _, churn_probability = fit_logistic(
        weighted_examples, features, F.col("churned"), classes=2
    ).probabilities()
    scoring_df = players.filter(recently_active).select(
        "player_key", "churned", *_build_features()
    )
    return scoring_df.select(
        "player_key", "churned", churn_probability.alias("churn_probability")
    )


def _count_active_months(start: int, stop: int) -> Column:
    """Count the set bits of ``history`` from ``start`` (inclusive) to ``stop`` (exclusive)."""
    return F.bit_count(F.col("history").bitwiseAND(2**stop - 2**start))


def _build_features() -> list[Column]:
    """Build features for activity per lookback window, recent inactivity and history length."""
    lookback_windows = [(0, 1), (1, 2), (2, 3), (3, 6), (6, 12)]
    return [
        *(
            _count_active_months(start, stop).alias(f"active_{start}_{stop}")
            for start, stop in lookback_windows
        ),
        (_count_active_months(0, 2) == 0).cast("int").alias("away_two_months"),
        F.log(F.least("months_known", F.lit(24))).alias("log_months_known"),
    ]
