"""Predict win, draw and loss probabilities from pre-game features."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rookery.functions.games import has_rated_outcome, rating_gap
from rookery.models.logistic import fit_logistic
from rookery.operators.joins import reference_table_join
from rookery.operators.summaries import create_report_df
from rookery.sources.scratch import materialize

OUTCOMES = ["win", "draw", "loss"]


def predict_outcomes(games: DataFrame, cutoff: date) -> DataFrame:
    """Train on games before ``cutoff`` and score games on or after it.

    Only games with two plausible ratings and a known result are included. Games with a time control
    unseen in training are scored from the other features alone.
    """
    # Bucket the rating advantage into 20-point bins and the mean rating into 400-point bins.
    eligible_games = games.filter(has_rated_outcome()).withColumns(
        {
            "advantage": F.floor((rating_gap() + 10) / 20),
            "level": F.floor(
                (F.col("player_rating") + F.col("opponent_rating")) / 2 / 400
            ),
        }
    )
    before_cutoff = F.col("game_date") < F.lit(cutoff)
    feature_cols = "advantage", "level", "player_color", "rated", "time_class_key"
    weighted_examples = materialize(
        eligible_games.filter(before_cutoff)
        .groupBy(*feature_cols, "result_bucket")
        .count(),
        "cells",
    )
    label = F.array_position(F.lit(OUTCOMES), F.col("result_bucket")) - 1

    # Each time control gets its own weights. Wrapping the join key in a struct makes it null-safe.
    join_key = F.struct("time_class_key")
    time_controls = weighted_examples.select(join_key.alias("control")).distinct()
    time_controls = time_controls.withColumn(
        "number", F.row_number().over(Window.orderBy("control")) - 1
    )
    time_controls = materialize(time_controls, "controls")
    train_df = reference_table_join(
        weighted_examples.withColumn("control", join_key), time_controls, "control"
    )
    model = fit_logistic(
        train_df, _build_features(), label, len(OUTCOMES), category=F.col("number")
    )

    weights_schema = "number int, added array<double>"
    weights = create_report_df(
        games.sparkSession, list(enumerate(model.category_weights)), weights_schema
    )
    weights = materialize(time_controls.join(weights, "number"), "control_weights")
    holdout_df = eligible_games.filter(~before_cutoff).withColumn("control", join_key)
    probabilities = model.probabilities(F.col("added"))
    probability_cols = [
        prob.alias(f"p_{outcome}") for prob, outcome in zip(probabilities, OUTCOMES)
    ]
    scoring_df = reference_table_join(holdout_df, weights, "control", "left")
    return scoring_df.select("game_key", "result_bucket", *probability_cols)


def _build_features() -> list[Column]:
    is_white = F.col("player_color").eqNullSafe("white")
    is_unrated = F.col("rated").eqNullSafe(False)
    flags = [is_white.cast("int"), is_unrated.cast("int")]
    return [F.col("advantage"), F.abs("advantage"), F.col("level"), *flags]
