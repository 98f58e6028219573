"""Tests for model holdout accuracy, temporal data leakage and edge-case inputs."""

from collections import Counter
from datetime import date, timedelta
from math import log
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F

from rookery.models import queries
from rookery.models.churn import predict_churn
from rookery.models.clusters import cluster_players
from rookery.models.forecast import forecast_daily_games
from rookery.models.outcomes import OUTCOMES, predict_outcomes
from rookery.models.queries import LAST_MONTH, LAST_QUARTER
from rookery.sources.tables import read_table
from tests.helpers import assert_matches_sql, create_df, rows, run_sql, table

CHURN_LABELS = """
SELECT player_key, NOT bool_or(activity_month BETWEEN '2025-04-01' AND '2025-06-01') AS churned
FROM fact_player_monthly_activity WHERE player_key IS NOT NULL
GROUP BY ALL HAVING bool_or(activity_month BETWEEN '2025-01-01' AND '2025-03-01')"""

RATED_OUTCOMES = """
FROM fact_games WHERE result_bucket IN ('win', 'draw', 'loss')
    AND player_rating BETWEEN 100 AND 3600 AND opponent_rating BETWEEN 100 AND 3600"""


@pytest.fixture(params=["medium_tables", "large_tables"])
def sample(request) -> str:
    return request.getfixturevalue(request.param)


def test_churn_scores_meet_auc_threshold_and_are_calibrated(spark, sample):
    scores = rows(queries.churn_model(spark, sample), "churned", "churn_probability")
    churned, retained = (
        np.array([p for label, p in scores if label is c]) for c in (True, False)
    )
    auc = (np.sign(churned[:, None] - retained).mean() + 1) / 2
    assert auc >= 0.72
    assert fmean(p for _, p in scores) == pytest.approx(
        len(churned) / len(scores), abs=0.1
    )


def test_churn_scores_do_not_leak_future_activity(spark, odd_tables):
    activity_df = read_table(spark, odd_tables, "fact_player_monthly_activity")
    scores_df = predict_churn(activity_df, LAST_QUARTER)
    assert_matches_sql(scores_df.drop("churn_probability"), odd_tables, CHURN_LABELS)
    history_df = activity_df.filter(F.col("activity_month") < LAST_QUARTER)
    history_scores_df = predict_churn(history_df, LAST_QUARTER)
    scores = rows(scores_df.drop("churned"))
    assert scores == rows(history_scores_df.drop("churned"))
    assert all(0 < probability < 1 for _, probability in scores)


def test_outcome_log_loss_beats_base_rates(spark, sample):
    train_rows = run_sql(
        sample, f"SELECT result_bucket {RATED_OUTCOMES} AND game_date < '2025-04-01'"
    )
    class_counts = Counter(bucket for (bucket,) in train_rows)
    scores = rows(queries.game_outcome_model(spark, sample))
    log_loss = fmean(
        -log(probs[OUTCOMES.index(bucket)]) for _, bucket, *probs in scores
    )
    assert log_loss <= 0.92 * fmean(
        -log(class_counts[bucket] / len(train_rows)) for _, bucket, *_ in scores
    )


def test_outcome_probabilities_do_not_leak_holdout_labels(spark, odd_tables):
    games_df = read_table(spark, odd_tables, "fact_games")
    scores_df = predict_outcomes(games_df, LAST_QUARTER)
    holdout_sql = (
        f"SELECT game_key, result_bucket {RATED_OUTCOMES} AND game_date >= '2025-04-01'"
    )
    assert_matches_sql(
        scores_df.select("game_key", "result_bucket"), odd_tables, holdout_sql
    )
    flip_expr = (
        "if(game_date >= '2025-04-01' AND result_bucket = 'win', 'loss', result_bucket)"
    )
    flipped_df = predict_outcomes(
        games_df.withColumn("result_bucket", F.expr(flip_expr)), LAST_QUARTER
    )
    scores = rows(scores_df.drop("result_bucket"))
    assert scores == rows(flipped_df.drop("result_bucket"))
    assert all(min(p) > 0 and sum(p) == pytest.approx(1) for _, *p in scores)


def test_models_predict_uniform_probabilities_without_training_data(spark):
    game = {"game_key": 1, "game_date": LAST_QUARTER, "result_bucket": "win"}
    games_df = table(
        spark, "fact_games", game | {"player_rating": 3600, "opponent_rating": 100}
    )
    assert rows(predict_outcomes(games_df, LAST_QUARTER))[0][2:] == pytest.approx(
        [1 / 3] * 3
    )
    new_player_df = create_df(
        spark, "player_key bigint, activity_month date", (1, date(2025, 3, 1))
    )
    assert rows(predict_churn(new_player_df, LAST_QUARTER)) == [
        (1, True, pytest.approx(0.5))
    ]


def test_clusters_explain_most_of_the_variance(spark, sample):
    result = np.array(rows(queries.player_clusters(spark, sample)))
    features, labels = result[:, 1:4], result[:, 4]
    standardized = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(labels) == {1, 2, 3, 4}
    clusters = [standardized[labels == cluster_id] for cluster_id in set(labels)]
    inertia = sum(((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters)
    assert inertia <= 0.35 * (standardized**2).sum()


def test_clustering_covers_complete_rows_and_groups_identical_features(
    spark, odd_tables
):
    result = queries.player_clusters(spark, odd_tables)
    complete_players_sql = """
        SELECT player_key, (DATE '2025-06-30' - joined_date)::INT AS tenure_days,
               (DATE '2025-06-30' - last_online_date)::INT AS days_since_last_online,
               n_active_months
        FROM dim_players WHERE tenure_days + days_since_last_online + n_active_months IS NOT NULL"""
    assert_matches_sql(result.drop("cluster_id"), odd_tables, complete_players_sql)
    assignments = set(rows(result.drop("player_key")))
    assert len(assignments) == len({row[:3] for row in assignments})


@pytest.mark.parametrize("count", [0, 1, 5])
def test_identical_players_form_one_cluster(spark, count):
    attributes = {
        "joined_date": LAST_MONTH,
        "last_online_date": LAST_MONTH,
        "n_active_months": 1,
    }
    players_df = table(
        spark,
        "dim_players",
        *(attributes | {"player_key": key} for key in range(count)),
    )
    assert rows(cluster_players(players_df, LAST_MONTH), "cluster_id") == [(1,)] * count


def test_forecast_error_is_within_tolerance(spark, sample):
    forecast_rows = rows(queries.daily_games_forecast(spark, sample))
    assert [day for day, *_ in forecast_rows] == [
        LAST_MONTH + timedelta(n) for n in range(30)
    ]
    total_games = sum(actual for _, actual, _ in forecast_rows)
    absolute_error = sum(
        abs(actual - forecast) for _, actual, forecast in forecast_rows
    )
    assert absolute_error <= total_games * (0.2 if total_games >= 10_000 else 0.5)


def test_forecast_learns_weekly_seasonality_from_history_only(spark):
    sundays = [(LAST_MONTH - timedelta(weeks=n),) for n in range(1, 9)] * 3
    non_training_rows = [(LAST_MONTH + timedelta(1),)] * 50 + [(None,)] * 50
    games_df = create_df(spark, "game_date date", *sundays, *non_training_rows)
    forecast_df = forecast_daily_games(games_df, LAST_MONTH, 3)
    assert [row[1:] for row in rows(forecast_df)] == [
        (0, pytest.approx(3)),
        (50, 0),
        (0, 0),
    ]
    no_history_df = forecast_daily_games(
        create_df(spark, "game_date date", *non_training_rows), LAST_MONTH, 2
    )
    assert [row[1:] for row in rows(no_history_df)] == [(0, 0), (50, 0)]


def test_outcome_model_learns_separate_weights_for_rarest_time_control(spark):
    def make_game(time_class_key, result, day=date(2025, 1, 1)) -> dict:
        ratings = {"player_rating": 1500, "opponent_rating": 1500}
        keys = {"game_key": time_class_key, "time_class_key": time_class_key}
        return keys | ratings | {"result_bucket": result, "game_date": day}

    balanced_games = [
        make_game(key, result) for key in range(19) for result in OUTCOMES * 10
    ]
    imbalanced_games = [make_game(19, "draw"), make_game(None, "loss")] * 20
    holdout_games = [make_game(key, "win", LAST_QUARTER) for key in (0, 19, 99, None)]
    games_df = table(
        spark, "fact_games", *balanced_games, *imbalanced_games, *holdout_games
    )
    common, rarest, unseen, missing = rows(
        predict_outcomes(games_df, LAST_QUARTER), "game_key", "p_draw", "p_loss"
    )
    assert rarest[1] > 0.9 and missing[2] > 0.9
    assert common[1:] == pytest.approx((1 / 3, 1 / 3), abs=0.02)
    assert unseen[1:] == pytest.approx((1 / 3, 1 / 3), abs=0.1)
