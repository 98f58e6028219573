"""Tests for dashboard metric queries, charts and answers."""

import pytest
from pyspark.sql import functions as F

from rookery.dashboard import answers, queries, sql
from rookery.dashboard.charts import CHARTS
from rookery.dashboard.metrics import Metric, metric_query, raw_query
from rookery.dashboard.refresh import CHART_STATUS, chart_points, refresh_charts
from rookery.marts.build import write_marts
from rookery.run_dates import WAREHOUSE_RUN_DATE
from rookery.sources.store import TableStore
from rookery.sources.tables import MissingTableError
from tests.helpers import (
    assert_matches_sql,
    parametrize_queries,
    build_valid_star_schema,
    create_df,
    collect_rows,
    rows,
    run_sql,
)


@parametrize_queries(
    (queries.total_games, sql.TOTAL_GAMES),
    (queries.avg_retention_curve, sql.RETENTION_CURVE),
    (queries.games_per_day, sql.GAMES_PER_DAY),
    (queries.players_by_segment, sql.PLAYERS_BY_SEGMENT),
    (queries.month6_by_cohort, sql.MONTH6_BY_COHORT),
    (queries.time_control_table, sql.TIME_CONTROL_TABLE),
    (queries.largest_segment, sql.LARGEST_SEGMENT),
    (queries.retention_change, sql.RETENTION_CHANGE),
    (queries.best_time_control, sql.BEST_TIME_CONTROL),
    (queries.monthly_rating_metrics, sql.MONTHLY_RATING_METRICS),
    (queries.player_listing, sql.PLAYER_LISTING),
    (queries.dashboard_refresh, sql.CHART_POINTS),
)
def test_query_matches_reference_sql(spark, folder, query, expected):
    assert_matches_sql(query(spark, folder), folder, expected)


def test_chart_queries_return_sorted_rows(spark, odd_tables):
    daily_rows = collect_rows(queries.games_per_day(spark, odd_tables))
    assert (
        daily_rows == run_sql(odd_tables, sql.GAMES_PER_DAY)
        and daily_rows[-1][0] is None
    )
    for query, count_index in (
        (queries.players_by_segment, 1),
        (queries.time_control_table, 2),
    ):
        counts = [row[count_index] for row in collect_rows(query(spark, odd_tables))]
        assert counts == sorted(counts, reverse=True)


def test_queries_sort_nulls_last_before_applying_limit(spark):
    records = [(None, "a", 1), (2, "b", 2), (2, "B", None), (1, None, 4), (1, None, 6)]
    mart_df = create_df(spark, "x int, s string, v int", *records)
    metrics = [
        Metric("total", "sum", "v"),
        Metric("mean", "avg", "v"),
        Metric("n", "count", "v"),
    ]
    assert collect_rows(metric_query(mart_df, metrics)) == [(13, 3.25, 4)]
    assert collect_rows(metric_query(mart_df, metrics, "x", ["s"], row_limit=3)) == [
        (1, None, 10, 5.0, 2),
        (2, "B", None, None, 0),
        (2, "b", 2, 2.0, 1),
    ]
    assert collect_rows(raw_query(mart_df, ["s"], row_limit=2, order_by=["v"])) == [
        ("a",),
        ("b",),
    ]
    with pytest.raises(ValueError, match="median"):
        Metric("m", "median", "v")


def test_best_time_control_requires_min_games_and_includes_ties(spark):
    records = [
        ("a", 49, 1.0),
        ("b", 50, 0.6),
        ("c", 99, 0.6),
        ("d", 99, 0.5),
        ("e", 500, None),
    ]
    performance_df = create_df(
        spark, "name string, games bigint, win_rate double", *records
    )
    assert rows(answers.best_time_control(performance_df), "name") == [("b",), ("c",)]
    assert rows(answers.best_time_control(performance_df, min_games=100)) == []


@pytest.fixture(scope="module")
def marts(spark, tmp_path_factory):
    store = TableStore(spark, str(tmp_path_factory.mktemp("marts")))
    write_marts(store, build_valid_star_schema(spark), WAREHOUSE_RUN_DATE)
    return store


def test_refresh_is_idempotent(spark, marts, tmp_path):
    def refresh():
        statuses = refresh_charts(marts, TableStore(spark, str(tmp_path)))
        return statuses, rows(chart_points(TableStore(spark, str(tmp_path))))

    statuses, points = refresh()
    assert statuses == dict.fromkeys(CHARTS, (1, False))
    assert refresh() == (statuses, points)


@pytest.mark.parametrize("broken", ["no_such_column", "int(raise_error('broken'))"])
def test_failing_chart_falls_back_to_raw_columns(spark, marts, tmp_path, broken):
    chart = CHARTS["games_per_day"]._replace(query=lambda df: df.select(F.expr(broken)))
    dashboard_store = TableStore(spark, str(tmp_path))
    assert refresh_charts(marts, dashboard_store, {"days": chart}) == {
        "days": (1, True)
    }
    assert dashboard_store.read("days").columns == ["game_date", "games_played"]


def test_large_fallback_is_stored_in_full_flagged_and_summarized_in_chart_points(
    spark, tmp_path
):
    mart_store, dashboard_store = (
        TableStore(spark, str(tmp_path), group) for group in ("marts", "charts")
    )
    segment_expr = "IF(id < 6000, 'active', 'lapsing') AS recency_segment"
    mart_store.write(
        "mart_player_segments",
        spark.range(10_001).selectExpr("id AS player_key", segment_expr),
    )
    valid_chart = CHARTS["players_by_segment"]
    charts = {
        "sound": valid_chart,
        "broken": valid_chart._replace(query=lambda df: df.select("nothing")),
    }
    refresh_charts(mart_store, dashboard_store, charts)

    reopened_store = TableStore(spark, str(tmp_path), "charts")
    assert rows(reopened_store.read("broken"), "player_key") == [
        (key,) for key in range(10_001)
    ]
    assert rows(reopened_store.read(CHART_STATUS)) == [
        ("broken", 10_001, True),
        ("sound", 2, False),
    ]
    assert rows(chart_points(reopened_store, charts)) == [
        ("broken", "all", "fallback_rows", 10_001.0),
        ("sound", "active", "players", 6000.0),
        ("sound", "lapsing", "players", 4001.0),
    ]


def test_refresh_raises_on_missing_mart(spark, tmp_path):
    dashboard_store = TableStore(spark, str(tmp_path / "dashboard"))
    with pytest.raises(MissingTableError, match="mart_"):
        refresh_charts(TableStore(spark, str(tmp_path / "marts")), dashboard_store)
    assert not dashboard_store.tables
