"""Tests for the conformed tables and the six marts."""

from datetime import date

import pytest

from rookery.marts import cohorts, games, incremental, queries, segments, sql
from rookery.sources.store import TableStore
from tests.helpers import (
    assert_matches_sql,
    parametrize_queries,
    create_df,
    rows,
    table,
)

JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)


@parametrize_queries(
    (queries.dim_players, sql.PLAYERS),
    (queries.dim_time_class, sql.TIME_CONTROLS),
    (queries.dim_date, sql.CALENDAR),
    (queries.fct_games, sql.GAMES),
    (queries.fct_player_monthly_activity, sql.ACTIVITY),
    (queries.mart_retention, sql.RETENTION),
    (queries.mart_growth_funnel, sql.GROWTH_FUNNEL),
    (queries.mart_player_segments, sql.PLAYER_SEGMENTS),
    (queries.mart_time_class_performance, sql.TIME_CLASS_PERFORMANCE),
    (queries.mart_daily_games, sql.DAILY_GAMES),
    (queries.mart_rating_trend, sql.RATING_TREND),
    (queries.staging_views, sql.SOURCE_ROW_COUNTS),
    (queries.publish_mart, sql.DAILY_GAMES),
    (queries.build_marts, sql.CONTROL_TOTALS),
    (queries.refresh_daily_games, sql.REFRESHED_DAILY_GAMES),
)
def test_query_matches_reference_sql(spark, folder, query, expected):
    assert_matches_sql(query(spark, folder), folder, expected)


@pytest.fixture
def activity(spark):
    offsets_by_member = {
        (1, JANUARY): [0, 1, 1, 6],
        (2, JANUARY): [1, 3],
        (3, JANUARY): [4, 11],
        (4, JANUARY): [12],
        (None, JANUARY): [2, 2],
        (5, FEBRUARY): [0],
        (6, FEBRUARY): [0, 7],
        **{(player_key, None): [0] for player_key in (7, 8, 9)},
    }
    values = [
        (*member, offset)
        for member, offsets in offsets_by_member.items()
        for offset in offsets
    ]
    return create_df(
        spark, "player_key bigint, cohort_month date, months_since_join int", *values
    )


def test_retention_uses_full_cohort_size_as_denominator(activity):
    active_counts = {0: 1, 1: 2, 2: 0, 3: 1, 4: 1, 6: 1, 11: 1}
    assert rows(cohorts.retention(activity)) == [
        (JANUARY, 4, offset, count, count / 4)
        for offset, count in active_counts.items()
    ]


def test_retention_limits_are_configurable(activity):
    retention_df = cohorts.retention(activity, max_offset=0, min_cohort_size=2)
    assert rows(retention_df) == [(JANUARY, 4, 0, 1, 0.25), (FEBRUARY, 2, 0, 2, 1.0)]
    assert (JANUARY, 4, 12, 1, 0.25) in rows(cohorts.retention(activity, max_offset=63))
    with pytest.raises(ValueError):
        cohorts.retention(activity, max_offset=64)


def test_funnel_counts_milestones_independently_and_includes_null_keys(activity):
    assert rows(cohorts.growth_funnel(activity)) == [
        (JANUARY, 5, 1, 3, 4, 0.6, 0.8),
        (FEBRUARY, 2, 2, 0, 0, 0.0, 0.0),
        (None, 3, 3, 0, 0, 0.0, 0.0),
    ]


def test_player_segments_at_boundary_values(spark):
    cases = [
        ("GM", date(2024, 1, 31), date(2024, 2, 22), 1),
        ("IM", date(2024, 1, 29), date(2024, 2, 21), 2),
        ("FM", date(2023, 2, 28), date(2024, 1, 30), 2),
        ("WGM", date(2023, 3, 1), date(2024, 1, 29), 3),
        (None, date(2020, 2, 29), date(2023, 12, 1), 5),
        ("", date(2023, 11, 30), date(2023, 11, 30), 8),
        ("gm", None, None, None),
        ("GM", date(2024, 4, 28), date(2024, 3, 1), 13),
    ]
    columns = (
        "player_key",
        "title",
        "joined_date",
        "last_online_date",
        "n_active_months",
    )
    records = (dict(zip(columns, (key, *values))) for key, values in enumerate(cases))
    segments_df = segments.player_segments(
        table(spark, "dim_players", *records), date(2024, 2, 29)
    )
    assert [row[6:] for row in rows(segments_df)] == [
        (0, 7, "active", "top_title", 1),
        (1, 8, "lapsing", "top_title", 1),
        (12, 30, "lapsing", "other_titled", 2),
        (11, 31, "at_risk", "other_titled", 2),
        (48, 90, "at_risk", "untitled", 3),
        (2, 91, "churned", "other_titled", 3),
        (None, None, "churned", "other_titled", 4),
        (-1, -1, "active", "top_title", 4),
    ]


@pytest.fixture
def played(spark):
    return create_df(
        spark,
        "player_key bigint, game_date date, time_class_key bigint, player_rating int, "
        "result_bucket string",
        (1, JANUARY, 20, 2000, "win"),
        (1, JANUARY, 21, 2001, "draw"),
        (2, JANUARY, 20, 1500, "loss"),
        (2, FEBRUARY, 20, 1501, None),
        (2, FEBRUARY, None, 1600, "win"),
        (99, None, 20, 1801, "win"),
    )


def test_game_marts_with_nulls_and_unknown_keys(spark, played):
    players_df = create_df(
        spark,
        "player_key bigint, username string, title string",
        (1, "a", "GM"),
        (2, "b", None),
    )
    time_controls_df = create_df(
        spark,
        "time_class_key bigint, time_class string, rules string",
        *[(20, "blitz", "chess"), (21, "blitz", "chess960"), (22, "daily", "chess")],
    )
    assert rows(games.daily_games(played)) == [
        (JANUARY, 3, 2, 0.333),
        (FEBRUARY, 2, 1, 1.0),
        (None, 1, 1, 1.0),
    ]
    assert rows(games.time_class_performance(played, time_controls_df)) == [
        ("blitz", "chess", 4, 0.667, 1701),
        ("blitz", "chess960", 1, 0.0, 2001),
    ]
    assert rows(games.rating_trend(played, players_df, time_controls_df)) == [
        ("a", "GM", JANUARY, "blitz", 2001, 2),
        ("b", None, JANUARY, "blitz", 1500, 1),
        ("b", None, FEBRUARY, "blitz", 1501, 1),
    ]


def test_refresh_days_recomputes_only_given_days_and_drops_empty_days(
    spark, played, tmp_path
):
    store = TableStore(spark, str(tmp_path))
    store.write(incremental.DAILY_MART, games.daily_games(played))
    remaining_df = played.filter("player_key = 1")
    for days in ({JANUARY, None}, {JANUARY, None}, set()):
        refreshed_df = incremental.refresh_days(store, remaining_df, days)
        assert rows(refreshed_df) == [(JANUARY, 2, 1, 0.5), (FEBRUARY, 2, 1, 1.0)]
