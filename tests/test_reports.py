"""Tests for the standard reports. Each report has a reference SQL constant named after it."""

from datetime import date, datetime

import pytest

from rookery.cli import load_query_registry
from rookery.reports import games, players, sql
from tests.helpers import (
    add_parquet_file,
    create_arrow_table,
    assert_matches_sql,
    parametrize_queries,
    collect_rows,
    rows,
    run_sql,
)

REPORTS = [
    query for query in load_query_registry().values() if ".reports." in query.__module__
]


@parametrize_queries(
    *((report, getattr(sql, report.__name__.upper())) for report in REPORTS)
)
def test_report_matches_reference_sql(spark, folder, query, expected):
    assert_matches_sql(query(spark, folder), folder, expected)


def test_players_are_sorted_by_followers(spark, folder):
    ranking_df = players.players_by_followers(spark, folder)
    assert collect_rows(ranking_df) == run_sql(folder, sql.PLAYERS_BY_FOLLOWERS)


SUNDAY = date(2025, 6, 29)
MONDAY = date(2025, 6, 30)
TUESDAY = date(2025, 7, 1)
JANUARY, JUNE = date(2024, 1, 1), date(2025, 6, 1)

TINY_TABLES = {
    "dim_players": [
        (
            "player_key",
            "username",
            "name",
            "joined_date",
            "last_online_date",
            "is_streamer",
        ),
        (1, "ann", " Ann A. ", date(2024, 1, 31), date(2024, 2, 29), True),
        (2, "bob", " ", date(2024, 1, 15), date(2024, 3, 15), False),
        (3, None, None, None, None, None),
    ],
    "dim_date": [("date",), (date(2025, 6, 28),), (SUNDAY,)],
    "fact_games": [
        "game_key player_key game_date player_rating opponent_rating result_bucket".split(),
        (10, 1, SUNDAY, 1500, 1700, "win"),
        (11, 1, SUNDAY, 1500, 1699, "win"),
        (12, 1, TUESDAY, 1500, 1601, "loss"),
        (13, 2, MONDAY, 2000, 1800, "draw"),
        (14, None, MONDAY, 1000, 9000, None),
    ],
    "fact_player_monthly_activity": [
        ("player_key", "cohort_month", "months_since_join"),
        (1, JANUARY, 0),
        (1, JANUARY, 4),
        (2, JANUARY, 3),
        (2, JUNE, 12),
    ],
}

EXPECTED_ROWS = {
    games.upset_wins: [(10, 1, SUNDAY, 1500, 1700)],
    games.missing_results_alert: [(5, 4)],
    games.performance_ratings: [(1, 3, (2100 + 2099 + 1201) // 3), (2, 1, 1800)],
    games.regular_players: [(1, 3)],
    games.games_per_player_histogram: [(1, 1), (3, 1)],
    games.games_by_weekday_and_hour: [(1, 23, 2), (2, 23, 1), (7, 23, 2)],
    games.busiest_day: [(SUNDAY, 2), (MONDAY, 2)],
    games.calendar_coverage: [
        (date(2025, 6, 28), True, 0),
        (SUNDAY, True, 2),
        (MONDAY, False, 2),
        (TUESDAY, False, 1),
    ],
    players.display_names: [(1, "Ann A."), (2, "bob"), (3, "3")],
    players.account_lifetimes: [(0, 1), (2, 1), (None, 1)],
    players.league_profiles: [(None, 0.5, None)],
    players.players_without_games: [(3, None, None)],
    players.days_since_last_game: [(1, 1), (2, 0)],
    players.funnel_members: [
        (JANUARY, 1, True, False, True),
        (JANUARY, 2, False, True, True),
        (JUNE, 2, False, False, False),
    ],
    players.activity_in_several_cohorts: [
        (2, None, JANUARY, 3, None, 2),
        (2, None, JUNE, 12, None, 2),
    ],
}


@pytest.fixture(scope="module")
def tiny_tables(tmp_path_factory) -> str:
    """Write ``TINY_TABLES`` to a temporary directory as Parquet, with all games ending at 23:59."""
    folder = tmp_path_factory.mktemp("tiny")
    for name, (columns, *values) in TINY_TABLES.items():
        records = [dict(zip(columns, row, strict=True)) for row in values]
        for game in records if name == "fact_games" else ():
            game["game_end_time"] = datetime(*game["game_date"].timetuple()[:3], 23, 59)
        add_parquet_file(folder, name, create_arrow_table(name, records))
    return str(folder)


@pytest.mark.parametrize("report", EXPECTED_ROWS, ids=lambda report: report.__name__)
def test_report_matches_expected_rows(spark, tiny_tables, report):
    assert rows(report(spark, tiny_tables)) == EXPECTED_ROWS[report]
