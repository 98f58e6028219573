"""Tests for the data quality audits, with hand-computed expected results."""

from datetime import date, datetime, timedelta

from rookery.quality import audits
from tests.helpers import create_df, rows, table

NOON = datetime(2025, 7, 1, 12)


def test_reports_each_conflict_type_between_game_sides(spark):
    common_fields = {"end_time": NOON, "time_class": "blitz", "rules": "chess"}
    columns = (
        "player_color",
        "username",
        "opponent_username",
        "player_rating",
        "opponent_rating",
    )
    white = common_fields | dict(
        zip(columns, ("white", "ann", "BOB", 1500, 1600)), player_result="win"
    )
    black = common_fields | dict(
        zip(columns, ("black", "bob", "Ann", 1600, 1500)), player_result="timeout"
    )
    overrides = [
        {},
        {"player_result": None, "opponent_rating": None},
        {"player_result": "agreed"},
        {"username": "eve", "rules": "chess960"},
        {"player_rating": 1601, "end_time": NOON + timedelta(seconds=1)},
    ]
    sides = [
        side | {"game_id": game_id}
        for game_id, override in enumerate(overrides)
        for side in (white, black | override)
    ]
    games_df = table(spark, "processed_games", *sides, white | {"game_id": 9})
    assert rows(audits.find_conflicting_sides(games_df)) == [
        (2, "result"),
        (3, "players,time_control"),
        (4, "ratings,end_time"),
    ]


def test_month_counts_are_reconciled_with_distinct_activity_months(spark):
    players_df = create_df(
        spark, "player_key int, n_active_months int", (1, 1), (2, 2), (3, 0), (4, None)
    )
    activity_rows = [(1, date(2025, 1, 1))] * 2 + [
        (2, date(2025, 1, 1)),
        (2, None),
        (9, date(2025, 1, 1)),
    ]
    activity_df = create_df(
        spark, "player_key int, activity_month date", *activity_rows
    )
    assert rows(audits.find_stale_month_counts(players_df, activity_df)) == [
        (2, 2, 1),
        (4, None, 0),
    ]


def test_lateness_is_measured_in_whole_weeks_to_latest_fetch(spark):
    def build_record(
        game_id: int, delay_days: int, rating: int = 1500, end_time=NOON
    ) -> dict:
        side = {"game_id": game_id, "player_color": "white", "end_time": end_time}
        return side | {
            "fetched_at": NOON + timedelta(days=delay_days),
            "player_rating": rating,
        }

    records = [
        build_record(1, 6),
        build_record(1, 6),
        build_record(2, 1),
        build_record(2, 7),
        build_record(3, 1),
        build_record(3, 13, 1501),
    ]
    games_df = table(
        spark, "processed_games", *records, build_record(4, 1, end_time=None)
    )
    assert rows(audits.summarize_fetch_lateness(games_df)) == [
        (0, 1, 0, 0),
        (1, 2, 2, 1),
        (None, 1, 0, 0),
    ]


def test_column_profile_computes_min_and_max_in_native_type(spark):
    df = create_df(
        spark, "n int, s string", (9, "b"), (10, "B"), (None, None), (9, None)
    )
    assert rows(
        audits.profile_columns({"some": df, "none": df.select("n").limit(0)})
    ) == [
        ("none", "n", 0, 0, None, None),
        ("some", "n", 4, 1, "9", "10"),
        ("some", "s", 4, 2, "B", "b"),
    ]
