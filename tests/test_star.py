"""Tests for building the star schema and merging incremental loads into it."""

from datetime import date, datetime, timedelta
from itertools import groupby, product
from operator import itemgetter

import pytest

from rookery import schemas
from rookery.sources.store import TableStore
from rookery.sources.tables import TableFolder, read_tables
from rookery.star import dimensions, facts, incremental, queries, sql
from rookery.star.history import build_profile_history
from rookery.star.versions import resolve_username_owners
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    parametrize_queries,
    rows,
    run_sql,
    table,
)


@parametrize_queries(
    (queries.build_dim_players, sql.PLAYER_DIMENSION),
    (queries.build_dim_date, sql.CALENDAR),
    (queries.build_monthly_activity, sql.MONTHLY_ACTIVITY),
    (queries.build_dimensional, sql.EXPORT_SUMMARY),
    (queries.player_profile_history, sql.PROFILE_HISTORY),
    (queries.upsert_fact_games, sql.MERGED_GAMES),
    (queries.upsert_dim_players, sql.MERGED_PLAYERS),
    (queries.merge_monthly_activity, sql.NEW_PLAYER_MONTHS),
)
def test_query_matches_reference_sql(spark, folder, query, expected):
    assert_matches_sql(query(spark, folder), folder, expected)


def test_time_controls_and_games_match_sql_after_normalizing_surrogate_keys(
    spark, folder
):
    time_controls = sorted(
        rows(queries.build_dim_time_class(spark, folder)), key=lambda row: row[1:3]
    )
    key_map = {key: rank for rank, (key, *_) in enumerate(time_controls, start=1)} | {
        None: None
    }
    renumbered = [(key_map[key], *rest) for key, *rest in time_controls]
    assert_same_rows(renumbered, run_sql(folder, sql.TIME_CONTROL_DIMENSION))

    games_df = queries.build_fact_games(spark, folder)
    assert (
        games_df.schema.simpleString()
        == schemas.STAR_SCHEMAS["fact_games"].simpleString()
    )
    renumbered = [(*game[:4], key_map[game[4]], *game[5:]) for game in rows(games_df)]
    assert_same_rows(renumbered, run_sql(folder, sql.GAME_FACTS))


def fetch(player_id: int, hour: int, **fields) -> dict:
    fetched_at = datetime(2025, 7, 1) + timedelta(hours=hour)
    return {"player_id": player_id, "fetched_at": fetched_at, **fields}


def test_username_resolves_to_latest_owner(spark):
    profiles_df = table(
        spark,
        "processed_players",
        fetch(1, 0, username="Former"),
        fetch(1, 1, username="taken"),
        fetch(2, 2, username="TAKEN"),
        fetch(3, 3, username="tied"),
        fetch(4, 3, username="Tied"),
        fetch(4, 4, username=None),
    )
    assert rows(resolve_username_owners(profiles_df)) == [
        ("former", 1),
        ("taken", 2),
        ("tied", 4),
    ]


def test_monthly_activity_is_deduplicated_across_usernames(spark):
    joined_at = datetime(2025, 2, 28, 23, 59, 59)
    profiles_df = table(
        spark,
        "processed_players",
        fetch(1, 0, username="old"),
        fetch(1, 1, username="new", joined_at=joined_at),
        fetch(2, 0, username="idle"),
    )
    active_months = [("OLD", 1), ("new", 1), ("new", 3), ("nobody", 3)]
    months_df = table(
        spark,
        "processed_months",
        *(
            {"username": name, "activity_month": date(2025, month, 1)}
            for name, month in active_months
        ),
    )
    activity_df = facts.monthly_activity(months_df, profiles_df)
    assert rows(activity_df, "player_key", "months_since_join") == [(1, -1), (1, 1)]
    players_df = dimensions.dim_players(profiles_df, activity_df)
    assert rows(players_df, "username", "n_active_months") == [("idle", 0), ("new", 2)]


def test_history_adds_version_when_tracked_attribute_changes(spark):
    titles = {0: None, 1: None, 2: "FM", 30: "FM", 31: None, 60: None}
    profiles = [
        fetch(1, hour, title=title, followers=hour) for hour, title in titles.items()
    ]
    history_df = build_profile_history(
        table(spark, "processed_players", *profiles, *profiles)
    )
    first, second, third = (profiles[index]["fetched_at"] for index in (0, 2, 4))
    assert rows(history_df, "valid_from", "valid_to", "title", "is_current") == [
        (first, second, None, False),
        (second, third, "FM", False),
        (third, None, None, True),
    ]


@pytest.mark.parametrize("slot_hours", [15, 30, 10_000])
def test_history_is_independent_of_time_bucket_size(spark, odd_tables, slot_hours):
    profiles_df = TableFolder(spark, odd_tables)["processed_players"]
    history_df = build_profile_history(profiles_df, slot_minutes=60 * slot_hours)
    assert_matches_sql(history_df, odd_tables, sql.PROFILE_HISTORY)


def test_history_is_correct_for_all_short_title_sequences(spark):
    sequences = list(product([None, "FM"], repeat=8))
    profiles = [
        fetch(player_id, hour, title=title)
        for player_id, titles in enumerate(sequences)
        for hour, title in enumerate(titles)
    ]
    expected = []
    for player_id, player_profiles in groupby(profiles, itemgetter("player_id")):
        starts = [
            next(group) for _, group in groupby(player_profiles, itemgetter("title"))
        ]
        ends = [start["fetched_at"] for start in starts[1:]] + [None]
        expected += [
            (player_id, s["fetched_at"], end, s["title"])
            for s, end in zip(starts, ends)
        ]
    history_df = build_profile_history(
        table(spark, "processed_players", *profiles), slot_minutes=180
    )
    assert rows(history_df, "player_key", "valid_from", "valid_to", "title") == expected


def test_merge_is_atomic_and_idempotent(spark, odd_tables, tmp_path):
    source_tables = TableFolder(spark, odd_tables)
    store = TableStore(spark, str(tmp_path))
    store.write_all(
        read_tables(spark, odd_tables, schemas.STAR_SCHEMAS), incremental.LAYOUTS
    )
    store.commit()

    def stage_merge() -> TableStore:
        pending = TableStore(spark, str(tmp_path))
        owners_df = resolve_username_owners(source_tables["processed_players"])
        incremental.merge_games(pending, source_tables["processed_games"], owners_df)
        incremental.merge_players(pending, queries.build_dim_players(spark, odd_tables))
        incremental.merge_activity(
            pending, queries.build_monthly_activity(spark, odd_tables)
        )
        return pending

    def read_committed() -> dict:
        return {
            name: rows(df)
            for name, df in TableStore(spark, str(tmp_path)).read_all().items()
        }

    before = read_committed()
    stage_merge()
    assert read_committed() == before
    stage_merge().commit()
    after = read_committed()
    assert [name for name in sorted(before) if after[name] == before[name]] == [
        "dim_date"
    ]
    stage_merge().commit()
    assert read_committed() == after
    # The initial load, uncommitted merge and first committed merge each write; the rerun does not.
    assert len(list((tmp_path / "data" / "dim_players").iterdir())) == 3
