"""Tests for merging incremental pulls into a live warehouse."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from rookery import schemas
from rookery.marts.build import get_analytical_marts
from rookery.plans.publish import build_and_publish
from rookery.plans.refresh import refresh_with_pull
from rookery.plans.warehouse import Warehouse
from rookery.run_dates import PROCESSED_RUN_DATE
from rookery.sources.store import parse_partition_days
from rookery.star.incremental import LAYOUTS
from tests.helpers import build_valid_star_schema, rows, table

JUNE, JULY, AUGUST = (date(2025, month, 1) for month in (6, 7, 8))
FETCH_METADATA = {"fetched_at": datetime(2025, 10, 1)}


@pytest.fixture
def warehouse(spark, tmp_path, free_schemas):
    """Return a published warehouse where players 0-2 (P0-P2) won games 0, 2 and 4 on June 1-3."""
    star_tables = build_valid_star_schema(spark)
    player_key = F.col("player_key")
    star_tables["dim_players"] = star_tables["dim_players"].withColumns(
        {"username": F.concat(F.lit("P"), player_key), "joined_month": F.lit(JUNE)}
    )
    star_tables["fact_games"] = star_tables["fact_games"].withColumns(
        {
            "game_key": player_key * 2,
            "game_date": F.date_add("game_date", player_key.cast("int")),
        }
    )
    warehouse = Warehouse(spark, str(tmp_path))
    store = warehouse.star()
    store.write_all(star_tables, LAYOUTS)
    store.commit()
    assert build_and_publish(warehouse, PROCESSED_RUN_DATE).published
    return warehouse


def game(game_id: int, username: str, day: date, rating: int = 1500) -> dict:
    game_fields = {
        "time_class": "blitz",
        "rules": "chess",
        "end_time": datetime(*day.timetuple()[:3]),
    }
    player_fields = {
        "player_color": "white",
        "player_rating": rating,
        "player_result": "resigned",
    }
    return (
        FETCH_METADATA
        | game_fields
        | player_fields
        | {"game_id": game_id, "username": username}
    )


def publish_pull(warehouse, games=(), months=(), players=()) -> bool:
    activity = [
        FETCH_METADATA | {"username": name, "activity_month": month}
        for name, month in months
    ]
    records = dict(
        zip(schemas.PROCESSED_SCHEMAS, (players, games, activity), strict=True)
    )
    pull_tables = {
        name: table(warehouse.spark, name, *records[name]) for name in records
    }
    return refresh_with_pull(warehouse, pull_tables, PROCESSED_RUN_DATE).published


def test_pulls_without_profiles_publish_and_rejected_pull_is_not_committed(
    spark, warehouse
):
    def read_games() -> list[tuple]:
        return rows(
            spark.table("marts.fct_games"), "game_key", "player_key", "game_date"
        )

    initial_folders = set(warehouse.star().folders("fact_games"))
    renamed_player = FETCH_METADATA | {
        "player_id": 0,
        "username": "Zoë",
        "joined_at": datetime(2025, 6, 1),
    }
    assert publish_pull(
        warehouse, [game(2, "p2", JULY)], [("p2", JULY)], [renamed_player]
    )
    assert read_games() == [(0, 0, JUNE), (2, 1, date(2025, 6, 2)), (4, 2, JULY)]
    activity_df = spark.table("marts.fct_player_monthly_activity").filter(
        "player_key = 2"
    )
    assert rows(activity_df, "activity_month", "months_since_join") == [
        (JUNE, 0),
        (JULY, 1),
    ]
    players = rows(
        spark.table("marts.dim_players"), "player_key", "username", "n_active_months"
    )
    assert players == [(0, "zoë", 1), (1, "P1", None), (2, "P2", 2)]
    changed_folders = initial_folders ^ set(warehouse.star().folders("fact_games"))
    assert parse_partition_days(changed_folders) - {None} == {date(2025, 6, 3), JULY}

    version = warehouse.star().version
    published_games = read_games()
    assert not publish_pull(
        warehouse, [game(7, "nobody", JULY), game(1, "p1", JULY, rating=9999)]
    )
    assert (warehouse.star().version, read_games()) == (version, published_games)

    assert publish_pull(warehouse, [game(8, "P0", JUNE), game(9, "ZOË", AUGUST)])
    assert read_games() == [*published_games, (16, 0, JUNE), (18, 0, AUGUST)]
    star_tables = warehouse.star().read_all()
    assert star_tables.keys() == schemas.STAR_SCHEMAS.keys()
    for name, (build_mart, inputs) in get_analytical_marts(PROCESSED_RUN_DATE).items():
        assert rows(spark.table(f"marts.{name}")) == rows(
            build_mart(*map(star_tables.get, inputs))
        )
