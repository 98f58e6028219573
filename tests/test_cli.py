"""Tests for the CLI, which covers the flow from landed documents to SQL on the published marts."""

import json
from datetime import datetime

import pytest

from rookery.cli import main, load_query_registry
from rookery.sources.landing import land_documents
from tests.helpers import rows, table


@pytest.fixture(autouse=True)
def shared_session(spark, free_schemas, monkeypatch):
    monkeypatch.setattr("rookery.cli.build_session", lambda: spark)


def land_one_game(spark, landing_dir: str) -> None:
    profile = {"player_id": 1, "username": "ann", "joined": 0}
    white = {"username": "ann", "rating": 1500, "result": "win"}
    game = {
        "game_id": 1,
        "end_time": 60,
        "time_class": "blitz",
        "rules": "chess",
        "white": white,
    }
    archive = {"username": "ann", "year": 1970, "month": 1, "games": [game]}
    fetch_metadata = {"doc_id": 1, "fetched_at": datetime(1970, 2, 1)}
    documents = {
        table_name: table(
            spark, table_name, fetch_metadata | {"body": json.dumps(payload)}
        )
        for table_name, payload in (
            ("raw_profiles", profile),
            ("raw_archives", archive),
        )
    }
    land_documents(spark, documents, landing_dir)


def test_run_accepts_run_date_only_for_queries_that_support_it(odd_tables, capsys):
    assert main(["run", "largest_segment", odd_tables, "--run-date", "2020-01-01"]) == 0
    assert "active" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="takes no --run-date"):
        main(["run", "total_games", odd_tables, "--run-date", "2020-01-01"])


def test_list_describes_every_query(capsys):
    assert main(["list"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == len(load_query_registry()) > 100
