"""Tests for ingesting raw documents into processed tables. The invalid documents are synthetic."""

import json
from datetime import date, datetime

import pytest

from rookery.ingest import documents, queries, reshape, sql
from rookery.ingest.job import QUARANTINE, ingest, processed_store
from rookery.sources.landing import land_documents
from rookery.sources.tables import MissingTableError
from tests.helpers import (
    assert_matches_sql,
    parametrize_queries,
    get_executed_plan,
    rows,
    table,
)

EARLY = datetime(2026, 1, 1)
LATE = datetime(2026, 1, 2)

# Suffixes that could close the JSON wrapper the parser adds around a document body.
JSON_INJECTION_PAYLOADS = (
    '],"x":[1',
    '],"closed":true}<html>',
    '],"items":[{"player_id":2}',
    ",{}]}",
    ",null",
)


@parametrize_queries(
    (queries.reject_bad_documents, sql.REJECTED_DOCUMENTS),
    (queries.parse_profiles, sql.CURRENT_PROFILES),
    (queries.flatten_games, sql.GAME_SIDES),
    (queries.extract_active_months, sql.ACTIVE_MONTHS),
    (queries.titled_pull_backlog, sql.PULL_BACKLOG),
    (queries.landed_archive_sizes, sql.ARCHIVE_SIZES),
    (queries.ingest_raw, sql.INGEST_SUMMARY),
)
def test_query_matches_reference_sql(spark, folder, query, expected):
    assert_matches_sql(query(spark, folder), folder, expected)


def create_raw_documents_df(spark, *fetches):
    """Build raw documents from (fetched_at, body) pairs, assigning IDs in input order."""
    records = (
        {"doc_id": doc_id, "fetched_at": fetched_at, "body": body}
        for doc_id, (fetched_at, body) in enumerate(fetches)
    )
    return table(spark, "raw_archives", *records)


def make_archive_json(*games, **overrides) -> str:
    return json.dumps(
        {"username": "Ann", "year": 2025, "month": 1, "games": games} | overrides
    )


def game(game_id, white="ann", black="bob", rating=1500) -> dict:
    sides = {
        "white": {"username": white, "rating": rating},
        "black": {"username": black},
    }
    return {"game_id": game_id, **sides}


def test_assigns_first_matching_rejection_reason(spark):
    valid_json = make_archive_json()
    bodies_by_reason = {
        None: [
            valid_json,
            f" \n{valid_json}\r\n",
            make_archive_json(username=""),
            make_archive_json({}, None, extra=[{}]),
        ],
        "empty": [None, "", " \t\r\n"],
        "malformed": [
            *(
                valid_json + suffix
                for suffix in ("x", "}", "]", "]}", valid_json, f",{valid_json}")
            ),
            *(valid_json + suffix for suffix in JSON_INJECTION_PAYLOADS),
            *(
                valid_json[:-1],
                f"[{valid_json}]",
                valid_json.replace('"', "'"),
                make_archive_json(extra=float("nan")),
            ),
            *("null", "7", '""', "[]", "<html>", "\f", make_archive_json(year="2025")),
        ],
        "missing_field": [
            "{}",
            '{"error": 429}',
            make_archive_json(username=None, month=13),
        ],
        "bad_month": [
            make_archive_json(month=0),
            make_archive_json(month=13),
            make_archive_json(year=1969),
            make_archive_json(year=10000),
        ],
    }
    expected = [
        (body, reason) for reason, bodies in bodies_by_reason.items() for body in bodies
    ]
    parsed_df = documents.parse_archive_documents(
        create_raw_documents_df(spark, *((EARLY, b) for b, _ in expected))
    )
    assert [row[1:] for row in rows(parsed_df, "doc_id", "body", "reason")] == expected


def test_profile_parser_rejects_json_injection(spark):
    profiles_df = create_raw_documents_df(
        spark,
        *((EARLY, '{"player_id":1}' + suffix) for suffix in JSON_INJECTION_PAYLOADS),
    )
    assert set(rows(documents.parse_profile_documents(profiles_df), "reason")) == {
        ("malformed",)
    }


def test_document_truncated_at_any_position_is_malformed(spark):
    valid_json = make_archive_json(game(1), game(2))
    truncated_df = create_raw_documents_df(
        spark, *((EARLY, valid_json[:length]) for length in range(1, len(valid_json)))
    )
    assert set(rows(documents.parse_archive_documents(truncated_df), "reason")) == {
        ("malformed",)
    }


def test_deduplicates_game_sides_by_latest_fetch_then_doc_id_then_position(spark):
    archives_df = create_raw_documents_df(
        spark,
        (LATE, make_archive_json(game(1, rating=1), game(2, rating=2))),
        (
            LATE,
            make_archive_json(
                game(2, rating=3), game(3, rating=4), game(3, rating=None)
            ),
        ),
        (EARLY, make_archive_json(game(1, rating=6))),
        (LATE, make_archive_json(game(1, rating=7), month=13)),
    )
    games_df = reshape.flatten_games(documents.parse_archive_documents(archives_df))
    assert rows(games_df, "game_id", "player_rating") == [(1, 1), (2, 3), (3, None)]


def test_archive_owner_match_uses_unicode_lowercase_and_prefers_white(spark):
    games = [
        game(1, "ΟΔΟΣ", "οδος"),
        game(2, None, "Οδος"),
        game(3),
        game(None, "οδος"),
    ]
    parsed_df = documents.parse_archive_documents(
        create_raw_documents_df(
            spark, (EARLY, make_archive_json(*games, username="ΟΔΟΣ"))
        )
    )
    columns = "game_id", "player_color", "username", "opponent_username"
    assert rows(reshape.flatten_games(parsed_df), *columns) == [
        (1, "white", "οδος", "οδος"),
        (2, "black", "οδος", None),
    ]


def test_document_body_is_parsed_only_once(spark, small_tables):
    for query in (
        queries.flatten_games,
        queries.parse_profiles,
        queries.extract_active_months,
    ):
        assert get_executed_plan(query(spark, small_tables)).count("from_json") == 1


def test_ingest_reuses_existing_tables_unless_forced(spark, tmp_path):
    landing_dir = str(tmp_path / "landing")
    processed_dir = str(tmp_path / "processed")
    with pytest.raises(MissingTableError, match="force an ingest"):
        ingest(spark, processed_dir, landing_dir)

    def land_archives(*bodies):
        archives_df = create_raw_documents_df(
            spark, *((EARLY, body) for body in bodies)
        )
        land_documents(
            spark,
            {
                "raw_archives": archives_df,
                "raw_profiles": create_raw_documents_df(spark),
            },
            landing_dir,
        )

    def ingest_months(force: bool):
        return rows(
            ingest(spark, processed_dir, landing_dir, force)["processed_months"],
            "activity_month",
        )

    land_archives(make_archive_json(), "<html>")
    assert ingest_months(force=True) == [(date(2025, 1, 1),)]
    land_archives(make_archive_json(month=2))
    assert ingest_months(force=False) == [(date(2025, 1, 1),)]
    assert ingest_months(force=True) == [(date(2025, 1, 1),), (date(2025, 2, 1),)]
    quarantine_df = processed_store(spark, processed_dir).read(QUARANTINE)
    assert rows(quarantine_df, "reason", "body") == [("malformed", "<html>")]
