"""Tests that streaming results match batch results regardless of arrival order or restarts."""

from collections.abc import Iterable
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from rookery.ingest import sql as ingest_sql
from rookery.ingest.job import QUARANTINE
from rookery.marts import sql as marts_sql
from rookery.quality import sql as quality_sql
from rookery.sources.landing import land_documents, stream_landed
from rookery.sources.store import TableStore, parse_partition_days
from rookery.sources.tables import read_table, stream_table
from rookery.streaming import ingest, marts, players, queries, sql
from rookery.streaming.sink import StreamSink
from tests.helpers import add_parquet_file, create_arrow_table, assert_matches_sql, rows

STREAMS = [
    (queries.stream_archive_ingest, "raw_archives", ingest_sql.GAME_SIDES),
    (queries.stream_quarantine_games, "fact_games", quality_sql.OUTCOMES_PER_DAY),
    (queries.stream_daily_games, "processed_games", sql.DAILY_FETCHED_GAMES),
    (
        queries.stream_time_class_performance,
        "fact_games",
        marts_sql.TIME_CLASS_PERFORMANCE,
    ),
    (queries.stream_retention, "fact_player_monthly_activity", marts_sql.RETENTION),
    (queries.stream_current_rating, "fact_games", sql.CURRENT_RATINGS),
    (queries.stream_play_sessions, "fact_games", sql.PLAY_SESSIONS),
]
parametrize_streams = pytest.mark.parametrize(
    "stream, source, expected", STREAMS, ids=[stream.__name__ for stream, *_ in STREAMS]
)


@parametrize_streams
def test_stream_matches_reference_sql(spark, small_tables, stream, source, expected):
    assert_matches_sql(stream(spark, small_tables), small_tables, expected)


def inject_commit_failure(monkeypatch, after_commit: bool) -> None:
    """Make the next micro-batch fail immediately before or after its tables are committed."""
    original_commit = TableStore.commit

    def failing_commit(store, batch_id):
        if after_commit:
            original_commit(store, batch_id)
        raise RuntimeError("stopped on purpose")

    monkeypatch.setattr(TableStore, "commit", failing_commit)


@parametrize_streams
def test_stream_handles_out_of_order_data_and_commit_failures(
    spark, odd_tables, tmp_path, monkeypatch, stream, source, expected
):
    def read_arrow_table(name):
        return pq.read_table(Path(odd_tables) / f"{name}.parquet")

    input_dir = tmp_path / "arrivals"
    sink = StreamSink(spark, str(tmp_path / "sink"))
    for dimension in ("dim_players", "dim_time_class"):
        add_parquet_file(input_dir, dimension, read_arrow_table(dimension))
    source_table = read_arrow_table(source)
    shuffled_indices = Random(7).sample(range(len(source_table)), len(source_table))

    for batch_index, after_commit in enumerate([True, False]):
        add_parquet_file(
            input_dir, source, source_table.take(shuffled_indices[batch_index::3])
        )
        inject_commit_failure(monkeypatch, after_commit)
        with pytest.raises(StreamingQueryException, match="on purpose"):
            stream(spark, str(input_dir), sink)
        monkeypatch.undo()
        if stream is queries.stream_quarantine_games:
            assert set(rows(sink.log(ingest.QUARANTINED_GAMES), "batch_id")) == {(0,)}
    add_parquet_file(input_dir, source, source_table.take(shuffled_indices[2::3]))

    assert_matches_sql(stream(spark, str(input_dir), sink), odd_tables, expected)
    assert sink.store().batch_id == 2
    if stream is queries.stream_archive_ingest:
        rejected_sql = (
            f"FROM ({ingest_sql.REJECTED_DOCUMENTS}) WHERE source_table = '{source}'"
        )
        quarantined_df = sink.log(QUARANTINE).select("source_table", "doc_id", "reason")
        assert_matches_sql(quarantined_df, odd_tables, rejected_sql)
    if stream is queries.stream_quarantine_games:
        games_df = read_table(spark, odd_tables, source)
        routed_df = sink.log(ingest.ACCEPTED_GAMES).union(
            sink.log(ingest.QUARANTINED_GAMES)
        )
        assert rows(routed_df, *games_df.columns) == rows(games_df)


def test_archive_stream_reads_landing_zone_one_file_per_trigger(
    spark, odd_tables, tmp_path
):
    landing_dir = str(tmp_path / "landing")
    sink = StreamSink(spark, str(tmp_path / "sink"))
    land_documents(
        spark,
        {"raw_archives": read_table(spark, odd_tables, "raw_archives")},
        landing_dir,
    )
    archives_df = stream_landed(
        spark, landing_dir, "raw_archives", maxFilesPerTrigger="1"
    )
    ingest.start_processed_games_stream(archives_df, sink).awaitTermination()
    assert sink.store().batch_id > 0
    games_df = sink.store().read(ingest.GAMES).drop("doc_id", "position")
    assert_matches_sql(games_df, odd_tables, ingest_sql.GAME_SIDES)


def test_late_games_extend_and_merge_sessions_in_running_stream(spark, tmp_path):
    def at_minute(minutes: float) -> datetime:
        return datetime(2024, 1, 31, 23, 0) + timedelta(minutes=minutes)

    def write_games(*games) -> None:
        records = (
            {
                "player_key": 1,
                "game_key": key,
                "game_end_time": at_minute(minute),
                "result_bucket": bucket,
            }
            for key, minute, bucket in games
        )
        add_parquet_file(
            tmp_path, "fact_games", create_arrow_table("fact_games", records)
        )

    def await_sessions() -> list[tuple]:
        query.processAllAvailable()
        return [session[1:] for session in rows(sink.store().read(players.SESSIONS))]

    write_games((1, 10, "win"), (1, 70, "loss"), (2, 100.01, None))
    sink = StreamSink(spark, str(tmp_path / "sink"), interval="100 milliseconds")
    query = players.start_play_sessions_stream(
        stream_table(spark, str(tmp_path), "fact_games"), sink
    )
    try:
        isolated_session = (at_minute(100.01), at_minute(100.01), 1, 0)
        assert await_sessions() == [
            (at_minute(10), at_minute(10), 1, 1),
            (at_minute(70), at_minute(70), 1, 0),
            isolated_session,
        ]
        write_games((3, 40, "win"))
        assert await_sessions() == [
            (at_minute(10), at_minute(70), 2, 2),
            isolated_session,
        ]
        write_games()
        assert await_sessions() == [
            (at_minute(10), at_minute(70), 2, 2),
            isolated_session,
        ]
        write_games((4, -20, "draw"), (3, 40, "win"))
        assert await_sessions() == [
            (at_minute(-20), at_minute(70), 3, 2),
            isolated_session,
        ]
    finally:
        query.stop()


def write_hourly_games(
    folder: Path, hours: Iterable[float], player_count: int = 1
) -> None:
    """Write one rated game per player at each hour offset from the start of 2024."""
    start = datetime(2024, 1, 1)
    base_game = {"rated": True, "player_rating": 1500, "time_class_key": 1}
    records = (
        base_game
        | {"player_key": player_key, "game_key": round(hour * 1000) + player_key}
        | {"game_end_time": start + timedelta(hours=hour)}
        for hour in hours
        for player_key in range(player_count)
    )
    add_parquet_file(folder, "fact_games", create_arrow_table("fact_games", records))


def test_late_game_recomputes_only_adjacent_sessions(spark, tmp_path, monkeypatch):
    def play_sessions_spy(games_df):
        calls.append(
            (games_df.count(), {Path(f).parent.name for f in games_df.inputFiles()})
        )
        return original_play_sessions(games_df)

    sink = StreamSink(spark, str(tmp_path / "sink"))
    write_hourly_games(tmp_path, range(20 * 24), player_count=5)
    queries.stream_play_sessions(spark, str(tmp_path), sink)
    folders_before = sink.store().folders(players.SESSIONS)

    original_play_sessions = players.play_sessions
    calls = []
    monkeypatch.setattr(players, "play_sessions", play_sessions_spy)
    write_hourly_games(tmp_path, [12.5, 19 * 24 + 12.25])
    sessions_df = queries.stream_play_sessions(spark, str(tmp_path), sink)
    assert_matches_sql(sessions_df, tmp_path, sql.PLAY_SESSIONS)
    ((game_count, scanned_folders),) = calls
    assert game_count == 2 + 3
    affected_days = {date(2024, 1, 1), date(2024, 1, 20)}
    assert (
        parse_partition_days(name for name in scanned_folders if "=" in name)
        == affected_days
    )
    assert (
        parse_partition_days(
            set(folders_before) ^ set(sink.store().folders(players.SESSIONS))
        )
        == affected_days
    )


def test_games_merge_into_middle_and_end_of_multi_day_session(spark, tmp_path):
    sink = StreamSink(spark, str(tmp_path / "sink"), max_batch_bytes=1)
    write_hourly_games(
        tmp_path, [half_hour / 2 for half_hour in range(6 * 48)], player_count=5
    )
    write_hourly_games(tmp_path, [100.1, 6 * 24])
    sessions_df = queries.stream_play_sessions(spark, str(tmp_path), sink)
    assert sink.store().batch_id == 1
    assert rows(sessions_df, "player_key", "games") == [
        (0, 290),
        *((p, 288) for p in range(1, 5)),
    ]


def test_ratings_stream_writes_only_keys_in_current_batch(spark, tmp_path):
    sink = StreamSink(spark, str(tmp_path / "sink"))
    for hours, player_count in ((range(10, 20), 500), ([3], 1)):
        write_hourly_games(tmp_path, hours, player_count)
        table_before = sink.store().tables.get(players.RATINGS)
        ratings_df = queries.stream_current_rating(spark, str(tmp_path), sink)
    assert_matches_sql(ratings_df, tmp_path, sql.CURRENT_RATINGS)
    *existing_folders, new_folder = sink.store().folders(players.RATINGS)
    assert existing_folders == table_before.folders
    assert sink.store().read_folders(players.RATINGS, [new_folder]).count() == 1


def test_retention_stream_deduplicates_activity_across_batches(spark, tmp_path):
    def process_batch(*player_months) -> dict:
        records = (
            {
                "cohort_month": date(2020, 1, 1),
                "player_key": player_key,
                "months_since_join": offset,
            }
            for player_key, offset in player_months
        )
        add_parquet_file(tmp_path, source, create_arrow_table(source, records))
        query = marts.start_retention_stream(sink.source(str(tmp_path), source), sink)
        query.awaitTermination()
        return query.lastProgress["stateOperators"][0]

    source = "fact_player_monthly_activity"
    sink = StreamSink(spark, str(tmp_path / "sink"))
    process_batch(*((player_key, 0) for player_key in range(2000)))
    # State updates: duplicate (0), existing player's new month (1), late player's cohort and month (2).
    assert process_batch((1, 0), (1, 5), (2000, 0))["numRowsUpdated"] == 0 + 1 + 2
    retention_df = sink.store().read(marts.RETENTION_MART)
    assert rows(retention_df, "months_since_join", "active_players", "cohort_size") == [
        (0, 2001, 2001),
        (5, 1, 2001),
    ]
