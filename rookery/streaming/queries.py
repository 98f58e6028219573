"""Streaming entry points. Each streams one table from a folder and returns the final result."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rookery import schemas
from rookery.marts.incremental import DAILY_MART
from rookery.run_dates import WAREHOUSE_RUN_DATE
from rookery.sources.scratch import new_scratch_path
from rookery.sources.tables import read_table
from rookery.streaming import ingest, marts, players
from rookery.streaming.sink import StreamSink


def _create_sink(spark: SparkSession) -> StreamSink:
    return StreamSink(spark, new_scratch_path(spark, "stream"))


def stream_archive_ingest(
    spark: SparkSession, folder: str, sink: StreamSink | None = None
) -> DataFrame:
    """Stream all archive documents and return the processed games."""
    sink = sink or _create_sink(spark)
    archives = sink.source(folder, "raw_archives")
    ingest.start_processed_games_stream(archives, sink).awaitTermination()
    return (
        sink.store()
        .read(ingest.GAMES)
        .select(*schemas.PROCESSED_SCHEMAS["processed_games"].names)
    )


def stream_quarantine_games(
    spark: SparkSession,
    folder: str,
    sink: StreamSink | None = None,
    run_date: date = WAREHOUSE_RUN_DATE,
) -> DataFrame:
    """Stream all game facts, accept or quarantine each, and return the daily outcome counts."""
    sink = sink or _create_sink(spark)
    games = sink.source(folder, "fact_games")
    dimensions = [
        read_table(spark, folder, name) for name in ("dim_players", "dim_time_class")
    ]
    ingest.route_games(games, *dimensions, run_date, sink).awaitTermination()
    return sink.store().read(ingest.OUTCOMES)


def stream_daily_games(
    spark: SparkSession, folder: str, sink: StreamSink | None = None
) -> DataFrame:
    """Stream all fetched games and corrections and return the daily games mart."""
    sink = sink or _create_sink(spark)
    marts.start_daily_games_stream(
        sink.source(folder, "processed_games"), sink
    ).awaitTermination()
    return sink.store().read(DAILY_MART)


def stream_time_class_performance(
    spark: SparkSession, folder: str, sink: StreamSink | None = None
) -> DataFrame:
    """Stream all game facts and return the time-control performance mart."""
    sink = sink or _create_sink(spark)
    games = sink.source(folder, "fact_games")
    time_classes = read_table(spark, folder, "dim_time_class")
    marts.start_time_class_performance_stream(
        games, time_classes, sink
    ).awaitTermination()
    return sink.store().read(marts.PERFORMANCE_MART)


def stream_retention(
    spark: SparkSession, folder: str, sink: StreamSink | None = None
) -> DataFrame:
    """Stream all player-months and return the retention mart."""
    sink = sink or _create_sink(spark)
    activity = sink.source(folder, "fact_player_monthly_activity")
    marts.start_retention_stream(activity, sink).awaitTermination()
    return sink.store().read(marts.RETENTION_MART)


def stream_current_rating(
    spark: SparkSession, folder: str, sink: StreamSink | None = None
) -> DataFrame:
    """Stream all games and return each player's latest and peak rating per time control."""
    sink = sink or _create_sink(spark)
    players.start_current_ratings_stream(
        sink.source(folder, "fact_games"), sink
    ).awaitTermination()
    return players.read_ratings(sink.store())


def stream_play_sessions(
    spark: SparkSession, folder: str, sink: StreamSink | None = None
) -> DataFrame:
    """Stream all games and return each player's sessions of continuous play."""
    sink = sink or _create_sink(spark)
    players.start_play_sessions_stream(
        sink.source(folder, "fact_games"), sink
    ).awaitTermination()
    return sink.store().read(players.SESSIONS)
