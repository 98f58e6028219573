"""Streaming jobs that incrementally update data marts between batch rebuilds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rookery.functions.games import game_key, result_bucket
from rookery.functions.players import canonical_username
from rookery.marts.cohorts import (
    build_cohort_observations,
    compute_retention_from_totals,
)
from rookery.marts.games import aggregate_game_totals, build_performance_from_totals
from rookery.marts.incremental import get_affected_days, refresh_days
from rookery.operators.latest import latest_per_key
from rookery.operators.merge import add_totals, upsert_with_reduce
from rookery.sources.store import TableStore
from rookery.streaming.sink import StreamSink

SIDES = "current_sides"
TIME_CONTROL_TOTALS = "time_control_totals"
PERFORMANCE_MART = "mart_time_class_performance"
COHORT_TOTALS = "cohort_totals"
RETENTION_MART = "mart_retention"


def start_daily_games_stream(
    game_fetches: DataFrame, sink: StreamSink
) -> StreamingQuery:
    """Start a stream that updates ``mart_daily_games`` from fetched games and their corrections.

    Distinct counts do not support retractions, so the latest version of every game side is stored
    and used to recompute the days affected by each micro-batch.
    """

    def deduplicate(sides: DataFrame) -> DataFrame:
        return latest_per_key(sides, ["game_key"], ["fetched_at"])

    def apply_batch(store: TableStore, batch: DataFrame, _: int) -> None:
        merge_result = upsert_with_reduce(
            store, SIDES, batch, ["game_key"], "game_date", deduplicate
        )
        affected_days = get_affected_days(merge_result)
        refresh_days(
            store,
            store.read_days(SIDES, affected_days),
            affected_days,
            player="username",
        )

    versions = game_fetches.select(
        game_key(F.col("game_id"), F.col("player_color")).alias("game_key"),
        "fetched_at",
        F.col("end_time").cast("date").alias("game_date"),
        canonical_username("username").alias("username"),
        result_bucket(F.col("player_result")).alias("result_bucket"),
    )
    return sink.start(versions, apply_batch)


def start_time_class_performance_stream(
    games: DataFrame, time_classes: DataFrame, sink: StreamSink
) -> StreamingQuery:
    """Maintain ``mart_time_class_performance`` from five running totals per time control."""

    def apply_batch(store: TableStore, batch: DataFrame, _: int) -> None:
        key = "time_class_key"
        totals = add_totals(
            store, TIME_CONTROL_TOTALS, aggregate_game_totals(batch, key), [key]
        )
        store.write(
            PERFORMANCE_MART, build_performance_from_totals(totals, time_classes)
        )

    return sink.start(
        games.select("time_class_key", "result_bucket", "player_rating"), apply_batch
    )


def start_retention_stream(activity: DataFrame, sink: StreamSink) -> StreamingQuery:
    """Start a stream that updates ``mart_retention`` from incoming player-months.

    Stateful deduplication emits each combination of player, cohort and month only once. Each
    micro-batch adds its counts to at most thirteen running totals per cohort.
    """

    def apply_batch(store: TableStore, new_observations: DataFrame, _: int) -> None:
        keys = ["cohort_month", "months_since_join"]
        counts = new_observations.groupBy(*keys).agg(
            F.count("player_key").alias("players")
        )
        totals = add_totals(store, COHORT_TOTALS, counts, keys)
        store.write(RETENTION_MART, compute_retention_from_totals(totals))

    return sink.start(build_cohort_observations(activity).dropDuplicates(), apply_batch)
