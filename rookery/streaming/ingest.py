"""Streaming jobs that ingest documents and facts and quarantine invalid records."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rookery.ingest import documents, reshape
from rookery.ingest.job import QUARANTINE
from rookery.operators.merge import add_totals, upsert_with_reduce
from rookery.operators.summaries import union_by_name
from rookery.quality.quarantine import ACCEPTED, with_validation_outcome
from rookery.session import run_concurrently
from rookery.sources.store import TableStore
from rookery.streaming.sink import StreamSink

GAMES = "processed_games"
ACCEPTED_GAMES = "accepted_games"
QUARANTINED_GAMES = "quarantined_games"
OUTCOMES = "outcomes_per_day"


def start_processed_games_stream(
    archives: DataFrame, sink: StreamSink
) -> StreamingQuery:
    """Start a stream that upserts games from raw archives into ``processed_games``.

    Each row records its source delivery, so a stale, late-arriving document cannot overwrite a
    correction. Invalid documents are appended to the ``rejected_documents`` log.
    """

    def apply_batch(store: TableStore, batch: DataFrame, batch_id: int) -> None:
        parsed = documents.materialize_parsed(documents.parse_archive_documents(batch))
        sink.append_to_log(
            QUARANTINE, documents.rejected(parsed, "raw_archives"), batch_id
        )
        sides = reshape.explode_game_sides(parsed)
        upsert_with_reduce(
            store, GAMES, sides, reshape.SIDE_KEY, "end_time", reshape.latest_deliveries
        )

    return sink.start(archives, apply_batch)


def route_games(
    games: DataFrame,
    players: DataFrame,
    time_classes: DataFrame,
    run_date: date,
    sink: StreamSink,
) -> StreamingQuery:
    """Validate game facts and route them to the ``accepted_games`` or ``quarantined_games`` log.

    Counts are tracked in ``outcomes_per_day`` so that spikes in rejected records can be detected.
    """

    def apply_batch(store: TableStore, batch: DataFrame, batch_id: int) -> None:
        validated = with_validation_outcome(batch, players, time_classes, run_date)
        is_valid = F.col("outcome") == ACCEPTED
        routes = {
            ACCEPTED_GAMES: validated.filter(is_valid),
            QUARANTINED_GAMES: validated.filter(~is_valid),
        }
        written = run_concurrently(
            sink.spark,
            lambda log: sink.append_to_log(log, routes[log], batch_id),
            routes,
        )
        keys = ["game_date", "outcome"]
        counts = (
            union_by_name(written).groupBy(*keys).agg(F.count("*").alias("n_records"))
        )
        add_totals(store, OUTCOMES, counts, keys)

    return sink.start(games, apply_batch)
