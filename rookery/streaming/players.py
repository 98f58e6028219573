"""Streaming jobs that incrementally update per-player tables as game facts arrive."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rookery.analysis.players import current_ratings, rating_updates
from rookery.analysis.sequences import (
    SESSION_GAP_MINUTES,
    play_sessions,
    session_gap,
    timed_games,
)
from rookery.functions.dates import time_slot
from rookery.operators.joins import lookup_join
from rookery.operators.merge import append_with_compaction
from rookery.sources.scratch import materialize
from rookery.sources.store import Day, TableLayout, TableStore
from rookery.streaming.sink import StreamSink

RATINGS = "rating_updates"
SESSIONS = "play_sessions"
SESSION_GAMES = "_session_games"

_SESSION_KEY = ["player_key", "session_start"]

# Partition sessions by start date. Those that extend past the next day go in the null-date
# partition, so finding the sessions near a game only requires reading a few known partitions.
_SESSIONS_BY_DAY = TableLayout(
    "CASE WHEN datediff(session_end, session_start) <= 1 THEN session_start END",
    "player_key",
)
_GAMES_BY_DAY = TableLayout("game_end_time", "player_key")


def start_current_ratings_stream(games: DataFrame, sink: StreamSink) -> StreamingQuery:
    """Maintain each player's latest and peak rating per time control; see ``read_ratings``.

    Each micro-batch appends only one row per key it contains. A late-arriving game can raise the
    peak rating but never overwrites a newer rating.
    """

    def apply_batch(store: TableStore, updates: DataFrame, batch_id: int) -> None:
        append_with_compaction(store, RATINGS, updates, current_ratings, batch_id)

    return sink.start(rating_updates(games), apply_batch)


def read_ratings(store: TableStore) -> DataFrame:
    """Read ``start_current_ratings_stream`` output as one row per player and time control."""
    columns = (
        "player_key",
        "time_class_key",
        "current_rating",
        "last_game_time",
        "peak_rating",
    )
    return current_ratings(store.read(RATINGS)).select(*columns)


def start_play_sessions_stream(games: DataFrame, sink: StreamSink) -> StreamingQuery:
    """Start a stream that updates ``play_sessions``, including sessions that are still open.

    A late-arriving game can extend a session or merge two. Each micro-batch therefore reopens the
    stored sessions within the session gap of its games, and sessionizes their games together with
    the new ones. Only the affected date partitions are read and rewritten, even if far apart.
    """

    def apply_batch(store: TableStore, batch: DataFrame, _: int) -> None:
        merge_into_sessions(store, timed_games(batch))

    return sink.start(games, apply_batch)


def merge_into_sessions(store: TableStore, games: DataFrame) -> None:
    """Merge the output of ``timed_games`` into the stored sessions, without committing."""
    if SESSIONS not in store:
        new_games = store.write(SESSION_GAMES, games, _GAMES_BY_DAY)
        store.write(SESSIONS, play_sessions(new_games), _SESSIONS_BY_DAY)
        return
    staged_folders = store.stage(SESSION_GAMES, games)
    new_games = store.read_folders(SESSION_GAMES, staged_folders)
    reopened_sessions = materialize(
        _find_nearby_sessions(store, new_games), "reopened_sessions"
    )
    new_sessions = play_sessions(
        _read_session_games(store, reopened_sessions).unionByName(new_games)
    )

    store.rewrite_days(
        SESSIONS,
        _collect_distinct_days(reopened_sessions, _SESSIONS_BY_DAY.day()),
        lambda sessions: sessions.join(reopened_sessions, _SESSION_KEY, "left_anti"),
    )
    store.append(SESSIONS, new_sessions)
    store.add_folders(SESSION_GAMES, staged_folders)
    store.rewrite_days(SESSION_GAMES, [], lambda df: df)


def _find_nearby_sessions(store: TableStore, games: DataFrame) -> DataFrame:
    """Return the stored sessions within the session gap of any of the given games.

    Games are bucketed into time slots one session gap long. This caps each player at about fifty
    slots and fifty sessions per day, so the join on player and day has no hot keys.
    """
    end_time = F.col("game_end_time")
    gap = session_gap()
    slots = games.groupBy(
        "player_key", time_slot(end_time, SESSION_GAP_MINUTES).alias("slot")
    ).agg(
        F.min(end_time).cast("date").alias("day"),
        F.min(end_time).alias("first"),
        F.max(end_time).alias("last"),
    )
    nearby_days = F.sequence(
        F.date_sub(end_time.cast("date"), 2), F.date_add(end_time.cast("date"), 1)
    )
    sessions = store.read_days(
        SESSIONS, {None, *_collect_distinct_days(games, F.explode(nearby_days))}
    )
    lower_bound = F.col("session_start") - gap
    upper_bound = F.col("session_end") + gap
    return (
        sessions.withColumn("day", _explode_date_range(lower_bound, upper_bound))
        .join(slots, ["player_key", "day"])
        .filter((F.col("last") >= lower_bound) & (F.col("first") <= upper_bound))
        .select(*_SESSION_KEY, "session_end")
        .distinct()
    )


def _read_session_games(store: TableStore, sessions: DataFrame) -> DataFrame:
    start = F.col("session_start")
    end = F.col("session_end")
    end_time = F.col("game_end_time")
    session_days = sessions.withColumn("day", _explode_date_range(start, end))
    games = store.read_days(
        SESSION_GAMES, _collect_distinct_days(session_days, F.col("day"))
    )
    games_with_day = games.withColumn("day", end_time.cast("date"))
    matched = lookup_join(games_with_day, session_days, ["player_key", "day"])
    return matched.filter(end_time.between(start, end)).select(*games.columns)


def _explode_date_range(start: Column, end: Column) -> Column:
    return F.explode(F.sequence(start.cast("date"), end.cast("date")))


def _collect_distinct_days(df: DataFrame, day: Column) -> set[Day]:
    """Collect distinct days to the driver, excluding those outside Python's ``date`` range."""
    days = df.select(day.alias("day")).distinct()
    valid_days = days.filter("day IS NULL OR year(day) BETWEEN 1 AND 9999")
    return {value for (value,) in valid_days.collect()}
