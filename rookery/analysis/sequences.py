"""Win streak detection and sessionization of each player's games.

A window over all of a player's games would be skewed, putting the busiest account in one task.
Both analyses therefore pre-aggregate within short time slots, then combine the per-slot summaries.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rookery.functions.dates import time_slot
from rookery.session import compute_task_count

SESSION_GAP_MINUTES = 30

# Spark sizes tasks by compressed shuffle bytes. These steps hold nearly every row in a sort and in
# several hash tables at once, which needs far more memory, so size their tasks by row count.
GAMES_PER_TASK = 250_000


def timed_games(games: DataFrame) -> DataFrame:
    """Deduplicate by player, end time and game key. ``won`` is true if any duplicate is a win."""
    num_partitions = compute_task_count(games, GAMES_PER_TASK)
    return _partition_games_by_slot(games, SESSION_GAP_MINUTES, num_partitions).drop(
        "slot"
    )


def _partition_games_by_slot(
    games: DataFrame, slot_minutes: int, num_partitions: int
) -> DataFrame:
    """Return ``timed_games`` plus ``slot``, partitioned so per-slot operations need no shuffle."""
    slot = time_slot(F.col("game_end_time"), slot_minutes)
    won = F.col("result_bucket").eqNullSafe("win")
    return (
        games.dropna(subset=["player_key", "game_end_time"])
        .select(
            "player_key",
            slot.alias("slot"),
            "game_end_time",
            "game_key",
            won.alias("won"),
        )
        .repartition(num_partitions, "player_key", "slot")
        .groupBy("player_key", "slot", "game_end_time", "game_key")
        .agg(F.bool_or("won").alias("won"))
    )


def win_streaks(games: DataFrame, slot_minutes: int = 60) -> DataFrame:
    """Return each player's longest win streak, its start time, and their current streak.

    Uses gaps and islands: a ``run`` is a non-win plus the wins that follow it, identified by the
    cumulative count of non-wins. Runs are numbered within each slot, then offset by the count from
    earlier slots, so all segments of a run share an id however many slots it spans.
    """
    num_partitions = compute_task_count(games, GAMES_PER_TASK)
    slots = _select_candidate_streaks(
        _aggregate_streaks_by_slot(
            _partition_games_by_slot(games, slot_minutes, num_partitions)
        )
    )
    slots = slots.repartition(num_partitions, "player_key")
    player_window = _cumulative_window(Window.partitionBy("player_key").orderBy("slot"))
    segments = slots.select(
        "player_key",
        "pieces",
        F.sum("games").over(player_window).alias("games"),
        (F.sum("breaks").over(player_window) - F.col("breaks")).alias("earlier_breaks"),
    ).select("*", F.inline("pieces"))
    streaks = segments.groupBy(
        "player_key", F.expr("earlier_breaks + run").alias("run")
    ).agg(
        F.max("games").alias("games"),
        F.sum("wins").alias("wins"),
        F.min("began").alias("began"),
    )
    return streaks.groupBy("player_key").agg(
        F.max("games").alias("games"),
        F.max("wins").alias("longest_streak"),
        F.max_by("began", F.struct("wins", -F.col("run"))).alias("streak_start"),
        F.max_by("wins", "run").alias("current_streak"),
    )


def _aggregate_streaks_by_slot(games: DataFrame) -> DataFrame:
    slot_window = Window.partitionBy("player_key", "slot").orderBy(
        "game_end_time", "game_key"
    )
    return (
        games.withColumn(
            "run", F.count_if(~F.col("won")).over(_cumulative_window(slot_window))
        )
        .groupBy("player_key", "slot", "run")
        .agg(
            F.count("*").alias("games"),
            F.count_if("won").alias("wins"),
            F.min(F.when(F.col("won"), F.col("game_end_time"))).alias("began"),
        )
    )


def _select_candidate_streaks(streaks: DataFrame) -> DataFrame:
    """Return one row per player and slot, with the slot's first, last and longest streaks.

    Only the first and last can span slots. Of the rest, only the longest can be the overall best.
    """

    def max_streak_by(key: Column) -> Column:
        return F.struct(
            *(F.max_by(name, key).alias(name) for name in ("run", "wins", "began"))
        )

    run = F.col("run")
    # A slot has far fewer than 2**32 games, so one packed key ranks by most wins, then earliest.
    sort_key = F.col("wins") * 2**32 - run
    return streaks.groupBy("player_key", "slot").agg(
        F.sum("games").alias("games"),
        F.max(run).alias("breaks"),
        F.array_distinct(
            F.array(max_streak_by(-run), max_streak_by(run), max_streak_by(sort_key))
        ).alias("pieces"),
    )


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def session_gap(minutes: int = SESSION_GAP_MINUTES) -> Column:
    """Return the maximum gap between consecutive games in a session, as an interval."""
    return F.make_dt_interval(mins=F.lit(minutes))


def play_sessions(
    games: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Sessionize ``timed_games``, splitting where end times are more than ``gap_minutes`` apart.

    The slot length equals the gap, so all games in a slot share a session and need no sorting.
    """
    with_slot = games.withColumn("slot", time_slot(F.col("game_end_time"), gap_minutes))
    slots = with_slot.groupBy("player_key", "slot").agg(
        F.min("game_end_time").alias("first"), F.max("game_end_time").alias("last")
    )
    player_window = Window.partitionBy("player_key").orderBy("slot")
    within_gap = F.col("first") <= F.lag("last").over(player_window) + session_gap(
        gap_minutes
    )
    starts = slots.withColumn(
        "opened", F.when(within_gap, None).otherwise(F.col("first"))
    ).select(
        "player_key", "slot", F.max("opened").over(player_window).alias("session_start")
    )
    return (
        with_slot.join(starts, ["player_key", "slot"])
        .groupBy("player_key", "session_start", "game_key")
        .agg(F.max("game_end_time").alias("last"), F.bool_or("won").alias("won"))
        .groupBy("player_key", "session_start")
        .agg(
            F.max("last").alias("session_end"),
            F.count("*").alias("games"),
            F.count_if("won").alias("wins"),
        )
    )
