"""Incremental refresh of the stored game marts, avoiding a full scan of the games."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rookery.marts.games import MONTHLY_GRAIN, daily_games, aggregate_monthly_totals
from rookery.operators.merge import MergeResult
from rookery.sources.store import Day, TableLayout, TableStore, parse_partition_days

DAILY_MART = "mart_daily_games"

# ``aggregate_monthly_totals`` of the published games, used to derive the other two game marts.
GAME_TOTALS = "_game_totals"


def get_affected_days(merge_result: MergeResult) -> set[Day]:
    """Collect the distinct dates affected by a merge of game facts (at most one value per day).

    A correction can change a game's date, so the dates of replaced rows are included. ``None``
    represents games with a null date.
    """
    days = merge_result.incoming.select("game_date").union(
        merge_result.replaced.select("day")
    )
    return {day for (day,) in days.distinct().collect()}


def game_date_in(days: Collection[Day]) -> Column:
    """Return a null-safe predicate for ``game_date`` in ``days`` that supports Parquet pushdown."""
    game_date = F.col("game_date")
    date_literals = ", ".join(
        f"DATE '{day.isoformat()}'" for day in sorted(filter(None, days))
    )
    matches_date = (
        game_date.isNotNull() & F.expr(f"game_date IN ({date_literals})")
        if date_literals
        else F.lit(False)
    )
    return matches_date | game_date.isNull() if None in days else matches_date


def refresh_days(
    store: TableStore,
    games: DataFrame,
    days: Collection[Day],
    player: str = "player_key",
) -> DataFrame:
    """Recompute ``days`` from the current ``games``, keep all other rows, and return the mart.

    ``games`` only needs to cover ``days``. A day with no remaining games is removed from the mart.
    The change is pending until the store is committed.
    """
    mart = daily_games(games.filter(game_date_in(days)), player)
    if DAILY_MART in store:
        mart = mart.unionByName(store.read(DAILY_MART).filter(~game_date_in(days)))
    return store.write(DAILY_MART, mart)


def write_totals(store: TableStore, games: DataFrame) -> DataFrame:
    """Write the monthly totals of all games, partitioned by month, and return them."""
    return store.write(
        GAME_TOTALS,
        aggregate_monthly_totals(games),
        TableLayout("game_month", "player_key"),
    )


def refresh_totals(
    store: TableStore,
    added_games: DataFrame,
    removed_games: DataFrame,
    days: Collection[Day],
) -> DataFrame:
    """Apply added and removed games as deltas to the stored totals, and return all totals.

    ``days`` holds the dates of those games; only the matching monthly partitions are rewritten.
    """
    added_totals = aggregate_monthly_totals(added_games)
    removed_totals = aggregate_monthly_totals(removed_games)
    measures = [
        column for column in added_totals.columns if column not in MONTHLY_GRAIN
    ]
    deltas = added_totals.unionByName(
        removed_totals.withColumns({column: -F.col(column) for column in measures})
    )

    def apply_deltas(stored_totals: DataFrame) -> DataFrame:
        grouped = stored_totals.unionByName(deltas).groupBy(*MONTHLY_GRAIN)
        return grouped.agg(
            *(F.sum(column).alias(column) for column in measures)
        ).filter("games > 0")

    if months := {day and day.replace(day=1) for day in days}:
        stale_partitions = [
            p for p in store.folders(GAME_TOTALS) if parse_partition_days([p]) <= months
        ]
        store.rewrite_folders(GAME_TOTALS, stale_partitions, apply_deltas)
    return store.read(GAME_TOTALS)
