"""Incrementally merge a new pull into an existing warehouse, avoiding a full reload.

Each merge leaves its writes uncommitted so that the caller can commit several tables together.
Merges are idempotent: applying the same pull again does not change any table's rows.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rookery.operators.merge import MergeResult, upsert
from rookery.sources.scratch import materialize
from rookery.sources.store import TableLayout, TableStore
from rookery.star import dimensions, facts
from rookery.star.versions import current_sides

# Partitioning and sort order required for merges. The other star-schema tables need no layout.
LAYOUTS = {"fact_games": TableLayout(dated_by="game_date", sorted_by="game_key")}


def add_time_controls(store: TableStore, sides: DataFrame) -> DataFrame:
    """Insert new time controls into ``dim_time_class`` and return the full dimension.

    Existing keys are preserved, and new keys continue from the current maximum. The unpartitioned
    window runs in a single task, but only processes one row per new time control.
    """
    existing = store.read("dim_time_class")
    join_keys = ["time_class", "rules"]
    max_key = existing.agg(F.coalesce(F.max("time_class_key"), F.lit(0))).scalar()
    new_rows = (
        dimensions.dim_time_class(sides)
        .join(existing, join_keys, "left_anti")
        .withColumn(
            "time_class_key", max_key + F.row_number().over(Window.orderBy(*join_keys))
        )
    )
    return store.write("dim_time_class", existing.unionByName(new_rows))


def merge_games(
    store: TableStore, game_fetches: DataFrame, username_owners: DataFrame
) -> MergeResult:
    """Upsert a pull's games into ``fact_games``, replacing all existing rows with the same key."""
    sides = current_sides(game_fetches)
    incoming = facts.fact_games(
        sides,
        username_owners,
        add_time_controls(store, sides),
        facts.count_rows_by_username(game_fetches),
    )
    return upsert(store, "fact_games", incoming, ["game_key"])


def label_game_merge_actions(merge_result: MergeResult) -> DataFrame:
    """Label merged game facts with a ``merge_action`` of ``inserted``, ``replaced`` or ``kept``."""
    replaced = merge_result.replaced.select(
        "game_key", F.lit("replaced").alias("merge_action")
    )
    incoming = merge_result.incoming.join(replaced.distinct(), "game_key", "left")
    retained = merge_result.kept.withColumn("merge_action", F.lit("kept"))
    return incoming.fillna({"merge_action": "inserted"}).unionByName(retained)


def merge_players(store: TableStore, incoming: DataFrame) -> DataFrame:
    """Upsert into ``dim_players``, overwriting all columns of matched rows and deleting none.

    Only existing rows with an incoming key are compared, and the table is written once, only if
    something changed. Returns the merged table with a ``merge_action`` of ``inserted``,
    ``updated``, ``unchanged``, or ``kept`` for players with no incoming row.
    """
    existing = store.read("dim_players")
    key = "player_key"
    incoming = materialize(incoming.select(*existing.columns), "incoming_players")
    row = F.struct(*existing.columns)
    matched = existing.join(incoming.select(key), key, "left_semi").select(
        key, row.alias("old")
    )
    action = (
        F.when(F.isnull("old"), "inserted")
        .when(F.col("old").eqNullSafe(row), "unchanged")
        .otherwise("updated")
    )
    actions = incoming.join(matched, key, "left").select(
        key, action.alias("merge_action")
    )
    actions = materialize(actions, "player_actions")
    retained = existing.join(actions.select(key), key, "left_anti")
    if not actions.filter(F.col("merge_action") != "unchanged").isEmpty():
        store.write("dim_players", retained.unionByName(incoming))
    return incoming.join(actions, key).unionByName(
        retained.withColumn("merge_action", F.lit("kept"))
    )


def merge_activity(store: TableStore, incoming: DataFrame) -> DataFrame:
    """Append new player-months to the activity fact table and return the inserted rows.

    The existing table is first semi-joined to the incoming keys, so other rows are only scanned.
    """
    table = "fact_player_monthly_activity"
    grain = ["player_key", "activity_month"]
    incoming = materialize(incoming, "incoming_months")
    matched = store.read(table).join(incoming.select(*grain), grain, "left_semi")
    return store.append(
        table, incoming.join(matched.select(*grain).distinct(), grain, "left_anti")
    )


def extend_calendar(store: TableStore, games: DataFrame) -> DataFrame:
    """Extend ``dim_date`` to cover the dates in ``games`` and return the full dimension."""
    dates = store.read("dim_date").select("date").union(games.select("game_date"))
    return store.write("dim_date", dimensions.dim_date(dates, "date"))
