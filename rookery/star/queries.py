"""Entry points for star-schema jobs that read a folder of processed and warehouse tables.

Merges run on a scratch copy of the warehouse tables; the input folder is never modified.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery import schemas
from rookery.operators.summaries import summarize_tables
from rookery.sources.scratch import materialize, new_scratch_path
from rookery.sources.store import TableStore
from rookery.sources.tables import read_table, read_tables
from rookery.star import dimensions, facts, incremental
from rookery.star.build import export_star
from rookery.star.history import build_profile_history
from rookery.star.versions import current_sides, resolve_username_owners


def _read_current_sides(spark: SparkSession, folder: str) -> DataFrame:
    return current_sides(read_table(spark, folder, "processed_games"))


def _copy_to_store(spark: SparkSession, folder: str, *table_names: str) -> TableStore:
    store = TableStore(spark, new_scratch_path(spark, "warehouse"))
    store.write_all(read_tables(spark, folder, table_names), incremental.LAYOUTS)
    store.commit()
    return store


def build_dim_players(spark: SparkSession, folder: str) -> DataFrame:
    """Build the player dimension, including sign-up month and active month count."""
    players = read_table(spark, folder, "processed_players")
    archive_months = read_table(spark, folder, "processed_months")
    player_months = facts.build_player_months(
        archive_months, resolve_username_owners(players)
    )
    return dimensions.dim_players(players, player_months)


def build_dim_time_class(spark: SparkSession, folder: str) -> DataFrame:
    """Build the time-control dimension from played games, with surrogate keys and speed ranks."""
    return dimensions.dim_time_class(_read_current_sides(spark, folder))


def build_dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Build the date dimension covering the date range of the games."""
    return dimensions.dim_date(_read_current_sides(spark, folder), "end_time")


def build_fact_games(spark: SparkSession, folder: str) -> DataFrame:
    """Build the game fact table with resolved keys, result buckets and rating differences."""
    games, players = read_tables(
        spark, folder, ["processed_games", "processed_players"]
    ).values()
    username_owners = resolve_username_owners(players)
    return facts.fact_games(
        current_sides(games),
        username_owners,
        name_counts=facts.count_rows_by_username(games),
    )


def build_monthly_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Build the activity fact table: active player-months with cohort and months since joining."""
    archive_months = read_table(spark, folder, "processed_months")
    return facts.monthly_activity(
        archive_months, read_table(spark, folder, "processed_players")
    )


def build_dimensional(spark: SparkSession, folder: str) -> DataFrame:
    """Export the star schema as CSV, then count rows per table and games with null foreign keys."""
    processed = read_tables(spark, folder, schemas.PROCESSED_SCHEMAS)
    exports = export_star(spark, processed, new_scratch_path(spark, "export"))
    has_null_key = F.col("player_key").isNull() | F.col("time_class_key").isNull()

    def count_unresolved(table_name: str) -> list[Column]:
        count = (
            F.count_if(has_null_key)
            if table_name == "fact_games"
            else F.lit(0).cast("bigint")
        )
        return [count.alias("unresolved_rows")]

    return summarize_tables(exports, count_unresolved)


def player_profile_history(spark: SparkSession, folder: str) -> DataFrame:
    """Materialize and return the SCD type 2 history of each player's title, status and league."""
    history = build_profile_history(read_table(spark, folder, "processed_players"))
    return materialize(history, "player_profile_history")


def upsert_fact_games(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert processed games into ``fact_games`` and return every row with its merge action."""
    store = _copy_to_store(spark, folder, "fact_games", "dim_time_class")
    games, players = read_tables(
        spark, folder, ["processed_games", "processed_players"]
    ).values()
    merge_result = incremental.merge_games(
        store, games, resolve_username_owners(players)
    )
    store.commit()
    return incremental.label_game_merge_actions(merge_result)


def upsert_dim_players(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert incoming profiles into ``dim_players`` and return every row with its merge action."""
    store = _copy_to_store(spark, folder, "dim_players")
    merged = incremental.merge_players(store, build_dim_players(spark, folder))
    store.commit()
    return merged


def merge_monthly_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Append new player-months to the activity fact table and return the inserted rows."""
    store = _copy_to_store(spark, folder, "fact_player_monthly_activity")
    inserted = incremental.merge_activity(store, build_monthly_activity(spark, folder))
    store.commit()
    return inserted
