"""Mart jobs that run on a folder of warehouse tables.

Jobs that register catalog tables bypass the quality gate, so they reject schemas owned by a
persistent warehouse. Use ``schema_prefix`` to run them alongside one.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rookery import schemas
from rookery.marts import cohorts, games, incremental, segments
from rookery.marts.build import compute_control_totals, write_marts
from rookery.marts.conformed import conform, stage_sources
from rookery.operators.merge import preview_merge
from rookery.operators.summaries import summarize_tables
from rookery.run_dates import WAREHOUSE_RUN_DATE
from rookery.sources.catalog import claim_schemas, register_store, register_table
from rookery.sources.scratch import new_scratch_path
from rookery.sources.store import TableStore
from rookery.sources.tables import read_table, table_path
from rookery.star.queries import build_fact_games


def _read_conformed_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return conform(read_table(spark, folder, table), table)


def _get_sandbox_schemas(spark: SparkSession, prefix: str) -> list[str]:
    """Return the source, staging and marts schema names after checking no warehouse owns them."""
    schema_names = [prefix + name for name in ("public", "staging", "marts")]
    claim_schemas(spark, schema_names, owner=None)
    return schema_names


def _stage_from_folder(
    spark: SparkSession, folder: str, source_schema: str, staging_schema: str
) -> dict[str, DataFrame]:
    for name, schema in schemas.STAR_SCHEMAS.items():
        register_table(spark, source_schema, name, table_path(folder, name), schema)
    return stage_sources(spark, source_schema, staging_schema)


def dim_players(spark: SparkSession, folder: str) -> DataFrame:
    """Read the conformed player dimension."""
    return _read_conformed_table(spark, folder, "dim_players")


def dim_time_class(spark: SparkSession, folder: str) -> DataFrame:
    """Read the conformed time-control dimension."""
    return _read_conformed_table(spark, folder, "dim_time_class")


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Read the conformed date dimension."""
    return _read_conformed_table(spark, folder, "dim_date")


def fct_games(spark: SparkSession, folder: str) -> DataFrame:
    """Read the conformed games fact table."""
    return _read_conformed_table(spark, folder, "fact_games")


def fct_player_monthly_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Read the conformed monthly activity fact table."""
    return _read_conformed_table(spark, folder, "fact_player_monthly_activity")


def mart_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the share of each cohort that is active in each of its first twelve months."""
    return cohorts.retention(fct_player_monthly_activity(spark, folder))


def mart_growth_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count each cohort's players who were active in month 0, by month 3 and by month 6."""
    return cohorts.growth_funnel(fct_player_monthly_activity(spark, folder))


def mart_player_segments(
    spark: SparkSession, folder: str, run_date: date = WAREHOUSE_RUN_DATE
) -> DataFrame:
    """Compute each player's tenure, recency segment, title tier and engagement quartile."""
    return segments.player_segments(dim_players(spark, folder), run_date)


def mart_time_class_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute game count, win rate and mean rating per time control."""
    return games.time_class_performance(
        fct_games(spark, folder), dim_time_class(spark, folder)
    )


def mart_daily_games(spark: SparkSession, folder: str) -> DataFrame:
    """Compute game count, distinct players and win rate per day."""
    return games.daily_games(fct_games(spark, folder))


def mart_rating_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each player's monthly mean rating per time class."""
    return games.rating_trend(
        fct_games(spark, folder),
        dim_players(spark, folder),
        dim_time_class(spark, folder),
    )


def staging_views(
    spark: SparkSession, folder: str, schema_prefix: str = ""
) -> DataFrame:
    """Register the five views in schema ``staging`` and return their row counts by source table."""
    source_schema, staging_schema, _ = _get_sandbox_schemas(spark, schema_prefix)
    return summarize_tables(
        _stage_from_folder(spark, folder, source_schema, staging_schema)
    )


def publish_mart(
    spark: SparkSession, folder: str, schema_prefix: str = ""
) -> DataFrame:
    """Rebuild only the daily mart as a table in schema ``marts``, and read it from the catalog."""
    *_, marts_schema = _get_sandbox_schemas(spark, schema_prefix)
    store = TableStore(spark, new_scratch_path(spark, "marts"))
    store.write(incremental.DAILY_MART, mart_daily_games(spark, folder))
    store.commit()
    register_store(store, marts_schema)
    return spark.table(f"{marts_schema}.{incremental.DAILY_MART}")


def build_marts(
    spark: SparkSession,
    folder: str,
    run_date: date = WAREHOUSE_RUN_DATE,
    schema_prefix: str = "",
) -> DataFrame:
    """Rebuild the staging views and the eleven ``marts`` tables, and return the control totals."""
    source_schema, staging_schema, marts_schema = _get_sandbox_schemas(
        spark, schema_prefix
    )
    store = TableStore(spark, new_scratch_path(spark, "marts"))
    curated = write_marts(
        store,
        _stage_from_folder(spark, folder, source_schema, staging_schema),
        run_date,
    )
    store.commit()
    register_store(store, marts_schema)
    return compute_control_totals(curated)


def refresh_daily_games(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the processed extract and return the stored daily mart with refreshed days flagged."""
    store = TableStore(spark, new_scratch_path(spark, "marts"))
    store.write(incremental.DAILY_MART, mart_daily_games(spark, folder))
    store.commit()

    incoming = build_fact_games(spark, folder).select(
        "game_key", "game_date", "player_key", "result_bucket"
    )
    merge_result = preview_merge(
        fct_games(spark, folder), incoming, ["game_key"], "game_date"
    )
    affected_days = incremental.get_affected_days(merge_result)
    mart = incremental.refresh_days(store, merge_result.rows(), affected_days)
    store.commit()
    return mart.withColumn("refreshed", incremental.game_date_in(affected_days))
