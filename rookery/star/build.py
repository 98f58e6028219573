"""Build the full star schema from the processed tables."""

from pyspark.sql import DataFrame, SparkSession

from rookery import schemas
from rookery.session import run_concurrently
from rookery.sources.csv_files import export_tables, read_exports
from rookery.sources.scratch import materialize, scratch_scope
from rookery.sources.tables import Tables
from rookery.star import dimensions, facts
from rookery.star.versions import current_sides, resolve_username_owners


def build_star(spark: SparkSession, processed: Tables) -> dict[str, DataFrame]:
    """Build the three dimensions and two fact tables, materializing shared inputs once."""
    games = processed["processed_games"]
    players = processed["processed_players"]
    shared = {
        "sides": current_sides(games).drop("opponent_username", "fetched_at"),
        "activity": facts.monthly_activity(processed["processed_months"], players),
    }
    sides, activity = run_concurrently(
        spark, lambda name: materialize(shared[name], name), shared
    )
    return {
        "fact_games": facts.fact_games(sides, resolve_username_owners(players)),
        "fact_player_monthly_activity": activity,
        "dim_players": dimensions.dim_players(players, activity),
        "dim_time_class": dimensions.dim_time_class(sides),
        "dim_date": dimensions.dim_date(sides, "end_time"),
    }


def export_star(
    spark: SparkSession, processed: Tables, folder: str
) -> dict[str, DataFrame]:
    """Build the star schema, export it as CSV for loading, and return the exported tables."""
    with scratch_scope(spark):
        export_tables(spark, build_star(spark, processed), folder)
    return read_exports(spark, folder, schemas.STAR_SCHEMAS)
