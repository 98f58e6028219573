"""Star schema tables under their published names, projected to their declared columns."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from rookery import schemas
from rookery.sources.catalog import register_view


class SourceTable(NamedTuple):
    """The names of a star schema table, its staging view and its conformed mart table."""

    table: str
    view: str
    conformed: str


SOURCES = (
    SourceTable("dim_players", "stg_players", "dim_players"),
    SourceTable("dim_time_class", "stg_time_class", "dim_time_class"),
    SourceTable("dim_date", "stg_date", "dim_date"),
    SourceTable("fact_games", "stg_games", "fct_games"),
    SourceTable(
        "fact_player_monthly_activity",
        "stg_monthly_activity",
        "fct_player_monthly_activity",
    ),
)


def conform(df: DataFrame, table: str) -> DataFrame:
    """Select a table's declared columns, keeping all rows so the quality gate can check them."""
    return df.select(*schemas.STAR_SCHEMAS[table].names)


def stage_sources(
    spark: SparkSession, source_schema: str = "public", staging_schema: str = "staging"
) -> dict[str, DataFrame]:
    """Register staging views over the star schema tables and return them by source table name."""
    return {
        table: register_view(
            spark,
            staging_schema,
            view,
            f"{source_schema}.{table}",
            schemas.STAR_SCHEMAS[table].names,
        )
        for table, view, _ in SOURCES
    }
