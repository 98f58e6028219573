"""Built-in export and load queries that run on a folder of tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery import schemas
from rookery.operators.summaries import have_same_rows, summarize_tables
from rookery.session import run_concurrently
from rookery.sources.csv_files import export_tables, read_exports
from rookery.sources.scratch import new_scratch_path
from rookery.sources.tables import Tables, read_table, read_tables, write_table


def _verify_copies(spark: SparkSession, sources: Tables, copies: Tables) -> None:
    matches = run_concurrently(
        spark, lambda name: have_same_rows(sources[name], copies[name]), sources
    )
    if mismatched := [
        name for name, is_match in zip(sources, matches, strict=True) if not is_match
    ]:
        raise RuntimeError(
            f"the copies of {', '.join(mismatched)} differ from their sources"
        )


def source_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row and column counts of the five source tables, resolved by name."""
    star = read_tables(spark, folder, schemas.STAR_SCHEMAS)
    return summarize_tables(
        star, lambda name: [F.lit(len(star[name].columns)).alias("column_count")]
    )


def parquet_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Copy the processed tables to another folder, verify them, and return the copied games."""
    target = new_scratch_path(spark, "processed")
    sources = read_tables(spark, folder, schemas.PROCESSED_SCHEMAS)
    run_concurrently(
        spark, lambda name: write_table(sources[name], target, name), sources
    )
    copies = read_tables(spark, target, sources)
    _verify_copies(spark, sources, copies)
    return copies["processed_games"]


def csv_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Export the star schema as CSV, verify all five tables, and return the reloaded players."""
    target = new_scratch_path(spark, "export")
    sources = read_tables(spark, folder, schemas.STAR_SCHEMAS)
    export_tables(spark, sources, target)
    copies = read_exports(spark, target, sources)
    _verify_copies(spark, sources, copies)
    return copies["dim_players"]
