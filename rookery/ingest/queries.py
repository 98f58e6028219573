"""Entry points that run ingest jobs on a folder of raw tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery import schemas
from rookery.ingest import documents, reshape
from rookery.ingest.backlog import pull_backlog
from rookery.ingest.job import QUARANTINE, ingest, processed_store
from rookery.operators.summaries import summarize_tables
from rookery.sources.landing import land_documents, read_landed
from rookery.sources.scratch import materialize, new_scratch_path
from rookery.sources.tables import read_table, read_tables

# Raw source table for each processed table.
_SOURCE_BY_TABLE = {
    "processed_players": "raw_profiles",
    "processed_games": "raw_archives",
    "processed_months": "raw_archives",
}


def _load_profiles(spark: SparkSession, folder: str) -> DataFrame:
    return documents.parse_profile_documents(read_table(spark, folder, "raw_profiles"))


def _load_archives(spark: SparkSession, folder: str) -> DataFrame:
    return documents.parse_archive_documents(read_table(spark, folder, "raw_archives"))


def reject_bad_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine invalid documents and list them with their rejection reasons."""
    rejected_df = documents.rejected(
        _load_profiles(spark, folder), "raw_profiles"
    ).unionByName(documents.rejected(_load_archives(spark, folder), "raw_archives"))
    return materialize(rejected_df, QUARANTINE).select(
        "source_table", "doc_id", "reason"
    )


def parse_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest parsed profile for each player."""
    return reshape.current_profiles(_load_profiles(spark, folder))


def flatten_games(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten archives into one deduplicated row per game and tracked side."""
    return reshape.flatten_games(_load_archives(spark, folder))


def extract_active_months(spark: SparkSession, folder: str) -> DataFrame:
    """Return the months for which each player has an archive."""
    return reshape.active_months(_load_archives(spark, folder))


def titled_pull_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Return the titled players whose profile or archives have yet to be fetched."""
    title_lists = read_table(spark, folder, "titled_players")
    return pull_backlog(
        title_lists, _load_profiles(spark, folder), _load_archives(spark, folder)
    )


def landed_archive_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Land the archives as JSON files and return the game count of each valid archive."""
    landing_path = new_scratch_path(spark, "landing")
    land_documents(spark, read_tables(spark, folder, ["raw_archives"]), landing_path)
    archives = documents.parse_archive_documents(
        read_landed(spark, landing_path, "raw_archives")
    )
    return documents.filter_valid_documents(archives).select(
        "doc_id",
        "fetched_at",
        "doc.username",
        "doc.year",
        "doc.month",
        F.coalesce(F.array_size("doc.games"), F.lit(0)).alias("games"),
    )


def ingest_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Land and ingest all documents, then summarize the tables that a later run will reuse."""
    landing_path = new_scratch_path(spark, "landing")
    processed_path = new_scratch_path(spark, "processed")
    raw_tables = read_tables(spark, folder, schemas.RAW_SCHEMAS)
    land_documents(spark, raw_tables, landing_path)
    ingest(spark, processed_path, landing_path, force=True)
    rejected_df = processed_store(spark, processed_path).read(QUARANTINE)

    def build_measures(table_name: str) -> list[Column]:
        source = _SOURCE_BY_TABLE[table_name]
        return [
            F.count_distinct("username").alias("usernames"),
            raw_tables[source].agg(F.count("*")).scalar().alias("documents"),
            rejected_df.agg(F.count_if(F.col("source_table") == source))
            .scalar()
            .alias("rejected"),
        ]

    return summarize_tables(ingest(spark, processed_path), build_measures)
