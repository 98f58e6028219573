"""Ingest job that builds the processed tables and a quarantine table from landed files."""

from pyspark.sql import DataFrame, SparkSession

from rookery import schemas
from rookery.ingest import documents, reshape
from rookery.sources.landing import read_landed
from rookery.sources.scratch import scratch_scope
from rookery.sources.store import TableStore
from rookery.sources.tables import MissingTableError, read_tables

QUARANTINE = "rejected_documents"


def processed_store(spark: SparkSession, folder: str) -> TableStore:
    """Open the store of processed and quarantine tables in ``folder``."""
    return TableStore(spark, folder, "processed")


def ingest(
    spark: SparkSession,
    processed_path: str,
    landing_path: str | None = None,
    force: bool = False,
) -> dict[str, DataFrame]:
    """Return the three processed tables, rebuilding them from ``landing_path`` if ``force`` is set.

    Without ``force``, they must already exist in ``processed_path``, from an earlier ingest or as
    plain Parquet tables. A rebuild atomically replaces all three and the quarantine table; if it
    fails, the previous tables remain.
    """
    store = processed_store(spark, processed_path)
    if force:
        if landing_path is None:
            raise ValueError("a forced ingest needs the folder of landed documents")
        with scratch_scope(spark):
            _rebuild_tables(store, landing_path)
    if store.version:
        return store.read_all(schemas.PROCESSED_SCHEMAS)
    try:
        return read_tables(spark, processed_path, schemas.PROCESSED_SCHEMAS)
    except MissingTableError as error:
        raise MissingTableError(f"{error}; force an ingest to build it") from None


def _rebuild_tables(store: TableStore, landing_path: str) -> None:
    profiles = documents.parse_profile_documents(
        read_landed(store.spark, landing_path, "raw_profiles")
    )
    archives = documents.materialize_parsed(
        documents.parse_archive_documents(
            read_landed(store.spark, landing_path, "raw_archives")
        )
    )
    rejected_df = documents.rejected(profiles, "raw_profiles").unionByName(
        documents.rejected(archives, "raw_archives")
    )
    store.write_all(
        {
            "processed_games": reshape.flatten_games(archives),
            "processed_months": reshape.active_months(archives),
            "processed_players": reshape.current_profiles(profiles),
            QUARANTINE: rejected_df,
        }
    )
    store.commit()
