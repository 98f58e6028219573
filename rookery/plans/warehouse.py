"""Storage layout of a warehouse deployment, and star schema loading with overwrite protection."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from rookery import schemas
from rookery.marts.conformed import stage_sources
from rookery.sources import files
from rookery.sources.catalog import (
    claim_schemas,
    inventory,
    register_store,
    is_commit_published,
    publish_to_catalog,
)
from rookery.sources.csv_files import read_exports
from rookery.sources.scratch import new_scratch_path
from rookery.sources.store import TableStore
from rookery.star.incremental import LAYOUTS

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Warehouse:
    """The tables stored under ``root`` and the catalog schemas they are registered in.

    All state is kept on storage, not in this object. A persistent (``lasting``) warehouse reserves
    its schemas so that no other warehouse or predefined query can overwrite its tables. Drop a
    schema to release it.
    """

    spark: SparkSession
    root: str
    star_schema: str = "public"
    staging_schema: str = "staging"
    marts_schema: str = "marts"
    lasting: bool = True

    @classmethod
    def scratch(cls, spark: SparkSession, schema_prefix: str = "") -> "Warehouse":
        """Create a temporary warehouse for one run, prefixing the default schema names."""
        schema_names = (schema_prefix + name for name in ("public", "staging", "marts"))
        return cls(
            spark, new_scratch_path(spark, "warehouse"), *schema_names, lasting=False
        )

    @property
    def export_folder(self) -> str:
        return f"{self.root}/export"

    @property
    def run_log_folder(self) -> str:
        return f"{self.root}/runs"

    def star(self) -> TableStore:
        """Return the store of loaded dimension and fact tables, which may contain invalid rows."""
        return TableStore(self.spark, self.root, "star")

    def marts(self) -> TableStore:
        """Return the store of curated tables from the last run that passed the quality gate."""
        return TableStore(self.spark, self.root, "marts")

    def dashboard(self) -> TableStore:
        """Return the store of chart data and the table inventory."""
        return TableStore(self.spark, self.root, "dashboard")

    def is_populated(self) -> bool:
        """Return whether a committed load contains any games. Raises if the table is unreadable."""
        star_store = self.star()
        return (
            "fact_games" in star_store and not star_store.read("fact_games").isEmpty()
        )

    def load(self, export_folder: str, force: bool = False) -> bool:
        """Overwrite the star tables from a CSV export and return whether the load ran.

        The load is skipped if games already exist, unless ``force`` is set. The five tables are
        committed atomically, so an interrupted load has no effect.
        """
        if not force and self.is_populated():
            log.info("the warehouse already holds games; not loading %s", export_folder)
            return False
        star_store = self.star()
        star_store.write_all(
            read_exports(self.spark, export_folder, schemas.STAR_SCHEMAS), LAYOUTS
        )
        star_store.commit()
        return True

    def claim(self) -> None:
        """Raise if another warehouse owns any of the schemas; reserve them if persistent."""
        owner = files.qualify_path(self.spark, self.root) if self.lasting else None
        claim_schemas(
            self.spark,
            [self.star_schema, self.staging_schema, self.marts_schema],
            owner,
        )

    def stage(self) -> dict[str, DataFrame]:
        """Register the star tables in the catalog and return the staging views over them."""
        self.claim()
        register_store(self.star(), self.star_schema)
        return stage_sources(self.spark, self.star_schema, self.staging_schema)

    def show_marts(self) -> None:
        """Sync the catalog to the last published run if a commit or interruption left it stale."""
        self.claim()
        marts_store = self.marts()
        if marts_store.tables and not is_commit_published(
            marts_store, self.marts_schema
        ):
            publish_to_catalog(marts_store, self.marts_schema)

    def attach(self) -> None:
        """Register the stored tables in the catalog so a new session can query them with SQL."""
        self.show_marts()
        register_store(self.star(), self.star_schema)

    def inventory(self) -> DataFrame:
        """List the catalog tables available to consumers, with their sizes."""
        return inventory(self.spark, [self.star_schema, self.marts_schema])
