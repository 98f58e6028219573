"""End-to-end jobs that run on a folder of tables against a new scratch warehouse.

Use ``schema_prefix`` to isolate their catalog schemas from those of a persistent warehouse.
"""

from datetime import date
from functools import partial
from operator import call

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery import schemas
from rookery.marts.build import write_marts
from rookery.operators.summaries import union_by_name, summarize_tables
from rookery.plans.refresh import full_refresh, refresh_with_pull
from rookery.plans.warehouse import Warehouse
from rookery.run_dates import LANDED_RUN_DATE, PROCESSED_RUN_DATE, WAREHOUSE_RUN_DATE
from rookery.session import run_concurrently
from rookery.sources.catalog import register_store
from rookery.sources.csv_files import export_tables
from rookery.sources.landing import land_documents
from rookery.sources.scratch import new_scratch_path
from rookery.sources.tables import read_tables
from rookery.star.build import export_star
from rookery.star.incremental import LAYOUTS


def full_refresh_forced(
    spark: SparkSession,
    folder: str,
    run_date: date = LANDED_RUN_DATE,
    schema_prefix: str = "",
) -> DataFrame:
    """Run every stage, starting from the raw documents, and summarise the build."""
    landing_path = new_scratch_path(spark, "landing")
    land_documents(spark, read_tables(spark, folder, schemas.RAW_SCHEMAS), landing_path)
    warehouse = Warehouse.scratch(spark, schema_prefix)
    result = full_refresh(
        warehouse, run_date, landing=landing_path, force_ingest=True, force_reload=True
    )
    return result.build.summary()


def full_refresh_resumed(
    spark: SparkSession,
    folder: str,
    run_date: date = PROCESSED_RUN_DATE,
    schema_prefix: str = "",
) -> DataFrame:
    """Stop a refresh after loading the processed tables, then resume it and summarise the build."""
    warehouse = Warehouse.scratch(spark, schema_prefix)
    full_refresh(warehouse, run_date, processed=folder, stop_after_load=True)
    resumed_result = full_refresh(warehouse, run_date, processed=folder)
    return resumed_result.build.summary().withColumn(
        "reloaded", F.lit(resumed_result.loaded)
    )


def incremental_refresh(
    spark: SparkSession,
    folder: str,
    run_date: date = PROCESSED_RUN_DATE,
    schema_prefix: str = "",
) -> DataFrame:
    """Merge the processed batch into a copy of the folder's star tables and summarise the build."""
    warehouse = Warehouse.scratch(spark, schema_prefix)
    star_store = warehouse.star()
    star_store.write_all(read_tables(spark, folder, schemas.STAR_SCHEMAS), LAYOUTS)
    star_store.commit()
    processed_tables = read_tables(spark, folder, schemas.PROCESSED_SCHEMAS)
    return refresh_with_pull(warehouse, processed_tables, run_date).summary()


def guarded_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the folder's star tables, then try the next batch without and with ``force``.

    Reports whether each of the three calls loaded data, and the warehouse's row counts after it.
    """
    current_export = new_scratch_path(spark, "export")
    next_export = new_scratch_path(spark, "export")
    export_jobs = [
        partial(
            export_tables,
            spark,
            read_tables(spark, folder, schemas.STAR_SCHEMAS),
            current_export,
        ),
        partial(
            export_star,
            spark,
            read_tables(spark, folder, schemas.PROCESSED_SCHEMAS),
            next_export,
        ),
    ]
    run_concurrently(spark, call, export_jobs)
    warehouse = Warehouse.scratch(spark)

    def try_load(call_no: int, export_folder: str, force: bool = False) -> DataFrame:
        loaded = warehouse.load(export_folder, force)
        return summarize_tables(warehouse.star().read_all()).select(
            F.lit(call_no).alias("call_no"),
            "table_name",
            F.lit(loaded).alias("loaded"),
            "row_count",
        )

    return union_by_name(
        [
            try_load(1, current_export),
            try_load(2, next_export),
            try_load(3, next_export, force=True),
        ]
    )


def table_inventory(
    spark: SparkSession,
    folder: str,
    run_date: date = WAREHOUSE_RUN_DATE,
    schema_prefix: str = "",
) -> DataFrame:
    """Write the star tables, build the marts from them, and return the catalog inventory."""
    warehouse = Warehouse.scratch(spark, schema_prefix)
    star_store = warehouse.star()
    marts_store = warehouse.marts()
    star_store.write_all(read_tables(spark, folder, schemas.STAR_SCHEMAS))
    star_store.commit()
    write_marts(marts_store, warehouse.stage(), run_date)
    marts_store.commit()
    register_store(marts_store, warehouse.marts_schema)
    return warehouse.inventory()
