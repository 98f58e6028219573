"""Register stored tables in the Spark catalog so analysts and BI tools can query them with SQL.

Tables are always external: the catalog points at files and never owns or deletes them.
"""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rookery.operators.summaries import union_by_name
from rookery.session import run_concurrently
from rookery.sources import files
from rookery.sources.store import TableStore

_INVENTORY = "schema_name string, table_name string, column_count int, row_count bigint"
_NOTE = " rookery: "


class SchemaOwnershipError(ValueError):
    """Raised when a job would overwrite tables owned by another warehouse."""


def _create_schema(spark: SparkSession, schema_name: str) -> None:
    if not spark.catalog.databaseExists(schema_name):
        spark.sql("CREATE SCHEMA IF NOT EXISTS IDENTIFIER(?)", args=[schema_name])


def _read_schema_metadata(spark: SparkSession, schema_name: str) -> dict:
    """Read the metadata that this library stores as JSON in the schema comment."""
    if not spark.catalog.databaseExists(schema_name):
        return {}
    comment = spark.catalog.getDatabase(schema_name).description or ""
    return json.loads(comment.partition(_NOTE)[2] or "{}")


def _write_schema_metadata(spark: SparkSession, schema_name: str, **facts) -> None:
    _create_schema(spark, schema_name)
    comment = spark.catalog.getDatabase(schema_name).description or ""
    text = (
        comment.partition(_NOTE)[0]
        + _NOTE
        + json.dumps(_read_schema_metadata(spark, schema_name) | facts)
    )
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"COMMENT ON SCHEMA `{schema_name}` IS '{escaped}'")


def claim_schemas(
    spark: SparkSession, schema_names: Sequence[str], owner: str | None
) -> None:
    """Claim schemas for the warehouse at ``owner``. With ``None``, only check they are unowned.

    In both cases, raise before making any change if another warehouse owns one of the schemas.
    """
    current_owners = {
        name: _read_schema_metadata(spark, name).get("owner") for name in schema_names
    }
    for name, current_owner in current_owners.items():
        if current_owner not in (None, owner):
            raise SchemaOwnershipError(
                f"schema {name} belongs to the warehouse at {current_owner}"
            )
    for name, current_owner in current_owners.items():
        if current_owner != owner:
            _write_schema_metadata(spark, name, owner=owner)


def register_table(
    spark: SparkSession, schema_name: str, name: str, location: str, schema: StructType
) -> None:
    """Create or update the external Parquet table ``schema_name.name`` to point at ``location``.

    An existing table is repointed in one catalog update, so it stays queryable. It is dropped and
    recreated only when its columns change, which Spark cannot do in place.
    """
    _create_schema(spark, schema_name)
    table = f"{schema_name}.{name}"
    location = files.qualify_path(spark, location)
    if spark.catalog.tableExists(table):
        if spark.catalog.getTable(table).tableType != "EXTERNAL":
            raise ValueError(
                f"{table} exists and is not an external table; refusing to replace it"
            )
        columns = [
            column[:2] for column in spark.sql(f"DESCRIBE TABLE {table}").collect()
        ]
        if columns == [(field.name, field.dataType.simpleString()) for field in schema]:
            spark.sql(f"ALTER TABLE {table} SET LOCATION ?", args=[location])
            return
        spark.sql("DROP TABLE IDENTIFIER(?)", args=[table])
    spark.catalog.createTable(table, location, "parquet", schema)


def register_store(store: TableStore, schema_name: str) -> None:
    """Register all of a store's public tables under one schema."""

    def register(name: str) -> None:
        register_table(
            store.spark, schema_name, name, store.location(name), store.schema(name)
        )

    _create_schema(store.spark, schema_name)
    run_concurrently(store.spark, register, store.names())


def publish_to_catalog(store: TableStore, schema_name: str) -> None:
    """Publish a committed store under ``schema_name``, or resume an interrupted publish.

    The catalog updates one table at a time, so all tables are first registered in a standby schema.
    One atomic update then promotes it to the snapshot schema (see ``get_snapshot_schema``), and
    only then are the tables in ``schema_name`` repointed.
    """
    spark = store.spark
    run_id = f"{store.root}@{store.version}"
    metadata = _read_schema_metadata(spark, schema_name)
    if metadata.get("run") != run_id:
        schema_a = f"{schema_name}_a"
        schema_b = f"{schema_name}_b"
        standby = schema_b if metadata.get("snapshot") == schema_a else schema_a
        register_store(store, standby)
        _write_schema_metadata(
            spark, schema_name, run=run_id, snapshot=standby, switching=True
        )
    register_store(store, schema_name)
    _write_schema_metadata(spark, schema_name, switching=False)


def is_commit_published(store: TableStore, schema_name: str) -> bool:
    """Return whether the store's current commit has been fully published."""
    metadata = _read_schema_metadata(store.spark, schema_name)
    return (
        metadata.get("run") == f"{store.root}@{store.version}"
        and not metadata["switching"]
    )


def get_snapshot_schema(spark: SparkSession, schema_name: str) -> str | None:
    """Return the schema holding a consistent snapshot of the latest run, even during a publish."""
    return _read_schema_metadata(spark, schema_name).get("snapshot")


def register_view(
    spark: SparkSession, schema_name: str, name: str, table: str, columns: Sequence[str]
) -> DataFrame:
    """Create or replace the view ``schema_name.name`` over a table's ``columns`` and return it."""
    _create_schema(spark, schema_name)
    view = f"{schema_name}.{name}"
    select_list = ", ".join(f"`{column}`" for column in columns)
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT {select_list} FROM {table}")
    return spark.table(view)


def inventory(spark: SparkSession, schema_names: Sequence[str]) -> DataFrame:
    """List the catalog tables in the given schemas, with their column and row counts.

    Views and temporary objects are excluded. Counts come from Parquet footers; no column is read.
    """

    def summarize_table(schema_name: str, name: str) -> DataFrame:
        df = spark.table(f"`{schema_name}`.`{name}`")
        return df.select(
            F.lit(schema_name).alias("schema_name"),
            F.lit(name).alias("table_name"),
            F.lit(len(df.columns)).alias("column_count"),
            F.count("*").alias("row_count"),
        )

    summaries = [
        summarize_table(schema_name, entry.name)
        for schema_name in filter(spark.catalog.databaseExists, schema_names)
        for entry in spark.catalog.listTables(schema_name)
        if entry.tableType in ("EXTERNAL", "MANAGED")
    ]
    if not summaries:
        return spark.createDataFrame([], _INVENTORY)
    return union_by_name(summaries).orderBy("schema_name", "table_name")
