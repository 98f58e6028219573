"""The landing zone: fetched documents stored as JSON Lines, with one subfolder per raw table.

Each line is an envelope holding one document, its ID and its fetch time. The body stays a string,
so a malformed document is stored as is without corrupting other records, and files are splittable.
"""

from pyspark.sql import DataFrame, SparkSession

from rookery import schemas
from rookery.session import run_concurrently
from rookery.sources.tables import Tables


def land_documents(spark: SparkSession, documents: Tables, landing_path: str) -> None:
    """Append documents, keyed by table (``raw_profiles``, ``raw_archives``), to the landing zone."""

    def append_documents(table_name: str) -> None:
        writer = (
            documents[table_name]
            .select(*schemas.LANDED_DOCUMENT.names)
            .write.mode("append")
        )
        writer.option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
        writer.json(f"{landing_path}/{table_name}")

    run_concurrently(spark, append_documents, documents)


def read_landed(spark: SparkSession, landing_path: str, table_name: str) -> DataFrame:
    """Read a raw table's documents. A malformed envelope fails the read; a bad body does not."""
    return spark.read.schema(schemas.LANDED_DOCUMENT).json(
        f"{landing_path}/{table_name}", mode="FAILFAST"
    )


def stream_landed(
    spark: SparkSession, landing_path: str, table_name: str, **options: str
) -> DataFrame:
    """Stream a raw table's documents as they land, passing ``options`` to Spark's file source."""
    reader = spark.readStream.schema(schemas.LANDED_DOCUMENT).options(**options)
    return reader.json(f"{landing_path}/{table_name}", mode="FAILFAST")
