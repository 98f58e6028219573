"""CSV exports that round-trip losslessly.

The dialect is RFC 4180 as database bulk loaders read it: null is an empty field and an empty string
is ``""``. No string is reserved as a null marker, so names such as ``NULL`` are preserved.
"""

from collections.abc import Iterable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rookery import schemas
from rookery.session import run_concurrently
from rookery.sources.tables import Tables

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Values may contain line breaks, so the files are not splittable and must stay small.
ROWS_PER_FILE = 1_000_000


def write_csv(df: DataFrame, path: str) -> None:
    """Write a folder of CSV files with headers, overwriting any existing export."""
    writer = df.write.mode("overwrite").options(
        **_CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE
    )
    writer.option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS").csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV export, failing on any header or value that does not match the schema."""
    # Spark also reads a quoted empty field as null unless ``nullValue`` is set to another string.
    null_sentinel = uuid4().hex
    reader = spark.read.schema(schema).options(**_CSV_OPTIONS)
    return reader.csv(
        path,
        multiLine=True,
        nullValue=null_sentinel,
        enforceSchema=False,
        mode="FAILFAST",
    )


def export_tables(spark: SparkSession, tables: Tables, folder: str) -> None:
    """Export each table as CSV to a subfolder named after it."""
    run_concurrently(
        spark, lambda name: write_csv(tables[name], f"{folder}/{name}"), tables
    )


def read_exports(
    spark: SparkSession, folder: str, names: Iterable[str]
) -> dict[str, DataFrame]:
    """Read tables written by ``export_tables``, using their declared schemas."""
    return {
        name: read_csv(spark, f"{folder}/{name}", schemas.TABLE_SCHEMAS[name])
        for name in names
    }
