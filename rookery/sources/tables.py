"""Read and write folders of Parquet tables, each stored as a ``<name>.parquet`` file or folder."""

from collections.abc import Iterable, Iterator, Mapping
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from rookery import schemas
from rookery.sources import files

Tables = Mapping[str, DataFrame]


class MissingTableError(FileNotFoundError):
    """Raised when a required table does not exist."""


def table_path(folder: str, name: str) -> str:
    """Return the path of a table within ``folder``."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with its declared schema; extra columns in the files are never read."""
    path = table_path(folder, name)
    if not files.exists(spark, path):
        raise MissingTableError(f"table {name} is missing: there is nothing at {path}")
    return spark.read.schema(schemas.TABLE_SCHEMAS[name]).parquet(path)


def read_tables(
    spark: SparkSession, folder: str, names: Iterable[str]
) -> dict[str, DataFrame]:
    """Read several tables into a dict keyed by table name."""
    return {name: read_table(spark, folder, name) for name in names}


class TableFolder(Tables):
    """Lazy mapping of a folder's declared tables by name. Only accessed tables need to exist."""

    def __init__(self, spark: SparkSession, folder: str):
        self._read = cache(partial(read_table, spark, folder))

    def __getitem__(self, name: str) -> DataFrame:
        if name not in schemas.TABLE_SCHEMAS:
            raise KeyError(name)
        return self._read(name)

    def __iter__(self) -> Iterator[str]:
        return iter(schemas.TABLE_SCHEMAS)

    def __len__(self) -> int:
        return len(schemas.TABLE_SCHEMAS)


def stream_table(
    spark: SparkSession, folder: str, name: str, **options: str
) -> DataFrame:
    """Read a table as a stream, picking up new files as they arrive.

    ``options`` are passed to Spark's file source; ``maxBytesPerTrigger`` limits micro-batch size.
    """
    # The file source accepts folders and globs but not a single file, so use a glob pattern.
    pattern = f"{folder}/{{{name}.parquet}}"
    return (
        spark.readStream.schema(schemas.TABLE_SCHEMAS[name])
        .options(**options)
        .parquet(pattern)
    )


def write_table(df: DataFrame, folder: str, name: str) -> None:
    """Write the declared columns of ``df`` as a table, overwriting any existing data."""
    projected_df = df.select(*schemas.TABLE_SCHEMAS[name].names)
    projected_df.write.mode("overwrite").parquet(table_path(folder, name))
