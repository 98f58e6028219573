"""Helpers for building summary reports and comparing tables."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def create_report_df(
    spark: SparkSession, rows: Iterable[tuple], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame of job results, using Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def summarize_tables(
    tables: Mapping[str, DataFrame],
    get_aggregates: Callable[[str], Sequence[Column]] = lambda name: (),
) -> DataFrame:
    """Return one row per table with its name, row count and the columns from ``get_aggregates``."""
    return union_by_name(
        df.select(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            *get_aggregates(name)
        )
        for name, df in tables.items()
    )


def have_same_rows(source_df: DataFrame, target_df: DataFrame) -> bool:
    """Return whether two tables contain the same rows, counting duplicates and ignoring order.

    Each side is reduced to a row count and a sum of 64-bit row hashes, so no rows are shuffled.
    """
    # xxhash64 skips nulls, so add null flags to detect a value swapped with an adjacent null.
    row_hash = F.xxhash64(*source_df.columns, *map(F.isnull, source_df.columns))
    aggregates = F.count("*").alias("rows"), F.sum(
        row_hash.cast("decimal(20, 0)")
    ).alias("checksum")
    first, second = union_by_name(
        df.agg(*aggregates) for df in (source_df, target_df)
    ).collect()
    return first == second
