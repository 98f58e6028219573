"""Deduplication operators that keep one row per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Return the first row for each key in the given order, keeping all columns.

    Spark applies a rank-one filter both before and after the shuffle, so each task shuffles at
    most one row per key, regardless of the number of duplicates.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("_rank", rank).filter(F.col("_rank") == 1).drop("_rank")


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], version: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``version`` per key; later version columns break ties."""
    return first_per_key(rows, keys, [F.desc(column) for column in version])
