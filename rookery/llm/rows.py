"""Helpers for joining decisions computed on narrow tables back to the documents."""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows hold only a few numeric fields, so a broadcast is at most tens of megabytes.
MAX_BROADCAST_ROWS = 500_000


def document_key(id_column: str, text_column: str) -> Column:
    """Build a composite key from a document's ``id`` and text hash. Null ids compare as equal."""
    return F.struct(
        F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text_hash")
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized table of at most ``MAX_BROADCAST_ROWS`` rows.

    Broadcasting avoids shuffling the texts joined to it. Larger tables fall back to a shuffle
    join, where adaptive query execution splits skewed partitions.
    """
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def anti_join_keys(df: DataFrame, key: Column, excluded: DataFrame) -> DataFrame:
    """Drop rows whose ``key`` is in the ``key`` column of the materialized table ``excluded``."""
    temp_column = _temp_column_name()
    keys = broadcast_if_small(excluded.select(F.col("key").alias(temp_column)))
    return df.join(keys, key == F.col(temp_column), "left_anti")


def apply_decisions(
    df: DataFrame,
    key: Column,
    decisions: DataFrame,
    transform: Callable[[DataFrame, Column], DataFrame],
) -> DataFrame:
    """Left join ``decisions`` to ``df`` on ``key`` and apply ``transform(joined, decision)``.

    ``decision`` is a struct of the matching row, or null if there is no match. Its fields cannot
    collide with the columns of ``df``, and it is dropped from the result.
    """
    temp_column = _temp_column_name()
    decision = F.col(temp_column)
    packed = decisions.select(F.struct("*").alias(temp_column))
    return transform(df.join(packed, key == decision["key"], "left"), decision).drop(
        temp_column
    )


def _temp_column_name() -> str:
    return f"_{uuid4().hex}"
