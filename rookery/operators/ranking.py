"""Global ranking operators that avoid shuffling the whole table into a single partition."""

from bisect import bisect_left
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F


def with_ntile(
    df: DataFrame, output_column: str, num_tiles: int, order_by: Sequence[str]
) -> DataFrame:
    """Add a global ``ntile(num_tiles)`` column, ordered ascending with nulls last.

    The ``order_by`` columns must uniquely identify a row. Spark's built-in ``ntile`` would sort the
    table in one task. This shuffles only the sort columns to find the exact tile boundaries, then
    assigns each row a tile by comparing it with those boundaries.
    """
    sort_key = F.struct(*(part for c in order_by for part in (F.isnull(c), F.col(c))))
    sort_keys_df = df.select(sort_key.alias("position"))
    above_boundary = [
        (sort_key > bound).cast("int")
        for bound in _compute_tile_boundaries(sort_keys_df, num_tiles)
    ]
    return df.withColumn(output_column, sum(above_boundary, F.lit(1)))


def _compute_tile_boundaries(sort_keys_df: DataFrame, num_tiles: int) -> list[Column]:
    """Return the highest sort key of every tile except the last, as literals.

    The first pass range-partitions the sort keys and counts each partition to find the partition
    and offset of each boundary. The second pass sorts only the ranges that contain a boundary. One
    row per range and one per tile are collected to the driver.
    """

    def to_literal(value: Row) -> Column:
        return F.struct(*map(F.lit, value)).cast(
            sort_keys_df.schema["position"].dataType
        )

    ranges = sorted(
        sort_keys_df.repartitionByRange("position")
        .groupBy(F.spark_partition_id())
        .agg(
            F.count("*").alias("size"),
            F.min("position").alias("low"),
            F.max("position").alias("high"),
        )
        .collect()
    )
    cumulative_counts = [0, *accumulate(key_range.size for key_range in ranges)]
    tile_size, remainder = divmod(cumulative_counts[-1], num_tiles)
    boundary_ranks = {
        tile * tile_size + min(tile, remainder) for tile in range(1, num_tiles)
    } - {0}
    if not boundary_ranks:
        return []

    offsets = [
        F.when(
            F.col("position").between(
                to_literal(ranges[index].low), to_literal(ranges[index].high)
            ),
            F.lit(cumulative_counts[index]).cast("bigint"),
        )
        for index in {
            bisect_left(cumulative_counts, rank) - 1 for rank in boundary_ranks
        }
    ]
    range_window = Window.partitionBy("offset").orderBy("position")
    boundaries_df = (
        sort_keys_df.withColumn("offset", F.coalesce(*offsets))
        .dropna(subset="offset")
        .withColumn("rank", F.col("offset") + F.row_number().over(range_window))
        .filter(F.col("rank").isin(boundary_ranks))
    )
    return [to_literal(row.position) for row in boundaries_df.collect()]


def top_with_ties(df: DataFrame, column: str, places: int = 1) -> DataFrame:
    """Return the rows with the top ``places`` distinct non-null values of ``column``.

    Each task emits only its local top ranks, so the final ranking processes few rows.
    """
    rank = F.dense_rank().over(Window.orderBy(F.desc(column)))
    ranked_df = df.dropna(subset=column).withColumn("_place", rank)
    return ranked_df.filter(F.col("_place") <= places).drop("_place")
