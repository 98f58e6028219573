"""Reconciliation checks between marts and their source tables. Each returns its violations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def find_daily_mismatches(daily_mart: DataFrame, games: DataFrame) -> DataFrame:
    """Return dates where ``games_played`` and the fact row count differ, or either is missing.

    Null join keys never match, so games with a null date are always reported, once per table.
    """
    fact_counts = games.groupBy("game_date").agg(F.count("*").alias("n_fact"))
    joined = daily_mart.select("game_date", "games_played").join(
        fact_counts, "game_date", "full"
    )
    return joined.filter(~F.col("games_played").eqNullSafe(F.col("n_fact")))


def find_unmatched_keys(key: str, **tables: DataFrame) -> DataFrame:
    """Return keys found in only one of two tables; ``only_in`` is that table's keyword name."""
    (left_name, left), (right_name, right) = tables.items()
    keys = left.select(key, F.lit(True).alias("is_left")).union(
        right.select(key, F.lit(False))
    )
    presence = keys.groupBy(key).agg(
        F.bool_or("is_left").alias("in_left"),
        F.bool_or(~F.col("is_left")).alias("in_right"),
    )
    only_in = F.when(F.col("in_left"), left_name).otherwise(right_name)
    return presence.filter("in_left != in_right").select(key, only_in.alias("only_in"))


def find_total_mismatch(mart: DataFrame, column: str, facts: DataFrame) -> DataFrame:
    """Return one row with both totals if the mart's ``column`` does not sum to the fact row count.

    An empty mart passes because its sum is null.
    """
    totals = mart.agg(F.sum(column).alias("mart_total")).withColumn(
        "fact_total", facts.agg(F.count("*")).scalar()
    )
    return totals.filter(F.col("mart_total") != F.col("fact_total"))
