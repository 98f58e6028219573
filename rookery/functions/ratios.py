"""Rates and means with exact rounding.

Integer arithmetic keeps the results independent of row order and partitioning, and rounds
ties correctly: 201 wins in 400 games give 0.503.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def rounded_quotient(total: Column, count: Column) -> Column:
    """Return ``total / count`` rounded half away from zero to an integer; null if count is 0."""
    rounding_offset = F.when(total < 0, -count).otherwise(count)
    return F.when(
        count > 0, F.call_function("div", total * 2 + rounding_offset, count * 2)
    )


def rate(numerator: Column, denominator: Column, decimal_places: int = 3) -> Column:
    """Return the ratio of two counts, rounded half up; null if ``denominator`` is 0."""
    scale = 10**decimal_places
    return rounded_quotient(numerator.cast("bigint") * scale, denominator) / scale


def share_where(condition: Column) -> Column:
    """Aggregate to the fraction of rows where ``condition`` is true, ignoring nulls."""
    return rate(F.count_if(condition), F.count(condition))


def rounded_mean(column: str) -> Column:
    """Aggregate an integer column to the mean of its non-null values, rounded to an integer."""
    return rounded_quotient(F.sum(column), F.count(column)).cast("int")
