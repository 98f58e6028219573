"""Date and time arithmetic that is independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a ``TIMESTAMP_NTZ`` in UTC."""
    return F.expr(_EPOCH) + seconds.cast("interval second")


def time_slot(timestamp: Column, minutes: int) -> Column:
    """Return a UTC timestamp's bucket index, using ``minutes``-long buckets from the Unix epoch."""
    epoch_day = F.unix_date(timestamp.cast("date")).cast("bigint")
    return F.floor(
        (epoch_day * 24 * 60 + F.hour(timestamp) * 60 + F.minute(timestamp)) / minutes
    )


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def month_number(date_col: Column | str) -> Column:
    """Return a sequential month index in which consecutive months differ by one."""
    return F.year(date_col) * 12 + F.month(date_col)


def calendar_months_between(start: Column, end: Column) -> Column:
    """Count calendar months from ``start`` to ``end``, ignoring the day of the month."""
    return month_number(end) - month_number(start)


def completed_months(start: Column, end: Column) -> Column:
    """Count whole months from ``start`` to ``end``; negative if ``start`` is the later date.

    A month is complete once the same day of the month is reached, so 31 January to 29 February is
    0 months, whereas ``months_between`` returns 1.
    """
    months = calendar_months_between(start, end)
    return (
        F.when((start < end) & (F.day(end) < F.day(start)), months - 1)
        .when((start > end) & (F.day(end) > F.day(start)), months + 1)
        .otherwise(months)
    )


def days_since(date_col: Column | str, run_date: date) -> Column:
    """Count days from ``date_col`` to ``run_date``; negative for dates after the run date."""
    return F.datediff(F.lit(run_date), date_col)
