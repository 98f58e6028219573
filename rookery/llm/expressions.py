"""Column expressions shared by multiple operators."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def or_empty(column: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(column, F.lit(""))


def lower_ascii(column: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(column, ascii_uppercase, ascii_lowercase)


def word_count(column: Column | str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.regexp_count(or_empty(column), F.lit(r"[^\x20\x09-\x0D]+")).cast("bigint")


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if it is used per array element."""
    return F.transform(F.array(value), lambda x: func(x))[0]
