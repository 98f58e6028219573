"""Declarative data quality checks for any table.

A check passes when ``violations`` returns no rows. Only ``NotNull`` and ``NotNullProportion``
test for nulls; null values pass every other column check.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rookery.operators.joins import flag_unknown_keys
from rookery.sources.tables import Tables


def _kind_field(name: str):
    """Return a field with a check's default report label, which can be overridden by keyword."""
    return field(default=name, kw_only=True)


@dataclass(frozen=True)
class Check(ABC):
    """Base class for a data quality rule on one column of a named table."""

    table: str
    column: str
    kind: str = _kind_field("custom")

    @abstractmethod
    def violations(self, tables: Tables) -> DataFrame:
        """Return one row per violation of the rule."""

    def failures(self, tables: Tables) -> DataFrame:
        """Return the violation count as a single-row, single-column DataFrame."""
        return self.violations(tables).agg(F.count("*"))


@dataclass(frozen=True)
class ScanCheck(Check):
    """A check that needs no shuffle. All such checks on a table are evaluated in a single scan."""

    @abstractmethod
    def tally(self) -> Column:
        """Return an aggregate expression that counts the table's violations."""


@dataclass(frozen=True)
class RowCheck(ScanCheck):
    """A check that validates each row independently. Its violations are the invalid rows."""

    @abstractmethod
    def offends(self) -> Column:
        """Return a predicate that is true for rows that violate the rule."""

    def violations(self, tables: Tables) -> DataFrame:
        return tables[self.table].filter(self.offends())

    def tally(self) -> Column:
        return F.count_if(self.offends())


@dataclass(frozen=True)
class NotNull(RowCheck):
    """Check that the column contains no nulls."""

    kind: str = _kind_field("not_null")

    def offends(self) -> Column:
        return F.isnull(self.column)


@dataclass(frozen=True)
class AcceptedRange(RowCheck):
    """Check that values are within inclusive bounds. Either bound may be omitted."""

    low: float | None = None
    high: float | None = None
    kind: str = _kind_field("accepted_range")

    def offends(self) -> Column:
        return (F.col(self.column) < F.lit(self.low)) | (
            F.col(self.column) > F.lit(self.high)
        )


@dataclass(frozen=True)
class NotInFuture(RowCheck):
    """Check that no value is after the run date, or after the start of that day for timestamps."""

    run_date: date
    kind: str = _kind_field("not_in_future")

    def offends(self) -> Column:
        return F.col(self.column) > F.lit(self.run_date)


@dataclass(frozen=True)
class Expression(RowCheck):
    """Check that a condition, given as a SQL string or Column, is never false."""

    condition: str | Column
    kind: str = _kind_field("expression")

    def offends(self) -> Column:
        return ~(
            F.expr(self.condition)
            if isinstance(self.condition, str)
            else self.condition
        )


def _count_occurrences(df: DataFrame, *columns: str) -> DataFrame:
    return df.groupBy(*columns).agg(F.count("*").alias("n_records"))


@dataclass(frozen=True)
class Unique(Check):
    """Check for duplicates. Each duplicated value is one violation, reported with ``n_records``."""

    kind: str = _kind_field("unique")

    def violations(self, tables: Tables) -> DataFrame:
        non_null_df = tables[self.table].filter(F.isnotnull(self.column))
        return _count_occurrences(non_null_df, self.column).filter(
            F.col("n_records") > 1
        )


@dataclass(frozen=True)
class UniqueCombination(Check):
    """Check that the column and ``others`` form a unique composite key. Nulls compare as equal."""

    others: Sequence[str]
    kind: str = _kind_field("unique_combination")

    def violations(self, tables: Tables) -> DataFrame:
        counts_df = _count_occurrences(tables[self.table], self.column, *self.others)
        return counts_df.filter(F.col("n_records") > 1)


@dataclass(frozen=True)
class AcceptedValues(Check):
    """Check that the column contains only ``values``. Each other distinct value is a violation."""

    values: Sequence
    kind: str = _kind_field("accepted_values")

    def violations(self, tables: Tables) -> DataFrame:
        invalid_df = tables[self.table].filter(~F.col(self.column).isin(*self.values))
        return _count_occurrences(invalid_df, self.column)


@dataclass(frozen=True)
class Relationship(Check):
    """Check that each foreign key exists in ``parent``, by default in the same-named column."""

    parent: str
    parent_column: str | None = None
    kind: str = _kind_field("relationships")

    def violations(self, tables: Tables) -> DataFrame:
        flagged_df = flag_unknown_keys(
            self._keyed(tables), self._parents(tables), self.column, "_orphan"
        )
        return flagged_df.filter("_orphan").drop("_orphan")

    def failures(self, tables: Tables) -> DataFrame:
        # Aggregate before the join, since only the row count per key is needed.
        key_counts_df = _count_occurrences(self._keyed(tables), self.column)
        orphans_df = key_counts_df.join(self._parents(tables), self.column, "left_anti")
        return orphans_df.agg(F.coalesce(F.sum("n_records"), F.lit(0)))

    def _keyed(self, tables: Tables) -> DataFrame:
        return tables[self.table].filter(F.isnotnull(self.column))

    def _parents(self, tables: Tables) -> DataFrame:
        parent_key = F.col(self.parent_column or self.column)
        return tables[self.parent].select(parent_key.alias(self.column))


@dataclass(frozen=True)
class NotNullProportion(ScanCheck):
    """Check that the proportion of non-null values meets a minimum. An empty table passes."""

    at_least: float
    kind: str = _kind_field("not_null_proportion")

    def measure(self, tables: Tables) -> DataFrame:
        """Return one row with the counts, non-null proportion and result, pass or fail."""
        return tables[self.table].agg(
            F.count("*").alias("total_rows"),
            F.count(self.column).alias("filled_rows"),
            F.try_divide(F.count(self.column), F.count("*")).alias("filled_share"),
            self._enough().alias("passed"),
        )

    def violations(self, tables: Tables) -> DataFrame:
        return self.measure(tables).filter(~F.col("passed"))

    def tally(self) -> Column:
        return (~self._enough()).cast("bigint")

    def _enough(self) -> Column:
        # Use decimals so that rounding errors cannot fail a proportion exactly at the threshold.
        return F.count(self.column) >= F.count("*") * F.lit(Decimal(str(self.at_least)))


@dataclass(frozen=True)
class CustomCheck(Check):
    """A check defined by a function that takes the tables and returns their violations."""

    find: Callable[[Tables], DataFrame]

    def violations(self, tables: Tables) -> DataFrame:
        return self.find(tables)
