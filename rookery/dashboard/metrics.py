"""Generic aggregate and raw-row queries that a chart can run against any mart."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum number of rows displayed in a chart.
ROW_LIMIT = 5000

AGGREGATES = {
    "sum": F.sum,
    "avg": F.avg,
    "count": F.count,
    "count_distinct": F.count_distinct,
    "min": F.min,
    "max": F.max,
}


@dataclass(frozen=True)
class Metric:
    """An aggregation from ``AGGREGATES`` over a column's non-null values, aliased as ``label``."""

    label: str
    aggregate: str
    column: str

    def __post_init__(self):
        if self.aggregate not in AGGREGATES:
            raise ValueError(
                f"{self.aggregate!r} is not one of {', '.join(AGGREGATES)}"
            )

    def expression(self) -> Column:
        return AGGREGATES[self.aggregate](self.column).alias(self.label)


def metric_query(
    mart_df: DataFrame,
    metrics: Sequence[Metric],
    axis: str | None = None,
    series: Sequence[str] = (),
    row_limit: int = ROW_LIMIT,
) -> DataFrame:
    """Aggregate metrics by ``axis`` and ``series``, or into a single row if neither is given.

    Rows are sorted ascending by axis, then series, with nulls last, and truncated to ``row_limit``.
    """
    keys = [axis, *series] if axis else list(series)
    agg_df = mart_df.groupBy(*keys).agg(*(metric.expression() for metric in metrics))
    return raw_query(agg_df, agg_df.columns, row_limit, keys) if keys else agg_df


def raw_query(
    mart_df: DataFrame,
    columns: Sequence[str],
    row_limit: int = ROW_LIMIT,
    order_by: Sequence[str] | None = None,
) -> DataFrame:
    """Select the first ``row_limit`` rows of ``columns``, sorted by ``order_by`` or ``columns``.

    Each task keeps only its own top N rows, which avoids a global sort of the mart.
    """
    sort_exprs = map(F.asc_nulls_last, order_by or columns)
    return mart_df.orderBy(*sort_exprs).select(*columns).limit(row_limit)
