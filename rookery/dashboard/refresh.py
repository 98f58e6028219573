"""Precompute and store chart data so that no query runs when the dashboard is opened."""

import logging
from collections.abc import Mapping
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rookery.dashboard.charts import CHARTS, Chart
from rookery.operators.summaries import create_report_df, union_by_name
from rookery.session import run_concurrently
from rookery.sources.store import TableStore

log = logging.getLogger(__name__)

CHART_STATUS = "chart_status"


class ChartStatus(NamedTuple):
    """A chart's row count after a refresh, and whether it fell back to raw mart columns."""

    rows: int
    fell_back: bool


def refresh_charts(
    mart_store: TableStore,
    chart_store: TableStore,
    charts: Mapping[str, Chart] = CHARTS,
) -> dict[str, ChartStatus]:
    """Overwrite each chart's table, read it back, and commit all charts atomically.

    A missing mart raises before anything is written. If a chart's query fails, its raw mart columns
    are stored instead, with no row limit, so that one failure does not block the other charts. The
    ``chart_status`` table records each chart's row count and whether it fell back.
    """
    source_marts = mart_store.read_all({chart.mart for chart in charts.values()})

    def refresh_chart(name: str) -> ChartStatus:
        chart = charts[name]
        mart_df = source_marts[chart.mart]
        try:
            chart_df, fell_back = chart_store.write(name, chart.query(mart_df)), False
        except (PySparkException, Py4JJavaError) as error:
            log.warning("chart %s falls back to plain columns: %s", name, error)
            raw_cols = [
                c for c in (*chart.keys, *chart.figures) if c in mart_df.columns
            ]
            chart_df, fell_back = (
                chart_store.write(name, mart_df.select(raw_cols or mart_df.columns)),
                True,
            )
        status = ChartStatus(chart_df.count(), fell_back)
        log.info("chart %s has %d rows", name, status.rows)
        return status

    statuses = dict(
        zip(
            charts,
            run_concurrently(mart_store.spark, refresh_chart, charts),
            strict=True,
        )
    )
    status_rows = [(name, *status) for name, status in statuses.items()]
    status_schema = "chart string, row_count bigint, fell_back boolean"
    chart_store.write(
        CHART_STATUS, create_report_df(mart_store.spark, status_rows, status_schema)
    )
    chart_store.commit()
    return statuses


def chart_points(
    chart_store: TableStore, charts: Mapping[str, Chart] = CHARTS
) -> DataFrame:
    """Unpivot all stored chart data into one long-format table of chart, point, measure and value.

    The raw columns of a chart that fell back are not data points, so that chart contributes a
    single row with the measure ``fallback_rows``.
    """
    fallback_charts = {
        row.chart
        for row in chart_store.read(CHART_STATUS).filter("fell_back").collect()
    }

    def unpivot_chart(name: str) -> DataFrame:
        chart_df = chart_store.read(name)
        if name in fallback_charts:
            chart_df = chart_df.agg(F.count("*").alias("fallback_rows"))
        keys = [key for key in charts[name].keys if key in chart_df.columns]
        label_parts = [
            part for key in keys for part in (F.lit("/"), F.col(key).cast("string"))
        ]
        point_label = F.concat(*label_parts[1:]) if keys else F.lit("all")
        measures = [
            F.col(c).try_cast("double") for c in chart_df.columns if c not in keys
        ]
        wide_df = chart_df.select(
            F.lit(name).alias("chart"), point_label.alias("point"), *measures
        )
        return wide_df.unpivot(["chart", "point"], None, "measure", "value")

    return union_by_name(map(unpivot_chart, charts))
