"""Helpers for building small test tables and comparing results."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from rookery import schemas
from rookery.operators.summaries import create_report_df

_DUCKDB_TYPES = {
    "bigint": "BIGINT",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "double": "DOUBLE",
    "int": "INTEGER",
    "string": "VARCHAR",
    "timestamp_ntz": "TIMESTAMP",
}


def create_df(spark: SparkSession, schema: str, *values: tuple) -> DataFrame:
    """Create a DataFrame from the given rows."""
    return create_report_df(spark, values, schema)


def create_arrow_table(name: str, records: Iterable[Mapping]) -> pa.Table:
    """Create an Arrow table with the named table's schema, filling missing fields with null."""
    return pa.Table.from_pylist(
        list(records), to_arrow_schema(schemas.TABLE_SCHEMAS[name])
    )


def table(spark: SparkSession, name: str, *records: Mapping) -> DataFrame:
    """Return the result of ``create_arrow_table`` as a DataFrame."""
    return spark.createDataFrame(
        create_arrow_table(name, records), schemas.TABLE_SCHEMAS[name]
    )


def build_valid_star_schema(spark: SparkSession) -> dict[str, DataFrame]:
    """Build a star schema that passes every check: three players join and win on the same day."""
    day = date(2025, 6, 1)
    game = {"game_date": day, "time_class_key": 1, "result_bucket": "win"}
    ratings = {"player_rating": 100, "opponent_rating": 3600, "rating_diff": -3500}
    first_month = {"activity_month": day, "cohort_month": day, "months_since_join": 0}
    keys = [{"player_key": key, "game_key": key} for key in range(3)]
    records = {
        "dim_players": [key | {"username": "ann", "joined_date": day} for key in keys],
        "dim_time_class": [
            {"time_class_key": 1, "time_class": "blitz", "rules": "chess"}
        ],
        "dim_date": [{"date": day}],
        "fact_games": [key | game | ratings for key in keys],
        "fact_player_monthly_activity": [key | first_month for key in keys],
    }
    return {name: table(spark, name, *records[name]) for name in records}


def add_parquet_file(data_dir: Path, name: str, arrow_table: pa.Table) -> None:
    """Add one Parquet file to the named table in ``data_dir``."""
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    # Spark ignores dot-prefixed files, so a running stream never reads a partially written file.
    temp_path = table_dir / f".{uuid4().hex}"
    pq.write_table(arrow_table, temp_path)
    temp_path.rename(table_dir / f"{uuid4().hex}.parquet")


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows as plain tuples, preserving their order."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def sort_rows(values: Iterable[tuple]) -> list[tuple]:
    """Sort rows in ascending order with nulls last."""
    return sorted(values, key=lambda row: [(value is None, value) for value in row])


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows in ascending order with nulls last, optionally selecting only ``columns``."""
    return sort_rows(collect_rows(df.select(*columns) if columns else df))


def run_sql(data_dir: str | Path, sql: str) -> list[tuple]:
    """Run a DuckDB query against the tables in ``data_dir`` and return its rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                source = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {path.stem} AS FROM '{source}'")
        return connection.execute(sql).fetchall()


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that two lists of rows are equal, ignoring order and floating-point rounding error."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        if actual_row != expected_row:
            assert actual_row == tuple(
                pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
                for value in expected_row
            )


def assert_matches_sql(df: DataFrame, data_dir: str | Path, sql: str) -> None:
    """Assert that a DataFrame has the same column names, types and rows as a DuckDB query."""
    expected_schema = [
        column[:2] for column in run_sql(data_dir, f"DESCRIBE FROM ({sql})")
    ]
    assert [
        (name, _DUCKDB_TYPES[dtype]) for name, dtype in df.dtypes
    ] == expected_schema
    assert_same_rows(collect_rows(df), run_sql(data_dir, sql))


def parametrize_queries(*pairs: tuple[Callable, str]):
    """Parametrize a test over pairs of a ``query`` function and its ``expected`` reference SQL."""
    return pytest.mark.parametrize(
        "query, expected", pairs, ids=[q.__name__ for q, _ in pairs]
    )


def get_executed_plan(df: DataFrame) -> str:
    """Return a DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute a DataFrame and return the total number of shuffle records written."""

    def sum_shuffle_records(node) -> int:
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        written = metric.get().value() if metric.isDefined() else 0
        return written + sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )

    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df.collect()
        return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


# Plan small tables like large ones by disabling automatic broadcasts and partition coalescing.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
