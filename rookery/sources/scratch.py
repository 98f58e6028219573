"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from rookery.session import is_local
from rookery.sources import files

_scoped_scratch_tables: ContextVar[list[str]] = ContextVar("scratch_tables")


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="rookery-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared checkpoint directory (``spark.checkpoint.dir``)."""
    return f"{_get_scratch_root(spark)}/rookery/{label}-{uuid4().hex}"


def materialize(rows: DataFrame, label: str, outlive_scope: bool = False) -> DataFrame:
    """Compute ``rows`` once into a scratch table and return that table.

    This truncates the lineage and survives executor loss. It also replaces Spark's size estimate
    with the actual size, which determines whether downstream joins can broadcast the table.
    """
    path = new_scratch_path(rows.sparkSession, label)
    rows.write.parquet(path)
    if not outlive_scope:
        _scoped_scratch_tables.get([]).append(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_bucketed(
    rows: DataFrame, label: str, buckets: int, keys: Sequence[str]
) -> DataFrame:
    """Materialize ``rows`` bucketed and sorted by ``keys``, so joins on those keys avoid a shuffle.

    Spark only reads bucketing metadata from the catalog, so the table is briefly registered there.
    """
    spark = rows.sparkSession
    table_name = f"{label}_{uuid4().hex}"
    path = new_scratch_path(spark, label)
    buckets = min(
        buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )
    writer = (
        rows.repartition(buckets, *keys).write.bucketBy(buckets, *keys).sortBy(*keys)
    )
    writer.saveAsTable(table_name, "parquet", path=files.qualify_path(spark, path))
    _scoped_scratch_tables.get([]).append(path)
    bucketed_df = spark.table(table_name)
    spark.sql("DROP TABLE IDENTIFIER(?)", args=[table_name])
    return bucketed_df


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables materialized within this context when it exits.

    Use it when results are written elsewhere or materialized with ``outlive_scope``. Outside a
    scope, scratch tables are retained like Spark checkpoints, as a returned DataFrame may read them.
    """
    scratch_paths: list[str] = []
    token = _scoped_scratch_tables.set(scratch_paths)
    try:
        yield
    finally:
        _scoped_scratch_tables.reset(token)
        for path in scratch_paths:
            file_system, hadoop_path = files.resolve(spark, path)
            file_system.delete(hadoop_path, True)
