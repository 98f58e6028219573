"""Utilities for running this package's NumPy code in Spark tasks."""

import io
import zipfile
from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise
from pathlib import Path
from typing import Any
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

import rookery
from rookery.sources import files
from rookery.sources.scratch import materialize, new_scratch_path

# Intermediate arrays are many times larger than the text. This keeps them near the CPU cache size.
SLICE_BYTES = 1 << 19

BATCH_BYTES = 8 << 20
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

Columns = Mapping[str, Any]

_prepared_sessions = WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Configure the Arrow batch size and ship this package to the executors.

    Spark's default batch size suits narrow numeric rows. With full documents, batches reach tens
    of megabytes, and each task holds several copies outside the JVM heap. Batches are therefore
    capped at ``BATCH_BYTES``, unless the session already sets a limit.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
    _ship_package(spark)


def _ship_package(spark: SparkSession) -> None:
    """Make the package importable on the executors, unless it was loaded from an archive."""
    package = Path(rookery.__file__).parent
    if spark.sparkContext in _prepared_sessions or not package.is_dir():
        return
    content = io.BytesIO()
    with zipfile.ZipFile(
        content, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for source in package.rglob("*.py"):
            archive.write(source, source.relative_to(package.parent))
    file_system, path = files.resolve(
        spark, f"{new_scratch_path(spark, 'package')}.zip"
    )
    stream = file_system.create(path, False)
    try:
        stream.write(content.getvalue())
    finally:
        stream.close()
    spark.sparkContext.addPyFile(path.toString())
    _prepared_sessions.add(spark.sparkContext)


def split_ranges_by_size(
    sizes: np.ndarray, target_size: int
) -> Iterator[tuple[int, int]]:
    """Split items into contiguous ranges, each smaller than ``target_size`` plus one item."""
    offsets = np.cumsum(sizes) - sizes
    return pairwise(
        [*np.flatnonzero(np.diff(offsets // target_size, prepend=-1)), len(sizes)]
    )


def iter_text_slices(
    texts: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield contiguous slices of about ``target_bytes`` each, without splitting any text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1
    return (
        texts[start:end] for start, end in split_ranges_by_size(sizes, target_bytes)
    )


def make_text_udf(
    spark: SparkSession, metrics_fn: Callable[[pa.Array], Columns], schema: pa.Schema
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that returns the output of ``metrics_fn`` as a struct for each text.

    ``metrics_fn`` is broadcast along with the model it is bound to, and is called once per slice.
    """
    prepare_workers(spark)
    return _make_udf_from_broadcast(spark.sparkContext.broadcast(metrics_fn), schema)


def materialize_text_metrics(
    texts: DataFrame,
    metrics_fn: Callable[[pa.Array], Columns],
    schema: pa.Schema,
    label: str,
) -> DataFrame:
    """Apply ``metrics_fn`` to ``text`` and materialize the results, deduplicated by ``key``.

    The broadcast is destroyed afterwards, so successive large models do not accumulate in memory.
    """
    prepare_workers(texts.sparkSession)
    broadcast_fn = texts.sparkSession.sparkContext.broadcast(metrics_fn)
    metrics = texts.select(
        "key", _make_udf_from_broadcast(broadcast_fn, schema)("text").alias("found")
    )
    try:
        return materialize(
            metrics.select("key", "found.*").dropDuplicates(["key"]), label
        )
    finally:
        broadcast_fn.destroy()


def _make_udf_from_broadcast(
    broadcast_fn: Broadcast, schema: pa.Schema
) -> Callable[[Column | str], Column]:
    @F.arrow_udf(from_arrow_schema(schema))
    def compute_metrics(texts: pa.Array) -> pa.Array:
        batches = [
            pa.record_batch(broadcast_fn.value(chunk), schema)
            for chunk in iter_text_slices(texts)
        ]
        return pa.concat_arrays([batch.to_struct_array() for batch in batches])

    return compute_metrics


def with_text_metrics(
    docs: DataFrame,
    text_column: str,
    metrics_fn: Callable[[pa.Array], Columns],
    schema: pa.Schema,
) -> DataFrame:
    """Add the fields returned by ``metrics_fn`` as columns, without a shuffle."""
    metrics = make_text_udf(docs.sparkSession, metrics_fn, schema)(
        F.col(text_column).cast("string")
    )
    return docs.withColumns({name: metrics[name] for name in schema.names})
