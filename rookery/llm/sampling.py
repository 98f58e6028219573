"""Size-bounded sampling of labelled texts for training classifiers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rookery.llm.expressions import or_empty
from rookery.llm.rows import broadcast_if_small
from rookery.sources.scratch import materialize

MAX_LABELLED_ROWS = 200_000

# Per-row overhead added to the text size, so that a byte budget also limits the row count.
_ROW_BYTES = 64
_STEPS_PER_HALVING = 16


def with_labels(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str,
    max_rows: int = MAX_LABELLED_ROWS,
) -> DataFrame:
    """Inner join documents to ``labels``, hash-sampled down to at most ``max_rows`` rows.

    The limit allows the labels to be broadcast, which avoids shuffling the texts.
    """
    sample_key = _hash_to_uniform(F.xxhash64(id_column))
    sampled_labels = labels.filter(sample_key <= max_rows / max(1, labels.count()))
    return docs.join(
        F.broadcast(sampled_labels.orderBy(sample_key).limit(max_rows)), id_column
    )


def labelled_sample(
    docs: DataFrame, label: Column, text_column: str, max_bytes: int
) -> DataFrame:
    """Materialize a stratified sample of distinct (``label``, ``text``) pairs within ``max_bytes``.

    The budget is split evenly across labels, and a label that fits its budget is included in full.
    Otherwise its texts are sampled by hash, so the result is independent of partitioning and row
    order. Texts are never truncated, and duplicates count once. Rows with a null label are dropped.
    """
    examples = docs.select(
        label.alias("label"), or_empty(text_column).alias("text")
    ).dropna()
    size = F.octet_length("text") + _ROW_BYTES
    # Depth is geometrically distributed, so a few hundred levels cover any sampling rate.
    depth = F.floor(-F.log2(_hash_to_uniform(F.col("hash"))) * _STEPS_PER_HALVING)
    hashed = examples.withColumns({"hash": F.xxhash64("text"), "size": size})

    sizes = materialize(hashed.drop("text").distinct(), "example_sizes")
    bytes_per_label = max_bytes // max(1, sizes.select("label").distinct().count())
    within_budget = F.col("size") <= bytes_per_label
    depth_window = Window.partitionBy("label").orderBy(F.desc("depth"))
    min_depths = (
        sizes.filter(within_budget)
        .groupBy("label", depth.alias("depth"))
        .agg(F.sum("size").alias("size"))
        .withColumn("size", F.sum("size").over(depth_window))
        .filter(within_budget)
        .groupBy("label")
        .agg(F.min("depth").alias("floor"))
    )
    sample = hashed.join(
        broadcast_if_small(materialize(min_depths, "sample_floors")), "label"
    ).filter(within_budget & (depth >= F.col("floor")))
    return materialize(sample.select("label", "text").distinct(), "sample")


def _hash_to_uniform(hash_value: Column) -> Column:
    """Map a 64-bit hash to a uniform value in (0, 1]."""
    return (F.shiftrightunsigned(hash_value, 11) + 1) / float(1 << 53)
