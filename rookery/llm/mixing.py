"""Mix sources to target weights by hash-based sampling, using only native Spark expressions.

Every document gets a sampling hash, ``draw``, a uniform hash of its id and text. Each source is
repeated for as many full epochs as its target allows, and the remainder is filled with documents
whose hash is below a threshold. That threshold comes from a histogram of sizes by hash, in which only
the boundary bucket is refined. Documents are never sorted, and skewed sources are aggregated map-side.

Samples for different budgets are nested: with the same seed, a smaller mix is a subset of every
larger one.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rookery.llm.expressions import word_count
from rookery.llm.rows import apply_decisions, broadcast_if_small
from rookery.sources.scratch import materialize

_DRAW_BITS = 60
_BITS_PER_LEVEL = 12


class Mixer:
    """Computes corpus sizes once, then mixes the corpus to any weights and budgets.

    ``size`` is a document's token count and defaults to its word count; null counts as 0. A null
    source is a separate source. Duplicate rows all count, and are kept or dropped together.
    """

    def __init__(
        self,
        docs: DataFrame,
        size: Column | None = None,
        seed: int = 0,
        id_column: str = "doc_id",
        text_column: str = "text",
        source_column: str = "source",
    ):
        self._docs = docs
        # Structs compare null fields as equal, which makes the join key null-safe.
        self._key = F.struct(F.col(source_column).alias("source"))
        doc_hash = F.xxhash64(F.lit(seed), id_column, text_column)
        self._draw = F.shiftrightunsigned(doc_hash, 64 - _DRAW_BITS)
        num_tokens = (
            word_count(text_column) if size is None else F.coalesce(size, F.lit(0))
        )
        doc_sizes = docs.select(
            F.col(id_column).alias("id"),
            self._key.alias("key"),
            num_tokens.cast("bigint").alias("size"),
            self._draw.alias("draw"),
        )
        self._measured = materialize(doc_sizes, "sizes")
        self._coarse = materialize(
            _build_histogram(self._measured, level=1), "histogram"
        )
        source_sizes = self._coarse.groupBy("key").agg(
            F.sum("size").alias("source_size")
        )
        self._sources = materialize(source_sizes, "sources")

    def total_size(self) -> int:
        """Return the total size of the corpus."""
        return self._sources.agg(F.sum("source_size")).first()[0] or 0

    def repeating_weights(self, weights: Sequence[float]) -> DataFrame:
        """Assign ``weights`` round-robin to the sources in code point order, nulls last."""
        source_index = (
            F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
        )
        weight = F.array(*(F.lit(float(value)) for value in weights))[
            source_index % len(weights)
        ]
        return self._sources.select("key.source").withColumn("weight", weight)

    def plan(
        self, weights: DataFrame, budget: float, max_epochs: float = 2
    ) -> DataFrame:
        """Return each source's ``source_size``, ``target``, full ``epochs`` and hash ``threshold``.

        ``budget`` is split by ``weights`` (``source``, ``weight``); a source without a positive weight
        gets nothing. A target is capped at ``max_epochs`` times its source's size, and the excess is
        redistributed by weight, or left unallocated if all sources are capped. Documents are never
        split, so a source can miss its target by up to half the size of the document at its threshold.
        """
        source_weights = weights.groupBy(F.struct("source").alias("key")).agg(
            F.sum("weight").alias("sum")
        )
        weighted_sources = self._sources.join(source_weights, "key", "left").select(
            "key", "source_size", F.greatest("sum", F.lit(0.0)).alias("weight")
        )
        targets = _allocate_token_budget(
            materialize(weighted_sources, "weights"), budget, max_epochs
        )
        epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
        remainder = F.greatest(
            F.col("target") - epochs * F.col("source_size"), F.lit(0.0)
        )
        thresholds = self._thresholds(targets.select("key", remainder.alias("rest")))
        plan = targets.withColumn("epochs", epochs).join(thresholds, "key", "left")
        return materialize(plan.fillna(0, "threshold"), "mix_plan")

    def allot(self, plan: DataFrame) -> DataFrame:
        """Return each row's ``id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies``."""
        copies = _num_copies(F.col("draw"), F.struct("epochs", "threshold"))
        return self._measured.join(broadcast_if_small(plan), "key").select(
            "id", "key.source", "size", "source_size", "target", copies.alias("copies")
        )

    def mix(self, plan: DataFrame) -> DataFrame:
        """Return the corpus with each row repeated as many times as ``plan`` specifies."""

        def replicate_rows(df: DataFrame, source_plan: Column) -> DataFrame:
            # Inlining an array of empty structs replicates a row without adding columns.
            empty_structs = F.array_repeat(
                F.struct(), _num_copies(self._draw, source_plan)
            )
            return df.select("*", F.inline(empty_structs))

        return apply_decisions(
            self._docs, self._key, broadcast_if_small(plan), replicate_rows
        )

    def _thresholds(self, remainders: DataFrame) -> DataFrame:
        """Find the hash threshold per source that brings the sampled size closest to its ``rest``."""
        has_single_hash = F.col("lowest") == F.col("highest")
        include_boundary = (2 * F.col("rest") >= F.col("size")).cast("int")
        threshold = (F.col("lowest") + include_boundary).alias("threshold")

        histogram = self._coarse
        level = 1
        resolved_thresholds = []
        while True:
            boundary = materialize(
                _find_boundary_buckets(histogram, remainders), "boundary"
            )
            resolved_thresholds.append(
                boundary.filter(has_single_hash).select("key", threshold)
            )
            remainders = boundary.filter(~has_single_hash).drop("size")
            if remainders.isEmpty():
                return reduce(DataFrame.unionByName, resolved_thresholds)
            level += 1
            docs_with_bounds = self._measured.join(
                broadcast_if_small(remainders), "key"
            )
            boundary_docs = docs_with_bounds.filter(
                F.col("draw").between(F.col("lowest"), F.col("highest"))
            )
            histogram = _build_histogram(boundary_docs, level)


def _build_histogram(doc_sizes: DataFrame, level: int) -> DataFrame:
    bucket = F.shiftright("draw", _DRAW_BITS - level * _BITS_PER_LEVEL)
    return doc_sizes.groupBy("key", bucket.alias("bucket")).agg(
        F.sum("size").alias("size"),
        F.min("draw").alias("lowest"),
        F.max("draw").alias("highest"),
    )


def _find_boundary_buckets(histogram: DataFrame, remainders: DataFrame) -> DataFrame:
    """Return each source's first bucket whose cumulative size exceeds ``rest``, with its remainder."""
    preceding_size = F.sum("size").over(
        Window.partitionBy("key").orderBy("bucket")
    ) - F.col("size")
    return (
        histogram.join(remainders.select("key", "rest"), "key")
        .withColumn("rest", F.col("rest") - preceding_size)
        .filter((F.col("rest") >= 0) & (F.col("rest") < F.col("size")))
        .drop("bucket")
    )


def _allocate_token_budget(
    sources: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Allocate ``budget`` by weight, iteratively redistributing the excess from capped sources."""
    capacity = F.col("source_size") * float(max_epochs)
    tokens_per_weight = 0.0
    while True:
        is_capped = capacity <= F.col("weight") * tokens_per_weight
        capped_tokens, uncapped_weight = sources.agg(
            F.sum(F.when(is_capped, capacity).otherwise(0.0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if (
            not uncapped_weight
            or (budget - capped_tokens) / uncapped_weight <= tokens_per_weight
        ):
            return sources.withColumn(
                "target", F.least(capacity, F.col("weight") * tokens_per_weight)
            )
        tokens_per_weight = (budget - capped_tokens) / uncapped_weight


def _num_copies(sampling_hash: Column, source_plan: Column) -> Column:
    return (
        source_plan["epochs"] + (sampling_hash < source_plan["threshold"]).cast("int")
    ).cast("int")
