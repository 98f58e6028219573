"""Exact top-k inner product search using a pivot distance index.

Distances from every vector to a set of pivots are precomputed. By the triangle inequality, the
largest difference between a query's and a candidate's distances to the same pivot is a lower bound
on the distance between them (Micó, Oncina and Vidal, 1994). Since
``2 * dot(q, x) = |q|^2 + |x|^2 - |q - x|^2``, this gives an upper bound on their score. Candidates
are scored in descending order of that bound until it falls below the current k-th best score.

Pruning is effective when vectors are clustered or have low intrinsic dimensionality, and saves
little when they are uniformly distributed in many dimensions. The result is exact either way.
"""

from collections.abc import Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rookery.llm.arrays import Ragged
from rookery.llm.workers import prepare_workers
from rookery.sources.scratch import materialize

NUM_PIVOTS = 32
PIVOT_SAMPLE_SIZE = 1000
QUERIES_PER_BLOCK = 2048
CANDIDATES_PER_BLOCK = 8192

_INITIAL_BATCH_SIZE = 64
# Distances are float32. Bounds are relaxed by this relative tolerance to absorb rounding error.
_TOLERANCE = 1e-6

_NEIGHBOUR_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "id": pa.int64(), "score": pa.int64()}
)


def quantize(
    vectors: DataFrame,
    scale: float,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return ``id`` and an integer ``vector`` with each component ``x`` as ``floor(scale * x)``.

    Rows are dropped if the id or vector is null, a component is null or non-finite, or the norm
    is large enough for scores to overflow 64 bits.
    """
    scaled = F.transform(vector_column, lambda x: x.cast("double") * scale)
    squared_norm = F.aggregate(scaled, F.lit(0.0), lambda acc, x: acc + x * x)
    valid_df = vectors.filter(F.isnotnull(id_column) & (squared_norm < 2.0**62))
    quantized = F.transform(scaled, lambda x: F.floor(x))
    return valid_df.select(
        F.col(id_column).cast("bigint").alias("id"), quantized.alias("vector")
    )


class PivotIndex:
    """An index of integer vectors and their pivot distances, materialized as ``table``.

    Pivots are selected by farthest-first traversal of a sample of ``PIVOT_SAMPLE_SIZE`` vectors.
    All rows are indexed.
    """

    def __init__(self, vectors: DataFrame, pivots: int = NUM_PIVOTS):
        prepare_workers(vectors.sparkSession)
        sample = (
            vectors.orderBy(F.xxhash64("id", "vector"))
            .limit(PIVOT_SAMPLE_SIZE)
            .toArrow()
        )
        self.pivots = _select_pivots(
            _to_padded_matrix(sample["vector"].combine_chunks()), pivots
        )
        self.table = materialize(self.with_distances(vectors), "pivot_table")

    def with_distances(self, vectors: DataFrame) -> DataFrame:
        """Return ``id``, ``vector`` and pivot ``distances``, matching the schema of ``table``."""
        return vectors.select("id", "vector").mapInArrow(
            partial(_add_distances, pivots=self.pivots),
            "id bigint, vector array<bigint>, distances array<float>",
        )

    def top_k(
        self,
        queries: DataFrame,
        k: int,
        queries_per_block: int = QUERIES_PER_BLOCK,
        candidates_per_block: int = CANDIDATES_PER_BLOCK,
    ) -> DataFrame:
        """Return each query's top ``k`` as ``query_id``, 1-based ``rank``, ``id`` and ``score``.

        ``queries`` must come from ``table`` or ``with_distances``. Each pair of query block and
        index block is searched in one task, which emits only its local top ``k`` per query.

        Ties are broken by ascending id, and candidates with the query's id are excluded. Shorter
        vectors are zero-padded. Duplicate candidates are ranked separately; queries with the same
        id share one ranking.
        """
        num_blocks = {
            "query_block": max(1, ceil(queries.count() / queries_per_block)),
            "index_block": max(1, ceil(self.table.count() / candidates_per_block)),
        }

        def group_by_tile(df: DataFrame, key: str, other_key: str) -> GroupedData:
            block = F.pmod(
                F.xxhash64("id", "vector", F.spark_partition_id()), num_blocks[key]
            )
            other_blocks = F.explode(
                F.sequence(F.lit(0), F.lit(num_blocks[other_key] - 1))
            )
            return (
                df.withColumn(key, block.cast("int"))
                .withColumn(other_key, other_blocks)
                .groupBy(*num_blocks)
            )

        distinct_queries = queries.select(
            *(F.col(name).alias(name) for name in self.table.columns)
        ).distinct()
        matches = (
            group_by_tile(distinct_queries, "query_block", "index_block")
            .cogroup(group_by_tile(self.table, "index_block", "query_block"))
            .applyInArrow(
                lambda a, b: _search_tile(a, b, k), from_arrow_schema(_NEIGHBOUR_SCHEMA)
            )
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
        )
        ranked = matches.select("query_id", rank.alias("rank"), "id", "score")
        return ranked.filter(F.col("rank") <= k)


class CandidateBlock:
    """The candidate vectors of one task. ``scored`` counts the inner products computed."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, distances: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.squares = (vectors.astype(np.float64) ** 2).sum(axis=1)
        self.by_pivot = np.ascontiguousarray(distances.T, np.float32)
        self.farthest = float(distances.max(initial=0))
        self.scored = 0

    def best(
        self, query_id: int, query: np.ndarray, distances: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a query's top ``k`` ids and scores, scoring in batches of doubling size."""
        bounds = self._score_bounds(query, distances)
        order = np.argsort(-bounds)
        ids = self.ids[:0]
        scores = np.empty(0, self.vectors.dtype)
        num_scored = 0
        batch_size = max(k + 1, _INITIAL_BATCH_SIZE)
        threshold = -np.inf
        while num_scored < len(order) and bounds[order[num_scored]] >= threshold:
            rows = order[num_scored : num_scored + batch_size]
            batch_scores = self.vectors.take(rows, axis=0) @ query
            hits = np.flatnonzero(batch_scores >= threshold)
            hits = hits[self.ids[rows[hits]] != query_id]
            ids = np.append(ids, self.ids[rows[hits]])
            scores = np.append(scores, batch_scores[hits])
            top_indices = np.lexsort((ids, -scores))[:k]
            ids = ids[top_indices]
            scores = scores[top_indices]
            threshold = scores[-1] if len(scores) == k else -np.inf
            num_scored, batch_size = num_scored + len(rows), num_scored + len(rows)
        self.scored += num_scored
        return ids, scores.astype(np.int64)

    def _score_bounds(self, query: np.ndarray, distances: np.ndarray) -> np.ndarray:
        diffs = self.by_pivot - distances.astype(np.float32)[:, None]
        min_dist = np.abs(diffs, out=diffs).max(axis=0, initial=0).astype(np.float64)
        min_dist = np.maximum(
            min_dist - _TOLERANCE * max(self.farthest, distances.max(initial=0)), 0
        )
        squared_norm_sums = self.squares + (query.astype(np.float64) ** 2).sum()
        return (squared_norm_sums * (1 + _TOLERANCE) - min_dist * min_dist) / 2


def _to_padded_matrix(lists: pa.ListArray, min_width: int = 0) -> np.ndarray:
    """Convert lists to a zero-padded matrix with at least ``min_width`` columns."""
    rows = Ragged.from_lists(lists)
    matrix = np.zeros(
        (len(lists), rows.lengths.max(initial=min_width)), rows.values.dtype
    )
    matrix[rows.owners, rows.places] = rows.values
    return matrix


def _select_pivots(sample: np.ndarray, num_pivots: int) -> np.ndarray:
    sample = sample.astype(np.float64)
    selected = []
    min_sq_dist = np.full(len(sample), np.inf)
    while len(selected) < num_pivots and min_sq_dist.any():
        selected.append(min_sq_dist.argmax())
        min_sq_dist = np.minimum(
            min_sq_dist, ((sample - sample[selected[-1]]) ** 2).sum(axis=1)
        )
    return sample[selected]


def _add_distances(
    batches: Iterator[pa.RecordBatch], pivots: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = _to_padded_matrix(batch["vector"], pivots.shape[1]).astype(np.float64)
        distances = np.empty((len(vectors), len(pivots)), np.float32)
        for i, pivot in enumerate(pivots):
            diffs = vectors - np.pad(pivot, (0, vectors.shape[1] - len(pivot)))
            distances[:, i] = np.sqrt(np.einsum("ij,ij->i", diffs, diffs))
        rows = Ragged(distances.ravel(), np.arange(len(vectors) + 1) * len(pivots))
        yield batch.append_column("distances", rows.to_lists())


def _search_tile(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    if not len(queries) or not len(candidates):
        return _NEIGHBOUR_SCHEMA.empty_table()

    def stack_column(column: str) -> np.ndarray:
        return _to_padded_matrix(
            pa.concat_arrays([*queries[column].chunks, *candidates[column].chunks])
        )

    vectors, distances, num_queries = (
        stack_column("vector"),
        stack_column("distances"),
        len(queries),
    )
    # float32 is several times faster, and exact as long as every sum stays below 2 ** 24.
    if (vectors.astype(np.float64) ** 2).sum(axis=1).max() < 2**24:
        vectors = vectors.astype(np.float32)
    block = CandidateBlock(
        candidates["id"].to_numpy(), vectors[num_queries:], distances[num_queries:]
    )
    query_ids = queries["id"].to_numpy()
    ids, scores = zip(
        *(block.best(*query, k) for query in zip(query_ids, vectors, distances))
    )
    row_query_ids = np.repeat(query_ids, [len(match_ids) for match_ids in ids])
    return pa.table(
        [row_query_ids, np.concatenate(ids), np.concatenate(scores)], _NEIGHBOUR_SCHEMA
    )
