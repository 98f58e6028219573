"""Near-duplicate detection using MinHash LSH and sequential Bayesian verification.

Documents with identical shingle sets are collapsed into one *node*. Nodes that match in a band
share a *bucket*, and only those are compared. Signatures are compared first, batch by batch, and a
pair is pruned as soon as a match is unlikely. The remaining pairs are verified on their texts.

Enumerating every pair in a bucket does not scale to a text with a million near duplicates, so:

1. Each node is compared with one *anchor*, a central node of its buckets. This connects most of
   any large group with one comparison per node.
2. Buckets also contain texts that only share a passage. Shingle counts are used to filter out
   nodes with too much unique text to match any other node.
3. Nodes that are still unconnected within a bucket are compared in bounded-size *tiles*, skipping
   verification of pairs whose endpoints have since been connected.

Bucket sizes are not capped, so the result is the same as comparing all candidate pairs.
"""

from collections.abc import Iterator
from functools import cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rookery.llm.arrays import Ragged, utf8_bytes
from rookery.llm.minhash import BYTES_PER_HASH, SKETCH_SCHEMA, MinHash
from rookery.llm.rows import broadcast_if_small, document_key, anti_join_keys
from rookery.llm.workers import split_ranges_by_size, make_text_udf
from rookery.operators.components import connected_components
from rookery.operators.joins import lookup_join
from rookery.sources.scratch import materialize, scratch_scope

# Approximate limits for each side of a tile. The shingle limit applies to tiles that hold texts.
NODES_PER_SIDE = 512
SHINGLES_PER_SIDE = 200_000

_PAIRS_AT_ONCE = 100_000

_NUMBERS = pa.list_(pa.int64())
_PAIRS = pa.schema(
    {"cell_a": pa.int64(), "cell_b": pa.int64(), "a": _NUMBERS, "b": _NUMBERS}
)
_SHINGLES = pa.schema({"hashes": _NUMBERS})
_LINKS = pa.schema({"a": pa.int64(), "b": pa.int64()})


class _Candidates(NamedTuple):
    """Nodes that share a bucket: the two outputs of ``_assign_anchors`` and the node texts."""

    places: DataFrame
    texts: DataFrame
    hubs: DataFrame


def find_duplicate_groups(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    id_column: str = "doc_id",
    text_column: str = "text",
    nodes_per_side: int = NODES_PER_SIDE,
) -> DataFrame:
    """Return each row's ``key`` (see ``document_key``), ``n_shingles`` and group's ``first`` key.

    A group is a connected component of matching documents, and its first document has the smallest
    id. Texts are split into words on ASCII whitespace, with A to Z lowercased. A text shorter than
    the shingle size is a single shingle. A null or blank text has no shingles and forms its own
    group. Null ids sort first, and duplicate rows all get the same result.
    """
    spark = docs.sparkSession
    texts = docs.select(
        document_key(id_column, text_column).alias("key"),
        F.col(text_column).cast("string").alias("text"),
    )
    with scratch_scope(spark):
        sketch = make_text_udf(spark, minhash.sketch, SKETCH_SCHEMA)("text").alias(
            "sketch"
        )
        sketches = materialize(
            texts.select("key", sketch).select("key", "sketch.*"), "sketches"
        )
        has_shingles = F.col("n_shingles") > 0
        nodes = _deduplicate_sketches(sketches.filter(has_shingles))
        groups = _cluster_nodes(nodes, texts, minhash, nodes_per_side)

        grouped = nodes.drop("signature").join(groups, "node", "left")
        matched = grouped.filter(F.isnotnull("group") | (F.col("count") > 1))
        matched = materialize(
            matched.withColumn("group", F.coalesce("group", "node")), "grouped"
        )
        first_keys = matched.groupBy("group").agg(F.min("key").alias("first"))
        first_by_fingerprint = lookup_join(
            matched.select("fingerprint", "group"), first_keys, "group"
        ).drop("group")
        assignments = lookup_join(
            sketches.drop("signature").filter(has_shingles),
            materialize(first_by_fingerprint, "firsts"),
            "fingerprint",
            "left",
            matched.select("fingerprint", "count"),
        ).unionByName(
            sketches.drop("signature").filter(~has_shingles), allowMissingColumns=True
        )
        result = assignments.select(
            "key", "n_shingles", F.coalesce("first", "key").alias("first")
        )
        return materialize(result, "near_duplicates", outlive_scope=True)


def keep_one_per_group(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the first document of each near-duplicate group, with duplicate rows removed."""
    key = document_key(id_column, text_column)
    groups = find_duplicate_groups(docs, minhash, id_column, text_column)
    key_counts = groups.groupBy(
        "key", (F.col("key") == F.col("first")).alias("kept")
    ).count()
    duplicates = materialize(
        key_counts.filter(~F.col("kept") | (F.col("count") > 1)), "duplicates"
    )
    unique_docs = anti_join_keys(docs, key, duplicates)
    repeated_keys = duplicates.filter("kept").select("key")
    if repeated_keys.isEmpty():
        return unique_docs
    keyed_docs = docs.select(key.alias("key"), F.struct("*").alias("row"))
    deduplicated = keyed_docs.join(
        broadcast_if_small(repeated_keys), "key"
    ).dropDuplicates(["key"])
    return unique_docs.union(deduplicated.select("row.*"))


def _deduplicate_sketches(sketches: DataFrame) -> DataFrame:
    """Assign a ``node`` id to each shingle set, with its row ``count`` and minimum ``key``."""
    shingle_sets = sketches.groupBy("fingerprint", "n_shingles").agg(
        F.min("key").alias("key"),
        F.count("*").alias("count"),
        F.first("signature").alias("signature"),
    )
    return materialize(
        shingle_sets.withColumn("node", F.monotonically_increasing_id()), "nodes"
    )


def _cluster_nodes(
    nodes: DataFrame, texts: DataFrame, minhash: MinHash, nodes_per_side: int
) -> DataFrame:
    """Assign a ``group`` to every ``node`` that shares a bucket."""
    members, bucket_sizes = _find_candidate_buckets(nodes, minhash)
    places, hubs = _assign_anchors(members, bucket_sizes, nodes, nodes_per_side)
    keys = broadcast_if_small(places.select("key", "node"))
    node_texts = materialize(
        texts.join(keys, "key").select("node", "text").distinct(), "texts"
    )
    candidates = _Candidates(places, node_texts, hubs)

    initial_labels = places.select("node", F.col("node").alias("label"))
    anchor_edges = _find_edges(
        _build_anchor_tiles(places), initial_labels, candidates, minhash
    )
    labels = _propagate_anchor_labels(places, anchor_edges)

    unresolved = (
        _find_unresolved_members(members, bucket_sizes, labels)
        .select("node", "label")
        .distinct()
    )
    linkable = _filter_linkable_nodes(
        materialize(unresolved, "open_nodes"), candidates, minhash
    )

    tiles = _build_bucket_tiles(
        _find_unresolved_members(members, bucket_sizes, linkable), nodes_per_side
    )
    bucket_edges = _find_edges(tiles, linkable, candidates, minhash)

    edges = anchor_edges.union(bucket_edges)
    for endpoint in ("a", "b"):
        edges = lookup_join(edges, labels.toDF(endpoint, "label"), endpoint)
        edges = edges.drop(endpoint).withColumnRenamed("label", endpoint)
    components = connected_components(edges.filter("a != b")).toDF("label", "group")
    grouped = lookup_join(labels, components, "label", "left")
    return grouped.select("node", F.coalesce("group", "label").alias("group"))


def _find_candidate_buckets(
    nodes: DataFrame, minhash: MinHash
) -> tuple[DataFrame, DataFrame]:
    """Return the members and the node ``count`` of each LSH bucket with at least two nodes."""
    band_bytes = minhash.band_rows * BYTES_PER_HASH
    hashes = F.substring("signature", F.col("band") * band_bytes + 1, F.lit(band_bytes))
    banded = nodes.withColumn(
        "band", F.explode(F.sequence(F.lit(0), F.lit(minhash.bands - 1)))
    )
    banded = banded.select("node", "band", F.xxhash64("band", hashes).alias("bucket"))
    bucket_sizes = materialize(
        banded.groupBy("bucket").count().filter("count > 1"), "buckets"
    )
    return (
        materialize(
            lookup_join(banded, bucket_sizes, "bucket", key_counts=bucket_sizes),
            "members",
        ),
        bucket_sizes,
    )


def _assign_anchors(
    members: DataFrame, bucket_sizes: DataFrame, nodes: DataFrame, nodes_per_side: int
) -> tuple[DataFrame, DataFrame]:
    """Return each member's ``anchor`` and ``cell``, and the cell ``count`` of multi-cell anchors.

    A bucket's leader is its most central node, measured by the total size of the node's buckets.
    This favours an original over its edited copies. A node's anchor is the most frequent leader of
    its buckets, other than itself. Each anchor's nodes are hash-partitioned into cells, which form
    the sides of the tiles used for text verification.
    """
    centrality = members.groupBy("node").agg(F.sum("count").alias("centrality"))
    leaders = (
        members.join(centrality, "node")
        .groupBy("bucket")
        .agg(F.max(F.struct("centrality", "node")).alias("leader"))
    )
    votes = (
        lookup_join(
            members.select("node", "bucket"), leaders, "bucket", key_counts=bucket_sizes
        )
        .groupBy("node", "leader")
        .agg(F.count_if(F.col("node") != F.col("leader.node")).alias("votes"))
    )
    top_leader = F.max(F.struct("votes", "leader"))["leader"]["node"]
    anchored = votes.groupBy("node").agg(top_leader.alias("anchor")).join(nodes, "node")
    anchored = materialize(anchored.drop("fingerprint", "count"), "anchors")

    load = F.greatest(
        F.count("*") / nodes_per_side, F.sum("n_shingles") / SHINGLES_PER_SIDE
    )
    loads = anchored.groupBy("anchor").agg(
        F.ceil(load).alias("cells"), F.count("*").alias("count")
    )
    hot_anchors = materialize(loads.filter("cells > 1"), "crowded")
    salt = F.coalesce(F.pmod(F.xxhash64("node"), F.col("cells")), F.lit(0))
    assignments = lookup_join(
        anchored, hot_anchors.drop("count"), "anchor", "left", hot_anchors
    )
    hubs = hot_anchors.select("anchor", "cells").toDF("node", "count")
    return (
        assignments.withColumn("cell", F.xxhash64("anchor", salt)).drop("cells"),
        hubs,
    )


def _build_anchor_tiles(places: DataFrame) -> DataFrame:
    """Build one tile per cell, with its nodes on the left and their anchor on the right."""
    cell_members = places.filter("node != anchor")
    left = cell_members.select("cell", "node", F.lit(True), F.lit(False))
    right = cell_members.select("cell", "anchor", F.lit(False), F.lit(True)).distinct()
    return (
        left.union(right)
        .toDF("tile", "node", "left", "right")
        .withColumn("band", F.lit(0))
    )


def _propagate_anchor_labels(places: DataFrame, anchor_edges: DataFrame) -> DataFrame:
    """Label each node by following up to two anchor edges. Nodes sharing a label are connected."""
    paths = lookup_join(anchor_edges, anchor_edges.toDF("b", "further"), "b", "left")
    propagated = paths.select(
        F.col("a").alias("node"), F.coalesce("further", "b").alias("label")
    )
    labels = places.select("node").join(propagated, "node", "left")
    return materialize(
        labels.withColumn("label", F.coalesce("label", "node")), "labels"
    )


def _find_unresolved_members(
    members: DataFrame, bucket_sizes: DataFrame, labels: DataFrame
) -> DataFrame:
    """Return the labelled members of multi-label buckets, with each bucket's most common label."""
    labelled = members.drop("count").join(labels, "node")
    buckets = (
        labelled.groupBy("bucket", "label")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(F.struct("count", "label"))["label"].alias("common"),
            F.max("count").alias("common_nodes"),
            (F.sum("count") - F.max("count")).alias("other_nodes"),
        )
        .filter("other_nodes > 0")
    )
    return lookup_join(
        labelled, materialize(buckets, "unsettled"), "bucket", key_counts=bucket_sizes
    )


def _filter_linkable_nodes(
    labels: DataFrame, candidates: _Candidates, minhash: MinHash
) -> DataFrame:
    """Keep the nodes that could still match a node with a different label.

    Only shingles that occur under multiple labels can contribute to such a match. A node is dropped
    if its label has too few of them to reach the similarity threshold for the node's shingle set.
    """
    shingle_udf = make_text_udf(
        labels.sparkSession, partial(_shingle_lists, minhash=minhash), _SHINGLES
    )
    shingle = F.explode_outer(shingle_udf("text")["hashes"]).alias("shingle")
    label_shingles = (
        labels.join(candidates.texts, "node").select("label", shingle).distinct()
    )
    shingle_counts = label_shingles.groupBy("shingle").agg(
        F.count("*").alias("n"), F.min("label").alias("label")
    )
    unique_shingles = shingle_counts.filter("n = 1")
    count_deltas = label_shingles.selectExpr("label", "1 AS shared").union(
        unique_shingles.selectExpr("label", "-1")
    )
    overlap_bounds = count_deltas.groupBy("label").agg(F.sum("shared").alias("shared"))
    node_sizes = labels.join(candidates.places.select("node", "n_shingles"), "node")
    with_bounds = lookup_join(
        node_sizes,
        materialize(overlap_bounds, "overlaps"),
        "label",
        key_counts=labels.groupBy("label").count(),
    )
    linkable = with_bounds.filter(minhash.linked(F.col("shared"), F.col("n_shingles")))
    return materialize(linkable.select("node", "label"), "linkable")


def _shingle_lists(texts: pa.Array, minhash: MinHash) -> dict:
    hashes = minhash.shingle_hashes(texts)
    return {"hashes": Ragged(hashes.values.view(np.int64), hashes.offsets).to_lists()}


def _build_bucket_tiles(unresolved: DataFrame, nodes_per_side: int) -> DataFrame:
    """Build tiles covering all pairs in each bucket, except those within its most common label.

    Each bucket is split into blocks: first those for nodes with other labels, then those for nodes
    with the most common label. Every pair of blocks forms a tile unless both hold that label.
    """
    other_blocks = F.ceil(F.col("other_nodes") / nodes_per_side)
    common_blocks = F.ceil(F.col("common_nodes") / nodes_per_side)
    is_common = F.col("label") == F.col("common")
    node_hash = F.xxhash64("node")
    block = F.when(
        is_common, other_blocks + F.pmod(node_hash, common_blocks)
    ).otherwise(F.pmod(node_hash, other_blocks))
    n_partners = F.when(is_common, other_blocks).otherwise(other_blocks + common_blocks)
    low = F.least(block, "partner")
    high = F.greatest(block, "partner")
    return unresolved.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), n_partners - 1))
    ).select(
        F.struct("bucket", low.alias("low"), high.alias("high")).alias("tile"),
        "node",
        (block == low).alias("left"),
        (block == high).alias("right"),
        "band",
    )


def _find_edges(
    tiles: DataFrame, labels: DataFrame, candidates: _Candidates, minhash: MinHash
) -> DataFrame:
    """Return enough left (``a``) to right (``b``) edges to connect the tiles' matching pairs."""
    node_info = candidates.places.select(
        "node", "cell", "n_shingles", "signature"
    ).join(labels, "node")
    candidate_pairs = (
        lookup_join(tiles, node_info, "node", key_counts=candidates.hubs)
        .groupBy("tile")
        .agg(
            F.collect_list(F.struct("left", "right", "band", *node_info.columns)).alias(
                "members"
            )
        )
        .drop("tile")
        .mapInArrow(partial(_prune_batches, minhash=minhash), from_arrow_schema(_PAIRS))
        .groupBy("cell_a", "cell_b")
        .agg(F.flatten(F.collect_list(F.arrays_zip("a", "b"))).alias("pairs"))
    )
    candidate_pairs = materialize(
        candidate_pairs.select("cell_a", "cell_b", "pairs.a", "pairs.b"), "survivors"
    )
    endpoint = F.explode(F.array_union("a", "b"))
    pair_nodes = candidate_pairs.select("cell_a", "cell_b", endpoint).toDF(
        "left_cell", "right_cell", "node"
    )
    texts = labels.join(candidates.texts, "node")
    with_texts = lookup_join(pair_nodes, texts, "node", key_counts=candidates.hubs)
    verified = (
        candidate_pairs.groupBy("cell_a", "cell_b")
        .cogroup(with_texts.groupBy("left_cell", "right_cell"))
        .applyInArrow(
            lambda pairs, endpoints: _verify_candidate_pairs(pairs, endpoints, minhash),
            from_arrow_schema(_LINKS),
        )
    )
    return materialize(verified, "links")


def _prune_batches(
    batches: Iterator[pa.RecordBatch], minhash: MinHash
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tiles = batch["members"]
        for start, stop in split_ranges_by_size(
            tiles.value_lengths().to_numpy() ** 2, _PAIRS_AT_ONCE
        ):
            yield _prune_candidate_pairs(tiles[start:stop], minhash)


def _prune_candidate_pairs(tiles: pa.ListArray, minhash: MinHash) -> pa.RecordBatch:
    """Return the tiles' unconnected pairs that may match, grouped by their endpoints' cells."""
    members = pa.Table.from_struct_array(tiles.flatten())
    node, label, cell, size, band, left, right = (
        members[name].to_numpy()
        for name in ("node", "label", "cell", "n_shingles", "band", "left", "right")
    )
    signatures = utf8_bytes(members["signature"].combine_chunks()).values.view("<u2")
    signatures = signatures.reshape(len(members), -1)

    tile_indices = Ragged.from_lengths(
        np.arange(len(members)), tiles.value_lengths().to_numpy()
    )
    left_indices = tile_indices.keep(left)
    right_indices = tile_indices.keep(right).take(left_indices.owners)
    a, b = np.repeat(left_indices.values, right_indices.lengths), right_indices.values
    is_reverse_pair = right[a] & left[b] & (node[a] > node[b])
    passes_size_filter = minhash.linked(
        np.minimum(size[a], size[b]), np.maximum(size[a], size[b])
    )
    is_candidate = (label[a] != label[b]) & passes_size_filter & ~is_reverse_pair
    a, b = minhash.survivors(signatures, a[is_candidate], b[is_candidate])

    new_pairs = np.flatnonzero(~minhash.meet_before(band[a], signatures, a, b))
    cell_order = new_pairs[np.lexsort((cell[b[new_pairs]], cell[a[new_pairs]]))]
    a, b = a[cell_order], b[cell_order]
    _, group_starts = np.unique(
        np.column_stack([cell[a], cell[b]]), axis=0, return_index=True
    )
    node_lists = [
        Ragged(node[indices], np.append(group_starts, len(a))).to_lists()
        for indices in (a, b)
    ]
    return pa.record_batch(
        [cell[a[group_starts]], cell[b[group_starts]], *node_lists], _PAIRS
    )


def _verify_candidate_pairs(
    pairs: pa.Table, endpoints: pa.Table, minhash: MinHash
) -> pa.Table:
    """Verify pairs by exact Jaccard similarity, using union-find to skip connected pairs."""
    nodes = endpoints["node"].to_pylist()
    text_by_node = dict(zip(nodes, endpoints["text"].cast(pa.binary()).to_pylist()))
    label_by_node = dict(zip(nodes, endpoints["label"].to_pylist()))
    shingles = cache(lambda node: minhash.shingle_set(text_by_node[node]))
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while label_by_node[node] in parents:
            label_by_node[node] = parents[label_by_node[node]]
        return label_by_node[node]

    edges = []
    for a, b in zip(pairs["a"][0].as_py(), pairs["b"][0].as_py()):
        if find_root(a) != find_root(b):
            overlap = len(shingles(a) & shingles(b))
            if minhash.linked(overlap, len(shingles(a)) + len(shingles(b)) - overlap):
                parents[find_root(a)] = find_root(b)
                edges.append({"a": a, "b": b})
    return pa.Table.from_pylist(edges, _LINKS)
