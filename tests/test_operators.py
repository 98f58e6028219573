"""Tests for the generic operators, checked against Spark built-ins and brute-force results."""

from datetime import date
from functools import partial
from random import Random

import pytest
from hypothesis import example, given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from rookery.operators import merge
from rookery.operators.components import connected_components
from rookery.operators.joins import (
    reference_table_join,
    flag_unknown_keys,
    lookup_join,
    salted_join,
)
from rookery.operators.latest import latest_per_key
from rookery.operators.merge import (
    append_with_compaction,
    delete_keys,
    upsert_with_reduce,
    upsert,
)
from rookery.operators.ranking import top_with_ties, with_ntile
from rookery.operators.summaries import have_same_rows
from rookery.sources.store import TableLayout, TableStore, parse_partition_days
from tests.helpers import (
    LARGE_TABLE_CONF,
    get_executed_plan,
    create_df,
    collect_rows,
    rows,
    settings,
)

few_examples = hypothesis_settings(
    max_examples=8, deadline=None, derandomize=True, database=None
)
MONDAY, TUESDAY, FRIDAY = (date(2024, 1, day) for day in (15, 16, 19))


@pytest.fixture
def skewed(spark):
    """Return 6,000 fact rows: a third with key 0, a sixth with a null key, the rest with keys 1-50."""
    key_expr = (
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 != 1 THEN id DIV 6 % 50 + 1 END AS key"
    )
    return spark.range(6000).selectExpr(key_expr, "id")


@pytest.fixture
def dimension(spark):
    """Return a dimension with keys 0-39, a duplicate of key 0 and a null key."""
    keys = [*range(40), 0, None]
    return create_df(spark, "key bigint, label int", *zip(keys, range(len(keys))))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(skewed, dimension, how):
    salted_df = salted_join(skewed, dimension, ["key"], how, rows_per_salt=70)
    assert rows(salted_df) == rows(skewed.join(dimension, "key", how))


def test_salted_join_distributes_hot_and_null_keys_across_partitions(
    spark, skewed, dimension
):
    with settings(spark, LARGE_TABLE_CONF):
        joined_df = salted_join(skewed, dimension, ["key"], "left", rows_per_salt=10)
        partition_ids_df = joined_df.select("key", F.spark_partition_id().alias("task"))
        counts = collect_rows(partition_ids_df.groupBy("key", "task").count())
    for hot_key in (0, None):
        partition_counts = [count for key, _, count in counts if key == hot_key]
        assert (
            len(partition_counts) == 8
            and max(partition_counts) < sum(partition_counts) / 4
        )


def test_salted_join_distributes_duplicate_rows_across_partitions(spark, dimension):
    duplicates_df = spark.range(0, 6400, 1, 64).select(
        (F.col("id") * 0 + 1).alias("key")
    )
    with settings(spark, LARGE_TABLE_CONF):
        joined_df = salted_join(duplicates_df, dimension, ["key"], rows_per_salt=10)
        partition_counts = [
            count
            for _, count in rows(joined_df.groupBy(F.spark_partition_id()).count())
        ]
    assert sum(partition_counts) == 6400 and max(partition_counts) < 6400 / 3


def test_salted_join_rejects_join_types_that_expose_replicated_rows(skewed, dimension):
    with pytest.raises(ValueError, match="full"):
        salted_join(skewed, dimension, ["key"], "full")


def test_lookup_join_broadcasts_only_within_threshold(spark, skewed, dimension):
    assert "Exchange hashpartitioning" not in get_executed_plan(
        lookup_join(skewed, dimension, "key")
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100"}):
        assert "_salt" in get_executed_plan(lookup_join(skewed, dimension, "key"))


def test_oversized_reference_table_is_not_broadcast(spark, skewed):
    oversized_df = spark.range(10**9).toDF("key")
    assert "_salt" in get_executed_plan(
        reference_table_join(skewed, oversized_df, "key")
    )


def test_flag_unknown_keys_avoids_fact_shuffle_with_large_dimension(spark, skewed):
    large_dimension_df = spark.range(2, 2_000_000).toDF("key")
    flagged_df = flag_unknown_keys(skewed, large_dimension_df, "key", "unknown")
    assert "Exchange hashpartitioning" not in get_executed_plan(flagged_df)
    assert rows(flagged_df) == [
        (key, id, key in (None, 0, 1)) for key, id in rows(skewed)
    ]


@few_examples
@given(st.lists(st.none() | st.integers(-1, 2), max_size=60), st.integers(1, 7))
@example([], 4)
@example([1, None], 4)
@example([5] * 203, 4)
def test_ntile_matches_unpartitioned_window(spark, values, tiles):
    keys = Random(len(values)).sample(range(-(2**62), 2**62 - 1), len(values))
    df = create_df(spark, "value int, key bigint", *zip(values, keys))
    expected = F.ntile(tiles).over(Window.orderBy(F.asc_nulls_last("value"), "key"))
    with settings(spark, LARGE_TABLE_CONF):
        result = with_ntile(df, "tile", tiles, ["value", "key"])
    assert rows(result) == rows(df.withColumn("tile", expected))


def test_top_with_ties_keeps_all_ties_and_skips_nulls(spark):
    scores_df = create_df(
        spark, "name string, score int", ("a", 3), ("b", 3), ("c", 2), ("d", None)
    )
    assert rows(top_with_ties(scores_df, "score")) == [("a", 3), ("b", 3)]
    assert len(rows(top_with_ties(scores_df, "score", places=5))) == 3


def test_latest_per_key_keeps_whole_rows_and_limits_before_shuffle(spark):
    versions_df = create_df(
        spark,
        "key int, fetch int, tie int, value string",
        *[
            (1, 1, 9, "old"),
            (1, 2, 1, "tied"),
            (1, 2, 2, None),
            (1, 2, 2, None),
            (None, 1, 1, "x"),
        ],
    )
    latest_df = latest_per_key(versions_df, ["key"], ["fetch", "tie"])
    assert rows(latest_df) == [(1, 2, 2, None), (None, 1, 1, "x")]
    assert "row_number(), 1, Partial" in get_executed_plan(latest_df)


@pytest.mark.parametrize(
    "copy, same",
    [
        ([(None, 2), (1, None), (1, None)], True),
        ([(None, 2), (1, None)], False),
        ([(None, 2), (None, 2), (1, None)], False),
        ([(2, None), (1, None), (1, None)], False),
    ],
)
def test_have_same_rows_detects_missing_duplicates_and_shifted_nulls(spark, copy, same):
    source_df = create_df(spark, "a int, b int", (1, None), (1, None), (None, 2))
    assert have_same_rows(source_df, create_df(spark, "a int, b int", *copy)) is same


@pytest.mark.parametrize(
    "planning", [{}, LARGE_TABLE_CONF], ids=["broadcast", "shuffled"]
)
def test_connected_components_of_path_star_cycle_and_isolated_vertices(spark, planning):
    path = [(n, n + 1) for n in range(200)]
    star = [(1000, leaf) for leaf in range(1001, 1500)] * 2
    cycle = [(2000, 2001), (2002, 2001), (2000, 2002)]
    isolated = [(3000, 3000), (3001, None), (None, 3002), (None, None), (5, None)]
    with settings(spark, planning):
        labels_df = connected_components(
            create_df(spark, "a int, b int", *path, *star, *cycle, *isolated)
        )
        components = rows(
            labels_df.groupBy("component").agg(F.sort_array(F.collect_list("vertex")))
        )
    assert all(component in vertices for component, vertices in components)
    assert [vertices for _, vertices in components] == [
        list(range(201)),
        list(range(1000, 1500)),
        [2000, 2001, 2002],
        [3000],
        [3001],
        [3002],
    ]


def create_dated_df(spark, *values):
    return create_df(spark, "key int, day date, value int", *values)


@pytest.fixture
def store(spark, tmp_path):
    """Return a store with a day-partitioned table where key 2 is duplicated and key 4 has a null day."""
    initial_rows = [
        (1, MONDAY, 1),
        (2, TUESDAY, 2),
        (2, TUESDAY, 3),
        (3, FRIDAY, 4),
        (4, None, 5),
    ]
    store = TableStore(spark, str(tmp_path))
    store.write(
        "facts", create_dated_df(spark, *initial_rows), TableLayout("day", "key")
    )
    return store


def test_upsert_replaces_by_key_and_rewrites_only_partitions_with_replaced_rows(
    spark, store
):
    initial_folders = set(store.tables["facts"].folders)
    incoming_rows = [(2, FRIDAY, 20), (4, MONDAY, None), (9, FRIDAY, 90)]
    result = upsert(store, "facts", create_dated_df(spark, *incoming_rows), ["key"])
    assert rows(result.kept) == [(1, MONDAY, 1), (3, FRIDAY, 4)]
    assert rows(result.incoming) == incoming_rows
    assert rows(result.replaced) == [(2, TUESDAY), (4, None)]
    assert rows(store.read("facts")) == rows(result.kept.union(result.incoming))
    unchanged_folders = initial_folders & set(store.tables["facts"].folders)
    assert parse_partition_days(unchanged_folders) == {MONDAY, FRIDAY}


def test_upsert_matches_keys_across_full_bigint_range(spark, tmp_path):
    def create_facts_df(keys, value):
        return create_df(
            spark,
            "key bigint, day date, value int",
            *((k, MONDAY, value) for k in keys),
        )

    updated_keys = [-(2**63), 5, 2**63 - 2, 2**63 - 1]
    unchanged_keys = [-7, 6, 2**62]
    store = TableStore(spark, str(tmp_path))
    store.write(
        "facts",
        create_facts_df(updated_keys + unchanged_keys, 0),
        TableLayout("day", "key"),
    )
    upsert(store, "facts", create_facts_df(updated_keys, 1), ["key"])
    assert rows(store.read("facts")) == rows(
        create_facts_df(updated_keys, 1).union(create_facts_df(unchanged_keys, 0))
    )


def test_deleting_all_keys_leaves_empty_table(store):
    delete_keys(store, "facts", store.read("facts"), ["key"])
    assert rows(store.read("facts")) == []


def test_upsert_with_reduce_applies_reducer_to_existing_and_incoming_rows(spark, store):
    updates_df = create_dated_df(
        spark, (1, FRIDAY, 0), (3, MONDAY, 7), (3, MONDAY, 6), (8, None, 1)
    )
    keep_max_value = partial(latest_per_key, keys=["key"], version=["value"])
    upsert_with_reduce(store, "facts", updates_df, ["key"], "day", keep_max_value)
    assert rows(store.read("facts").filter("key IN (1, 3, 8)")) == [
        (1, MONDAY, 1),
        (3, MONDAY, 7),
        (8, None, 1),
    ]


def test_appended_aggregates_are_compacted_in_tiers(spark, tmp_path, monkeypatch):
    def sum_ids(df):
        return df.agg(F.sum("id").alias("id"))

    monkeypatch.setattr(merge, "FOLDERS_PER_TIER", 2)
    store = TableStore(spark, str(tmp_path))
    folders = []
    for batch_id in range(6):
        append_with_compaction(store, "sums", spark.range(3), sum_ids, batch_id)
        folders.append(store.folders("sums"))
    assert (
        list(map(len, folders)) == [1, 1, 2, 1, 2, 2] and folders[3][0] == folders[5][0]
    )
    assert rows(sum_ids(store.read("sums"))) == [(18,)]
