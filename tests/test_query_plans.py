"""Tests for physical plan properties that determine whether a job scales to 1000x the data."""

import re

import pytest

from rookery.analysis import queries as analysis
from rookery.analysis import sequences
from rookery.ingest import queries as ingest
from rookery.marts import queries as marts
from rookery.quality import queries as quality
from rookery.star import queries as star
from tests.helpers import LARGE_TABLE_CONF, get_executed_plan, settings

# Maximum number of shuffles allowed for each large-table query, assuming that tables that grow
# with the data cannot be broadcast.
SHUFFLE_COUNTS = {
    ingest.flatten_games: 1,
    ingest.parse_profiles: 1,
    star.build_fact_games: 8,
    marts.mart_retention: 2,
    marts.mart_growth_funnel: 2,
    marts.mart_player_segments: 0,
    marts.mart_time_class_performance: 2,
    marts.mart_daily_games: 2,
    marts.mart_rating_trend: 4,
    quality.check_unique: 1,
    quality.check_accepted_range: 0,
    analysis.rating_movers: 3,
    analysis.win_streaks: 3,
    analysis.win_rate_by_rating_gap: 1,
    analysis.head_to_head: 2,
}


@pytest.fixture
def plan_of(spark, small_tables):
    with settings(
        spark, LARGE_TABLE_CONF | {"spark.sql.maxMetadataStringLength": "2000"}
    ):
        yield lambda query: get_executed_plan(query(spark, small_tables))


@pytest.mark.parametrize("query", SHUFFLE_COUNTS, ids=lambda query: query.__name__)
def test_plan_avoids_expensive_operators_and_extra_shuffles(plan_of, query):
    plan = plan_of(query)
    assert not re.search("SinglePartition|Cartesian|NestedLoop|Python|Pandas", plan)
    assert plan.count("Exchange hashpartitioning") <= SHUFFLE_COUNTS[query]


@pytest.mark.parametrize(
    "query, columns",
    [
        (marts.mart_retention, ["player_key", "cohort_month", "months_since_join"]),
        (marts.mart_daily_games, ["player_key", "game_date", "result_bucket"]),
        (star.build_dim_date, ["game_id", "player_color", "end_time", "fetched_at"]),
        (quality.check_unique, ["game_key"]),
    ],
)
def test_plan_uses_single_scan_with_column_pruning(plan_of, query, columns):
    (read_schema,) = re.findall("ReadSchema: struct<(.*)>", plan_of(query))
    assert re.findall(r"(\w+):", read_schema) == columns


def test_row_checks_use_predicate_pushdown(plan_of):
    assert "GreaterThan(game_date,2025-06-30)" in plan_of(quality.check_not_in_future)
    assert "LessThan(player_rating,100)" in plan_of(quality.check_accepted_range)


def test_games_join_players_on_salted_key(plan_of):
    assert re.search(
        r"SortMergeJoin \[username#\d+, _salt#", plan_of(star.build_fact_games)
    )


@pytest.mark.parametrize("step", [sequences.timed_games, sequences.win_streaks])
def test_partition_count_scales_with_input_size(spark, step):
    for row_count in (10_000_000, 100_000_000):
        games_df = spark.range(row_count).selectExpr(
            "id % 1000 AS player_key",
            "2 * id AS game_key",
            "TIMESTAMP_NTZ '2024-01-01' + id * INTERVAL 1 SECOND AS game_end_time",
            "'win' AS result_bucket",
        )
        plan = get_executed_plan(step(games_df))
        shuffles = re.findall(r"Exchange hashpartitioning\(.*, (\d+)\), (\w+)", plan)
        assert {origin for _, origin in shuffles} == {"REPARTITION_BY_NUM"}
        assert all(
            row_count / int(num_partitions) <= 250_000 for num_partitions, _ in shuffles
        )
        assert not re.search("Aggregate|Sort", plan.rpartition("Exchange")[2])
