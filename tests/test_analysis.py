"""Test exact analyses against SQL or brute force, and approximate ones against error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import product

import pytest

from rookery.analysis import estimates, queries, sequences, sql
from rookery.analysis import strength as bradley_terry
from rookery.star.sql import CURRENT_SIDES
from tests.helpers import (
    LARGE_TABLE_CONF,
    assert_matches_sql,
    assert_same_rows,
    parametrize_queries,
    rows,
    run_sql,
    settings,
    count_shuffled_rows,
    table,
)


@parametrize_queries(
    (queries.growth_accounting, sql.GROWTH_ACCOUNTING),
    (queries.retention_by_title_tier, sql.RETENTION_BY_TIER),
    (queries.rolling_active_players, sql.ROLLING_ACTIVE_PLAYERS),
    (queries.segment_migration, sql.SEGMENT_MIGRATION),
    (queries.player_summary, sql.PLAYER_SUMMARY),
    (queries.rating_movers, sql.RATING_MOVERS),
    (queries.win_streaks, sql.WIN_STREAKS),
    (queries.games_cube, sql.GAMES_CUBE),
    (queries.win_rate_by_rating_gap, sql.RESULTS_BY_RATING_GAP),
    (queries.head_to_head, sql.HEAD_TO_HEAD),
    (queries.approx_rating_quantiles, sql.RATING_QUANTILES),
)
def test_query_matches_reference_sql(spark, folder, query, expected):
    assert_matches_sql(query(spark, folder), folder, expected)


def test_rating_movers_are_limited_to_top_ten_ranks(spark, medium_tables):
    movers_df = queries.rating_movers(spark, medium_tables)
    assert_matches_sql(movers_df, medium_tables, sql.RATING_MOVERS)
    assert max(rows(movers_df, "gain_rank")) == (10,)


@pytest.mark.parametrize("slot_minutes", [1, 3, 60])
def test_win_streaks_are_independent_of_time_bucket_size(spark, slot_minutes):
    histories = ["".join(results) for results in product("W-", repeat=9)]
    end_times = [datetime(2024, 1, 1) + timedelta(minutes=n) for n in range(9)]
    games = [
        {
            "player_key": player_key,
            "game_key": game_key,
            "game_end_time": end_times[game_key],
            "result_bucket": "win" if result == "W" else None,
        }
        for player_key, history in enumerate(histories)
        for game_key, result in enumerate(history)
    ]
    expected = []
    for player_key, history in enumerate(histories):
        longest_streak = max(history.split("-"))
        current_streak = history.split("-")[-1]
        streak_start = (
            end_times[history.index(longest_streak)] if longest_streak else None
        )
        expected.append(
            (
                player_key,
                len(history),
                len(longest_streak),
                streak_start,
                len(current_streak),
            )
        )
    assert (
        rows(sequences.win_streaks(table(spark, "fact_games", *games), slot_minutes))
        == expected
    )


def test_opponent_pools_match_reference_connected_components(spark, folder):
    edges_sql = (
        f"SELECT lower(username), lower(opponent_username) FROM ({CURRENT_SIDES})"
    )
    components: dict[str, set] = {}
    for edge in run_sql(folder, edges_sql):
        merged = set().union(
            *(components.get(name, {name}) for name in edge if name is not None)
        )
        components |= dict.fromkeys(merged, merged)
    expected = [
        (name, min(component), len(component)) for name, component in components.items()
    ]
    assert_same_rows(rows(queries.opponent_pools(spark, folder)), expected)


def test_player_strength_matches_reference_bradley_terry(spark, folder):
    opponents, points = defaultdict(list), Counter()
    for a, b, games, wins_a, wins_b, draws, _ in run_sql(folder, sql.HEAD_TO_HEAD):
        for player, opponent, wins in ((a, b, wins_a), (b, a, wins_b)):
            opponents[player] += [opponent] * games
            points[player] += wins + draws / 2
    strength = dict.fromkeys(opponents, 1.0)
    for _ in range(20):
        strength = {
            p: (points[p] + 1)
            / (2 / (s + 1) + sum(1 / (s + strength[o]) for o in opponents[p]))
            for p, s in strength.items()
        }
    expected = [(p, len(opponents[p]), points[p], strength[p]) for p in opponents]
    assert_same_rows(rows(queries.player_strength(spark, folder)), expected)


def test_strength_iteration_shuffles_fewer_rows_than_half_the_pair_count(
    spark, monkeypatch
):
    original_improve = bradley_terry._improve
    shuffle_counts = []

    def improve_spy(*args):
        shuffle_counts.append(count_shuffled_rows(original_improve(*args)))
        return original_improve(*args)

    monkeypatch.setattr(bradley_terry, "_improve", improve_spy)
    all_draws_df = spark.sql(
        """SELECT string(a.id) AS player_a, string(b.id) AS player_b,
                  1L AS games, 0L AS wins_a, 1L AS draws
        FROM range(400) a JOIN range(400) b ON a.id < b.id"""
    )
    with settings(spark, LARGE_TABLE_CONF):
        actual = rows(bradley_terry.player_strength(all_draws_df, iterations=2))
    assert_same_rows(actual, [(str(player), 399, 199.5, 1.0) for player in range(400)])
    assert len(shuffle_counts) == 2 and max(shuffle_counts) < all_draws_df.count() / 2


def test_active_player_estimates_are_within_five_percent(spark, folder):
    periods = "('day', game_date), ('month', date_trunc('month', game_date)::DATE), ('all', NULL)"
    exact = run_sql(
        folder,
        f"""SELECT grain, start, count(*), count(DISTINCT player_key)
        FROM fact_games, LATERAL (VALUES {periods}) AS periods(grain, start)
        WHERE player_key IS NOT NULL AND game_date IS NOT NULL GROUP BY ALL ORDER BY ALL""",
    )
    estimated = rows(queries.approx_active_players(spark, folder))
    assert estimated == [
        (*row[:3], pytest.approx(row[3], rel=0.05, abs=2)) for row in exact
    ]


def test_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    games_df = spark.range(600_000).selectExpr(
        "id % 400000 AS player_key",
        "DATE '2024-01-30' + int(id DIV 200000) AS game_date",
    )
    sketches_df = estimates.daily_player_sketches(games_df)
    assert all(len(sketch) < 17_000 for (sketch,) in rows(sketches_df, "players"))
    actual = [row[-1] for row in rows(estimates.active_player_estimates(sketches_df))]
    assert actual == pytest.approx(
        [400_000, 200_000, 200_000, 200_000, 400_000, 200_000], rel=0.05
    )


def test_quartile_boundaries_are_within_one_percent_rank_error(spark, folder):
    actual = rows(queries.approx_engagement_quartiles(spark, folder))
    players = run_sql(folder, "SELECT player_key, n_active_months FROM dim_players")
    assert_same_rows([row[:2] for row in actual], players)
    assert all(quartile == 4 for _, months, quartile in actual if months is None)
    non_null_rows = sorted(row[1:] for row in actual if row[1] is not None)
    values = [months for months, _ in non_null_rows]
    boundaries = [
        max(months for months, quartile in non_null_rows if quartile <= n)
        for n in (1, 2, 3)
    ]
    assert all(
        quartile == 1 + bisect_left(boundaries, months)
        for months, quartile in non_null_rows
    )
    for quantile, boundary in zip((0.25, 0.5, 0.75), boundaries):
        assert bisect_left(values, boundary) <= (quantile + 0.01) * len(values)
        assert bisect_right(values, boundary) >= (quantile - 0.01) * len(values)


def assert_heavy_hitters(
    actual: list[tuple], exact_counts: dict[int, int], total: int
) -> None:
    assert {key for key, count in exact_counts.items() if count >= total / 1000} <= {
        row[0] for row in actual
    }
    for key, estimate, reported_total in actual:
        assert reported_total == total
        assert (
            exact_counts[key] >= total / 2000
            and abs(estimate - exact_counts[key]) <= total / 2000
        )


def test_busiest_player_estimates_are_within_error_bounds(spark, folder):
    counts_sql = "SELECT player_key, count(*) FROM fact_games WHERE player_key IS NOT NULL GROUP BY ALL"
    exact_counts = dict(run_sql(folder, counts_sql))
    assert_heavy_hitters(
        rows(queries.approx_busiest_players(spark, folder)),
        exact_counts,
        sum(exact_counts.values()),
    )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    key_expr = """CASE WHEN id % 1000 = 1 THEN -1 WHEN id % 2500 = 2 THEN -2
        WHEN id % 4 = 0 THEN -3 ELSE id END AS player_key"""
    actual = rows(
        estimates.busiest_players(spark.range(0, 10**6, 1, 3).selectExpr(key_expr))
    )
    assert_heavy_hitters(actual, {-1: 1000, -2: 400, -3: 250_000}, 10**6)
