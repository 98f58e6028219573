"""Tests for data quality checks, the quality gate, quarantine and audits."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from rookery.marts.build import get_analytical_marts
from rookery.quality import checks, queries, reconcile, sql, suite
from rookery.quality.gate import run_checks
from rookery.quality.quarantine import (
    split_games,
    with_validation_outcome,
    with_rejection_reasons,
)
from rookery.run_dates import WAREHOUSE_RUN_DATE
from rookery.sources.tables import TableFolder
from tests.helpers import (
    LARGE_TABLE_CONF,
    assert_matches_sql,
    parametrize_queries,
    build_valid_star_schema,
    create_df,
    rows,
    settings,
)


@parametrize_queries(
    (queries.quality_report, sql.GATE_REPORT),
    (queries.quality_report_conformed, sql.STAR_REPORT),
    (queries.quality_report_marts, sql.MART_REPORT),
    (queries.quality_report_cross, sql.RECONCILIATION_REPORT),
    (queries.quarantine_games, sql.QUARANTINED_GAMES),
    (queries.check_not_null, sql.MISSING_VALUES),
    (queries.check_unique, sql.DUPLICATE_GAME_KEYS),
    (queries.check_unique_combination, sql.DUPLICATE_PLAYER_MONTHS),
    (queries.check_relationships, sql.ORPHANED_KEYS),
    (queries.check_accepted_values, sql.INVALID_RESULT_BUCKETS),
    (queries.check_accepted_range, sql.OUT_OF_RANGE),
    (queries.check_not_null_proportion, sql.JOIN_DATE_COMPLETENESS),
    (queries.check_expression, sql.INCONSISTENT_ROWS),
    (queries.check_not_in_future, sql.FUTURE_DATES),
    (queries.check_rating_diff, sql.RATING_DIFF_MISMATCHES),
    (queries.check_daily_reconciles, sql.STALE_DAYS),
    (queries.check_segments_cover, sql.UNMATCHED_PLAYERS),
    (queries.check_totals_reconcile, sql.MISMATCHED_TOTALS),
    (queries.check_sides_agree, sql.CONFLICTING_SIDES),
    (queries.check_active_month_counts, sql.STALE_MONTH_COUNTS),
    (queries.fetch_lateness, sql.FETCH_LATENESS),
    (queries.column_profile, sql.COLUMN_PROFILE),
)
def test_query_matches_reference_sql(spark, folder, query, expected):
    assert_matches_sql(query(spark, folder), folder, expected)


@pytest.fixture(scope="module")
def clean(spark):
    """Return a valid star schema and the marts built from it."""
    star = build_valid_star_schema(spark)
    marts = get_analytical_marts(WAREHOUSE_RUN_DATE)
    return star | {
        name: build(*map(star.get, inputs)) for name, (build, inputs) in marts.items()
    }


def test_all_gate_checks_pass_on_valid_data(spark, clean):
    result = run_checks(spark, clean, suite.gate_checks(WAREHOUSE_RUN_DATE))
    assert len({outcome[:3] for outcome in result.outcomes}) == 50
    assert result.passed


# Per-table values that together fail every check not already failed by duplicates or nulls.
INVALID_VALUES = {
    suite.GAMES: {
        "player_key": -1,
        "time_class_key": -1,
        "result_bucket": "Win",
        "player_rating": 3601,
        "game_date": date(2025, 7, 1),
    },
    suite.ACTIVITY: {"player_key": -1, "months_since_join": -1},
    suite.RETENTION: {
        "retention_rate": 1.001,
        "cohort_size": 2,
        "months_since_join": 12,
    },
    suite.FUNNEL: {
        "players_joined": 0,
        "active_by_month6": -1,
        "pct_retained_month6": -0.001,
    },
    suite.PERFORMANCE: {"games": 0, "win_rate": 1.001, "avg_player_rating": 99},
    suite.DAILY: {"game_date": date(2025, 7, 1), "games_played": 0, "win_rate": -0.001},
    suite.SEGMENTS: {
        "player_key": -1,
        "tenure_months": -1,
        "recency_segment": "gone",
        "title_tier": "",
        "engagement_quartile": 5,
    },
}


def test_all_gate_checks_fail_on_invalid_data(spark, clean):
    def corrupt_table(name):
        valid_df = spark.createDataFrame(clean[name].toArrow(), clean[name].schema)
        invalid_df = valid_df.withColumns(
            {c: F.lit(v) for c, v in INVALID_VALUES.get(name, {}).items()}
        )
        null_df = valid_df.select(*(F.lit(None) for _ in valid_df.columns))
        return valid_df.union(valid_df).union(invalid_df).union(null_df)

    tables = {name: corrupt_table(name) for name in clean}
    result = run_checks(spark, tables, suite.gate_checks(WAREHOUSE_RUN_DATE))
    assert [outcome for outcome in result.outcomes if not outcome.failures] == []
    assert not result.passed


@pytest.mark.parametrize(
    "check, expected",
    [
        (checks.NotNull("t", "n"), [(None,), (None,)]),
        (checks.Unique("t", "n"), [(3, 2)]),
        (checks.UniqueCombination("t", "n", []), [(3, 2), (None, 2)]),
        (checks.AcceptedValues("t", "n", [1, 2]), [(3, 2)]),
        (checks.AcceptedRange("t", "n", 2, 2), [(1,), (3,), (3,)]),
        (checks.AcceptedRange("t", "n", low=2), [(1,)]),
        (checks.AcceptedRange("t", "n", high=3), []),
        (checks.Expression("t", "n", "n % 2 = 1"), [(2,)]),
        (checks.Relationship("t", "n", "parent", "id"), [(2,), (3,), (3,)]),
        (checks.NotNullProportion("t", "n", 0.5), []),
        (checks.NotNullProportion("t", "n", 0.7), [(6, 4, 4 / 6, False)]),
        (
            checks.CustomCheck("t", "n", lambda tables: tables["t"].filter("n = 1")),
            [(1,)],
        ),
    ],
    ids=lambda value: getattr(value, "kind", ""),
)
def test_failure_count_matches_violations(spark, check, expected):
    tables = {
        "t": create_df(spark, "n int", *zip([1, 2, 3, 3, None, None])),
        "parent": create_df(spark, "id int", (1,), (1,), (None,), (9,)),
    }
    assert rows(check.violations(tables)) == expected
    assert run_checks(spark, tables, [check]).outcomes[0].failures == len(expected)


@pytest.mark.parametrize(
    "filled, total, passed", [(99, 100, True), (98, 99, False), (0, 0, True)]
)
def test_not_null_proportion_threshold_is_inclusive(spark, filled, total, passed):
    df = create_df(spark, "n int", *zip([1] * filled + [None] * (total - filled)))
    metrics_df = checks.NotNullProportion("t", "n", 0.99).measure({"t": df})
    assert rows(metrics_df, "passed") == [(passed,)]


def test_not_in_future_flags_timestamps_after_start_of_run_date(spark):
    midnight = datetime(2025, 6, 30)
    after_midnight = datetime(2025, 6, 30, 0, 0, 1)
    tables = {
        "t": create_df(
            spark, "at timestamp_ntz", (midnight,), (after_midnight,), (None,)
        )
    }
    assert rows(checks.NotInFuture("t", "at", midnight.date()).violations(tables)) == [
        (after_midnight,)
    ]


def test_total_reconciliation_ignores_empty_mart(spark):
    assert (
        rows(reconcile.find_total_mismatch(spark.range(0), "id", spark.range(5))) == []
    )
    assert rows(
        reconcile.find_total_mismatch(spark.range(3), "id", spark.range(5))
    ) == [(3, 5)]


def test_accepted_games_pass_quality_gate(spark, folder, tmp_path):
    star = dict(TableFolder(spark, folder))
    inputs = star[suite.GAMES], star[suite.PLAYERS], star["dim_time_class"]
    accepted_df, _ = split_games(*inputs, WAREHOUSE_RUN_DATE, str(tmp_path / "judged"))
    assert_matches_sql(accepted_df, folder, sql.ACCEPTED_GAMES)
    game_checks = [
        c for c in suite.gate_checks(WAREHOUSE_RUN_DATE) if c.table == suite.GAMES
    ]
    assert run_checks(spark, star | {suite.GAMES: accepted_df}, game_checks).passed


@pytest.mark.parametrize(
    "planning", [{}, LARGE_TABLE_CONF], ids=["broadcast", "shuffled"]
)
def test_duplicate_dimension_keys_do_not_fan_out_games(spark, planning):
    star = build_valid_star_schema(spark)
    players_df = star["dim_players"].union(star["dim_players"]).filter("player_key < 2")
    time_controls_df = star["dim_time_class"].union(star["dim_time_class"])
    inputs = star["fact_games"], players_df, time_controls_df, WAREHOUSE_RUN_DATE
    with settings(spark, planning):
        reasons = rows(with_rejection_reasons(*inputs), "game_key", "reasons")
        outcomes = rows(with_validation_outcome(*inputs), "game_key", "outcome")
    assert reasons == [(0, ""), (1, ""), (2, "unknown_player")]
    assert outcomes == [(0, "accepted"), (1, "accepted"), (2, "unknown_player")]
