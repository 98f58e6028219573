"""The 50 data quality checks that a build must pass before it is published."""

from datetime import date

from rookery.functions.games import (
    MAX_RATING,
    MIN_RATING,
    RESULT_BUCKETS,
    is_rating_diff_consistent,
)
from rookery.functions.players import RECENCY_SEGMENTS, TITLE_TIERS
from rookery.marts.cohorts import MAX_OFFSET, MIN_COHORT_SIZE
from rookery.marts.segments import QUARTILES
from rookery.quality.checks import (
    AcceptedRange,
    AcceptedValues,
    Check,
    CustomCheck,
    Expression,
    NotInFuture,
    NotNull,
    NotNullProportion,
    Relationship,
    Unique,
    UniqueCombination,
)
from rookery.quality.reconcile import (
    find_daily_mismatches,
    find_total_mismatch,
    find_unmatched_keys,
)

PLAYERS = "dim_players"
GAMES = "fact_games"
ACTIVITY = "fact_player_monthly_activity"
RETENTION = "mart_retention"
FUNNEL = "mart_growth_funnel"
PERFORMANCE = "mart_time_class_performance"
DAILY = "mart_daily_games"
SEGMENTS = "mart_player_segments"


def _primary_key_checks(table: str, column: str) -> list[Check]:
    return [Unique(table, column), NotNull(table, column)]


def star_checks(run_date: date) -> list[Check]:
    """Return the 20 key and value checks for the dimension and fact tables."""
    return [
        *_primary_key_checks(PLAYERS, "player_key"),
        NotNull(PLAYERS, "username"),
        NotNullProportion(PLAYERS, "joined_date", at_least=0.99),
        *_primary_key_checks("dim_time_class", "time_class_key"),
        *_primary_key_checks("dim_date", "date"),
        *_primary_key_checks(GAMES, "game_key"),
        NotNull(GAMES, "player_key"),
        Relationship(GAMES, "player_key", PLAYERS),
        Relationship(GAMES, "time_class_key", "dim_time_class"),
        AcceptedValues(GAMES, "result_bucket", RESULT_BUCKETS),
        NotNull(GAMES, "player_rating"),
        AcceptedRange(GAMES, "player_rating", MIN_RATING, MAX_RATING),
        NotInFuture(GAMES, "game_date", run_date),
        NotNull(ACTIVITY, "player_key"),
        Relationship(ACTIVITY, "player_key", PLAYERS),
        AcceptedRange(ACTIVITY, "months_since_join", low=0),
    ]


def mart_checks(run_date: date) -> list[Check]:
    """Return the 25 grain and invariant checks for the analytical marts."""
    return [
        UniqueCombination(RETENTION, "cohort_month", ["months_since_join"]),
        NotNull(RETENTION, "retention_rate"),
        AcceptedRange(RETENTION, "retention_rate", 0, 1),
        AcceptedRange(RETENTION, "cohort_size", low=MIN_COHORT_SIZE),
        AcceptedRange(RETENTION, "months_since_join", 0, MAX_OFFSET),
        *_primary_key_checks(FUNNEL, "cohort_month"),
        AcceptedRange(FUNNEL, "players_joined", low=1),
        Expression(FUNNEL, "activated_month0", "activated_month0 <= players_joined"),
        Expression(FUNNEL, "active_by_month6", "active_by_month6 >= active_by_month3"),
        Expression(
            FUNNEL, "pct_retained_month6", "pct_retained_month6 >= pct_active_by_month3"
        ),
        AcceptedRange(FUNNEL, "pct_retained_month6", 0, 1),
        AcceptedRange(PERFORMANCE, "games", low=1),
        AcceptedRange(PERFORMANCE, "win_rate", 0, 1),
        AcceptedRange(PERFORMANCE, "avg_player_rating", MIN_RATING, MAX_RATING),
        NotNull(DAILY, "game_date"),
        NotInFuture(DAILY, "game_date", run_date),
        AcceptedRange(DAILY, "games_played", low=1),
        AcceptedRange(DAILY, "win_rate", 0, 1),
        *_primary_key_checks(SEGMENTS, "player_key"),
        AcceptedRange(SEGMENTS, "tenure_months", low=0),
        AcceptedValues(SEGMENTS, "recency_segment", RECENCY_SEGMENTS),
        AcceptedValues(SEGMENTS, "title_tier", TITLE_TIERS),
        AcceptedValues(SEGMENTS, "engagement_quartile", QUARTILES),
    ]


def rating_diff_check() -> Check:
    """Return a check that ``rating_diff`` equals the player rating minus the opponent rating."""
    return Expression(
        GAMES, "rating_diff", is_rating_diff_consistent(), kind="rating_diff"
    )


def retention_bound_check() -> Check:
    """Return a check that monthly active players never exceed the cohort size."""
    condition = "active_players <= cohort_size"
    return Expression(RETENTION, "active_players", condition, kind="retention_bound")


def reconciliation_checks() -> list[Check]:
    """Return the five checks that reconcile derived values with their source data."""
    return [
        CustomCheck(
            DAILY,
            "games_played",
            lambda t: find_daily_mismatches(t[DAILY], t[GAMES]),
            kind="daily_reconciles",
        ),
        rating_diff_check(),
        retention_bound_check(),
        CustomCheck(
            SEGMENTS,
            "player_key",
            lambda t: find_unmatched_keys(
                "player_key", segments=t[SEGMENTS], players=t[PLAYERS]
            ),
            kind="segments_cover",
        ),
        CustomCheck(
            PERFORMANCE,
            "games",
            lambda t: find_total_mismatch(t[PERFORMANCE], "games", t[GAMES]),
            kind="totals_reconcile",
        ),
    ]


def gate_checks(run_date: date) -> list[Check]:
    """Return all quality gate checks."""
    return star_checks(run_date) + mart_checks(run_date) + reconciliation_checks()
