"""Data quality jobs that run on a folder of warehouse tables.

The reports return failure counts per check. The ``check_`` jobs return the failing rows.
"""

from collections import ChainMap
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery import schemas
from rookery.functions.games import game_key
from rookery.marts import queries as marts
from rookery.marts.build import get_analytical_marts, write_analytical_marts
from rookery.marts.segments import derive_segment_attributes
from rookery.operators.merge import preview_merge
from rookery.operators.summaries import union_by_name
from rookery.quality import audits, reconcile, suite
from rookery.quality.checks import (
    Check,
    Expression,
    NotInFuture,
    NotNull,
    UniqueCombination,
)
from rookery.quality.gate import run_checks
from rookery.quality.quarantine import split_games
from rookery.quality.suite import ACTIVITY, GAMES, PLAYERS
from rookery.run_dates import WAREHOUSE_RUN_DATE
from rookery.sources.scratch import new_scratch_path
from rookery.sources.store import TableStore
from rookery.sources.tables import TableFolder, read_table, read_tables
from rookery.star.versions import current_sides


def _run_check_report(
    spark: SparkSession, folder: str, checks: Sequence[Check], run_date: date
) -> DataFrame:
    """Build the marts required by ``checks``, run the checks, and return the report."""
    star_tables = TableFolder(spark, folder)
    required_marts = sorted(
        get_analytical_marts(run_date).keys() & {check.table for check in checks}
    )
    store = TableStore(spark, new_scratch_path(spark, "marts"))
    mart_tables = write_analytical_marts(store, star_tables, run_date, required_marts)
    return run_checks(spark, ChainMap(mart_tables, star_tables), checks).report(spark)


def _list_violations(
    spark: SparkSession,
    folder: str,
    checks: Sequence[Check],
    value_alias: str | None = None,
) -> DataFrame:
    """Return one row per check and failing record, keyed by its table's first column."""
    tables = TableFolder(spark, folder)
    return union_by_name(
        check.violations(tables).select(
            F.lit(check.table).alias("table_name"),
            F.lit(check.column).alias("column_name"),
            F.col(tables[check.table].columns[0]).alias("row_key"),
            *([F.col(check.column).alias(value_alias)] if value_alias else []),
        )
        for check in checks
    )


def _select_star_checks(kind: str, table: str | None = None) -> list[Check]:
    """Select checks by kind from the gate's suite, keeping listings and the report in sync."""
    checks = suite.star_checks(WAREHOUSE_RUN_DATE)
    return [
        check for check in checks if check.kind == kind and table in (None, check.table)
    ]


def quality_report(
    spark: SparkSession, folder: str, run_date: date = WAREHOUSE_RUN_DATE
) -> DataFrame:
    """Report failure counts for all 50 quality gate checks without publishing."""
    return _run_check_report(spark, folder, suite.gate_checks(run_date), run_date)


def quality_report_conformed(
    spark: SparkSession, folder: str, run_date: date = WAREHOUSE_RUN_DATE
) -> DataFrame:
    """Report failure counts for the 20 dimension and fact table checks."""
    return _run_check_report(spark, folder, suite.star_checks(run_date), run_date)


def quality_report_marts(
    spark: SparkSession, folder: str, run_date: date = WAREHOUSE_RUN_DATE
) -> DataFrame:
    """Report failure counts for the 25 analytical mart checks."""
    return _run_check_report(spark, folder, suite.mart_checks(run_date), run_date)


def quality_report_cross(
    spark: SparkSession, folder: str, run_date: date = WAREHOUSE_RUN_DATE
) -> DataFrame:
    """Report failure counts for the five reconciliation checks."""
    report = _run_check_report(spark, folder, suite.reconciliation_checks(), run_date)
    return report.select(F.col("kind").alias("check_name"), "failures", "passed")


def quarantine_games(
    spark: SparkSession, folder: str, run_date: date = WAREHOUSE_RUN_DATE
) -> DataFrame:
    """Split the game facts into accepted and quarantined rows, and return the quarantined rows."""
    star_tables = TableFolder(spark, folder)
    output_path = new_scratch_path(spark, "judged_games")
    return split_games(
        star_tables[GAMES],
        star_tables[PLAYERS],
        star_tables["dim_time_class"],
        run_date,
        output_path,
    )[1]


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Return rows with a null username, player key or player rating."""
    checks = [
        NotNull(PLAYERS, "username"),
        NotNull(GAMES, "player_key"),
        NotNull(GAMES, "player_rating"),
        NotNull(ACTIVITY, "player_key"),
    ]
    return _list_violations(spark, folder, checks)


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Return duplicate game keys."""
    (check,) = _select_star_checks("unique", GAMES)
    return check.violations(TableFolder(spark, folder))


def check_unique_combination(spark: SparkSession, folder: str) -> DataFrame:
    """Return duplicate player-months in the activity fact table."""
    check = UniqueCombination(ACTIVITY, "player_key", ["activity_month"])
    return check.violations(TableFolder(spark, folder))


def check_relationships(spark: SparkSession, folder: str) -> DataFrame:
    """Return fact rows whose player or time control key is missing from its dimension."""
    return _list_violations(
        spark, folder, _select_star_checks("relationships"), "missing_key"
    )


def check_accepted_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return result buckets other than win, loss and draw, with their row counts."""
    (check,) = _select_star_checks("accepted_values")
    return check.violations(TableFolder(spark, folder))


def check_accepted_range(spark: SparkSession, folder: str) -> DataFrame:
    """Return rows with an out-of-range rating or negative ``months_since_join``."""
    return _list_violations(
        spark, folder, _select_star_checks("accepted_range"), "bad_value"
    )


def check_not_null_proportion(spark: SparkSession, folder: str) -> DataFrame:
    """Return the proportion of players with a join date and whether it meets the threshold."""
    (check,) = _select_star_checks("not_null_proportion")
    return check.measure(TableFolder(spark, folder))


def check_expression(spark: SparkSession, folder: str) -> DataFrame:
    """Return rows that fail a cross-column consistency check."""
    checks = [
        Expression(PLAYERS, "last_online_date", "last_online_date >= joined_date"),
        Expression(
            GAMES, "result_bucket", "(result_bucket = 'win') = (player_result = 'win')"
        ),
        Expression(ACTIVITY, "activity_month", "activity_month >= cohort_month"),
    ]
    return _list_violations(spark, folder, checks).drop("column_name")


def check_not_in_future(
    spark: SparkSession, folder: str, run_date: date = WAREHOUSE_RUN_DATE
) -> DataFrame:
    """Return game and monthly activity rows dated after the run date."""
    checks = [
        NotInFuture(GAMES, "game_date", run_date),
        NotInFuture(ACTIVITY, "activity_month", run_date),
    ]
    return _list_violations(spark, folder, checks, "future_date")


def check_rating_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Return games whose ``rating_diff`` is inconsistent with the player and opponent ratings."""
    violations = suite.rating_diff_check().violations(TableFolder(spark, folder))
    return violations.select(
        "game_key", "player_rating", "opponent_rating", "rating_diff"
    )


def check_daily_reconciles(spark: SparkSession, folder: str) -> DataFrame:
    """Return dates for which the daily mart would be stale after merging ``processed_games``."""
    incoming = current_sides(read_table(spark, folder, "processed_games")).select(
        game_key(F.col("game_id"), F.col("player_color")).alias("game_key"),
        F.col("end_time").cast("date").alias("game_date"),
    )
    merged = preview_merge(
        read_table(spark, folder, GAMES), incoming, ["game_key"], "game_date"
    )
    return reconcile.find_daily_mismatches(
        marts.mart_daily_games(spark, folder), merged.rows()
    )


def check_segments_cover(spark: SparkSession, folder: str) -> DataFrame:
    """Return player keys found in either the segments or ``processed_players``, but not both."""
    segments = derive_segment_attributes(
        read_table(spark, folder, PLAYERS), WAREHOUSE_RUN_DATE
    )
    processed_players = read_table(spark, folder, "processed_players")
    incoming = processed_players.withColumnRenamed("player_id", "player_key")
    return reconcile.find_unmatched_keys(
        "player_key", segments=segments, players=incoming
    )


def check_totals_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Return the game totals of the time control mart and the fact table if they differ."""
    performance = marts.mart_time_class_performance(spark, folder)
    return reconcile.find_total_mismatch(
        performance, "games", read_table(spark, folder, GAMES)
    )


def check_sides_agree(spark: SparkSession, folder: str) -> DataFrame:
    """Return games whose white and black source records conflict."""
    return audits.find_conflicting_sides(
        current_sides(read_table(spark, folder, "processed_games"))
    )


def check_active_month_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return players whose stored active month count does not match the activity fact table."""
    star_tables = TableFolder(spark, folder)
    return audits.find_stale_month_counts(star_tables[PLAYERS], star_tables[ACTIVITY])


def fetch_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize game sides by arrival delay in weeks, with refetch and correction counts."""
    return audits.summarize_fetch_lateness(read_table(spark, folder, "processed_games"))


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return the null count and min/max values of every column in the star schema."""
    return audits.profile_columns(read_tables(spark, folder, schemas.STAR_SCHEMAS))
