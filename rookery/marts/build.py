"""Build all eleven curated tables."""

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rookery.marts import cohorts, games, incremental, segments
from rookery.marts.conformed import SOURCES, conform
from rookery.operators.summaries import summarize_tables
from rookery.session import concurrent_jobs, run_concurrently
from rookery.sources.store import TableStore, parse_partition_days
from rookery.sources.tables import Tables

_GAMES = "fct_games"

# The column summed for each table's control total, used with the row count to reconcile builds.
CONTROL_COLUMNS = {
    "dim_players": "followers",
    "dim_time_class": "speed_rank",
    "dim_date": "day",
    "fct_games": "player_rating",
    "fct_player_monthly_activity": "months_since_join",
    "mart_retention": "active_players",
    "mart_growth_funnel": "active_by_month6",
    "mart_player_segments": "tenure_months",
    "mart_time_class_performance": "games",
    "mart_daily_games": "distinct_players",
    "mart_rating_trend": "avg_rating",
}


class Mart(NamedTuple):
    """An analytical mart's build function and the star schema tables passed to it."""

    build: Callable[..., DataFrame]
    inputs: tuple[str, ...]


def get_analytical_marts(run_date: date) -> dict[str, Mart]:
    """Return the six mart definitions, keyed by name."""
    activity = "fact_player_monthly_activity"
    return {
        "mart_retention": Mart(cohorts.retention, (activity,)),
        "mart_growth_funnel": Mart(cohorts.growth_funnel, (activity,)),
        "mart_player_segments": Mart(
            partial(segments.player_segments, run_date=run_date), ("dim_players",)
        ),
        "mart_time_class_performance": Mart(
            games.time_class_performance, ("fact_games", "dim_time_class")
        ),
        "mart_daily_games": Mart(games.daily_games, ("fact_games",)),
        "mart_rating_trend": Mart(
            games.rating_trend, ("fact_games", "dim_players", "dim_time_class")
        ),
    }


def write_analytical_marts(
    store: TableStore, star: Tables, run_date: date, names: Sequence[str] | None = None
) -> dict[str, DataFrame]:
    """Write and return the named marts (all six by default) without committing."""
    marts = get_analytical_marts(run_date)
    names = list(marts) if names is None else names

    def write_mart(name: str) -> DataFrame:
        build, inputs = marts[name]
        return store.write(name, build(*(star[table] for table in inputs)))

    return dict(
        zip(names, run_concurrently(store.spark, write_mart, names), strict=True)
    )


def write_marts(
    store: TableStore, star: Tables, run_date: date
) -> dict[str, DataFrame]:
    """Write the conformed tables and marts without committing, and return all eleven.

    The marts read the conformed copies, so the tables stay consistent even if the star schema
    tables change during the build. Each mart starts as soon as its inputs have been written.
    """

    def write_mart(name: str, mart: Mart) -> DataFrame:
        return store.write(
            name, mart.build(*(conform_jobs[table].result() for table in mart.inputs))
        )

    store.forget(incremental.GAME_TOTALS)
    with concurrent_jobs(store.spark) as submit:
        conform_jobs = {
            table: submit(store.write, conformed_name, conform(star[table], table))
            for table, _, conformed_name in SOURCES
        }
        mart_jobs = {
            name: submit(write_mart, name, m)
            for name, m in get_analytical_marts(run_date).items()
        }
    jobs = {
        source.conformed: conform_jobs[source.table] for source in SOURCES
    } | mart_jobs
    return {name: job.result() for name, job in jobs.items()}


def write_marts_sharing_star_files(
    store: TableStore, star: TableStore, run_date: date
) -> dict[str, DataFrame]:
    """Like ``write_marts``, but reuse the star schema's data files for the conformed tables.

    Both stores must have the same root. Only the six marts are written. Files are immutable, so
    diffing the game directories against the previous build identifies added and removed games,
    and the game marts are refreshed incrementally from those.
    """
    previous_dirs = (
        set(store.folders(_GAMES)) if incremental.GAME_TOTALS in store else set()
    )
    conformed = {s.conformed: store.share(s.conformed, star, s.table) for s in SOURCES}
    marts = get_analytical_marts(run_date)
    non_game_marts = [name for name in marts if "fact_games" not in marts[name].inputs]
    with concurrent_jobs(store.spark) as submit:
        rebuild_job = submit(
            write_analytical_marts,
            store,
            extract_star_tables(conformed),
            run_date,
            non_game_marts,
        )
        game_marts = _write_game_marts(store, conformed, previous_dirs)
    return conformed | rebuild_job.result() | game_marts


def _write_game_marts(
    store: TableStore, conformed: Tables, previous_dirs: set[str]
) -> dict[str, DataFrame]:
    """Write the three game marts, incrementally where possible.

    ``previous_dirs`` are the game directories that the stored marts were built from.
    """
    current_dirs = set(store.folders(_GAMES))
    with concurrent_jobs(store.spark) as submit:
        if previous_dirs & current_dirs and store.is_by_day(_GAMES):
            days = parse_partition_days(previous_dirs ^ current_dirs)
            added_games = store.read_folders(_GAMES, current_dirs - previous_dirs)
            removed_games = store.read_folders(_GAMES, previous_dirs - current_dirs)
            daily_job = submit(
                incremental.refresh_days, store, store.read_days(_GAMES, days), days
            )
            totals = incremental.refresh_totals(store, added_games, removed_games, days)
        else:
            daily_job = submit(
                store.write,
                incremental.DAILY_MART,
                games.daily_games(conformed[_GAMES]),
            )
            totals = incremental.write_totals(store, conformed[_GAMES])
        players = conformed["dim_players"]
        time_classes = conformed["dim_time_class"]
        marts_from_totals = store.write_all(
            {
                "mart_time_class_performance": games.build_performance_from_totals(
                    totals, time_classes
                ),
                "mart_rating_trend": games.build_rating_trend_from_totals(
                    totals, players, time_classes
                ),
            }
        )
    return marts_from_totals | {incremental.DAILY_MART: daily_job.result()}


def extract_star_tables(curated: Tables) -> dict[str, DataFrame]:
    """Return the conformed tables in ``curated``, keyed by source table name."""
    return {source.table: curated[source.conformed] for source in SOURCES}


def compute_control_totals(curated: Tables) -> DataFrame:
    """Return the row count and control total of each curated table."""

    def build_aggregations(name: str) -> list[Column]:
        return [
            F.coalesce(F.sum(CONTROL_COLUMNS[name]), F.lit(0)).alias("control_total")
        ]

    return summarize_tables(curated, build_aggregations)
