"""Build the game and monthly activity fact tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rookery import schemas
from rookery.functions.dates import month_start, calendar_months_between
from rookery.functions.games import DRAW_CODES, game_key, result_bucket, time_class_key
from rookery.functions.players import canonical_username
from rookery.operators.joins import reference_table_join, lookup_join
from rookery.star.versions import get_latest_profiles, resolve_username_owners


def fact_games(
    sides: DataFrame,
    username_owners: DataFrame,
    time_classes: DataFrame | None = None,
    name_counts: DataFrame | None = None,
    draw_codes: Sequence[str] = DRAW_CODES,
) -> DataFrame:
    """Build one fact row per current game side, looking up player keys in ``username_owners``.

    Rows with an unknown player or time control are kept with a null key so that the quality gate
    can detect them. Time controls use the default surrogate keys; pass ``time_classes`` if the
    target warehouse has its own. Unless ``sides`` is materialized, pass ``count_rows_by_username``
    of its source fetches as ``name_counts``, so that hot key detection does not recompute it.
    """
    facts = sides.select(
        game_key(F.col("game_id"), F.col("player_color")).alias("game_key"),
        canonical_username("username").alias("username"),
        F.col("end_time").cast("date").alias("game_date"),
        F.col("end_time").alias("game_end_time"),
        _surrogate_key().alias("time_class_key"),
        "rated",
        "player_color",
        "player_rating",
        "player_result",
        "opponent_rating",
        result_bucket(F.col("player_result"), draw_codes).alias("result_bucket"),
        F.try_subtract("player_rating", "opponent_rating").alias("rating_diff"),
    )
    if time_classes is not None:
        key_mapping = time_classes.groupBy(_surrogate_key().alias("surrogate")).agg(
            F.min("time_class_key").alias("time_class_key")
        )
        unmapped_facts = facts.withColumnRenamed("time_class_key", "surrogate")
        facts = reference_table_join(unmapped_facts, key_mapping, "surrogate", "left")
    facts = lookup_join(facts, username_owners, "username", "left", name_counts)
    return facts.select(*schemas.STAR_SCHEMAS["fact_games"].names)


def count_rows_by_username(game_fetches: DataFrame) -> DataFrame:
    """Count the rows for each canonical username."""
    return game_fetches.groupBy(
        canonical_username("username").alias("username")
    ).count()


def _surrogate_key() -> Column:
    return time_class_key(F.col("time_class"), F.col("rules"))


def build_player_months(
    archive_months: DataFrame, username_owners: DataFrame
) -> DataFrame:
    """Return one row per player and month with an archive under any of their usernames."""
    username_months = archive_months.select(
        canonical_username("username").alias("username"), "activity_month"
    )
    matched = lookup_join(username_months, username_owners, "username")
    return matched.select("player_key", "activity_month").distinct()


def monthly_activity(archive_months: DataFrame, player_fetches: DataFrame) -> DataFrame:
    """Return each player's active months with their sign-up cohort and months since joining.

    Months before joining keep their negative offset, which the quality gate reports.
    """
    cohorts = get_latest_profiles(player_fetches).select(
        F.col("player_id").alias("player_key"),
        month_start(F.col("joined_at").cast("date")).alias("cohort_month"),
    )
    return with_cohorts(
        build_player_months(archive_months, resolve_username_owners(player_fetches)),
        cohorts,
    )


def with_cohorts(player_months: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Build activity facts by joining ``player_months`` to each player's ``cohort_month``."""
    return player_months.join(cohorts, "player_key").withColumns(
        {
            "months_since_join": calendar_months_between(
                F.col("cohort_month"), F.col("activity_month")
            ),
            "is_active": F.lit(True),
        }
    )
