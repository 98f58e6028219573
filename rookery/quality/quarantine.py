"""Quarantine game fact rows that would fail the quality gate, with their rejection reasons."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rookery.functions.games import (
    RESULT_BUCKETS,
    is_valid_rating,
    is_rating_diff_consistent,
)
from rookery.operators.joins import reference_table_join, flag_unknown_keys, lookup_join
from rookery.sources.scratch import materialize, scratch_scope

ACCEPTED = "accepted"


def _build_rejection_rules(run_date: date) -> dict[str, Column]:
    """Return row-level rejection conditions in priority order. A null condition passes."""
    return {
        "unknown_player": F.col("_unknown_player"),
        "unknown_time_class": F.isnull("_known_control"),
        "bad_result": ~F.col("result_bucket").isin(*RESULT_BUCKETS),
        "bad_rating": F.isnull("player_rating") | ~is_valid_rating("player_rating"),
        "bad_rating_diff": ~is_rating_diff_consistent(),
        "bad_date": F.isnull("game_date") | (F.col("game_date") > F.lit(run_date)),
    }


def _build_reason_labels(rules: dict[str, Column]) -> list[Column]:
    return [F.when(condition, label) for label, condition in rules.items()]


def _add_unknown_key_flags(
    df: DataFrame, players: DataFrame, time_classes: DataFrame, games: DataFrame
) -> DataFrame:
    """Add the flags used by ``_build_rejection_rules``. ``games`` is the source table of ``df``."""
    flagged = flag_unknown_keys(df, players, "player_key", "_unknown_player", games)
    time_class_keys = time_classes.select(
        "time_class_key", F.lit(True).alias("_known_control")
    )
    return reference_table_join(
        flagged, time_class_keys.distinct(), "time_class_key", "left"
    )


def with_validation_outcome(
    games: DataFrame, players: DataFrame, time_classes: DataFrame, run_date: date
) -> DataFrame:
    """Add ``outcome``: the first failed rule, or ``accepted``. Does not detect duplicates."""
    outcome = F.coalesce(
        *_build_reason_labels(_build_rejection_rules(run_date)), F.lit(ACCEPTED)
    )
    flagged = _add_unknown_key_flags(games, players, time_classes, games)
    return flagged.select(*games.columns, outcome.alias("outcome"))


def with_rejection_reasons(
    games: DataFrame, players: DataFrame, time_classes: DataFrame, run_date: date
) -> DataFrame:
    """Deduplicate rows and add all rejection ``reasons``, comma-separated (empty if valid).

    Exact duplicates are harmless and collapse into one row. Conflicting rows with the same key are
    all rejected as ``repeated_key``, since there is no way to tell which is correct.
    """
    rules = {"repeated_key": F.col("_contested"), **_build_rejection_rules(run_date)}
    flagged = _add_unknown_key_flags(
        _deduplicate_games(games), players, time_classes, games
    )
    return flagged.select(
        *games.columns, F.concat_ws(",", *_build_reason_labels(rules)).alias("reasons")
    )


def _deduplicate_games(games: DataFrame) -> DataFrame:
    """Drop exact duplicates and set ``_contested`` on conflicting rows that share a key.

    Nearly all keys are unique, so duplicate keys are found first using only the key column. This
    limits the full-row comparison to rows with those keys.
    """

    def find_duplicate_keys(df: DataFrame) -> DataFrame:
        return df.groupBy("game_key").count().filter(F.col("count") > 1)

    duplicate_keys = materialize(find_duplicate_keys(games), "repeated_keys")
    unique_key_rows, duplicate_key_rows = (
        lookup_join(
            games,
            duplicate_keys.select("game_key"),
            "game_key",
            how,
            key_counts=duplicate_keys,
        )
        for how in ("left_anti", "left_semi")
    )
    deduplicated = materialize(duplicate_key_rows.distinct(), "repeated_games")
    conflicting_keys = find_duplicate_keys(deduplicated).select(
        "game_key", F.lit(True).alias("_contested")
    )
    flagged = lookup_join(deduplicated, conflicting_keys, "game_key", "left")
    return unique_key_rows.unionByName(flagged, allowMissingColumns=True)


def split_games(
    games: DataFrame,
    players: DataFrame,
    time_classes: DataFrame,
    run_date: date,
    folder: str,
) -> tuple[DataFrame, DataFrame]:
    """Write accepted and quarantined games in one pass, and return both DataFrames.

    Writes the ``verdict=accepted`` and ``verdict=quarantined`` partitions under a new ``folder``.
    """
    verdict = F.when(F.col("reasons") == "", ACCEPTED).otherwise("quarantined")
    with scratch_scope(games.sparkSession):
        validated = with_rejection_reasons(
            games, players, time_classes, run_date
        ).withColumn("verdict", verdict)
        validated.write.partitionBy("verdict").parquet(folder)
    written = games.sparkSession.read.schema(validated.schema).parquet(folder)
    is_accepted = F.col("verdict") == ACCEPTED
    return (
        written.filter(is_accepted).select(*games.columns),
        written.filter(~is_accepted).select(*games.columns, "reasons"),
    )
