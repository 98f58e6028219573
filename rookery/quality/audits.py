"""Informational data quality audits that do not block publishing."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rookery.functions.games import result_bucket
from rookery.functions.players import canonical_username
from rookery.ingest.reshape import SIDE_KEY
from rookery.operators.summaries import union_by_name
from rookery.sources.tables import Tables


def find_conflicting_sides(sides_df: DataFrame) -> DataFrame:
    """Return games whose white and black records conflict, listing the mismatched attributes.

    These games cause win and loss totals to differ. Null values do not count as conflicts.
    """

    def differs(white_column: str, black_column: str, normalise=F.col) -> Column:
        return normalise(f"white.{white_column}") != normalise(f"black.{black_column}")

    def is_asymmetric(
        player_column: str, opponent_column: str, normalise=F.col
    ) -> Column:
        return differs(player_column, opponent_column, normalise) | differs(
            opponent_column, player_column, normalise
        )

    def score_result(color: str) -> Column:
        bucket = result_bucket(F.col(f"{color}.player_result"))
        return (bucket == "win").cast("int") - (bucket == "loss").cast("int")

    conflict_rules = {
        "players": is_asymmetric("username", "opponent_username", canonical_username),
        "ratings": is_asymmetric("player_rating", "opponent_rating"),
        "result": score_result("white") != -score_result("black"),
        "end_time": differs("end_time", "end_time"),
        "time_control": differs("time_class", "time_class") | differs("rules", "rules"),
    }
    conflicts = F.concat_ws(
        ",", *(F.when(condition, label) for label, condition in conflict_rules.items())
    )
    white_df, black_df = (
        sides_df.filter(F.col("player_color") == c).alias(c) for c in ("white", "black")
    )
    games_df = white_df.join(black_df, "game_id").select(
        "game_id", conflicts.alias("disagreements")
    )
    return games_df.filter(F.col("disagreements") != "")


def find_stale_month_counts(players_df: DataFrame, activity_df: DataFrame) -> DataFrame:
    """Return players whose ``n_active_months``, and therefore engagement quartile, is stale."""
    month_counts_df = activity_df.groupBy("player_key").agg(
        F.count_distinct("activity_month").alias("months_in_fact")
    )
    return (
        players_df.select("player_key", "n_active_months")
        .join(month_counts_df, "player_key", "left")
        .fillna({"months_in_fact": 0})
        .filter(~F.col("n_active_months").eqNullSafe(F.col("months_in_fact")))
    )


def summarize_fetch_lateness(game_fetches_df: DataFrame) -> DataFrame:
    """Count total, refetched and corrected game sides by whole weeks from game end to last fetch.

    Shows how long a day's metrics can still change, and what lookback window fetches need.
    """
    tracked_fields = F.struct(
        "end_time", "player_rating", "opponent_rating", "player_result"
    )
    lag_days = F.datediff(F.max("fetched_at"), F.max_by("end_time", "fetched_at"))
    sides_df = game_fetches_df.groupBy(*SIDE_KEY).agg(
        F.floor(lag_days / 7).cast("int").alias("weeks_to_settle"),
        (F.min("fetched_at") != F.max("fetched_at")).alias("refetched"),
        (F.min(tracked_fields) != F.max(tracked_fields)).alias("corrected"),
    )
    return sides_df.groupBy("weeks_to_settle").agg(
        F.count("*").alias("sides"),
        F.count_if("refetched").alias("refetched"),
        F.count_if("corrected").alias("corrected"),
    )


def profile_columns(tables: Tables) -> DataFrame:
    """Compute each column's row count, null count, minimum and maximum in one scan per table."""

    def profile_column(column: str) -> Column:
        return F.struct(
            F.lit(column).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(F.isnull(column)).alias("null_count"),
            F.min(column).cast("string").alias("min_value"),
            F.max(column).cast("string").alias("max_value"),
        )

    return union_by_name(
        df.agg(F.array(*map(profile_column, df.columns)).alias("columns")).select(
            F.lit(name).alias("table_name"), F.inline("columns")
        )
        for name, df in tables.items()
    )
