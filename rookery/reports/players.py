"""Common player reports. Each takes a SparkSession and a folder of warehouse tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery.functions.dates import completed_months, days_since, month_start
from rookery.functions.players import TOP_TITLES, title_tier
from rookery.functions.ratios import share_where, rounded_mean
from rookery.marts.cohorts import MAX_OFFSET, compute_member_milestones
from rookery.marts.queries import dim_players, fct_games, fct_player_monthly_activity
from rookery.operators.joins import lookup_join
from rookery.operators.ranking import with_ntile
from rookery.run_dates import WAREHOUSE_RUN_DATE


def top_titled_players(spark: SparkSession, folder: str) -> DataFrame:
    """Return players with a title in ``TOP_TITLES``."""
    titled_players = dim_players(spark, folder).filter(F.col("title").isin(*TOP_TITLES))
    return titled_players.select("player_key", "username", "title", "country_code")


def incomplete_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return profiles to refetch because a field required for segmentation is null."""
    is_incomplete = (
        F.isnull("username") | F.isnull("joined_date") | F.isnull("last_online_date")
    )
    players = dim_players(spark, folder).filter(is_incomplete)
    return players.select("player_key", "username", "joined_date", "last_online_date")


def display_names(spark: SparkSession, folder: str) -> DataFrame:
    """Return each player's display name: their name, falling back to username, then player key."""
    display_name = F.coalesce(
        F.nullif(F.trim("name"), F.lit("")),
        "username",
        F.col("player_key").cast("string"),
    )
    return dim_players(spark, folder).select(
        "player_key", display_name.alias("display_name")
    )


def players_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Count total and titled players per country."""
    by_country = dim_players(spark, folder).groupBy("country_code")
    return by_country.agg(
        F.count("*").alias("players"), F.count("title").alias("titled_players")
    )


def titles_by_tier(spark: SparkSession, folder: str) -> DataFrame:
    """Count players by title tier and raw title value to help find misspelled titles."""
    tier = title_tier(F.col("title")).alias("title_tier")
    return (
        dim_players(spark, folder)
        .groupBy(tier, "title")
        .agg(F.count("*").alias("players"))
    )


def league_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the share of streamers and mean follower count per league."""
    by_league = dim_players(spark, folder).groupBy("league")
    return by_league.agg(
        share_where(F.col("is_streamer")).alias("streamer_share"),
        rounded_mean("followers").alias("avg_followers"),
    )


def signups_per_month(spark: SparkSession, folder: str) -> DataFrame:
    """Count signups per month, including inactive players."""
    month = month_start("joined_date").alias("signup_month")
    return dim_players(spark, folder).groupBy(month).agg(F.count("*").alias("players"))


def account_lifetimes(spark: SparkSession, folder: str) -> DataFrame:
    """Count players by completed months between their join date and last online date."""
    months = completed_months(F.col("joined_date"), F.col("last_online_date"))
    by_lifetime = dim_players(spark, folder).groupBy(months.alias("lifetime_months"))
    return by_lifetime.agg(F.count("*").alias("players"))


def players_by_followers(spark: SparkSession, folder: str) -> DataFrame:
    """Return all players sorted by follower count, descending."""
    players = dim_players(spark, folder).select("player_key", "username", "followers")
    return players.orderBy(F.desc_nulls_last("followers"), "player_key")


def most_followed_players(
    spark: SparkSession, folder: str, top_n: int = 100
) -> DataFrame:
    """Return the ``top_n`` players by follower count."""
    return players_by_followers(spark, folder).limit(top_n)


def follower_deciles(spark: SparkSession, folder: str) -> DataFrame:
    """Assign players with a non-null follower count to deciles; 10 is the most followed."""
    players = dim_players(spark, folder).select("player_key", "followers").dropna()
    return with_ntile(players, "follower_decile", 10, ["followers", "player_key"])


def players_without_games(spark: SparkSession, folder: str) -> DataFrame:
    """Return players with no rows in the game fact table."""
    players_with_games = fct_games(spark, folder).select("player_key").distinct()
    unmatched_players = dim_players(spark, folder).join(
        players_with_games, "player_key", "left_anti"
    )
    return unmatched_players.select("player_key", "username", "joined_date")


def days_since_last_game(
    spark: SparkSession, folder: str, run_date: date = WAREHOUSE_RUN_DATE
) -> DataFrame:
    """Return the days since each player's last game (not last login), as of ``run_date``."""
    games_to_date = fct_games(spark, folder).filter(
        F.col("game_date") <= F.lit(run_date)
    )
    inactive_days = days_since(F.max("game_date"), run_date).alias(
        "days_since_last_game"
    )
    return (
        games_to_date.dropna(subset="player_key")
        .groupBy("player_key")
        .agg(inactive_days)
    )


def monthly_active_players(spark: SparkSession, folder: str) -> DataFrame:
    """Return the exact distinct count of active players per month."""
    by_month = fct_player_monthly_activity(spark, folder).groupBy("activity_month")
    return by_month.agg(F.count_distinct("player_key").alias("active_players"))


def first_year_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first-year activity rows that feed the retention mart."""
    in_retention_window = F.col("months_since_join").between(
        0, MAX_OFFSET
    ) & F.isnotnull("cohort_month")
    return fct_player_monthly_activity(spark, folder).filter(in_retention_window)


def funnel_members(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cohort members counted in the growth funnel, with their milestone flags."""
    return compute_member_milestones(fct_player_monthly_activity(spark, folder)).fillna(
        False
    )


def activity_in_several_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Return activity rows for players who belong to multiple cohorts and are counted in each."""
    activity = fct_player_monthly_activity(spark, folder)
    cohort_counts = activity.groupBy("player_key").agg(
        F.count_distinct("cohort_month").alias("cohorts")
    )
    return lookup_join(
        activity, cohort_counts.filter(F.col("cohorts") > 1), "player_key"
    )
