"""Find the players that an interrupted pull has yet to fetch."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rookery.functions.players import canonical_username
from rookery.ingest.documents import filter_valid_documents
from rookery.operators.latest import first_per_key


def pull_backlog(
    title_lists: DataFrame, profiles: DataFrame, archives: DataFrame
) -> DataFrame:
    """Return the titled players who are missing a valid profile or a valid archive of their own.

    ``profiles`` and ``archives`` are parsed documents. The title comes from the latest list that
    includes the player. Every input is deduplicated by username before the joins.
    """

    def flag_fetched_usernames(parsed_df: DataFrame, flag_col: str) -> DataFrame:
        usernames = filter_valid_documents(parsed_df).select(
            canonical_username("doc.username").alias("username")
        )
        return usernames.distinct().withColumn(flag_col, F.lit(True))

    normalized_df = title_lists.withColumn("username", canonical_username("username"))
    titled_players = first_per_key(
        normalized_df.dropna(subset="username"),
        ["username"],
        [F.desc("fetched_at"), F.asc("title")],
    )
    return (
        titled_players.select("username", "title")
        .join(flag_fetched_usernames(profiles, "has_profile"), "username", "left")
        .join(flag_fetched_usernames(archives, "has_archive"), "username", "left")
        .fillna(False)
        .filter(~(F.col("has_profile") & F.col("has_archive")))
    )
