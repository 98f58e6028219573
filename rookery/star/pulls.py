"""Merge all tables of a pull into the star schema.

Pulls are mostly incremental: existing players usually have games and months in a pull, but no
profile. Usernames and cohorts are therefore also resolved against the existing player dimension.
"""

from operator import call

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rookery import schemas
from rookery.functions.players import canonical_username
from rookery.operators.latest import latest_per_key
from rookery.operators.summaries import union_by_name
from rookery.session import run_concurrently
from rookery.sources.scratch import materialize, scratch_scope
from rookery.sources.store import TableStore
from rookery.sources.tables import Tables
from rookery.star import dimensions, facts, incremental
from rookery.star.versions import resolve_username_owners

# Former usernames are tracked because a later pull can still contain games played under them.
FORMER_USERNAMES_TABLE = "_former_usernames"

_ACTIVITY = "fact_player_monthly_activity"


def merge_pull(store: TableStore, processed: Tables) -> None:
    """Merge a pull's processed tables into all five star-schema tables, without committing.

    For players with an incoming profile or a new month, ``n_active_months`` is recomputed from the
    merged activity table.
    """
    existing_players = store.read("dim_players")

    def merge_games() -> None:
        merge_result = incremental.merge_games(
            store, processed["processed_games"], username_owners
        )
        incremental.extend_calendar(store, merge_result.incoming)

    def merge_players() -> None:
        profiles = materialize(
            dimensions.profiles(processed["processed_players"]), "profiles"
        )
        matched = existing_players.join(
            username_owners, "player_key", "left_semi"
        ).select(*profiles.columns)
        without_profile = materialize(
            matched.join(profiles, "player_key", "left_anti"), "players"
        )
        cohorts = profiles.union(without_profile).select(
            "player_key", F.col("joined_month").alias("cohort_month")
        )
        months = facts.build_player_months(
            processed["processed_months"], username_owners
        )
        new_activity = incremental.merge_activity(
            store, facts.with_cohorts(months, cohorts)
        )

        changed = profiles.union(
            without_profile.join(new_activity, "player_key", "left_semi")
        )
        activity = store.read(_ACTIVITY).join(changed, "player_key", "left_semi")
        months = activity.select("player_key", "activity_month").dropna().distinct()
        incremental.merge_players(store, dimensions.with_active_months(changed, months))

    def update_former_usernames() -> None:
        _record_former_usernames(
            store, existing_players, processed["processed_players"]
        )

    with scratch_scope(store.spark):
        username_owners = materialize(_resolve_player_keys(store, processed), "owners")
        run_concurrently(
            store.spark, call, [merge_games, merge_players, update_former_usernames]
        )


def _select_username_keys(players: DataFrame) -> DataFrame:
    return players.select(
        canonical_username("username").alias("username"), "player_key"
    )


def _resolve_player_keys(store: TableStore, processed: Tables) -> DataFrame:
    """Map each ``username`` in a pull to its ``player_key``, omitting unmatched usernames.

    Incoming profiles take precedence, then ``dim_players``, then the most recent former owner.
    """
    username = canonical_username("username").alias("username")
    usernames = union_by_name(
        processed[table].select(username) for table in schemas.PROCESSED_SCHEMAS
    )
    usernames = materialize(usernames.distinct(), "usernames")
    incoming_owners = resolve_username_owners(processed["processed_players"])
    owner_lookups = [
        incoming_owners.withColumn("since", F.lit(store.version + 2)),
        _select_username_keys(store.read("dim_players")).withColumn(
            "since", F.lit(store.version + 1)
        ),
        *(
            [store.read(FORMER_USERNAMES_TABLE)]
            if FORMER_USERNAMES_TABLE in store
            else []
        ),
    ]
    candidates = union_by_name(owner_lookups).join(usernames, "username", "left_semi")
    return latest_per_key(candidates, ["username"], ["since", "player_key"]).drop(
        "since"
    )


def _record_former_usernames(
    store: TableStore, existing_players: DataFrame, fetches: DataFrame
) -> None:
    """Record usernames that incoming players no longer use, tagged with the store version."""
    current = _select_username_keys(dimensions.profiles(fetches))
    previous = _select_username_keys(
        existing_players.join(current.select("player_key"), "player_key", "left_semi")
    )
    former_usernames = (
        previous.unionByName(resolve_username_owners(fetches))
        .dropna()
        .subtract(current)
    )
    versioned = former_usernames.withColumn("since", F.lit(store.version))
    (store.append if FORMER_USERNAMES_TABLE in store else store.write)(
        FORMER_USERNAMES_TABLE, versioned
    )
