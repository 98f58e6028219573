"""Track player attributes as a type 2 slowly changing dimension (SCD)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rookery.functions.dates import time_slot
from rookery.sources.scratch import materialize

TRACKED_ATTRIBUTES = ("title", "status", "league")


def build_profile_history(
    player_fetches: DataFrame,
    tracked_cols: Sequence[str] = TRACKED_ATTRIBUTES,
    slot_minutes: int = 60,
) -> DataFrame:
    """Return one row per player and run of consecutive fetches with the same tracked attributes.

    Changes are first detected within short time slots. Only a slot's first and last versions can
    extend into other slots, so only those go through the per-player window. This avoids skew: the
    fetches of a continuously polled account are not all processed by a single task.
    """
    fetches = player_fetches.select(
        F.col("player_id").alias("player_key"),
        F.struct(*tracked_cols).alias("state"),
        F.col("fetched_at").alias("valid_from"),
        time_slot(F.col("fetched_at"), slot_minutes).alias("slot"),
    )
    slot_window = Window.partitionBy("player_key", "slot").orderBy("valid_from")
    versions = (
        fetches.distinct()
        .withColumn("changed", _state_changed(slot_window))
        .filter("changed")
        .select(
            "player_key",
            "state",
            "valid_from",
            F.lead("valid_from").over(slot_window).alias("valid_to"),
            (F.row_number().over(slot_window) == 1).alias("opens_slot"),
        )
    )
    versions = materialize(versions, "profile_versions")
    is_boundary = F.col("opens_slot") | F.isnull("valid_to")
    interior_versions = versions.filter(~is_boundary).drop("opens_slot")
    return interior_versions.unionByName(
        _stitch_slot_versions(versions.filter(is_boundary))
    ).select(
        "player_key",
        "state.*",
        "valid_from",
        "valid_to",
        F.isnull("valid_to").alias("is_current"),
    )


def _state_changed(order: WindowSpec) -> Column:
    return ~F.col("state").eqNullSafe(F.lag("state").over(order))


def _stitch_slot_versions(boundary_versions: DataFrame) -> DataFrame:
    """Close each slot's last version at the next slot's first, or merge the two if unchanged."""
    by_player = Window.partitionBy("player_key").orderBy("valid_from")
    return (
        boundary_versions.withColumns(
            {
                "changed": ~F.col("opens_slot") | _state_changed(by_player),
                "valid_to": F.coalesce(
                    "valid_to", F.lead("valid_from").over(by_player)
                ),
            }
        )
        .withColumn(
            "since",
            F.max(F.when(F.col("changed"), F.col("valid_from"))).over(by_player),
        )
        .groupBy("player_key", "state", "since")
        .agg(F.max_by("valid_to", "valid_from").alias("valid_to"))
        .withColumnRenamed("since", "valid_from")
    )
