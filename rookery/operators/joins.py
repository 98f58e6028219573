"""Skew-aware joins between fact and dimension tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rookery.sources.scratch import materialize

# Keys with more than ROWS_PER_SALT rows are salted. MAX_SALTS caps the salts per key and is set
# higher than any shuffle partition count.
ROWS_PER_SALT = 10_000
MAX_SALTS = 100_000

# Maximum size of the broadcast list of hot keys. A key beyond this limit holds less than
# 1 / MAX_HOT_KEYS of the rows and is joined without salting.
MAX_HOT_KEYS = 10_000

MAX_REFERENCE_TABLE_BYTES = 4 * 1024 * 1024


def _estimate_size_bytes(df: DataFrame) -> int:
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the session's broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return _estimate_size_bytes(df) <= threshold


def reference_table_join(
    fact_df: DataFrame, reference_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join a reference table that does not grow with the data, such as time controls or dates.

    Its key cardinality is too low for a shuffle join, so it is broadcast after a size check. Falls
    back to ``lookup_join`` if the table exceeds the size limit.
    """
    if _estimate_size_bytes(reference_df) <= MAX_REFERENCE_TABLE_BYTES:
        return fact_df.join(F.broadcast(reference_df), key, how)
    return lookup_join(fact_df, reference_df, key, how)


def lookup_join(
    fact_df: DataFrame,
    dim_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Join facts to a dimension while avoiding skew from hot keys.

    Equivalent to ``fact_df.join(dim_df, on, how)``. A small dimension is broadcast, so the facts
    are not shuffled. A large one uses ``salted_join``.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(dim_df):
        return fact_df.join(dim_df, keys, how)
    return salted_join(fact_df, dim_df, keys, how, key_counts)


def flag_unknown_keys(
    fact_df: DataFrame,
    dim_df: DataFrame,
    key: str,
    flag_column: str,
    key_source_df: DataFrame | None = None,
) -> DataFrame:
    """Add a boolean ``flag_column`` marking rows whose key is null or missing from the dimension.

    Duplicate dimension keys do not duplicate fact rows. If the dimension is too large to broadcast,
    the missing keys are computed from the key column alone. They are usually few, so the facts
    still need no shuffle. ``key_source_df`` is an optional table with the same keys that is cheaper
    to read than ``fact_df``.
    """
    dim_keys_df = dim_df.select(key, F.lit(True).alias("_listed"))
    if fits_broadcast(dim_keys_df):
        joined_df = fact_df.join(dim_keys_df.distinct(), key, "left")
        is_unknown = F.isnull("_listed")
    else:
        counts_df = (
            (fact_df if key_source_df is None else key_source_df).groupBy(key).count()
        )
        missing_df = materialize(
            counts_df.join(dim_keys_df, key, "left_anti").select(key), "missing_keys"
        )
        joined_df = lookup_join(
            fact_df,
            missing_df.withColumn("_listed", F.lit(True)),
            key,
            "left",
            counts_df,
        )
        is_unknown = F.isnotnull("_listed") | F.isnull(key)
    return joined_df.select(*fact_df.columns, is_unknown.alias(flag_column))


def salted_join(
    fact_df: DataFrame,
    dim_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    key_counts: DataFrame | None = None,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Run an inner, left, left semi or left anti join, salting each hot key by its row count.

    Dimension rows are replicated only for hot keys. Detecting those takes one pre-aggregated pass
    over the key columns; pass ``key_counts`` (one row per key, with its ``count``) if approximate
    counts are cheaper to get elsewhere.

    The salt is a hash of the row's content and input partition ID. Exact duplicates are therefore
    distributed too, and a task retried after an executor loss assigns the same salts.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would show the repeated dimension rows")
    counts_df = fact_df.groupBy(*keys).count() if key_counts is None else key_counts
    required_salts = F.least(F.ceil(F.col("count") / rows_per_salt), F.lit(MAX_SALTS))
    hot_keys_df = (
        counts_df.filter(F.col("count") > rows_per_salt)
        .orderBy(F.desc("count"), *keys)
        .limit(MAX_HOT_KEYS)
        .select(
            *(F.col(key).alias(f"_hot_{key}") for key in keys),
            required_salts.alias("_salts"),
        )
    )
    is_hot = [F.col(key).eqNullSafe(F.col(f"_hot_{key}")) for key in keys]
    num_salts = F.coalesce("_salts", F.lit(1))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined_df = df.join(F.broadcast(hot_keys_df), is_hot, "left")
        return joined_df.select(*df.columns, salt.alias("_salt"))

    salted_fact_df = with_salt(
        fact_df, F.pmod(F.xxhash64(F.spark_partition_id(), *fact_df.columns), num_salts)
    )
    replicated_dim_df = with_salt(
        dim_df, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_fact_df.join(replicated_dim_df, [*keys, "_salt"], how).drop("_salt")
