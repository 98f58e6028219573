"""Key-based merge operators that minimise how much of the target table is read and rewritten.

Incoming rows are first matched against the stored keys. The matching keys are usually few enough
to broadcast, so the stored rows themselves are not shuffled for the comparison.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rookery.operators.joins import lookup_join
from rookery.sources.scratch import materialize
from rookery.sources.store import TableLayout, TableStore

FOLDERS_PER_TIER = 8
KEY_STRETCHES = 16


class MergeResult(NamedTuple):
    """The result of a merge. The merged table is the union of ``kept`` and ``incoming``.

    ``replaced`` holds the distinct keys and ``day`` of the rows that were replaced.
    """

    kept: DataFrame
    incoming: DataFrame
    replaced: DataFrame

    def rows(self) -> DataFrame:
        return self.kept.unionByName(self.incoming)


def preview_merge(
    target_df: DataFrame, incoming: DataFrame, keys: Sequence[str], dated_by: str
) -> MergeResult:
    """Compute the result of ``upsert`` without writing to the target table."""
    incoming = materialize(incoming, "incoming")
    replaced_df = _find_matching_keys(
        target_df, incoming, keys, F.col(dated_by).cast("date")
    )
    return MergeResult(
        _exclude_keys(target_df.select(*incoming.columns), replaced_df, keys),
        incoming,
        replaced_df,
    )


def upsert(
    store: TableStore, name: str, incoming: DataFrame, keys: Sequence[str]
) -> MergeResult:
    """Upsert rows into a table partitioned by day, replacing all stored rows with a matching key.

    Like all store changes, the upsert is pending until the next commit.
    """
    folders = store.stage(name, incoming)
    staged_df = store.read_folders(name, folders)
    replaced_df = delete_keys(store, name, staged_df, keys)
    retained_df = store.read(name)
    store.add_folders(name, folders)
    return MergeResult(retained_df, staged_df, replaced_df)


def delete_keys(
    store: TableStore, name: str, deletes_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Delete rows matching the keys in ``deletes_df`` and return the matched keys and days.

    The table must be partitioned by day; only partitions with a matching key are rewritten.
    ``deletes_df`` is read twice, so pass a materialised table.
    """
    matched_keys_df = _find_matching_keys(
        store.read(name), deletes_df, keys, store.layout(name).day()
    )
    affected_days = {
        day for (day,) in matched_keys_df.select("day").distinct().collect()
    }
    store.rewrite_days(
        name, affected_days, lambda df: _exclude_keys(df, matched_keys_df, keys)
    )
    return matched_keys_df


def upsert_with_reduce(
    store: TableStore,
    name: str,
    updates_df: DataFrame,
    keys: Sequence[str],
    dated_by: str,
    fold: Callable[[DataFrame], DataFrame],
) -> MergeResult:
    """Merge updates into a table with one row per key, creating the table if it does not exist.

    ``fold`` reduces any mix of updates and stored rows to one row per key. Stored rows are passed
    to it only if their key has an update.
    """
    if name not in store:
        layout = TableLayout(dated_by, keys[0])
        written_df = store.write(name, fold(updates_df), layout)
        empty_df = store.read_folders(name, [])
        return MergeResult(
            empty_df, written_df, empty_df.select(*keys, layout.day().alias("day"))
        )
    reduced_df = materialize(fold(updates_df), "updates")
    existing_df = _filter_by_incoming_keys(store.read(name), reduced_df, keys)
    return upsert(store, name, fold(existing_df.unionByName(reduced_df)), keys)


def append_with_compaction(
    store: TableStore,
    name: str,
    updates_df: DataFrame,
    fold: Callable[[DataFrame], DataFrame],
    previous_append_count: int,
) -> None:
    """Append updates to a merge-on-read table whose readers apply the associative ``fold``.

    Compaction is tiered: every eighth append compacts the last eight folders into one, every 64th
    compacts the last eight of those, and so on. Each row is rewritten a logarithmic number of
    times, and the folder count stays low.
    """
    (store.append if name in store else store.write)(name, fold(updates_df))
    append_count = previous_append_count + 1
    while append_count % FOLDERS_PER_TIER == 0:
        store.rewrite_folders(name, store.folders(name)[-FOLDERS_PER_TIER:], fold)
        append_count //= FOLDERS_PER_TIER


def add_totals(
    store: TableStore, name: str, totals_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add counts and sums by key to a small aggregate table and return the updated totals."""
    if name in store:
        sums = [
            F.sum(column).alias(column)
            for column in totals_df.columns
            if column not in keys
        ]
        totals_df = totals_df.unionByName(store.read(name)).groupBy(*keys).agg(*sums)
    return store.write(name, totals_df)


def _filter_by_incoming_keys(
    target_df: DataFrame, incoming: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the target rows whose key appears in ``incoming``.

    Range predicates covering the incoming values of the first key column are pushed down to the
    scan. When keys increase over time, as game keys do, Parquet statistics then skip nearly all
    historical data, including the gap between a late-arriving row and the rest of the batch.
    """
    key = F.col(keys[0])
    min_key, max_key = incoming.agg(F.min(key), F.max(key)).first()
    key_ranges = [(min_key, max_key)]
    if isinstance(min_key, int) and max_key - min_key > KEY_STRETCHES:
        bucket = F.width_bucket(key, F.lit(min_key), F.lit(max_key), KEY_STRETCHES)
        bucket_bounds_df = incoming.groupBy(bucket).agg(F.min(key), F.max(key))
        key_ranges = [bounds for _, *bounds in bucket_bounds_df.collect()]
    in_range_df = target_df.filter(
        reduce(or_, (key.between(*bounds) for bounds in key_ranges))
    )
    return in_range_df.join(incoming.select(*keys), list(keys), "left_semi")


def _find_matching_keys(
    target_df: DataFrame, incoming: DataFrame, keys: Sequence[str], day: Column
) -> DataFrame:
    # Deduplicate before the join so that heavily repeated keys do not cause skew.
    dated_keys_df = target_df.select(*keys, day.alias("day")).distinct()
    return materialize(
        _filter_by_incoming_keys(dated_keys_df, incoming, keys), "found_keys"
    )


def _exclude_keys(
    df: DataFrame, matched_keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    return lookup_join(df, matched_keys_df.select(*keys), keys, "left_anti")
