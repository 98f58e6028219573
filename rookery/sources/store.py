"""A Parquet table store with atomic multi-table commits.

Spark writes every new table or daily partition to a new folder. A small versioned JSON manifest
then lists the folders that make up each table, and readers use the latest manifest. A job that
fails midway therefore changes nothing, and concurrent readers get snapshot isolation.

Superseded folders are left in place; ``TableStore.superseded`` lists them for a retention job.
"""

import json
from collections import Counter, defaultdict
from collections.abc import Callable, Collection, Iterable, Mapping
from copy import deepcopy
from dataclasses import asdict, dataclass
from datetime import date
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rookery.session import run_concurrently
from rookery.sources import files
from rookery.sources.tables import MissingTableError, Tables

# ``None`` identifies the partition for rows without a date.
Day = date | None

_PARTITION_COLUMN = "day_id"
_UNDATED_PARTITION = "undated"

# A daily partition with more folders than this is compacted to limit the number of small files.
MAX_FOLDERS_PER_DAY = 16

SMALL_WRITE_BYTES = 128 << 20


class TableLayout(NamedTuple):
    """Physical layout of a merge target: partitioned by day, with files sorted by a key.

    ``dated_by`` is a date or timestamp column, or a SQL expression that produces one.
    """

    dated_by: str
    sorted_by: str

    def day(self) -> Column:
        """Return a row's partition date, or null if the year is outside Python's date range."""
        day = F.expr(self.dated_by).cast("date")
        return F.when(F.year(day).between(1, 9999), day)


def parse_partition_days(folders: Iterable[str]) -> set[Day]:
    """Return the distinct partition dates of the given folders."""
    return set(map(_parse_partition_day, folders))


def _parse_partition_day(folder: str) -> Day:
    partition_value = folder.rpartition("=")[2]
    return (
        None
        if partition_value == _UNDATED_PARTITION
        else date.fromisoformat(partition_value)
    )


def _repartition_by_day(
    df: DataFrame, layout: TableLayout, salt_buckets: int = 4
) -> DataFrame:
    """Repartition by day so that each partition is written as a few well-sized, sorted files.

    Spark splits large partitions by compressed size, which hides skew from heavily duplicated rows,
    so each day is salted first. Small writes are dominated by the cost of opening files instead,
    so they are spread over all cores with one file per day.
    """
    keyed_df = df.withColumn(
        _PARTITION_COLUMN,
        F.coalesce(layout.day().cast("string"), F.lit(_UNDATED_PARTITION)),
    )
    if _estimate_input_bytes(df) <= SMALL_WRITE_BYTES:
        repartitioned_df = keyed_df.repartition(
            df.sparkSession.sparkContext.defaultParallelism, _PARTITION_COLUMN
        )
    else:
        salted_df = keyed_df.withColumn(
            "_lane", F.pmod(F.spark_partition_id(), salt_buckets)
        )
        repartitioned_df = salted_df.hint("rebalance", _PARTITION_COLUMN, "_lane").drop(
            "_lane"
        )
    return repartitioned_df.sortWithinPartitions(_PARTITION_COLUMN, layout.sorted_by)


def _estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total size of a DataFrame's inputs. Spark treats unknown sizes as very large."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )


@dataclass
class StoredTable:
    """A table's manifest entry: its schema, ``TableLayout`` fields (if any) and folders."""

    schema: dict
    layout: list[str] | None
    folders: list[str]


class TableStore:
    """A group of tables under ``root`` as of its last commit, plus this instance's pending writes.

    Groups under the same root are committed independently but can share files. Each group supports
    one writer at a time and any number of readers. Tables prefixed with an underscore hold internal
    job state: they are committed with the others but not exposed to readers.
    """

    def __init__(self, spark: SparkSession, root: str, group: str = "tables"):
        self.spark = spark
        self.root = files.qualify_path(spark, root)
        self._commits = f"{self.root}/commits/{group}"
        latest_manifest = files.find_last_glob_match(spark, f"{self._commits}/*.json")
        commit = (
            json.loads(files.read_text(spark, latest_manifest))
            if latest_manifest
            else {}
        )
        self.version: int = commit.get("version", 0)
        self.batch_id: int | None = commit.get("batch_id")
        # Legacy commits have a month column instead of a layout; their tables load as unpartitioned.
        self.tables = {
            name: StoredTable(table["schema"], table.get("layout"), table["folders"])
            for name, table in commit.get("tables", {}).items()
        }

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def names(self) -> list[str]:
        """Return the names of the public tables."""
        return [name for name in self.tables if not name.startswith("_")]

    def schema(self, name: str) -> StructType:
        """Return the schema that a table was written with."""
        return StructType.fromJson(self._table(name).schema)

    def folders(self, name: str) -> list[str]:
        """Return a table's folders, oldest first."""
        return list(self._table(name).folders)

    def is_by_day(self, name: str) -> bool:
        """Return whether a table is partitioned by day, i.e. has a ``layout``."""
        return self._table(name).layout is not None

    def layout(self, name: str) -> TableLayout:
        """Return a table's layout. Raise ``ValueError`` if it is not partitioned by day."""
        if not self.is_by_day(name):
            raise ValueError(
                f"table {name} is not stored by day; write it anew with a layout"
            )
        return TableLayout(*self._table(name).layout)

    def read(self, name: str) -> DataFrame:
        """Read a full table. The DataFrame is a snapshot, unaffected by later writes or commits."""
        return self.read_folders(name, self.folders(name))

    def read_all(self, names: Iterable[str] | None = None) -> dict[str, DataFrame]:
        """Read the named tables, or all public tables by default."""
        return {
            name: self.read(name) for name in (self.names() if names is None else names)
        }

    def read_days(self, name: str, days: Collection[Day]) -> DataFrame:
        """Read the partitions for ``days``. Other partitions are pruned without being listed."""
        self.layout(name)
        return self.read_folders(
            name, (f for f in self.folders(name) if _parse_partition_day(f) in days)
        )

    def read_folders(self, name: str, folders: Iterable[str]) -> DataFrame:
        """Read the given folders using the table's schema."""
        paths = [f"{self.root}/{folder}" for folder in folders]
        return self.spark.read.schema(self.schema(name)).parquet(*paths)

    def location(self, name: str) -> str:
        """Return a single path or glob pattern that matches exactly the table's current folders.

        Folders that differ only in their last two characters (days of a month) share a glob prefix.
        """
        folders = self.folders(name)
        if len(folders) == 1:
            return f"{self.root}/{folders[0]}"
        suffix_groups = defaultdict(lambda: defaultdict(list))
        for folder in folders:
            parent, _, child = folder.rpartition("/")
            suffix_groups[parent][child[:-2]].append(child[-2:])

        def brace_glob(alternatives: Iterable[str]) -> str:
            return f"{{{','.join(alternatives)}}}"

        return f"{self.root}/" + brace_glob(
            f"{parent}/{brace_glob(prefix + brace_glob(suffixes) for prefix, suffixes in by_prefix.items())}"
            for parent, by_prefix in suffix_groups.items()
        )

    def write(
        self, name: str, df: DataFrame, layout: TableLayout | None = None
    ) -> DataFrame:
        """Overwrite a table and return a DataFrame over the written files.

        Pass a ``layout`` for merge targets. A merge then rewrites only the affected partitions and
        can skip data using Parquet statistics on the sort key.
        """
        folders = self._write_folders(name, df, layout)
        self.tables[name] = StoredTable(
            df.schema.jsonValue(), layout and list(layout), folders
        )
        return self.read(name)

    def write_all(
        self, tables: Tables, layouts: Mapping[str, TableLayout] | None = None
    ) -> dict[str, DataFrame]:
        """Overwrite several tables concurrently and return DataFrames over the written files."""

        def write(name: str) -> DataFrame:
            return self.write(name, tables[name], (layouts or {}).get(name))

        return dict(
            zip(tables, run_concurrently(self.spark, write, tables), strict=True)
        )

    def share(self, name: str, source: "TableStore", source_name: str) -> DataFrame:
        """Shallow-clone a table from another group under the same root and return it.

        No data is copied. Data files are immutable, so the two tables can evolve independently.
        """
        if source.root != self.root:
            raise ValueError(f"{self.root} cannot share the files of {source.root}")
        self.tables[name] = deepcopy(source._table(source_name))
        return self.read(name)

    def forget(self, name: str) -> None:
        """Drop a table from the next commit if it exists, without deleting its files."""
        self.tables.pop(name, None)

    def stage(self, name: str, df: DataFrame) -> list[str]:
        """Write rows in a table's layout without adding them to it; return the staged folders."""
        projected_df = df.select(*self.schema(name).names)
        layout = self.layout(name) if self.is_by_day(name) else None
        return self._write_folders(name, projected_df, layout)

    def add_folders(self, name: str, folders: Iterable[str]) -> None:
        """Add staged folders to a table."""
        self._table(name).folders.extend(folders)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append rows to a table without rewriting existing data, and return the written rows."""
        folders = self.stage(name, df)
        self.add_folders(name, folders)
        return self.read_folders(name, folders)

    def rewrite_folders(
        self,
        name: str,
        stale_folders: Collection[str],
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Replace ``stale_folders`` with the result of applying ``transform`` to their rows."""
        new_folders = self.stage(
            name, transform(self.read_folders(name, stale_folders))
        )
        replaced = set(stale_folders)
        self._table(name).folders = [
            f for f in self.folders(name) if f not in replaced
        ] + new_folders

    def rewrite_days(
        self,
        name: str,
        days: Iterable[Day],
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite the partitions for ``days``, plus any fragmented ones, using ``transform``."""
        self.layout(name)
        folder_counts = Counter(map(_parse_partition_day, self.folders(name)))
        target_days = {
            *days,
            *(day for day in folder_counts if folder_counts[day] > MAX_FOLDERS_PER_DAY),
        }
        if stale_folders := [
            folder
            for folder in self.folders(name)
            if _parse_partition_day(folder) in target_days
        ]:
            self.rewrite_folders(name, stale_folders, transform)

    def commit(self, batch_id: int | None = None) -> None:
        """Atomically make all pending writes visible to readers.

        A streaming job passes its ``batch_id`` so that, after a restart, it can detect micro-batches
        that have already been committed.
        """
        commit = {
            "version": self.version + 1,
            "batch_id": self.batch_id if batch_id is None else batch_id,
            "tables": {name: asdict(table) for name, table in self.tables.items()},
        }
        path = f"{self._commits}/{commit['version']:012d}.json"
        files.create_text(self.spark, path, json.dumps(commit))
        self.version, self.batch_id = commit["version"], commit["batch_id"]

    def superseded(self) -> list[str]:
        """Return the data folders that are no longer referenced by any table in any group.

        They can be expired once no job is writing and no reader is using an older commit.
        """
        groups = [
            TableStore(self.spark, self.root, path.rpartition("/")[2])
            for path in files.glob_paths(self.spark, f"{self.root}/commits/*")
        ]
        tables = [table for group in (self, *groups) for table in group.tables.values()]
        referenced_paths = {
            f"{self.root}/{folder}" for table in tables for folder in table.folders
        }
        referenced_parents = {path.rpartition("/")[0] for path in referenced_paths}
        candidates = []
        for data_path in files.glob_paths(self.spark, f"{self.root}/data/*/*"):
            if data_path in referenced_parents:
                candidates += files.glob_paths(self.spark, f"{data_path}/*=*")
            else:
                candidates.append(data_path)
        return [path for path in candidates if path not in referenced_paths]

    def _table(self, name: str) -> StoredTable:
        if name not in self:
            raise MissingTableError(f"table {name} is missing from {self.root}")
        return self.tables[name]

    def _write_folders(
        self, name: str, df: DataFrame, layout: TableLayout | None
    ) -> list[str]:
        path = f"{self.root}/data/{name}/{uuid4().hex}"
        if layout is None:
            df.write.parquet(path)
            written_paths = [path]
        else:
            _repartition_by_day(df, layout).write.partitionBy(
                _PARTITION_COLUMN
            ).parquet(path)
            written_paths = files.glob_paths(
                self.spark, f"{path}/{_PARTITION_COLUMN}=*"
            )
            # An empty DataFrame writes no partitions, but the catalog needs a folder to point at.
            undated_path = f"{path}/{_PARTITION_COLUMN}={_UNDATED_PARTITION}"
            written_paths = written_paths or [
                files.create_folder(self.spark, undated_path)
            ]
        return [folder.removeprefix(f"{self.root}/") for folder in written_paths]
