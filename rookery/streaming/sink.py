"""Exactly-once micro-batch writes to stored tables."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rookery.sources.scratch import scratch_scope
from rookery.sources.store import TableStore
from rookery.sources.tables import stream_table

ApplyBatch = Callable[[TableStore, DataFrame, int], None]


@dataclass(frozen=True)
class StreamSink:
    """Sink that stores one stream's checkpoint, tables and append-only logs under ``root``.

    With an ``interval`` such as ``"5 minutes"``, the stream runs until stopped. Without one, it
    processes the available files and exits, which suits a scheduled job. ``max_batch_bytes``
    limits the input size of each micro-batch, so that a backlog is committed incrementally.
    """

    spark: SparkSession
    root: str
    interval: str | None = None
    max_batch_bytes: int | None = None

    def source(self, folder: str, name: str) -> DataFrame:
        """Read a table in ``folder`` as a stream, applying this sink's batch size limit."""
        options = (
            {"maxBytesPerTrigger": str(self.max_batch_bytes)}
            if self.max_batch_bytes
            else {}
        )
        return stream_table(self.spark, folder, name, **options)

    def start(self, stream_df: DataFrame, apply_batch: ApplyBatch) -> StreamingQuery:
        """Start or resume the stream. ``apply_batch`` writes to the store, which is then committed.

        Spark replays a batch if the query stopped before checkpointing it. Each commit records
        the batch ID, so a batch that was already committed to the tables is not applied again.
        """

        def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
            store = self.store()
            if store.batch_id is None or batch_id > store.batch_id:
                with scratch_scope(self.spark):
                    apply_batch(store, batch_df, batch_id)
                store.commit(batch_id)
            elif batch_id == store.batch_id:
                # Stateful operators save their state only when their output is consumed.
                batch_df.write.format("noop").mode("append").save()
            else:
                raise RuntimeError(
                    f"the checkpoint in {self.root} is older than its tables"
                )

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream_df.writeStream.foreachBatch(commit_batch)
        return writer.trigger(**trigger).start(
            checkpointLocation=f"{self.root}/checkpoint"
        )

    def store(self) -> TableStore:
        """Return the stream's table store as of the last committed batch."""
        return TableStore(self.spark, self.root)

    def append_to_log(self, name: str, df: DataFrame, batch_id: int) -> DataFrame:
        """Append a batch to a log and return its rows. A replay overwrites its own partition."""
        path = f"{self.root}/logs/{name}/batch_id={batch_id}"
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def log(self, name: str) -> DataFrame:
        """Read a log's committed batches, including the ``batch_id`` partition column."""
        is_committed = F.col("batch_id") <= F.lit(self.store().batch_id)
        return self.spark.read.parquet(f"{self.root}/logs/{name}").filter(is_committed)
