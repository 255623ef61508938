"""Base class and helpers for streaming jobs: checkpointing, state configuration and trigger modes."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cloakfeed.functions.times import YEAR_10000_MS
from cloakfeed.session import limit_arrow_batches, force_evaluation, set_default_conf
from cloakfeed.sinks.table import BatchTable
from cloakfeed.storage import Folder

DEFAULT_POLL_S = 5


class StreamJob:
    """A streaming job that stores its checkpoint and tables under ``progress_dir`` and resumes from there.

    After a failure Spark replays the last micro-batch with the same batch ID, so ``write`` must be
    idempotent.
    """

    def __init__(self, spark: SparkSession, progress_dir: str):
        self.spark = spark
        self.progress = Folder.at(spark, progress_dir)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the transformations that run before ``foreachBatch``, such as stateful operators."""
        return stream_df

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process and write one micro-batch."""
        raise NotImplementedError

    def start(
        self,
        stream_df: DataFrame,
        poll_s: float = DEFAULT_POLL_S,
        until_done: bool = False,
        name: str | None = None,
    ) -> StreamingQuery:
        """Start the query, triggering every ``poll_s`` seconds, or with ``availableNow`` if ``until_done`` is set."""
        # A query runs in a clone of its session, so configuration must be set before it starts.
        limit_arrow_batches(stream_df.sparkSession)
        share_python_workers(stream_df.sparkSession)
        trigger = (
            {"availableNow": True}
            if until_done
            else {"processingTime": f"{int(poll_s * 1000)} milliseconds"}
        )
        return (
            self.prepare(stream_df)
            .writeStream.foreachBatch(self.write)
            .trigger(**trigger)
            .queryName(f"{name or type(self).__name__} {self._identity[:8]}")
            .start(checkpointLocation=self.progress.uri_of("checkpoint"))
        )

    def drain(self, stream_df: DataFrame) -> StreamingQuery:
        """Process all available input and return the terminated query."""
        query = self.start(stream_df, until_done=True)
        query.awaitTermination()
        return query

    def table(
        self,
        name: str,
        schema: str | StructType,
        merge_fn: Callable[[DataFrame], DataFrame] | None = None,
    ) -> BatchTable:
        """Return a table that is stored next to the checkpoint and shares its batch IDs."""
        return BatchTable(self.spark, self.progress.uri_of(name), schema, merge_fn)

    def commit_name(self, batch_id: int) -> str:
        """Return the batch's data lake commit name, which is unique across jobs and checkpoints."""
        return f"{self._identity}-{batch_id}"

    @cached_property
    def _identity(self) -> str:
        if not self.progress.exists("checkpoint/identity"):
            if self.progress.exists("started"):
                # Batch IDs would restart at 0, so new batches would be mistaken for already committed ones.
                raise ValueError(
                    f"{self.progress.uri} has lost its checkpoint; start afresh in a new folder"
                )
            self.progress.write("checkpoint/identity", uuid.uuid4().hex.encode())
            self.progress.write("started")
        return self.progress.read("checkpoint/identity").decode()


def with_event_time(changes_df: DataFrame, event_time_ms: Column) -> DataFrame:
    """Add an ``event_time`` column with a zero-delay watermark.

    The watermark is the maximum event time across all partitions, so an idle shard cannot stall it. It is
    reported in the query progress and drops no rows unless a stateful operator follows. Timestamps before
    1970 or after 9999 become null.
    """
    event_time = F.when(
        event_time_ms.between(0, YEAR_10000_MS - 1), F.timestamp_millis(event_time_ms)
    )
    return changes_df.withColumn("event_time", event_time).withWatermark(
        "event_time", "0 seconds"
    )


def add_stateful_batch(
    table: BatchTable,
    batch_df: DataFrame,
    batch_id: int,
    output_df: DataFrame | None = None,
) -> None:
    """Add a micro-batch to ``table``, or the derived ``output_df`` if given.

    A replayed batch must still be evaluated, or Spark would not commit its state.
    """
    if not table.add(batch_df if output_df is None else output_df, batch_id):
        force_evaluation(batch_df)


def share_python_workers(spark: SparkSession) -> None:
    """Reuse Python workers across query runs. By default each run spawns new ones and leaves the old ones idle."""
    set_default_conf(spark, "spark.sql.artifact.isolation.enabled", "false")


def keep_state_on_disk(spark: SparkSession) -> None:
    """Use the RocksDB state store, since state that never expires outgrows the default on-heap store."""
    provider = (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    )
    set_default_conf(spark, "spark.sql.streaming.stateStore.providerClass", provider)
    set_default_conf(
        spark,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled",
        "true",
    )


@contextmanager
def materialized_once(df: DataFrame, folder: Folder, name: str) -> Iterator[DataFrame]:
    """Materialize ``df`` to Parquet and yield the result, so several sinks can share the same service calls.

    Service calls may not be idempotent, so neither executor loss nor a restart may trigger recomputation.
    The data is staged under ``name`` and discarded when the attempt that wrote it exits without an error.
    """
    completed_dirs = [
        path.removesuffix("/_complete")
        for path in folder.files(name)
        if path.endswith("/_complete")
    ]
    data_path = f"{name}/{completed_dirs[0] if completed_dirs else uuid.uuid4().hex}"
    cleanup_path = data_path if folder.exists(name) else name
    if not completed_dirs:
        df.write.parquet(folder.uri_of(data_path))
        folder.write(f"{data_path}/_complete")
    yield df.sparkSession.read.schema(df.schema).parquet(folder.uri_of(data_path))
    if not completed_dirs:
        folder.discard_scratch(cleanup_path)
