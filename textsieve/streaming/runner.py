"""Helpers to start, checkpoint and await streaming queries."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from textsieve.runtime import is_local_mode, session_defaults
from textsieve.sources.workspace import Workspace

# Deduplication state outgrows the heap, so store it in RocksDB with changelog checkpointing.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Polling interval for a running query's stop condition.
POLL_SECONDS = 10

StopCondition = Callable[[], bool] | None


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Keep the first row per ``key``, regardless of how late or how often duplicates arrive.

    Unlike batch deduplication, streaming deduplication has no partial aggregation before the
    shuffle. Each task therefore deduplicates locally first, so a hot key cannot overload one task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(key)
            yield batch.take(pc.index_in(keys.unique(), keys))

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates([key])


def run_foreach_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    workspace: Workspace,
    name: str,
    interval: str | None,
    should_stop: StopCondition = None,
) -> None:
    """Call ``process_batch`` with each micro-batch and its batch ID.

    An interrupted batch is replayed with the same ID and rows, so ``process_batch``
    must overwrite its previous output for that ID. It must also consume the entire batch.
    """
    _run_query(
        stream.writeStream.foreachBatch(process_batch),
        workspace,
        name,
        interval,
        should_stop,
    )


def write_stream_to_table(
    stream: DataFrame,
    workspace: Workspace,
    name: str,
    interval: str | None,
    should_stop: StopCondition = None,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Append each row exactly once to the named Parquet table, and return the table."""
    path = workspace.path(name)
    writer = stream.writeStream.format("parquet").option("path", path)
    writer = writer.partitionBy(*partition_by) if partition_by else writer
    _run_query(writer, workspace, name, interval, should_stop)
    return workspace.spark.read.schema(stream.schema).parquet(path)


def _run_query(
    writer: DataStreamWriter,
    workspace: Workspace,
    name: str,
    interval: str | None,
    should_stop: StopCondition,
) -> None:
    """Process available data or, given ``interval``, run until stopped or ``should_stop()``."""
    spark = workspace.spark
    defaults = dict(STATE_SETTINGS)
    if is_local_mode(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    checkpoint_path = workspace.path(f"checkpoints/{name}")
    with session_defaults(spark, defaults):
        query = writer.trigger(**trigger).start(checkpointLocation=checkpoint_path)
    try:
        while not query.awaitTermination(POLL_SECONDS):
            if interval and should_stop and should_stop():
                break
    finally:
        query.stop()
