"""Micro-batch execution helpers. Spark may replay the last batch after a restart, so every sink is idempotent."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillroll.operators.totals import add_totals
from tillroll.sources import folders
from tillroll.sources.versions import VersionedTable

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_HDFS_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
)
_ROCKSDB_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class StreamingJob:
    """A streaming DataFrame with its micro-batch handler and a reader for its published output.

    Attributes:
        stream: the streaming DataFrame.
        handle: the `foreachBatch` callback, called with each micro-batch and its id.
        result: reads the current state of the job's output table.
        output: the job's output folder, with the checkpoint in its `checkpoint` subfolder.
        arguments: everything the results depend on besides the stream. Must be unchanged for the job to resume.
        mode: the stream's output mode.
    """

    stream: DataFrame
    handle: Callable[[DataFrame, int], None]
    result: Callable[[], DataFrame]
    output: str
    arguments: Mapping[str, object]
    mode: str = "append"

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start the job with the given `DataStreamWriter` trigger, such as `processingTime="10 minutes"`.

        Per-item totals outgrow the heap, so state is kept in RocksDB unless the session sets a non-default store.

        Raises:
            ChangedArguments: `output` belongs to another job, or to this job with different arguments.
        """
        spark = self.stream.sparkSession
        folders.require_same_arguments(spark, self.output, self.arguments)
        writer = (
            self.stream.writeStream.outputMode(self.mode)
            .foreachBatch(self.handle)
            .trigger(**trigger)
        )
        original_provider = spark.conf.get(_STATE_STORE_SETTING)
        spark.conf.set(
            _STATE_STORE_SETTING,
            (
                _ROCKSDB_STATE_STORE_PROVIDER
                if original_provider == _HDFS_STATE_STORE_PROVIDER
                else original_provider
            ),
        )
        try:
            return writer.start(checkpointLocation=f"{self.output}/checkpoint")
        finally:
            spark.conf.set(_STATE_STORE_SETTING, original_provider)

    def catch_up(self) -> DataFrame:
        """Process all currently available input, stop the query, and return the result."""
        query = self.start(availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.result()


def merge_batch_totals(
    table: VersionedTable, increments_df: DataFrame, keys: Sequence[str], batch_id: int
) -> None:
    """Merge a batch's sums into the running totals. The batch id is the table version, so a replay is a no-op."""
    expected_batch_id = table.next_version()
    if batch_id == expected_batch_id:
        table.publish(add_totals(table.read(), increments_df, keys))
    elif batch_id != expected_batch_id - 1:
        raise RuntimeError(
            f"The totals expect batch {expected_batch_id}, not {batch_id}: the checkpoint is not theirs."
        )
