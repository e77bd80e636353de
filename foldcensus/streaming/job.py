"""Base class for streaming jobs: output folder, checkpointing and exactly-once commits."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from foldcensus import filesystem
from foldcensus.session import default_settings
from foldcensus.sinks.tables import VersionedTable
from foldcensus.tasks import require_shared_storage, force_evaluation, task_count

# State is unbounded without a watermark, so keep it off-heap and checkpoint it incrementally.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamingJob(ABC):
    """Writes the batches of ``stream`` under ``output_dir``; reuse the folder to resume the job."""

    output_mode = "append"

    def __init__(self, stream: DataFrame, output_dir: str):
        self._stream = stream
        self._output_dir = output_dir

    @abstractmethod
    def store(self, batch: DataFrame, label: str) -> None:
        """Commit one batch under ``label``. The last batch may be replayed after a restart."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result over all batches committed so far."""

    def start(self, **trigger) -> StreamingQuery:
        """Start the query with a Spark trigger such as ``processingTime="10 minutes"``."""
        writer = (
            self._stream.writeStream.outputMode(self.output_mode)
            .option(
                "checkpointLocation", filesystem.join(self._output_dir, "_checkpoint")
            )
            .foreachBatch(
                lambda batch, batch_id: self.store(batch, f"batch-{batch_id}")
            )
            .trigger(**trigger)
        )
        spark = self._stream.sparkSession
        require_shared_storage(spark, self._output_dir)
        # The number of state partitions is fixed when the query first starts and never adapts.
        shuffle_settings = {"spark.sql.shuffle.partitions": str(task_count(spark))}
        with default_settings(spark, _ROCKSDB_STATE_SETTINGS | shuffle_settings):
            return writer.start()

    def catch_up(self) -> DataFrame:
        """Process all available input, stop, and return the result."""
        self.start(availableNow=True).awaitTermination()
        return self.result()

    def _table(self, name: str, schema: StructType | str, **layout) -> VersionedTable:
        location = filesystem.join(self._output_dir, name)
        return VersionedTable(self._stream.sparkSession, location, schema, **layout)


def commit_once(table: VersionedTable, df: DataFrame, label: str) -> None:
    """Commit ``df`` idempotently, skipping the write if ``label`` is already committed.

    A replayed batch is still fully evaluated, because that is when Spark saves streaming state.
    """
    if label in table.labels():
        force_evaluation(df)
    else:
        table.commit(df, label)
