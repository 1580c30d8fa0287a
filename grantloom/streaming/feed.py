"""Read a table's files as a stream and apply each micro-batch exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import shiftright
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from grantloom.errors import MissingInputError
from grantloom.model import SCHEMAS
from grantloom.session import apply_defaults
from grantloom.sources import files
from grantloom.sources.scratch import Scratch, materialize, output_folder
from grantloom.sources.warehouse import Update, Warehouse

# Process a backlog in micro-batches of about this size to limit the work lost on interruption.
BATCH_BYTES = 64 << 30
_POSITION_BUCKET_BITS = 20

# Streaming state grows with the data, so it must be stored on disk instead of the executor heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def dedupe_stream(stream: DataFrame, position_col: str) -> DataFrame:
    """Drop the unique ``position_col`` and emit each distinct row once, when it first appears.

    Rows are deduplicated within position buckets first and then globally, so a row with millions
    of duplicates does not overload a single task.
    """
    bucketed_df = stream.withColumn(
        position_col, shiftright(position_col, _POSITION_BUCKET_BITS)
    ).dropDuplicates()
    return bucketed_df.drop(position_col).dropDuplicates()


class Feed:
    """Stream files from ``<location>/<table>.parquet`` and maintain the tables derived from them.

    ``store`` is the warehouse at ``output``. The checkpoint is stored there too, so rerunning with
    the same ``output`` resumes the job. Without a trigger ``interval`` such as ``"1 minute"``, the
    job exits after processing all available data; with one, it runs until stopped.

    No watermarks are used: grants are backfilled decades late, and no record may be dropped.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        output: str | None = None,
        interval: str | None = None,
        batch_bytes: int = BATCH_BYTES,
    ):
        apply_defaults(spark, STATE_SETTINGS)
        self.spark = spark
        self.source = Warehouse(spark, location)
        self.store = Warehouse(spark, output_folder(spark, output))
        self._trigger = (
            {"processingTime": interval} if interval else {"availableNow": True}
        )
        self._batch_bytes = batch_bytes
        self._running: list[StreamingQuery] = []

    def stream(self, table: str) -> DataFrame:
        """Read the table as a stream with its declared schema."""
        folder = self.source.location
        if not files.exists(self.spark, f"{folder}/{table}.parquet"):
            raise MissingInputError(
                f"There is nothing to stream at {folder}/{table}.parquet."
            )
        reader = self.spark.readStream.schema(SCHEMAS[table])
        # Use a glob so that the path can be either a single file or a directory.
        return reader.option("maxBytesPerTrigger", self._batch_bytes).parquet(
            f"{folder}/{{{table}.parquet}}"
        )

    def relay(self, name: str, stream: DataFrame) -> DataFrame:
        """Run a stateless stream as a separate query and return its output as a stream.

        Spark applies skew join optimization only to stateless queries.
        """
        path = f"{self.store.location}/relay/{name}"
        self._start(stream.writeStream.format("parquet").option("path", path), name)
        if "availableNow" in self._trigger:
            self._await()
        reader = self.spark.readStream.schema(stream.schema)
        return reader.option("maxBytesPerTrigger", self._batch_bytes).parquet(path)

    def run(
        self,
        name: str,
        stream: DataFrame,
        merge_batch: Callable[[DataFrame, Update], None],
    ) -> None:
        """Call ``merge_batch`` with each micro-batch and an :class:`Update` for the store.

        The update is committed atomically with the batch ID. If the job stops before Spark
        checkpoints the batch, the replayed batch is detected and not applied again.
        """
        last_batch_key = f"last_batch_of_{name}"
        is_resuming = self.store.note(last_batch_key) is not None
        if is_resuming and not files.exists(self.spark, self._checkpoint(name)):
            raise MissingInputError(
                f"{self._checkpoint(name)} is gone. Start with a new output."
            )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with Scratch(self.spark):
                # Evaluate replayed batches too, because evaluation commits the streaming state.
                materialized_df = materialize(batch_df)
                if batch_id > self.store.note(last_batch_key, -1):
                    with self.store.update() as update:
                        merge_batch(materialized_df, update)
                        update.note(last_batch_key, batch_id)

        self._start(
            stream.writeStream.outputMode("update").foreachBatch(process_batch), name
        )
        self._await()
        if self.store.note(last_batch_key) is None:
            # No files have arrived yet, so initialize empty tables.
            with Scratch(self.spark), self.store.update() as update:
                merge_batch(self.spark.createDataFrame([], stream.schema), update)

    def _checkpoint(self, name: str) -> str:
        return f"{self.store.location}/checkpoints/{name}"

    def _start(self, writer: DataStreamWriter, name: str) -> None:
        writer = writer.option("checkpointLocation", self._checkpoint(name))
        self._running.append(writer.trigger(**self._trigger).start())

    def _await(self) -> None:
        """Wait until any running query terminates or fails, then stop the others."""
        try:
            while not any(query.awaitTermination(1) for query in self._running):
                continue
        finally:
            while self._running:
                self._running.pop().stop()
