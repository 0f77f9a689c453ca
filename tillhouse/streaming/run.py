"""Configure and start streaming jobs: input and output locations, triggers and checkpoints."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import nullcontext
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillhouse.functions.times import UTC_ZONE
from tillhouse.session import (
    cached,
    default_settings,
    is_local,
    materialize,
    create_scratch_folder,
    scratch_scope,
)
from tillhouse.sinks.files import Location
from tillhouse.sinks.folders import BatchFolder
from tillhouse.sinks.tables import KeyedTable, MergeFn
from tillhouse.sources.tables import get_table_path
from tillhouse.sources.topics import (
    KAFKA_PREFIX,
    needs_sequence_numbers,
    assign_sequence_numbers,
    read_backlog,
    read_topic,
)

# The settings below are defaults; values set explicitly on the session take precedence.

# Use the RocksDB state store so that state can grow beyond the JVM heap.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # With this format, a join uses one state store per partition instead of four.
    "spark.sql.streaming.join.stateFormatVersion": "3",
}

# On a POSIX file system, renames are atomic and Hadoop writes its own checksums. Spark's defaults would add a second
# set of checksums and spawn several processes per checkpoint file.
_POSIX_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}

BatchHandler = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class StreamJob:
    """A handle to a started job: its query, a reader for its output so far, and a callback to run after termination."""

    query: StreamingQuery
    read: Callable[[], DataFrame]
    close: Callable[[], None] = lambda: None

    def wait(self) -> None:
        """Block until the query terminates, then call ``close``."""
        self.query.awaitTermination()
        self.close()

    def finish(self) -> DataFrame:
        """Wait for the job to terminate and return its output."""
        self.wait()
        return self.read()


@dataclass(frozen=True)
class StreamRun:
    """Run configuration for a streaming job.

    By default the job replays all available input without dropping late data, then stops. A ``live`` job runs
    continuously and applies its watermark delay. Restarting with the same locations resumes from the checkpoint.
    Day boundaries and output times use the shop's time zone, ``zone``, which must not change for a checkpoint.
    """

    input: str
    output: str
    checkpoint: str
    input_format: str = "parquet"
    live: bool = False
    interval_ms: int = 5000
    batch_limit: int | None = None
    zone: str = UTC_ZONE

    @classmethod
    def replay(cls, spark: SparkSession, data_dir: str, topic: str) -> StreamRun:
        """Create a run that replays a topic from ``data_dir``, with new scratch output and checkpoint locations."""
        scratch_dir = create_scratch_folder(spark, topic)
        return cls(
            get_table_path(data_dir, topic),
            f"{scratch_dir}/output",
            f"{scratch_dir}/checkpoint",
        )

    def below(self, subdir: str, **overrides) -> StreamRun:
        """Derive a run for one of several jobs, appending ``subdir`` to the output and checkpoint paths."""
        return replace(
            self,
            output=f"{self.output}/{subdir}",
            checkpoint=f"{self.checkpoint}/{subdir}",
            **overrides,
        )

    def read(self, spark: SparkSession, topic: str) -> DataFrame:
        """Read the input as a stream with the declared schema of ``topic``."""
        return read_topic(spark, self.input, topic, self.input_format, self.batch_limit)

    def backlog(self, spark: SparkSession, topic: str) -> DataFrame:
        """Read the currently available input as a batch DataFrame."""
        return read_backlog(spark, self.input, topic, self.input_format)

    @property
    def has_one_order(self) -> bool:
        """Whether messages have a global arrival order. Kafka only guarantees ordering per key."""
        return self.input_format != "kafka"

    def delay(self, delay_ms: int) -> int | None:
        """Return the effective watermark delay, which is None for a replay."""
        return delay_ms if self.live else None

    def state(self, name: str) -> str:
        """Return the path of a state table. State is stored under the checkpoint because it is tied to its batches."""
        return f"{self.checkpoint}/tables/{name}"

    def state_table(
        self,
        spark: SparkSession,
        name: str,
        keys: Sequence[str],
        merge: MergeFn | None = None,
        lookup_by: Sequence[str] = (),
    ) -> KeyedTable:
        """Return a keyed state table private to the job, looked up by ``lookup_by`` (default: ``keys``)."""
        return KeyedTable(
            spark,
            self.state(name),
            keys,
            merge,
            lookup_by=lookup_by or keys,
            private=True,
        )

    def for_each_batch(
        self, stream: DataFrame, handler: BatchHandler
    ) -> StreamingQuery:
        """Start a query that passes each micro-batch of a stateless stream to ``handler`` at least once.

        The handler may read its batch several times. Parquet is rescanned; other formats are cached and decoded once.
        """
        cache_context = nullcontext if self.input_format == "parquet" else cached
        handler = self._with_numbers(stream, handler)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(), cache_context(batch_df):
                handler(batch_df, batch_id)

        return self._start(
            stream.sparkSession, stream.writeStream.foreachBatch(process_batch), {}
        )

    def for_each_update(
        self, aggregate: DataFrame, handler: BatchHandler
    ) -> StreamingQuery:
        """Start a query that passes the updated rows of a streaming aggregation to ``handler`` in each micro-batch."""
        handler = self._with_numbers(aggregate, handler)

        def process_batch(updates: DataFrame, batch_id: int) -> None:
            # Evaluating a batch commits its state, so evaluate it exactly once, whatever actions the handler runs.
            with scratch_scope(), cached(updates):
                updates.count()
                handler(updates, batch_id)

        writer = aggregate.writeStream.outputMode("update").foreachBatch(process_batch)
        return self._start(aggregate.sparkSession, writer, _STATE_STORE_SETTINGS)

    def append_files(
        self, stream: DataFrame, file_format: str = "parquet"
    ) -> StreamJob:
        """Start appending a stream to the output with Spark's exactly-once file sink."""
        spark = stream.sparkSession
        writer = stream.writeStream.format(file_format).option("path", self.output)
        query = self._start(spark, writer, _STATE_STORE_SETTINGS)
        return StreamJob(
            query,
            lambda: spark.read.format(file_format)
            .schema(stream.schema)
            .load(self.output),
        )

    def _with_numbers(self, stream: DataFrame, handler: BatchHandler) -> BatchHandler:
        """Wrap ``handler`` to assign sequence numbers to raw log rows, continuing from the previous batch."""
        if not needs_sequence_numbers(stream):
            return handler
        next_seq_store = BatchFolder(stream.sparkSession, self.state("next_seq"))

        def handle_with_sequence_numbers(batch_df: DataFrame, batch_id: int) -> None:
            start_seq = (
                next_seq_store.read_batch(batch_id - 1).first()[0] if batch_id else 0
            )
            next_seq_store.append(
                batch_df.selectExpr(f"{start_seq} + count(*) AS next_seq"), batch_id
            )
            handler(
                materialize(assign_sequence_numbers(batch_df, start_seq), "numbered"),
                batch_id,
            )

        return handle_with_sequence_numbers

    def _start(
        self, spark: SparkSession, writer: DataStreamWriter, settings: dict[str, str]
    ) -> StreamingQuery:
        checkpoint = Location(spark, self.checkpoint)
        outputs = (
            []
            if self.output.startswith(KAFKA_PREFIX)
            else [Location(spark, self.output)]
        )
        if not (checkpoint / "metadata").exists() and any(
            output.names() for output in outputs
        ):
            raise FileExistsError(
                f"{self.output} holds the output of another checkpoint than {self.checkpoint}"
            )
        if all(path.is_posix() for path in (checkpoint, *outputs)):
            settings = settings | _POSIX_SETTINGS
        if is_local(spark):
            settings = settings | {
                "spark.sql.shuffle.partitions": str(
                    spark.sparkContext.defaultParallelism
                )
            }
        trigger = (
            {"processingTime": f"{self.interval_ms} milliseconds"}
            if self.live
            else {"availableNow": True}
        )
        with default_settings(spark, settings):
            return (
                writer.option("checkpointLocation", self.checkpoint)
                .trigger(**trigger)
                .start()
            )
