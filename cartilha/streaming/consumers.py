"""Base class for stream consumers, and helpers to run them and replay stored tables."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cartilha.runtime import overridden, get_shuffle_partitions
from cartilha.sources.append_log import AppendLog
from cartilha.sources.tables import SCHEMAS, table_path

# Default maximum number of rows per micro-batch during a replay.
BATCH_ROWS = 1_000_000

# Keep state that grows with traffic on disk, and checkpoint only each batch's changes.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Even a short replay commits this many batches, so an interruption loses only part of the work.
MIN_BATCHES = 3

# Number of files read in parallel per micro-batch.
_FILES_PER_BATCH = 8


class Consumer(ABC):
    """Incrementally maintains a stored result from any streaming DataFrame with the expected schema.

    The result and checkpoint share one directory. A new consumer on the same directory resumes
    from the checkpoint with exactly-once semantics.
    """

    # Spark session config overrides for this consumer type.
    settings: ClassVar[Mapping[str, str]] = {}

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def sink(self, stream: DataFrame) -> DataStreamWriter:
        """Transform the stream and return its writer, with no checkpoint location or trigger set."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current result."""

    def start(self, stream: DataFrame, **trigger) -> StreamingQuery:
        """Start the streaming query; `trigger` is passed to `DataStreamWriter.trigger`."""
        writer = self.sink(stream).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        settings = {
            "spark.sql.shuffle.partitions": str(self._tasks_per_stage()),
            **self.settings,
        }
        with overridden(self.spark, settings):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def _tasks_per_stage(self) -> int:
        """Return a shuffle partition count for one wave of tasks, since micro-batch size is bounded.

        The session default is sized for full tables. Stateful streams never coalesce shuffle partitions,
        so each would add a task, and its metrics reporting, to every stage of every batch.
        State partitioning is fixed on first start; set a higher count in `settings` to allow for growth.
        """
        parallelism = max(self.spark.sparkContext.defaultParallelism, _FILES_PER_BATCH)
        return min(get_shuffle_partitions(self.spark), parallelism)


@contextmanager
def running(
    consumers: Sequence[Consumer], stream: DataFrame, **trigger
) -> Iterator[list[StreamingQuery]]:
    """Run consumers concurrently on one stream, and stop all their queries on exit."""
    with ExitStack() as stack:
        queries = []
        for consumer in consumers:
            queries.append(consumer.start(stream, **trigger))
            stack.callback(queries[-1].stop)
        yield queries


def drain(consumers: Sequence[Consumer], stream: DataFrame) -> None:
    """Run consumers until all available data in the stream has been processed."""
    with running(consumers, stream, availableNow=True) as queries:
        for query in queries:
            query.awaitTermination()


def drain_batch(batch_df: DataFrame) -> None:
    """Fully consume a retried micro-batch, which Spark's state store needs in order to commit."""
    batch_df.write.format("noop").mode("append").save()


def replay_table(
    data_dir: str,
    table: str,
    order_column: str,
    consumer: Consumer,
    batch_rows: int = BATCH_ROWS,
) -> None:
    """Stream a stored table sorted by `order_column`, in micro-batches of at most `batch_rows` rows.

    Use this to backfill a new consumer or rebuild a result. Source files may have any size and order,
    so each is copied once to a queue next to the consumer's checkpoint. Later calls resume from the
    checkpoint and pick up files added to the table since.
    """
    batch_files = min(_FILES_PER_BATCH, batch_rows)
    queue = AppendLog(consumer.spark, f"{consumer.folder}/replayed", SCHEMAS[table])
    queue.copy_table(
        table_path(data_dir, table),
        order_column,
        batch_rows // batch_files,
        MIN_BATCHES * batch_files,
    )
    drain([consumer], queue.stream(batch_files=batch_files))


def replay_messages(
    data_dir: str, consumer: Consumer, batch_rows: int = BATCH_ROWS
) -> None:
    """Replay the message history in `data_dir`."""
    replay_table(data_dir, "mensagens", "seq", consumer, batch_rows)
