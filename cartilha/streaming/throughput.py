"""Counts of processed and rejected messages, per delivered batch and over time.

Counts are additive, so each micro-batch writes partial aggregates that the table sums. No streaming
state grows with message volume, and late messages are never dropped.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, window
from pyspark.sql.streaming import DataStreamWriter

from cartilha.functions.numbers import percent
from cartilha.runtime import new_scratch_path
from cartilha.sources.versioned import MergedTable
from cartilha.streaming.consumers import Consumer, replay_messages
from cartilha.streaming.events import parse_and_validate_messages

_COUNTS = ("recebidos", "processados", "erros")
_COUNTS_SCHEMA = ", ".join(f"{name} long" for name in _COUNTS)


class BatchCounts(Consumer):
    """Received, processed and failed message counts and completion time per delivered batch (`lote_id`)."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        schema = f"lote_id long, {_COUNTS_SCHEMA}, concluido_em timestamp"
        self._counts = MergedTable(spark, f"{path}/counts", schema, self._merge)

    def sink(self, stream: DataFrame) -> DataStreamWriter:
        increments = _message_count_flags(
            stream, "lote_id", col("recebido_em").alias("concluido_em")
        )
        return increments.writeStream.foreachBatch(self._add)

    def read(self) -> DataFrame:
        return self._counts.read()

    def _add(self, batch_df: DataFrame, batch_id: int) -> None:
        self._counts.add(self._merge(batch_df), batch_id)

    @staticmethod
    def _merge(counts: DataFrame) -> DataFrame:
        return counts.groupBy("lote_id").agg(
            *_count_aggregations(), F.max("concluido_em").alias("concluido_em")
        )


class SlidingErrorRate(Consumer):
    """The processing rate over a sliding window of arrival time.

    Counts are stored per slide interval and aggregated into overlapping windows on read.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        slide_minutes: int = 15,
        slides_per_window: int = 4,
    ):
        super().__init__(spark, path)
        self._step = f"{slide_minutes} minutes"
        self._length = f"{slide_minutes * slides_per_window} minutes"
        self._counts = MergedTable(
            spark, f"{path}/counts", f"step timestamp, {_COUNTS_SCHEMA}", self._merge
        )

    def sink(self, stream: DataFrame) -> DataStreamWriter:
        increments = _message_count_flags(
            stream, window("recebido_em", self._step)["start"].alias("step")
        )
        return increments.writeStream.foreachBatch(self._add)

    def read(self) -> DataFrame:
        windows = (
            self._counts.read()
            .groupBy(window("step", self._length, self._step))
            .agg(*_count_aggregations())
        )
        rate = percent(col("processados"), col("recebidos"))
        return windows.select(
            col("window.start").alias("inicio"),
            *_COUNTS,
            rate.alias("taxa_processamento"),
        )

    def _add(self, batch_df: DataFrame, batch_id: int) -> None:
        self._counts.add(self._merge(batch_df), batch_id)

    @staticmethod
    def _merge(counts: DataFrame) -> DataFrame:
        return counts.groupBy("step").agg(*_count_aggregations())


def stream_batch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the message history and count the outcomes of each delivered batch."""
    consumer = BatchCounts(spark, new_scratch_path(spark, "batch-counts"))
    replay_messages(data_dir, consumer)
    return consumer.read()


def stream_sliding_error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the message history and aggregate it over one-hour windows that slide every 15 minutes."""
    consumer = SlidingErrorRate(spark, new_scratch_path(spark, "error-rate"))
    replay_messages(data_dir, consumer)
    return consumer.read()


def _message_count_flags(messages: DataFrame, *columns: Column | str) -> DataFrame:
    failed = col("motivo").isNotNull().cast("long")
    counts = (
        lit(1).alias("recebidos"),
        (1 - failed).alias("processados"),
        failed.alias("erros"),
    )
    return parse_and_validate_messages(messages).select(*columns, *counts)


def _count_aggregations() -> list[Column]:
    return [F.sum(name).alias(name) for name in _COUNTS]
