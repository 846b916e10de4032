"""Publish new results to the message queue and reconcile sent and processed counts."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if

from cartilha.runtime import new_scratch_path
from cartilha.sources.append_log import BATCH_BYTES, AppendLog
from cartilha.sources.lake import scratch_lake
from cartilha.sources.tables import read_repartitioned
from cartilha.streaming.consumers import MIN_BATCHES
from cartilha.streaming.events import MESSAGE_SCHEMA, encode_events
from cartilha.streaming.runs import LandingPipeline

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PublishResult:
    """Counts of results sent and of results skipped because `sigla_uf` is null."""

    sent: int
    without_state: int


def open_message_queue(spark: SparkSession, path: str) -> AppendLog:
    """Open the file-based queue that results are published to and consumers stream from."""
    return AppendLog(spark, path, MESSAGE_SCHEMA)


def publish_results(
    results: DataFrame, queue: AppendLog, label: str | None = None
) -> PublishResult:
    """Publish results with a non-null `sigla_uf`. Reusing a `label` is a no-op, so retries are idempotent."""
    has_state = col("sigla_uf").isNotNull()
    observation = Observation()
    counts = (
        count_if(has_state).alias("sent"),
        count_if(~has_state).alias("without_state"),
    )
    if not queue.append(
        encode_events(results.observe(observation, *counts).filter(has_state)), label
    ):
        return PublishResult(0, 0)
    summary = PublishResult(**observation.get)
    log.info(
        "%d results sent, %d held back without a state",
        summary.sent,
        summary.without_state,
    )
    return summary


def publish_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish pending results and return the queued messages."""
    queue = open_message_queue(spark, new_scratch_path(spark, "queue"))
    publish_results(read_repartitioned(spark, data_dir, "avaliacoes"), queue)
    return queue.read().withColumnRenamed("seq", "id_avaliacao")


def stream_end_to_end(
    spark: SparkSession, data_dir: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Publish pending results, stream them into the lake, and reconcile sent and processed counts."""
    queue = open_message_queue(spark, new_scratch_path(spark, "queue"))
    publish_results(read_repartitioned(spark, data_dir, "avaliacoes"), queue)
    pipeline = LandingPipeline(scratch_lake(spark), queue)
    pipeline.run(batch_bytes=min(batch_bytes, queue.location.size() // MIN_BATCHES + 1))
    return pipeline.reconciliation()
