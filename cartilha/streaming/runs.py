"""Ingest a queue in scheduled runs, logging and publishing metrics for each run."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, when
from pyspark.sql.streaming import DataStreamWriter

from cartilha.functions.numbers import percent_or_zero
from cartilha.functions.times import utc_day
from cartilha.operators.joins import union_all
from cartilha.plans import metrics
from cartilha.runtime import (
    new_scratch_path,
    create_local_dataframe,
    materialize_as_parquet,
)
from cartilha.sources.append_log import BATCH_BYTES, AppendLog
from cartilha.sources.lake import Lake, scratch_lake
from cartilha.sources.tables import SCHEMAS, read_table
from cartilha.sources.versioned import MergedTable
from cartilha.streaming.consumers import (
    ROCKSDB_STATE_SETTINGS,
    Consumer,
    drain_batch,
    drain,
)
from cartilha.streaming.events import EVENT_KEY, parse_and_validate_messages
from cartilha.streaming.landing import open_event_store, open_quarantine

COUNTS = ("enviados", "processados", "erros", "armazenados")

_COUNTS_SCHEMA = ", ".join(f"{name} long" for name in COUNTS)
_RUN_SCHEMA = (
    f"execucao long, dia date, {_COUNTS_SCHEMA}, lotes long, publicado_em timestamp"
)

# Counts reported as per-run deltas. `armazenados` is the event store's cumulative total instead.
_PER_RUN_COUNTS = ("enviados", "processados", "erros", "lotes")


class DeliveryCounts(Consumer):
    """Counts of sent, processed and rejected messages and stored events, per `sigla_uf` and overall (`*`).

    Counts are updated incrementally per micro-batch. Spark's state store tracks event keys for
    deduplication, so neither the queue nor the event store is ever rescanned.
    """

    settings = ROCKSDB_STATE_SETTINGS

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        schema = f"is_total boolean, uf string, {_COUNTS_SCHEMA}, lotes long"
        self._counts = MergedTable(spark, f"{path}/counts", schema, self._merge)

    def sink(self, stream: DataFrame) -> DataStreamWriter:
        parsed = parse_and_validate_messages(stream)
        is_valid = col("motivo").isNull()
        flags = {
            "enviados": lit(1),
            "processados": is_valid.cast("int"),
            "erros": (~is_valid).cast("int"),
        }
        messages = parsed.withColumns(flags).select("sigla_uf", *flags)
        new_events = (
            parsed.filter(is_valid)
            .select("sigla_uf", *EVENT_KEY)
            .dropDuplicates(list(EVENT_KEY))
        )
        increments = union_all(
            [messages, new_events.select("sigla_uf", lit(1).alias("armazenados"))]
        )
        with_totals = increments.withColumn("is_total", explode(lit([False, True])))
        group_key = when(col("is_total"), "*").otherwise(col("sigla_uf"))
        return with_totals.withColumn("uf", group_key).writeStream.foreachBatch(
            self._add
        )

    def read(self) -> DataFrame:
        return _with_processing_rate(self._all().drop("is_total", "lotes"))

    def totals(self) -> DataFrame:
        """Return one row with the overall counts and the number of non-empty micro-batches (`lotes`)."""
        return self._all().filter("is_total").drop("is_total", "uf")

    def _all(self) -> DataFrame:
        default_total = create_local_dataframe(
            self.spark, [(True, "*")], "is_total boolean, uf string"
        )
        return self._merge(union_all([default_total, self._counts.read_unmerged()]))

    def _add(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._counts.has(batch_id):
            drain_batch(batch_df)
        else:
            self._counts.add(
                self._merge(batch_df, COUNTS).withColumn("lotes", lit(1).cast("long")),
                batch_id,
            )

    @staticmethod
    def _merge(
        counts: DataFrame, columns: tuple[str, ...] = (*COUNTS, "lotes")
    ) -> DataFrame:
        return (
            counts.groupBy("is_total", "uf")
            .agg(*(F.sum(name).alias(name) for name in columns))
            .fillna(0)
        )


class LandingPipeline:
    """Ingest one queue into a lake's event store and quarantine. Runs must not overlap."""

    def __init__(
        self, lake: Lake, queue: AppendLog, namespace: str = metrics.DEFAULT_NAMESPACE
    ):
        self._lake = lake
        self._queue = queue
        self._namespace = namespace
        self._counts = DeliveryCounts(lake.spark, f"{lake.streams_path}/deliveries")
        self._runs = AppendLog(lake.spark, f"{lake.streams_path}/runs", _RUN_SCHEMA)

    def run(self, day: date | None = None, batch_bytes: int = BATCH_BYTES) -> None:
        """Ingest the backlog in batches of `batch_bytes`, log the run under `day` and publish its metrics.

        An interrupted run is not logged; its counts are included in the next run.
        """
        sums = [F.sum(name).alias(name) for name in _PER_RUN_COUNTS]
        previous = (
            self._runs.read()
            .agg(F.max("execucao").alias("execucao"), *sums)
            .fillna(0)
            .first()
        )
        if previous.execucao:
            self._publish(previous.execucao)

        drain(
            [open_event_store(self._lake), open_quarantine(self._lake), self._counts],
            self._queue.stream(batch_bytes),
        )
        totals = self._counts.totals().first().asDict()
        run_counts = totals | {
            name: totals[name] - previous[name] for name in _PER_RUN_COUNTS
        }
        run_id = previous.execucao + 1
        run = create_local_dataframe(
            self._lake.spark,
            [(run_id, day, *run_counts.values(), datetime.now(UTC))],
            _RUN_SCHEMA,
        )
        self._runs.append(run, str(run_id))
        self._publish(run_id)

    def log(self) -> DataFrame:
        """Return one row per completed run."""
        return _with_processing_rate(self._runs.read()).select(
            "execucao",
            "dia",
            *COUNTS[:-1],
            "taxa_processamento",
            "armazenados",
            "lotes",
            "publicado_em",
        )

    def reconciliation(self) -> DataFrame:
        """Return cumulative counts across all runs, per state and overall."""
        return self._counts.read()

    def _publish(self, run_id: int) -> None:
        """Publish a logged run's metrics unless they have already been published."""
        store = metrics.open_metric_store(self._lake.spark, self._lake.metrics_path)
        label = f"landing-{run_id}"
        if not store.has(label):
            run = (
                self._runs.read()
                .filter(col("execucao") == run_id)
                .select(
                    col("execucao").alias("id_execucao"),
                    lit(self._namespace).alias("ambiente"),
                    lit(metrics.STREAMING).alias("etapa"),
                    col("publicado_em").alias("fim"),
                    col("enviados").alias("eventos_enviados"),
                    col("processados").alias("eventos_processados"),
                )
            )
            store.append(metrics.metric_points(run).coalesce(1), label)


def stream_scheduled_runs(
    spark: SparkSession, data_dir: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Replay the message history with one run per day plus a final run, and return the run log."""
    history = read_table(spark, data_dir, "mensagens")
    by_day = materialize_as_parquet(
        history.withColumn("dia", utc_day(col("recebido_em"))), ["dia"]
    )
    queue = AppendLog(spark, new_scratch_path(spark, "queue"), SCHEMAS["mensagens"])
    pipeline = LandingPipeline(scratch_lake(spark), queue)
    for (day,) in sorted(by_day.select("dia").distinct().collect()):
        queue.append(by_day.filter(col("dia") == day).drop("dia"), str(day))
        pipeline.run(day, batch_bytes)
    pipeline.run(None, batch_bytes)
    return pipeline.log()


def _with_processing_rate(counts: DataFrame) -> DataFrame:
    return counts.withColumn(
        "taxa_processamento", percent_or_zero(col("processados"), col("enviados"))
    )
