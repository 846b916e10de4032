"""Streaming alerts: sharp drops in literacy rates, and alarms on metric data points."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, current_timestamp, lit, sha2, unhex
from pyspark.sql.streaming import DataStreamWriter

from cartilha.literacy import RATE
from cartilha.operators.alarms import AlarmRule, evaluate_alarm_rules
from cartilha.operators.ordering import latest_per_key, with_previous_row
from cartilha.operators.skew import join_lookup
from cartilha.plans.alarms import STANDARD_ALARMS
from cartilha.runtime import materialize, new_scratch_path
from cartilha.sources.versioned import MergedTable
from cartilha.streaming.consumers import (
    ROCKSDB_STATE_SETTINGS,
    Consumer,
    drain_batch,
    replay_messages,
    replay_table,
)
from cartilha.streaming.events import parse_valid_events

_SERIES_KEY = ("ano", "uf", "rede")


class DropAlerts(Consumer):
    """Raises an alert when a reading is at least `min_drop` points below the previous one in its series.

    A series is keyed by year, state and school network, and ordered by `seq`. A reading that arrives
    after a later one in its series has been evaluated is skipped and reported by `overtaken`.
    Messages are deduplicated with no time limit, using a hash of each body kept in Spark's
    state store.
    """

    settings = ROCKSDB_STATE_SETTINGS

    def __init__(self, spark: SparkSession, folder: str, min_drop: float = 19):
        super().__init__(spark, folder)
        self._points = min_drop
        base_schema = "seq long, ano long, uf string, rede string"
        self._last = MergedTable(
            spark,
            f"{folder}/last-readings",
            f"{base_schema}, taxa double",
            lambda readings: latest_per_key(readings, _SERIES_KEY, ["seq"]),
            max_parts=1,
        )
        self._alerts = MergedTable(
            spark,
            f"{folder}/alerts",
            f"{base_schema}, seq_anterior long, taxa_anterior double, taxa double, queda double",
            lambda alerts: alerts,
        )
        self._overtaken = MergedTable(
            spark,
            f"{folder}/overtaken",
            f"{base_schema}, taxa double",
            lambda late_readings: late_readings,
        )

    def sink(self, stream: DataFrame) -> DataStreamWriter:
        # current_timestamp() is constant within a micro-batch and stays the same on retry.
        is_new = F.min("batch_time") == F.max("batch_time")
        first_deliveries = (
            parse_valid_events(stream)
            .dropna(subset=["rede", RATE])
            .withColumn("batch_time", current_timestamp())
            .groupBy(unhex(sha2("body", 256)).alias("digest"), *_SERIES_KEY)
            .agg(
                F.min("seq").alias("seq"),
                F.min(RATE).alias("taxa"),
                is_new.alias("is_new"),
            )
        )
        return first_deliveries.writeStream.outputMode("update").foreachBatch(self._add)

    def read(self) -> DataFrame:
        return self._alerts.read()

    def overtaken(self) -> DataFrame:
        """Return the out-of-order readings that arrived too late to be evaluated."""
        return self._overtaken.read()

    def _add(self, first_deliveries: DataFrame, batch_id: int) -> None:
        if self._last.has(batch_id):
            drain_batch(first_deliveries)
            return
        last_readings = self._last.read()
        last_seqs = last_readings.select(*_SERIES_KEY, col("seq").alias("head"))
        new_readings = materialize(
            join_lookup(first_deliveries.filter("is_new"), last_seqs, _SERIES_KEY)
        )
        is_late = coalesce(col("seq") < col("head"), lit(False))
        self._overtaken.add(
            new_readings.filter(is_late).select(last_readings.columns), batch_id
        )
        on_time = new_readings.filter(~is_late).select(last_readings.columns)
        with_previous = with_previous_row(
            on_time.unionByName(last_readings), _SERIES_KEY, "seq", ["seq", "taxa"]
        )
        alerts = with_previous.select(
            "seq",
            *_SERIES_KEY,
            col("previous.seq").alias("seq_anterior"),
            col("previous.taxa").alias("taxa_anterior"),
            "taxa",
            (col("previous.taxa") - col("taxa")).alias("queda"),
        )
        # Write alerts first: until the last readings are updated, a retry recomputes the same alerts.
        self._alerts.add(alerts.filter(col("queda") >= self._points), batch_id)
        self._last.add(on_time, batch_id)


class AlarmStates(Consumer):
    """Tracks alarm states per namespace and period, updating them as data points arrive.

    By default late data is always included, and Spark keeps one small state row per period.
    Setting `lateness`, e.g. "2 days", adds a watermark that closes older periods and evicts their state.
    """

    settings = ROCKSDB_STATE_SETTINGS

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rules: Sequence[AlarmRule] = STANDARD_ALARMS,
        lateness: str | None = None,
    ):
        super().__init__(spark, folder)
        self._rules = rules
        self._lateness = lateness
        self._states = MergedTable(
            spark,
            f"{folder}/states",
            "ambiente string, alarme string, hora timestamp, pontos long, valor double, estado string, "
            "batch long",
            lambda states: latest_per_key(
                states, ["ambiente", "alarme", "hora"], ["batch"]
            ),
        )

    def sink(self, stream: DataFrame) -> DataStreamWriter:
        points = (
            stream.withWatermark("ts", self._lateness) if self._lateness else stream
        )
        return (
            evaluate_alarm_rules(points, self._rules)
            .writeStream.outputMode("update")
            .foreachBatch(self._add)
        )

    def read(self) -> DataFrame:
        return self._states.read().drop("batch")

    def _add(self, states: DataFrame, batch_id: int) -> None:
        if self._states.has(batch_id):
            drain_batch(states)
        else:
            self._states.add(
                states.withColumn("batch", lit(batch_id).cast("long")), batch_id
            )


def stream_drop_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the message history and return every drop of 19 points or more within a series."""
    alerts = DropAlerts(spark, new_scratch_path(spark, "drop-alerts"))
    replay_messages(data_dir, alerts)
    return alerts.read()


def stream_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the metric data points and return the final state of both alarms for every hour with data."""
    states = AlarmStates(spark, new_scratch_path(spark, "alarms"))
    replay_table(data_dir, "metricas", "ts", states)
    return states.read()
