"""Literacy rates maintained incrementally from the stream: hourly rates, a ranking and a results table."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    bool_or,
    col,
    current_timestamp,
    floor,
    lit,
    log,
    max_by,
    rank,
    struct,
    try_sum,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from cartilha.analytics.rates import get_final_targets
from cartilha.functions.labels import standing
from cartilha.functions.numbers import as_number
from cartilha.functions.text import as_key_text, recode
from cartilha.functions.times import utc_hour
from cartilha.literacy import NETWORK_LABELS, RATE, STATES
from cartilha.operators.joins import union_all
from cartilha.operators.ordering import latest_per_key
from cartilha.runtime import (
    cached,
    materialize,
    new_scratch_path,
    create_local_dataframe,
)
from cartilha.sources.tables import read_table
from cartilha.sources.versioned import MergedTable, VersionedTable
from cartilha.streaming.consumers import (
    ROCKSDB_STATE_SETTINGS,
    Consumer,
    replay_messages,
)
from cartilha.streaming.events import EVENT_KEY, PUPILS_TESTED, parse_valid_events

_FIGURES = ("hora", "alunos", "pontos")

# Weighted means equal to this many decimals are ties: any difference comes from summation order.
_TIE_DECIMALS = 10


class HourlyRates(Consumer):
    """Maintains pupil-weighted rates per state and UTC hour of event time.

    Each micro-batch adds its events to running totals and retracts the deliveries they supersede,
    which may belong to another hour. Spark's state store keeps each event's first and current delivery,
    so late events are always accepted without rescanning history. Only corrections are also logged, in
    case they are corrected again, and a batch reads that log only back to the oldest event it corrects.
    """

    settings = ROCKSDB_STATE_SETTINGS

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        measures_schema = "hora timestamp, alunos long, pontos double"
        self._corrections = MergedTable(
            spark,
            f"{folder}/corrections",
            f"ano long, uf string, data string, evento_id string, seq long, {measures_schema}",
            lambda corrections: latest_per_key(corrections, EVENT_KEY, ["seq"]),
        )
        self._totals = MergedTable(
            spark,
            f"{folder}/totals",
            f"ano long, uf string, magnitude long, eventos long, {measures_schema}",
            self._sum_totals,
        )

    def sink(self, stream: DataFrame) -> DataStreamWriter:
        has_valid_measures = col(RATE).isNotNull() & (col(PUPILS_TESTED) > 0)
        pupil_count = when(has_valid_measures, col(PUPILS_TESTED))
        measures = (
            utc_hour(col("momento")).alias("hora"),
            pupil_count.alias("alunos"),
            (col(RATE) * pupil_count).alias("pontos"),
        )
        # current_timestamp() is constant within a micro-batch and stays the same on retry.
        events = (
            parse_valid_events(stream)
            .withColumn("batch", current_timestamp())
            .groupBy(*EVENT_KEY)
            .agg(
                F.min(
                    struct("batch", bitwise_not("seq").alias("age"), *measures)
                ).alias("first"),
                F.max(struct("seq", "batch", *measures)).alias("current"),
                F.max("batch").alias("batch"),
            )
        )
        return events.writeStream.outputMode("update").foreachBatch(self._add)

    def read(self) -> DataFrame:
        rates = self._weighted_rates("uf", "hora").filter(col("hora").isNotNull())
        return rates.withColumnRenamed("taxa", "taxa_ponderada")

    def _add(self, events: DataFrame, batch_id: int) -> None:
        with cached(events.filter(col("current.batch") == col("batch"))) as changed:
            # A plan that references a micro-batch twice misses the cache and updates the state store again.
            corrected = materialize(changed.filter(col("first.batch") != col("batch")))
            # Write totals first: until the batch is in the corrections log, a retry recomputes the same deltas.
            self._totals.add(
                self._changes(
                    _select_event_version(changed, "current"), self._replaced(corrected)
                ),
                batch_id,
            )
            self._corrections.add(
                _select_event_version(corrected, "current", "seq"), batch_id
            )

    def _replaced(self, corrected: DataFrame) -> DataFrame:
        """Return each event's superseded version: its last logged correction, or else its first delivery.

        A correction has a higher `seq` than the first delivery, so predicate pushdown skips older log data.
        The rest is matched to the events in a single shuffle, so no keys are collected for a broadcast.
        """
        (first_seq,) = corrected.agg(F.min(bitwise_not("first.age"))).first()
        recent_corrections = self._corrections.read_unmerged().filter(
            col("seq") >= first_seq
        )
        first_deliveries = _select_event_version(corrected, "first").withColumn(
            "was_logged", lit(False)
        )
        versions = union_all(
            [first_deliveries, recent_corrections.withColumn("was_logged", lit(True))]
        )
        events = versions.groupBy(*EVENT_KEY).agg(
            max_by(struct(*_FIGURES), struct("was_logged", "seq")).alias("latest"),
            bool_or(~col("was_logged")).alias("is_corrected"),
        )
        return _select_event_version(events.filter("is_corrected"), "latest")

    def _changes(self, added: DataFrame, retracted: DataFrame) -> DataFrame:
        delta_columns = {
            # Sum values in separate buckets per power of 1000. Otherwise a mistyped outlier would cause
            # floating-point precision loss in the total, which retracting it would not undo.
            "magnitude": floor(log(1000.0, F.abs("pontos") + 1)),
            "alunos": col("eventos") * col("alunos"),
            "pontos": col("eventos") * col("pontos"),
        }
        events = union_all(
            [
                added.withColumn("eventos", lit(1)),
                retracted.withColumn("eventos", lit(-1)),
            ]
        )
        return self._sum_totals(
            events.dropna(subset="alunos").withColumns(delta_columns)
        )

    def _weighted_rates(self, *group_columns: str) -> DataFrame:
        rate = F.sum("pontos") / try_sum("alunos")
        return (
            self._totals.read()
            .filter(col("eventos") > 0)
            .groupBy(*group_columns)
            .agg(
                F.sum("eventos").alias("eventos"),
                try_sum("alunos").alias("alunos"),
                rate.alias("taxa"),
            )
        )

    @staticmethod
    def _sum_totals(totals: DataFrame) -> DataFrame:
        sums = [try_sum(name).alias(name) for name in ("eventos", "alunos", "pontos")]
        return totals.groupBy("ano", "uf", "hora", "magnitude").agg(*sums)


class LiveRanking(HourlyRates):
    """Ranks states by their streamed rate within each year, overwriting the ranking after every micro-batch."""

    _SCHEMA = "ano long, uf string, eventos long, taxa double, ranking long, meta_2030 double, situacao string"

    def __init__(self, spark: SparkSession, folder: str, state_targets: DataFrame):
        super().__init__(spark, folder)
        self._targets = get_final_targets(
            state_targets, STATES.place
        ).withColumnRenamed(STATES.place, "uf")
        self._ranking = VersionedTable(spark, f"{folder}/ranking")

    def read(self) -> DataFrame:
        return (
            self._ranking.read()
            if self._ranking.manifest()
            else create_local_dataframe(self.spark, [], self._SCHEMA)
        )

    def _add(self, events: DataFrame, batch_id: int) -> None:
        super()._add(events, batch_id)
        rank_window = Window.partitionBy("ano").orderBy(
            F.round("taxa", _TIE_DECIMALS).desc()
        )
        # Force a sort-merge join; otherwise Spark would collect and broadcast the targets for every micro-batch.
        targets = self._targets.hint("merge")
        ranking = (
            self._weighted_rates("ano", "uf")
            .drop("alunos")
            .withColumn("ranking", rank().over(rank_window).cast("long"))
            .join(targets, ["ano", "uf"], "left")
            .withColumn("situacao", standing(col("meta_2030") - col("taxa")))
        )
        self._ranking.replace(ranking)


class StateResults(Consumer):
    """Maintains the current rate per year, state and school network by upserting events into batch results.

    Versions are ordered by event time, then `seq`, so a late-arriving older event has no effect.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = (
            f"ano long, sigla_uf string, rede string, {RATE} double, origem string, seq long, "
            "momento timestamp"
        )
        self._results = MergedTable(
            spark, f"{folder}/results", schema, self._merge, max_parts=1
        )

    def seed(self, results: DataFrame) -> None:
        """Initialize the table from raw batch results. Subsequent calls are no-ops."""
        batch_rates = (
            results.dropna(subset=list(STATES.key))
            .groupBy(
                "ano",
                "sigla_uf",
                recode(as_key_text(results, "rede"), NETWORK_LABELS).alias("rede"),
            )
            .agg(F.max(as_number(results, RATE)).alias(RATE))
        )
        null_columns = {
            "seq": lit(None).cast("long"),
            "momento": lit(None).cast("timestamp"),
        }
        self._results.add(
            batch_rates.withColumns({"origem": lit("lote"), **null_columns}), "seed"
        )

    def sink(self, stream: DataFrame) -> DataStreamWriter:
        results = parse_valid_events(stream).select(
            "ano",
            col("uf").alias("sigla_uf"),
            "rede",
            RATE,
            lit("fluxo").alias("origem"),
            "seq",
            "momento",
        )
        return results.writeStream.foreachBatch(self._add)

    def read(self) -> DataFrame:
        return self._results.read().drop("momento")

    def _add(self, results: DataFrame, batch_id: int) -> None:
        self._results.add(results.dropna(), batch_id)

    @staticmethod
    def _merge(results: DataFrame) -> DataFrame:
        return latest_per_key(results, STATES.key, ["momento", "seq"])


def stream_hourly_state_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the message history and return hourly rates per state, with all corrections applied."""
    rates = HourlyRates(spark, new_scratch_path(spark, "hourly-rates"))
    replay_messages(data_dir, rates)
    return rates.read()


def stream_live_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the message history and return a yearly ranking of states, compared with their 2030 targets."""
    ranking = LiveRanking(
        spark,
        new_scratch_path(spark, "live-ranking"),
        read_table(spark, data_dir, STATES.targets),
    )
    replay_messages(data_dir, ranking)
    return ranking.read()


def stream_upsert_state_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed a table with the batch state results and upsert the streamed results into it."""
    results = StateResults(spark, new_scratch_path(spark, "state-results"))
    results.seed(read_table(spark, data_dir, STATES.results))
    replay_messages(data_dir, results)
    return results.read()


def _select_event_version(
    events: DataFrame, version: str, *extra_fields: str
) -> DataFrame:
    return events.select(
        *EVENT_KEY, *(f"{version}.{name}" for name in (*extra_fields, *_FIGURES))
    )
