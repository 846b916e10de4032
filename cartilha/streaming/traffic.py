"""Batch audits of the message history: overwrites, lateness, routing and stream/batch reconciliation."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    max_by,
    min_by,
    sha2,
    unhex,
    unix_micros,
    when,
    xxhash64,
)

from cartilha.analytics.rates import parse_rate
from cartilha.functions.text import as_key_text, recode
from cartilha.functions.times import DAY, HOUR, MICROS_PER_SECOND, MINUTE, utc_day
from cartilha.literacy import NETWORK_LABELS, RATE, STATES
from cartilha.operators.ordering import latest_per_key
from cartilha.runtime import new_scratch_path
from cartilha.sources.tables import read_table
from cartilha.sources.versioned import VersionedTable
from cartilha.streaming.events import EVENT_KEY, PUPILS_TESTED, load_events

# Inclusive upper bound of each delay bucket, in microseconds.
_DELAY_BUCKETS = {
    "adiantadas": -1,
    "ate_1min": MINUTE * MICROS_PER_SECOND,
    "ate_1h": HOUR * MICROS_PER_SECOND,
    "ate_1dia": DAY * MICROS_PER_SECOND,
}

# 2**14 registers per HyperLogLog sketch: at most 16 KB, with a standard error near 0.8%.
_SKETCH_PRECISION = 14


def find_redelivered_events(events: DataFrame) -> DataFrame:
    """Return events delivered more than once. One version means exact duplicates; more mean overwrites."""
    versions = events.groupBy(*EVENT_KEY, unhex(sha2("body", 256))).agg(
        count("*").alias("deliveries"),
        F.min("seq").alias("first"),
        F.max("seq").alias("last"),
        F.min(RATE).alias("rate"),
    )
    return (
        versions.groupBy(*EVENT_KEY)
        .agg(
            F.sum("deliveries").alias("entregas"),
            count("*").alias("versoes"),
            F.min("first").alias("primeiro_seq"),
            F.max("last").alias("ultimo_seq"),
            min_by("rate", "first").alias("taxa_inicial"),
            max_by("rate", "last").alias("taxa_final"),
        )
        .filter(col("entregas") > 1)
    )


def count_messages_by_delay(events: DataFrame) -> DataFrame:
    """Count messages per state and UTC arrival date, bucketed by the delay from event time to arrival."""
    delays = events.select(
        "uf",
        utc_day(col("recebido_em")).alias("dia"),
        (unix_micros("recebido_em") - unix_micros("momento")).alias("delay"),
    )
    delay = col("delay")
    bounds = list(_DELAY_BUCKETS.values())
    conditions = [
        delay <= bounds[0],
        *((delay > low) & (delay <= high) for low, high in pairwise(bounds)),
    ]
    return delays.groupBy("uf", "dia").agg(
        count("*").alias("mensagens"),
        count_if(delay.isNull()).alias("sem_horario"),
        *(
            count_if(condition).alias(name)
            for name, condition in zip(_DELAY_BUCKETS, conditions, strict=True)
        ),
        count_if(delay > bounds[-1]).alias("mais_1dia"),
    )


def build_daily_id_sketches(events: DataFrame) -> DataFrame:
    """Return the message count and a mergeable HLL sketch of event ids per state and UTC arrival date."""
    day = utc_day(col("recebido_em")).cast("string").alias("dia")
    sketch = hll_sketch_agg(xxhash64("evento_id"), _SKETCH_PRECISION)
    return events.groupBy("uf", day).agg(
        count("*").alias("mensagens"), sketch.alias("sketch")
    )


def estimate_distinct_ids(sketches: DataFrame) -> DataFrame:
    """Estimate distinct ids per state and day, merging the same sketches to compute totals (`*`)."""
    merged = sketches.cube("uf", "dia").agg(
        F.sum("mensagens").alias("mensagens"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("ids_distintos"),
    )
    return merged.fillna("*", ["uf", "dia"])


def find_routing_errors(events: DataFrame, states: DataFrame) -> DataFrame:
    """Count valid messages with an unknown state or a missing or mismatched routing attribute."""
    state_lookup = states.select(col("sigla_uf").alias("uf"), "cod_uf")
    error_type = (
        when(col("cod_uf").isNull(), "uf_desconhecida")
        .when(col("atributo").isNull(), "sem_atributo")
        .when(col("atributo") != col("uf"), "divergente")
    )
    return (
        events.groupBy("uf", col("sigla_uf").alias("atributo"))
        .agg(count("*").alias("mensagens"), F.min("seq").alias("exemplo_seq"))
        .join(state_lookup, "uf", "left")
        .select(
            "uf", "atributo", error_type.alias("problema"), "mensagens", "exemplo_seq"
        )
        .dropna(subset="problema")
    )


def compare_with_batch(events: DataFrame, results: DataFrame) -> DataFrame:
    """Compare the pupil-weighted streamed rate with the published rate per year, state and school network."""
    latest_events = latest_per_key(
        events.select(*EVENT_KEY, "seq", "rede", RATE, PUPILS_TESTED),
        EVENT_KEY,
        ["seq"],
    )
    pupils = col(PUPILS_TESTED).cast("double")
    streamed = (
        latest_events.filter(
            col("rede").isNotNull() & col(RATE).isNotNull() & (pupils > 0)
        )
        .groupBy("ano", col("uf").alias("sigla_uf"), "rede")
        .agg(
            count("*").alias("eventos"),
            (F.sum(col(RATE) * pupils) / F.sum(pupils)).alias("taxa_fluxo"),
        )
    )
    network = recode(as_key_text(results, "rede"), NETWORK_LABELS).alias("rede")
    published = results.groupBy("ano", "sigla_uf", network).agg(
        F.max(parse_rate(results)).alias("taxa_lote")
    )
    joined = streamed.join(published, list(STATES.key), "left")
    return joined.withColumn("diferenca", col("taxa_fluxo") - col("taxa_lote"))


def overwritten_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stored events that were redelivered or overwritten with different content."""
    return find_redelivered_events(load_events(spark, data_dir))


def event_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the delay between event time and arrival in the queue."""
    return count_messages_by_delay(load_events(spark, data_dir))


def approx_distinct_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store an HLL sketch of event ids per state and day, and estimate distinct counts from the sketches."""
    sketches = VersionedTable(spark, new_scratch_path(spark, "id-sketches"))
    sketches.replace(build_daily_id_sketches(load_events(spark, data_dir)))
    return estimate_distinct_ids(sketches.read())


def misrouted_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report events that a subscriber filtering by state would miss, or that have an unknown state."""
    return find_routing_errors(
        load_events(spark, data_dir), read_table(spark, data_dir, "estados")
    )


def streamed_vs_published(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the difference between streamed rates and those published by the batch pipeline."""
    return compare_with_batch(
        load_events(spark, data_dir), read_table(spark, data_dir, STATES.results)
    )
