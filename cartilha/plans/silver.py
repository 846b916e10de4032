"""Silver layer: cleaned results joined to their targets, with the gap to the 2030 target."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from cartilha.functions.text import named
from cartilha.literacy import (
    FINAL_TARGET,
    GAP,
    LEVEL_SHARES,
    LEVELS,
    LITERACY_LEVEL,
    MEAN_SCORE,
    MUNICIPALITIES,
    NETWORK_LABELS,
    PARTICIPATION,
    RATE,
    STATES,
    YEARLY_TARGETS,
    Level,
)
from cartilha.operators.cleaning import (
    CleaningRules,
    clean,
    get_measure_columns,
    filter_and_standardise,
)
from cartilha.operators.joins import union_all
from cartilha.operators.skew import find_skewed_keys, join_salted
from cartilha.plans.bronze import CURRENT_EDITION, create_scratch_lake
from cartilha.runtime import run_concurrently
from cartilha.sources.lake import Lake
from cartilha.sources.tables import read_table, read_tables

log = logging.getLogger(__name__)

_KEY_RULES = CleaningRules(required_integers=("ano",), labels={"rede": NETWORK_LABELS})


@dataclass(frozen=True)
class SilverOutcome:
    """Counts of rows written to a silver table and duplicates removed from each of its inputs."""

    table: str
    rows_written: int
    duplicates_removed: dict[str, int]


def result_rules(level: Level) -> CleaningRules:
    """Return cleaning rules for results. Null level shares become 0; null rates and scores stay null."""
    return replace(
        _KEY_RULES,
        text_keys=(level.place,),
        integer_codes=(MUNICIPALITIES.place, "rede"),
        measures=(RATE, MEAN_SCORE),
        zero_filled_families=(LEVEL_SHARES,),
    )


def target_rules(level: Level) -> CleaningRules:
    """Return cleaning rules for targets. Every yearly target column present is a measure; nulls are kept."""
    return replace(
        _KEY_RULES,
        text_keys=(level.place,),
        integer_codes=(MUNICIPALITIES.place,),
        measures=(RATE, LITERACY_LEVEL, PARTICIPATION),
        measure_families=(YEARLY_TARGETS,),
    )


def rules_by_table(level: Level) -> dict[str, CleaningRules]:
    return {level.results: result_rules(level), level.targets: target_rules(level)}


def build_silver(
    results: DataFrame,
    targets: DataFrame,
    level: Level,
    key_filters: Mapping[str, int | str] | None = None,
    counters: Sequence[Observation] = (),
    distinct_first: bool = False,
) -> DataFrame:
    """Clean raw results and targets, left-join them and add the gap to the 2030 target.

    All target measures except the rate are included. Conflicting targets for a join key each produce
    a row. Result columns whose names collide with target columns get the suffix `_resultado`.

    `key_filters` selects rows by cleaned key value. Both inputs are filtered on read because Spark
    cannot infer that pushdown across a null-safe join. The two `counters`, for results and targets,
    observe the distinct row count (`rows`) and the row count before deduplication (`copies`).

    Results are deduplicated in the join's shuffle. With `distinct_first` they are deduplicated in a
    separate shuffle, like the targets, which returns the same rows in a different order.
    """
    inputs = [
        filter_and_standardise(results, result_rules(level), key_filters or {}),
        filter_and_standardise(targets, target_rules(level), key_filters or {}),
    ]
    skewed_keys = [find_skewed_keys(df, level.key) for df in inputs]
    results_counter, targets_counter = counters or (None, None)
    results = _deduplicate(inputs[0], results_counter) if distinct_first else inputs[0]
    # Deduplicate targets first: a left join may skip target rows, so it cannot count their duplicates.
    targets = _deduplicate(inputs[1], targets_counter)

    target_measures = [
        name
        for name in get_measure_columns(targets, target_rules(level))
        if name != RATE
    ]
    results = results.withColumnsRenamed(
        {name: f"{name}_resultado" for name in target_measures}
    )
    targets = targets.select(*level.key, *map(named, target_measures))
    joined = join_salted(
        results,
        targets,
        level.key,
        *skewed_keys,
        distinct=not distinct_first,
        counter=results_counter,
    )
    return joined.withColumn(GAP, col(FINAL_TARGET) - col(RATE))


def load_silver(
    spark: SparkSession,
    data_dir: str,
    level: Level,
    key_filters: Mapping[str, int | str] | None = None,
) -> DataFrame:
    """Run `build_silver` on the tables in `data_dir` without writing any output."""
    results, targets = read_tables(spark, data_dir, level.tables).values()
    return build_silver(results, targets, level, key_filters)


def run_silver(
    lake: Lake,
    bronze_date: date,
    run_date: date,
    levels: Sequence[Level] = LEVELS,
    resume: bool = False,
    distinct_first: bool = False,
) -> list[SilverOutcome]:
    """Build the silver snapshots for `run_date` from the bronze snapshots for `bronze_date`.

    Nothing is written if an input is missing. With `resume`, snapshots already built from the
    current version of their inputs are skipped. `distinct_first` is passed to `build_silver`.
    """
    lineages = {
        level: lake.bronze.lineage(level.tables, bronze_date) for level in levels
    }

    def should_skip(level: Level) -> bool:
        return resume and lake.silver.is_built_from(
            level.results, run_date, lineages[level]
        )

    def build_snapshot(level: Level) -> SilverOutcome:
        bronze_dfs = [lake.bronze.read(table, bronze_date) for table in level.tables]
        counters = [Observation() for _ in bronze_dfs]
        silver_df = build_silver(
            *bronze_dfs, level, counters=counters, distinct_first=distinct_first
        )
        manifest = lake.silver.write(
            level.results, run_date, silver_df, lineages[level]
        )
        duplicate_counts = _count_removed_duplicates(lake, level, bronze_date, counters)
        log.info(
            "silver/%s: %d rows written, duplicates removed: %s",
            level.results,
            manifest.rows,
            duplicate_counts,
        )
        return SilverOutcome(level.results, manifest.rows, duplicate_counts)

    return run_concurrently(
        lake.spark,
        build_snapshot,
        [level for level in levels if not should_skip(level)],
    )


def clean_municipal_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated municipal results with standardised school networks, IDs and numbers."""
    return clean(read_table(spark, data_dir, "municipio"), result_rules(MUNICIPALITIES))


def clean_municipal_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated municipal targets with standardised school networks, IDs and numbers."""
    return clean(
        read_table(spark, data_dir, "meta_municipio"), target_rules(MUNICIPALITIES)
    )


def silver_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned state results with their targets and the gap to the 2030 target."""
    return load_silver(spark, data_dir, STATES)


def silver_municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned municipal results with their targets and the gap to the 2030 target."""
    return load_silver(spark, data_dir, MUNICIPALITIES)


def silver_job(
    spark: SparkSession, data_dir: str, day: date = CURRENT_EDITION
) -> DataFrame:
    """Write both silver tables, then summarise them by year and school network."""
    lake = create_scratch_lake(spark, data_dir, day)
    run_silver(lake, day, day)
    silver_df = union_all(
        lake.silver.history(level.results).select(
            lit(level.results).alias("tabela"),
            "ano",
            "rede",
            "processamento_date",
            RATE,
            FINAL_TARGET,
            GAP,
        )
        for level in LEVELS
    )
    return silver_df.groupBy("tabela", "ano", "rede", "processamento_date").agg(
        count("*").alias("registros"),
        count(FINAL_TARGET).alias("com_meta"),
        count_if(col(RATE).isNull()).alias("sem_taxa"),
        F.min(GAP).alias("distancia_minima"),
        F.max(GAP).alias("distancia_maxima"),
    )


def _deduplicate(df: DataFrame, counter: Observation | None) -> DataFrame:
    row_counts = df.groupBy(*map(named, df.columns)).agg(count("*").alias("_copies"))
    if counter:
        row_counts = row_counts.observe(
            counter, count("*").alias("rows"), F.sum("_copies").alias("copies")
        )
    return row_counts.drop("_copies")


def _count_removed_duplicates(
    lake: Lake, level: Level, day: date, counters: Sequence[Observation]
) -> dict[str, int]:
    """Count duplicates per table from observed metrics, recounting unless they cover each input row once.

    Observed counts are unreliable when Spark reruns a stage or skips a join with an empty side.
    """
    input_counts = {
        table: lake.bronze.manifest(table, day).rows for table in level.tables
    }
    duplicate_counts = {}
    for (table, rules), counter in zip(
        rules_by_table(level).items(), counters, strict=True
    ):
        is_exact = (
            all(input_counts.values()) and counter.get["copies"] == input_counts[table]
        )
        distinct_count = (
            counter.get["rows"]
            if is_exact
            else clean(lake.bronze.read(table, day), rules).count()
        )
        duplicate_counts[table] = input_counts[table] - distinct_count
    return duplicate_counts
