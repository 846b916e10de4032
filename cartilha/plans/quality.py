"""Data quality checks for bronze and silver, and row-level validation of municipal results."""

from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, greatest, lit

from cartilha.functions.numbers import as_number
from cartilha.literacy import (
    BRONZE_TABLES,
    FINAL_TARGET,
    LEVEL_SHARES,
    LEVELS,
    MEAN_SCORE,
    MUNICIPALITIES,
    PARTICIPATION,
    RATE,
    RATE_RANGE,
    SCORE_RANGE,
    STATES,
    YEARLY_TARGETS,
)
from cartilha.operators.checks import (
    Bounds,
    Check,
    Completeness,
    Consistency,
    Integrity,
    Uniqueness,
    get_required_tables,
    build_range_report,
    run_checks,
    summarise_checks,
)
from cartilha.operators.cleaning import find_matching_columns
from cartilha.operators.joins import union_all
from cartilha.operators.skew import join_lookup
from cartilha.plans.bronze import CURRENT_EDITION, create_scratch_lake
from cartilha.plans.silver import build_silver, run_silver
from cartilha.runtime import run_concurrently
from cartilha.sources.lake import Lake, scratch_lake
from cartilha.sources.tables import read_tables, table_path

REPORT = "relatorio"
ACCEPTED = "municipio_aceito"
QUARANTINED = "municipio_quarentena"
FLAGS = ("incompleto", "fora_da_faixa", "conflito")

RESULT_BOUNDS = (Bounds(RATE, *RATE_RANGE), Bounds(MEAN_SCORE, *SCORE_RANGE))

# The eight checks applied on every run. Tables are referenced as `<layer>/<table>`.
STANDARD_CHECKS = (
    Completeness("bronze_uf_completude", "bronze/uf", (*STATES.key, RATE)),
    Uniqueness("bronze_uf_duplicidade", "bronze/uf", STATES.key),
    Consistency("bronze_uf_consistencia", "bronze/uf", RESULT_BOUNDS),
    Completeness(
        "bronze_municipio_completude", "bronze/municipio", (*MUNICIPALITIES.key, RATE)
    ),
    Uniqueness("bronze_municipio_duplicidade", "bronze/municipio", MUNICIPALITIES.key),
    Completeness("silver_uf_completude", "silver/uf", (*STATES.key, RATE)),
    Completeness(
        "silver_municipio_completude", "silver/municipio", (*MUNICIPALITIES.key, RATE)
    ),
    Integrity(
        "integridade_municipio_meta",
        table="bronze/municipio",
        column="id_municipio",
        parent="bronze/meta_municipio",
        parent_column="id_municipio",
    ),
)

# Additional checks on targets, pupils and referential integrity that the standard suite omits.
EXTENDED_CHECKS = (
    Completeness(
        "meta_municipio_completude",
        "meta_municipio",
        (*MUNICIPALITIES.key, FINAL_TARGET),
    ),
    Uniqueness("meta_municipio_duplicidade", "meta_municipio", MUNICIPALITIES.key),
    Uniqueness("meta_uf_duplicidade", "meta_uf", STATES.key),
    Completeness(
        "aluno_completude", "aluno", ("id_municipio", "id_escola", "rede", "presenca")
    ),
    Uniqueness("aluno_duplicidade", "aluno", ("id_aluno",)),
    Consistency("aluno_consistencia", "aluno", (Bounds("proficiencia", *SCORE_RANGE),)),
    Integrity(
        "integridade_aluno_municipio",
        "aluno",
        "id_municipio",
        "municipio",
        "id_municipio",
    ),
    Integrity(
        "integridade_perfil",
        "municipio",
        "id_municipio",
        "municipio_perfil",
        "id_municipio",
    ),
)


def run_quality(
    lake: Lake,
    bronze_date: date,
    silver_date: date,
    checks: Sequence[Check] = STANDARD_CHECKS,
) -> DataFrame:
    """Run checks on stored snapshots, write the timestamped report under `silver_date` and return it."""
    layers = {
        "bronze": (lake.bronze, bronze_date),
        "silver": (lake.silver, silver_date),
    }
    tables, lineages = {}, []
    for qualified_name in get_required_tables(checks):
        layer_name, table = qualified_name.split("/")
        layer, day = layers[layer_name]
        lineages.append(layer.lineage((table,), day))
        tables[qualified_name] = layer.read(table, day)
    report = run_checks(tables, checks).withColumn(
        "executado_em", lit(datetime.now(UTC))
    )
    lake.quality.write(REPORT, silver_date, report, " ".join(lineages))
    return lake.quality.read(REPORT, silver_date)


def flag_results(
    results: DataFrame, key_columns: Sequence[str] = MUNICIPALITIES.key
) -> DataFrame:
    """Add a boolean violation flag to the raw results for each validation rule.

    `incompleto`: a key column or the rate is missing. `fora_da_faixa`: a measure is out of
    range. `conflito`: rows with the same key have conflicting rates.
    """
    rate = as_number(results, RATE)
    conflicting_keys = (
        results.select(*key_columns, rate.alias("rate"))
        .groupBy(*key_columns)
        .agg((F.min("rate") < F.max("rate")).alias("conflito"))
        .filter("conflito")
        .dropna()
    )
    is_incomplete = rate.isNull()
    is_out_of_range = lit(False)
    for name in key_columns:
        is_incomplete |= col(name).isNull()
    for bounds in RESULT_BOUNDS:
        is_out_of_range |= bounds.excludes(as_number(results, bounds.column))
    flagged = results.withColumns(
        {"incompleto": is_incomplete, "fora_da_faixa": is_out_of_range}
    )
    return join_lookup(flagged, conflicting_keys, key_columns).fillna(
        {"conflito": False}
    )


def quarantine_invalid_results(lake: Lake, day: date) -> DataFrame:
    """Split the bronze municipal results into an accepted and a quarantined table.

    Returns the quarantined rows with all original columns and their violation flags.
    """
    lineage = lake.bronze.lineage((MUNICIPALITIES.results,), day)
    flagged = flag_results(lake.bronze.read(MUNICIPALITIES.results, day))
    is_invalid = greatest(*FLAGS)
    outputs = {
        ACCEPTED: flagged.filter(~is_invalid).drop(*FLAGS),
        QUARANTINED: flagged.filter(is_invalid),
    }
    run_concurrently(
        lake.spark,
        lambda table: lake.quality.write(table, day, outputs[table], lineage),
        outputs,
    )
    return lake.quality.read(QUARANTINED, day)


def quality_suite_job(
    spark: SparkSession, data_dir: str, day: date = CURRENT_EDITION
) -> DataFrame:
    """Write the silver tables, run the standard checks on the snapshots and return the results."""
    lake = create_scratch_lake(spark, data_dir, day)
    run_silver(lake, day, day)
    return run_quality(lake, day, day).select(
        "verificacao", "coluna", "violacoes", "percentual", "passou"
    )


def quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise how many of the standard checks pass and which ones fail."""
    bronze = read_tables(spark, data_dir, BRONZE_TABLES)
    tables = {f"bronze/{table}": df for table, df in bronze.items()}
    for level in LEVELS:
        tables[f"silver/{level.results}"] = build_silver(
            bronze[level.results], bronze[level.targets], level
        )
    return summarise_checks(run_checks(tables, STANDARD_CHECKS))


def extended_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run completeness, uniqueness, range and integrity checks on targets, pupils and profiles."""
    report = run_checks(
        read_tables(spark, data_dir, get_required_tables(EXTENDED_CHECKS)),
        EXTENDED_CHECKS,
    )
    examples = array_join("exemplos", ",").alias("exemplos")
    return report.select("verificacao", "coluna", "violacoes", examples, "passou")


def check_municipal_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report values below and above the valid range for each measure in the municipal tables."""
    results, targets = read_tables(spark, data_dir, MUNICIPALITIES.tables).values()
    share_bounds = [
        Bounds(name, minimum=0) for name in find_matching_columns(results, LEVEL_SHARES)
    ]
    target_bounds = [
        Bounds(name, maximum=100)
        for name in find_matching_columns(targets, YEARLY_TARGETS)
    ]
    reports = {
        MUNICIPALITIES.results: build_range_report(
            results, [*RESULT_BOUNDS, *share_bounds]
        ),
        MUNICIPALITIES.targets: build_range_report(
            targets, [*target_bounds, Bounds(PARTICIPATION, 0, 100)]
        ),
    }
    return union_all(
        report.select(lit(table).alias("tabela"), "*")
        for table, report in reports.items()
    )


def quarantine_bad_results(
    spark: SparkSession, data_dir: str, day: date = CURRENT_EDITION
) -> DataFrame:
    """Validate the municipal results and return the quarantined rows with their violation flags."""
    lake = scratch_lake(spark)
    lake.bronze.adopt(
        MUNICIPALITIES.results, day, table_path(data_dir, MUNICIPALITIES.results)
    )
    return quarantine_invalid_results(lake, day).select(
        *MUNICIPALITIES.key, RATE, MEAN_SCORE, *FLAGS
    )
