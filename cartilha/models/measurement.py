"""Reliability of the test results: audit samples, sampling errors and nonresponse weights."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from cartilha.analytics.pupils import (
    SCORE,
    get_enrolled_pupils,
    is_literate,
    is_scored,
    get_scored_pupils,
)
from cartilha.functions.numbers import percent
from cartilha.functions.text import state_code
from cartilha.operators.ordering import with_ranks
from cartilha.operators.sampling import bootstrap_ratio_error, stratified_sample
from cartilha.operators.two_way import rake
from cartilha.sources.tables import read_table

# Round for reproducibility: further digits depend on the order in which the resamples are summed.
_DECIMALS = 9


def audit_sample(records: DataFrame, one_in: int = 100, seed: int = 0) -> DataFrame:
    """Draw an equal-probability sample of scored pupils within each year, state and school network.

    `peso` is the sampling weight: the number of pupils that each sampled pupil represents.
    """
    strata = ["ano", "cod_uf", "rede"]
    pupils = (
        records.filter(is_scored())
        .withColumn("cod_uf", state_code())
        .select(*strata, "id_aluno", SCORE)
    )
    sample = with_ranks(
        stratified_sample(pupils, strata, "id_aluno", one_in, seed),
        strata,
        "id_aluno",
        [],
    )
    return sample.select(
        *strata,
        col("position").alias("ordem"),
        "id_aluno",
        SCORE,
        col("weight").alias("peso"),
    )


def state_rate_errors(
    records: DataFrame, resamples: int = 500, min_schools: int = 30, seed: int = 0
) -> DataFrame:
    """Compute each state's rate and its standard error, using a cluster bootstrap over schools.

    Results within a school are correlated, so resampling pupils would understate the error.
    The error is null for states with fewer than `min_schools` schools.
    """
    group_keys = ["ano", "cod_uf"]
    school_counts = (
        get_scored_pupils(records, "id_municipio", "id_escola")
        .groupBy("ano", state_code(), "id_escola")
        .agg(count("*").alias("scored"), count_if(is_literate()).alias("literate"))
    )
    standard_error = when(
        col("clusters") >= min_schools, F.round(col("error") * 100, _DECIMALS)
    )
    return bootstrap_ratio_error(
        school_counts, group_keys, "literate", "scored", resamples, seed
    ).select(
        *group_keys,
        col("clusters").alias("escolas"),
        col("scored").alias("avaliados"),
        percent(col("literate"), col("scored")).alias("taxa"),
        standard_error.alias("erro_padrao"),
    )


def compute_nonresponse_weights(records: DataFrame) -> DataFrame:
    """Compute raking weights so that scored pupils sum to enrolled totals by municipality and by network."""
    cell_keys = ["ano", "id_municipio", "rede"]
    cell_counts = (
        get_enrolled_pupils(
            records.withColumn("scored", is_scored()), "id_municipio", "rede"
        )
        .groupBy(*cell_keys)
        .agg(count("*").alias("alunos"), count_if("scored").alias("avaliados"))
        .filter(col("avaliados") > 0)
    )
    weighted = rake(cell_counts, *cell_keys, observed="avaliados", wanted="alunos")
    return weighted.select(*cell_counts.columns, col("weight").alias("peso"))


def stratified_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible 1% stratified sample of the test records for auditing."""
    return audit_sample(read_table(spark, data_dir, "aluno"))


def bootstrap_rate_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the sampling error of each state's literacy rate."""
    return state_rate_errors(read_table(spark, data_dir, "aluno"))


def rake_nonresponse_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute nonresponse weights so that tested pupils represent all enrolled pupils."""
    return compute_nonresponse_weights(read_table(spark, data_dir, "aluno"))
