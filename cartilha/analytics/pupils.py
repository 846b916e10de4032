"""The literacy indicator and related metrics, computed from pupil test records."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    lit,
    when,
)

from cartilha.analytics.rates import (
    UNKNOWN,
    explode_with_total,
    load_rates,
    with_region,
)
from cartilha.functions.numbers import percent
from cartilha.functions.text import state_code
from cartilha.literacy import (
    ALL_NETWORKS_LABEL,
    CRITICAL_RATE,
    LITERATE_SCORE,
    SCORE_RANGE,
)
from cartilha.operators.distributions import (
    approximate_percentiles,
    with_cume_dist_by_histogram,
    with_cume_dist_by_window,
)
from cartilha.operators.ordering import with_ranks
from cartilha.operators.skew import join_lookup
from cartilha.runtime import choose_num_partitions, materialize_as_parquet
from cartilha.sources.tables import read_table

SCORE = "proficiencia"

# Approximate cap on records per task, since deduplication holds all of a task's pupils in memory.
_RECORDS_PER_TASK = 500_000


def is_scored() -> Column:
    """Check whether the pupil attended the test and has a score in the valid range."""
    return col("presenca") & col(SCORE).between(*SCORE_RANGE)


def is_literate() -> Column:
    return col(SCORE) >= LITERATE_SCORE


def get_enrolled_pupils(records: DataFrame, *required_cols: str) -> DataFrame:
    """Drop records with a null in any of `required_cols`, then deduplicate by pupil ID.

    The records are counted and, if too many for one task, repartitioned first, so larger inputs
    increase the task count rather than the task size. Deduplicating before that shuffle would hold
    every pupil of a file split in memory.
    """
    for col_name in required_cols:
        records = records.filter(col(col_name).isNotNull())
    min_partitions = math.ceil(records.count() / _RECORDS_PER_TASK)
    if min_partitions > 1:
        records = records.repartition(
            max(min_partitions, choose_num_partitions(records)), "id_aluno"
        )
    return records.dropDuplicates(["id_aluno"])


def get_scored_pupils(records: DataFrame, *required_cols: str) -> DataFrame:
    """Filter to records with a valid score, then deduplicate with `get_enrolled_pupils`."""
    return get_enrolled_pupils(records.filter(is_scored()), *required_cols)


def compute_literacy_indicator(records: DataFrame) -> DataFrame:
    """Compute rate, mean score and participation per year, municipality and network, plus all-network totals."""
    network = coalesce(col("rede").cast("string"), lit(UNKNOWN))
    pupils = get_enrolled_pupils(
        records.withColumn(SCORE, when(is_scored(), col(SCORE))), "id_municipio"
    )
    enrolled_count = count("*")
    scored_count = count(SCORE)
    literate_count = count_if(is_literate())
    return (
        pupils.withColumn("rede", explode(array(network, lit(ALL_NETWORKS_LABEL))))
        .groupBy("ano", "id_municipio", "rede")
        .agg(
            enrolled_count.alias("alunos"),
            scored_count.alias("avaliados"),
            literate_count.alias("alfabetizados"),
            percent(literate_count, scored_count).alias("taxa_alfabetizacao"),
            avg(SCORE).alias("media_portugues"),
            percent(scored_count, enrolled_count).alias("percentual_participacao"),
        )
    )


def compare_with_published(records: DataFrame, rates: DataFrame) -> DataFrame:
    """Compare rates computed from pupil records with published rates, for the years that have records."""
    computed = (
        get_scored_pupils(records, "id_municipio")
        .groupBy("ano", "id_municipio")
        .agg(
            count("*").alias("avaliados"),
            percent(count_if(is_literate()), count("*")).alias("taxa_calculada"),
        )
    )
    years = broadcast(records.select("ano").distinct())
    published = rates.join(years, "ano", "left_semi")
    match_status = when(col("taxa").isNull(), "so_alunos").when(
        col("avaliados").isNull(), "so_publicada"
    )
    return computed.join(published, ["ano", "id_municipio"], "full").select(
        "ano",
        "id_municipio",
        coalesce("avaliados", lit(0)).alias("avaliados"),
        "taxa_calculada",
        col("taxa").alias("taxa_publicada"),
        match_status.otherwise("ambas").alias("situacao"),
    )


def rank_schools(records: DataFrame, min_pupils: int = 10) -> DataFrame:
    """Rank schools by rate per municipality and year. Those below `min_pupils` count only in the municipal rate."""
    municipality_keys = ["ano", "id_municipio"]
    schools = (
        get_scored_pupils(records, "id_municipio", "id_escola")
        .groupBy(*municipality_keys, "id_escola")
        .agg(
            count("*").alias("avaliados"),
            count_if(is_literate()).alias("alfabetizados"),
        )
    )
    # Small schools get a null rate, so they sort last and do not affect other schools' ranks.
    rate = when(
        col("avaliados") >= min_pupils, percent(col("alfabetizados"), col("avaliados"))
    )
    ranked = with_ranks(
        schools.withColumn("taxa", rate),
        municipality_keys,
        "taxa",
        ["id_escola"],
        descending=True,
    )
    municipal_rates = ranked.groupBy(*municipality_keys).agg(
        percent(F.sum("alfabetizados"), F.sum("avaliados")).alias("taxa_municipio")
    )
    eligible_schools = ranked.dropna(subset="taxa").select(
        *schools.columns, "taxa", col("rank").alias("ranking")
    )
    return join_lookup(eligible_schools, municipal_rates, municipality_keys)


def compute_score_percentile_ranks(records: DataFrame) -> DataFrame:
    """Compute each scored pupil's national and municipal percentile rank (percentage at or below their score)."""
    pupils = materialize_as_parquet(
        get_scored_pupils(records).select("id_aluno", "ano", "id_municipio", SCORE)
    )
    cume_dists = with_cume_dist_by_histogram(pupils, ["ano"], SCORE, "national")
    cume_dists = with_cume_dist_by_window(
        cume_dists, ["ano", "id_municipio"], SCORE, "local"
    )
    return cume_dists.select(
        *pupils.columns,
        (col("national") * 100).alias("percentil_nacional"),
        when(col("id_municipio").isNotNull(), col("local") * 100).alias(
            "percentil_municipal"
        ),
    )


def simulate_uplift_scenarios(
    records: DataFrame,
    rates: DataFrame,
    states: DataFrame,
    gains: Sequence[int] = (0, 5, 10, 20, 40),
) -> DataFrame:
    """Simulate each region's rate if every pupil in its critical municipalities scored `ganho` more points."""
    uplifted_counts = [count_if(col(SCORE) >= LITERATE_SCORE - gain) for gain in gains]
    municipalities = (
        get_scored_pupils(records, "id_municipio")
        .groupBy("id_municipio", "ano")
        .agg(
            count("*").alias("scored"),
            count_if(is_literate()).alias("literate"),
            array(uplifted_counts).alias("lifted"),
        )
        .join(rates, ["id_municipio", "ano"], "left")
    )
    is_critical = col("taxa") < CRITICAL_RATE
    gain_values = lit(list(gains)).cast("array<long>").alias("ganho")
    scenarios = with_region(municipalities, states).select(
        "ano",
        "regiao",
        "taxa",
        "scored",
        "literate",
        inline(arrays_zip(gain_values, "lifted")),
    )
    literate_count = F.sum(when(is_critical, col("lifted")).otherwise(col("literate")))
    return scenarios.groupBy("ano", "regiao", "ganho").agg(
        F.sum("scored").alias("avaliados"),
        F.sum(when(is_critical, col("scored")).otherwise(0)).alias("alcancados"),
        literate_count.alias("alfabetizados"),
        percent(literate_count, F.sum("scored")).alias("taxa"),
    )


def decompose_variance(records: DataFrame) -> DataFrame:
    """Decompose each year's score variance into state, municipality, school and pupil components.

    Groups are rolled up one level at a time. Each step computes the sum of squares between a group's
    members and carries the lower-level sums forward, which avoids joining means back to pupil rows.
    """
    hierarchy_cols = ["ano", "cod_uf", "id_municipio", "id_escola"]
    levels = ["aluno", "escola", "municipio", "estado"]
    centred_score = col(SCORE) - sum(SCORE_RANGE) / 2
    groups = get_scored_pupils(records, "id_municipio", "id_escola").withColumns(
        {"cod_uf": state_code(), "size": lit(1), "mean": centred_score}
    )
    group_size = F.sum("size")
    weighted_sum = F.sum(col("size") * col("mean"))
    sum_of_squares = (
        F.sum(col("size") * col("mean") * col("mean"))
        - weighted_sum * weighted_sum / group_size
    )
    all_equal = F.min("mean") == F.max("mean")
    for step, level in enumerate(levels):
        groups = groups.groupBy(*hierarchy_cols[: len(hierarchy_cols) - step]).agg(
            group_size.alias("size"),
            when(all_equal, F.min("mean"))
            .otherwise(weighted_sum / group_size)
            .alias("mean"),
            when(all_equal, 0.0)
            .otherwise(greatest(sum_of_squares, lit(0.0)))
            .alias(level),
            *(F.sum(lower_level).alias(lower_level) for lower_level in levels[:step]),
        )
    components = groups.withColumn("total", sum(map(col, levels))).unpivot(
        ["ano", "size", "total"], levels, "nivel", "squares"
    )
    return components.select(
        "ano",
        "nivel",
        (col("squares") / col("size")).alias("variancia"),
        percent(col("squares"), col("total")).alias("percentual"),
    )


def estimate_score_quantiles(
    records: DataFrame, percentiles: Sequence[int] = (10, 25, 50, 75, 90)
) -> DataFrame:
    """Compute approximate score percentiles per year, by state and nationally (`*`)."""
    pupils = get_scored_pupils(records).withColumn(
        "cod_uf", explode_with_total(coalesce(state_code(), lit(UNKNOWN)))
    )
    estimates = approximate_percentiles(
        pupils, ["ano", "cod_uf"], SCORE, percentiles, rank_error=0.005
    )
    return estimates.select(
        "ano", "cod_uf", "percentil", col("group_size").alias("avaliados"), "valor"
    )


def pupil_literacy_indicator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of pupils scoring at least 743 points, per year, municipality and network."""
    return compute_literacy_indicator(read_table(spark, data_dir, "aluno"))


def indicator_vs_published(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile published municipal rates with the pupil records."""
    return compare_with_published(
        read_table(spark, data_dir, "aluno"), load_rates(spark, data_dir)
    )


def school_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank schools with at least ten scored pupils within their municipality and year."""
    return rank_schools(read_table(spark, data_dir, "aluno"))


def pupil_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each scored pupil's exact national and municipal percentile rank."""
    return compute_score_percentile_ranks(read_table(spark, data_dir, "aluno"))


def intervention_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate regional rates if scores in critical municipalities rose by 0 to 40 points."""
    records = read_table(spark, data_dir, "aluno")
    states = read_table(spark, data_dir, "estados")
    return simulate_uplift_scenarios(records, load_rates(spark, data_dir), states)


def score_variance_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of score variance at the state, municipality, school and pupil levels."""
    return decompose_variance(read_table(spark, data_dir, "aluno"))


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and the 10th and 90th percentiles of pupil scores."""
    return estimate_score_quantiles(read_table(spark, data_dir, "aluno"))
