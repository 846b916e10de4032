"""Municipal results aggregated to state, regional and national level."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from cartilha.analytics.rates import (
    ALL_AREAS,
    explode_with_total,
    load_rates,
    parse_rate,
    with_region,
    get_yearly_rates,
)
from cartilha.functions.numbers import as_number
from cartilha.functions.text import state_code
from cartilha.literacy import (
    ALL_NETWORKS,
    CRITICAL_RATE,
    LEVEL_SHARES,
    MUNICIPAL_NETWORK,
    STATE_NETWORK,
)
from cartilha.operators.cleaning import find_matching_columns
from cartilha.operators.distributions import (
    cumulative_histogram,
    gini,
    histogram,
    mean,
    quantile,
)
from cartilha.runtime import materialize
from cartilha.sources.tables import read_table, read_tables

# Rounded level shares sum to about 100; a row that reports no levels sums to 0.
_WHOLE_DISTRIBUTION = (99, 101)


def roll_up_rates(rates: DataFrame, states: DataFrame) -> DataFrame:
    """Compute yearly summary statistics of municipal rates at state, regional and national level."""
    all_areas = lit(ALL_AREAS)
    grouping_sets = [
        (col("regiao"), col("cod_uf")),
        (col("regiao"), all_areas),
        (all_areas, all_areas),
    ]
    rollup_keys = array(
        [
            struct(region.alias("regiao"), state.alias("cod_uf"))
            for region, state in grouping_sets
        ]
    )
    exploded = with_region(rates, states).select(
        "ano", inline(rollup_keys), "taxa", lit(1).alias("frequency")
    )
    group_cols = ["ano", "regiao", "cod_uf"]
    return (
        cumulative_histogram(exploded, group_cols, "taxa")
        .groupBy(*group_cols)
        .agg(
            F.sum("frequency").alias("municipios"),
            F.sum(
                when(col("taxa") < CRITICAL_RATE, col("frequency")).otherwise(0)
            ).alias("criticos"),
            mean("taxa").alias("taxa_media"),
            quantile("taxa", 0.5).alias("taxa_mediana"),
            F.min("taxa").alias("taxa_minima"),
            F.max("taxa").alias("taxa_maxima"),
        )
    )


def compute_inequality_metrics(rates: DataFrame, states: DataFrame) -> DataFrame:
    """Compute the yearly Gini index, p10, p90 and range of state means, by region and nationally."""
    state_histogram = materialize(
        histogram(with_region(rates, states), ["ano", "regiao", "cod_uf"], "taxa")
    )
    exploded = state_histogram.withColumn("regiao", explode_with_total("regiao"))
    group_cols = ["ano", "regiao"]
    distribution_stats = (
        cumulative_histogram(exploded, group_cols, "taxa")
        .groupBy(*group_cols)
        .agg(
            F.sum("frequency").alias("municipios"),
            gini("taxa").alias("gini"),
            quantile("taxa", 0.1).alias("p10"),
            quantile("taxa", 0.9).alias("p90"),
        )
    )
    state_means = exploded.groupBy(*group_cols, "cod_uf").agg(
        mean("taxa").alias("mean")
    )
    spread = state_means.groupBy(*group_cols).agg(
        (F.max("mean") - F.min("mean")).alias("amplitude_estadual")
    )
    return distribution_stats.join(spread, group_cols)


def compare_networks(results: DataFrame) -> DataFrame:
    """Compare municipal and state network rates per state and year, in municipalities that have both."""
    network_rates = results.filter(
        col("rede").isin(MUNICIPAL_NETWORK, STATE_NETWORK)
        & col("id_municipio").isNotNull()
    )
    network_rates = network_rates.select(
        "ano", "id_municipio", "rede", parse_rate(results).alias("taxa")
    )

    def max_network_rate(network: int) -> Column:
        return F.max(when(col("rede") == network, col("taxa")))

    pivoted = network_rates.groupBy("ano", "id_municipio").agg(
        max_network_rate(MUNICIPAL_NETWORK).alias("municipal"),
        max_network_rate(STATE_NETWORK).alias("estadual"),
    )
    rate_diff = col("municipal") - col("estadual")
    return (
        pivoted.filter(rate_diff.isNotNull())
        .groupBy("ano", state_code())
        .agg(
            count("*").alias("municipios"),
            avg("municipal").alias("taxa_municipal"),
            avg("estadual").alias("taxa_estadual"),
            count_if(rate_diff > 0).alias("municipal_a_frente"),
            count_if(rate_diff < 0).alias("estadual_a_frente"),
            F.max(F.abs(rate_diff)).alias("maior_diferenca"),
        )
    )


def compute_proficiency_distribution(results: DataFrame) -> DataFrame:
    """Compute the mean and cumulative share of pupils at each proficiency level, per state and year."""
    level_cols = dict(
        sorted(
            (int(name.rsplit("_", 1)[1]), name)
            for name in find_matching_columns(results, LEVEL_SHARES)
        )
    )
    shares = [
        coalesce(as_number(results, name), lit(0.0)).alias(name)
        for name in level_cols.values()
    ]
    mean_shares = (
        results.filter((col("rede") == ALL_NETWORKS) & col("id_municipio").isNotNull())
        .select("ano", "id_municipio", *shares)
        .filter(sum(map(col, level_cols.values())).between(*_WHOLE_DISTRIBUTION))
        .distinct()
        .groupBy("ano", state_code())
        .agg(
            count("*").alias("linhas"),
            *(avg(name).alias(name) for name in level_cols.values())
        )
    )
    level_structs = [
        struct(
            lit(level).cast("long").alias("nivel"),
            "linhas",
            col(level_cols[level]).alias("proporcao_media"),
            cumulative.alias("proporcao_acumulada"),
        )
        for level, cumulative in zip(
            level_cols, accumulate(map(col, level_cols.values())), strict=True
        )
    ]
    return mean_shares.select("ano", "cod_uf", inline(array(level_structs)))


def reconcile_state_rates(
    state_rates: DataFrame,
    municipal_rates: DataFrame,
    profiles: DataFrame,
    states: DataFrame,
) -> DataFrame:
    """Compare each published state rate with the population-weighted mean of its municipal rates."""
    population = col("populacao").cast("double")
    weighted_rates = (
        municipal_rates.join(profiles.filter(col("populacao") > 0), "id_municipio")
        .groupBy("ano", state_code())
        .agg(
            count("*").alias("municipios"),
            (F.sum(col("taxa") * population) / F.sum(population)).alias(
                "taxa_ponderada"
            ),
        )
    )
    state_lookup = states.select("cod_uf", "sigla_uf")
    published = state_rates.join(state_lookup, "sigla_uf", "left_semi")
    return published.join(
        weighted_rates.join(state_lookup, "cod_uf"), ["ano", "sigla_uf"], "full"
    ).select(
        "ano",
        "sigla_uf",
        col("taxa").alias("taxa_publicada"),
        coalesce("municipios", lit(0)).alias("municipios"),
        "taxa_ponderada",
        (col("taxa") - col("taxa_ponderada")).alias("diferenca"),
    )


def municipal_summary_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a dashboard table of municipal rates rolled up to state, regional and national level."""
    return roll_up_rates(
        load_rates(spark, data_dir), read_table(spark, data_dir, "estados")
    )


def regional_inequality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report yearly inequality metrics for municipal rates."""
    return compute_inequality_metrics(
        load_rates(spark, data_dir), read_table(spark, data_dir, "estados")
    )


def network_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the municipal and state school networks within the same municipalities."""
    return compare_networks(read_table(spark, data_dir, "municipio"))


def level_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distribution of pupils across proficiency levels."""
    return compute_proficiency_distribution(read_table(spark, data_dir, "municipio"))


def reconcile_states_with_municipalities(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Reconcile published state rates with population-weighted municipal rates."""
    tables = read_tables(
        spark, data_dir, ("uf", "municipio", "municipio_perfil", "estados")
    )
    state_rates = get_yearly_rates(tables["uf"], "sigla_uf")
    municipal_rates = get_yearly_rates(tables["municipio"])
    return reconcile_state_rates(
        state_rates, municipal_rates, tables["municipio_perfil"], tables["estados"]
    )
