"""Municipal rankings and year-over-year trends."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    desc_nulls_last,
    lead,
    max_by,
    row_number,
    when,
)

from cartilha.analytics.rates import load_rates, parse_rate, previous_year_value
from cartilha.functions.text import state_code
from cartilha.literacy import ALL_NETWORKS, CRITICAL_RATE
from cartilha.operators.distributions import histogram
from cartilha.operators.ordering import top_n_per_group, with_ranks, with_running_total
from cartilha.operators.skew import join_lookup
from cartilha.plans.gold import change_columns
from cartilha.sources.tables import read_table, read_tables


def rank_municipalities(rates: DataFrame) -> DataFrame:
    """Compute yearly national and state ranks by rate, plus a tie-broken national position."""
    rates_with_state = rates.withColumn("cod_uf", state_code())
    ranked = with_ranks(
        rates_with_state, ["ano"], "taxa", ["id_municipio"], descending=True
    )
    state_keys = ["ano", "cod_uf"]
    totals = with_running_total(
        histogram(ranked, state_keys, "taxa"), state_keys, "taxa", "frequency"
    )
    higher_counts = totals.select(
        *state_keys, "taxa", (col("group_total") - col("running_total")).alias("above")
    )
    return join_lookup(ranked, higher_counts, [*state_keys, "taxa"]).select(
        "ano",
        "id_municipio",
        "cod_uf",
        "taxa",
        col("rank").alias("ranking_nacional"),
        (col("above") + 1).alias("ranking_estadual"),
        col("position").alias("posicao"),
    )


def get_lowest_rates_per_state(
    rates: DataFrame, profiles: DataFrame, count: int = 10
) -> DataFrame:
    """Return the `count` lowest rates per state and year, with municipality names."""
    rates_with_state = rates.withColumn("cod_uf", state_code())
    lowest_rates = top_n_per_group(
        rates_with_state, ["ano", "cod_uf"], ["taxa", "id_municipio"], count
    )
    is_critical = (col("taxa") < CRITICAL_RATE).alias("critico")
    return lowest_rates.join(profiles, "id_municipio", "left").select(
        "ano", "cod_uf", "posicao", "id_municipio", "nome", "taxa", is_critical
    )


def compute_yearly_changes(
    rates: DataFrame, key_col: str = "id_municipio"
) -> DataFrame:
    """Return each rate with the previous year's rate, the year-over-year change and its direction."""
    pairs = rates.withColumn(
        "taxa_anterior", previous_year_value("taxa", key_col)
    ).dropna(subset="taxa_anterior")
    change_cols = change_columns(col("taxa_anterior"), col("taxa"))
    return pairs.select(key_col, "ano", "taxa_anterior", "taxa", *change_cols)


def find_decline_streaks(rates: DataFrame, min_declines: int = 2) -> DataFrame:
    """Find streaks of consecutive yearly declines and flag those that include the latest known rate."""
    year_window = Window.partitionBy("id_municipio").orderBy("ano")
    window_cols = {
        "before": previous_year_value("taxa"),
        "is_latest": lead("ano").over(year_window).isNull(),
    }
    declines = rates.withColumns(window_cols).filter(col("taxa") < col("before"))
    # Gaps and islands: the year minus the row number is constant within a streak.
    return (
        declines.withColumn("run", col("ano") - row_number().over(year_window))
        .groupBy("id_municipio", "run")
        .agg(
            (F.min("ano") - 1).alias("ano_inicio"),
            F.max("ano").alias("ano_fim"),
            F.count("*").alias("quedas"),
            F.max("before").alias("taxa_inicio"),
            F.min("taxa").alias("taxa_fim"),
            bool_or("is_latest").alias("em_curso"),
        )
        .filter(col("quedas") >= min_declines)
        .drop("run")
    )


def prioritise_municipalities_without_targets(
    results: DataFrame, targets: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Rank municipalities without any target by latest rate ascending, then population descending."""
    yearly_rates = (
        results.filter(col("id_municipio").isNotNull())
        .groupBy("id_municipio", "ano")
        .agg(
            F.max(when(col("rede") == ALL_NETWORKS, parse_rate(results))).alias("taxa")
        )
    )
    year_with_rate = when(col("taxa").isNotNull(), col("ano"))
    without_targets = (
        yearly_rates.groupBy("id_municipio")
        .agg(
            F.max(year_with_rate).alias("ano"),
            max_by("taxa", year_with_rate).alias("taxa"),
        )
        .join(targets.select("id_municipio").distinct(), "id_municipio", "left_anti")
        .join(
            profiles.select("id_municipio", "nome", "populacao"), "id_municipio", "left"
        )
    )
    ranked = with_ranks(
        without_targets, [], "taxa", [desc_nulls_last("populacao"), "id_municipio"]
    )
    return ranked.select(
        "id_municipio",
        col("position").alias("prioridade"),
        "nome",
        "populacao",
        "ano",
        "taxa",
    )


def municipal_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all municipalities by rate each year, nationally and within their state."""
    return rank_municipalities(load_rates(spark, data_dir))


def weakest_municipalities_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten municipalities with the lowest rate in each state and year."""
    return get_lowest_rates_per_state(
        load_rates(spark, data_dir), read_table(spark, data_dir, "municipio_perfil")
    )


def municipal_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each municipality's year-over-year rate change."""
    return compute_yearly_changes(load_rates(spark, data_dir))


def decline_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List municipalities whose rate declined for two or more consecutive years."""
    return find_decline_streaks(load_rates(spark, data_dir))


def priority_without_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prioritise municipalities without a target by lowest latest rate, then largest population."""
    tables = read_tables(
        spark, data_dir, ("municipio", "meta_municipio", "municipio_perfil")
    )
    return prioritise_municipalities_without_targets(*tables.values())
