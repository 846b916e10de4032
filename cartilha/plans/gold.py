"""Gold layer: state ranking, state rate changes between two years and municipal summary."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count_if,
    desc_nulls_last,
    lit,
    when,
)

from cartilha.functions.labels import standing, trend
from cartilha.functions.numbers import percent, round_hundredths, round_mean
from cartilha.functions.text import state_code
from cartilha.literacy import (
    ALL_NETWORKS_LABEL,
    BASE_YEAR,
    CRITICAL_RATE,
    FINAL_TARGET,
    GAP,
    MEAN_SCORE,
    MUNICIPALITIES,
    PARTICIPATION,
    RATE,
    REPORT_YEAR,
    STATES,
    Level,
)
from cartilha.operators.joins import join_periods, union_all
from cartilha.operators.ordering import top_n
from cartilha.plans.bronze import CURRENT_EDITION, create_scratch_lake
from cartilha.plans.silver import load_silver, run_silver
from cartilha.runtime import run_concurrently
from cartilha.sources.lake import Lake

log = logging.getLogger(__name__)

RANKING = "ranking_estados"
EVOLUTION = "evolucao_temporal"
MUNICIPAL_SUMMARY = "analise_municipal"


def rank_states(states: DataFrame) -> DataFrame:
    """Rank states by their all-network rate within each year and add their 2030 target status.

    Ties share a rank. A state with a null rate is kept with a null rank. Each year has only one
    row per state, so the partitions are small enough for a plain window.
    """
    rank_window = Window.partitionBy("ano").orderBy(desc_nulls_last(RATE))
    rank = when(col(RATE).isNotNull(), F.rank().over(rank_window).cast("long"))
    return (
        _filter_network_totals(states)
        .select("ano", "sigla_uf", RATE, MEAN_SCORE, FINAL_TARGET, GAP, PARTICIPATION)
        .withColumns(
            {"ranking_nacional": rank, "situacao_meta_2030": standing(col(GAP))}
        )
        .orderBy(*map(asc_nulls_last, ("ano", "ranking_nacional", "sigla_uf")))
    )


def compare_years(
    states: DataFrame, earlier: int = BASE_YEAR, later: int = REPORT_YEAR
) -> DataFrame:
    """Compute each state's rate change between two years, sorted by largest gain first."""
    joined_df = join_periods(
        _filter_network_totals(states), ["sigla_uf"], "ano", earlier, later
    )
    earlier_rate = col("earlier")[RATE]
    later_rate = col("later")[RATE]
    target = col("later")[FINAL_TARGET]
    return joined_df.select(
        "sigla_uf",
        earlier_rate.alias(f"taxa_{earlier}"),
        later_rate.alias(f"taxa_{later}"),
        target.alias(FINAL_TARGET),
        *change_columns(earlier_rate, later_rate),
        (target - later_rate).alias(GAP),
    ).orderBy(desc_nulls_last("variacao_pontos"), asc_nulls_last("sigla_uf"))


def change_columns(earlier_rate: Column, later_rate: Column) -> list[Column]:
    """Return columns for the percentage-point change, percent change and trend label."""
    point_change = later_rate - earlier_rate
    return [
        point_change.alias("variacao_pontos"),
        round_hundredths(percent(point_change, earlier_rate)).alias(
            "variacao_percentual"
        ),
        trend(point_change).alias("tendencia"),
    ]


def municipal_statistics(
    municipalities: DataFrame, year: int = REPORT_YEAR
) -> DataFrame:
    """Aggregate municipal rates by state, unrounded, and count critical and on-target municipalities."""
    return (
        _filter_network_totals(municipalities)
        .filter(col("ano") == year)
        .groupBy(state_code())
        .agg(
            F.count("*").alias("total_municipios"),
            avg(RATE).alias("taxa_media"),
            F.min(RATE).alias("taxa_minima"),
            F.max(RATE).alias("taxa_maxima"),
            count_if(col(RATE) < CRITICAL_RATE).alias("municipios_criticos"),
            count_if(col(GAP) <= 0).alias("municipios_meta_atingida"),
        )
    )


def summarise_municipalities(
    municipalities: DataFrame, year: int = REPORT_YEAR
) -> DataFrame:
    """Round `municipal_statistics` for publication, add the critical percentage and sort by lowest mean."""
    critical_pct = percent(col("municipios_criticos"), col("total_municipios"))
    rounded_columns = {
        "taxa_media": round_mean(col("taxa_media")),
        "pct_municipios_criticos": round_hundredths(critical_pct),
    }
    summary_df = municipal_statistics(municipalities, year).withColumns(rounded_columns)
    return summary_df.orderBy(asc_nulls_last("taxa_media"), asc_nulls_last("cod_uf"))


def best_states(
    ranking: DataFrame, year: int = REPORT_YEAR, count: int = 10
) -> DataFrame:
    """Return the top `count` rows of the `rank_states` output for `year`."""
    year_df = ranking.filter(col("ano") == year).select(
        "ranking_nacional", "sigla_uf", RATE, "situacao_meta_2030"
    )
    sort_order = map(
        asc_nulls_last, ("ranking_nacional", "sigla_uf", "situacao_meta_2030")
    )
    return top_n(year_df, list(sort_order), count)


def largest_gains(
    evolution: DataFrame,
    earlier: int = BASE_YEAR,
    later: int = REPORT_YEAR,
    count: int = 5,
) -> DataFrame:
    """Return the top `count` rows of the `compare_years` output, even if no state improved."""
    tiebreakers = ("sigla_uf", f"taxa_{earlier}", f"taxa_{later}")
    sort_order = [desc_nulls_last("variacao_pontos"), *map(asc_nulls_last, tiebreakers)]
    return top_n(
        evolution.select(*tiebreakers, "variacao_pontos", "tendencia"),
        sort_order,
        count,
    )


@dataclass(frozen=True)
class Dataset:
    """A gold table definition: its source silver level, transformation and optional preview to log."""

    name: str
    level: Level
    build: Callable[[DataFrame], DataFrame]
    preview: Callable[[DataFrame], DataFrame] | None = None


def build_standard_datasets(
    earlier: int = BASE_YEAR, later: int = REPORT_YEAR
) -> tuple[Dataset, ...]:
    """Define the three gold tables, with `later` as the reporting year and `earlier` as the baseline."""
    years = {"earlier": earlier, "later": later}
    return (
        Dataset(RANKING, STATES, rank_states, partial(best_states, year=later)),
        Dataset(
            EVOLUTION,
            STATES,
            partial(compare_years, **years),
            partial(largest_gains, **years),
        ),
        Dataset(
            MUNICIPAL_SUMMARY,
            MUNICIPALITIES,
            partial(summarise_municipalities, year=later),
        ),
    )


DATASETS = build_standard_datasets()


def run_gold(
    lake: Lake,
    silver_date: date,
    run_date: date,
    datasets: Sequence[Dataset] = DATASETS,
    resume: bool = False,
) -> None:
    """Build gold snapshots for `run_date` from the silver snapshots for `silver_date`, and log previews.

    Nothing is written if an input is missing. With `resume`, a snapshot that was built from the
    current version of its input is reused.
    """
    lineage = {
        dataset: lake.silver.lineage((dataset.level.results,), silver_date)
        for dataset in datasets
    }

    def build_dataset(dataset: Dataset) -> None:
        if not (
            resume and lake.gold.is_built_from(dataset.name, run_date, lineage[dataset])
        ):
            gold_df = dataset.build(
                lake.silver.read(dataset.level.results, silver_date)
            )
            manifest = lake.gold.write(
                dataset.name, run_date, gold_df, lineage[dataset]
            )
            log.info("gold/%s: %d rows written", dataset.name, manifest.rows)
        if dataset.preview:
            preview_rows = dataset.preview(
                lake.gold.read(dataset.name, run_date)
            ).collect()
            log.info(
                "gold/%s begins:\n%s", dataset.name, "\n".join(map(str, preview_rows))
            )

    run_concurrently(lake.spark, build_dataset, datasets)


def build_gold_overview(lake: Lake, day: date, year: int = REPORT_YEAR) -> DataFrame:
    """Union the gold snapshots for `day` into a common schema: key, year, primary metric and label."""
    column_mappings = (
        (
            RANKING,
            "sigla_uf",
            col("ano"),
            "ranking_nacional",
            col("situacao_meta_2030"),
        ),
        (EVOLUTION, "sigla_uf", lit(year), "variacao_pontos", col("tendencia")),
        (MUNICIPAL_SUMMARY, "cod_uf", lit(year), "pct_municipios_criticos", lit(None)),
    )
    return union_all(
        lake.gold.read(dataset, day).select(
            lit(dataset).alias("conjunto"),
            lit(day).alias("geracao_date"),
            col(key_col).alias("chave"),
            year_expr.cast("long").alias("ano"),
            col(metric_col).cast("double").alias("valor"),
            label_expr.cast("string").alias("rotulo"),
        )
        for dataset, key_col, year_expr, metric_col, label_expr in column_mappings
    )


def state_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank states by literacy rate for each year, with their 2030 target status."""
    return rank_states(
        load_silver(spark, data_dir, STATES, {"rede": ALL_NETWORKS_LABEL})
    )


def state_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's 2023 and 2024 rates, with the change and trend."""
    return compare_years(
        load_silver(spark, data_dir, STATES, {"rede": ALL_NETWORKS_LABEL})
    )


def municipal_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the 2024 municipal results by state."""
    filters = {"ano": REPORT_YEAR, "rede": ALL_NETWORKS_LABEL}
    return summarise_municipalities(
        load_silver(spark, data_dir, MUNICIPALITIES, filters)
    )


def top_ranked_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten rows of the 2024 ranking."""
    return best_states(state_ranking(spark, data_dir))


def top_state_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five states by rate change from 2023 to 2024, largest gain first."""
    return largest_gains(state_evolution(spark, data_dir))


def gold_job(
    spark: SparkSession, data_dir: str, day: date = CURRENT_EDITION
) -> DataFrame:
    """Write the silver layer and the three gold datasets, then return all gold rows."""
    lake = create_scratch_lake(spark, data_dir, day)
    run_silver(lake, day, day)
    run_gold(lake, day, day)
    return build_gold_overview(lake, day)


def _filter_network_totals(silver_df: DataFrame) -> DataFrame:
    return silver_df.filter(col("rede") == ALL_NETWORKS_LABEL)
