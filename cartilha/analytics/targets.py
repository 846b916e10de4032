"""Municipal rates compared with targets: yearly attainment, band transitions and 2030 projections."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    count_if,
    get,
    greatest,
    lag,
    lit,
    max_by,
    regr_intercept,
    try_divide,
    when,
)

from cartilha.analytics.pupils import is_literate, get_scored_pupils
from cartilha.analytics.rates import (
    get_final_targets,
    filter_all_network_targets,
    previous_year_value,
    get_yearly_rates,
)
from cartilha.functions.labels import NO_TARGET, standing
from cartilha.functions.numbers import as_number, clamp, percent
from cartilha.functions.text import state_code
from cartilha.literacy import (
    FINAL_YEAR,
    FIRST_TARGET_YEAR,
    MUNICIPALITIES,
    RATE_RANGE,
    YEARLY_TARGETS,
)
from cartilha.operators.joins import join_as_of
from cartilha.sources.tables import read_table, read_tables

# Floating-point tolerance: a projection this close to its target counts as meeting it.
_TARGET_TOLERANCE = 1e-6


def compute_target_attainment(rates: DataFrame, targets: DataFrame) -> DataFrame:
    """Compare each rate with that year's target and compute the annual gain needed to meet the 2030 target.

    Targets come from the latest edition as of that year; missing values are not filled from older editions.
    """
    years = range(FIRST_TARGET_YEAR, FINAL_YEAR + 1)
    target_cols = [f"{YEARLY_TARGETS}_{year}" for year in years]
    target_array = array(
        [
            F.max(as_number(targets, name)) if name in targets.columns else lit(None)
            for name in target_cols
        ]
    )
    editions = (
        filter_all_network_targets(targets)
        .groupBy("id_municipio", "ano")
        .agg(target_array.alias("path"))
    )
    rates_in_period = rates.filter(col("ano").between(years[0], years[-1]))

    year_target = get("edition.path", (col("ano") - years[0]).cast("int"))
    final_target = get("edition.path", len(years) - 1)
    required_annual_gain = try_divide(
        final_target - col("taxa"), FINAL_YEAR - col("ano")
    )
    return join_as_of(
        rates_in_period, editions, "id_municipio", "ano", "edition"
    ).select(
        "id_municipio",
        "ano",
        "taxa",
        col("edition.ano").alias("ano_edicao"),
        year_target.alias("meta_ano"),
        final_target.alias("meta_2030"),
        (col("taxa") >= year_target).alias("atingiu"),
        when(required_annual_gain < 0, 0.0)
        .otherwise(required_annual_gain)
        .alias("ritmo_necessario"),
    )


def count_band_transitions(rates: DataFrame, targets: DataFrame) -> DataFrame:
    """Count municipalities by year-over-year transition between 2030 target bands, per state and year."""
    group_cols = ("ano", "cod_uf", "situacao_anterior")
    transitions = (
        rates.join(get_final_targets(targets), ["id_municipio", "ano"], "left")
        .withColumn(
            "situacao", standing(col("meta_2030") - col("taxa"), null_label=NO_TARGET)
        )
        .withColumns(
            {
                "situacao_anterior": previous_year_value("situacao"),
                "cod_uf": state_code(),
            }
        )
        .dropna(subset="situacao_anterior")
        .groupBy(*group_cols, "situacao")
        .agg(count("*").alias("municipios"))
    )
    previous_band_total = F.sum("municipios").over(Window.partitionBy(*group_cols))
    return transitions.withColumn(
        "percentual", percent(col("municipios"), previous_band_total)
    )


def project_to_final_year(
    rates: DataFrame, targets: DataFrame, min_years: int = 3
) -> DataFrame:
    """Project each municipality's rate to 2030 by linear regression and compare it with its latest target."""
    projected_rate = regr_intercept("taxa", col("ano") - FINAL_YEAR)
    trends = rates.groupBy("id_municipio").agg(
        count("*").alias("anos"),
        clamp(projected_rate, *RATE_RANGE).alias("prevista_2030"),
    )
    latest_targets = (
        get_final_targets(targets)
        .dropna(subset="meta_2030")
        .groupBy("id_municipio")
        .agg(max_by("meta_2030", "ano").alias("meta_2030"))
    )
    return (
        trends.filter(col("anos") >= min_years)
        .join(latest_targets, "id_municipio", "left")
        .withColumn(
            "em_risco", col("meta_2030") - col("prevista_2030") > _TARGET_TOLERANCE
        )
    )


def find_target_revisions(targets: DataFrame) -> DataFrame:
    """Find editions that changed a municipality's 2030 target from its previous non-null value."""
    edition_window = Window.partitionBy("id_municipio").orderBy("ano")
    lag_cols = {
        "ano_anterior": lag("ano").over(edition_window),
        "meta_anterior": lag("meta_2030").over(edition_window),
    }
    return (
        get_final_targets(targets)
        .dropna(subset="meta_2030")
        .withColumns(lag_cols)
        .withColumn("variacao", col("meta_2030") - col("meta_anterior"))
        .filter(col("variacao") != 0)
    )


def compute_pupil_shortfall(records: DataFrame, targets: DataFrame) -> DataFrame:
    """Count the additional literate pupils needed to meet every municipal 2030 target, per state and year.

    One municipality's surplus does not offset another's shortfall. Municipalities without a target
    for the year are excluded, and targets are capped at 100%.
    """
    municipalities = (
        get_scored_pupils(records, "id_municipio")
        .groupBy("id_municipio", "ano")
        .agg(count("*").alias("scored"), count_if(is_literate()).alias("literate"))
        .join(
            get_final_targets(targets).dropna(subset="meta_2030"),
            ["id_municipio", "ano"],
        )
    )
    required_count = ceil(
        clamp(col("meta_2030"), *RATE_RANGE) * col("scored") / 100 - _TARGET_TOLERANCE
    )
    shortfall = greatest(required_count - col("literate"), lit(0))
    return municipalities.groupBy("ano", state_code()).agg(
        count("*").alias("municipios"),
        count_if(shortfall > 0).alias("abaixo_da_meta"),
        F.sum("scored").alias("avaliados"),
        F.sum("literate").alias("alfabetizados"),
        F.sum(shortfall).alias("faltam"),
    )


def yearly_target_attainment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each municipality met each year's target, and the annual gain still required."""
    return compute_target_attainment(*_load_rates_and_targets(spark, data_dir))


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report municipalities' year-over-year transitions between the 2030 target bands."""
    return count_band_transitions(*_load_rates_and_targets(spark, data_dir))


def forecast_rate_2030(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each municipality's 2030 rate and flag it if it is below the target."""
    return project_to_final_year(*_load_rates_and_targets(spark, data_dir))


def target_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List revisions to municipal 2030 targets, which change the gap independently of pupil results."""
    return find_target_revisions(read_table(spark, data_dir, MUNICIPALITIES.targets))


def pupils_short_of_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the gap to the 2030 targets as a pupil count instead of percentage points."""
    return compute_pupil_shortfall(
        *read_tables(spark, data_dir, ("aluno", MUNICIPALITIES.targets)).values()
    )


def _load_rates_and_targets(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    results, targets = read_tables(spark, data_dir, MUNICIPALITIES.tables).values()
    return get_yearly_rates(results), targets
