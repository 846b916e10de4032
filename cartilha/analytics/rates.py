"""Yearly rates and targets used as report inputs, derived directly from the raw tables.

A location's yearly rate is the highest valid value among its all-network rows. This aggregation
leaves one row per location and year, which bounds the size of every window partitioned by location.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, explode, lag, lit, when

from cartilha.functions.numbers import as_number, null_if_out_of_range
from cartilha.functions.text import state_code
from cartilha.literacy import (
    ALL_NETWORKS,
    ALL_NETWORKS_LABEL,
    FINAL_TARGET,
    RATE,
    RATE_RANGE,
)
from cartilha.sources.tables import read_table

UNKNOWN = "?"
ALL_AREAS = "*"


def parse_rate(results: DataFrame) -> Column:
    """Parse the raw rate column, returning null for malformed or out-of-range values."""
    return null_if_out_of_range(as_number(results, RATE), *RATE_RANGE)


def get_yearly_rates(results: DataFrame, key_col: str = "id_municipio") -> DataFrame:
    """Return one row per location and year with a valid rate, stored in `taxa`."""
    return (
        results.filter((col("rede") == ALL_NETWORKS) & col(key_col).isNotNull())
        .groupBy(key_col, "ano")
        .agg(F.max(parse_rate(results)).alias("taxa"))
        .filter(col("taxa").isNotNull())
    )


def load_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the yearly municipal rates from `data_dir`."""
    return get_yearly_rates(read_table(spark, data_dir, "municipio"))


def previous_year_value(value_col: str, key_col: str = "id_municipio") -> Column:
    """Return a location's `value_col` for the immediately preceding year, or null if that year is missing."""
    year_window = Window.partitionBy(key_col).orderBy("ano")
    return when(
        lag("ano").over(year_window) == col("ano") - 1, lag(value_col).over(year_window)
    )


def filter_all_network_targets(
    targets: DataFrame, key_col: str = "id_municipio"
) -> DataFrame:
    """Filter raw targets to all-network rows, identified by code or label, with a non-null key."""
    is_all_networks = (
        col("rede").cast("string").isin(str(ALL_NETWORKS), ALL_NETWORKS_LABEL)
    )
    return targets.filter(is_all_networks & col(key_col).isNotNull())


def get_final_targets(targets: DataFrame, key_col: str = "id_municipio") -> DataFrame:
    """Return the highest 2030 target per location and edition year, as `meta_2030`."""
    max_target = F.max(as_number(targets, FINAL_TARGET)).alias("meta_2030")
    return (
        filter_all_network_targets(targets, key_col)
        .groupBy(key_col, "ano")
        .agg(max_target)
    )


def with_region(df: DataFrame, states: DataFrame) -> DataFrame:
    """Add `cod_uf` and `regiao` to municipal rows; the region defaults to `?` for unknown states."""
    # The lookup has one row per two-character state code, so it is small enough to broadcast.
    regions = broadcast(states.select("cod_uf", "regiao"))
    return (
        df.withColumn("cod_uf", state_code())
        .join(regions, "cod_uf", "left")
        .fillna({"regiao": UNKNOWN})
    )


def explode_with_total(area_col: Column | str) -> Column:
    """Explode each row into its own area and `*`, so a single aggregation also produces the totals."""
    return explode(array(area_col, lit(ALL_AREAS)))
