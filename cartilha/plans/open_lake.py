"""Publish deliveries to a typed data lake that dashboards can query with any Parquet reader."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from cartilha.functions.text import quoted
from cartilha.plans.bronze import load_archive
from cartilha.plans.gold import run_gold
from cartilha.plans.monitored import RunMonitor
from cartilha.plans.silver import run_silver
from cartilha.runtime import run_concurrently, new_scratch_path, create_local_dataframe
from cartilha.sources.deliveries import Deliveries
from cartilha.sources.files import Location
from cartilha.sources.lake import Lake, scratch_lake

_LAYERS = ("bronze", "silver", "gold")
_PROFILE_SCHEMA = (
    "camada string, tabela string, data date, coluna string, tipo string, registros long, nulos long, "
    "minimo double, maximo double"
)


def publish_deliveries(lake: Lake, deliveries: Deliveries) -> None:
    """Ingest deliveries with schema inference, then run silver, quality checks and gold on complete ones.

    Metrics are published for every ingestion and quality run.
    """
    monitor = RunMonitor(lake)

    def publish_delivery(day: date) -> None:
        if all(
            load.succeeded for load in monitor.ingest(deliveries[day], day, infer=True)
        ):
            run_silver(lake, day, day)
            monitor.check(day, day)
            run_gold(lake, day, day)

    run_concurrently(lake.spark, publish_delivery, deliveries)


def profile_folders(spark: SparkSession, root: str) -> DataFrame:
    """Profile each date partition as plain Parquet, ignoring manifests, with one row per column."""

    def list_visible(directory: Location) -> list[str]:
        return [name for name in directory.names() if not name.startswith(("_", "."))]

    def profile_partition(partition: tuple[str, str, str]) -> list[tuple]:
        df = spark.read.parquet("/".join([root, *partition]))
        stats_row = df.agg(
            *(expr(_column_stats_sql(*column)) for column in df.dtypes)
        ).first()
        day = date.fromisoformat(partition[2].partition("=")[2])
        return [
            (*partition[:2], day, *column, *stats)
            for column, stats in zip(df.dtypes, stats_row, strict=True)
        ]

    lake = Location(spark, root)
    tables = [
        (layer, table) for layer in _LAYERS for table in list_visible(lake / layer)
    ]
    partitions = [
        (layer, table, date_dir)
        for layer, table in tables
        for date_dir in list_visible(lake / layer / table)
    ]
    return create_local_dataframe(
        spark,
        [
            row
            for profile in run_concurrently(spark, profile_partition, partitions)
            for row in profile
        ],
        _PROFILE_SCHEMA,
    )


def publish_open_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every archived delivery, rerun the latest, and profile the partitions as plain Parquet."""
    lake = scratch_lake(spark)
    deliveries = load_archive(spark, data_dir).restore(new_scratch_path(spark, "inbox"))
    publish_deliveries(lake, deliveries)
    publish_deliveries(lake, {day: deliveries[day] for day in sorted(deliveries)[-1:]})
    return profile_folders(spark, lake.root)


def _column_stats_sql(name: str, kind: str) -> str:
    numeric_expr = "double(NULL)" if kind == "string" else f"double({quoted(name)})"
    return f"struct(count(*), count(*) - count({quoted(name)}), min({numeric_expr}), max({numeric_expr}))"
