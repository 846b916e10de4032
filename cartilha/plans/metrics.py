"""Metric store for the nine pipeline run metrics, plus aggregations for dashboards."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    get,
    inline,
    lit,
    shiftright,
    size,
    sort_array,
    struct,
    unix_date,
    unix_seconds,
    when,
)

from cartilha.functions.numbers import finite, percent_or_zero
from cartilha.functions.times import HOUR, utc_day
from cartilha.operators.distributions import approximate_percentiles
from cartilha.operators.joins import union_all
from cartilha.runtime import new_scratch_path, create_local_dataframe
from cartilha.sources.append_log import AppendLog
from cartilha.sources.tables import SCHEMAS, read_table

# Pipeline stages that emit metrics, as they appear in the `etapa` column.
INGESTION = "ingestao"
QUALITY = "qualidade"
STREAMING = "streaming"

# Published metric names, and the dimension names for table and delivery date.
ROWS_INGESTED = "RegistrosIngeridos"
INGESTION_SECONDS = "TempoIngestao"
INGESTION_SUCCEEDED = "IngestaoSucesso"
CHECKS_RUN = "QualidadeChecksTotal"
CHECKS_FAILED = "QualidadeChecksFalhos"
CHECKS_PASS_RATE = "QualidadeTaxaSucesso"
EVENTS_SENT = "StreamingEventosEnviados"
EVENTS_PROCESSED = "StreamingEventosProcessados"
EVENTS_PROCESSED_RATE = "StreamingTaxaProcessamento"
TABLE_DIMENSION = "Tabela"
DELIVERY_DIMENSION = "Entrega"

DEFAULT_NAMESPACE = "cartilha"


def open_metric_store(spark: SparkSession, path: str) -> AppendLog:
    """Open the append-only metric store, which uses the `metricas` schema plus a run ID."""
    return AppendLog(spark, path, f"id_execucao long, {SCHEMAS['metricas']}")


def dimension(name: str) -> Column:
    """Look up a metric point's dimension value by name, returning null if it is absent."""
    return get(
        "dimensoes.valor", (array_position("dimensoes.nome", name) - 1).cast("int")
    )


def metric_points(runs: DataFrame) -> DataFrame:
    """Build three metric points per finished run from all or a subset of the `execucoes` columns.

    Points with missing values are dropped, except for ingestion success, which defaults to true.
    If present, the `data_entrega` column is added as a dimension.
    """
    runs = union_all(
        [
            create_local_dataframe(
                runs.sparkSession, [], f"{SCHEMAS['execucoes']}, data_entrega date"
            ),
            runs,
        ]
    )
    total_checks = col("checks_total").cast("double")
    passed_checks = col("checks_ok")
    sent = col("eventos_enviados")
    processed = col("eventos_processados")
    points_by_stage = {
        INGESTION: [
            _build_metric_point(ROWS_INGESTED, col("registros")),
            _build_metric_point(
                INGESTION_SECONDS, finite(col("tempo_segundos")), "Seconds"
            ),
            _build_metric_point(INGESTION_SUCCEEDED, coalesce("sucesso", lit(True))),
        ],
        QUALITY: [
            _build_metric_point(CHECKS_RUN, total_checks),
            _build_metric_point(CHECKS_FAILED, total_checks - passed_checks),
            _build_metric_point(
                CHECKS_PASS_RATE,
                percent_or_zero(passed_checks, total_checks),
                "Percent",
            ),
        ],
        STREAMING: [
            _build_metric_point(EVENTS_SENT, sent),
            _build_metric_point(EVENTS_PROCESSED, processed),
            _build_metric_point(
                EVENTS_PROCESSED_RATE, percent_or_zero(processed, sent), "Percent"
            ),
        ],
    }
    stage = col("etapa")
    points = coalesce(
        *(when(stage == name, array(cols)) for name, cols in points_by_stage.items())
    )
    dimension_values = {
        TABLE_DIMENSION: when(stage == INGESTION, col("tabela")),
        DELIVERY_DIMENSION: col("data_entrega").cast("string"),
    }
    table_dim, delivery_dim = (
        when(
            value.isNotNull(),
            array(struct(lit(name).alias("nome"), value.alias("valor"))),
        )
        for name, value in dimension_values.items()
    )
    return runs.select(
        "id_execucao",
        "ambiente",
        inline(points),
        col("fim").alias("ts"),
        coalesce(concat(table_dim, delivery_dim), table_dim, delivery_dim).alias(
            "dimensoes"
        ),
    ).filter(col("valor").isNotNull())


def compute_daily_statistics(points: DataFrame) -> DataFrame:
    """Compute count, sum, mean, min, max and latest value per namespace, metric, table and UTC day."""
    return points.groupBy("ambiente", "nome", "unidade", *_table_and_day_columns()).agg(
        count("*").alias("pontos"),
        F.sum("valor").alias("soma"),
        avg("valor").alias("media"),
        F.min("valor").alias("minimo"),
        F.max("valor").alias("maximo"),
        F.max(struct("ts", "valor"))["valor"].alias("ultimo"),
    )


def detect_volume_drops(
    points: DataFrame, lookback_days: int = 7, min_days: int = 3, min_ratio: float = 0.5
) -> DataFrame:
    """Find days when a table's volume fell below `min_ratio` of its median over the prior `lookback_days`.

    Every load is a full snapshot, so daily volume is the row count of that day's largest load.
    """
    daily_volumes = (
        points.filter(col("nome") == ROWS_INGESTED)
        .groupBy(
            "ambiente",
            dimension(TABLE_DIMENSION).alias("tabela"),
            utc_day(col("ts")).alias("dia"),
        )
        .agg(F.max("valor").alias("registros"))
        .filter(col("tabela").isNotNull())
    )
    lookback_window = (
        Window.partitionBy("ambiente", "tabela")
        .orderBy(unix_date("dia"))
        .rangeBetween(-lookback_days, -1)
    )
    baseline_size = size("base")
    middle = [get("base", shiftright(baseline_size - offset, 1)) for offset in (0, 1)]
    return (
        daily_volumes.withColumn(
            "base", sort_array(collect_list("registros").over(lookback_window))
        )
        .withColumns(
            {
                "dias_base": baseline_size.cast("long"),
                "mediana_base": (middle[0] + middle[1]) / 2,
            }
        )
        .filter(
            (col("dias_base") >= min_days)
            & (col("registros") < col("mediana_base") * min_ratio)
        )
        .drop("base")
    )


def ingestion_time_percentiles(
    points: DataFrame, percentiles: tuple[int, ...] = (50, 95, 99)
) -> DataFrame:
    """Compute approximate ingestion time percentiles per table and UTC day, across all namespaces."""
    durations = points.filter(col("nome") == INGESTION_SECONDS).select(
        *_table_and_day_columns(), "valor"
    )
    estimates = approximate_percentiles(
        durations, ["tabela", "dia"], "valor", percentiles, rank_error=0.002
    )
    return estimates.select(
        "tabela", "dia", "percentil", col("group_size").alias("pontos"), "valor"
    )


def check_freshness(points: DataFrame, max_age_hours: float = 24) -> DataFrame:
    """Return the last load attempt, last successful load and a staleness flag per namespace and table.

    Age is relative to the latest timestamp of any metric. A table with no successful load is stale.
    """
    latest_loads = (
        points.filter(col("nome") == INGESTION_SUCCEEDED)
        .groupBy("ambiente", dimension(TABLE_DIMENSION).alias("tabela"))
        .agg(
            F.max("ts").alias("ultima_tentativa"),
            F.max(when(col("valor") >= 1, col("ts"))).alias("ultimo_sucesso"),
        )
        .filter(col("tabela").isNotNull())
    )
    as_of = points.agg(unix_seconds(F.max("ts"))).scalar()
    with_age = latest_loads.withColumn(
        "horas_sem_sucesso", (as_of - unix_seconds("ultimo_sucesso")) / HOUR
    )
    return with_age.withColumn(
        "atrasada", coalesce(col("horas_sem_sucesso") > max_age_hours, lit(True))
    )


def publish_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the metrics of all finished runs to a metric store and return the stored points."""
    store = open_metric_store(spark, new_scratch_path(spark, "metrics"))
    store.append(metric_points(read_table(spark, data_dir, "execucoes")))
    table_dim = dimension(TABLE_DIMENSION).alias("tabela")
    return store.read().select(
        "id_execucao", "nome", "ambiente", "valor", "unidade", "ts", table_dim
    )


def metric_daily_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the published metrics by day."""
    return compute_daily_statistics(read_table(spark, data_dir, "metricas"))


def ingestion_volume_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find successful loads with unusually low row counts, which the ingestion alarm does not detect."""
    return detect_volume_drops(read_table(spark, data_dir, "metricas"))


def approx_ingestion_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate p50, p95 and p99 ingestion times per table and day."""
    return ingestion_time_percentiles(read_table(spark, data_dir, "metricas"))


def stale_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the time since each table's last successful load, as alarms treat missing data as OK."""
    return check_freshness(read_table(spark, data_dir, "metricas"))


def _build_metric_point(name: str, value: Column, unit: str = "Count") -> Column:
    return struct(
        lit(name).alias("nome"),
        value.cast("double").alias("valor"),
        lit(unit).alias("unidade"),
    )


def _table_and_day_columns() -> list[Column]:
    table_dim = coalesce(dimension(TABLE_DIMENSION), lit("*"))
    return [table_dim.alias("tabela"), utc_day(col("ts")).alias("dia")]
