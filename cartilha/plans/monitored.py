"""Monitored pipeline runs: ingestion, silver and quality checks with metrics and alarms."""

import logging
import time
from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import UTC, date, datetime
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, when

from cartilha.literacy import BRONZE_TABLES
from cartilha.operators.alarms import ALARM, OK, evaluate_alarm_rules
from cartilha.operators.checks import summarise_checks
from cartilha.operators.joins import union_all
from cartilha.plans import metrics
from cartilha.plans.alarms import INGESTION_ALARM, QUALITY_ALARM, STANDARD_ALARMS
from cartilha.plans.bronze import IngestionResult, ingest_file, load_archive, run_bronze
from cartilha.plans.quality import run_quality
from cartilha.plans.silver import run_silver
from cartilha.runtime import run_concurrently, create_local_dataframe
from cartilha.sources.deliveries import Deliveries, Delivery
from cartilha.sources.lake import Lake, scratch_lake

log = logging.getLogger(__name__)

# Exceptions raised by a corrupt file or a failed Spark job.
_RUN_ERRORS = (PySparkException, Py4JJavaError, OSError, ValueError)


@dataclass(frozen=True)
class RunMonitor:
    """Publishes a run's metrics, tagged with the run ID, wall-clock time and delivery date."""

    lake: Lake
    namespace: str = metrics.DEFAULT_NAMESPACE
    run_id: int = field(default_factory=lambda: time.time_ns() // 1000)

    def ingest(
        self, delivery: Delivery, day: date, resume: bool = False, infer: bool = False
    ) -> list[IngestionResult]:
        """Call `run_bronze` and publish its metrics. An aborted run emits a failure with no table dimension."""
        try:
            loads = run_bronze(self.lake, delivery, day, resume=resume, infer=infer)
        except _RUN_ERRORS:
            self._publish(
                create_local_dataframe(self.lake.spark, [(False,)], "sucesso boolean"),
                metrics.INGESTION,
                day,
            )
            raise
        self.publish_loads(loads, day)
        return loads

    def check(self, bronze_date: date, silver_date: date) -> DataFrame:
        """Call `run_quality` and publish its metrics."""
        report = run_quality(self.lake, bronze_date, silver_date)
        self.publish_checks(report, bronze_date)
        return report

    def publish_loads(self, loads: Sequence[IngestionResult], day: date) -> None:
        rows = [(load.table, load.rows, load.seconds, load.succeeded) for load in loads]
        schema = "tabela string, registros long, tempo_segundos double, sucesso boolean"
        self._publish(
            create_local_dataframe(self.lake.spark, rows, schema),
            metrics.INGESTION,
            day,
        )

    def publish_checks(self, report: DataFrame, day: date) -> None:
        self._publish(summarise_checks(report), metrics.QUALITY, day)

    def points(self) -> DataFrame:
        """Read this run's metric points from the metric store."""
        all_points = metrics.open_metric_store(
            self.lake.spark, self.lake.metrics_path
        ).read()
        return all_points.filter(col("id_execucao") == self.run_id)

    def _publish(self, stats: DataFrame, stage: str, day: date) -> None:
        run_metadata = {
            "id_execucao": self.run_id,
            "ambiente": self.namespace,
            "etapa": stage,
            "fim": datetime.now(UTC),
            "data_entrega": day,
        }
        runs = stats.withColumns(
            {name: lit(value) for name, value in run_metadata.items()}
        )
        metrics.open_metric_store(self.lake.spark, self.lake.metrics_path).append(
            metrics.metric_points(runs).coalesce(1)
        )


def run_monitored(
    lake: Lake, deliveries: Deliveries, namespace: str = metrics.DEFAULT_NAMESPACE
) -> DataFrame:
    """Process each delivery through the quality checks, publish its metrics and evaluate both alarms.

    Alarms are evaluated per delivery date, using only this run's metric points. A failure on one
    date is logged and does not affect the others.
    """
    monitor = RunMonitor(lake, namespace)

    def process_delivery(day: date) -> DataFrame | None:
        loads = run_concurrently(
            lake.spark, partial(_try_ingest, lake, deliveries[day], day), BRONZE_TABLES
        )
        monitor.publish_loads(loads, day)
        if not all(load.succeeded for load in loads):
            return None
        report = _try_run_quality(lake, day)
        monitor.publish_checks(report, day)
        return report.select(lit(day).alias("data_entrega"), "violacoes")

    reports = [
        report
        for report in run_concurrently(lake.spark, process_delivery, deliveries)
        if report is not None
    ]
    return _summarise_daily_outcomes(monitor.points(), reports)


def monitored_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all archived deliveries with monitoring; return row counts, failed checks and alarm states."""
    return run_monitored(
        scratch_lake(spark), load_archive(spark, data_dir).deliveries()
    )


def _try_ingest(
    lake: Lake, delivery: Delivery, day: date, table: str
) -> IngestionResult:
    try:
        return ingest_file(lake, table, day, delivery.get(table))
    except _RUN_ERRORS:
        log.exception("%s: %s could not be ingested", day, table)
        return IngestionResult(table, day, None, 0.0)


def _try_run_quality(lake: Lake, day: date) -> DataFrame:
    """Build silver and return the quality report for `day`. On error, report a single failed check."""
    try:
        run_silver(lake, day, day)
        return run_quality(lake, day, day)
    except _RUN_ERRORS:
        log.exception("%s: silver or its checks could not be run", day)
        schema = "verificacao string, violacoes long, passou boolean"
        return create_local_dataframe(lake.spark, [("execucao", None, False)], schema)


def _summarise_daily_outcomes(
    points: DataFrame, reports: Sequence[DataFrame]
) -> DataFrame:
    def sum_metric(metric_name: str) -> Column:
        return F.sum(when(col("nome") == metric_name, col("valor"))).cast("long")

    def get_alarm_state(alarm_name: str) -> Column:
        is_triggered = bool_or((col("alarme") == alarm_name) & (col("estado") == ALARM))
        return when(is_triggered, ALARM).otherwise(OK)

    # Use the delivery date as the namespace so alarms are evaluated separately for each date.
    points = points.withColumn(
        "ambiente", metrics.dimension(metrics.DELIVERY_DIMENSION)
    )
    delivery_date = col("ambiente").cast("date").alias("data_entrega")
    summary_inputs = [
        points.select(delivery_date, "nome", "valor"),
        evaluate_alarm_rules(points, STANDARD_ALARMS).select(
            delivery_date, "alarme", "estado"
        ),
        create_local_dataframe(points.sparkSession, [], "violacoes long"),
        *reports,
    ]
    return (
        union_all(summary_inputs)
        .groupBy("data_entrega")
        .agg(
            sum_metric(metrics.INGESTION_SUCCEEDED).alias("tabelas_ingeridas"),
            sum_metric(metrics.ROWS_INGESTED).alias("registros"),
            sum_metric(metrics.CHECKS_RUN).alias("checks_total"),
            sum_metric(metrics.CHECKS_FAILED).alias("checks_falhos"),
            F.sum("violacoes").alias("violacoes"),
            get_alarm_state(INGESTION_ALARM.name).alias("alarme_ingestao"),
            get_alarm_state(QUALITY_ALARM.name).alias("alarme_qualidade"),
        )
    )
