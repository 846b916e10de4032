"""Data quality and ingestion alarms, evaluated per hour on stored metric data points."""

from pyspark.sql import DataFrame, SparkSession

from cartilha.operators.alarms import (
    AlarmRule,
    evaluate_alarm_rules,
    build_alarm_timeline,
    merge_alarm_periods,
)
from cartilha.plans.metrics import (
    CHECKS_FAILED,
    INGESTION_SUCCEEDED,
    TABLE_DIMENSION,
    dimension,
)
from cartilha.sources.tables import read_table

QUALITY_ALARM = AlarmRule("qualidade", CHECKS_FAILED, "sum", ">=", 1)
INGESTION_ALARM = AlarmRule("ingestao", INGESTION_SUCCEEDED, "min", "<", 1)
STANDARD_ALARMS = (QUALITY_ALARM, INGESTION_ALARM)


def alarm_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly alarm state per namespace, triggered by any failed quality check."""
    return build_alarm_timeline(read_table(spark, data_dir, "metricas"), QUALITY_ALARM)


def alarm_ingestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly alarm state per namespace, triggered by any failed ingestion, with affected tables."""
    failed_tables = {"tabelas_com_falha": dimension(TABLE_DIMENSION)}
    return build_alarm_timeline(
        read_table(spark, data_dir, "metricas"), INGESTION_ALARM, culprits=failed_tables
    )


def alarm_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge consecutive alarm hours into incidents, with their start, end and size."""
    return merge_alarm_periods(
        evaluate_alarm_rules(read_table(spark, data_dir, "metricas"), STANDARD_ALARMS)
    )
