import math
from datetime import timedelta

import pytest

from cartilha.operators.alarms import (
    AlarmRule,
    evaluate_alarm_rules,
    build_alarm_timeline,
    merge_alarm_periods,
)
from cartilha.plans import metrics
from cartilha.plans.alarms import INGESTION_ALARM, QUALITY_ALARM, STANDARD_ALARMS
from cartilha.runtime import create_local_dataframe
from tests.builders import NOON, table
from tests.support import assert_same_rows, collect_rows


def points(spark, rows):
    """Build a metrics DataFrame from (metric, value, hours after noon, table) tuples."""

    def make_dimensions(table_name):
        return table_name and [
            {"nome": "Zona", "valor": "x"},
            {"nome": "Tabela", "valor": table_name},
        ]

    return table(
        spark,
        "metricas",
        [
            (
                "n",
                metric,
                value,
                "Count",
                NOON + timedelta(hours=offset_hours),
                make_dimensions(table_name),
            )
            for metric, value, offset_hours, table_name in rows
        ],
    )


@pytest.fixture(scope="module")
def four_hours(spark):
    failures = [(0, 0.2), (0, 0.999), (1, 1), (0, 3.5)]
    ingestions = [
        (1, 0, "uf"),
        (1, 1.1, "uf"),
        (0, 1.2, "municipio"),
        (0, 1.2, "municipio"),
        (0, 1.3, None),
    ]
    return points(
        spark,
        [(metrics.CHECKS_FAILED, *row, None) for row in failures]
        + [(metrics.INGESTION_SUCCEEDED, *row) for row in ingestions],
    )


def test_runs_emit_only_metrics_with_valid_values(spark):
    runs_df = create_local_dataframe(
        spark,
        [
            (1, "qualidade", 8, 7, None, None, None),
            (2, "qualidade", 0, None, None, None, None),
            (3, "streaming", None, None, 0, 5, None),
            (4, "ingestao", None, None, None, None, math.inf),
            (5, "Ingestao", 1, 1, 1, 1, 1.0),
        ],
        "id_execucao long, etapa string, checks_total long, checks_ok long, eventos_enviados long, "
        "eventos_processados long, tempo_segundos double",
    )
    assert_same_rows(
        collect_rows(metrics.metric_points(runs_df), "id_execucao", "nome", "valor"),
        [
            (1, "QualidadeChecksTotal", 8.0),
            (1, "QualidadeChecksFalhos", 1.0),
            (1, "QualidadeTaxaSucesso", 87.5),
            (2, "QualidadeChecksTotal", 0.0),
            (3, "StreamingEventosEnviados", 0.0),
            (3, "StreamingEventosProcessados", 5.0),
            (3, "StreamingTaxaProcessamento", 0.0),
            (4, "IngestaoSucesso", 1.0),
        ],
    )


def test_period_start_is_inclusive_and_missing_data_does_not_breach(four_hours):
    timeline_df = build_alarm_timeline(four_hours, QUALITY_ALARM).orderBy("hora")
    assert collect_rows(timeline_df, "pontos", "valor", "estado") == [
        (2, 0, "OK"),
        (1, 1, "ALARM"),
        (0, None, "OK"),
        (1, 0, "OK"),
    ]


def test_ingestion_alarm_aggregates_across_dimensions(four_hours):
    timeline_df = build_alarm_timeline(
        four_hours, INGESTION_ALARM, culprits={"tables": metrics.dimension("Tabela")}
    )
    assert collect_rows(timeline_df.orderBy("hora"), "pontos", "estado", "tables") == [
        (1, "OK", 0),
        (4, "ALARM", 1),
        (0, "OK", 0),
        (0, "OK", 0),
    ]


def test_rule_can_treat_missing_data_as_breaching_over_long_gaps(spark):
    heartbeat_rule = AlarmRule(
        "heartbeat", "beat", "count", "<", 1, period_seconds=60, silence_breaches=True
    )
    timeline_df = build_alarm_timeline(
        points(spark, [("beat", 1, 0, None), ("beat", 1, 500, None)]), heartbeat_rule
    )
    assert dict(collect_rows(timeline_df.groupBy("estado").count())) == {
        "OK": 2,
        "ALARM": 500 * 60 - 1,
    }
    assert timeline_df.select("hora").distinct().count() == 500 * 60 + 1


def test_rejects_unsupported_statistic_and_mismatched_periods(four_hours):
    with pytest.raises(ValueError, match="statistic"):
        AlarmRule("a", "m", "median", "<", 1)
    with pytest.raises(ValueError, match="period"):
        evaluate_alarm_rules(
            four_hours,
            [QUALITY_ALARM, AlarmRule("a", "m", "sum", "<", 1, period_seconds=60)],
        )


def test_non_breaching_or_empty_hour_ends_alarm_episode(spark):
    values = [(1, 0), (0.5, 1), (0.5, 1.5), (0, 2), (2, 3), (1, 5)]
    episodes_df = merge_alarm_periods(
        evaluate_alarm_rules(
            points(spark, [(metrics.CHECKS_FAILED, *row, None) for row in values]),
            STANDARD_ALARMS,
        )
    )
    assert collect_rows(episodes_df.orderBy("inicio"), "horas", "pontos") == [
        (2, 3),
        (1, 1),
        (1, 1),
    ]


def test_volume_drop_requires_three_baseline_days_in_previous_week(spark):
    volumes = [
        (1, 0),
        (1, 1),
        (100, 2),
        (120, 3),
        (10, 4),
        (200, 8),
        (54, 9),
        (54, 9),
        (3, 9),
        (1, 30),
    ]
    metrics_df = points(
        spark,
        [
            (metrics.ROWS_INGESTED, row_count, 24 * day, "uf")
            for row_count, day in volumes
        ],
    )
    assert_same_rows(
        collect_rows(
            metrics.detect_volume_drops(metrics_df),
            "registros",
            "dias_base",
            "mediana_base",
        ),
        [(10.0, 4, 50.5), (54.0, 4, 110.0)],
    )
