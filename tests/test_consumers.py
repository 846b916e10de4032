"""Tests for streaming consumers across micro-batches, restarts and replays. All messages are synthetic."""

from collections import defaultdict
from datetime import timedelta
from itertools import count, pairwise

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import assert_true, col, unix_seconds

from cartilha.plans.metrics import CHECKS_FAILED, INGESTION_SUCCEEDED
from cartilha.runtime import overridden
from cartilha.sources.append_log import AppendLog
from cartilha.sources.tables import SCHEMAS, table_path
from cartilha.sources.versioned import MergedTable, VersionedTable
from cartilha.streaming.alerts import AlarmStates, DropAlerts
from cartilha.streaming.closing import WatermarkedAlarms
from cartilha.streaming.consumers import drain, replay_messages, running
from cartilha.streaming.landing import EventLog, Quarantine
from cartilha.streaming.live_results import HourlyRates, LiveRanking, StateResults
from cartilha.streaming.throughput import BatchCounts, SlidingErrorRate
from tests.builders import (
    NOON,
    make_event_body,
    make_messages_df,
    results,
    table,
    targets,
)
from tests.support import assert_same_rows, collect_rows

STATE_SCHEMA = "sigla_uf string"


@pytest.fixture
def consume(spark, tmp_path):
    """Process each batch with a new consumer, simulating a crash before the previous commit.

    The previous batch's output is written, but its checkpoint commit file is deleted, so Spark replays it.
    """

    def process_batches(consumer_factory, *batches):
        queue = AppendLog(spark, str(tmp_path / "queue"), batches[0].schema)
        consumer_dir = tmp_path / "consumer"
        for batch_df in batches:
            if commit_files := sorted(consumer_dir.glob("checkpoint/commits/[0-9]*")):
                commit_files[-1].unlink()
                commit_files[-1].with_name(f".{commit_files[-1].name}.crc").unlink(
                    missing_ok=True
                )
            queue.append(batch_df)
            consumer = consumer_factory(spark, str(consumer_dir))
            drain([consumer], queue.stream())
        return consumer.read()

    return process_batches


@pytest.fixture
def stored_plans(monkeypatch):
    """Capture the physical plans of staged DataFrames, keyed by table directory name."""
    original_stage = VersionedTable.stage
    plans = defaultdict(list)

    def capture_plan(versioned_table, df):
        table_name = versioned_table.location.uri.rpartition("/")[2]
        plans[table_name].append(df._jdf.queryExecution().executedPlan().toString())
        return original_stage(versioned_table, df)

    monkeypatch.setattr(VersionedTable, "stage", capture_plan)
    return plans


def make_rate_event(event_id, rate, **fields):
    return make_event_body(event_id, taxa_alfabetizacao=rate, **fields)


@pytest.mark.parametrize(
    ("make", "expected"), [(EventLog, [1, 3]), (Quarantine, [2, 4])]
)
def test_messages_are_written_exactly_once(spark, consume, make, expected):
    output_df = consume(
        make,
        make_messages_df(spark, {1: make_event_body(), 2: "{"}),
        make_messages_df(spark, {3: make_event_body(), 4: "{"}),
    )
    assert sorted(row.seq for row in output_df.collect()) == expected


def test_delivery_batch_can_span_micro_batches(spark, consume):
    counts_df = consume(
        BatchCounts,
        make_messages_df(spark, {4: make_event_body(), 1: "{"}),
        make_messages_df(spark, {2: make_event_body(), 5: "{"}),
    )
    minutes = (unix_seconds("concluido_em") - NOON.timestamp()) / 60
    assert_same_rows(
        collect_rows(counts_df.withColumn("concluido_em", minutes)),
        [(0, 3, 2, 1, 4.0), (1, 1, 0, 1, 5.0)],
    )


def test_each_message_counts_in_four_sliding_windows_even_if_late(spark, consume):
    windows_df = consume(
        SlidingErrorRate,
        make_messages_df(spark, {15: "{"}),
        make_messages_df(spark, {14: make_event_body()}),
    )
    minutes = (unix_seconds("inicio") - NOON.timestamp()) / 60
    assert collect_rows(
        windows_df.orderBy("inicio").select(minutes, "recebidos", "taxa_processamento")
    ) == [
        (-45, 1, 100),
        (-30, 2, 50),
        (-15, 2, 50),
        (0, 2, 50),
        (15, 1, 0),
    ]


def test_superseded_event_is_fully_retracted_from_hourly_rates(spark, consume):
    first_batch = {
        1: make_rate_event("moved", 1e300),
        2: make_rate_event("kept", 40, total_alunos_avaliados=300),
        3: make_rate_event("withdrawn", 10, timestamp="2026-08-11T08:00:00"),
        9: make_rate_event("newest", 80),
        4: make_rate_event("other day", 20, timestamp="2019-01-01T01:00:00"),
    }
    second_batch = {
        5: make_rate_event("moved", 70, timestamp="2026-08-11T08:00:00-03:00"),
        6: make_rate_event("withdrawn", None, timestamp="2026-08-11T08:00:00"),
        7: make_rate_event("newest", 1),
        8: make_rate_event("no time", 1, timestamp="2026-08-11"),
    }
    rates_df = consume(
        HourlyRates,
        make_messages_df(spark, first_batch),
        make_messages_df(spark, second_batch),
        make_messages_df(spark, {10: "{"}),
    )
    hour = unix_seconds("hora") / 3600 % 24
    assert_same_rows(
        collect_rows(rates_df.select(hour, "eventos", "alunos", "taxa_ponderada")),
        [(10.0, 2, 400, 50.0), (11.0, 1, 100, 70.0), (1.0, 1, 100, 20.0)],
    )


def test_event_can_be_corrected_multiple_times(spark, consume):
    batches = [
        {1: make_rate_event("a", 10), 2: make_rate_event("a", 20)},
        {5: make_rate_event("a", 30)},
        {4: make_rate_event("a", 40)},
    ]
    batches.append({6: make_rate_event("a", 50), 7: make_rate_event("b", 70)})
    rates_df = consume(
        HourlyRates, *(make_messages_df(spark, batch) for batch in batches)
    )
    assert collect_rows(rates_df, "eventos", "alunos", "taxa_ponderada") == [
        (2, 200, 60)
    ]


def test_correction_lookup_pushes_down_first_delivery_seq_filter(
    spark, tmp_path, monkeypatch
):
    original_add, plans = MergedTable.add, []

    def capture_plan(merged_table, changes, label):
        with overridden(
            changes.sparkSession, {"spark.sql.maxMetadataStringLength": "1000"}
        ):
            plans.append(changes._jdf.queryExecution().executedPlan().toString())
        original_add(merged_table, changes, label)

    monkeypatch.setattr(MergedTable, "add", capture_plan)
    queue = AppendLog(spark, str(tmp_path / "queue"), SCHEMAS["mensagens"])
    for batch in (
        {1: make_rate_event("a", 10)},
        {2: make_rate_event("a", 20), 70: make_rate_event("b", 30)},
        {80: make_rate_event("b", 60)},
    ):
        queue.append(make_messages_df(spark, batch).coalesce(1))
    consumer = HourlyRates(spark, str(tmp_path / "consumer"))
    drain([consumer], queue.stream(batch_files=1))
    assert collect_rows(consumer.read(), "eventos", "taxa_ponderada") == [(2, 40)]
    assert any("GreaterThanOrEqual(seq,70)" in plan for plan in plans)


def test_corrections_use_single_state_pass_without_broadcast(
    spark, tmp_path, stored_plans
):
    batches = [
        {
            1: make_rate_event("a", 10),
            2: make_rate_event("b", 20),
            3: make_rate_event("c", 30),
        },
        {4: make_rate_event("a", 40), 5: make_rate_event("b", 50)},
        {6: make_rate_event("a", 70), 7: make_rate_event("c", 90)},
    ]
    queue = AppendLog(spark, str(tmp_path / "queue"), SCHEMAS["mensagens"])
    for batch in batches:
        queue.append(make_messages_df(spark, batch).coalesce(1))
    consumer = HourlyRates(spark, str(tmp_path / "consumer"))
    with running([consumer], queue.stream(batch_files=1), availableNow=True) as (
        query,
    ):
        query.awaitTermination()
    assert collect_rows(consumer.read(), "eventos", "alunos", "taxa_ponderada") == [
        (3, 300, 70)
    ]
    assert ["Broadcast" in plan for plan in stored_plans["totals"]] == [False] * 3
    assert [
        progress.stateOperators[0].numRowsUpdated for progress in query.recentProgress
    ] == [3, 2, 2]


def test_live_ranking_applies_corrections_and_ties_equal_rates(spark, consume):
    targets_df = targets(
        spark,
        [(2024, "AA", "Total", "80"), (2024, "AA", "5", "70"), (2024, "BB", "2", "99")],
        STATE_SCHEMA,
    )
    first_batch = {
        1: make_rate_event("a", 90),
        2: make_rate_event("b", 57.3, sigla_uf="BB", total_alunos_avaliados=3),
    }
    second_batch = {
        3: make_rate_event("a", 30),
        4: make_rate_event(
            "c", 57.3, sigla_uf="CC", total_alunos_avaliados=1174, timestamp="?"
        ),
    }
    ranking_df = consume(
        lambda *args: LiveRanking(*args, targets_df),
        make_messages_df(spark, first_batch),
        make_messages_df(spark, second_batch),
    )
    assert_same_rows(
        collect_rows(ranking_df, "uf", "eventos", "ranking", "meta_2030", "situacao"),
        [
            ("AA", 1, 3, 80.0, "Crítico"),
            ("BB", 1, 1, None, "No caminho"),
            ("CC", 1, 1, None, "No caminho"),
        ],
    )


def test_ranking_refresh_does_not_broadcast(spark, consume, stored_plans):
    targets_df = targets(spark, [(2024, "AA", "Total", "80")], STATE_SCHEMA)
    ranking_df = consume(
        lambda *args: LiveRanking(*args, targets_df),
        make_messages_df(spark, {1: make_rate_event("a", 90)}),
    )
    assert collect_rows(ranking_df, "uf", "ranking", "meta_2030") == [("AA", 1, 80)]
    (plan,) = stored_plans["ranking"]
    assert "Broadcast" not in plan


@pytest.mark.parametrize(
    ("of_session", "of_consumer", "used"), [(40, None, 8), (2, None, 2), (2, 10, 10)]
)
def test_shuffle_partitions_are_capped_unless_consumer_overrides(
    spark, consume, tmp_path, of_session, of_consumer, used
):
    conf_key = "spark.sql.shuffle.partitions"

    class ConfiguredRates(HourlyRates):
        settings = HourlyRates.settings | (
            {conf_key: str(of_consumer)} if of_consumer else {}
        )

    with overridden(spark, {conf_key: str(of_session)}):
        rates_df = consume(
            ConfiguredRates,
            make_messages_df(
                spark, {1: make_rate_event("a", 10), 2: make_rate_event("b", 30)}
            ),
        )
        assert spark.conf.get(conf_key) == str(of_session)
    assert collect_rows(rates_df, "eventos", "taxa_ponderada") == [(2, 20)]
    assert len(list(tmp_path.glob("consumer/checkpoint/state/0/[0-9]*"))) == used


def test_resumes_from_checkpoint_with_more_shuffle_partitions(spark, consume):
    class TenPartitionRates(HourlyRates):
        settings = HourlyRates.settings | {"spark.sql.shuffle.partitions": "10"}

    consume(
        TenPartitionRates,
        make_messages_df(
            spark, {seq: make_rate_event(str(seq), 10) for seq in range(20)}
        ),
    )
    rates_df = consume(
        HourlyRates,
        make_messages_df(
            spark, {20 + seq: make_rate_event(str(seq), 30) for seq in range(20)}
        ),
    )
    assert collect_rows(rates_df, "eventos", "taxa_ponderada") == [(20, 30)]


def test_older_event_does_not_overwrite_newer_result(spark, consume):
    def make_seeded_consumer(*args):
        consumer = StateResults(*args)
        seed_rows = [
            (2024, "AA", 2, "1"),
            (2024, "AA", 4, "2"),
            (2024, "AA", 4, "3"),
            (2024, "AA", 5, "-"),
            (2024, None, 5, "1"),
        ]
        consumer.seed(results(spark, seed_rows, STATE_SCHEMA))
        return consumer

    first_batch = {1: make_rate_event("a", 10), 2: make_rate_event("b", 20)}
    second_batch = {
        3: make_rate_event("c", 30, timestamp="2026-08-11T09:59:59"),
        4: make_rate_event("d", "40"),
        5: make_rate_event("e", 50, rede="x"),
    }
    assert_same_rows(
        collect_rows(
            consume(
                make_seeded_consumer,
                make_messages_df(spark, first_batch),
                make_messages_df(spark, second_batch),
            ).drop("ano", "sigla_uf")
        ),
        [
            ("Municipal", 20.0, "fluxo", 2),
            ("4", 3.0, "lote", None),
            ("Total", None, "lote", None),
            ("x", 50.0, "fluxo", 5),
        ],
    )


@pytest.mark.parametrize("cuts", [(0, 9), (0, 1, 4, 9)])
def test_drop_alerts_are_independent_of_batch_boundaries(spark, consume, cuts):
    bodies = [
        make_rate_event("a", 80),
        make_rate_event("b", 61),
        make_rate_event("a", 80),
        make_rate_event("c", 10, rede="Estadual"),
        make_rate_event("d", 60),
    ]
    bodies += [
        make_rate_event("b", 61),
        make_rate_event("e", None),
        make_rate_event("f", 41.5),
        make_rate_event("g", 5),
    ]
    batches = [
        {seq: bodies[seq] for seq in range(start, end)} for start, end in pairwise(cuts)
    ]
    alerts_df = consume(
        DropAlerts, *(make_messages_df(spark, batch) for batch in batches)
    )
    assert_same_rows(
        collect_rows(alerts_df, "seq", "seq_anterior", "queda"),
        [(1, 0, 19.0), (8, 7, 36.5)],
    )


@pytest.mark.parametrize(
    ("lateness", "old_hour"), [(None, (2, 1.0, "ALARM")), ("1 hour", (1, 0.5, "OK"))]
)
def test_late_metric_updates_hourly_window_unless_closed(
    spark, consume, lateness, old_hour
):
    def make_metrics_df(*rows):
        return table(
            spark,
            "metricas",
            [
                ("n", *row[:2], "Count", NOON + timedelta(days=row[2]), None)
                for row in rows
            ],
        )

    states_df = consume(
        lambda *args: AlarmStates(*args, lateness=lateness),
        make_metrics_df((CHECKS_FAILED, 0.5, 0), (INGESTION_SUCCEEDED, 1, 400)),
        make_metrics_df(
            (CHECKS_FAILED, 0.5, 0), (INGESTION_SUCCEEDED, 0, 400), ("other", 0, 400)
        ),
    )
    assert_same_rows(
        collect_rows(states_df, "alarme", "pontos", "valor", "estado"),
        [
            ("qualidade", *old_hour),
            ("ingestao", 2, 0.0, "ALARM"),
        ],
    )


def test_out_of_order_reading_is_stored_separately_without_blocking_alerts(
    spark, consume, tmp_path
):
    late_events = {
        1: make_rate_event("a", 90),
        2: make_rate_event("a", 90),
        3: make_rate_event("c", 90, rede="Estadual"),
    }
    batches = (
        {5: make_rate_event("b", 10)},
        late_events | {6: make_rate_event("d", 5, rede="Estadual")},
    )
    alerts_df = consume(
        DropAlerts, *(make_messages_df(spark, batch) for batch in batches)
    )
    assert collect_rows(alerts_df, "seq", "queda") == [(6, 85)]
    assert collect_rows(
        DropAlerts(spark, str(tmp_path / "consumer")).overtaken(), "seq", "taxa"
    ) == [(1, 90)]


@pytest.mark.parametrize("cuts", [(0, 7), (0, 2, 4, 7)])
def test_hourly_windows_close_on_per_namespace_watermark(
    spark, consume, tmp_path, cuts
):
    metric_points = [
        ("a", CHECKS_FAILED, 0, 0),
        ("b", "other", 0, 900),
        ("a", CHECKS_FAILED, 0, 59),
        ("a", "other", 0, 120),
    ]
    metric_points += [
        ("a", CHECKS_FAILED, 1, 30),
        ("a", INGESTION_SUCCEEDED, 0, 60),
        ("b", INGESTION_SUCCEEDED, 1, 0),
    ]
    rows = [
        (seq, NOON, *point[:3], "Count", NOON + timedelta(minutes=point[3]), None)
        for seq, point in enumerate(metric_points)
    ]
    states_df = consume(
        WatermarkedAlarms,
        *(
            table(spark, "metricas_recebidas", rows[start:end])
            for start, end in pairwise(cuts)
        ),
    )
    assert_same_rows(
        collect_rows(states_df.drop("hora")),
        [
            ("a", "qualidade", 2, 1, 0.0, "OK", True, True),
            ("a", "ingestao", 1, 0, 0.0, "ALARM", False, False),
            ("b", "ingestao", 0, 1, None, "OK", True, False),
        ],
    )
    late_df = WatermarkedAlarms(spark, str(tmp_path / "consumer")).late_points()
    assert sorted(collect_rows(late_df, "seq")) == [(4,), (6,)]


@pytest.mark.parametrize(
    ("make", "files"),
    [(BatchCounts, 1), (BatchCounts, 15), (Quarantine, 1), (EventLog, 15)],
)
def test_replay_resumes_after_failure_and_is_idempotent(
    spark, tmp_path, monkeypatch, make, files
):
    def fail_midway(consumers, stream):
        drain(consumers, stream.filter(assert_true(col("seq") < 30).isNull()))

    messages_df = make_messages_df(
        spark, {seq: make_event_body(str(seq)) if seq % 3 else "{" for seq in range(60)}
    )
    messages_df.repartition(files).write.parquet(table_path(str(tmp_path), "mensagens"))
    consumer = make(spark, str(tmp_path / "consumer"))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr("cartilha.streaming.consumers.drain", fail_midway)
        replay_messages(str(tmp_path), consumer)
    partial_count = consumer.read().count()
    for _ in range(2):
        replay_messages(str(tmp_path), make(spark, consumer.folder))
    output_df = make(spark, consumer.folder).read()
    if make is BatchCounts:
        assert sorted(collect_rows(output_df, "lote_id", "recebidos")) == [
            (batch_id, 5) for batch_id in range(12)
        ]
    else:
        assert sorted(collect_rows(output_df, "seq")) == [
            (seq,) for seq in range(60) if (seq % 3 > 0) == (make is EventLog)
        ]
    assert 0 < partial_count < output_df.count()


@pytest.mark.parametrize(
    ("make", "tables", "column", "expected"),
    [(HourlyRates, 2, "taxa_ponderada", 10), (DropAlerts, 3, "queda", 80)],
)
def test_batch_recovers_from_failure_before_last_table_write(
    spark, tmp_path, monkeypatch, make, tables, column, expected
):
    original_add = MergedTable.add
    call_counter = count(1)

    def fail_second_batch(*args):
        if next(call_counter) == 2 * tables:
            raise OSError("storage is away")
        original_add(*args)

    monkeypatch.setattr(MergedTable, "add", fail_second_batch)
    queue = AppendLog(spark, str(tmp_path / "queue"), SCHEMAS["mensagens"])
    consumer = make(spark, str(tmp_path / "consumer"))
    queue.append(make_messages_df(spark, {1: make_rate_event("a", 90)}))
    drain([consumer], queue.stream())
    queue.append(make_messages_df(spark, {2: make_rate_event("a", 10)}))
    with pytest.raises(StreamingQueryException, match="storage is away"):
        drain([consumer], queue.stream())
    drain([consumer], queue.stream())
    assert collect_rows(consumer.read(), column) == [(expected,)]
