"""Test the event envelope and event store. All messages, including malformed ones, are synthetic."""

import json
import math
from datetime import UTC, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cartilha.plans.metrics import open_metric_store
from cartilha.sources.append_log import AppendLog
from cartilha.sources.tables import SCHEMAS, table_path
from cartilha.streaming.consumers import drain
from cartilha.streaming.events import (
    encode_events,
    parse_and_validate_messages,
    parse_valid_events,
)
from cartilha.streaming.landing import (
    EventLog,
    open_event_store,
    open_quarantine,
    replay_quarantined_events,
)
from cartilha.streaming.publishing import (
    PublishResult,
    open_message_queue,
    publish_events,
    publish_results,
)
from cartilha.streaming.runs import LandingPipeline, stream_scheduled_runs
from cartilha.streaming.traffic import count_messages_by_delay
from tests.builders import ABSENT, NOON, make_event_body, make_messages_df, table
from tests.support import assert_same_rows, assert_same_table, collect_rows, run_sql


def land_bodies(lake, bodies, state="AA"):
    store = open_event_store(lake)
    quarantine = open_quarantine(lake)
    queue = AppendLog(lake.spark, f"{lake.root}/queue", SCHEMAS["mensagens"])
    queue.append(make_messages_df(lake.spark, bodies, state))
    drain([store, quarantine], queue.stream(batch_files=2))
    return store, quarantine


def test_rejection_reason_is_first_failed_validation(spark):
    expected_reasons = {
        "{bad": "json",
        f"[{make_event_body()}]": "json",
        make_event_body() + " x": "json",
        json.dumps(make_event_body()): "json",
        "null": "json",
        make_event_body().replace('"rede"', '"ano"'): "json",
        "{}": "evento_id",
        make_event_body(7, ABSENT): "evento_id",
        make_event_body().replace("evento_id", "Evento_Id"): "evento_id",
        make_event_body(timestamp=1785969194): "timestamp",
        '{"evento_id": "", "timestamp": "", "dados": [{}]}': "dados",
        '{"evento_id": "", "timestamp": "", "dados": "{}"}': "dados",
        '{"evento_id": "", "timestamp": "", "dados": {}}': "sigla_uf",
        make_event_body(sigla_uf=None, ano=None): "sigla_uf",
        **{
            make_event_body(ano=year): "ano"
            for year in (None, ABSENT, 2024.0, True, "-1", " 2024", "2024\n", "", 2**63)
        },
        **{make_event_body(ano=year): None for year in (2024, -1, "02024")},
        make_event_body("", "", sigla_uf="", taxa_alfabetizacao=[1]): None,
    }
    validated_df = parse_and_validate_messages(
        make_messages_df(spark, dict(enumerate(expected_reasons)))
    )
    assert dict(collect_rows(validated_df, "body", "motivo")) == expected_reasons


def test_optional_fields_with_wrong_type_parse_as_null(spark):
    bodies = [
        make_event_body(
            rede="Pública\n", taxa_alfabetizacao=59, total_alunos_avaliados=7
        ),
        make_event_body(rede=2, taxa_alfabetizacao="59", total_alunos_avaliados=7.0),
        make_event_body(rede={}, taxa_alfabetizacao=True, total_alunos_avaliados="7"),
        make_event_body(
            rede=ABSENT, taxa_alfabetizacao=5.9e-30, total_alunos_avaliados=None
        ),
    ]
    parsed_df = parse_valid_events(
        make_messages_df(spark, dict(enumerate(bodies)))
    ).orderBy("seq")
    assert collect_rows(
        parsed_df, "rede", "taxa_alfabetizacao", "total_alunos_avaliados"
    ) == [
        ("Pública\n", 59, 7),
        (None, None, None),
        (None, None, None),
        (None, 5.9e-30, None),
    ]


def test_envelope_serialises_missing_values_as_explicit_nulls(spark):
    created_at = datetime(2026, 8, 12, 9, 5, 7, 120, UTC)
    result = (-1, created_at, None, "AA", None, math.nan, math.inf, 3, 'é "x"\n\\')
    assert json.loads(
        encode_events(table(spark, "avaliacoes", [result])).first().body
    ) == {
        "evento_id": "evt_20260812090507_9999",
        "timestamp": "2026-08-12T09:05:07.000120",
        "tipo": "novo_resultado_alfabetizacao",
        "dados": {
            "ano": None,
            "sigla_uf": "AA",
            "rede": None,
            "taxa_alfabetizacao": None,
            "media_portugues": None,
            "total_alunos_avaliados": 3,
            "fonte": 'é "x"\n\\',
        },
    }


def test_published_payloads_round_trip(spark, data_dir):
    published_df = publish_events(spark, data_dir)
    assert_same_table(
        published_df.drop("body").toArrow(),
        run_sql(data_dir, "FROM ${message_headers}"),
    )
    source_rows = (
        pq.read_table(table_path(data_dir, "avaliacoes"))
        .drop_columns("criado_em")
        .to_pylist()
    )
    payloads = {row.pop("id_avaliacao"): row for row in source_rows}
    for assessment_id, body in collect_rows(published_df, "id_avaliacao", "body"):
        expected = json.loads(
            json.dumps(payloads[assessment_id]), parse_constant=lambda _: None
        )
        assert json.loads(body)["dados"] == expected


def test_deduplication_keeps_latest_delivery_per_event_date(lake):
    late_body = make_event_body(
        "e2", "2020-01-01", taxa_alfabetizacao=ABSENT, nota="Pública"
    ).replace(", ", ",\n")
    bodies = [
        make_event_body(),
        make_event_body(taxa_alfabetizacao=60),
        make_event_body(timestamp="2026-08-12T10:00:00"),
        late_body,
    ]
    bodies += ["{bad", make_event_body("e3", sigla_uf=ABSENT), make_event_body("e4", 5)]
    store, quarantine = land_bodies(lake, dict(enumerate(bodies, start=1)))

    assert_same_rows(
        collect_rows(store.read(), "data", "seq", "evento"),
        [
            ("2026-08-11", 2, bodies[1]),
            ("2026-08-12", 3, bodies[2]),
            ("2020-01-01", 4, late_body.replace("\n", " ")),
        ],
    )
    assert_same_rows(
        collect_rows(quarantine.read(), "seq", "motivo"),
        [(5, "json"), (6, "sigla_uf"), (7, "timestamp")],
    )
    (file,) = Path(store.folder).glob("events/ano=2024/uf=AA/data=2020-01-01/part-*")
    assert json.loads(file.read_text(encoding="utf-8"))["evento"] == json.loads(
        late_body
    )
    assert collect_rows(store.read(ano=2024, uf="AA", data="2026-08-12"), "seq") == [
        (3,)
    ]


def test_state_and_date_partitions_accept_arbitrary_strings(lake):
    states = [
        "",
        " ",
        "aa",
        "AA ",
        "AA_",
        "../x",
        "a=b/c",
        "ã✓",
        "x" * 1000,
        "__HIVE_DEFAULT_PARTITION__",
        "\0",
    ]
    store, _ = land_bodies(
        lake,
        {
            seq: make_event_body(timestamp=state, sigla_uf=state)
            for seq, state in enumerate(states)
        },
    )
    expected = [(state, state[:10]) for state in states]
    assert_same_rows(collect_rows(store.read(), "uf", "data"), expected)
    assert_same_rows(collect_rows(store.compact(), "uf", "data"), expected)
    assert collect_rows(store.read(uf="AA "), "uf") == [("AA ",)]
    for subdir in ("events", "compacted"):
        partition_dirs = {
            path.name for path in Path(store.folder).glob(f"{subdir}/ano=2024/uf=*")
        }
        assert (
            len(partition_dirs) == len(states)
            and {"uf=AA ", "uf=AA_", "uf=a%3Db%2Fc"} < partition_dirs
        )


def test_compaction_preserves_payloads_and_delivery_log(lake):
    store, _ = land_bodies(
        lake,
        {
            1: make_event_body(),
            2: make_event_body(extra={"a": ["é"], "evento": 1}),
            3: make_event_body(',"evento":}'),
        },
    )
    events_before = store.read().toArrow()
    first_df = store.compact()
    second_df = store.compact()
    assert (
        first_df.inputFiles() == second_df.inputFiles()
        and len(first_df.inputFiles()) == 1
    )
    assert_same_table(second_df.drop("entregas").toArrow(), events_before)
    assert store.deliveries().count() == 3


def test_compacted_deliveries_are_not_reparsed(lake):
    store, _ = land_bodies(
        lake,
        {
            1: make_event_body(),
            5: make_event_body("e2"),
            6: make_event_body("e3", sigla_uf="BB"),
        },
    )
    store.compact()
    for file in Path(store.folder).glob("events/*/*/*/part-*"):
        # Corrupt the file so that reading it again would add a row of nulls.
        file.write_text("x" * file.stat().st_size)
    land_bodies(
        lake, {2: make_event_body(), 3: make_event_body("e2"), 4: make_event_body("e4")}
    )
    expected = [("e1", 2, 2), ("e2", 5, 2), ("e3", 6, 1), ("e4", 4, 1)]
    assert_same_rows(
        collect_rows(store.read(), "evento_id", "seq"), [row[:2] for row in expected]
    )
    assert_same_rows(
        collect_rows(store.compact(), "evento_id", "seq", "entregas"), expected
    )


def get_bytes_read(spark):
    """Return the total bytes this session has read from the local filesystem."""
    statistics = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
    return sum(
        fs_stats.getBytesRead()
        for fs_stats in statistics
        if fs_stats.getScheme() == "file"
    )


def test_compaction_scans_landed_files_once(spark, lake):
    store, _ = land_bodies(
        lake, {seq: make_event_body(f"e{seq}", nota="x" * 10_000) for seq in range(200)}
    )
    landed_bytes = sum(
        file.stat().st_size for file in Path(store.folder).glob("events/*/*/*/part-*")
    )
    bytes_before = get_bytes_read(spark)
    store.compact()
    assert landed_bytes <= get_bytes_read(spark) - bytes_before < 1.5 * landed_bytes


def test_events_landed_during_compaction_are_counted_once(lake, monkeypatch):
    def land_before_read(log, *args):
        monkeypatch.undo()
        land_bodies(lake, {2: make_event_body(), 3: make_event_body("e2")})
        return log.lines(*args)

    store, _ = land_bodies(lake, {1: make_event_body()})
    monkeypatch.setattr(EventLog, "lines", land_before_read)
    store.compact()
    assert_same_rows(
        collect_rows(store.compact(), "evento_id", "seq", "entregas"),
        [("e1", 2, 2), ("e2", 3, 1)],
    )


def test_compaction_handles_empty_logs_and_edge_cases_and_ignores_uncommitted_files(
    spark, lake, tmp_path
):
    store = open_event_store(lake)
    quarantine = open_quarantine(lake)
    queue = AppendLog(spark, str(tmp_path / "queue"), SCHEMAS["mensagens"])

    def ingest_and_compact(*messages):
        queue.append(
            table(
                spark,
                "mensagens",
                [(seq, 0, NOON, body, None, "AA") for seq, body in messages],
            )
        )
        drain([store, quarantine], queue.stream())
        store.repair(quarantine)
        return collect_rows(store.compact(), "evento_id", "seq", "entregas")

    assert collect_rows(store.compact()) == ingest_and_compact((1, None), (2, "")) == []
    assert not Path(store.folder, "compacted").exists()
    assert ingest_and_compact((3, make_event_body(sigla_uf=None))) == [("e1", 3, 1)]
    expected = [("e1", 4, 3), ("", None, 1)]
    assert_same_rows(
        ingest_and_compact(
            (4, make_event_body()), (4, make_event_body()), (None, make_event_body(""))
        ),
        expected,
    )

    # Simulate an orphan file from a failed task: on disk, but not committed in any batch.
    file = next(Path(store.folder).glob("events/*/*/*/part-*"))
    file.with_name("part-abandoned.txt").write_bytes(file.read_bytes())
    assert_same_rows(
        collect_rows(store.compact(), "evento_id", "seq", "entregas"), expected
    )


def test_repairs_are_idempotent_and_do_not_overwrite_newer_events(lake):
    repairable = {
        2: make_event_body(sigla_uf=None),
        3: make_event_body("e2", sigla_uf=ABSENT),
    }
    unrepairable = {
        5: make_event_body(sigla_uf=7),
        6: make_event_body(sigla_uf=None, ano=None),
        7: "{bad",
    }
    store, quarantine = land_bodies(
        lake,
        {1: make_event_body(), 4: make_event_body("e2")} | repairable | unrepairable,
    )
    for _ in range(2):
        store.repair(quarantine)
        assert_same_rows(
            collect_rows(store.repairs(), "seq", "uf"), [(2, "AA"), (3, "AA")]
        )
    assert_same_rows(
        collect_rows(store.read(), "evento_id", "seq"), [("e1", 2), ("e2", 4)]
    )
    assert {row.seq for row in quarantine.unrepaired(store).collect()} == set(
        unrepairable
    )


def run_quarantine_replay(spark, data_dir, messages):
    messages_df = table(
        spark,
        "mensagens",
        [(seq, 0, NOON, body, None, state) for seq, body, state in messages],
    )
    messages_df.write.parquet(table_path(str(data_dir), "mensagens"))
    return replay_quarantined_events(spark, str(data_dir))


def test_replay_resolves_repairs_with_one_scan_per_log(spark, tmp_path):
    landed = [(1, "won"), (4, "lost"), (7, "tie")]
    repaired = [
        (2, "won", True),
        (3, "lost", False),
        (5, "again", False),
        (6, "again", True),
    ]
    repaired += [
        (7, "tie", True),
        (8, "twice", True),
        (8, "twice", True),
        (None, "no seq", False),
    ]
    messages = [(seq, make_event_body(event_id), None) for seq, event_id in landed]
    messages += [
        (seq, make_event_body(event_id, sigla_uf=None), "AA")
        for seq, event_id, _ in repaired
    ]
    replayed_df = run_quarantine_replay(
        spark,
        tmp_path,
        [*messages, (9, make_event_body("won", sigla_uf=None), None), (10, None, "AA")],
    )
    assert_same_rows(
        collect_rows(replayed_df),
        [(seq, 2024, "AA", "2026-08-11", *rest) for seq, *rest in repaired],
    )
    final_plan, _ = (
        replayed_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")
    )
    assert final_plan.count("FileScan csv") == 2


@pytest.mark.parametrize("sent", [[], [(1, make_event_body(), "AA")]])
def test_replay_is_empty_without_quarantined_messages(spark, tmp_path, sent):
    assert collect_rows(run_quarantine_replay(spark, tmp_path, sent)) == []


def test_sent_and_processed_counts_reconcile_across_runs(
    spark, lake, tmp_path, monkeypatch
):
    def publish(label, *rows):
        results = [
            (assessment_id, NOON, year, state, None, 50.0, None, 1, None)
            for assessment_id, year, state in rows
        ]
        return publish_results(table(spark, "avaliacoes", results), queue, label)

    queue = open_message_queue(spark, str(tmp_path / "queue"))
    pipeline = LandingPipeline(lake, queue)
    pipeline.run()
    assert collect_rows(pipeline.reconciliation()) == [("*", 0, 0, 0, 0, 0)]
    assert publish(
        "first", (1, 2024, "AA"), (2, None, "AA"), (3, 2024, None)
    ) == PublishResult(2, 1)
    assert publish("first", (1, 2024, "AA")) == PublishResult(0, 0)
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        # Fail after the run is logged but before its metrics are published.
        patch.setattr("cartilha.plans.metrics.metric_points", None)
        pipeline.run()
    publish("second", (9001, 2024, "AA"), (4, 2024, "BB"))
    pipeline.run(batch_bytes=1)
    pipeline.run()
    assert_same_rows(
        collect_rows(pipeline.reconciliation()),
        [
            ("AA", 3, 2, 1, 1, 200 / 3),
            ("BB", 1, 1, 0, 1, 100.0),
            ("*", 4, 3, 1, 2, 75.0),
        ],
    )
    runs = collect_rows(
        pipeline.log().orderBy("publicado_em"),
        "execucao",
        "enviados",
        "armazenados",
        "lotes",
    )
    assert runs == [(1, 0, 0, 0), (2, 2, 1, 1), (3, 2, 2, 2), (4, 0, 2, 0)]
    metrics_df = open_metric_store(spark, lake.metrics_path).read()
    run_metrics_df = metrics_df.groupBy("id_execucao").pivot("nome").sum("valor")
    assert_same_rows(
        collect_rows(run_metrics_df),
        [(1, 0, 0, 0), (2, 2, 1, 50), (3, 2, 2, 100), (4, 0, 0, 0)],
    )


def test_scheduled_runs_report_daily_message_counts(spark, small_data_dir):
    runs_df = stream_scheduled_runs(spark, small_data_dir).drop("lotes", "publicado_em")
    assert_same_table(
        runs_df.toArrow(), run_sql(small_data_dir, "FROM ${daily_landing_counts}")
    )


def test_delay_bucket_bounds_are_inclusive(spark):
    timestamp_suffixes = [
        "11T12:00:00.000001",
        "11T12:00:00",
        "11T11:59:00",
        "11T11:58:59.999999",
        "11T11:00:00",
    ]
    timestamp_suffixes += ["10T12:00:00", "10T11:59:59.999999", "11"]
    rows = [
        (seq, 0, NOON, make_event_body(timestamp=f"2026-08-{suffix}"), None, None)
        for seq, suffix in enumerate(timestamp_suffixes)
    ]
    counts_df = count_messages_by_delay(
        parse_valid_events(table(spark, "mensagens", rows))
    )
    assert collect_rows(counts_df.drop("uf", "dia")) == [(8, 1, 1, 2, 2, 1, 1)]
