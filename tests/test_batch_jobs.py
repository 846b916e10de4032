from collections import Counter
from datetime import timedelta

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from cartilha.literacy import BRONZE_TABLES
from cartilha.plans import open_lake
from cartilha.plans.batch import BackfillResult, run_backfill, run_batch
from cartilha.plans.bronze import (
    bronze_ingest_job,
    build_ingestion_report,
    run_bronze,
    snapshot_manifest,
)
from cartilha.plans.gold import build_gold_overview, run_gold
from cartilha.plans.metrics import open_metric_store
from cartilha.plans.monitored import run_monitored
from cartilha.plans.quality import ACCEPTED, run_quality, quarantine_invalid_results
from cartilha.plans.silver import SilverOutcome, run_silver
from cartilha.sources.deliveries import discover_delivery, list_inbox_deliveries
from tests.builders import DAY, DELIVERY_CSVS, results, write_delivery
from tests.support import assert_same_rows, assert_same_table, collect_rows, run_sql

GOLD_ROWS = [
    ("ranking_estados", "AA", 2023, 1.0, "No caminho"),
    ("ranking_estados", "AA", 2024, 1.0, "No caminho"),
    ("evolucao_temporal", "AA", 2024, 10.0, "Avançou"),
    ("analise_municipal", "11", 2024, 50.0, None),
    ("analise_municipal", None, 2024, 0.0, None),
]


def ingest(lake, delivery_dir, tables=BRONZE_TABLES):
    return run_bronze(lake, discover_delivery(lake.spark, delivery_dir), DAY, tables)


def test_ingests_every_archived_delivery(spark, data_dir):
    report_df = bronze_ingest_job(spark, data_dir)
    assert_same_table(
        report_df.drop("tamanho_bytes").toArrow(),
        run_sql(data_dir, "FROM ${delivered_files}"),
    )
    assert all(
        size > 0 if succeeded else size is None
        for succeeded, size in collect_rows(report_df, "sucesso", "tamanho_bytes")
    )


def test_manifests_match_archive(spark, small_data_dir):
    manifests_df = snapshot_manifest(spark, small_data_dir)
    select_list = "tabela, ingestao_date, registros, colunas"
    expected = run_sql(
        small_data_dir, f"SELECT {select_list} FROM ${{delivered_files}} WHERE sucesso"
    )
    assert_same_table(manifests_df.select(select_list.split(", ")).toArrow(), expected)
    for stored_bytes, csv_bytes, savings_pct in collect_rows(
        manifests_df, "tamanho_bytes", "bytes_csv", "economia"
    ):
        assert savings_pct == pytest.approx(100 * (1 - stored_bytes / csv_bytes))


def test_missing_file_fails_only_its_bronze_table_and_rerun_preserves_counts(
    spark, lake, tmp_path
):
    delivery_dir = write_delivery(
        tmp_path / "in", meta_uf=None, uf=None, estados=DELIVERY_CSVS["uf"]
    )
    for _ in range(2):
        outcomes = run_bronze(
            lake, discover_delivery(spark, delivery_dir, {"uf": "estados.csv.gz"}), DAY
        )
        assert collect_rows(
            build_ingestion_report(spark, outcomes),
            "tabela",
            "sucesso",
            "registros",
            "colunas",
        ) == [
            ("uf", True, 2, 5),
            ("meta_uf", False, 0, 0),
            ("municipio", True, 4, 5),
            ("meta_municipio", True, 1, 4),
        ]
    with pytest.raises(FileNotFoundError, match="meta_uf"):
        run_silver(lake, DAY, DAY)
    with pytest.raises(FileNotFoundError):
        run_gold(lake, DAY, DAY)
    assert lake.silver.catalogue().count() == 0


def test_unreadable_file_aborts_ingestion(lake, tmp_path):
    # Intentionally corrupt: plain text with a .gz extension.
    (tmp_path / "uf.csv.gz").write_text("ano,sigla_uf\n")
    with pytest.raises(Py4JJavaError, match="gzip"):
        ingest(lake, str(tmp_path))


def test_bronze_preserves_values_with_mismatched_types(lake, tmp_path):
    delivery_dir = write_delivery(
        tmp_path, municipio="ano,id_municipio,rede,extra\n2024,s/n,5,007\n2024,11,,NA\n"
    )
    ingest(lake, delivery_dir, ["municipio"])
    assert_same_rows(
        collect_rows(lake.bronze.read("municipio", DAY)),
        [(2024, "s/n", 5, "007"), (2024, "11", None, None)],
    )


@pytest.mark.parametrize(
    "records",
    [
        "2024,11,57,3\n",
        "2024,11,57,\n",
        '2024,"11,1\n2024,12,2\n',
        '2024,11,"1\n2024,12,2\n',
        '2024,11,"1\n2024,12,"2"\n',
    ],
    ids=[
        "surplus",
        "empty surplus",
        "open quote",
        "open last quote",
        "quote closed by the next",
    ],
)
def test_malformed_record_aborts_ingestion(lake, tmp_path, records):
    # The records are intentionally malformed.
    delivery_dir = write_delivery(
        tmp_path / "in", municipio=f"ano,id_municipio,nota\n2024,10\n{records}"
    )
    with pytest.raises(
        (PySparkException, Py4JJavaError, ValueError),
        match="Malformed CSV|Unescaped quote",
    ):
        ingest(lake, delivery_dir, ["municipio"])
    assert lake.bronze.dates("municipio") == []


def test_invalid_key_does_not_affect_other_rows(lake, tmp_path):
    header = DELIVERY_CSVS["municipio"].splitlines()[0]
    ingest(
        lake,
        write_delivery(
            tmp_path / "in",
            municipio=f"{header}\n2024, 1100002,+5,50,750\n2024,s/n,x,1,1\n",
        ),
    )
    run_silver(lake, DAY, DAY)
    silver_rows = collect_rows(
        lake.silver.read("municipio", DAY),
        "id_municipio",
        "rede",
        "meta_alfabetizacao_2030",
    )
    assert_same_rows(silver_rows, [("1100002", "Total", 80.0), ("s/n", "x", None)])


def test_open_lake_infers_types_and_publishes_all_metrics(
    spark, small_data_dir, lake, monkeypatch
):
    monkeypatch.setattr(open_lake, "scratch_lake", lambda _: lake)
    profile_df = open_lake.publish_open_lake(spark, small_data_dir)
    expected_types = run_sql(
        small_data_dir,
        "SELECT tabela, data_entrega AS data, coluna, tipo, nulos FROM ${infer_csv_schema}",
    )
    assert_same_table(
        profile_df.filter("camada = 'bronze'")
        .select(expected_types.column_names)
        .toArrow(),
        expected_types,
    )
    assert {data_type for (data_type,) in collect_rows(profile_df, "tipo")} == {
        "bigint",
        "double",
        "string",
    }

    expected_gold_counts = run_sql(
        small_data_dir,
        "SELECT conjunto, geracao_date, count(*) FROM ${batch_end_to_end} GROUP BY ALL",
    )
    assert {tuple(row.values()) for row in expected_gold_counts.to_pylist()} < set(
        collect_rows(profile_df, "tabela", "data", "registros")
    )
    metric_counts = Counter(
        name
        for (name,) in collect_rows(
            open_metric_store(spark, lake.metrics_path).read(), "nome"
        )
    )
    assert metric_counts["QualidadeChecksTotal"] == len(lake.silver.dates("uf")) + 1
    assert metric_counts["IngestaoSucesso"] == 4 * (
        len(set(expected_types["data"])) + 1
    )


def test_resumed_run_skips_up_to_date_tables(lake, tmp_path):
    delivery_dir = write_delivery(tmp_path / "in")
    ingest(lake, delivery_dir)
    assert run_silver(lake, DAY, DAY) == [
        SilverOutcome("uf", 2, {"uf": 0, "meta_uf": 0}),
        SilverOutcome("municipio", 3, {"municipio": 1, "meta_municipio": 0}),
    ]
    for _ in range(2):
        run_batch(lake, delivery_dir, DAY, resume=True)
    assert_same_rows(
        collect_rows(build_gold_overview(lake, DAY).drop("geracao_date")), GOLD_ROWS
    )
    for layer in (lake.bronze, lake.silver, lake.gold):
        assert set(collect_rows(layer.catalogue(), "versao")) == {(1,)}

    ingest(lake, delivery_dir, ["meta_uf"])
    run_batch(lake, delivery_dir, DAY, resume=True)
    versions = dict(collect_rows(lake.gold.catalogue(), "tabela", "versao"))
    assert versions == {
        "analise_municipal": 1,
        "evolucao_temporal": 2,
        "ranking_estados": 2,
    }
    assert_same_rows(
        collect_rows(build_gold_overview(lake, DAY).drop("geracao_date")), GOLD_ROWS
    )


def test_header_only_files_produce_empty_tables(lake, tmp_path):
    headers = {
        table: DELIVERY_CSVS[table].splitlines()[0]
        for table in ("uf", "meta_municipio")
    }
    ingest(lake, write_delivery(tmp_path / "in", **headers))
    assert run_silver(lake, DAY, DAY) == [
        SilverOutcome("uf", 0, {"uf": 0, "meta_uf": 0}),
        SilverOutcome("municipio", 3, {"municipio": 1, "meta_municipio": 0}),
    ]


def test_invalid_year_fails_silver_without_writing_output(lake, tmp_path):
    delivery_dir = write_delivery(
        tmp_path / "in", uf=DELIVERY_CSVS["uf"] + "soon,AA,5,1,1\n"
    )
    with pytest.raises(PySparkException, match="ano is missing"):
        run_batch(lake, delivery_dir, DAY)
    assert lake.silver.dates("uf") == []


def test_backfill_builds_only_missing_dates(spark, lake, tmp_path):
    first_day, second_day, third_day = (DAY + timedelta(offset) for offset in range(3))
    write_delivery(tmp_path / "inbox" / f"data_entrega={first_day}")
    write_delivery(
        tmp_path / "inbox" / f"data_entrega={second_day}", meta_municipio=None
    )
    write_delivery(tmp_path / "inbox" / f"data_entrega={third_day}", uf=None)
    deliveries = list_inbox_deliveries(spark, str(tmp_path / "inbox"))
    assert run_backfill(lake, deliveries, last=first_day) == BackfillResult(
        [first_day], [], []
    )
    assert run_backfill(lake, deliveries) == BackfillResult(
        [third_day], [first_day], [second_day]
    )


def test_backfill_reprocesses_corrected_files(spark, lake, tmp_path):
    def deliver_and_backfill(year):
        write_delivery(
            tmp_path / "inbox" / f"data_entrega={DAY}",
            municipio=f"{DELIVERY_CSVS['municipio']}{year},1100003,5,1,1\n",
        )
        run_backfill(lake, list_inbox_deliveries(spark, str(tmp_path / "inbox")))
        return collect_rows(
            lake.gold.read("historico_municipal", DAY).filter("cod_uf = '11'"),
            "total_municipios",
        )

    with pytest.raises(PySparkException, match="ano is missing"):
        deliver_and_backfill("soon")
    assert (deliver_and_backfill(2024), deliver_and_backfill(2023)) == ([(3,)], [(2,)])


def test_quality_report_is_written_with_timestamp_and_examples(lake, tmp_path):
    ingest(lake, write_delivery(tmp_path / "in"))
    run_silver(lake, DAY, DAY + timedelta(1))
    report_df = run_quality(lake, DAY, DAY + timedelta(1))
    assert lake.quality.dates("relatorio") == [DAY + timedelta(1)]
    assert report_df.filter("executado_em IS NULL").count() == 0
    integrity_df = report_df.filter("verificacao = 'integridade_municipio_meta'")
    assert collect_rows(integrity_df, "violacoes", "exemplos") == [
        (2, [None, "1100001"])
    ]


def test_every_row_is_either_accepted_or_quarantined(spark, lake):
    valid_rows = [(2024, 1, 5, "50"), (2024, 1, 5, "5e1"), (2024, 1, 5, "50")]
    invalid_rows = [
        (2024, 2, 5, "10"),
        (2024, 2, 5, "101"),
        (2024, 2, 5, "s/d"),
        (2024, None, 5, "1"),
        (2024, None, 5, "2"),
    ]
    lake.bronze.write(
        "municipio", DAY, results(spark, valid_rows + invalid_rows), "test"
    )
    assert_same_rows(
        collect_rows(
            quarantine_invalid_results(lake, DAY),
            "taxa_alfabetizacao",
            "incompleto",
            "fora_da_faixa",
            "conflito",
        ),
        [
            ("10", False, False, True),
            ("101", False, True, True),
            ("s/d", True, False, True),
            ("1", True, False, False),
            ("2", True, False, False),
        ],
    )
    assert_same_table(
        lake.quality.read(ACCEPTED, DAY).toArrow(), results(spark, valid_rows).toArrow()
    )


def test_failed_date_triggers_alarm_without_blocking_other_dates(spark, lake, tmp_path):
    days = [DAY + timedelta(offset) for offset in range(4)]
    delivery_dirs = [tmp_path / "inbox" / f"data_entrega={day}" for day in days]
    write_delivery(delivery_dirs[0])
    # Intentionally corrupt: plain text with a .gz extension.
    (delivery_dirs[0] / "uf.csv.gz").write_text("ano,sigla_uf\n")
    write_delivery(delivery_dirs[1], uf=DELIVERY_CSVS["uf"] + "soon,AA,5,1,1\n")
    write_delivery(delivery_dirs[2])
    write_delivery(
        delivery_dirs[3],
        municipio=DELIVERY_CSVS["municipio"].splitlines()[0]
        + "\n2024,1100002,5,90,800\n",
    )
    outcomes_df = run_monitored(
        lake, list_inbox_deliveries(spark, str(tmp_path / "inbox"))
    )
    assert collect_rows(outcomes_df.orderBy("data_entrega").drop("data_entrega")) == [
        (3, 6, None, None, None, "ALARM", "OK"),
        (4, 9, 1, 1, None, "OK", "ALARM"),
        (4, 8, 8, 4, 5, "OK", "ALARM"),
        (4, 5, 8, 0, 0, "OK", "OK"),
    ]
