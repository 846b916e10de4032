import time

import pytest
from pyspark.sql.functions import unix_seconds

from cartilha.cli import main
from cartilha.plans.metrics import DELIVERY_DIMENSION, dimension, open_metric_store
from cartilha.reports import REPORTS
from tests.builders import DAY, NOON, table, write_delivery


@pytest.fixture
def run(spark, capsys):
    def run_command(*args, exit_code=0):
        assert main([str(arg) for arg in args], spark) == exit_code
        return capsys.readouterr().out

    return run_command


def test_runs_each_stage_individually(spark, run, lake, tmp_path):
    common_args = ("--lake", lake.root, "--date", DAY)
    start_time = int(time.time())
    run(
        "ingest",
        *common_args,
        "--input",
        write_delivery(tmp_path / "partial", uf=None),
        exit_code=1,
    )
    run("silver", *common_args, exit_code=1)
    run("ingest", *common_args, "--input", write_delivery(tmp_path / "whole"))
    run("silver", *common_args)
    run("gold", "--lake", lake.root, "--source-date", DAY, "--years", 2024, 2025)
    assert "4 of 8 checks passed" in run(
        "quality", *common_args, "--strict", exit_code=1
    )
    assert "analise_municipal" in run("catalogue", "--lake", lake.root)
    assert "taxa_2025" in lake.gold.history("evolucao_temporal").columns
    run("catalogue", "--lake", lake.root, "--output", tmp_path / "catalogue")
    assert spark.read.parquet(str(tmp_path / "catalogue")).count() == 10

    metrics_df = open_metric_store(spark, lake.metrics_path).read()
    metric_rows = metrics_df.select(
        "id_execucao", unix_seconds("ts"), dimension(DELIVERY_DIMENSION)
    ).collect()
    assert (
        len(metric_rows) == 12 + 12 + 3
        and len({run_id for run_id, _, _ in metric_rows}) == 3
    )
    assert all(
        start_time <= timestamp <= time.time() and day == str(DAY)
        for _, timestamp, day in metric_rows
    )


def test_monitoring_and_backfill(run, lake, tmp_path):
    write_delivery(tmp_path / "inbox" / f"data_entrega={DAY}", meta_municipio=None)
    common_args = ("--lake", lake.root, "--inbox", tmp_path / "inbox")
    assert f"skipped: {DAY}" in run("backfill", *common_args)
    assert "ALARM" in run("monitor", *common_args)
    assert "ingestao" in run("alarms", "--lake", lake.root)


def test_streaming_commands_end_to_end(spark, run, lake, tmp_path):
    results = [
        (1, NOON, 2024, "AA", "Municipal", 30.0, 700.0, 10, None),
        (2, NOON, None, "AA", *[None] * 5),
    ]
    table(spark, "avaliacoes", results).write.parquet(str(tmp_path / "results"))
    queue_args = ("--queue", tmp_path / "queue")
    lake_args = ("--lake", lake.root)
    run("run", *lake_args, "--input", write_delivery(tmp_path / "in"), "--date", DAY)
    run("publish", "--results", tmp_path / "results", *queue_args)
    assert "50.0" in run("land", *lake_args, *queue_args)
    assert "Crítico" in run("live", *lake_args, *queue_args, "--date", DAY)
    assert "ano" in run("repair", *lake_args)
    run("compact", *lake_args)
    assert spark.read.parquet(f"{lake.streams_path}/store/compacted").count() == 1


def test_reports_are_listed_and_written(spark, run, small_data_dir, tmp_path):
    assert [line.split(":")[0] for line in run("reports").splitlines()] == list(REPORTS)
    run(
        "report",
        "top_ranked_states",
        "--data",
        small_data_dir,
        "--output",
        tmp_path / "top",
    )
    assert spark.read.parquet(str(tmp_path / "top")).count() == 10
