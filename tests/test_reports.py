"""Compare reports that have exact results with their SQL definitions, and check their query plans."""

import re
from pathlib import Path

import pytest

from cartilha import sql
from cartilha.reports import REPORTS
from tests.rough_data import write_empty, write_rough
from tests.support import assert_same_table, run_sql

SLOW_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")

# Daily jobs are always tested against empty tables; other reports only with --thorough.
DAILY_JOBS = (
    "bronze_ingest_job silver_job gold_job batch_end_to_end quality_suite_job publish_events "
    "land_events_stream quarantine_events stream_batch_counts publish_run_metrics alarm_quality "
    "alarm_ingestion"
).split()


def test_every_report_is_documented():
    reports_doc = (Path(__file__).parents[1] / "REPORTS.md").read_text(encoding="utf-8")
    assert re.findall(r"^\| `(\w+)`", reports_doc, re.MULTILINE) == list(REPORTS)


@pytest.mark.parametrize("name", [name for name in REPORTS if sql.has_definition(name)])
def test_report_matches_sql_definition(spark, data_dir, capsys, name):
    result_df = REPORTS[name](spark, data_dir)
    result_df.explain()
    plan = capsys.readouterr().out
    assert not [operator for operator in SLOW_OPERATORS if operator in plan]
    assert_same_table(result_df.toArrow(), run_sql(data_dir, sql.get_definition(name)))


@pytest.mark.parametrize("name", DAILY_JOBS)
def test_daily_job_on_empty_tables(spark, small_data_dir, tmp_path, name):
    test_report_on_damaged_tables(spark, write_empty(small_data_dir, tmp_path), name)


@pytest.fixture(scope="module", params=[write_empty, write_rough])
def damaged_dir(request, small_data_dir, tmp_path_factory):
    if not request.config.getoption("--thorough"):
        pytest.skip("needs --thorough")
    return request.param(small_data_dir, tmp_path_factory.mktemp("tables"))


@pytest.mark.parametrize("name", REPORTS)
def test_report_on_damaged_tables(spark, damaged_dir, name):
    result_table = REPORTS[name](spark, damaged_dir).toArrow()
    if sql.has_definition(name):
        assert_same_table(result_table, run_sql(damaged_dir, sql.get_definition(name)))
