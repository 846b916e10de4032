"""Tests for CSV parsing and the delivery archive. The edge-case records are synthetic."""

from datetime import date

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import input_file_name

from cartilha.operators.changes import diff_snapshots, build_scd2_history
from cartilha.plans.history import (
    CurrentResults,
    describe_as_of,
    scan_deliveries,
    detect_schema_drift,
)
from cartilha.runtime import create_local_dataframe
from cartilha.sources.csv_files import read_csv, read_fields
from cartilha.sources.deliveries import (
    Archive,
    explode_archived_cells,
    parse_archived_records,
    list_inbox_deliveries,
)
from tests.builders import DAY, table, write_csv
from tests.support import assert_same_rows, collect_rows

D1, D2, D3, D4 = (date(2026, 7, day) for day in (1, 8, 15, 22))

COLUMN_TYPES = {"ano": "bigint", "taxa": "double", "nota": "string", "serie": "bigint"}
RECORDS = {
    '2024,57.3,"a, ""b""\nc"': (2024, 57.3, 'a, "b"\nc', None),
    '"2024"," +5.73e1 ",  ação \\ ': (2024, 57.3, "  ação \\ ", None),
    '2024,"57,3","ends with \\"': (2024, None, "ends with \\", None),
    '2024,NA,"N/A"': (2024, None, None, None),
    '2024,,""': (2024, None, None, None),
    '2024,1d,""""': (2024, None, '"', None),
    '2024,1,"ano,taxa,nota\r\n\nx"': (2024, 1.0, "ano,taxa,nota\r\n\nx", None),
    '2024,2,"' + 'long "" text ' * 5000 + '"': (2024, 2.0, 'long " text ' * 5000, None),
    "2023": (2023, None, None, None),
}


def make_archive_df(spark, files):
    rows = [
        (table_name, day, header, line)
        for table_name, day, header, lines in files
        for line in lines
    ]
    return table(
        spark, "entregas_csv", [(row_id, *row) for row_id, row in enumerate(rows)]
    )


def test_read_csv_handles_quotes_null_tokens_and_short_records(spark, tmp_path):
    path = write_csv(
        tmp_path / "t.csv.gz", "\N{BYTE ORDER MARK}ano,taxa,nota\n" + "\n".join(RECORDS)
    )
    assert_same_rows(
        collect_rows(read_csv(spark, path, COLUMN_TYPES)), RECORDS.values()
    )


def test_archive_and_restored_files_return_same_rows(spark, tmp_path):
    archive_df = make_archive_df(spark, [("uf", DAY, "ano,taxa,nota", RECORDS)])
    assert_same_rows(
        collect_rows(
            parse_archived_records(archive_df, "uf", COLUMN_TYPES), *COLUMN_TYPES
        ),
        RECORDS.values(),
    )

    restored = Archive(archive_df).restore(
        str(tmp_path / "inbox"), records_per_file=(1, 2)
    )
    assert len(restored[DAY]["uf"].read_fields().inputFiles()) == 5
    for deliveries in (restored, Archive(archive_df).deliveries()):
        assert_same_rows(
            collect_rows(
                scan_deliveries(spark, deliveries, "uf", COLUMN_TYPES), *COLUMN_TYPES
            ),
            RECORDS.values(),
        )


def test_archived_file_is_read_from_its_own_partition(spark):
    days = (D1, D2, D3, D4)
    deliveries = Archive(
        make_archive_df(spark, [("uf", day, "ano", ["2024"]) for day in days])
    ).deliveries()
    for day in days:
        files = deliveries[day]["uf"].read_fields().select(input_file_name()).collect()
        assert [f"data_entrega={day}/tabela=uf" in file for (file,) in files] == [True]


def test_part_files_must_have_matching_headers(spark, tmp_path):
    write_csv(tmp_path / "a.csv.gz", "x,y\n1,2\n")
    write_csv(tmp_path / "b.csv.gz", "y,x\n2,1\n")
    with pytest.raises(Py4JJavaError, match="header"):
        read_fields(spark, str(tmp_path), one_header=True).collect()


def test_read_csv_unions_files_by_column_name_and_infers_types(spark, tmp_path):
    write_csv(tmp_path / "a.csv.gz", "id,x.y,empty\n61000000044,1,NA\n")
    write_csv(tmp_path / "b.csv.gz", "x.y,text,id\r\n2.5,s/d,\r\n")
    write_csv(tmp_path / "nothing.csv.gz", "")
    df = read_csv(spark, str(tmp_path))
    assert df.dtypes == [
        ("id", "bigint"),
        ("x.y", "double"),
        ("empty", "double"),
        ("text", "string"),
    ]
    assert_same_rows(
        collect_rows(df), [(61000000044, 1.0, None, None), (None, 2.5, None, "s/d")]
    )


def test_schema_drift_compares_against_previous_delivery_of_same_table(spark):
    files = [
        ("t", D1, "a,b", ["1,2", "1"]),
        ("t", D2, "a", [str(2**63)]),
        ("other", D3, "a", ["x"]),
        ("t", D4, "b,a", ["NA,1.5"]),
    ]
    drift_df = (
        detect_schema_drift(explode_archived_cells(make_archive_df(spark, files)))
        .filter("tabela = 't'")
        .drop("tabela")
    )
    assert_same_rows(
        collect_rows(drift_df),
        [
            (D1, "a", 1, "bigint", 0, "primeira"),
            (D1, "b", 2, "bigint", 1, "primeira"),
            (D2, "a", 1, "double", 0, "tipo"),
            (D4, "b", 1, "double", 1, "nova"),
            (D4, "a", 2, "double", 0, "igual"),
        ],
    )


@pytest.fixture
def revisions(spark):
    """Provide snapshots where one key is deleted and reinserted, and another's null value is updated."""
    rows = [("back", D1, 1.0), ("back", D3, 1.0), ("back", D4, 1.0)]
    rows += [("late", D1, None), ("late", D2, None), ("late", D3, 2.0)]
    snapshots_df = create_local_dataframe(
        spark, rows, "key string, day date, value double"
    )
    return snapshots_df, snapshots_df.select("day"), ["key"], "day", "value"


def test_snapshot_diff_detects_inserts_updates_and_deletes(revisions):
    assert_same_rows(
        collect_rows(diff_snapshots(*revisions)),
        [
            ("back", D2, "removido", 1.0, None),
            ("back", D3, "incluido", None, 1.0),
            ("late", D3, "alterado", None, 2.0),
            ("late", D4, "removido", 2.0, None),
        ],
    )


def test_scd2_history_tracks_versions_and_validity_intervals(revisions):
    assert_same_rows(
        collect_rows(build_scd2_history(*revisions)),
        [
            ("back", 1, 1.0, D1, D2),
            ("back", 2, 1.0, D3, None),
            ("late", 1, None, D1, D3),
            ("late", 2, 2.0, D3, D4),
        ],
    )


def test_upsert_keeps_latest_delivery_regardless_of_arrival_order(spark, tmp_path):
    def deliver_and_merge(day, records):
        header = "ano,id_municipio,rede,taxa_alfabetizacao,media_portugues\n"
        write_csv(
            tmp_path / "inbox" / f"data_entrega={day}" / "municipio.csv.gz",
            header + records,
        )
        deliveries = list_inbox_deliveries(spark, str(tmp_path / "inbox"))
        return CurrentResults(spark, str(tmp_path / "current")).catch_up(deliveries)

    assert deliver_and_merge(
        D2,
        "2024,1,5,,700\n2024,3,5,10,900\n2024,3,5,20,600\n2024,3,5,20,\n2024,,5,1,1\n",
    ) == [D2]
    assert deliver_and_merge(D1, "2024,1,5,99,999\n2024,2,5,50,750\n") == [D1]
    assert_same_rows(
        collect_rows(
            CurrentResults(spark, str(tmp_path / "current")).read().drop("ano", "rede")
        ),
        [(1, None, 700.0, D1, D2), (2, 50.0, 750.0, D1, D1), (3, 20.0, 600.0, D2, D2)],
    )


def test_describe_as_of_uses_latest_snapshot_on_or_before_date(spark, lake):
    lake.bronze.write(
        "t",
        D2,
        create_local_dataframe(
            spark, [("10",), ("20",), ("s/d",)], "taxa_alfabetizacao string"
        ),
        "test",
    )
    lake.bronze.write("t", D4, spark.range(0), "test")
    assert_same_rows(
        collect_rows(describe_as_of(lake.bronze, ["t"], [D1, D3, D4]).drop("tabela")),
        [(D1, None, None, None, None), (D3, D2, 7, 3, 15.0), (D4, D4, 0, 0, None)],
    )
