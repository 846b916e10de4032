import shutil
from datetime import date, timedelta
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col, count, lit

from cartilha import runtime
from cartilha.sources.append_log import AppendLog
from cartilha.sources.files import Location
from cartilha.sources.lake import Lake
from cartilha.sources.versioned import MergedTable, VersionedTable
from tests.builders import DAY
from tests.support import assert_same_rows, collect_rows

EARLIER = DAY - timedelta(7)
LATER = DAY + timedelta(7)


def make_failing_df(spark):
    return spark.range(0, 100, 1, 4).filter(assert_true(col("id") < 99).isNull())


def test_rerun_overwrites_only_its_date_partition(spark, lake):
    for day in (EARLIER, DAY, LATER):
        lake.bronze.write("t", day, spark.range(5), "first")
    lake.bronze.write("t", EARLIER, spark.range(0), "emptied")
    lake.bronze.write("t", LATER, spark.range(2), "cut")

    assert [lake.bronze.read("t", day).count() for day in lake.bronze.dates("t")] == [
        0,
        5,
        2,
    ]
    assert lake.bronze.read("t", EARLIER).columns == ["id"]
    assert collect_rows(
        lake.bronze.catalogue(),
        "ingestao_date",
        "versao",
        "registros",
        "colunas",
        "fonte",
    ) == [
        (EARLIER, 2, 0, 1, "emptied"),
        (DAY, 1, 5, 1, "first"),
        (LATER, 2, 2, 1, "cut"),
    ]


def test_plain_parquet_readers_see_only_current_rows(spark, lake):
    table_dir = f"{lake.root}/bronze/t"
    for row_count in (10, 4, 0):
        lake.bronze.write("t", DAY, spark.range(row_count), "test")
        with pytest.raises(PySparkException):
            lake.bronze.write("t", DAY, make_failing_df(spark), "bad")
        for path in (table_dir, f"{table_dir}/ingestao_date={DAY}"):
            assert (
                spark.read.parquet(path).count()
                == len(pq.read_table(path))
                == row_count
            )


def test_failed_partition_swap_preserves_previous_snapshot(spark, lake, monkeypatch):
    def fail_move_from_staging(source, target):
        if "_staged" in source.uri and "_staged" not in target.uri:
            raise OSError("storage is away")
        original_move_to(source, target)

    original_move_to = Location.move_to
    lake.bronze.write("t", DAY, spark.range(5), "good")
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Location, "move_to", fail_move_from_staging)
        lake.bronze.write("t", DAY, spark.range(1), "lost")
    assert lake.bronze.read_as_of("t", LATER).count() == 5
    assert lake.bronze.write("t", DAY, spark.range(2), "again").version == 2
    assert lake.bronze.read("t", DAY).count() == 2


def test_failed_write_is_not_visible_to_readers(spark, lake):
    lake.bronze.write("t", DAY, spark.range(5), "good")
    for day in (DAY, LATER):
        with pytest.raises(PySparkException):
            lake.bronze.write("t", day, make_failing_df(spark), "bad")

    assert lake.bronze.dates("t") == [DAY]
    assert lake.bronze.read_as_of("t", LATER).count() == 5
    with pytest.raises(FileNotFoundError):
        lake.bronze.read("t", LATER)


def test_read_as_of_raises_before_first_snapshot(spark, lake):
    lake.bronze.write("t", DAY, spark.range(5), "test")
    assert lake.bronze.date_as_of("t", DAY) == DAY
    with pytest.raises(FileNotFoundError):
        lake.bronze.read_as_of("t", EARLIER)


def test_reader_keeps_its_snapshot_after_table_is_replaced(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.replace(spark.range(5))
    snapshot_df = table.read()
    VersionedTable(spark, str(tmp_path)).replace(snapshot_df.filter("id < 2"))
    assert (snapshot_df.count(), table.read().count(), len(table.unused_folders())) == (
        5,
        2,
        1,
    )


def test_history_handles_schema_evolution_and_prunes_partitions(spark, lake):
    lake.bronze.write(
        "t", EARLIER, spark.sql("SELECT 1.5D AS rate, 2 AS grade"), "test"
    )
    lake.bronze.write("t", DAY, spark.sql("SELECT 's/d' AS rate"), "test")
    history_df = lake.bronze.history("t")
    assert_same_rows(
        collect_rows(history_df, "ingestao_date", "rate", "grade"),
        [(EARLIER, "1.5", 2), (DAY, "s/d", None)],
    )
    assert all(
        str(DAY) in file
        for file in history_df.filter(col("ingestao_date") == DAY).inputFiles()
    )


def test_copied_lake_reads_managed_and_external_files(spark, lake, tmp_path):
    spark.range(7).write.parquet(str(tmp_path / "export"))
    assert lake.bronze.adopt("adopted", DAY, str(tmp_path / "export")).rows == 7
    lake.bronze.write("own", DAY, spark.range(3), "test")
    copied_lake = Lake(spark, str(shutil.copytree(lake.root, tmp_path / "a copy")))
    assert (
        copied_lake.bronze.read("adopted", DAY).count(),
        copied_lake.bronze.read("own", DAY).count(),
    ) == (7, 3)
    assert all(
        "copy" in file for file in copied_lake.bronze.read("own", DAY).inputFiles()
    )


def totals(rows):
    return rows.groupBy("id").agg(F.sum("n").alias("n"))


def ones(spark, row_count):
    return spark.range(row_count).withColumn("n", lit(1).cast("long"))


@pytest.mark.parametrize("max_parts", [1, 3])
def test_merged_table_add_is_idempotent_per_batch(spark, tmp_path, max_parts):
    def open_table():
        return MergedTable(spark, str(tmp_path), "id long, n long", totals, max_parts)

    assert open_table().read().count() == 0
    for batch_id in ("a", 0, 0, 1, 5000, "a", 0, "e"):
        open_table().add(ones(spark, 2), batch_id)
    assert_same_rows(collect_rows(open_table().read()), [(0, 5), (1, 5)])


def test_small_batches_do_not_rewrite_a_large_table(spark, tmp_path):
    table = MergedTable(spark, str(tmp_path), "id long, n long", totals, max_parts=3)
    table.add(ones(spark, 1000), "base")
    base_files = set(table.read().inputFiles())
    for batch_id in "abcd":
        table.add(ones(spark, 2), batch_id)
    assert base_files < set(table.read().inputFiles())
    assert len(VersionedTable(spark, str(tmp_path)).manifest().parts) <= 3
    assert collect_rows(table.read().agg(count("*"), F.sum("n"))) == [(1000, 1008)]


def test_append_log_keeps_existing_segments_and_ignores_retries_and_failures(
    spark, tmp_path
):
    log = AppendLog(spark, str(tmp_path), "id long")
    assert [log.append(spark.range(3), batch_id) for batch_id in ("a", "a", None)] == [
        True,
        False,
        True,
    ]
    with pytest.raises(PySparkException):
        log.append(make_failing_df(spark))
    assert log.read().count() == 6


def test_copied_table_is_streamed_in_ordered_bounded_batches(spark, tmp_path):
    unordered_df = spark.range(600).selectExpr("if(id % 3 = 0, 0, 599 - id) AS id")
    unordered_df.coalesce(1).write.parquet(str(tmp_path / "t"))
    log = AppendLog(spark, str(tmp_path / "log"), "id long")
    batches = []
    for _ in range(2):
        log.copy_table(str(tmp_path / "t"), "id", file_rows=40)
    writer = log.stream(batch_files=3).writeStream.foreachBatch(
        lambda rows, _: batches.append(sorted(collect_rows(rows)))
    )
    writer.trigger(availableNow=True).start(
        checkpointLocation=str(tmp_path / "state")
    ).awaitTermination()
    streamed_rows = sum(batches, [])
    assert (
        len(streamed_rows) == 600
        and streamed_rows == sorted(streamed_rows)
        and max(map(len, batches)) <= 120
    )


def test_scratch_path_is_under_configured_checkpoint_dir(spark):
    assert runtime.new_scratch_path(spark, "x").startswith(
        spark.conf.get(runtime.CHECKPOINT_SETTING)
    )


def test_cluster_requires_configured_shared_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=runtime.CHECKPOINT_SETTING):
        runtime.get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert runtime.run_concurrently(
        spark, lambda row_count: spark.range(row_count).count(), [3, 1, 2]
    ) == [3, 1, 2]
    with pytest.raises(ValueError):
        runtime.run_concurrently(spark, date.fromisoformat, ["2026-08-11", "no date"])
