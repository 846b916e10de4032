"""Bronze layer: ingest each delivered file, unchanged, as a dated Parquet snapshot."""

import logging
import time
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, octet_length

from cartilha.functions.numbers import percent
from cartilha.functions.text import named
from cartilha.literacy import BRONZE_TABLES, LEVEL_SHARES, LEVELS
from cartilha.runtime import run_concurrently, new_scratch_path, create_local_dataframe
from cartilha.sources.csv_files import (
    infer_types,
    cast_field,
    cast_fields,
    replace_null_tokens,
)
from cartilha.sources.deliveries import Archive, DeliveredFile, Deliveries, Delivery
from cartilha.sources.lake import Lake, scratch_lake
from cartilha.sources.tables import read_table, table_path
from cartilha.sources.versioned import Manifest

log = logging.getLogger(__name__)

# Default edition date of the result and target tables in a data directory.
CURRENT_EDITION = date(2026, 8, 11)

_INTEGER_COLUMNS = ("ano", "id_municipio", "serie")


@dataclass(frozen=True)
class IngestionResult:
    """The result of ingesting one table. `manifest` is None if the source file was missing."""

    table: str
    day: date
    manifest: Manifest | None
    seconds: float

    @property
    def succeeded(self) -> bool:
        return self.manifest is not None

    @property
    def rows(self) -> int:
        return self.manifest.rows if self.manifest else 0


def expected_type(table: str, column: str) -> str:
    """Return a column's bronze data type. Measures stay raw strings so invalid values can be audited."""
    has_network_codes = any(table == level.results for level in LEVELS)
    if column in _INTEGER_COLUMNS or (column == "rede" and has_network_codes):
        return "bigint"
    return "double" if LEVEL_SHARES in column else "string"


def ingest_file(
    lake: Lake, table: str, day: date, file: DeliveredFile | None, infer: bool = False
) -> IngestionResult:
    """Ingest a file as the table's snapshot for `day`. Nothing is published if a record is malformed.

    Columns are cast to their expected types, and cast failures are counted during the write.
    Usually there are none and one pass is enough. Otherwise the affected columns are rewritten as
    strings, because bronze must not turn source values into nulls. With `infer`, an initial pass
    infers the narrowest type of every column instead, including columns with an expected type.
    """
    if file is None:
        log.warning("%s: no file was delivered for %s", day, table)
        return IngestionResult(table, day, None, 0.0)
    start_time = time.monotonic()
    snapshot = lake.bronze.snapshot(table, day)
    raw_df = file.read_fields()
    types = (
        infer_types(raw_df)
        if infer
        else {name: expected_type(table, name) for name in raw_df.columns}
    )
    cast_columns = [name for name, data_type in types.items() if data_type != "string"]
    cast_failures = array(
        [_count_cast_failures(name, types[name]) for name in cast_columns]
    ).cast("array<long>")
    multiline_count = count_if(named(raw_df.columns[-1]).rlike(r"[\r\n]"))

    observation = Observation()
    typed_df = cast_fields(
        raw_df.observe(
            observation,
            cast_failures.alias("unfit"),
            multiline_count.alias("spans_lines"),
        ),
        types,
    )
    staged = snapshot.stage(typed_df)
    if observation.get["spans_lines"]:
        file.require_closed_quotes()
    if fallback_types := {
        name: "string"
        for name, count in zip(cast_columns, observation.get["unfit"], strict=True)
        if count
    }:
        log.warning(
            "%s: %s keeps as text the columns %s", day, table, ", ".join(fallback_types)
        )
        typed_df = cast_fields(raw_df, types | fallback_types)
        staged = snapshot.stage(typed_df)
    manifest = lake.bronze.publish(table, day, staged, typed_df.schema, file.origin)
    return IngestionResult(table, day, manifest, time.monotonic() - start_time)


def run_bronze(
    lake: Lake,
    delivery: Delivery,
    run_date: date,
    tables: Sequence[str] = BRONZE_TABLES,
    resume: bool = False,
    infer: bool = False,
) -> list[IngestionResult]:
    """Ingest the files of one delivery. A missing file fails its table without stopping the others.

    Any other error aborts the run. With `resume`, a snapshot built from the same origin is reused.
    """

    def ingest_table(table: str) -> IngestionResult:
        file = delivery.get(table)
        if resume and file and lake.bronze.is_built_from(table, run_date, file.origin):
            return IngestionResult(
                table, run_date, lake.bronze.manifest(table, run_date), 0.0
            )
        return ingest_file(lake, table, run_date, file, infer)

    results = run_concurrently(lake.spark, ingest_table, tables)
    success_count = sum(result.succeeded for result in results)
    log.info("%s: %d of %d tables ingested", run_date, success_count, len(results))
    return results


def ingest_all(
    lake: Lake, deliveries: Deliveries, tables: Sequence[str] = BRONZE_TABLES
) -> list[IngestionResult]:
    """Ingest every delivery, using its delivery date as the snapshot date."""
    runs = run_concurrently(
        lake.spark,
        lambda day: run_bronze(lake, deliveries[day], day, tables),
        deliveries,
    )
    return [result for run in runs for result in run]


def build_ingestion_report(
    spark: SparkSession, results: Sequence[IngestionResult]
) -> DataFrame:
    """Return one row per table and date with its ingestion status and manifest statistics."""

    def get_manifest_stats(manifest: Manifest | None) -> tuple:
        if manifest is None:
            return 0, None, None
        return len(manifest.columns), ",".join(manifest.columns), manifest.size_bytes

    return create_local_dataframe(
        spark,
        [
            (
                result.day,
                result.table,
                result.succeeded,
                result.rows,
                *get_manifest_stats(result.manifest),
            )
            for result in results
        ],
        "ingestao_date date, tabela string, sucesso boolean, registros long, colunas long, "
        "nomes_colunas string, tamanho_bytes long",
    )


def load_archive(spark: SparkSession, data_dir: str) -> Archive:
    return Archive(read_table(spark, data_dir, "entregas_csv"))


def create_scratch_lake(spark: SparkSession, data_dir: str, day: date) -> Lake:
    """Create a scratch lake with the results and targets in `data_dir` as bronze snapshots for `day`."""
    lake = scratch_lake(spark)

    def register_snapshot(table: str) -> Manifest:
        return lake.bronze.adopt(table, day, table_path(data_dir, table))

    run_concurrently(spark, register_snapshot, BRONZE_TABLES)
    return lake


def bronze_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the gzip files of every archived delivery into bronze and return the ingestion report."""
    deliveries = load_archive(spark, data_dir).restore(new_scratch_path(spark, "inbox"))
    return build_ingestion_report(spark, ingest_all(scratch_lake(spark), deliveries))


def snapshot_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the archive into bronze and list the manifests, with storage savings over uncompressed CSV."""
    lake = scratch_lake(spark)
    ingest_all(lake, load_archive(spark, data_dir).deliveries())
    csv_sizes_df = (
        read_table(spark, data_dir, "entregas_csv")
        .groupBy("tabela", col("data_entrega").alias("ingestao_date"))
        .agg(F.sum(octet_length("linha") + 1).alias("bytes_csv"))
    )
    savings_pct = 100 - percent(col("tamanho_bytes"), col("bytes_csv"))
    return (
        lake.bronze.catalogue()
        .join(csv_sizes_df, ["tabela", "ingestao_date"])
        .withColumn("economia", savings_pct)
    )


def _count_cast_failures(column: str, data_type: str) -> Column:
    return F.count(replace_null_tokens(column)) - F.count(cast_field(column, data_type))
