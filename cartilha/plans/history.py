"""Delivery history: schema drift, revision tracking and upserts into a current results table."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    dense_rank,
    greatest,
    lag,
    lit,
    struct,
    when,
)

from cartilha.functions.numbers import as_number
from cartilha.functions.text import quoted
from cartilha.literacy import (
    BRONZE_TABLES,
    LEVEL_SHARES,
    MEAN_SCORE,
    MUNICIPALITIES,
    RATE,
    RATE_RANGE,
)
from cartilha.operators.changes import diff_snapshots, build_scd2_history
from cartilha.operators.joins import union_all
from cartilha.plans.bronze import ingest_all, load_archive
from cartilha.runtime import run_concurrently, new_scratch_path, create_local_dataframe
from cartilha.sources.csv_files import inferred_type, cast_fields
from cartilha.sources.deliveries import (
    Deliveries,
    explode_archived_cells,
    parse_archived_records,
)
from cartilha.sources.lake import Layer, scratch_lake
from cartilha.sources.tables import read_repartitioned, read_table
from cartilha.sources.versioned import MergedTable, VersionedTable

_TABLE = MUNICIPALITIES.results
_KEY = MUNICIPALITIES.key
_KEY_TYPES = dict.fromkeys(_KEY, "bigint")

# Superset of the columns across all editions of the municipal results.
MUNICIPAL_RESULT_TYPES = {
    "ano": "bigint",
    "id_municipio": "bigint",
    "serie": "bigint",
    "rede": "bigint",
    RATE: "double",
    MEAN_SCORE: "double",
    **{f"{LEVEL_SHARES}_{level}": "double" for level in range(6)},
    "observacao": "string",
}


class CurrentResults:
    """A table with one row per municipal result key ever delivered, holding its latest values.

    Merges are idempotent, and deliveries can be merged in any order.
    """

    _SCHEMA = (
        f"ano long, id_municipio long, rede long, {RATE} double, {MEAN_SCORE} double, "
        "primeira_entrega date, ultima_entrega date"
    )

    def __init__(self, spark: SparkSession, path: str):
        # A delivery is about as large as the table, so a full rewrite on every merge costs no more.
        self._table = MergedTable(spark, path, self._SCHEMA, self._merge, max_parts=1)

    def merge(self, records_df: DataFrame, day: date) -> None:
        """Upsert a delivery's records. Records with a null in any key column are dropped."""
        updates_df = records_df.dropna(subset=list(_KEY)).select(
            *_KEY,
            RATE,
            MEAN_SCORE,
            lit(day).alias("primeira_entrega"),
            lit(day).alias("ultima_entrega"),
        )
        self._table.add(updates_df, str(day))

    def catch_up(self, deliveries: Deliveries) -> list[date]:
        """Upsert the deliveries that have not been merged yet and return their dates."""
        pending_dates = [
            day
            for day, files in deliveries.items()
            if _TABLE in files and not self._table.has(str(day))
        ]
        types = {**_KEY_TYPES, RATE: "double", MEAN_SCORE: "double"}
        for day in pending_dates:
            self.merge(cast_fields(deliveries[day][_TABLE].read_fields(), types), day)
        return pending_dates

    def read(self) -> DataFrame:
        return self._table.read()

    @staticmethod
    def _merge(df: DataFrame) -> DataFrame:
        merged_df = df.groupBy(*_KEY).agg(
            F.max(struct("ultima_entrega", RATE, MEAN_SCORE)).alias("newest"),
            F.min("primeira_entrega").alias("primeira_entrega"),
        )
        return merged_df.select(
            *_KEY,
            f"newest.{RATE}",
            f"newest.{MEAN_SCORE}",
            "primeira_entrega",
            "newest.ultima_entrega",
        )


def scan_deliveries(
    spark: SparkSession, deliveries: Deliveries, table: str, types: Mapping[str, str]
) -> DataFrame:
    """Read all deliveries of a table into the given schema, adding a delivery date column."""
    schema_ddl = ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in types.items()
    )
    empty_df = create_local_dataframe(spark, [], f"data_entrega date, {schema_ddl}")

    def read_delivery(day: date) -> DataFrame:
        records_df = cast_fields(deliveries[day][table].read_fields(), types)
        return records_df.select(lit(day).alias("data_entrega"), *map(quoted, types))

    delivery_dates = [day for day, files in deliveries.items() if table in files]
    return union_all(
        [empty_df, *run_concurrently(spark, read_delivery, delivery_dates)]
    )


def detect_schema_drift(cells_df: DataFrame) -> DataFrame:
    """Infer the type of each delivered column and flag changes from the previous delivery."""
    columns_df = cells_df.groupBy("tabela", "data_entrega", "coluna", "posicao").agg(
        inferred_type("valor").alias("tipo"),
        count_if(col("valor").isNull()).alias("nulos"),
    )
    edition = dense_rank().over(Window.partitionBy("tabela").orderBy("data_entrega"))
    column_window = Window.partitionBy("tabela", "coluna").orderBy("edition")
    change_type = (
        when(col("edition") == 1, "primeira")
        .when(
            ~lag("edition").over(column_window).eqNullSafe(col("edition") - 1), "nova"
        )
        .when(lag("tipo").over(column_window) != col("tipo"), "tipo")
        .otherwise("igual")
    )
    return (
        columns_df.withColumn("edition", edition)
        .withColumn("mudanca", change_type)
        .drop("edition")
    )


def describe_history(layer: Layer, table: str = _TABLE) -> DataFrame:
    """Return the row count, municipality count and earliest year per snapshot, including empty ones."""
    placeholder_rows = [(day, None, None, None) for day in layer.dates(table)]
    schema = f"{layer.date_column} date, id_municipio long, ano long, stored boolean"
    df = create_local_dataframe(layer.spark, placeholder_rows, schema)
    if placeholder_rows:
        df = df.unionByName(
            layer.history(table).withColumn("stored", lit(True)).select(df.columns)
        )
    return df.groupBy(layer.date_column).agg(
        count("stored").alias("registros"),
        count_distinct("id_municipio").alias("municipios"),
        F.min("ano").alias("primeiro_ano"),
    )


def describe_as_of(
    layer: Layer, tables: Sequence[str], as_of_dates: Sequence[date]
) -> DataFrame:
    """Return the effective snapshot's date, age, row count and mean rate for each table and as-of date.

    A snapshot shared by several as-of dates is read only once.
    """
    requests = [(table, day) for table in tables for day in as_of_dates]
    snapshot_dates = run_concurrently(
        layer.spark, lambda request: layer.date_as_of(*request), requests
    )
    resolved = [
        (day, table, snapshot_date)
        for (table, day), snapshot_date in zip(requests, snapshot_dates, strict=True)
    ]

    def read_rates(snapshot: tuple[str, date]) -> DataFrame:
        table, day = snapshot
        df = layer.read(table, day)
        rate = as_number(df, RATE) if RATE in df.columns else lit(None)
        return df.select(
            lit(table).alias("tabela"), lit(day).alias("stored"), rate.alias("rate")
        )

    snapshots = sorted(
        {
            (table, snapshot_date)
            for _, table, snapshot_date in resolved
            if snapshot_date
        }
    )
    empty_df = create_local_dataframe(
        layer.spark, [], "tabela string, stored date, rate double"
    )
    stats_df = (
        union_all([empty_df, *run_concurrently(layer.spark, read_rates, snapshots)])
        .groupBy("tabela", "stored")
        .agg(count("*").alias("rows"), avg("rate").alias("taxa_media"))
    )
    requests_df = create_local_dataframe(
        layer.spark, resolved, "data_pedida date, tabela string, stored date"
    )
    return requests_df.join(stats_df, ["tabela", "stored"], "left").select(
        "data_pedida",
        "tabela",
        col("stored").alias(layer.date_column),
        datediff("data_pedida", "stored").cast("long").alias("idade_dias"),
        when(col("stored").isNotNull(), coalesce("rows", lit(0))).alias("registros"),
        "taxa_media",
    )


def get_max_rates_by_delivery(records_df: DataFrame) -> DataFrame:
    """Return the maximum rate per fully non-null key and delivery, or null if no rate is numeric."""
    return (
        records_df.dropna(subset=list(_KEY))
        .groupBy(*_KEY, "data_entrega")
        .agg(F.max(RATE).alias(RATE))
    )


def quality_by_delivery(records_df: DataFrame) -> DataFrame:
    """Count records and each type of data quality issue per delivery of typed results."""
    key_counts_df = records_df.groupBy("data_entrega", *_KEY).agg(
        count("*").alias("records"),
        count_if(col(RATE).isNull()).alias("unrated"),
        count_if(~col(RATE).between(*RATE_RANGE)).alias("outside"),
    )
    has_null_key = greatest(*(col(name).isNull() for name in _KEY))
    return key_counts_df.groupBy("data_entrega").agg(
        F.sum("records").alias("registros"),
        F.sum(when(has_null_key, col("records")).otherwise(0)).alias("sem_chave"),
        F.sum(col("records") - 1).alias("repetidos"),
        F.sum("unrated").alias("sem_taxa"),
        F.sum("outside").alias("fora_da_faixa"),
    )


def scan_csv_gzip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all municipal result files into one typed DataFrame, even when their headers differ."""
    deliveries = load_archive(spark, data_dir).restore(
        new_scratch_path(spark, "inbox"), [_TABLE]
    )
    return scan_deliveries(spark, deliveries, _TABLE, MUNICIPAL_RESULT_TYPES)


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schema of every archived file and report drift between consecutive deliveries."""
    return detect_schema_drift(
        explode_archived_cells(read_repartitioned(spark, data_dir, "entregas_csv"))
    )


def read_snapshot_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each bronze table as of each delivery date, falling back to earlier snapshots."""
    lake = scratch_lake(spark)
    deliveries = load_archive(spark, data_dir).deliveries()
    ingest_all(lake, deliveries)
    return describe_as_of(lake.bronze, BRONZE_TABLES, list(deliveries))


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the municipal results inserted, deleted or updated by each delivery."""
    changes_df = diff_snapshots(
        *_load_archived_rates(spark, data_dir), _KEY, "data_entrega", RATE
    )
    return changes_df.select(
        "data_entrega",
        *_KEY,
        "mudanca",
        col("old_value").alias("taxa_anterior"),
        col("new_value").alias("taxa_nova"),
    )


def result_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 history of municipal rates, with each version's validity dates."""
    history_table = VersionedTable(spark, new_scratch_path(spark, "revisions"))
    history_table.replace(
        build_scd2_history(
            *_load_archived_rates(spark, data_dir), _KEY, "data_entrega", RATE
        )
    )
    return history_table.read()


def upsert_municipal_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the deliveries one at a time into a persisted table of current municipal results."""
    current_results = CurrentResults(spark, new_scratch_path(spark, "current-results"))
    current_results.catch_up(load_archive(spark, data_dir).deliveries([_TABLE]))
    return current_results.read()


def delivery_quality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data quality issue counts by type across the weekly municipal deliveries."""
    archive_df = read_table(spark, data_dir, "entregas_csv")
    return quality_by_delivery(
        parse_archived_records(archive_df, _TABLE, {**_KEY_TYPES, RATE: "double"})
    )


def _load_archived_rates(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    archive_df = read_table(spark, data_dir, "entregas_csv")
    records_df = parse_archived_records(
        archive_df, _TABLE, {**_KEY_TYPES, RATE: "double"}
    )
    return get_max_rates_by_delivery(records_df), archive_df.filter(
        col("tabela") == _TABLE
    ).select("data_entrega")
