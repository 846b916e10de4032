"""Read weekly CSV deliveries from inbox files or from records in the delivery archive.

An inbox has one `data_entrega=<date>` partition per delivery. The archive (`entregas_csv`) has one
row per delivered record: its table, date, header and raw line. Jobs consume both as `Deliveries`.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    broadcast,
    col,
    concat,
    explode,
    expr,
    lit,
    pmod,
    posexplode,
    regexp_extract_all,
    sequence,
    split,
    when,
    xxhash64,
)

from cartilha.literacy import BRONZE_TABLES
from cartilha.operators.projection import with_columns_evaluated_once
from cartilha.runtime import (
    get_shuffle_partitions,
    create_local_dataframe,
    materialize_as_parquet,
)
from cartilha.sources.csv_files import (
    read_fields,
    require_closed_quotes,
    cast_fields,
    replace_null_tokens,
)
from cartilha.sources.files import Location

_FILE_KEY = ("data_entrega", "tabela")
_DATE_PARTITION_PREFIX = "data_entrega="
_FIELD_AND_COMMA_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'

# Target minimum and maximum number of records per part file when restoring a delivery.
_RECORDS_PER_FILE = (25_000, 2_000_000)


@dataclass(frozen=True)
class DeliveredFile:
    """A single table in a delivery, with a reader for its raw string columns.

    `origin` identifies the file's location and version, so it changes when the file is corrected.
    """

    origin: str
    read_fields: Callable[[], DataFrame]
    require_closed_quotes: Callable[[], None] = lambda: None


type Delivery = Mapping[str, DeliveredFile]
type Deliveries = Mapping[date, Delivery]


def discover_delivery(
    spark: SparkSession, directory: str, file_names: Mapping[str, str] | None = None
) -> Delivery:
    """Find each table's file in `directory`. A directory of part files with the same header also counts.

    Files are matched by table name unless overridden in `file_names`.
    """
    location, file_names = Location(spark, directory), file_names or {}
    existing, delivery = set(location.names()), {}
    for table in {*BRONZE_TABLES, *file_names}:
        defaults = (f"{table}.csv.gz", f"{table}.csv", f"tabela={table}", table)
        matches = [
            name
            for name in ([file_names[table]] if table in file_names else defaults)
            if name in existing
        ]
        if matches:
            file = location / matches[0]
            delivery[table] = DeliveredFile(
                f"{file.uri}@{file.fingerprint()}",
                partial(read_fields, spark, file.uri, one_header=True),
                partial(require_closed_quotes, spark, file.uri),
            )
    return delivery


def list_inbox_deliveries(spark: SparkSession, inbox: str) -> Deliveries:
    """Return the deliveries in an inbox, oldest first."""
    names = [
        name
        for name in Location(spark, inbox).names()
        if name.startswith(_DATE_PARTITION_PREFIX)
    ]
    days = [
        date.fromisoformat(name.removeprefix(_DATE_PARTITION_PREFIX)) for name in names
    ]
    return {
        day: discover_delivery(spark, inbox_partition_path(inbox, day)) for day in days
    }


def inbox_partition_path(inbox: str, day: date) -> str:
    return f"{inbox}/{_DATE_PARTITION_PREFIX}{day}"


class Archive:
    """A file-level view of the archive. Eagerly collects one entry per table and delivery date."""

    def __init__(self, records: DataFrame):
        self._records = records
        self._files = sorted(
            records.groupBy("data_entrega", "tabela", "cabecalho").count().collect()
        )

    def tables_by_date(self) -> dict[date, list[str]]:
        files_by_date = groupby(self._files, key=lambda file: file.data_entrega)
        return {day: [file.tabela for file in files] for day, files in files_by_date}

    def deliveries(self, tables: Sequence[str] = BRONZE_TABLES) -> Deliveries:
        """Return all deliveries, oldest first, with readers for the archived files of `tables`.

        Records are materialized once, partitioned by date and table, so later scans use partition pruning.
        """
        records = materialize_as_parquet(
            self._records.filter(col("tabela").isin(*tables)).drop("cabecalho"),
            _FILE_KEY,
        )
        digests = (
            records.groupBy(*_FILE_KEY)
            .agg(F.hex(bit_xor(xxhash64("id_linha", "linha"))))
            .collect()
        )
        versions = {(day, table): digest for day, table, digest in digests}
        deliveries = {day: {} for day in self.tables_by_date()}
        for day, table, header, count in self._files:
            if table in tables:
                reader = partial(
                    _parse_archived_file, records, day, table, header, count
                )
                deliveries[day][table] = DeliveredFile(
                    f"archive:{table}/{day}@{versions[day, table]}", reader
                )
        return deliveries

    def restore(
        self,
        inbox: str,
        tables: Sequence[str] = BRONZE_TABLES,
        days: Sequence[date] | None = None,
        records_per_file: tuple[int, int] = _RECORDS_PER_FILE,
    ) -> Deliveries:
        """Restore `days` (all by default) to a new inbox as gzipped CSV and return its deliveries.

        Large files are split into part files, each with a header, for parallel writes and reads.
        """
        spark = self._records.sparkSession
        days = list(self.tables_by_date()) if days is None else days
        min_rows, max_rows = records_per_file
        partition_plan, total_partitions = [], 0
        for day, table, header, count in self._files:
            if table in tables and day in days:
                num_parts = max(
                    math.ceil(count / max_rows),
                    min(count // min_rows, get_shuffle_partitions(spark)),
                )
                partition_plan.append((day, table, header, total_partitions, num_parts))
                total_partitions += num_parts

        plan_df = create_local_dataframe(
            spark,
            partition_plan,
            "data_entrega date, tabela string, header string, first int, parts int",
        )
        header_partition_id = explode(
            sequence("first", col("first") + col("parts") - 1)
        )
        record_partition_id = (col("first") + pmod(xxhash64("id_linha"), "parts")).cast(
            "int"
        )
        headers_df = plan_df.select(
            *_FILE_KEY, header_partition_id, lit(False), "header"
        )
        lines_df = (
            self._records.filter(
                col("tabela").isin(*tables) & col("data_entrega").isin(days)
            )
            .join(broadcast(plan_df), list(_FILE_KEY))
            .select(
                *_FILE_KEY,
                record_partition_id.alias("task"),
                lit(True).alias("is_record"),
                "linha",
            )
            .union(headers_df)
            .repartitionById(max(total_partitions, 1), "task")
            .sortWithinPartitions(*_FILE_KEY, "is_record")
        )
        lines_df.select(*_FILE_KEY, "linha").write.partitionBy(*_FILE_KEY).text(
            inbox, compression="gzip"
        )
        return {
            day: discover_delivery(spark, inbox_partition_path(inbox, day))
            for day in days
        }


def parse_archived_records(
    records: DataFrame, table: str, dtypes: Mapping[str, str]
) -> DataFrame:
    """Extract and cast the `dtypes` columns from a table's archived records by header name, in one scan."""
    table_df = records.filter(col("tabela") == table)
    split_df = with_columns_evaluated_once(
        table_df, {"names": split("cabecalho", ","), "fields": _split_line()}
    )
    raw_cols = [
        _unquote_field(f"int(array_position(names, '{name}')) - 1").alias(name)
        for name in dtypes
    ]
    return cast_fields(split_df.select("data_entrega", *raw_cols), dtypes)


def explode_archived_cells(records: DataFrame) -> DataFrame:
    """Return one row per archived record and column, with its name, 1-based position and nullable value."""
    split_df = records.select(
        "tabela", "data_entrega", "cabecalho", _split_line().alias("fields")
    )
    cells_df = split_df.select(
        "*", posexplode(split("cabecalho", ",")).alias("index", "coluna")
    )
    position = (col("index") + 1).cast("long").alias("posicao")
    values_df = cells_df.select(
        "tabela",
        "data_entrega",
        "coluna",
        position,
        _unquote_field("index").alias("valor"),
    )
    return values_df.withColumn("valor", replace_null_tokens("valor"))


def _parse_archived_file(
    records: DataFrame, day: date, table: str, header: str, count: int
) -> DataFrame:
    file_df = records.filter((col("data_entrega") == day) & (col("tabela") == table))
    cores, (min_rows, max_rows) = (
        records.sparkSession.sparkContext.defaultParallelism,
        _RECORDS_PER_FILE,
    )
    if 2 * min_rows <= count < cores * max_rows:
        # Repartition because a file of this size may span fewer row groups than there are cores.
        file_df = file_df.repartition(min(cores, count // min_rows), "id_linha")
    split_df = with_columns_evaluated_once(file_df, {"fields": _split_line()})
    return split_df.select(
        [
            _unquote_field(str(index)).alias(name)
            for index, name in enumerate(header.split(","))
        ]
    )


def _split_line() -> Column:
    """Split a CSV record into fields, preserving quotes. Most records have no quotes and skip the regex."""
    line = col("linha")
    regex_fields = regexp_extract_all(
        concat(line, lit(",")), lit(_FIELD_AND_COMMA_PATTERN)
    )
    return when(line.contains('"'), regex_fields).otherwise(split(line, ","))


def _unquote_field(index_expr: str) -> Column:
    """Return the unquoted element of `fields` at the SQL expression `index_expr`, or null if out of bounds."""
    field = f"get(fields, {index_expr})"
    unquoted = f"""replace(substring({field}, 2, length({field}) - 2), '""', '"')"""
    return expr(f"""if(startswith({field}, '"'), {unquoted}, {field})""")
