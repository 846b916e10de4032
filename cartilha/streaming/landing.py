"""Event store and quarantine. Every message is written in full to exactly one of them."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    concat,
    count,
    desc,
    from_json,
    inline,
    length,
    lit,
    max_by,
    replace,
    rtrim,
    sha2,
    struct,
    substring,
    substring_index,
    to_json,
    unix_micros,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from cartilha.operators.joins import union_all
from cartilha.operators.skew import join_lookup
from cartilha.runtime import overridden
from cartilha.sources.append_log import BATCH_BYTES
from cartilha.sources.files import Location
from cartilha.sources.lake import Lake, scratch_lake
from cartilha.sources.snapshots import Snapshot
from cartilha.streaming.consumers import Consumer, drain, replay_messages
from cartilha.streaming.events import (
    EVENT_KEY,
    PARTITION_COLUMNS,
    parse_and_validate_messages,
    parse_valid_events,
)

# Each log line is a JSON object with these header fields, followed by the raw event as `evento`.
_HEADER_FIELDS = {
    "seq": "seq",
    "evento_id": "evento_id",
    "uf": "sigla_uf",
    "data": "data_evento",
}
_HEADER_SCHEMA = "seq long, evento_id string, sigla_uf string, data_evento string"
_EVENT_DELIMITER = ',"evento":'

# Partition values that are valid directory names on any file system once Spark has escaped them.
_SAFE_NAME_PATTERN = r"\A(?!_)[ -~]{1,64}\z"

# Partitioned write cost depends on file count rather than size, so even a small shuffle needs all cores.
_PARTITIONED_WRITE_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"
}

# State and date values can be arbitrary strings, so disable partition column type inference.
_STRING_PARTITION_SETTINGS = {
    "spark.sql.sources.partitionColumnTypeInference.enabled": "false"
}

# An event log offset: the modification time of the newest files, in microseconds, and their paths.
type Mark = tuple[int, list[str]]
_START_OFFSET: Mark = (-1, [])


class Quarantine(Consumer):
    """Stores rejected messages with their raw body, rejection reason and `sigla_uf` attribute."""

    _SCHEMA = "seq long, motivo string, body string, sigla_uf string"

    def sink(self, stream: DataFrame) -> DataStreamWriter:
        state_attribute = (
            col("sigla_uf")
            if "sigla_uf" in stream.columns
            else lit(None).cast("string")
        )
        rejected = parse_and_validate_messages(stream).filter(col("motivo").isNotNull())
        records = rejected.select(
            "seq", "motivo", "body", state_attribute.alias("sigla_uf")
        )
        return records.writeStream.format("parquet").option("path", self._path())

    def read(self) -> DataFrame:
        return self.spark.read.schema(self._SCHEMA).parquet(self._path())

    def stream(self, batch_bytes: int = BATCH_BYTES) -> DataFrame:
        reader = self.spark.readStream.schema(self._SCHEMA).option(
            "maxBytesPerTrigger", batch_bytes
        )
        return reader.parquet(self._path())

    def unrepaired(self, store: "EventStore") -> DataFrame:
        """Return the rejected messages that `EventStore.repair` has not recovered."""
        return self.read().join(store.repairs(), "seq", "left_anti")

    def _path(self) -> str:
        return _ensure_dir(self.spark, f"{self.folder}/rejects")


class EventLog(Consumer):
    """Appends every valid delivery as a JSON line, partitioned by year, state and date.

    The query is stateless and has no watermark, so late events always land in their event date's partition.
    """

    settings = _PARTITIONED_WRITE_SETTINGS

    def __init__(
        self, spark: SparkSession, folder: str, fallback_state: Column | None = None
    ):
        super().__init__(spark, folder)
        self._fallback_state = fallback_state

    def sink(self, stream: DataFrame) -> DataStreamWriter:
        header = to_json(
            struct(*(col(name).alias(field) for name, field in _HEADER_FIELDS.items()))
        )
        # Valid JSON only has line breaks between tokens, so replacing them with spaces is safe.
        event = replace(replace("body", lit("\n"), lit(" ")), lit("\r"), lit(" "))
        line = concat(rtrim(header, lit("}")), lit(_EVENT_DELIMITER), event, lit("}"))
        lines = _rebalance_by_partition(
            parse_valid_events(stream, self._fallback_state).select(
                *PARTITION_COLUMNS, line.alias("value")
            )
        )
        return (
            lines.writeStream.format("text")
            .partitionBy(*PARTITION_COLUMNS)
            .option("path", f"{self.folder}/events")
        )

    def read(self, **partition_spec: str | int) -> DataFrame:
        """Return all deliveries, optionally filtered by partition, e.g. `read(ano=2024, uf="CE")`."""
        return _parse_log_lines(_filter_by_partition(self.lines(), partition_spec))

    def lines(
        self, start_offset: Mark = _START_OFFSET, end_offset: Mark | None = None
    ) -> DataFrame:
        """Return the lines after `start_offset`, up to `end_offset` if given. Other files are not opened."""
        reader = self.spark.read.schema(
            "value string, ano long, uf string, data string"
        )
        # The text source rejects typed partition columns, so read lines as CSV with a separator JSON cannot contain.
        return _filter_between_offsets(
            reader.csv(self._path(), sep="\x01", quote=""), start_offset, end_offset
        )

    def files(self, start_offset: Mark = _START_OFFSET) -> DataFrame:
        """List each `file` after `start_offset` with its modification time (`written`), without opening it."""
        with overridden(self.spark, _STRING_PARTITION_SETTINGS):
            listing = (
                self.spark.read.format("binaryFile").load(self._path()).drop("content")
            )
        # Coalesce because Spark sizes tasks by file size, even though no content is read.
        return _filter_between_offsets(listing, start_offset).coalesce(
            self.spark.sparkContext.defaultParallelism
        )

    def _path(self) -> str:
        return _ensure_dir(self.spark, f"{self.folder}/events")


class EventStore(Consumer):
    """Serves the current version of each event, which is the delivery with the highest `seq`.

    Deliveries are append-only and deduplicated on read (merge-on-read), so the result does not
    depend on batch boundaries or arrival order. Reads start from the `compacted` table and parse
    only the JSON that has landed since `compact` last ran.
    """

    settings = _PARTITIONED_WRITE_SETTINGS

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._logs = {
            "landed": EventLog(spark, folder),
            "repaired": EventLog(
                spark, f"{folder}/repaired", fallback_state=col("sigla_uf")
            ),
        }
        self._compacted = Snapshot(Location(spark, folder), "compacted")

    def sink(self, stream: DataFrame) -> DataStreamWriter:
        return self._logs["landed"].sink(stream)

    def read(self, **partition_spec: str | int) -> DataFrame:
        """Return the current events, optionally filtered by partition, e.g. `read(ano=2024, uf="CE")`."""
        return self._current(self._uncompacted(), partition_spec).drop("entregas")

    def deliveries(self, **partition_spec: str | int) -> DataFrame:
        """Return all deliveries, including superseded ones. `reparado` flags those recovered by `repair`."""
        return union_all(
            log.read(**partition_spec).withColumn("reparado", lit(name == "repaired"))
            for name, log in self._logs.items()
        )

    def repair(self, quarantine: Quarantine) -> None:
        """Recover rejected messages that lack only a state code, using their `sigla_uf` attribute.

        They keep their `seq`, so they never overwrite a newer event. Each message is processed once.
        """
        drain(
            [self._logs["repaired"]],
            quarantine.stream().filter(col("motivo") == "sigla_uf"),
        )

    def repairs(self) -> DataFrame:
        """Return the deliveries recovered by `repair`. Their raw `evento` still lacks the state code."""
        return self._logs["repaired"].read()

    def compact(self) -> DataFrame:
        """Update the Parquet table of current events and their delivery counts (`entregas`).

        The JSON logs are not modified, and nothing is written if they have no new data since the last run.
        """
        offsets = self._marks()
        new_files = {
            name: log.files(offsets.get(name, _START_OFFSET))
            for name, log in self._logs.items()
        }
        end_offsets = offsets | {
            name: end
            for name, files in new_files.items()
            if (end := _get_end_offset(files))
        }
        # Data that a running stream writes from here on is past these offsets, and waits for the next compaction.
        lines = self._uncompacted(
            **{name: end_offsets.get(name, _START_OFFSET) for name in self._logs}
        )
        if end_offsets != offsets:
            raw_partition_values = {
                _HEADER_FIELDS[name]: col(name) for name in ("uf", "data")
            }
            with overridden(self.spark, _PARTITIONED_WRITE_SETTINGS):
                records = _rebalance_by_partition(
                    self._current(lines, {}).withColumns(raw_partition_values)
                )
                self._compacted.replace(records, PARTITION_COLUMNS, **end_offsets)
        return self._read_compacted({}) if self._marks() else self._current(lines, {})

    def _marks(self) -> dict[str, Mark]:
        manifest = self._compacted.manifest()
        return manifest.notes if manifest else {}

    def _uncompacted(self, **end_offsets: Mark) -> dict[str, DataFrame]:
        offsets = self._marks()
        return {
            name: log.lines(offsets.get(name, _START_OFFSET), end_offsets.get(name))
            for name, log in self._logs.items()
        }

    def _read_compacted(self, partition_spec: Mapping[str, str | int]) -> DataFrame:
        keys = (col(_HEADER_FIELDS.get(name, name)).alias(name) for name in EVENT_KEY)
        return _filter_by_partition(self._compacted.read(), partition_spec).select(
            *keys, "seq", "evento", "entregas"
        )

    def _current(
        self, lines: Mapping[str, DataFrame], partition_spec: Mapping[str, str | int]
    ) -> DataFrame:
        """Merge new deliveries with the compacted events, deduplicating only the affected partitions."""
        updates = _parse_log_lines(
            _filter_by_partition(union_all(lines.values()), partition_spec)
        ).withColumn("entregas", lit(1))
        if not self._marks():
            return _deduplicate_events(updates)
        compacted = join_lookup(
            self._read_compacted(partition_spec),
            updates.groupBy(*PARTITION_COLUMNS).count(),
            PARTITION_COLUMNS,
        )
        is_unchanged = col("count").isNull()
        merged = _deduplicate_events(
            compacted.filter(~is_unchanged).drop("count").unionByName(updates)
        )
        return compacted.filter(is_unchanged).drop("count").unionByName(merged)


def open_event_store(lake: Lake) -> EventStore:
    return EventStore(lake.spark, f"{lake.streams_path}/store")


def open_quarantine(lake: Lake) -> Quarantine:
    return Quarantine(lake.spark, f"{lake.streams_path}/quarantine")


def land_events_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the message history into an event store and return its current events."""
    store = open_event_store(scratch_lake(spark))
    replay_messages(data_dir, store)
    return store.read()


def quarantine_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the message history and return every invalid message with its rejection reason."""
    quarantine = open_quarantine(scratch_lake(spark))
    replay_messages(data_dir, quarantine)
    return quarantine.read().select("seq", "motivo", "body")


def compact_event_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and compact the message history, and return deduplication statistics per partition."""
    store = open_event_store(scratch_lake(spark))
    replay_messages(data_dir, store)
    return (
        store.compact()
        .groupBy(*PARTITION_COLUMNS)
        .agg(
            F.sum("entregas").alias("entregas"),
            count("*").alias("eventos"),
            F.sum(col("entregas") - 1).alias("removidos"),
            F.min("seq").alias("menor_seq"),
            F.max("seq").alias("maior_seq"),
        )
    )


def replay_quarantined_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover rejected messages that lack only a state code, and flag those that are now the current version."""
    lake = scratch_lake(spark)
    store = open_event_store(lake)
    quarantine = open_quarantine(lake)
    for consumer in (store, quarantine):
        replay_messages(data_dir, consumer)
    store.repair(quarantine)
    repairs = store.repairs().select("seq", *EVENT_KEY)
    repaired_keys = repairs.groupBy(*EVENT_KEY).count()
    landed = store.deliveries().filter(~col("reparado"))
    matching_deliveries = join_lookup(landed, repaired_keys, EVENT_KEY).dropna(
        subset="count"
    )
    # Reuse the final join's shuffle for the aggregation, to avoid another scan of the many repair files.
    repairs = repairs.repartition("seq")
    latest_seqs = (
        union_all([matching_deliveries, repairs])
        .groupBy(*EVENT_KEY)
        .agg(F.max("seq").alias("winner"))
    )
    joined = repairs.join(
        latest_seqs.select("winner"), col("seq") == col("winner"), "left"
    )
    return joined.select(*repairs.columns, col("winner").isNotNull().alias("vigente"))


def _safe_partition_value(value: Column) -> Column:
    """Return the value, or its hash if it could be an invalid directory name and fail the whole batch."""
    return when(value.rlike(_SAFE_NAME_PATTERN), value).otherwise(
        concat(lit("_"), sha2(value, 256))
    )


def _rebalance_by_partition(events: DataFrame) -> DataFrame:
    """Sanitize partition values and rebalance, so small partitions get one file and large ones span many tasks."""
    safe_values = {name: _safe_partition_value(col(name)) for name in ("uf", "data")}
    return events.withColumns(safe_values).hint("rebalance", *PARTITION_COLUMNS)


def _filter_by_partition(
    df: DataFrame, partition_spec: Mapping[str, str | int]
) -> DataFrame:
    for name, value in partition_spec.items():
        df = df.filter(
            col(name) == (value if name == "ano" else _safe_partition_value(lit(value)))
        )
    return df


def _filter_between_offsets(
    df: DataFrame, start_offset: Mark, end_offset: Mark | None = None
) -> DataFrame:
    """Keep rows from files between two offsets, adding the path (`file`) and modification time (`written`)."""
    modified_at = unix_micros("_metadata.file_modification_time")
    file_path = col("_metadata.file_path")

    def is_after(offset: Mark) -> Column:
        return (modified_at >= offset[0]) & ~file_path.isin(offset[1])

    filtered = df.filter(
        is_after(start_offset) & ~is_after(end_offset)
        if end_offset
        else is_after(start_offset)
    )
    return filtered.select("*", modified_at.alias("written"), file_path.alias("file"))


def _parse_log_lines(lines: DataFrame) -> DataFrame:
    """Parse the header of each log line, and extract the event as its raw JSON string."""
    header_text = substring_index("value", _EVENT_DELIMITER, 1)
    header = from_json(concat(header_text, lit("}")), _HEADER_SCHEMA)
    event_start = length(header_text) + len(_EVENT_DELIMITER) + 1
    event = substring("value", event_start, length("value") - event_start)
    parsed = lines.select("ano", event.alias("evento"), inline(array(header)))
    return parsed.select(
        *(col(_HEADER_FIELDS.get(name, name)).alias(name) for name in EVENT_KEY),
        "seq",
        "evento",
    )


def _deduplicate_events(deliveries: DataFrame) -> DataFrame:
    return deliveries.groupBy(*EVENT_KEY).agg(
        F.max("seq").alias("seq"),
        max_by("evento", "seq").alias("evento"),
        F.sum("entregas").alias("entregas"),
    )


def _get_end_offset(files: DataFrame) -> Mark | None:
    """Return the end offset of these files, or None if empty. Relies on log batches being written sequentially."""
    latest = (
        files.groupBy("written")
        .agg(collect_set("file"))
        .orderBy(desc("written"))
        .first()
    )
    return latest and tuple(latest)


def _ensure_dir(spark: SparkSession, path: str) -> str:
    Location(spark, path).make_folder()
    return path
