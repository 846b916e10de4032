"""An append-only log of Parquet segments that supports batch and streaming reads."""

import json
import math
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cartilha.sources.files import Location

# Default maximum size of a micro-batch.
BATCH_BYTES = 256 << 20

# Micro-batches read whole files, so cap the number of rows per file.
_FILE_ROWS = 250_000

_SOURCES_FILE = "_sources.json"


class AppendLog:
    """An append-only log that backs the message queue and the metric store.

    Each segment is written to a hidden staging directory and committed with an atomic rename.
    Concurrent writers are supported.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str | StructType):
        self.spark = spark
        self.schema = schema
        self.location = Location(spark, path)
        self.location.make_folder()

    def append(self, df: DataFrame, segment_id: str | None = None) -> bool:
        """Append a segment. Skip it and return False if `segment_id` exists, so retries are idempotent."""
        if segment_id and self.has(segment_id):
            return False
        staging = self._draft()
        df.write.option("maxRecordsPerFile", _FILE_ROWS).parquet(staging.uri)
        staging.move_to(self._segment(segment_id))
        return True

    def has(self, segment_id: str) -> bool:
        return self._segment(segment_id).exists()

    def copy_table(
        self, path: str, sort_col: str, file_rows: int, min_files: int = 1
    ) -> None:
        """Incrementally load a Parquet table, skipping source files that were already copied.

        Output files hold at most `file_rows` rows each and are streamed in `sort_col` order.
        """
        manifests = (
            self.location / name / _SOURCES_FILE
            for name in self.location.names()
            if name[0] != "_"
        )
        copied = {
            uri
            for manifest in manifests
            if manifest.exists()
            for uri in json.loads(manifest.first_line())
        }
        new_uris = [
            file.uri
            for file in Location(self.spark, path).data_files()
            if file.uri not in copied
        ]
        if not new_uris:
            return
        df = self.spark.read.schema(self.schema).parquet(*new_uris)
        staging = self._draft()
        partitioned_df = df.repartitionByRange(
            max(min_files, math.ceil(df.count() / file_rows)), sort_col
        )
        partitioned_df.sortWithinPartitions(sort_col).write.option(
            "maxRecordsPerFile", file_rows
        ).parquet(staging.uri)

        # Spark numbers part files in row order, but streams them by modification time.
        parts = sorted(
            (name for name in staging.names() if name.startswith("part-")),
            key=_parse_part_number,
        )
        for mtime_ms, name in enumerate(parts, start=time.time_ns() // 1_000_000):
            (staging / name).set_modified(mtime_ms)
        staging.create(_SOURCES_FILE, json.dumps(new_uris))
        staging.move_to(self._segment())

    def read(self) -> DataFrame:
        reader = self.spark.read.schema(self.schema)
        return reader.parquet(self.location.uri, recursiveFileLookup=True)

    def stream(
        self, batch_bytes: int = BATCH_BYTES, batch_files: int | None = None
    ) -> DataFrame:
        """Stream micro-batches of at least one file, capped by `batch_files` if set, else `batch_bytes`."""
        limit = (
            {"maxFilesPerTrigger": batch_files}
            if batch_files
            else {"maxBytesPerTrigger": batch_bytes}
        )
        reader = self.spark.readStream.schema(self.schema).options(**limit)
        return reader.parquet(self.location.uri, recursiveFileLookup=True)

    def _segment(self, segment_id: str | None = None) -> Location:
        return self.location / f"segment-{segment_id or uuid.uuid4().hex}"

    def _draft(self) -> Location:
        return self.location / f"_draft-{uuid.uuid4().hex}"


def _parse_part_number(name: str) -> tuple[int, int]:
    """Parse the partition ID and file index from a name like `part-00012-<job>-c003.snappy.parquet`."""
    _, partition_id, *_, file_index = name.partition(".")[0].split("-")
    return int(partition_id), int(file_index.removeprefix("c"))
