"""Versioned Parquet tables with atomic commits, used to store streaming and merge results.

Data is always written to a new directory and becomes visible only once a versioned manifest
references it. A failed write therefore leaves the previous version readable, and readers are
isolated from writers. Each table supports only one writer at a time.
"""

import json
import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from cartilha.runtime import create_local_dataframe
from cartilha.sources.files import Location

_MANIFEST_PREFIX = "_manifest-"
_DATA_PREFIX = "data-"
_NO_BATCHES = {"last_number": -1, "names": ()}


@dataclass(frozen=True)
class Part:
    """A directory of Parquet files, referenced by name if inside the table and by URI otherwise."""

    folder: str
    rows: int
    size_bytes: int


@dataclass(frozen=True)
class Manifest:
    """A single table version: its parts, their schema and writer-supplied metadata (`notes`)."""

    version: int
    parts: Sequence[Part]
    schema: dict
    notes: dict

    @property
    def rows(self) -> int:
        return sum(part.rows for part in self.parts)

    @property
    def size_bytes(self) -> int:
        return sum(part.size_bytes for part in self.parts)

    @property
    def columns(self) -> list[str]:
        return [field["name"] for field in self.schema["fields"]]

    @classmethod
    def from_json(cls, text: str) -> "Manifest":
        data = json.loads(text)
        return cls(**data | {"parts": [Part(**part) for part in data["parts"]]})

    def to_json(self) -> str:
        return json.dumps(asdict(self))


def write_part(
    rows: DataFrame, parent: Location, name: str, partition_cols: Sequence[str] = ()
) -> Part:
    """Write `rows` to a new directory, partitioned by any `partition_cols`, counting them in the same pass."""
    observation = Observation()
    rows.observe(observation, count("*").alias("rows")).write.partitionBy(
        *partition_cols
    ).parquet((parent / name).uri)
    return Part(name, observation.get["rows"], (parent / name).size())


class VersionedTable:
    """A Parquet table with atomic, versioned commits."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.location = Location(spark, path)
        self._newest_seen: Manifest | None = None

    def manifest(self) -> Manifest | None:
        """Return the current manifest, or None if no write has been committed."""
        cached = self._newest_seen
        if (
            cached is None
            or (self.location / _manifest_name(cached.version + 1)).exists()
        ):
            names = [
                name
                for name in self.location.names()
                if name.startswith(_MANIFEST_PREFIX)
            ]
            if names:
                self._newest_seen = Manifest.from_json(
                    (self.location / names[-1]).first_line()
                )
        return self._newest_seen

    def read(self, parts: Sequence[Part] | None = None) -> DataFrame:
        """Read the current version or a subset of its `parts`. Raise FileNotFoundError if no version exists."""
        manifest = self.manifest()
        if manifest is None:
            raise FileNotFoundError(f"No complete table at {self.location.uri}")
        paths = [self._path(part.folder) for part in parts or manifest.parts]
        return self.spark.read.schema(StructType.fromJson(manifest.schema)).parquet(
            *paths
        )

    def replace(self, rows: DataFrame, **metadata) -> Manifest:
        """Overwrite the table with `rows`, which may derive from the current version."""
        return self.publish([self.stage(rows)], rows.schema, **metadata)

    def stage(self, rows: DataFrame) -> Part:
        """Write `rows` as a staged part, invisible to readers until published."""
        return write_part(rows, self.location, _DATA_PREFIX + uuid.uuid4().hex)

    def publish(
        self, parts: Sequence[Part], schema: StructType, **metadata
    ) -> Manifest:
        """Commit a new version consisting of exactly these parts."""
        current = self.manifest()
        manifest = Manifest(
            current.version + 1 if current else 1, parts, schema.jsonValue(), metadata
        )
        self.location.create(
            _manifest_name(manifest.version), json.dumps(asdict(manifest))
        )
        self._newest_seen = manifest
        return manifest

    def unused_folders(self) -> list[str]:
        """List directories left by old versions and uncommitted writes, for a retention policy to expire."""
        manifest = self.manifest()
        referenced_dirs = [part.folder for part in manifest.parts] if manifest else []
        data_dirs = [
            name for name in self.location.names() if name.startswith(_DATA_PREFIX)
        ]
        return [self._path(name) for name in data_dirs if name not in referenced_dirs]

    def _path(self, dir_name: str) -> str:
        return (self.location / dir_name).uri


class MergedTable:
    """A merge-on-read table that applies each batch of changes exactly once, tracked by batch ID.

    `merge` reduces any union of batches to rows with the same schema, for example by summing counts
    or keeping the latest row per key. Batches are stored as separate parts, so the cost of adding
    one is proportional to its size. At `max_parts`, the newest parts of similar size are compacted,
    which keeps write amplification low even for long-running streams. With `max_parts=1`, every
    batch rewrites the whole table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame],
        max_parts: int = 16,
    ):
        self._table = VersionedTable(spark, path)
        self._schema = schema
        self._merge = merge
        self._max_parts = max_parts

    def has(self, batch_id: int | str) -> bool:
        """Return whether the batch was committed. Integer IDs must increase; string IDs may be in any order."""
        manifest = self._table.manifest()
        metadata = manifest.notes if manifest else _NO_BATCHES
        return (
            batch_id <= metadata["last_number"]
            if isinstance(batch_id, int)
            else batch_id in metadata["names"]
        )

    def add(self, batch_df: DataFrame, batch_id: int | str) -> None:
        """Merge a batch into the table, skipping it if `batch_id` was already committed."""
        if self.has(batch_id):
            return
        manifest = self._table.manifest()
        retained_parts, metadata = (
            (list(manifest.parts), manifest.notes) if manifest else ([], _NO_BATCHES)
        )
        if len(retained_parts) >= self._max_parts:
            parts_to_compact = [retained_parts.pop()]
            while retained_parts and retained_parts[-1].rows <= 2 * sum(
                part.rows for part in parts_to_compact
            ):
                parts_to_compact.append(retained_parts.pop())
            batch_df = self._merge(
                batch_df.unionByName(self._table.read(parts_to_compact))
            )
        progress = (
            {"last_number": batch_id}
            if isinstance(batch_id, int)
            else {"names": [*metadata["names"], batch_id]}
        )
        metadata = (
            metadata
            | progress
            | {"is_merged": manifest is not None and not retained_parts}
        )
        self._table.publish(
            [*retained_parts, self._table.stage(batch_df)], batch_df.schema, **metadata
        )

    def read(self) -> DataFrame:
        manifest = self._table.manifest()
        is_merged = manifest is None or manifest.notes["is_merged"]
        return self.read_unmerged() if is_merged else self._merge(self.read_unmerged())

    def read_unmerged(self) -> DataFrame:
        """Read the stored rows without merging, for callers that filter to a few keys and merge only those."""
        if self._table.manifest() is None:
            return create_local_dataframe(self._table.spark, [], self._schema)
        return self._table.read()


def _manifest_name(version: int) -> str:
    return f"{_MANIFEST_PREFIX}{version:010d}.json"
