"""Full-overwrite table snapshots, stored in directories that any Parquet reader can open.

A new version is written under the sibling `_staged` directory and then swapped in; the previous
version moves to `_replaced`. Readers ignore both, like all names starting with `_`, so they never
see partial writes or stale rows. Each snapshot supports only one writer at a time.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from cartilha.sources.files import Location
from cartilha.sources.versioned import Manifest, Part, write_part

_MANIFEST = "_manifest.json"

# The `Part.folder` value for data files stored in the same directory as the manifest.
_CURRENT_DIR = "."


class Snapshot:
    """A snapshot stored in the directory `parent / name` and described by a manifest."""

    def __init__(self, parent: Location, name: str):
        self.location = parent / name
        self._staged = parent / "_staged"
        self._replaced = parent / "_replaced" / name

    def manifest(self) -> Manifest | None:
        """Return the current manifest, or None if no write has been committed."""
        version_dir = self._home()
        return version_dir and Manifest.from_json(
            (version_dir / _MANIFEST).first_line()
        )

    def read(self) -> DataFrame:
        """Read the current version. Raise FileNotFoundError if no write has been committed."""
        if (version_dir := self._home()) is None:
            raise FileNotFoundError(f"No complete table at {self.location.uri}")
        manifest = Manifest.from_json((version_dir / _MANIFEST).first_line())
        (part,) = manifest.parts
        reader = version_dir.spark.read.schema(StructType.fromJson(manifest.schema))
        return reader.parquet(
            version_dir.uri if part.folder == _CURRENT_DIR else part.folder
        )

    def replace(
        self, rows: DataFrame, partition_cols: Sequence[str] = (), **metadata
    ) -> Manifest:
        """Overwrite with `rows`, partitioned by `partition_cols`. They may derive from the current version."""
        return self.publish(self.stage(rows, partition_cols), rows.schema, **metadata)

    def stage(self, rows: DataFrame, partition_cols: Sequence[str] = ()) -> Part:
        """Write `rows` as a staged part, invisible to readers until published."""
        return write_part(rows, self._staged, uuid.uuid4().hex, partition_cols)

    def publish(self, staged: Part, schema: StructType, **metadata) -> Manifest:
        return self._swap_in(
            staged.folder,
            Part(_CURRENT_DIR, staged.rows, staged.size_bytes),
            schema,
            metadata,
        )

    def adopt(self, path: str, **metadata) -> Manifest:
        """Register existing Parquet data without copying it. External readers must still use `path`."""
        spark = self.location.spark
        df = spark.read.parquet(path)
        source = Location(spark, path)
        part = Part(source.absolute_uri(), df.count(), source.size())
        return self._swap_in(uuid.uuid4().hex, part, df.schema, metadata)

    def _swap_in(
        self, staging_name: str, part: Part, schema: StructType, metadata: dict
    ) -> Manifest:
        current = self.manifest()
        version = current.version if current else 0
        manifest = Manifest(version + 1, [part], schema.jsonValue(), metadata)
        (self._staged / staging_name).create(_MANIFEST, manifest.to_json())
        if self.location.exists():
            self._replaced.make_folder()
            self.location.move_to(self._replaced / f"{version:010d}")
        (self._staged / staging_name).move_to(self.location)
        return manifest

    def _home(self) -> Location | None:
        """Return the current version's directory, or the last replaced one if a writer crashed mid-swap."""
        if (self.location / _MANIFEST).exists():
            return self.location
        fallback_dirs = [self._replaced / name for name in self._replaced.names()[-1:]]
        return next(
            (
                version_dir
                for version_dir in fallback_dirs
                if (version_dir / _MANIFEST).exists()
            ),
            None,
        )


def list_snapshots(parent: Location) -> list[str]:
    """Return the sorted names of all snapshots ever published under `parent`."""
    names = {*parent.names(), *(parent / "_replaced").names()}
    return sorted(name for name in names if not name.startswith(("_", ".")))
