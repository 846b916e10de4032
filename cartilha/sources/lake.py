"""Data lake layers whose tables are stored as full snapshots, partitioned by date.

Each snapshot is stored in `<root>/<layer>/<table>/<date column>=<date>/`, readable by any Parquet reader.
Rewriting a date overwrites that entire partition, even with an empty DataFrame, and leaves others intact.
"""

from collections import defaultdict
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from cartilha.functions.text import named
from cartilha.operators.joins import union_all
from cartilha.runtime import new_scratch_path, create_local_dataframe
from cartilha.sources.files import Location
from cartilha.sources.snapshots import Snapshot, list_snapshots
from cartilha.sources.versioned import Manifest, Part


class Layer:
    """A lake layer whose tables store snapshots partitioned by `date_column`."""

    def __init__(self, spark: SparkSession, path: str, date_column: str):
        self.spark = spark
        self.location = Location(spark, path)
        self.date_column = date_column

    def snapshot(self, table: str, day: date) -> Snapshot:
        return Snapshot(self.location / table, f"{self.date_column}={day}")

    def write(self, table: str, day: date, df: DataFrame, origin: str) -> Manifest:
        """Write `df` as the snapshot for `day`, recording its `origin` in the manifest."""
        return self.publish(
            table, day, self.snapshot(table, day).stage(df), df.schema, origin
        )

    def publish(
        self, table: str, day: date, staged: Part, schema: StructType, origin: str
    ) -> Manifest:
        """Commit a staged part as the snapshot for `day`."""
        return self.snapshot(table, day).publish(
            staged, schema, table=table, date=str(day), origin=origin
        )

    def adopt(self, table: str, day: date, path: str) -> Manifest:
        """Register existing Parquet data at `path` as the snapshot for `day`."""
        return self.snapshot(table, day).adopt(
            path, table=table, date=str(day), origin=path
        )

    def manifest(self, table: str, day: date) -> Manifest | None:
        """Return the manifest for `day`, or None if the snapshot is missing or uncommitted."""
        return self.snapshot(table, day).manifest()

    def read(self, table: str, day: date) -> DataFrame:
        """Read the snapshot for exactly `day`, without the date column. Raise FileNotFoundError if missing."""
        return self.snapshot(table, day).read()

    def dates(self, table: str) -> list[date]:
        """Return the dates that have a committed snapshot, oldest first."""
        return [day for day in self._started_dates(table) if self.manifest(table, day)]

    def date_as_of(self, table: str, as_of: date) -> date | None:
        """Return the date of the latest committed snapshot on or before `as_of`, if any."""
        candidates = [
            day for day in reversed(self._started_dates(table)) if day <= as_of
        ]
        return next((day for day in candidates if self.manifest(table, day)), None)

    def read_as_of(self, table: str, as_of: date) -> DataFrame:
        """Read the latest snapshot on or before `as_of`. Raise FileNotFoundError if there is none."""
        return self.read(table, self.date_as_of(table, as_of) or as_of)

    def history(self, table: str) -> DataFrame:
        """Union all snapshots, adding the date column. Filtering on it prunes the other snapshots.

        Columns missing from a snapshot are null. Columns whose type changed between dates are cast to string.
        """
        snapshots = {day: self.read(table, day) for day in self.dates(table)}
        if not snapshots:
            raise FileNotFoundError(f"No snapshot of {table} in {self.location.uri}")
        dtypes_by_column = defaultdict(set)
        for df in snapshots.values():
            for name, dtype in df.dtypes:
                dtypes_by_column[name].add(dtype)

        def prepare_for_union(day: date, df: DataFrame) -> DataFrame:
            drifted_cols = [
                name for name in df.columns if len(dtypes_by_column[name]) > 1
            ]
            string_casts = {name: named(name).cast("string") for name in drifted_cols}
            return df.withColumns({**string_casts, self.date_column: lit(day)})

        return union_all(prepare_for_union(day, df) for day, df in snapshots.items())

    def catalogue(self) -> DataFrame:
        """Return one row per committed snapshot, reading only the manifests."""
        entries = []
        for table in self.location.names():
            for day in self._started_dates(table):
                if manifest := self.manifest(table, day):
                    stats = (
                        manifest.version,
                        manifest.rows,
                        len(manifest.columns),
                        manifest.size_bytes,
                    )
                    entries.append((table, day, *stats, manifest.notes["origin"]))
        schema = (
            f"tabela string, {self.date_column} date, versao long, registros long, colunas long, "
            "tamanho_bytes long, fonte string"
        )
        return create_local_dataframe(self.spark, entries, schema)

    def lineage(self, tables: tuple[str, ...], day: date) -> str:
        """Return a string of the snapshots' current versions, used as the origin of downstream tables.
        It changes when any snapshot is rewritten. Raise FileNotFoundError if one is missing.
        """
        versions = []
        for table in tables:
            manifest = self.manifest(table, day)
            if manifest is None:
                raise FileNotFoundError(
                    f"No snapshot of {table} for {day} in {self.location.uri}"
                )
            versions.append(f"{table}/{self.date_column}={day}@{manifest.version}")
        return " ".join(versions)

    def is_built_from(self, table: str, day: date, origin: str) -> bool:
        """Return whether the snapshot is committed and was built from exactly this origin."""
        manifest = self.manifest(table, day)
        return manifest is not None and manifest.notes["origin"] == origin

    def _started_dates(self, table: str) -> list[date]:
        prefix = f"{self.date_column}="
        names = [
            name
            for name in list_snapshots(self.location / table)
            if name.startswith(prefix)
        ]
        return [date.fromisoformat(name.removeprefix(prefix)) for name in names]


class Lake:
    """The data lake layers under a single root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.bronze = Layer(spark, f"{root}/bronze", "ingestao_date")
        self.silver = Layer(spark, f"{root}/silver", "processamento_date")
        self.gold = Layer(spark, f"{root}/gold", "geracao_date")
        self.quality = Layer(spark, f"{root}/quality", "verificacao_date")
        self.metrics_path = f"{root}/metrics"
        self.streams_path = f"{root}/streams"


def scratch_lake(spark: SparkSession) -> Lake:
    """Create an empty lake in the shared scratch directory, for runs whose output is temporary."""
    return Lake(spark, new_scratch_path(spark, "lake"))
