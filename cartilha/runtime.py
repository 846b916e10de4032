"""Runtime utilities for Spark jobs, including shared scratch storage and concurrent actions."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from urllib.parse import urlparse

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_BYTES_PER_TASK = 4 << 20

_checkpoint_lock = threading.Lock()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory set by `spark.checkpoint.dir`, which all executors can access.

    If none is configured, a local session falls back to a temporary directory. A cluster must
    configure one, because node-local storage is lost when the node fails.
    """
    sc = spark.sparkContext
    with _checkpoint_lock:
        checkpoint_dir = sc.getCheckpointDir()
        shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or checkpoint_dir
        if not shared_dir:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"Set {CHECKPOINT_SETTING} to a folder the cluster shares"
                )
            shared_dir = tempfile.mkdtemp(prefix="cartilha-")
        if (
            not checkpoint_dir
            or urlparse(shared_dir).path.rstrip("/") not in checkpoint_dir
        ):
            sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return Spark's size estimate for `rows`, based on source file sizes, without running a job."""
    return int(str(rows._jdf.queryExecution().analyzed().stats().sizeInBytes()))


def choose_num_partitions(rows: DataFrame) -> int:
    """Choose a partition count for `rows` where adaptive query execution does not apply.

    Use the session's shuffle partition count, capped at the default parallelism for small data.
    """
    spark = rows.sparkSession
    max_partitions = max(
        spark.sparkContext.defaultParallelism,
        estimate_size_bytes(rows) // _BYTES_PER_TASK,
    )
    return min(get_shuffle_partitions(spark), max_partitions)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_parquet(
    rows: DataFrame, partition_cols: Sequence[str] = ()
) -> DataFrame:
    """Materialize `rows` as Parquet in the shared directory, optionally partitioned.

    This enables partition pruning and predicate pushdown, and gives Spark the actual size. A
    checkpoint retains the old size estimate, which iterative joins would square at every step.
    """
    path = new_scratch_path(rows.sparkSession, "table")
    rows.write.partitionBy(*partition_cols).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for reuse within the block and unpersist on exit; lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings for actions and streams started inside the block."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently[Item, Result](
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 8,
) -> list[Result]:
    """Run independent Spark actions concurrently, so small jobs do not leave the cluster idle.

    Results preserve the order of `items`. If any actions fail, the first exception in that order
    is raised after all actions have finished.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a small collection of rows on the driver, such as run results.

    Converting through Arrow produces a local relation, which can be read without a Python worker.
    """
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
