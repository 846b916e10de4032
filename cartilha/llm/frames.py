"""Shared DataFrame transformations for the corpus operators."""

from collections import Counter
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    coalesce,
    col,
    count_distinct,
    create_map,
    floor,
    lit,
    log2,
    make_valid_utf8,
    shiftrightunsigned,
    try_element_at,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from cartilha.llm.arrays import as_numpy, release_arrow_memory, split_into_spans
from cartilha.operators.skew import MAX_BROADCAST_ROWS
from cartilha.runtime import estimate_size_bytes
from cartilha.sources.tables import read_table

# Tasks process about this much text at a time, which bounds memory regardless of the batch size.
SLICE_BYTES = 2 << 20

# Fixed overhead added to each row's text size, which caps a default slice at 4,096 rows.
_ROW_BYTES = 512

_REPARTITION_THRESHOLD_BYTES_PER_CORE = 4 << 20

# Sampling thresholds are log-scale hash levels. Each holds about 4% of the keys at or above it.
_LEVELS_PER_HALVING = 16
_MAX_LEVEL_COUNTS = 1_000_000


def sanitise_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def text_spans(
    texts: pa.Array, target_bytes: int = SLICE_BYTES
) -> list[tuple[int, int]]:
    """Return consecutive row ranges of about `target_bytes` each, without splitting any text."""
    return split_into_spans(
        as_numpy(pc.binary_length(texts)) + _ROW_BYTES, target_bytes
    )


def with_text_columns(
    docs: DataFrame,
    compute: Callable[[pa.Array], Sequence[np.ndarray | pa.Array]],
    schema: str,
) -> DataFrame:
    """Add the columns that `compute` returns for each slice of texts. Only `text` is sent to Python."""
    return_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(return_type))

    @arrow_udf(return_type)
    def compute_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for start, end in text_spans(texts):
                columns = zip(compute(texts[start:end]), fields, strict=True)
                arrays = [
                    pa.array(values).cast(field.type) for values, field in columns
                ]
                yield pa.StructArray.from_arrays(arrays, fields=fields)
            release_arrow_memory()

    result_col = compute_columns(sanitise_text())
    return docs.withColumns({name: result_col[name] for name in return_type.names})


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition across all cores if the DataFrame is too small to have a row group per core."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(cores)
        if estimate_size_bytes(df) < cores * _REPARTITION_THRESHOLD_BYTES_PER_CORE
        else df
    )


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    return repartition_if_small(read_table(spark, data_dir, table))


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Add a broadcast hint to a narrow, materialised DataFrame of at most `max_rows` rows to avoid a shuffle."""
    return broadcast(df) if df.count() <= max_rows else df


def sample_by_key(
    df: DataFrame, key: str, limit: int, by: str | None = None
) -> DataFrame:
    """Sample the rows of at most `limit` distinct `key` values per value of the string column `by`.

    Selects the keys with the smallest hashes, so the sample is deterministic and independent of
    partitioning. Only a histogram of the hashes is collected to the driver.
    """
    group = col(by) if by else lit("")
    uniform = (shiftrightunsigned(xxhash64(key), 11) + 1) / 2**53
    level = floor(-_LEVELS_PER_HALVING * log2(uniform))
    histogram = df.groupBy(group.alias("group"), level.alias("level"))
    counts = histogram.agg(count_distinct(xxhash64(key))).take(_MAX_LEVEL_COUNTS)
    if len(counts) == _MAX_LEVEL_COUNTS:
        raise ValueError(f"{by} has too many different values to be a label")
    cumulative_counts, min_levels = Counter(), {}
    for group_value, level_value, num_keys in sorted(
        counts, key=lambda row: -row.level
    ):
        cumulative_counts[group_value] += num_keys
        if cumulative_counts[group_value] <= limit:
            min_levels[group_value] = level_value
    if not min_levels:
        return df.where(lit(False))
    thresholds = create_map(
        *(lit(part) for entry in min_levels.items() for part in entry)
    )
    return df.where(level >= try_element_at(thresholds, group))


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_col: str, limit: int
) -> DataFrame:
    """Return `text` and a boolean `label` for at most `limit` documents labelled 0 or 1 in `labels`.

    Drops null ids, other label values and ids with conflicting labels. Documents are deduplicated
    by id, keeping the text that sorts first.
    """
    valid_labels = labels.select("doc_id", col(label_col).cast("int").alias("label"))
    valid_labels = valid_labels.where(
        col("doc_id").isNotNull() & col("label").isin(0, 1)
    )
    consistent_labels = (
        sample_by_key(valid_labels, "doc_id", limit)
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
        .where(col("label").isin(0.0, 1.0))
    )
    return (
        docs.select("doc_id", "text")
        .join(broadcast(consistent_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min(sanitise_text()).alias("text"))
        .select("text", col("label").cast("boolean"))
    )
