"""Skew-resistant left joins, for data where one join key holds a large share of the rows.

Adaptive query execution (AQE) splits a partition only if its compressed size is an outlier, and rows that
share a key compress very well. These joins do not rely on AQE. Both use null-safe key equality.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode_outer,
    lit,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    when,
)

from cartilha.functions.text import named
from cartilha.operators.joins import join_null_safe
from cartilha.runtime import (
    estimate_size_bytes,
    materialize,
    get_shuffle_partitions,
    create_local_dataframe,
)

MAX_BROADCAST_ROWS = 500_000

# Inputs smaller than this in storage join quickly regardless of skew.
_NEGLIGIBLE_BYTES = 8 << 20

# A key is skewed if it has at least this many rows at this sampling fraction: about 10,000 in total.
_SAMPLE_FRACTION = 0.002
_SAMPLED_ROWS = 20

# Any key outside the 1,000 most frequent holds less than 0.1% of the rows.
_MAX_SKEWED_KEYS = 1000


def find_skewed_keys(rows: DataFrame, join_keys: Sequence[str]) -> list[tuple]:
    """Return up to 1,000 skewed keys, each as a tuple of key values followed by its salt bucket count.

    Keys are detected from a sample, which only affects how a join is partitioned, never its result.
    """
    if estimate_size_bytes(rows) < _NEGLIGIBLE_BYTES:
        return []
    counts = (
        rows.select(*join_keys)
        .sample(_SAMPLE_FRACTION, seed=0)
        .groupBy(*join_keys)
        .count()
    )
    skewed_keys = (
        counts.filter(col("count") >= _SAMPLED_ROWS)
        .orderBy(desc("count"))
        .take(_MAX_SKEWED_KEYS)
    )
    max_buckets = get_shuffle_partitions(rows.sparkSession)
    return [
        (*key, min(max_buckets, sample_count)) for *key, sample_count in skewed_keys
    ]


def join_salted(
    left: DataFrame,
    right: DataFrame,
    join_keys: Sequence[str],
    left_skewed_keys: Sequence[tuple],
    right_skewed_keys: Sequence[tuple] = (),
    distinct: bool = False,
    counter: Observation | None = None,
) -> DataFrame:
    """Left join, salting each side's skewed keys (see `find_skewed_keys`) and replicating their matches.

    With `distinct`, join `left.distinct()` without a second full shuffle of `left` for deduplication.
    `counter` then observes the distinct row count (`rows`) and the count before deduplication (`copies`).
    """
    deduplicate = partial(_deduplicate_by_sort, counter=counter) if distinct else None
    if left_skewed_keys:
        left = (
            _deduplicate_skewed_rows(left, join_keys, left_skewed_keys)
            if distinct
            else left
        )
        left, right = _add_salt(
            left, right, join_keys, left_skewed_keys, "_salt", by_content=distinct
        )
    salted_keys = [*join_keys, "_salt"] if left_skewed_keys else list(join_keys)
    if not right_skewed_keys:
        return join_null_safe(left, right, salted_keys, "left", deduplicate).drop(
            "_salt", "_merged"
        )
    right, left = _add_salt(
        right.withColumn("_found", lit(True)),
        left,
        join_keys,
        right_skewed_keys,
        "_pepper",
    )
    joined = join_null_safe(
        left, right, [*salted_keys, "_pepper"], "left", deduplicate
    ).drop("_salt", "_merged")
    # A replicated left row has a match in some salt bucket, so its unmatched replicas must be dropped.
    return joined.filter(col("_pepper").isNull() | col("_found")).drop(
        "_pepper", "_found"
    )


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Left join a narrow, computed lookup table: broadcast it if small enough, otherwise use a salted join.

    AQE would also choose a broadcast join, but only after shuffling `rows`.
    """
    lookup = materialize(lookup)
    if lookup.count() <= max_broadcast_rows:
        return join_null_safe(rows, broadcast(lookup), join_keys, "left")
    return join_salted(rows, lookup, join_keys, find_skewed_keys(rows, join_keys))


def _broadcast_skewed_keys(
    rows: DataFrame, join_keys: Sequence[str], skewed_keys: Sequence[tuple]
) -> DataFrame:
    schema = rows.select(*join_keys, lit(1).alias("_ways")).schema.toNullable()
    return broadcast(create_local_dataframe(rows.sparkSession, skewed_keys, schema))


def _add_salt(
    skewed_side: DataFrame,
    replicated_side: DataFrame,
    join_keys: Sequence[str],
    skewed_keys: Sequence[tuple],
    salt_col: str,
    by_content: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Salt skewed keys in `skewed_side` and replicate them per salt in `replicated_side`; others get null."""
    skew_lookup = _broadcast_skewed_keys(skewed_side, join_keys, skewed_keys)
    # Derive the salt from the row hash or source partition ID, both of which are stable across task retries.
    salt_source = (
        F.hash(*map(named, skewed_side.columns)) if by_content else spark_partition_id()
    )
    salts = (
        pmod(salt_source, "_ways"),
        explode_outer(sequence(lit(0), col("_ways") - 1)),
    )
    return tuple(
        join_null_safe(side, skew_lookup, join_keys, "left")
        .withColumn(salt_col, salt)
        .drop("_ways")
        for side, salt in zip((skewed_side, replicated_side), salts, strict=True)
    )


def _deduplicate_skewed_rows(
    rows: DataFrame, join_keys: Sequence[str], skewed_keys: Sequence[tuple]
) -> DataFrame:
    """Deduplicate rows with skewed keys using map-side aggregation, since they could overload one task."""
    skew_lookup = _broadcast_skewed_keys(rows, join_keys, skewed_keys)
    skewed_rows, other_rows = (
        join_null_safe(rows, skew_lookup, join_keys, how)
        for how in ("left_semi", "left_anti")
    )
    deduplicated = skewed_rows.groupBy(*map(named, rows.columns)).agg(
        count("*").alias("_merged")
    )
    return deduplicated.unionByName(other_rows.withColumn("_merged", lit(1)))


def _deduplicate_by_sort(rows: DataFrame, counter: Observation | None) -> DataFrame:
    """Deduplicate using the sort the join already needs. An aggregate would buffer the rows a second time."""
    duplicate_window = Window.partitionBy(*map(named, rows.columns)).orderBy(lit(0))
    flagged = rows.withColumn("_first", row_number().over(duplicate_window) == 1)
    if counter:
        occurrences = col("_merged") if "_merged" in rows.columns else lit(1)
        # Count a row replicated across salt buckets only in the first bucket.
        right_salt = (
            col("_key._pepper")
            if "_pepper" in rows.schema["_key"].dataType.names
            else lit(0)
        )
        is_first_replica = coalesce(right_salt, lit(0)) == 0
        distinct_count = count_if(is_first_replica & col("_first"))
        input_count = F.sum(when(is_first_replica, occurrences))
        flagged = flagged.observe(
            counter, distinct_count.alias("rows"), input_count.alias("copies")
        )
    # Normalise -0.0 to 0.0 as `distinct` does, regardless of which duplicate came first.
    zeros = {
        name: lit(0).cast(dtype)
        for name, dtype in rows.dtypes
        if dtype in ("float", "double")
    }
    normalised_cols = {name: named(name) + zero for name, zero in zeros.items()}
    return flagged.filter("_first").drop("_first").withColumns(normalised_cols)
