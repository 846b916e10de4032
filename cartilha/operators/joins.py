"""Null-safe joins and set operations."""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, last, lit, struct

from cartilha.functions.text import as_key_text, named


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with null."""
    dfs = list(dfs)
    if not dfs:
        raise ValueError("There is nothing to unite")
    if len(dfs) == 1:
        return dfs[0]
    middle = len(dfs) // 2
    return union_all(dfs[:middle]).unionByName(
        union_all(dfs[middle:]), allowMissingColumns=True
    )


def join_null_safe(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    how: str,
    left_filter: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti join in which null keys match each other.

    `left_filter` may drop left rows after the shuffle. Its input has the join keys as a struct in the
    first column, `_key`. A window partitioned by `_key` first reuses the join's shuffle and sort.
    """
    if left_filter:
        # `<=>` would trigger another shuffle. Nulls inside a struct match under plain equality.
        left_keyed_df, right_keyed_df = (
            df.select(struct(*keys).alias("_key"), "*").drop(*keys)
            for df in (left_df, right_df)
        )
        joined_df = (
            left_filter(left_keyed_df.repartition("_key"))
            .join(right_keyed_df, "_key", how)
            .select("*", "_key.*")
            .drop("_key")
        )
        return joined_df.select(
            *map(named, dict.fromkeys([*left_df.columns, *joined_df.columns]))
        )
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    return left_df.join(
        right_df.withColumnsRenamed(right_aliases), conditions, how
    ).drop(*right_aliases.values())


def join_periods(
    df: DataFrame, keys: Sequence[str], period_col: str, earlier: int, later: int
) -> DataFrame:
    """Join the rows of two periods by key, returning them as the structs `earlier` and `later`.

    Keys missing from either period are dropped, and duplicate keys fan out.
    """
    period_dfs = [
        df.filter(col(period_col) == period).select(*keys, struct("*").alias(name))
        for name, period in (("earlier", earlier), ("later", later))
    ]
    return join_null_safe(*period_dfs, keys, "inner")


def join_as_of(
    left_df: DataFrame, right_df: DataFrame, key: str, period_col: str, output_col: str
) -> DataFrame:
    """Add the latest matching right row at or before each left row's period, as the struct `output_col`.

    Both sides must have one row per key and period, which bounds each key's window partition.
    """
    versions_df = right_df.select(key, period_col, struct("*").alias(output_col))
    timeline_df = union_all([left_df.withColumn("_is_left", lit(True)), versions_df])
    latest_version = last(output_col, ignorenulls=True).over(
        Window.partitionBy(key).orderBy(period_col)
    )
    return (
        timeline_df.withColumn(output_col, latest_version)
        .filter("_is_left")
        .drop("_is_left")
    )


def find_orphan_keys(
    child_df: DataFrame, child_key: str, parent_df: DataFrame, parent_key: str
) -> DataFrame:
    """Return the distinct child keys missing from `parent_df`, compared as strings, in the column `chave`.

    Partial aggregation deduplicates both sides before the single shuffle, so hot keys cause no skew.
    """
    key_dfs = [
        df.select(as_key_text(df, key).alias("chave"), lit(is_parent).alias("known"))
        for df, key, is_parent in (
            (child_df, child_key, False),
            (parent_df, parent_key, True),
        )
    ]
    keys_df = union_all(key_dfs).groupBy("chave").agg(F.max("known").alias("known"))
    return keys_df.filter(~col("known")).select("chave")
