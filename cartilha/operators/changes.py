"""Change detection between successive full snapshots of a table.

Both operators expect one row per key and date, so each key's window partition is bounded by the
number of dates. The calendar has one row per date, which bounds the broadcast size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_set,
    count_if,
    get,
    inline,
    lag,
    lead,
    lit,
    max_by,
    posexplode,
    sort_array,
    struct,
    when,
)

ADDED = "incluido"
REMOVED = "removido"
REVISED = "alterado"


def diff_snapshots(
    snapshots_df: DataFrame,
    dates_df: DataFrame,
    key_cols: Sequence[str],
    date_col: str,
    value_col: str,
) -> DataFrame:
    """Return `mudanca`, `old_value` and `new_value` for each key that changed since the previous snapshot.

    `dates_df` lists every snapshot date, including empty snapshots. The first date produces no rows.
    """
    adjacent_df = _with_adjacent_snapshots(
        snapshots_df, dates_df, key_cols, date_col, value_col
    )
    null_value = lit(None)

    def build_change(
        change_date_col: str, change_type: Column, old: Column, new: Column
    ) -> Column:
        fields = {
            date_col: col(change_date_col),
            "mudanca": change_type,
            "old_value": old,
            "new_value": new,
        }
        return struct(*(column.alias(name) for name, column in fields.items()))

    upsert_type = when(col("_held_before"), when(~col("_unchanged"), REVISED))
    upsert_type = upsert_type.when(col("_day_before").isNotNull(), ADDED)
    delete_type = when(col("_day_after").isNotNull() & ~col("_held_after"), REMOVED)
    candidates = array(
        build_change(date_col, upsert_type, col("_value_before"), col(value_col)),
        build_change("_day_after", delete_type, col(value_col), null_value),
    )
    return adjacent_df.select(*key_cols, inline(candidates)).filter(
        col("mudanca").isNotNull()
    )


def build_scd2_history(
    snapshots_df: DataFrame,
    dates_df: DataFrame,
    key_cols: Sequence[str],
    date_col: str,
    value_col: str,
) -> DataFrame:
    """Collapse each key's consecutive unchanged snapshots into SCD Type 2 versions, numbered by `versao`.

    A version is valid from `valido_de` until `valido_ate`, which is exclusive and null while current.
    """
    adjacent_df = _with_adjacent_snapshots(
        snapshots_df, dates_df, key_cols, date_col, value_col
    )
    version = count_if(~col("_unchanged")).over(
        Window.partitionBy(*key_cols).orderBy(date_col)
    )
    return (
        adjacent_df.withColumn("versao", version)
        .groupBy(*key_cols, "versao")
        .agg(
            F.max(value_col).alias(value_col),
            F.min(date_col).alias("valido_de"),
            max_by("_day_after", date_col).alias("valido_ate"),
        )
    )


def _with_adjacent_snapshots(
    snapshots_df: DataFrame,
    dates_df: DataFrame,
    key_cols: Sequence[str],
    date_col: str,
    value_col: str,
) -> DataFrame:
    sorted_dates_df = dates_df.agg(sort_array(collect_set(date_col)).alias("days"))
    calendar_df = sorted_dates_df.select(
        "days", posexplode("days").alias("index", date_col)
    ).select(
        date_col,
        get("days", col("index") - 1).alias("_day_before"),
        get("days", col("index") + 1).alias("_day_after"),
    )
    key_window = Window.partitionBy(*key_cols).orderBy(date_col)
    in_previous_snapshot = (
        lag(date_col).over(key_window) == col("_day_before")
    ).eqNullSafe(True)
    previous_value = when(in_previous_snapshot, lag(value_col).over(key_window))
    return snapshots_df.join(broadcast(calendar_df), date_col).withColumns(
        {
            "_held_before": in_previous_snapshot,
            "_held_after": (
                lead(date_col).over(key_window) == col("_day_after")
            ).eqNullSafe(True),
            "_value_before": previous_value,
            "_unchanged": in_previous_snapshot
            & previous_value.eqNullSafe(col(value_col)),
        }
    )
