"""Ranks, running totals and lagged values for groups too large for one task.

A standard window sends each group to one task. Here the rows are first range-partitioned into slices
of similar size, so a large group, or a long run of ties, spans many tasks. The window runs within
each slice, and the totals in each slice's last row are then carried over to the following slices.

Each slice boundary splits at most one group, so there are at most two carry-over rows per slice.
Only those rows are broadcast, so the broadcast size depends on the slice count, not the row count.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    desc_nulls_last,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    rank,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from cartilha.operators.joins import join_null_safe
from cartilha.runtime import materialize, choose_num_partitions

_START = Window.unboundedPreceding
_END = Window.unboundedFollowing


def with_ranks(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    tiebreakers: Sequence[Column | str],
    descending: bool = False,
) -> DataFrame:
    """Add `rank`, `position` and `group_size` within each group, nulls last.

    Rows with equal `order_col` share a rank and leave a gap (1, 1, 3). `position` numbers the rows
    consecutively and resolves ties with `tiebreakers`, which must make the ordering unique.
    """
    sort_key = desc_nulls_last(order_col) if descending else asc_nulls_last(order_col)

    def build_local_cols(window: WindowSpec) -> dict[str, Column]:
        return {
            "position": row_number().over(window).cast("long"),
            "group_size": count("*").over(window.rowsBetween(_START, _END)),
            "rank": rank().over(window.orderBy(sort_key)).cast("long"),
        }

    def add_carry_cols(last_rows: DataFrame, carry_window: WindowSpec) -> DataFrame:
        last_rows = last_rows.withColumns(
            _compute_slice_offsets("position", carry_window)
        )
        # A tie that spans several slices takes its rank from the first of them.
        first_rank = F.min(col("_before") + col("rank")).over(
            Window.partitionBy(*group_cols, order_col)
        )
        last_rows = last_rows.withColumn(
            "_tie", struct(col(order_col).alias("value"), first_rank.alias("rank"))
        )
        return last_rows.withColumn("_tie", lag("_tie").over(carry_window))

    offset = coalesce("_before", lit(0))
    continues_tie = col("_tie").isNotNull() & col(order_col).eqNullSafe(
        col("_tie.value")
    )
    final_cols = {
        "position": offset + col("position"),
        "group_size": coalesce("_total", "group_size"),
        "rank": when(continues_tie, col("_tie.rank")).otherwise(offset + col("rank")),
    }
    return _apply_sliced_window(
        df,
        group_cols,
        [sort_key, *tiebreakers],
        build_local_cols,
        add_carry_cols,
        final_cols,
    )


def with_running_total(
    df: DataFrame, group_cols: Sequence[str], order_col: str, weight_col: str
) -> DataFrame:
    """Add the `running_total` and `group_total` of `weight_col`; `order_col` must be unique per group."""

    def build_local_cols(window: WindowSpec) -> dict[str, Column]:
        return {
            "running_total": F.sum(weight_col).over(window.rowsBetween(_START, 0)),
            "group_total": F.sum(weight_col).over(window.rowsBetween(_START, _END)),
        }

    def add_carry_cols(last_rows: DataFrame, carry_window: WindowSpec) -> DataFrame:
        return last_rows.withColumns(
            _compute_slice_offsets("running_total", carry_window)
        )

    final_cols = {
        "running_total": coalesce("_before", lit(0)) + col("running_total"),
        "group_total": coalesce("_total", "group_total"),
    }
    return _apply_sliced_window(
        df, group_cols, [order_col], build_local_cols, add_carry_cols, final_cols
    )


def with_running_max(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the inclusive running maximum of `value_col` as `output_col`; `order_col` must be unique per group."""

    def build_local_cols(window: WindowSpec) -> dict[str, Column]:
        return {output_col: F.max(value_col).over(window.rowsBetween(_START, 0))}

    def add_carry_cols(last_rows: DataFrame, carry_window: WindowSpec) -> DataFrame:
        return last_rows.withColumn(
            "_before", F.max(output_col).over(carry_window.rowsBetween(_START, -1))
        )

    return _apply_sliced_window(
        df,
        group_cols,
        [order_col],
        build_local_cols,
        add_carry_cols,
        {output_col: greatest(output_col, "_before")},
    )


def with_previous_row(
    df: DataFrame, group_cols: Sequence[str], order_col: str, columns: Sequence[str]
) -> DataFrame:
    """Add `previous`: a struct of `columns` from the preceding row, null for a group's first row."""
    values = struct(*columns)

    def build_local_cols(window: WindowSpec) -> dict[str, Column]:
        return {"previous": lag(values).over(window)}

    def add_carry_cols(last_rows: DataFrame, carry_window: WindowSpec) -> DataFrame:
        return last_rows.withColumn("_previous", lag(values).over(carry_window))

    final_cols = {"previous": coalesce("previous", "_previous")}
    return _apply_sliced_window(
        df, group_cols, [order_col], build_local_cols, add_carry_cols, final_cols
    )


def top_n(df: DataFrame, order_cols: Sequence[Column], n: int) -> DataFrame:
    """Return the first `n` rows by `order_cols`, numbered from 1 in `posicao`. Ties beyond `n` are dropped."""
    position = row_number().over(Window.orderBy(*order_cols)).cast("long")
    return df.orderBy(*order_cols).limit(n).select(position.alias("posicao"), "*")


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows of each group, numbered from 1 in `posicao`.

    Spark also applies the limit before the shuffle, so each task sends at most `n` rows per group.
    """
    position = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_cols))
    top_rows = df.withColumn("posicao", position).filter(col("posicao") <= n)
    return top_rows.withColumn("posicao", col("posicao").cast("long"))


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the row with the highest `order_cols` per key, nulls lowest, using map-side aggregation."""
    sort_key = struct(*order_cols) if len(order_cols) > 1 else col(order_cols[0])
    value_cols = [name for name in df.columns if name not in key_cols]
    latest = df.groupBy(*key_cols).agg(
        max_by(struct(*value_cols), sort_key).alias("_latest")
    )
    return latest.select(
        [name if name in key_cols else f"_latest.{name}" for name in df.columns]
    )


def _apply_sliced_window(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    build_local_cols: Callable[[WindowSpec], dict[str, Column]],
    add_carry_cols: Callable[[DataFrame, WindowSpec], DataFrame],
    final_cols: dict[str, Column],
) -> DataFrame:
    """Compute window columns per slice, join the values carried across slices, then apply `final_cols`."""
    window = Window.partitionBy("_slice", *group_cols).orderBy(*order_cols)
    sliced = df.repartitionByRange(*group_cols, *order_cols).withColumn(
        "_slice", spark_partition_id()
    )
    # Without this, the window would hash-partition the slices and put several in one task.
    sliced = sliced.repartitionById(choose_num_partitions(df), "_slice")
    is_last_row = lead("_slice").over(window).isNull()
    # Range boundaries are sampled, so materialize to give both consumers below the same slices.
    sliced = materialize(
        sliced.withColumns({"_is_end": is_last_row, **build_local_cols(window)})
    )

    carry_window = Window.partitionBy(*group_cols).orderBy("_slice")
    is_split = count("*").over(carry_window.rowsBetween(_START, _END)) > 1
    last_rows = (
        sliced.filter("_is_end").withColumn("_is_end", is_split).filter("_is_end")
    )
    last_rows = add_carry_cols(last_rows, carry_window)
    carry_cols = [name for name in last_rows.columns if name not in sliced.columns]
    carry_lookup = broadcast(last_rows.select("_slice", *group_cols, *carry_cols))
    joined = join_null_safe(sliced, carry_lookup, ["_slice", *group_cols], "left")
    return joined.withColumns(final_cols).drop("_slice", "_is_end", *carry_cols)


def _compute_slice_offsets(
    subtotal_col: str, carry_window: WindowSpec
) -> dict[str, Column]:
    return {
        "_before": F.sum(subtotal_col).over(carry_window.rowsBetween(_START, 0))
        - col(subtotal_col),
        "_total": F.sum(subtotal_col).over(carry_window.rowsBetween(_START, _END)),
    }
