"""Data profiling for raw tables: missing values, cardinality, duplicate keys and unparseable numbers."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    inline,
    lit,
    regexp_replace,
    struct,
    when,
)

from cartilha.functions.numbers import (
    percent,
    round_hundredths,
    parse_number,
    nan_to_null,
)
from cartilha.functions.text import named
from cartilha.operators.joins import union_all
from cartilha.runtime import create_local_dataframe

# Values are counted in typed fields to avoid casting numbers to strings.
_VALUE_SLOTS = ("bigint", "double", "string")


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count, null count, null percentage and exact distinct count per table and column."""
    spark = next(iter(tables.values())).sparkSession
    labels, cell_dfs = [], []
    for table_name, df in tables.items():
        cell_structs = [
            _build_cell_struct(len(labels) + i, name, dtype)
            for i, (name, dtype) in enumerate(df.dtypes)
        ]
        labels += [
            (len(labels) + i, table_name, name) for i, name in enumerate(df.columns)
        ]
        cell_dfs.append(df.select(inline(array(cell_structs))))

    has_value = (
        col("bigint").isNotNull()
        | col("double").isNotNull()
        | col("string").isNotNull()
    )
    counts = (
        union_all(cell_dfs)
        .groupBy("number", *_VALUE_SLOTS)
        .count()
        .groupBy("number")
        .agg(
            F.sum("count").alias("registros"),
            F.sum(when(~has_value, col("count"))).alias("nulos"),
            count_if(has_value).alias("distintos"),
        )
    )
    column_labels = create_local_dataframe(
        spark, labels, "number int, tabela string, coluna string"
    )
    # `counts` has one row per column, and none for an empty table.
    profile = column_labels.join(broadcast(counts), "number", "left").fillna(0)
    return profile.select(
        "tabela",
        "coluna",
        "registros",
        "nulos",
        round_hundredths(percent(col("nulos"), col("registros"))).alias("percentual"),
        "distintos",
        (col("nulos") == 0).alias("passou"),
    )


def find_duplicate_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return duplicate keys with total (`linhas`), excess (`excedentes`) and distinct (`versoes`) row counts."""
    distinct_rows = df.groupBy(*map(named, df.columns)).agg(count("*").alias("_copies"))
    row_count = F.sum("_copies")
    key_counts = distinct_rows.groupBy(*key_cols).agg(
        row_count.alias("linhas"),
        (row_count - 1).alias("excedentes"),
        count("*").alias("versoes"),
    )
    return key_counts.filter(col("linhas") > 1)


def profile_unparseable_numbers(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count values that fail numeric parsing by column and pattern, where `9` stands for any run of digits."""
    string_df = df.select([named(name).cast("string").alias(name) for name in columns])
    cells = string_df.unpivot([], None, "coluna", "text")
    unparseable = cells.filter(col("text").isNotNull() & parse_number("text").isNull())
    return unparseable.groupBy(
        "coluna", regexp_replace("text", "[0-9]+", "9").alias("forma")
    ).agg(count("*").alias("ocorrencias"), F.min("text").alias("exemplo"))


def _build_cell_struct(column_id: int, name: str, dtype: str) -> Column:
    target_type = {
        "bigint": "bigint",
        "int": "bigint",
        "double": "double",
        "float": "double",
    }.get(dtype, "string")
    value = nan_to_null(named(name)) if target_type == "double" else named(name)
    fields = [
        lit(value if slot == target_type else None).cast(slot).alias(slot)
        for slot in _VALUE_SLOTS
    ]
    return struct(lit(column_id).alias("number"), *fields)
