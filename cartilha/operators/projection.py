"""A projection that avoids re-evaluating expensive expressions."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, struct


def with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add columns like `withColumns`, but evaluate each once per row regardless of downstream filters.

    Predicate pushdown inlines a projection's expressions into the filter, which repeats a parse for
    every field the filter references. Spark cannot push down a filter on the output of a generator.
    """
    values = struct(*(column.alias(name) for name, column in columns.items()))
    exploded = df.withColumn("_costly", explode(array(values))).drop(*columns)
    return exploded.select("*", "_costly.*").drop("_costly")
