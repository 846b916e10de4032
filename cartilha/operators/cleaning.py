"""Rule-driven cleaning: standardise types and labels, then deduplicate rows."""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.types import IntegralType, StringType

from cartilha.functions.numbers import as_number, as_required_integer, parse_integer
from cartilha.functions.text import as_key_text, named, recode


@dataclass(frozen=True)
class CleaningRules:
    """Per-column cleaning rules. Columns without a rule pass through unchanged.

    Attributes:
        required_integers: cast to integers; a null or unparseable value fails the job.
        text_keys: cast to unpadded strings.
        integer_codes: text keys and codes normalised as integers (` 5` and `+5` become 5), even
            if a malformed value caused the column to be read as a string.
        labels: the code-to-label mapping for each column.
        measures: cast to doubles; unparseable values become null.
        measure_families: like `measures`, for every column whose name contains one of these substrings.
        zero_filled_families: like `measure_families`, with missing values filled with 0.
    """

    required_integers: tuple[str, ...] = ()
    text_keys: tuple[str, ...] = ()
    integer_codes: tuple[str, ...] = ()
    labels: Mapping[str, Mapping[str, str]] = field(default_factory=dict)
    measures: tuple[str, ...] = ()
    measure_families: tuple[str, ...] = ()
    zero_filled_families: tuple[str, ...] = ()


def find_matching_columns(df: DataFrame, *substrings: str) -> list[str]:
    """Return the column names that contain any of `substrings`, in schema order."""
    return [
        name
        for name in df.columns
        if any(substring in name for substring in substrings)
    ]


def get_measure_columns(df: DataFrame, rules: CleaningRules) -> list[str]:
    """Return the measure columns present in `df`, in schema order."""
    measure_cols = {
        *rules.measures,
        *find_matching_columns(df, *rules.measure_families),
    }
    return [name for name in df.columns if name in measure_cols]


def standardise(df: DataFrame, rules: CleaningRules) -> DataFrame:
    """Apply the rules in a single projection, preserving all rows and the column order."""

    def normalise_key(name: str) -> Column:
        if name in rules.integer_codes and isinstance(
            df.schema[name].dataType, StringType
        ):
            return coalesce(parse_integer(name).cast("string"), named(name))
        return as_key_text(df, name)

    columns = {name: as_required_integer(df, name) for name in rules.required_integers}
    for name in rules.text_keys:
        columns[name] = normalise_key(name)
    for name, labels in rules.labels.items():
        columns[name] = recode(normalise_key(name), labels)
    for name in get_measure_columns(df, rules):
        columns[name] = as_number(df, name)
    for name in find_matching_columns(df, *rules.zero_filled_families):
        columns[name] = coalesce(as_number(df, name), lit(0.0))
    return df.withColumns(columns)


def filter_and_standardise(
    df: DataFrame, rules: CleaningRules, key_filters: Mapping[str, int | str]
) -> DataFrame:
    """Return the standardised rows whose key columns match `key_filters`.

    Predicates on cleaned values cannot be pushed down. Where the column type allows, the filter
    is also applied to the raw values so that the scan can skip non-matching files and row groups.
    """
    for name, value in key_filters.items():
        labels = rules.labels.get(name, {})
        raw_values = [str(value), *(code for code in labels if labels[code] == value)]
        data_type = df.schema[name].dataType
        if isinstance(data_type, IntegralType):
            int_values = [
                int(raw_value)
                for raw_value in raw_values
                if re.fullmatch("-?[0-9]+", raw_value)
            ]
            df = df.filter(named(name).isin(int_values))
        elif isinstance(data_type, StringType) and name not in (
            *rules.required_integers,
            *rules.integer_codes,
        ):
            df = df.filter(named(name).isin(raw_values))
    df = standardise(df, rules)
    for name, value in key_filters.items():
        df = df.filter(named(name) == value)
    return df


def clean(df: DataFrame, rules: CleaningRules) -> DataFrame:
    """Standardise, then drop exact duplicates. Conflicting rows with the same key are all kept."""
    return standardise(df, rules).distinct()
