"""Declarative data quality checks, evaluated together into a single report."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_last,
    bool_and,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    inline,
    isnan,
    lit,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import DoubleType, FloatType

from cartilha.functions.numbers import as_number, percent, round_hundredths
from cartilha.functions.text import named
from cartilha.operators.joins import find_orphan_keys, union_all

WHOLE_TABLE = "*"


@dataclass(frozen=True)
class Bounds:
    """A column's inclusive range. Both bounds are optional; null and unparseable values are ignored."""

    column: str
    minimum: float | None = None
    maximum: float | None = None

    def too_low(self, value: Column) -> Column:
        return lit(False) if self.minimum is None else value < self.minimum

    def too_high(self, value: Column) -> Column:
        return lit(False) if self.maximum is None else value > self.maximum

    def excludes(self, value: Column) -> Column:
        return (self.too_low(value) | self.too_high(value)).eqNullSafe(True)


@dataclass(frozen=True)
class Completeness:
    """Check that the given columns have no missing values."""

    name: str
    table: str
    columns: Sequence[str]


@dataclass(frozen=True)
class Consistency:
    """Check that numeric values are within their bounds."""

    name: str
    table: str
    bounds: Sequence[Bounds]


@dataclass(frozen=True)
class Uniqueness:
    """Check for duplicate keys. Each row after a key's first is a violation; nulls compare equal."""

    name: str
    table: str
    key: Sequence[str]


@dataclass(frozen=True)
class Integrity:
    """Check referential integrity: every distinct value, including null, must exist in the parent table."""

    name: str
    table: str
    column: str
    parent: str
    parent_column: str
    examples: int = 5


type Check = Completeness | Consistency | Uniqueness | Integrity


def is_missing(df: DataFrame, name: str) -> Column:
    """Test for null, or NaN in a floating-point column. Blank and malformed strings are not missing."""
    if isinstance(df.schema[name].dataType, DoubleType | FloatType):
        return named(name).isNull() | isnan(named(name))
    return named(name).isNull()


def get_required_tables(checks: Sequence[Check]) -> list[str]:
    parent_tables = {check.parent for check in checks if isinstance(check, Integrity)}
    return sorted(parent_tables | {check.table for check in checks})


def run_checks(tables: Mapping[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """Return one row per check and column, with the violation count and pass/fail status.

    All completeness and consistency checks on a table share one scan. A failed check is recorded
    in the report and never stops the other checks.
    """
    results, row_checks = [], defaultdict(list)
    for check in checks:
        if isinstance(check, Uniqueness):
            results.append(_run_uniqueness_check(tables[check.table], check))
        elif isinstance(check, Integrity):
            results.append(
                _run_integrity_check(tables[check.table], tables[check.parent], check)
            )
        else:
            row_checks[check.table].append(check)
    results += [
        _run_row_checks(tables[table], table_checks)
        for table, table_checks in row_checks.items()
    ]
    return union_all(results).withColumn("passou", col("violacoes") == 0)


def summarise_checks(report_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Count total, passed and failed checks. A check passes only if all its columns do."""
    checks_df = report_df.groupBy(*group_cols, "verificacao").agg(
        bool_and("passou").alias("passou")
    )
    total, passed = count("*"), count_if("passou")
    failed_names = collect_list(when(~col("passou"), col("verificacao")))
    return checks_df.groupBy(*group_cols).agg(
        total.alias("checks_total"),
        passed.alias("checks_ok"),
        (total - passed).alias("checks_falhos"),
        coalesce(percent(passed, total), lit(0.0)).alias("taxa_sucesso"),
        array_join(sort_array(failed_names), ",").alias("falhas"),
    )


def build_range_report(df: DataFrame, bounds: Sequence[Bounds]) -> DataFrame:
    """Count the evaluated, below-range and above-range values for each rule in a single scan."""
    numeric_df = df.select(
        [as_number(df, rule.column).alias(f"n{i}") for i, rule in enumerate(bounds)]
    )
    results = [
        struct(
            lit(rule.column).alias("coluna"),
            count(name).alias("avaliados"),
            count_if(rule.too_low(col(name))).alias("abaixo"),
            count_if(rule.too_high(col(name))).alias("acima"),
        )
        for name, rule in zip(numeric_df.columns, bounds, strict=True)
    ]
    violations = col("abaixo") + col("acima")
    report_df = numeric_df.agg(array(results).alias("results")).select(
        inline("results")
    )
    return report_df.withColumns({"violacoes": violations, "passou": violations == 0})


def _build_check_result(
    check: Check,
    column: str,
    violations: Column,
    share: Column | None = None,
    bounds: Bounds = Bounds(WHOLE_TABLE),
    examples: Column | None = None,
) -> Column:
    return struct(
        lit(check.name).alias("verificacao"),
        lit(check.table).alias("tabela"),
        lit(column).alias("coluna"),
        violations.alias("violacoes"),
        lit(share).cast("double").alias("percentual"),
        lit(bounds.minimum).cast("double").alias("minimo"),
        lit(bounds.maximum).cast("double").alias("maximo"),
        lit(examples).cast("array<string>").alias("exemplos"),
    )


def _aggregate_check_results(df: DataFrame, results: Sequence[Column]) -> DataFrame:
    return df.agg(array(*results).alias("findings")).select(inline("findings"))


def _run_row_checks(
    df: DataFrame, checks: Sequence[Completeness | Consistency]
) -> DataFrame:
    results = []
    for check in checks:
        if isinstance(check, Completeness):
            for name in check.columns:
                missing_count = count_if(is_missing(df, name))
                missing_pct = round_hundredths(percent(missing_count, count("*")))
                results.append(
                    _build_check_result(check, name, missing_count, share=missing_pct)
                )
        else:
            for rule in check.bounds:
                out_of_range_count = count_if(rule.excludes(as_number(df, rule.column)))
                results.append(
                    _build_check_result(
                        check, rule.column, out_of_range_count, bounds=rule
                    )
                )
    return _aggregate_check_results(df, results)


def _run_uniqueness_check(df: DataFrame, check: Uniqueness) -> DataFrame:
    keys_df = df.groupBy(*map(named, check.key)).agg((count("*") - 1).alias("_surplus"))
    return _aggregate_check_results(
        keys_df,
        [_build_check_result(check, WHOLE_TABLE, coalesce(F.sum("_surplus"), lit(0)))],
    )


def _run_integrity_check(
    child_df: DataFrame, parent_df: DataFrame, check: Integrity
) -> DataFrame:
    orphans_df = find_orphan_keys(
        child_df, check.column, parent_df, check.parent_column
    )
    examples_df = orphans_df.orderBy(asc_nulls_last("chave")).limit(check.examples)
    combined_df = union_all(
        [orphans_df, examples_df.select(struct("chave").alias("example"))]
    )
    examples = sort_array(collect_list("example"))["chave"]
    orphan_count = count_if(col("example").isNull())
    return _aggregate_check_results(
        combined_df,
        [_build_check_result(check, WHOLE_TABLE, orphan_count, examples=examples)],
    )
