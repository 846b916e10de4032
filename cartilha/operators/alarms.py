"""Threshold alarms over metric data points (`ambiente`, `nome`, `valor`, `ts`).

Data points are aggregated to one row per period before any sorting, so a namespace's window
partition is bounded by the number of elapsed periods, regardless of its data volume.
"""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    lead,
    least,
    lit,
    sequence,
    when,
    window,
)

from cartilha.functions.times import HOUR, period_number, period_start
from cartilha.runtime import choose_num_partitions

ALARM, OK = "ALARM", "OK"

_STATISTICS = {"sum": F.sum, "min": F.min, "max": F.max, "mean": avg, "count": count}
_COMPARISONS = {
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
}

# Fill gaps in blocks so that an outlier timestamp cannot create an oversized array or task.
_FILL_BLOCK = 10_000


@dataclass(frozen=True)
class AlarmRule:
    """A rule that fires when a metric's statistic over one UTC period breaches a threshold."""

    name: str
    metric: str
    statistic: str
    comparison: str
    threshold: float
    period_seconds: int = HOUR
    silence_breaches: bool = False

    def __post_init__(self):
        if self.statistic not in _STATISTICS:
            raise ValueError(f"The statistic must be one of {sorted(_STATISTICS)}")
        if self.comparison not in _COMPARISONS:
            raise ValueError(f"The comparison must be one of {sorted(_COMPARISONS)}")
        if self.period_seconds <= 0:
            raise ValueError("The period must be positive")

    def measure(self, value: Column) -> Column:
        """Return the aggregate expression for the rule's statistic."""
        return _STATISTICS[self.statistic](value).cast("double")

    def is_breached_by(self, value: Column) -> Column:
        return _COMPARISONS[self.comparison](value, self.threshold)

    def state(self, statistic: Column) -> Column:
        """Return `ALARM` or `OK` for a period's statistic. A null (no data) follows `silence_breaches`."""
        is_breached = coalesce(
            self.is_breached_by(statistic), lit(self.silence_breaches)
        )
        return when(is_breached, ALARM).otherwise(OK)


def build_alarm_timeline(
    metrics_df: DataFrame,
    rule: AlarmRule,
    group_cols: Sequence[str] = ("ambiente",),
    culprits: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Evaluate the rule for every period from a series' first to last data point, across all metrics.

    Returns `hora` (the period start), `pontos`, `valor` and `estado`. Each entry in `culprits`
    adds a distinct count of its expression over the data points that individually breach the rule.
    """
    culprits = culprits or {}
    value = when(col("nome") == rule.metric, col("valor"))
    breach_counts = [
        count_distinct(when(rule.is_breached_by(value), column)).alias(name)
        for name, column in culprits.items()
    ]
    period = period_number(col("ts"), rule.period_seconds).alias("_period")
    period_stats_df = metrics_df.groupBy(*group_cols, period).agg(
        count(value).alias("pontos"), rule.measure(value).alias("valor"), *breach_counts
    )

    next_period = lead("_period").over(
        Window.partitionBy(*group_cols).orderBy("_period")
    )
    block_end = least(col("_block") + (_FILL_BLOCK - 1), "_until")
    filled_df = (
        period_stats_df.withColumn("_until", coalesce(next_period - 1, "_period"))
        .withColumn("_block", explode(sequence("_period", "_until", lit(_FILL_BLOCK))))
        .repartition(choose_num_partitions(metrics_df), *group_cols, "_block")
        .withColumn("_each", explode(sequence("_block", block_end)))
    )

    def fill_gaps(name: str, default: int | None) -> Column:
        return when(col("_each") == col("_period"), col(name)).otherwise(default)

    return filled_df.select(
        *group_cols,
        period_start(col("_each"), rule.period_seconds).alias("hora"),
        fill_gaps("pontos", 0).alias("pontos"),
        fill_gaps("valor", None).alias("valor"),
        rule.state(fill_gaps("valor", None)).alias("estado"),
        *(fill_gaps(name, 0).alias(name) for name in culprits),
    )


def evaluate_alarm_rules(
    metrics_df: DataFrame, rules: Sequence[AlarmRule]
) -> DataFrame:
    """Evaluate each rule for every period with data for its metric, in batch or streaming mode.

    The rules must share one period so that they can be evaluated in a single aggregation.
    """
    periods = {rule.period_seconds for rule in rules}
    if len(periods) != 1:
        raise ValueError("Rules that are evaluated together must share one period")

    def select_by_rule(columns: Sequence[Column]) -> Column:
        pairs = zip(rules, columns, strict=True)
        return coalesce(
            *(when(col("alarme") == rule.name, column) for rule, column in pairs)
        )

    matching_rules = array(
        [when(col("nome") == rule.metric, rule.name) for rule in rules]
    )
    monitored_df = metrics_df.filter(col("nome").isin([rule.metric for rule in rules]))
    period_stats_df = (
        monitored_df.withColumn("alarme", explode(matching_rules))
        .filter(col("alarme").isNotNull())
        .groupBy("ambiente", "alarme", window("ts", f"{periods.pop()} seconds"))
        .agg(
            count("*").alias("pontos"),
            select_by_rule([rule.measure(col("valor")) for rule in rules]).alias(
                "valor"
            ),
        )
    )
    return period_stats_df.select(
        "ambiente",
        "alarme",
        col("window.start").alias("hora"),
        "pontos",
        "valor",
        select_by_rule([rule.state(col("valor")) for rule in rules]).alias("estado"),
    )


def merge_alarm_periods(states_df: DataFrame, period_seconds: int = HOUR) -> DataFrame:
    """Merge consecutive alarm periods from `evaluate_alarm_rules` into incidents."""
    alarms_df = states_df.filter(col("estado") == ALARM)
    alarms_df = alarms_df.withColumn(
        "_period", period_number(col("hora"), period_seconds)
    )
    # Gaps and islands: period minus row number is constant across consecutive periods.
    row_number = F.row_number().over(
        Window.partitionBy("ambiente", "alarme").orderBy("_period")
    )
    return (
        alarms_df.withColumn("_run", col("_period") - row_number)
        .groupBy("ambiente", "alarme", "_run")
        .agg(
            F.min("hora").alias("inicio"),
            period_start(F.max("_period") + 1, period_seconds).alias("fim"),
            count("*").alias("horas"),
            F.sum("pontos").alias("pontos"),
        )
        .drop("_run")
    )
