"""Alarms whose periods are finalized by a per-namespace watermark.

Spark's built-in watermark is global and advances only between micro-batches, so clock skew in one
namespace would close periods for all of them, and lateness would depend on batch boundaries.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    timestamp_seconds,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from cartilha.functions.times import HOUR, period_number, period_start
from cartilha.operators.alarms import ALARM, OK, AlarmRule
from cartilha.operators.joins import union_all
from cartilha.operators.ordering import with_running_max
from cartilha.plans.alarms import STANDARD_ALARMS
from cartilha.runtime import materialize, new_scratch_path, create_local_dataframe
from cartilha.sources.tables import SCHEMAS
from cartilha.sources.versioned import MergedTable, VersionedTable
from cartilha.streaming.consumers import Consumer, replay_table

_POINTS_TABLE = "metricas_recebidas"
_PERIOD_KEY = ("ambiente", "alarme", "hora")

# Mergeable partial aggregates from which any rule's statistic can be derived.
_TOTALS_SCHEMA = "ambiente string, alarme string, hora timestamp, pontos long, soma double, minimo double, maximo double"


class WatermarkedAlarms(Consumer):
    """Tracks alarm states per namespace and period, from data points that arrive in `seq` order.

    A period closes once its namespace sends a point timestamped at least `delay_seconds` after the
    period's end. Closed periods are immutable; points that arrive for them are stored as late data.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rules: Sequence[AlarmRule] = STANDARD_ALARMS,
        delay_seconds: int = HOUR,
    ):
        super().__init__(spark, folder)
        self._rules, self._delay = rules, delay_seconds
        self._closed = MergedTable(
            spark,
            f"{folder}/closed",
            f"{_TOTALS_SCHEMA}, valor double, estado string",
            _identity,
        )
        self._late = MergedTable(
            spark,
            f"{folder}/late",
            f"{SCHEMAS[_POINTS_TABLE]}, alarme string, hora timestamp",
            _identity,
        )
        # Open periods, plus one row per namespace with a null period that holds its max event time (`clock`).
        self._open = VersionedTable(spark, f"{folder}/open")

    def sink(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self._add)

    def read(self) -> DataFrame:
        """Return every period with data, flagging alarms missed because of late points (`alarme_perdido`)."""
        open_periods = (
            self._read_open().dropna(subset="alarme").withColumn("fechada", lit(False))
        )
        late_totals = _points_to_totals(self.late_points()).withColumn(
            "atrasados", lit(1)
        )
        periods = _merge_totals(
            union_all([self.closed_periods(), self._judged(open_periods), late_totals]),
            count("atrasados").alias("atrasados"),
            F.max("valor").alias("valor"),
            coalesce(F.max("estado"), lit(OK)).alias("estado"),
            coalesce(F.min("fechada"), lit(True)).alias("fechada"),
        )
        is_missed = (col("estado") == OK) & (
            self._by_rule(lambda rule: rule.state(_statistic_expr(rule))) == ALARM
        )
        on_time_count = (col("pontos") - col("atrasados")).alias("pontos")
        return periods.select(
            *_PERIOD_KEY,
            on_time_count,
            "atrasados",
            "valor",
            "estado",
            "fechada",
            is_missed.alias("alarme_perdido"),
        )

    def closed_periods(self) -> DataFrame:
        return self._closed.read()

    def late_points(self) -> DataFrame:
        return self._late.read()

    def _add(self, points: DataFrame, batch_id: int) -> None:
        if (manifest := self._open.manifest()) and manifest.notes["batch"] >= batch_id:
            return
        previous_state = self._read_open()
        # The clock carried over from earlier batches has a null `seq`, so it sorts before the namespace's points.
        clocks = previous_state.filter(col("alarme").isNull()).select(
            "ambiente", col("clock").alias("ts")
        )
        with_clock = with_running_max(
            union_all([points, clocks]), ["ambiente"], "seq", "ts", "clock"
        )
        rule_names = array(
            [when(col("nome") == rule.metric, rule.name) for rule in self._rules]
        )
        start = self._by_rule(
            lambda rule: period_start(
                period_number(col("ts"), rule.period_seconds), rule.period_seconds
            )
        )
        matched = with_clock.withColumn(
            "alarme", explode(array_compact(rule_names))
        ).withColumn("hora", start)

        end = unix_seconds("hora") + self._by_rule(
            lambda rule: lit(rule.period_seconds)
        )
        is_closed = coalesce(
            col("clock") >= timestamp_seconds(end + self._delay), lit(False)
        )
        combined = union_all(
            [
                previous_state,
                _points_to_totals(matched.filter(~is_closed)),
                with_clock.select("ambiente", "clock"),
            ]
        )
        max_clock = F.max("clock").over(Window.partitionBy("ambiente"))
        periods = materialize(
            _merge_totals(combined, F.max("clock").alias("clock")).withColumn(
                "clock", max_clock
            )
        )

        # Write the open periods last: until they are updated, a retry recomputes the same rows.
        self._late.add(matched.filter(is_closed).drop("clock"), batch_id)
        self._closed.add(
            self._judged(periods.filter(is_closed)).drop("clock"), batch_id
        )
        self._open.replace(periods.filter(~is_closed), batch=batch_id)

    def _read_open(self) -> DataFrame:
        if self._open.manifest():
            return self._open.read()
        return create_local_dataframe(
            self.spark, [], f"{_TOTALS_SCHEMA}, clock timestamp"
        )

    def _judged(self, totals: DataFrame) -> DataFrame:
        with_statistic = totals.withColumn("valor", self._by_rule(_statistic_expr))
        return with_statistic.withColumn(
            "estado", self._by_rule(lambda rule: rule.state(col("valor")))
        )

    def _by_rule(self, build_expr: Callable[[AlarmRule], Column]) -> Column:
        return coalesce(
            *(
                when(col("alarme") == rule.name, build_expr(rule))
                for rule in self._rules
            )
        )


def stream_closed_alarms(
    spark: SparkSession, data_dir: str, delay_seconds: int = HOUR
) -> DataFrame:
    """Replay data points in arrival order, finalize expired periods, and flag alarms missed due to late data."""
    alarms = WatermarkedAlarms(
        spark, new_scratch_path(spark, "closed-alarms"), delay_seconds=delay_seconds
    )
    replay_table(data_dir, _POINTS_TABLE, "seq", alarms)
    return alarms.read()


def _points_to_totals(points: DataFrame) -> DataFrame:
    value_columns = (col("valor").alias(name) for name in ("soma", "minimo", "maximo"))
    return points.select(*_PERIOD_KEY, lit(1).alias("pontos"), *value_columns)


def _merge_totals(totals: DataFrame, *extra_aggs: Column) -> DataFrame:
    agg_fns = {"pontos": F.sum, "soma": F.sum, "minimo": F.min, "maximo": F.max}
    return totals.groupBy(*_PERIOD_KEY).agg(
        *(fn(name).alias(name) for name, fn in agg_fns.items()), *extra_aggs
    )


def _statistic_expr(rule: AlarmRule) -> Column:
    expressions = {
        "sum": "soma",
        "min": "minimo",
        "max": "maximo",
        "mean": "soma / pontos",
        "count": "double(pontos)",
    }
    return expr(expressions[rule.statistic])


def _identity(rows: DataFrame) -> DataFrame:
    return rows
