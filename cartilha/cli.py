"""Command-line interface with one subcommand per job."""

import inspect
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit

from cartilha.literacy import BASE_YEAR, REPORT_YEAR, STATES
from cartilha.operators.alarms import evaluate_alarm_rules, merge_alarm_periods
from cartilha.operators.checks import summarise_checks
from cartilha.operators.joins import union_all
from cartilha.plans.alarms import STANDARD_ALARMS
from cartilha.plans.batch import run_backfill, run_batch
from cartilha.plans.bronze import build_ingestion_report
from cartilha.plans.gold import run_gold, build_standard_datasets
from cartilha.plans.metrics import open_metric_store
from cartilha.plans.monitored import RunMonitor, run_monitored
from cartilha.plans.silver import run_silver
from cartilha.reports import REPORTS
from cartilha.session import cluster_session, local_session
from cartilha.sources.append_log import BATCH_BYTES
from cartilha.sources.deliveries import discover_delivery, list_inbox_deliveries
from cartilha.sources.lake import Lake
from cartilha.streaming.consumers import drain, running
from cartilha.streaming.landing import open_event_store, open_quarantine
from cartilha.streaming.live_results import LiveRanking
from cartilha.streaming.publishing import open_message_queue, publish_results
from cartilha.streaming.runs import LandingPipeline

_PREVIEW_ROWS = 30


def ingest(spark: SparkSession, args: Namespace) -> int:
    """Load one delivery of CSV files into bronze. Exits with 1 if a file is missing."""
    delivery = discover_delivery(spark, args.input, dict(args.file))
    outcomes = RunMonitor(Lake(spark, args.lake)).ingest(
        delivery, args.date, infer=args.infer_types
    )
    _write_or_show(build_ingestion_report(spark, outcomes).drop("nomes_colunas"))
    return 0 if all(outcome.succeeded for outcome in outcomes) else 1


def silver(spark: SparkSession, args: Namespace) -> None:
    """Clean the bronze snapshots for a date and join the targets to the results."""
    run_silver(Lake(spark, args.lake), args.source_date or args.date, args.date)


def gold(spark: SparkSession, args: Namespace) -> None:
    """Build the ranking, evolution and municipal summary datasets from the silver snapshots for a date."""
    datasets = build_standard_datasets(*args.years)
    run_gold(Lake(spark, args.lake), args.source_date or args.date, args.date, datasets)


def run(spark: SparkSession, args: Namespace) -> None:
    """Process one delivery through bronze, silver and gold."""
    lake = Lake(spark, args.lake)
    files = dict(args.file)
    RunMonitor(lake).ingest(
        discover_delivery(spark, args.input, files),
        args.date,
        args.resume,
        args.infer_types,
    )
    run_batch(
        lake,
        args.input,
        args.date,
        build_standard_datasets(*args.years),
        files,
        resume=True,
    )


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill the municipal summary for past deliveries that do not have one yet."""
    deliveries = list_inbox_deliveries(spark, args.inbox)
    outcome = run_backfill(Lake(spark, args.lake), deliveries, args.first, args.last)
    for status, dates in vars(outcome).items():
        print(f"{status}: {', '.join(map(str, dates)) or 'none'}")


def quality(spark: SparkSession, args: Namespace) -> int:
    """Run the quality checks and store their report. With --strict, a failed check exits with 1."""
    check_results = RunMonitor(Lake(spark, args.lake)).check(
        args.source_date or args.date, args.date
    )
    _write_or_show(
        check_results.drop("tabela", "executado_em").orderBy("verificacao", "coluna")
    )
    summary = summarise_checks(check_results).first()
    print(f"{summary.checks_ok} of {summary.checks_total} checks passed")
    return 1 if args.strict and summary.checks_falhos else 0


def monitor(spark: SparkSession, args: Namespace) -> None:
    """Ingest, clean and validate deliveries, publish their metrics and evaluate both alarms."""
    deliveries = list_inbox_deliveries(spark, args.inbox)
    selected = {
        day: files
        for day, files in deliveries.items()
        if args.first <= day <= args.last
    }
    _write_or_show(
        run_monitored(Lake(spark, args.lake), selected).orderBy(
            "data_entrega", ascending=False
        ),
        args.output,
    )


def catalogue(spark: SparkSession, args: Namespace) -> None:
    """List the stored snapshots in every layer, latest first, with their size and lineage."""
    lake = Lake(spark, args.lake)
    layers = {
        "bronze": lake.bronze,
        "silver": lake.silver,
        "gold": lake.gold,
        "quality": lake.quality,
    }
    snapshots = union_all(
        layer.catalogue()
        .withColumnRenamed(layer.date_column, "data")
        .select(lit(name).alias("camada"), "*")
        for name, layer in layers.items()
    )
    _write_or_show(snapshots.orderBy(desc("data"), "camada", "tabela"), args.output)


def alarms(spark: SparkSession, args: Namespace) -> None:
    """List the alarm incidents detected in the lake's metrics, latest first."""
    metrics = open_metric_store(spark, Lake(spark, args.lake).metrics_path).read()
    _write_or_show(
        merge_alarm_periods(evaluate_alarm_rules(metrics, STANDARD_ALARMS)).orderBy(
            "inicio", ascending=False
        ),
        args.output,
    )


def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish a Parquet table of new results to the queue as events."""
    publish_results(
        spark.read.parquet(args.results),
        open_message_queue(spark, args.queue),
        args.label,
    )


def land(spark: SparkSession, args: Namespace) -> None:
    """Ingest pending events from the queue, publish this run's counts, and list the runs."""
    pipeline = LandingPipeline(
        Lake(spark, args.lake), open_message_queue(spark, args.queue)
    )
    pipeline.run(args.date, args.batch_bytes)
    _write_or_show(pipeline.log().orderBy("execucao", ascending=False), args.output)


def live(spark: SparkSession, args: Namespace) -> None:
    """Update the live state ranking from the queue. With --every, keep running at that interval."""
    lake = Lake(spark, args.lake)
    targets = lake.bronze.read_as_of(STATES.targets, args.date)
    ranking = LiveRanking(spark, f"{lake.streams_path}/ranking", targets)
    stream = open_message_queue(spark, args.queue).stream(args.batch_bytes)
    if args.every:
        with running([ranking], stream, processingTime=f"{args.every} seconds") as (
            query,
        ):
            query.awaitTermination()
    else:
        drain([ranking], stream)
    _write_or_show(ranking.read().orderBy(desc("ano"), "ranking"), args.output)


def repair(spark: SparkSession, args: Namespace) -> None:
    """Recover quarantined events that are missing only their state, and count the remaining rejects."""
    lake = Lake(spark, args.lake)
    event_store = open_event_store(lake)
    quarantine = open_quarantine(lake)
    event_store.repair(quarantine)
    _write_or_show(quarantine.unrepaired(event_store).groupBy("motivo").count())


def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact landed events into the Parquet table of current events."""
    open_event_store(Lake(spark, args.lake)).compact()


def report(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in report on a directory of Parquet tables, and show or write the result."""
    _write_or_show(REPORTS[args.name](spark, args.data), args.output)


_OPTIONS = {
    "name": {
        "choices": REPORTS,
        "metavar": "NAME",
        "help": "a report, as listed by `reports`",
    },
    "--lake": {"required": True, "help": "root folder or URI of the lake"},
    "--input": {"required": True, "help": "folder with the CSV files of one delivery"},
    "--inbox": {
        "required": True,
        "help": "folder with one data_entrega=<date> folder per delivery",
    },
    "--queue": {"required": True, "help": "folder of the message queue"},
    "--results": {"required": True, "help": "Parquet table laid out like avaliacoes"},
    "--data": {
        "required": True,
        "help": "folder with one <table>.parquet per input table",
    },
    "--output": {"help": "new folder in which to store the whole result as Parquet"},
    "--batch-bytes": {
        "type": int,
        "default": BATCH_BYTES,
        "help": "most bytes of the queue in one micro-batch",
    },
    "--infer-types": {
        "action": "store_true",
        "help": "store each column in the narrowest type that holds it",
    },
    "--date": {
        "type": date.fromisoformat,
        "help": "date to write under (default: today in UTC)",
    },
    "--source-date": {
        "type": date.fromisoformat,
        "help": "date of the inputs (default: --date)",
    },
    "--first": {
        "type": date.fromisoformat,
        "default": date.min,
        "help": "first delivery date",
    },
    "--last": {
        "type": date.fromisoformat,
        "default": date.max,
        "help": "last delivery date",
    },
    "--file": {
        "nargs": 2,
        "action": "append",
        "default": [],
        "metavar": ("TABLE", "NAME"),
        "help": "a table's file, if it is not called <table>.csv.gz",
    },
    "--years": {
        "nargs": 2,
        "type": int,
        "default": (BASE_YEAR, REPORT_YEAR),
        "metavar": ("EARLIER", "LATER"),
        "help": "the years that gold compares (default: %(default)s)",
    },
    "--label": {"help": "name of this publication; repeating it sends nothing"},
    "--every": {
        "type": int,
        "metavar": "SECONDS",
        "help": "keep running, with a batch this often",
    },
    "--resume": {
        "action": "store_true",
        "help": "keep what an interrupted run has completed",
    },
    "--strict": {"action": "store_true", "help": "exit with 1 if a check fails"},
}

_COMMANDS = {
    ingest: ("--lake", "--input", "--date", "--file", "--infer-types"),
    silver: ("--lake", "--date", "--source-date"),
    gold: ("--lake", "--date", "--source-date", "--years"),
    run: (
        "--lake",
        "--input",
        "--date",
        "--file",
        "--years",
        "--resume",
        "--infer-types",
    ),
    backfill: ("--lake", "--inbox", "--first", "--last"),
    quality: ("--lake", "--date", "--source-date", "--strict"),
    monitor: ("--lake", "--inbox", "--first", "--last", "--output"),
    catalogue: ("--lake", "--output"),
    alarms: ("--lake", "--output"),
    publish: ("--results", "--queue", "--label"),
    land: ("--lake", "--queue", "--batch-bytes", "--output"),
    live: ("--lake", "--queue", "--date", "--every", "--batch-bytes", "--output"),
    repair: ("--lake",),
    compact: ("--lake",),
    report: ("name", "--data", "--output"),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code, creating a session if `spark` is not provided."""
    args = _build_parser().parse_args(argv)
    if args.command is None:
        for name, report_func in REPORTS.items():
            print(f"{name}: {_get_docstring_summary(report_func)}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cartilha").setLevel(logging.INFO)
    spark = spark or (local_session(args.local) if args.local else cluster_session())
    try:
        return args.command(spark, args) or 0
    except FileNotFoundError as exc:
        print(exc, file=sys.stderr)
        return 1


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="cartilha", description="Child-literacy data jobs on Spark."
    )
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, options in _COMMANDS.items():
        subparser = subparsers.add_parser(
            command.__name__,
            help=_get_docstring_summary(command),
            description=_get_docstring_summary(command),
        )
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
        subparser.set_defaults(command=command, date=datetime.now(UTC).date())
    subparsers.add_parser("reports", help="List the ready-made reports.").set_defaults(
        command=None
    )
    return parser


def _get_docstring_summary(func: object) -> str:
    return inspect.getdoc(func).splitlines()[0]


def _write_or_show(df: DataFrame, output_path: str | None = None) -> None:
    """Write `df` as Parquet to `output_path`, or print a preview if no path is given."""
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(_PREVIEW_ROWS, truncate=80)
