"""Batch orchestration: end-to-end runs for one delivery and backfills across many."""

import logging
from collections.abc import Container, Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cartilha.literacy import MUNICIPALITIES, Level
from cartilha.plans.bronze import load_archive, run_bronze
from cartilha.plans.gold import (
    DATASETS,
    Dataset,
    build_gold_overview,
    municipal_statistics,
    run_gold,
)
from cartilha.plans.silver import run_silver
from cartilha.runtime import run_concurrently, new_scratch_path, create_local_dataframe
from cartilha.sources.deliveries import (
    Deliveries,
    Delivery,
    discover_delivery,
    inbox_partition_path,
)
from cartilha.sources.lake import Lake, scratch_lake

log = logging.getLogger(__name__)

# The municipal summary at full precision, so that small revisions between dates stay visible.
MUNICIPAL_HISTORY = Dataset("historico_municipal", MUNICIPALITIES, municipal_statistics)

_OVERVIEW_SCHEMA = "conjunto string, geracao_date date, chave string, ano long, valor double, rotulo string"
_HISTORY_SCHEMA = (
    "geracao_date date, cod_uf string, total_municipios long, taxa_media double, "
    "taxa_minima double, taxa_maxima double, municipios_criticos long, municipios_meta_atingida long"
)


@dataclass(frozen=True)
class BackfillResult:
    """Backfill dates by outcome: built, already up to date, or skipped due to a missing file."""

    built: list[date]
    complete: list[date]
    skipped: list[date]


def run_batch(
    lake: Lake,
    input_dir: str,
    run_date: date,
    datasets: Sequence[Dataset] = DATASETS,
    file_names: Mapping[str, str] | None = None,
    resume: bool = False,
) -> None:
    """Process a directory's files through bronze, silver and gold, each layer reading the previous one.

    A run can be safely interrupted and restarted. With `resume`, completed snapshots are reused;
    otherwise they are overwritten. Raises FileNotFoundError if a required file is missing.
    """
    delivery = discover_delivery(lake.spark, input_dir, file_names)
    if missing_tables := _find_missing_tables(delivery, datasets):
        raise FileNotFoundError(
            f"{input_dir} has no file for {', '.join(missing_tables)}"
        )
    _run_layers(lake, delivery, run_date, datasets, resume)


def run_backfill(
    lake: Lake,
    deliveries: Deliveries,
    first: date = date.min,
    last: date = date.max,
    datasets: Sequence[Dataset] = (MUNICIPAL_HISTORY,),
) -> BackfillResult:
    """Build missing gold datasets for every delivery from `first` to `last`, inclusive.

    A date is rebuilt if its source files have changed since it was last built.
    """
    result = BackfillResult(built=[], complete=[], skipped=[])
    for day in sorted(day for day in deliveries if first <= day <= last):
        if all(
            _is_up_to_date(lake, deliveries[day], day, dataset) for dataset in datasets
        ):
            result.complete.append(day)
        elif missing_tables := _find_missing_tables(deliveries[day], datasets):
            log.warning(
                "%s: skipped, because it has no file for %s",
                day,
                ", ".join(missing_tables),
            )
            result.skipped.append(day)
        else:
            result.built.append(day)

    def process_delivery(day: date) -> None:
        _run_layers(lake, deliveries[day], day, datasets, resume=True)

    run_concurrently(lake.spark, process_delivery, result.built)
    return result


def batch_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the latest complete delivery from CSV to gold and return all gold rows."""
    archive = load_archive(spark, data_dir)
    tables_by_date = archive.tables_by_date()
    complete_dates = [
        day
        for day, tables in tables_by_date.items()
        if not _find_missing_tables(tables, DATASETS)
    ]
    if not complete_dates:
        return create_local_dataframe(spark, [], _OVERVIEW_SCHEMA)
    lake = scratch_lake(spark)
    inbox = new_scratch_path(spark, "inbox")
    run_date = max(complete_dates)
    archive.restore(inbox, days=[run_date])
    run_batch(lake, inbox_partition_path(inbox, run_date), run_date)
    return build_gold_overview(lake, run_date)


def backfill_municipal_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the municipal summary for each archived delivery and return its history."""
    lake = scratch_lake(spark)
    empty_df = create_local_dataframe(spark, [], _HISTORY_SCHEMA)
    if not run_backfill(
        lake, load_archive(spark, data_dir).deliveries(MUNICIPALITIES.tables)
    ).built:
        return empty_df
    return lake.gold.history(MUNICIPAL_HISTORY.name).select(empty_df.columns)


def _run_layers(
    lake: Lake, delivery: Delivery, day: date, datasets: Sequence[Dataset], resume: bool
) -> None:
    run_bronze(lake, delivery, day, _get_required_tables(datasets), resume)
    # MUNICIPAL_HISTORY means are unrounded, so their last digits depend on the silver row order.
    run_silver(
        lake,
        day,
        day,
        _get_required_levels(datasets),
        resume,
        distinct_first=MUNICIPAL_HISTORY in datasets,
    )
    run_gold(lake, day, day, datasets, resume)


def _is_up_to_date(lake: Lake, delivery: Delivery, day: date, dataset: Dataset) -> bool:
    """Return whether each layer of a dataset was built from the current version of its upstream input."""
    level = dataset.level
    return (
        lake.gold.manifest(dataset.name, day) is not None
        and all(
            lake.bronze.is_built_from(table, day, delivery[table].origin)
            for table in level.tables
            if table in delivery
        )
        and lake.silver.is_built_from(
            level.results, day, lake.bronze.lineage(level.tables, day)
        )
        and lake.gold.is_built_from(
            dataset.name, day, lake.silver.lineage((level.results,), day)
        )
    )


def _get_required_levels(datasets: Sequence[Dataset]) -> list[Level]:
    return list(dict.fromkeys(dataset.level for dataset in datasets))


def _get_required_tables(datasets: Sequence[Dataset]) -> list[str]:
    return [table for level in _get_required_levels(datasets) for table in level.tables]


def _find_missing_tables(
    delivered_tables: Container[str], datasets: Sequence[Dataset]
) -> list[str]:
    return [
        table
        for table in _get_required_tables(datasets)
        if table not in delivered_tables
    ]
