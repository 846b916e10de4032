"""Builders for small test inputs. All values, ids and messages are synthetic."""

import gzip
import json
from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from cartilha.runtime import create_local_dataframe
from cartilha.sources.tables import SCHEMAS

DAY = date(2026, 8, 11)
NOON = datetime(2026, 8, 11, 12, tzinfo=UTC)
ABSENT = object()

DELIVERY_CSVS = {
    "uf": "ano,sigla_uf,rede,taxa_alfabetizacao,media_portugues\n2023,AA,5,50,750\n2024,AA,5,60,760\n",
    "meta_uf": "ano,sigla_uf,rede,meta_alfabetizacao_2030,percentual_participacao\n2024,AA,Total,80,90\n",
    "municipio": (
        "ano,id_municipio,rede,taxa_alfabetizacao,media_portugues\n"
        "2024,1100001,5,30,700\n2024,1100001,5,30.0,700\n2024,1100002,5,90,800\n2024,,5,45,NA\n"
    ),
    "meta_municipio": "ano,id_municipio,rede,meta_alfabetizacao_2030\n2024,1100002,5,80\n",
}


def table(spark: SparkSession, name: str, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame with the fixed schema of the named input table."""
    return create_local_dataframe(spark, rows, SCHEMAS[name])


def results(
    spark: SparkSession, rows: Iterable[tuple], location_ddl: str = "id_municipio long"
) -> DataFrame:
    """Build raw results from (year, location, network, rate string) tuples."""
    schema = f"ano long, {location_ddl}, rede long, taxa_alfabetizacao string, media_portugues string"
    return create_local_dataframe(spark, [(*row, "750") for row in rows], schema)


def targets(
    spark: SparkSession, rows: Iterable[tuple], location_ddl: str = "id_municipio long"
) -> DataFrame:
    """Build raw targets from (year, location, network, 2030 target string) tuples."""
    schema = f"ano long, {location_ddl}, rede string, meta_alfabetizacao_2030 string, percentual_participacao string"
    return create_local_dataframe(spark, [(*row, "90") for row in rows], schema)


def make_rates_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_local_dataframe(
        spark, rows, "id_municipio long, ano long, taxa double"
    )


def write_csv(path: Path, text: str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(gzip.compress(text.encode()))
    return str(path)


def write_delivery(directory: Path, **overrides: str | None) -> str:
    """Write the four `DELIVERY_CSVS` files with any overrides, skipping tables set to None."""
    for name, text in (DELIVERY_CSVS | overrides).items():
        if text is not None:
            write_csv(directory / f"{name}.csv.gz", text)
    return str(directory)


def make_event_body(
    evento_id: object = "e1",
    timestamp: object = "2026-08-11T10:00:00",
    **payload: object,
) -> str:
    """Build an event's JSON body from valid defaults and overrides, omitting fields set to `ABSENT`."""
    defaults = {
        "ano": 2024,
        "sigla_uf": "AA",
        "rede": "Municipal",
        "taxa_alfabetizacao": 50.0,
    }
    fields = defaults | {"total_alunos_avaliados": 100} | payload
    data = {name: value for name, value in fields.items() if value is not ABSENT}
    envelope = {"evento_id": evento_id, "timestamp": timestamp, "dados": data}
    return json.dumps(
        {name: value for name, value in envelope.items() if value is not ABSENT}
    )


def make_messages_df(
    spark: SparkSession, bodies: dict[int, str], state: str | None = "AA"
) -> DataFrame:
    """Build messages from a `seq`-to-body mapping, arriving `seq` minutes after noon in batches of five."""
    rows = [
        (seq, seq // 5, NOON + timedelta(minutes=seq), body, None, state)
        for seq, body in bodies.items()
    ]
    return table(spark, "mensagens", rows)
