"""Helpers that write empty or deliberately corrupted copies of a data directory for the tests."""

import math
import random
from datetime import date, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from cartilha.literacy import BRONZE_TABLES
from cartilha.sources.tables import SCHEMAS, table_path
from tests.builders import NOON, make_event_body

# Non-nullable columns per table. If the table has a unique ID, it is listed first.
_REQUIRED_COLUMNS = {
    **dict.fromkeys(BRONZE_TABLES, ("ano",)),
    "entregas_csv": ("id_linha", "tabela", "data_entrega", "cabecalho", "linha"),
    "mensagens": ("seq", "lote_id", "recebido_em", "body"),
    "avaliacoes": ("id_avaliacao", "criado_em"),
    "execucoes": ("id_execucao", "ambiente", "etapa", "fim"),
    "metricas": ("ambiente", "nome", "valor", "unidade", "ts"),
    "metricas_recebidas": (
        "seq",
        "recebido_em",
        "ambiente",
        "nome",
        "valor",
        "unidade",
        "ts",
    ),
    "intervencoes": ("id_intervencao", "ano"),
    "aluno": ("id_aluno", "ano"),
    "municipio_perfil": ("id_municipio", "nome"),
}
_TABLES_WITHOUT_ID = (*BRONZE_TABLES, "metricas")

_EDGE_CASE_STRINGS = [
    "0",
    "-0",
    "100",
    "1e2",
    "40",
    ".5",
    "1e999",
    "Infinity",
    "",
    "5\n",
]
_EDGE_CASE_VALUES = {
    "id_municipio": [7, -5, 0, 2**62],
    "ano": [2026, 2030, 1999],
    "sigla_uf": ["", "a b/c", "Ç"],
    "ts": [NOON, NOON - timedelta(days=400)],
    "valor": [-1.0, 0.5, 0.0],
    "proficiencia": [743.0, 500.0, 1000.0, math.inf],
    "renda_per_capita": [math.nan, math.inf, 1e6],
    "populacao": [0, -3],
    "tempo_segundos": [math.nan, -1.0],
    "checks_total": [0, -1],
    "dimensoes": [
        [],
        [{"nome": "Tabela", "valor": None}],
        [None, {"nome": "Tabela", "valor": "uf"}],
    ],
    "body": [
        "",
        make_event_body(sigla_uf="", ano=-1),
        make_event_body(timestamp="1969-12-31T23:59:59"),
        make_event_body(taxa_alfabetizacao=0),
    ],
}


def write_empty(source: str, folder: Path) -> str:
    for table_name in (*BRONZE_TABLES, *SCHEMAS):
        pq.write_table(
            pq.read_table(table_path(source, table_name))[:0],
            table_path(str(folder), table_name),
        )
    return str(folder)


def write_rough(source: str, folder: Path) -> str:
    """Copy all tables, injecting nulls, edge-case values and skew into those in `_REQUIRED_COLUMNS`.

    Skew is added by replicating one row until its copies make up a third of the table.
    """
    for table_name in (*BRONZE_TABLES, *SCHEMAS):
        table = pq.read_table(table_path(source, table_name))
        rows = table.to_pylist()
        if table_name in _REQUIRED_COLUMNS:
            id_column = (
                None
                if table_name in _TABLES_WITHOUT_ID
                else _REQUIRED_COLUMNS[table_name][0]
            )
            skewed_rows = [
                {**rows[0], id_column: -i - 10} for i in range(len(rows) // 2)
            ]
            for i, row in enumerate(rows):
                # Seed by ID: rows that share an ID are duplicates and must stay identical.
                rng = random.Random(row.get(id_column, i))
                for field in table.schema:
                    if field.name != id_column and rng.random() < 0.1:
                        row[field.name] = rng.choice(
                            _get_replacement_values(table_name, field)
                            or [row[field.name]]
                        )
            rows += skewed_rows
        if table_name == "entregas_csv":
            rows.append(
                {
                    **rows[0],
                    "id_linha": -1,
                    "tabela": "outra",
                    "data_entrega": date(2026, 1, 1),
                }
            )
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema),
            table_path(str(folder), table_name),
        )
    return str(folder)


def _get_replacement_values(table_name: str, field: pa.Field) -> list:
    is_string_measure = "alfabetizacao" in field.name and pa.types.is_string(field.type)
    edge_cases = (
        _EDGE_CASE_STRINGS
        if is_string_measure
        else _EDGE_CASE_VALUES.get(field.name, [])
    )
    return (
        edge_cases
        if field.name in _REQUIRED_COLUMNS[table_name]
        else [*edge_cases, None, None]
    )
