"""Read the input tables, each a Parquet file or directory at `<data_dir>/<table>.parquet`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cartilha.runtime import run_concurrently
from cartilha.sources.files import Location

# Tables with a fixed schema. Results and targets are omitted because their columns vary by edition.
SCHEMAS = {
    "entregas_csv": "id_linha long, tabela string, data_entrega date, cabecalho string, linha string",
    "mensagens": (
        "seq long, lote_id long, recebido_em timestamp, body string, tipo_evento string, "
        "sigla_uf string"
    ),
    "avaliacoes": (
        "id_avaliacao long, criado_em timestamp, ano long, sigla_uf string, rede string, "
        "taxa_alfabetizacao double, media_portugues double, total_alunos_avaliados long, "
        "fonte string"
    ),
    "execucoes": (
        "id_execucao long, ambiente string, etapa string, fim timestamp, tabela string, "
        "registros long, tempo_segundos double, sucesso boolean, checks_total long, "
        "checks_ok long, eventos_enviados long, eventos_processados long"
    ),
    "metricas": (
        "ambiente string, nome string, valor double, unidade string, ts timestamp, "
        "dimensoes array<struct<nome: string, valor: string>>"
    ),
    "metricas_recebidas": (
        "seq long, recebido_em timestamp, ambiente string, nome string, valor double, unidade string, "
        "ts timestamp, dimensoes array<struct<nome: string, valor: string>>"
    ),
    "intervencoes": (
        "id_intervencao long, ano long, id_municipio long, tipo string, alunos long, custo double, "
        "taxa_atendidos double, taxa_controle double"
    ),
    "aluno": (
        "id_aluno long, ano long, id_municipio long, id_escola long, rede long, "
        "presenca boolean, proficiencia double"
    ),
    "municipio_perfil": (
        "id_municipio long, nome string, populacao long, renda_per_capita double, "
        "pct_urbana double, anos_estudo_adultos double, gasto_por_aluno double, "
        "alunos_por_turma double"
    ),
    "estados": "cod_uf string, sigla_uf string, nome string, regiao string",
}

# Below this size per core, a table has fewer row groups than there are cores.
_REPARTITION_THRESHOLD_BYTES_PER_CORE = 16 << 20


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    reader = spark.read.schema(SCHEMAS[table]) if table in SCHEMAS else spark.read
    return reader.parquet(table_path(data_dir, table))


def read_tables(
    spark: SparkSession, data_dir: str, tables: Sequence[str]
) -> dict[str, DataFrame]:
    """Return DataFrames keyed by table name in the requested order, fetching their schemas concurrently."""
    dfs = run_concurrently(
        spark, lambda table: read_table(spark, data_dir, table), tables
    )
    return dict(zip(tables, dfs, strict=True))


def read_repartitioned(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table partitioned across all cores, for parsing or formatting that costs more than a shuffle.

    Small tables are repartitioned round-robin. Large tables keep their input partitioning.
    """
    df = read_table(spark, data_dir, table)
    cores = spark.sparkContext.defaultParallelism
    if (
        Location(spark, table_path(data_dir, table)).size()
        < cores * _REPARTITION_THRESHOLD_BYTES_PER_CORE
    ):
        return df.repartition(cores)
    return df
