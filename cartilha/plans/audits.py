"""Data quality audits showing how cleaning and joins affect the bronze tables."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from cartilha.functions.numbers import as_number, percent
from cartilha.functions.text import as_key_text, named, recode
from cartilha.literacy import (
    BRONZE_TABLES,
    FINAL_TARGET,
    LEVELS,
    MUNICIPALITIES,
    NETWORK_LABELS,
    Level,
)
from cartilha.operators.cleaning import CleaningRules, get_measure_columns, standardise
from cartilha.operators.joins import union_all
from cartilha.operators.profiling import (
    profile_columns,
    find_duplicate_keys,
    profile_unparseable_numbers,
)
from cartilha.plans.silver import result_rules, rules_by_table, target_rules
from cartilha.sources.tables import read_tables


def reconcile_row_counts(
    results_df: DataFrame, targets_df: DataFrame, level: Level
) -> DataFrame:
    """Count rows read, dropped as duplicates, matched and written for a level's two raw tables.

    The join output size is derived from per-key row counts, so the join is never executed.
    """

    def deduplicate_with_counts(
        df: DataFrame, rules: CleaningRules, is_result: bool
    ) -> DataFrame:
        deduplicated_df = (
            standardise(df, rules)
            .groupBy(*map(named, df.columns))
            .agg(count("*").alias("_copies"))
        )
        return deduplicated_df.select(
            *level.key, "_copies", lit(is_result).alias("is_result")
        )

    def sum_or_zero(value: Column) -> Column:
        return coalesce(F.sum(value), lit(0))

    def build_metrics(
        table: str, side: str, other_side: str, written_count: Column
    ) -> Column:
        raw_count = sum_or_zero(col(f"raw_{side}"))
        clean_count = sum_or_zero(col(side))
        return struct(
            lit(table).alias("tabela"),
            raw_count.alias("lidos"),
            (raw_count - clean_count).alias("duplicatas_removidas"),
            clean_count.alias("limpos"),
            sum_or_zero(when(col(other_side) > 0, col(side))).alias("com_par"),
            written_count.cast("long").alias("gravados"),
        )

    is_result = col("is_result")
    cleaned_dfs = [
        deduplicate_with_counts(results_df, result_rules(level), True),
        deduplicate_with_counts(targets_df, target_rules(level), False),
    ]
    key_counts_df = (
        union_all(cleaned_dfs)
        .groupBy(*level.key)
        .agg(
            count_if(is_result).alias("results"),
            count_if(~is_result).alias("targets"),
            F.sum(when(is_result, col("_copies"))).alias("raw_results"),
            F.sum(when(~is_result, col("_copies"))).alias("raw_targets"),
        )
    )
    joined_count = sum_or_zero(col("results") * greatest("targets", lit(1)))
    table_metrics = array(
        build_metrics(level.results, "results", "targets", joined_count),
        build_metrics(level.targets, "targets", "results", lit(None)),
    )
    return key_counts_df.agg(table_metrics.alias("accounts")).select(inline("accounts"))


def find_orphans(results_df: DataFrame, targets_df: DataFrame) -> DataFrame:
    """Return municipalities present in only one of the two raw tables. ID matching is null-safe."""
    tagged_dfs = [
        df.select("id_municipio", "ano", lit(is_result).alias("is_result"))
        for df, is_result in ((results_df, True), (targets_df, False))
    ]
    missing_side = when(bool_and("is_result"), "sem_meta").when(
        ~bool_or("is_result"), "sem_resultado"
    )
    return (
        union_all(tagged_dfs)
        .groupBy("id_municipio")
        .agg(
            missing_side.alias("lado"),
            count("*").alias("linhas"),
            F.max("ano").alias("ultimo_ano"),
        )
        .filter(col("lado").isNotNull())
    )


def explain_target_matches(results_df: DataFrame, targets_df: DataFrame) -> DataFrame:
    """Count result keys by 2030 target match status: the first failed check, or "ok"."""

    def select_join_keys(df: DataFrame, is_result: bool, target: Column) -> DataFrame:
        return df.filter(col("id_municipio").isNotNull()).select(
            "ano",
            "id_municipio",
            recode(as_key_text(df, "rede"), NETWORK_LABELS).alias("rede"),
            lit(is_result).alias("is_result"),
            target.alias("target"),
        )

    key_dfs = [
        select_join_keys(results_df, True, lit(None)),
        select_join_keys(targets_df, False, as_number(targets_df, FINAL_TARGET)),
    ]
    keys_df = (
        union_all(key_dfs)
        .groupBy(*MUNICIPALITIES.key)
        .agg(
            bool_or("is_result").alias("has_result"),
            bool_or(~col("is_result")).alias("has_target"),
            F.min("target").alias("lowest"),
            F.max("target").alias("highest"),
        )
    )
    # Each municipality now has one row per year and network, which bounds the window partition size.
    match_status = (
        when(
            ~F.max("has_target").over(Window.partitionBy("id_municipio")),
            "sem_municipio",
        )
        .when(
            ~F.max("has_target").over(Window.partitionBy("id_municipio", "ano")),
            "sem_ano",
        )
        .when(~col("has_target"), "sem_rede")
        .when(col("lowest").isNull(), "meta_ilegivel")
        .when(col("lowest") < col("highest"), "ambigua")
        .otherwise("ok")
    )
    status_counts_df = (
        keys_df.withColumn("situacao", match_status)
        .filter(col("has_result") & col("rede").isNotNull())
        .groupBy("ano", "rede", "situacao")
        .agg(count("*").alias("chaves"))
    )
    total_keys = F.sum("chaves").over(Window.partitionBy("ano", "rede"))
    return status_counts_df.withColumn("percentual", percent(col("chaves"), total_keys))


def silver_row_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts between bronze and silver for every table."""
    tables = read_tables(spark, data_dir, BRONZE_TABLES)
    return union_all(
        reconcile_row_counts(tables[level.results], tables[level.targets], level)
        for level in LEVELS
    )


def column_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and distinct values in every column of the four bronze tables."""
    return profile_columns(read_tables(spark, data_dir, BRONZE_TABLES))


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate bronze keys. One version means exact duplicates; more mean conflicting rows."""
    tables = read_tables(spark, data_dir, BRONZE_TABLES)
    return union_all(
        find_duplicate_keys(tables[table], level.key).select(
            lit(table).alias("tabela"),
            "ano",
            col(level.place).cast("string").alias("entidade"),
            col("rede").cast("string"),
            "linhas",
            "excedentes",
            "versoes",
        )
        for level in LEVELS
        for table in level.tables
    )


def unparsed_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unparseable measure values that cleaning sets to null, by table, column and pattern."""
    tables = read_tables(spark, data_dir, BRONZE_TABLES)
    reports = []
    for level in LEVELS:
        for table, rules in rules_by_table(level).items():
            unparseable_df = profile_unparseable_numbers(
                tables[table], get_measure_columns(tables[table], rules)
            )
            reports.append(unparseable_df.select(lit(table).alias("tabela"), "*"))
    return union_all(reports)


def orphan_municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """List municipalities with results but no targets, or with targets but no results."""
    return find_orphans(*read_tables(spark, data_dir, MUNICIPALITIES.tables).values())


def target_match_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down why municipal results lack a 2030 target. Reports would show these as on track."""
    return explain_target_matches(
        *read_tables(spark, data_dir, MUNICIPALITIES.tables).values()
    )
