"""Scalability tests for scan pruning, broadcast size limits and skew handling."""

import re

import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import count, lit, spark_partition_id

from cartilha.analytics.municipalities import (
    municipal_evolution,
    municipal_ranking,
    weakest_municipalities_per_state,
)
from cartilha.analytics.pupils import (
    get_enrolled_pupils,
    compute_literacy_indicator,
    pupil_percentiles,
)
from cartilha.literacy import MUNICIPALITIES
from cartilha.operators.alarms import build_alarm_timeline
from cartilha.operators.checks import run_checks
from cartilha.operators.distributions import with_cume_dist_by_window
from cartilha.operators.joins import join_null_safe
from cartilha.operators.skew import join_lookup, join_salted
from cartilha.plans.alarms import QUALITY_ALARM
from cartilha.plans.gold import municipal_summary
from cartilha.plans.quality import STANDARD_CHECKS
from cartilha.plans.silver import build_silver
from cartilha.runtime import overridden, create_local_dataframe
from cartilha.sources.tables import read_table
from cartilha.streaming.events import parse_events
from cartilha.streaming.traffic import event_lateness
from tests.builders import NOON, results, table, targets
from tests.support import collect_rows


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df):
        with overridden(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            df.explain()
        return capsys.readouterr().out

    return explain


def test_rates_scan_prunes_columns_and_pushes_down_network_filter(
    spark, small_data_dir, plan_of
):
    plan = plan_of(municipal_evolution(spark, small_data_dir))
    assert re.search(r"PushedFilters: \[.*EqualTo\(rede,5\)", plan)
    assert (
        "ReadSchema: struct<ano:bigint,id_municipio:bigint,rede:bigint,taxa_alfabetizacao:string>"
        in plan
    )


def test_summary_pushes_down_year_and_network_filters_to_both_scans(
    spark, small_data_dir, plan_of
):
    rate_filters, target_filters = re.findall(
        r"PushedFilters: (.*), Read", plan_of(municipal_summary(spark, small_data_dir))
    )
    assert "EqualTo(ano,2024)" in rate_filters and "EqualTo(rede,5)" in rate_filters
    assert (
        "EqualTo(ano,2024)" in target_filters
        and "In(rede, [5,Total])" in target_filters
    )


def test_top_n_applies_partial_limit_before_shuffle(spark, small_data_dir, plan_of):
    plan = plan_of(weakest_municipalities_per_state(spark, small_data_dir))
    assert re.search(r"WindowGroupLimit .*10, Partial", plan)


@pytest.mark.parametrize(
    ("report", "shuffles"), [(pupil_percentiles, 1), (municipal_ranking, 0)]
)
def test_histogram_ranks_are_joined_back_without_shuffle(
    spark, small_data_dir, plan_of, report, shuffles
):
    plan = plan_of(report(spark, small_data_dir))
    # The ranking's only shuffle is below a broadcast in the plan and moves just the last row of each partition.
    main_plan, _ = plan.split("BroadcastExchange", 1)
    assert [
        len(re.findall(r"\bExchange ", fragment)) for fragment in (main_plan, plan)
    ] == [shuffles, 1]


@pytest.mark.parametrize("report", [parse_events, event_lateness])
def test_message_body_is_parsed_once(spark, small_data_dir, plan_of, report):
    assert plan_of(report(spark, small_data_dir)).count("parseJson") == 1


def test_row_checks_on_same_table_share_one_scan(spark, small_data_dir, plan_of):
    checks = [
        check for check in STANDARD_CHECKS if re.match("bronze_uf_co", check.name)
    ]
    report_df = run_checks(
        {"bronze/uf": read_table(spark, small_data_dir, "uf")}, checks
    )
    assert len(checks) == 2 and plan_of(report_df).count("FileScan") == 1


def test_partition_count_scales_with_pupil_count(spark):
    pupils_df = spark.range(2_100_000).selectExpr("id % 2000000 AS id_aluno")
    with overridden(spark, {"spark.sql.shuffle.partitions": "2"}):
        _, partition_sizes, _ = zip(
            *rows_and_matches_by_task(get_enrolled_pupils(pupils_df), "id_aluno"),
            strict=True,
        )
    assert sum(partition_sizes) == 2_000_000 and max(partition_sizes) <= 500_000


def test_large_pupil_scan_skips_map_side_aggregation(spark, plan_of):
    pupils_df = spark.range(600_000).selectExpr(
        "id % 400000 AS id_aluno",
        "2024L AS ano",
        "11L AS id_municipio",
        "2L AS rede",
        "true AS presenca",
        "700D + id % 2 * 100 AS proficiencia",
    )
    indicator_df = compute_literacy_indicator(pupils_df)
    _, scan_stage = plan_of(indicator_df).rsplit("Exchange", 1)
    assert "Range" in scan_stage and "Aggregate" not in scan_stage
    assert sorted(map(tuple, indicator_df.collect())) == [
        (2024, 11, network, 400_000, 400_000, 200_000, 50, 750, 100)
        for network in ("2", "Total")
    ]


@pytest.fixture
def no_automatic_help(spark):
    """Disable automatic broadcast joins and AQE skew join handling."""
    settings = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.enabled": "false",
    }
    with overridden(spark, settings):
        yield


def rows_and_matches_by_task(df, column):
    return df.groupBy(spark_partition_id()).agg(count("*"), count(column)).collect()


@pytest.mark.usefixtures("no_automatic_help")
@pytest.mark.parametrize(("limit", "is_shuffled"), [(10, False), (9, True)])
def test_lookup_is_broadcast_within_limit_and_salted_above_it(
    spark, plan_of, limit, is_shuffled
):
    skewed_df = spark.range(0, 1_200_000, 1, 32).selectExpr(
        "if(id % 3 = 0, 0, id) AS id"
    )
    joined_df = join_lookup(
        skewed_df, spark.range(10).withColumn("found", lit(1)), ["id"], limit
    )
    assert ("SortMergeJoin" in plan_of(joined_df)) == is_shuffled
    _, partition_sizes, match_counts = zip(
        *rows_and_matches_by_task(joined_df, "found"), strict=True
    )
    assert (sum(partition_sizes), sum(match_counts)) == (1_200_000, 400_006)
    assert max(partition_sizes) < sum(partition_sizes) / 10


@pytest.mark.usefixtures("no_automatic_help")
@pytest.mark.parametrize("counters", [0, 2])
def test_silver_shuffles_and_sorts_results_once(
    spark, small_data_dir, plan_of, counters
):
    raw_dfs = [
        read_table(spark, small_data_dir, name) for name in MUNICIPALITIES.tables
    ]
    plan = plan_of(
        build_silver(
            *raw_dfs, MUNICIPALITIES, counters=[Observation() for _ in range(counters)]
        )
    )
    results_plan, _ = plan.split("FileScan", 1)
    assert [
        results_plan.count(operator) for operator in ("Exchange ", "Sort ", "Aggregate")
    ] == [1, 1, 0]
    assert "Broadcast" not in plan


@pytest.mark.usefixtures("no_automatic_help")
@pytest.mark.parametrize("frequent", [[], [(None, 3), (1, 2)]])
@pytest.mark.parametrize("frequent_right", [[], [(1, 3), (0, 2)]])
def test_salted_join_deduplicates_like_distinct_and_counts_duplicates(
    spark, frequent, frequent_right
):
    values = [
        (0.0, "a"),
        (-0.0, "a"),
        (-0.0, "b"),
        (float("nan"), None),
        (None, None),
        (None, ""),
    ]
    rows = [(value, key, note) for key in (None, 0, 1, 2) for value, note in values] * 2
    left_df = create_local_dataframe(
        spark, rows, "value double, id long, `a.note` string"
    )
    right_df = create_local_dataframe(
        spark, [(None, 1), (0, 2), (1, 3), (1, 3), (9, 4)], "id long, goal long"
    )
    observation = Observation()
    joined_df = join_salted(
        left_df,
        right_df,
        ["id"],
        frequent,
        frequent_right,
        distinct=True,
        counter=observation,
    )
    expected_df = join_null_safe(left_df.distinct(), right_df, ["id"], "left")
    assert joined_df.dtypes == expected_df.dtypes
    assert sorted(map(repr, collect_rows(joined_df))) == sorted(
        map(repr, collect_rows(expected_df))
    )
    assert observation.get == {"rows": 20, "copies": 48}


def test_hot_key_duplicates_are_aggregated_before_shuffle(spark, plan_of):
    left_df = spark.range(1000).selectExpr("id % 2 AS town")
    right_df = create_local_dataframe(spark, [(0,)], "town long")
    joined_df = join_salted(left_df, right_df, ["town"], [(0, 4)], distinct=True)
    hot_key_plan, _ = plan_of(joined_df).split("Range", 1)
    assert "partial_count" in hot_key_plan.rsplit("Exchange", 1)[1]
    assert sorted(collect_rows(joined_df)) == [(0,), (1,)]


@pytest.mark.usefixtures("no_automatic_help")
def test_silver_join_splits_hot_key_across_partitions(spark):
    results_df = spark.range(600_000).selectExpr(
        "2024L AS ano",
        "if(id % 3 = 0, NULL, id) AS id_municipio",
        "5L AS rede",
        "string(id / 1000) AS taxa_alfabetizacao",
    )
    targets_df = targets(
        spark, [(2024, None, "5", "80"), (2024, 1, "5", "70"), (2024, 1, "5", "90")]
    )
    silver_df = build_silver(results_df, targets_df, MUNICIPALITIES)
    _, partition_sizes, match_counts = zip(
        *rows_and_matches_by_task(silver_df, "meta_alfabetizacao_2030"), strict=True
    )
    assert (sum(partition_sizes), sum(match_counts)) == (600_001, 200_002)
    assert max(partition_sizes) < sum(partition_sizes) / 10


@pytest.mark.usefixtures("no_automatic_help")
def test_silver_join_splits_key_skewed_only_in_targets(spark):
    targets_df = spark.range(600_000).selectExpr(
        "2024L AS ano",
        "if(id % 3 = 0, NULL, id) AS id_municipio",
        "'5' AS rede",
        "string(id) AS meta_alfabetizacao_2030",
    )
    silver_df = build_silver(
        results(
            spark,
            [(2024, municipality_id, 5, "50") for municipality_id in (None, 1, 3)],
        ),
        targets_df,
        MUNICIPALITIES,
    )
    _, partition_sizes, match_counts = zip(
        *rows_and_matches_by_task(silver_df, "meta_alfabetizacao_2030"), strict=True
    )
    assert (sum(partition_sizes), sum(match_counts)) == (200_002, 200_001)
    assert max(partition_sizes) < sum(partition_sizes) / 4


@pytest.mark.usefixtures("no_automatic_help")
def test_gap_filling_after_outlier_timestamp_is_split_across_partitions(spark):
    metrics_df = table(
        spark,
        "metricas",
        [("n", "m", 1.0, "Count", ts, None) for ts in (NOON, NOON.replace(year=1970))],
    )
    _, partition_sizes, _ = zip(
        *rows_and_matches_by_task(
            build_alarm_timeline(metrics_df, QUALITY_ALARM), "hora"
        ),
        strict=True,
    )
    assert (
        sum(partition_sizes) > 490_000
        and max(partition_sizes) < sum(partition_sizes) / 2
    )


def test_cume_dist_keeps_skewed_group_split_across_partitions(spark):
    skewed_df = spark.range(0, 6000, 1, 8).selectExpr(
        "id", "if(id % 3 = 0, NULL, id % 100) AS g", "id % 7 AS v"
    )
    cume_dist_df = with_cume_dist_by_window(
        skewed_df, ["g"], "v", "share", max_window_rows=100
    )
    expected_df = skewed_df.selectExpr(
        "*", "cume_dist() OVER (PARTITION BY g ORDER BY v)"
    )
    assert sorted(cume_dist_df.collect()) == sorted(expected_df.collect())
    assert len(rows_and_matches_by_task(cume_dist_df.filter("g IS NULL"), "share")) == 8
