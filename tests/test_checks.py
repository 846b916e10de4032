import math

from cartilha.operators.checks import (
    Bounds,
    Completeness,
    Consistency,
    Integrity,
    Uniqueness,
    build_range_report,
    run_checks,
    summarise_checks,
)
from cartilha.operators.profiling import (
    profile_columns,
    find_duplicate_keys,
    profile_unparseable_numbers,
)
from cartilha.plans.audits import explain_target_matches, find_orphans
from cartilha.runtime import create_local_dataframe
from tests.builders import results, targets
from tests.support import assert_same_rows, collect_rows

MIXED_VALUES = ["-1", "0", "100", "101", None, "abc"]


def column(spark, values, data_type):
    return create_local_dataframe(
        spark, [(value,) for value in values], f"v {data_type}"
    )


def test_each_check_type_reports_violations(spark):
    tables = {
        "gaps": column(spark, [1.0, None, math.nan], "double"),
        "keys": column(spark, ["a", "a", "a", None, None, "b"], "string"),
        "mixed": column(spark, MIXED_VALUES, "string"),
        "child": column(spark, [1, 2, 2, 3, 4, 5, 6, 7], "long"),
        "parent": column(spark, ["1"], "string"),
    }
    checks = [
        Completeness("complete", "gaps", ["v"]),
        Uniqueness("unique", "keys", ["v"]),
        Consistency("both ends", "mixed", [Bounds("v", 0, 100)]),
        Consistency(
            "one end", "mixed", [Bounds("v", minimum=0), Bounds("v", maximum=200)]
        ),
        Integrity("linked", "child", "v", "parent", "v"),
        Uniqueness("fine", "parent", ["v"]),
    ]
    report_df = run_checks(tables, checks)
    assert_same_rows(
        collect_rows(
            report_df, "verificacao", "violacoes", "percentual", "exemplos", "passou"
        ),
        [
            ("complete", 2, 66.67, None, False),
            ("unique", 3, None, None, False),
            ("both ends", 2, None, None, False),
            ("one end", 1, None, None, False),
            ("one end", 0, None, None, True),
            ("linked", 6, None, ["2", "3", "4", "5", "6"], False),
            ("fine", 0, None, None, True),
        ],
    )
    failed_checks = "both ends,complete,linked,one end,unique"
    assert_same_rows(
        collect_rows(summarise_checks(report_df)), [(6, 1, 5, 100 / 6, failed_checks)]
    )


def test_empty_table_passes_all_checks(spark):
    checks = [
        Completeness("a", "t", ["v"]),
        Uniqueness("b", "t", ["v"]),
        Consistency("c", "t", [Bounds("v", 0, 1)]),
        Integrity("d", "t", "v", "t", "v"),
    ]
    report_df = run_checks({"t": column(spark, [], "double")}, checks)
    assert (
        collect_rows(report_df, "violacoes", "percentual", "passou")
        == [(0, None, True)] * 4
    )
    assert collect_rows(summarise_checks(report_df)) == [(4, 4, 0, 100, "")]


def test_range_report(spark):
    report_df = build_range_report(
        column(spark, MIXED_VALUES, "string"), [Bounds("v", 0, 100), Bounds("v")]
    )
    assert collect_rows(report_df) == [
        ("v", 4, 1, 1, 2, False),
        ("v", 4, 0, 0, 0, True),
    ]


def test_profile_distinguishes_missing_values_from_blank_and_nan_strings(spark):
    tables = {
        "numbers": column(spark, [0.0, -0.0, math.nan, None], "double"),
        "texts": column(spark, ["NaN", "", " ", None], "string"),
        "empty": column(spark, [], "long"),
    }
    assert_same_rows(
        collect_rows(profile_columns(tables).drop("coluna")),
        [
            ("numbers", 4, 2, 50.0, 1, False),
            ("texts", 4, 1, 25.0, 3, False),
            ("empty", 0, 0, None, 0, True),
        ],
    )


def test_duplicate_key_report_treats_nan_as_equal_to_nan_but_not_null(spark):
    rows = [
        (None, math.nan),
        (None, math.nan),
        ("a", math.nan),
        ("a", None),
        ("b", 1.0),
    ]
    duplicates_df = find_duplicate_keys(
        create_local_dataframe(spark, rows, "key string, v double"), ["key"]
    )
    assert_same_rows(collect_rows(duplicates_df), [(None, 2, 1, 1), ("a", 2, 1, 2)])


def test_unparseable_numbers_are_grouped_by_pattern(spark):
    unparseable_df = profile_unparseable_numbers(
        column(spark, ["8,25", "57,3", " ", "1e999", "5", None], "string"), ["v"]
    )
    assert_same_rows(
        collect_rows(unparseable_df.drop("coluna")),
        [("9,9", 2, "57,3"), (" ", 1, " "), ("9e9", 1, "1e999")],
    )


def test_orphan_detection_uses_null_safe_key_matching(spark):
    results_df = results(
        spark, [(2023, None, 5, "1"), (2024, None, 5, "1"), (2024, 1, 5, "1")]
    )
    orphans_df = find_orphans(
        results_df, targets(spark, [(2025, 1, "2", "1"), (2025, 2, "5", "1")])
    )
    assert_same_rows(
        collect_rows(orphans_df),
        [(None, "sem_meta", 2, 2024), (2, "sem_resultado", 1, 2025)],
    )
    assert (
        find_orphans(
            results_df, targets(spark, [(2025, 1, "2", "1"), (2025, None, "5", "1")])
        ).count()
        == 0
    )


def test_reports_every_target_match_status(spark):
    target_rows = [(2023, 2, "5", "80"), (2024, 3, None, "80"), (2024, 4, "5", "> 80")]
    target_rows += [
        (2024, 5, "5", "80"),
        (2024, 5, "Total", "81"),
        (2024, 6, "5", "80"),
        (2024, 6, "Total", "8e1"),
    ]
    results_df = results(
        spark,
        [
            (2024, municipality_id, 5, "1")
            for municipality_id in (1, 2, 3, 4, 5, 6, 6, None)
        ],
    )
    statuses = [
        "sem_municipio",
        "sem_ano",
        "sem_rede",
        "meta_ilegivel",
        "ambigua",
        "ok",
    ]
    assert_same_rows(
        collect_rows(
            explain_target_matches(results_df, targets(spark, target_rows)),
            "situacao",
            "chaves",
            "percentual",
        ),
        [(status, 1, 100 / 6) for status in statuses],
    )
