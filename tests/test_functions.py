import math
from datetime import UTC, date, datetime

import numpy as np
from pyspark.sql.functions import col, lit

from cartilha.functions import labels, numbers, text, times
from cartilha.functions.json_values import is_strict_json, parse_document
from cartilha.literacy import NETWORK_LABELS
from cartilha.runtime import create_local_dataframe


def evaluate(spark, column_fn, inputs, data_type="string"):
    """Apply a column function and return a mapping from each input to its result."""
    df = create_local_dataframe(
        spark, [(value,) for value in inputs], f"value {data_type}"
    )
    outputs = df.select(column_fn(col("value"))).toArrow().column(0).to_pylist()
    return dict(zip(inputs, outputs, strict=True))


def test_parse_number_accepts_only_finite_decimal_strings(spark):
    valid = {
        " 1.5 ": 1.5,
        "+57.3": 57.3,
        "1e1": 10.0,
        "5.73E+1": 57.3,
        ".5": 0.5,
        "5.": 5.0,
        "-2": -2.0,
    }
    invalid = [
        "1,5",
        "1d",
        "1f",
        "NaN",
        "inf",
        "1e999",
        "0x1p3",
        "1_0",
        "",
        " ",
        ".",
        "1\n",
        "\t1",
        "٣",
        None,
    ]
    expected = valid | dict.fromkeys(invalid)
    assert (
        evaluate(spark, lambda _: numbers.parse_number("value"), expected) == expected
    )


def test_parse_integer_accepts_only_64_bit_integers(spark):
    expected = {
        " +7 ": 7,
        "007": 7,
        str(-(2**63)): -(2**63),
        str(2**63): None,
        "7.0": None,
        "7L": None,
    }
    assert (
        evaluate(spark, lambda _: numbers.parse_integer("value"), expected) == expected
    )


def test_finite_preserves_extreme_values_and_nulls_nan_and_infinity(spark):
    values = evaluate(
        spark,
        numbers.finite,
        [1.7e308, 5e-324, math.inf, -math.inf, math.nan],
        "double",
    )
    assert list(values.values()) == [1.7e308, 5e-324, None, None, None]


def test_round_hundredths_matches_numpy(spark):
    rounded_df = spark.range(100_001).select(numbers.round_hundredths(col("id") / 1000))
    assert np.array_equal(
        rounded_df.toArrow().column(0), np.round(np.arange(100_001) / 1000, 2)
    )


def test_round_mean_is_stable_under_floating_point_error(spark):
    near_tie_values = [math.nextafter(29.875, 0), 29.875, math.nextafter(29.875, 100)]
    assert set(
        evaluate(spark, numbers.round_mean, near_tie_values, "double").values()
    ) == {29.88}


def test_percentages_handle_zero_negative_and_null_denominators(spark):
    denominators = [8, 0, -1, None]
    strict = evaluate(
        spark,
        lambda denominator: numbers.percent(lit(7), denominator),
        denominators,
        "long",
    )
    lenient = evaluate(
        spark,
        lambda denominator: numbers.percent_or_zero(lit(7), denominator),
        denominators,
        "long",
    )
    assert list(strict.values()) == [87.5, None, -700, None]
    assert list(lenient.values()) == [87.5, 0, 0, None]


def test_networks_are_recoded_on_exact_matches_only(spark):
    unchanged = [
        "4",
        "total",
        "Total ",
        "5.0",
        "Pu\N{COMBINING ACUTE ACCENT}blica",
        None,
    ]
    expected = {
        "0": "Nao Identificada",
        "5": "Total",
        "Pública": "Publica",
    } | {value: value for value in unchanged}
    assert (
        evaluate(spark, lambda code: text.recode(code, NETWORK_LABELS), expected)
        == expected
    )


def test_integer_valued_doubles_cast_to_keys_without_decimal_point(spark):
    df = create_local_dataframe(
        spark, [(5.0,), (61000000044.0,), (2.5,), (math.nan,), (None,)], "`a.b` double"
    )
    keys = [row[0] for row in df.select(text.as_key_text(df, "a.b")).collect()]
    assert keys == ["5", "61000000044", "2.5", None, None]


def test_target_status_boundaries(spark):
    expected = {
        -5.0: "Meta atingida",
        0.0: "Meta atingida",
        20.0: "No caminho",
        20.5: "Em risco",
        40.0: "Em risco",
        40.5: "Crítico",
        None: "No caminho",
    }
    assert evaluate(spark, labels.standing, expected, "double") == expected
    assert evaluate(spark, lambda gap: labels.standing(gap, "?"), [None], "double") == {
        None: "?"
    }


def test_trend_compares_to_zero_without_tolerance(spark):
    expected = {1e-12: "Avançou", 0.0: "Estável", -1e-12: "Regrediu", None: "Estável"}
    assert evaluate(spark, labels.trend, expected, "double") == expected


def test_iso_timestamps_without_offset_default_to_utc(spark):
    expected_ts = datetime(2026, 8, 11, 10, tzinfo=UTC)
    time_suffixes = [
        "T10:00:00",
        "T10:00",
        "T10:00Z",
        "T07:00:00-03:00",
        "T15:30:00+0530",
        "T12:00+02",
    ]
    invalid = [
        "2026-08-11",
        "11/08/2026 10:00:00",
        "2026-02-30T10:00:00",
        "2026-08-11T10:00:00 UTC",
        "now",
        "",
    ]
    expected = {
        f"2026-08-11{suffix}": expected_ts for suffix in time_suffixes
    } | dict.fromkeys(invalid)
    expected |= dict.fromkeys(
        ["20260811T100000Z", "20260811T0700-03", "2026-08-11T10"], expected_ts
    )
    expected |= dict.fromkeys(
        ["20260811T10:00:00", "2026-08-11T1000", "2026-08-11T10:00:00,"]
    )
    expected["2026-08-11T10:00:00,5"] = expected_ts.replace(microsecond=500_000)
    expected["2026-08-11T10:00:00.00012"] = expected_ts.replace(microsecond=120)
    assert evaluate(spark, times.from_iso_text, expected) == expected


def test_iso_text_handles_dst_gaps_and_pre_epoch_timestamps(spark):
    iso_strings = [
        "2026-08-12T09:05:07.000120",
        "2026-03-08T02:30:00",
        "1969-12-31T23:59:59.999999",
    ]
    expected = {
        datetime.fromisoformat(value).replace(tzinfo=UTC): value
        for value in iso_strings
    }
    assert evaluate(spark, times.iso_text, expected, "timestamp") == expected


def test_day_and_hour_truncation_uses_utc(spark):
    timestamps = [
        datetime(2026, 8, 11, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, 999_999, tzinfo=UTC),
    ]
    days, hours = (
        evaluate(spark, fn, timestamps, "timestamp")
        for fn in (times.utc_day, times.utc_hour)
    )
    assert list(days.values()) == [date(2026, 8, 11), date(1969, 12, 31)]
    assert list(hours.values()) == [
        timestamps[0],
        datetime(1969, 12, 31, 23, tzinfo=UTC),
    ]


def test_json_is_parsed_strictly(spark):
    # Intentionally malformed test inputs.
    malformed = [
        '{"a":1} x',
        '{"a":1}{"a":2}',
        '{"a":1},2',
        '{"a":1}]',
        '{"a":1,"a":2}',
        "{'a':1}",
        '{"a":NaN}',
    ]
    malformed += [
        '{"a":1,}',
        '{"a":01}',
        '{"a":"\n"}',
        '{"a":{"b":1,"b":1}}',
        '{"a":',
        '"',
        "[",
        "",
    ]
    expected = dict.fromkeys(malformed, False) | {' {"a": [1, {}]}\n': True, "42": True}
    actual = evaluate(
        spark, lambda body: is_strict_json(parse_document(body)), expected
    )
    assert actual == expected
