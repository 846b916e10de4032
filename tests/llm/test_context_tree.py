import math
from collections import defaultdict
from fractions import Fraction

import pytest
from pyspark.sql.functions import lit

from cartilha.llm.context_tree import BOUNDARY, compute_code_lengths, fit_context_tree
from tests.llm.texts import EDGE_CASE_ROWS, make_documents_df, make_prose
from tests.support import assert_same_rows, collect_rows


def bits_with_context(text, depth):
    """Yield (bit prefix in its byte, preceding bytes reversed, bit) for each bit of `text` and its end marker."""
    padded = (
        bytes([BOUNDARY] * depth) + (text or "").encode().lower() + bytes([BOUNDARY])
    )
    for pos in range(depth, len(padded)):
        bits = f"{padded[pos]:08b}"
        yield from (
            (bits[:bit_idx], padded[pos - depth : pos][::-1], bits[bit_idx])
            for bit_idx in range(8)
        )


def weighted_probability(events):
    """Compute the reference context tree weighting probability of (context, bit) pairs as an exact fraction."""
    estimate = Fraction(1)
    counts = {"0": 0, "1": 0}
    children = defaultdict(list)
    for context, bit in events:
        estimate *= Fraction(2 * counts[bit] + 1, 2 * sum(counts.values()) + 2)
        counts[bit] += 1
        if context:
            children[context[0]].append((context[1:], bit))
    return (
        (estimate + math.prod(map(weighted_probability, children.values()))) / 2
        if children
        else estimate
    )


@pytest.mark.parametrize("depth", [2, 4])
def test_code_lengths_match_reference_implementation(spark, depth):
    train_texts = ["abracadabra", "Abra cabra é", "", None, "abracadabra"]
    test_rows = [
        (1, "abracadabra"),
        (1, "cadabra ABRA"),
        (2, "xyz é"),
        (3, None),
        (None, "a"),
    ]
    events_by_prefix = defaultdict(list)
    for text in train_texts:
        for prefix, *event in bits_with_context(text, depth):
            events_by_prefix[prefix].append(event)

    def expected_bits(text):
        return -sum(
            math.log2(
                weighted_probability([*events_by_prefix[prefix], event])
                / weighted_probability(events_by_prefix[prefix])
            )
            for prefix, *event in bits_with_context(text, depth)
        )

    tree = fit_context_tree(make_documents_df(spark, enumerate(train_texts)), depth)
    actual = collect_rows(
        compute_code_lengths(make_documents_df(spark, test_rows), tree),
        "doc_id",
        "n_bytes",
        "code_bits",
    )
    assert_same_rows(
        actual,
        [
            (doc_id, len((text or "").encode()), expected_bits(text))
            for doc_id, text in test_rows
        ],
    )


def test_in_distribution_text_compresses_well_and_long_text_is_not_truncated(spark):
    tree = fit_context_tree(
        make_documents_df(spark, [(n, make_prose(n, 200)) for n in range(40)])
    )
    long_text = make_prose(99, 200_000)
    docs = make_documents_df(
        spark,
        [
            *EDGE_CASE_ROWS,
            (1, make_prose(77)),
            (2, make_prose(77)[::-1]),
            (3, long_text),
            (4, long_text + " xqzj"),
        ],
    )
    rows = collect_rows(
        compute_code_lengths(docs.withColumn("code_bits", lit("x")), tree)
    )
    by_id = {doc_id: metrics for doc_id, *metrics in rows}
    assert len(rows) == len(EDGE_CASE_ROWS) + 4
    assert by_id[1][2] < 2.5 < 4 < by_id[2][2]
    assert by_id[3][0] == len(long_text) and by_id[4][1] > by_id[3][1] + 20


def test_untrained_model_uses_eight_bits_per_byte(spark):
    empty_df = make_documents_df(spark, [])
    tree = fit_context_tree(empty_df)
    assert collect_rows(
        compute_code_lengths(make_documents_df(spark, [(1, "é")]), tree)
    ) == [(1, 2, 24.0, 8.0)]
    assert collect_rows(compute_code_lengths(empty_df, tree)) == []
