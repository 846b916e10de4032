import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, when

from cartilha.llm.arrays import (
    offsets_from_lengths,
    row_sums,
    split_into_spans,
    rebatch_by_group,
)
from cartilha.llm.frames import (
    sample_by_key,
    sample_labelled_documents,
    with_text_columns,
)
from cartilha.runtime import create_local_dataframe
from tests.llm.texts import make_documents_df
from tests.support import assert_same_rows, collect_rows

ROWS = st.lists(st.lists(st.integers(0, 9), max_size=5), max_size=8)


@given(ROWS)
def test_row_sums_handles_empty_rows(rows):
    flat = np.array([value for row in rows for value in row], np.int64)
    assert row_sums(flat, offsets_from_lengths(list(map(len, rows)))).tolist() == list(
        map(sum, rows)
    )


@given(st.lists(st.integers(0, 50), max_size=30), st.integers(1, 60))
def test_spans_cover_all_rows_within_the_budget(sizes, budget):
    spans = split_into_spans(np.array(sizes, np.int64), budget)
    assert [row for start, end in spans for row in range(start, end)] == list(
        range(len(sizes))
    )
    assert all(sum(sizes[start : end - 1]) <= budget for start, end in spans)


@given(ROWS)
def test_no_group_spans_two_batches(batches):
    keys = iter(sorted(key for batch in batches for key in batch))
    input_batches = [
        pa.record_batch({"key": pa.array([next(keys) for _ in batch], pa.int64())})
        for batch in batches
    ]
    rebatched = [
        batch["key"].to_pylist() for batch in rebatch_by_group(input_batches, "key")
    ]
    assert sum(rebatched, []) == sorted(sum(batches, []))
    assert sum(len(set(batch)) for batch in rebatched) == len(set(sum(batches, [])))


def test_sample_is_bounded_per_group_and_independent_of_partitioning(spark):
    df = spark.range(5000).withColumn(
        "group", when(col("id") < 20, "rare").otherwise("common")
    )
    first, second = (
        collect_rows(sample_by_key(input_df, "id", 100, "group"))
        for input_df in (df, df.repartition(3))
    )
    assert_same_rows(first, second)
    assert [group for _, group in first].count("rare") == 20 and 100 < len(first) <= 120


def test_labelled_sample_excludes_invalid_and_conflicting_labels(spark):
    docs = make_documents_df(
        spark,
        [
            (1, "b"),
            (1, "a"),
            (2, "both"),
            (3, "none"),
            (4, None),
            (None, "no id"),
            (5, "odd"),
        ],
    )
    label_rows = [
        (1, 1),
        (1, 1),
        (2, 0),
        (2, 1),
        (3, None),
        (4, 0),
        (None, 1),
        (5, 7),
        (6, 1),
    ]
    labels = create_local_dataframe(spark, label_rows, "doc_id long, toxic int")
    assert_same_rows(
        collect_rows(sample_labelled_documents(docs, labels, "toxic", 100)),
        [("a", True), ("", False)],
    )


def test_invalid_utf8_is_replaced_without_failing(spark):
    # Corrupted on purpose: 0xFF is not valid UTF-8.
    docs = spark.sql("SELECT CAST(X'61FF' AS STRING) AS text, 'old' AS Seen")
    assert collect_rows(
        with_text_columns(docs, lambda texts: [texts], "seen string").drop("text")
    ) == [("a�",)]
