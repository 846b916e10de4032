import re
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from cartilha.llm.chain import LinearChainCRF, fit_crf
from cartilha.llm.quality import (
    PRIOR_MODEL,
    Lines,
    fit_line_model,
    fit_quality_model,
    score_quality,
)
from cartilha.runtime import create_local_dataframe
from tests.llm.texts import EDGE_CASE_ROWS, make_documents_df, make_prose
from tests.support import collect_rows


def path_score(crf, features, labels):
    transition_score = sum(crf.transitions[int(a), int(b)] for a, b in pairwise(labels))
    return (features @ crf.weights)[list(labels)].sum() + transition_score


@pytest.mark.parametrize("seed", range(20))
def test_viterbi_matches_brute_force(seed):
    rng = np.random.default_rng(seed)
    crf = LinearChainCRF(rng.normal(size=3), 2 * rng.normal(size=(2, 2)))
    features = rng.normal(size=(12, 3))
    offsets = np.array([0, 1, 1, 5, 12])
    expected = []
    for sequence in (
        features[start:end] for start, end in pairwise(offsets) if end > start
    ):
        paths = product([False, True], repeat=len(sequence))
        expected += max((path_score(crf, sequence, path), path) for path in paths)[1]
    assert crf.decode(features, offsets).tolist() == expected


def test_fit_crf_maximises_brute_force_posterior():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(9, 2))
    labels = rng.random(9) < 0.5
    offsets = np.array([0, 4, 5, 9])

    def log_posterior(parameters):
        crf = LinearChainCRF(parameters[:2], parameters[2:].reshape(2, 2))
        total = -parameters @ parameters / 2
        for start, end in pairwise(offsets):
            paths = product([False, True], repeat=end - start)
            total -= np.logaddexp.reduce(
                [path_score(crf, features[start:end], path) for path in paths]
            )
            total += path_score(crf, features[start:end], labels[start:end])
        return total

    fitted = fit_crf(
        features, labels, offsets, LinearChainCRF(np.zeros(2), np.zeros((2, 2)))
    )
    optimum = np.concatenate([fitted.weights, fitted.transitions.ravel()])
    assert all(
        log_posterior(optimum + delta) < log_posterior(optimum)
        for delta in 0.01 * np.vstack([np.eye(6), -np.eye(6)])
    )


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    num_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@settings(deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(["a ", "a ", "a\n", "é#", "\n", "\r", "\x0b", " ", "😀"])
        ),
        min_size=1,
    )
)
def test_counts_match_python_reference(fragments):
    texts = list(map("".join, fragments))
    counts = Lines(pa.array(texts)).measure(PRIOR_MODEL)[:5]
    assert list(zip(*counts, strict=True)) == list(map(plain_counts, texts))


def make_corrupted_text(seed):
    """Return prose deliberately corrupted with symbols between the words."""
    words = make_prose(seed).split()
    return [" | ".join(words), "### ".join(words), "!! ".join(words).upper()][seed % 3]


def test_trained_model_keeps_prose_and_rejects_unseen_corrupted_text(spark):
    rows = [
        (
            n,
            (
                make_prose(n)
                if n % 2
                else f"{make_prose(-n, 8)}\n{make_corrupted_text(n)}"
            ),
        )
        for n in range(80)
    ]
    rows.append(
        (81, f"Home | News | Contact\n\n{make_prose(81)}\nAll rights reserved.")
    )
    docs_df = make_documents_df(spark, rows)
    labels_df = create_local_dataframe(
        spark, [(n, n % 2) for n in range(40)], "doc_id long, quality int"
    )
    scored_rows = collect_rows(
        score_quality(docs_df, fit_quality_model(docs_df, labels_df)),
        "doc_id",
        "kept",
        "boilerplate_lines",
    )
    assert all(kept == doc_id % 2 for doc_id, kept, _ in scored_rows)
    assert [lines for doc_id, _, lines in scored_rows if doc_id == 81] == [[0, 5]]


def test_score_quality_handles_edge_case_rows(spark):
    long_text = make_prose(1, 300_000) + "\n" + "a b c d e f " * 2
    docs_df = make_documents_df(spark, [*EDGE_CASE_ROWS, (1, long_text)]).withColumns(
        {"kept": lit("x"), "n_words": lit("x")}
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    rows = collect_rows(score_quality(docs_df), "text", "kept", *count_columns)
    assert len(rows) == len(EDGE_CASE_ROWS) + 1
    for text, kept, *counts in rows:
        assert tuple(counts) == plain_counts(text or "")
        assert not kept or counts[0] >= 10
    assert [kept for text, kept, *_ in rows if text == long_text] == [True]


def test_falls_back_to_prior_model_without_valid_labels(spark):
    rows = [("one\ntwo", [True]), ("one", [None]), ("one", None), (None, [True])]
    assert (
        fit_line_model(
            create_local_dataframe(spark, rows, "text string, content array<boolean>")
        )
        is PRIOR_MODEL
    )
    assert collect_rows(score_quality(make_documents_df(spark, []))) == []
