import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from cartilha.llm.language import (
    Landmarks,
    LanguageModel,
    fit_language_model,
    identify_languages,
    hash_ngrams,
)
from cartilha.runtime import create_local_dataframe
from tests.llm.texts import EDGE_CASE_ROWS, SYLLABLES, make_documents_df, make_prose
from tests.support import collect_rows

LANGUAGES = {
    "ka": SYLLABLES,
    "ak": [syllable[::-1] for syllable in SYLLABLES],
    "ru": "да не по ли мы".split(),
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (make_prose(seed, 40, syllables), lang)
        for lang, syllables in LANGUAGES.items()
        for seed in range(30)
    ]
    rows += [(None, "xx"), ("123", "xx"), (make_prose(1), None)]
    labelled = create_local_dataframe(spark, rows, "text string, lang string")
    return fit_language_model(labelled, landmarks=30, max_texts_per_language=25)


def test_kernel_is_cosine_similarity_of_ngram_sets():
    texts = ["abab", "ba ab", "Ébé", "c"]

    def extract_ngrams(text):
        padded = f" {text.lower()} "
        return {
            padded[pos : pos + n]
            for n in (1, 2, 3)
            for pos in range(len(padded) - n + 1)
        }

    ngram_sets = list(map(extract_ngrams, texts))
    expected = np.array(
        [
            [len(a & b) / math.sqrt(len(a) * len(b)) for b in ngram_sets]
            for a in ngram_sets
        ]
    )
    features = hash_ngrams(pa.array(texts), 3)
    basis = Landmarks(features[:3])
    assert basis.kernel(features) == pytest.approx(expected[:, :3])
    assert basis.own_kernel() == pytest.approx(expected[:3, :3])

    coefficients = np.arange(6.0).reshape(3, 2)
    linear_model = LanguageModel(
        ("x", "y"), 3, basis.buckets, basis.bucket_weights(coefficients)
    )
    assert linear_model.responses(pa.array(texts)) == pytest.approx(
        expected[:, :3] @ coefficients, rel=1e-5
    )


def test_classifies_unseen_texts_even_when_languages_share_an_alphabet(spark, model):
    rows = [
        (make_prose(seed, 15, syllables), lang)
        for lang, syllables in LANGUAGES.items()
        for seed in range(100, 120)
    ]
    rows.append((make_prose(0, 200, LANGUAGES["ka"]).upper(), "ka"))
    predictions = identify_languages(
        create_local_dataframe(spark, rows, "text string, lang string"), model
    )
    assert model.languages == ("ak", "ka", "ru")
    assert all(
        lang == predicted and score > 0.5
        for lang, predicted, score in collect_rows(predictions.drop("text"))
    )


def test_handles_edge_case_rows_and_does_not_truncate_long_text(spark, model):
    long_text = "0 " * 1_500_000 + make_prose(7, 30, LANGUAGES["ru"])
    docs = make_documents_df(
        spark, [*EDGE_CASE_ROWS, (1, "12 + 3 = 15 !"), (2, long_text)]
    ).withColumn("score", lit("clash"))
    rows = collect_rows(identify_languages(docs, model), "doc_id", "lang_pred", "score")
    assert len(rows) == len(EDGE_CASE_ROWS) + 2 and all(
        0 <= score <= 1 for *_, score in rows
    )
    assert {(doc_id, score) for doc_id, lang, score in rows if lang == "und"} == {
        (n, 0) for n in (1, 9001, 9002, 9003)
    }
    assert [lang for doc_id, lang, _ in rows if doc_id == 2] == ["ru"]


def test_untrained_model_predicts_undetermined_language(spark):
    empty_df = create_local_dataframe(spark, [], "text string, lang string")
    untrained = fit_language_model(empty_df)
    assert collect_rows(identify_languages(empty_df, untrained)) == []
    assert collect_rows(
        identify_languages(make_documents_df(spark, [(1, "word")]), untrained)
    ) == [(1, "word", "und", 0)]
