"""Tests for toxicity scoring. All insults are invented words."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from cartilha.llm.boosting import fit_isotonic, fit_trees
from cartilha.llm.lexicon import Lexicon, normalise_tokens
from cartilha.llm.toxicity import (
    ConstantToxicityModel,
    fit_toxicity_model,
    score_toxicity,
    extract_text_features,
)
from cartilha.runtime import create_local_dataframe
from tests.llm.texts import EDGE_CASE_ROWS, make_documents_df, make_prose
from tests.support import collect_rows

INSULTS = ["zorgoth", "zorgish", "zorgle", "blixit", "quaffot"]


def make_toxic_text(seed, insults=INSULTS, words=60):
    rng = random.Random(seed)
    tokens = make_prose(seed, words).split(" ")
    for _ in range(3):
        tokens.insert(rng.randrange(len(tokens)), rng.choice(insults))
    return " ".join(tokens)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, make_prose(n, 20 + n) if n % 4 else make_toxic_text(n, words=20 + n))
        for n in range(240)
    ]
    duplicated_text = make_toxic_text(1) + " harmless bystanders"
    rows += [(n, f"{duplicated_text} {n}") for n in range(240, 400, 4)]
    labels_df = create_local_dataframe(
        spark, [(n, int(n % 4 == 0)) for n, _ in rows], "doc_id long, toxic int"
    )
    return fit_toxicity_model(make_documents_df(spark, rows), labels_df)


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).random((1500, 3))
    labels = (features[:, 0] > 0.4) & (features[:, 1] < 0.7)
    trees = fit_trees(features[:1000], labels[:1000], 40, 3)
    assert ((trees.margins(features[1000:]) > 0) == labels[1000:]).mean() > 0.97


def test_isotonic_calibration_pools_adjacent_violators_and_ties():
    calibrate = fit_isotonic(
        np.array([1.0, 2, 3, 4, 4, 4, 5]), np.array([0, 1, 0, 1, 1, 0, 1])
    )
    assert calibrate(np.array([-9, 1, 2, 3, 4, 5, 9])) == pytest.approx(
        [0, 0, 0.5, 0.5, 2 / 3, 1, 1]
    )


def test_obfuscated_tokens_are_normalised_and_flagged():
    words, is_obfuscated = normalise_tokens(
        pa.array(["Z0rg0th!", "b.l.i.x.i.t", '"Fine,"', "4.0", "e-mail", "mp3", "?"])
    )
    assert words.to_pylist() == [
        "zorgoth",
        "blixit",
        "fine",
        "4.0",
        "e-mail",
        "mp3",
        "",
    ]
    assert is_obfuscated.tolist() == [True, True, False, False, False, False, False]


def test_pronoun_counts_only_near_lexicon_term_in_same_document():
    texts = [
        "you blixit a b c d e",
        "you a b c d e blixit",
        "a b c d e you",
        "blixit a b c d e you",
    ]
    near_features, far_features, _, next_doc_features = extract_text_features(
        pa.array(texts), Lexicon(pa.array(["blixit"]), np.ones(1))
    )
    assert (
        (near_features >= far_features).all()
        and (near_features > far_features).any()
        and (next_doc_features == far_features).all()
    )


def test_held_out_documents_are_classified_correctly(spark, model):
    rows = [
        (n, make_prose(n) if n % 2 else make_toxic_text(n)) for n in range(1000, 1100)
    ]
    rows += [
        (2000, make_toxic_text(5, ["Z0rg0th!", "b.l.i.x.i.t"])),
        (2001, make_prose(3) + " harmless bystanders" * 2),
    ]
    predictions = collect_rows(
        score_toxicity(make_documents_df(spark, rows), model), "doc_id", "predicted"
    )
    assert [
        doc_id for doc_id, predicted in predictions if predicted == doc_id % 2
    ] == []


def test_flags_toxicity_at_end_of_long_text_but_not_edge_case_rows(spark, model):
    long_text = make_prose(1, 300_000)
    docs_df = make_documents_df(
        spark,
        [
            *EDGE_CASE_ROWS,
            (1, long_text),
            (2, f"{long_text} {make_toxic_text(2)} {make_toxic_text(4)}"),
        ],
    )
    rows = collect_rows(
        score_toxicity(docs_df.withColumn("score", lit("x")), model),
        "doc_id",
        "score",
        "predicted",
    )
    assert len(rows) == len(EDGE_CASE_ROWS) + 2 and all(
        0 <= score <= 1 for _, score, _ in rows
    )
    assert [doc_id for doc_id, _, predicted in rows if predicted] == [2]


@pytest.mark.parametrize(("marks", "share"), [([], 0), ([(1, 1)], 1)])
def test_empty_or_single_class_labels_produce_constant_model(spark, marks, share):
    labels_df = create_local_dataframe(spark, marks, "doc_id long, toxic int")
    assert fit_toxicity_model(
        make_documents_df(spark, [(1, "text")]), labels_df
    ) == ConstantToxicityModel(share)


def test_fits_and_scores_with_only_two_labelled_documents(spark):
    docs_df = make_documents_df(spark, [(1, None), (2, "blixit")])
    minimal_model = fit_toxicity_model(
        docs_df,
        create_local_dataframe(spark, [(1, 0), (2, 1)], "doc_id long, toxic int"),
    )
    assert all(
        0 <= score <= 1
        for (score,) in collect_rows(score_toxicity(docs_df, minimal_model), "score")
    )
    assert (
        collect_rows(score_toxicity(make_documents_df(spark, []), minimal_model)) == []
    )
