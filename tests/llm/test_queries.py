"""End-to-end tests of the production queries and pipeline against Python references and labels."""

import hashlib
import html
import math
import re
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from duckdb import connect

import corpus_pipeline
from cartilha.llm import queries
from cartilha.llm.secret_scan import MASK
from cartilha.llm.vocabulary import SPLIT_PATTERN
from cartilha.runtime import create_local_dataframe, materialize_as_parquet
from cartilha.sources.tables import table_path
from cartilha.sql import get_definition
from tests.llm.test_near_duplicates import apply_random_edits
from tests.llm.test_toxicity import make_toxic_text
from tests.llm.test_vector_search import recall_at_k
from tests.llm.texts import EDGE_CASE_ROWS, make_prose
from tests.support import assert_same_rows, assert_same_table, collect_rows


def read_table(data_dir, table):
    return pd.read_parquet(table_path(data_dir, table))


def assign_fold(doc_id, num_folds):
    return zlib.crc32(str(doc_id).encode()) % num_folds


def write_tables(data_dir, documents, labels):
    schemas = {
        "documents": pa.schema(
            {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
        ),
        "labels": pa.schema(
            {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
        ),
    }
    for (name, schema), rows in zip(schemas.items(), (documents, labels), strict=True):
        records = [dict(zip(schema.names, row, strict=False)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), table_path(str(data_dir), name)
        )
    return str(data_dir)


def test_language_detection_accuracy_on_held_out_documents(spark, small_data_dir):
    predictions = (
        queries.document_languages(spark, small_data_dir)
        .toPandas()
        .merge(read_table(small_data_dir, "documents"))
    )
    assert predictions.held_out.tolist() == [
        assign_fold(doc_id, 5) == 0 for doc_id in predictions.doc_id
    ]
    assert (predictions.lang == predictions.lang_pred)[
        predictions.held_out
    ].mean() >= 0.95


def test_toxicity_precision_and_recall_on_held_out_documents(spark, data_dir):
    predictions = (
        queries.toxicity_scores(spark, data_dir)
        .toPandas()
        .merge(read_table(data_dir, "labels"))
    )
    assert predictions.held_out.tolist() == [
        assign_fold(doc_id, 3) == 1 for doc_id in predictions.doc_id
    ]
    held_out = predictions[predictions.held_out]
    assert held_out.toxic[held_out.predicted == 1].mean() >= 0.9
    assert held_out.predicted[held_out.toxic == 1].mean() >= 0.7


def test_quality_counts_match_sql_definition(spark, data_dir):
    actual = queries.quality_verdicts(spark, data_dir).toArrow()
    connection = connect()
    connection.read_parquet(table_path(data_dir, "documents")).create_view("documents")
    expected = pa.table(connection.sql(get_definition("word_and_repetition_counts")))
    assert_same_table(actual.select(expected.column_names), expected)
    base_passed = (
        actual.to_pandas()
        .merge(read_table(data_dir, "labels"))
        .query("not base_failed")
    )
    assert (base_passed.kept == base_passed.quality).mean() >= 0.99


def test_unigram_scores_match_python_reference(spark, small_data_dir):
    documents = read_table(small_data_dir, "documents")
    tokens_by_doc = {
        row.doc_id: [*row.text.encode().lower().split(), None]
        for row in documents.itertuples()
    }
    counts = Counter(
        token
        for doc_id, tokens in tokens_by_doc.items()
        if assign_fold(doc_id, 10)
        for token in tokens
    )
    total = counts.total()

    def compute_metrics(tokens):
        score = sum(
            math.log10((counts[token] + 0.1) / (total + 0.1 * (len(counts) + 1)))
            for token in tokens
        )
        return len(tokens), sum(token in counts for token in tokens), total, score

    scored_rows = collect_rows(queries.language_model_scores(spark, small_data_dir))
    expected = [
        (doc_id, not assign_fold(doc_id, 10), *compute_metrics(tokens))
        for doc_id, tokens in tokens_by_doc.items()
    ]
    assert_same_rows([row[:6] for row in scored_rows], expected)
    assert all(-math.inf < row[6] < 0 for row in scored_rows)


def test_token_round_trip_digests_match_reference(spark, small_data_dir):
    encode = (
        queries.load_multilingual_vocabulary().merger(SPLIT_PATTERN).encode_ordinary
    )

    def compute_digests(text):
        return [
            hashlib.sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, encode(text))), text)
        ]

    documents = read_table(small_data_dir, "documents").itertuples()
    expected = [
        (row.doc_id, len(encode(row.text)), *compute_digests(row.text))
        for row in documents
    ]
    assert_same_rows(
        collect_rows(queries.token_round_trip(spark, small_data_dir)), expected
    )


def test_page_texts_match_article_element_text(spark, data_dir):
    def extract_article_text(page_html):
        blocks = re.split(
            r"<[^>]*>", page_html.partition("<article>")[2].partition("</article>")[0]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    expected = [
        (row.page_id, extract_article_text(row.html))
        for row in read_table(data_dir, "pages").itertuples()
    ]
    assert_same_rows(
        collect_rows(queries.page_texts(spark, data_dir), "page_id", "text"), expected
    )


def test_nearest_embeddings_meet_recall_target(spark, data_dir):
    vectors = np.stack(
        read_table(data_dir, "embeddings").sort_values("vec_id").embedding
    ).astype(float)
    results = collect_rows(queries.nearest_embeddings(spark, data_dir))
    assert len(results) == len(vectors) // 10 and recall_at_k(results, vectors) >= 0.9


def test_each_pipeline_stage_produces_expected_output(spark, tmp_path):
    training_rows = [
        (n, make_prose(n) if n % 4 else make_toxic_text(n)) for n in range(160)
    ]
    data_dir = write_tables(
        tmp_path, training_rows, [(n, 1, int(n % 4 == 0)) for n, _ in training_rows]
    )
    # The credential is fake, and the pipe-separated text is deliberately corrupted.
    secret = hashlib.sha1(b"made up").hexdigest()
    text_with_secret = f'{make_prose(501)} token = "{secret}" {make_prose(502)}'
    duplicated_text = make_prose(503, 200)
    rows = [
        (1, make_prose(500)),
        (1, make_prose(500)),
        (2, text_with_secret),
        (None, make_prose(506)),
        (4, apply_random_edits(duplicated_text, 0, 1)),
        (3, duplicated_text),
    ]
    rows += [
        (5, make_toxic_text(504)),
        (6, " | ".join(make_prose(505).split())),
        *EDGE_CASE_ROWS[:-1],
    ]
    schema = "doc_id long, text string, source string, n_chars long, kept string, score string"
    docs_df = input_df = create_local_dataframe(
        spark, [(*row, None, None, "x", "x") for row in rows], schema
    )

    ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize_as_parquet(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == input_df.dtypes
        ids_by_stage.append(
            sorted(doc_id or 0 for (doc_id,) in collect_rows(docs_df, "doc_id"))
        )
    assert ids_by_stage == [
        [0, 1, 1, 2, 3, 4, 5],
        [0, 1, 1, 2, 3, 4],
        [0, 1, 2, 3],
        [0, 1, 2, 3],
    ]

    pieces = (
        corpus_pipeline.pack(spark, docs_df, data_dir)
        .where("doc_id = 2")
        .orderBy("start")
        .collect()
    )
    assert all(piece.ids_crc32 == zlib.crc32(piece.ids) for piece in pieces)
    *token_ids, eos_id = np.frombuffer(
        b"".join(piece.ids for piece in pieces), "<u4"
    ).tolist()
    assert (
        queries.load_packing_vocabulary().merger(SPLIT_PATTERN).decode(token_ids),
        eos_id,
    ) == (text_with_secret.replace(secret, MASK), 0)


def test_pipeline_returns_no_rows_when_all_documents_are_filtered_out(spark, tmp_path):
    assert (
        collect_rows(
            corpus_pipeline.run(spark, write_tables(tmp_path, EDGE_CASE_ROWS[:3], []))
        )
        == []
    )


def test_cli_writes_padded_sequences_and_rejects_existing_output(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-1:])
    output_dir = str(tmp_path / "sequences")
    argv = [
        "--data",
        write_tables(tmp_path, [(1, make_prose(1, 20))], []),
        "--output",
        output_dir,
    ]
    corpus_pipeline.main(argv, spark)
    token_ids = (
        queries.load_packing_vocabulary()
        .merger(SPLIT_PATTERN)
        .encode_ordinary(make_prose(1, 20))
    )
    (sequence,) = spark.read.parquet(output_dir).collect()
    assert np.frombuffer(sequence.ids, "<u4").tolist() == token_ids + [0] * (
        1024 - len(token_ids)
    )
    assert (sequence.n_tokens, sequence.doc_ids) == (len(token_ids) + 1, [1])
    with pytest.raises(SystemExit):
        corpus_pipeline.main(argv, spark)


@pytest.mark.parametrize(
    ("own_limit", "most_bytes"), [(None, 7 << 20), ("1048576", 2 << 20)]
)
def test_pipeline_limits_arrow_batch_size_and_restores_session_config(
    spark, tmp_path, monkeypatch, own_limit, most_bytes
):
    def get_batch_sizes(docs_df):
        def measure_batches(batches):
            return (pa.record_batch({"bytes": [batch.nbytes]}) for batch in batches)

        return docs_df.coalesce(1).mapInArrow(measure_batches, "bytes long")

    session = spark.newSession()
    if own_limit:
        session.conf.set(corpus_pipeline.ARROW_BATCH_SETTING, own_limit)
    monkeypatch.setattr(corpus_pipeline, "drop_near_duplicates", get_batch_sizes)
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("sizes", corpus_pipeline.deduplicate)]
    )
    data_dir = write_tables(tmp_path, [(n, "word " * 20_000) for n in range(100)], [])

    sizes = [size for (size,) in collect_rows(corpus_pipeline.run(session, data_dir))]
    assert max(sizes) <= most_bytes < sum(sizes)
    assert session.conf.get(corpus_pipeline.ARROW_BATCH_SETTING, None) == own_limit
