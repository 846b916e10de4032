"""Tests for encoding, decoding and packing against per-document output of the tokenizer libraries."""

from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import col, expr, lit
from tokenizers import Tokenizer

from cartilha.llm.bpe import decode_documents, encode_documents
from cartilha.llm.packing import (
    ID_BYTES,
    Packer,
    Piece,
    assemble_sequences,
    pack_documents,
)
from cartilha.llm.queries import MULTILINGUAL_RANKS, PACKING_TOKENIZER
from cartilha.llm.vocabulary import (
    SPLIT_PATTERN,
    UNSPLIT_PATTERN,
    Vocabulary,
    pre_tokens,
    get_tokenizer_path,
)
from cartilha.runtime import create_local_dataframe
from tests.llm.texts import EDGE_CASE_ROWS, make_documents_df, make_prose
from tests.support import collect_rows

EDGE_CASE_FRAGMENTS = [
    " ",
    " ",
    "\n",
    "\t",
    "a",
    "à",
    "'s",
    "'",
    "1",
    ".",
    " ",
    " ",
    "　",
    "\x85",
    "\x1c",
    "😀",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join), min_size=1, max_size=4
)


@pytest.fixture(scope="module")
def multilingual():
    return Vocabulary.from_rank_file(get_tokenizer_path(MULTILINGUAL_RANKS))


@pytest.fixture(scope="module")
def english():
    return Vocabulary.from_tokenizer_json(get_tokenizer_path(PACKING_TOKENIZER))


@pytest.fixture(scope="module")
def encode(english):
    return english.text_encoder()


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(PACKING_TOKENIZER)))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, max_examples=300)
@given(texts=TEXTS)
def test_pre_tokenization_and_encoding_match_reference(encode, library, texts):
    pre_tokenized = pre_tokens(pa.array(texts))
    splits = [
        pre_tokenized.distinct.take(pre_tokenized.indices[start:end]).to_pylist()
        for start, end in pairwise(pre_tokenized.offsets)
    ]
    assert splits == [regex.findall(SPLIT_PATTERN, text) for text in texts]
    ids, offsets = encode(pa.array(texts))
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == list(
        map(library, texts)
    )


def test_long_whitespace_run_encoding_matches_reference(encode, library):
    texts = ["before it", "a" + " " * 1_100_000 + "b's end", "after it"]
    ids, offsets = encode(pa.array(texts))
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == list(
        map(library, texts)
    )


def test_common_words_returns_most_frequent_first(english):
    assert english.common_words(3) == ["the", "and", "that"]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.from_tokenizer_json(get_tokenizer_path("word_bpe_49k.json"))


def test_token_ids_match_reference_and_round_trip(spark, multilingual):
    rows = [
        *EDGE_CASE_ROWS,
        *((n, make_prose(n)) for n in range(60)),
        (60, make_prose(0, 200_000)),
        (61, "ab" * 20_000),
    ]
    docs_df = make_documents_df(spark, rows).withColumns(
        {"ids": lit("x"), "block": lit("x")}
    )
    decoded_df = decode_documents(
        encode_documents(docs_df, multilingual, block_bytes=4000), multilingual
    )
    reference_encode = multilingual.merger(SPLIT_PATTERN).encode_ordinary
    expected = Counter(
        (doc_id, tuple(reference_encode(text or "")), (text or "").encode())
        for doc_id, text in rows
    )
    assert (
        Counter(
            (doc_id, tuple(ids), bytes(text))
            for doc_id, ids, text in collect_rows(decoded_df)
        )
        == expected
    )


def test_invalid_token_ids_decode_to_null(spark, multilingual):
    valid_id = multilingual.ranks[b"a"]
    id_lists = [None, [], [valid_id, valid_id], [valid_id, None], [-1], [10**6]]
    decoded_df = decode_documents(
        create_local_dataframe(spark, [(ids,) for ids in id_lists], "ids array<int>"),
        multilingual,
    )
    assert [text for (text,) in collect_rows(decoded_df, "decoded")] == [
        None,
        b"",
        b"aa",
        None,
        None,
        None,
    ]


def test_encoding_fails_on_nondeterministic_input(spark, multilingual):
    nondeterministic_df = spark.range(4).select(
        col("id").alias("doc_id"),
        expr("reflect('java.util.UUID', 'randomUUID') AS text"),
    )
    with pytest.raises(PythonException, match="changed between two reads"):
        encode_documents(nondeterministic_df, multilingual).collect()


def test_empty_input_returns_no_rows(spark, english):
    empty_df = make_documents_df(spark, [])
    assert (
        collect_rows(decode_documents(encode_documents(empty_df, english), english))
        == []
    )
    assert collect_rows(pack_documents(empty_df, english)) == []


def test_pre_tokenization_matches_reference_across_unicode_versions(multilingual):
    code_points = [
        *range(0x80, 0x1000),
        *range(0x11D00, 0x11E00),
        *range(0x12000, 0x40000, 61),
    ]
    text = "".join(
        f"a{chr(code_point)}'s 1{chr(code_point)}'d " for code_point in code_points
    )
    pre_tokenized = pre_tokens(pa.array([text]))
    encode = multilingual.merger(UNSPLIT_PATTERN).encode_ordinary
    ids = [
        token
        for word in pre_tokenized.distinct.take(pre_tokenized.indices).to_pylist()
        for token in encode(word)
    ]
    assert ids == multilingual.merger(SPLIT_PATTERN).encode_ordinary(text)


def fill_packer(packer, lengths):
    for doc_id, length in enumerate(lengths):
        packer.add(Piece(doc_id, 0, length, bytes(ID_BYTES * length)))
        assert len(packer.open) <= packer.open_windows


def get_window_contents(windows):
    return [
        [(piece.doc_id, piece.length) for piece in window.pieces] for window in windows
    ]


def test_packer_uses_best_fit_and_evicts_fullest_window():
    packer = Packer(capacity=10, open_windows=2, max_padding=10)
    fill_packer(packer, [5, 7, 2, 6])
    assert get_window_contents(packer.closed) == [[(1, 7), (2, 2)]]
    assert get_window_contents(packer.open) == [[(3, 6)], [(0, 5)]]


@given(st.lists(st.integers(1, 40)), st.integers(1, 5), st.integers(0, 4))
def test_at_most_one_window_exceeds_max_padding(lengths, open_windows, max_padding):
    packer = Packer(16, open_windows, max_padding)
    fill_packer(packer, lengths)
    packer.pour_together()
    assert sum(window.room > max_padding for window in packer.closed) <= 1
    assert all(window.room >= 0 for window in packer.closed)
    assert sum(
        length for window in get_window_contents(packer.closed) for _, length in window
    ) == sum(lengths)


def test_every_token_is_packed_once_without_gaps(spark, english, library):
    rows = [
        *EDGE_CASE_ROWS,
        *((n, make_prose(n, 1 + n % 50)) for n in range(200)),
        (200, make_prose(0, 30_000)),
    ]
    docs_df = make_documents_df(spark, rows).withColumn("offset", lit("x"))
    pieces = pack_documents(
        docs_df, english, capacity=64, open_windows=4, max_padding=2
    ).collect()

    packed_tokens = Counter()
    positions_by_sequence = defaultdict(list)
    for piece in pieces:
        ids = np.frombuffer(piece.ids, "<u4").tolist()
        assert len(ids) == piece.length > 0
        packed_tokens.update(
            (piece.doc_id, piece.doc_tokens, *indexed_token)
            for indexed_token in enumerate(ids, piece.start)
        )
        positions_by_sequence[piece.sequence_id] += range(
            piece.offset, piece.offset + piece.length
        )
    expected_encodings = [(doc_id, [*library(text), 0]) for doc_id, text in rows]
    assert packed_tokens == Counter(
        (doc_id, len(ids), *indexed_token)
        for doc_id, ids in expected_encodings
        for indexed_token in enumerate(ids)
    )
    assert all(
        sorted(positions) == list(range(len(positions))) and len(positions) <= 64
        for positions in positions_by_sequence.values()
    )
    assert sum(len(positions) < 62 for positions in positions_by_sequence.values()) <= 1


def test_sequences_are_assembled_in_order_and_padded_unless_length_is_power_of_two(
    spark,
):
    def serialize_ids(*ids):
        return np.array(ids, "<u4").tobytes()

    rows = [
        (1, 2, 1, 7, serialize_ids(3)),
        (1, 0, 2, None, serialize_ids(1, 2)),
        (2, 0, 4, 8, serialize_ids(4, 5, 6, 7)),
    ]
    pieces_df = create_local_dataframe(
        spark,
        rows,
        "sequence_id long, offset long, length long, doc_id long, ids binary",
    )
    assert sorted(
        collect_rows(assemble_sequences(pieces_df, capacity=6, pad_id=300))
    ) == [
        (1, serialize_ids(1, 2, 3, 300, 300, 300), 3, [None, 7], [0, 2]),
        (2, serialize_ids(4, 5, 6, 7), 4, [8], [0]),
    ]
    assert collect_rows(assemble_sequences(pieces_df.limit(0))) == []
