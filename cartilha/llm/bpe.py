"""Distributed byte-level BPE that encodes each distinct word in the corpus only once.

Texts are split into pre-tokens with their positions. All requests for a word are shuffled to one
shard, which encodes it; the token IDs are returned and reassembled by position (see `lookups`).
"""

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from cartilha.llm.arrays import (
    KeySequences,
    to_binary_array,
    to_list_array,
    as_numpy,
    hash_strings,
    list_offsets,
    offsets_from_lengths,
    to_ragged_bytes,
    row_sums,
    split_into_spans,
)
from cartilha.llm.lookups import BLOCK_BYTES, Lookup, apply_lookups
from cartilha.llm.vocabulary import UNSPLIT_PATTERN, Vocabulary, pre_tokens

_IDS_PER_BATCH = 1 << 20


def encode_documents(
    docs: DataFrame, vocabulary: Vocabulary, block_bytes: int = 2 * BLOCK_BYTES
) -> DataFrame:
    """Return `doc_id` and the token `ids` of each row's full text. Null or empty text has no tokens.

    Rows with a null or duplicate `doc_id` are encoded like any other.
    """

    def open_shard(_: None) -> Callable[[pa.Array], pa.Array]:
        encode = vocabulary.merger(UNSPLIT_PATTERN).encode_ordinary
        cached_words, encodings = pa.array([], pa.string()), pa.array(
            [], pa.list_(pa.int32())
        )

        def encode_words(words: pa.Array) -> pa.Array:
            nonlocal cached_words, encodings
            new_words = words.filter(pc.invert(pc.is_in(words, cached_words)))
            cached_words = pa.concat_arrays([cached_words, new_words])
            encodings = pa.concat_arrays(
                [encodings, pa.array(map(encode, as_numpy(new_words)), encodings.type)]
            )
            return encodings.take(pc.index_in(words, cached_words))

        return encode_words

    lookup = Lookup(
        pre_tokens, hash_strings, open_shard, _gather_token_ids, "ids array<int>"
    )
    return apply_lookups(docs, [lookup], block_bytes)


def decode_documents(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode `ids` into a binary `decoded` column using a map-side join with the token-byte table.

    The table is only as large as the vocabulary file. The result is null if `ids` is null or contains
    a null or unknown token ID.
    """
    token_table = vocabulary.token_bytes()

    @arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            lengths = as_numpy(pc.list_value_length(id_lists).fill_null(0))
            for start, end in split_into_spans(lengths, _IDS_PER_BATCH):
                ids = as_numpy(id_lists[start:end].flatten().fill_null(-1))
                offsets = offsets_from_lengths(lengths[start:end])
                tokens = token_table.take(
                    pa.array(ids, mask=(ids < 0) | (ids >= len(token_table)))
                )
                has_unknown = row_sums(as_numpy(tokens.is_null()), offsets) > 0
                data, token_offsets = to_ragged_bytes(tokens.fill_null(b""))
                texts = to_binary_array(data, token_offsets[offsets]).cast(pa.binary())
                yield pc.if_else(
                    has_unknown | as_numpy(id_lists[start:end].is_null()), None, texts
                )

    return encoded_df.withColumn("decoded", decode("ids"))


def _gather_token_ids(words: KeySequences, encodings: pa.Array) -> list[pa.Array]:
    ids_per_word = encodings.take(words.indices)
    return [
        to_list_array(ids_per_word.flatten(), list_offsets(ids_per_word)[words.offsets])
    ]
