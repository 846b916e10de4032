"""A smoothed unigram language model, used as the baseline for context tree scores."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from cartilha.llm.arrays import (
    KeySequences,
    as_numpy,
    hash_strings,
    row_sums,
    split_words,
)
from cartilha.llm.lookups import Lookup, count_keys

# Words never contain whitespace, so this token cannot collide with one.
_END_TOKEN = "\n"


def tokens(texts: pa.Array) -> KeySequences:
    """Split each text into ASCII-lowercased words and append an end token."""
    words = split_words(pc.ascii_lower(texts.cast(pa.string())))
    indices = np.insert(words.indices, words.offsets[1:], len(words.distinct))
    vocabulary = pa.concat_arrays([words.distinct, pa.array([_END_TOKEN])])
    return KeySequences(
        vocabulary, indices, words.offsets + np.arange(len(words.offsets))
    )


def build_unigram_lookup(training_docs: DataFrame, smoothing: float = 0.1) -> Lookup:
    """Count the tokens in `training_docs` and return a lookup that scores texts using those counts.

    The lookup outputs `n_tokens`, `n_known` (in-vocabulary tokens), `train_tokens` and `base_score`, the
    log10 probability with additive `smoothing`. All out-of-vocabulary tokens share a single bucket.
    """
    counts = count_keys(training_docs, tokens)
    total_tokens, vocab_size = counts.agg(
        coalesce(F.sum("count"), lit(0)), count("key")
    ).first()

    def score(sequences: KeySequences, lookup_results: pa.Array) -> list[np.ndarray]:
        token_counts = as_numpy(lookup_results)
        lengths = np.diff(sequences.offsets)
        log_probs = np.log10(
            (token_counts + smoothing) / (total_tokens + smoothing * (vocab_size + 1))
        )
        n_known = row_sums((token_counts > 0)[sequences.indices], sequences.offsets)
        return [
            lengths,
            n_known,
            np.full(len(lengths), total_tokens),
            row_sums(log_probs[sequences.indices], sequences.offsets),
        ]

    schema = "n_tokens long, n_known long, train_tokens long, base_score double"
    return Lookup(tokens, hash_strings, _build_shard_lookup, score, schema, counts)


def _build_shard_lookup(
    counts: pa.RecordBatch | None,
) -> Callable[[pa.Array], pa.Array]:
    if counts is None:
        return lambda words: pa.array(np.zeros(len(words), np.int64))
    return (
        lambda words: counts["count"]
        .take(pc.index_in(words, counts["key"]))
        .fill_null(0)
    )
