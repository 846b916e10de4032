"""A lexicon of toxic words and stems, learned from labelled documents in any language."""

import re
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    col,
    concat,
    explode,
    lit,
    sqrt,
    substring,
    when,
)

from cartilha.llm.arrays import (
    as_numpy,
    offsets_to_row_indices,
    release_arrow_memory,
    sorted_distinct,
    split_words,
)
from cartilha.llm.frames import SLICE_BYTES, text_spans

# Word prefixes serve as stems, covering inflected forms that may be missing from a small sample.
STEM_LENGTHS = (4, 5, 7)

_PUNCTUATION = string.punctuation + "¡¿«»„“”‘’…–—"

# Map leetspeak characters back to letters and remove separators.
_DEOBFUSCATION_TABLE = str.maketrans("013457@$!", "oieastasi", ".*_-")
_OBFUSCATED_PATTERN = re.compile(
    r"[^\W\d_]+(?:[013457@$!*]+[^\W\d_]+)+|(?:[^\W\d_][.*_-]){2,}[^\W\d_]"
)

_CONFIDENCE_Z = 1.645
_MIN_WEIGHT = 0.25


@dataclass(frozen=True)
class Lexicon:
    """Terms weighted from 0 (equally common in clean documents) to 1 (certainly toxic).

    Stems are marked with a trailing space, since words never contain one.
    """

    terms: pa.Array
    weights: np.ndarray

    def weigh(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's exact-match weight and the maximum weight of its stems."""
        stems = [
            pc.binary_join_element_wise(pc.utf8_slice_codeunits(words, 0, n), "", " ")
            for n in STEM_LENGTHS
        ]
        term_indices = pc.index_in(
            pa.concat_arrays([words, *stems]), self.terms
        ).fill_null(-1)
        weights = np.append(self.weights, 0.0)[as_numpy(term_indices)].reshape(
            1 + len(stems), len(words)
        )
        return weights[0], weights[1:].max(axis=0)


def normalise_tokens(tokens: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return lowercased, punctuation-trimmed, deobfuscated tokens and a mask of which were obfuscated.

    For example, `Id10t!` and `i.d.i.o.t` both normalise to `idiot`.
    """
    words = pc.utf8_trim(pc.utf8_lower(tokens.cast(pa.string())), _PUNCTUATION)
    obfuscated = ~as_numpy(pc.utf8_is_alpha(words))
    obfuscated[obfuscated] = [
        bool(_OBFUSCATED_PATTERN.fullmatch(word))
        for word in as_numpy(words.filter(obfuscated))
    ]
    deobfuscated = [
        word.translate(_DEOBFUSCATION_TABLE)
        for word in as_numpy(words.filter(obfuscated))
    ]
    return (
        pc.replace_with_mask(
            words, pa.array(obfuscated), pa.array(deobfuscated, pa.string())
        ),
        obfuscated,
    )


def learn_lexicons(
    sample: DataFrame,
    num_folds: int,
    base_rate: float,
    max_terms: int,
    seed_words: Sequence[str] = (),
) -> list[Lexicon]:
    """Learn lexicons from `text`, `label` and `fold`: one with each fold held out, then one on all folds.

    A term's weight measures how far the Wilson lower bound of its toxic rate exceeds `base_rate`.
    Seed words have weight 1. At most `max_terms` learned terms are collected to the driver.
    """
    stems = [concat(substring("word", 1, length), lit(" ")) for length in STEM_LENGTHS]
    count_cols = [
        f"{label}_{fold}" for fold in range(num_folds) for label in ("clean", "toxic")
    ]
    sums = [F.sum(name).alias(name) for name in count_cols]

    def compute_weight(held_out_fold: int) -> Column:
        clean, toxic = (
            sum(
                col(f"{label}_{fold}")
                for fold in range(num_folds)
                if fold != held_out_fold
            )
            for label in ("clean", "toxic")
        )
        excess = (_wilson_lower_bound(toxic, toxic + clean) - base_rate) / (
            1 - base_rate
        )
        return when(toxic > 1, excess).otherwise(0.0)

    top_terms = (
        _count_document_frequencies(sample, count_cols)
        .select(
            explode(array_distinct(array("word", *stems))).alias("term"), *count_cols
        )
        .groupBy("term")
        .agg(*sums)
        .select(
            "term", array(*map(compute_weight, range(num_folds + 1))).alias("weights")
        )
        .filter(array_max("weights") >= _MIN_WEIGHT)
        .orderBy(array_max("weights").desc(), "term")
        .limit(max_terms)
        .toArrow()
    )
    seeds, _ = normalise_tokens(pa.array(seed_words, pa.string()))
    terms = pa.concat_arrays(
        [seeds, top_terms["term"].combine_chunks().cast(pa.string())]
    )
    learned_weights = as_numpy(top_terms["weights"].combine_chunks().flatten()).reshape(
        -1, num_folds + 1
    )
    weights = np.vstack([np.ones((len(seeds), num_folds + 1)), learned_weights])
    return [
        Lexicon(terms.filter(column >= _MIN_WEIGHT), column[column >= _MIN_WEIGHT])
        for column in weights.T
    ]


def _count_document_frequencies(sample: DataFrame, count_cols: list[str]) -> DataFrame:
    """Return each word's document frequency by fold and label, as partial counts per slice of texts."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in text_spans(batch["text"], 4 * SLICE_BYTES):
                tokens = split_words(batch["text"][start:end])
                words = normalise_tokens(tokens.distinct)[0].dictionary_encode()
                word_ids = as_numpy(words.indices).astype(np.int64)[tokens.indices]
                word_doc_pairs = sorted_distinct(
                    word_ids * len(batch) + offsets_to_row_indices(tokens.offsets)
                )
                word_indices, doc_indices = np.divmod(word_doc_pairs, len(batch))
                bins = (
                    as_numpy(batch["tally"])[start + doc_indices]
                    * len(words.dictionary)
                    + word_indices
                )
                counts = np.bincount(
                    bins, minlength=len(count_cols) * len(words.dictionary)
                )
                yield pa.record_batch(
                    [words.dictionary, *np.split(counts, len(count_cols))],
                    ["word", *count_cols],
                )
                release_arrow_memory()

    indexed_df = sample.select(
        "text", (2 * col("fold") + col("label").cast("long")).alias("tally")
    )
    return indexed_df.mapInArrow(
        count_partition,
        ", ".join(["word string", *(f"{name} long" for name in count_cols)]),
    )


def _wilson_lower_bound(successes: Column, trials: Column) -> Column:
    z_squared = _CONFIDENCE_Z**2
    margin = _CONFIDENCE_Z * sqrt(
        successes * (trials - successes) / trials + z_squared / 4
    )
    return (successes + z_squared / 2 - margin) / (trials + z_squared)
