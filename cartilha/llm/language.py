"""Language identification with string kernels.

Text similarity is the normalised blended-spectrum presence kernel, which measures the overlap of
character n-grams of all lengths up to `longest`. One kernel ridge regression
per language is fitted on the similarities to a few landmark texts (the Nyström approximation).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number

from cartilha.llm.arrays import (
    to_list_array,
    as_numpy,
    list_offsets,
    offsets_to_row_indices,
    to_ragged_bytes,
    row_sums,
    sorted_distinct,
)
from cartilha.llm.frames import sample_by_key, with_text_columns
from cartilha.runtime import materialize_as_parquet

UNDETERMINED = "und"

# Hashing n-grams into buckets bounds the model size regardless of how many scripts a corpus uses.
# The remaining 12 bits of a 32-bit key hold the row index within a slice.
_BUCKET_BITS = 20
_BUCKETS = 1 << _BUCKET_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# Block size for multiplying the presence matrix.
_BLOCK_ROWS, _BLOCK_COLUMNS = 256, 8192

# Each task returns one landmarks-by-landmarks matrix to the driver.
_AGGREGATION_TASKS = 8

# Digits, punctuation and whitespace say little about the language, so they all map to a space.
_ASCII_TO_LETTERS = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)


def hash_ngrams(texts: pa.Array, max_n: int) -> pa.ListArray:
    """Return the sorted, distinct hash buckets of each text's lowercase n-grams, for up to 4,096 texts."""
    padded = pc.binary_join_element_wise(
        " ", pc.utf8_lower(texts.cast(pa.string())), " ", ""
    )
    text_bytes = to_ragged_bytes(padded)[0].tobytes().translate(_ASCII_TO_LETTERS)
    code_points = np.frombuffer(text_bytes.decode().encode("utf-32-le"), np.uint32)
    row_keys = np.arange(len(texts), dtype=np.uint32) << _BUCKET_BITS
    rows = np.repeat(row_keys, as_numpy(pc.utf8_length(padded)))

    hashes = np.zeros(len(code_points), np.uint32)
    keys_by_length = []
    for offset in range(min(max_n, len(code_points))):
        num_ngrams = len(code_points) - offset
        hashes = (
            (hashes[:num_ngrams] ^ hashes[:num_ngrams] >> 15) + code_points[offset:]
        ) * _HASH_MULTIPLIER
        keys = rows[:num_ngrams] | hashes >> (32 - _BUCKET_BITS)
        keys_by_length.append(sorted_distinct(keys[rows[:num_ngrams] == rows[offset:]]))
    keys = sorted_distinct(np.concatenate(keys_by_length))
    return to_list_array(
        (keys & _BUCKETS - 1).astype(np.int32),
        np.append(keys.searchsorted(row_keys), len(keys)),
    )


class Landmarks:
    """Bit-packed presence matrix of the landmark texts, restricted to the buckets that occur in them."""

    def __init__(self, presence: pa.ListArray):
        offsets = list_offsets(presence)
        self.norms = np.sqrt(np.diff(offsets))
        self.buckets, rows = np.unique(
            as_numpy(presence.flatten()), return_inverse=True
        )
        landmark_ids = offsets_to_row_indices(offsets)
        self.bits = np.zeros((len(self.buckets), (len(presence) + 7) // 8), np.uint8)
        np.bitwise_or.at(
            self.bits,
            (rows, landmark_ids // 8),
            (128 >> landmark_ids % 8).astype(np.uint8),
        )

    def kernel(self, presence: pa.ListArray) -> np.ndarray:
        """Compute the similarity of each text to each landmark."""
        offsets = list_offsets(presence)
        buckets = as_numpy(presence.flatten())
        is_known = np.isin(buckets, self.buckets)
        rows = offsets_to_row_indices(offsets)[is_known]
        columns = self.buckets.searchsorted(buckets[is_known])
        shared_counts = np.zeros((len(presence), len(self.norms)))
        for start, block in self._blocks():
            in_block = (start <= columns) & (columns < start + len(block))
            dense = np.zeros((len(presence), len(block)), np.float32)
            dense[rows[in_block], columns[in_block] - start] = 1
            shared_counts += dense @ block
        return shared_counts / np.sqrt(np.diff(offsets))[:, None] / self.norms

    def own_kernel(self) -> np.ndarray:
        """Compute the pairwise similarities between landmarks."""
        return sum(block.T @ block for _, block in self._blocks()) / np.outer(
            self.norms, self.norms
        )

    def bucket_weights(self, coefficients: np.ndarray) -> np.ndarray:
        """Precompute bucket weights from the landmark coefficients so that scoring is one matrix product."""
        scaled = (coefficients / self.norms[:, None]).astype(np.float32)
        return np.concatenate([block @ scaled for _, block in self._blocks()])

    def _blocks(self) -> Iterator[tuple[int, np.ndarray]]:
        for start in range(0, len(self.buckets), _BLOCK_COLUMNS):
            bits = self.bits[start : start + _BLOCK_COLUMNS]
            yield start, np.unpackbits(bits, axis=1, count=len(self.norms)).astype(
                np.float32
            )


@dataclass(frozen=True)
class LanguageModel:
    """A linear language classifier. `weights` has one row per bucket and one column per language."""

    languages: tuple[str, ...]
    longest: int
    buckets: np.ndarray
    weights: np.ndarray

    def responses(self, texts: pa.Array) -> np.ndarray:
        """Score each text for each language by multiplying the sparse presence matrix by the weights."""
        presence = hash_ngrams(texts, self.longest)
        offsets = list_offsets(presence)
        bucket_to_row = np.full(_BUCKETS, -1, np.int32)
        bucket_to_row[self.buckets] = np.arange(len(self.buckets))
        rows = bucket_to_row[as_numpy(presence.flatten())]
        sums = [
            row_sums(np.append(column, 0)[rows], offsets) for column in self.weights.T
        ]
        return np.column_stack(sums) / np.sqrt(np.diff(offsets))[:, None]

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if not self.languages:
            return np.full(len(texts), UNDETERMINED), np.zeros(len(texts))
        scores = self.responses(texts)
        has_letter = as_numpy(pc.match_substring_regex(texts, r"\pL"))
        predictions = np.array(self.languages)[scores.argmax(axis=1)]
        return np.where(has_letter, predictions, UNDETERMINED), has_letter * scores.max(
            axis=1
        ).clip(0, 1)


def fit_language_model(
    labelled_df: DataFrame,
    longest: int = 4,
    landmarks: int = 512,
    ridge_penalty: float = 0.1,
    max_texts_per_language: int = 2000,
) -> LanguageModel:
    """Fit a model on `text` and `lang`, using at most `max_texts_per_language` distinct texts per language.

    Rows with a null language or no letters are ignored. Landmarks are split evenly across
    languages. If there are no training rows, the model predicts `und` for every text.
    """
    valid_df = labelled_df.select(col("lang").cast("string"), "text")
    valid_df = valid_df.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    sample = sample_by_key(
        valid_df, "text", max_texts_per_language, by="lang"
    ).distinct()
    sample = with_text_columns(
        sample, lambda texts: [hash_ngrams(texts, longest)], "grams array<int>"
    )
    sample = materialize_as_parquet(
        sample.select("lang", "grams", F.hash("text").alias("order"))
    )

    languages = tuple(
        sorted(row.lang for row in sample.select("lang").distinct().collect())
    )
    if not languages:
        return LanguageModel(
            (), longest, np.zeros(0, np.int32), np.zeros((0, 0), np.float32)
        )
    rank = row_number().over(Window.partitionBy("lang").orderBy("order", "grams"))
    landmarks_df = sample.withColumn("place", rank).filter(
        col("place") <= max(1, landmarks // len(languages))
    )
    basis = Landmarks(landmarks_df.select("grams").toArrow()["grams"].combine_chunks())

    normal_equations = _compute_normal_equations(sample, basis, languages)
    gram, rhs = np.hsplit(normal_equations, [len(basis.norms)])
    coefficients = (
        np.linalg.pinv(gram + ridge_penalty * basis.own_kernel(), 1e-12, hermitian=True)
        @ rhs
    )
    return LanguageModel(
        languages, longest, basis.buckets, basis.bucket_weights(coefficients)
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and its `score` from 0 to 1, using the full text as the only input.

    Texts that are null or have no letters get `und` with score 0. Ties go to the language that
    sorts first. All rows are preserved, including duplicates.
    """
    return with_text_columns(docs, model.predict, "lang_pred string, score double")


def _compute_normal_equations(
    sample: DataFrame, basis: Landmarks, languages: tuple[str, ...]
) -> np.ndarray:
    """Compute Kᵀ[K Y] from per-partition sums, for landmark similarities K and one-vs-rest targets Y."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(basis.norms), len(basis.norms) + len(languages)))
        for batch in batches:
            for start in range(0, len(batch), _BLOCK_ROWS):
                block = batch.slice(start, _BLOCK_ROWS)
                kernel = basis.kernel(block["grams"])
                targets = as_numpy(block["lang"])[:, None] == np.array(
                    languages, object
                )
                total += kernel.T @ np.hstack([kernel, targets])
        yield pa.record_batch({"total": [total.tobytes()]})

    totals = (
        sample.select("lang", "grams")
        .coalesce(_AGGREGATION_TASKS)
        .mapInArrow(aggregate_partition, "total binary")
    )
    return sum(np.frombuffer(row.total) for row in totals.collect()).reshape(
        len(basis.norms), -1
    )
