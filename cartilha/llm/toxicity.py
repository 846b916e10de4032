"""Score toxicity with gradient-boosted trees over a small set of dense document-level features.

Features include lexicon term densities, term proximity to second-person pronouns, and the rates of
uppercase words, punctuation and obfuscated words. Isotonic regression calibrates the tree margins
into probabilities. The lexicon, trees and calibration share one labelled sample, so each stage is
fit on out-of-fold output from the previous stage to avoid leakage.
"""

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, pmod

from cartilha.llm.arrays import (
    to_list_array,
    as_numpy,
    count_bytes,
    offsets_from_lengths,
    offsets_to_row_indices,
    row_reduce,
    row_sums,
    split_words,
)
from cartilha.llm.boosting import BoostedTrees, Calibration, fit_isotonic, fit_trees
from cartilha.llm.frames import sample_labelled_documents, text_spans, with_text_columns
from cartilha.llm.lexicon import Lexicon, learn_lexicons, normalise_tokens
from cartilha.llm.shingles import compute_shingle_sets
from cartilha.runtime import materialize_as_parquet

TOXICITY_THRESHOLD = 0.7

# Second-person pronouns in English, German, French, Spanish and Portuguese.
SECOND_PERSON = (
    "you your yours yourself you're u ur du dich dir dein deine euch tu toi ton ta tes te vous votre "
    "tú ti tus usted ustedes você vocês teu tua"
).split()

_PROXIMITY_WINDOW_WORDS = 4
_FOLDS = 5

# Term features are the weights at these ranks and the sums of all weights raised to these powers.
_RANKS = (1, 2, 4)
_POWERS = (4, 8)
_PASSAGE_WORDS = 500

# Fixed-point scale: summing integer thousandths keeps results independent of earlier texts in a slice.
_GRAINS = 1000


def extract_text_features(texts: pa.Array, lexicon: Lexicon) -> np.ndarray:
    """Return one dense feature vector per text. Texts with no words yield all zeros."""
    tokens = split_words(texts)
    words, is_obfuscated = normalise_tokens(tokens.distinct)
    lengths = np.diff(tokens.offsets)
    row_ids = offsets_to_row_indices(tokens.offsets)
    inverse_lengths = 1 / lengths.clip(min=1)

    def mean_per_text(token_values: np.ndarray) -> np.ndarray:
        return row_sums(token_values[tokens.indices], tokens.offsets) * inverse_lengths

    is_pronoun = as_numpy(pc.is_in(words, pa.array(SECOND_PERSON)))
    near_pronoun = np.zeros(len(row_ids), bool)
    pronoun_positions = np.flatnonzero(is_pronoun[tokens.indices])
    for distance in range(-_PROXIMITY_WINDOW_WORDS, _PROXIMITY_WINDOW_WORDS + 1):
        neighbours = (pronoun_positions + distance).clip(0, len(row_ids) - 1)
        near_pronoun[neighbours[row_ids[neighbours] == row_ids[pronoun_positions]]] = (
            True
        )

    columns = [
        np.log1p(lengths),
        mean_per_text(is_pronoun),
        mean_per_text(as_numpy(pc.utf8_is_upper(tokens.distinct))),
        mean_per_text(count_bytes(tokens.distinct, b"!?")),
        mean_per_text(count_bytes(tokens.distinct, string.punctuation.encode())),
        mean_per_text(is_obfuscated),
    ]
    word_ids = as_numpy(words.dictionary_encode().indices)
    word_weights, stem_weights = lexicon.weigh(words)
    for weights in (word_weights, stem_weights, np.maximum(word_weights, stem_weights)):
        match_positions = np.flatnonzero((weights > 0)[tokens.indices])
        near_pronoun_weights = (
            weights[tokens.indices[match_positions]] * near_pronoun[match_positions]
        )
        columns.append(
            row_sums(near_pronoun_weights, match_positions.searchsorted(tokens.offsets))
        )
        row_word_keys = (
            row_ids[match_positions].astype(np.int64) << 32
            | word_ids[tokens.indices[match_positions]]
        )
        first_positions = np.sort(
            match_positions[np.unique(row_word_keys, return_index=True)[1]]
        )
        columns += _extract_term_features(
            first_positions, weights[tokens.indices[first_positions]], tokens.offsets
        )
    return np.column_stack(columns)


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    trees: BoostedTrees
    calibration: Calibration

    def score(self, texts: pa.Array) -> np.ndarray:
        return self.calibration(
            self.trees.margins(extract_text_features(texts, self.lexicon))
        )


@dataclass(frozen=True)
class ConstantToxicityModel:
    """Constant-score fallback for training data that is empty or contains only one class."""

    toxic_share: float

    def score(self, texts: pa.Array) -> np.ndarray:
        return np.full(len(texts), self.toxic_share)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    seed_words: Sequence[str] = (),
    trees: int = 60,
    depth: int = 3,
    max_training_docs: int = 12_000,
    max_terms: int = 50_000,
) -> ToxicityModel | ConstantToxicityModel:
    """Train on at most `max_training_docs` documents whose `labels.toxic` is 0 or 1.

    Near-duplicates are removed; otherwise every rare word in a heavily duplicated text would look
    toxic. With only one class, the model always returns that label; with no labels, it returns 0.
    """
    sample = sample_labelled_documents(docs, labels, "toxic", max_training_docs)
    sample = materialize_as_parquet(
        with_text_columns(sample, _compute_minhash_keys, "family long")
        .groupBy("family", "label")
        .agg(F.min("text").alias("text"))
        .select("text", "label", pmod("family", lit(_FOLDS)).alias("fold"))
    )
    toxic_share = sample.agg(avg(col("label").cast("int"))).first()[0] or 0.0
    if toxic_share in (0, 1):
        return ConstantToxicityModel(toxic_share)

    *out_of_fold_lexicons, lexicon = learn_lexicons(
        sample, _FOLDS, toxic_share, max_terms, seed_words
    )
    features, targets, fold_ids = _extract_out_of_fold_features(
        sample, out_of_fold_lexicons
    )
    model = fit_trees(features, targets, trees, depth)
    margins = model.margins(features)
    for holdout_mask in (fold_ids == fold for fold in np.unique(fold_ids)):
        if not holdout_mask.all():
            fold_model = fit_trees(
                features[~holdout_mask], targets[~holdout_mask], trees, depth
            )
            margins[holdout_mask] = fold_model.margins(features[holdout_mask])
    return ToxicityModel(lexicon, model, fit_isotonic(margins, targets))


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel | ConstantToxicityModel,
    threshold: float = TOXICITY_THRESHOLD,
) -> DataFrame:
    """Add `score` (probability that the full text is toxic) and `predicted` (1 if `score >= threshold`).

    Null texts are scored as empty strings. Each row is scored on its text alone, and none are dropped.
    """
    scored = with_text_columns(docs, lambda texts: [model.score(texts)], "score double")
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _extract_term_features(
    positions: np.ndarray, weights: np.ndarray, word_offsets: np.ndarray
) -> list[np.ndarray]:
    """Compute top weights, weight sums and peak densities from each term's first occurrence per text.

    Density is the maximum over a sliding window, so a long text cannot dilute a toxic passage.
    """
    offsets = positions.searchsorted(word_offsets)
    row_ids = offsets_to_row_indices(offsets)
    ranks = np.arange(len(positions)) - offsets[row_ids] + 1
    sorted_weights = weights[np.lexsort((-weights, row_ids))]
    columns = [row_sums(sorted_weights * (ranks == rank), offsets) for rank in _RANKS]

    window_starts = np.maximum(
        positions.searchsorted(positions - _PASSAGE_WORDS, "right"), offsets[row_ids]
    )
    for scaled_weights in (
        np.rint(weights**power * _GRAINS).astype(np.int64) for power in _POWERS
    ):
        prefix_sums = offsets_from_lengths(scaled_weights)
        max_window_sums = row_reduce(
            np.maximum, prefix_sums[1:] - prefix_sums[window_starts], offsets
        )
        columns += [
            row_sums(scaled_weights, offsets),
            max_window_sums / np.diff(word_offsets).clip(1, _PASSAGE_WORDS),
        ]
    return columns


def _compute_minhash_keys(texts: pa.Array) -> list[np.ndarray]:
    """Return one MinHash value per text as a deduplication key shared by most of its near-duplicates."""
    return [
        np.array(
            [shingles[:1].sum() for shingles in compute_shingle_sets(texts)], np.uint64
        ).view(np.int64)
    ]


def _extract_out_of_fold_features(
    sample: DataFrame, out_of_fold_lexicons: list[Lexicon]
) -> tuple[np.ndarray, ...]:
    """Return each sampled text's features, label and fold, using the lexicon trained without that fold."""

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for fold, lexicon in enumerate(out_of_fold_lexicons):
                fold_batch = batch.filter(pc.equal(batch["fold"], fold))
                for chunk in (
                    fold_batch[start:end]
                    for start, end in text_spans(fold_batch["text"])
                ):
                    label_and_fold = [as_numpy(chunk["label"]), as_numpy(chunk["fold"])]
                    rows = np.column_stack(
                        [extract_text_features(chunk["text"], lexicon), *label_and_fold]
                    )
                    list_array = to_list_array(
                        rows.ravel(), np.arange(len(rows) + 1) * rows.shape[1]
                    )
                    yield pa.record_batch({"row": list_array})

    list_array = (
        sample.mapInArrow(extract_features, "row array<double>")
        .toArrow()["row"]
        .combine_chunks()
    )
    rows = as_numpy(list_array.flatten()).reshape(len(list_array), -1)
    # Sort for determinism: floating-point sums depend on row order, which depends on partitioning.
    rows = rows[np.lexsort(rows.T)]
    return rows[:, :-2], rows[:, -2], rows[:, -1]
