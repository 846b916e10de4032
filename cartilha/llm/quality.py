"""Document quality scoring based on line-level classification.

A conditional random field (CRF) labels each line as content or boilerplate, so ambiguous lines tend
to take their neighbours' label. A document is kept if its content share is high enough and it passes
two baseline rules on length and repetition. Words are split on ASCII whitespace and lines on `\\n`.
Blank lines are skipped.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_compact,
    col,
    octet_length,
    size,
    split,
    transform,
    xxhash64,
)

from cartilha.llm.arrays import (
    to_list_array,
    as_numpy,
    count_bytes,
    list_offsets,
    offsets_from_lengths,
    offsets_to_row_indices,
    row_sums,
    split_words,
)
from cartilha.llm.chain import LinearChainCRF, fit_crf
from cartilha.llm.frames import (
    sample_labelled_documents,
    text_spans,
    sanitise_text,
    with_text_columns,
)
from cartilha.runtime import materialize_as_parquet

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW_WORDS = 5
SYMBOLS = b"#*$%&|<>"

# Legal notice and website boilerplate phrases. Only matched in lines of at most _NOTICE_BYTES bytes.
_NOTICE_PATTERN = (
    "(?i)all rights reserved|licensed under|released under|copyright|©|privacy policy|"
    "terms of (use|service)|uses? cookies|click here|read more|sign (in|up) |subscribe to"
)
_NOTICE_BYTES = 160

# Line features and their weights before training. Positive weights favour the content label.
# Each `*_share` feature is a fraction of the line's word count.
PRIOR_WEIGHTS = {
    "constant": 0.0,
    "log_words": 0.7,
    "starts_with_capital": 0.5,
    "ends_sentence": 1.5,
    "symbol_share": -8.0,
    "letterless_share": -5.0,
    "shouted_share": -5.0,
    "exclaimed_share": -4.0,
    "stutter_share": -9.0,
    "repeated_share": -0.5,
    "duplicate": -1.0,
    "notice": -7.0,
    "first_or_last": -0.2,
}
PRIOR_MODEL = LinearChainCRF(
    np.array(list(PRIOR_WEIGHTS.values())), np.array([[0.5, -0.5], [-0.5, 0.5]])
)

# Training splits documents into chunks of this many lines, so limiting the chunk count bounds memory use.
_RUN_LINES = 16

_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "content_share double, boilerplate_lines array<int>"
)


class Lines:
    """The non-blank lines in a batch of texts, with their words and per-line statistics."""

    def __init__(self, texts: pa.Array):
        split_texts = pc.split_pattern(texts, "\n")
        all_lines = split_texts.flatten()
        line_offsets = list_offsets(split_texts)
        self.words = split_words(all_lines)
        self.filled = np.diff(self.words.offsets) > 0
        self.lines = all_lines.filter(self.filled)
        self.numbers = (
            np.arange(len(all_lines))
            - line_offsets[offsets_to_row_indices(line_offsets)]
        )[self.filled]
        self.lines_of_text = offsets_from_lengths(row_sums(self.filled, line_offsets))
        self.words_of_line = offsets_from_lengths(
            np.diff(self.words.offsets)[self.filled]
        )

        self.chars = self._per_line(as_numpy(pc.utf8_length(self.words.distinct)))
        self.symbols_of_word = count_bytes(self.words.distinct, SYMBOLS)
        self.repeated = row_sums(self._in_repeated_window(), self.words_of_line)
        self.duplicate = self._seen_before()

    def features(self) -> np.ndarray:
        vocab = self.words.distinct
        word_ids = self.words.indices
        starts = self.words_of_line[:-1]
        word_counts = np.diff(self.words_of_line)
        repeats_previous = word_ids == np.roll(word_ids, 1)
        repeats_previous[starts] = False
        doc_idx = offsets_to_row_indices(self.lines_of_text)
        line_idx = np.arange(len(word_counts))
        first_words = vocab.take(word_ids[starts])
        last_words = vocab.take(word_ids[starts + word_counts - 1])
        short_lines = pc.if_else(
            pc.less_equal(pc.binary_length(self.lines), _NOTICE_BYTES), self.lines, ""
        )
        is_all_caps = as_numpy(pc.utf8_is_upper(vocab)) & (
            as_numpy(pc.utf8_length(vocab)) > 2
        )
        columns = {
            "constant": np.ones(len(word_counts)),
            "log_words": np.log(word_counts.clip(max=50)),
            "starts_with_capital": _matches_regex(first_words, r"^\pP?\p{Lu}"),
            "ends_sentence": _matches_regex(last_words, r"[^!][.?!…。]['\"”)]?$"),
            "symbol_share": self._per_line(self.symbols_of_word > 0) / word_counts,
            "letterless_share": self._per_line(~_matches_regex(vocab, r"\pL"))
            / word_counts,
            "shouted_share": self._per_line(is_all_caps) / word_counts,
            "exclaimed_share": self._per_line(as_numpy(pc.ends_with(vocab, "!")))
            / word_counts,
            "stutter_share": row_sums(repeats_previous, self.words_of_line)
            / word_counts,
            "repeated_share": self.repeated / word_counts,
            "duplicate": self.duplicate,
            "notice": _matches_regex(short_lines, _NOTICE_PATTERN),
            "first_or_last": (line_idx == self.lines_of_text[doc_idx])
            | (line_idx + 1 == self.lines_of_text[doc_idx + 1]),
        }
        return np.column_stack([columns[name] for name in PRIOR_WEIGHTS])

    def measure(self, model: LinearChainCRF) -> list[np.ndarray | pa.Array]:
        is_content = model.decode(self.features(), self.lines_of_text)
        symbol_counts = self._per_line(self.symbols_of_word)
        line_metrics = (
            np.diff(self.words_of_line),
            self.chars,
            symbol_counts,
            self.duplicate,
            self.repeated,
        )
        totals = [row_sums(values, self.lines_of_text) for values in line_metrics]
        content_share = row_sums(self.chars * is_content, self.lines_of_text) / totals[
            1
        ].clip(min=1)
        boilerplate = to_list_array(
            self.numbers[~is_content],
            offsets_from_lengths(row_sums(~is_content, self.lines_of_text)),
        )
        return [*totals, content_share, boilerplate]

    def _per_line(self, word_values: np.ndarray) -> np.ndarray:
        return row_sums(word_values[self.words.indices], self.words_of_line)

    def _seen_before(self) -> np.ndarray:
        line_ids = as_numpy(self.lines.dictionary_encode().indices)
        _, first_idx = np.unique(
            offsets_to_row_indices(self.lines_of_text).astype(np.int64) << 32
            | line_ids,
            return_index=True,
        )
        return ~np.isin(np.arange(len(line_ids)), first_idx)

    def _in_repeated_window(self) -> np.ndarray:
        """Flag words in an n-gram that occurs more than once in the same text, using exact matching."""
        word_ids = self.words.indices
        end_offset = WINDOW_WORDS - 1
        doc_idx = offsets_to_row_indices(self.words_of_line[self.lines_of_text])
        starts = np.flatnonzero(doc_idx[:-end_offset] == doc_idx[end_offset:])
        ngrams = np.column_stack(
            [doc_idx[starts], *(word_ids[starts + i] for i in range(WINDOW_WORDS))]
        )
        binary_type = pa.binary(ngrams.itemsize * ngrams.shape[1])
        packed = pa.Array.from_buffers(
            binary_type, len(starts), [None, pa.py_buffer(ngrams.tobytes())]
        )
        ngram_ids = as_numpy(packed.dictionary_encode().indices)
        repeated_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
        is_repeated = np.zeros(len(word_ids), bool)
        for i in range(WINDOW_WORDS):
            is_repeated[repeated_starts + i] = True
        return is_repeated


def derive_weak_line_labels(labelled_docs: DataFrame) -> DataFrame:
    """Derive a `content` flag for each line from document-level labels (`text`, boolean `label`).

    Notices are never content. All other lines in a positive document are labelled as content,
    as are plain sentences in a negative document.
    """

    def is_content(line):
        is_notice = (octet_length(line) <= _NOTICE_BYTES) & line.rlike(_NOTICE_PATTERN)
        is_sentence = line.rlike(r"^\p{Lu}\p{Ll}[\p{L}\p{N} ,.;:'-]*[.?]$")
        has_repeated_word = line.rlike(r"(?<!\S)(\S++) \1 \1")
        return ~is_notice & (col("label") | is_sentence & ~has_repeated_word)

    return labelled_docs.select(
        "text", transform(split(sanitise_text(), "\n"), is_content).alias("content")
    )


def fit_line_model(labelled_docs: DataFrame, max_chunks: int = 4000) -> LinearChainCRF:
    """Fit the CRF on `text` and `content`, which holds one label per `\\n`-separated line.

    At most `max_chunks` chunks of up to 16 lines are collected to the driver. Rows without exactly one
    non-null label per line are skipped. Returns `PRIOR_MODEL` if there is no training data.
    """

    def extract_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in text_spans(batch["text"]):
                lines = Lines(batch["text"][start:end])
                labels = batch["content"][start:end].flatten().filter(lines.filled)
                positions = (
                    np.arange(len(labels))
                    - lines.lines_of_text[offsets_to_row_indices(lines.lines_of_text)]
                )
                chunk_offsets = np.append(
                    np.flatnonzero(positions % _RUN_LINES == 0), len(labels)
                )
                features = to_list_array(
                    lines.features().ravel(), chunk_offsets * len(PRIOR_WEIGHTS)
                )
                yield pa.record_batch(
                    {
                        "features": features,
                        "content": to_list_array(labels, chunk_offsets),
                    }
                )

    no_null_labels = size(array_compact("content")) == size("content")
    sample = (
        labelled_docs.select(sanitise_text().alias("text"), "content")
        .filter(no_null_labels & (size("content") == size(split("text", "\n"))))
        .mapInArrow(extract_chunks, "features array<double>, content array<boolean>")
        .orderBy(xxhash64("features", "content"))
        .limit(max_chunks)
        .toArrow()
    )
    line_labels = sample["content"].combine_chunks()
    features = as_numpy(sample["features"].combine_chunks().flatten()).reshape(
        -1, len(PRIOR_WEIGHTS)
    )
    return fit_crf(
        features,
        as_numpy(line_labels.flatten()),
        list_offsets(line_labels),
        PRIOR_MODEL,
    )


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_training_docs: int = 2000
) -> LinearChainCRF:
    """Fit the line model on at most `max_training_docs` documents labelled in `labels.quality`.

    Returns `PRIOR_MODEL` unless the sample contains both positive and negative examples.
    """
    sample = materialize_as_parquet(
        sample_labelled_documents(docs, labels, "quality", max_training_docs)
    )
    if sample.select("label").distinct().count() < 2:
        return PRIOR_MODEL
    return fit_line_model(derive_weak_line_labels(sample))


def score_quality(
    docs: DataFrame, model: LinearChainCRF = PRIOR_MODEL, min_content_share: float = 0.5
) -> DataFrame:
    """Add document-level quality metrics and the `kept` flag.

    - `n_words`, `word_chars`: the word count and total code points in those words.
    - `n_symbols`: the number of characters that are in `SYMBOLS`.
    - `n_dup_lines`: the number of lines that duplicate an earlier line.
    - `n_repeat_words`: the number of words in 5-grams that occur more than once.
    - `base_failed`: true if there are fewer than 10 words, or more than 20% are repeated.
    - `boilerplate_lines`: zero-based indices of the lines classified as boilerplate.
    - `content_share`: the fraction of `word_chars` in content lines.

    Null or empty texts get zero for all metrics and are rejected. Rows are scored independently.
    """
    with_metrics = with_text_columns(
        docs, lambda texts: Lines(texts).measure(model), _METRICS_SCHEMA
    )
    word_count = col("n_words")
    base_failed = (word_count < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * word_count
    )
    should_keep = ~base_failed & (col("content_share") >= min_content_share)
    return with_metrics.withColumns({"base_failed": base_failed, "kept": should_keep})


def _matches_regex(strings: pa.Array, pattern: str) -> np.ndarray:
    return as_numpy(pc.match_substring_regex(strings, pattern))
