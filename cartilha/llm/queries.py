"""Queries that run the corpus operators with production settings on the tables in a data directory."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, coalesce, col, crc32, lit, sha2, size

from cartilha.llm.bpe import decode_documents, encode_documents
from cartilha.llm.context_tree import build_code_length_lookup, fit_context_tree
from cartilha.llm.extraction import extract_main_text
from cartilha.llm.frames import read_corpus
from cartilha.llm.language import fit_language_model, identify_languages
from cartilha.llm.lookups import apply_lookups
from cartilha.llm.near_duplicates import find_near_duplicates
from cartilha.llm.packing import pack_documents
from cartilha.llm.quality import fit_quality_model, score_quality
from cartilha.llm.secret_scan import find_secrets, fit_baseline_model
from cartilha.llm.toxicity import fit_toxicity_model, score_toxicity
from cartilha.llm.unigrams import build_unigram_lookup
from cartilha.llm.vector_search import build_index, search
from cartilha.llm.vocabulary import Vocabulary, get_tokenizer_path
from cartilha.sources.tables import read_table

PACKING_TOKENIZER = "byte_bpe_50k.json"
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"


def load_packing_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    return Vocabulary.from_tokenizer_json(
        get_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    )


def load_multilingual_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    return Vocabulary.from_rank_file(
        get_tokenizer_path(MULTILINGUAL_RANKS, tokenizer_dir)
    )


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC32 of `doc_id` assigns a row to `fold`. Rows with a null id are in every fold."""
    return coalesce(crc32(col("doc_id").cast("string")) % num_folds == fold, lit(True))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one fifth of the documents from training."""
    held_out = in_fold(0, 5)
    model = fit_language_model(
        read_table(spark, data_dir, "documents").filter(~held_out)
    )
    predictions = identify_languages(read_corpus(spark, data_dir), model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def secret_findings(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Locate and classify candidate secrets. Values are returned only as SHA-256 digests."""
    model = fit_baseline_model(
        spark, load_multilingual_vocabulary(tokenizer_dir).common_words()
    )
    findings = find_secrets(read_corpus(spark, data_dir), model, path="source")
    digest = sha2("value", 256).alias("value_sha256")
    return findings.select("doc_id", "start", "length", digest, "score", "is_secret")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, holding out one third of the documents from training."""
    held_out = in_fold(1, 3)
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    model = fit_toxicity_model(read_table(spark, data_dir, "documents"), labels)
    scored = score_toxicity(read_corpus(spark, data_dir), model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the 1,024-token sequences and a checksum of its token ids."""
    pieces = pack_documents(
        read_corpus(spark, data_dir), load_packing_vocabulary(tokenizer_dir)
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, content share and quality filter result."""
    model = fit_quality_model(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    scored = score_quality(read_corpus(spark, data_dir), model)
    return scored.select("doc_id", *count_cols, "base_failed", "kept", "content_share")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under the context tree model and a unigram baseline.

    Both models are ASCII case-insensitive, and one tenth of the documents is held out from training.
    """
    held_out = in_fold(0, 10)
    docs = read_corpus(spark, data_dir)
    training = docs.filter(~held_out)
    scored = apply_lookups(
        docs,
        [
            build_unigram_lookup(training),
            build_code_length_lookup(fit_context_tree(training)),
        ],
    )
    baseline_cols = ("n_tokens", "n_known", "train_tokens", "base_score")
    score = (-col("code_bits") * math.log10(2)).alias("score")
    return scored.select(
        "doc_id", held_out.alias("held_out"), *baseline_cols, score, "bits_per_byte"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster of exact and near duplicates, and its link count."""
    return find_near_duplicates(read_corpus(spark, data_dir))


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded bytes."""
    vocabulary = load_multilingual_vocabulary(tokenizer_dir)
    decoded = decode_documents(
        encode_documents(read_corpus(spark, data_dir), vocabulary), vocabulary
    )
    return decoded.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of every 50th `vec_id`."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return search(build_index(embeddings), embeddings.filter(col("vec_id") % 50 == 0))
