"""Detect and mask credentials using only Spark SQL functions.

A high-recall regex extracts candidates. A random forest then separates secrets from checksums,
identifiers and placeholders using candidate length, character transitions, dictionary coverage,
document path and surrounding context. Every step except computing offsets is row-local.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    element_at,
    expr,
    greatest,
    inline,
    left,
    lit,
    lower,
    posexplode_outer,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    right,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from cartilha.llm.forest import fit_forest_as_sql
from cartilha.llm.secret_examples import generate_synthetic_findings
from cartilha.runtime import materialize_as_parquet

MASK = "[SECRET]"

_CREDENTIAL_PATTERN = "pass(?:word|wd|phrase)?|pwd|secret|token|key|credentials?"
_ASSIGNMENT_PATTERN = r"""[:=][ \t]{0,3}["']?"""

# A private key may have headers, appear in a string literal with escaped newlines, or be truncated.
_PEM_LABEL_PATTERN = "[A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
_PEM_SEPARATOR_PATTERN = r"(?:\s|\\[rn])++"
_PEM_HEADER_PATTERN = rf"{_PEM_SEPARATOR_PATTERN}(?:Proc-Type|DEK-Info|Version|Comment): (?:[^\r\n\\-]++|-(?!-))*+"
_PEM_BODY_PATTERN = rf"""[A-Za-z0-9+/=\s\\"']++-----END {_PEM_LABEL_PATTERN}|(?:{_PEM_SEPARATOR_PATTERN}[A-Za-z0-9+/=]{{20,}}+)++"""

_CANDIDATE_PATTERN = "|".join(
    [
        f"-----BEGIN {_PEM_LABEL_PATTERN}(?:{_PEM_HEADER_PATTERN})*+(?:{_PEM_BODY_PATTERN})",
        r"(?<![\w+/-])(?:eyJ[\w-]++\.[\w-]++\.[\w-]++|AKIA[A-Z0-9]{16}\b"
        # URL passwords, values assigned to credential names, and long alphanumeric strings.
        r"|(?<=:)(?<=://[\w.-]{1,40}:)[^\s@/:]{4,}+(?=@)"
        rf"""|(?<={_ASSIGNMENT_PATTERN})(?<=(?i:{_CREDENTIAL_PATTERN})["']?[ \t]{{0,3}}{_ASSIGNMENT_PATTERN})[^\s"',;]{{6,}}+"""
        r"|(?=[\w+/-]{20})(?=[A-Za-z_+/-]*+\d)(?=[\d_+/-]*+[A-Za-z])[\w+/-]++={0,2})",
    ]
)

# Every candidate contains or follows one of these, so non-matching texts skip the slower regex.
_PREFILTER_PATTERN = r"[\d:=-]|AKIA|eyJ"

_CONTEXT_CHARS = 32

# Words common in placeholders and identifiers that a natural-language dictionary may lack.
CODE_WORDS = (
    "access api auth change changeme client config data default dummy env environ example get here "
    "key name none null pass password placeholder required sample secret settings string test token "
    "user value your"
).split()

# Credential prefixes used by well-known services.
_KNOWN_FORMAT_PATTERN = r"^(-----BEGIN|eyJ.*\.eyJ|AKIA|AIza|gh[pousr]_|github_pat_|glpat-|[sr]k_live_|sk-|xox[abpr]-)"

# Identifier components indicating that the associated value is not a secret.
_BENIGN_CONTEXT_PATTERN = r"(\b|_)(commit|sha\d*|md5|checksum|digest|hash|etag|uuid|id|integrity|cache|public)(\b|_)"


@dataclass(frozen=True)
class SecretModel:
    """A word dictionary and a random forest compiled to SQL over a feature struct named `candidate`."""

    dictionary: tuple[str, ...]
    forest: str
    secret_from: float = 0.5


def fit_secret_model(
    findings: DataFrame,
    words: Sequence[str],
    trees: int = 20,
    depth: int = 7,
    max_findings: int = 20_000,
) -> SecretModel:
    """Train the forest on at most `max_findings` findings, with lowercase `words` as the dictionary.

    `findings` contains reviewed `find_secrets` rows with `path`, `before`, `value`, `after` and the
    boolean label `is_secret`. Rows with a null value or label are dropped.
    """
    dictionary = tuple(sorted({*CODE_WORDS, *words}))
    input_cols = [
        coalesce(name, lit("")) for name in ("path", "before", "value", "after")
    ]
    features = _build_features(*input_cols, dictionary)
    sample = materialize_as_parquet(
        findings.filter(col("value").isNotNull() & col("is_secret").isNotNull())
        .orderBy(xxhash64(*input_cols, "is_secret"))
        .limit(max_findings)
        .select(features.alias("candidate"), col("is_secret").alias("label"))
    )
    if sample.isEmpty():
        raise ValueError("There is no labelled finding to learn from")
    feature_names = sample.schema["candidate"].dataType.names
    forest = fit_forest_as_sql(
        sample.select("candidate.*", "label"), feature_names, "candidate", trees, depth
    )
    return SecretModel(dictionary, forest)


def fit_baseline_model(spark: SparkSession, words: Sequence[str]) -> SecretModel:
    """Train a model on `generate_synthetic_findings` output, for teams with no reviewed findings yet."""
    return fit_secret_model(
        materialize_as_parquet(
            generate_synthetic_findings(spark, [*CODE_WORDS, *words])
        ),
        words,
    )


def find_secrets(
    docs: DataFrame, model: SecretModel, path: str | None = None
) -> DataFrame:
    """Scan each document's full text and return one row per candidate with the model's prediction.

    Output columns are `doc_id`, `start` (zero-based) and `length` in code points, `path` (from the
    column named by the `path` argument), `before`, `value`, `after`, `score` and `is_secret`. Null
    or empty texts yield no candidates. Documents with the same id, path and text are deduplicated.
    """
    digest = xxhash64("text").alias("digest")
    texts = docs.filter(col("text").rlike(_PREFILTER_PATTERN)).select(
        "doc_id", _path(path), digest, "text"
    )
    doc_key_cols = ("doc_id", "path", "digest")
    candidates = (
        _scan_candidates(texts, model)
        .select(*doc_key_cols, posexplode_outer("found"))
        .filter(col("pos").isNotNull())
        .select(*doc_key_cols, "pos", F.length("col.gap").alias("skipped"), "col.*")
        .drop("gap")
        .distinct()
    )
    length = F.length("value").cast("long")
    end = F.sum(col("skipped") + length).over(
        Window.partitionBy(*doc_key_cols).orderBy("pos")
    )
    is_secret = (col("score") >= model.secret_from).alias("is_secret")
    span_cols = ((end - length).alias("start"), length.alias("length"))
    return candidates.select(
        "doc_id", *span_cols, "path", "before", "value", "after", "score", is_secret
    )


def mask_secrets(
    docs: DataFrame, model: SecretModel, path: str | None = None, mask: str = MASK
) -> DataFrame:
    """Replace each secret in `text` with `mask`, preserving all rows, other text and other columns.

    Null texts stay null. No shuffle is required.
    """
    scanned = _scan_candidates(
        docs.select(struct("*").alias("doc"), _path(path), "text"), model
    )

    def mask_candidate(candidate: Column) -> Column:
        is_secret = candidate["score"] >= model.secret_from
        return concat(
            candidate["gap"], when(is_secret, mask).otherwise(candidate["value"])
        )

    masked = concat(
        array_join(transform("found", mask_candidate), ""), element_at("gaps", -1)
    )
    return scanned.select(inline(array(col("doc").withField("text", masked))))


def _path(column: str | None) -> Column:
    return (coalesce(col(column).cast("string"), lit("")) if column else lit("")).alias(
        "path"
    )


def _scan_candidates(texts: DataFrame, model: SecretModel) -> DataFrame:
    """Add `gaps` (text around candidates) and `found` (candidates with preceding gap, context and score)."""
    text, gaps = col("text"), col("gaps")
    split_text = struct(
        split(text, _CANDIDATE_PATTERN).alias("gaps"),
        regexp_extract_all(text, lit(_CANDIDATE_PATTERN), 0).alias("values"),
    )
    unsplit_text = struct(
        array(text).alias("gaps"), array().cast("array<string>").alias("values")
    )

    def add_context(value: Column, index: Column) -> Column:
        return struct(
            gaps[index].alias("gap"),
            right(gaps[index], lit(_CONTEXT_CHARS)).alias("before"),
            value.alias("value"),
            left(gaps[index + 1], lit(_CONTEXT_CHARS)).alias("after"),
        )

    def extract_features(candidate: Column) -> Column:
        return _build_features(
            col("path"),
            candidate["before"],
            candidate["value"],
            candidate["after"],
            model.dictionary,
        )

    return (
        # A generator is evaluated once per row; a projection could be inlined into the lambdas below.
        texts.select(
            "*",
            inline(
                array(
                    when(text.rlike(_PREFILTER_PATTERN), split_text).otherwise(
                        unsplit_text
                    )
                )
            ),
        )
        .withColumn("found", transform("values", add_context))
        .withColumn("features", transform("found", extract_features))
        .withColumn("scores", expr(f"transform(features, candidate -> {model.forest})"))
        .withColumn(
            "found",
            zip_with(
                "found",
                "scores",
                lambda candidate, score: candidate.withField("score", score),
            ),
        )
    )


def _build_features(
    path: Column,
    before: Column,
    value: Column,
    after: Column,
    dictionary: Sequence[str],
) -> Column:
    length = greatest(F.length(value), lit(1))

    def match_rate(pattern: str) -> Column:
        return regexp_count(value, lit(pattern)) / length

    dictionary_text = lit(f" {' '.join(dictionary)} ")
    tokens = regexp_extract_all(value, lit("[A-Z]?[a-z]{2,}|[A-Z]{3,}(?![a-z])"), 0)
    known_words = F.filter(
        tokens,
        lambda token: dictionary_text.contains(
            concat(lit(" "), lower(token), lit(" "))
        ),
    )
    identifier = regexp_extract(lower(before), r"(\w+)\W*$", 1)
    features = {
        "length": length,
        "transitions": match_rate(
            r"[a-z](?=[^a-z])|[A-Z](?=[^A-Z])|\d(?=\D)|[\W_](?=[A-Za-z\d])"
        ),
        "repeats": match_rate(r"(.)(?=\1)"),
        "digits": match_rate(r"\d"),
        "capitals": match_rate("[A-Z]"),
        "signs": match_rate(r"[\W_]"),
        "known_format": value.rlike(_KNOWN_FORMAT_PATTERN),
        "dictionary_coverage": F.length(array_join(known_words, "")) / length,
        "sample_path": path.rlike(
            r"(?i)(\b|_)(tests?|spec|examples?|samples?|fixtures?|docs?)(\b|_)"
        ),
        "settings_path": path.rlike(
            r"(?i)\.(env|ya?ml|json|ini|toml|properties|conf)$"
        ),
        "named_credential": identifier.rlike(f"({_CREDENTIAL_PATTERN}|bearer)$")
        | before.rlike(r"://[\w.-]+:$"),
        "named_harmless": identifier.rlike(_BENIGN_CONTEXT_PATTERN),
        "assigned": before.rlike(f"{_ASSIGNMENT_PATTERN}$"),
        "quoted": after.rlike("^[\"']"),
        "credential_nearby": concat_ws(" ", before, after).rlike(
            f"(?i){_CREDENTIAL_PATTERN}"
        ),
    }
    return struct(
        *(column.cast("double").alias(name) for name, column in features.items())
    )
