"""Synthetic labelled findings to bootstrap the secret scanner until reviewed findings are available.

Every value is derived from a hash of its row number. None is a real credential.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    base64,
    coalesce,
    col,
    concat,
    concat_ws,
    format_string,
    get,
    initcap,
    left,
    lit,
    pmod,
    regexp_extract,
    regexp_replace,
    sequence,
    sha2,
    split,
    struct,
    substring,
    transform,
    unhex,
    upper,
    when,
    xxhash64,
)

# Keywords that precede a value, grouped by whether they indicate a credential.
_CONTEXT_KEYWORDS = {
    "credential": (
        "password",
        "db_password",
        "secret",
        "client_secret",
        "api_key",
        "apiKey",
        "access_key",
        "token",
        "auth_token",
        "credentials",
    ),
    "harmless": (
        "commit",
        "sha256",
        "md5",
        "checksum",
        "digest",
        "etag",
        "uuid",
        "request_id",
        "hash",
        "integrity",
        "cache_key",
        "public_key",
    ),
}
_ASSIGNMENTS = (' = "', "=", ": ", '": "', " = '", " = ", " ")
_PREFIXES = ("ghp_", "sk_live_", "xoxb-", "AIza", "glpat-")
_SAMPLE_PATHS = ("tests/test_login.py", "docs/setup.md")
_PATHS = (
    "",
    "",
    "",
    "src/client.py",
    "deploy/app.yaml",
    ".env",
    "notes.txt",
    *_SAMPLE_PATHS,
)
_PLACEHOLDERS = (
    "changeme",
    "your-api-key-here",
    "YOUR_ACCESS_TOKEN",
    "<password>",
    "${DB_PASSWORD}",
    "********",
    "xxxxxxxxxxxxxxxxxxxxxxxx",
    "os.environ.get(",
    "settings.SECRET_KEY",
    "required",
    "example",
)


def generate_synthetic_findings(
    spark: SparkSession, words: Sequence[str], num_rows: int = 3000
) -> DataFrame:
    """Generate findings (`path`, `before`, `value`, `after`, `is_secret`) using `words` as the vocabulary."""
    row_hash = sha2(col("id").cast("string"), 512)
    rows = spark.range(num_rows, numPartitions=1).select(
        "id",
        _random_choice(_PATHS, "path").alias("path"),
        _random_choice([*_CONTEXT_KEYWORDS, "prose"], "lead").alias("lead"),
        row_hash.alias("hex"),
        regexp_replace(base64(unhex(row_hash)), r"\s", "").alias("base64"),
        transform(sequence(lit(0), lit(8)), lambda i: _random_choice(words, i)).alias(
            "words"
        ),
    )
    key_name = coalesce(
        *(
            when(col("lead") == category, _random_choice(names, "name"))
            for category, names in _CONTEXT_KEYWORDS.items()
        )
    )
    assignment = coalesce(
        concat(key_name, _random_choice(_ASSIGNMENTS, "assignment")), lit("")
    )
    before = concat_ws(" ", F.slice("words", 5, 3), assignment)
    after = concat_ws(
        " ", regexp_extract(assignment, "[\"']$", 0), F.slice("words", 8, 2)
    )

    variants = [
        struct(value.alias("value"), lit(label).alias("is_secret"))
        for value, label in _build_synthetic_values()
    ]
    finding = get(array(variants), (col("id") % len(variants)).cast("int"))
    findings = rows.withColumns({"before": before, "after": after, "finding": finding})
    return findings.select(
        "path", "before", "finding.value", "after", "finding.is_secret"
    )


def _build_synthetic_values() -> list[tuple[Column, Column | bool]]:
    """Return a (value expression, `is_secret` label) pair for each type of synthetic value.

    Values in a known credential format are always secrets. Random strings are secrets if they follow
    a credential keyword, as are human-style passwords outside tests and documentation.
    """
    words = col("words")
    has_credential_keyword = col("lead") == "credential"
    length = _random_choice(("20", "24", "32", "40", "48", "64"), "length").cast("int")
    alphanumeric = regexp_replace("base64", "[+/=]", "")
    number = pmod(xxhash64("id"), lit(3000)).cast("string")
    symbol = _random_choice(("!", "#", "_", ""), "sign")
    password = concat(initcap(words[0]), symbol, number, substring(alphanumeric, 1, 2))
    pem_block = format_string(
        "-----BEGIN %1$s-----\n%2$s\n-----END %1$s-----", lit("PRIVATE KEY"), "base64"
    )
    return [
        (concat(_random_choice(_PREFIXES, "prefix"), left(alphanumeric, length)), True),
        (concat(lit("AKIA"), upper(substring(alphanumeric, 1, 16))), True),
        (regexp_replace(alphanumeric, r"^(.{16})(.{24})(.*)", "eyJ$1.eyJ$2.$3"), True),
        (pem_block, True),
        (left("hex", length), has_credential_keyword),
        (upper(left("hex", length)), has_credential_keyword),
        (left("base64", length), has_credential_keyword),
        (left(alphanumeric, length), has_credential_keyword),
        (
            regexp_replace(
                "hex", r"^(.{8})(.{4})(.{4})(.{4})(.{12}).*", "$1-$2-$3-$4-$5"
            ),
            has_credential_keyword,
        ),
        (password, has_credential_keyword & ~col("path").isin(*_SAMPLE_PATHS)),
        (_random_choice(_PLACEHOLDERS, "placeholder"), False),
        (concat_ws("_", words[0], words[1]), False),
        (
            concat(
                words[0],
                initcap(words[1]),
                initcap(words[2]),
                number,
                initcap(words[3]),
            ),
            False,
        ),
        (
            concat_ws(
                "/",
                lit(""),
                words[0],
                number,
                concat_ws("-", words[1], words[2], words[3]),
            ),
            False,
        ),
    ]


def _random_choice(choices: Sequence[str], salt: str | Column) -> Column:
    index = pmod(xxhash64("id", lit(salt)), lit(len(choices))).cast("int")
    return get(split(lit("\t".join(choices)), "\t"), index)
