"""Tests for secret detection and masking. All credentials are fake and grant no access."""

import hashlib
import random
import re
import string

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from cartilha.llm.secret_scan import (
    MASK,
    find_secrets,
    fit_secret_model,
    mask_secrets,
    fit_baseline_model,
)
from cartilha.runtime import create_local_dataframe
from tests.llm.texts import EDGE_CASE_ROWS, make_documents_df, make_prose
from tests.support import assert_same_rows, collect_rows

FINDINGS_SCHEMA = (
    "path string, before string, value string, after string, is_secret boolean"
)


def make_random_string(seed, length, alphabet=string.ascii_letters + string.digits):
    return "".join(random.Random(seed).choices(alphabet, k=length - 1)) + "7"


def digest(seed):
    return hashlib.sha1(str(seed).encode()).hexdigest()


@pytest.fixture(scope="module")
def model(spark):
    return fit_baseline_model(
        spark, re.findall("[a-z]{3,}", make_prose(0, 1200).lower())
    )


def test_distinguishes_held_out_secrets_from_similar_non_secrets(spark, model):
    def generate_cases(seed):
        pem_marker = "-----{} RSA PRIVATE KEY-----"
        yield True, f'token = "{digest(seed)}"'
        yield True, f"export STORAGE_SECRET={make_random_string(seed, 40)}"
        yield True, f"ghp_{make_random_string(seed, 36)}"
        yield True, f"AKIA{make_random_string(seed, 16, string.ascii_uppercase)}"
        yield True, f"Authorization: Bearer {make_random_string(seed, 32)}"
        yield True, f'"password": "Kalomi#{seed}1x"'
        yield True, f"postgres://admin:{make_random_string(seed, 14)}@db.example.com/app"
        yield True, f"{pem_marker.format('BEGIN')}\n{make_random_string(seed, 64)}\n{make_random_string(-seed, 64)}\n{pem_marker.format('END')}"
        yield False, f"commit {digest(seed)}"
        yield False, f'sha256 = "{digest(seed)}"'
        yield False, digest(seed)
        yield False, 'api_key = "your-api-key-here"'
        yield False, "password = ${ADMIN_PASSWORD}"
        yield False, f"kaloMineSutari{seed}PodevaKami"
        yield False, f"https://example.com/kalo/20{seed}/mine-suta-ripo-deva"

    rows = [
        (int(is_secret), f"{make_prose(seed, 9)} {snippet} {make_prose(-seed, 9)}")
        for seed in range(10, 20)
        for is_secret, snippet in generate_cases(seed)
    ]
    findings = collect_rows(
        find_secrets(make_documents_df(spark, rows), model),
        "doc_id",
        "is_secret",
        "before",
        "value",
    )
    assert len(findings) == len(rows)
    assert [
        finding for label, predicted, *finding in findings if predicted != label
    ] == []


def test_offsets_locate_values_and_masking_changes_only_secrets(spark, model):
    text = f'😀 é token = "{digest(1)}" commit {digest(2)} {make_prose(1, 100_000)} key={make_random_string(3, 32)}'
    masked_text = text.replace(digest(1), MASK).replace(make_random_string(3, 32), MASK)
    conflicting_columns = dict.fromkeys(
        ("doc", "path", "gaps", "found", "values", "score", "candidate"), lit("x")
    )
    docs_df = make_documents_df(
        spark, [*EDGE_CASE_ROWS, (1, text), (1, text)]
    ).withColumns(conflicting_columns)

    findings = collect_rows(find_secrets(docs_df, model), "start", "length", "value")
    assert len(findings) == 3 and all(
        text[start : start + length] == value for start, length, value in findings
    )
    masked_df = mask_secrets(docs_df, model)
    assert masked_df.columns == docs_df.columns
    assert_same_rows(
        collect_rows(masked_df, "doc_id", "text"),
        [*EDGE_CASE_ROWS, (1, masked_text), (1, masked_text)],
    )


def test_private_keys_are_fully_masked_across_formats(spark, model):
    def make_private_key(label, line_end="\n", headers=(), include_footer=True):
        lines = [
            f"-----BEGIN {label}-----",
            *headers,
            *(make_random_string(seed, 64) for seed in range(25)),
        ]
        return line_end.join(
            [*lines, "AbC1==", f"-----END {label}-----"] if include_footer else lines
        )

    cases = [
        (
            '{"private_key": "%s\\n", "client": "kalo"}',
            make_private_key("PRIVATE KEY", "\\n"),
        ),
        ('pem = "%s";', make_private_key("EC PRIVATE KEY", '\\n" +\n    "')),
        (
            "%s",
            make_private_key(
                "RSA PRIVATE KEY",
                headers=["Proc-Type: 4,ENCRYPTED", "DEK-Info: AES-128-CBC,0A1B", ""],
            ),
        ),
        (
            "Mine: %s",
            make_private_key(
                "PGP PRIVATE KEY BLOCK", "\r\n", ["Version: Kalo v2.0 (test)", ""]
            ),
        ),
        (
            "%s\nand here the page was cut off",
            make_private_key("OPENSSH PRIVATE KEY", include_footer=False),
        ),
        (
            "%s",
            make_private_key("PRIVATE KEY", include_footer=False)
            + f"\n{make_random_string(0, 64)}" * 20_000,
        ),
    ]
    text_without_key = "It opens with -----BEGIN PRIVATE KEY-----, and closes with -----END PRIVATE KEY-----."
    docs_df = make_documents_df(
        spark,
        enumerate(
            [*(template % secret for template, secret in cases), text_without_key]
        ),
    )
    expected = [*(template % MASK for template, _ in cases), text_without_key]
    assert [
        text[:200] for _, text in sorted(collect_rows(mask_secrets(docs_df, model)))
    ] == expected


def test_handles_text_containing_only_candidates(spark, model):
    findings_df = find_secrets(
        make_documents_df(spark, [(1, "\n".join(map(digest, range(20_000))))]), model
    )
    assert collect_rows(
        findings_df.agg(count("*"), F.max("start"), F.max("is_secret"))
    ) == [(20_000, 41 * 19_999, False)]


def test_query_plans_have_no_python_operators(spark, model, capsys):
    docs_df = spark.range(0).select(
        col("id").alias("doc_id"), col("id").cast("string").alias("text")
    )
    for result_df in (find_secrets(docs_df, model), mask_secrets(docs_df, model)):
        result_df.explain()
        plan = capsys.readouterr().out
        assert collect_rows(result_df) == [] and not [
            keyword for keyword in ("Python", "Arrow", "UDF", "RDD") if keyword in plan
        ]


def test_reviewed_findings_replace_baseline_training_data(spark):
    reviewed_findings = [
        (path, "key = ", digest(n), None, path == "app.py")
        for n in range(60)
        for path in ("app.py", "tests/a.py")
    ]
    reviewed_findings += [
        (None, None, None, None, True),
        ("app.py", "", "value", "", None),
    ]
    custom_model = fit_secret_model(
        create_local_dataframe(spark, reviewed_findings, FINDINGS_SCHEMA),
        [],
        trees=9,
        depth=3,
    )
    docs_df = create_local_dataframe(
        spark,
        [(1, f"key = {digest(99)}", path) for path in ("b.py", "tests/b.py")],
        "doc_id long, text string, file string",
    )
    assert dict(
        collect_rows(
            find_secrets(docs_df, custom_model, path="file"), "path", "is_secret"
        )
    ) == {"b.py": True, "tests/b.py": False}
    with pytest.raises(ValueError, match="no labelled finding"):
        fit_secret_model(create_local_dataframe(spark, [], FINDINGS_SCHEMA), [])
