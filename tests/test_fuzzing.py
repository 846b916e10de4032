"""Fuzz the parsers with synthetic CSV records and mutated JSON, checking against results computed in Python."""

import json
import random
import re

from cartilha.plans.history import scan_deliveries
from cartilha.sources.csv_files import NULL_TOKENS
from cartilha.sources.deliveries import Archive
from cartilha.streaming.events import parse_and_validate_messages
from tests.builders import DAY, make_event_body, make_messages_df, table
from tests.support import collect_rows


def test_valid_csv_records_round_trip_through_archive_and_restored_files(
    spark, tmp_path
):
    rng = random.Random(0)
    tokens = [
        '"',
        '"',
        ",",
        "\n",
        "\r\n",
        "\r",
        "\\",
        " ",
        "\t",
        "#",
        "'",
        "a",
        "é",
        "🙂",
        "NA",
        "\0",
    ]

    def encode_csv_field(text: str) -> str:
        needs_quotes = re.search('[",\r\n]', text) or rng.random() < 0.2
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    input_rows = [
        ["".join(rng.choices(tokens, k=rng.randrange(5))) for _ in "abc"]
        for _ in range(5000)
    ]
    lines = [
        ",".join(
            [encode_csv_field(a), str(index), encode_csv_field(b), encode_csv_field(c)]
        )
        for index, (a, b, c) in enumerate(input_rows)
    ]
    archive = Archive(
        table(
            spark,
            "entregas_csv",
            [(n, "uf", DAY, "a,ano,b,c", line) for n, line in enumerate(lines)],
        )
    )
    column_types = {"ano": "bigint", "a": "string", "b": "string", "c": "string"}
    for deliveries in (archive.deliveries(), archive.restore(str(tmp_path / "inbox"))):
        parsed_rows = collect_rows(
            scan_deliveries(spark, deliveries, "uf", column_types).orderBy("ano"),
            "a",
            "b",
            "c",
        )
        for line, parsed_row, input_row in zip(
            lines, parsed_rows, input_rows, strict=True
        ):
            assert list(parsed_row) == [
                None if text in NULL_TOKENS else text for text in input_row
            ], repr(line)


def expected_rejection_reason(body: str) -> str | None:
    def reject_duplicate_keys(pairs: list[tuple]) -> dict:
        if len(dict(pairs)) < len(pairs):
            raise ValueError("repeated name")
        return dict(pairs)

    try:
        envelope = json.loads(
            body, object_pairs_hook=reject_duplicate_keys, parse_constant=int
        )
    except ValueError:
        return "json"
    if not isinstance(envelope, dict):
        return "json"
    for field, expected_type in (
        ("evento_id", str),
        ("timestamp", str),
        ("dados", dict),
    ):
        if not isinstance(envelope.get(field), expected_type):
            return field
    if not isinstance(envelope["dados"].get("sigla_uf"), str):
        return "sigla_uf"
    return (
        None
        if re.fullmatch(r'-?[0-9]+|"[0-9]+"', json.dumps(envelope["dados"].get("ano")))
        else "ano"
    )


def test_validation_of_mutated_bodies_matches_strict_json_parser(spark):
    rng = random.Random(0)
    tokens = [
        *"{}[]\",:\\'-+.e0 \n\t\f/",
        "",
        "",
        "null",
        "NaN",
        '"ano":1,',
        "\\u00e9",
        "é",
        "//",
        "\0",
    ]
    bodies = []
    for _ in range(20_000):
        body = make_event_body(ano=rng.choice([2024, "2024"]), extra=[1, {"a": True}])
        for _ in range(rng.randint(1, 2)):
            start = rng.choice([0, len(body), *rng.choices(range(len(body)), k=10)])
            body = body[:start] + rng.choice(tokens) + body[start + rng.randrange(2) :]
        bodies.append(body)
    for body, reason in collect_rows(
        parse_and_validate_messages(make_messages_df(spark, dict(enumerate(bodies)))),
        "body",
        "motivo",
    ):
        assert reason == expected_rejection_reason(body), repr(body)
