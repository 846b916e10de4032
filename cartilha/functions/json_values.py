"""Strict JSON parsing and typed field extraction that returns null on a JSON type mismatch."""

import uuid

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    schema_of_variant,
    try_parse_json,
    try_variant_get,
    when,
)

from cartilha.functions.numbers import finite

# Random field name, so producers cannot spoof the sentinel.
_END_SENTINEL = f"end{uuid.uuid4().hex}"


def parse_document(text: Column | str) -> Column:
    """Parse JSON text into the variant `document` that the functions below expect.

    Spark's parser stops after the first value and ignores the rest. To detect trailing content,
    the text is parsed as the first element of an array whose second element is a sentinel.
    """
    return try_parse_json(concat(lit("["), text, lit(f',{{"{_END_SENTINEL}":0}}]')))


def is_strict_json(document: Column) -> Column:
    """Whether the text was exactly one JSON value, without repeated names."""
    return try_variant_get(document, f"$[1].{_END_SENTINEL}", "variant").isNotNull()


def is_object(document: Column, path: str) -> Column:
    return _get_field_type(document, path).startswith("OBJECT").eqNullSafe(True)


def is_absent(document: Column, path: str) -> Column:
    """Check whether the field is missing or an explicit null."""
    return _get_field(document, path, "string").isNull()


def string_at(document: Column, path: str) -> Column:
    return when(
        _get_field_type(document, path) == "STRING",
        _get_field(document, path, "string"),
    )


def integer_at(document: Column, path: str) -> Column:
    """Extract a number that fits in 64 bits and is written without a fraction or exponent."""
    return when(
        _get_field_type(document, path) == "BIGINT", _get_field(document, path, "long")
    )


def number_at(document: Column, path: str) -> Column:
    """Extract a number as a finite double. Quoted numbers and booleans return null."""
    is_number = ~_get_field_type(document, path).isin("STRING", "BOOLEAN")
    return finite(when(is_number, _get_field(document, path, "double")))


def _get_field(document: Column, path: str, data_type: str) -> Column:
    return try_variant_get(document, path.replace("$", "$[0]", 1), data_type)


def _get_field_type(document: Column, path: str) -> Column:
    return schema_of_variant(_get_field(document, path, "variant"))
