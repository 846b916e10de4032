"""Read delivered CSV files: usually gzipped, with a header, doubled quotes and multiline fields.

Gzip is not splittable, so a large delivery should be a directory of many files, each with its own
header.
"""

import csv
from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    format_string,
    lit,
    octet_length,
    raise_error,
    replace,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from cartilha.functions.numbers import parse_integer, parse_number
from cartilha.functions.text import named, quoted
from cartilha.operators.joins import union_all
from cartilha.runtime import run_concurrently
from cartilha.sources.files import Location

# Field values treated as null, whether or not they are quoted.
NULL_TOKENS = ("", "NA", "N/A", "NULL", "null", "NaN", "nan")

# A doubled quote is the only escape. Without the last option, Spark drops NUL characters in quotes.
_DIALECT = {
    "header": True,
    "multiLine": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
}

# Column where Spark stores the raw text of records whose field count differs from the header's.
_CORRUPT_RECORD_COLUMN = "_uneven_record"
_STRICT_OPTIONS = {
    "enforceSchema": False,
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    "unescapedQuoteHandling": "RAISE_ERROR",
}
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'

# Inferred types, from the narrowest to the widest.
_INFERRED_TYPES = ("bigint", "double", "string")


def replace_null_tokens(name: str) -> Column:
    return expr(f"if({quoted(name)} IN {NULL_TOKENS}, NULL, {quoted(name)})")


def cast_field(name: str, dtype: str) -> Column:
    """Cast a raw string column to the SQL type `dtype`. Null tokens and invalid values become null."""
    if dtype == "bigint":
        return parse_integer(name)
    if dtype == "double":
        return parse_number(name)
    return replace_null_tokens(name).try_cast(dtype)


def cast_fields(raw_df: DataFrame, dtypes: Mapping[str, str]) -> DataFrame:
    """Cast raw string columns to `dtypes`, adding any missing declared columns as null."""
    missing = {
        name: lit(None).cast(dtype)
        for name, dtype in dtypes.items()
        if name not in raw_df.columns
    }
    present = {
        name: cast_field(name, dtype)
        for name, dtype in dtypes.items()
        if name not in missing
    }
    return raw_df.withColumns(present | missing)


def inferred_type(name: str) -> Column:
    """Build an aggregate that infers the narrowest type for a raw column, or `double` if it is all null."""
    type_rank = (
        when(parse_integer(name).isNotNull(), 0)
        .when(parse_number(name).isNotNull(), 1)
        .when(replace_null_tokens(name).isNotNull(), 2)
    )
    return lit(list(_INFERRED_TYPES))[coalesce(F.max(type_rank), lit(1))]


def read_fields(spark: SparkSession, path: str, one_header: bool = False) -> DataFrame:
    """Read a CSV file or directory with every column as a raw string.

    Columns are matched by header name, so files may have different columns or column orders.
    With `one_header`, only the first header is read up front, which suits directories with many
    part files; the job then fails on any file with a different header.

    Missing trailing fields are null. A record with an extra field or an unescaped quote fails
    the job to prevent data loss; see also `require_closed_quotes`.
    """
    files = Location(spark, path).data_files()
    paths_by_header = defaultdict(list)
    if one_header:
        paths_by_header[
            next(filter(None, map(Location.first_line, files)), None)
        ].append(path)
    else:
        for header, uri in run_concurrently(
            spark, lambda file: (file.first_line(), file.uri), files
        ):
            paths_by_header[header].append(uri)
    dfs = [
        _scan_csv(spark, header, paths)
        for header, paths in paths_by_header.items()
        if header
    ]
    if not dfs:
        raise ValueError(f"No CSV header found at {path}")
    return union_all(dfs)


def require_closed_quotes(spark: SparkSession, path: str) -> None:
    """Raise ValueError if a file ends inside a quoted field. Requires a full scan.

    An unclosed quote in the last column is the only malformed input that `read_fields` cannot
    detect: the rest of the file, including line breaks, is parsed as that field.
    """
    lines_df = spark.read.text(path, recursiveFileLookup=True)
    quote_count = octet_length("value") - octet_length(replace("value", lit('"')))
    counts_df = lines_df.groupBy("_metadata.file_path").agg(
        F.sum(quote_count).alias("quotes")
    )
    if unclosed := counts_df.filter(col("quotes") % 2 == 1).first():
        raise ValueError(
            f"Malformed CSV record: a quote is never closed in {unclosed.file_path}"
        )


def infer_types(raw_df: DataFrame) -> dict[str, str]:
    """Infer each column's type from all of its values. Requires a full scan."""
    dtypes = raw_df.agg(*map(inferred_type, raw_df.columns)).first()
    return dict(zip(raw_df.columns, dtypes, strict=True))


def read_csv(
    spark: SparkSession, path: str, dtypes: Mapping[str, str] | None = None
) -> DataFrame:
    """Read a CSV file or directory into a typed DataFrame.

    If `dtypes` is given, the result has exactly those columns, null where a file lacks one.
    Otherwise, all columns are kept and their types are inferred.
    """
    require_closed_quotes(spark, path)
    raw_df = read_fields(spark, path)
    dtypes = dtypes or infer_types(raw_df)
    return cast_fields(raw_df, dtypes).select(*map(named, dtypes))


def _scan_csv(spark: SparkSession, header: str, paths: list[str]) -> DataFrame:
    columns = next(csv.reader([header.removeprefix("\N{BYTE ORDER MARK}")]))
    schema = StructType(
        [StructField(name, StringType()) for name in (*columns, _CORRUPT_RECORD_COLUMN)]
    )
    raw_df = (
        spark.read.schema(schema)
        .options(recursiveFileLookup=True, **_DIALECT, **_STRICT_OPTIONS)
        .csv(paths)
    )
    corrupt_record = col(_CORRUPT_RECORD_COLUMN)
    is_short = corrupt_record.rlike(
        rf"\A[\r\n]*+{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{0,{len(columns) - 1}}}\s*+\z"
    )
    # Spark rejects queries that read only the corrupt record column, so include a data column in the message.
    message = format_string(
        "Malformed CSV record starting with %s: %.200s",
        named(columns[0]),
        corrupt_record,
    )
    is_valid = when(corrupt_record.isNull() | is_short, True).otherwise(
        raise_error(message)
    )
    return raw_df.filter(is_valid).drop(_CORRUPT_RECORD_COLUMN)
