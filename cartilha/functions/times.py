"""UTC time bucketing and ISO 8601 conversion, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    concat_ws,
    date_from_unix_date,
    lit,
    lpad,
    pmod,
    regexp_replace,
    replace,
    timestamp_add,
    timestamp_seconds,
    unix_micros,
    when,
)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000

# Match a calendar date and time, both in extended or both in basic format, with an optional offset.
_ISO_OFFSET = r"(?:Z|[+-]\d{2}(?::?\d{2})?)"
_ISO_COMMON_PATTERN = r"\A\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(?:\.\d+)?"
_ISO_GENERAL_PATTERN = (
    r"\A(?=\d{4}-\d{2}-\d{2}T\d{2}(?::\d{2})*+(?!\d)|\d{8}T\d++(?!:))"
    r"(\d{4})-?(\d{2})-?(\d{2})T(\d{2})(?::?(\d{2})(?::?(\d{2})(?:[.,](\d+))?)?)?"
    rf"({_ISO_OFFSET})?\z"
)


def period_number(moment: Column, seconds: int) -> Column:
    """Return the number of whole periods from the Unix epoch to `moment`."""
    micros = unix_micros(moment)
    period_micros = lit(seconds * MICROS_PER_SECOND)
    return call_function("div", micros - pmod(micros, period_micros), period_micros)


def period_start(period_index: Column, seconds: int) -> Column:
    """Return the start timestamp of the given period."""
    return timestamp_seconds(period_index * seconds)


def utc_hour(moment: Column) -> Column:
    return period_start(period_number(moment, HOUR), HOUR)


def utc_day(moment: Column) -> Column:
    return date_from_unix_date(period_number(moment, DAY).cast("int"))


def iso_text(moment: Column) -> Column:
    """`moment` in UTC like 2026-08-12T09:05:07.000120; a zero fraction is left out."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    datetime_text = timestamp_add("SECOND", period_number(moment, 1), epoch).cast(
        "string"
    )
    micros = pmod(unix_micros(moment), lit(MICROS_PER_SECOND))
    fraction = when(micros > 0, lpad(micros.cast("string"), 6, "0"))
    return concat_ws(".", replace(datetime_text, lit(" "), lit("T")), fraction)


def from_iso_text(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset. Invalid input becomes null."""
    expanded = regexp_replace(text, _ISO_GENERAL_PATTERN, "$1-$2-$3T$4:$5:$6.$70$8")
    normalised = when(
        text.rlike(_ISO_GENERAL_PATTERN), regexp_replace(expanded, r":(?=[:.])", ":00")
    )
    with_offset = (
        when(text.rlike(_ISO_COMMON_PATTERN + r"\z"), concat(text, lit("Z")))
        .when(text.rlike(_ISO_COMMON_PATTERN + _ISO_OFFSET + r"\z"), text)
        .otherwise(regexp_replace(normalised, r"\.\d+\z", "$0Z"))
    )
    return with_offset.try_cast("timestamp_ltz")
