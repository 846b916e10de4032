"""Column helpers for identifiers, codes and labels."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnan, substring, when
from pyspark.sql.types import FractionalType


def quoted(name: str) -> str:
    """Quote a column name for SQL, handling any dots or backticks from the source data."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Reference a column by its literal name."""
    return col(quoted(name))


def as_key_text(df: DataFrame, name: str) -> Column:
    """Cast an identifier or code to an unpadded string. An integral double such as 5.0 becomes `5`."""
    value = named(name)
    if isinstance(df.schema[name].dataType, FractionalType):
        as_long = value.try_cast("long")
        as_text = when(as_long == value, as_long.cast("string"))
        return as_text.when(~isnan(value), value.cast("string"))
    return value.cast("string")


def recode(text: Column, labels: Mapping[str, str]) -> Column:
    """Map exact matches to their labels, leaving unmapped values and nulls unchanged."""
    if not labels:
        return text
    (code, label), *remaining = labels.items()
    recoded = when(text == code, label)
    for code, label in remaining:
        recoded = recoded.when(text == code, label)
    return recoded.otherwise(text)


def state_code(municipality_col: str = "id_municipio") -> Column:
    """Derive `cod_uf` from the first two characters of the municipality ID."""
    return substring(col(municipality_col).cast("string"), 1, 2).alias("cod_uf")
