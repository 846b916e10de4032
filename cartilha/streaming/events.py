"""Serialize results to JSON event messages and parse them back, in batch or streaming.

The event envelope is `{evento_id, timestamp, tipo, dados}`, where `dados` holds the result payload.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    pmod,
    regexp_extract,
    struct,
    substring,
    to_json,
    translate,
    when,
)

from cartilha.functions.json_values import (
    integer_at,
    is_absent,
    is_object,
    is_strict_json,
    number_at,
    parse_document,
    string_at,
)
from cartilha.functions.numbers import finite
from cartilha.functions.times import from_iso_text, iso_text
from cartilha.literacy import MEAN_SCORE, RATE
from cartilha.operators.projection import with_columns_evaluated_once
from cartilha.sources.tables import read_repartitioned

EVENT_TYPE = "novo_resultado_alfabetizacao"
PUPILS_TESTED = "total_alunos_avaliados"

# Storage partition columns, and the key used to deduplicate deliveries of an event.
PARTITION_COLUMNS = ("ano", "uf", "data")
EVENT_KEY = (*PARTITION_COLUMNS, "evento_id")

MESSAGE_SCHEMA = "seq long, evento_id string, carimbo string, tipo_evento string, sigla_uf string, body string"

_DAY_LENGTH = len("yyyy-mm-dd")
_SECOND_LENGTH = len("yyyy-mm-ddThh:mm:ss")


def encode_events(results: DataFrame) -> DataFrame:
    """Encode each new result as a message with a JSON `body`, two routing attributes and its ID as `seq`.

    The event ID is derived only from the result, so republishing it produces the same event.
    """
    with_timestamp = results.withColumn("carimbo", iso_text(col("criado_em")))
    compact_timestamp = translate(substring("carimbo", 1, _SECOND_LENGTH), "-T:", "")
    id_suffix = (pmod("id_avaliacao", lit(9000)) + 1000).cast("string")
    event_id = concat_ws("_", lit("evt"), compact_timestamp, id_suffix).alias(
        "evento_id"
    )
    payload = struct(
        "ano",
        "sigla_uf",
        "rede",
        finite(col(RATE)).alias(RATE),
        finite(col(MEAN_SCORE)).alias(MEAN_SCORE),
        PUPILS_TESTED,
        "fonte",
    )
    envelope = struct(
        event_id,
        col("carimbo").alias("timestamp"),
        lit(EVENT_TYPE).alias("tipo"),
        payload.alias("dados"),
    )
    return with_timestamp.select(
        col("id_avaliacao").alias("seq"),
        event_id,
        "carimbo",
        lit(EVENT_TYPE).alias("tipo_evento"),
        "sigla_uf",
        to_json(envelope, {"ignoreNullFields": "false"}).alias("body"),
    )


def parse_and_validate_messages(
    messages: DataFrame, fallback_state: Column | None = None
) -> DataFrame:
    """Parse each message's `body` into typed columns, and set a rejection reason (`motivo`) if invalid.

    `motivo` is `json` if the body is not a single JSON object, otherwise the first required field
    that is missing or has the wrong type. Optional fields of the wrong type become null.
    `fallback_state` is used when the body has no state code.
    """
    parsed = messages.withColumn("_event", parse_document("body"))
    event = col("_event")

    state = string_at(event, "$.dados.sigla_uf")
    if fallback_state is not None:
        state = when(is_absent(event, "$.dados.sigla_uf"), fallback_state).otherwise(
            state
        )
    year_string = regexp_extract(string_at(event, "$.dados.ano"), r"\A[0-9]+\z", 0)
    required_fields = {
        "evento_id": string_at(event, "$.evento_id"),
        "carimbo": string_at(event, "$.timestamp"),
        "ano": coalesce(integer_at(event, "$.dados.ano"), year_string.try_cast("long")),
        "uf": state,
    }
    optional_fields = {
        "tipo": string_at(event, "$.tipo"),
        "rede": string_at(event, "$.dados.rede"),
        RATE: number_at(event, f"$.dados.{RATE}"),
        MEAN_SCORE: number_at(event, f"$.dados.{MEAN_SCORE}"),
        PUPILS_TESTED: integer_at(event, f"$.dados.{PUPILS_TESTED}"),
        "fonte": string_at(event, "$.dados.fonte"),
    }
    # `is_object` is expensive, so skip it when a field has already been extracted from the object.
    is_id_missing = col("evento_id").isNull()
    is_state_missing = col("uf").isNull()
    rejection_reason = (
        when(~is_strict_json(event) | (is_id_missing & ~is_object(event, "$")), "json")
        .when(is_id_missing, "evento_id")
        .when(col("carimbo").isNull(), "timestamp")
        .when(is_state_missing & ~is_object(event, "$.dados"), "dados")
        .when(is_state_missing, "sigla_uf")
        .when(col("ano").isNull(), "ano")
    )
    derived_fields = {
        "data": substring("carimbo", 1, _DAY_LENGTH),
        "momento": from_iso_text(col("carimbo")),
        "motivo": rejection_reason,
    }
    with_required_fields = with_columns_evaluated_once(
        parsed, {"_event": event, **required_fields}
    )
    return with_required_fields.withColumns(optional_fields | derived_fields).drop(
        "_event"
    )


def parse_valid_events(
    messages: DataFrame, fallback_state: Column | None = None
) -> DataFrame:
    """Return the valid messages with their typed columns. Redeliveries are not deduplicated."""
    return (
        parse_and_validate_messages(messages, fallback_state)
        .filter(col("motivo").isNull())
        .drop("motivo")
    )


def load_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the message history in `data_dir` and apply `parse_valid_events`."""
    return parse_valid_events(read_repartitioned(spark, data_dir, "mensagens"))


def parse_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every valid message as a typed result row."""
    payload = ("rede", RATE, MEAN_SCORE, PUPILS_TESTED, "fonte")
    return load_events(spark, data_dir).select(
        "seq", "evento_id", *PARTITION_COLUMNS, "momento", "tipo", *payload
    )
