"""Decoding of raw heartbeat records into typed heartbeat columns.

A record's key is the application name as UTF-8 text and its value a JSON
object ``{"instanceName": string, "heartbeatEpoch": long}``.  Payloads are
parsed into Spark's VARIANT type, which keeps the JSON type of every field:
that lets one pass both read the values and say precisely why a record is
unusable, instead of silently coercing numbers to names.

Reject reasons, first that applies:

* ``null_key`` - no key.
* ``null_value`` - no value.
* ``malformed_json`` - the value is not a JSON object.
* ``null_instance`` - ``instanceName`` missing, null or not a string.
* ``bad_epoch`` - ``heartbeatEpoch`` negative, or neither an integer nor a
  string holding one.  A missing or null epoch reads as 0.  An integer is
  written in digits only, so 5.0 and 1e3 are none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Reject reason codes, in the order they are tested.
NULL_KEY = "null_key"
NULL_VALUE = "null_value"
MALFORMED_JSON = "malformed_json"
NULL_INSTANCE = "null_instance"
BAD_EPOCH = "bad_epoch"
REJECT_REASONS = (NULL_KEY, NULL_VALUE, MALFORMED_JSON, NULL_INSTANCE, BAD_EPOCH)


def enclosed(value: Column) -> Column:
    """``value`` parsed as the first element of a VARIANT array that ends in the hash of the text.

    The parser leaves unread what follows a complete value.  Only if the text
    is one value and nothing else is its hash the second element.
    """
    text = value.cast("string")
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), F.xxhash64(text).cast("string"), F.lit("]")))


def is_object(value: Column, parsed: Column) -> Column:
    """Whether ``value``, parsed by :func:`enclosed`, is one JSON object."""
    text = value.cast("string")
    whole = F.try_variant_get(parsed, "$[1]", "bigint") == F.xxhash64(text)
    return F.coalesce(whole, F.lit(False)) & text.rlike(r"^[ \t\r\n]*\{")


def parse_object(value: Column) -> Column:
    """The JSON object in ``value`` as the first element of a VARIANT array; null for anything else."""
    parsed = enclosed(value)
    return F.when(is_object(value, parsed), parsed)


def last_field_counts(frame: DataFrame) -> None:
    """Let repeated fields of a JSON object parse, the last one counting, in plans built from now on."""
    frame.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def wire_fields(value: Column) -> tuple[Column, Column]:
    """``(name, epoch)`` cut out of a value written as ``{"instanceName":"<name>","heartbeatEpoch":<epoch>}``."""
    text = value.cast("string")
    name = F.substring_index(F.substring_index(text, '"', 4), '"', -1)
    return name, F.substring_index(F.substring_index(text, ":", -1), "}", 1).try_cast("bigint")


def is_wire_format(value: Column, name: Column, epoch: Column) -> Column:
    """Whether ``value`` is exactly what senders write for these fields, the name without escapes.

    A name with control characters or broken UTF-8 needs the parser, too.
    """
    written = F.concat(F.lit('{"instanceName":"'), name, F.lit('","heartbeatEpoch":'), epoch.cast("string"), F.lit("}"))
    same = F.coalesce(value.cast("string") == written, F.lit(False))
    return F.when(same, ~name.rlike(r"[\x00-\x1F\\\uFFFD]")).otherwise(F.lit(False))


def decode_heartbeats(records: DataFrame, key: str = "key", value: str = "value") -> DataFrame:
    """Add ``application_name, instance_name, heartbeat_epoch, reject_reason`` decoded from raw columns.

    Values in plain wire format are cut apart; any other is parsed, once, into
    a VARIANT column that every check reads.  Both ways give the same columns.
    ``instance_name`` and ``heartbeat_epoch`` are null for rejected records;
    ``application_name`` is the key text (null for a null key).
    """
    last_field_counts(records)
    # One column for each step: an expression that used the parsed value several times would parse it as often.
    name, number = wire_fields(F.col(value))
    typed = (
        records.withColumns({"_name": name, "_number": number})
        .withColumn("_plain", is_wire_format(F.col(value), F.col("_name"), F.col("_number")))
        .withColumn("_json", F.when(~F.col("_plain"), F.col(value)))
        .withColumn("_payload", enclosed(F.col("_json")))
        .withColumns({
            "_object": F.col("_plain") | is_object(F.col("_json"), F.col("_payload")),
            "_instance": F.variant_get("_payload", "$[0].instanceName", "variant"),
            "_sent": F.variant_get("_payload", "$[0].heartbeatEpoch", "variant"),
        })
        .withColumns({
            "_instance_type": F.schema_of_variant("_instance"),
            "_instance": F.try_variant_get("_instance", "$", "string"),
            "_epoch_type": F.schema_of_variant("_sent"),
            "_epoch_text": F.try_variant_get("_sent", "$", "string"),
        })
    )
    epoch_type, epoch_text = F.col("_epoch_type"), F.col("_epoch_text")
    epoch = (
        F.when(F.col("_plain"), F.col("_number"))
        .when(epoch_type.isNull() | (epoch_type == "VOID"), F.lit(0).cast("bigint"))
        .when(epoch_type == "BIGINT", epoch_text.try_cast("bigint"))
        .when((epoch_type == "STRING") & epoch_text.rlike(r"^-?[0-9]+\z"), epoch_text.try_cast("bigint"))
    )
    with_epoch = typed.withColumn("_epoch", epoch)
    reason = (
        F.when(F.col(key).isNull(), F.lit(NULL_KEY))
        .when(F.col(value).isNull(), F.lit(NULL_VALUE))
        .when(~F.col("_object"), F.lit(MALFORMED_JSON))
        .when(~F.col("_plain") & ~F.coalesce(F.col("_instance_type") == "STRING", F.lit(False)), F.lit(NULL_INSTANCE))
        .when(F.col("_epoch").isNull() | (F.col("_epoch") < 0), F.lit(BAD_EPOCH))
    )
    with_reason = with_epoch.withColumn("reject_reason", reason)
    accepted = F.col("reject_reason").isNull()
    return with_reason.withColumns({
        "application_name": F.col(key).cast("string"),
        "instance_name": F.when(accepted, F.when(F.col("_plain"), F.col("_name")).otherwise(F.col("_instance"))),
        "heartbeat_epoch": F.when(accepted, F.col("_epoch")),
    }).drop("_name", "_number", "_plain", "_json", "_payload", "_object", "_sent", "_instance_type", "_instance", "_epoch_type", "_epoch_text", "_epoch")
