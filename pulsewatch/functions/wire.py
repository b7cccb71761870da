"""The JSON wire format of dead-instance reports.

key   ``{"applicationName":"app","startMs":1660456800000,"endMs":1660460400000}``
value ``{"instanceNames":["instance2"]}``

Output is compact JSON with fields in that order; names are sorted by code
point; non-ASCII characters are written as themselves.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pulsewatch.functions.decode import parse_object


def report_key_json(application_name: Column, start_ms: Column, end_ms: Column) -> Column:
    return F.to_json(F.struct(
        application_name.alias("applicationName"),
        start_ms.alias("startMs"),
        end_ms.alias("endMs"),
    ))


def report_value_json(dead_instances: Column) -> Column:
    return F.to_json(F.struct(F.sort_array(dead_instances).alias("instanceNames")))


def parse_report_key(key: Column) -> Column:
    """Struct ``<application_name, start_ms, end_ms>`` or null when the key is not a valid report key."""
    payload = parse_object(key)
    app_type = F.schema_of_variant(F.variant_get(payload, "$[0].applicationName", "variant"))
    start_type = F.schema_of_variant(F.variant_get(payload, "$[0].startMs", "variant"))
    end_type = F.schema_of_variant(F.variant_get(payload, "$[0].endMs", "variant"))
    start = F.try_variant_get(payload, "$[0].startMs", "bigint")
    end = F.try_variant_get(payload, "$[0].endMs", "bigint")
    valid = (
        payload.isNotNull()
        & (app_type == "STRING")
        & (start_type == "BIGINT") & start.isNotNull()
        & (end_type == "BIGINT") & end.isNotNull()
    )
    return F.when(valid, F.struct(
        F.try_variant_get(payload, "$[0].applicationName", "string").alias("application_name"),
        start.alias("start_ms"),
        end.alias("end_ms"),
    ))


def parse_report_value(value: Column) -> Column:
    """Distinct, sorted ``instanceNames`` or null when the value is not a valid report value."""
    payload = parse_object(value)
    names_type = F.schema_of_variant(F.variant_get(payload, "$[0].instanceNames", "variant"))
    names = F.try_variant_get(payload, "$[0].instanceNames", "array<string>")
    valid = (
        payload.isNotNull()
        & names_type.isin("ARRAY<STRING>", "ARRAY<VOID>")
        & names.isNotNull()
        & ~F.exists(names, lambda x: x.isNull())
    )
    return F.when(valid, F.sort_array(F.array_distinct(names)))
