"""Checks on raw lake events before parsing, and the payload's field inventory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.functions import payload_variant

# ISO-8601 date and time: 'T' or space, optional seconds and fraction, optional 'Z' or +hh:mm.
ISO_TIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:\d{2})?$"

RULES = ["event_null", "on_null", "at_null", "bad_time", "bad_payload", "bad_number"]
# Rules whose rows would make parsing fail; the others only break not-null checks.
BLOCKING_RULES = ["bad_time", "bad_payload", "bad_number"]


def is_object(payload: Column) -> Column:
    return F.try_variant_get(payload, "$", "map<string,variant>").isNotNull()


def _bad_time(text: Column) -> Column:
    return text.isNotNull() & (~text.rlike(ISO_TIME) | text.try_cast("timestamp_ntz").isNull())


def _bad_number(text: Column) -> Column:
    return text.isNotNull() & text.try_cast("double").isNull()


def rule_flags(lake: DataFrame) -> DataFrame:
    """Lake rows with one boolean column per rule."""
    p = F.col("_p")

    def field(path: str) -> Column:
        return F.try_variant_get(p, path, "string")

    with_p = lake.withColumn("_p", payload_variant("data", strict=False))
    obj = is_object(p)
    return with_p.select(
        "*",
        F.col("event").isNull().alias("event_null"),
        F.col("on").isNull().alias("on_null"),
        F.col("at").isNull().alias("at_null"),
        (_bad_time(F.col("at")) | (obj & (_bad_time(field("$.location.at")) | _bad_time(field("$.start"))
                                          | _bad_time(field("$.finish"))))).alias("bad_time"),
        (F.col("data").isNull() | ~F.coalesce(obj, F.lit(False))).alias("bad_payload"),
        (obj & (_bad_number(field("$.location.lat")) | _bad_number(field("$.location.lng")))).alias("bad_number"),
    ).drop("_p")


def validate_raw_events(lake: DataFrame, id_columns: list[str]) -> DataFrame:
    """One row per raw row and rule it breaks: ``*id_columns, rule``."""
    flags = rule_flags(lake)
    broken = F.array_compact(F.array(*[F.when(F.col(r), F.lit(r)) for r in RULES]))
    return flags.select(*id_columns, F.explode(broken).alias("rule"))


def parseable_rows(lake: DataFrame) -> DataFrame:
    """Rows that break none of the rules that would fail parsing."""
    flags = rule_flags(lake)
    ok = ~F.coalesce(F.col("bad_time") | F.col("bad_payload") | F.col("bad_number"), F.lit(False))
    return flags.where(ok).select(*lake.columns)


def payload_field_inventory(lake: DataFrame) -> DataFrame:
    """Per lower-cased event name and top-level payload field: rows having it, rows where it is null.

    Payloads that are not JSON objects are skipped rather than failing.
    """
    fields = F.try_variant_get(payload_variant("data", strict=False), "$", "map<string,variant>")
    exploded = lake.select(F.lower("event").alias("event_kind"), F.explode(fields).alias("field", "value"))
    return exploded.groupBy("event_kind", "field").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.is_variant_null("value")).alias("null_values"))
