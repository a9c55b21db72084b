"""The staging event table: lake envelopes flattened into ten typed columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.functions import payload_field, payload_variant, to_timestamp_ntz
from fleetlake.operators.filters import filter_high_water
from fleetlake.schemas import PARSED_EVENTS, columns

PARSED_COLUMNS = columns(PARSED_EVENTS)


def parse_events(lake: DataFrame) -> DataFrame:
    """One typed row per lake event, repeats kept, whatever the event name.

    Envelope text is kept as received.  The payload is ``data`` itself or the
    JSON held in it when ``data`` is a JSON string.  Times ignore a zone
    suffix; coordinates given as text are read as numbers.  Malformed JSON, or
    a time or number that does not parse, fails the job rather than loading
    NULLs silently.
    """
    with_payload = lake.select(
        "event", "on", "at", "organization_id", payload_variant("data").alias("_payload"))
    p = F.col("_payload")
    return with_payload.select(
        F.col("event"),
        F.col("on").alias("event_on"),
        to_timestamp_ntz("at").alias("event_at"),
        payload_field(p, "$.id", "string").alias("data_id"),
        payload_field(p, "$.location.lat", "double").alias("data_location_lat"),
        payload_field(p, "$.location.lng", "double").alias("data_location_lng"),
        payload_field(p, "$.location.at", "timestamp_ntz").alias("data_location_at"),
        payload_field(p, "$.start", "timestamp_ntz").alias("data_start"),
        payload_field(p, "$.finish", "timestamp_ntz").alias("data_finish"),
        F.col("organization_id"),
    )


def parse_events_delta(lake: DataFrame, mark) -> DataFrame:
    """Parsed events recorded strictly after ``mark`` (all when ``mark`` is None)."""
    return filter_high_water(parse_events(lake), "event_at", mark)


def pings(events: DataFrame) -> DataFrame:
    """Location pings: events named ``update`` in any case; the entity is not tested."""
    return events.where(F.lower("event") == "update")
