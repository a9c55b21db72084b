"""Schemas of the lake, the staging tables and the star schema."""

from pyspark.sql.types import (BooleanType, DateType, DoubleType, StringType,
                               StructField, StructType, TimestampNTZType)

S = StringType()
TS = TimestampNTZType()

# The five envelope fields a landing file's JSON objects carry.  ``data`` is
# kept as the payload's JSON text so fields the warehouse does not use survive.
ENVELOPE = StructType([
    StructField("event", S), StructField("on", S), StructField("at", S),
    StructField("data", S), StructField("organization_id", S),
])
ENVELOPE_COLUMNS = [f.name for f in ENVELOPE.fields]

LAKE = StructType(ENVELOPE.fields + [StructField("date", DateType())])
LAKE_COLUMNS = [f.name for f in LAKE.fields]

PARSED_EVENTS = StructType([
    StructField("event", S), StructField("event_on", S), StructField("event_at", TS),
    StructField("data_id", S), StructField("data_location_lat", DoubleType()),
    StructField("data_location_lng", DoubleType()), StructField("data_location_at", TS),
    StructField("data_start", TS), StructField("data_finish", TS),
    StructField("organization_id", S),
])

SESSIONS = StructType([
    StructField("data_id", S), StructField("register_event_at", TS),
    StructField("deregister_event_at", TS), StructField("organization_id", S),
    StructField("_unique_key", S),
])

DIM_VEHICLE = StructType([StructField("vehicle_key", S), StructField("vehicle_source_id", S)])
DIM_ORGANIZATION = StructType([StructField("organization_key", S),
                               StructField("organization_source_id", S)])
DIM_OPERATING_PERIOD = StructType([
    StructField("operating_period_key", S), StructField("operating_period_source_id", S),
    StructField("operating_period_start_time", TS), StructField("operating_period_finish_time", TS),
    StructField("operating_period_is_deleted", BooleanType()),
    StructField("operating_period_deletion_time", TS),
])
FACT_REGISTRATION = StructType([
    StructField("registration_key", S), StructField("operating_period_key", S),
    StructField("organization_key", S), StructField("registration_time", TS),
])
FACT_DEREGISTRATION = StructType([
    StructField("deregistration_key", S), StructField("operating_period_key", S),
    StructField("organization_key", S), StructField("deregistration_time", TS),
])
FACT_VEHICLE_LOCATION = StructType([
    StructField("vehicle_location_key", S), StructField("vehicle_key", S),
    StructField("operating_period_key", S), StructField("organization_key", S),
    StructField("vehicle_location_lat", DoubleType()), StructField("vehicle_location_lng", DoubleType()),
    StructField("vehicle_location_time", TS),
])


def columns(schema: StructType) -> list[str]:
    return [f.name for f in schema.fields]
