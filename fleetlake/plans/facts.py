"""The three fact tables: registrations, deregistrations and located pings.

All three attach an operating period by the session's *register* time, with
both period bounds included.  Periods are matched through
``fleetlake.operators.intervals.range_join``: the period dimension is
exploded into day buckets and broadcast only after its row count is checked.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.functions import coordinate_text, surrogate_key, timestamp_text
from fleetlake.operators.filters import filter_high_water, ntz_literal
from fleetlake.operators.intervals import DEFAULT_BROADCAST_ROWS, explode_buckets, range_join
from fleetlake.plans.staging import pings


def _periods(periods: DataFrame) -> DataFrame:
    return periods.select("operating_period_key",
                          F.col("operating_period_start_time").alias("_p_start"),
                          F.col("operating_period_finish_time").alias("_p_finish"))


def broadcast_if_few(periods: DataFrame) -> DataFrame:
    """Periods to be used several times with ``broadcast_rows=None``: their days are counted here, once."""
    days = explode_buckets(_periods(periods), "_p_start", "_p_finish").count()
    return F.broadcast(periods) if days <= DEFAULT_BROADCAST_ROWS else periods


def sessions_with_periods(sessions: DataFrame, periods: DataFrame, how: str,
                          broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Sessions joined to every period row containing their register time."""
    return range_join(sessions, _periods(periods), "register_event_at", "_p_start", "_p_finish",
                      how=how, broadcast_rows=broadcast_rows).drop("_p_start", "_p_finish")


def fact_registration(sessions: DataFrame, periods: DataFrame,
                      broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Each session start with every period containing it, or a NULL period key."""
    s = sessions.select("data_id", "register_event_at", "organization_id")
    j = sessions_with_periods(s, periods, "left", broadcast_rows)
    return j.select(
        surrogate_key("data_id", timestamp_text("register_event_at")).alias("registration_key"),
        "operating_period_key",
        surrogate_key("organization_id").alias("organization_key"),
        F.col("register_event_at").alias("registration_time"),
    )


def fact_deregistration(sessions: DataFrame, periods: DataFrame,
                        broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Each closed session's end, with the periods containing the session's start."""
    s = (sessions.where(F.col("deregister_event_at").isNotNull())
         .select("data_id", "register_event_at", "deregister_event_at", "organization_id"))
    j = sessions_with_periods(s, periods, "left", broadcast_rows)
    return j.select(
        surrogate_key("data_id", timestamp_text("deregister_event_at")).alias("deregistration_key"),
        "operating_period_key",
        surrogate_key("organization_id").alias("organization_key"),
        F.col("deregister_event_at").alias("deregistration_time"),
    )


def located_pings(events: DataFrame, sessions: DataFrame, periods: DataFrame,
                  as_of: dt.datetime | str, broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Pings joined to their vehicle's sessions and those sessions' periods.

    Sessions are matched to periods first, so the period test runs once per
    session rather than once per ping.  A session's open end is ``as_of``,
    fixed once for the run.  The ping join is an equi-join on vehicle id and
    day bucket, so a vehicle pinging day and night is spread over as many
    join keys as it has days.
    """
    s = sessions.select(F.col("data_id").alias("_s_id"), "register_event_at", "deregister_event_at")
    sp = sessions_with_periods(s, periods, "inner", broadcast_rows)
    sp = sp.withColumn("_s_end", F.coalesce(F.col("deregister_event_at"), ntz_literal(as_of)))
    p = pings(events).select("data_id", "data_location_lat", "data_location_lng",
                             "data_location_at", "organization_id")
    return range_join(p, sp, "data_location_at", "register_event_at", "_s_end",
                      how="inner", keys=[("data_id", "_s_id")])


def fact_vehicle_location(events: DataFrame, sessions: DataFrame, periods: DataFrame,
                          as_of: dt.datetime | str, broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Each ping taken while its vehicle was registered, per containing period of that registration."""
    j = located_pings(events, sessions, periods, as_of, broadcast_rows)
    return j.select(
        surrogate_key("data_id", coordinate_text("data_location_lat"),
                      coordinate_text("data_location_lng"),
                      timestamp_text("data_location_at")).alias("vehicle_location_key"),
        surrogate_key("data_id").alias("vehicle_key"),
        "operating_period_key",
        surrogate_key("organization_id").alias("organization_key"),
        F.col("data_location_lat").alias("vehicle_location_lat"),
        F.col("data_location_lng").alias("vehicle_location_lng"),
        F.col("data_location_at").alias("vehicle_location_time"),
    )


def incremental_rows(fact: DataFrame, time_column: str, mark) -> DataFrame:
    """Fact rows to append: strictly after the stored mark (all when nothing is stored)."""
    return filter_high_water(fact, time_column, mark)
