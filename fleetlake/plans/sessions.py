"""Registration sessions: each register paired with its vehicle's next register or deregister."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.functions import surrogate_key, timestamp_text
from fleetlake.operators.filters import filter_event_in, filter_high_water
from fleetlake.operators.windows import lead_next_time
from fleetlake.schemas import SESSIONS, columns

SESSION_COLUMNS = columns(SESSIONS)


def session_key(data_id: str = "data_id", time: str = "register_event_at"):
    return surrogate_key(F.col(data_id), timestamp_text(time))


def registration_events(events: DataFrame) -> DataFrame:
    """Register and deregister events (case ignored) as ``data_id, event_at, organization_id, is_register``."""
    return (filter_event_in(events, "event", ["register", "deregister"])
            .select("data_id", "event_at", "organization_id",
                    (F.lower("event") == "register").alias("is_register")))


def pair_sessions(reg_events: DataFrame, bucket: str | None = "day") -> DataFrame:
    """Sessions from ``data_id, event_at, organization_id, is_register`` rows.

    Per vehicle (NULL ids form one group) events are ordered by time, NULL
    last; at equal times a deregister comes before a register, then by
    organization id, NULL first.  Each register opens a session that ends at
    the next event of either kind, or stays open.  Deregisters never start a
    session, and repeated events give repeated sessions.
    """
    tie_breakers = [F.col("is_register").asc(), F.col("organization_id").asc_nulls_first()]
    with_next = lead_next_time(reg_events, "data_id", "event_at", tie_breakers,
                               out="deregister_event_at", bucket=bucket)
    return (with_next.where("is_register")
            .select("data_id", F.col("event_at").alias("register_event_at"),
                    "deregister_event_at", "organization_id",
                    session_key("data_id", "event_at").alias("_unique_key")))


def sessions(events: DataFrame, bucket: str | None = "day") -> DataFrame:
    """The sessions table built from the whole staging event table."""
    return pair_sessions(registration_events(events), bucket)


def unpaired_deregisters(reg_events: DataFrame, new_sessions: DataFrame) -> DataFrame:
    """Deregisters whose ``(data_id, event_at)`` closes none of ``new_sessions``."""
    deregs = reg_events.where(~F.col("is_register")).select("data_id", "event_at")
    closing = new_sessions.select(F.col("data_id").alias("_s_id"),
                                  F.col("deregister_event_at").alias("_s_end"))
    return deregs.join(closing, (deregs["data_id"] == closing["_s_id"])
                       & (deregs["event_at"] == closing["_s_end"]), "left_anti")


def close_open_sessions(stored: DataFrame, unpaired: DataFrame) -> DataFrame:
    """Stored open sessions, each closed by every unpaired deregister of its vehicle.

    One copy per matching deregister; an open session without one stays as it
    is.  NULL ids never match.
    """
    open_rows = stored.where(F.col("deregister_event_at").isNull())
    u = unpaired.select(F.col("data_id").alias("_u_id"), F.col("event_at").alias("_u_at"))
    joined = open_rows.join(u, open_rows["data_id"] == u["_u_id"], "left")
    return joined.select("data_id", "register_event_at", F.col("_u_at").alias("deregister_event_at"),
                         "organization_id", "_unique_key")


def new_registration_events(events: DataFrame, mark) -> DataFrame:
    """Register/deregister events recorded after the sessions table's mark."""
    return filter_high_water(registration_events(events), "event_at", mark)


def sessions_delta_literal(events: DataFrame, stored: DataFrame, mark,
                           bucket: str | None = "day") -> DataFrame:
    """The incremental delta as a plain high-water-mark load computes it.

    New sessions from events after the mark, plus stored open sessions closed
    by deregisters that closed no new session.  A vehicle with two such
    deregisters gives the same key twice, and a new register never closes a
    stored open session: ``sessions_delta_convergent`` avoids both.
    """
    new_events = new_registration_events(events, mark)
    new_sessions = pair_sessions(new_events, bucket)
    unpaired = unpaired_deregisters(new_events, new_sessions)
    revised = close_open_sessions(stored, unpaired)
    return revised.unionByName(new_sessions)


def sessions_delta_convergent(events: DataFrame, stored: DataFrame, mark,
                              bucket: str | None = "day") -> DataFrame:
    """Sessions re-derived from new events plus the stored open sessions' registers.

    Turning each stored open session back into its register event and pairing
    again lets new events close it exactly as a full rebuild would when events
    arrive in time order.
    """
    reopened = (stored.where(F.col("deregister_event_at").isNull())
                .select("data_id", F.col("register_event_at").alias("event_at"),
                        "organization_id", F.lit(True).alias("is_register")))
    return pair_sessions(new_registration_events(events, mark).unionByName(reopened), bucket)


def upsert_by_key(stored: DataFrame, delta: DataFrame, key: str = "_unique_key") -> DataFrame:
    """Stored rows whose key is not in the delta, plus every delta row."""
    keys = delta.select(key).distinct()
    return stored.join(keys, key, "left_anti").select(*stored.columns).unionByName(delta)


def repeated_keys(delta: DataFrame, key: str = "_unique_key") -> DataFrame:
    """Keys occurring more than once in a delta, with their count ``n``."""
    return delta.groupBy(key).count().where("count > 1").withColumnRenamed("count", "n")
