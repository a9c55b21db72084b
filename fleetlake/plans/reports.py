"""Operational reports over the staging tables and the star schema.

All are aggregations that Spark combines map-side before shuffling, so a
vehicle sending a large share of all pings adds one partial row per task, not
a hot reducer.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions import hours_between, seconds_between, to_timestamp_ntz
from fleetlake.operators.filters import event_kind, ntz_literal
from fleetlake.operators.intervals import range_join
from fleetlake.operators.windows import merge_overlapping
from fleetlake.plans.staging import pings


def _session_intervals(sessions: DataFrame, as_of) -> DataFrame:
    return sessions.select(
        F.col("data_id").alias("_s_id"), F.col("register_event_at").alias("_s_start"),
        F.coalesce(F.col("deregister_event_at"), ntz_literal(as_of)).alias("_s_end"))


def vehicle_daily_activity(events: DataFrame) -> DataFrame:
    """Per vehicle and measurement day: pings, first and last time, pings with a position."""
    p = pings(events).where(F.col("data_id").isNotNull() & F.col("data_location_at").isNotNull())
    return p.groupBy("data_id", F.to_date("data_location_at").alias("day")).agg(
        F.count(F.lit(1)).alias("pings"),
        F.min("data_location_at").alias("first_ping_at"),
        F.max("data_location_at").alias("last_ping_at"),
        F.count_if(F.col("data_location_lat").isNotNull()
                   & F.col("data_location_lng").isNotNull()).alias("located_pings"))


def session_durations(events: DataFrame, sessions: DataFrame) -> DataFrame:
    """Closed sessions with their length in seconds and the pings measured within them.

    Pings are counted once per distinct session through the bucketed interval
    join and the counts joined back, so repeated sessions each get the count.
    """
    closed = sessions.where(F.col("register_event_at").isNotNull()
                            & F.col("deregister_event_at").isNotNull())
    distinct = closed.select(F.col("data_id").alias("_s_id"), F.col("register_event_at").alias("_s_start"),
                             F.col("deregister_event_at").alias("_s_end")).distinct()
    p = pings(events).select("data_id", "data_location_at")
    matched = range_join(p, distinct, "data_location_at", "_s_start", "_s_end",
                         keys=[("data_id", "_s_id")])
    counts = matched.groupBy("_s_id", "_s_start", "_s_end").agg(F.count(F.lit(1)).alias("pings"))
    joined = closed.join(counts, (closed["data_id"] == counts["_s_id"])
                         & (closed["register_event_at"] == counts["_s_start"])
                         & (closed["deregister_event_at"] == counts["_s_end"]), "left")
    return joined.select(
        "data_id", "register_event_at", "deregister_event_at",
        seconds_between("register_event_at", "deregister_event_at").alias("duration_seconds"),
        F.coalesce("pings", F.lit(0)).cast("bigint").alias("pings"))


def period_utilisation(periods: DataFrame, fact_registration: DataFrame,
                       fact_deregistration: DataFrame, fact_vehicle_location: DataFrame) -> DataFrame:
    """Per period key: registrations, deregistrations, pings and distinct vehicles in the facts."""
    keys = periods.groupBy("operating_period_key").agg(
        F.first("operating_period_source_id").alias("operating_period_source_id"))
    regs = fact_registration.groupBy("operating_period_key").agg(F.count(F.lit(1)).alias("registrations"))
    deregs = fact_deregistration.groupBy("operating_period_key").agg(
        F.count(F.lit(1)).alias("deregistrations"))
    locs = fact_vehicle_location.groupBy("operating_period_key").agg(
        F.count(F.lit(1)).alias("pings"), F.count_distinct("vehicle_key").alias("vehicles"))
    out = keys.join(regs, "operating_period_key", "left").join(deregs, "operating_period_key", "left") \
        .join(locs, "operating_period_key", "left")
    return out.select("operating_period_key", "operating_period_source_id",
                      *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                        for c in ("registrations", "deregistrations", "pings", "vehicles")])


def ping_lags(events: DataFrame) -> DataFrame:
    """Pings with ``day`` (of recording) and ``lag`` = recording minus measurement time in seconds."""
    p = pings(events).where(F.col("event_at").isNotNull() & F.col("data_location_at").isNotNull())
    return p.select(F.to_date("event_at").alias("day"),
                    seconds_between("data_location_at", "event_at").alias("lag"))


def ping_lag_stats(events: DataFrame) -> DataFrame:
    """Per recording day: count, mean/min/max lag, negative lags and lags over an hour."""
    return ping_lags(events).groupBy("day").agg(
        F.count(F.lit(1)).alias("pings"), F.avg("lag").alias("mean_lag"),
        F.min("lag").alias("min_lag"), F.max("lag").alias("max_lag"),
        F.count_if(F.col("lag") < 0).alias("negative_lags"),
        F.count_if(F.col("lag") > 3600).alias("over_hour"))


def approx_ping_lag_quantiles(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per day: exact count and approximate 50/90/99th percentile lags.

    ``percentile_approx`` keeps a bounded sketch per group (rank error about
    1/accuracy) and returns values that occur in the data.
    """
    q = F.percentile_approx("lag", [0.5, 0.9, 0.99], accuracy)
    agg = ping_lags(events).groupBy("day").agg(F.count(F.lit(1)).alias("pings"), q.alias("_q"))
    return agg.select("day", "pings", F.col("_q")[0].alias("lag_p50"),
                      F.col("_q")[1].alias("lag_p90"), F.col("_q")[2].alias("lag_p99"))


def ping_counts(events: DataFrame) -> DataFrame:
    """Pings per vehicle (non-NULL ids), whatever their times."""
    return (pings(events).where(F.col("data_id").isNotNull())
            .groupBy("data_id").agg(F.count(F.lit(1)).alias("pings")))


def top_vehicles_by_pings(events: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` vehicles with most pings, ties by id; ranked from 1."""
    top = ping_counts(events).orderBy(F.desc("pings"), F.asc("data_id")).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.desc("pings"), F.asc("data_id"))))
    return ranked.select(F.col("rank").cast("int"), "data_id", "pings")


def daily_registrations_by_organization(sessions: DataFrame) -> DataFrame:
    """Per start day and organization: sessions, distinct vehicles and closed sessions."""
    s = sessions.where(F.col("register_event_at").isNotNull())
    return s.groupBy(F.to_date("register_event_at").alias("day"), "organization_id").agg(
        F.count(F.lit(1)).alias("sessions"), F.count_distinct("data_id").alias("vehicles"),
        F.count("deregister_event_at").alias("closed"))


def vehicle_period_presence(fact_vehicle_location: DataFrame, dim_vehicle: DataFrame) -> DataFrame:
    """Per vehicle and period in the location fact: pings and first/last located time."""
    agg = fact_vehicle_location.groupBy("vehicle_key", "operating_period_key").agg(
        F.count(F.lit(1)).alias("pings"), F.min("vehicle_location_time").alias("first_seen"),
        F.max("vehicle_location_time").alias("last_seen"))
    names = dim_vehicle.groupBy("vehicle_key").agg(F.first("vehicle_source_id").alias("vehicle_source_id"))
    return agg.join(names, "vehicle_key", "left").select(
        "vehicle_key", "operating_period_key", "vehicle_source_id", "pings", "first_seen", "last_seen")


def approx_distinct_vehicles_per_day(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per event day: HyperLogLog++ estimate of distinct vehicles sending any vehicle event."""
    v = events.where(event_kind(on="vehicle") & F.col("data_id").isNotNull() & F.col("event_at").isNotNull())
    return v.groupBy(F.to_date("event_at").alias("day")).agg(
        F.approx_count_distinct("data_id", rsd).cast("double").alias("vehicles_estimate"))


def approx_distinct_vehicles_per_period(fact_vehicle_location: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per period key in the location fact: estimated distinct vehicles."""
    return fact_vehicle_location.groupBy("operating_period_key").agg(
        F.approx_count_distinct("vehicle_key", rsd).cast("double").alias("vehicles_estimate"))


def unpaired_deregister_events(events: DataFrame, sessions: DataFrame) -> DataFrame:
    """Deregister events that close no session (same id and time); NULLs never match."""
    d = events.where(F.lower("event") == "deregister").select("data_id", "event_at", "organization_id")
    ends = sessions.select(F.col("data_id").alias("_s_id"), F.col("deregister_event_at").alias("_s_end"))
    return d.join(ends, (d["data_id"] == ends["_s_id"]) & (d["event_at"] == ends["_s_end"]), "left_anti")


def open_sessions(sessions: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Sessions without an end, with hours open at ``as_of``."""
    return sessions.where(F.col("deregister_event_at").isNull()).select(
        "data_id", "register_event_at", "organization_id",
        hours_between("register_event_at", ntz_literal(as_of)).alias("open_hours"))


def organization_switches(sessions: DataFrame) -> DataFrame:
    """Vehicles whose sessions carry more than one organization id."""
    s = sessions.where(F.col("data_id").isNotNull())
    return (s.groupBy("data_id").agg(F.count_distinct("organization_id").alias("organizations"),
                                     F.count(F.lit(1)).alias("sessions"))
            .where(F.col("organizations") > 1))


def orphan_pings(events: DataFrame, sessions: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Per vehicle: pings, and pings inside none of its sessions (open ends at ``as_of``)."""
    p = pings(events).where(F.col("data_id").isNotNull() & F.col("data_location_at").isNotNull()) \
        .select("data_id", "data_location_at")
    orphans = range_join(p, _session_intervals(sessions, as_of), "data_location_at", "_s_start", "_s_end",
                         how="left_anti", keys=[("data_id", "_s_id")])
    totals = p.groupBy("data_id").agg(F.count(F.lit(1)).alias("pings"))
    orphan_counts = orphans.groupBy("data_id").agg(F.count(F.lit(1)).alias("orphan_pings"))
    return totals.join(orphan_counts, "data_id", "inner").select("data_id", "pings", "orphan_pings")


def vehicle_last_location(events: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Each vehicle's latest measured position at or before ``as_of``.

    ``max`` over a (time, lat, lng) struct picks the latest measurement and,
    among equal times, the largest latitude then longitude, as one map-side
    combinable aggregate.
    """
    p = pings(events).where(F.col("data_id").isNotNull() & F.col("data_location_at").isNotNull()
                            & F.col("data_location_lat").isNotNull()
                            & F.col("data_location_lng").isNotNull()
                            & (F.col("data_location_at") <= ntz_literal(as_of)))
    last = p.groupBy("data_id").agg(F.max(F.struct("data_location_at", "data_location_lat",
                                                   "data_location_lng")).alias("_m"))
    return last.select("data_id", F.col("_m.data_location_at").alias("location_at"),
                       F.col("_m.data_location_lat").alias("lat"), F.col("_m.data_location_lng").alias("lng"))


def hourly_fleet_size(sessions: DataFrame, start: str, end: str, as_of: dt.datetime | str) -> DataFrame:
    """For every hour from ``start`` to ``end`` (inclusive), vehicles in an open session at that instant.

    Each vehicle's sessions are merged into disjoint islands, so a vehicle
    counts once per hour however many sessions overlap.  Every island adds +1
    at the first hour it contains and -1 after the last, and a running sum
    over the (bounded) hour grid gives the count: work grows with the number
    of sessions, not sessions times hours.
    """
    s = sessions.where(F.col("data_id").isNotNull()).select(
        "data_id", F.col("register_event_at").alias("lo"),
        F.coalesce(F.col("deregister_event_at"), ntz_literal(as_of)).alias("hi"))
    islands = merge_overlapping(s, "data_id", "lo", "hi")
    first_hour = F.when(F.date_trunc("hour", "lo") == F.col("lo"), F.col("lo")) \
        .otherwise(F.date_trunc("hour", "lo") + F.expr("INTERVAL 1 HOUR"))
    last_hour = F.date_trunc("hour", "hi")
    spans = islands.select(first_hour.alias("h0"), last_hour.alias("h1")).where(F.col("h0") <= F.col("h1"))
    deltas = (spans.select(F.col("h0").alias("hour"), F.lit(1).alias("d"))
              .unionByName(spans.select((F.col("h1") + F.expr("INTERVAL 1 HOUR")).alias("hour"),
                                        F.lit(-1).alias("d"))))
    lo, hi = ntz_literal(start), ntz_literal(end)
    # Changes before the grid start are folded into its first hour.
    clipped = deltas.select(F.greatest(F.col("hour"), lo).alias("hour"), "d").where(F.col("hour") <= hi)
    per_hour = clipped.groupBy("hour").agg(F.sum("d").alias("d"))
    grid = per_hour.sparkSession.range(1).select(
        F.explode(F.sequence(lo, hi, F.expr("INTERVAL 1 HOUR"))).alias("hour"))
    filled = grid.join(per_hour, "hour", "left").select("hour", F.coalesce("d", F.lit(0)).alias("d"))
    running = F.sum("d").over(Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, 0))
    return filled.select("hour", running.cast("bigint").alias("vehicles"))


def overlapping_periods(periods: DataFrame) -> DataFrame:
    """Pairs of distinct period ids whose closed time ranges share an instant.

    Period versions are joined through day buckets, so only versions active
    on a common day are compared.
    """
    v = (periods.where(F.col("operating_period_source_id").isNotNull())
         .select(F.col("operating_period_source_id").alias("id"),
                 F.col("operating_period_start_time").alias("start"),
                 F.col("operating_period_finish_time").alias("finish"))
         .where(F.col("start").isNotNull() & F.col("finish").isNotNull() & (F.col("start") <= F.col("finish")))
         .distinct())
    step = F.expr("INTERVAL 1 DAY")
    exploded = v.withColumn("day", F.explode(F.sequence(F.date_trunc("day", "start"),
                                                        F.date_trunc("day", "finish"), step)))
    a = exploded.select(*[F.col(c).alias(f"a_{c}") for c in ("id", "start", "finish", "day")])
    b = exploded.select(*[F.col(c).alias(f"b_{c}") for c in ("id", "start", "finish", "day")])
    pairs = a.join(b, (a["a_day"] == b["b_day"]) & (a["a_id"] < b["b_id"])
                   & (a["a_start"] <= b["b_finish"]) & (b["b_start"] <= a["a_finish"]))
    return pairs.select(F.col("a_id").alias("period_id_a"), F.col("b_id").alias("period_id_b"),
                        F.greatest("a_start", "b_start").alias("overlap_start"),
                        F.least("a_finish", "b_finish").alias("overlap_end")).distinct()


def late_event_report(landed: DataFrame) -> DataFrame:
    """Per landing date: rows, rows recorded on an earlier day, most days late, NULL times."""
    rows = landed.select(F.to_date(F.substring("file_name", 1, 10), "yyyy-MM-dd").alias("file_date"),
                         F.to_date(to_timestamp_ntz("at")).alias("event_date"))
    late = F.col("event_date") < F.col("file_date")
    return rows.groupBy("file_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(late).alias("late_rows"),
        F.max(F.when(late, F.datediff("file_date", "event_date"))).cast("int").alias("max_days_late"),
        F.count_if(F.col("event_date").isNull()).alias("null_at"))


def duplicate_events(landed: DataFrame) -> DataFrame:
    """Groups of events equal in all five envelope fields that were delivered more than once.

    A first pass shuffles only a 64-bit hash per row to find hashes seen more
    than once; the exact grouping then runs on those candidate rows alone.  The
    long payload texts of unique events stay where they are as long as the
    repeated hashes are few enough to broadcast; beyond that, all are shuffled.
    """
    fields = ["event", "on", "at", "data", "organization_id"]
    hashed = landed.select(*fields, "file_name", F.xxhash64(*[F.coalesce(F.col(c), F.lit("\u0000null"))
                                                              for c in fields]).alias("_h"))
    repeated = hashed.groupBy("_h").count().where("count > 1").select("_h")
    candidates = hashed.join(repeated, "_h", "left_semi")
    groups = candidates.groupBy(*fields).agg(F.count(F.lit(1)).alias("copies"),
                                             F.count_distinct("file_name").alias("files"))
    return groups.where(F.col("copies") > 1)
