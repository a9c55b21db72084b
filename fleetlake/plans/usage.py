"""Reports on the fleet's use: covered hours, registered hours, distances, owners and where vehicles are.

Long histories are cut at midnight first, so a vehicle or organization with a large share of all
rows is spread over as many groups as it has days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions import hours_between, surrogate_key
from fleetlake.operators.filters import ntz_literal
from fleetlake.operators.intervals import range_join, split_at_midnight
from fleetlake.operators.windows import merge_overlapping
from fleetlake.plans.staging import pings

EARTH_RADIUS_KM = 6371.0


def usable_periods(periods: DataFrame) -> DataFrame:
    """``lo, hi`` of the operating periods that can contain a time; deleted ones count as well."""
    p = periods.select(F.col("operating_period_start_time").alias("lo"), F.col("operating_period_finish_time").alias("hi"))
    return p.where("lo <= hi").distinct()


def period_coverage_gaps(sessions: DataFrame, periods: DataFrame) -> DataFrame:
    """Per day, each unbroken stretch that no operating period covers, and the registrations that fall in it.

    Days run from the first to the last registration; a day ends at the next day's midnight.
    """
    one_day = F.expr("INTERVAL 1 DAY")
    registered = sessions.where(F.col("register_event_at").isNotNull())
    days = registered.agg(F.min("register_event_at").alias("a"), F.max("register_event_at").alias("b")).where("a IS NOT NULL").select(
        F.explode(F.sequence(F.date_trunc("day", "a"), F.date_trunc("day", "b"), one_day)).alias("day"))
    usable = usable_periods(periods)
    # A gap lies between two neighbours among the covered stretches and the day's two midnights.
    midnights = days.select("day", F.explode(F.array("day", F.col("day") + one_day)).alias("lo")).select("day", "lo", F.col("lo").alias("hi"))
    covered = split_at_midnight(usable, "lo", "hi").join(days, "day", "left_semi").select("day", "lo", "hi")
    islands = merge_overlapping(covered.unionByName(midnights), "day", "lo", "hi")
    following = F.lead("lo").over(Window.partitionBy("day").orderBy("lo"))
    gaps = islands.select("day", F.col("hi").alias("gap_start"), following.alias("gap_end")).where("gap_start < gap_end")

    times = registered.groupBy("register_event_at").agg(F.count(F.lit(1)).alias("n"))
    outside = range_join(times, usable, "register_event_at", "lo", "hi", how="left_anti")
    outside = outside.withColumn("_day", F.date_trunc("day", "register_event_at"))
    within = (F.col("day") == F.col("_day")) & (F.col("register_event_at") >= F.col("gap_start")) & (F.col("register_event_at") < F.col("gap_end"))
    counted = gaps.join(outside, within, "left").groupBy("day", "gap_start", "gap_end").agg(F.sum("n").alias("n"))
    return counted.select(F.to_date("day").alias("day"), "gap_start", "gap_end", hours_between("gap_start", "gap_end").alias("gap_hours"),
                          F.coalesce("n", F.lit(0)).cast("bigint").alias("registrations"))


def organization_daily_usage(sessions: DataFrame, periods: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Per day and organization: vehicles, hours they were registered, and how many of these lie in an operating period.

    Open sessions end at ``as_of``.
    """
    s = sessions.where(F.col("data_id").isNotNull()).select(
        "data_id", "organization_id", F.col("register_event_at").alias("lo"), F.coalesce("deregister_event_at", ntz_literal(as_of)).alias("hi"))
    parts = split_at_midnight(s.where("lo < hi"), "lo", "hi").where("lo < hi")
    islands = merge_overlapping(split_at_midnight(usable_periods(periods), "lo", "hi"), "day", "lo", "hi")
    # A day has few disjoint stretches, however many periods make them up.
    covered_days = islands.groupBy("day").agg(F.collect_list(F.struct("lo", "hi")).alias("covered"))

    def shared(island: Column) -> Column:
        length = F.timestamp_diff("MICROSECOND", F.greatest(F.col("lo"), island["lo"]), F.least(F.col("hi"), island["hi"]))
        return F.greatest(length, F.lit(0).cast("bigint"))

    covered = F.aggregate(F.coalesce("covered", F.array()), F.lit(0).cast("bigint"), lambda total, island: total + shared(island))
    usage = parts.join(covered_days, "day", "left").select(
        F.to_date("day").alias("day"), "organization_id", "data_id", F.timestamp_diff("MICROSECOND", F.col("lo"), F.col("hi")).alias("all"), covered.alias("within"))
    by_vehicle = usage.groupBy("day", "organization_id", "data_id").agg(F.sum("all").alias("all"), F.sum("within").alias("within"))
    return by_vehicle.groupBy("day", "organization_id").agg(
        F.count(F.lit(1)).alias("vehicles"), (F.sum("all") / 3.6e9).alias("registered_hours"), (F.sum("within") / 3.6e9).alias("covered_hours"))


def has_position(lat: str, lng: str) -> Column:
    """Whether coordinates are a place on earth; trackers without a fix report 0, 0."""
    return F.coalesce(F.col(lat).between(-90, 90) & F.col(lng).between(-180, 180) & ~((F.col(lat) == 0) & (F.col(lng) == 0)), F.lit(False))


def distance_km(a: Column, b: Column) -> Column:
    """Great-circle distance of two structs of ``lat, lng``; exactly 0 for equal ones."""
    lat_a, lat_b = F.radians(a["lat"]), F.radians(b["lat"])
    half = lambda x, y: F.pow(F.sin((y - x) / 2), F.lit(2.0))
    chord = half(lat_a, lat_b) + F.cos(lat_a) * F.cos(lat_b) * half(F.radians(a["lng"]), F.radians(b["lng"]))
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.sqrt(chord), F.lit(1.0)))


def session_distance(events: DataFrame, sessions: DataFrame) -> DataFrame:
    """Closed sessions with the positions measured within them and the kilometres between these, in order of time.

    Distances are added up within each day first; a day's last position is then joined to the
    next day's first one.
    """
    closed = sessions.where(F.col("register_event_at").isNotNull() & F.col("deregister_event_at").isNotNull())
    key = ["_id", "_from", "_to"]
    distinct = closed.select(F.col("data_id").alias("_id"), F.col("register_event_at").alias("_from"), F.col("deregister_event_at").alias("_to")).distinct()
    placed = pings(events).where(has_position("data_location_lat", "data_location_lng")).select(
        "data_id", "data_location_at", F.struct(F.col("data_location_at").alias("at"), F.col("data_location_lat").alias("lat"), F.col("data_location_lng").alias("lng")).alias("here"))
    matched = range_join(placed, distinct, "data_location_at", "_from", "_to", keys=[("data_id", "_id")]).select(*key, "here")

    def to_previous(df: DataFrame, by: list[str], before: str, here: str) -> DataFrame:
        previous = F.lag(before).over(Window.partitionBy(*by).orderBy(here))
        return df.withColumn("_previous", previous).withColumn("_km", F.when(F.col("_previous").isNull(), 0.0).otherwise(distance_km(F.col("_previous"), F.col(here))))

    daily = to_previous(matched.withColumn("_day", F.to_date("here.at")), [*key, "_day"], "here", "here").groupBy(*key, "_day").agg(
        F.count(F.lit(1)).alias("pings"), F.sum("_km").alias("km"), F.min("here").alias("first"), F.max("here").alias("last"))
    whole = to_previous(daily, key, "last", "first").groupBy(*key).agg(F.sum("pings").alias("pings"), F.sum(F.col("km") + F.col("_km")).alias("km"))
    same = (F.col("data_id") == F.col("_id")) & (F.col("register_event_at") == F.col("_from")) & (F.col("deregister_event_at") == F.col("_to"))
    return closed.join(whole, same, "left").select("data_id", "register_event_at", "deregister_event_at", "organization_id",
                                                   F.coalesce("pings", F.lit(0)).cast("bigint").alias("pings"), F.coalesce("km", F.lit(0.0)).alias("distance_km"))


def vehicle_organization_history(sessions: DataFrame) -> DataFrame:
    """Which organization each vehicle was registered under, from when and until when.

    Consecutive sessions with the same organization form one row, which lasts until the next one
    begins.  Of several organizations at the same time the largest id counts.  A vehicle has a few
    sessions a day, so its history fits into one task.
    """
    owners = sessions.where(F.col("data_id").isNotNull() & F.col("register_event_at").isNotNull() & F.col("organization_id").isNotNull())
    owners = owners.groupBy("data_id", F.col("register_event_at").alias("valid_from")).agg(F.max("organization_id").alias("owner"))
    in_order = Window.partitionBy("data_id").orderBy("valid_from")
    changes = owners.withColumn("_before", F.lag("owner").over(in_order)).where("_before IS NULL OR _before <> owner")
    return changes.select(
        surrogate_key("data_id").alias("vehicle_key"), F.col("data_id").alias("vehicle_source_id"),
        surrogate_key("owner").alias("organization_key"), F.col("owner").alias("organization_source_id"),
        "valid_from", F.lead("valid_from").over(in_order).alias("valid_to"))


def fleet_heatmap(fact_vehicle_location: DataFrame) -> DataFrame:
    """Vehicles in service and their pings per hour and cell of 0.01 degrees, named by its south-west corner.

    A ping counts once, however many fact rows it has.
    """
    # Cells are cut on the coordinate's decimal digits, as binary fractions lie next to the edges.
    cell = lambda name: F.floor(F.col(name).cast("decimal(38,30)"), F.lit(2)).cast("decimal(5,2)")
    located = fact_vehicle_location.where(has_position("vehicle_location_lat", "vehicle_location_lng")).select(
        F.date_trunc("hour", "vehicle_location_time").alias("hour"), cell("vehicle_location_lat").alias("cell_lat"), cell("vehicle_location_lng").alias("cell_lng"),
        "vehicle_key", "vehicle_location_key")
    where = ["hour", "cell_lat", "cell_lng"]
    by_vehicle = located.distinct().groupBy(*where, "vehicle_key").agg(F.count(F.lit(1)).alias("n"))
    return by_vehicle.groupBy(*where).agg(F.count(F.lit(1)).alias("vehicles"), F.sum("n").alias("pings"))
