"""Ready-to-run jobs over a folder of source tables.

Each function takes a session and the folder holding ``vehicle_events``,
``landing_files`` and ``load_runs`` as Parquet, runs one job of the library
over the whole tables and returns its result as a DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.plans import (dimensions, facts, ingest, quality, repair, reports, sessions as sess, staging,
                            usage, validation)
from fleetlake.plans.warehouse import (ALL_TABLES, DIM_OPERATING_PERIOD, DIM_VEHICLE, FACT_DEREGISTRATION,
                                       FACT_REGISTRATION, FACT_VEHICLE_LOCATION, INCREMENTAL_TABLES, PARSED,
                                       SESSIONS, Warehouse, compare_multisets, table_name)
from fleetlake.session import new_run_dir
from fleetlake.sources.store import TableStore
from fleetlake.sources.tables import landed_events_as_lake, read_source

# Reporting time used where a job needs "now" and none is given: open
# sessions end here, so results do not depend on when the job runs.
DEFAULT_AS_OF = "2025-05-10 00:00:00"


def lake(spark: SparkSession, tables_dir: str, until: dt.date | None = None) -> DataFrame:
    """Every landed event line in the lake's layout, or those of files dated up to ``until``.

    Files are told apart by their names as text, so that parts of the table without such files aren't read.
    """
    landed = read_source(spark, tables_dir, "vehicle_events")
    if until is not None:
        landed = landed.where(F.col("file_name") < (until + dt.timedelta(days=1)).isoformat())
    return landed_events_as_lake(landed)


def parsed_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed events as a plan, for jobs that read them in one branch or only small filtered subsets.

    Filters on the raw event name are pushed below the parse, so only the
    rows a branch needs are parsed.
    """
    return staging.parse_events(lake(spark, tables_dir))


def staged_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staging event table, parsed once and written under the checkpoint folder.

    Jobs filter and join on parsed fields; reading them from a written table
    keeps the JSON parse to one pass (the optimizer would otherwise repeat it
    for every pushed-down filter and every branch of a join) and cuts the
    lineage, so a lost executor never re-parses the raw events.
    """
    store = TableStore(spark, new_run_dir(spark, "staging"))
    store.replace("vehicle_iot_data_parsed", staging.parse_events(lake(spark, tables_dir)))
    return store.read("vehicle_iot_data_parsed")


def parse_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staging event table over every landed event."""
    return staging.parse_events(lake(spark, tables_dir))


def sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registration sessions over every landed event."""
    return sess.sessions(parsed_events(spark, tables_dir))


def dim_vehicle(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dimensions.dim_vehicle(parsed_events(spark, tables_dir))


def dim_organization(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dimensions.dim_organization(parsed_events(spark, tables_dir))


def dim_operating_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dimensions.dim_operating_period(parsed_events(spark, tables_dir))


def fact_registration(spark: SparkSession, tables_dir: str) -> DataFrame:
    events = parsed_events(spark, tables_dir)
    return facts.fact_registration(sess.sessions(events), dimensions.dim_operating_period(events))


def fact_deregistration(spark: SparkSession, tables_dir: str) -> DataFrame:
    events = parsed_events(spark, tables_dir)
    return facts.fact_deregistration(sess.sessions(events), dimensions.dim_operating_period(events))


def fact_vehicle_location(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Where each vehicle was while registered for an operating period."""
    events = staged_events(spark, tables_dir)
    return facts.fact_vehicle_location(events, sess.sessions(events),
                                       dimensions.dim_operating_period(events), as_of)


# -- reports over the staging tables ---------------------------------------

def vehicle_daily_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.vehicle_daily_activity(parsed_events(spark, tables_dir))


def session_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    events = staged_events(spark, tables_dir)
    return reports.session_durations(events, sess.sessions(events))


def ping_lag_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.ping_lag_stats(parsed_events(spark, tables_dir))


def approx_ping_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_ping_lag_quantiles(parsed_events(spark, tables_dir))


def top_vehicles_by_pings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_vehicles_by_pings(parsed_events(spark, tables_dir), 10)


def daily_registrations_by_organization(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.daily_registrations_by_organization(sessions(spark, tables_dir))


def approx_distinct_vehicles_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_distinct_vehicles_per_day(parsed_events(spark, tables_dir))


def approx_distinct_vehicles_per_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_distinct_vehicles_per_period(fact_vehicle_location(spark, tables_dir))


def unpaired_deregisters(spark: SparkSession, tables_dir: str) -> DataFrame:
    events = parsed_events(spark, tables_dir)
    return reports.unpaired_deregister_events(events, sess.sessions(events))


def open_sessions(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return reports.open_sessions(sessions(spark, tables_dir), as_of)


def organization_switches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.organization_switches(sessions(spark, tables_dir))


def orphan_pings(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    events = staged_events(spark, tables_dir)
    return reports.orphan_pings(events, sess.sessions(events), as_of)


def vehicle_last_location(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return reports.vehicle_last_location(parsed_events(spark, tables_dir), as_of)


def hourly_fleet_size(spark: SparkSession, tables_dir: str, start: str = "2025-04-01 00:00:00",
                      end: str = "2025-04-30 23:00:00", as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return reports.hourly_fleet_size(sessions(spark, tables_dir), start, end, as_of)


def overlapping_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.overlapping_periods(dim_operating_period(spark, tables_dir))


def late_event_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.late_event_report(read_source(spark, tables_dir, "vehicle_events"))


def duplicate_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.duplicate_events(read_source(spark, tables_dir, "vehicle_events"))


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registrations outside every operating period."""
    return quality.check_not_null(fact_registration(spark, tables_dir), "operating_period_key")


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Location fact keys occurring more than once."""
    return quality.check_unique(fact_vehicle_location(spark, tables_dir), "vehicle_location_key")


# -- reports on the fleet's use ----------------------------------------------

def period_coverage_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours of each day outside every operating period, with the registrations in them."""
    events = staged_events(spark, tables_dir)
    return usage.period_coverage_gaps(sess.sessions(events), dimensions.dim_operating_period(events))


def organization_daily_usage(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Vehicle-hours that each organization had registered per day, and those within operating periods."""
    events = staged_events(spark, tables_dir)
    return usage.organization_daily_usage(sess.sessions(events), dimensions.dim_operating_period(events), as_of)


def session_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kilometres travelled in each closed session."""
    events = staged_events(spark, tables_dir)
    return usage.session_distance(events, sess.sessions(events))


def vehicle_organization_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The organization of each vehicle at any past time."""
    return usage.vehicle_organization_history(sessions(spark, tables_dir))


def fleet_heatmap(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Where vehicles in service are, hour by hour."""
    return usage.fleet_heatmap(fact_vehicle_location(spark, tables_dir, as_of))


# -- jobs that write the warehouse -----------------------------------------

BATCH_SPLIT_DATE = "2025-04-16"


def lake_until(lake_df: DataFrame, before_date: str) -> DataFrame:
    """The lake as it stood when only partitions dated before ``before_date`` had landed."""
    return lake_df.where(F.col("date") < F.to_date(F.lit(before_date)))


def _warehouse(spark: SparkSession, label: str) -> Warehouse:
    return Warehouse(spark, new_run_dir(spark, label))


def refresh_warehouse(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Rebuild all eight tables from the whole lake; row count per table."""
    wh = _warehouse(spark, "refresh_warehouse")
    wh.refresh(lake(spark, tables_dir), as_of, full_refresh=True)
    return wh.row_counts()


def _first_batch_then_all(spark: SparkSession, tables_dir: str, label: str, as_of: str,
                          split_date: str) -> Warehouse:
    wh = _warehouse(spark, label)
    whole = lake(spark, tables_dir)
    wh.refresh(lake_until(whole, split_date), as_of, full_refresh=True)
    wh.refresh(whole, as_of, full_refresh=False)
    return wh


def refresh_warehouse_incremental(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF,
                                  split_date: str = BATCH_SPLIT_DATE) -> DataFrame:
    """Full build over the first batch, then one incremental run over everything."""
    return _first_batch_then_all(spark, tables_dir, "refresh_incremental", as_of, split_date).row_counts()


def parse_events_incremental(spark: SparkSession, tables_dir: str,
                             split_date: str = BATCH_SPLIT_DATE) -> DataFrame:
    wh = _warehouse(spark, "parse_events_incremental")
    whole = lake(spark, tables_dir)
    wh.load_events(lake_until(whole, split_date), incremental=False)
    wh.load_events(whole, incremental=True)
    return wh.read(PARSED)


def _sessions_after_batch_one(spark: SparkSession, tables_dir: str, label: str,
                              split_date: str) -> Warehouse:
    wh = _warehouse(spark, label)
    whole = lake(spark, tables_dir)
    wh.load_events(lake_until(whole, split_date), incremental=False)
    wh.load_sessions(incremental=False)
    wh.load_events(whole, incremental=True)
    return wh


def sessions_incremental_literal(spark: SparkSession, tables_dir: str,
                                 split_date: str = BATCH_SPLIT_DATE) -> DataFrame:
    """The plain incremental delta (repeated keys kept); the table is upserted with it."""
    wh = _sessions_after_batch_one(spark, tables_dir, "sessions_literal", split_date)
    return wh.load_sessions(incremental=True, mode="literal")


def sessions_incremental_convergent(spark: SparkSession, tables_dir: str,
                                    split_date: str = BATCH_SPLIT_DATE) -> DataFrame:
    """The sessions table after one convergent incremental run."""
    wh = _sessions_after_batch_one(spark, tables_dir, "sessions_convergent", split_date)
    wh.load_sessions(incremental=True, mode="convergent")
    return wh.read(SESSIONS)


def _fact_incremental(spark: SparkSession, tables_dir: str, name: str, as_of: str,
                      split_date: str) -> DataFrame:
    wh = _first_batch_then_all(spark, tables_dir, name.split("/")[-1] + "_incremental", as_of, split_date)
    return wh.read(name)


def fact_registration_incremental(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF,
                                  split_date: str = BATCH_SPLIT_DATE) -> DataFrame:
    return _fact_incremental(spark, tables_dir, FACT_REGISTRATION, as_of, split_date)


def fact_deregistration_incremental(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF,
                                    split_date: str = BATCH_SPLIT_DATE) -> DataFrame:
    return _fact_incremental(spark, tables_dir, FACT_DEREGISTRATION, as_of, split_date)


def fact_vehicle_location_incremental(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF,
                                      split_date: str = BATCH_SPLIT_DATE) -> DataFrame:
    return _fact_incremental(spark, tables_dir, FACT_VEHICLE_LOCATION, as_of, split_date)


def high_water_marks(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF,
                     split_date: str = BATCH_SPLIT_DATE) -> DataFrame:
    """Marks the next incremental run would read, after a build from the first batch."""
    wh = _warehouse(spark, "high_water_marks")
    wh.refresh(lake_until(lake(spark, tables_dir), split_date), as_of, full_refresh=True)
    return wh.high_water_marks()


def incremental_drift(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF,
                      split_date: str = BATCH_SPLIT_DATE) -> DataFrame:
    """Rows each incremental table lost or gained against a full rebuild."""
    inc = _first_batch_then_all(spark, tables_dir, "drift_incremental", as_of, split_date)
    full = _warehouse(spark, "drift_full")
    full.refresh(lake(spark, tables_dir), as_of, full_refresh=True)
    parts = [compare_multisets(full.read(n), inc.read(n), table_name(n)) for n in INCREMENTAL_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def repair_warehouse(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF,
                     split_date: str = BATCH_SPLIT_DATE) -> DataFrame:
    """Repair a warehouse that was loaded incrementally; rows removed, added and held per table."""
    wh = _first_batch_then_all(spark, tables_dir, "repair", as_of, split_date)
    return repair.repair_warehouse(wh, lake(spark, tables_dir), as_of)


def _built(spark: SparkSession, tables_dir: str, label: str, as_of: str) -> Warehouse:
    wh = _warehouse(spark, label)
    wh.refresh(lake(spark, tables_dir), as_of, full_refresh=True)
    return wh


def check_suite(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """All declared column checks over the fully built warehouse."""
    wh = _built(spark, tables_dir, "check_suite", as_of)
    return quality.check_suite({table_name(n): wh.read(n) for n in ALL_TABLES})


def period_utilisation(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    wh = _built(spark, tables_dir, "period_utilisation", as_of)
    return reports.period_utilisation(wh.read(DIM_OPERATING_PERIOD), wh.read(FACT_REGISTRATION),
                                      wh.read(FACT_DEREGISTRATION), wh.read(FACT_VEHICLE_LOCATION))


def vehicle_period_presence(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    wh = _built(spark, tables_dir, "vehicle_period_presence", as_of)
    return reports.vehicle_period_presence(wh.read(FACT_VEHICLE_LOCATION), wh.read(DIM_VEHICLE))


def _file_dates(lake_df: DataFrame) -> list[dt.date]:
    """The lake's partition dates in order (one small distinct over the date column)."""
    return [r["date"] for r in lake_df.select("date").distinct().orderBy("date").collect()]


def sessions_daily_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions after replaying every file date: a build on day one, then one upsert a day."""
    wh = _warehouse(spark, "sessions_daily_replay")
    for i, day in enumerate(_file_dates(lake(spark, tables_dir))):
        upto = lake(spark, tables_dir, day)
        wh.load_events(upto, incremental=i > 0)
        wh.load_sessions(incremental=i > 0)
    return wh.read(SESSIONS)


def warehouse_daily_replay(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Row counts after replaying every file date: a full build, then one incremental run a day."""
    wh = _warehouse(spark, "warehouse_daily_replay")
    for i, day in enumerate(_file_dates(lake(spark, tables_dir))):
        wh.refresh(lake(spark, tables_dir, day), as_of, full_refresh=i == 0)
    return wh.row_counts()


# -- raw-data checks and the load schedule ---------------------------------

def validate_raw_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw event lines that would fail parsing or the staging not-null checks, with the rule.

    They are set aside as a whole in a quarantine table, from which they are reported.
    """
    landed = read_source(spark, tables_dir, "vehicle_events")
    store = TableStore(spark, new_run_dir(spark, "validation"))
    store.replace("raw/quarantined_events", validation.validate_raw_events(landed, landed.columns))
    return store.read("raw/quarantined_events").select("file_name", "line_no", "rule")


def payload_field_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validation.payload_field_inventory(read_source(spark, tables_dir, "vehicle_events"))


def missed_by_schedule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing files the load schedule never brought into the lake."""
    return ingest.missed_by_schedule(read_source(spark, tables_dir, "landing_files"),
                                     read_source(spark, tables_dir, "load_runs"))
