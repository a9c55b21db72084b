"""Building and refreshing the eight warehouse tables in dependency order.

Tables live in a ``TableStore``: the staging layer (``stg``) holds parsed
events and sessions, the warehouse layer (``dwh``) three dimensions and three
facts.  A full refresh rebuilds all eight.  An incremental refresh appends
parsed events and facts newer than each table's own high-water mark, upserts
sessions and rebuilds the dimensions.  Every step re-reads its inputs from the
written tables, which cuts lineage and means a retry after a failed run picks
up where it stopped: each table is brought up to date against its own mark.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.plans import dimensions, facts, sessions as sess, staging
from fleetlake.sources.lake import published_events, refresh_lake_table
from fleetlake.sources.store import TableStore

PARSED = "stg/vehicle_iot_data_parsed"
SESSIONS = "stg/registration_events_grouped"
DIM_VEHICLE = "dwh/dim_vehicle"
DIM_ORGANIZATION = "dwh/dim_organization"
DIM_OPERATING_PERIOD = "dwh/dim_operating_period"
FACT_REGISTRATION = "dwh/fact_registration"
FACT_DEREGISTRATION = "dwh/fact_deregistration"
FACT_VEHICLE_LOCATION = "dwh/fact_vehicle_location"

ALL_TABLES = [PARSED, SESSIONS, DIM_VEHICLE, DIM_ORGANIZATION, DIM_OPERATING_PERIOD,
              FACT_REGISTRATION, FACT_DEREGISTRATION, FACT_VEHICLE_LOCATION]

# Incremental tables and the time column their high-water mark is taken on.
TIME_COLUMNS = {
    PARSED: "event_at",
    SESSIONS: "register_event_at",
    FACT_REGISTRATION: "registration_time",
    FACT_DEREGISTRATION: "deregistration_time",
    FACT_VEHICLE_LOCATION: "vehicle_location_time",
}
INCREMENTAL_TABLES = list(TIME_COLUMNS)

# The columns that ``with_row_key`` adds.
ROW_KEY = ["_row_a", "_row_b"]


def table_name(name: str) -> str:
    """The published name of a table: its path without the layer."""
    return name.split("/")[-1]


def at_once(spark: SparkSession, *steps: Callable[[], object]) -> None:
    """Run steps that don't depend on each other side by side, so that small jobs don't wait in line.

    Returns when all have ended; the first one that failed raises its error.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        running = [pool.submit(inheritable_thread_target(spark)(step)) for step in steps]
    for step in running:
        step.result()


class Warehouse:
    """The staging and warehouse layers of one deployment, stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.store = TableStore(spark, root)

    def read(self, name: str) -> DataFrame:
        return self.store.read(name)

    # -- staging -----------------------------------------------------------
    def load_events(self, lake: DataFrame, incremental: bool) -> None:
        """Parse lake events into the staging table: rebuilt, or appended past the mark."""
        if not incremental or not self.store.exists(PARSED):
            self.store.replace(PARSED, staging.parse_events(lake), cluster_by="event_at")
            return
        mark = self.store.mark(PARSED, "event_at")
        self.store.append(PARSED, staging.parse_events_delta(lake, mark), cluster_by="event_at")

    def load_sessions(self, incremental: bool, mode: str = "convergent") -> DataFrame | None:
        """Rebuild sessions, or upsert them from events past the mark.

        ``mode="convergent"`` re-pairs stored open sessions with new events;
        ``mode="literal"`` computes the plain delta (see
        ``fleetlake.plans.sessions.sessions_delta_literal``).  Returns the
        delta that was upserted, or None on a rebuild.
        """
        events = self.read(PARSED)
        if not incremental or not self.store.exists(SESSIONS):
            self.store.replace(SESSIONS, sess.sessions(events), cluster_by="register_event_at")
            return None
        mark = self.store.mark(SESSIONS, "register_event_at")
        stored = self.read(SESSIONS)
        if mode == "literal":
            delta = sess.sessions_delta_literal(events, stored, mark)
        elif mode == "convergent":
            delta = sess.sessions_delta_convergent(events, stored, mark)
        else:
            raise ValueError(f"unknown sessions mode {mode!r}")
        self.store.upsert(SESSIONS, delta, "_unique_key", cluster_by="register_event_at")
        return delta

    # -- warehouse ---------------------------------------------------------
    def load_dimensions(self) -> None:
        """Rebuild the three dimensions from the whole staging table."""
        events = self.read(PARSED)
        at_once(self.spark,
                lambda: self.store.replace(DIM_VEHICLE, dimensions.dim_vehicle(events)),
                lambda: self.store.replace(DIM_ORGANIZATION, dimensions.dim_organization(events)),
                lambda: self.store.replace(DIM_OPERATING_PERIOD, dimensions.dim_operating_period(events)))

    def load_facts(self, as_of: dt.datetime | str, incremental: bool) -> None:
        """Rebuild the facts, or append rows past each fact's own mark.

        Stored fact rows are never revised: a period created later does not
        fill a stored NULL period key until a full refresh.
        """
        events = self.read(PARSED)
        sessions_t = self.read(SESSIONS)
        periods = facts.broadcast_if_few(self.read(DIM_OPERATING_PERIOD))
        built = {
            FACT_REGISTRATION: lambda: facts.fact_registration(sessions_t, periods, broadcast_rows=None),
            FACT_DEREGISTRATION: lambda: facts.fact_deregistration(sessions_t, periods, broadcast_rows=None),
            FACT_VEHICLE_LOCATION: lambda: facts.fact_vehicle_location(events, sessions_t, periods, as_of, broadcast_rows=None),
        }

        def load(name: str) -> None:
            column = TIME_COLUMNS[name]
            if not incremental or not self.store.exists(name):
                self.store.replace(name, built[name](), cluster_by=column)
            else:
                mark = self.store.mark(name, column)
                self.store.append(name, facts.incremental_rows(built[name](), column, mark), cluster_by=column)

        at_once(self.spark, *[partial(load, name) for name in built])

    def build(self, name: str, lake: DataFrame, as_of: dt.datetime | str) -> DataFrame:
        """What a full refresh would write as table ``name``, from the stored tables that it depends on."""
        if name == PARSED:
            return staging.parse_events(lake)
        events = self.read(PARSED)
        builds = {
            SESSIONS: lambda: sess.sessions(events),
            DIM_VEHICLE: lambda: dimensions.dim_vehicle(events),
            DIM_ORGANIZATION: lambda: dimensions.dim_organization(events),
            DIM_OPERATING_PERIOD: lambda: dimensions.dim_operating_period(events),
            FACT_REGISTRATION: lambda: facts.fact_registration(self.read(SESSIONS), self.read(DIM_OPERATING_PERIOD)),
            FACT_DEREGISTRATION: lambda: facts.fact_deregistration(self.read(SESSIONS), self.read(DIM_OPERATING_PERIOD)),
            FACT_VEHICLE_LOCATION: lambda: facts.fact_vehicle_location(
                events, self.read(SESSIONS), self.read(DIM_OPERATING_PERIOD), as_of),
        }
        return builds[name]()

    def refresh(self, lake: DataFrame | str, as_of: dt.datetime | str | None = None,
                full_refresh: bool = True, sessions_mode: str = "convergent") -> None:
        """Bring all eight tables up to date from ``lake`` and publish them in their layers.

        ``lake`` is the lake's rows or the name of a published lake, whose newly
        loaded dates are made visible first.
        ``as_of`` (the end of open sessions) is fixed once for the run; it
        defaults to the current time in UTC, like all event times.
        """
        if as_of is None:
            as_of = dt.datetime.now(dt.UTC).replace(microsecond=0, tzinfo=None)
        if isinstance(lake, str):
            refresh_lake_table(self.spark, lake)
            lake = published_events(self.spark, lake)
        incremental = not full_refresh
        self.load_events(lake, incremental)
        at_once(self.spark, lambda: self.load_sessions(incremental, sessions_mode), self.load_dimensions)
        self.load_facts(as_of, incremental)
        at_once(self.spark, *[partial(self.store.publish, name) for name in ALL_TABLES])

    # -- reporting ---------------------------------------------------------
    def row_counts(self) -> DataFrame:
        """``table_name, row_count`` for the eight tables."""
        parts = [self.read(n).agg(F.count(F.lit(1)).alias("row_count"))
                 .select(F.lit(table_name(n)).alias("table_name"), "row_count") for n in ALL_TABLES]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def high_water_marks(self) -> DataFrame:
        """``table_name, column_name, mark`` for the five incremental tables."""
        parts = []
        for name, column in TIME_COLUMNS.items():
            parts.append(self.read(name).agg(F.max(column).alias("mark"))
                         .select(F.lit(table_name(name)).alias("table_name"),
                                 F.lit(column).alias("column_name"),
                                 F.col("mark").cast("timestamp_ntz").alias("mark")))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


def with_row_key(df: DataFrame, columns: list[str]) -> DataFrame:
    """Add 128 bits that are equal for rows equal in ``columns``, NULL equal to NULL.

    Rows are compared by them, so that wide rows are never shuffled as a whole.
    """
    values: list[Column] = [F.col(c) for c in columns] + [F.col(c).isNull() for c in columns]
    return df.withColumns({ROW_KEY[0]: F.xxhash64(*values), ROW_KEY[1]: F.xxhash64(F.lit(1), *reversed(values))})


def compare_multisets(full: DataFrame, incremental: DataFrame, name: str) -> DataFrame:
    """One row: ``table_name, full_rows, incremental_rows, missing_rows, extra_rows``.

    Rows are compared on all columns with NULL equal to NULL, counting
    repeats, in a single shuffle of 128 bits a row over both tables.
    """
    keyed = [with_row_key(df, full.columns) for df in (full, incremental)]
    tagged = (keyed[0].select(*ROW_KEY, F.lit(1).alias("_f"), F.lit(0).alias("_i"))
              .unionByName(keyed[1].select(*ROW_KEY, F.lit(0).alias("_f"), F.lit(1).alias("_i"))))
    per_row = tagged.groupBy(*ROW_KEY).agg(F.sum("_f").alias("f"), F.sum("_i").alias("i"))
    return per_row.agg(
        F.sum("f").cast("bigint").alias("full_rows"),
        F.sum("i").cast("bigint").alias("incremental_rows"),
        F.sum(F.greatest(F.col("f") - F.col("i"), F.lit(0))).cast("bigint").alias("missing_rows"),
        F.sum(F.greatest(F.col("i") - F.col("f"), F.lit(0))).cast("bigint").alias("extra_rows"),
    ).select(F.lit(name).alias("table_name"),
             *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
               for c in ("full_rows", "incremental_rows", "missing_rows", "extra_rows")])
