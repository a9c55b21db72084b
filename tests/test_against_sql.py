"""Every job with a reference SQL statement returns exactly the rows DuckDB computes."""

from __future__ import annotations

import pytest

from fleetlake import jobs
from fleetlake.plans import reference_sql
from tests.conftest import assert_same_rows, duck, tables_dir

CORE = ["parse_events", "sessions", "dim_vehicle", "dim_organization", "dim_operating_period",
        "fact_registration", "fact_deregistration"]
REPORTS = ["vehicle_daily_activity", "session_durations", "ping_lag_stats", "top_vehicles_by_pings",
           "daily_registrations_by_organization", "unpaired_deregisters", "open_sessions",
           "organization_switches", "orphan_pings", "vehicle_last_location", "hourly_fleet_size",
           "overlapping_periods", "late_event_report", "duplicate_events", "missed_by_schedule",
           "check_not_null", "period_coverage_gaps", "organization_daily_usage", "session_distance",
           "vehicle_organization_history"]


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", CORE + REPORTS)
def test_job_matches_reference_sql(spark, name, data):
    df = getattr(jobs, name)(spark, tables_dir(data))
    assert_same_rows(df, getattr(reference_sql, name.upper()), duck(data))
