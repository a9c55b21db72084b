"""Checks on raw events and on the built tables against failures counted by hand, on made-up rows."""

from __future__ import annotations

from fleetlake.plans import quality, validation
from fleetlake.plans.warehouse import ALL_TABLES, Warehouse, table_name
from tests.scenario import GOLDEN, GOLDEN_AS_OF, lake


def test_raw_events_are_listed_with_every_rule_they_break(spark):
    rows = [
        ("fine", "vehicle", "2019-06-01T08:00:00Z", '\n"{\\"id\\":\\"v1\\"}"', None, "2019-06-01"),
        (None, None, None, '{"id":"v1"}', None, "2019-06-01"),
        ("time", "vehicle", "yesterday", '{"location":{"lat":"north","at":"2019-06-01"}}', None, "2019-06-01"),
        ("payload", "vehicle", "2019-06-01 08:00", '{"id":', None, "2019-06-01"),
        ("text", "vehicle", "2019-06-01 08:00", '"v1"', None, "2019-06-01"),
    ]
    broken = validation.validate_raw_events(lake(spark, rows), ["event"]).collect()
    assert sorted((r.event or "", r.rule) for r in broken) == [
        ("", "at_null"), ("", "event_null"), ("", "on_null"), ("payload", "bad_payload"), ("text", "bad_payload"), ("time", "bad_number"), ("time", "bad_time"),
    ]
    assert {r.event for r in validation.parseable_rows(lake(spark, rows)).collect()} == {"fine", None}


def test_the_suite_counts_failures_of_each_check(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    wh.refresh(lake(spark, GOLDEN), GOLDEN_AS_OF)
    tables = {table_name(name): wh.read(name) for name in ALL_TABLES}
    clean = quality.check_suite(tables).collect()
    assert len(clean) == 33 and not any(r.failures for r in clean)

    vehicles = tables["dim_vehicle"]
    tables["dim_vehicle"] = vehicles.union(vehicles).union(spark.createDataFrame([(None, None), (None, "v")], vehicles.schema))
    failed = {(r.table_name, r.column_name, r.check_name): r.failures for r in quality.check_suite(tables).collect() if r.failures}
    assert failed == {("dim_vehicle", "vehicle_key", "unique"): 2, ("dim_vehicle", "vehicle_key", "not_null"): 2, ("dim_vehicle", "vehicle_source_id", "not_null"): 1}
