"""Corrections to the lake and the warehouse, and the heatmap, on made-up events."""

from __future__ import annotations

import hashlib
import os
from decimal import Decimal

import pytest

from fleetlake.plans import dimensions, facts, repair, sessions as sess, staging, usage
from fleetlake.plans.warehouse import ALL_TABLES, PARSED, Warehouse, compare_multisets, table_name
from fleetlake.sources.lake import publish_lake, published_events, published_json, read_lake, refresh_lake_table, write_partitions
from tests.scenario import GOLDEN, GOLDEN_AS_OF, event, lake, ping

# Events that arrive late, in a partition that was already loaded, and one delivered twice.
LATE = [
    event("register", "vehicle", "2019-06-01T06:30:00Z", "v3"),
    event("deregister", "vehicle", "2019-06-01T23:30:00Z", "v2"),
    event("deregister", "vehicle", "2019-06-01T08:30:00Z", "v1"),
    event("register", "vehicle", None, "v4"),
    event("create", "operating_period", "2019-06-02T05:00:00Z", "p3", start="2019-06-01T00:00:00Z", finish="2019-06-01T07:00:00Z"),
    GOLDEN[3],
]


def files_of(folder: str) -> set[str]:
    return {os.path.join(path, f) for path, _, names in os.walk(folder) for f in names if f.endswith(".parquet")}


def same(a, b) -> bool:
    b = b.select(*a.columns)
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def counts(report) -> dict[str, tuple]:
    return {row[0]: tuple(row[1:]) for row in report.collect()}


def test_repair_equals_a_full_build_and_keeps_right_files(spark, tmp_path):
    whole = lake(spark, GOLDEN + LATE)
    wh, full = Warehouse(spark, str(tmp_path / "wh")), Warehouse(spark, str(tmp_path / "full"))
    wh.refresh(lake(spark, GOLDEN).where("date < '2019-06-02'"), GOLDEN_AS_OF)
    wh.refresh(whole, GOLDEN_AS_OF, full_refresh=False)
    full.refresh(whole, GOLDEN_AS_OF)
    before = {name: wh.read(name).count() for name in ALL_TABLES}

    report = counts(repair.repair_warehouse(wh, whole, GOLDEN_AS_OF))
    assert all(same(wh.read(name), full.read(name)) for name in ALL_TABLES)
    for name in ALL_TABLES:
        removed, added, rows = report[table_name(name)]
        assert rows == before[name] - removed + added
    # v1's first session ends earlier than stored; those of v3 and v4 were missing.
    assert report["vehicle_iot_data_parsed"][:2] == (0, 4) and report["registration_events_grouped"] == (1, 3, 5)

    stored = files_of(str(tmp_path / "wh"))
    again = counts(repair.repair_warehouse(wh, whole, GOLDEN_AS_OF))
    assert all(row[:2] == (0, 0) for row in again.values()) and files_of(str(tmp_path / "wh")) == stored
    # The published view shows the repaired table.
    assert same(spark.newSession().table("dwh.fact_registration"), wh.read("dwh/fact_registration"))


def test_a_patch_leaves_other_files_in_place(spark, tmp_path):
    store = Warehouse(spark, str(tmp_path)).store
    store.replace("stg/t", spark.range(0, 100, 1, 4))
    names = sorted(r[0] for r in store.read("stg/t").selectExpr("_metadata.file_name").distinct().collect())
    store.patch("stg/t", spark.range(1000, 1001), names[:1])
    rows = store.read("stg/t").selectExpr("id", "_metadata.file_name AS f").collect()
    assert len(rows) == 76 and {r.f for r in rows} >= set(names[1:]) and names[0] not in {r.f for r in rows}
    store.replace("stg/t", store.read("stg/t"))
    assert store.read("stg/t").count() == 76 and store.remove_old_versions("stg/t") == []
    assert Warehouse(spark, str(tmp_path)).store.read("stg/t").count() == 76


def test_an_erased_vehicle_is_left_in_no_file(spark, tmp_path):
    lake_dir, root = str(tmp_path / "lake"), str(tmp_path / "wh")
    write_partitions(lake(spark, GOLDEN), lake_dir)
    wh = Warehouse(spark, root)
    wh.refresh(read_lake(spark, lake_dir), GOLDEN_AS_OF)
    second_day = files_of(f"{lake_dir}/date=2019-06-02")
    assert counts(repair.erase_vehicle(spark, lake_dir, wh, "unknown", GOLDEN_AS_OF))["lake"] == (0, len(GOLDEN))

    report = counts(repair.erase_vehicle(spark, lake_dir, wh, "v2", GOLDEN_AS_OF))
    assert report["lake"] == (3, len(GOLDEN) - 3) and report["dim_vehicle"] == (1, 1)
    theirs = hashlib.md5(b"v2").hexdigest()
    for file in files_of(str(tmp_path)):
        assert not any("v2" in str(row) or theirs in str(row) for row in spark.read.parquet(file).collect())
    rebuilt = Warehouse(spark, str(tmp_path / "rebuilt"))
    rebuilt.refresh(read_lake(spark, lake_dir), GOLDEN_AS_OF)
    assert all(same(wh.read(name), rebuilt.read(name)) for name in ALL_TABLES)
    assert files_of(f"{lake_dir}/date=2019-06-02") != second_day  # v2 deregistered on that day
    with pytest.raises(RuntimeError, match="older table versions"):
        repair.erase_vehicle(spark, lake_dir, Warehouse(spark, root), "v1", GOLDEN_AS_OF)


def test_one_of_each_redelivered_event_stays(spark, tmp_path):
    lake_dir = str(tmp_path / "lake")
    first, other = GOLDEN[1], (None, None, None, None, None)
    days = [f"2019-06-0{i}" for i in (1, 2, 3, 4)]
    rows = [first, first[:5] + (days[1],), first[:5] + (days[3],), GOLDEN[2], other + (days[1],), other + (days[1],),
            ("x", None, None, None, None, days[2]), (None, "x", None, None, None, days[2])]
    write_partitions(lake(spark, rows), lake_dir)
    untouched = files_of(f"{lake_dir}/date={days[0]}") | files_of(f"{lake_dir}/date={days[2]}")
    repair.deduplicate_lake(spark, lake_dir)
    got = sorted((tuple(r[:5]) + (str(r.date),) for r in read_lake(spark, lake_dir).collect()), key=str)
    assert got == sorted([first, GOLDEN[2], other + (days[1],), *rows[6:]], key=str)
    assert untouched <= files_of(lake_dir)
    stored = files_of(lake_dir)
    repair.deduplicate_lake(spark, lake_dir)
    assert files_of(lake_dir) == stored


def test_new_dates_appear_in_the_published_lake_after_a_refresh(spark, tmp_path):
    lake_dir = str(tmp_path / "lake")
    rows = [*GOLDEN, ("say \"hi\"\n\x01", "é/", None, None, None, "2019-06-03"), (None, None, None, None, None, "2019-06-03")]
    whole = lake(spark, rows)
    write_partitions(whole.where("date < '2019-06-02'"), lake_dir)
    table = publish_lake(spark, lake_dir, "events_of_test")
    other = spark.newSession()
    first_day = other.table(table).count()
    assert first_day == sum(r[5] == "2019-06-01" for r in rows)
    write_partitions(whole.where("date >= '2019-06-02'"), lake_dir)
    refresh_lake_table(spark, table)
    assert other.table(table).count() == len(rows)
    texts = {r.VALUE for r in published_json(spark, table).collect()}
    assert "{}" in texts and '{"event":"say \\"hi\\"\\n\\u0001","on":"é/"}' in texts
    assert same(staging.parse_events(published_events(spark, table).where("at IS NOT NULL")), staging.parse_events(whole.where("at IS NOT NULL")))

    wh = Warehouse(spark, str(tmp_path / "wh"))
    write_partitions(lake(spark, [event("register", "vehicle", "2019-06-04T08:00:00Z", "v9", date="2019-06-04")]), lake_dir)
    wh.refresh(table, GOLDEN_AS_OF)
    assert wh.read(PARSED).where("data_id = 'v9'").count() == 1


def test_heatmap_cells_and_distinct_counts(spark):
    rows = [event("create", "operating_period", "2019-06-01T05:00:00Z", "p1", start="2019-06-01T06:00:00Z", finish="2019-06-01T22:00:00Z"),
            event("create", "operating_period", "2019-06-01T05:00:00Z", "p2", start="2019-06-01T06:00:00Z", finish="2019-06-01T22:00:00Z")]
    rows += [event("register", "vehicle", "2019-06-01T08:00:00Z", v) for v in ("v1", "v2")]
    places = [("v1", 48.29, -0.001), ("v1", 48.29, -0.001), ("v2", 48.2999, -0.01), ("v1", 0.0, 0.0), ("v1", 91.0, 1.0), ("v1", None, 1.0)]
    rows += [ping("2019-06-01T09:10:00Z", v, lat=lat, lng=lng) for v, lat, lng in places] + [ping("2019-06-01T09:20:00Z", "v1", lat=48.295, lng=-0.005)]
    events = staging.parse_events(lake(spark, rows))
    fact = facts.fact_vehicle_location(events, sess.sessions(events), dimensions.dim_operating_period(events), GOLDEN_AS_OF)
    got = [tuple(r)[1:] for r in usage.fleet_heatmap(fact).collect()]
    assert got == [(Decimal("48.29"), Decimal("-0.01"), 2, 3)]


def test_tables_are_compared_without_shuffling_whole_rows(spark):
    schema = "name string, other string, n double"
    full = spark.createDataFrame([("a", None, 1.0), ("a", None, 1.0), (None, "a", 1.0), ("b", "b", None)], schema)
    other = spark.createDataFrame([("a", None, 1.0), ("b", "b", None), ("b", "b", None), (None, None, None)], schema)
    compared = compare_multisets(full, other, "t")
    assert [tuple(row) for row in compared.collect()] == [("t", 4, 4, 2, 2)]
    plan = compared._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(_row_a" in plan and "hashpartitioning(name" not in plan
