"""Hand-worked scenarios for the session, period and key rules."""

from __future__ import annotations

import datetime as dt
import hashlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fleetlake import jobs
from fleetlake.plans import dimensions, facts, sessions as sess, staging
from fleetlake.plans.warehouse import ALL_TABLES, Warehouse, table_name
from tests.conftest import tables_dir
from tests.scenario import GOLDEN, GOLDEN_AS_OF, event, lake, ping


def t(hh: int, mm: int = 0, day: int = 1) -> dt.datetime:
    return dt.datetime(2019, 6, day, hh, mm)


def iso(hh: int, mm: int = 0, day: int = 1) -> str:
    return f"2019-06-{day:02d}T{hh:02d}:{mm:02d}:00Z"


def session_pairs(spark, rows):
    events = staging.parse_events(lake(spark, rows))
    return sorted((r.register_event_at, r.deregister_event_at) for r in sess.sessions(events).collect())


def reg(hh, kind="register", id_="v1", day=1):
    return event(kind, "vehicle", iso(hh, day=day), id_)


def test_second_register_closes_the_first_session(spark):
    assert session_pairs(spark, [reg(8), reg(9), reg(10, "deregister")]) == [(t(8), t(9)), (t(9), t(10))]


def test_unpaired_deregisters_vanish(spark):
    rows = [reg(7, "deregister"), reg(8), reg(9, "deregister"), reg(10, "deregister")]
    assert session_pairs(spark, rows) == [(t(8), t(9))]


def test_deregister_sorts_before_register_at_equal_times(spark):
    assert session_pairs(spark, [reg(8), reg(9), reg(9, "deregister")]) == [(t(8), t(9)), (t(9), None)]


@pytest.mark.parametrize("bucket", [None, "day", "hour"])
def test_sessions_span_time_buckets(spark, bucket):
    rows = [reg(8, day=1), reg(10, "deregister", day=3), reg(6, day=5), reg(7, id_="v2", day=2)]
    events = staging.parse_events(lake(spark, rows))
    got = sorted((r.data_id, r.register_event_at, r.deregister_event_at)
                 for r in sess.sessions(events, bucket=bucket).collect())
    assert got == [("v1", t(8, day=1), t(10, day=3)), ("v1", t(6, day=5), None), ("v2", t(7, day=2), None)]


def test_golden_keys(spark):
    events = staging.parse_events(lake(spark, GOLDEN))
    s = sess.sessions(events)
    periods = dimensions.dim_operating_period(events)
    loc = facts.fact_vehicle_location(events, s, periods, GOLDEN_AS_OF)
    reg_fact = facts.fact_registration(s, periods)
    assert {r.vehicle_key for r in loc.where(F.col("vehicle_location_time") == t(8)).collect()} == \
        {"6654c734ccab8f440ff0825eb443dc7f"}
    assert "9f64995a128fe412d021370d6b65f71d" in {r.registration_key for r in reg_fact.collect()}
    assert "6a1e110f862454de52f762c764f98fa4" in {r.vehicle_location_key for r in loc.collect()}


def _key(*parts: str) -> str:
    return hashlib.md5("-".join(parts).encode()).hexdigest()


def test_location_fact_has_the_pings_of_registered_vehicles(spark):
    events = staging.parse_events(lake(spark, GOLDEN))
    loc = facts.fact_vehicle_location(events, sess.sessions(events), dimensions.dim_operating_period(events), GOLDEN_AS_OF)
    # Both ends of a session count, and the period is that of its start.
    pings = [("v1", t(8), "p1"), ("v1", t(9), "p1"), ("v1", t(10), "p1"), ("v2", t(23), "p1"), ("v1", t(8, day=2), "p2")]
    want = {(_key(v, "52.5000000", "13.4000000", at.strftime("%Y-%m-%d %H:%M:%S.%f")), _key(v), _key(p), _key("o1"), 52.5, 13.4, at)
            for v, at, p in pings}
    rows = [tuple(r) for r in loc.collect()]
    assert len(rows) == len(want) and set(rows) == want


def test_unique_check_lists_the_keys_that_repeat(spark):
    source = tables_dir("sf0.001")
    keys = Counter(r.vehicle_location_key for r in jobs.fact_vehicle_location(spark, source).collect())
    repeated = {key: n for key, n in keys.items() if key is not None and n > 1}
    assert repeated and {r.vehicle_location_key: r.n for r in jobs.check_unique(spark, source).collect()} == repeated


EXPECTED_FULL = {"vehicle_iot_data_parsed": 15, "registration_events_grouped": 3, "dim_vehicle": 2,
                 "dim_organization": 1, "dim_operating_period": 2, "fact_registration": 3,
                 "fact_deregistration": 2, "fact_vehicle_location": 5}
EXPECTED_DAY1 = {"vehicle_iot_data_parsed": 10, "registration_events_grouped": 2, "dim_vehicle": 2,
                 "dim_organization": 1, "dim_operating_period": 1, "fact_registration": 2,
                 "fact_deregistration": 1, "fact_vehicle_location": 4}


def counts(wh: Warehouse) -> dict[str, int]:
    return {r.table_name: r.row_count for r in wh.row_counts().collect()}


@pytest.mark.parametrize("mode", ["convergent", "literal"])
def test_golden_incremental_equals_full_build(spark, tmp_path, mode):
    whole = lake(spark, GOLDEN)
    full = Warehouse(spark, str(tmp_path / "full"))
    full.refresh(whole, GOLDEN_AS_OF, full_refresh=True)
    assert counts(full) == EXPECTED_FULL

    inc = Warehouse(spark, str(tmp_path / "inc"))
    inc.refresh(whole.where("date < '2019-06-02'"), GOLDEN_AS_OF, full_refresh=True)
    assert counts(inc) == EXPECTED_DAY1
    inc.refresh(whole, GOLDEN_AS_OF, full_refresh=False, sessions_mode=mode)
    assert counts(inc) == EXPECTED_FULL
    for name in ALL_TABLES:
        a = full.read(name)
        b = inc.read(name).select(*a.columns)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, table_name(name)
    # A rerun with nothing new changes nothing.
    inc.refresh(whole, GOLDEN_AS_OF, full_refresh=False, sessions_mode=mode)
    assert counts(inc) == EXPECTED_FULL


def _literal_and_convergent(spark, batch1, batch2):
    events1 = staging.parse_events(lake(spark, batch1))
    stored = sess.sessions(events1)
    mark = stored.agg(F.max("register_event_at")).first()[0]
    events2 = staging.parse_events(lake(spark, batch1 + batch2))
    literal = sess.sessions_delta_literal(events2, stored, mark)
    convergent = sess.upsert_by_key(stored, sess.sessions_delta_convergent(events2, stored, mark))
    return literal, _pairs(literal), _pairs(convergent)


def _pairs(df):
    return sorted((r.register_event_at, r.deregister_event_at) for r in df.collect())


def test_literal_delta_repeats_a_key_convergent_closes_once(spark):
    literal, lit_pairs, conv_pairs = _literal_and_convergent(
        spark, [reg(8)], [reg(9, "deregister"), reg(10, "deregister")])
    assert lit_pairs == [(t(8), t(9)), (t(8), t(10))]
    assert sess.repeated_keys(literal).count() == 1
    assert conv_pairs == [(t(8), t(9))]


def test_new_register_closes_stored_session_only_in_convergent_mode(spark):
    _, lit_pairs, conv_pairs = _literal_and_convergent(spark, [reg(8)], [reg(9), reg(10, "deregister")])
    assert lit_pairs == [(t(8), None), (t(9), t(10))]
    assert conv_pairs == [(t(8), t(9)), (t(9), t(10))]


def _period(hh_start, hh_end, id_="p1"):
    return event("create", "operating_period", iso(5), id_,
                 start=iso(hh_start), finish=iso(hh_end))


def test_ping_on_shared_session_boundary_counts_twice(spark):
    rows = [_period(6, 22), reg(8), reg(9), reg(10, "deregister"), ping(iso(9), "v1")]
    events = staging.parse_events(lake(spark, rows))
    loc = facts.fact_vehicle_location(events, sess.sessions(events),
                                      dimensions.dim_operating_period(events), GOLDEN_AS_OF)
    assert loc.count() == 2
    assert loc.groupBy("vehicle_location_key").count().where("count > 1").count() == 1


def test_touching_periods_give_two_registrations(spark):
    rows = [_period(6, 12, "pa"), _period(12, 18, "pb"), reg(12)]
    events = staging.parse_events(lake(spark, rows))
    assert facts.fact_registration(sess.sessions(events), dimensions.dim_operating_period(events)).count() == 2


def test_session_outside_periods_keeps_null_key_and_drops_pings(spark):
    rows = [_period(6, 22), reg(5), reg(8, "deregister"), ping(iso(7), "v1")]
    events = staging.parse_events(lake(spark, rows))
    s, p = sess.sessions(events), dimensions.dim_operating_period(events)
    assert [r.operating_period_key for r in facts.fact_registration(s, p).collect()] == [None]
    assert [r.operating_period_key for r in facts.fact_deregistration(s, p).collect()] == [None]
    assert facts.fact_vehicle_location(events, s, p, GOLDEN_AS_OF).count() == 0


def test_period_creates_times_deletes(spark):
    rows = [_period(6, 22), event("delete", "operating_period", iso(23), "p1"),
            event("delete", "operating_period", iso(23, 30), "p1"),
            event("delete", "operating_period", iso(23), "unknown")]
    dim = dimensions.dim_operating_period(staging.parse_events(lake(spark, rows)))
    assert dim.count() == 2 and dim.where("operating_period_is_deleted").count() == 2


def test_open_session_ends_at_as_of(spark):
    rows = [_period(6, 22), reg(8), ping("2019-06-03T00:00:00Z", "v1"), ping("2019-06-03T00:00:01Z", "v1")]
    events = staging.parse_events(lake(spark, rows))
    loc = facts.fact_vehicle_location(events, sess.sessions(events),
                                      dimensions.dim_operating_period(events), GOLDEN_AS_OF)
    assert [r.vehicle_location_time for r in loc.collect()] == [dt.datetime(2019, 6, 3)]


def test_json_string_payload_parses_like_an_object(spark):
    as_object = event("register", "vehicle", iso(8), "v1")
    as_string = as_object[:3] + ('"{\\"id\\":\\"v1\\"}"',) + as_object[4:]
    rows = staging.parse_events(lake(spark, [as_object, as_string])).collect()
    assert rows[0] == rows[1]


def test_bad_time_fails_the_parse(spark):
    rows = [event("register", "vehicle", "junk", "v1")]
    with pytest.raises(Exception):
        staging.parse_events(lake(spark, rows)).collect()


def test_flagship_plan_has_no_cartesian_product_or_python(spark, capsys):
    events = staging.parse_events(lake(spark, GOLDEN))
    loc = facts.fact_vehicle_location(events, sess.sessions(events),
                                      dimensions.dim_operating_period(events), GOLDEN_AS_OF)
    capsys.readouterr()
    loc.explain(mode="formatted")
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan or "SortMergeJoin" in plan
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan


def test_files_up_to_a_date_are_chosen_by_name_before_rows_are_read(spark, tmp_path):
    names = ["2025-04-01T10.json", "2025-04-02.json", "2025-04-02T23.json", "2025-04-03.json"]
    rows = [(name, i, "update", "vehicle", "2025-04-01T00:00:00Z", "{}", None) for i, name in enumerate(names)]
    spark.createDataFrame(rows, "file_name string, line_no int, event string, on string, at string, data string, organization_id string") \
        .write.parquet(f"{tmp_path}/vehicle_events.parquet")
    early = jobs.lake(spark, str(tmp_path), until=dt.date(2025, 4, 2))
    assert sorted(str(row.date) for row in early.collect()) == ["2025-04-01", "2025-04-02", "2025-04-02"]
    assert "LessThan(file_name,2025-04-03)" in early._jdf.queryExecution().executedPlan().toString()
