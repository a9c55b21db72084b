"""Stored and published tables, and steps of a warehouse refresh that run side by side."""

from __future__ import annotations

from datetime import datetime
from threading import Barrier

import pytest

from fleetlake.plans.warehouse import at_once
from fleetlake.sources.lake import open_dates
from fleetlake.sources.store import TableStore


def test_a_published_table_is_one_relation_however_often_it_was_appended_to(spark, tmp_path):
    store = TableStore(spark, f"file://{tmp_path}")
    for i in range(4):
        store.append("stg/appended", spark.range(i, i + 1))
    table = spark.table(store.publish("stg/appended"))
    assert sorted(row["id"] for row in table.collect()) == [0, 1, 2, 3]
    assert table._jdf.queryExecution().optimizedPlan().toString().count("Relation") == 1


def test_a_replaced_table_is_read_with_its_new_columns(spark, tmp_path):
    store = TableStore(spark, f"file://{tmp_path}")
    store.replace("rows", spark.range(2))
    assert store.read("rows").columns == ["id"]
    store.replace("rows", spark.range(2).selectExpr("id", "id AS more"))
    assert store.read("rows").columns == TableStore(spark, f"file://{tmp_path}").read("rows").columns == ["id", "more"]


def test_independent_steps_run_side_by_side(spark):
    meeting = Barrier(2, timeout=20)
    at_once(spark, meeting.wait, meeting.wait)
    with pytest.raises(ZeroDivisionError):
        at_once(spark, lambda: None, lambda: 1 / 0)


def test_the_setting_for_open_dates_ends_with_the_write(spark):
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    with pytest.raises(ZeroDivisionError), open_dates(spark):
        assert int(spark.conf.get(setting)) > 0
        1 / 0
    assert spark.conf.get(setting) == before


def test_the_mark_of_written_rows_needs_no_job(spark, tmp_path):
    store = TableStore(spark, f"file://{tmp_path}")
    times = spark.sql("SELECT timestamp_ntz'2025-04-01 10:00:00.000007' AS at UNION ALL SELECT NULL")
    store.replace("rows", times, cluster_by="at")
    store.append("rows", times.where("at IS NULL"), cluster_by="at")
    spark.sparkContext.setJobGroup("mark", "mark")
    mark = store.mark("rows", "at")
    spark.sparkContext.setJobGroup("other", "other")
    assert mark == TableStore(spark, f"file://{tmp_path}").mark("rows", "at") == datetime(2025, 4, 1, 10, 0, 0, 7)
    assert list(spark.sparkContext.statusTracker().getJobIdsForGroup("mark")) == []


def test_the_delta_of_an_upsert_is_computed_once(spark, tmp_path):
    store = TableStore(spark, f"file://{tmp_path}")
    store.replace("rows", spark.range(6).selectExpr("id", "'old' AS state"), cluster_by="id")
    computed = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    delta = spark.sql("SELECT * FROM VALUES (4L, 'new'), (5L, 'new'), (5L, 'new'), (6L, 'new') AS t(id, state)").mapInArrow(count, "id bigint, state string")
    store.upsert("rows", delta, "id", cluster_by="id")
    assert sorted(map(tuple, store.read("rows").collect())) == [(0, "old"), (1, "old"), (2, "old"), (3, "old"),
                                                                (4, "new"), (5, "new"), (5, "new"), (6, "new")]
    assert computed.value == 4
    assert [path.name for path in tmp_path.iterdir()] == ["rows"]
