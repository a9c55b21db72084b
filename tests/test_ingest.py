"""Loading landing files into the lake: framing, verbatim payloads, dates and idempotence.

The landing files here are made up for the test.
"""

from __future__ import annotations

import os

import pytest
from fleetlake.sources.lake import read_lake, replace_dates, write_partitions

LINES_FILE = [
    '{"event":"register","on":"vehicle","at":"2019-06-01T08:00:00Z","organization_id":"o1","data":{"id":"v1","speed":18.0,"lat":48.10}}',
    '{"event":"update","on":"vehicle","at":"2019-05-31T23:00:00Z","data":"{\\"id\\":\\"v1\\"}"}',
    '{"event":"update","on":"vehicle","at":"2019-06-01T08:00:00Z","organization_id":"o1","data":{"id":"v1","speed":18.0,"lat":48.10}}',
]
ARRAY_FILE = '[\n  {"event":"create","on":"operating_period","at":"2019-06-01T05:00:00Z","data":{"id":"p1"}},\n  {"event":"delete","on":"operating_period","at":"2019-06-01T23:00:00Z"}\n]\n'


@pytest.fixture()
def landing(tmp_path):
    folder = tmp_path / "landing"
    folder.mkdir()
    (folder / "2019-06-01-a.json").write_text("\n".join(LINES_FILE) + "\n")
    (folder / "2019-06-01-b.json").write_text(ARRAY_FILE)
    (folder / "2019-06-01-c.json").write_text("")
    (folder / "2019-06-02-a.json").write_text(LINES_FILE[0] + "\n")
    return str(folder)


def stages_of(spark, group, action):
    """The number of tasks of each stage that an action runs, by job."""
    spark.sparkContext.setJobGroup(group, group)
    try:
        action()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    return [[tracker.getStageInfo(stage).numTasks for stage in tracker.getJobInfo(job).stageIds]
            for job in sorted(tracker.getJobIdsForGroup(group))]


@pytest.fixture()
def dated_lake(spark, tmp_path):
    """A lake of two dates and of rows without one, each date in several files."""
    lake_dir = str(tmp_path / "dated")
    rows = spark.range(60).selectExpr(
        "'update' AS event", "'vehicle' AS `on`", "string(id) AS at", "string(null) AS data", "string(null) AS organization_id",
        "CASE id % 3 WHEN 0 THEN DATE'2019-06-01' WHEN 1 THEN DATE'2019-06-02' END AS date")
    write_partitions(rows, lake_dir, files_per_date=4)
    return lake_dir


def test_replaced_dates_are_shuffled_once(spark, dated_lake):
    kept = read_lake(spark, dated_lake).where("date = DATE'2019-06-01' AND at < '3'")
    expected = sorted(r.at for r in kept.collect())
    jobs = stages_of(spark, "replace", lambda: replace_dates(kept, dated_lake, ["2019-06-01", "2019-06-02"]))
    assert jobs[2] == [1]
    lake = read_lake(spark, dated_lake)
    assert sorted(r.at for r in lake.where("date IS NOT NULL").collect()) == expected
    assert lake.where("date IS NULL").count() == 20


PAYLOADS = [
    '{"id":"v1"}', '"{\\"id\\":\\"v1\\"}"', '"a\\/b \\u00e9"', "null", "48.10", '{ "id" : "v,}1",  "at":[1, {"b":2.0}] }', "true", "{}",
    '{"id":"v1","diag":"' + "x" * 20_000 + '"}',
]
