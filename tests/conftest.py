"""Shared fixtures: one local Spark session and the folder of source tables."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from fleetlake.session import create_session

DATA_DIR = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = create_session("local[*]", "fleetlake-tests", {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def tables_dir(name: str) -> str:
    return os.path.join(DATA_DIR, name)


def duck(dir_name: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in ("vehicle_events", "landing_files", "load_runs"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir(dir_name)}/{t}.parquet')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if hasattr(value, "to_pydatetime"):
        return value.to_pydatetime()
    return value


def as_multiset(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda t: tuple((v is None, str(v)) for v in t))


def assert_same_rows(spark_df, sql: str, con) -> None:
    got = as_multiset(tuple(r) for r in spark_df.collect())
    cur = con.execute(sql)
    expected_cols = [d[0] for d in cur.description]
    want = as_multiset(cur.fetchall())
    assert spark_df.columns == expected_cols
    assert len(got) == len(want)
    assert got == want
