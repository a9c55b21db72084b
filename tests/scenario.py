"""Helpers to build small lake tables by hand.  All rows in the tests are invented."""

from __future__ import annotations

import json

from fleetlake.schemas import LAKE


def event(kind: str, on: str, at: str | None, id_: str | None = None, org: str | None = "o1",
          date: str = "2019-06-01", **payload) -> tuple:
    data = {"id": id_, **payload} if id_ is not None else payload
    return (kind, on, at, json.dumps(data, separators=(",", ":")), org, date)


def ping(at: str, id_: str, loc_at: str | None = None, lat=52.5, lng=13.4, org="o1", date="2019-06-01"):
    return event("update", "vehicle", at, id_, org, date,
                 location={"lat": lat, "lng": lng, "at": loc_at or at})


def lake(spark, rows):
    import datetime as dt
    typed = [r[:5] + (dt.date.fromisoformat(r[5]),) for r in rows]
    return spark.createDataFrame(typed, LAKE)


# The golden scenario: two days, one organization, two vehicles and two periods (made-up data).
GOLDEN = [
    event("create", "operating_period", "2019-06-01T05:00:00Z", "p1",
          start="2019-06-01T06:00:00Z", finish="2019-06-01T22:00:00Z"),
    ping("2019-06-01T07:00:00Z", "v1"),
    event("register", "vehicle", "2019-06-01T08:00:00Z", "v1"),
    ping("2019-06-01T08:00:01Z", "v1", loc_at="2019-06-01T08:00:00Z"),
    event("UPDATE", "vehicle", "2019-06-01T09:00:00Z", "v1",
          location={"lat": 52.5, "lng": 13.4, "at": "2019-06-01T09:00:00Z"}),
    event("deregister", "vehicle", "2019-06-01T10:00:00Z", "v1"),
    ping("2019-06-01T10:00:01Z", "v1", loc_at="2019-06-01T10:00:00Z"),
    ping("2019-06-01T11:00:00Z", "v1"),
    event("register", "vehicle", "2019-06-01T21:00:00Z", "v2"),
    ping("2019-06-01T23:00:00Z", "v2"),
    event("deregister", "vehicle", "2019-06-02T01:00:00Z", "v2", date="2019-06-02"),
    event("create", "operating_period", "2019-06-02T05:00:00Z", "p2", date="2019-06-02",
          start="2019-06-02T06:00:00Z", finish="2019-06-02T22:00:00Z"),
    event("register", "vehicle", "2019-06-02T07:00:00Z", "v1", date="2019-06-02"),
    ping("2019-06-02T08:00:00Z", "v1", date="2019-06-02"),
    event("delete", "operating_period", "2019-06-02T23:00:00Z", "p2", date="2019-06-02"),
]
GOLDEN_AS_OF = "2019-06-03 00:00:00"
