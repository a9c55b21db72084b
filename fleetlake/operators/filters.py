"""Predicates on events and sessions, and high-water marks for incremental loads."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def event_kind(event: str | None = None, on: str | None = None,
               event_col: str = "event", on_col: str = "event_on") -> Column:
    """Case-insensitive test of the event name, the entity name or both."""
    cond = F.lit(True)
    if event is not None:
        cond = cond & (F.lower(F.col(event_col)) == F.lit(event.lower()))
    if on is not None:
        cond = cond & (F.lower(F.col(on_col)) == F.lit(on.lower()))
    return cond


def filter_event_kind(df: DataFrame, event: str | None = None, on: str | None = None,
                      event_col: str = "event", on_col: str = "event_on") -> DataFrame:
    """Rows whose event and/or entity name match, ignoring case."""
    return df.where(event_kind(event, on, event_col, on_col))


def filter_event_in(df: DataFrame, column: str, values: Iterable[str]) -> DataFrame:
    """Rows whose lower-cased ``column`` is one of ``values``."""
    return df.where(F.lower(F.col(column)).isin([v.lower() for v in values]))


def filter_open_closed(df: DataFrame, end_col: str, is_open: bool) -> DataFrame:
    """Open intervals (NULL end) or closed ones."""
    return df.where(F.col(end_col).isNull() if is_open else F.col(end_col).isNotNull())


def presence_flag(column: str) -> Column:
    """True where an outer join found a partner row."""
    return F.col(column).isNotNull()


def ntz_literal(value: dt.datetime | str) -> Column:
    """A zone-less timestamp literal, independent of the session time zone."""
    text = value.isoformat(sep=" ") if isinstance(value, dt.datetime) else str(value)
    return F.lit(text).cast("timestamp_ntz")


def max_value(df: DataFrame, column: str):
    """Largest non-NULL value of a column (one small aggregation job), or None."""
    return df.agg(F.max(column).alias("m")).first()["m"]


def filter_high_water(df: DataFrame, column: str, mark) -> DataFrame:
    """Rows strictly newer than ``mark``.

    A NULL mark (nothing stored yet) lets every row through.  Rows with a NULL
    value, or at or before the mark, are left out: late rows wait for a full
    rebuild.
    """
    if mark is None:
        return df
    return df.where(F.col(column) > ntz_literal(mark))
