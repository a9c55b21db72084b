"""Time parsing and date helpers."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_FULL_DATE = re.compile(r"^\d{4}-\d{2}-\d{2}$")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_timestamp_ntz(c: Column | str) -> Column:
    """ISO-8601 text as a zone-less timestamp, to the microsecond.

    A ``Z`` or ``+hh:mm`` suffix is ignored without shifting the clock, a space
    may stand for the ``T``, and seconds and fraction are optional.  With ANSI
    mode on, text that is no time at all raises instead of becoming NULL.
    """
    return _col(c).cast("timestamp_ntz")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in seconds, microsecond fraction kept."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)) / F.lit(1_000_000.0)


def hours_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in hours as a fraction."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)) / F.lit(3_600_000_000.0)


def file_date(file_name: Column | str) -> Column:
    """The date a landing file belongs to: the first ten characters of its name."""
    return F.to_date(F.substring(_col(file_name), 1, 10), "yyyy-MM-dd")


def is_full_date_text(c: Column | str) -> Column:
    """True when text is a complete, valid ``YYYY-MM-DD`` date."""
    c = _col(c)
    return c.rlike(r"^\d{4}-\d{2}-\d{2}$") & F.try_to_date(c, "yyyy-MM-dd").isNotNull()


def previous_day(as_of: dt.date | dt.datetime | None = None) -> str:
    """The day before ``as_of`` (default: today) as ``YYYY-MM-DD``."""
    if as_of is None:
        as_of = dt.date.today()
    if isinstance(as_of, dt.datetime):
        as_of = as_of.date()
    return (as_of - dt.timedelta(days=1)).isoformat()


def parse_load_date(text: str | None, run_date: dt.date | dt.datetime | None = None) -> str:
    """Validate a load's date argument; ``None`` means the day before the run.

    Only a complete ``YYYY-MM-DD`` date is accepted: a month such as ``2025-04``
    would otherwise select a whole month of files into one partition.
    """
    if text is None:
        return previous_day(run_date)
    if not _FULL_DATE.match(text):
        raise ValueError(f"load date must be a full YYYY-MM-DD date, got {text!r}")
    dt.date.fromisoformat(text)
    return text
