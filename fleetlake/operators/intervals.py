"""Point-in-interval joins.

Spark has no range-join operator: a join whose only condition is
``lo <= t <= hi`` becomes a nested loop, and an equi-join on a key plus a
range test puts all rows of a busy key into one task and compares every
pair.  Here each interval is copied once into every time bucket it covers,
each point falls into exactly one bucket, and the join is an equi-join on the
bucket (and key) followed by the exact test.  Matches are exact and never
duplicated; work per bucket stays small however long a key's history is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKET = "_interval_bucket"

# Intervals are broadcast only when the exploded interval side has at most
# this many rows; the count is taken before deciding.
DEFAULT_BROADCAST_ROWS = 2_000_000


def explode_buckets(intervals: DataFrame, lo: str, hi: str, unit: str = "day") -> DataFrame:
    """One row per interval and bucket it covers; NULL or inverted intervals are dropped."""
    valid = intervals.where(F.col(lo).isNotNull() & F.col(hi).isNotNull() & (F.col(lo) <= F.col(hi)))
    step = F.expr(f"INTERVAL 1 {unit.upper()}")
    return valid.withColumn(
        BUCKET, F.explode(F.sequence(F.date_trunc(unit, F.col(lo)), F.date_trunc(unit, F.col(hi)), step)))


def split_at_midnight(intervals: DataFrame, lo: str, hi: str) -> DataFrame:
    """One row per interval and ``day`` (its midnight) that it touches, with ``lo`` and ``hi`` cut to that day."""
    days = explode_buckets(intervals, lo, hi).withColumnRenamed(BUCKET, "day")
    return days.withColumns({lo: F.greatest(lo, "day"), hi: F.least(F.col(hi), F.col("day") + F.expr("INTERVAL 1 DAY"))})


def range_join(points: DataFrame, intervals: DataFrame, point_time: str, lo: str, hi: str,
               how: str = "inner", keys: Sequence[tuple[str, str]] = (), unit: str = "day",
               broadcast_rows: int | None = None) -> DataFrame:
    """Join points to the intervals that contain them: ``lo <= point_time <= hi``.

    ``keys`` are extra equality pairs ``(point column, interval column)``;
    NULLs never match.  ``how`` is ``inner``, ``left``, ``left_semi`` or
    ``left_anti``; with ``left`` a point without a match keeps one row with
    NULL interval columns.  Column names of the two sides must not clash.

    With ``broadcast_rows`` the exploded interval side is counted and, if it
    has at most that many rows, broadcast; otherwise both sides are shuffled
    on the bucket and keys.
    """
    exploded = explode_buckets(intervals, lo, hi, unit)
    if broadcast_rows is not None and exploded.count() <= broadcast_rows:
        exploded = F.broadcast(exploded)
    bucketed = points.withColumn(BUCKET, F.date_trunc(unit, F.col(point_time)))
    cond = bucketed[BUCKET] == exploded[BUCKET]
    for p_col, i_col in keys:
        cond = cond & (bucketed[p_col] == exploded[i_col])
    cond = cond & (bucketed[point_time] >= exploded[lo]) & (bucketed[point_time] <= exploded[hi])
    joined = bucketed.join(exploded, on=cond, how=how)
    if how in ("left_semi", "left_anti"):
        return joined.drop(BUCKET)
    return joined.drop(bucketed[BUCKET]).drop(exploded[BUCKET])
