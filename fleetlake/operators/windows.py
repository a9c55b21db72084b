"""Ordered per-key windows that stay balanced when one key is very hot."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def lead_next_time(df: DataFrame, key: str, time: str, tie_breakers: Sequence[Column] = (),
                   out: str = "next_time", bucket: str | None = "day") -> DataFrame:
    """Add ``out``: the ``time`` of the same key's next row.

    Rows are ordered by ``time`` (NULL last) and then ``tie_breakers``; the last
    row of a key gets NULL.  NULL keys form one group.

    A plain window partitioned by ``key`` sends every row of a key to one task,
    so one very busy key would run alone.  With ``bucket`` (a ``date_trunc``
    unit) the window is partitioned by key and time bucket instead.  The last
    row of a bucket takes the earliest time of the key's next non-empty bucket,
    found from a per-bucket minimum that is aggregated map-side and is tiny
    (one row per key and bucket).
    """
    order = [F.col(time).asc_nulls_last(), *tie_breakers]
    if bucket is None:
        return df.withColumn(out, F.lead(time).over(Window.partitionBy(key).orderBy(*order)))

    with_bucket = df.withColumn("_lead_bucket", F.date_trunc(bucket, F.col(time)))
    within = with_bucket.withColumn(
        "_lead_in_bucket",
        F.lead(time).over(Window.partitionBy(key, "_lead_bucket").orderBy(*order)))
    firsts = (with_bucket.where(F.col(time).isNotNull())
              .groupBy(F.col(key).alias("_lead_key"), F.col("_lead_bucket").alias("_lead_b"))
              .agg(F.min(time).alias("_lead_first")))
    next_bucket = firsts.select(
        "_lead_key", "_lead_b",
        F.lead("_lead_first").over(Window.partitionBy("_lead_key").orderBy("_lead_b"))
        .alias("_lead_next_bucket"))
    joined = within.join(
        next_bucket,
        on=(within[key].eqNullSafe(next_bucket["_lead_key"])
            & (within["_lead_bucket"] == next_bucket["_lead_b"])),
        how="left")
    return (joined.withColumn(out, F.coalesce("_lead_in_bucket", "_lead_next_bucket"))
            .drop("_lead_bucket", "_lead_in_bucket", "_lead_key", "_lead_b", "_lead_next_bucket"))


def merge_overlapping(df: DataFrame, key: str, lo: str, hi: str) -> DataFrame:
    """Merge each key's overlapping or touching closed intervals into islands.

    Returns ``key, lo, hi`` with one row per island.  Rows with a NULL bound
    are dropped.  Classic gaps-and-islands: an interval starts a new island
    when it begins after every earlier interval of the key has ended.
    """
    valid = df.where(F.col(lo).isNotNull() & F.col(hi).isNotNull() & (F.col(lo) <= F.col(hi)))
    w = Window.partitionBy(key).orderBy(F.col(lo), F.col(hi))
    prev_end = F.max(hi).over(w.rowsBetween(Window.unboundedPreceding, -1))
    flagged = valid.withColumn("_new_island",
                               F.when(prev_end.isNull() | (F.col(lo) > prev_end), 1).otherwise(0))
    numbered = flagged.withColumn("_island", F.sum("_new_island").over(
        w.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(key, "_island").agg(F.min(lo).alias(lo), F.max(hi).alias(hi)).drop("_island")
