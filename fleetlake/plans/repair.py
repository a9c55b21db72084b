"""Corrections to stored tables: repairs after late events, erasure of a vehicle, removal of redelivered events."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.functions import payload_field, payload_variant
from fleetlake.plans.warehouse import ALL_TABLES, ROW_KEY, TIME_COLUMNS, Warehouse, table_name, with_row_key
from fleetlake.schemas import ENVELOPE_COLUMNS
from fleetlake.session import new_run_dir
from fleetlake.sources.lake import read_lake, replace_dates
from fleetlake.sources.store import TableStore

def _written(df: DataFrame, label: str) -> DataFrame:
    """The same rows, from a table of this run: each use then reads the same and nothing is computed twice."""
    store = TableStore(df.sparkSession, new_run_dir(df.sparkSession, label))
    store.replace("rows", df)
    return store.read("rows")


# -- repair --------------------------------------------------------------------

def repair_table(wh: Warehouse, name: str, built: DataFrame) -> tuple[int, int]:
    """Make a stored table hold exactly the rows of ``built``, repeats included.

    Only files that hold a row too many are written anew; added rows join them.  The table
    changes in one step, or not at all.  Returns how many rows were removed and added.
    """
    stored = wh.read(name)
    columns = stored.columns
    built = with_row_key(built.select(*columns), columns)
    held = with_row_key(stored.select("*", F.col("_metadata.file_name").alias("_file")), columns)
    count = lambda df, ours: df.groupBy(*ROW_KEY).agg(F.count(F.lit(1)).alias("n")).select(
        *ROW_KEY, F.when(F.lit(ours), F.col("n")).otherwise(0).alias("have"), F.when(F.lit(ours), 0).otherwise(F.col("n")).alias("want"))
    counts = count(held, True).unionByName(count(built, False)).groupBy(*ROW_KEY).agg(F.sum("have").alias("have"), F.sum("want").alias("want"))
    differing = _written(counts.where("have != want"), "repair")
    sums = differing.agg(F.sum(F.greatest(F.col("have") - F.col("want"), F.lit(0))), F.sum(F.greatest(F.col("want") - F.col("have"), F.lit(0)))).first()
    removed, added = (int(n or 0) for n in sums)
    if not removed and not added:
        return 0, 0

    number = F.row_number().over(Window.partitionBy(*ROW_KEY).orderBy(F.lit(0)))
    missing = built.join(differing.where("want > have"), ROW_KEY).withColumn("_n", number).where("_n <= want - have").select(*columns)
    surplus = differing.where("have > want")
    files = [row["_file"] for row in held.join(surplus, ROW_KEY, "left_semi").select("_file").distinct().collect()]
    touched = held.where(F.col("_file").isin(files))
    right = touched.join(surplus, ROW_KEY, "left_anti").select(*columns)
    fewer = touched.join(surplus, ROW_KEY).withColumn("_n", number).where("_n <= want").select(*columns)
    wh.store.patch(name, right.unionByName(fewer).unionByName(missing), files, TIME_COLUMNS.get(name))
    return removed, added


def repair_warehouse(wh: Warehouse, lake: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Bring an incrementally loaded warehouse to what a full refresh from ``lake`` would hold.

    Tables are repaired in the order in which they depend on each other.  Returns ``table_name,
    removed_rows, added_rows, row_count``; a second repair removes and adds nothing.
    """
    report = []
    for name in ALL_TABLES:
        removed, added = repair_table(wh, name, wh.build(name, lake, as_of))
        wh.store.publish(name)
        report.append((table_name(name), removed, added, wh.read(name).count()))
    return wh.spark.createDataFrame(report, "table_name string, removed_rows bigint, added_rows bigint, row_count bigint")


# -- erasure -------------------------------------------------------------------

def erase_vehicle(spark: SparkSession, lake_dir: str, wh: Warehouse, vehicle_id: str, as_of: dt.datetime | str) -> DataFrame:
    """Erase every event of one vehicle from the lake, and all that the warehouse derived from them.

    Only date partitions that hold the vehicle are rewritten.  The warehouse is then rebuilt from
    the rest of the lake, and table versions that still hold the vehicle are removed as far as
    ``wh`` wrote them; versions written by others raise an error that names them, as their owner has
    to remove them.  Returns ``table_name, removed_rows, row_count`` for the lake and each table.
    """
    lake = read_lake(spark, lake_dir)
    before = {"lake": lake.count()} | {name: wh.read(name).count() for name in ALL_TABLES}
    is_theirs = F.coalesce(payload_field(payload_variant("data"), "$.id", "string") == vehicle_id, F.lit(False))
    dates = [row["date"] for row in lake.where(is_theirs).select("date").distinct().collect()]
    left_over = []
    if dates:
        replace_dates(lake.where(F.col("date").isin(dates) & ~is_theirs), lake_dir, [date.isoformat() for date in dates])
        wh.refresh(read_lake(spark, lake_dir), as_of, full_refresh=True)
        left_over = [path for name in ALL_TABLES for path in wh.store.remove_old_versions(name)]
    after = {"lake": read_lake(spark, lake_dir).count()} | {name: wh.read(name).count() for name in ALL_TABLES}
    if left_over:
        raise RuntimeError(f"vehicle erased, but older table versions still hold it: {', '.join(left_over)}")
    rows = [(table_name(name), before[name] - n, n) for name, n in after.items()]
    return spark.createDataFrame(rows, "table_name string, removed_rows bigint, row_count bigint")


# -- redelivered events --------------------------------------------------------

def deduplicate_lake(spark: SparkSession, lake_dir: str) -> None:
    """Keep one of the lake's rows that are equal in all envelope fields, in the earliest date that has one.

    Only partitions that lose rows are rewritten.  Rows are first compared by 128 bits each; those
    without copies are never shuffled as a whole.
    """
    lake = with_row_key(read_lake(spark, lake_dir), ENVELOPE_COLUMNS)
    by_date = lake.groupBy(*ROW_KEY, "date").agg(F.count(F.lit(1)).alias("n"))
    by_row = by_date.groupBy(*ROW_KEY).agg(F.sum("n").alias("n"), F.min("date").alias("first"))
    copied = _written(by_row.where("n > 1"), "copies")
    losing = by_date.join(copied.select(*ROW_KEY, "first"), ROW_KEY).where("date > first OR n > 1").select("date").distinct()
    dates = [row["date"] for row in losing.collect()]
    if not dates:
        return
    touched = lake.where(F.col("date").isin(dates))
    single = touched.join(copied, ROW_KEY, "left_anti").select(*ENVELOPE_COLUMNS, "date")
    kept = touched.join(copied.select(*ROW_KEY, "first"), ROW_KEY).where("date = first").select(*ENVELOPE_COLUMNS, "date").distinct()
    replace_dates(single.unionByName(kept), lake_dir, [date.isoformat() for date in dates])
