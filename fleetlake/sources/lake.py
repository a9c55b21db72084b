"""The Parquet lake: one ``date=YYYY-MM-DD`` folder per landing date, and its published table."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.schemas import ENVELOPE_COLUMNS, LAKE
from fleetlake.session import new_run_dir, setting
from fleetlake.sources.files import exists, list_names

# Payload text takes about half the room that it takes with Spark's default.
COMPRESSION = "zstd"
# Dates that one job copies: each is a branch of its plan.
DATES_PER_JOB = 100
# The name of the partition of rows without a date.
NO_DATE = "__HIVE_DEFAULT_PARTITION__"


def distribute_by_date(df: DataFrame, files_per_date: int = 1) -> DataFrame:
    """Shuffle rows so each date is written as at most ``files_per_date`` files.

    Unlike ``coalesce(1)``, which would also make the read single-task, the
    read stays parallel and only the final write is grouped.  A large day can
    be spread over several files with ``files_per_date`` > 1.
    """
    if files_per_date <= 1:
        return df.repartition(F.col("date"))
    salt = F.pmod(F.xxhash64(*ENVELOPE_COLUMNS), F.lit(files_per_date))
    return df.repartition(F.col("date"), salt)


def open_dates(spark: SparkSession):
    """Let each task of a partitioned write keep the files of some dates open.

    Otherwise Spark sorts a task's rows by date first, and a day larger than the task's memory is written to disk twice.
    """
    return setting(spark, "spark.sql.maxConcurrentOutputFileWriters", "8")


def write_partitions(df: DataFrame, lake_dir: str, files_per_date: int = 1) -> None:
    """Write rows into their date partitions, replacing only the dates present in ``df``.

    Dynamic partition overwrite stages the new files and swaps each written
    partition at job commit, so other dates stay untouched and a failed job
    leaves the old partitions in place.
    """
    overwrite_dates(distribute_by_date(df, files_per_date), lake_dir)


def overwrite_dates(df: DataFrame, lake_dir: str) -> None:
    """``write_partitions`` for rows that are already dealt out: each task writes a file for each of its dates."""
    with open_dates(df.sparkSession):
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("date").parquet(lake_dir, compression=COMPRESSION))


def replace_partition(df: DataFrame, lake_dir: str, date: str, files: int = 1) -> None:
    """Make ``df`` the whole content of one date's partition, also if it has no rows."""
    df.select(*ENVELOPE_COLUMNS).repartition(files).write.mode("overwrite").parquet(
        f"{lake_dir}/date={date}", compression=COMPRESSION)


def read_lake(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The lake with its ``date`` partition column."""
    return spark.read.schema(LAKE).parquet(lake_dir)


def replace_dates(df: DataFrame, lake_dir: str, dates: Iterable[str], files_per_date: int = 1) -> None:
    """Make ``df`` the whole content of the given dates' partitions; a date without rows becomes empty.

    ``df`` may read the lake itself: its rows are first written to a folder of this run, and
    partitions are replaced only once all their new files are complete.
    """
    spark = df.sparkSession
    staged_dir = new_run_dir(spark, "lake-partitions")
    write_partitions(df, staged_dir, files_per_date)
    copy_dates(spark, staged_dir, lake_dir, files_per_date)
    filled = {name.removeprefix("date=") for name in list_names(spark, staged_dir)}
    for date in sorted(set(dates) - filled):
        if exists(spark, f"{lake_dir}/date={date}"):
            replace_partition(read_lake(spark, staged_dir).limit(0), lake_dir, date)


def copy_dates(spark: SparkSession, source_dir: str, target_dir: str, files_per_date: int = 1) -> None:
    """Replace a lake's partitions by those of another lake, each as at most ``files_per_date`` files.

    The files of a date are read by the tasks that write it, so that no row is shuffled.
    """
    lake = read_lake(spark, source_dir)
    dates = [name.removeprefix("date=") for name in list_names(spark, source_dir) if name.startswith("date=")]
    for i in range(0, len(dates), DATES_PER_JOB):
        days = [lake.where(F.col("date").eqNullSafe(F.lit(None if date == NO_DATE else date).cast("date"))).coalesce(files_per_date)
                for date in dates[i:i + DATES_PER_JOB]]
        # Spark would otherwise join the single partitions of all dates into one.
        with setting(spark, "spark.sql.unionOutputPartitioning", "false"):
            overwrite_dates(reduce(DataFrame.union, days), target_dir)


# -- the lake as a table -------------------------------------------------------

def publish_lake(spark: SparkSession, lake_dir: str, name: str, layer: str = "raw") -> str:
    """Publish the lake as ``layer.name``, a table of one semi-structured ``VALUE`` per record.

    Every session of the same catalog can read it by that name.  Below it lies the partitioned
    table ``layer.name_records`` over the lake's folder; both hold no data of their own.  Dates
    loaded later appear after ``refresh_lake_table``.  Returns the full name.
    """
    table = f"{layer}.{name}"
    columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in LAKE)
    members = ", ".join(f"'{column}', `{column}`" for column in ENVELOPE_COLUMNS)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer}")
    spark.sql(f"CREATE TABLE {table}_records ({columns}) USING parquet PARTITIONED BY (date) LOCATION '{lake_dir}'")
    spark.sql(f"CREATE VIEW {table} AS SELECT to_variant_object(named_struct({members})) AS VALUE FROM {table}_records")
    refresh_lake_table(spark, table)
    return table


def refresh_lake_table(spark: SparkSession, table: str) -> None:
    """Make dates that were loaded or removed since the last refresh count in a published lake."""
    spark.sql(f"MSCK REPAIR TABLE {table}_records SYNC PARTITIONS")
    spark.catalog.refreshTable(f"{table}_records")


def published_events(spark: SparkSession, table: str) -> DataFrame:
    """The envelope fields of a published lake's records, NULL where a record lacks one."""
    return spark.table(table).select(*[F.variant_get("VALUE", f"$.{column}", "string").alias(column) for column in ENVELOPE_COLUMNS])


def published_json(spark: SparkSession, table: str) -> DataFrame:
    """Each ``VALUE`` of a published lake as JSON text: fields in the lake's order, without those that are NULL."""
    return published_events(spark, table).select(F.to_json(F.struct(*ENVELOPE_COLUMNS)).alias("VALUE"))
