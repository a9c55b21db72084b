"""Reading the source tables a job is given."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlake.functions import file_date
from fleetlake.schemas import ENVELOPE_COLUMNS


def read_source(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A source table stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def landed_events_as_lake(landed: DataFrame) -> DataFrame:
    """Landed event lines in the lake's layout: the five envelope fields and the file's date.

    ``landed`` holds one row per JSON object of a landing file with its
    ``file_name``; the lake partition of a row is the date its file name
    starts with, never the event's own time.
    """
    return landed.select(*ENVELOPE_COLUMNS, file_date("file_name").alias("date"))
