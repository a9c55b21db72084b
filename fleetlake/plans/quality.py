"""Data-quality checks declared on the warehouse tables.

``not_null`` counts rows where a column is NULL; ``unique`` counts distinct
non-NULL values that occur more than once.  Failures are reported, never
raised, so a bad load stays visible instead of blocking the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The declared checks: table -> (columns that must be unique, columns that must not be NULL).
CHECKS: dict[str, tuple[list[str], list[str]]] = {
    "registration_events_grouped": (["_unique_key"], ["data_id", "register_event_at", "_unique_key"]),
    "vehicle_iot_data_parsed": ([], ["event", "event_on"]),
    "dim_operating_period": (["operating_period_key"], ["operating_period_key", "operating_period_source_id"]),
    "dim_vehicle": (["vehicle_key"], ["vehicle_key", "vehicle_source_id"]),
    "dim_organization": (["organization_key"], ["organization_key", "organization_source_id"]),
    "fact_registration": (["registration_key"],
                          ["registration_key", "operating_period_key", "organization_key", "registration_time"]),
    "fact_deregistration": (["deregistration_key"],
                            ["deregistration_key", "operating_period_key", "organization_key",
                             "deregistration_time"]),
    "fact_vehicle_location": (["vehicle_location_key"],
                              ["vehicle_location_key", "vehicle_key", "operating_period_key",
                               "organization_key", "vehicle_location_lat", "vehicle_location_lng",
                               "vehicle_location_time"]),
}


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """The rows failing the check: ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` occurring more than once, with their count ``n``."""
    return (df.where(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1))


def _report_row(table: str, column: str, check: str, failures) -> DataFrame:
    return failures.select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                           F.lit(check).alias("check_name"), F.col("failures").cast("bigint"))


def table_checks(df: DataFrame, table: str, unique: list[str], not_null: list[str]) -> list[DataFrame]:
    """Report rows for one table: its not-null checks in a single scan, each unique check in one shuffle."""
    parts = []
    if not_null:
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in not_null])
        long = counts.unpivot([], not_null, "column_name", "failures")
        parts.append(long.select(F.lit(table).alias("table_name"), "column_name",
                                 F.lit("not_null").alias("check_name"),
                                 F.col("failures").cast("bigint")))
    for c in unique:
        failing = check_unique(df, c).agg(F.count(F.lit(1)).alias("failures"))
        parts.append(_report_row(table, c, "unique", failing))
    return parts


def check_suite(tables: dict[str, DataFrame]) -> DataFrame:
    """Every declared check over ``tables`` (published name -> DataFrame).

    One row per check: ``table_name, column_name, check_name, failures``.
    """
    parts = []
    for table, (unique, not_null) in CHECKS.items():
        parts.extend(table_checks(tables[table], table, unique, not_null))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
