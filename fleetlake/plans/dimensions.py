"""The three dimensions, rebuilt whole from the staging event table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.functions import surrogate_key
from fleetlake.operators.filters import event_kind, presence_flag


def dim_vehicle(events: DataFrame) -> DataFrame:
    """One row per distinct id of any ``vehicle`` event (NULL included), with its key.

    ``distinct`` is aggregated map-side first, so even a vehicle sending a
    third of all events costs one partial-aggregate row per task.
    """
    ids = events.where(event_kind(on="vehicle")).select("data_id").distinct()
    return ids.select(surrogate_key("data_id").alias("vehicle_key"),
                      F.col("data_id").alias("vehicle_source_id"))


def dim_organization(events: DataFrame) -> DataFrame:
    """One row per distinct organization id of any event (NULL included), with its key."""
    ids = events.select("organization_id").distinct()
    return ids.select(surrogate_key("organization_id").alias("organization_key"),
                      F.col("organization_id").alias("organization_source_id"))


def dim_operating_period(events: DataFrame) -> DataFrame:
    """Created periods, each paired with every delete of its id.

    m creates and n deletes of an id give m * max(n, 1) rows, in any time
    order; deletes of unknown ids give nothing and finish-before-start rows
    are kept.  The deleted flag says whether a delete matched.
    """
    creates = (events.where(event_kind("create", "operating_period"))
               .select(F.col("data_id").alias("c_id"), "data_start", "data_finish"))
    deletes = (events.where(event_kind("delete", "operating_period"))
               .select(F.col("data_id").alias("d_id"), F.col("event_at").alias("d_at")))
    joined = creates.join(deletes, creates["c_id"] == deletes["d_id"], "left")
    return joined.select(
        surrogate_key("c_id").alias("operating_period_key"),
        F.col("c_id").alias("operating_period_source_id"),
        F.col("data_start").alias("operating_period_start_time"),
        F.col("data_finish").alias("operating_period_finish_time"),
        presence_flag("d_id").alias("operating_period_is_deleted"),
        F.col("d_at").alias("operating_period_deletion_time"),
    )
