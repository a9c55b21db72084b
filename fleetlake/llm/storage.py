"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """A new folder name below ``spark.checkpoint.dir``, or below the warehouse if that is unset."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir")
    return f"{root.rstrip('/')}/llm-{uuid.uuid4().hex}"


def materialize(table: DataFrame) -> DataFrame:
    """Write the table once and read it back.

    Later steps then neither recompute it nor depend on executors that were lost.
    """
    spark = table.sparkSession
    folder = shared_folder(spark)
    table.write.parquet(folder)
    return spark.read.schema(table.schema).parquet(folder)
