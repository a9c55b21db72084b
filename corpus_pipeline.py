"""From crawled documents to packed training sequences, stage by stage.

Every stage takes the documents that the one before kept.  Its result is written before
the next stage starts, so a lost executor costs one stage's work at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.decontamination import drop_contaminated
from fleetlake.llm.ngram_join import similar_documents
from fleetlake.llm.packing import pack_documents
from fleetlake.llm.quality import keep_good
from fleetlake.llm.secrets import redact_secrets
from fleetlake.llm.storage import materialize


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return keep_good(docs)


def different_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document, that of the smallest id, of each group of near copies.

    Rows are told apart by a number of their own, as ids can be missing or repeated.
    """
    numbered = materialize(docs.select(F.struct(*docs.columns).alias("doc"), F.monotonically_increasing_id().alias("row")))
    groups = similar_documents(numbered.select(F.col("row").alias("doc_id"), "doc.text")).select(F.col("doc_id").alias("row"), "component_id")
    order = F.struct(F.col("doc.doc_id").isNull(), "doc.doc_id", "row")
    first = numbered.select("row", order.alias("order")).join(groups, "row").groupBy("component_id").agg(F.min("order").alias("order"))
    return numbered.join(materialize(first.select("order.row")), "row", "left_semi").select("doc.*")


def uncontaminated_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return drop_contaminated(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def documents_without_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with live secrets blotted out."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def packed_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Where each document's tokens stand in the training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", good_documents),
    ("near copies", different_documents),
    ("decontamination", uncontaminated_documents),
    ("secrets", documents_without_secrets),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents; the result of the last."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, tables_dir))
    return STAGES[-1][1](spark, docs, tables_dir)
