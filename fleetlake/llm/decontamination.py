"""Benchmark items inside documents, found by scaled MinHash and verified exactly."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.expressions import runs, words
from fleetlake.llm.storage import materialize

#: Shingles that the MinHash sketch of an item holds on average.  An item of which a
#: document has 80 % is then missed with a chance of about exp(-0.8 * 24) < 10**-8.
SKETCH_SIZE = 24


def _shingles(text: Column, size: int) -> Column:
    """Distinct hashes of a text's ``size``-word shingles, in lower case."""
    return F.array_distinct(runs(words(F.lower(text)), size))


def _sampled(shingle: Column, partition: Column | int) -> Column:
    """Whether the MinHash sketches of a size partition hold a shingle.

    Partition p holds the items of ``2**p`` to ``2**(p+1)`` shingles.  Its sketches keep the
    least hashes, those below a fixed share of the range, so an item's sketch is part of the
    sketch of every document that contains it, however long that is.
    """
    share = F.least(F.lit(1.0), F.lit(float(SKETCH_SIZE)) / F.pow(F.lit(2.0), partition))
    return F.shiftrightunsigned(F.xxhash64(shingle), 11) < share * float(2**53)


def contained_items(
    docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", item_id: str = "item_id", text_col: str = "text",
    shingle_words: int = 5, percent: int = 80,
) -> DataFrame:
    """Items of which a document holds at least ``percent`` of the distinct word shingles.

    Returns ``doc_id, item_id, n_shared, n_shingles`` for each such pair.  Texts of fewer
    than ``shingle_words`` words, and missing ones, contain nothing and are found nowhere.
    Repeated rows count once; rows that share an id are judged one by one.  A missing id
    never matches.  Other columns are ignored.
    """
    wanted = items.select(F.col(item_id).alias("item"), _shingles(F.col(text_col), shingle_words).alias("shingles"))
    wanted = wanted.where("item is not null and size(shingles) > 0").distinct().withColumn("p", F.floor(F.log2(F.size("shingles"))).cast("int"))
    # Written first, so that its real size decides whether it is sent to all executors.
    wanted = materialize(wanted)
    sketches = materialize(wanted.select("item", "p", F.explode("shingles").alias("shingle")).where(_sampled(F.col("shingle"), F.col("p"))).select("shingle", "item"))

    texts = docs.select(F.col(doc_id).alias("doc"), F.col(text_col).alias("text")).where("doc is not null")
    # The smallest items set how much of a document is looked up.
    least = wanted.agg(F.min("p")).first()[0] or 0
    # The text has to be gone before its shingles become rows, or each row would carry it.
    hashed = texts.select("doc", F.xxhash64("text").alias("version"), runs(words(F.lower("text")), shingle_words).alias("shingles"))
    shingles = hashed.select("doc", "version", F.explode("shingles").alias("shingle"))
    met = shingles.where(_sampled(F.col("shingle"), F.lit(least))).join(sketches, "shingle")
    candidates = materialize(met.select("doc", "version", "item").distinct())

    versions = candidates.select("doc", "version").distinct()
    again = texts.withColumn("version", F.xxhash64("text")).join(versions, ["doc", "version"], "left_semi").distinct()
    sets = again.select("doc", "version", _shingles(F.col("text"), shingle_words).alias("own"))
    pairs = candidates.join(wanted.select("item", "shingles"), "item").join(sets, ["doc", "version"])
    shared = pairs.select("doc", "item", F.size(F.array_intersect("shingles", "own")).alias("n_shared"), F.size("shingles").alias("n_shingles"))
    return shared.where(F.col("n_shared") * 100 >= F.col("n_shingles") * percent).distinct().withColumnsRenamed({"doc": doc_id, "item": item_id})


def drop_contaminated(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", **options) -> DataFrame:
    """The rows of ``docs`` that contain no item; a row without an id stays."""
    found = materialize(contained_items(docs, items, doc_id, **options).select(doc_id).distinct())
    return docs.join(found, doc_id, "left_anti").select(*docs.columns)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which benchmark items each document contains."""
    docs, items = (spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return contained_items(docs, items)
