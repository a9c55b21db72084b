"""Packing of tokenized documents into training sequences of a fixed length.

The sequences are planned on the counts of documents by length alone.  There are no more
lengths than tokens in a sequence, so the plan stays small for any number of documents.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.llm.storage import materialize
from fleetlake.llm.tokens import default_vocabulary, shared_encoder

CAPACITY = 2048
END_ID = 0
#: Groups that the documents of one length are numbered in, so that no task numbers them all.
NUMBERING_GROUPS = 1024


def _fill(left: np.ndarray, gap: int) -> list[int]:
    """Lengths for one sequence: the longest that fits, again and again."""
    lengths = []
    while gap and len(fits := np.flatnonzero(left[: gap + 1])):
        length = int(fits[-1])
        take = min(int(left[length]), gap // length)
        lengths += [length] * take
        left[length] -= take
        gap -= take * length
    return lengths


def _best_two(left: np.ndarray, gap: int) -> tuple[int, int] | None:
    """The two lengths left over that together fill a gap best."""
    lengths = np.flatnonzero(left[: gap + 1])
    best = None
    if len(lengths):
        partner = np.searchsorted(lengths, gap - lengths, side="right") - 1
        for i in np.argsort(-(lengths + np.where(partner >= 0, lengths[partner], -gap)), kind="stable")[:4]:
            a, b = int(lengths[i]), int(lengths[partner[i]]) if partner[i] >= 0 else 0
            if b and (a != b or left[a] > 1) and (best is None or a + b > sum(best)):
                best = a, b
    return best


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, list[int]]]:
    """Best-two-fit: ``(times, lengths)`` for the sequences that hold all documents.

    Each sequence is filled greedily.  Then its smallest document gives way to two others
    if these fill the widened gap more tightly.  The same lengths are used again as long
    as the counts last, so the plan has about as many entries as there are lengths.
    """
    left = np.zeros(capacity + 1, np.int64)
    for length, count in counts.items():
        left[length] = count
    left[0] = 0
    plan = []
    while left.any():
        lengths = _fill(left, capacity)
        gap = capacity - sum(lengths)
        if gap and len(lengths) > 1:
            smallest = lengths[-1]
            pair = _best_two(left, gap + smallest)
            if pair and sum(pair) > smallest:
                left[smallest] += 1
                for length in pair:
                    left[length] -= 1
                lengths = [*lengths[:-1], *pair]
        more = min(int(left[length]) // used for length, used in Counter(lengths).items())
        for length in lengths:
            left[length] -= more
        plan.append((1 + more, lengths))
    return plan


def token_pieces(docs: DataFrame, doc_id: str = "doc_id", text_col: str = "text", vocabulary: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """The token ids of each document, closed by ``END_ID`` and cut only if longer than a sequence.

    Returns ``doc_id, piece, start, length, ids``, with the ids as little-endian unsigned
    32-bit integers.  All pieces of a long document but the first are full.
    """
    vocabulary = vocabulary or default_vocabulary()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(vocabulary)
        for batch in batches:
            rows = []
            for key, ids in zip(batch["doc"].to_pylist(), encoder.encode(batch["text"].to_pylist()), strict=True):
                ids += END_ID.to_bytes(4, "little")
                total = len(ids) // 4
                ends = range((total - 1) % capacity + 1, total + 1, capacity)
                rows += [(key, i, max(0, end - capacity) if i else 0, end, ids) for i, end in enumerate(ends)]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([r[0] for r in rows], batch["doc"].type),
                    pa.array([r[1] for r in rows], pa.int32()),
                    pa.array([r[2] for r in rows], pa.int64()),
                    pa.array([r[3] - r[2] for r in rows], pa.int64()),
                    pa.array([r[4][4 * r[2] : 4 * r[3]] for r in rows], pa.binary()),
                ],
                names=["doc", "piece", "start", "length", "ids"],
            )

    texts = docs.select(F.col(doc_id).alias("doc"), F.col(text_col).alias("text"))
    kind = texts.schema["doc"].dataType.simpleString()
    return texts.mapInArrow(run, f"doc {kind}, piece int, start bigint, length bigint, ids binary").withColumnRenamed("doc", doc_id)


def assign_sequences(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give each row, by its ``length``, a ``sequence_id`` and the ``offset`` of its place there.

    The rows are written once first, so leave out what isn't needed in the result.
    """
    spark = pieces.sparkSession
    pieces = materialize(pieces.withColumn("_group", F.pmod(F.xxhash64(*pieces.columns), F.lit(NUMBERING_GROUPS))))
    sizes = materialize(pieces.groupBy("length", "_group").count())
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("count").alias("n")).collect()}

    slots, used, sequences = [], Counter(), 0
    for times, lengths in plan_sequences(counts, capacity):
        offset = 0
        for length, each in sorted(Counter(lengths).items(), reverse=True):
            slots.append((length, used[length], used[length] + times * each, each, offset, sequences))
            used[length] += times * each
            offset += length * each
        sequences += times
    plan = spark.createDataFrame(slots, "length bigint, first bigint, until bigint, each bigint, at bigint, sequence bigint")

    before = F.sum("count").over(Window.partitionBy("length").orderBy("_group")) - F.col("count")
    within = F.row_number().over(Window.partitionBy("length", "_group").orderBy("length")) - 1
    numbered = pieces.withColumn("_within", within).join(sizes.select("length", "_group", before.alias("_before")), ["length", "_group"])
    number = F.col("_before") + F.col("_within")
    placed = numbered.withColumn("_number", number).join(plan, "length").where("_number >= first and _number < until")
    return placed.select(
        *[name for name in pieces.columns if name != "_group"],
        F.expr("sequence + (_number - first) div each").alias("sequence_id"),
        F.expr("at + (_number - first) % each * length").alias("offset"),
    )


def pack_documents(docs: DataFrame) -> DataFrame:
    """Where each piece of each document stands in the training sequences, with a checksum of its ids.

    The ids themselves are those of ``token_pieces``, which gives them again for any document.
    A missing text is an end id alone.  Repeated rows are packed as often as they occur.
    """
    return assign_sequences(token_pieces(docs).select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sequence and place there of every piece of every document."""
    return pack_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
