"""Similarity join of documents on the Jaccard similarity of their word shingles.

Each document's set of shingles becomes a parity sketch.  The hash range is cut into
cells; every shingle is XORed into the cell its hash falls in.  Shingles that two sets
share cancel out, so the number of cells that differ never exceeds the number of
shingles that only one of them has.  Similar sets of about equal size have few such
shingles; with more cells than that, some cell must be equal in both.  Documents
therefore meet by joining on single cells, within bands of set sizes.  A second sketch
of single bits rejects most chance meetings, and the rest is verified on the sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.batches import text_slices
from fleetlake.llm.components import connected_components
from fleetlake.llm.storage import materialize
from fleetlake.llm.words import mix, shingle_sets

#: Cells that a document is looked up by in a size band.  At the least similarity that
#: counts, a cell is equal with a chance of over 0.37, so that fewer than one in 10**9
#: links go unseen.
CELLS = 48
#: Documents that a group of near copies is compared with first, about.
ORDERS = 16
SKETCH_WORDS = 8
#: Shingles that a bit sketch covers, at most on average; more would blur it.
SKETCHED = 725
_BITS = 64 * SKETCH_WORDS
_TEXT_BYTES = 8_000_000
#: Up to this many ids (8 bytes each) go to all executors, which saves a shuffle of the texts.
BROADCAST_IDS = 2_000_000


def _bands(size: int, percent: int) -> range:
    """Size bands, a factor of 1.41 wide, that a set and its larger partners may fall in."""
    return range(int(2 * np.log2(size)), int(2 * np.log2(size * 100 / percent)) + 1)


def _cells_of_band(band: int, percent: int) -> int:
    """One more than the shingles in which two similar sets of this band can differ."""
    largest = 2 ** ((band + 1) / 2)
    return int(2 * largest * (100 - percent) / (100 + percent)) + 1


def _fold(hashes: np.ndarray, cells: int) -> tuple[np.ndarray, np.ndarray]:
    """Numbers and parities of the non-empty cells among the first ``CELLS``, and the hashes in them."""
    cell = ((hashes >> np.uint64(32)) * np.uint64(cells)) >> np.uint64(32)
    used = int(np.searchsorted(cell, CELLS))
    cell = cell[:used]
    if not used:
        return cell, cell
    first = np.flatnonzero(np.concatenate(([True], cell[1:] != cell[:-1])))
    return cell[first], np.bitwise_xor.reduceat(hashes[:used], first)


def _covered(band: int) -> float:
    """The part of a band's shingles that bit sketches cover."""
    return min(1.0, SKETCHED / 2 ** ((band + 1) / 2))


def _sketch(hashes: np.ndarray, band: int, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Join keys and bit sketch of a set in a size band."""
    cells = _cells_of_band(band, percent)
    keys = []
    # Few cells for small sets: cut the hash range anew until there are enough.
    for turn in range(-(-CELLS // cells)):
        cell, parity = _fold(np.sort(mix(hashes + np.uint64(turn))) if turn else hashes, cells)
        keys.append(mix(parity + mix(cell + np.uint64(turn << 16 | band << 32))))
    share = _covered(band)
    sampled = hashes if share == 1 else hashes[: np.searchsorted(hashes, np.uint64(2**64 * share))]
    bits = np.bincount((sampled & np.uint64(_BITS - 1)).astype(np.int64), minlength=_BITS) & 1
    return np.concatenate(keys), np.packbits(bits.astype(np.uint8)).view(np.int64)


_SKETCHES = "id bigint, n_shingles bigint, set_low bigint, set_high bigint, bands array<struct<band:int,keys:array<bigint>,bits:array<bigint>>>"


def _lists(parts: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, parts)])
    values = np.concatenate(parts).view(np.int64) if parts else np.empty(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))


def _sketches(size: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, _TEXT_BYTES):
            sets, ends, bands, keys, bits = [], [0], [], [], []
            for hashes in shingle_sets(batch["text"].to_pylist(), size):
                for band in _bands(len(hashes), percent) if len(hashes) else ():
                    of_band = _sketch(hashes, band, percent)
                    bands.append(band)
                    keys.append(of_band[0])
                    bits.append(of_band[1])
                ends.append(len(bands))
                low = int(np.bitwise_xor.reduce(hashes).view(np.int64)) if len(hashes) else 0
                sets.append((len(hashes), low, int(np.sum(mix(hashes), dtype=np.uint64).view(np.int64))))
            banded = pa.StructArray.from_arrays([pa.array(bands, pa.int32()), _lists(keys), _lists(bits)], ["band", "keys", "bits"])
            columns = [pa.array(column, pa.int64()) for column in zip(*sets, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch["id"], *columns, pa.ListArray.from_arrays(pa.array(ends, pa.int32()), banded)],
                names=["id", "n_shingles", "set_low", "set_high", "bands"],
            )

    return run


def _sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, _TEXT_BYTES):
            yield pa.RecordBatch.from_arrays([batch["id"], _lists(list(shingle_sets(batch["text"].to_pylist(), size)))], names=["id", "shingles"])

    return run


def _may_be_similar(percent: int) -> Column:
    """Whether sizes and bit sketches of rows l and r, of one band, leave room for enough similarity."""
    distance = sum((F.bit_count(F.col("l.bits")[i].bitwiseXOR(F.col("r.bits")[i])) for i in range(SKETCH_WORDS)), F.lit(0))
    whole = F.pow(F.lit(2.0), (F.col("l.band") + 1) / 2) <= SKETCHED
    sizes = F.col("l.n") + F.col("r.n")
    allowed = sizes * (100 - percent) / (100 + percent)
    # A sketch of the whole sets never differs in more bits than the sets in shingles.  Of a sample
    # this holds on average only, and shingles that meet in a bit cancel out: six deviations are allowed for.
    sampled = allowed * SKETCHED / F.pow(F.lit(2.0), (F.col("l.band") + 1) / 2)
    odd = (1 - F.exp(-2 * sampled / _BITS)) / 2
    most = F.when(whole, allowed).otherwise(_BITS * odd + 6 * F.sqrt(_BITS * odd * (1 - odd)) + 1)
    return (F.least("l.n", "r.n") * 100 >= F.greatest("l.n", "r.n") * percent) & (distance <= most)


def _verified(texts: DataFrame, pairs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose shingle sets are similar enough, counted exactly."""
    wanted = materialize(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct())
    if wanted.count() <= BROADCAST_IDS:
        wanted = F.broadcast(wanted)
    sets = materialize(texts.join(wanted, "id").mapInArrow(_sets(size), "id bigint, shingles array<bigint>"))
    both = pairs.join(sets.toDF("a", "left"), "a").join(sets.toDF("b", "right"), "b")
    common = F.size(F.array_intersect("left", "right"))
    return both.where(common * 100 >= (F.size("left") + F.size("right") - common) * percent).select(*pairs.columns)


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents that are linked, directly or over others, by similar word shingles.

    Two documents are linked if ``100 * |A & B| >= percent * |A | B|`` for their sets of
    distinct ``shingle_words``-word shingles.  A text with fewer words is one shingle; a
    text without words, or no text, has none and is linked with nothing.

    Returns ``id_col, n_shingles, component_id`` (the smallest id in the group), a row for
    each input row.  Repeated rows get the same group; rows that share an id count as one
    document.  A row without an id is returned without a group, and links nothing.  Other
    columns are ignored.  An empty table gives an empty result.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    sketches = materialize(texts.mapInArrow(_sketches(shingle_words, percent), _SKETCHES))

    # Equal sets are one node each; copies are never compared with each other.
    sets = materialize(
        sketches.where("n_shingles > 0 and id is not null").groupBy("set_low", "set_high", "n_shingles").agg(F.min("id").alias("node"))
    )
    nodes = sketches.join(sets.select(F.col("node").alias("id"), "set_low", "set_high", "n_shingles"), ["id", "set_low", "set_high", "n_shingles"])
    banded = nodes.select("id", F.col("n_shingles").alias("n"), F.explode("bands").alias("band")).select("id", "n", "band.*")
    keys = banded.select(F.explode("keys").alias("key"), "id", "band")
    sketch_of = banded.select("id", "band", "n", "bits", F.slice("keys", 1, 8).alias("first_keys"))

    # First compare each cell's documents with one of them.  It is the first in one of a few orders
    # that all cells share, so that a group of near copies meets the same few documents everywhere.
    order = F.xxhash64(F.pmod("key", F.lit(ORDERS)))
    first = F.min(F.col("id").bitwiseXOR(order)).bitwiseXOR(order)
    shared = keys.groupBy("key").agg(first.alias("pivot"), F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    met = materialize(keys.join(shared.select("key", "pivot"), "key"))
    with_first = met.where("id != pivot").select("id", "pivot", "band").distinct()
    left, right = (sketch_of.select(F.col("id").alias(name), "band", F.struct("id", "n", "band", "bits").alias(side)) for name, side in (("id", "l"), ("pivot", "r")))
    near = with_first.join(left, ["id", "band"]).join(right, ["pivot", "band"]).where(_may_be_similar(percent))
    pair = [F.least("l.id", "r.id").alias("a"), F.greatest("l.id", "r.id").alias("b")]
    compared = materialize(near.select(*pair).distinct())
    groups = connected_components(_verified(texts, compared, shingle_words, percent))

    # Then compare all those that meet in a cell but aren't yet in one group.  Near copies meet in
    # nearly every cell; those that share one of their first cells are compared there only.
    grouped = met.join(groups.withColumnRenamed("node", "id"), "id", "left").select("key", "id", "band", F.coalesce("component", "id").alias("component"))
    mixed = grouped.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("key")
    open_ = materialize(grouped.join(mixed, "key").join(sketch_of, ["id", "band"]).select("key", "component", F.struct("id", "n", "band", "bits", "first_keys").alias("node")))
    left = open_.select("key", F.col("node").alias("l"), F.col("component").alias("lc"))
    right = open_.select("key", F.col("node").alias("r"), F.col("component").alias("rc"))
    in_common = F.array_intersect("l.first_keys", "r.first_keys")
    once = (F.size(in_common) == 0) | (F.get(in_common, F.lit(0)) == F.col("key"))
    rest = left.join(right, "key").where("lc < rc").where(_may_be_similar(percent) & once).select(*pair, "lc", "rc").distinct()
    rest = materialize(rest.join(compared, ["a", "b"], "left_anti"))
    more = _verified(texts, rest, shingle_words, percent).select(F.col("lc").alias("a"), F.col("rc").alias("b"))
    merged = connected_components(more).toDF("component", "merged")

    component = sets.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node")).join(merged, "component", "left")
    component = component.select("set_low", "set_high", "n_shingles", F.coalesce("merged", "component").alias("component_id"))
    return sketches.join(component, ["set_low", "set_high", "n_shingles"], "left").select(
        F.col("id").alias(id_col), "n_shingles", F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id")
    )


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return similar_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
