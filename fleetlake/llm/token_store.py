"""Raw token ids of documents in binary files, with constant-time access by key.

A store is a folder of shards in ascending key order.  Shard ``x`` has two files:

* ``x.ids``: the ids of its documents, one after the other, each a little-endian unsigned
  integer of 2 or 4 bytes, as the vocabulary needs;
* ``x.npz``: the index, as Numpy arrays.  ``keys`` and ``offsets`` list the documents in
  order.  A minimal perfect hash leads from a key to a slot; ``slots`` has the document's
  place in that list, and ``fingerprints`` tells keys that aren't stored.

Spark writes the list of finished shards last, so files of lost or repeated tasks are
never part of a store.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.llm.storage import shared_folder
from fleetlake.llm.tokens import default_vocabulary, shared_encoder
from fleetlake.llm.words import mix

END_ID = 2
_READ_BYTES = 8_000_000
_FINGERPRINT_SEED = np.uint64(0xF17)


class PerfectHash:
    """Maps n different keys to 0..n-1.

    Level by level, keys that are alone in their cell stay there, and the others go on to
    the next level.  A key's number is the count of used cells before its own.
    """

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        self._before = [np.cumsum(used) - used for used in levels]
        sizes = np.cumsum([0] + [int(used.sum()) for used in levels])
        self._first = sizes[:-1]

    @staticmethod
    def _cell(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys ^ mix(np.array([level + 1], np.uint64))) % np.uint64(size)).astype(np.int64)

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels = []
        while len(keys):
            cell = cls._cell(keys, len(levels), 2 * len(keys))
            taken = np.bincount(cell, minlength=2 * len(keys))
            levels.append(taken == 1)
            keys = keys[taken[cell] > 1]
        return cls(levels)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """Numbers of the keys; -1 or any number for keys it wasn't built from."""
        found = np.full(len(keys), -1)
        rest = np.arange(len(keys))
        for level, used in enumerate(self.levels):
            cell = self._cell(keys[rest], level, len(used))
            here = used[cell]
            found[rest[here]] = self._first[level] + self._before[level][cell[here]]
            rest = rest[~here]
        return found


class Shard:
    """Reads documents of one shard by key."""

    def __init__(self, folder: str, name: str):
        self._fs, path = fs.FileSystem.from_uri(folder)
        with self._fs.open_input_stream(f"{path}/{name}.npz") as file:
            index = np.load(io.BytesIO(file.read()))
        self.keys, self.offsets, self.width = index["keys"], index["offsets"], int(index["width"])
        self._slots, self._fingerprints = index["slots"], index["fingerprints"]
        sizes = index["level_sizes"]
        bits = np.unpackbits(index["levels"]).astype(bool)
        self._hash = PerfectHash([bits[end - size : end] for size, end in zip(sizes, np.cumsum(sizes), strict=True)])
        self._ids = self._fs.open_input_file(f"{path}/{name}.ids")

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Places of the keys' first documents in the shard's list; -1 for keys it doesn't hold."""
        keys = keys.astype(np.int64).view(np.uint64)
        slot = self._hash(keys)
        if not len(self._slots):
            return slot
        known = (slot >= 0) & (self._fingerprints[slot] == mix(keys ^ _FINGERPRINT_SEED).astype(np.uint32))
        return np.where(known, self._slots[slot], -1)

    def read(self, first: int, last: int) -> list[bytes]:
        """Ids of the documents from one place in the list to before another, 4 bytes each."""
        start, end = int(self.offsets[first]), int(self.offsets[last])
        self._ids.seek(start * self.width)
        data = np.frombuffer(self._ids.read((end - start) * self.width), f"<u{self.width}").astype("<u4").tobytes()
        bounds = ((self.offsets[first : last + 1] - start) * 4).tolist()
        return [data[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]

    def get(self, key: int) -> bytes | None:
        """Ids of a key's first document, or None."""
        place = int(self.find(np.array([key]))[0])
        return None if place < 0 else self.read(place, place + 1)[0]


def _write_index(file, keys: np.ndarray, offsets: np.ndarray, width: int) -> None:
    unique, first = np.unique(keys.view(np.uint64), return_index=True)
    hashed = PerfectHash.build(unique)
    slots, prints = np.zeros(len(unique), np.int64), np.zeros(len(unique), np.uint32)
    slot = hashed(unique)
    slots[slot], prints[slot] = first, mix(unique ^ _FINGERPRINT_SEED).astype(np.uint32)
    sizes = np.array([len(used) for used in hashed.levels], np.int64)
    bits = np.packbits(np.concatenate([np.empty(0, bool), *hashed.levels]))
    held = io.BytesIO()
    np.savez(held, keys=keys, offsets=offsets, width=width, slots=slots, fingerprints=prints, level_sizes=sizes, levels=bits)
    file.write(held.getvalue())


def write_store(docs: DataFrame, folder: str, doc_id: str = "doc_id", text_col: str = "text", vocabulary: str | None = None) -> None:
    """Encode every text, close it with ``END_ID`` and store the ids in ascending key order.

    Missing texts hold the end id alone.  Rows that repeat a key are all stored; access by
    key gives the first.  Rows without a key can't be stored and raise an error.  The
    folder may be on any file system that Arrow reads and executors share.
    """
    vocabulary = vocabulary or default_vocabulary()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, name = shared_encoder(vocabulary), uuid.uuid4().hex
        width = 2 if encoder.size <= 2**16 else 4
        files, path = fs.FileSystem.from_uri(folder)
        keys, lengths, payload = [], [], None
        for batch in batches:
            if payload is None:
                files.create_dir(path)
                payload = files.open_output_stream(f"{path}/{name}.ids")
            keys.append(batch["key"].to_numpy(zero_copy_only=False))
            for ids in encoder.encode(batch["text"].to_pylist()):
                ids = np.append(np.frombuffer(ids, "<u4"), END_ID)
                payload.write(ids.astype(f"<u{width}").tobytes())
                lengths.append(len(ids))
        if payload is None:
            return
        payload.close()
        keys, offsets = np.concatenate(keys), np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))
        with files.open_output_stream(f"{path}/{name}.npz") as file:
            _write_index(file, keys, offsets, width)
        row = {"shard": [name], "first_key": [int(keys[0])], "last_key": [int(keys[-1])], "n_docs": [len(keys)], "n_tokens": [int(offsets[-1])]}
        yield pa.RecordBatch.from_pydict(row)

    rows = docs.select(F.coalesce(F.col(doc_id).cast("bigint"), F.raise_error(F.lit("a document has no key")).cast("bigint")).alias("key"), F.col(text_col).alias("text"))
    ordered = rows.repartitionByRange("key").sortWithinPartitions("key")
    shards = ordered.mapInArrow(run, "shard string, first_key bigint, last_key bigint, n_docs bigint, n_tokens bigint")
    shards.write.parquet(f"{folder}/shards")


def read_store(spark: SparkSession, folder: str) -> DataFrame:
    """All stored documents: ``key, start`` (ids of all documents before it) and ``ids``."""
    shards = spark.read.parquet(f"{folder}/shards")
    before = F.sum("n_tokens").over(Window.orderBy("first_key", "last_key", "shard")) - F.col("n_tokens")
    placed = shards.select("shard", before.alias("start"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, start in zip(batch["shard"].to_pylist(), batch["start"].to_pylist(), strict=True):
                shard = Shard(folder, name)
                if (np.diff(shard.keys[np.maximum(shard.find(shard.keys), 0)]) < 0).any() or (shard.find(shard.keys) < 0).any():
                    raise ValueError(f"the index of shard {name} doesn't fit its documents")
                first = 0
                while first < len(shard.keys):
                    limit = shard.offsets[first] + _READ_BYTES // 4
                    last = max(first + 1, int(np.searchsorted(shard.offsets, limit, side="right")) - 1)
                    columns = [pa.array(shard.keys[first:last], pa.int64()), pa.array(shard.offsets[first:last] + start, pa.int64()), pa.array(shard.read(first, last), pa.binary())]
                    yield pa.RecordBatch.from_arrays(columns, names=["key", "start", "ids"])
                    first = last

    return placed.repartition(max(1, shards.count())).mapInArrow(run, "key bigint, start bigint, ids binary")


def stored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents to a store and describe what it gives back."""
    folder = shared_folder(spark)
    write_store(spark.read.parquet(f"{tables_dir}/documents.parquet"), folder)
    stored = read_store(spark, folder)
    return stored.select(F.col("key").alias("doc_id"), "start", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
