"""A folder of named Parquet tables whose writes switch atomically.

Each write goes to a new numbered snapshot folder beside the existing ones;
Spark's ``_SUCCESS`` marker, written only when the whole job commits, is what
makes a snapshot visible.  A table is its latest committed ``base`` snapshot
plus every committed ``delta`` snapshot numbered after it:

* ``replace`` and ``upsert`` write a new base;
* ``append`` writes a delta and never touches stored files;
* ``patch`` writes a delta that takes the place of some stored files, listed beside it.

So a failed or stopped write leaves the table exactly as it was, and a plan
that reads a table can safely produce that table's next version (overwriting
a folder a plan is reading from would empty it).  One writer per table is
assumed.  Snapshots may live on any file system that Spark can write to.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetlake.operators.filters import max_value
from fleetlake.sources.files import exists, list_names, remove_folder

_SNAPSHOT = re.compile(r"^(\d{8})-(base|delta|patch|replaced)(?:-(.+))?$")


def cluster_by_time(df: DataFrame, column: str) -> DataFrame:
    """Range-partition and sort by a time column before a write.

    Files then hold disjoint, sorted time ranges, so Parquet min/max
    statistics let later high-water filters skip whole files.
    """
    return df.repartitionByRange(F.col(column)).sortWithinPartitions(column)


class TableStore:
    """Named tables under ``root``, grouped in layers such as ``stg`` and ``dwh``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._written: set[str] = set()
        # Columns by base snapshot: files are opened once to learn them, not on every read.
        self._columns: dict[str, StructType] = {}
        # Snapshots never change once they are complete, so what is known of them stays true.
        self._complete: set[str] = set()
        self._replaced: dict[str, list[str]] = {}
        self._marks: dict[tuple[str, str], object] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def has_tag(self, name: str, tag: str) -> bool:
        """Whether a committed snapshot of ``name`` was written with ``tag`` (e.g. a stream batch id)."""
        folder = self.path(name)
        return any((m := _SNAPSHOT.match(e)) and m.group(3) == tag and self._is_complete(f"{folder}/{e}")
                   for e in list_names(self.spark, folder))

    def _is_complete(self, snapshot: str) -> bool:
        if snapshot not in self._complete and exists(self.spark, f"{snapshot}/_SUCCESS"):
            self._complete.add(snapshot)
        return snapshot in self._complete

    def _snapshots(self, name: str) -> list[tuple[int, str, str]]:
        folder = self.path(name)
        found = []
        for entry in list_names(self.spark, folder):
            m = _SNAPSHOT.match(entry)
            if m and m.group(2) != "replaced" and self._is_complete(f"{folder}/{entry}"):
                found.append((int(m.group(1)), m.group(2), f"{folder}/{entry}"))
        return sorted(found)

    def _live_paths(self, name: str) -> list[str]:
        snaps = self._snapshots(name)
        bases = [i for i, (_, kind, _) in enumerate(snaps) if kind == "base"]
        if not bases:
            return []
        return [p for _, _, p in snaps[bases[-1]:]]

    def exists(self, name: str) -> bool:
        return bool(self._live_paths(name))

    def read(self, name: str) -> DataFrame:
        paths = self._live_paths(name)
        if not paths:
            raise FileNotFoundError(f"table {name!r} has no committed snapshot under {self.root}")
        if paths[0] not in self._columns:
            self._columns[paths[0]] = self.spark.read.parquet(paths[0]).schema
        table = self.spark.read.schema(self._columns[paths[0]]).parquet(*paths)
        replaced = self._replaced_files(paths)
        return table.where(~F.col("_metadata.file_name").isin(replaced)) if replaced else table

    def _replaced_files(self, paths: list[str]) -> list[str]:
        """Names of live snapshots' files whose place a later patch has taken."""
        patches = [path for path in paths if "-patch" in path.rsplit("/", 1)[-1]]
        for path in patches:
            if path not in self._replaced:
                rows = self.spark.read.text(re.sub("-patch.*", "", path) + "-replaced").collect()
                self._replaced[path] = [row["value"] for row in rows]
        return sorted(file for path in patches for file in self._replaced[path])

    def _next_folder(self, name: str, kind: str, tag: str | None) -> str:
        folder = self.path(name)
        numbers = [int(m.group(1)) for e in list_names(self.spark, folder) if (m := _SNAPSHOT.match(e))]
        suffix = f"-{tag}" if tag else ""
        return f"{folder}/{max(numbers, default=0) + 1:08d}-{kind}{suffix}"

    def _write(self, name: str, df: DataFrame, kind: str, cluster_by: str | None,
               tag: str | None = None, dealt: bool = False) -> None:
        if cluster_by and kind == "base" and not dealt:
            df = cluster_by_time(df, cluster_by)
        elif cluster_by:
            # A delta past the high-water mark already covers a narrow time
            # range, and rows that an upsert keeps lie as they did; sorting each
            # file is enough and needs no sampling pass.
            df = df.sortWithinPartitions(cluster_by)
        folder = self._next_folder(name, kind, tag)
        if cluster_by:
            # The next load asks for the mark, so it is taken in passing.
            seen = Observation()
            df.observe(seen, F.max(cluster_by).alias("mark")).write.mode("errorifexists").parquet(folder)
            self._marks[folder, cluster_by] = seen.get["mark"]
        else:
            df.write.mode("errorifexists").parquet(folder)
        self._written.add(folder)
        if kind == "base":
            self._columns[folder] = df.schema

    def replace(self, name: str, df: DataFrame, cluster_by: str | None = None, tag: str | None = None) -> None:
        """Rebuild the whole table from ``df``."""
        self._write(name, df, "base", cluster_by, tag)

    def append(self, name: str, df: DataFrame, cluster_by: str | None = None, tag: str | None = None) -> None:
        """Add rows; creates the table on first use."""
        self._write(name, df, "delta" if self.exists(name) else "base", cluster_by, tag)

    def patch(self, name: str, df: DataFrame, replaced_files: list[str], cluster_by: str | None = None) -> None:
        """Put ``df`` in the place of some of the table's files; all others stay as they are.

        The list of replaced files counts from the moment the new rows are complete.
        """
        folder = self._next_folder(name, "patch", None)
        names = self.spark.createDataFrame([(file,) for file in replaced_files], "value string")
        names.coalesce(1).write.mode("errorifexists").text(folder.replace("-patch", "-replaced"))
        (cluster_by_time(df, cluster_by) if cluster_by else df).write.mode("errorifexists").parquet(folder)
        self._written.add(folder)

    def remove_old_versions(self, name: str) -> list[str]:
        """Remove snapshots that later ones have replaced, as far as this object wrote them.

        Returns the folders of all other replaced snapshots, which are left to their owner.
        """
        live = set(self._live_paths(name))
        old = [path for _, _, path in self._snapshots(name) if path not in live]
        for path in self._written.intersection(old):
            remove_folder(self.spark, path)
        return [path for path in old if path not in self._written]

    def upsert(self, name: str, delta: DataFrame, key: str, cluster_by: str | None = None,
               reject_repeated_keys: bool = False) -> None:
        """Replace rows whose ``key`` occurs in ``delta`` and insert the rest.

        Every delta row is added, so a key repeated in the delta stays
        repeated; ``reject_repeated_keys`` refuses such a delta instead.
        """
        if reject_repeated_keys:
            repeated = delta.groupBy(key).count().where("count > 1").limit(1).collect()
            if repeated:
                raise ValueError(f"upsert into {name!r}: key {repeated[0][key]!r} occurs "
                                 f"{repeated[0]['count']} times in the delta")
        if not self.exists(name):
            self.replace(name, delta, cluster_by)
            return
        stored = self.read(name)
        # The delta is needed twice and may come from large tables, so it is computed once.
        changes = f"{self.path(name)}-changes-{uuid.uuid4().hex}"
        try:
            delta.write.parquet(changes)
            delta = self.spark.read.schema(delta.schema).parquet(changes)
            keys = delta.select(key).distinct()
            merged = stored.join(keys, key, "left_anti").select(*stored.columns).unionByName(delta)
            self._write(name, merged, "base", cluster_by, dealt=True)
        finally:
            remove_folder(self.spark, changes)

    def mark(self, name: str, column: str):
        """The high-water mark: largest non-NULL value of ``column``, None if empty or absent."""
        paths = self._live_paths(name)
        if not paths:
            return None
        if any((path, column) not in self._marks for path in paths):
            return max_value(self.read(name), column)
        return max((mark for path in paths if (mark := self._marks[path, column]) is not None), default=None)

    def publish(self, name: str) -> str:
        """Make the current table readable by name in all sessions of the catalog.

        ``stg/events`` becomes the view ``stg.events``.  It shows the table as of now and has
        to be published again after a change.
        """
        layer, view = name.split("/")
        paths = self._live_paths(name)
        replaced = ", ".join(f"'{file}'" for file in self._replaced_files(paths))
        rest = f" WHERE _metadata.file_name NOT IN ({replaced})" if replaced else ""
        # One pattern for all snapshots: the work of publishing and of reading by name then doesn't grow with their number.
        snapshots = ",".join(path.rsplit("/", 1)[-1] for path in paths)
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer}")
        self.spark.sql(f"CREATE OR REPLACE VIEW {layer}.{view} AS SELECT * FROM parquet.`{self.path(name)}/{{{snapshots}}}`{rest}")
        return f"{layer}.{view}"
