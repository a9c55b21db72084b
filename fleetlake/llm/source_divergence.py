"""How the wording of each source of a language differs from the language's other sources.

Texts are long but their words repeat, so terms are never cut out of the texts themselves.
Each document's whitespace chunks are counted first.  The counts are brought together by
chunk, every distinct chunk is cut into terms once, and its terms take over its counts.

A chunk doesn't carry all its documents along: up to two of them are named, from three on
it is enough to know that there are so many.  That still tells exactly whether a term, which
may come from several chunks, occurs in at least three documents.
"""

from __future__ import annotations

import heapq
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.llm.batches import text_slices
from fleetlake.llm.storage import materialize

#: Documents of a language that a term has to occur in.
LEAST_DOCUMENTS = 3
TOP_TERMS = 200
#: Shares are whole numbers of this part, so that every machine gets the same result.
PARTS = 1_000_000_000

_TERMS = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
_TEXT_BYTES = 16_000_000
_CELLS = 2_000_000


def _count_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each chunk in a (lang, source), the number of its documents, the first and the last."""
    for batch in text_slices(batches, _TEXT_BYTES):
        # Counting takes several times the room of the texts, so each step lets go of what the one before needed.
        chunks = pc.ascii_split_whitespace(pc.ascii_lower(batch["text"]))
        of_doc = pc.list_parent_indices(chunks).to_numpy().astype(np.int64)
        words = pc.list_flatten(chunks)
        del chunks
        words = words.dictionary_encode()
        distinct = words.dictionary
        size = max(1, len(distinct))
        of_doc *= size
        of_doc += words.indices.to_numpy()
        del words
        of_doc.sort()
        starts = np.flatnonzero(np.diff(of_doc, prepend=-1))
        times = np.diff(starts, append=len(of_doc))
        doc, chunk = np.divmod(of_doc[starts], size)
        del of_doc, starts

        groups = pa.table({"lang": batch["lang"], "source": batch["source"]})
        names = groups.group_by(["lang", "source"], use_threads=False).aggregate([])
        number = {name: i for i, name in enumerate(zip(names["lang"].to_pylist(), names["source"].to_pylist(), strict=True))}
        of_row = np.array([number[name] for name in zip(groups["lang"].to_pylist(), groups["source"].to_pylist(), strict=True)], np.int64)

        # Documents stay in their order, so that the first and the last of each chunk stand at its ends.
        key = of_row[doc] * size + chunk
        order = np.argsort(key, kind="stable")
        key = key[order]
        starts = np.flatnonzero(np.diff(key, prepend=-1))
        docs = np.diff(starts, append=len(key))
        group, chunk = np.divmod(key[starts], size)
        times = np.add.reduceat(times[order], starts) if len(starts) else times
        doc = batch["row"].to_numpy()[doc[order]]
        del key, order
        out = pa.table(
            {
                "lang": names["lang"].take(group),
                "source": names["source"].take(group),
                "chunk": distinct.take(pa.array(chunk)) if len(chunk) else pa.array([], pa.string()),
                "n": times,
                "docs": docs,
                "first": doc[starts],
                "last": doc[starts + docs - 1],
            }
        )
        del doc, chunk, group, times, docs, starts, distinct
        for part in out.to_batches(max_chunksize=50_000):
            yield part.filter(pc.not_equal(part["chunk"], ""))


def _cut_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Terms in place of chunks, with a row for each named document; ``seen`` counts documents up to three."""
    for batch in batches:
        chunks = batch["chunk"].dictionary_encode()
        terms, times, sizes = [], [], []
        for chunk in chunks.dictionary.to_pylist():
            found = Counter(_TERMS.findall(chunk))
            terms += found
            times += found.values()
            sizes.append(len(found))
        sizes = np.array(sizes, np.int64)
        starts = np.cumsum(sizes) - sizes
        chunk = chunks.indices.to_numpy()
        row = np.repeat(np.arange(len(chunk)), sizes[chunk])
        term = np.arange(len(row)) - np.repeat(np.cumsum(sizes[chunk]) - sizes[chunk], sizes[chunk]) + starts[chunk[row]]

        docs, first, last = (batch[name].to_numpy()[row] for name in ("docs", "first", "last"))
        n = batch["n"].to_numpy()[row] * np.array(times, np.int64)[term]
        many = docs >= LEAST_DOCUMENTS
        second = np.flatnonzero(~many & (first != last))
        order = np.concatenate((np.arange(len(row)), second))
        columns = {
            "lang": batch["lang"].take(pa.array(row[order])),
            "source": batch["source"].take(pa.array(row[order])),
            "term": pa.array(terms, pa.string()).take(pa.array(term[order])),
            "doc": pa.array(np.concatenate((np.where(many, -1, first), last[second]))),
            "n": pa.array(np.concatenate((n, np.zeros(len(second), np.int64)))),
            "seen": pa.array(np.where(many, LEAST_DOCUMENTS, 1)[order]),
        }
        yield pa.RecordBatch.from_pydict(columns)


def kept_terms(docs: DataFrame) -> DataFrame:
    """``lang, term, counts`` of all terms that occur in at least ``LEAST_DOCUMENTS`` documents of their language.

    ``docs`` has ``lang, source, text`` without nulls.  ``counts`` lists the sources that have the term,
    and how often.
    """
    texts = docs.select(F.monotonically_increasing_id().alias("row"), "lang", "source", "text")
    counted = texts.mapInArrow(_count_chunks, "lang string, source string, chunk string, n bigint, docs bigint, first bigint, last bigint")
    merged = counted.repartition("chunk").groupBy("chunk", "lang", "source").agg(
        F.sum("n").alias("n"), F.sum("docs").alias("docs"), F.min("first").alias("first"), F.max("last").alias("last")
    )
    cut = merged.sortWithinPartitions("chunk").mapInArrow(_cut_chunks, "lang string, source string, term string, doc bigint, n bigint, seen bigint")
    by_doc = cut.repartition("lang", "term").groupBy("lang", "term", "source", "doc").agg(F.sum("n").alias("n"), F.max("seen").alias("seen"))
    by_source = by_doc.groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("seen").alias("seen"))
    by_term = by_source.groupBy("lang", "term").agg(F.sum("seen").alias("seen"), F.collect_list(F.struct("source", "n")).alias("counts"))
    return by_term.where(F.col("seen") >= LEAST_DOCUMENTS).select("lang", "term", "counts")


def shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """``1 + floor(PARTS * (count + 1) / total)``, divided in two steps so that no product exceeds 64 bits."""
    whole, rest = np.divmod((counts + 1) * 100_000, totals)
    return 1 + whole * (PARTS // 100_000) + rest * (PARTS // 100_000) // totals


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """How far shares ``p`` are from ``q``: the squared difference over ``q``, rounded down."""
    return (p - q) * (p - q) // q


def _compare(sources: dict[str, list[str]], totals: dict[str, np.ndarray]):
    """Sums for all pairs of sources over the terms at hand, and each source's top terms among them.

    ``totals`` of a language holds the words of each source plus the number of terms, and last those of all sources.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {lang: np.zeros((len(names), len(names)), np.int64) for lang, names in sources.items()}
        places = {lang: {name: i for i, name in enumerate(names)} for lang, names in sources.items()}
        best: dict[tuple[str, str], list[tuple[int, bytes]]] = {}

        def add(lang: str, terms: list[str], counts: list[list[dict]]) -> None:
            names, place = sources[lang], places[lang]
            table = np.zeros((len(terms), len(names) + 1), np.int64)
            cells = [(i, place[c["source"]], c["n"]) for i, row in enumerate(counts) for c in row]
            at, source, n = np.array(cells, np.int64).T
            table[at, source] = n
            table[:, -1] = table.sum(axis=1)
            p = shares(table, totals[lang])
            for i, name in enumerate(names):
                sums[lang][i] += divergence(p[:, i : i + 1], p[:, :-1]).sum(axis=0)
                more = np.flatnonzero((table[:, i] > 0) & (p[:, i] > p[:, -1]))
                value = divergence(p[more, i], p[more, -1])
                if len(value) > TOP_TERMS:
                    least = np.partition(value, -TOP_TERMS)[-TOP_TERMS]
                    more, value = more[value >= least], value[value >= least]
                new = ((-v, terms[t].encode()) for v, t in zip(value.tolist(), more.tolist(), strict=True))
                best[lang, name] = heapq.nsmallest(TOP_TERMS, [*best.get((lang, name), []), *new])

        for batch in batches:
            rows: dict[str, tuple[list, list]] = {}
            for lang, term, counts in zip(batch["lang"].to_pylist(), batch["term"].to_pylist(), batch["counts"].to_pylist(), strict=True):
                terms, listed = rows.setdefault(lang, ([], []))
                terms.append(term)
                listed.append(counts)
            for lang, (terms, listed) in rows.items():
                step = max(1, _CELLS // len(sources[lang]))
                for i in range(0, len(terms), step):
                    add(lang, terms[i : i + step], listed[i : i + step])

        found = [(lang, name, "term", item.decode(), -value) for (lang, name), top in best.items() for value, item in top]
        for lang, table in sums.items():
            names = sources[lang]
            found += [(lang, names[i], "pair", names[j], int(table[i, j])) for i, j in np.argwhere(table).tolist()]
        columns = zip(*found, strict=True) if found else [()] * 5
        kinds = [pa.string()] * 4 + [pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["lang", "source", "part", "item", "value"])

    return run


def compare_sources(docs: DataFrame) -> DataFrame:
    """Compare the wording of all sources of each language.

    Returns ``lang, source, part, item, value, rank``.  Rows of part ``pair`` say how far the source's
    shares of all terms are from those of another source (``item``); rows of part ``term`` name the terms
    that the source uses more than its language does, at most ``TOP_TERMS``.  Ranks start at 1, the largest
    value first and equal values in the order of their items' UTF-8 bytes.

    Missing texts, languages and sources count as empty ones.  Every row counts as a document, repeated
    ones too.  A language without terms has pairs of value 0; an empty table gives an empty result.  Other
    columns are ignored.  Each task holds one number for each pair of a language's sources, as many as the
    result has.
    """
    docs = docs.select(*[F.coalesce(F.col(name), F.lit("")).alias(name) for name in ("lang", "source", "text")])
    groups = docs.select("lang", "source").distinct()
    terms = materialize(kept_terms(docs))
    each = terms.select("lang", F.explode("counts").alias("c")).groupBy("lang", "c.source").agg(F.sum("c.n").alias("n"))
    words = {(r["lang"], r["source"]): r["n"] for r in each.collect()}
    n_terms = {r["lang"]: r["count"] for r in terms.groupBy("lang").count().collect()}

    # The groups are as few as their pairs in the result allow.
    sources: dict[str, list[str]] = {}
    for lang, source in sorted(tuple(r) for r in groups.collect()):
        sources.setdefault(lang, []).append(source)
    totals = {}
    for lang, names in sources.items():
        n = [words.get((lang, name), 0) for name in names]
        totals[lang] = np.array([*n, sum(n)], np.int64) + n_terms.get(lang, 0)

    parts = terms.mapInArrow(_compare(sources, totals), "lang string, source string, part string, item string, value bigint")
    pairs = [(lang, a, "pair", b, 0) for lang, names in sources.items() for a in names for b in names if a != b]
    every_pair = docs.sparkSession.createDataFrame(pairs, parts.schema)
    values = parts.unionByName(every_pair).groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    return values.withColumn("rank", rank).where((F.col("part") == "pair") | (F.col("rank") <= TOP_TERMS))


def divergent_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the sources of the documents differ in wording."""
    return compare_sources(spark.read.parquet(f"{tables_dir}/documents.parquet"))
