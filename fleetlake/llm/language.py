"""Language of texts, from the text itself and from what surrounds it.

By Bayes' rule, the chance of a language is its share where the text comes from, times the
likelihood of the text and of the declared language.  The share on a host is smoothed by
that of its address suffix, and that one by the share in the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.storage import materialize

#: Different texts of each language that the likelihoods are fitted on, about.
FIT_TEXTS = 4000
_BUCKETS = 2**16
#: Neighbouring letter groups repeat each other; a text weighs no more than this many of them.
_WEIGHT = 200.0
#: Imagined texts that a wider group's shares add to a narrower group's.
_PRIOR_ROWS = 20.0


def _letter_groups(text: str | None) -> np.ndarray:
    """Buckets of all runs of three bytes in a text, in lower case, without digits and signs."""
    data = np.frombuffer(f" {(text or '').lower()} ".encode("utf-8", "surrogatepass"), np.uint8)
    data = np.where((data >= 97) & (data <= 122) | (data >= 128), data, 32).astype(np.uint32)
    runs = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
    return (runs[data[1:-1] != 32] * np.uint32(2654435761)) >> np.uint32(16)


def fit_likelihoods(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", fit_texts: int = FIT_TEXTS) -> tuple[list[str], np.ndarray]:
    """All languages of the labelled texts, and the log-likelihoods of letter groups in each.

    A language with more than ``fit_texts`` different texts is fitted on about that many of
    them, one with fewer on all.  Copies of a text count once.  Without labelled texts there
    are no languages.
    """
    known = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    known = known.withColumn("hash", F.xxhash64("text"))
    sizes = {r["lang"]: r["texts"] for r in known.groupBy("lang").agg(F.approx_count_distinct("hash").alias("texts")).collect()}
    if not sizes:
        return [], np.empty((0, _BUCKETS))
    # Hashes are spread evenly, so those below a share of their range belong to that share of the texts.
    below = {lang: int(2**63 * (2 * fit_texts / texts - 1)) for lang, texts in sizes.items() if texts > fit_texts}
    some = reduce(Column.__and__, [(F.col("lang") != lang) | (F.col("hash") < limit) for lang, limit in below.items()], F.lit(True))
    sample = known.where(some).groupBy("lang", "hash").agg(F.min("text").alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist(), strict=True):
                found = np.bincount(_letter_groups(text), minlength=_BUCKETS)
                counts[lang] = counts.get(lang, 0) + found
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.list_(pa.int64()))], names=["lang", "counts"])

    total: dict[str, np.ndarray] = {}
    for row in sample.mapInArrow(count, "lang string, counts array<bigint>").toLocalIterator():
        total[row["lang"]] = total.get(row["lang"], 0) + np.array(row["counts"])
    langs = sorted(sizes)
    smoothed = np.array([total.get(lang, np.zeros(_BUCKETS)) + 0.1 for lang in langs])
    return langs, np.log(smoothed / smoothed.sum(1, keepdims=True))


def _normal(columns: Sequence[Column]) -> list[Column]:
    total = reduce(Column.__add__, columns)
    return [column / total for column in columns]


def identify(texts: DataFrame, langs: list[str], likelihoods: np.ndarray) -> DataFrame:
    """Add ``language`` and ``probability`` to rows of ``text, declared, suffix, host`` and others.

    The text is left out of the result.  Evidence that is missing counts for nothing: a row
    with neither text nor declared language gets the usual language of its host.  A row's own
    text has no part in its host's shares.  Repeated rows get equal results.  Without any
    languages to choose from, both columns are NULL; an empty table gives an empty result.
    """
    if not langs:
        return texts.drop("text").withColumns({"language": F.lit(None).cast("string"), "probability": F.lit(None).cast("double")})
    shared = texts.sparkSession.sparkContext.broadcast(likelihoods.T.astype(np.float32))
    others = [name for name in texts.columns if name != "text"]
    names = [f"_text{i}" for i in range(len(langs))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.zeros((batch.num_rows, len(langs)))
            for i, text in enumerate(batch["text"].to_pylist()):
                groups = _letter_groups(text)
                if len(groups):
                    scores[i] = shared.value[groups].mean(0, dtype=np.float64) * min(len(groups), _WEIGHT)
            chances = np.exp(scores - scores.max(1, keepdims=True)) + 1e-12
            chances /= chances.sum(1, keepdims=True)
            yield pa.RecordBatch.from_arrays([*[batch[name] for name in others], *[pa.array(chances[:, i]) for i in range(len(langs))]], names=[*others, *names])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in texts.schema if f.name != "text"]
    rows = materialize(texts.mapInArrow(run, ", ".join([*fields, *[f"{name} double" for name in names]])))

    def shares(level: str, *keys: str) -> DataFrame:
        return rows.groupBy(*keys).agg(*[F.sum(name).alias(f"{level}{i}") for i, name in enumerate(names)])

    corpus, suffix, host, declared = shares("_corpus"), shares("_suffix", "suffix"), shares("_host", "host", "suffix"), shares("_declared", "declared")
    each = lambda level: [F.col(f"{level}{i}") for i in range(len(langs))]
    table = rows
    for other, keys in ((suffix, ["suffix"]), (host, ["host", "suffix"]), (declared, ["declared"])):
        other = other.withColumnsRenamed({key: f"_{key}" for key in keys})
        same = reduce(Column.__and__, [F.col(key).eqNullSafe(F.col(f"_{key}")) for key in keys])
        table = table.join(other, same, "left").drop(*[f"_{key}" for key in keys])
    table = table.join(F.broadcast(corpus))  # a single row

    wide = _normal([c + 1 for c in each("_corpus")])
    narrow = _normal([F.greatest(s - own, F.lit(0.0)) + w * _PRIOR_ROWS for s, own, w in zip(each("_suffix"), each("_text"), wide, strict=True)])
    prior = _normal([F.greatest(h - own, F.lit(0.0)) + n * _PRIOR_ROWS for h, own, n in zip(each("_host"), each("_text"), narrow, strict=True)])
    said = [F.when(F.col("declared").isNull(), 1.0).otherwise((F.greatest(d - own, F.lit(0.0)) + 0.5) / (c + 1)) for d, own, c in zip(each("_declared"), each("_text"), each("_corpus"), strict=True)]
    posterior = _normal([p * t * d for p, t, d in zip(prior, each("_text"), said, strict=True)])
    best = F.array_max(F.array(*[F.struct(p.alias("p"), F.lit(lang).alias("lang")) for p, lang in zip(posterior, langs, strict=True)]))
    return table.select(*others, best.alias("best")).select(*others, F.col("best.lang").alias("language"), F.col("best.p").alias("probability"))


def page_evidence(pages: DataFrame) -> DataFrame:
    """``page_id, text, declared, suffix, host`` of web pages."""
    markup = F.coalesce("html", F.lit(""))
    host = F.nullif(F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#:]*)", 1)), F.lit(""))
    declared = F.nullif(F.lower(F.regexp_extract(markup, r"""(?i)<html[^>]*?\slang\s*=\s*["']?([a-z]+)""", 1)), F.lit(""))
    visible = F.regexp_replace(markup, r"(?is)<(script|style)\b.*?</\1>|<[^>]*+>", " ")
    return pages.select("page_id", visible.alias("text"), declared.alias("declared"), F.substring_index(host, ".", -1).alias("suffix"), host.alias("host"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document and web page.

    Documents declare a language and come from a source, which counts as their host.
    """
    docs, pages = (spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("documents", "pages"))
    known = docs.select("doc_id", F.lit(None).cast("bigint").alias("page_id"), "text", F.col("lang").alias("declared"), F.lit(None).cast("string").alias("suffix"), F.col("source").alias("host"))
    texts = known.unionByName(page_evidence(pages).withColumn("doc_id", F.lit(None).cast("bigint")))
    return identify(texts, *fit_likelihoods(docs)).drop("suffix")
