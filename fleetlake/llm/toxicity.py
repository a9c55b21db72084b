"""Toxicity of documents, by a chain of linear classifiers over their words."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.storage import materialize
from fleetlake.llm.words import word_hashes

#: Labelled documents that the classifiers are fitted on, at most.
FIT_ROWS = 6000
#: Word buckets, and those that each classifier uses.
BUCKETS = 2**20
TELLING_WORDS = 400
FOLDS = 5
#: Words that begin alike often mean alike, also where the labelled documents lack one of them.
STEM_BYTES = 6
#: Chance from which a document counts as toxic.  Models find abuse in rarely labelled
#: languages at less than even chances, while clean documents mostly stay far below.
TOXIC_FROM = 0.4


def _buckets(texts: Sequence[str | None]) -> Iterator[np.ndarray]:
    """The distinct buckets of each text's words and word stems; signs next to a word don't make it another."""
    stems = word_hashes(texts, letters_only=True, stem_bytes=STEM_BYTES)
    for words, begun in zip(word_hashes(texts, letters_only=True), stems, strict=True):
        # Other bits than for whole words, so that a short word and its stem differ.
        yield np.unique(np.concatenate([words >> np.uint64(44), begun & np.uint64(BUCKETS - 1)])).astype(np.int64)


def _sigmoid(score: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(score, -50, 50)))


class LinearModel:
    """Logistic regression on the words that tell most, and on earlier categories' chances."""

    def __init__(self, docs: list[np.ndarray], earlier: np.ndarray, truth: np.ndarray):
        rows = np.repeat(np.arange(len(docs)), [len(d) for d in docs])
        words = np.concatenate([*docs, np.empty(0, np.int64)])
        total = np.bincount(words, minlength=BUCKETS).astype(float)
        with_label = np.bincount(words, weights=truth[rows], minlength=BUCKETS)
        share = max(truth.mean(), 1e-6)
        # How far a word's documents depart from the usual share of the label.
        telling = np.abs(with_label - total * share) / np.sqrt(total * share * (1 - share) + 1)
        self.words = np.sort(np.argsort(-telling, kind="stable")[:TELLING_WORDS])
        x = self._features(docs, earlier)
        self.weights, self.bias = np.zeros(x.shape[1]), float(np.log(share / max(1 - share, 1e-6)))
        step = 4.0 / (1 + np.square(x).sum(1).mean())
        pace, bias_pace = np.zeros_like(self.weights), 0.0
        for _ in range(600):
            error = _sigmoid(x @ self.weights + self.bias) - truth
            pace = 0.9 * pace - step * (x.T @ error / len(truth) + 2e-4 * self.weights)
            bias_pace = 0.9 * bias_pace - step * error.mean()
            self.weights += pace
            self.bias += bias_pace

    def _features(self, docs: list[np.ndarray], earlier: np.ndarray) -> np.ndarray:
        found = np.zeros((len(docs), TELLING_WORDS))
        for row, words in enumerate(docs):
            found[row, np.flatnonzero(np.isin(self.words, words, assume_unique=True))] = 1
        return np.hstack([found, earlier])

    def predict(self, docs: list[np.ndarray], earlier: np.ndarray) -> np.ndarray:
        return _sigmoid(self._features(docs, earlier) @ self.weights + self.bias)


class ClassifierChain:
    """Predicts categories in order; each classifier also sees the chances of those before.

    For training, those chances come from classifiers fitted on other documents, so that
    later classifiers learn how far earlier ones can be trusted on new text.
    """

    def __init__(self, docs: list[np.ndarray], truth: np.ndarray):
        fold = np.arange(len(docs)) % FOLDS
        earlier, self.models = np.empty((len(docs), 0)), []
        for category in range(truth.shape[1]):
            y = truth[:, category].astype(float)
            self.models.append(LinearModel(docs, earlier, y))
            held_out = np.zeros(len(docs))
            for k in range(FOLDS if category + 1 < truth.shape[1] else 0):
                seen, rest = np.flatnonzero(fold != k), np.flatnonzero(fold == k)
                if len(seen) and len(rest):
                    held_out[rest] = LinearModel([docs[i] for i in seen], earlier[seen], y[seen]).predict([docs[i] for i in rest], earlier[rest])
            earlier = np.column_stack([earlier, held_out])

    def predict(self, docs: list[np.ndarray]) -> np.ndarray:
        chances = np.empty((len(docs), 0))
        for model in self.models:
            chances = np.column_stack([chances, model.predict(docs, chances)])
        return chances


def fit_chain(
    docs: DataFrame, labels: DataFrame, categories: Sequence[str], doc_id: str = "doc_id", text_col: str = "text", fit_rows: int = FIT_ROWS
) -> ClassifierChain | None:
    """Fit on the documents of at most ``fit_rows`` labels, chosen by the hash of their id; None if there are none."""
    truth = F.array(*[F.col(c).cast("int") for c in categories]).alias("truth")
    complete = labels.where(" and ".join(f"`{c}` is not null" for c in [doc_id, *categories]))
    chosen = materialize(complete.select(F.col(doc_id).alias("doc"), truth).orderBy(F.xxhash64("doc"), "doc").limit(fit_rows))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = pa.array(list(_buckets(batch["text"].to_pylist())), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch["doc"], batch["truth"], words], names=["doc", "truth", "words"])

    texts = docs.select(F.col(doc_id).alias("doc"), F.col(text_col).alias("text")).where("text is not null").join(chosen, "doc")
    kind = texts.schema["doc"].dataType.simpleString()
    rows = texts.select("doc", "truth", "text").mapInArrow(run, f"doc {kind}, truth array<int>, words array<bigint>").toPandas().sort_values("doc")
    if rows.empty:
        return None
    return ClassifierChain([np.asarray(words) for words in rows["words"]], np.array(rows["truth"].tolist()))


def score_toxicity(docs: DataFrame, chain: ClassifierChain | None, categories: Sequence[str], doc_id: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The chance of each category for every row: ``doc_id, p_<category>...``.

    A missing text is scored like an empty one.  Repeated rows get equal scores; other
    columns are ignored; an empty table gives an empty result.  Without a fitted chain
    nothing is known, and all chances are NULL.
    """
    names = [f"p_{c}" for c in categories]
    if chain is None:
        return docs.select(doc_id, *[F.lit(None).cast("double").alias(name) for name in names])
    shared = docs.sparkSession.sparkContext.broadcast(chain)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chances = shared.value.predict(list(_buckets(batch["text"].to_pylist())))
            yield pa.RecordBatch.from_arrays([batch["doc"], *[pa.array(chances[:, i], pa.float64()) for i in range(len(names))]], names=["doc", *names])

    texts = docs.select(F.col(doc_id).alias("doc"), F.col(text_col).alias("text"))
    kind = texts.schema["doc"].dataType.simpleString()
    return texts.mapInArrow(run, ", ".join([f"doc {kind}", *[f"{n} double" for n in names]])).withColumnRenamed("doc", doc_id)


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is junk and toxic, and the verdict."""
    docs, labels = (spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("documents", "labels"))
    chain = fit_chain(docs, labels.select("doc_id", (1 - F.col("quality")).alias("junk"), "toxic"), ["junk", "toxic"])
    return score_toxicity(docs, chain, ["junk", "toxic"]).withColumn("toxic", F.col("p_toxic") >= TOXIC_FROM)
