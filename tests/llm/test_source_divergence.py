"""Comparing sources against plain Python, on a made-up table with odd rows."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from fleetlake.llm.source_divergence import PARTS, TOP_TERMS, _count_chunks, compare_sources

SCHEMA = "doc_id bigint, text string, lang string, source string, term string, n int"


def _rows() -> list[tuple]:
    random.seed(3)
    words = [a + b for a in "bdgkmnprst" for b in ("a", "e", "io", "ö", "ugh", "ai", "ÅR", "x-y")]
    rows = []
    for i in range(60):
        of_source = words[i % 4 * 9 :]
        text = " ".join(random.choice(of_source) + random.choice(["", "", ".", ",", "1"]) for _ in range(random.choice([0, 3, 40])))
        rows.append((i, text.title() if i % 3 else text, ["en", "de", None][i % 11 % 3], ["a", "b", "c", None][i % 4], "clash", i))
    # Two chunks that share a term in one document, rare terms, white space of other kinds, and repeated rows.
    rows += [(70, "solo solo! so lo", "en", "a", None, 1), (71, "solo-", "en", "b", None, 1), (72, "-solo\tx\x0by", "en", "b", None, 1)]
    rows += [(80, None, "fr", "a", None, 1), (81, "only one", "fr", "b", None, 1), rows[5], rows[5], (None, "ka " * 5000, "en", "c", None, 1)]
    return rows


def _expected(rows: list[tuple]) -> list[tuple]:
    documents, counts = defaultdict(Counter), defaultdict(lambda: defaultdict(Counter))
    for _, text, lang, source, *_ in rows:
        lowered = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered)
        documents[lang or ""].update(set(terms))
        counts[lang or ""][source or ""].update(terms)
    out = []
    for lang, sources in counts.items():
        kept = [term for term, n in documents[lang].items() if n >= 3]

        def shares(count, kept=kept):
            total = sum(count[t] for t in kept) + len(kept)
            return {t: 1 + PARTS * (count[t] + 1) // total for t in kept}

        p = {name: shares(count) for name, count in sources.items()}
        q = shares(sum(sources.values(), Counter()))
        far = lambda a, b: (a - b) ** 2 // b
        for name, count in sources.items():
            pairs = [(sum(far(p[name][t], p[other][t]) for t in kept), other) for other in sources if other != name]
            terms = [(far(p[name][t], q[t]), t) for t in kept if count[t] and p[name][t] > q[t]]
            for part, items, most in (("pair", pairs, None), ("term", terms, TOP_TERMS)):
                ranked = sorted(items, key=lambda x: (-x[0], x[1].encode()))[:most]
                out += [(lang, name, part, item, value, i) for i, (value, item) in enumerate(ranked, 1)]
    return sorted(out)


@pytest.mark.parametrize("partitions", [1, 7])
def test_equals_plain_python(spark, partitions):
    rows = _rows()
    got = compare_sources(spark.createDataFrame(rows, SCHEMA).repartition(partitions)).collect()
    assert sorted(tuple(r) for r in got) == _expected(rows)


def test_empty_table(spark):
    assert compare_sources(spark.createDataFrame([], SCHEMA)).collect() == []


def test_counting_takes_few_times_the_memory_of_the_texts():
    random_words = np.random.default_rng(1).integers(1_000_000, 1_300_000, (2000, 600))
    texts = [" ".join(map(str, words)) for words in random_words.tolist()]
    names = [["en"] * len(texts), [f"s{i % 4}" for i in range(len(texts))], texts]
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), *map(pa.array, names)], names=["row", "lang", "source", "text"])
    before, pool = pa.default_memory_pool(), pa.proxy_memory_pool(pa.default_memory_pool())
    pa.set_memory_pool(pool)
    tracemalloc.start()
    try:
        occurrences = sum(sum(part["n"].to_pylist()) for part in _count_chunks(iter([batch])))
        peak = pool.max_memory() + tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
        pa.set_memory_pool(before)
    assert occurrences == random_words.size
    assert peak < 17 * batch["text"].nbytes
