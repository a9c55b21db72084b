"""Periodic runs against a search of all stretches, on small made-up texts."""

from __future__ import annotations

import random
from hashlib import sha256

import numpy as np
import pytest

from fleetlake.llm.periodic_runs import find_runs, periodic_runs, summarize_runs


def brute_force(words: list) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of each run, by trying every period at every place."""
    runs: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(6, 4 * period):
                runs.setdefault((start, end), period)
            start = end - period + 1
    return sorted((start, end - start, period) for (start, end), period in runs.items())


def _texts() -> list[list[int]]:
    rng = random.Random(7)
    texts = [[], [0], [0] * 5, [0] * 6, [0] * 500, [0, 1] * 40 + [0], [*range(9)] * 7, [0, 0, 0, 1] * 6 + [0, 0, 0, 0, 0, 0]]
    for _ in range(400):
        letters = rng.choice([1, 2, 3, 50])
        text: list[int] = []
        while len(text) < rng.choice([8, 60, 200]):
            part = [rng.randrange(letters) for _ in range(rng.randint(1, 12))]
            text += (part * rng.choice([1, 1, 3, 4, 5, 9]))[: rng.randint(1, 80)]
        texts.append(text)
    # The Thue-Morse sequence repeats much of itself, but nothing three times in a row.
    texts.append([i.bit_count() % 2 for i in range(4096)])
    return texts


def test_runs_equal_brute_force():
    texts = _texts()
    sizes = np.array([len(t) for t in texts])
    found = find_runs(np.array([w for t in texts for w in t], np.int64), sizes)
    first = np.cumsum(sizes) - sizes
    for at, text in zip(first, texts, strict=True):
        inside = found[(found[:, 0] >= at) & (found[:, 0] < at + len(text))]
        assert [(s - at, e - s, p) for s, e, p in inside.tolist()] == brute_force(text), text


@pytest.mark.parametrize("partitions", [1, 4])
def test_texts_keep_the_first_period_of_each_run(spark, partitions):
    schema = "doc_id bigint, text string, runs string, id int"
    texts = {1: None, 2: " \n", 3: "a b a b a b a b a c", 4: "é\tx\x0b" * 9 + "end", 5: "one two three", 6: "A a A a A a A", 7: "no " * 30_000 + "yes"}
    rows = [(i, t, "clash", 0) for i, t in texts.items()] + [(3, texts[3], None, None), (None, "so " * 7, None, None)]
    found = periodic_runs(spark.createDataFrame(rows, schema).repartition(partitions))
    got = {r.doc_id: r for r in found.collect()}
    assert found.count() == len(rows)
    assert {i: r.collapsed for i, r in got.items()} == {
        1: "", 2: "", 3: "a b c", 4: "é x end", 5: "one two three", 6: "A a A a A a A", 7: "no yes", None: "so",
    }
    assert [tuple(r) for r in got[3].runs] == [(0, 9, 2)] and got[7].n_words == 30_001

    told = {r.doc_id: r for r in summarize_runs(found).collect()}
    assert tuple(told[4])[1:6] == (1, 0, 18, 2, 9000)
    assert told[4].runs_sha256 == sha256(b"0,18,2\n").hexdigest() and told[4].collapsed_sha256 == sha256("é x end".encode()).hexdigest()
    assert tuple(told[1])[1:] == (0, None, None, None, None, sha256(b"").hexdigest(), sha256(b"").hexdigest())
    assert periodic_runs(spark.createDataFrame([], schema)).collect() == []
