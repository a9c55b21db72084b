"""Stretches of text that repeat themselves word by word, found on a grammar of the text.

Word pairs that occur more than once are replaced by new symbols, the most frequent first, and
pairs of these symbols again, until no pair repeats (Re-Pair); what is left is joined in pairs
up to one symbol for each text.  A run then crosses the boundary inside of the smallest symbol
that spells it out.  So each symbol is searched once, for runs across its boundary alone, and
what it has is carried over to all places that it was put in.  Longer runs swallow the parts
of themselves that smaller symbols saw.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.batches import text_slices

#: A run has at least this many words, and its period at least this many times.
LEAST_WORDS = 6
LEAST_TIMES = 4

_TEXT_BYTES = 8_000_000
#: Primes and bases of the fingerprints by which stretches of words are compared.
_PRIMES = ((2_147_483_647, 1_000_003), (2_147_483_629, 754_974_721))


def _counted(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each i, ``sizes[i]`` rows: i itself, and a number from 0."""
    owner = np.repeat(np.arange(len(sizes)), sizes)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)


class _Stretches:
    """Compares any two stretches of a word sequence at once."""

    def __init__(self, words: np.ndarray):
        self._tables = []
        for prime, base in _PRIMES:
            powers, factor = np.ones(1, np.int64), base
            while len(powers) <= len(words):
                powers, factor = np.concatenate((powers, powers * factor % prime)), factor * factor % prime
            sums = np.cumsum((words + 1) * powers[: len(words)] % prime) % prime
            self._tables.append((prime, powers, np.concatenate(([0], sums))))

    def _equal(self, a: np.ndarray, b: np.ndarray, length: int) -> np.ndarray:
        """Whether the stretches that start at a and, further on, at b are equal."""
        same = np.ones(len(a), bool)
        for prime, powers, sums in self._tables:
            same &= (sums[a + length] - sums[a]) % prime * powers[b - a] % prime == (sums[b + length] - sums[b]) % prime
        return same

    def common(self, a: np.ndarray, b: np.ndarray, most: np.ndarray, backwards: bool = False) -> np.ndarray:
        """How many words, up to ``most``, agree from a and b on, or just before a and b."""
        length = np.zeros(len(a), np.int64)
        step = 1 << int(most.max(initial=0)).bit_length() >> 1
        while step:
            at = np.flatnonzero(length + step <= most)
            shift = -length[at] - step if backwards else length[at]
            length[at[self._equal(a[at] + shift, b[at] + shift, step)]] += step
            step >>= 1
        return length


class _Runs:
    """Runs (start, end, period) of a word sequence, gathered symbol by symbol."""

    def __init__(self, words: np.ndarray):
        self._words = words
        self._stretches: _Stretches | None = None
        self.found: list[np.ndarray] = []

    def _crossing(self, start: np.ndarray, middle: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Runs across the middles of stretches: which stretch, and a row for each run.

        At least half of such a run lies on one side, with its period there twice.
        """
        words, owners, rows = self._words, [], []
        for right in (True, False):
            room = np.minimum((end - start) // LEAST_TIMES, (end - middle if right else middle - start) // 2)
            owner, period = _counted(room)
            period += 1
            at = middle[owner] if right else middle[owner] - 2 * period
            # Most periods fail on one of these two words.
            probe = at + period - 1
            likely = np.flatnonzero(words[probe] == words[probe + period])
            likely = likely[words[at[likely]] == words[at[likely] + period[likely]]]
            if not len(likely):
                continue
            self._stretches = self._stretches or _Stretches(words)
            owner, period = owner[likely], period[likely]
            s, m, e = start[owner], middle[owner], end[owner]
            a, b = (m, m + period) if right else (m - period, m)
            first = a - self._stretches.common(a, b, a - s, backwards=True)
            last = b + self._stretches.common(a, b, e - b)
            good = (last - first >= np.maximum(LEAST_WORDS, LEAST_TIMES * period)) & (first < m) & (m < last)
            owners.append(owner[good])
            rows.append(np.stack((first, last, period), axis=1)[good])
        return (np.concatenate(owners), np.concatenate(rows)) if owners else (np.empty(0, np.int64), np.empty((0, 3), np.int64))

    def add(self, kind: np.ndarray, start: np.ndarray, middle: np.ndarray, end: np.ndarray) -> None:
        """Search symbols, given all places they were put in; those of the same kind are equal."""
        large = end - start >= LEAST_WORDS
        kind, start, middle, end = kind[large], start[large], middle[large], end[large]
        _, first, kind, places = np.unique(kind, return_index=True, return_inverse=True, return_counts=True)
        owner, rows = self._crossing(start[first], middle[first], end[first])
        if len(owner):
            by_kind = np.argsort(kind, kind="stable")
            run, number = _counted(places[owner])
            place = by_kind[(np.cumsum(places) - places)[owner[run]] + number]
            shift = start[place] - start[first[owner[run]]]
            self.found.append(rows[run] + np.stack((shift, shift, np.zeros_like(shift)), axis=1))

    def merged(self) -> np.ndarray:
        """The runs that aren't part of a longer one, each with its smallest period, in order."""
        if not self.found:
            return np.empty((0, 3), np.int64)
        start, end, period = np.concatenate(self.found).T
        order = np.lexsort((-end, start, period))
        start, end, period = start[order], end[order], period[order]
        # Longer periods have larger numbers, so that a maximum never reaches into the next period.
        reach = np.maximum.accumulate(period * (len(self._words) + 1) + end)
        whole = np.concatenate(([True], reach[1:] > reach[:-1]))
        start, end, period = start[whole], end[whole], period[whole]
        order = np.lexsort((period, end, start))
        start, end, period = start[order], end[order], period[order]
        smallest = np.concatenate(([True], (start[1:] != start[:-1]) | (end[1:] != end[:-1])))
        rows = np.stack((start, end, period), axis=1)[smallest]
        return rows[np.lexsort((rows[:, 2], rows[:, 0]))]


def _repeated_pairs(symbol: np.ndarray, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Those of the pairs (places of their left symbols) that occur more than once, their kinds and how often."""
    code = symbol[pairs] * (int(symbol.max(initial=0)) + 1) + symbol[pairs + 1]
    _, kind, times = np.unique(code, return_inverse=True, return_counts=True)
    again = times[kind] > 1
    return pairs[again], kind[again], times[kind[again]]


def _without_overlap(pairs: np.ndarray, kind: np.ndarray, times: np.ndarray, size: int) -> np.ndarray:
    """Numbers of pairs that are more frequent than those they overlap with; of ``aaaa``, every other one."""
    rank = np.zeros(size + 2, np.int64)
    rank[pairs + 1] = times * (int(kind.max(initial=0)) + 1) + kind + 1
    own = rank[pairs + 1]
    starts = own != rank[pairs]
    in_row = np.arange(len(pairs))
    in_row -= np.maximum.accumulate(np.where(starts, in_row, 0))
    return np.flatnonzero((own >= rank[pairs]) & (own >= rank[pairs + 2]) & (in_row % 2 == 0))


def find_runs(words: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Runs in several texts at once: ``words`` are their word numbers, ``sizes`` how many each has.

    Gives rows of start, end and period, in order; places count from the first text's start.
    """
    runs = _Runs(words)
    text = np.repeat(np.arange(len(sizes)), sizes)
    symbol, start, end = words, np.arange(len(words)), np.arange(1, len(words) + 1)
    new = np.ones(len(words), bool)
    again = np.zeros(len(words), bool)
    names = int(words.max(initial=0)) + 1

    def join(pairs: np.ndarray, kind: np.ndarray) -> None:
        nonlocal text, symbol, start, end, new, again
        runs.add(kind, start[pairs], end[pairs], end[pairs + 1])
        symbol, end = symbol.copy(), end.copy()
        symbol[pairs], end[pairs] = kind, end[pairs + 1]
        new[:] = False
        new[pairs] = True
        stays = np.ones(len(symbol), bool)
        stays[pairs + 1] = False
        text, symbol, start, end, new, again = (column[stays] for column in (text, symbol, start, end, new, again))

    while len(symbol) > 1:
        # Only pairs with a new symbol, and those that lost to a neighbour, can repeat.
        pairs = np.flatnonzero((text[1:] == text[:-1]) & (new[1:] | new[:-1] | again[:-1]))
        pairs, kind, times = _repeated_pairs(symbol, pairs)
        if not len(pairs):
            break
        chosen = _without_overlap(pairs, kind, times, len(symbol))
        again[:] = False
        again[pairs] = True
        again[pairs[chosen]] = False
        join(pairs[chosen], names + kind[chosen])
        names += int(kind.max()) + 1

    while len(symbol) > 1:
        first = np.concatenate(([True], text[1:] != text[:-1]))
        place = np.arange(len(symbol))
        place -= np.maximum.accumulate(np.where(first, place, 0))
        pairs = np.flatnonzero((place[:-1] % 2 == 0) & ~first[1:])
        if not len(pairs):
            break
        join(pairs, names + np.arange(len(pairs)))
        names += len(pairs)
    return runs.merged()


def _numbered(texts: Sequence[list[bytes]]) -> np.ndarray:
    """A number for each word of all texts; equal words have the same."""
    number = {word: i for i, word in enumerate(set().union(*texts))}
    return np.fromiter(map(number.__getitem__, chain.from_iterable(texts)), np.int64, sum(map(len, texts)))


_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, _TEXT_BYTES):
        texts = [(text or b"").split() for text in batch["text"].cast(pa.binary()).to_pylist()]
        sizes = np.array([len(words) for words in texts], np.int64)
        first = np.cumsum(sizes) - sizes
        start, end, period = find_runs(_numbered(texts), sizes).T

        # A run's first period stays, the rest of it goes.
        change = np.bincount(start + period, minlength=sizes.sum() + 1) - np.bincount(end, minlength=sizes.sum() + 1)
        stays = np.cumsum(change) == 0
        bounds = np.searchsorted(start, np.append(first, sizes.sum()))
        collapsed = []
        for words, at, runs in zip(texts, first.tolist(), np.diff(bounds).tolist(), strict=True):
            collapsed.append(b" ".join(compress(words, stays[at : at + len(words)].tolist()) if runs else words))
        owner = np.repeat(first, np.diff(bounds))
        listed = pa.StructArray.from_arrays([pa.array(start - owner), pa.array(end - start), pa.array(period)], fields=list(_RUN))
        yield pa.RecordBatch.from_arrays(
            [batch["id"], pa.array(sizes), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), listed), pa.array(collapsed, pa.binary()).cast(pa.string())],
            names=["id", "n_words", "runs", "collapsed"],
        )


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find where texts repeat themselves over and over, and what they say without that.

    A run is a stretch of at least ``LEAST_WORDS`` words that has a period of q words (words q apart
    are identical) at least ``LEAST_TIMES`` times over, and that no neighbouring word extends.  Words
    are separated by blanks, tabs and line ends, and compared exactly.

    Returns for each row ``id_col``, ``n_words``, ``runs`` (word number of the start, ``length`` and
    smallest ``period``; by start, then period) and ``collapsed``, the words joined by blanks, where
    each run keeps only its first period.  A missing or empty text has no words and no runs; rows
    without an id and repeated rows are treated like any other.  An empty table gives an empty
    result.  Other columns are ignored.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    columns = f"id {kind}, n_words bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string"
    return rows.mapInArrow(_scan, columns).withColumnRenamed("id", id_col)


def summarize_runs(found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The number of runs, the longest one (of equal ones the first, then that of the smallest period), and digests."""
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("less"), r["start"].alias("start"), r["period"].alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    length = -F.col("longest.less")
    return found.withColumn("longest", longest).select(
        id_col,
        F.size("runs").cast("bigint").alias("n_runs"),
        F.col("longest.start").alias("start"),
        length.alias("length"),
        F.col("longest.period").alias("period"),
        F.floor(1000 * length / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
