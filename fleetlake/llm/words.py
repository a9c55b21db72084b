"""Hashes of words and word shingles, for whole batches of texts at a time.

A word is a run of characters other than blank, tab, line feed, vertical tab,
form feed and carriage return; A-Z count as a-z.  Equal word sequences give
equal hashes on every machine, so the hashes can be joined on.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
#: Also turns ASCII digits and signs into blanks, so that only runs of letters are words.
_LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in _LOWER)
_IS_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
_RADIX = np.uint64(0x9E3779B97F4A7C15)
_CHUNK_BYTES = 4_000_000


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over their range (the splitmix64 finalizer)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(count: int) -> np.ndarray:
    factors = np.full(count, _RADIX)
    factors[0] = 1
    return np.multiply.accumulate(factors)


def _chunks(texts: Sequence[str | None], table: bytes) -> Iterator[list[bytes]]:
    chunk, held = [], 0
    for text in texts:
        chunk.append((text or "").encode("utf-8", "surrogatepass").translate(table))
        held += len(chunk[-1])
        if held >= _CHUNK_BYTES:
            yield chunk
            chunk, held = [], 0
    if chunk:
        yield chunk


def word_hashes(texts: Sequence[str | None], letters_only: bool = False, stem_bytes: int | None = None) -> Iterator[np.ndarray]:
    """For each text, the 64-bit hashes of its words in order, or of its runs of letters.

    With ``stem_bytes``, words that begin with the same so many UTF-8 bytes count as equal.
    """
    for chunk in _chunks(texts, _LETTERS if letters_only else _LOWER):
        # A blank after each text keeps words of neighbours apart.
        data = np.frombuffer(b" ".join(chunk) + b" ", dtype=np.uint8)
        in_word = ~_IS_SPACE[data]
        edges = np.flatnonzero(np.diff(np.concatenate(([False], in_word, [False]))))
        starts, ends = edges[0::2], edges[1::2]
        if len(starts):
            chars = data[in_word].astype(np.uint64) + np.uint64(1)
            lengths = ends - starts
            firsts = np.cumsum(lengths) - lengths
            places = np.arange(len(chars)) - np.repeat(firsts, lengths)
            weighted = chars * _powers(int(lengths.max()))[places]
            if stem_bytes:
                weighted[places >= stem_bytes] = 0
            hashes = mix(np.add.reduceat(weighted, firsts))
        else:
            hashes = np.empty(0, np.uint64)
        bounds = np.searchsorted(starts, np.cumsum([0] + [len(text) + 1 for text in chunk]))
        for first, last in zip(bounds[:-1], bounds[1:], strict=True):
            yield hashes[first:last]


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of the runs of ``size`` words; fewer words count as one run, none as no run."""
    if not len(words):
        return words
    width = min(size, len(words))
    runs = np.zeros(len(words) - width + 1, np.uint64)
    for place in range(width):
        runs = runs * _RADIX + words[place : len(words) - width + 1 + place]
    return mix(runs + np.uint64(width))


def shingle_sets(texts: Sequence[str | None], size: int) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its shingles."""
    for words in word_hashes(texts):
        yield np.unique(shingle_hashes(words, size))
