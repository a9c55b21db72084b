"""Token ids of whole texts, by the tokenizers library."""

from __future__ import annotations

import functools
import itertools
import os
import re
from collections.abc import Iterator, Sequence

import numpy as np

# Spark already runs a task on each core.
os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

from tokenizers import Tokenizer

#: Different words whose ids a process remembers; beyond that it starts afresh.
REMEMBERED = 1_000_000
_TEXTS_AT_ONCE = 64

#: White space that has to be seen as a whole: a blank amid or at the end of other white space.
_JOINED_SPACE = re.compile(r"\s (?:\s|$)")
#: Signs that never share a token with a letter or digit before them.
_SIGNS = "!\"#$%&()*+,-./:;<=>?@[]^_`{|}~"


def default_vocabulary() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class WordwiseEncoder:
    """Encodes texts with a byte-level tokenizer, each different word only once.

    Such a tokenizer never joins a letter and a following blank into one token.  A text can
    therefore be cut before its blanks, and the parts' ids put together.  The result equals
    that of the whole text; texts with unusual white space are encoded as a whole.
    """

    def __init__(self, vocabulary: str):
        self._tokenizer = Tokenizer.from_file(vocabulary)
        # Special tokens may hold blanks and signs, so texts with one are never cut.
        special = [re.escape(token.content) for token in self._tokenizer.get_added_tokens_decoder().values()]
        self._uncut = re.compile("|".join([_JOINED_SPACE.pattern, "\0", *special]))
        self.size = self._tokenizer.get_vocab_size()
        # The byte-level alphabet writes a blank as this letter.
        self._opens_word = np.array([(self._tokenizer.id_to_token(i) or "").startswith("\u0120") for i in range(self.size)])
        self._ids: dict[str, bytes] = {}

    def _whole(self, text: str) -> np.ndarray:
        return np.array(self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _learn(self, parts: set[str]) -> None:
        """Remember the ids of parts that start with their only blank; signs at the end are looked up apart."""
        cut = {}
        for part in parts:
            word = part.rstrip(_SIGNS)
            if len(word) < len(part) and word[-1].isalnum():
                cut[part] = word, part[len(word) :]
        words = parts.difference(cut).union(word for word, _ in cut.values()).difference(self._ids)
        self._learn_words(list(words))
        for signs in {signs for _, signs in cut.values()}.difference(self._ids):
            self._ids[signs] = self._whole(signs).tobytes()
        self._ids.update((part, self._ids[word] + self._ids[signs]) for part, (word, signs) in cut.items())

    def _learn_words(self, words: list[str]) -> None:
        """Encode words in one call for all."""
        ids = self._whole("".join(words))
        starts = np.flatnonzero(self._opens_word[ids])
        if len(starts) != len(words):
            self._ids.update((word, self._whole(word).tobytes()) for word in words)
            return
        data, bounds = ids.tobytes(), (np.append(starts, len(ids)) * 4).tolist()
        self._ids.update(zip(words, [data[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)], strict=True))

    def encode(self, texts: Sequence[str | None]) -> Iterator[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers; none for a missing text."""
        for first in range(0, len(texts), _TEXTS_AT_ONCE):
            split = [self._parts(text) for text in texts[first : first + _TEXTS_AT_ONCE]]
            if len(self._ids) > REMEMBERED:
                self._ids.clear()
            new = set(itertools.chain.from_iterable(parts for _, parts in split)).difference(self._ids)
            if new:
                self._learn(new)
            for head, parts in split:
                yield (self._whole(head).tobytes() if head else b"") + b"".join(map(self._ids.__getitem__, parts))

    @functools.cached_property
    def _bytes(self) -> list[bytes]:
        """What each id stands for.  The byte-level alphabet writes printable Latin-1 characters as they are, the other bytes as letters from U+0100 on."""
        plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        others = [byte for byte in range(256) if byte not in plain]
        alphabet = {chr(byte): byte for byte in plain} | {chr(256 + i): byte for i, byte in enumerate(others)}
        return [bytes(alphabet[c] for c in self._tokenizer.id_to_token(i)) for i in range(self.size)]

    def decode(self, ids: np.ndarray) -> str:
        """The text that was encoded to these ids."""
        return b"".join(map(self._bytes.__getitem__, ids.tolist())).decode()

    def _parts(self, text: str | None) -> tuple[str, list[str]]:
        """What stands before the first blank, or the whole text if it can't be cut, and the parts."""
        if not text or self._uncut.search(text):
            return text or "", []
        head, *parts = text.replace(" ", "\0 ").split("\0")
        return head, parts


@functools.lru_cache(maxsize=1)
def shared_encoder(vocabulary: str) -> WordwiseEncoder:
    """The encoder of this process, with all words that its earlier tasks met."""
    return WordwiseEncoder(vocabulary)
