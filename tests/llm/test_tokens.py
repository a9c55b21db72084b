"""Token ids of made-up texts against the tokenizers library's own call."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from fleetlake.llm.tokens import WordwiseEncoder, default_vocabulary


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no vocabulary files")
def test_ids_equal_those_of_whole_texts():
    rng = random.Random(2)
    parts = ["a", "Word", "naïve", "日本", "don't", "we'll", "'s", "12", "½", "x2", ",", ".%%%", "...", "#", "'", "\"", "(", ")", "_", "-", "é,", "́",
             " ", " ", " ", " ", "  ", "\n", "\t", " ", "\0", "<|endoftext|>", "<|end", "🎈"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 30))) for _ in range(20_000)]
    texts += ["one <|endoftext|> two", "<|endoftext|>", " lead", "trail ", None]
    plain = Tokenizer.from_file(default_vocabulary())
    for text, ids in zip(texts, WordwiseEncoder(default_vocabulary()).encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == plain.encode(text or "", add_special_tokens=False).ids, repr(text)
