"""Token ids of whole texts, encoding each distinct word once per process.

A byte-pair tokenizer that first splits text into words gives a word the same
ids wherever it stands.  Texts are cut only where that holds: at single spaces
between two characters that aren't white space.  The ids come from the
tokenizers library; this module only remembers them.
"""

from __future__ import annotations

import os
import re
from itertools import islice

import numpy as np
from tokenizers import Tokenizer

# Words remembered per process, at most twice as many for a while.  Frequent
# words come early, so the first ones stay when the rest is dropped.
MAX_WORDS = 500_000
SINGLE_SPACE = re.compile(r"(?<=\S) (?=\S)")


class WordEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids."""

    def __init__(self, path: str):
        # Spark runs a process per core already.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        # A special token's string inside a text is ordinary text.
        self.tokenizer.encode_special_tokens = True
        self.first: dict[str, bytes | None] = {}
        self.later: dict[str, bytes | None] = {}

    def _learn(self, words: set[str], known: dict[str, bytes | None], prefix: str) -> None:
        if len(known) > 2 * MAX_WORDS:
            kept = dict(islice(known.items(), MAX_WORDS))
            known.clear()
            known.update(kept)
            return
        even = [w for w in words if w and not w[-1].isspace() and not (prefix and w[0].isspace())]
        known.update(dict.fromkeys(words.difference(even)))
        found = self.tokenizer.encode_batch_fast([prefix + w for w in even], add_special_tokens=False)
        known.update({w: np.array(e.ids, dtype="<u4").tobytes() for w, e in zip(even, found)})

    def _encode_one(self, text: str) -> bytes:
        """A text with white space next to a space: each even part on its own."""
        parts = SINGLE_SPACE.split(text)
        found = self.tokenizer.encode_batch_fast(parts[:1] + [" " + p for p in parts[1:]], add_special_tokens=False)
        return b"".join([np.array(e.ids, dtype="<u4").tobytes() for e in found])

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text, without special tokens; none for null."""
        first, later = self.first, self.later
        parts = [(text or "").split(" ") for text in texts]
        heads = [p.pop(0) for p in parts]
        # Dropping old words can make known ones unknown, so look again then.
        while new := {w for p in parts for w in p if w not in later}:
            self._learn(new, later, " ")
        while new := {w for w in heads if w not in first}:
            self._learn(new, first, "")
        out = []
        for text, head, rest in zip(texts, heads, parts):
            ids = [first[head], *[later[w] for w in rest]]
            # An uneven part has no ids of its own: it holds white space at an end.
            out.append(self._encode_one(text or "") if None in ids else b"".join(ids))
        return out


_encoders: dict[str, WordEncoder] = {}


def encoder(path: str) -> WordEncoder:
    """This process's encoder for a tokenizer file."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A tokenizer's path in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
