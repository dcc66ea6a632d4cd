"""Positions of all words of many texts, found together in blocks of bytes.

A block is one byte string in which the words of a phrase are one space apart,
so any run of words is a slice of it.  Short texts share a block; a long text is
dealt over several, each followed by the words that its last phrases reach into.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

BLOCK_BYTES = 1 << 20
SPACE, BREAK = 0x20, 0x0A
_GAP = re.compile(b"[ \n]")


def byte_table(breaks: bytes, spaces: bytes) -> bytes:
    """A ``bytes.translate`` table that lower-cases A-Z and maps separators.

    No phrase reaches over a byte of ``breaks``; ``spaces`` only part words.
    """
    table = bytearray(range(256))
    table[0x41:0x5B] = bytes(range(0x61, 0x7B))
    for byte in spaces:
        table[byte] = SPACE
    for byte in breaks:
        table[byte] = BREAK
    return bytes(table)


class Block(NamedTuple):
    data: bytes
    starts: np.ndarray  # of each word in data
    ends: np.ndarray
    rows: np.ndarray  # the text that each word belongs to
    own: int  # words that count here; those after them only complete phrases

    def phrases(self, width: int) -> np.ndarray:
        """Indices of the words with which a phrase of ``width`` words starts."""
        count = max(0, len(self.starts) - width + 1)
        if width == 1 or not count:
            return np.arange(min(count, self.own))
        raw = np.frombuffer(self.data, dtype=np.uint8)
        joined = (self.starts[1:] - self.ends[:-1] == 1) & (raw[self.ends[:-1]] == SPACE)
        whole = joined[:count].copy()
        for k in range(1, width - 1):
            whole &= joined[k : k + count]
        return np.flatnonzero(whole[: self.own])


def _tidy(text: bytes, table: bytes) -> bytes:
    """Separators mapped, and no space after another."""
    raw = np.frombuffer(text.translate(table), dtype=np.uint8)
    blank = raw == SPACE
    double = blank[1:] & blank[:-1]
    return raw[np.append(True, ~double)].tobytes() if double.any() else raw.tobytes()


def _block(data: bytes, own: int, first: int, lengths: list[int]) -> Block:
    raw = np.frombuffer(data, dtype=np.uint8)
    edges = np.flatnonzero(np.diff((raw == SPACE) | (raw == BREAK), prepend=True, append=True))
    starts, ends = edges[0::2], edges[1::2]
    rows = first + np.searchsorted(np.cumsum(np.array(lengths) + 1), starts, side="right")
    return Block(data, starts, ends, rows, int(np.searchsorted(starts, own)))


def _parts(text: bytes, ahead: int) -> Iterator[tuple[bytes, int]]:
    """A long text in parts with ``ahead`` more words each, and their own length.

    Parts end between words, so a single longer word stays whole.
    """

    def gap(start: int) -> int:
        found = _GAP.search(text, start)
        return found.start() if found else len(text)

    at = 0
    while at < len(text):
        end = stop = gap(at + BLOCK_BYTES)
        for _ in range(ahead):
            stop = gap(stop + 1)
        yield text[at:stop], end - at
        at = end


def word_blocks(texts: list[bytes | None], table: bytes, ahead: int) -> Iterator[Block]:
    """Blocks that hold every word of ``texts`` once as their own.

    ``ahead`` is how many words a phrase has after its first.
    """
    first, held, size = 0, [], 0
    for row, text in enumerate(texts):
        tidy = _tidy(text, table) if text else b""
        if size and size + len(tidy) > BLOCK_BYTES:
            yield _block(b"\n".join(held), size, first, [len(x) for x in held])
            first, held, size = row, [], 0
        if len(tidy) > BLOCK_BYTES:
            for part, own in _parts(tidy, ahead):
                yield _block(part, own, row, [len(part)])
            first, held, size = row + 1, [], 0
            continue
        held.append(tidy)
        size += len(tidy) + 1
    if held:
        yield _block(b"\n".join(held), size, first, [len(x) for x in held])
