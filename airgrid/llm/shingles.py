"""Hashed word shingles of whole texts, computed for many documents at a time.

Words are the runs between ASCII white space, with A-Z lower-cased.  A word's
64-bit hash is a polynomial over its bytes, read off one running sum for a
whole block of texts, so no Python code runs per word.  A shingle mixes the
hashes of its words in order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

WIDTH = 5
# Texts are hashed together in blocks of about this many bytes; a longer text
# is hashed in pieces of this size, cut between words.
BLOCK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 5
_MASK = (1 << 64) - 1


def _mix(x: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit values that spreads every input bit."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_BYTE = _mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xA24BAED4963EE407))
_PLACE = _mix(np.arange(1, 65, dtype=np.uint64) * np.uint64(0x9FB21C651E98DF25)) | np.uint64(1)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE[_SPACE] = 0
_tables: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    size = max(BLOCK_BYTES * 2, 1 << (n - 1).bit_length())
    if size not in _tables:
        _tables.clear()
        _tables[size] = _powers(_BASE, size), _powers(pow(_BASE, -1, 1 << 64), size)
    return _tables[size]


def word_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start offset and hash of every word in a block of lower-cased bytes."""
    raw = np.frombuffer(data, dtype=np.uint8)
    if not len(raw):
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
    edges = np.flatnonzero(np.diff(_SPACE[raw], prepend=True, append=True))
    starts, ends = edges[0::2], edges[1::2]
    up, down = _power_tables(len(raw))
    running = np.cumsum(_BYTE[raw] * up[: len(raw)], dtype=np.uint64)
    before = np.where(starts > 0, running[starts - 1], np.uint64(0))
    return starts, _mix((running[ends - 1] - before) * down[starts])


def _pieces(data: bytes) -> Iterator[bytes]:
    """A long text in pieces cut at white space; a longer word stays whole."""
    at = 0
    while at < len(data):
        end = min(len(data), at + BLOCK_BYTES)
        while end < len(data) and not _SPACE[data[end]]:
            end += 1
        yield data[at:end]
        at = end


def _blocks(texts: list[str | None]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of texts as (first, last + 1, words before each text, word hashes)."""
    first, held, size = 0, [], 0
    encoded = ((text or "").encode("utf-8", "surrogatepass").lower() for text in texts)

    def flush(last: int):
        lengths = np.fromiter((len(x) + 1 for x in held), dtype=np.int64, count=len(held))
        offsets = np.concatenate([[0], np.cumsum(lengths)])
        starts, hashes = word_hashes(b"\n".join(held))
        return first, last, np.searchsorted(starts, offsets), hashes

    for i, data in enumerate(encoded):
        if len(data) > BLOCK_BYTES:
            if held:
                yield flush(i)
            hashes = np.concatenate([word_hashes(piece)[1] for piece in _pieces(data)])
            yield i, i + 1, np.array([0, len(hashes)]), hashes
            first, held, size = i + 1, [], 0
            continue
        held.append(data)
        size += len(data)
        if size >= BLOCK_BYTES:
            yield flush(i + 1)
            first, held, size = i + 1, [], 0
    if held:
        yield flush(len(texts))


def shingle_sets(texts: list[str | None], width: int = WIDTH) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, as unsigned 64-bit.

    A text with fewer words than ``width`` has one shingle, its whole word
    sequence.  A null text or one without words has none.
    """
    for first, last, bounds, hashes in _blocks(texts):
        count = max(0, len(hashes) - width + 1)
        mixed = np.zeros(count, dtype=np.uint64)
        for k in range(width):
            mixed += hashes[k : k + count] * _PLACE[k]
        mixed = _mix(mixed)
        for i in range(last - first):
            a, b = bounds[i], bounds[i + 1]
            if b - a >= width:
                found = np.sort(mixed[a : b - width + 1])
                keep = np.empty(len(found), dtype=bool)
                keep[0] = True
                np.not_equal(found[1:], found[:-1], out=keep[1:])
                yield found[keep]
            elif b > a:
                short = (hashes[a:b] * _PLACE[: b - a]).sum(dtype=np.uint64, keepdims=True)
                yield _mix(short + _PLACE[width + b - a : width + b - a + 1])
            else:
                yield np.zeros(0, dtype=np.uint64)
