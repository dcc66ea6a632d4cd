"""How many words two places of a sequence have in common from there on.

Only suffixes at sampled positions are sorted: those whose position modulo 31 is
in a difference cover.  From any two positions, the same small number of words
leads to a sampled position on both sides.  So a query compares those few words,
looks up the common prefix of two sampled suffixes as a range minimum, and
compares the few words after it.
"""

from __future__ import annotations

import numpy as np

# Every difference modulo 31 occurs between two of these residues.
MODULUS = 31
COVER = np.array([0, 1, 3, 8, 12, 18])
# Queries answered together; each needs a row of MODULUS words.
QUERY_ROWS = 1 << 16


def _shifts() -> np.ndarray:
    """For two residues, the least shift that brings both into the cover."""
    inside = np.isin(np.arange(2 * MODULUS) % MODULUS, COVER)
    windows = np.array([inside[r : r + MODULUS] for r in range(MODULUS)])
    return np.argmax(windows[:, None, :] & windows[None, :, :], axis=2)


_SHIFT = _shifts()
_SLOT = np.full(MODULUS, -1)
_SLOT[COVER] = np.arange(len(COVER))


def _names(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Numbers from 1 that order pairs of small numbers."""
    pairs = first.astype(np.int64) * (int(second.max()) + 1) + second
    return np.unique(pairs, return_inverse=True)[1].astype(np.int64) + 1


class SharedPrefix:
    """Answers for one sequence of ids, which mustn't be negative."""

    def __init__(self, ids: np.ndarray):
        # Words that occur nowhere else end every suffix differently.
        tail = int(ids.max(initial=0)) + 1 + np.arange(3 * MODULUS)
        self.ids = np.concatenate([ids, tail]).astype(np.int64)
        groups = (len(self.ids) - MODULUS) // MODULUS
        at = (np.arange(groups)[:, None] * MODULUS + COVER).ravel()
        rank = self.ids[at]
        for k in range(1, MODULUS):
            rank = _names(rank, self.ids[at + k])
        self._sort(rank)

    def _sort(self, rank: np.ndarray) -> None:
        """Sort the sampled suffixes by doubling, and index their common prefixes."""
        count, span = len(rank), 1
        levels = [np.append(rank, 0)]
        while int(rank.max()) < count:
            following = np.zeros(count, dtype=np.int64)
            reach = span * len(COVER)
            following[: max(0, count - reach)] = rank[reach:]
            rank = _names(rank, following)
            levels.append(np.append(rank, 0))
            span *= 2
        order = np.argsort(rank)
        self.rank = np.empty(count, dtype=np.int64)
        self.rank[order] = np.arange(count)
        a, b = order[:-1].copy(), order[1:].copy()
        common = np.zeros(len(a), dtype=np.int32)
        for k in range(len(levels) - 1, -1, -1):
            same = levels[k][np.minimum(a, count)] == levels[k][np.minimum(b, count)]
            common[same] += 1 << k
            a[same] += len(COVER) << k
            b[same] += len(COVER) << k
        table = [common]
        while 2 << (len(table) - 1) <= len(common):
            half, last = 1 << (len(table) - 1), table[-1]
            wider = last.copy()
            wider[:-half] = np.minimum(last[:-half], last[half:])
            table.append(wider)
        self.minima = np.array(table)

    def _agree(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """How many of the next MODULUS words agree before the first that differs."""
        window = np.arange(MODULUS)
        differ = self.ids[i[:, None] + window] != self.ids[j[:, None] + window]
        return np.where(differ.any(axis=1), differ.argmax(axis=1), MODULUS)

    def _blocks(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Whole blocks of MODULUS words that two sampled suffixes share."""
        a, b = (self.rank[x // MODULUS * len(COVER) + _SLOT[x % MODULUS]] for x in (i, j))
        low, high = np.minimum(a, b), np.maximum(a, b)
        level = np.frexp((high - low).astype(np.float64))[1] - 1
        return np.minimum(self.minima[level, low], self.minima[level, high - (1 << level)])

    def lengths(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """The number of equal words from ``i`` and from ``j`` on, where ``i != j``."""
        out = np.empty(len(i), dtype=np.int64)
        for at in range(0, len(i), QUERY_ROWS):
            a, b = i[at : at + QUERY_ROWS], j[at : at + QUERY_ROWS]
            shift = _SHIFT[a % MODULUS, b % MODULUS]
            found = self._agree(a, b)
            far = np.flatnonzero(found >= shift)
            a, b, shift = a[far], b[far], shift[far]
            reach = shift + MODULUS * self._blocks(a + shift, b + shift).astype(np.int64)
            found[far] = reach + self._agree(a + reach, b + reach)
            out[at : at + QUERY_ROWS] = found
        return out
