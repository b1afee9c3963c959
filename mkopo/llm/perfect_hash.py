"""A minimal perfect hash over 64-bit keys, and arrays that it indexes."""

from __future__ import annotations

import numpy as np

from mkopo.llm.texts import mix

#: Positions per key that are left at each level.
SPREAD = 2


class PerfectHash:
    """Numbers n distinct keys from 0 to n - 1.

    At each level the keys that have a position to themselves take it; the others go on to the
    next level. A key's number is the count of taken positions before its own, so that the keys
    themselves aren't needed to find it.
    """

    def __init__(self, keys: np.ndarray):
        self.levels: list[tuple[int, np.ndarray, np.ndarray]] = []
        taken = 0
        while len(keys):
            size = max(64, -(-SPREAD * len(keys) // 64) * 64)
            at = self._position(keys, len(self.levels), size)
            alone = np.bincount(at, minlength=size) == 1
            words = np.packbits(alone, bitorder="little").view("<u8")
            before = taken + np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])
            self.levels.append((size, words, before[:-1]))
            taken = int(before[-1])
            keys = keys[~alone[at]]

    @staticmethod
    def _position(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2**64)) % np.uint64(size)).astype(np.int64)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """Number of each key. A key that wasn't indexed gets -1 or any number."""
        out = np.full(len(keys), -1, dtype=np.int64)
        left = np.arange(len(keys))
        for level, (size, words, before) in enumerate(self.levels):
            at = self._position(keys[left], level, size)
            word, bit = words[at >> 6], (at & 63).astype(np.uint64)
            here = (word >> bit & np.uint64(1)).astype(bool)
            rank = before[at >> 6] + np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            out[left[here]] = rank[here]
            left = left[~here]
        return out


class KeyedArrays:
    """Values of known keys. A fingerprint of 32 bits beside them tells keys that aren't there, but for one in four billion."""

    def __init__(self, keys: np.ndarray, **values: np.ndarray):
        self.number = PerfectHash(keys)
        order = np.empty(len(keys), dtype=np.int64)
        order[self.number(keys)] = np.arange(len(keys))
        self.fingerprint = self._fingerprint(keys[order])
        self.values = {k: v[order] for k, v in values.items()}

    @staticmethod
    def _fingerprint(keys: np.ndarray) -> np.ndarray:
        return (keys >> np.uint64(32)).astype(np.uint32)

    def probe(self, keys: np.ndarray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        """Which keys are there, and the values of those."""
        at = self.number(keys)
        there = at >= 0
        there[there] = self.fingerprint[at[there]] == self._fingerprint(keys[there])
        return there, {k: v[at[there]] for k, v in self.values.items()}
