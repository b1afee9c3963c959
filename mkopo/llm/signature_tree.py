"""An exact similarity join of token sets in memory: trees of signatures leave few pairs, which matrix products verify."""

from __future__ import annotations

import numpy as np

#: Sets in a leaf, children of a node, and 64-bit words of a bitmap.
LEAF = 32
FAN = 4
WORDS = 64
#: Cells of a matrix of sets and tokens, about.
CELLS = 1 << 21


class SignatureTree:
    """Sets ordered by kind and size; a node has the OR of its sets' bitmaps, their range of sizes and the most tokens that share a bit with others.

    Two sets can't have more tokens in common than bits, plus the tokens that share a bit.
    `copies` has how many documents have each set. Sets are compared if `meets` is true for their kinds.
    """

    def __init__(self, sets: list[np.ndarray], copies: np.ndarray, kind: np.ndarray, meets: np.ndarray):
        sizes = np.array([len(s) for s in sets])
        # near copies of one size stand together
        self.order = np.lexsort((np.array([s.min() for s in sets]), sizes, kind))
        self.sizes, self.copies, self.kind, self.meets = sizes[self.order], copies[self.order], kind[self.order], meets
        tokens = np.concatenate([sets[i] for i in self.order])
        owner = np.repeat(np.arange(len(sets)), self.sizes)
        bit = tokens % np.uint64(64 * WORDS)
        bitmaps = np.zeros((len(sets), WORDS), dtype=np.uint64)
        np.bitwise_or.at(bitmaps, (owner, (bit >> np.uint64(6)).astype(np.int64)), np.uint64(1) << (bit & np.uint64(63)))
        shared = self.sizes - np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)
        names, self.tokens = np.unique(tokens, return_inverse=True)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.column = np.zeros(len(names), dtype=np.int64)
        self.group = np.arange(len(sets))
        self.levels = [self._above((bitmaps, self.sizes, self.sizes, shared), LEAF)]
        while len(self.levels[-1][1]) > 1:
            self.levels.append(self._above(self.levels[-1], FAN))

    @staticmethod
    def _above(level: tuple[np.ndarray, ...], fan: int) -> tuple[np.ndarray, ...]:
        first = np.arange(0, len(level[1]), fan)
        return tuple(f.reduceat(x, first) for f, x in zip((np.bitwise_or, np.minimum, np.maximum, np.maximum), level))

    def root(self, i: int) -> int:
        while self.group[i] != i:
            self.group[i] = self.group[self.group[i]]
            i = int(self.group[i])
        return i

    def roots(self, at: np.ndarray) -> np.ndarray:
        found = self.group[at]
        while (self.group[found] != found).any():
            found = self.group[found]
        self.group[at] = found
        return found

    def _may_link(self, bits: np.ndarray, low_a, high_a, shared_a, low_b, high_b, percent: int) -> np.ndarray:
        """Whether some pair can have a common part of `percent` of its union."""
        overlap = np.minimum(bits + shared_a, np.minimum(high_a, high_b))
        return ((100 + percent) * overlap >= percent * (low_a + low_b)) & (100 * high_a >= percent * low_b) & (100 * high_b >= percent * low_a)

    def join(self, percent: int, count: bool = True) -> tuple[list[tuple[int, int]], np.ndarray]:
        """Links that connect what links of all pairs connect, as pairs of positions in `sets`, and how many documents each set links to.

        Without `count`, pairs that other links connect are left out, and so are the numbers.
        """
        top = len(self.levels) - 1
        a = b = np.zeros(1, dtype=np.int64)
        for depth in range(top, -1, -1):
            bitmap, low, high, shared = self.levels[depth]
            if depth < top:
                # every pair of children, each pair once
                x = (a[:, None] * FAN + np.arange(FAN)).repeat(FAN, axis=1).reshape(-1)
                y = np.tile(b[:, None] * FAN + np.arange(FAN), FAN).reshape(-1)
                there = (x < len(low)) & (y < len(low)) & (x <= y)
                a, b = x[there], y[there]
            keep = [
                self._may_link(np.bitwise_count(bitmap[p] & bitmap[q]).sum(axis=1, dtype=np.int64), low[p], high[p], shared[p], low[q], high[q], percent)
                for p, q in zip(np.array_split(a, len(a) // 65536 + 1), np.array_split(b, len(b) // 65536 + 1))
            ]
            keep = np.concatenate(keep)
            a, b = a[keep], b[keep]
        links: list[tuple[int, int]] = []
        n_links = np.zeros(len(self.sizes), dtype=np.int64)
        order = np.lexsort((b, a))
        leaves, first = np.unique(a[order], return_index=True)
        for leaf, others in zip(leaves.tolist(), np.split(b[order], first[1:])):
            left = np.arange(leaf * LEAF, min((leaf + 1) * LEAF, len(self.sizes)))
            right = (others[:, None] * LEAF + np.arange(LEAF)).reshape(-1)
            right = right[right < len(self.sizes)]
            right = right[self.meets[np.unique(self.kind[left])][:, self.kind[right]].any(axis=0)]
            # few long sets at a time
            for some in np.split(left, np.flatnonzero(np.diff(self.starts[left] // (CELLS // LEAF * 4))) + 1):
                self._join_leaf(some, right, percent, count, links, n_links)
        in_place = np.empty_like(n_links)
        in_place[self.order] = n_links
        return links, in_place

    def _matrix(self, at: np.ndarray, width: int) -> np.ndarray:
        """1 where a set has the token of a column; column 0 is for all tokens without one."""
        sizes = self.sizes[at]
        row = np.repeat(np.arange(len(at)), sizes)
        token = self.tokens[np.arange(len(row)) + np.repeat(self.starts[at] - (np.cumsum(sizes) - sizes), sizes)]
        # sums are exact up to 2**24 common tokens
        out = np.zeros((len(at), width), dtype=np.float32)
        out[row, self.column[token]] = 1
        return out

    def _join_leaf(self, left: np.ndarray, right: np.ndarray, percent: int, count: bool, links: list[tuple[int, int]], n_links: np.ndarray) -> None:
        names = np.unique(self.tokens[self.starts[left[0]] : self.starts[left[-1]] + self.sizes[left[-1]]])
        self.column[names] = np.arange(1, len(names) + 1)
        own = self._matrix(left, len(names) + 1)
        own[:, 0] = 0
        for part in np.array_split(right, len(right) * len(names) // CELLS + 1):
            if not count:
                roots = self.roots(left)
                part = part[(self.roots(part) != roots[0]) | (roots != roots[0]).any()]
            if not len(part):
                continue
            common = (own @ self._matrix(part, len(names) + 1).T).astype(np.int64)
            similar = (100 + percent) * common >= percent * (self.sizes[left][:, None] + self.sizes[part])
            similar &= (left[:, None] < part) & self.meets[self.kind[left][:, None], self.kind[part]]
            n_links[left] += similar @ self.copies[part]
            n_links[part] += self.copies[left] @ similar
            i, j = np.nonzero(similar & (self.roots(left)[:, None] != self.roots(part)))
            for x, y in zip(left[i].tolist(), part[j].tolist()):
                u, v = self.root(x), self.root(y)
                if u != v:
                    self.group[max(u, v)] = min(u, v)
                    links.append((int(self.order[x]), int(self.order[y])))
        self.column[names] = 0
