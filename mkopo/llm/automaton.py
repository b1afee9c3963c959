"""One deterministic automaton for many byte patterns.

The patterns become one nondeterministic automaton, subset construction makes it deterministic,
and merging equal states makes it minimal. What is left is a transition array, which a scan
follows once over all bytes, whatever the number of patterns. The scan reads backwards, so that
it tells where matches start; from there on, only the bytes of the matches are read again, to
find their ends.

Pattern syntax: literals, \\xNN and escaped signs, [classes] with ranges and ^, (groups),
alternation |, and the repeats ? * + {m} {m,} {m,n}.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np

#: Never occurs in UTF-8; it ends every match and takes the automaton to its start.
END = 0xFF
#: Bytes that one lane of a scan reads.
LANE = 1024

_ITEM = re.compile(r"\\x([0-9A-Fa-f]{2})|\\(.)|(.)", re.S)


class _Nfa:
    """Fragments are (start, end) states; `moves` holds byte steps and `free` steps without a byte."""

    def __init__(self, fold_case: bool):
        self.moves: list[tuple[frozenset[int], int] | None] = []
        self.free: list[list[int]] = []
        self.fold_case = fold_case

    def state(self) -> int:
        self.moves.append(None)
        self.free.append([])
        return len(self.free) - 1

    def step(self, accepted: set[int]) -> tuple[int, int]:
        if self.fold_case:
            accepted = accepted | {ord(chr(b).swapcase()) for b in accepted if b < 128}
        a, b = self.state(), self.state()
        self.moves[a] = (frozenset(accepted), b)
        return a, b

    def pattern(self, text: str, at: int = 0) -> tuple[int, int, int]:
        """Reads alternatives up to a closing bracket or the end."""
        a, b = self.state(), self.state()
        while True:
            first, last, at = self.sequence(text, at)
            self.free[a].append(first)
            self.free[last].append(b)
            if at == len(text) or text[at] == ")":
                return a, b, at
            at += 1

    def sequence(self, text: str, at: int) -> tuple[int, int, int]:
        a = b = self.state()
        while at < len(text) and text[at] not in "|)":
            begin = at
            first, last, at = self.atom(text, at)
            low, high, after = self.repeat(text, at)
            source, at = text[begin:at], after
            copies = [(first, last)] + [self.atom(source, 0)[:2] for _ in range(max(low, high or low + 1, 1) - 1)]
            for k, (start, end) in enumerate(copies):
                if k >= low:
                    self.free[start].append(end)
                if high is None and k == len(copies) - 1:
                    self.free[end].append(start)
                self.free[b].append(start)
                b = self.state()
                self.free[end].append(b)
        return a, b, at

    @staticmethod
    def repeat(text: str, at: int) -> tuple[int, int | None, int]:
        sign = text[at : at + 1]
        if sign and sign in "?*+":
            return *{"?": (0, 1), "*": (0, None), "+": (1, None)}[sign], at + 1
        if m := re.compile(r"\{(\d+)(,?)(\d*)\}").match(text, at):
            low = int(m[1])
            return low, int(m[3]) if m[3] else None if m[2] else low, m.end()
        return 1, 1, at

    def atom(self, text: str, at: int) -> tuple[int, int, int]:
        if text[at] == "(":
            a, b, at = self.pattern(text, at + 1)
            return a, b, at + 1
        if text[at] != "[":
            byte, at = self.byte(text, at)
            return *self.step({byte}), at
        at += 1
        negated = text[at] == "^"
        at += negated
        accepted: set[int] = set()
        while text[at] != "]":
            low, at = self.byte(text, at)
            high = low
            if text[at] == "-" and text[at + 1] != "]":
                high, at = self.byte(text, at + 1)
            accepted |= set(range(low, high + 1))
        return *self.step(set(range(END)) - accepted if negated else accepted), at + 1

    @staticmethod
    def byte(text: str, at: int) -> tuple[int, int]:
        m = _ITEM.match(text, at)
        return int(m[1], 16) if m[1] else ord(m[2] or m[3]), m.end()

    def reverse(self) -> None:
        """Turns every step round, so that the automaton reads texts from their end."""
        moves, free = self.moves, self.free
        self.moves, self.free = [None] * len(moves), [[] for _ in free]
        for a, move in enumerate(moves):
            if move:
                self.moves[move[1]] = (move[0], a)  # a state is the end of one byte step at most
            for b in free[a]:
                self.free[b].append(a)

    def closure(self, states: set[int]) -> frozenset[int]:
        todo, seen = list(states), set(states)
        while todo:
            for s in self.free[todo.pop()]:
                if s not in seen:
                    seen.add(s)
                    todo.append(s)
        return frozenset(seen)


@dataclass(frozen=True)
class Automaton:
    """`symbol` maps a byte to its class; `next` is indexed by state plus class, states being multiples of the class count."""

    symbol: np.ndarray
    next: np.ndarray
    #: Per state (divided by the class count), bit r is set if pattern r can end here.
    accept: np.ndarray
    classes: int

    def follow(self, data: np.ndarray) -> np.ndarray:
        """State after each byte.

        The bytes are dealt to lanes that all step at once, each from the start state. Where the
        lane before ends in another state, the lane is followed again until both ways meet.
        """
        lanes = -(-len(data) // LANE)
        padded = np.full(lanes * LANE, END, dtype=np.uint8)
        padded[: len(data)] = data
        symbols = np.ascontiguousarray(self.symbol[padded].reshape(lanes, LANE).T)
        states = np.empty((LANE, lanes), dtype=np.int32)
        state = np.zeros(lanes, dtype=np.int32)
        for k in range(LANE):
            state = self.next[state + symbols[k]]
            states[k] = state
        lane = np.flatnonzero(states[-1, :-1]) + 1
        while len(lane):
            state = states[-1, lane - 1]
            open_, k = lane, 0
            while len(open_) and k < LANE:
                state = self.next[state + symbols[k, open_]]
                differs = state != states[k, open_]
                open_, state = open_[differs], state[differs]
                states[k, open_] = state
                k += 1
            lane = open_[open_ < lanes - 1] + 1
        return states.T.reshape(-1)[: len(data)]


    def longest(self, data: bytes, at: int) -> int:
        """End of the longest match that starts at a position, or -1. It needs an automaton that was compiled for one match."""
        symbol, moves, accept = self._lists
        state, end = 0, -1
        for k in range(at, len(data)):
            state = moves[state + symbol[data[k]]]
            if accept[state]:
                end = k + 1
            elif accept[state] is None:
                break
        return end

    @cached_property
    def _lists(self) -> tuple[list, list, dict]:
        """The arrays as lists, which are faster for single steps. A state that no match gets out of accepts None."""
        rows = self.next.reshape(-1, self.classes)
        lost = (rows == np.arange(len(rows))[:, None] * self.classes).all(axis=1) & (self.accept == 0)
        accept = {i * self.classes: None if lost[i] else bool(self.accept[i]) for i in range(len(rows))}
        return self.symbol.tolist(), self.next.tolist(), accept


class MatchFinder:
    """Leftmost matches of many patterns in many texts, each as long as possible; those of one pattern don't overlap."""

    def __init__(self, patterns: Sequence[tuple[str, bool]]):
        self.starts = compile_patterns(patterns, backwards=True)
        self.ends = [compile_patterns([p], one_match=True) for p in patterns]

    def find(self, data: bytes) -> Iterator[tuple[int, int, int]]:
        """(pattern, start, end) in `data`, where END stands behind every text."""
        backwards = np.frombuffer(data, dtype=np.uint8)[::-1]
        found = self.starts.accept[self.starts.follow(backwards) // self.starts.classes][::-1]
        at = np.flatnonzero(found)
        masks = found[at]
        for r, one in enumerate(self.ends):
            end = 0
            for start in at[masks >> r & 1 == 1].tolist():
                if start >= end:
                    end = one.longest(data, start)
                    yield r, start, end


def compile_patterns(patterns: Sequence[tuple[str, bool]], backwards: bool = False, one_match: bool = False) -> Automaton:
    """`patterns`: up to 63 pairs of a pattern and whether its letters match in either case.

    The automaton reads texts backwards if asked to. Otherwise matches may start at any byte, unless it is for
    `one_match` from its first byte on.
    """
    nfa = _Nfa(False)
    begins, ends = [], {}
    for r, (pattern, fold_case) in enumerate(patterns):
        nfa.fold_case = fold_case
        a, b, _ = nfa.pattern(pattern)
        begins.append(b if backwards else a)
        ends[a if backwards else b] = r
    if backwards:
        nfa.reverse()
    start = nfa.state()
    nfa.free[start] = begins
    again = set() if one_match else {start}
    # bytes that no pattern tells apart share a class
    accepted = [m[0] for m in nfa.moves if m]
    kinds: dict[tuple, int] = {}
    symbol = np.array([kinds.setdefault(tuple(b in s for s in set(accepted)) + (b == END,), len(kinds)) for b in range(256)], dtype=np.int32)
    samples = [int(np.argmax(symbol == k)) for k in range(len(kinds))]

    begin = nfa.closure({start})
    numbers, sets, table = {begin: 0}, [begin], []
    for current in sets:
        steps = [nfa.moves[s] for s in current if nfa.moves[s]]
        row = []
        for byte in samples:
            to = nfa.closure(again | {t for s, t in steps if byte in s and byte != END})
            if to not in numbers:
                numbers[to] = len(sets)
                sets.append(to)
            row.append(numbers[to])
        table.append(row)
    moves = np.array(table)
    accept = np.array([sum(1 << ends[s] for s in current if s in ends) for current in sets], dtype=np.int64)

    # states stay together while they accept the same patterns and lead to the same groups
    _, group = np.unique(accept, return_inverse=True)
    while True:
        _, finer = np.unique(np.column_stack([group, group[moves]]), axis=0, return_inverse=True)
        finer = finer.reshape(-1)
        if finer.max() == group.max():
            break
        group = finer
    order = np.argsort([np.argmax(group == g) for g in range(group.max() + 1)])  # the start state stays 0
    number = np.argsort(order)
    group = number[group]
    chosen = [int(np.argmax(group == g)) for g in range(group.max() + 1)]
    return Automaton(symbol, (group[moves[chosen]] * len(kinds)).astype(np.int32).reshape(-1), accept[chosen], len(kinds))
