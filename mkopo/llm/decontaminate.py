"""Benchmark decontamination: documents that hold passages of test items.

A test item becomes its windows of consecutive words. A multi-pattern search finds them: a table
tells from one block of bytes how far the search may skip, and only where it may not skip, the
block's bucket names the windows to compare.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mkopo.llm.texts import LOWER, SegmentHash, Texts, arrow_list, free_memory, map_texts, mix

WORD = np.isin(np.arange(256), [*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)])
#: Bytes of test items that one pass over the documents searches for.
BLOCK_BYTES = 8 << 20
LANE = 2048


class WordStream:
    """The words of many texts in lower case, each with one space behind it."""

    def __init__(self, texts: Texts):
        joined = np.frombuffer(b"\n".join([*(texts.bytes_of(i) for i in range(len(texts))), b""]), dtype=np.uint8)
        ends = np.cumsum(np.diff(texts.offsets) + 1)
        inside = WORD[joined]
        after = np.zeros(len(joined), dtype=bool)
        after[1:] = inside[:-1] & ~inside[1:]
        self.data = np.where(inside, LOWER[joined], np.uint8(32))[inside | after]
        spaces = np.flatnonzero(self.data == 32)
        #: Where each word starts; the last entry is the end of the stream.
        self.starts = np.concatenate([[0], spaces + 1])
        self.owner = np.searchsorted(ends, np.flatnonzero(after), side="right")
        self.count = np.bincount(self.owner, minlength=len(texts))


class SkipSearch:
    """Finds strings of similar length in a byte array without looking at every byte.

    The strings are ranges of `held`. A table tells by the block of bytes that ends where the shortest string would
    end how far the search may go on; where it may not, the block and the first bytes lead to the strings to compare.
    """

    def __init__(self, held: np.ndarray, start: np.ndarray, end: np.ndarray, number: np.ndarray):
        self.least = int((end - start).min())
        self.block = min(8, self.least)
        self.bits = min(max((16 * len(start)).bit_length(), 16), 24)
        self.shift = np.full(1 << self.bits, min(self.least - self.block + 1, 255), dtype=np.uint8)
        for last in range(self.block, self.least + 1):
            # shifts get smaller, so that each entry keeps its smallest
            self.shift[self._entry(self._blocks(held, start + last - self.block))] = min(self.least - last, 255)
        key = self._key(held, start)
        order = np.argsort(key)
        self.held, self.key = held, key[order]
        self.start, self.end, self.number = (x[order].astype(np.int32) for x in (start, end, number))

    def _blocks(self, data: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The block of bytes at each position, as a number. `data` goes on for eight bytes."""
        return np.ndarray((len(data) - 7,), dtype="<u8", buffer=data, strides=(1,))[at] << np.uint64(64 - 8 * self.block)

    def _entry(self, blocks: np.ndarray) -> np.ndarray:
        return (blocks * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.bits)).astype(np.int64)

    def _key(self, data: np.ndarray, at: np.ndarray) -> np.ndarray:
        return mix(self._blocks(data, at)) ^ self._blocks(data, at + self.least - self.block)

    def find(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and number of the string for every occurrence."""
        last = len(data) - self.least
        held = np.concatenate([data, np.zeros(8, np.uint8)])
        # a lane holds the positions where a string may start; all lanes move at once
        at = np.arange(0, last + 1, LANE)
        end = np.minimum(at + LANE, last + 1)
        stops = [at[:0]]
        while len(at):
            shift = self.shift[self._entry(self._blocks(held, at + self.least - self.block))]
            stops.append(at[shift == 0])
            at = at + np.maximum(shift, 1)
            going = at < end
            at, end = at[going], end[going]
        stops = np.concatenate(stops)
        key = self._key(held, stops)
        first, after = np.searchsorted(self.key, key), np.searchsorted(self.key, key, side="right")
        text = data.tobytes()
        found = [
            (i, i + self.end[k] - self.start[k], self.number[k])
            for j in np.flatnonzero(after > first)
            for i in (int(stops[j]),)
            for k in range(first[j], after[j])
            if text.startswith(self.held[self.start[k] : self.end[k]].tobytes(), i)
        ]
        return tuple(np.array(found, dtype=np.int64).reshape(-1, 3).T)


class ItemWindows:
    """The different windows of test items, as ranges of the items' words, and the items that each belongs to."""

    def __init__(self, items: list[tuple[object, str]], window: int):
        self.names = [str(item) for item, _ in items]
        stream = WordStream(Texts.of(pa.array([t for _, t in items], pa.string())))
        windows = np.where(stream.count > 0, np.maximum(stream.count - window, 0) + 1, 0)
        owner = np.repeat(np.arange(len(items)), windows)
        after = np.cumsum(stream.count)[owner]
        word = after - stream.count[owner] + np.arange(len(owner)) - (np.cumsum(windows) - windows)[owner]
        start, end = stream.starts[word], stream.starts[np.minimum(word + window, after)]
        _, chosen, number = np.unique(SegmentHash(stream.data)(start, end), return_index=True, return_inverse=True)
        free_memory()
        pairs = np.unique(number * len(items) + owner)
        self.owners = (pairs % max(len(items), 1)).astype(np.int32)
        self.first = np.searchsorted(pairs, np.arange(len(chosen) + 1) * len(items))
        start, end = start[chosen], end[chosen]
        size = np.frexp(end - start)[1]
        held = np.concatenate([stream.data, np.zeros(8, np.uint8)])
        self.searches = [SkipSearch(held, start[k], end[k], k) for k in (np.flatnonzero(size == x) for x in np.unique(size))]

    def items(self, number: int) -> list[str]:
        return [self.names[k] for k in self.owners[self.first[number] : self.first[number + 1]]]


def find_items(docs: DataFrame, items: DataFrame, text: str = "text", window: int = 10, carry: list[str] | None = None) -> DataFrame:
    """Adds `n_words`, `hits` and `items` to each document.

    `hits` has the ranges of words (start, end exclusive) that test items cover, merged; `items`
    the sorted ids of these items as strings. An item shorter than the window is one window.
    Items without words or without an id are never found; null texts have no words.

    Items are searched in blocks of bounded size, usually one: each block is sent to the tasks
    and takes one narrow pass over the documents.
    """
    carry = docs.columns if carry is None else carry
    items = items.select(F.col("item_id").alias("id"), F.col("text").cast("string").alias("text")).where("id is not null and text is not null")
    blocks = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES
    fields = "n_words long, hits array<struct<start:int,end:int>>, items array<string>"
    out = docs
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block) if blocks > 1 else items
        held = docs.sparkSession.sparkContext.broadcast(ItemWindows([tuple(r) for r in part.collect()], window))
        keep = carry if block == blocks - 1 else [*carry, text]
        earlier = []
        if block:
            earlier = ["__hits", "__items"]
            out = out.withColumnsRenamed({"hits": "__hits", "items": "__items"})
        out = map_texts(out, text, _search(held), fields, [*keep, *earlier]).drop(*earlier)
    return out


def _search(held):
    def compute():
        windows = held.value

        def work(texts: Texts, part: pa.RecordBatch) -> dict:
            stream = WordStream(texts)
            edges = np.zeros(len(stream.owner) + 1, dtype=np.int64)
            first = np.concatenate([[0], np.cumsum(stream.count)])
            items: list[set[str]] = [set() for _ in range(len(texts))]
            if "__items" in part.schema.names:
                items = [set(x) for x in part.column("__items").to_pylist()]
                for i, ranges in enumerate(part.column("__hits").to_pylist()):
                    for r in ranges:
                        edges[first[i] + r["start"]] += 1
                        edges[first[i] + r["end"]] -= 1
            for search in windows.searches:
                at, end, number = search.find(stream.data)
                a, b = np.searchsorted(stream.starts, at), np.searchsorted(stream.starts, end)
                whole = stream.starts[a] == at
                a, b, number = a[whole], b[whole], number[whole]
                owner = stream.owner[a]
                inside = owner == stream.owner[b - 1]
                np.add.at(edges, a[inside], 1)
                np.add.at(edges, b[inside], -1)
                for i, k in set(zip(owner[inside].tolist(), number[inside].tolist())):
                    items[i].update(windows.items(k))
            covered = np.cumsum(edges[:-1]) > 0
            start, end = Texts(covered, first).segments(covered)
            owner = stream.owner[start]
            ranges = pa.StructArray.from_arrays([pa.array((x - first[owner]).astype(np.int32)) for x in (start, end)], names=["start", "end"])
            return {
                "n_words": stream.count,
                "hits": arrow_list(ranges, np.bincount(owner, minlength=len(texts))),
                "items": pa.array([sorted(x) for x in items], pa.list_(pa.string())),
            }

        return work

    return compute
