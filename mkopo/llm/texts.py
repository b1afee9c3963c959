"""Whole texts as byte arrays: what the text operators share.

An operator that reads texts in Python tasks gets them in Arrow batches. Here a batch is cut
into slices of bounded size, and a slice becomes one byte array with the offsets of its
documents, so that numpy treats all documents of a slice at once. Nothing is cut inside a text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Bytes of text that a slice holds, unless one text alone is longer, and its rows at most. What numpy derives
#: from a slice takes tens of bytes for each of its bytes.
SLICE_BYTES = (1 << 20) - 1
SLICE_ROWS = 1 << 15

WHITE_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

_FACTOR = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers: list[np.ndarray] = []


def _powers_to(n: int) -> list[np.ndarray]:
    """Powers of an odd factor and of its inverse modulo 2**64, kept until the task ends."""
    if not _powers or len(_powers[0]) < n:
        size = 1 << max(16, (n - 1).bit_length())
        _powers[:] = []
        for base in (_FACTOR, pow(_FACTOR, -1, 2**64)):
            p = np.full(size, base, dtype=np.uint64)
            p[0] = 1
            _powers.append(np.multiply.accumulate(p))
    return _powers


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit values over the whole word."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


class SegmentHash:
    """64-bit hashes of any byte ranges of an array, from one running sum over it.

    Equal ranges get equal hashes wherever they stand, in this array or another.
    """

    def __init__(self, data: np.ndarray):
        powers = _powers_to(len(data) + 1)[0]
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[data] * powers[: len(data)], out=self.sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        inverse = _powers_to(len(self.sums))[1]
        return mix((self.sums[end] - self.sums[start]) * inverse[start] + (end - start).astype(np.uint64))


class Texts:
    """The documents of a slice: `data` holds their UTF-8 bytes, document i from offsets[i] to offsets[i + 1]."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data, self.offsets = data, offsets

    @classmethod
    def of(cls, column: pa.Array) -> Texts:
        """Null texts count as empty."""
        column = column.cast(pa.large_binary()).fill_null(b"") if column.null_count else column.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        ends = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
        held = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
        return cls(held[ends[0] : ends[-1]], ends - ends[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def bytes_of(self, i: int) -> bytes:
        return self.data[self.offsets[i] : self.offsets[i + 1]].tobytes()

    def str_of(self, i: int) -> str:
        return self.bytes_of(i).decode("utf-8", "replace")

    def sums(self, marks: np.ndarray) -> np.ndarray:
        """Per document, the sum of a value that each byte has."""
        running = np.zeros(len(marks) + 1, dtype=np.int64)
        np.cumsum(marks, out=running[1:])
        return running[self.offsets[1:]] - running[self.offsets[:-1]]

    @cached_property
    def code_points(self) -> np.ndarray:
        """Code points that start before each byte position."""
        running = np.zeros(len(self.data) + 1, dtype=np.int64)
        np.cumsum((self.data & 0xC0) != 0x80, out=running[1:])
        return running

    def segments(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of the longest runs of marked bytes; a run ends with its document."""
        edge = np.zeros(len(inside) + 1, dtype=bool)
        edge[1:-1] = inside[1:] != inside[:-1]
        edge[0] = edge[-1] = True
        edge[self.offsets] = True
        cuts = np.flatnonzero(edge)
        starts, ends = cuts[:-1], cuts[1:]
        full = inside[starts] if len(inside) else np.zeros(0, bool)
        return starts[full], ends[full]

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of the words, which white space separates."""
        return self.segments(~WHITE_SPACE[self.data])

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Document, start and end of every line; an empty text has one empty line."""
        breaks = np.flatnonzero(self.data == 10)
        starts = np.sort(np.concatenate([self.offsets[:-1], breaks + 1]), kind="stable")
        ends = np.sort(np.concatenate([self.offsets[1:], breaks]), kind="stable")
        per_text = 1 + np.searchsorted(breaks, self.offsets[1:]) - np.searchsorted(breaks, self.offsets[:-1])
        return np.repeat(np.arange(len(self)), per_text), starts, ends

    def owner(self, position: np.ndarray) -> np.ndarray:
        """Document that holds each byte position."""
        return np.searchsorted(self.offsets, position, side="right") - 1


def slices(batch: pa.RecordBatch, text: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cuts a batch between rows, so that a slice has few bytes of text."""
    sizes = batch.column(text).cast(pa.large_binary())
    sizes = np.diff(np.frombuffer(sizes.buffers()[1], dtype=np.int64)[sizes.offset : sizes.offset + len(batch) + 1])
    ends = np.cumsum(sizes)
    at = 0
    while at < len(batch):
        before = ends[at - 1] if at else 0
        to = min(at + SLICE_ROWS, max(at + 1, int(np.searchsorted(ends, before + most, side="right"))))
        yield batch.slice(at, to - at)
        at = to


def arrow_list(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """One list for each count, from values that stand one after the other."""
    return pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32), values if isinstance(values, pa.Array) else pa.array(values))


def free_memory() -> None:
    """Gives back what this process has kept for the next slice. Spark lets its Python workers live on after a task."""
    _powers.clear()
    pa.default_memory_pool().release_unused()


Columns = dict[str, object]


def map_texts(
    df: DataFrame,
    text: str,
    compute: Callable[[], Callable[[Texts, pa.RecordBatch], Columns]],
    fields: str,
    carry: Iterable[str],
    beside: Iterable[str] = (),
) -> DataFrame:
    """One narrow pass over whole texts.

    `compute()` runs once in each task and gives the function that turns a slice into new
    columns, declared in `fields`. A new column replaces an input column of its name. The new
    columns are as long as the slice, or hold `row`: the positions in the slice of the rows
    that they belong to. Columns named in `beside` are read but not returned: passes that read the
    same columns after the same shuffle share it.
    """
    added = T._parse_datatype_string(fields)
    new = {f.name.lower() for f in added}
    kept = [c for c in dict.fromkeys(carry) if c.lower() not in new]
    schema = T.StructType([*(T.StructField(f.name, f.dataType) for f in df.schema if f.name in kept), *added])
    kept = [f.name for f in schema][: len(schema) - len(added)]
    read = dict.fromkeys([*kept, *beside])
    source = df.select(*(F.col(f"`{c}`") for c in read), F.col(f"`{text}`").cast("string").alias("__text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = compute()
        for batch in batches:
            for part in slices(batch, "__text"):
                columns = work(Texts.of(part.column("__text")), part)
                rows = columns.pop("row", None)
                old = part.select(kept) if rows is None else part.select(kept).take(pa.array(rows))
                yield pa.RecordBatch.from_arrays(
                    [*old.columns, *(v if isinstance(v, pa.Array) else pa.array(v) for v in (columns[f.name] for f in added))],
                    names=[f.name for f in schema],
                )
        free_memory()

    return source.mapInArrow(run, schema)
