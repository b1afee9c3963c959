"""Line dedup: boilerplate lines that many documents share stay in one document only.

Lines are compared by a 64-bit hash of their key: the line without white space at its ends, in
lower case. The repeated lines are indexed by minimal perfect hashes with arrays of fingerprints
and of the documents that keep them, and documents probe these arrays.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from mkopo.llm.perfect_hash import KeyedArrays
from mkopo.llm.texts import LOWER, SegmentHash, Texts, WHITE_SPACE, arrow_list, map_texts

#: Repeated lines whose arrays go to every task, at most: about 13 bytes each. The most common ones come first.
COMMON_LINES = 1 << 20
#: Lines that a shard gets to look up.
SHARD_LINES = 500_000
NO_ID = -(2**63)


def line_keys(texts: Texts, min_chars: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Document, start, end and key hash of every line, and whether its key is long enough to count."""
    owner, starts, ends = texts.lines()
    solid = np.flatnonzero(~WHITE_SPACE[texts.data])
    first, last = np.searchsorted(solid, starts), np.searchsorted(solid, ends)
    held = last > first
    a, b = starts.copy(), starts.copy()
    a[held], b[held] = solid[first[held]], solid[last[held] - 1] + 1
    long_enough = texts.code_points[b] - texts.code_points[a] >= max(min_chars, 1)
    return owner, starts, ends, SegmentHash(LOWER[texts.data])(a, b), long_enough


def _distinct(owner: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each key once per document."""
    order = np.lexsort((owner, key))
    owner, key = owner[order], key[order]
    new = np.ones(len(key), dtype=bool)
    new[1:] = (key[1:] != key[:-1]) | (owner[1:] != owner[:-1])
    return owner[new], key[new]


def repeated_lines(docs: DataFrame, text: str, min_chars: int, min_docs: int, lines: Observation) -> DataFrame:
    """Rows (line, n, keeper): hash, number of documents and largest id of the lines found in many of them."""

    def compute():
        def work(texts: Texts, part: pa.RecordBatch) -> dict:
            owner, _, _, key, counts = line_keys(texts, min_chars)
            owner, key = _distinct(owner[counts], key[counts])
            ids = part.column("id").to_numpy()[owner]
            first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])[: len(key)])
            return {
                "row": owner[first],
                "line": key[first].view(np.int64),
                "n": np.diff(np.append(first, len(key))),
                "keeper": np.maximum.reduceat(ids, first) if len(first) else ids,
            }

        return work

    seen = map_texts(docs, text, compute, "line long, n long, keeper long", ["id"])
    counts = seen.groupBy("line").agg(F.sum("n").alias("n"), F.max("keeper").alias("keeper"))
    return counts.observe(lines, F.sum("n").alias("lines")).where(F.col("n") >= min_docs)


def _arrays(lines: pa.Table) -> KeyedArrays:
    return KeyedArrays(lines.column("line").to_numpy().view(np.uint64), keeper=lines.column("keeper").to_numpy())


def _to_drop(arrays: KeyedArrays, key: np.ndarray, ids: np.ndarray) -> np.ndarray:
    there, values = arrays.probe(key)
    there[there] = values["keeper"] != ids[there]
    return there


def drop_repeated_lines(
    docs: DataFrame, id: str = "doc_id", text: str = "text", min_chars: int = 40, min_docs: int = 5, carry: list[str] | None = None
) -> DataFrame:
    """Adds `kept_text`, `n_lines` (before dropping) and `n_dropped` to each document.

    A line whose key has at least `min_chars` code points and stands in at least `min_docs`
    documents goes, except in the document with the largest id. The other lines stay, joined by
    line breaks. Null and empty texts are one empty line. Rows with the same id keep or lose a
    line together; a null id is smaller than all others.

    Where the documents are read, their lines are looked up in the arrays of the most common
    repeated lines, which is all of them unless there are more than `COMMON_LINES`. Rarer ones are
    dealt out to shards by their hash; there, a shard's arrays answer for the lines sent to it.
    """
    carry = docs.columns if carry is None else carry
    keyed = docs.withColumn("__id", F.coalesce(F.col(f"`{id}`").cast("long"), F.lit(NO_ID)))
    total = Observation()
    source = keyed.select(F.col("__id").alias("id"), text)
    repeated = repeated_lines(source, text, min_chars, min_docs, total).checkpoint()
    n_repeated, all_repeated = repeated.agg(F.count("*"), F.sum("n")).first()
    # no more than COMMON_LINES can each have a larger share of the sum
    least = all_repeated / COMMON_LINES if n_repeated > COMMON_LINES else 0
    common = docs.sparkSession.sparkContext.broadcast(_arrays(repeated.where(F.col("n") > least).toArrow()))
    shards = 1 + (total.get["lines"] or 0) // SHARD_LINES

    def compute_probes():
        def work(texts: Texts, part: pa.RecordBatch) -> dict:
            owner, _, _, key, counts = line_keys(texts, min_chars)
            owner, key = _distinct(owner[counts], key[counts])
            rare = ~common.value.probe(key)[0]
            return {"row": owner[rare], "line": key[rare].view(np.int64)}

        return work

    def probe(_, lines: pa.Table, index: pa.Table) -> pa.Table:
        if not len(lines) or not len(index):
            return lines.select(["id", "line"]).slice(0, 0)
        drop = _to_drop(_arrays(index), lines.column("line").to_numpy().view(np.uint64), lines.column("id").to_numpy())
        return lines.select(["id", "line"]).filter(pa.array(drop))

    shard = F.pmod("line", F.lit(shards))
    probes = map_texts(source, text, compute_probes, "line long", ["id"]).withColumn("shard", shard)
    index = repeated.where(F.col("n") <= least).withColumn("shard", shard)
    drops = probes.groupBy("shard").cogroup(index.groupBy("shard")).applyInArrow(probe, "id long, line long")
    drops = drops.groupBy(F.col("id").alias("__id")).agg(F.collect_set("line").alias("__lines"))

    def compute():
        def work(texts: Texts, part: pa.RecordBatch) -> dict:
            owner, starts, ends, key, counts = line_keys(texts, min_chars)
            drop = _to_drop(common.value, key, part.column("__id").to_numpy()[owner])
            lists = part.column("__lines")
            listed = np.repeat(np.arange(len(part)), lists.value_lengths().fill_null(0).to_numpy())
            if len(listed):
                # lines and lists meet as pairs of document and hash
                mark = lambda i, k: k ^ (i.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
                drop |= np.isin(mark(owner, key), mark(listed, lists.flatten().to_numpy().view(np.uint64)))
            drop &= counts
            n_lines, n_dropped = np.bincount(owner, minlength=len(texts)), np.bincount(owner[drop], minlength=len(texts))
            first = np.concatenate([[0], np.cumsum(n_lines)])
            kept = []
            for i in range(len(texts)):
                if not n_dropped[i]:
                    kept.append(texts.bytes_of(i))
                    continue
                stay = first[i] + np.flatnonzero(~drop[first[i] : first[i + 1]])
                kept.append(b"\n".join(texts.data[a:b].tobytes() for a, b in zip(starts[stay], ends[stay])))
            return {"kept_text": pa.array(kept, pa.binary()).cast(pa.string()), "n_lines": n_lines, "n_dropped": n_dropped}

        return work

    joined = keyed.join(drops.hint("shuffle_hash"), "__id", "left") if least else keyed.withColumn("__lines", F.lit(None).cast("array<long>"))
    out = map_texts(joined, text, compute, "kept_text string, n_lines long, n_dropped long", [*carry, "__id", "__lines"])
    return out.drop("__id", "__lines")
