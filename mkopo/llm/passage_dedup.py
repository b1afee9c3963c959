"""Suffix-array dedup: passages that stand more than once in the corpus.

Prefix-free parsing: a rolling hash picks triggers in the text, in every stretch at least one,
and they cut it into phrases. Suffixes of the corpus then are the end of a phrase followed by the
parse from the next trigger on. Suffixes that start at triggers are sorted first; only where
neighbours in this order begin alike and go on differently, the ends of phrases before them are
sorted too. As repeats of a fixed length are sought, suffixes are compared, by hash, up to there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mkopo.llm.texts import SegmentHash, Texts, map_texts, mix

#: Share of the sought length in which a trigger is sure to be.
TRIGGER_SHARE = 0.64
#: Bytes of passages that a task compares at once, about.
TASK_BYTES = 4 << 20
#: Bytes of passages with one key above which their strings are dealt out one by one.
HOT_BYTES = 1 << 18


def trigger_of(texts: Texts, span: int) -> np.ndarray:
    """For each byte position, the trigger in the `span` positions from there on: that with the lowest hash of eight bytes, the first of equals."""
    n = len(texts.data)
    padded = np.concatenate([texts.data, np.zeros(8, np.uint8)])
    gram = np.ndarray((n,), dtype="<u8", buffer=padded, strides=(1,)) * np.uint64(0x9E3779B97F4A7C15)
    blocks = -(-n // span) + 1
    value = np.full(blocks * span, np.uint64(2**64 - 1))
    value[:n] = ((gram ^ (gram >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) & np.uint64(0xFFFFFFFF00000000)) | np.arange(n, dtype=np.uint64)
    value = value.reshape(blocks, span)
    ahead = np.minimum.accumulate(value, axis=1).reshape(-1)
    behind = np.minimum.accumulate(value[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    return (np.minimum(behind[:n], ahead[span - 1 : span - 1 + n]) & np.uint64(0xFFFFFFFF)).astype(np.int64)


def _stretches(texts: Texts, length: int) -> tuple[np.ndarray, ...]:
    """Start, end, key and hash of each stretch: all strings of `length` bytes with one trigger, which overlap.

    Stretches with a common string have a common key: what follows the trigger in each of them.
    """
    span = int(length * TRIGGER_SHARE)
    trigger = trigger_of(texts, span)
    n_strings = np.maximum(np.diff(texts.offsets) - length + 1, 0)
    running = np.concatenate([[0], np.cumsum(n_strings)])
    at = np.arange(running[-1]) + np.repeat(texts.offsets[:-1] - running[:-1], n_strings)
    own = trigger[at]
    new = np.ones(len(at), dtype=bool)
    new[1:] = own[1:] != own[:-1]
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(at))[: len(first)] - 1
    start, end, own = at[first], at[last] + length, own[first]
    hashes = SegmentHash(texts.data)
    return start, end, hashes(own, own + length - span + 1), mix(hashes(start, end) + (own - start).astype(np.uint64))


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of stretches in order of key and hash: which are found twice as a whole, and which only share a key with a neighbour."""
    held: pa.RecordBatch | None = None
    names = ["uid", "start", "end", "key", "known"]

    def judge(rows: pa.RecordBatch, from_: int, to: int) -> pa.RecordBatch:
        key, whole, known = (rows.column(c).to_numpy(zero_copy_only=False) for c in ("key", "whole", "known"))
        near, same = key[1:] == key[:-1], whole[1:] == whole[:-1]
        twice, apart = np.zeros(len(key), bool), np.zeros(len(key), bool)
        twice[1:] |= near & same
        twice[:-1] |= near & same
        apart[1:] |= near & ~same
        apart[:-1] |= near & ~same
        twice |= known
        out = []
        for chosen, value in ((twice, True), (apart, False)):
            at = from_ + np.flatnonzero(chosen[from_:to])
            part = rows.select(names[:4]).take(pa.array(at))
            out.append(pa.RecordBatch.from_arrays([*part.columns, pa.array(np.full(len(at), value))], names=names))
        return pa.Table.from_batches(out).combine_chunks().to_batches()[0] if sum(map(len, out)) else out[0]

    # the last two rows wait for the next batch: one to be judged, one to be its neighbour
    judged = 0
    for batch in batches:
        rows = batch if held is None else pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
        if len(rows) > 1:
            yield judge(rows, judged, len(rows) - 1)
            held, judged = rows.slice(len(rows) - 2), 1
        else:
            held = rows
    if held is not None and len(held):
        yield judge(held, judged, len(held))


def _repeats(length: int):
    def find(rows: pa.Table) -> pa.Table:
        """The part of each stretch that strings found twice cover."""
        texts = Texts.of(rows.column("passage").combine_chunks())
        n = np.diff(texts.offsets) - length + 1
        owner = np.repeat(np.arange(len(texts)), n)
        running = np.concatenate([[0], np.cumsum(n)])
        shift = np.arange(running[-1]) - running[owner]
        at = texts.offsets[owner] + shift
        key = SegmentHash(texts.data)(at, at + length)
        order = np.argsort(key)
        near = key[order[1:]] == key[order[:-1]]
        twice = np.zeros(len(key), dtype=bool)
        twice[order[1:][near]] = twice[order[:-1][near]] = True
        owner, shift = owner[twice], shift[twice]
        first = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]])[: len(owner)])
        last = np.append(first[1:], len(owner))[: len(first)] - 1
        start = rows.column("start").to_numpy()[owner[first]]
        return pa.table({"uid": rows.column("uid").take(pa.array(owner[first])), "start": start + shift[first], "end": start + shift[last] + length})

    return find


def _strings(length: int):
    def work(texts: Texts, part: pa.RecordBatch) -> dict:
        """Every string of the listed stretches, in the form of stretches; of those alike in this slice, one goes on."""
        lists = part.column("places")
        owner = np.repeat(np.arange(len(part)), lists.value_lengths().to_numpy())
        start, end = (lists.flatten().field(k).to_numpy() for k in range(2))
        n = end - start - length + 1
        owner, first = np.repeat(owner, n), np.cumsum(n) - n
        start = np.arange(len(owner)) + np.repeat(start - first, n)
        at = texts.offsets[owner] + start
        # a row that is repeated has each of its strings once
        at, one = np.unique(at, return_index=True)
        owner, start = owner[one], start[one]
        key = SegmentHash(texts.data)(at, at + length)
        _, sent, alike, count = np.unique(key, return_index=True, return_inverse=True, return_counts=True)
        twice = count[alike] > 1
        # neighbours that are found twice are one stretch
        known = np.flatnonzero(twice)
        new = np.concatenate([[True], (np.diff(known) > 1) | (np.diff(at[known]) > 1) | (np.diff(owner[known]) > 0)])[: len(known)]
        from_, to = known[new], known[np.append(np.flatnonzero(new)[1:], len(known))[: new.sum()] - 1]
        rows = np.concatenate([sent, from_])
        key = np.concatenate([key[sent], mix(at[from_].astype(np.uint64) + key[from_])]).view(np.int64)
        return {"row": owner[rows], "start": start[rows], "end": np.concatenate([start[sent], start[to]]) + length, "key": key, "whole": key, "known": np.concatenate([twice[sent], np.ones(len(from_), bool)])}

    return work


def remove_repeated_passages(docs: DataFrame, id: str = "doc_id", text: str = "text", length: int = 200, carry: list[str] | None = None) -> DataFrame:
    """Adds `kept` (binary), `n_bytes`, `n_removed` and `n_spans` to each document.

    A byte goes if a string of `length` bytes around it also starts at another place, in the same
    document or another. Strings are judged on the texts as given, so that every copy goes, and
    never reach into another document. `kept` has the other bytes; a cut may fall inside a
    character. Null and empty texts keep nothing and lose nothing.
    """
    carry = docs.columns if carry is None else carry
    whole = F.coalesce(F.col(f"`{text}`").cast("string"), F.lit(""))
    # rows that repeat both id and text have one identity: what is found of one holds for the others
    keyed = docs.withColumn("__uid", F.xxhash64(F.col(f"`{id}`"), whole))

    def compute_stretches():
        def work(texts: Texts, _) -> dict:
            start, end, key, whole = _stretches(texts, length)
            # of stretches that are alike in this slice, one goes on
            _, first, count = np.unique(whole, return_index=True, return_counts=True)
            known = np.ones(len(whole), dtype=bool)
            known[first[count == 1]] = False
            sent = np.zeros(len(whole), dtype=bool)
            sent[first] = True
            owner = texts.owner(start)
            key = np.where(sent, key, mix(start.astype(np.uint64) + whole))
            base = texts.offsets[owner]
            return {"row": owner, "start": (start - base), "end": (end - base), "key": key.view(np.int64), "whole": whole.view(np.int64), "known": known}

        return work

    fields = "start long, end long, key long, whole long, known boolean"
    stretches = map_texts(keyed, text, compute_stretches, fields, ["__uid"]).withColumnRenamed("__uid", "uid")
    ordered = stretches.repartition("key").sortWithinPartitions("key", "whole")
    judged = ordered.mapInArrow(_compare, "uid long, start long, end long, key long, known boolean").checkpoint()
    open_ = judged.where("not known").select("uid", "start", "end", "key").distinct()
    # no more keys than the bytes of all passages have room for
    hot = open_.groupBy("key").agg(F.sum(F.col("end") - F.col("start")).alias("bytes")).where(F.col("bytes") > HOT_BYTES).select("key").checkpoint()
    common = open_.join(F.broadcast(hot), "key", "left_semi")
    open_ = open_.join(F.broadcast(hot), "key", "left_anti")
    shares = 1 + (open_.agg(F.sum(F.col("end") - F.col("start"))).first()[0] or 0) // TASK_BYTES

    def compute_passages():
        def work(texts: Texts, part: pa.RecordBatch) -> dict:
            lists = part.column("places")
            owner = np.repeat(np.arange(len(part)), lists.value_lengths().to_numpy())
            start, end, key = (lists.flatten().field(k).to_numpy() for k in range(3))
            passages = [texts.data[a:b].tobytes() for a, b in zip((texts.offsets[owner] + start).tolist(), (texts.offsets[owner] + end).tolist())]
            return {"row": owner, "start": start, "key": key, "passage": pa.array(passages, pa.binary())}

        return work

    def placed(stretches: DataFrame) -> DataFrame:
        places = stretches.groupBy(F.col("uid").alias("__uid")).agg(F.collect_list(F.struct("start", "end", "key")).alias("places"))
        return keyed.join(places.hint("shuffle_hash"), "__uid")

    # reads the columns that the last pass reads, so that all use one shuffle of the texts
    passages = map_texts(placed(open_), text, compute_passages, "start long, key long, passage binary", ["__uid", "places"], beside=carry)
    passages = passages.drop("places").withColumnRenamed("__uid", "uid").dropDuplicates(["uid", "start"])
    found = passages.groupBy(F.pmod("key", F.lit(shares))).applyInArrow(_repeats(length), "uid long, start long, end long")
    # a passage that very many documents share gives its edges one key: there, strings are spread by their own hashes
    strings = map_texts(placed(common), text, lambda: _strings(length), fields, ["__uid", "places"], beside=carry).drop("places").withColumnRenamed("__uid", "uid")
    strings = strings.repartition("key").sortWithinPartitions("key", "whole").mapInArrow(_compare, "uid long, start long, end long, key long, known boolean")
    covered = judged.where("known").unionByName(strings.where("known")).select("uid", "start", "end").unionByName(found)
    covered = covered.groupBy(F.col("uid").alias("__uid")).agg(F.collect_set(F.struct("start", "end")).alias("__covered"))

    def compute():
        def work(texts: Texts, part: pa.RecordBatch) -> dict:
            lists = part.column("__covered")
            owner = np.repeat(np.arange(len(part)), lists.value_lengths().fill_null(0).to_numpy())
            edges = np.zeros(len(texts.data) + 1, dtype=np.int64)
            if len(owner):
                start, end = (lists.flatten().field(k).to_numpy() for k in range(2))
                np.add.at(edges, texts.offsets[owner] + start, 1)
                np.add.at(edges, texts.offsets[owner] + end, -1)
            gone = np.cumsum(edges[:-1]) > 0
            spans = np.bincount(texts.owner(texts.segments(gone)[0]), minlength=len(texts))
            kept = Texts(texts.data[~gone], np.concatenate([[0], np.cumsum(texts.sums(~gone))]))
            return {
                "kept": pa.array([kept.bytes_of(i) for i in range(len(kept))], pa.binary()),
                "n_bytes": np.diff(texts.offsets),
                "n_removed": texts.sums(gone),
                "n_spans": spans,
            }

        return work

    joined = keyed.join(covered.hint("shuffle_hash"), "__uid", "left")
    return map_texts(joined, text, compute, "kept binary, n_bytes long, n_removed long, n_spans long", [*carry, "__uid", "__covered"]).drop("__uid", "__covered")
