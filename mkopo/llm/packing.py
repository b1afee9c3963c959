"""Packing: training sequences of fixed length with little padding and even cost.

Texts become token ids, every document ends with a separator, and its tokens are laid into
sequences. What a document has beyond whole sequences goes, most costly first, to the sequence
that costs least so far and still has room.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from mkopo.llm.texts import SegmentHash, Texts, free_memory, slices

#: Tokens that are packed together; they bound a task's memory, and all of a pool's sequences together lack less than one sequence.
POOL_TOKENS = 4 << 20
#: Words that a task remembers the ids of.
REMEMBERED = 1 << 18
SEPARATOR = 0

#: How byte-level vocabularies cut text into words, and the visible signs that they write for bytes.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_VISIBLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
BYTE_OF_SIGN = {chr(b): b for b in _VISIBLE} | {chr(0x100 + k): b for k, b in enumerate(sorted(set(range(256)) - set(_VISIBLE)))}

#: First bytes of signs that surely aren't white space.
_VISIBLE_NEXT = np.isin(np.arange(256), [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF8)])


_encoders: dict[str, WordEncoder] = {}


class WordEncoder:
    """Token ids of whole texts from a byte-level BPE file, the same as of the text in one piece.

    Such a tokenizer never joins a word with the space before the next one. So texts are cut
    where a visible sign follows a space, equal words are found by their hash, and only words
    that this process hasn't met are encoded.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        vocabulary, added = content["model"]["vocab"], [t["content"] for t in content["added_tokens"]]
        self.special = re.compile("|".join(map(re.escape, added)) or "(?!)")
        ranks = {bytes(BYTE_OF_SIGN[c] for c in token): i for token, i in vocabulary.items() if token not in added}
        # the same merges in a library that is quicker at short texts; it takes their order from the ids
        self.plain = tiktoken.Encoding(path, pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.size = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
        self.size[list(ranks.values())] = [len(token) for token in ranks]
        self.forget()

    def forget(self) -> None:
        """`number` has the number of a word by its hash; its ids stand in `ids` from starts[number] on."""
        self.number: dict[int, int] = {}
        self.ids, self.starts = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _encode(self, words: list[bytes]) -> tuple[list[np.ndarray], np.ndarray]:
        """Ids of the words, one after the other, and how many each has."""
        joined = b"".join(words).decode()
        if self.special.search(joined):
            ids = [self.tokenizer.encode(w.decode(), add_special_tokens=False).ids for w in words]
            return [np.array(x, dtype=np.uint32) for x in ids], np.array([len(x) for x in ids], dtype=np.int64)
        ids = self.plain.encode_to_numpy(joined, disallowed_special=())
        word_of = np.searchsorted(np.cumsum([len(w) for w in words]), np.cumsum(self.size[ids]))
        return [ids], np.bincount(word_of, minlength=len(words))

    def __call__(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, one after the other, and how many each text has."""
        data = texts.data
        cut = np.zeros(len(data) + 1, dtype=bool)
        cut[:-2] = (data[:-1] == 32) & _VISIBLE_NEXT[data[1:]]
        spaced = cut.copy()
        cut[texts.offsets] = True
        at = np.flatnonzero(cut)
        starts, ends = at[:-1], at[1:]
        keys, first, word = np.unique(SegmentHash(data)(starts, ends), return_index=True, return_inverse=True)
        if len(self.number) > REMEMBERED:
            self.forget()
        numbers = np.fromiter(map(self.number.get, keys.tolist(), repeat(-1)), np.int64, len(keys))
        new = np.flatnonzero(numbers < 0)
        # words after a space may be encoded in one go; those that begin a text would run into the one before
        new = new[np.argsort(~spaced[starts[first[new]]], kind="stable")]
        words = [data[a:b].tobytes() for a, b in zip(starts[first[new]].tolist(), ends[first[new]].tolist())]
        together = int(np.count_nonzero(spaced[starts[first[new]]]))
        groups = [self._encode(g) for g in (words[:together], *([w] for w in words[together:])) if g]
        numbers[new] = len(self.number) + np.arange(len(new))
        self.number.update(zip(keys[new].tolist(), numbers[new].tolist()))
        self.ids = np.concatenate([self.ids, *(x for ids, _ in groups for x in ids)])
        self.starts = np.append(self.starts, self.starts[-1] + np.cumsum(np.concatenate([np.zeros(0, np.int64), *(n for _, n in groups)])))
        numbers = numbers[word]
        n = self.starts[numbers + 1] - self.starts[numbers]
        running = np.concatenate([[0], np.cumsum(n)])
        ids = self.ids[np.repeat(self.starts[numbers] - running[:-1], n) + np.arange(running[-1])]
        text_ends = running[np.searchsorted(starts, texts.offsets)]
        return ids, np.diff(text_ends)


def pack(lengths: np.ndarray, capacity: int) -> Iterator[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) of documents with these lengths.

    A sequence's cost is its tokens plus, for each piece, the square of its length over the
    capacity, as attention stays within a document. A document is cut where it fills whole
    sequences, and where no sequence has room for all that is left of it.
    """
    sequence = 0
    for i, n in enumerate(lengths.tolist()):
        for start in range(0, n - capacity + 1, capacity):
            yield i, start, capacity, sequence, 0
            sequence += 1
    left = lengths % capacity
    room = np.full(-(-int(left.sum()) // capacity), capacity)
    cost = np.zeros(len(room))
    for i in np.argsort(-left, kind="stable")[: np.count_nonzero(left)].tolist():
        start, rest = int(lengths[i] - left[i]), int(left[i])
        while rest:
            fits = room >= rest
            to = int(np.argmin(np.where(fits, cost, np.inf))) if fits.any() else int(np.argmax(room))
            n = min(rest, int(room[to]))
            yield i, start, n, sequence + to, capacity - int(room[to])
            room[to] -= n
            cost[to] += n + n * n / capacity
            start, rest = start + n, rest - n


def pack_documents(docs: DataFrame, tokenizer: str, id: str = "doc_id", text: str = "text", capacity: int = 1024) -> DataFrame:
    """Rows (id, start, length, ids, doc_tokens, sequence_id, offset): pieces of documents in sequences.

    `ids` holds a piece's token ids as little-endian unsigned 32-bit numbers. Every document ends
    with the separator, so that null and empty texts are one token. Pieces of a sequence follow
    each other without gaps. `tokenizer` is the path of a byte-level BPE file, which each task
    opens. A sequence never spans tasks: each packs the documents that it reads, pool by pool.
    """
    key = docs.schema[id].dataType
    schema = T._parse_datatype_string("start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
    schema = T.StructType([T.StructField(id, key), *schema])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoders.get(tokenizer) or _encoders.setdefault(tokenizer, WordEncoder(tokenizer))
        next_sequence = TaskContext.get().partitionId() << 33
        pool: list[np.ndarray] = []
        keys: list[pa.Array] = []
        held = 0

        def flush() -> pa.RecordBatch:
            nonlocal next_sequence, pool, keys, held
            pieces = np.array(list(pack(np.array([len(x) for x in pool]), capacity)), dtype=np.int64).reshape(-1, 5)
            doc, start, length, sequence, offset = pieces.T
            ids = [pool[i][a : a + n].tobytes() for i, a, n in zip(doc.tolist(), start.tolist(), length.tolist())]
            out = pa.RecordBatch.from_arrays(
                [
                    pa.concat_arrays(keys).take(pa.array(doc)),
                    *map(pa.array, (start, length)),
                    pa.array(ids, pa.binary()),
                    *map(pa.array, (np.array([len(x) for x in pool])[doc], sequence + next_sequence, offset)),
                ],
                names=schema.names,
            )
            next_sequence += int(sequence.max()) + 1
            pool, keys, held = [], [], 0
            return out

        for batch in batches:
            for part in slices(batch, "__text"):
                ids, n = encode(Texts.of(part.column("__text")))
                ids = np.insert(ids, np.cumsum(n), SEPARATOR).astype("<u4")
                pool += np.split(ids, np.cumsum(n + 1)[:-1])
                keys.append(part.column(id))
                held += len(ids)
                if held >= POOL_TOKENS:
                    yield flush()
        if pool:
            yield flush()
        encode.forget()
        free_memory()

    return docs.select(F.col(f"`{id}`"), F.col(f"`{text}`").cast("string").alias("__text")).mapInArrow(run, schema)
