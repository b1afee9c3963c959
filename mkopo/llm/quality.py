"""Quality rules: which documents read like the trusted ones.

Every document gets the log-likelihood ratio of its hashed character n-grams between two
multinomials: one of trusted documents, one of the whole corpus. Divided by the number of
n-grams, the ratio doesn't depend on the length, and one fixed threshold judges all documents.
Plain rules about repetition and length stand beside it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mkopo.llm.texts import SegmentHash, Texts, WHITE_SPACE, map_texts, mix, slices

NGRAM_BYTES = 4
BUCKET_BITS = 16
#: Weight of the corpus in the smoothed target.
PRIOR = 0.01
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
#: A weight of 1 nat in the whole numbers that scores are summed in; whole sums don't depend on their order.
UNIT = 1 << 20


@dataclass(frozen=True)
class QualityLimits:
    """Limits that a kept document respects."""

    #: Fewer words than this fail.
    min_words: int = 10
    #: Highest percentage of words that stand in a repeated window of words.
    max_repeated_percent: int = 20
    #: Words in such a window.
    window: int = 5
    #: Lowest log-likelihood ratio per n-gram, in nats.
    min_ratio: float = -0.7


def ngram_buckets(texts: Texts) -> np.ndarray:
    """Bucket of the n-gram that starts at each byte; the last bucket stands for those that leave their text."""
    data = np.concatenate([texts.data, np.zeros(NGRAM_BYTES, np.uint8)]).astype(np.uint32)
    n = len(texts.data)
    gram = np.zeros(n, dtype=np.uint32)
    for k in range(NGRAM_BYTES):
        gram |= data[k : n + k] << np.uint32(8 * k)
    bucket = ((gram * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS)).astype(np.int32)
    for k in range(1, NGRAM_BYTES):
        late = texts.offsets[1:] - k
        bucket[late[late >= texts.offsets[:-1]]] = 1 << BUCKET_BITS
    return bucket


def ngram_counts(docs: DataFrame, text: str, trusted: str) -> DataFrame:
    """Rows (bucket, corpus, target): n-grams of all documents, and of those where `trusted` is true.

    A task sends one row for each bucket that it has seen, however many documents it reads.
    """

    def count(batches):
        size = (1 << BUCKET_BITS) + 1
        corpus, target = np.zeros(size, np.int64), np.zeros(size, np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                texts = Texts.of(part.column("text"))
                bucket = ngram_buckets(texts)
                corpus += np.bincount(bucket, minlength=size)
                chosen = part.column("trusted").to_numpy(zero_copy_only=False).astype(bool)
                if chosen.any():
                    target += np.bincount(bucket[np.repeat(chosen, np.diff(texts.offsets))], minlength=size)
        seen = np.flatnonzero(corpus[:-1])
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(corpus[seen]), pa.array(target[seen])], names=["bucket", "corpus", "target"])

    source = docs.select(F.col(text).cast("string").alias("text"), F.coalesce(F.col(trusted), F.lit(False)).alias("trusted"))
    partial = source.mapInArrow(count, "bucket long, corpus long, target long")
    return partial.groupBy("bucket").agg(F.sum("corpus").alias("corpus"), F.sum("target").alias("target"))


def ngram_weights(counts: DataFrame) -> np.ndarray:
    """Log ratio of each bucket's smoothed shares in target and corpus. The table has a fixed size at any corpus size."""
    size = 1 << BUCKET_BITS
    corpus, target = np.zeros(size), np.zeros(size)
    for row in counts.collect():
        corpus[row.bucket], target[row.bucket] = row.corpus, row.target
    if not target.sum():
        return np.zeros(size + 1, np.int64)
    # the corpus share is the prior of the target, with a fixed part of its weight at any size
    share = (corpus + 1) / (corpus.sum() + size)
    ratio = np.log((target / target.sum() + PRIOR * share) / (1 + PRIOR)) - np.log(share)
    return np.append(np.rint(ratio * UNIT), 0).astype(np.int64)


def trusted_sample(labels: DataFrame, rows: int = 20_000) -> DataFrame:
    """Ids of at most `rows` documents labelled as good and not toxic, those with the lowest hash of their id."""
    good = labels.where("quality = 1 and toxic = 0 and doc_id is not null").select("doc_id").distinct()
    return good.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)


def repeated_words(texts: Texts, starts: np.ndarray, ends: np.ndarray, hashes: SegmentHash, window: int) -> np.ndarray:
    """Per document, the words that stand in a window of words found at least twice in it."""
    n = len(starts) - window + 1
    covered = np.zeros(len(starts) + 1, dtype=np.int64)
    owner = texts.owner(starts)
    if n > 0:
        word = hashes(starts, ends)
        key = np.zeros(n, dtype=np.uint64)
        for k in range(window):
            key = key * np.uint64(0x9E3779B97F4A7C15) + word[k : n + k]
        whole = np.flatnonzero(owner[:n] == owner[window - 1 :])
        key = mix(key[whole] + owner[whole].astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
        order = np.argsort(key)
        key = key[order]
        same = np.zeros(len(key) + 1, dtype=bool)
        same[1:-1] = key[1:] == key[:-1]
        at = whole[order[same[1:] | same[:-1]]]
        np.add.at(covered, at, 1)
        np.add.at(covered, at + window, -1)
    return np.bincount(owner[np.cumsum(covered[:-1]) > 0], minlength=len(texts))


def repeated_lines(texts: Texts, hashes: SegmentHash) -> np.ndarray:
    """Per document, its lines with a word that equal an earlier one."""
    owner, starts, ends = texts.lines()
    marks = np.concatenate([[0], np.cumsum(~WHITE_SPACE[texts.data])])
    worded = marks[ends] > marks[starts]
    owner, starts, ends = owner[worded], starts[worded], ends[worded]
    key = mix(hashes(starts, ends) + owner.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    _, first = np.unique(key, return_index=True)
    return np.bincount(owner, minlength=len(texts)) - np.bincount(owner[first], minlength=len(texts))


def judge(docs: DataFrame, weights: np.ndarray, text: str = "text", limits: QualityLimits = QualityLimits(), carry: list[str] | None = None) -> DataFrame:
    """Adds the counts, the ratio and `kept` to each document; `carry` lists the input columns to keep (all).

    A null text counts as empty and fails for its few words. Repeated rows are judged alike.
    Without trusted documents every ratio is 0, so the plain rules alone decide.
    """
    held = docs.sparkSession.sparkContext.broadcast(weights)

    def compute():
        weight = held.value

        def work(texts: Texts, _) -> dict:
            starts, ends = texts.words()
            hashes = SegmentHash(texts.data)
            n_words = np.bincount(texts.owner(starts), minlength=len(texts))
            repeated = repeated_words(texts, starts, ends, hashes, limits.window)
            grams = np.maximum(np.diff(texts.offsets) - NGRAM_BYTES + 1, 1)
            ratio = texts.sums(weight[ngram_buckets(texts)]) / UNIT / grams
            failed = (n_words < limits.min_words) | (100 * repeated > limits.max_repeated_percent * n_words)
            return {
                "n_words": n_words,
                "word_chars": texts.sums(((texts.data & 0xC0) != 0x80) & ~WHITE_SPACE[texts.data]),
                "n_symbols": texts.sums(SYMBOLS[texts.data]),
                "n_dup_lines": repeated_lines(texts, hashes),
                "n_repeat_words": repeated,
                "base_failed": failed,
                "kept": ~failed & (ratio >= limits.min_ratio),
                "log_ratio": ratio,
            }

        return work

    fields = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean, log_ratio double"
    return map_texts(docs, text, compute, fields, docs.columns if carry is None else carry)


def quality_weights(docs: DataFrame, labels: DataFrame, text: str = "text") -> np.ndarray:
    """Weights from all documents and a bounded sample of trusted ones."""
    chosen = trusted_sample(labels).withColumn("__trusted", F.lit(True))
    marked = docs.select("doc_id", text).join(F.broadcast(chosen), "doc_id", "left")
    return ngram_weights(ngram_counts(marked, text, "__trusted"))
