"""Spelling variants: frequent words and the rare ones that differ from them by one letter.

One inserted, deleted or replaced letter changes few letter counts: the squared distance between
the counts of two such words is 1 or 2. The distances of a block of words come from one matrix
product, and only pairs within 2 are compared letter by letter.

Blocks hold few words, however many there are in all. Two words that differ in one place are equal
before and after it, so they share the half of the word without that place. Words are dealt out by
length and by each half. Where a half is so common that its block would be large, the other half is
halved again, and so on: the words of a block then agree everywhere but in a short gap, and no pair is lost.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD_LETTERS = "A-Za-zÀ-ÿ"
LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
#: Different words that a task holds before it sends their counts on.
HELD_WORDS = 1 << 18
#: Most words that share a key before the key is made longer, and rows that one task joins at once.
CROWDED = 4096
BLOCK_ROWS = 1 << 14
#: Rows of a block that are multiplied with the others at a time.
STRIP = 1024


def count_words(docs: DataFrame, text: str, min_letters: int) -> DataFrame:
    """Rows (word, n): runs of letters with A-Z lowered, of `min_letters` or more, and how often they stand in all texts."""
    run = re.compile(f"[{WORD_LETTERS}]{{{min_letters},}}")

    def flush(seen: Counter) -> pa.RecordBatch:
        rows = pa.RecordBatch.from_arrays([pa.array([w.translate(LOWER) for w in seen], pa.string()), pa.array(seen.values(), pa.int64())], names=["word", "n"])
        seen.clear()
        return rows

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for value in batch.column(0):
                seen.update(run.findall(value.as_py() or ""))
                if len(seen) > HELD_WORDS:
                    yield flush(seen)
        yield flush(seen)

    partial = docs.select(F.col(f"`{text}`").cast("string")).mapInArrow(count, "word string, n long")
    return partial.groupBy("word").agg(F.sum("n").alias("n"))


def _keyed(gaps: DataFrame) -> DataFrame:
    """Adds `key`: what a word has before and after its gap. `size` is the length of the shorter word of a pair."""
    around = F.xxhash64("size", "start", "end", F.substring("word", F.lit(1), F.col("start")), F.right("word", F.col("size") - F.col("end")))
    return gaps.withColumn("key", around)


def _halved(gaps: DataFrame) -> DataFrame:
    middle = F.floor((F.col("start") + F.col("end")) / 2).cast("int")
    halves = F.array(F.struct("start", middle.alias("end")), F.struct(middle.alias("start"), "end"))
    return _keyed(gaps.select("word", "n", "size", F.inline(halves)))


def _gaps(words: DataFrame, min_letters: int) -> DataFrame:
    """Rows (word, n, size, start, end, key); words one letter apart share a key, and few words do."""
    length = F.char_length("word")
    whole = words.select("word", "n", F.explode(F.array(length, length - 1)).alias("size")).where(F.col("size") >= min_letters)
    gaps = _halved(whole.select("*", F.lit(0).alias("start"), F.col("size").alias("end")))
    done = None
    while True:
        crowded = gaps.where("end - start > 1").groupBy("key").count().where(F.col("count") > CROWDED).select("key").checkpoint()
        if crowded.isEmpty():
            return gaps if done is None else done.unionByName(gaps)
        fine = gaps.join(crowded, "key", "left_anti").select(gaps.columns)
        done = fine if done is None else done.unionByName(fine)
        gaps = _halved(gaps.join(crowded, "key", "left_semi")).checkpoint()


def _letter_counts(words: list[str]) -> np.ndarray:
    """One row for each word and one column for each letter that occurs."""
    letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    lengths = np.array([len(w) for w in words])
    values, letter = np.unique(letters, return_inverse=True)
    cells = np.bincount(np.repeat(np.arange(len(words)), lengths) * len(values) + letter, minlength=len(words) * len(values))
    # whole numbers up to the square of the longest word stay exact
    return cells.reshape(len(words), len(values)).astype(np.float32 if lengths.max() < 4096 else np.float64)


def one_letter_apart(short: str, long: str) -> bool:
    """Whether one insertion into `short`, or one replacement in a word of the same length, gives `long`."""
    at = next((i for i, (a, b) in enumerate(zip(short, long)) if a != b), len(short))
    return short[at + (len(short) == len(long)) :] == long[at + 1 :] and short != long


def near_pairs(size: np.ndarray, key: np.ndarray, words: list[str]) -> Iterator[tuple[int, int]]:
    """Positions of the words that share a key and are one letter apart, the shorter one first."""
    lengths = np.array([len(w) for w in words])
    for shorter in np.unique(size):
        rows = np.flatnonzero(size == shorter)
        rows = rows[np.argsort(lengths[rows], kind="stable")]
        counts = _letter_counts([words[i] for i in rows])
        squares = (counts * counts).sum(axis=1)
        n_short = int(np.count_nonzero(lengths[rows] == shorter))
        for at in range(0, n_short, STRIP):
            strip = slice(at, min(at + STRIP, n_short))
            distance = squares[strip, None] + squares[at:] - 2 * (counts[strip] @ counts[at:].T)
            a, b = np.nonzero((distance >= 1) & (distance <= 2))
            a, b = rows[a + at], rows[b + at]
            # within the strip, pairs of the same length come up twice
            chosen = (key[a] == key[b]) & ((lengths[a] < lengths[b]) | (a < b))
            yield from ((i, j) for i, j in zip(a[chosen].tolist(), b[chosen].tolist()) if one_letter_apart(words[i], words[j]))


def _join_block(rows: pa.Table) -> pa.Table:
    words = rows["word"].to_pylist()
    pairs = np.array(list(near_pairs(rows["size"].to_numpy(), rows["key"].to_numpy(), words)), dtype=np.int64).reshape(-1, 2)
    a, b = rows.select(["word", "n"]).take(pairs[:, 0]), rows.select(["word", "n"]).take(pairs[:, 1])
    return pa.table([a["word"], a["n"], b["word"], b["n"]], names=["word", "n", "near", "near_n"])


def near_words(words: DataFrame, min_letters: int) -> DataFrame:
    """Rows (word, n, near, near_n) for all words of `words` (word, n) that are one letter apart, in both directions."""
    gaps = _gaps(words, min_letters)
    blocks = max(1, words.count() * 4 // BLOCK_ROWS)
    schema = "word string, n long, near string, near_n long"
    pairs = gaps.select("word", "n", "size", "key", F.pmod("key", F.lit(blocks)).alias("block")).groupBy("block").applyInArrow(_join_block, schema).distinct()
    return pairs.selectExpr("inline(array(struct(word, n, near, near_n), struct(near as word, near_n as n, word as near, n as near_n)))")


def _roots(forms: DataFrame) -> DataFrame:
    """Follows rows (word, root) until each root has no form of its own; every round doubles the steps taken."""
    while True:
        forms = forms.checkpoint()
        further = forms.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = forms.join(further, "root")
        if longer.isEmpty():
            return forms
        forms = forms.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))


def group_spellings(docs: DataFrame, text: str = "text", min_letters: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """Rows (word, form, root, n, n_near, form_n) for all words of `min_letters` or more found `min_count` times or more.

    Words are runs of Latin letters in the whole texts, with A-Z lowered; null texts have none. `n_near` counts the
    other words one letter apart. `form` is the most frequent of them (ties: the first in code-point
    order) if it is at least `ratio` times as frequent as the word, and `form_n` is its count; else both
    are null. `root` is where the forms of forms end, or the word itself. A table without such words gives no rows.
    """
    words = count_words(docs, text, min_letters).where(F.col("n") >= min_count).checkpoint()
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near"))
    near = near_words(words, min_letters).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    frequent = -F.col("best.rank") >= ratio * F.col("n")
    found = words.join(near, "word", "left").select(
        "word",
        F.when(frequent, F.col("best.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(frequent, -F.col("best.rank")).alias("form_n"),
    ).checkpoint()
    roots = _roots(found.where("form is not null").select("word", F.col("form").alias("root")))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
