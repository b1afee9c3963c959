"""Spelling variants against a comparison of all pairs of words."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from mkopo.llm import spelling


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(texts, ratio):
    lower = lambda w: re.sub("[A-Z]", lambda m: m[0].lower(), w)
    count = Counter(lower(w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    words = {w: n for w, n in count.items() if len(w) >= 7 and n >= 2}
    close = {w: [v for v in words if near(w, v)] for w in words}
    form = {}
    for w, n in words.items():
        best = min(close[w], key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= ratio * n else None
    for w, n in words.items():
        root = w
        while form[root]:
            root = form[root]
        yield w, form[w], root, n, len(close[w]), form[w] and words[form[w]]


def made_up_texts(seed):
    """Frequent words, some with letters changed, and long words that begin alike."""
    random.seed(seed)
    bases = ["".join(random.choices("abÀé", k=random.choice([6, 7, 8, 12]))) for _ in range(12)] + ["prefix" * 4 + c for c in "abcé"]
    for _ in range(500):
        word = random.choice(bases[: random.choice([3, 16])])
        if random.random() < 0.3:
            at = random.randrange(len(word))
            word = word[:at] + random.choice(["", "x", "Y", "é", word[at] * 2]) + word[at + 1 :]
        yield " ".join([word] * random.choice([1, 2, 2, 30])) + random.choice([" ", "9", "\n", "ı"]) + word.upper()


@pytest.mark.parametrize("crowded", [4096, 3])
def test_variants_equal_a_comparison_of_all_pairs(spark, monkeypatch, crowded):
    monkeypatch.setattr(spelling, "CROWDED", crowded)
    monkeypatch.setattr(spelling, "BLOCK_ROWS", 200)
    texts = [*made_up_texts(1), None, "", "short", "once upon", "q" * 9000 + " " + "q" * 9001, "q" * 9000 + " " + "q" * 9001]
    docs = spark.createDataFrame([(t,) for t in texts], "text string").withColumn("word", F.lit("clash"))
    found = spelling.group_spellings(docs, ratio=3).collect()
    assert sorted(map(tuple, found), key=str) == sorted(expected(texts, 3), key=str)
    assert any(r.root != r.form for r in found if r.form)


def test_pairs_of_a_block_larger_than_a_strip(monkeypatch):
    monkeypatch.setattr(spelling, "STRIP", 7)
    random.seed(2)
    words = sorted({"".join(random.choices("abc", k=random.choice([7, 8]))) for _ in range(300)})
    size, key = np.full(len(words), 7), np.zeros(len(words))
    found = [tuple(sorted((words[i], words[j]))) for i, j in spelling.near_pairs(size, key, words)]
    same = [(a, b) for a in words for b in words if a < b and near(a, b) and min(len(a), len(b)) == 7]
    assert sorted(found) == sorted(same)


def test_texts_without_words(spark):
    assert spelling.group_spellings(spark.createDataFrame([("short",), (None,)], "text string")).count() == 0
    assert spelling.group_spellings(spark.createDataFrame([], "text string")).count() == 0
