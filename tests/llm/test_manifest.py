"""The Merkle manifest against a tree built in one piece."""

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from mkopo.llm.manifest import check_documents

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, found string"


def digest(parts):
    return sha256("".join(parts).encode()).hexdigest()


def record(values):
    return digest("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)


def tree(nodes):
    """The root, and for each node its siblings on the way there."""
    paths, level, at = [[] for _ in nodes], list(nodes), list(range(len(nodes)))
    while len(level) > 1:
        for path, i in zip(paths, at):
            first = i - i % 3
            path.append((level[first:i], level[i + 1 : first + 3]))
        at = [i // 3 for i in at]
        level = [digest(level[i : i + 3]) for i in range(0, len(level), 3)]
    return level[0], paths


def expected(rows):
    by_source = {}
    for row in rows:
        by_source.setdefault(row[1], []).append(row)
    order = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for s in order:
        by_source[s].sort(key=lambda r: (r[0] is not None, r[0] or 0, record(r[:5]), record([*r[:4], r[5]])))
        trees[s] = tree([record(r[:5]) for r in by_source[s]])
    root, above = tree([trees[s][0] for s in order])
    for s, upper in zip(order, above):
        for row, path in zip(by_source[s], trees[s][1]):
            folded = record([*row[:4], row[5]])
            for left, right in path + upper:
                folded = digest([*left, folded, *right])
            siblings = [d for left, right in path + upper for d in (*left, *right)]
            yield row[0], record(row[:5]), trees[s][0], root, digest(siblings), folded, folded == root


@pytest.mark.parametrize("height", [1, 2, 7])
def test_manifest_equals_a_tree_built_at_once(spark, height):
    random.seed(3)
    sources = ["a"] * 60 + ["b", "é", None, None, "", "Z", "a b"]
    rows = []
    for i in range(150):
        text = random.choice([None, "", "é\nx", f"line {i}\nmore"])
        rows.append((random.randrange(10**12), random.choice(sources), random.choice([None, "en"]), random.choice([None, 7]), text, text if i % 3 else text and text.replace("\n", "")))
    rows += [rows[5], (rows[6][0], "a", None, None, "other", "other"), (None, "b", None, None, None, "was null")]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("root", F.lit("clash"))
    found = check_documents(docs, {"text": "found"}, height=height).collect()
    assert sorted(map(tuple, found), key=str) == sorted(expected(rows), key=str)


def test_manifest_of_one_document_and_of_none(spark):
    one = spark.createDataFrame([(1, "s", None, None, "t", "t")], SCHEMA)
    row = check_documents(one, {"text": "found"}).first()
    assert row.leaf == row.subroot == row.root == row.folded_root and row.proof_sha256 == digest([]) and row.verified
    assert check_documents(one.where("false"), {"text": "found"}).count() == 0
