"""Mixing: targets against repeated sharing of the excess, and the laws of the words taken."""

import random

import pytest
from pyspark.sql import functions as F

from mkopo.llm import mixing

SCHEMA = "doc_id long, source string, size long, quality double"


def targets(sizes, weights, share, most):
    """Shares the budget by weight, stops sources at their most, and shares again what is left."""
    order = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    fixed, budget = {}, share * sum(sizes.values())
    while len(fixed) < len(sizes):
        left = budget - sum(fixed.values())
        free = sum(w for s, w in weight.items() if s not in fixed)
        above = [s for s in sizes if s not in fixed and left * weight[s] / free > most * sizes[s]]
        if not above:
            return fixed | {s: left * weight[s] / free for s in sizes if s not in fixed}
        fixed |= {s: most * sizes[s] for s in above}
    return fixed


@pytest.mark.parametrize("seed", [0, 1, 2])
def test_sources_reach_their_targets(spark, monkeypatch, seed):
    monkeypatch.setattr(mixing, "KEY_RANGES", 7)
    random.seed(seed)
    sources = [None, "", "a", "b", "é", "B", "c", "hot", "hot", "hot", "hot"]
    rows = [(i // 2 if i < 20 else i, random.choice(sources), random.choice([None, 0, 1, 5, 80, 3000]), random.choice([None, 0.0, 0.3, 1.0, 2.0])) for i in range(400)]
    rows += [(900, "wordless", 0, 1.0), (None, "a", 5, 1.0)]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("target", F.lit("clash"))
    sizes = {}
    for _, source, size, _ in rows:
        sizes[source] = sizes.get(source, 0) + (size or 0)
    expected = targets(sizes, (3, 1, 2), 1.5, 2)
    all_rows = mixing.mix_sources(docs, "size", F.col("quality")).collect()
    assert len(all_rows) == len(rows)
    by_target = {}
    for r in all_rows:
        assert 0 <= r.taken <= 2 * r["size"]
        assert r.taken >= r.target // max(r.source_size, 1) * r["size"] or r.source_size == 0
        by_target.setdefault((r.source_size, round(r.target, 6)), [0])[0] += r.taken
    assert sum(n for (n,) in by_target.values()) == pytest.approx(1.5 * sum(sizes.values()), abs=len(sizes))
    assert {(sizes[s], round(t, 6)) for s, t in expected.items()} == set(by_target)
    assert sorted(map(str, all_rows)) == sorted(map(str, mixing.mix_sources(docs.repartition(5), "size", F.col("quality")).collect()))


def test_good_documents_come_first(spark):
    rows = [(i, "s" if i % 4 else "big", 10, 4.0 if i % 2 else 0.25) for i in range(4000)]
    taken = mixing.mix_sources(spark.createDataFrame(rows, SCHEMA), "size", F.col("quality"), weights=(1, 1), share=0.5).toPandas()
    odd = taken[taken.doc_id % 2 == 1].taken.sum()
    assert odd > 2 * taken[taken.doc_id % 4 == 2].taken.sum()


def test_mix_of_an_empty_table(spark):
    assert mixing.mix_sources(spark.createDataFrame([], SCHEMA), "size", F.col("quality")).count() == 0
