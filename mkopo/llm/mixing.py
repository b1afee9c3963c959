"""Mixing: how many words of each document a training mix takes, so that sources have their target weights.

A source whose target exceeds its size is first taken whole as often as it fits: complete epochs.
What is left of the target is filled by weighted sampling without replacement: every document
draws an exponential key that its quality divides, and documents are taken in order of their keys
until the budget is spent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Ranges that the keys of a source are dealt to; sizes are summed by range first, so that no task orders a whole source.
KEY_RANGES = 1024


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Adds `target` to rows (source, source_size): `share` of all sizes, split by weight.

    Sources get the weights in turn, ordered by name with null last. A target stops at `most`
    times its source's size, and the others share the excess by weight. All sources then stand at
    one level, target = level * weight, or at their stop. Ordered by the level that they
    stop at, the level follows from running sums, over one row for each source.
    """
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    rows = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1).cast("double"))
    rows = rows.withColumns({"stop": F.col("source_size") * float(most), "stop_level": F.col("source_size") * float(most) / F.col("weight")})
    ordered = Window.orderBy("stop_level", F.col("source").asc_nulls_last())
    before, after = ordered.rowsBetween(Window.unboundedPreceding, -1), ordered.rowsBetween(0, Window.unboundedFollowing)
    budget = F.sum("source_size").over(Window.partitionBy()) * float(share)
    level = (budget - F.coalesce(F.sum("stop").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    rows = rows.withColumn("level", level).withColumn("level", F.max(F.when(F.col("level") <= F.col("stop_level"), F.col("level"))).over(Window.partitionBy()))
    return rows.select("source", "source_size", F.coalesce(F.least(F.col("level") * F.col("weight"), "stop"), "stop").alias("target"))


def mix_sources(
    docs: DataFrame,
    size: str,
    quality: Column,
    id: str = "doc_id",
    source: str = "source",
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    most: float = 2,
    seed: int = 0,
) -> DataFrame:
    """Rows (id, size, source_size, target, taken): the words that the mix takes of each document, repeats counted.

    `size` names the column with a document's words (null: 0) and `quality` is its positive weight
    (null: 1): a document twice as good is twice as likely to be the next one taken. Of the last
    document that a source's budget reaches, only the first words are taken, so that a source
    gives its target to the word. The keys follow from id and seed alone, so that reruns agree;
    repeated ids share a key and are taken one after the other, the smaller first. Columns of other names are ignored.
    """
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(f"`{id}`")), 11) + 0.5) / float(1 << 53)
    # u ** (1 / quality) falls where the exponential key -ln(u) / quality grows, and lies between 0 and 1
    key = 1 - F.pow(uniform, 1 / F.greatest(F.coalesce(quality, F.lit(1.0)), F.lit(1e-3)))
    drawn = docs.select(
        F.col(f"`{id}`").alias("id"),
        F.col(f"`{source}`").alias("source"),
        F.coalesce(F.col(f"`{size}`"), F.lit(0)).cast("long").alias("size"),
        key.alias("key"),
    )
    # the texts are read once; all that follows needs these four columns
    drawn = drawn.withColumn("range", F.least(F.floor(F.col("key") * KEY_RANGES), F.lit(KEY_RANGES - 1)).cast("int")).checkpoint()

    ranges = drawn.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    targets = source_targets(ranges.groupBy("source").agg(F.sum("range_size").alias("source_size")), weights, share, most)
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumn("before_range", F.coalesce(F.sum("range_size").over(earlier), F.lit(0)))
    plan = ranges.alias("r").join(targets.alias("t"), F.expr("r.source <=> t.source")).select("r.source", "range", "before_range", "source_size", "target")

    in_range = Window.partitionBy("source", "range").orderBy("key", "id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = drawn.withColumn("before", F.coalesce(F.sum("size").over(in_range), F.lit(0)))
    rows = placed.alias("d").join(plan.alias("p"), F.expr("d.source <=> p.source and d.range = p.range"))
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    budget = F.round("target").cast("long") - epochs * F.col("source_size")
    part = F.greatest(F.lit(0), F.least("size", budget - F.col("before_range") - F.col("before")))
    return rows.select(F.col("id").alias(id), "size", "source_size", "target", (epochs * F.col("size") + part).cast("long").alias("taken"))
