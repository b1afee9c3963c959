"""Sharding: documents dealt to shards of equal size, copies of a text together.

Balanced label propagation: a document's label is its shard, and in every round linked documents
move to the shard where most of their neighbours are, as far as that shard has room or gives up as
many for theirs. Documents without links fill the gaps.

Copies of one text in one shard are alike, so a round moves counts of them: the tables that are
joined have one row for each text and shard, even where a third of all documents are copies.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Parts of a shard that are numbered on their own, so that no task sees a whole shard.
PARTS = 256
#: Copies that move together or not at all.
SMALL = 64


def _chance(*of: Column) -> Column:
    """A number from 0 to 1 that depends on the values only."""
    return F.pmod(F.xxhash64(*of), F.lit(1 << 30)) / F.lit(float(1 << 30))


def propagate(cells: DataFrame, shards: int, capacity: int, round: int) -> DataFrame:
    """One round over rows (link, shard, n): n linked documents of a group are in a shard."""
    loads = cells.groupBy("shard").agg(F.greatest(F.lit(capacity) - F.sum("n"), F.lit(0)).alias("free"))
    everywhere = cells.sparkSession.range(shards).select(F.col("id").cast("int").alias("shard"))
    free = F.broadcast(everywhere.join(loads, "shard", "left").fillna(capacity, "free"))  # one row for each shard
    pull = F.struct("n", _chance("link", "shard").alias("tie"))
    seen = cells.withColumn("pull", pull).join(free, "shard")
    roomy = F.when((F.col("free") > 0) | (F.col("n") <= SMALL), F.struct("pull", "shard"))
    goals = seen.groupBy("link").agg(F.max(roomy).alias("goal")).where("goal is not null")
    moves = seen.drop("free").join(goals, "link").where(F.col("pull") < F.col("goal.pull"))
    moves = moves.select("link", "shard", "n", F.col("goal.shard").alias("to"))
    # two shards swap as many documents as both want to; what room there is goes to all who ask in proportion
    pairs = moves.groupBy("shard", "to").agg(F.sum("n").alias("there"))  # one row for two shards at most
    back = pairs.select(F.col("to").alias("shard"), F.col("shard").alias("to"), F.col("there").alias("back"))
    asked = pairs.groupBy("to").agg(F.sum("there").alias("asked")).join(free.withColumnRenamed("shard", "to"), "to")
    share = F.least("there", F.coalesce("back", F.lit(0))) / F.col("there") + F.col("free") / F.col("asked")
    quota = F.broadcast(pairs.join(back, ["shard", "to"], "left").join(asked, "to").select("shard", "to", F.least(share, F.lit(1.0)).alias("quota")))
    whole = F.when(_chance("link", F.lit(round)) < F.col("quota"), F.col("n")).otherwise(0)
    moved = moves.join(quota, ["shard", "to"]).withColumn("n", F.when(F.col("n") <= SMALL, whole).otherwise(F.floor(F.col("n") * F.col("quota")))).where("n > 0")
    changes = cells.unionByName(moved.select("link", "shard", (-F.col("n")).alias("n"))).unionByName(moved.select("link", F.col("to").alias("shard"), "n"))
    return changes.groupBy("link", "shard").agg(F.sum("n").alias("n")).where("n > 0")


def place(docs: DataFrame, shards: int, rounds: int) -> DataFrame:
    """Adds `shard` and `linked` to rows with `key` and `link`; shards have room, but aren't even yet."""
    start = docs.withColumn("shard", F.pmod(F.xxhash64("key", "link"), F.lit(shards)).cast("int"))
    cells = start.groupBy("link", "shard").agg(F.count(F.lit(1)).alias("n"))
    groups = cells.groupBy("link").agg(F.sum("n").alias("all")).where(F.col("all") > 1).drop("all")
    cells = cells.join(groups, "link").checkpoint()
    capacity = -(-docs.count() // shards)
    for k in range(rounds):
        cells = propagate(cells, shards, capacity, k).checkpoint()
    # a group's documents are dealt to its shards in the proportion that the rounds found
    plan = cells.groupBy("link").agg(F.sort_array(F.collect_list(F.struct("shard", "n"))).alias("cells"), F.sum("n").alias("all"))
    draw = _chance("key", F.lit("place")) * F.col("all")
    step = lambda s, c: F.struct((s.left - c.n).alias("left"), F.when(s.left >= 0, c.shard).otherwise(s.shard).alias("shard"))
    drawn = F.aggregate("cells", F.struct(draw.alias("left"), F.lit(0).alias("shard")), step, lambda s: s.shard)
    return start.join(plan, "link", "left").withColumns({"shard": F.coalesce(drawn, "shard"), "linked": F.col("all").isNotNull()}).drop("cells", "all")


def even_out(docs: DataFrame, shards: int) -> DataFrame:
    """Adds `slot`, numbers each shard from 0, and moves what is too much, unlinked documents first, until counts differ by one at most."""
    part = F.pmod(F.xxhash64("key", "link"), F.lit(PARTS)) + F.when(F.col("linked"), 0).otherwise(PARTS)
    docs = docs.withColumn("part", part.cast("int"))
    counts = {(r.shard, r.part): r["count"] for r in docs.groupBy("shard", "part").count().collect()}  # a fixed number of rows
    before, held = [], []
    for s in range(shards):
        running = 0
        for p in range(2 * PARTS):
            if (s, p) in counts:
                before.append((s, p, running))
                running += counts[s, p]
        held.append(running)
    total = sum(held)
    goal = [total // shards + (s < total % shards) for s in range(shards)]
    offsets = docs.sparkSession.createDataFrame(before, "shard int, part int, before long")
    numbered = docs.selectExpr("*", "row_number() over (partition by shard, part order by key, link) - 1 as n")
    numbered = numbered.join(F.broadcast(offsets), ["shard", "part"]).withColumn("slot", F.col("n") + F.col("before"))
    # rows past a shard's goal are numbered through and take the free slots of other shards in order
    extra, free, at, to = F.lit(None).cast("long"), [], 0, 0
    for s in range(shards):
        over = max(held[s] - goal[s], 0)
        extra = F.when((F.col("shard") == s) & (F.col("slot") >= goal[s]), F.col("slot") - goal[s] + at).otherwise(extra)
        at += over
        if held[s] < goal[s]:
            free.append((to, to + goal[s] - held[s], s, held[s]))
            to += goal[s] - held[s]
    numbered = numbered.withColumn("extra", extra)
    pick = lambda value, own: reduce(lambda c, f: F.when((F.col("extra") >= f[0]) & (F.col("extra") < f[1]), value(f)).otherwise(c), free, F.col(own))
    return numbered.withColumns({"shard": pick(lambda f: F.lit(f[2]), "shard"), "slot": pick(lambda f: F.col("extra") - f[0] + f[3], "slot")}).drop("part", "n", "before", "extra")


def shard_documents(docs: DataFrame, id: str = "doc_id", text: str = "text", shards: int = 16, rounds: int = 4) -> DataFrame:
    """Rows (id, size, text_crc32, shard, slot): every document's place.

    Shards hold equally many documents, give or take one, and slots number them from 0. Equal
    texts are linked, null and empty ones too. A group of copies larger than a shard fills whole
    shards as far as they have room. `size` is the text's UTF-8 bytes plus one.
    """
    whole = F.coalesce(F.col(f"`{text}`").cast("string"), F.lit(""))
    rows = docs.select(
        F.col(f"`{id}`").alias("key"),
        (F.octet_length(whole) + F.lit(1)).cast("long").alias("size"),
        F.crc32(whole).alias("text_crc32"),
        F.md5(whole).alias("link"),
    ).checkpoint()
    return even_out(place(rows, shards, rounds), shards).select(F.col("key").alias(id), "size", "text_crc32", "shard", "slot")
