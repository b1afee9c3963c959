"""Dataset manifest: a Merkle tree over all documents that tells which ones a copy has changed.

Every document is a leaf. Leaves of a source, ordered by id, are hashed in runs of `FANOUT` until one
node is left, the source's subroot, and subroots are hashed to the root in the same way. The tree
is persistent: a changed leaf makes a version of its own that copies only the nodes above the leaf
and shares all others, so the root of each version costs one path and not one tree.

Leaves are dealt out in aligned blocks of neighbours, whose lower levels one task computes.
The blocks' own nodes are the leaves of the next levels, so that every pass has a fraction of the
nodes of the one before. Versions begin in the block of their leaf and go on above it along the path that
is handed down to each block.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

FANOUT = 3
NODE = ["tree", "pos", "total", "digest"]


def record_digest(values: Sequence[Column]) -> Column:
    """SHA-256 of a record: each value as its UTF-8 byte count, a colon and its text, or - for null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def _digest(parts: Sequence[str]) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def _levels(digests: list[str], total: int, height: int) -> list[list[str]]:
    """The nodes of a block level by level, `height` levels or up to the root; `total` is the number of nodes in the whole tree."""
    rows = [digests]
    while total > 1 and len(rows) <= height:
        last = rows[-1]
        rows.append([_digest(last[i : i + FANOUT]) for i in range(0, len(last), FANOUT)])
        total = -(-total // FANOUT)
    return rows


def _siblings(levels: list[list[str]], at: int) -> list[str]:
    """For each level above node `at`: the digests on its left in its run, joined, and those on its right."""
    path = []
    for row in levels[:-1]:
        first = at - at % FANOUT
        path += ["".join(row[first:at]), "".join(row[at + 1 : first + FANOUT])]
        at //= FANOUT
    return path


def _fold(digest: str, path: list[str]) -> str:
    """The root of the version in which the node has this digest."""
    for left, right in zip(path[::2], path[1::2]):
        digest = _digest([left, digest, right])
    return digest


def _numbered(nodes: DataFrame, order: Sequence[str]) -> DataFrame:
    """Adds `pos`, the place of each node in its tree, and `total`, the number of nodes there.

    Nodes are sorted in ranges over all tasks, and each range gets the number of nodes before it: no
    task sees a whole tree.
    """
    sorted_nodes = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    # a row's number is its range above the lower 33 bits and its place below; the checkpoint fixes both
    rows = sorted_nodes.withColumn("row", F.monotonically_increasing_id()).withColumn("part", F.shiftright("row", 33)).checkpoint()
    parts = rows.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    before = Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumns({"before": F.coalesce(F.sum("n").over(before), F.lit(0)), "total": F.sum("n").over(Window.partitionBy("tree"))})
    placed = rows.alias("r").join(parts.alias("p"), F.expr("r.tree <=> p.tree and r.part = p.part"))
    return placed.select(*(f"r.{c}" for c in nodes.columns), (F.col("row") - F.col("first") + F.col("before")).alias("pos"), "total")


def _blocks(nodes: DataFrame, height: int, *columns: str) -> GroupedData:
    return nodes.select("tree", F.floor(F.col("pos") / FANOUT**height).alias("block"), "pos", "total", "digest", *columns).groupBy("tree", "block")


def _build(leaves: DataFrame, height: int) -> list[DataFrame]:
    """The leaves of some trees, the nodes of their blocks, and so on until each tree has one node, its root."""

    def summit(block: pa.Table) -> pa.Table:
        block = block.sort_by("pos")
        total = block["total"][0].as_py()
        node = _levels(block["digest"].to_pylist(), total, height)[-1][0]
        return pa.table([block["tree"][:1], block["block"][:1], pa.array([-(-total // FANOUT**height)]), pa.array([node])], names=NODE)

    schema = T.StructType([T.StructField(name, leaves.schema[name].dataType) for name in NODE])
    passes, most = [leaves], leaves.agg(F.max("total")).first()[0] or 0
    while len(passes) == 1 or most > 1:
        passes.append(_blocks(passes[-1], height).applyInArrow(summit, schema).checkpoint())
        most = -(-most // FANOUT**height)
    return passes


def _hand_down(
    nodes: DataFrame, above: DataFrame, height: int, finish: Callable[[pa.Table, list[list[str]], dict], list], fields: str, *columns: str
) -> DataFrame:
    """Gives every node of some blocks its path to the root; `above` holds the path of each block.

    `finish` turns a block, the paths of its nodes and the block's row of `above` into the columns of `fields`.
    """
    tree = nodes.schema["tree"].dataType.simpleString()
    schema = T._parse_datatype_string(fields.format(tree=tree))

    def run(block: pa.Table, above: pa.Table) -> pa.Table:
        block, held = block.sort_by("pos"), above.to_pylist()[0]
        levels = _levels(block["digest"].to_pylist(), block["total"][0].as_py(), height)
        paths = [_siblings(levels, i) + held["path"] for i in range(len(block))]
        return pa.table(finish(block, paths, held), schema=to_arrow_schema(schema))

    return _blocks(nodes, height, *columns).cogroup(above.groupBy("tree", "block")).applyInArrow(run, schema)


_ABOVE = "tree {tree}, block long, path array<string>, subroot string, root string"


def _inner(block: pa.Table, paths: list[list[str]], held: dict) -> list:
    n = len(block)
    return [block["tree"], block["pos"], paths, [held["subroot"]] * n, [held["root"]] * n]


def _subtrees(block: pa.Table, paths: list[list[str]], held: dict) -> list:
    return [block["source"], [0] * len(block), paths, block["digest"], [held["root"]] * len(block)]


def _documents(block: pa.Table, paths: list[list[str]], held: dict) -> list:
    n, folded = len(block), [_fold(d, p) for d, p in zip(block["found"].to_pylist(), paths)]
    return [block["id"], block["digest"], [held["subroot"]] * n, [held["root"]] * n, [_digest(p) for p in paths], folded, [d == held["root"] for d in folded]]


def check_documents(
    docs: DataFrame,
    found: Mapping[str, str],
    fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text"),
    id: str = "doc_id",
    source: str = "source",
    height: int = 7,
) -> DataFrame:
    """Rows (id, leaf, subroot, root, proof_sha256, folded_root, verified): whether a copy holds each document unchanged.

    `found` names the column with what the copy holds for some of the fields; the others are taken as
    unchanged. `leaf`, `subroot` and `root` are those of the documents themselves, and `proof_sha256`
    is the digest of all siblings on the path from the leaf to the root, level by level and from left
    to right. `folded_root` is the root of the version in which only this document is as found, and
    `verified` says whether it is the root. Null fields have a digest of their own, null sources form one
    source, which comes first, and rows with the same id are ordered by their digests. An empty table has no root and gives no rows.
    A block holds `height` levels of the tree.
    """
    of = lambda name: F.col(f"`{name}`")
    leaves = docs.select(
        of(source).cast("string").alias("tree"),
        of(id).alias("id"),
        record_digest([of(f) for f in fields]).alias("digest"),
        record_digest([of(found.get(f, f)) for f in fields]).alias("found"),
    ).checkpoint()
    documents = _build(_numbered(leaves, ["id", "digest", "found"]), height)
    subroots = documents[-1].select(F.lit(0).alias("tree"), F.col("tree").alias("source"), "digest")
    sources = _build(_numbered(subroots, ["source"]), height)

    above = sources[-1].select("tree", F.lit(0).cast("long").alias("block"), F.array().cast("array<string>").alias("path"), F.lit("").alias("subroot"), F.col("digest").alias("root"))
    for nodes in reversed(sources[1:-1]):
        above = _hand_down(nodes, above, height, _inner, _ABOVE)
    above = _hand_down(sources[0], above, height, _subtrees, _ABOVE.format(tree="string"), "source")
    for nodes in reversed(documents[1:-1]):
        above = _hand_down(nodes, above, height, _inner, _ABOVE)
    out = f"id {leaves.schema['id'].dataType.simpleString()}, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
    return _hand_down(documents[0], above, height, _documents, out, "id", "found").withColumnRenamed("id", id)
