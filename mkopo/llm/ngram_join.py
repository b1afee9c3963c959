"""N-gram similarity join: groups of documents that share most of their word n-grams.

Documents become sets of hashed shingles. Two sets that are similar enough have one of their
rarest shingles in common, so that passages that many documents share connect nobody. Sets with
such a shingle are candidates for each other, and what candidates connect is a cohort: no link
leaves it. Within a cohort, trees of signatures find the links exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mkopo.llm.components import connected_components
from mkopo.llm.signature_tree import SignatureTree
from mkopo.llm.texts import LOWER, SegmentHash, Texts, arrow_list, map_texts, mix

#: Bits of a shingle's hash; the rest of a word holds the document's place in its slice.
TOKEN_BITS = 48
#: Different sets of a cohort and size that are joined in one piece. Larger groups are cut into blocks, and each pair of blocks is joined.
BLOCK_SETS = 1 << 15
#: Tokens that a task joins at once, about.
TASK_TOKENS = 1 << 20
#: Sets stand in several groups; these kinds of sets meet in just one of them. A kind is twice the side, 0 in
#: a block by itself and 1 or 2 in a pair of blocks, and 1 more if the set is of the group's own size class.
MEETS = np.array([[(a % 2 or b % 2) and (a // 2 == b // 2 == 0 or a // 2 != b // 2) for b in range(6)] for a in range(6)], dtype=bool)


def shingles(texts: Texts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Owner and token of each document's distinct shingles, by owner and token. Fewer words than `width` are one shingle."""
    starts, ends = texts.words()
    owner = texts.owner(starts)
    word = SegmentHash(LOWER[texts.data])(starts, ends)
    count = np.bincount(owner, minlength=len(texts))
    n = max(len(word) - width + 1, 0)
    token = np.zeros(n, dtype=np.uint64)
    for k in range(width):
        token = token * np.uint64(0x9E3779B97F4A7C15) + word[k : n + k]
    whole = np.flatnonzero(owner[:n] == owner[width - 1 :][:n]) if n else np.zeros(0, np.int64)
    tokens, owners = [mix(token[whole])], [owner[whole]]
    first = np.concatenate([[0], np.cumsum(count)])
    for i in np.flatnonzero((count > 0) & (count < width)).tolist():
        short = np.array([count[i]], dtype=np.uint64)
        for w in word[first[i] : first[i + 1]]:
            short = mix(short + w)
        tokens.append(short)
        owners.append(np.array([i]))
    packed = (np.concatenate(owners).astype(np.uint64) << np.uint64(TOKEN_BITS)) | (np.concatenate(tokens) >> np.uint64(64 - TOKEN_BITS))
    packed = np.unique(packed)
    return (packed >> np.uint64(TOKEN_BITS)).astype(np.int64), packed & np.uint64((1 << TOKEN_BITS) - 1)


def _whole(owner: np.ndarray, token: np.ndarray, n: int) -> np.ndarray:
    """A hash of each document's set of shingles."""
    total = np.zeros(n, dtype=np.uint64)
    np.add.at(total, owner, mix(token))
    return mix(total + np.bincount(owner, minlength=n).astype(np.uint64)).view(np.int64)


def _counted(token: np.ndarray, percent: int) -> np.ndarray:
    """Whether a shingle is one of those whose documents are counted: two and a half times as many as a prefix has."""
    return (token & np.uint64(255)).astype(np.int64) * 100 < 256 * 2.5 * (100 - percent)


def _prefix(n, percent: int):
    """So many of the first shingles in any fixed order can't all be missing from a similar set's first ones."""
    return n - (percent * n + 99) // 100 + 1


def _share_counts(parts_of_sets: int):
    """Counts the sets that have each shingle.

    Rows (part, sets, sizes, tokens): of one range of shingles and one part of the sets, all shingles
    that several sets have, by set, with the number of these sets in the high bits. Rows come by
    range of shingles, and one range is held at a time.
    """

    def counted(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        held = pa.Table.from_batches(parts).combine_chunks()
        sets, packed = held.column("sets").combine_chunks(), held.column("packed")
        first = np.concatenate([[0], np.cumsum(sets.value_lengths().to_numpy())])
        wholes = sets.flatten().to_numpy()
        entries = [np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in packed]
        whole = wholes[np.repeat(first[:-1], [len(x) for x in entries]) + (np.concatenate(entries) & np.uint64(0xFFFF)).astype(np.int64)]
        token = np.concatenate(entries) >> np.uint64(64 - TOKEN_BITS)
        order = np.lexsort((whole, token))
        whole, token = whole[order], token[order]
        new = np.ones(len(token), dtype=bool)
        new[1:] = (token[1:] != token[:-1]) | (whole[1:] != whole[:-1])  # copies in other slices
        whole, token = whole[new], token[new]
        _, run, count = np.unique(token, return_inverse=True, return_counts=True)
        count = count[run]
        value = (np.minimum(count, 0x7FFF).astype(np.int64) << TOKEN_BITS) | token.astype(np.int64)
        whole, value = whole[count > 1], value[count > 1]
        order = np.lexsort((whole, whole % parts_of_sets))
        whole, value = whole[order], value[order]
        first = np.flatnonzero(np.concatenate([[True], whole[1:] != whole[:-1]])[: len(whole)])
        names, sizes = whole[first], np.diff(np.append(first, len(whole)))
        part, n_names = np.unique(names % parts_of_sets, return_counts=True)
        n_values = np.add.reduceat(sizes, np.cumsum(n_names) - n_names) if len(part) else part
        lists = [arrow_list(names, n_names), arrow_list(sizes.astype(np.int32), n_names), arrow_list(value, n_values)]
        return pa.RecordBatch.from_arrays([pa.array(part), *lists], names=["part", "sets", "sizes", "tokens"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[pa.RecordBatch] = []
        for batch in batches:
            ranges = batch.column("range").to_numpy()
            cuts = [0, *(np.flatnonzero(ranges[1:] != ranges[:-1]) + 1).tolist(), len(ranges)]
            for a, b in zip(cuts[:-1], cuts[1:]):
                if a < b:
                    if parts and parts[-1].column("range")[0].as_py() != ranges[a]:
                        yield counted(parts)
                        parts = []
                    parts.append(batch.slice(a, b - a))
        if parts:
            yield counted(parts)

    return count


def _linking_keys(percent: int):
    def keys(sets: pa.Table, shared: pa.Table) -> pa.Table:
        """For each set of one part, the shingles of its prefix that may link it, the rarest first."""
        sets = sets.combine_chunks().sort_by("whole")
        whole, n, n_counted = (sets.column(c).to_numpy() for c in ("whole", "n", "n_counted"))
        names, sizes, value = (shared.column(c).combine_chunks().flatten().to_numpy() for c in ("sets", "sizes", "tokens"))
        name = np.repeat(names, sizes)
        own = np.isin(name, whole)  # sets without an id are counted but link nobody
        at, value = np.searchsorted(whole, name[own]), value[own]
        order = np.lexsort((value, at))
        at, value = at[order], value[order]
        n_shared = np.bincount(at, minlength=len(whole))
        # shingles that no other set has come first in a prefix and link nobody
        linking = np.minimum(_prefix(n, percent), n_counted) - n_counted + n_shared
        chosen = np.arange(len(at)) - (np.cumsum(n_shared) - n_shared)[at] < linking[at]
        more = sets.column("more").combine_chunks()
        at = np.concatenate([at[chosen], np.repeat(np.arange(len(whole)), more.value_lengths().to_numpy())])
        value = np.concatenate([value[chosen], more.flatten().to_numpy()])[np.argsort(at, kind="stable")]
        having, n_keys = np.unique(at, return_counts=True)
        return pa.table({"id": whole[having], "keys": arrow_list(value, n_keys)})

    return keys


def _candidates(signatures: DataFrame) -> DataFrame:
    """Links (a, b) between ids with a common key, enough to connect all that have one."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # of the documents in a batch with one key, only the first is sent on; the others link to it here
        for batch in batches:
            keys = batch.column("keys")
            ids = np.repeat(batch.column("id").to_numpy(), keys.value_lengths().to_numpy())
            keys = keys.flatten().to_numpy()
            order = np.lexsort((ids, keys))
            keys, ids = keys[order], ids[order]
            new = np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)]
            first = ids[np.maximum.accumulate(np.where(new, np.arange(len(keys)), 0))] if len(keys) else ids
            linked = np.unique(np.column_stack([ids[~new], first[~new]]), axis=0) if (~new).any() else np.zeros((0, 2), np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.concatenate([keys[new], mix(linked[:, 0].astype(np.uint64)).view(np.int64)])),
                    pa.array(np.concatenate([ids[new], linked[:, 0]])),
                    pa.array(np.concatenate([np.zeros(new.sum(), np.int64), linked[:, 1]]), mask=np.arange(new.sum() + len(linked)) < new.sum()),
                ],
                names=["key", "a", "b"],
            )

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # rows come by key and id, so that one row is all there is to remember; all link to the first
        last_key, last_id = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            found = batch.column("b").is_valid().to_numpy(zero_copy_only=False)
            ready = batch.filter(pa.array(found)).select(["a", "b"])
            open_ = batch.filter(pa.array(~found))
            keys = np.concatenate([last_key, open_.column("key").to_numpy()])
            ids = np.concatenate([last_id, open_.column("a").to_numpy()])
            new = np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)]
            first = ids[np.maximum.accumulate(np.where(new, np.arange(len(keys)), 0))] if len(keys) else ids
            pairs = np.unique(np.column_stack([ids[~new], first[~new]]), axis=0) if (~new).any() else np.zeros((0, 2), np.int64)
            last_key, last_id = keys[-1:], first[-1:]
            yield ready
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])

    rows = signatures.select("id", "keys").mapInArrow(gather, "key long, a long, b long")
    return rows.repartition("key").sortWithinPartitions("key", "a").mapInArrow(link, "a long, b long").where("a <> b").distinct()


def _joined(percent: int, count: bool):
    def join(sets: pa.Table) -> pa.Table:
        """Links (a, b) within each block of one task's share, and rows (whole, n) with the documents that a set links to there."""
        sets = sets.combine_chunks().sort_by([("block", "ascending"), ("whole", "ascending")])
        block, whole = sets.column("block").to_numpy(), sets.column("whole").to_numpy()
        # rows that repeat both id and text
        new = np.concatenate([[True], (block[1:] != block[:-1]) | (whole[1:] != whole[:-1])])
        sets = sets.filter(pa.array(new)).combine_chunks()
        block, whole, ids, copies, kind = (sets.column(c).to_numpy() for c in ("block", "whole", "id", "copies", "kind"))
        tokens = sets.column("tokens")
        cuts = np.concatenate([[0], np.flatnonzero(block[1:] != block[:-1]) + 1, [len(block)]])
        links, n_links = [], np.zeros(len(block), dtype=np.int64)
        for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            if b - a > 1:
                held = [np.frombuffer(tokens[i].as_buffer(), dtype=np.uint64) for i in range(a, b)]
                found, n_links[a:b] = SignatureTree(held, copies[a:b], kind[a:b], MEETS).join(percent, count)
                links += [(ids[a + i], ids[a + j]) for i, j in found]
        pairs = np.array(links, dtype=np.int64).reshape(-1, 2)
        linked = n_links > 0
        n, m = len(pairs), int(linked.sum()) if count else 0
        none = lambda k: pa.nulls(k, pa.int64())
        values = (pairs[:, 0], pairs[:, 1]), (whole[linked][:m], n_links[linked][:m])
        return pa.table([pa.concat_arrays([pa.array(x), none(m)]) for x in values[0]] + [pa.concat_arrays([none(n), pa.array(x)]) for x in values[1]], names=["a", "b", "whole", "n"])

    return join


def similar_documents(docs: DataFrame, id: str = "doc_id", text: str = "text", width: int = 5, percent: int = 80, count_links: bool = True) -> DataFrame:
    """Rows (id, n_shingles, component_id, n_links), one for each document.

    Two documents link if their distinct shingles of `width` words have at least `percent` percent
    of their union in common. `component_id` is the smallest id that links reach, its own
    included. Documents without words have no shingles and no links. Rows that repeat an id are
    one node, linked by any of their texts. Ids are whole numbers; a null id is in no group and
    has a null component.

    `n_links` is the number of other rows with an id that the row's own text links to. It takes a
    comparison of all pairs in a group; with `count_links` off, the column and this work are left out.
    """

    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def compute_signatures():
        def work(texts: Texts, _) -> dict:
            owner, token = shingles(texts, width)
            sizes = np.bincount(owner, minlength=len(texts))
            whole = _whole(owner, token, len(texts))
            chosen = _counted(token, percent)
            n_counted = np.bincount(owner[chosen], minlength=len(texts))
            # a prefix takes the others last, as they stand
            others, other_token = owner[~chosen], token[~chosen]
            n_others = sizes - n_counted
            place = np.arange(len(others)) - (np.cumsum(n_others) - n_others)[others]
            taken = place < (_prefix(sizes, percent) - n_counted)[others]
            more = arrow_list(other_token[taken].astype(np.int64), np.bincount(others[taken], minlength=len(texts)))
            # one of equal sets sends its shingles to be counted, each range of them in a row
            names, one = np.unique(whole, return_index=True)
            slot = np.full(len(texts), -1)
            slot[one] = np.arange(len(one))
            chosen &= slot[owner] >= 0
            packed = np.sort((token[chosen] << np.uint64(64 - TOKEN_BITS)) | slot[owner[chosen]].astype(np.uint64))
            of_range = ((packed >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)
            sent, first = np.unique(of_range, return_index=True)
            sets, entries = [], []
            for part in np.split(packed, first[1:]) if len(sent) else []:
                local, place = np.unique(part & np.uint64(0xFFFF), return_inverse=True)
                sets.append(names[local.astype(np.int64)])
                entries.append(((part >> np.uint64(16) << np.uint64(16)) | place.astype(np.uint64)).tobytes())
            n, m = len(texts), len(sent)
            padded = lambda x: pa.concat_arrays([x, pa.nulls(m, x.type)])
            return {
                "row": np.concatenate([np.arange(n), np.zeros(m, np.int64)]),
                "n_shingles": padded(pa.array(sizes)),
                "whole": padded(pa.array(whole)),
                "n_counted": padded(pa.array(n_counted)),
                "more": padded(more),
                "range": pa.concat_arrays([pa.nulls(n, pa.int64()), pa.array(sent)]),
                "sets": pa.array([None] * n + sets, pa.list_(pa.int64())),
                "packed": pa.array([None] * n + entries, pa.binary()),
            }

        return work

    source = docs.select(F.col(f"`{id}`").cast("long").alias("id"), F.col(f"`{text}`").alias("text"))
    fields = "n_shingles long, whole long, n_counted long, more array<bigint>, range long, sets array<bigint>, packed binary"
    signatures = map_texts(source, "text", compute_signatures, fields, ["id"]).checkpoint()
    to_count = signatures.where("range is not null").select("range", "sets", "packed")
    signatures = signatures.where("range is null").select("id", "n_shingles", "whole", "n_counted", "more")
    known = signatures.where("id is not null and n_shingles > 0")

    # of copies, the smallest id alone goes on
    one = known.groupBy("whole").agg(F.min("id").alias("first"), F.max("n_shingles").alias("n"), F.max("n_counted").alias("n_counted"), F.max("more").alias("more"), F.count("*").alias("copies")).checkpoint()
    shared = to_count.repartition("range").sortWithinPartitions("range")
    shared = shared.mapInArrow(_share_counts(ranges), "part long, sets array<bigint>, sizes array<int>, tokens array<bigint>")
    by_part = one.select(F.pmod("whole", F.lit(ranges)).cast("long").alias("part"), "whole", "n", "n_counted", "more").groupBy("part")
    keyed = by_part.cogroup(shared.groupBy("part")).applyInArrow(_linking_keys(percent), "id long, keys array<bigint>")
    cohorts = connected_components(_candidates(keyed)).select(F.col("id").alias("whole"), F.col("component").alias("cohort"))
    firsts = one.select("whole", "first", "n", "copies").join(cohorts, "whole").checkpoint()
    # an id with several texts links them
    several = known.groupBy("id").agg(F.min("whole").alias("least"), F.max("whole").alias("most")).where("least <> most").select("id")
    same_id = known.select("id", "whole").join(several, "id", "left_semi").join(one.select("whole", "first"), "whole").select(F.col("id").alias("a"), F.col("first").alias("b"))
    # sizes of similar sets are at most one class apart; a set meets its own class and the one below
    step = math.log(100 / percent) + 1e-6
    class_of = F.floor(F.log(F.col("n").cast("double")) / F.lit(step)).cast("int")
    firsts = firsts.withColumn("class_of", class_of).withColumn("class", F.explode(F.array("class_of", F.col("class_of") - 1)))
    is_own = (F.col("class") == F.col("class_of")).cast("long")
    # sets of the class above alone meet in their own group
    sizes = firsts.groupBy("cohort", "class").agg(F.count("*").alias("sets"), F.max(is_own).alias("any_own")).where("sets > 1 and any_own = 1").drop("any_own")
    blocks = F.ceil(F.col("sets") / BLOCK_SETS).cast("int")
    own = F.pmod(F.xxhash64("whole"), F.col("blocks")).cast("int")
    to_join = firsts.join(sizes, ["cohort", "class"]).withColumn("blocks", blocks).withColumn("own", own)
    to_join = to_join.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    side = F.when(F.col("own") == F.col("other"), 0).when(F.col("own") < F.col("other"), 1).otherwise(2)
    to_join = to_join.select(F.col("first").alias("id"), "whole", "n", "copies", (2 * side + is_own).alias("kind"), F.xxhash64("cohort", "class", F.least("own", "other"), F.greatest("own", "other")).alias("block")).checkpoint()
    shares = 1 + (to_join.agg(F.sum("n")).first()[0] or 0) // TASK_TOKENS

    def compute_sets():
        def work(texts: Texts, _) -> dict:
            owner, token = shingles(texts, width)
            ends = np.searchsorted(owner, np.arange(len(texts) + 1))
            return {"own": _whole(owner, token, len(texts)), "tokens": pa.array([token[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])], pa.binary())}

        return work

    wanted = to_join.groupBy("id").agg(F.collect_list(F.struct("block", "whole", "copies", "kind")).alias("places"))
    texts = source.join(wanted.hint("shuffle_hash"), "id")
    sets = map_texts(texts, "text", compute_sets, "own long, tokens binary", ["id", "places"])
    # an id may have several texts
    places = F.explode(F.filter("places", lambda p: p["whole"] == F.col("own")))
    sets = sets.withColumn("place", places).select("id", "place.*", "tokens")
    joined = sets.groupBy(F.pmod("block", F.lit(shares)).alias("share")).applyInArrow(_joined(percent, count_links), "a long, b long, whole long, n long").checkpoint()
    # components hold one id for each text, and copies look theirs up
    components = connected_components(joined.where("a is not null").select("a", "b").unionByName(same_id)).withColumnRenamed("id", "first")
    of_text = one.select("whole", "first").join(components, "first", "left").select("whole", F.coalesce("component", "first").alias("component"))
    components = known.select("id", "whole").join(of_text, "whole").groupBy("id").agg(F.min("component").alias("component"))
    found = signatures.select("id", "n_shingles", "whole").join(components, "id", "left")
    columns = [F.col("id").alias(id), "n_shingles", F.coalesce("component", "id").alias("component_id")]
    if count_links:
        near = joined.where("whole is not null").groupBy("whole").agg(F.sum("n").alias("near"))
        linked = one.select("whole", "copies").join(near, "whole", "left").select("whole", (F.col("copies") - 1 + F.coalesce("near", F.lit(0))).alias("links")).where("links > 0")
        found = found.join(linked, "whole", "left")
        columns.append(F.when(F.col("id").isNotNull(), F.coalesce("links", F.lit(0))).otherwise(0).cast("long").alias("n_links"))
    return found.select(*columns)
