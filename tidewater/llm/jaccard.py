"""Groups of documents that share most of their word n-grams, by a prefix-tree join.

Each document is the set of its n-grams. Two documents are linked if their sets have a Jaccard
similarity of ``percent`` or more; groups are the connected components of these links.

1. Equal sets are settled once. Each distinct set gets a sketch, its 48 smallest hashes. Every
   hash of the union's smallest ones is shared with a chance of the similarity at least, so
   linked sets share a known number of them (a miss has a chance below 1e-12, as have equal
   hashes of different n-grams).
2. With its hashes in one global order, rare ones first, a sketch needs to be compared only by
   its first few: two linked sets have one of those in common. Sets that meet in this way form
   a candidate group. Text that many documents share is common, so it rarely brings sets
   together that have more rare text of their own.
3. Each group is joined with itself on a prefix tree over its whole sets. A set is compared with
   all sets below a node at once, by their common part, and a subtree is left as soon as its
   remaining length can't make up for what differs, or all of it is in the set's group already.

Groups too large for one task are cut into blocks. Each block is joined first. Then only the
sets outside a group's largest component visit the other blocks, since the others are linked.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.text import SpanHashes, pieces, signed, text_codes, words
from tidewater.operators.components import connected_components
from tidewater.session import materialize

SKETCH = 48
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
#: Most n-grams that a task compares at once, about 32 MB of hashes.
BLOCK_GRAMS = 4_000_000


def jaccard_groups(
    docs: DataFrame, id: str = "doc_id", text: str = "text", size: int = 4, percent: int = 85, block_grams: int = BLOCK_GRAMS
) -> DataFrame:
    """One row per document: ``id``, ``n_shingles`` and ``component_id``, its group's smallest id.

    Sets hold the distinct runs of ``size`` words, A to Z in small letters; a shorter text is one
    run as a whole. Null texts and texts without words have empty sets, which are linked with
    nothing. A null id counts as the largest, so a group only has it if no member has another.
    Repeated rows are kept. An empty table gives no rows. ``block_grams`` changes nothing in the
    result.
    """
    texts = docs.select(F.col(id).alias("id"), F.col(text).alias("text"), F.md5(F.col(text).cast("binary")).alias("text_key"))
    schema = f"id {docs.schema[id].dataType.simpleString()}, text_key string, n_shingles long, digest binary, sketch array<long>"
    sets = materialize(texts.mapInArrow(lambda batches: _sketch_batches(batches, size), schema), "sets")
    first = F.min_by(F.struct("id", "text_key", "n_shingles", "sketch"), F.struct(F.col("id").isNull(), "id", "text_key"))
    distinct = materialize(sets.where("n_shingles > 0").groupBy("digest").agg(first.alias("s")).select("digest", "s.*"), "distinct")

    members = materialize(_blocks(_candidates(distinct, percent), distinct, block_grams), "members")
    own = distinct.join(members.select("digest").distinct(), "digest").select("digest", F.col("id").alias("own_id"), "text_key")
    found = texts.join(own, [texts["text_key"] == own["text_key"], F.col("id").eqNullSafe(F.col("own_id"))])
    found = materialize(found.select("digest", "text").dropDuplicates(["digest"]), "texts")

    near = materialize(_join_blocks(members.withColumn("label", F.col("digest")), found, size, percent), "links")
    visits = _visits(members, connected_components(near))
    if not visits.isEmpty():
        near = near.union(materialize(_join_blocks(visits, found, size, percent), "links"))
    groups = connected_components(near).withColumnRenamed("node", "digest")
    groups = materialize(sets.select("id", "digest").join(groups, "digest"), "groups")
    smallest = groups.groupBy("component").agg(F.min("id").alias("component_id"))
    named = groups.select("digest", "component").distinct().join(smallest, "component").select("digest", "component_id")
    alone = distinct.select("digest", F.col("id").alias("first_id"))
    return sets.join(alone, "digest", "left").join(named, "digest", "left").select(
        F.col("id").alias(id), "n_shingles", F.coalesce("component_id", "first_id", "id").alias("component_id")
    )


def _sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The distinct n-gram hashes of each text, in ascending order."""
    for _, data, bounds in pieces(column):
        data = LOWER[data]
        starts, ends, at = words(data, bounds)
        codes = text_codes(data, starts, ends)
        counts = np.diff(at)
        hashes = SpanHashes(codes)
        n = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
        row = np.repeat(np.arange(len(n)), n)
        start = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n) + at[row]
        grams = hashes.of(start, np.minimum(start + size, at[row + 1]))
        order = np.lexsort((grams, row))
        grams, row = grams[order], row[order]
        new = np.ones(len(grams), bool)
        new[1:] = (grams[1:] != grams[:-1]) | (row[1:] != row[:-1])
        yield from np.split(grams[new], np.searchsorted(row[new], np.arange(1, len(n))))


def _sketch_batches(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [(len(s), blake2b(s.tobytes(), digest_size=16).digest(), signed(s[:SKETCH])) for s in _sets(batch.column("text"), size)]
        n, digests, sketches = zip(*sets) if sets else ((), (), ())
        columns = [batch.column("id"), batch.column("text_key"), pa.array(n, pa.int64()), pa.array(digests, pa.binary())]
        yield pa.RecordBatch.from_arrays(
            [*columns, pa.array(sketches, pa.list_(pa.int64()))], ["id", "text_key", "n_shingles", "digest", "sketch"]
        )


def shared_hashes(percent: int, sketch: int = SKETCH, risk: float = 1e-12) -> int:
    """How many hashes of full sketches linked sets share, but for a chance below ``risk``."""
    p, missed, k = percent / 100, 0.0, 0
    while missed < risk:
        missed += comb(sketch, k) * p**k * (1 - p) ** (sketch - k)
        k += 1
    return k - 1


def _candidates(distinct: DataFrame, percent: int) -> DataFrame:
    """The hashes by which each set may meet others: digest, n_shingles and hash."""
    hashes = distinct.select("digest", "n_shingles", F.size("sketch").alias("held"), F.explode("sketch").alias("hash"))
    known = hashes.groupBy("hash").agg(F.count(F.lit(1)).alias("known")).where("known > 1")
    # A hash of this set alone takes its place before all others, and meets nobody.
    shared = hashes.join(known, "hash")
    mine = Window.partitionBy("digest")
    place = F.col("held") - F.count(F.lit(1)).over(mine) + F.row_number().over(mine.orderBy("known", "hash"))
    least = F.least(F.ceil(F.col("n_shingles") * percent / 100), F.lit(shared_hashes(percent)))
    first = shared.withColumn("place", place).where(F.col("place") <= F.col("held") - least + 1)
    return materialize(first.select("digest", "n_shingles", "hash"), "candidates")


def _blocks(candidates: DataFrame, distinct: DataFrame, block_grams: int) -> DataFrame:
    """Who is compared with whom: group, its number of blocks, block and digest.

    A group is all sets that meet directly or through others. If it needs more than one block,
    the sets of each hash form a group of their own instead.
    """
    leaders = candidates.groupBy("hash").agg(F.min("digest").alias("leader"), F.count(F.lit(1)).alias("n")).where("n > 1")
    met = candidates.join(leaders.select("hash", "leader"), "hash")
    groups = connected_components(met.select("digest", "leader").distinct(), "digest", "leader")
    groups = groups.select(F.col("node").alias("digest"), F.hex("component").alias("group"))
    sized = groups.join(distinct.select("digest", "n_shingles"), "digest")
    whole = _dealt(sized, block_grams)
    large = materialize(whole.where("blocks > 1").select("digest").distinct(), "large")
    by_hash = met.join(large, "digest", "left_semi").select("digest", F.hex("hash").alias("group"), "n_shingles")
    return whole.where("blocks = 1").union(_dealt(by_hash, block_grams))


def _dealt(members: DataFrame, block_grams: int) -> DataFrame:
    sizes = members.groupBy("group").agg(F.ceil(F.sum("n_shingles") / block_grams).alias("blocks"))
    block = F.pmod(F.xxhash64("digest"), F.col("blocks"))
    return members.join(sizes, "group").select("group", "blocks", block.alias("block"), "digest")


def _visits(members: DataFrame, linked: DataFrame) -> DataFrame:
    """Sets of groups with several blocks, again in their own and, as guests, in all other blocks.

    Guests are the sets outside the group's largest component.
    """
    linked = linked.select(F.col("node").alias("digest"), "component")
    cut = members.where("blocks > 1").join(linked, "digest", "left").withColumn("label", F.coalesce("component", "digest"))
    cut = materialize(cut.drop("component"), "cut")
    largest = cut.groupBy("group", "label").count().groupBy("group").agg(F.max_by("label", F.struct("count", "label")).alias("largest"))
    guests = cut.join(largest, "group").where("label != largest")
    home = F.col("block")
    guests = guests.withColumn("at", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).where(F.col("at") != home)
    columns = ["group", "blocks", "block", "digest", "label"]
    guests = materialize(guests.select("group", "blocks", F.col("at").alias("block"), "digest", "label", F.lit(True).alias("guest")), "guests")
    asked = guests.select("group", "block").distinct()
    return cut.join(asked, ["group", "block"], "left_semi").select(*columns, F.lit(False).alias("guest")).union(guests)


def _join_blocks(members: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (a, b) that connect all linked sets of each block."""
    guest: Column = F.col("guest") if "guest" in members.columns else F.lit(False)
    rows = members.select("group", "block", "digest", "label", guest.alias("guest")).join(texts, "digest")

    def join(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        sets = [s for chunk in table["text"].chunks for s in _sets(chunk, size)]
        label = np.unique(np.array(table["label"].to_pylist(), dtype=object), return_inverse=True)[1]
        links = link_sets(sets, label, table["guest"].to_numpy(), percent)
        digest = table["digest"].to_pylist()
        return pa.table({"a": pa.array([digest[a] for a, _ in links], pa.binary()), "b": pa.array([digest[b] for _, b in links], pa.binary())})

    return rows.groupBy("group", "block").applyInArrow(join, "a binary, b binary")


class PrefixTree:
    """Sets as sorted rank sequences that share their common beginnings.

    Nodes are numbered level by level, so the children of a node, and their ranks in
    ``tokens``, lie side by side. Sets are in the order of their sequences, so a subtree holds
    the sets from ``first`` to ``last``.
    """

    def __init__(self, sets: list[np.ndarray]):
        common = np.zeros(len(sets) + 1, np.int64)
        for i in range(1, len(sets)):
            n = min(len(sets[i - 1]), len(sets[i]))
            different = sets[i - 1][:n] != sets[i][:n]
            common[i] = different.argmax() if different.any() else n
        nodes = [(0, len(sets), 0, 0, -1)]
        children, parts, at = [], [], 0
        while at < len(nodes):
            first, last, _, end, _ = nodes[at]
            below = first + (len(sets[first]) == end)
            cuts = [below, *(np.flatnonzero(common[below + 1 : last] == end) + below + 1), last] if below < last else []
            children.append((len(nodes), len(nodes) + max(0, len(cuts) - 1)))
            for a, b in zip(cuts, cuts[1:]):
                depth = len(sets[a]) if b - a == 1 else int(common[a + 1 : b].min())
                parts.append(sets[a][end:depth])
                nodes.append((a, b, end, depth, a if len(sets[a]) == depth else -1))
            at += 1
        self.first, self.last, start, self.depth, self.own = np.array(nodes).T
        self.children = np.array(children)
        self.tokens = np.concatenate([*parts, np.zeros(0, np.int64)]).astype(np.int64)
        self.at = np.concatenate([[0], np.cumsum(self.depth - start)])
        sizes = np.array([len(s) for s in sets])
        self.shortest = np.array([sizes[a:b].min() for a, b in zip(self.first, self.last)])
        self.longest = np.array([sizes[a:b].max() for a, b in zip(self.first, self.last)])


def _ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    n = ends - starts
    return np.arange(n.sum()) + np.repeat(starts - np.cumsum(n) + n, n)


def link_sets(sets: list[np.ndarray], label: np.ndarray, guest: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Pairs of similar sets that connect all similar ones whose labels differ.

    If there are guests, only they are compared, with all others.
    """
    sizes = [len(s) for s in sets]
    _, token, known = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # Common n-grams first, so that similar sets share long beginnings.
    rank = np.empty(len(known), np.int64)
    rank[np.argsort(-known, kind="stable")] = np.arange(len(known))
    ranked = [np.sort(s) for s in np.split(rank[token], np.cumsum(sizes)[:-1])]
    order = sorted(np.flatnonzero(~guest), key=lambda i: ranked[i].astype(">u8").tobytes())
    if not order:
        return []
    tree = PrefixTree([ranked[i] for i in order])
    place = {i: p for p, i in enumerate(order)}
    label = np.array(label)
    inside = np.zeros(len(rank), bool)
    links = []

    def labels_in_order() -> tuple[np.ndarray, np.ndarray]:
        mine = label[order]
        return mine, np.concatenate([[0], np.cumsum(mine[1:] != mine[:-1])])

    mine, changes = labels_in_order()
    for q in np.flatnonzero(guest) if guest.any() else order:
        query = ranked[q]
        inside[query] = True
        behind = place.get(q, -1)
        nodes, overlap = np.zeros(1, np.int64), np.zeros(1, np.int64)
        while len(nodes):
            below = tree.children[nodes]
            overlap = np.repeat(overlap, below[:, 1] - below[:, 0])
            nodes = _ranges(below[:, 0], below[:, 1])
            # Pairs are met once, and sets of one label need no further link.
            first, last = tree.first[nodes], tree.last[nodes] - 1
            open_ = (last > behind) & ((changes[first] != changes[last]) | (mine[first] != label[q]))
            nodes, overlap = nodes[open_], overlap[open_]
            if not len(nodes):
                break
            starts, ends = tree.at[nodes], tree.at[nodes + 1]
            hits = np.concatenate([[0], np.cumsum(inside[tree.tokens[_ranges(starts, ends)]])])
            bounds = np.concatenate([[0], np.cumsum(ends - starts)])
            overlap = overlap + hits[bounds[1:]] - hits[bounds[:-1]]
            left = len(query) - np.searchsorted(query, tree.tokens[ends - 1], "right")
            depth = tree.depth[nodes]
            # The length at which a set below could be most similar, and its overlap then.
            best = np.clip(depth + left, tree.shortest[nodes], tree.longest[nodes])
            most = overlap + np.minimum(best - depth, left)
            near = 100 * most >= percent * (len(query) + best - most)
            nodes, overlap = nodes[near], overlap[near]
            own = tree.own[nodes]
            union = len(query) + tree.depth[nodes] - overlap
            similar = (own > behind) & (100 * overlap >= percent * union)
            for p in own[similar]:
                other = order[p]
                if label[other] != label[q]:
                    links.append((int(q), int(other)))
                    label[label == label[other]] = label[q]
                    mine, changes = labels_in_order()
        inside[query] = False
    return links
