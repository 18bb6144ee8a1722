"""A Merkle manifest: one digest that vouches for a whole table, and a short proof for each row.

Every row is a leaf. The leaves of a group (such as a source), in order of their ids, form a
tree in which each node is the SHA-256 of up to three children; the roots of all groups, in
order, form one more tree above them. A row's proof is the text around it on each level, so a
changed row can be told from an unchanged one with a few digests and the root.

Trees are cut into blocks of 729 neighbouring nodes (six levels). A first pass reduces each
block to one digest, so the tree above has 729 times fewer nodes and is treated the same way. Then each
block meets the few nodes outside it that its proofs need, and its own levels, the proofs and
the check against the root are done in one go. No task sees more than a block, however large
a group is.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from hashlib import sha256
from itertools import count

import pandas as pd
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tidewater.session import materialize

FANOUT = 3
#: Stands in a proof's step for the node that the step is about.
SELF = "*"


def leaf_digest(values: Sequence[Column]) -> Column:
    """The digest of a row: each value as ``-`` if null, else its byte count, ``:`` and itself."""
    texts = [v.cast("string") for v in values]
    return F.sha2(
        F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256
    )


def build_manifest(
    docs: DataFrame,
    columns: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text"),
    id: str = "doc_id",
    group: str = "source",
    found: Mapping[str, Column] | None = None,
    levels: int = 6,
) -> DataFrame:
    """One row per row of ``docs``: its id, leaf, subroot, root, proof and folded_root.

    ``found`` gives, for some columns, the values of a copy under test; ``folded_root`` is the
    root that the copy's row and the original's proof lead to, and equals ``root`` unless the
    row was changed. ``proof`` holds one text per level: the digests of the node's siblings with
    ``*`` in its own place.

    Null ids come first, as does the null group. Rows with the same id are ordered by their
    digests, so repeated rows don't make the root depend on the order of the input. Any column
    may be null or empty; an empty table gives no rows. Ids are integers or texts. A task works
    on blocks of ``levels`` levels; the result doesn't depend on it.
    """
    found = found or {}
    leaves = docs.select(
        # Text order with the null group first.
        F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree"),
        F.col(id).alias("key"),
        leaf_digest([F.col(c) for c in columns]).alias("digest"),
        leaf_digest([found.get(c, F.col(c)) for c in columns]).alias("claimed"),
    )
    leaves = materialize(_place(leaves), "leaves")
    outer = _ways_up(_blocks(leaves, levels), levels)
    subroots = outer.where("place = 0").select(F.lit("").alias("tree"), F.col("tree").alias("key"), F.col("root").alias("digest"))
    tops = materialize(_place(subroots), "subroots")
    above = _ways_up(tops, levels).join(tops.select("place", "key"), "place").select(
        F.col("key").alias("tree"), F.col("proof").alias("proof_above"), F.col("root").alias("top")
    )
    outer = outer.join(above, "tree").select(
        "tree", "place", F.concat("proof", "proof_above").alias("proof"), F.col("root").alias("subroot"), F.col("top").alias("root")
    )
    # pandas would turn integers beside nulls into floats.
    leaves = leaves.withColumn("key", F.col("key").cast("string"))
    proven = _by_block(leaves, levels).cogroup(outer.groupBy("tree", "place")).applyInPandas(
        lambda block, way: _prove(block, way, levels),
        "key string, leaf string, subroot string, root string, proof array<string>, folded_root string",
    )
    return proven.select(F.col("key").cast(docs.schema[id].dataType).alias(id), *proven.columns[1:])


def _place(nodes: DataFrame) -> DataFrame:
    """Add each node's ``place`` in its tree, from 0, and the tree's ``size``.

    Nodes are dealt into ranges of (tree, key); a node's place is its rank in the range after
    all nodes of earlier ranges, so a tree of any size is numbered by many tasks.
    """
    nodes = materialize(nodes.withColumn("row", F.monotonically_increasing_id()), "nodes")
    order = ["key", "digest", "row"]
    ranges = materialize(nodes.repartitionByRange("tree", *order).withColumn("part", F.spark_partition_id()), "ranges")
    whole = Window.partitionBy("tree")
    sizes = ranges.groupBy("tree", "part").agg(F.count(F.lit(1)).alias("n")).select(
        "tree",
        "part",
        (F.sum("n").over(whole.orderBy("part")) - F.col("n")).alias("before"),
        F.sum("n").over(whole).alias("size"),
    )
    rank = F.row_number().over(Window.partitionBy("tree", "part").orderBy(*order))
    return ranges.withColumn("rank", rank).join(sizes, ["tree", "part"]).select(
        "tree", (F.col("before") + F.col("rank") - 1).alias("place"), "size", *[c for c in nodes.columns if c not in ("tree", "row")]
    )


def _by_block(nodes: DataFrame, levels: int) -> GroupedData:
    return nodes.groupBy("tree", F.floor(F.col("place") / FANOUT**levels).alias("block"))


def _blocks(nodes: DataFrame, levels: int) -> DataFrame:
    """The digest of each block, as the nodes of a smaller tree."""
    schema = "tree string, place long, size long, digest string"
    blocks = _by_block(nodes.select("tree", "place", "size", "digest"), levels)
    return materialize(blocks.applyInPandas(lambda block: _reduce(block, levels), schema), "blocks")


def _ways_up(nodes: DataFrame, levels: int) -> DataFrame:
    """For each node its ``proof``, from its siblings up, and its tree's ``root``."""
    if nodes.where("size > 1").isEmpty():
        return nodes.select("tree", "place", F.array().cast("array<string>").alias("proof"), F.col("digest").alias("root"))
    outer = _ways_up(_blocks(nodes, levels), levels)
    schema = "tree string, place long, proof array<string>, root string"
    ways = _by_block(nodes.select("tree", "place", "size", "digest"), levels).cogroup(outer.groupBy("tree", "place"))
    return materialize(ways.applyInPandas(lambda block, way: _extend(block, way, levels), schema), "ways")


def _digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _grow(block: pd.DataFrame, levels: int) -> list[list[str]]:
    """The digests of a block, sorted by place, and of all levels above up to its only node."""
    height = next(h for h in count() if h == levels or FANOUT**h >= block["size"].iloc[0])
    grown = [list(block["digest"])]
    for _ in range(height):
        below = grown[-1]
        grown.append([_digest("".join(below[i : i + FANOUT])) for i in range(0, len(below), FANOUT)])
    return grown


def _proofs(grown: list[list[str]], above: Sequence[str]) -> list[list[str]]:
    """Each node's proof: its steps inside the block, then those of the block."""
    proofs = [list(above)]
    for nodes in grown[-2::-1]:
        steps = []
        for i in range(len(nodes)):
            first = i - i % FANOUT
            steps.append("".join([*nodes[first:i], SELF, *nodes[i + 1 : first + FANOUT]]))
        proofs = [[step, *proofs[i // FANOUT]] for i, step in enumerate(steps)]
    return proofs


def _reduce(block: pd.DataFrame, levels: int) -> pd.DataFrame:
    block = block.sort_values("place")
    first, width = block.iloc[0], FANOUT**levels
    return pd.DataFrame(
        {
            "tree": [first["tree"]],
            "place": [first["place"] // width],
            "size": [-(-first["size"] // width)],
            "digest": _grow(block, levels)[-1],
        }
    )


def _extend(block: pd.DataFrame, outer: pd.DataFrame, levels: int) -> pd.DataFrame:
    block, way = block.sort_values("place"), outer.iloc[0]
    return block[["tree", "place"]].assign(proof=_proofs(_grow(block, levels), way["proof"]), root=way["root"])


def _prove(block: pd.DataFrame, outer: pd.DataFrame, levels: int) -> pd.DataFrame:
    block, way = block.sort_values("place"), outer.iloc[0]
    proofs = _proofs(_grow(block, levels), way["proof"])
    return pd.DataFrame(
        {
            "key": block["key"],
            "leaf": block["digest"],
            "subroot": way["subroot"],
            "root": way["root"],
            "proof": proofs,
            "folded_root": [fold(leaf, proof) for leaf, proof in zip(block["claimed"], proofs, strict=True)],
        }
    )


def fold(leaf: str, proof: Sequence[str]) -> str:
    """The root that a leaf and its proof lead to."""
    for step in proof:
        leaf = _digest(step.replace(SELF, leaf))
    return leaf
