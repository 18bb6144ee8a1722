"""Near-duplicate documents by SimHash fingerprints and pivot distance tables.

Fingerprints that differ in few bits agree in some choice of bit ranges, so only those
that share the bits of one choice meet. In such a group every fingerprint has a row in a
pivot table: its Hamming distances to reference fingerprints. By the triangle inequality
a pair whose distances to any reference differ by more than the allowed bits can't be
near, which discards most pairs before the few survivors are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.text import join_words, mix, pieces, row_of, words
from tidewater.operators.components import connected_components
from tidewater.session import materialize

#: Reference fingerprints of the pivot tables.
PIVOTS = mix(np.arange(1, 9, dtype=np.uint64))
GROUP_ROWS = 1024
BLOCK = 1 << 17
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def fingerprints(docs: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = 3) -> DataFrame:
    """``id`` and fingerprint (64 bits as a long) of every row.

    A bit is set if it is set in over half of the XXH64 hashes (seed 42) of the text's
    ``shingle``-word sequences, A-Z lower-cased, repeats included. A shorter text is one
    sequence; a text without words, or null, has fingerprint 0.
    """

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, bounds in pieces(batch.column("text")):
                rows = len(bounds) - 1
                data = LOWER[data]
                starts, ends, at = words(data, bounds)
                joined = join_words(data, bounds, starts, ends, at, np.ones(len(starts), bool))
                bits = np.zeros(rows, np.uint64)
                for row, line, edges in pieces(joined, size=1 << 62):
                    bits[row : row + len(edges) - 1] = _majority(line, edges, shingle)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(id).slice(first, rows), pa.array(bits.view(np.int64))], [id, "fingerprint"]
                )

    kind = docs.schema[id].dataType.simpleString()
    return docs.select(id, F.col(text).alias("text")).mapInArrow(compute, f"`{id}` {kind}, fingerprint long")


def _majority(data: np.ndarray, bounds: np.ndarray, shingle: int) -> np.ndarray:
    starts, ends, at = words(data, bounds)
    length = np.diff(at)
    count = np.where(length > 0, np.maximum(length - shingle + 1, 1), 0)
    row = np.repeat(np.arange(len(count)), count)
    word = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count) + at[row]
    begin, end = starts[word], ends[np.minimum(word + shingle, at[row + 1]) - 1]
    content, total = data.tobytes(), np.zeros((len(count), 64), np.int64)
    for k in range(0, len(row), BLOCK):
        spans = zip(begin[k : k + BLOCK].tolist(), end[k : k + BLOCK].tolist())
        mine = row[k : k + BLOCK]
        hashes = np.fromiter((xxhash.xxh64_intdigest(content[a:b], 42) for a, b in spans), np.uint64, len(mine))
        ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        heads = np.flatnonzero(np.insert(mine[1:] != mine[:-1], 0, True))
        total[mine[heads]] += np.add.reduceat(ones, heads, axis=0, dtype=np.int64)
    return np.packbits(2 * total > count[:, None], axis=1, bitorder="little").view(np.uint64).ravel()


def range_masks(bits: int) -> list[int]:
    """Masks of bit ranges; two fingerprints that differ in ``bits`` bits at most agree under one of them."""
    edges = [round(64 * k / (bits + 3)) for k in range(bits + 4)]
    ranges = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(ranges, 3)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def unite(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``label`` (the least member of each row's component) after rows ``a`` are linked to rows ``b``."""
    while True:
        ends = np.sort([label[a], label[b]], axis=0)
        if (ends[0] == ends[1]).all():
            return label
        np.minimum.at(label, ends[1], ends[0])
        while (label[label] != label).any():
            label = label[label]


def near_links(groups: pa.Array, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links from fingerprints to one of their component, by pairs of a group within ``bits`` bits."""
    group = np.repeat(np.arange(len(groups)), groups.value_lengths().to_numpy())
    prints = groups.flatten().to_numpy().view(np.uint64)
    table = np.bitwise_count(prints[:, None] ^ PIVOTS).astype(np.int8)
    order = np.lexsort((table[:, 0], group))
    group, prints, table = group[order], prints[order], table[order]
    label, first = np.arange(len(prints)), np.arange(len(prints))
    for shift in range(1, len(prints)):
        # Rows are in the order of their first distance, so a pair too far apart ends its row.
        first = first[first + shift < len(prints)]
        second = first + shift
        within = (group[first] == group[second]) & (table[second, 0] - table[first, 0] <= bits)
        first = first[within]
        if not len(first):
            break
        a = first[label[first] != label[first + shift]]
        a = a[np.abs(table[a] - table[a + shift]).max(1, initial=0) <= bits]
        a = a[np.bitwise_count(prints[a] ^ prints[a + shift]) <= bits]
        label = unite(label, a, a + shift)
    linked = np.flatnonzero(label != np.arange(len(label)))
    return prints[linked], prints[label[linked]]


def link_fingerprints(distinct: DataFrame, bits: int, group_rows: int = GROUP_ROWS) -> DataFrame:
    """a, b: links that connect all ``distinct`` fingerprints within ``bits`` bits of each other.

    A link may join two fingerprints that only others between them bring together.

    A large group is dealt out in parts of about ``group_rows``, and each pair of parts is
    compared in a task of its own.
    """
    keys = F.array(*(F.struct(F.lit(k).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("shared")) for k, m in enumerate(range_masks(bits))))
    met = distinct.select("fingerprint", F.explode(keys).alias("key")).select("fingerprint", "key.*")
    sizes = met.groupBy("choice", "shared").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    parts = F.ceil(F.col("n") / group_rows).cast("long")
    members = met.join(materialize(sizes, "groups"), ["choice", "shared"]).select(
        "choice", "shared", "fingerprint", F.pmod(F.xxhash64("fingerprint"), parts).alias("part"),
        F.explode(F.sequence(F.lit(0), parts - 1)).alias("other"),
    )
    groups = members.groupBy("choice", "shared", F.least("part", "other"), F.greatest("part", "other")).agg(
        F.collect_list("fingerprint").alias("prints")
    )

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = near_links(batch.column("prints"), bits)
            yield pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in (a, b)], ["a", "b"])

    return groups.select("prints").mapInArrow(link, "a long, b long").distinct()


def near_duplicates(
    docs: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = 3, bits: int = 3, group_rows: int = GROUP_ROWS
) -> DataFrame:
    """``id``, fingerprint and component_id of every row.

    Rows are linked if their fingerprints differ in ``bits`` bits at most; component_id is
    the smallest ``id`` that links lead to, the row's own included. Texts without words
    are linked like any others. A null ``id`` is never the smallest unless all are null.
    """
    prints = materialize(fingerprints(docs, id, text, shingle), "fingerprints")
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min(id).alias("least")), "distinct")
    near = connected_components(link_fingerprints(distinct, bits, group_rows))
    roots = distinct.join(near, distinct.fingerprint == near.node, "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("root")
    )
    roots = materialize(roots, "roots")
    least = materialize(roots.groupBy("root").agg(F.min("least").alias("component_id")), "components")
    named = materialize(roots.join(least, "root").select("fingerprint", "component_id"), "named")
    return prints.join(named, "fingerprint").select(id, "fingerprint", "component_id")
