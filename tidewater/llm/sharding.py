"""Shards of near equal bytes by histogram sort, with DataFrame functions only.

Documents are ordered by a hash of their text, then of their id, so equal texts lie side
by side and even the largest group of copies can be split. The bounds between the parts
of this order are found by counting the exact bytes below candidate keys: each round
counts finer cells around the bounds that are still too coarse. Then documents move once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.session import materialize

KEY_BITS = 63
FIRST_BITS = 12
NEXT_BITS = 8


def sort_key(id: str, text: str) -> Column:
    """39 bits of the text's hash, then 24 bits of the id's."""
    return F.shiftleft(F.shiftrightunsigned(F.xxhash64(text), 25), 24).bitwiseOR(F.xxhash64(id).bitwiseAND(F.lit((1 << 24) - 1)))


def text_size(text: str) -> Column:
    """Bytes of the text (null: none) and 8 for its record."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 8


@dataclass
class Cell:
    """Keys that share their leading bits, with the bytes before and in them."""

    prefix: int
    before: int
    size: int
    rows: int


def find_splitters(keyed: DataFrame, parts: int, tolerance: int) -> list[int]:
    """Keys that cut the rows (key, size) into ``parts`` of equal bytes.

    A bound is refined until its cell holds ``tolerance`` bytes at most, or one row.
    """
    total = keyed.agg(F.sum("size")).first()[0] or 0
    goals = [total * k // parts for k in range(1, parts)]
    bits, cells, splitters = 0, {g: Cell(0, 0, total, 2) for g in goals}, {}
    while cells:
        known, bits = bits, min(KEY_BITS, bits + (NEXT_BITS if bits else FIRST_BITS))
        open_cells = {c.prefix: c for c in cells.values()}
        inside = keyed.where(F.shiftright("key", KEY_BITS - known).isin(list(open_cells))) if known else keyed
        counted = inside.groupBy(F.shiftright("key", KEY_BITS - bits).alias("prefix")).agg(
            F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")
        )
        finer: dict[int, list[Cell]] = {}
        for row in sorted(counted.collect()):
            parent = row.prefix >> (bits - known)
            mine = finer.setdefault(parent, [])
            before = mine[-1].before + mine[-1].size if mine else open_cells[parent].before
            mine.append(Cell(row.prefix, before, row["size"], row.n))
        for goal, cell in list(cells.items()):
            cell = next((c for c in finer.get(cell.prefix, []) if c.before + c.size > goal), None)
            if cell is None:  # only without rows
                splitters[goal] = 0
            elif bits == KEY_BITS or cell.size <= tolerance or cell.rows == 1:
                upper = 2 * (goal - cell.before) > cell.size
                splitters[goal] = (cell.prefix + upper) << (KEY_BITS - bits)
            else:
                cells[goal] = cell
                continue
            del cells[goal]
    return [min(splitters[g], (1 << 63) - 1) for g in goals]


def shard_documents(
    docs: DataFrame, id: str = "doc_id", text: str = "text", shards: int = 24, parts_per_shard: int = 8
) -> DataFrame:
    """``docs`` with size (bytes), shard (from 0) and slot (place in the shard, gapless from 0).

    Shards hold near equal bytes, equal texts in a row. Each is written by
    ``parts_per_shard`` tasks. Columns of these three names are replaced. Rows that agree in
    id and text have one key and stay together. An empty table gives an empty result.
    """
    docs = docs.drop("shard", "slot").withColumn("size", text_size(text)).withColumn("_shard_key", sort_key(id, text))
    keyed = materialize(docs.select(F.col("_shard_key").alias("key"), "size"), "keys")
    parts = shards * parts_per_shard
    total = keyed.agg(F.sum("size")).first()[0] or 0
    splitters = find_splitters(keyed, parts, tolerance=total // parts // 100)
    bounds = F.array(*(F.lit(s).cast("long") for s in splitters))

    def part(key: str) -> Column:
        return F.size(F.filter(bounds, lambda bound: bound <= F.col(key)))

    counts = {r.part: r["count"] for r in keyed.groupBy(part("key").alias("part")).count().collect()}
    offsets = [sum(counts.get(p, 0) for p in range(k - k % parts_per_shard, k)) for k in range(parts)]
    before = F.element_at(F.array(*(F.lit(o).cast("long") for o in offsets)), F.col("_shard_part") + 1)
    order = F.row_number().over(Window.partitionBy("_shard_part").orderBy("_shard_key", id)) - 1
    placed = docs.withColumn("_shard_part", part("_shard_key")).withColumn("slot", order + before)
    return placed.withColumn("shard", F.floor(F.col("_shard_part") / parts_per_shard).cast("int")).drop("_shard_part", "_shard_key")
