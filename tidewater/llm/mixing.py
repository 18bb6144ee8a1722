"""Mixing sources to target weights by pivotal dependent rounding.

A source's target asks for a fractional number of copies of each of its documents. Two
documents at a time, a random share of words moves from one's fraction to the other's
until one of them is 0 or 1, so the source's expected words stay the same all along. Each
group of documents ends with one fraction a source, and these meet in a tree of groups.

Pairs would leave the longest document open to the end, and rounding it would miss the
target by up to its length. So long documents are settled first, each against all shorter
ones of its source, whose fractions then make up for it.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.session import materialize

GROUP_ROWS = 10_000
FAN_IN = 64
#: A document is long if it holds over one part in so many of its source's words.
LONG_SHARE = 1000
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sized: DataFrame, source: str, weights: tuple[int, ...] = (1, 2, 3), most: float = 3.0) -> DataFrame:
    """``source``, source_size and target of each source.

    Sources in order of their code points, null last, have the ``weights`` in turn and share
    all words by them. No target exceeds ``most`` times its source's size; what is over goes
    to the others by weight. Hence all targets below that are one multiple of their weight.
    """
    totals = sized.groupBy(source).agg(F.sum("size").alias("source_size"))
    turn = (F.row_number().over(Window.orderBy(F.col(source).asc_nulls_last())) - 1) % len(weights)
    totals = totals.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn.cast("int") + 1))
    full = F.col("source_size") * most
    every = Window.partitionBy()
    before = Window.orderBy(full / F.col("weight"), F.col(source)).rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(every) - F.coalesce(F.sum(full).over(before), F.lit(0.0))
    sharing = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    totals = totals.withColumn("level", left / sharing)
    level = F.min(F.when(full >= F.col("level") * F.col("weight"), F.struct(full / F.col("weight"), "level"))).over(every)
    return totals.select(source, "source_size", F.least(full, level["level"] * F.col("weight")).alias("target"))


def settle(table: pa.Table, last: bool) -> pa.Table:
    """Round the fractions of one group, source by source; one a source may stay open unless ``last``."""
    part, extra = table["part"].to_pylist(), [0] * len(table)
    size, draw, source = (table[c].to_pylist() for c in ("size", "draw", "source"))
    held: dict = {}
    for j in sorted((k for k in range(len(part)) if 0 < part[k] < 1), key=lambda k: (-size[k], draw[k])):
        i = held.get(source[j])
        if i is None:
            held[source[j]] = j
            continue
        up = min((1 - part[i]) * size[i], part[j] * size[j])
        down = min(part[i] * size[i], (1 - part[j]) * size[j])
        moved = up if draw[j] * (up + down) < down else -down
        a, b = part[i] + moved / size[i], part[j] - moved / size[j]
        part[i], part[j] = (x if 1e-9 < x < 1 - 1e-9 else float(round(x)) for x in (a, b))
        still = [k for k in (i, j) if 0 < part[k] < 1]
        held[source[j]] = still[0] if still else None
    for i in held.values():
        if last and i is not None:
            part[i] = float(draw[i] < part[i])
    closed = [x in (0.0, 1.0) for x in part]
    extra = [int(x) if done else 0 for x, done in zip(part, closed, strict=True)]
    part = [None if done else x for x, done in zip(part, closed, strict=True)]
    for name, column in (("part", pa.array(part, pa.float64())), ("extra", pa.array(extra, pa.int64()))):
        table = table.set_column(table.schema.get_field_index(name), name, column)
    return table


def settle_long(table: pa.Table) -> pa.Table:
    """Round the long documents of one source, longest first; the shorter ones take up the difference."""
    part, size, draw = (table[c].to_pylist() for c in ("part", "size", "draw"))
    extra, rest = [0] * len(table), sum(size)
    wanted = sum(p * n for p, n in zip(part, size, strict=True))
    for k in sorted(range(len(size)), key=lambda k: (-size[k], draw[k])):
        extra[k] = int(draw[k] * rest < wanted)
        rest -= size[k]
        wanted = min(max(wanted - extra[k] * size[k], 0), rest)
    return table.set_column(table.schema.get_field_index("extra"), "extra", pa.array(extra, pa.int64()))


def _settling(last: bool) -> Callable[[pa.Table], pa.Table]:
    return lambda table: settle(table, last)


def _draw(step: str) -> Column:
    """A number from 0 to 1 that depends on the id and the step alone."""
    return F.pmod(F.xxhash64("id", F.lit(step)), F.lit(1 << 52)) / float(1 << 52)


def mix_sources(
    docs: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    weights: tuple[int, ...] = (1, 2, 3),
    most: int = 3,
    group_rows: int = GROUP_ROWS,
) -> DataFrame:
    """``id``, size (words), source_size, target and copies of every row.

    copies is how often the mix takes the document whole, 0 to ``most``. The words taken of a
    source differ from its target by about one short document, unless one document holds
    most of them. A null text has no words,
    a null source is a source of its own, and equal rows agree from run to run as a group.
    """
    sized = docs.select(
        F.col(id).alias("id"), F.col(source).alias("source"),
        F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
    )
    sized = materialize(sized, "sizes")
    targets = materialize(source_targets(sized, "source", weights, most), "targets")
    groups = sized.count() // group_rows + 1
    wanted = sized.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")
    wanted = wanted.withColumn("part", F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))
    wanted = wanted.withColumn("whole", F.floor("part")).withColumn("part", F.col("part") - F.col("whole"))
    wanted = wanted.withColumn("extra", F.lit(0).cast("long")).withColumn("group", F.pmod(F.xxhash64("id"), F.lit(groups)))
    long = F.col("size") * LONG_SHARE > F.col("source_size")
    drawn = wanted.where((F.col("part") > 0) & long).withColumn("draw", _draw("long"))
    settled = materialize(drawn.groupBy("source").applyInArrow(settle_long, drawn.schema), "long")
    over = settled.groupBy("source").agg(F.sum(F.col("size") * (F.col("extra") - F.col("part"))).alias("over"))
    short = wanted.where((F.col("part") > 0) & ~long)
    words = short.groupBy("source").agg(F.sum("size").alias("words"))
    shift = words.join(over, words.source.eqNullSafe(over.source)).select(words.source.alias("of"), (F.col("over") / F.col("words")).alias("shift"))
    short = short.join(materialize(shift, "shifts"), F.col("source").eqNullSafe(F.col("of")), "left")
    part = F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.col("part") - F.coalesce("shift", F.lit(0.0))))
    # nullif() keeps the column nullable: a settled document has no fraction any more.
    short = short.withColumn("part", F.nullif(part, F.lit(-1.0))).select(*wanted.columns)
    mixed = wanted.where("part = 0").drop("group").unionByName(settled.drop("draw", "group"))
    open_rows, level = short, 0
    while True:
        open_rows = open_rows.withColumn("draw", _draw(f"level {level}"))
        rounded = open_rows.groupBy("group").applyInArrow(_settling(groups == 1), open_rows.schema)
        rounded = materialize(rounded, "rounded").drop("draw")
        mixed = mixed.unionByName(rounded.where("part is null").drop("group"))
        if groups == 1:
            break
        open_rows = rounded.where("part is not null").withColumn("group", F.floor(F.col("group") / FAN_IN))
        groups, level = (groups - 1) // FAN_IN + 1, level + 1
    return mixed.select(
        F.col("id").alias(id), "size", "source_size", "target", (F.col("whole") + F.col("extra")).alias("copies")
    )
