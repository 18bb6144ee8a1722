"""Ranks within groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _same(left: list[str]) -> Column:
    """Equality of columns with their ``_of_`` copies, NULL being equal to NULL."""
    condition = F.lit(True)
    for name in left:
        condition = condition & F.col(name).eqNullSafe(F.col(f"_of_{name}"))
    return condition


def with_rows_below(rows: DataFrame, group: list[str], value: str) -> DataFrame:
    """Add ``_below``, how many rows of the group have a smaller ``value``, and ``_total``, its rows.

    NULL comes last. Rows are counted per value, and values per range of one unit, and the counts
    of lower ranges are carried forward. So no task sorts a whole group, and equal values
    take no more room than one.
    """
    values = rows.groupBy(*group, value).agg(F.count(F.lit(1)).alias("_n")).withColumn("_range", F.floor(value))
    ranges = values.groupBy(*[F.col(c).alias(f"_of_{c}") for c in [*group, "_range"]]).agg(F.sum("_n").alias("_rows"))
    every = Window.partitionBy(*[f"_of_{c}" for c in group])
    lower = every.orderBy(F.col("_of__range").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumn("_lower", F.sum("_rows").over(lower)).withColumn("_total", F.sum("_rows").over(every))
    inside = Window.partitionBy(*group, "_range").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    values = values.withColumn("_inside", F.sum("_n").over(inside)).join(ranges, _same([*group, "_range"]))
    below = F.coalesce("_lower", F.lit(0)) + F.coalesce("_inside", F.lit(0))
    places = values.select(*[F.col(c).alias(f"_of_{c}") for c in [*group, value]], below.alias("_below"), "_total")
    return rows.join(places, _same([*group, value])).select(*rows.columns, "_below", "_total")
