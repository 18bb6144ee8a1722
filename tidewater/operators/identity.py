"""Ship identities: connected components of radio identifier <-> IMO links.

MMSI and IMO values are nodes of their own kind; each link is an edge. A component's
label is its smallest MMSI text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.components import connected_components


def identity_components(links: DataFrame) -> DataFrame:
    """One row per node: kind, value, component label, nodes and mmsis in the component."""
    # An MMSI sorts before every IMO, so the smallest node of a component is an MMSI.
    edges = links.select(F.concat(F.lit("0"), "mmsi").alias("a"), F.concat(F.lit("1"), "imo_number").alias("b"))
    nodes = connected_components(edges).select(
        F.when(F.col("node").startswith("0"), "mmsi").otherwise("imo").alias("kind"),
        F.expr("substring(node, 2)").alias("value"),
        F.expr("substring(component, 2)").alias("component"),
    )
    sizes = nodes.groupBy("component").agg(
        F.count(F.lit(1)).alias("nodes"), F.count_if(F.col("kind") == "mmsi").alias("mmsis")
    )
    return nodes.join(sizes, "component").select("kind", "value", "component", "nodes", "mmsis")


def fill_missing_imo(positions: DataFrame, heard: DataFrame) -> DataFrame:
    """``positions`` with each ship's IMO number, also where the message lacked it.

    A position without a number takes the one that ``heard``, all captured messages, has nearest
    in time for the same radio identifier; of two equally near, the earlier. ``filled`` marks
    these. Without any, or without an identifier, the number stays empty.

    Searches run per ship and day, so that a chatty ship is shared by several tasks; a small
    table of each day's first and last number reaches across days.
    """
    known = (F.col("imo_number") != "") & (F.col("imo_number") != "0")
    day = F.to_date("received_at").alias("day")
    seen = F.struct(F.col("received_at").alias("at"), F.col("imo_number").alias("imo"))
    columns = ["mmsi", "received_at", "latitude", "longitude", "imo_number"]
    wanted = F.coalesce(~known, F.lit(True)) & (F.col("mmsi") != "")
    gaps = positions.where(wanted).select("mmsi", day, *columns[1:4], F.lit(None).cast("struct<at:timestamp_ntz,imo:string>").alias("seen"))
    heard = heard.where(known & (F.col("mmsi") != "")).select("mmsi", day, "received_at", seen.alias("seen"))

    days = heard.groupBy("mmsi", "day").agg(F.min("seen").alias("first"), F.max("seen").alias("last"))
    days = days.unionByName(gaps.select("mmsi", "day").distinct(), allowMissingColumns=True)
    days = days.groupBy("mmsi", "day").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    ship = Window.partitionBy("mmsi").rowsBetween(Window.unboundedPreceding, -1)
    earlier = F.last("last", ignorenulls=True).over(ship.orderBy("day"))
    later = F.last("first", ignorenulls=True).over(ship.orderBy(F.desc("day")))
    days = days.select("mmsi", "day", earlier.alias("earlier"), later.alias("later"))

    # Both look back, one from each end of the day: a frame that looks ahead is gone through anew
    # for every row. At equal times, numbers stand before gaps (null comes first).
    in_day = Window.partitionBy("mmsi", "day").rowsBetween(Window.unboundedPreceding, 0)
    before = F.last("seen", ignorenulls=True).over(in_day.orderBy("received_at", "gap"))
    after = F.last("seen", ignorenulls=True).over(in_day.orderBy(F.desc("received_at"), "gap"))
    both = gaps.withColumn("gap", F.lit(True)).unionByName(heard, allowMissingColumns=True)
    both = both.select("*", before.alias("before"), after.alias("after")).where("gap").join(days, ["mmsi", "day"])
    away = lambda c: F.abs(F.unix_micros(F.col("received_at").cast("timestamp")) - F.unix_micros(F.col(f"{c}.at").cast("timestamp")))
    both = both.withColumn("before", F.coalesce("before", "earlier")).withColumn("after", F.coalesce("after", "later"))
    takes_after = F.col("before").isNull() | (away("after") < away("before"))
    imo = F.when(takes_after, F.col("after.imo")).otherwise(F.col("before.imo"))
    found = both.select(*columns[:4], F.coalesce(imo, F.lit("")).alias("imo_number"), imo.isNotNull().alias("filled"))
    kept = positions.where(~wanted).select(*columns[:4], F.when(known, F.col("imo_number")).otherwise("").alias("imo_number"), F.lit(False).alias("filled"))
    return kept.union(found)
