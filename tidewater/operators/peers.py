"""Comparison of X-BOW ships with conventional ships of the same type and nearly the same size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.efficiency import ship_years

GROUP = ["ship_type", "reporting_period"]
#: Width in tonnes of the size ranges in which peers are compared one by one.
RANGE_TONNES = 100


def matched_hull_comparison(efficiency: DataFrame) -> DataFrame:
    """Each X-BOW ship-year beside the conventional one of its type and year nearest in deadweight.

    A peer lies in the ship's own range of sizes, or is the largest below it or the smallest
    above it. So no task has to hold all ships of a type and year. Ties go to the lowest IMO
    number; without a peer its columns are NULL.
    """
    rows = ship_years(efficiency).where("ship_type IS NOT NULL AND co2_kg_per_nm > 0 AND deadweight_tonnes > 0")
    rows = rows.withColumn("range", F.floor(F.col("deadweight_tonnes") / RANGE_TONNES))
    ships = rows.where("hull_type = 'X-BOW'").select(
        "imo_number", *GROUP, "range", "deadweight_tonnes", "co2_kg_per_nm"
    )
    # Of peers equal in size only the one with the lowest IMO number can be chosen.
    peers = rows.where("hull_type = 'Conventional'").groupBy(*GROUP, "range", "deadweight_tonnes").agg(
        F.min(F.struct("imo_number", "co2_kg_per_nm")).alias("ship")
    )
    peers = peers.select(*GROUP, "range", F.struct("deadweight_tonnes", "ship.*").alias("peer"))
    ranges = peers.unionByName(ships.select(*GROUP, "range"), allowMissingColumns=True).groupBy(*GROUP, "range").agg(
        F.min("peer").alias("smallest"), F.max("peer").alias("largest")
    )
    order = Window.partitionBy(*GROUP).orderBy("range")
    below = F.last("largest", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, -1))
    above = F.first("smallest", ignorenulls=True).over(order.rowsBetween(1, Window.unboundedFollowing))
    outside = ranges.select(*GROUP, "range", F.array(below, above).alias("peers"))
    outside = outside.select(*GROUP, "range", F.explode("peers").alias("peer"))
    found = ships.join(peers.unionByName(outside).where("peer IS NOT NULL"), [*GROUP, "range"], "left")
    gap = F.abs(F.col("peer.deadweight_tonnes") - F.col("deadweight_tonnes"))
    nearest = F.min(F.when(F.col("peer").isNotNull(), F.struct(gap.alias("gap"), "peer.imo_number", "peer"))).alias("best")
    matched = found.groupBy("imo_number", *GROUP, "deadweight_tonnes", "co2_kg_per_nm").agg(nearest)
    peer_co2 = F.col("best.peer.co2_kg_per_nm")
    return matched.select(
        "imo_number", "reporting_period", "ship_type", "deadweight_tonnes", "co2_kg_per_nm",
        F.col("best.peer.imo_number").alias("peer_imo_number"),
        F.col("best.peer.deadweight_tonnes").alias("peer_deadweight_tonnes"),
        peer_co2.alias("peer_co2_kg_per_nm"),
        ((peer_co2 - F.col("co2_kg_per_nm")) * 100 / peer_co2).alias("saving_pct"),
    )
