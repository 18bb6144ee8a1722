"""How much speed ships keep in waves, by hull type."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Below this wave height (m) the sea counts as calm.
CALM_BELOW_M = 1.25


def hull_speed_in_waves(voyages: DataFrame, links: DataFrame, registry: DataFrame) -> DataFrame:
    """Speed in each sea state as a share of the same ship's calm-water speed, by hull type.

    Every ship weighs the same, however many positions it has, and is compared with itself, so
    that fast ships or busy routes don't distort the hull comparison. Ships never seen in calm
    water are left out. A ship is an X-BOW if the registry lists its most frequent IMO number
    as one.
    """
    seen = voyages.where("mmsi != '' AND speed_knots BETWEEN 1 AND 102 AND wave_height_m IS NOT NULL")
    calm = F.col("wave_height_m") < CALM_BELOW_M
    per_state = seen.groupBy("mmsi", "sea_state").agg(
        F.count(F.lit(1)).alias("positions"),
        F.avg("speed_knots").alias("speed"),
        F.sum(F.when(calm, F.col("speed_knots"))).alias("calm_sum"),
        F.count_if(calm).alias("calm_positions"),
    )
    own = per_state.groupBy("mmsi").agg((F.sum("calm_sum") / F.nullif(F.sum("calm_positions"), F.lit(0))).alias("calm_speed"))
    number = links.groupBy("mmsi").agg(F.min_by("imo_number", F.struct(-F.col("positions"), "imo_number")).alias("imo_number"))
    x_bow = registry.where("hull_type = 'X-BOW'").select("imo_number", "hull_type").distinct()
    ships = own.where("calm_speed IS NOT NULL").join(number, "mmsi", "left").join(x_bow, "imo_number", "left")
    ships = ships.select("mmsi", "calm_speed", F.coalesce("hull_type", F.lit("Conventional")).alias("hull_type"))
    return per_state.join(ships, "mmsi").groupBy("hull_type", "sea_state").agg(
        F.count(F.lit(1)).alias("ships"),
        F.sum("positions").alias("positions"),
        F.avg(F.col("speed") / F.col("calm_speed")).alias("speed_ratio"),
    )
