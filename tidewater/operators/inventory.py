"""Where ships emit: distances sailed per grid cell, times each ship's reported CO2 per mile."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.timefn import seconds_between
from tidewater.operators.tracks import step_distance_nm, with_previous
from tidewater.operators.traffic import density_cell


def ship_rates(links: DataFrame, efficiency: DataFrame) -> DataFrame:
    """CO2 per mile of each radio identifier: the latest reported by the IMO number it sent most."""
    reported = efficiency.where("co2_kg_per_nm IS NOT NULL AND reporting_period IS NOT NULL")
    latest = reported.groupBy("imo_number").agg(F.max(F.struct("reporting_period", "co2_kg_per_nm")).alias("latest"))
    best = F.min(F.struct(-F.col("positions"), "imo_number", "latest.co2_kg_per_nm"))
    return links.join(latest, "imo_number").groupBy("mmsi").agg(best["co2_kg_per_nm"].alias("rate"))


def emission_inventory(
    stg_positions: DataFrame, rates: DataFrame, max_gap_s: float = 3600.0, max_knots: float = 60.0
) -> DataFrame:
    """Ships, miles and CO2 per day and cell; a stretch counts where and when it begins.

    Stretches over longer silences or at impossible speeds are left out. Each ship is summed
    up per cell first, so rates meet few rows and a busy cell is no hot group.
    """
    track = stg_positions.where("mmsi != ''").select("mmsi", "received_at", "latitude", "longitude")
    track = with_previous(track, "mmsi", ["received_at"], ["latitude", "longitude"]).where("_prev IS NOT NULL")
    seconds = seconds_between(F.col("_prev.received_at"), F.col("received_at"))
    steps = track.select("mmsi", "_prev", step_distance_nm().alias("nm"), seconds.alias("seconds"))
    steps = steps.where((F.col("seconds") <= max_gap_s) & (F.col("nm") * 3600 <= F.col("seconds") * max_knots))
    per_ship = steps.select("mmsi", "nm", "_prev.*").groupBy("mmsi", *density_cell()).agg(F.sum("nm").alias("nm"))
    rated = F.col("rate").isNotNull()
    return per_ship.join(rates, "mmsi", "left").groupBy("day", "lat_cell", "lon_cell").agg(
        F.count(F.lit(1)).alias("ships"),
        F.sum("nm").alias("distance_nm"),
        F.sum(F.when(rated, F.col("nm")).otherwise(0.0)).alias("rated_distance_nm"),
        F.sum(F.when(rated, F.col("nm") * F.col("rate")).otherwise(0.0)).alias("co2_kg"),
    )
