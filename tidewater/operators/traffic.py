"""Traffic statistics over positions: density grids, regions, destinations,
speeds, weather exposure and ship encounters."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.geo import haversine_nm, lat_span_deg, lon_span_deg
from tidewater.functions.labels import ROUGH_SEA_STATES, coastal_region
from tidewater.functions.text import collapse_spaces
from tidewater.functions.timefn import truncate
from tidewater.operators.tracks import usable_speed

# Cell size of the density grid in degrees.
DENSITY_CELL_DEG = 0.1
# Relative standard deviation of the distinct-count sketches.
SKETCH_RSD = 0.01


def density_cell() -> list[Column]:
    """The day, lat_cell and lon_cell of a position."""
    # Scaling by 10 instead of dividing by 0.1 keeps cells exact for values such as 0.3.
    scale = round(1 / DENSITY_CELL_DEG)
    return [
        truncate(F.col("received_at"), "day").alias("day"),
        F.floor(F.col("latitude") * scale).cast("int").alias("lat_cell"),
        F.floor(F.col("longitude") * scale).cast("int").alias("lon_cell"),
    ]


def _density_rows(stg_positions: DataFrame) -> DataFrame:
    return stg_positions.select("mmsi", *density_cell())


def area_traffic_density(stg_positions: DataFrame) -> DataFrame:
    """Distinct ships and positions per 0.1-degree cell and day (exact)."""
    return _density_rows(stg_positions).groupBy("day", "lat_cell", "lon_cell").agg(
        F.count_distinct("mmsi").alias("ships"), F.count(F.lit(1)).alias("positions")
    )


def approx_traffic_density(stg_positions: DataFrame, rsd: float = SKETCH_RSD) -> DataFrame:
    """Like ``area_traffic_density`` but ships is a HyperLogLog++ estimate,
    whose sketch merges map-side in fixed memory."""
    return _density_rows(stg_positions).groupBy("day", "lat_cell", "lon_cell").agg(
        F.approx_count_distinct("mmsi", rsd).alias("ships"), F.count(F.lit(1)).alias("positions")
    )


def region_daily_traffic(stg_positions: DataFrame) -> DataFrame:
    """Distinct ships, positions and mean usable speed per coastal region and day."""
    return (
        stg_positions.select(
            coastal_region(F.col("latitude"), F.col("longitude")).alias("region"),
            truncate(F.col("received_at"), "day").alias("day"),
            "mmsi",
            usable_speed(F.col("speed_knots")).alias("_speed"),
        )
        .groupBy("region", "day")
        .agg(
            F.count_distinct("mmsi").alias("ships"),
            F.count(F.lit(1)).alias("positions"),
            F.avg("_speed").alias("avg_speed_knots"),
        )
    )


def destination_traffic(stg_positions: DataFrame) -> DataFrame:
    """Ships and positions per normalised destination and day."""
    return (
        stg_positions.select(
            collapse_spaces(F.col("destination")).alias("dest"),
            truncate(F.col("received_at"), "day").alias("day"),
            "mmsi",
        )
        .where(F.col("dest").isNotNull() & (F.col("dest") != ""))
        .groupBy("dest", "day")
        .agg(F.count_distinct("mmsi").alias("ships"), F.count(F.lit(1)).alias("positions"))
    )


def approx_speed_quantiles(stg_positions: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of each ship's usable speeds.

    ``percentile_approx`` keeps a mergeable quantile sketch per ship, so a ship
    with a large share of all positions is summarised map-side.
    """
    return (
        stg_positions.where(F.col("speed_knots").isNotNull() & (F.col("speed_knots") <= 102))
        .groupBy("mmsi")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx("speed_knots", [0.5, 0.9], accuracy).alias("_q"),
        )
        .select("mmsi", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )


def speed_by_sea_state(voyages: DataFrame) -> DataFrame:
    """Mean speed of moving ships per ship type code and sea state."""
    return (
        voyages.where(F.col("speed_knots").between(1, 102))
        .groupBy("ship_type_code", "sea_state")
        .agg(
            F.count(F.lit(1)).alias("positions"),
            F.count_distinct("mmsi").alias("ships"),
            F.avg("speed_knots").alias("avg_speed_knots"),
        )
    )


def weather_exposure_per_ship(voyages: DataFrame) -> DataFrame:
    """Per ship and day: positions, those with forecast weather and those in rough seas."""
    return voyages.groupBy("mmsi", "voyage_date").agg(
        F.count(F.lit(1)).alias("positions"),
        F.count("sea_state").alias("with_weather"),
        F.count_if(F.col("sea_state").isin(ROUGH_SEA_STATES)).alias("rough_positions"),
        F.max("wave_height_m").alias("max_wave_height_m"),
        F.avg("wind_speed_knots").alias("avg_wind_speed_knots"),
    )


def vessel_identity_links(raw_positions: DataFrame) -> DataFrame:
    """Radio identifier to IMO links seen in position messages, with their names."""
    name = F.when(F.col("vessel_name") != "", F.col("vessel_name"))
    return (
        raw_positions.where((F.col("imo_number") != "") & (F.col("imo_number") != "0"))
        .groupBy("mmsi", "imo_number")
        .agg(
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
            F.count(F.lit(1)).alias("positions"),
            F.array_sort(F.collect_set(name)).alias("names"),
        )
    )


def _encounter_grid(distance_nm: float, max_abs_lat: float) -> tuple[float, int]:
    """Latitude band height and the number of longitude cells around the globe.

    Two points within ``distance_nm`` differ by at most one band and one
    longitude cell (cyclically), given both lie within ``max_abs_lat``.
    """
    band = lat_span_deg(distance_nm) * 1.001
    width = lon_span_deg(distance_nm, max_abs_lat) * 1.001
    n_lon = max(1, int(math.floor(360.0 / width))) if width < 360 else 1
    return band, n_lon


def ship_encounters(stg_positions: DataFrame, max_nm: float = 0.5) -> DataFrame:
    """Pairs of different ships within ``max_nm`` of each other in the same minute.

    A grid join, not a cross join: each position falls in a (minute, latitude
    band, longitude cell) whose size is the largest coordinate gap two points
    within ``max_nm`` can have, so partners are in the same or a neighbouring
    cell. One side is copied to its nine neighbouring cells and joined on the
    cell; the exact distance decides. The longitude cell width depends on the
    largest absolute latitude present (one scalar aggregate).
    """
    rows = stg_positions.select(
        "mmsi", truncate(F.col("received_at"), "minute").alias("minute"), "latitude", "longitude"
    ).where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    max_abs_lat = rows.agg(F.max(F.abs("latitude"))).first()[0]
    if max_abs_lat is None:
        max_abs_lat = 0.0
    band, n_lon = _encounter_grid(max_nm, float(max_abs_lat))
    width = 360.0 / n_lon
    cells = rows.select(
        "*",
        F.floor(F.col("latitude") / F.lit(band)).cast("long").alias("_band"),
        F.pmod(F.floor((F.col("longitude") + 180.0) / F.lit(width)).cast("long"), F.lit(n_lon)).alias("_lon"),
    )
    offsets = F.array(
        *[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")) for a in (-1, 0, 1) for b in sorted({-1 % n_lon, 0, 1 % n_lon})]
    )
    a = cells.select(
        F.col("mmsi").alias("mmsi_a"),
        F.col("minute"),
        F.col("latitude").alias("lat_a"),
        F.col("longitude").alias("lon_a"),
        F.explode(offsets).alias("_o"),
        "_band",
        "_lon",
    ).select(
        "mmsi_a",
        "minute",
        "lat_a",
        "lon_a",
        (F.col("_band") + F.col("_o.a")).alias("_band"),
        F.pmod(F.col("_lon") + F.col("_o.b"), F.lit(n_lon)).alias("_lon"),
    )
    b = cells.select(
        F.col("mmsi").alias("mmsi_b"),
        F.col("minute"),
        F.col("latitude").alias("lat_b"),
        F.col("longitude").alias("lon_b"),
        "_band",
        "_lon",
    )
    pairs = a.join(b, ["minute", "_band", "_lon"]).where(F.col("mmsi_a") < F.col("mmsi_b"))
    dist = haversine_nm(F.col("lat_a"), F.col("lon_a"), F.col("lat_b"), F.col("lon_b"))
    return pairs.select("minute", "mmsi_a", "mmsi_b", dist.alias("distance_nm")).where(
        F.col("distance_nm") <= max_nm
    )
