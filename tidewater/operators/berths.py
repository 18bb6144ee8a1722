"""Berths and anchorages found from stays, and the voyages between them."""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.geo import EARTH_RADIUS_NM, haversine_nm
from tidewater.operators.components import connected_components
from tidewater.operators.tracks import step_distance_nm, with_previous, with_run_start
from tidewater.session import materialize

POINT = ("latitude", "longitude")


def _cube(side: float) -> Column:
    """The cube of a grid through the globe that holds a position.

    Cubes have no seam at the date line or the poles, as cells of degrees have.
    """
    lat, lon = F.radians("latitude"), F.radians("longitude")
    axes = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    return F.struct(*[F.floor(value * (EARTH_RADIUS_NM / side)).alias(name) for name, value in axes.items()])


def _apart(a: str, b: str) -> Column:
    return haversine_nm(*[F.col(f"{side}.{axis}") for side in (a, b) for axis in POINT])


def _linked_cubes(points: DataFrame, max_nm: float) -> DataFrame:
    """Pairs of neighbouring cubes, a and b, that link two areas or lie in the same one.

    Most neighbours in a busy port are linked through one position of b. Only cubes still
    apart after that are compared position by position.
    """
    cubes = points.groupBy("cube").agg(F.min("at").alias("first"))
    # Within max_nm, positions are at most two cubes apart on each axis.
    steps = [s for s in itertools.product(range(-2, 3), repeat=3) if s > (0, 0, 0)]
    offsets = F.array(*[F.struct(*[F.lit(n).alias(axis) for n, axis in zip(s, "xyz", strict=True)]) for s in steps])
    shifted = F.struct(*[(F.col(f"a.{axis}") + F.col(f"step.{axis}")).alias(axis) for axis in "xyz"])
    near = cubes.select(F.col("cube").alias("a"), F.explode(offsets).alias("step")).select("a", shifted.alias("b"))
    near = materialize(near.join(cubes.withColumnRenamed("cube", "b"), "b"), "near")

    at_a = points.select(F.col("cube").alias("a"), F.col("at").alias("from"))
    at_b = points.select(F.col("cube").alias("b"), F.col("at").alias("to"))
    links = materialize(at_a.join(near, "a").where(_apart("from", "first") <= max_nm).select("a", "b").distinct(), "links")
    areas = connected_components(links)
    area_a = areas.select(F.col("node").alias("a"), F.col("component").alias("area_a"))
    area_b = areas.select(F.col("node").alias("b"), F.col("component").alias("area_b"))
    apart = near.select("a", "b").join(area_a, "a", "left").join(area_b, "b", "left")
    apart = apart.where(F.coalesce("area_a", "a") != F.coalesce("area_b", "b")).select("a", "b")
    pairs = at_a.join(apart, "a").join(at_b, "b").where(_apart("from", "to") <= max_nm)
    return links.union(pairs.select("a", "b").distinct())


def berth_areas(stays: DataFrame, max_nm: float = 0.5) -> DataFrame:
    """The area of each stay: stays within ``max_nm`` of each other share one, also through others.

    An area is named after its earliest stay. Stays fall into cubes so small that all stays
    of one are linked, so a busy berth needs no pairs of its stays.
    """
    side = 2 * EARTH_RADIUS_NM * math.sin(max_nm / (2 * EARTH_RADIUS_NM)) / math.sqrt(3) * 0.999
    placed = stays.select("mmsi", "start_at", F.col("mean_latitude").alias("latitude"), F.col("mean_longitude").alias("longitude"))
    placed = materialize(placed.withColumn("cube", _cube(side)), "stays")
    points = placed.select("cube", F.struct(*POINT).alias("at")).distinct()
    alone = points.select(F.col("cube").alias("a"), F.col("cube").alias("b"))
    areas = connected_components(_linked_cubes(points, max_nm).union(alone))
    placed = placed.join(areas.withColumnRenamed("node", "cube"), "cube")
    named = placed.groupBy("component").agg(
        F.min(F.struct("start_at", "mmsi")).alias("first"),
        F.avg("latitude").alias("area_latitude"),
        F.avg("longitude").alias("area_longitude"),
        F.count(F.lit(1)).alias("stays"),
        F.count_distinct("mmsi").alias("ships"),
    )
    return placed.join(named, "component").select(
        "mmsi", "start_at", F.col("first.mmsi").alias("area_mmsi"), F.col("first.start_at").alias("area_start_at"),
        "area_latitude", "area_longitude", "stays", "ships",
    )


def berth_to_berth_voyages(
    stg_positions: DataFrame, stays: DataFrame, areas: DataFrame, away_nm: float = 1.0
) -> DataFrame:
    """Voyages between consecutive stays of a ship, with the distance sailed.

    Two stays in the same area make a voyage only if the ship went over ``away_nm`` from the
    first in between; otherwise they are one interrupted stay.
    """
    stays = stays.join(areas.select("mmsi", "start_at", "area_mmsi", "area_start_at"), ["mmsi", "start_at"])
    stays = materialize(stays, "stays")
    carry = ["end_at", "mean_latitude", "mean_longitude", "area_mmsi", "area_start_at"]
    trips = with_previous(stays, "mmsi", ["start_at"], carry).where(F.col("_prev").isNotNull())
    trips = trips.select(
        "mmsi",
        F.col("_prev.end_at").alias("departed_at"),
        F.col("start_at").alias("arrived_at"),
        F.col("_prev.area_mmsi").alias("from_area_mmsi"),
        F.col("_prev.area_start_at").alias("from_area_start_at"),
        F.col("area_mmsi").alias("to_area_mmsi"),
        F.col("area_start_at").alias("to_area_start_at"),
        F.col("_prev.mean_latitude").alias("from_latitude"),
        F.col("_prev.mean_longitude").alias("from_longitude"),
    )
    ends = stays.select("mmsi", F.col("end_at").alias("received_at"), F.lit(True).alias("departs"))
    track = stg_positions.select("mmsi", "received_at", *POINT).join(ends, ["mmsi", "received_at"], "left")
    track = with_previous(track, "mmsi", ["received_at"], list(POINT))
    track = with_run_start(track, "mmsi", ["received_at"], F.col("departs")).withColumnRenamed("_run_start", "departed_at")
    track = track.where(F.col("received_at") > F.col("departed_at")).withColumn("step", step_distance_nm())
    from_stay = haversine_nm(F.col("from_latitude"), F.col("from_longitude"), F.col("latitude"), F.col("longitude"))
    keys = [c for c in trips.columns if c not in ("from_latitude", "from_longitude")]
    sailed = trips.join(track, ["mmsi", "departed_at"]).where("received_at <= arrived_at").groupBy(*keys).agg(
        F.sum("step").alias("distance_nm"),
        F.max(F.when(F.col("received_at") < F.col("arrived_at"), from_stay)).alias("away"),
    )
    moved = (F.col("from_area_mmsi") != F.col("to_area_mmsi")) | (F.col("from_area_start_at") != F.col("to_area_start_at"))
    return sailed.where(moved | (F.col("away") > away_nm)).drop("away")
