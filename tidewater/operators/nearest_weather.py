"""Nearest forecast for every position (a band join followed by a top-1 pick).

A forecast is a candidate for a position when the latitude and longitude gaps
are below 2 degrees and the whole-hour gap (both times cut to the hour) is below
6, all strict. The chosen candidate has the smallest |dlat| + |dlon|, then the
smallest hour gap, then the earlier forecast time, then the smaller latitude and
longitude. A position without candidates keeps NULL weather.

The predicate has no equality, which would make Spark compare every position
with every forecast. Time is settled first: for each forecast point and each hour that
it has forecasts for, the one is kept that positions of this hour take if the point is
the nearest. A position is then compared with the points of its own hour only.

Points and positions get a grid cell whose width depends on how dense the points are
around the position:

- If a point shares the position's cell of an eighth of a degree, the nearest one is
  less than a quarter of a degree away, and cells of that width are searched.
- Else, if one shares its cell of half a degree, cells of one degree are searched.
- Else cells of 2 degrees are, the size of the bound.

So a point that can win always lies in the position's cell or one of its 8 neighbours,
and a dense lattice gives a position few candidates. A small table of occupied cells
tells each position its width. Each cell has one row that lists the points in and around
it, so a left equi-join on cell and hour brings a position all its candidates without
repeating it, and the best is picked in place: no pairs are sorted, shuffled or spilled.
Both tables are written before they are joined: they then have no partitioning that the
join would reuse, and adaptive execution can split a hot cell (a busy port).
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.timefn import epoch_hour, truncate
from tidewater.session import materialize

DEGREES = 2.0
HOURS = 6
WEATHER_COLUMNS = ["wave_height_m", "wind_speed_ms", "wind_speed_knots", "sea_state", "water_temperature_c"]

#: Widths of the searched cells, nearest search first, as parts of the bound in degrees.
WIDTHS = (1 / 8, 1 / 2, 1)
_OFFSETS = [(a, b) for a in (-1, 0, 1) for b in (-1, 0, 1)]


def _cell(value: Column, width: float) -> Column:
    return F.floor(value / F.lit(width)).cast("long")


def _near_cell(lat: Column, lon: Column, degrees: float) -> Column:
    """A bit for the small cell (half the nearest width) among the 16 of the cell around it."""
    small = degrees * WIDTHS[0] / 2
    place = F.pmod(_cell(lat, small), F.lit(4)) * 4 + F.pmod(_cell(lon, small), F.lit(4))
    return F.call_function("shiftleft", F.lit(1), place.cast("int"))


def _around(lat: Column, lon: Column, degrees: float) -> list[Column]:
    """The cell of half the middle width, whose small cells are looked up together."""
    middle = degrees * WIDTHS[1] / 2
    return [_cell(lat, middle).alias("_m_lat"), _cell(lon, middle).alias("_m_lon")]


class ForecastGrid(NamedTuple):
    """Forecasts prepared for the search: which small cells have any, and the candidates of each cell."""

    occupied: DataFrame
    cells: DataFrame
    degrees: float
    weather_columns: list[str]


def forecast_grid(
    weather: DataFrame, degrees: float = DEGREES, hours: int = HOURS, weather_columns: list[str] = WEATHER_COLUMNS
) -> ForecastGrid:
    """Sort forecasts into cells, once for any number of searches."""
    lat, lon = F.col("latitude"), F.col("longitude")
    away = F.explode(F.sequence(F.lit(1 - hours), F.lit(hours - 1)))
    # Fields stand in the order that decides between equally near forecasts.
    forecast = F.struct(
        F.abs("_away").alias("h"), F.col("forecast_time").alias("t"), lat.alias("la"), lon.alias("lo"), *weather_columns
    )
    points = (
        weather.select("latitude", "longitude", "forecast_time", *weather_columns, away.alias("_away"))
        .groupBy("latitude", "longitude", (epoch_hour(F.col("forecast_time")) + F.col("_away")).alias("_hour"))
        .agg(F.min(forecast).alias("_forecast"))
    )
    points = materialize(points, "hourly_forecasts")
    occupied = points.groupBy(*_around(lat, lon, degrees), "_hour").agg(F.bit_or(_near_cell(lat, lon, degrees)).alias("_occupied"))
    copies = F.array(
        *[
            F.struct(
                F.lit(k).alias("_level"),
                (_cell(lat, degrees * w) + a).alias("_c_lat"),
                (_cell(lon, degrees * w) + b).alias("_c_lon"),
            )
            for k, w in enumerate(WIDTHS)
            for a, b in _OFFSETS
        ]
    )
    cells = (
        points.select(F.explode(copies).alias("_k"), "_hour", "_forecast")
        .groupBy("_k._level", "_k._c_lat", "_k._c_lon", "_hour")
        .agg(F.collect_list("_forecast").alias("_candidates"))
    )
    return ForecastGrid(materialize(occupied, "occupied"), materialize(cells, "forecast_cells"), degrees, weather_columns)


def with_candidates(positions: DataFrame, grid: ForecastGrid, time_col: str = "received_at") -> DataFrame:
    """``positions`` with the forecasts that each is compared with (``_candidates``, NULL if none)."""
    lat, lon = F.col("latitude"), F.col("longitude")
    near = F.col("_occupied").bitwiseAND(_near_cell(lat, lon, grid.degrees)) != 0
    level = F.when(near, 0).when(F.col("_occupied").isNotNull(), 1).otherwise(2)
    width = F.element_at(F.array(*[F.lit(float(grid.degrees * w)) for w in WIDTHS]), F.col("_level") + 1)
    return (
        positions.select("*", *_around(lat, lon, grid.degrees), epoch_hour(F.col(time_col)).alias("_hour"))
        .join(grid.occupied, ["_m_lat", "_m_lon", "_hour"], "left")
        .select(*positions.columns, "_hour", level.alias("_level"))
        .withColumns({"_c_lat": F.floor(lat / width), "_c_lon": F.floor(lon / width)})
        .join(grid.cells, ["_level", "_c_lat", "_c_lon", "_hour"], "left")
        .select(*positions.columns, "_level", "_candidates")
    )


def nearest_in_grid(positions: DataFrame, grid: ForecastGrid, time_col: str = "received_at") -> DataFrame:
    """``positions`` with the chosen forecast's columns (NULL when none)."""

    def distance(forecast: Column) -> Column:
        dlat, dlon = F.abs(F.col("latitude") - forecast["la"]), F.abs(F.col("longitude") - forecast["lo"])
        return F.when((dlat < grid.degrees) & (dlon < grid.degrees), F.struct((dlat + dlon).alias("d"), forecast.alias("forecast")))

    best = F.array_min(F.transform("_candidates", distance))["forecast"]
    return (
        with_candidates(positions, grid, time_col)
        .select(*positions.columns, best.alias("_best"))
        .select(*positions.columns, *[F.col(f"_best.{c}").alias(c) for c in grid.weather_columns])
    )


def nearest_forecast(
    positions: DataFrame,
    weather: DataFrame,
    time_col: str = "received_at",
    degrees: float = DEGREES,
    hours: int = HOURS,
    weather_columns: list[str] = WEATHER_COLUMNS,
) -> DataFrame:
    """``positions`` with the chosen forecast's ``weather_columns`` (NULL when none)."""
    return nearest_in_grid(positions, forecast_grid(weather, degrees, hours, weather_columns), time_col)


def candidate_pairs(
    positions: DataFrame, weather: DataFrame, time_col: str, degrees: float, hours: int, weather_columns: list[str]
) -> DataFrame:
    """Each position (``_pos``) with every forecast that is compared with it, or with none."""
    found = with_candidates(positions, forecast_grid(weather, degrees, hours, weather_columns), time_col)
    return found.select(F.struct(*positions.columns).alias("_pos"), "_level", F.explode_outer("_candidates").alias("_forecast"))


POSITION_COLUMNS = [
    "mmsi",
    "imo_number",
    "vessel_name",
    "ship_type_code",
    "latitude",
    "longitude",
    "speed_knots",
    "course",
    "heading",
    "destination",
    "navigation_status",
    "received_at",
]
VOYAGE_COLUMNS = [*POSITION_COLUMNS, "voyage_date", *WEATHER_COLUMNS]


def vessel_voyages(stg_positions: DataFrame, stg_weather: DataFrame) -> DataFrame:
    """Every staged position with its day and the nearest forecast's five measures.

    Columns that ``stg_positions`` was staged without are missing here, too.
    """
    enriched = nearest_forecast(stg_positions.drop("loaded_at"), stg_weather)
    dated = enriched.withColumn("voyage_date", truncate(F.col("received_at"), "day"))
    return dated.select(*[c for c in VOYAGE_COLUMNS if c in dated.columns])
