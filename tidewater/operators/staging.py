"""Staging: typed, trimmed and filtered views over the raw tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.labels import sea_state
from tidewater.functions.measures import ms_to_knots
from tidewater.functions.text import bool_word, strip_all, whole_number
from tidewater.functions.timefn import truncate

STAGED_EMISSION_COLUMNS = [
    "imo_number",
    "vessel_name",
    "ship_type",
    "reporting_period",
    "technical_efficiency",
    "port_of_registry",
    "total_co2_emissions_mt",
    "co2_emissions_laden_mt",
    "co2_between_eu_ports_mt",
    "co2_at_berth_mt",
    "total_fuel_consumption_mt",
    "fuel_at_berth_mt",
    "distance_travelled_nm",
    "time_at_sea_hours",
    "average_speed_knots",
    "deadweight_tonnes",
    "gross_tonnage",
    "eeoi",
    "co2_per_nm_kg",
    "monitoring_method_a",
    "monitoring_method_b",
    "monitoring_method_c",
    "monitoring_method_d",
    "loaded_at",
]


def stage_emissions(raw: DataFrame) -> DataFrame:
    """Rows with an IMO and positive CO2; four names trimmed, seven columns renamed.

    The IMO is kept as loaded (not trimmed) and nothing is de-duplicated.
    """
    c = F.col
    return raw.where(c("imo_number").isNotNull() & (c("total_co2_emissions_mt") > 0)).select(
        c("imo_number"),
        F.trim(c("vessel_name")).alias("vessel_name"),
        F.trim(c("ship_type")).alias("ship_type"),
        c("reporting_period").cast("int").alias("reporting_period"),
        F.trim(c("technical_efficiency")).alias("technical_efficiency"),
        F.trim(c("port_of_registry")).alias("port_of_registry"),
        c("total_co2_emissions_mt"),
        c("co2_emissions_on_laden_voyages_mt").alias("co2_emissions_laden_mt"),
        c("co2_emissions_from_all_voyages_between_ports_under_ms_jurisdiction_mt").alias("co2_between_eu_ports_mt"),
        c("co2_emissions_within_ports_under_ms_jurisdiction_at_berth_mt").alias("co2_at_berth_mt"),
        c("a_total_fuel_consumption_mt").alias("total_fuel_consumption_mt"),
        c("fuel_consumption_within_ports_at_berth_mt").alias("fuel_at_berth_mt"),
        c("distance_travelled_nm"),
        c("time_at_sea_hours"),
        c("average_speed_knots"),
        c("deadweight_tonnes"),
        c("gross_tonnage"),
        c("annual_average_eeoi").alias("eeoi"),
        c("annual_average_co2_emissions_per_distance_kg_per_nm").alias("co2_per_nm_kg"),
        c("monitoring_method_a"),
        c("monitoring_method_b"),
        c("monitoring_method_c"),
        c("monitoring_method_d"),
        c("loaded_at").cast("timestamp_ntz").alias("loaded_at"),
    )


def stage_registry(registry: DataFrame) -> DataFrame:
    """One typed row per registry line: trimmed text, boolean bow flag, integer year."""
    c = F.col
    return registry.select(
        strip_all(c("imo_number")).alias("imo_number"),
        strip_all(c("vessel_name")).alias("vessel_name"),
        strip_all(c("design_type")).alias("design_type"),
        strip_all(c("hull_type")).alias("hull_type"),
        bool_word(c("has_x_bow")).alias("has_x_bow"),
        whole_number(c("build_year")).alias("build_year"),
        strip_all(c("owner")).alias("owner"),
        strip_all(c("ship_category")).alias("ship_category"),
    )


STAGED_POSITION_COLUMNS = [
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
    "loaded_at",
]


#: Tells the last of a ship's arrivals in one second, in feeds that still hold all of them.
ARRIVAL_COLUMNS = ["seq", "batch"]


def latest_per_minute(positions: DataFrame, keep: Column) -> DataFrame:
    """Per ship and calendar minute, the latest position of those where ``keep`` holds.

    Positions of one second are told apart by ``ARRIVAL_COLUMNS``, as far as there are any.
    ``max(struct(received_at, ...))`` per (mmsi, minute): a map-side combining
    aggregate, so a chatty ship is thinned before the shuffle. ``keep`` is no filter, as the
    optimizer would push it below the parse of messages, and so parse them again.
    """
    arrival = [c for c in ARRIVAL_COLUMNS if c in positions.columns]
    rest = [c for c in positions.columns if c not in ("mmsi", "received_at", *arrival)]
    best = F.max(F.when(keep, F.struct("received_at", *arrival, *rest))).alias("_b")
    return (
        positions.groupBy("mmsi", truncate(F.col("received_at"), "minute").alias("_minute"))
        .agg(best)
        .where(F.col("_b").isNotNull())
        .select(*[F.col("mmsi") if c == "mmsi" else F.col(f"_b.{c}").alias(c) for c in positions.columns if c not in arrival])
    )


def stage_positions(raw: DataFrame, columns: list[str] = STAGED_POSITION_COLUMNS) -> DataFrame:
    """Valid coordinates and an MMSI only, thinned to the latest position per minute.

    ``raw`` may hold one position per ship and second, or all that arrived: messages with a
    ``reason`` are left out then, and the last arrival of a second counts. So a feed is captured
    and thinned in one shuffle. Naming fewer ``columns`` keeps the others out of it.
    """
    c = F.col
    valid = c("latitude").between(-90, 90) & c("longitude").between(-180, 180) & c("mmsi").isNotNull()
    if "reason" in raw.columns:
        valid &= c("reason").isNull()
    arrival = [name for name in ARRIVAL_COLUMNS if name in raw.columns]
    named = [c("ship_type").alias(name) if name == "ship_type_code" else c(name) for name in columns]
    return latest_per_minute(raw.select(*named, *arrival, valid.alias("_valid")), c("_valid")).drop("_valid")


STAGED_WEATHER_COLUMNS = [
    "latitude",
    "longitude",
    "forecast_time",
    "forecast_date",
    "wave_height_m",
    "wave_direction_deg",
    "wave_period_s",
    "wind_speed_ms",
    "wind_speed_knots",
    "wind_direction_deg",
    "water_temperature_c",
    "current_speed_ms",
    "current_direction_deg",
    "sea_state",
    "loaded_at",
]


def stage_weather(raw: DataFrame) -> DataFrame:
    """Forecast rows with a time and a point, plus day, wind in knots and sea state."""
    c = F.col
    return raw.where(
        c("forecast_time").isNotNull() & c("latitude").isNotNull() & c("longitude").isNotNull()
    ).select(
        "latitude",
        "longitude",
        "forecast_time",
        truncate(c("forecast_time"), "day").alias("forecast_date"),
        "wave_height_m",
        "wave_direction_deg",
        "wave_period_s",
        "wind_speed_ms",
        ms_to_knots(c("wind_speed_ms")).alias("wind_speed_knots"),
        "wind_direction_deg",
        "water_temperature_c",
        "current_speed_ms",
        "current_direction_deg",
        sea_state(c("wave_height_m")).alias("sea_state"),
        "loaded_at",
    )
