"""The analytical read queries served over the marts.

Each function is a lazy DataFrame over a mart, with optional filters ANDed.
For the text filters, ``None`` and '' mean no filter; for years, ``None`` and 0.
Filters are Column predicates (values are never pasted into SQL text).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.timefn import format_time
from tidewater.operators.efficiency import latest_per_vessel


def _check_range(name: str, value: int, low: int, high: int | None) -> None:
    if value is None or value < low or (high is not None and value > high):
        bound = f"{low} to {high}" if high is not None else f"at least {low}"
        raise ValueError(f"{name} must be {bound}, got {value!r}")


def _blank(value) -> bool:
    return value is None or value == ""


def list_vessels(
    efficiency: DataFrame,
    ship_type: str | None = None,
    has_x_bow: bool | None = None,
    registry_only: bool = False,
    limit: int = 50,
    offset: int = 0,
) -> DataFrame:
    """Ships by name, each with its latest *matching* report year (filters apply first)."""
    _check_range("limit", limit, 1, 500)
    _check_range("offset", offset, 0, None)
    rows = efficiency
    if not _blank(ship_type):
        rows = rows.where(F.col("ship_type") == F.lit(ship_type))
    if has_x_bow is not None:
        rows = rows.where(F.col("has_x_bow") == F.lit(bool(has_x_bow)))
    if registry_only:
        rows = rows.where(F.col("is_registry_design"))
    latest = latest_per_vessel(rows)
    ordered = latest.orderBy(F.col("vessel_name").asc_nulls_last(), F.col("imo_number").asc_nulls_last())
    if offset:
        ordered = ordered.offset(offset)
    return ordered.limit(limit).select(
        "imo_number",
        "vessel_name",
        "ship_type",
        "is_registry_design",
        "has_x_bow",
        "design_type",
        F.col("co2_kg_per_nm").alias("latest_co2_kg_per_nm"),
        "efficiency_rank_pct",
    )


PROFILE_COLUMNS = [
    "imo_number",
    "vessel_name",
    "ship_type",
    "is_registry_design",
    "has_x_bow",
    "design_type",
    "hull_type",
    "ship_category",
    "deadweight_tonnes",
    "gross_tonnage",
]


def vessel_profile(efficiency: DataFrame, imo: str | None = None) -> DataFrame:
    """Descriptive columns of a ship's latest report row; every ship when ``imo`` is None."""
    rows = efficiency if imo is None else efficiency.where(F.col("imo_number") == F.lit(imo))
    return latest_per_vessel(rows).select(*PROFILE_COLUMNS)


HISTORY_COLUMNS = [
    "imo_number",
    "reporting_period",
    "total_co2_emissions_mt",
    "total_fuel_consumption_mt",
    "distance_travelled_nm",
    "time_at_sea_hours",
    "average_speed_knots",
    "co2_kg_per_nm",
    "fuel_kg_per_nm",
    "eeoi",
    "efficiency_rank_pct",
]


def vessel_emission_history(
    efficiency: DataFrame, imo: str | None = None, year_from: int | None = None, year_to: int | None = None
) -> DataFrame:
    """A ship's yearly series within inclusive bounds, oldest first (NULL year last)."""
    rows = efficiency if imo is None else efficiency.where(F.col("imo_number") == F.lit(imo))
    if year_from:
        rows = rows.where(F.col("reporting_period") >= int(year_from))
    if year_to:
        rows = rows.where(F.col("reporting_period") <= int(year_to))
    return rows.select(*HISTORY_COLUMNS).orderBy(
        F.col("imo_number").asc_nulls_last(), F.col("reporting_period").asc_nulls_last()
    )


RECENT_POSITION_COLUMNS = [
    "mmsi",
    "imo_number",
    "vessel_name",
    "latitude",
    "longitude",
    "speed_knots",
    "course",
    "heading",
    "destination",
]


def vessel_recent_positions(voyages: DataFrame, imo: str | None = None, limit: int = 100) -> DataFrame:
    """A ship's newest positions with the receive time as text.

    With ``imo`` None, the newest ``limit`` positions of every IMO (a per-group
    top-k, limited per partition before the shuffle).
    """
    _check_range("limit", limit, 1, 1000)
    cols = [*RECENT_POSITION_COLUMNS, format_time(F.col("received_at")).alias("received_at")]
    if imo is not None:
        rows = voyages.where(F.col("imo_number") == F.lit(imo))
        return rows.orderBy(F.col("received_at").desc(), F.col("mmsi").asc()).limit(limit).select(*cols)
    # Positions whose messages lacked the IMO carry '' and cannot be looked up.
    w = Window.partitionBy("imo_number").orderBy(F.col("received_at").desc(), F.col("mmsi").asc())
    found = voyages.where(F.col("imo_number") != "")
    return found.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= limit).select(*cols)


FLEET_COLUMNS = [
    "ship_type",
    "hull_type",
    "reporting_period",
    "vessel_count",
    "avg_co2_kg_per_nm",
    "median_co2_kg_per_nm",
    "total_co2_mt",
    "avg_speed_knots",
    "avg_eeoi",
]


def fleet_efficiency(overview: DataFrame, ship_type: str | None = None, reporting_period: int | None = None) -> DataFrame:
    """Fleet rows, newest year first (NULL first), then ship type (NULL last), then hull."""
    rows = overview
    if not _blank(ship_type):
        rows = rows.where(F.col("ship_type") == F.lit(ship_type))
    if reporting_period:
        rows = rows.where(F.col("reporting_period") == int(reporting_period))
    return rows.select(*FLEET_COLUMNS).orderBy(
        F.col("reporting_period").desc_nulls_first(),
        F.col("ship_type").asc_nulls_last(),
        F.col("hull_type").asc_nulls_last(),
    )


def regional_weather_forecast(conditions: DataFrame, region: str | None = None, limit: int = 50) -> DataFrame:
    """Daily regional conditions whose region contains ``region`` (case-insensitive;
    '%' and '_' stay wildcards), newest day first."""
    _check_range("limit", limit, 1, 500)
    rows = conditions
    if not _blank(region):
        rows = rows.where(F.col("region").ilike(f"%{region}%"))
    return (
        rows.orderBy(F.col("forecast_date").desc(), F.col("region").asc())
        .limit(limit)
        .select(
            "region",
            format_time(F.col("forecast_date"), "day").alias("forecast_date"),
            "avg_wave_height_m",
            "max_wave_height_m",
            "avg_wind_speed_knots",
            "avg_water_temp_c",
            "dominant_sea_state",
        )
    )
