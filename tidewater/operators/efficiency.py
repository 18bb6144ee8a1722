"""Per-ship efficiency (vessel_efficiency), fleet statistics and hull comparisons."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.measures import co2_per_dwt_nm, co2_per_nm, fuel_per_nm, raw_co2_per_nm

EFFICIENCY_COLUMNS = [
    "imo_number",
    "vessel_name",
    "ship_type",
    "reporting_period",
    "is_registry_design",
    "design_type",
    "hull_type",
    "has_x_bow",
    "ship_category",
    "total_co2_emissions_mt",
    "total_fuel_consumption_mt",
    "distance_travelled_nm",
    "time_at_sea_hours",
    "average_speed_knots",
    "deadweight_tonnes",
    "gross_tonnage",
    "eeoi",
    "co2_kg_per_nm",
    "co2_g_per_dwt_nm",
    "fuel_kg_per_nm",
    "efficiency_rank_pct",
]


def attach_registry(emissions: DataFrame, registry: DataFrame) -> DataFrame:
    """Left join staged emissions to the staged registry on IMO, with design defaults.

    A registry IMO listed twice yields two rows per emission row, as an
    equi-join does.
    """
    reg = registry.select(
        F.col("imo_number").alias("_r_imo"),
        F.lit(True).alias("_matched"),
        F.col("design_type").alias("_r_design_type"),
        F.col("hull_type").alias("_r_hull_type"),
        F.col("has_x_bow").alias("_r_has_x_bow"),
        F.col("ship_category").alias("_r_ship_category"),
    )
    joined = emissions.join(reg, emissions["imo_number"] == reg["_r_imo"], "left")
    return joined.select(
        *emissions.columns,
        F.coalesce(F.col("_matched"), F.lit(False)).alias("is_registry_design"),
        F.coalesce(F.col("_r_design_type"), F.lit("Unknown")).alias("design_type"),
        F.coalesce(F.col("_r_hull_type"), F.lit("Conventional")).alias("hull_type"),
        F.coalesce(F.col("_r_has_x_bow"), F.lit(False)).alias("has_x_bow"),
        F.col("_r_ship_category").alias("ship_category"),
    )


def vessel_efficiency(stg_emissions: DataFrame, stg_registry: DataFrame) -> DataFrame:
    """Per report row: design data, CO2 and fuel per mile and the efficiency percentile.

    The percentile ranks the unrounded CO2 per mile within ship type and year,
    NULL ratios last and tied; 0 is the most efficient.
    """
    c = F.col
    rows = attach_registry(stg_emissions, stg_registry).withColumn(
        "_ratio", raw_co2_per_nm(c("total_co2_emissions_mt"), c("distance_travelled_nm"))
    )
    w = Window.partitionBy("ship_type", "reporting_period").orderBy(c("_ratio").asc_nulls_last())
    return rows.select(
        "imo_number",
        "vessel_name",
        "ship_type",
        "reporting_period",
        "is_registry_design",
        "design_type",
        "hull_type",
        "has_x_bow",
        "ship_category",
        "total_co2_emissions_mt",
        "total_fuel_consumption_mt",
        "distance_travelled_nm",
        "time_at_sea_hours",
        "average_speed_knots",
        "deadweight_tonnes",
        "gross_tonnage",
        "eeoi",
        co2_per_nm(c("total_co2_emissions_mt"), c("distance_travelled_nm")).alias("co2_kg_per_nm"),
        co2_per_dwt_nm(c("total_co2_emissions_mt"), c("distance_travelled_nm"), c("deadweight_tonnes")).alias(
            "co2_g_per_dwt_nm"
        ),
        fuel_per_nm(c("total_fuel_consumption_mt"), c("distance_travelled_nm")).alias("fuel_kg_per_nm"),
        F.percent_rank().over(w).alias("efficiency_rank_pct"),
    )


def travelled(efficiency: DataFrame) -> DataFrame:
    """Ship-years with a positive distance, the input of every fleet statistic."""
    return efficiency.where(F.col("distance_travelled_nm") > 0)


def _distinct_imo_where(cond: Column) -> Column:
    return F.count_distinct(F.when(cond, F.col("imo_number")))


def fleet_overview(efficiency: DataFrame) -> DataFrame:
    """Fleet statistics per ship type, hull type and year over ship-years that travelled."""
    c = F.col
    return (
        travelled(efficiency)
        .groupBy("ship_type", "hull_type", "reporting_period")
        .agg(
            F.count_distinct("imo_number").alias("vessel_count"),
            _distinct_imo_where(c("is_registry_design")).alias("registry_vessel_count"),
            _distinct_imo_where(c("has_x_bow")).alias("x_bow_vessel_count"),
            F.round(F.sum("total_co2_emissions_mt"), 0).alias("total_co2_mt"),
            F.round(F.avg("total_co2_emissions_mt"), 1).alias("avg_co2_per_vessel_mt"),
            F.round(F.avg("co2_kg_per_nm"), 2).alias("avg_co2_kg_per_nm"),
            F.round(F.median("co2_kg_per_nm"), 2).alias("median_co2_kg_per_nm"),
            F.round(F.sum("total_fuel_consumption_mt"), 0).alias("total_fuel_mt"),
            F.round(F.avg("fuel_kg_per_nm"), 2).alias("avg_fuel_kg_per_nm"),
            F.round(F.sum("distance_travelled_nm"), 0).alias("total_distance_nm"),
            F.round(F.avg("average_speed_knots"), 1).alias("avg_speed_knots"),
            F.round(F.sum("time_at_sea_hours"), 0).alias("total_time_at_sea_hours"),
            F.round(F.avg("eeoi"), 6).alias("avg_eeoi"),
            F.round(F.avg("efficiency_rank_pct"), 3).alias("avg_efficiency_rank"),
        )
    )


def _no_filter(value) -> bool:
    return value is None or value == "" or value == 0


def hull_type_comparison(efficiency: DataFrame, reporting_period=None, ship_type=None) -> DataFrame:
    """Mean CO2 and fuel per mile and mean percentile per hull type.

    ``None``, '' or 0 for a filter means no filter. Sorted by mean CO2 per
    mile (NULL last), then hull type.
    """
    rows = travelled(efficiency)
    if not _no_filter(reporting_period):
        rows = rows.where(F.col("reporting_period") == int(reporting_period))
    if not _no_filter(ship_type):
        rows = rows.where(F.col("ship_type") == F.lit(ship_type))
    return (
        rows.groupBy("hull_type")
        .agg(
            F.count_distinct("imo_number").alias("vessel_count"),
            F.round(F.avg("co2_kg_per_nm"), 2).alias("avg_co2_kg_per_nm"),
            F.round(F.avg("fuel_kg_per_nm"), 2).alias("avg_fuel_kg_per_nm"),
            F.round(F.avg("efficiency_rank_pct"), 3).alias("avg_efficiency_rank"),
        )
        .orderBy(F.col("avg_co2_kg_per_nm").asc_nulls_last(), F.col("hull_type").asc_nulls_last())
    )


def latest_per_vessel(efficiency: DataFrame) -> DataFrame:
    """Each IMO's latest report row: NULL year counts as latest, then higher CO2,
    then the lowest design type (NULL last)."""
    rank_key = F.struct(
        F.col("reporting_period").isNull().alias("_null_year"),
        F.col("reporting_period").alias("_year"),
        F.col("total_co2_emissions_mt").alias("_co2"),
    )
    w = Window.partitionBy("imo_number").orderBy(
        rank_key.desc_nulls_last(), F.col("design_type").asc_nulls_last()
    )
    return efficiency.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def ship_years(efficiency: DataFrame, tie_col: str = "design_type") -> DataFrame:
    """One row per IMO and report year (both set): the highest CO2, then the lowest
    ``tie_col`` (NULL last)."""
    w = Window.partitionBy("imo_number", "reporting_period").orderBy(
        F.col("total_co2_emissions_mt").desc_nulls_last(), F.col(tie_col).asc_nulls_last()
    )
    return (
        efficiency.where(F.col("imo_number").isNotNull() & F.col("reporting_period").isNotNull())
        .withColumn("_rn", F.row_number().over(w))
        .where("_rn = 1")
        .drop("_rn")
    )
