"""Emission jobs: each takes ``(spark, root)`` plus optional parameters and
returns a lazy DataFrame over the landed tables in ``root``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators import efficiency as eff
from tidewater.operators import emission_analytics as ea
from tidewater.operators import models, peers, serving, traffic
from tidewater.operators.identity import identity_components
from tidewater.plans import catalog as C
from tidewater.session import scratch_path
from tidewater.sources import report_sheets


def stage_emissions(spark: SparkSession, root: str) -> DataFrame:
    return C.stg_emissions(spark, root)


def stage_registry(spark: SparkSession, root: str) -> DataFrame:
    return C.stg_registry(spark, root)


def load_registry(spark: SparkSession, root: str) -> DataFrame:
    return C.registry_lines(spark, root)


def load_report_sheets(spark: SparkSession, root: str) -> DataFrame:
    C.prepare(spark)
    return report_sheets.load_report_sheets(C.read_table(spark, root, "report_sheets"))


def vessel_efficiency(spark: SparkSession, root: str) -> DataFrame:
    return C.vessel_efficiency(spark, root)


def fleet_overview(spark: SparkSession, root: str) -> DataFrame:
    return C.fleet_overview(spark, root)


def hull_type_comparison(spark: SparkSession, root: str, reporting_period=None, ship_type=None) -> DataFrame:
    return eff.hull_type_comparison(C.vessel_efficiency(spark, root), reporting_period, ship_type)


def matched_hull_comparison(spark: SparkSession, root: str) -> DataFrame:
    return peers.matched_hull_comparison(C.vessel_efficiency(spark, root))


def list_vessels(spark: SparkSession, root: str, **params) -> DataFrame:
    return serving.list_vessels(C.vessel_efficiency(spark, root), **params)


def vessel_profile(spark: SparkSession, root: str, imo: str | None = None) -> DataFrame:
    return serving.vessel_profile(C.vessel_efficiency(spark, root), imo)


def vessel_emission_history(spark: SparkSession, root: str, imo=None, year_from=None, year_to=None) -> DataFrame:
    return serving.vessel_emission_history(C.vessel_efficiency(spark, root), imo, year_from, year_to)


def fleet_efficiency(spark: SparkSession, root: str, ship_type=None, reporting_period=None) -> DataFrame:
    return serving.fleet_efficiency(C.fleet_overview(spark, root), ship_type, reporting_period)


def emission_trend_per_vessel(spark: SparkSession, root: str) -> DataFrame:
    return ea.emission_trend_per_vessel(C.vessel_efficiency(spark, root))


def fleet_yoy_trend(spark: SparkSession, root: str) -> DataFrame:
    return ea.fleet_yoy_trend(C.fleet_overview(spark, root))


def hull_comparison_rollup(spark: SparkSession, root: str) -> DataFrame:
    return ea.hull_comparison_rollup(C.vessel_efficiency(spark, root))


def fleet_totals_cube(spark: SparkSession, root: str) -> DataFrame:
    return ea.fleet_totals_cube(C.vessel_efficiency(spark, root))


def top_emitters_per_year(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return ea.top_emitters_per_year(C.vessel_efficiency(spark, root), k)


def efficiency_deciles(spark: SparkSession, root: str) -> DataFrame:
    return ea.efficiency_deciles(C.vessel_efficiency(spark, root))


def reported_vs_computed_intensity(spark: SparkSession, root: str, tolerance: float = 0.02) -> DataFrame:
    return ea.reported_vs_computed_intensity(C.stg_emissions(spark, root), tolerance)


def emission_factor_outliers(spark: SparkSession, root: str, low: float = 2.7, high: float = 3.3) -> DataFrame:
    return ea.emission_factor_outliers(C.stg_emissions(spark, root), low, high)


def duplicate_report_audit(spark: SparkSession, root: str) -> DataFrame:
    return ea.duplicate_report_audit(C.stg_emissions(spark, root))


def vessels_missing_reports(spark: SparkSession, root: str) -> DataFrame:
    return ea.vessels_missing_reports(C.stg_emissions(spark, root))


def vessel_attribute_history(spark: SparkSession, root: str) -> DataFrame:
    return ea.vessel_attribute_history(C.stg_emissions(spark, root))


def registry_coverage(spark: SparkSession, root: str) -> DataFrame:
    links = traffic.vessel_identity_links(C.raw_positions(spark, root))
    return ea.registry_coverage(C.stg_registry(spark, root), C.stg_emissions(spark, root), links)


def emissions_by_registry_port(spark: SparkSession, root: str) -> DataFrame:
    return ea.emissions_by_registry_port(C.stg_emissions(spark, root))


def approx_fleet_median(spark: SparkSession, root: str) -> DataFrame:
    return ea.approx_fleet_median(C.vessel_efficiency(spark, root))


def observed_fleet_efficiency(spark: SparkSession, root: str) -> DataFrame:
    links = traffic.vessel_identity_links(C.raw_positions(spark, root))
    return ea.observed_fleet_efficiency(links, eff.latest_per_vessel(C.vessel_efficiency(spark, root)))


def co2_intensity_model(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    path = model_path or scratch_path(spark, "co2-intensity-model")
    return models.co2_intensity_model(C.vessel_efficiency(spark, root), path)


def efficiency_clusters(spark: SparkSession, root: str, k: int = 6) -> DataFrame:
    return models.efficiency_clusters(C.vessel_efficiency(spark, root), k)


def vessel_identity_components(spark: SparkSession, root: str) -> DataFrame:
    return identity_components(traffic.vessel_identity_links(C.raw_positions(spark, root)))


# DuckDB reference SQL over the landed tables (registered as views under their
# names). Tests run it next to the jobs above and compare the results.

_NUM = r"\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*"


def _num(col: str) -> str:
    return f"CASE WHEN regexp_full_match({col}, '{_NUM}') THEN TRY_CAST(trim({col}) AS DOUBLE) END"


def _flag(col: str) -> str:
    return f"coalesce(upper(trim({col})) IN ('YES', 'TRUE', '1', 'X'), false)"


STAGED_EMISSIONS_CTE = f"""
raw_emissions AS (
    SELECT r.*, {_num('r.reporting_period')} AS _year
    FROM mrv_reports r, unnest(range(2018, 2025)) AS p(y)
    WHERE contains(r.source_file, CAST(p.y AS VARCHAR))
),
stg_emissions AS (
    SELECT
        imo_number,
        trim(vessel_name) AS vessel_name,
        trim(ship_type) AS ship_type,
        CASE WHEN _year = floor(_year) THEN CAST(_year AS INTEGER) END AS reporting_period,
        trim(technical_efficiency) AS technical_efficiency,
        trim(port_of_registry) AS port_of_registry,
        {_num('total_co2_emissions_mt')} AS total_co2_emissions_mt,
        {_num('co2_emissions_on_laden_voyages_mt')} AS co2_emissions_laden_mt,
        {_num('co2_between_ms_ports_mt')} AS co2_between_eu_ports_mt,
        {_num('co2_at_berth_mt')} AS co2_at_berth_mt,
        {_num('total_fuel_consumption_mt')} AS total_fuel_consumption_mt,
        CAST(NULL AS DOUBLE) AS fuel_at_berth_mt,
        {_num('distance_travelled_nm')} AS distance_travelled_nm,
        {_num('time_at_sea_hours')} AS time_at_sea_hours,
        {_num('average_speed_knots')} AS average_speed_knots,
        {_num('deadweight_tonnes')} AS deadweight_tonnes,
        {_num('gross_tonnage')} AS gross_tonnage,
        {_num('annual_average_eeoi')} AS eeoi,
        {_num('co2_per_distance_kg_per_nm')} AS co2_per_nm_kg,
        {_flag('monitoring_method_a')} AS monitoring_method_a,
        {_flag('monitoring_method_b')} AS monitoring_method_b,
        {_flag('monitoring_method_c')} AS monitoring_method_c,
        {_flag('monitoring_method_d')} AS monitoring_method_d,
        CAST(NULL AS TIMESTAMP) AS loaded_at
    FROM raw_emissions
    WHERE imo_number IS NOT NULL AND {_num('total_co2_emissions_mt')} > 0
),
stg_registry AS (
    SELECT
        regexp_replace(imo_number, '^\\s+|\\s+$', '', 'g') AS imo_number,
        regexp_replace(vessel_name, '^\\s+|\\s+$', '', 'g') AS vessel_name,
        regexp_replace(design_type, '^\\s+|\\s+$', '', 'g') AS design_type,
        regexp_replace(hull_type, '^\\s+|\\s+$', '', 'g') AS hull_type,
        CASE lower(trim(has_x_bow)) WHEN 'true' THEN true WHEN 'false' THEN false END AS has_x_bow,
        CASE WHEN regexp_full_match(trim(build_year), '[+-]?[0-9]+') THEN TRY_CAST(trim(build_year) AS INTEGER) END AS build_year,
        regexp_replace(owner, '^\\s+|\\s+$', '', 'g') AS owner,
        regexp_replace(ship_category, '^\\s+|\\s+$', '', 'g') AS ship_category
    FROM ship_registry
),
vessel_efficiency AS (
    SELECT
        e.imo_number, e.vessel_name, e.ship_type, e.reporting_period,
        r.imo_number IS NOT NULL AS is_registry_design,
        coalesce(r.design_type, 'Unknown') AS design_type,
        coalesce(r.hull_type, 'Conventional') AS hull_type,
        coalesce(r.has_x_bow, false) AS has_x_bow,
        r.ship_category,
        e.total_co2_emissions_mt, e.total_fuel_consumption_mt, e.distance_travelled_nm,
        e.time_at_sea_hours, e.average_speed_knots, e.deadweight_tonnes, e.gross_tonnage, e.eeoi,
        CASE WHEN e.distance_travelled_nm > 0
             THEN round(e.total_co2_emissions_mt * 1000 / e.distance_travelled_nm, 2) END AS co2_kg_per_nm,
        CASE WHEN e.distance_travelled_nm > 0 AND e.deadweight_tonnes > 0
             THEN round(e.total_co2_emissions_mt * 1e6 / (e.distance_travelled_nm * e.deadweight_tonnes), 4) END
             AS co2_g_per_dwt_nm,
        CASE WHEN e.distance_travelled_nm > 0
             THEN round(e.total_fuel_consumption_mt * 1000 / e.distance_travelled_nm, 2) END AS fuel_kg_per_nm,
        percent_rank() OVER (
            PARTITION BY e.ship_type, e.reporting_period
            ORDER BY CASE WHEN e.distance_travelled_nm > 0
                          THEN e.total_co2_emissions_mt / e.distance_travelled_nm END ASC NULLS LAST
        ) AS efficiency_rank_pct
    FROM stg_emissions e LEFT JOIN stg_registry r ON e.imo_number = r.imo_number
)
"""

STAGE_EMISSIONS_SQL = f"WITH {STAGED_EMISSIONS_CTE} SELECT * FROM stg_emissions"

STAGE_REGISTRY_SQL = f"WITH {STAGED_EMISSIONS_CTE} SELECT * FROM stg_registry"

VESSEL_EFFICIENCY_SQL = f"WITH {STAGED_EMISSIONS_CTE} SELECT * FROM vessel_efficiency"

FLEET_OVERVIEW_SQL = f"""WITH {STAGED_EMISSIONS_CTE}
SELECT
    ship_type, hull_type, reporting_period,
    count(DISTINCT imo_number) AS vessel_count,
    count(DISTINCT CASE WHEN is_registry_design THEN imo_number END) AS registry_vessel_count,
    count(DISTINCT CASE WHEN has_x_bow THEN imo_number END) AS x_bow_vessel_count,
    round(sum(total_co2_emissions_mt), 0) AS total_co2_mt,
    round(avg(total_co2_emissions_mt), 1) AS avg_co2_per_vessel_mt,
    round(avg(co2_kg_per_nm), 2) AS avg_co2_kg_per_nm,
    round(median(co2_kg_per_nm), 2) AS median_co2_kg_per_nm,
    round(sum(total_fuel_consumption_mt), 0) AS total_fuel_mt,
    round(avg(fuel_kg_per_nm), 2) AS avg_fuel_kg_per_nm,
    round(sum(distance_travelled_nm), 0) AS total_distance_nm,
    round(avg(average_speed_knots), 1) AS avg_speed_knots,
    round(sum(time_at_sea_hours), 0) AS total_time_at_sea_hours,
    round(avg(eeoi), 6) AS avg_eeoi,
    round(avg(efficiency_rank_pct), 3) AS avg_efficiency_rank
FROM vessel_efficiency
WHERE distance_travelled_nm > 0
GROUP BY ship_type, hull_type, reporting_period
"""

HULL_TYPE_COMPARISON_SQL = f"""WITH {STAGED_EMISSIONS_CTE}
SELECT
    hull_type,
    count(DISTINCT imo_number) AS vessel_count,
    round(avg(co2_kg_per_nm), 2) AS avg_co2_kg_per_nm,
    round(avg(fuel_kg_per_nm), 2) AS avg_fuel_kg_per_nm,
    round(avg(efficiency_rank_pct), 3) AS avg_efficiency_rank
FROM vessel_efficiency
WHERE distance_travelled_nm > 0
GROUP BY hull_type
ORDER BY avg_co2_kg_per_nm ASC NULLS LAST, hull_type
"""

EMISSIONS_BY_REGISTRY_PORT_SQL = f"""WITH {STAGED_EMISSIONS_CTE}
SELECT port_of_registry, reporting_period,
       count(DISTINCT imo_number) AS ships, count(*) AS rows,
       sum(total_co2_emissions_mt) AS total_co2_mt, sum(distance_travelled_nm) AS total_distance_nm
FROM stg_emissions GROUP BY port_of_registry, reporting_period
"""

TOP_EMITTERS_PER_YEAR_SQL = f"""WITH {STAGED_EMISSIONS_CTE},
ship_years AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY imo_number, reporting_period
            ORDER BY total_co2_emissions_mt DESC NULLS LAST, design_type ASC NULLS LAST) AS _rn
        FROM vessel_efficiency
        WHERE imo_number IS NOT NULL AND reporting_period IS NOT NULL)
    WHERE _rn = 1
),
ranked AS (
    SELECT *, row_number() OVER (
            PARTITION BY reporting_period ORDER BY total_co2_emissions_mt DESC, imo_number) AS rank,
        sum(total_co2_emissions_mt) OVER (PARTITION BY reporting_period) AS _year_co2
    FROM ship_years
)
SELECT reporting_period, CAST(rank AS INTEGER) AS rank, imo_number, vessel_name, ship_type, hull_type,
       total_co2_emissions_mt, co2_kg_per_nm, total_co2_emissions_mt * 100 / _year_co2 AS share_pct
FROM ranked WHERE rank <= 10
"""

VESSELS_MISSING_REPORTS_SQL = f"""WITH {STAGED_EMISSIONS_CTE},
years AS (SELECT DISTINCT imo_number, reporting_period FROM stg_emissions WHERE reporting_period IS NOT NULL),
nexts AS (
    SELECT imo_number, reporting_period AS last_reported,
           lead(reporting_period) OVER (PARTITION BY imo_number ORDER BY reporting_period) AS next_report
    FROM years
)
SELECT * FROM nexts
WHERE last_reported < (SELECT max(reporting_period) FROM years)
  AND (next_report IS NULL OR next_report <> last_reported + 1)
"""

EMISSION_FACTOR_OUTLIERS_SQL = f"""WITH {STAGED_EMISSIONS_CTE}
SELECT imo_number, reporting_period, total_co2_emissions_mt, total_fuel_consumption_mt,
       total_co2_emissions_mt / total_fuel_consumption_mt AS factor
FROM stg_emissions
WHERE total_fuel_consumption_mt > 0
  AND (total_co2_emissions_mt / total_fuel_consumption_mt < 2.7 OR total_co2_emissions_mt / total_fuel_consumption_mt > 3.3)
"""

REPORTED_VS_COMPUTED_INTENSITY_SQL = f"""WITH {STAGED_EMISSIONS_CTE},
c AS (
    SELECT imo_number, reporting_period, co2_per_nm_kg,
           total_co2_emissions_mt * 1000 / distance_travelled_nm AS computed_kg_per_nm
    FROM stg_emissions WHERE distance_travelled_nm > 0 AND co2_per_nm_kg IS NOT NULL
)
SELECT *, (co2_per_nm_kg - computed_kg_per_nm) / computed_kg_per_nm AS rel_diff
FROM c WHERE abs((co2_per_nm_kg - computed_kg_per_nm) / computed_kg_per_nm) > 0.02
"""

FLEET_TOTALS_CUBE_SQL = f"""WITH {STAGED_EMISSIONS_CTE}
SELECT ship_type, hull_type, reporting_period,
       grouping(ship_type) = 0 AS by_ship_type, grouping(hull_type) = 0 AS by_hull_type,
       grouping(reporting_period) = 0 AS by_period,
       count(DISTINCT imo_number) AS ships, count(*) AS ship_years,
       sum(total_co2_emissions_mt) AS total_co2_mt, sum(total_fuel_consumption_mt) AS total_fuel_mt,
       sum(distance_travelled_nm) AS total_distance_nm,
       sum(CASE WHEN total_co2_emissions_mt IS NOT NULL AND distance_travelled_nm IS NOT NULL
                THEN total_co2_emissions_mt * 1000 END)
         / sum(CASE WHEN total_co2_emissions_mt IS NOT NULL AND distance_travelled_nm IS NOT NULL
                    THEN distance_travelled_nm END) AS co2_kg_per_nm_weighted
FROM vessel_efficiency WHERE distance_travelled_nm > 0
GROUP BY CUBE (ship_type, hull_type, reporting_period)
"""

ORACLE_SQL = {
    "emission_factor_outliers": EMISSION_FACTOR_OUTLIERS_SQL,
    "reported_vs_computed_intensity": REPORTED_VS_COMPUTED_INTENSITY_SQL,
    "fleet_totals_cube": FLEET_TOTALS_CUBE_SQL,
    "stage_emissions": STAGE_EMISSIONS_SQL,
    "stage_registry": STAGE_REGISTRY_SQL,
    "vessel_efficiency": VESSEL_EFFICIENCY_SQL,
    "fleet_overview": FLEET_OVERVIEW_SQL,
    "hull_type_comparison": HULL_TYPE_COMPARISON_SQL,
    "emissions_by_registry_port": EMISSIONS_BY_REGISTRY_PORT_SQL,
    "top_emitters_per_year": TOP_EMITTERS_PER_YEAR_SQL,
    "vessels_missing_reports": VESSELS_MISSING_REPORTS_SQL,
}
