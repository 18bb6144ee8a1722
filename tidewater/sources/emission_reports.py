"""Yearly emission report lines -> the raw emissions table.

The landed reports arrive as one row per report line with every value as the
file's text and the file's name in ``source_file``. A report year is loaded from
every file whose name contains that year (``eu_mrv_2023.csv``,
``mrv_export_2022.csv`` and a second part of a year alike). Each value is then
normalised: numbers parse leniently (junk becomes NULL), flags read as booleans,
the year parses through a double, and a load time is stamped.

This is one pass over the lines: the year a line belongs to is found with an
array filter and ``explode``, so no per-year loop or driver round trip is needed.
"""

from __future__ import annotations

import logging
import posixpath
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.text import lenient_number, lenient_year, truthy_flag

log = logging.getLogger(__name__)

DEFAULT_PERIODS = tuple(range(2018, 2025))

# Report column -> raw table column, for the text columns kept as they are.
TEXT_COLUMNS = [
    ("imo_number", "imo_number"),
    ("vessel_name", "vessel_name"),
    ("ship_type", "ship_type"),
    ("technical_efficiency", "technical_efficiency"),
    ("port_of_registry", "port_of_registry"),
    ("home_port", "home_port"),
    ("ice_class", "ice_class"),
    ("doc_issue_date", "doc_issue_date"),
    ("doc_expiry_date", "doc_expiry_date"),
    ("verifier_name", "verifier_name"),
    ("verifier_country", "verifier_country"),
    ("verifier_nab", "verifier_nab"),
    ("verifier_address", "verifier_address"),
    ("verifier_city", "verifier_city"),
    ("verifier_accreditation_number", "verifier_accreditation_number"),
]

# Report column -> raw table column, for the measures parsed as numbers.
NUMBER_COLUMNS = [
    ("total_fuel_consumption_mt", "a_total_fuel_consumption_mt"),
    ("fuel_on_laden_voyages_mt", "a_on_laden_voyages_mt"),
    ("total_co2_emissions_mt", "total_co2_emissions_mt"),
    ("co2_emissions_on_laden_voyages_mt", "co2_emissions_on_laden_voyages_mt"),
    ("co2_between_ms_ports_mt", "co2_emissions_from_all_voyages_between_ports_under_ms_jurisdiction_mt"),
    ("co2_at_berth_mt", "co2_emissions_within_ports_under_ms_jurisdiction_at_berth_mt"),
    ("distance_travelled_nm", "distance_travelled_nm"),
    ("time_at_sea_hours", "time_at_sea_hours"),
    ("average_speed_knots", "average_speed_knots"),
    ("deadweight_tonnes", "deadweight_tonnes"),
    ("gross_tonnage", "gross_tonnage"),
    ("annual_average_eeoi", "annual_average_eeoi"),
    ("co2_per_distance_kg_per_nm", "annual_average_co2_emissions_per_distance_kg_per_nm"),
    ("co2_from_ms_ports_mt", "co2_emissions_from_all_voyages_departed_from_ports_under_ms_jurisdiction_mt"),
    ("co2_to_ms_ports_mt", "co2_emissions_from_all_voyages_to_ports_under_ms_jurisdiction_mt"),
    ("co2_passenger_transport_mt", "co2_emissions_passenger_transport_mt"),
    ("co2_freight_transport_mt", "co2_emissions_freight_transport_mt"),
]

FLAG_COLUMNS = ["monitoring_method_a", "monitoring_method_b", "monitoring_method_c", "monitoring_method_d"]

# Raw measures that no report layout fills; kept as typed, nullable columns.
UNFILLED_NUMBER_COLUMNS = [
    "fuel_consumptions_assigned_to_on_laden_voyages_mt",
    "total_fuel_consumption_on_voyages_between_ports_mt",
    "fuel_consumption_departed_from_ports_mt",
    "fuel_consumption_to_ports_mt",
    "fuel_consumption_within_ports_at_berth_mt",
    "fuel_consumption_passenger_transport_mt",
    "fuel_consumption_freight_transport_mt",
]

# Headers of the published report files -> report column, where the lower snake-case
# form of the header isn't already the column's name.
PUBLISHED_HEADERS = {
    "Name": "vessel_name",
    "Total fuel consumption [m tonnes]": "total_fuel_consumption_mt",
    "A - Total fuel consumption [m tonnes]": "total_fuel_consumption_mt",
    "Fuel consumptions assigned to On laden [m tonnes]": "fuel_on_laden_voyages_mt",
    "A - Fuel consumptions assigned to On laden voyages [m tonnes]": "fuel_on_laden_voyages_mt",
    "Total CO₂ emissions [m tonnes]": "total_co2_emissions_mt",
    "CO₂ emissions from all voyages between ports under a MS jurisdiction [m tonnes]": "co2_between_ms_ports_mt",
    "CO₂ emissions from all voyages which departed from ports under a MS jurisdiction [m tonnes]": "co2_from_ms_ports_mt",
    "CO₂ emissions from all voyages to ports under a MS jurisdiction [m tonnes]": "co2_to_ms_ports_mt",
    "CO₂ emissions which occurred within ports under a MS jurisdiction at berth [m tonnes]": "co2_at_berth_mt",
    "CO₂ emissions assigned to Passenger transport [m tonnes]": "co2_passenger_transport_mt",
    "CO₂ emissions assigned to Freight transport [m tonnes]": "co2_freight_transport_mt",
    "CO₂ emissions assigned to On laden [m tonnes]": "co2_emissions_on_laden_voyages_mt",
    "CO₂ emissions on laden voyages [m tonnes]": "co2_emissions_on_laden_voyages_mt",
    "Annual Time spent at sea [hours]": "time_at_sea_hours",
    "Annual Total time spent at sea [hours]": "time_at_sea_hours",
    "Annual average CO₂ emissions per distance [kg CO₂ / n mile]": "co2_per_distance_kg_per_nm",
    "Through water speed [knots]": "average_speed_knots",
    "Deadweight [tonnes]": "deadweight_tonnes",
    "EEOI (Annual average)": "annual_average_eeoi",
    "Distance travelled [n miles]": "distance_travelled_nm",
    "A": "monitoring_method_a",
    "B": "monitoring_method_b",
    "C": "monitoring_method_c",
    "D": "monitoring_method_d",
    "Monitoring Method(s) - A": "monitoring_method_a",
    "Monitoring Method(s) - B": "monitoring_method_b",
    "Monitoring Method(s) - C": "monitoring_method_c",
    "Monitoring Method(s) - D": "monitoring_method_d",
}


def _text_or_null(df: DataFrame, name: str) -> Column:
    return F.col(name) if name in df.columns else F.lit(None).cast("string")


def period_of_file(source_file: Column, periods: Iterable[int]) -> Column:
    """Array of the requested report years whose number appears in the file name."""
    years = F.array(*[F.lit(str(p)) for p in periods])
    return F.filter(years, lambda y: F.instr(source_file, y) > 0)


def normalize_reports(lines: DataFrame, periods: Iterable[int] = DEFAULT_PERIODS) -> DataFrame:
    """Select the requested years' report lines and type them as raw emissions."""
    periods = list(periods)
    picked = lines.withColumn("_period", F.explode(period_of_file(F.col("source_file"), periods)))
    cols = [_text_or_null(picked, src).alias(dst) for src, dst in TEXT_COLUMNS]
    cols.append(lenient_year(_text_or_null(picked, "reporting_period")).alias("reporting_period"))
    cols += [lenient_number(_text_or_null(picked, src)).alias(dst) for src, dst in NUMBER_COLUMNS]
    cols += [F.lit(None).cast("double").alias(c) for c in UNFILLED_NUMBER_COLUMNS]
    cols += [truthy_flag(_text_or_null(picked, c)).alias(c) for c in FLAG_COLUMNS]
    cols.append(F.col("source_file"))
    cols.append(F.localtimestamp().alias("loaded_at"))
    return picked.select(*cols)


def ingest_emission_reports(lines: DataFrame, periods: Iterable[int] = DEFAULT_PERIODS) -> DataFrame:
    """The raw emissions rows for the given report years (lines are kept, repeats too)."""
    return normalize_reports(lines, periods)


def read_report_file(spark: SparkSession, path: str, headers: dict[str, str]) -> DataFrame:
    """One report CSV file as report lines, all values as text."""
    raw = spark.read.options(header="true", multiLine="true", escape='"').csv(path)
    header = spark.read.option("header", "false").csv(path).first()
    seen, cols = set(), []
    for position, name in enumerate(header or []):
        key = (name or "").strip()
        target = headers.get(key) or "_".join(key.lower().replace("-", " ").split())
        if not target or target in seen:
            continue
        seen.add(target)
        cols.append(F.col(f"`{raw.columns[position]}`").cast("string").alias(target))
    if "imo_number" not in seen:
        raise ValueError(f"no IMO number among the headers of {path}")
    return raw.select(*cols, F.lit(posixpath.basename(path)).alias("source_file"))


def read_report_files(spark: SparkSession, folder: str, header_aliases: dict[str, str] | None = None) -> DataFrame:
    """Report CSV files of a folder as report lines, one row per data line.

    Every file is read with its own header (layouts differ between years, and
    one read over mixed layouts would mix columns up); headers are matched to
    report columns after trimming, by ``header_aliases``, the published names or else
    their lower snake-case form, and the first of repeated headers wins. The lines of all
    files are then combined by name, with ``source_file`` naming each line's
    file, ready for :func:`ingest_emission_reports`. A file that isn't a report is logged
    and left out; if no file is left, that is an error.
    """
    headers = PUBLISHED_HEADERS | (header_aliases or {})
    out = None
    for path in sorted(set(spark.read.option("pathGlobFilter", "*.csv").text(folder).inputFiles())):
        try:
            lines = read_report_file(spark, path, headers)
        except (AnalysisException, ValueError):
            log.exception("report file %s was not loaded", path)
            continue
        out = lines if out is None else out.unionByName(lines, allowMissingColumns=True)
    if out is None:
        raise FileNotFoundError(f"no report files under {folder}")
    return out
