"""The relations of the pipeline, built lazily from a folder of landed tables.

``root`` is a folder holding ``mrv_reports``, ``ship_registry``,
``ais_messages`` and ``forecast_docs`` as Parquet. Each function returns a lazy
DataFrame; Catalyst prunes columns and pushes filters down to the scans of
whatever a caller finally selects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators import efficiency, staging, weather
from tidewater.operators.nearest_weather import POSITION_COLUMNS
from tidewater.operators.nearest_weather import vessel_voyages as _voyages
from tidewater.session import prepare, read_table, spread
from tidewater.sources import ais, forecasts
from tidewater.sources.emission_reports import DEFAULT_PERIODS, ingest_emission_reports
from tidewater.sources.registry import load_registry


def raw_emissions(spark: SparkSession, root: str, periods=DEFAULT_PERIODS) -> DataFrame:
    prepare(spark)
    return ingest_emission_reports(read_table(spark, root, "mrv_reports"), periods)


def registry_lines(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return load_registry(read_table(spark, root, "ship_registry"))


def messages(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return spread(read_table(spark, root, "ais_messages"))


def forecast_docs(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return spread(read_table(spark, root, "forecast_docs"))


def raw_positions(spark: SparkSession, root: str, columns: list[str] = ais.RAW_POSITION_COLUMNS) -> DataFrame:
    """The raw positions table as position capture leaves it after the whole feed."""
    return ais.capture_rows(messages(spark, root), columns=columns)


def raw_weather(spark: SparkSession, root: str) -> DataFrame:
    return forecasts.ingest_forecasts(forecast_docs(spark, root))


def stg_emissions(spark: SparkSession, root: str) -> DataFrame:
    return staging.stage_emissions(raw_emissions(spark, root))


def stg_registry(spark: SparkSession, root: str) -> DataFrame:
    return staging.stage_registry(registry_lines(spark, root))


def stg_positions(spark: SparkSession, root: str, columns: list[str] = staging.STAGED_POSITION_COLUMNS) -> DataFrame:
    return staging.stage_positions(ais.arrivals(messages(spark, root)), columns)


def stg_weather(spark: SparkSession, root: str) -> DataFrame:
    return staging.stage_weather(raw_weather(spark, root))


def vessel_efficiency(spark: SparkSession, root: str) -> DataFrame:
    return efficiency.vessel_efficiency(stg_emissions(spark, root), stg_registry(spark, root))


def fleet_overview(spark: SparkSession, root: str) -> DataFrame:
    return efficiency.fleet_overview(vessel_efficiency(spark, root))


def vessel_voyages(spark: SparkSession, root: str, columns: list[str] = POSITION_COLUMNS) -> DataFrame:
    """Voyages with these columns of the position, besides its day and weather."""
    return _voyages(stg_positions(spark, root, columns), stg_weather(spark, root))


def weather_conditions(spark: SparkSession, root: str) -> DataFrame:
    return weather.weather_conditions(stg_weather(spark, root))
