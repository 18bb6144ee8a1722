"""Bring the marts up to date after new data has landed, rebuilding only what it touches.

Marts are kept in parts: ship efficiency and fleet statistics by report year, voyages and sea
conditions by day. New report lines touch their years, new messages their days, and new
forecasts their days and the positions that can be matched with them. Everything else is left
as it is, so a run costs as much as its new data and the parts around it.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import efficiency, staging
from tidewater.operators import weather as wx
from tidewater.operators.nearest_weather import HOURS, vessel_voyages
from tidewater.plans import catalog as C
from tidewater.plans.pipelines import load_forecasts, load_reports, raw_tables
from tidewater.session import materialize, prepare, prepare_steps, read_table, scratch_path
from tidewater.sources import ais
from tidewater.sources.tables import BatchLog, PartedTable, VersionedTable, among

PARTS = {
    "vessel_efficiency": "reporting_period",
    "fleet_overview": "reporting_period",
    "vessel_voyages": "voyage_date",
    "weather_conditions": "forecast_date",
}


def mart_table(spark: SparkSession, warehouse: str, mart: str) -> PartedTable:
    return PartedTable(spark, f"{warehouse.rstrip('/')}/parted_marts/{mart}")


def _values(df: DataFrame, *columns: Column) -> set[str | None]:
    """The distinct values of columns as text: years or days, so few."""
    return {r[0] for r in df.select(F.explode(F.array(*[c.cast("string") for c in columns]))).distinct().collect()}


def _day(column: str, hours: int = 0) -> Column:
    return F.to_date(F.col(column) + F.make_dt_interval(hours=F.lit(hours)))


def load_and_refresh(
    spark: SparkSession, warehouse: str, lines: DataFrame, messages: DataFrame, docs: DataFrame, registry: DataFrame
) -> DataFrame:
    """Load newly landed rows into ``warehouse`` and rebuild the parts of the marts they touch.

    Returns mart, part, row_count and refreshed. The marts equal a full build from all that was
    ever loaded, in whatever order it arrived; loading the same rows again changes nothing. The
    registry is given whole; if it changed, all years are rebuilt.
    """
    prepare_steps(spark)
    raw = f"{warehouse.rstrip('/')}/raw"
    reports = PartedTable(spark, f"{raw}/emissions").read()
    year = F.col("reporting_period")
    years: set[str | None] = set()
    if reports is not None:
        # A file that is loaded again may lack years that it had.
        files = _values(lines, F.col("source_file"))
        years |= _values(reports.where(among(F.col("source_file"), files)), year)
    years |= _values(load_reports(spark, lines, warehouse), year)
    if _replace_registry(VersionedTable(spark, f"{raw}/registry"), registry) and reports is not None:
        years |= _values(reports, year)

    captured, first = ais.capture_rows(messages, keep_seq=True), messages.agg(F.min("seq")).first()[0]
    if first is not None:
        log = BatchLog(spark, f"{raw}/positions")
        log.write_batch(captured, first)
        captured = log.read_all(captured.schema).where(F.col("batch") == first)
    forecast = load_forecasts(spark, docs, warehouse)
    forecast_days = _values(forecast, _day("forecast_time"))
    near = (_day("forecast_time", -HOURS), _day("forecast_time"), _day("forecast_time", HOURS))
    voyage_days = _values(captured, _day("received_at")) | _values(forecast, *near)

    rows = raw_tables(spark, warehouse)
    emissions = rows["emissions"].where(among(year.cast("string"), years))
    ships = materialize(
        efficiency.vessel_efficiency(staging.stage_emissions(emissions), staging.stage_registry(rows["registry"])), "efficiency"
    )
    positions = rows["positions"].where(among(_day("received_at").cast("string"), voyage_days))
    # Written first, so that the disk needn't hold the shuffles of thinning and of the search for forecasts at once.
    positions = materialize(staging.stage_positions(positions), "stg_positions")
    # Forecasts of the days around are candidates too; days are parts of the table, so others aren't read.
    around = {str(date.fromisoformat(d) + timedelta(days=n)) for d in voyage_days if d for n in (-1, 0, 1)}
    candidates = rows["weather"].where(among(F.col("part"), around)).drop("part", "doc_id")
    weather = rows["weather"].where(among(F.col("part"), forecast_days)).drop("part", "doc_id")
    rebuilt = {
        "vessel_efficiency": (ships, years),
        "fleet_overview": (efficiency.fleet_overview(ships), years),
        "vessel_voyages": (vessel_voyages(positions, staging.stage_weather(candidates)), voyage_days),
        "weather_conditions": (wx.weather_conditions(staging.stage_weather(weather)), forecast_days),
    }
    reports = []
    for mart, (built, touched) in rebuilt.items():
        table, part = mart_table(spark, warehouse, mart), F.col(PARTS[mart])
        part = part.cast("date") if mart in ("vessel_voyages", "weather_conditions") else part
        table.replace(built, part, touched)
        counts = table.read().groupBy("part").agg(F.count(F.lit(1)).alias("row_count"))
        reports.append(counts.select(F.lit(mart).alias("mart"), "part", "row_count", among(F.col("part"), touched).alias("refreshed")))
    return reports[0].union(reports[1]).union(reports[2]).union(reports[3])


def _replace_registry(table: VersionedTable, registry: DataFrame) -> bool:
    """Store the registry if it changed, and tell whether it did."""
    if table.exists():
        stored = table.read()
        if stored.exceptAll(registry).isEmpty() and registry.exceptAll(stored).isEmpty():
            return False
    table.replace(registry)
    return True


def incremental_refresh(spark: SparkSession, root: str, since: str = "2024-05-12 00:00:00") -> DataFrame:
    """Replay the landed data as two loads, the later one from ``since`` on, and report the update.

    The later load holds revised reports, documents fetched since then, and all messages that
    landed from the first one received since then.
    """
    prepare(spark)
    start = F.lit(since).cast("timestamp_ntz")
    lines, messages, docs = read_table(spark, root, "mrv_reports"), C.messages(spark, root), C.forecast_docs(spark, root)
    first = messages.where(F.col("received_at") >= start).agg(F.min("seq")).first()[0]
    late_message = F.col("seq") >= first if first is not None else F.lit(False)
    late = (F.lower("source_file").contains("revised"), late_message, F.col("fetched_at") >= start)
    registry, warehouse = C.registry_lines(spark, root), scratch_path(spark, "warehouse")
    load_and_refresh(spark, warehouse, *[df.where(~c) for df, c in zip((lines, messages, docs), late, strict=True)], registry)
    return load_and_refresh(spark, warehouse, *[df.where(c) for df, c in zip((lines, messages, docs), late, strict=True)], registry)
