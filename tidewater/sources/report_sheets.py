"""Report workbooks, landed row by row, as typed report lines.

Workbooks differ: banner rows may stand above the header, columns come in any order and under
several names, and some are absent. The header is found for each workbook and turned into the
positions of the wanted columns; the rows below then read their cells by position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.text import lenient_number, lenient_year, strip_all

#: Column -> its headers in published workbooks.
HEADERS = {
    "imo_number": ["IMO Number"],
    "vessel_name": ["Name"],
    "ship_type": ["Ship type", "Ship Type"],
    "reporting_period": ["Reporting Period"],
    "total_fuel_consumption_mt": ["Total fuel consumption [m tonnes]", "A - Total fuel consumption [m tonnes]"],
    "total_co2_emissions_mt": ["Total CO₂ emissions [m tonnes]"],
    "distance_travelled_nm": ["Distance travelled [n miles]"],
    "time_at_sea_hours": ["Annual Time spent at sea [hours]", "Annual Total time spent at sea [hours]"],
    "average_speed_knots": ["Through water speed [knots]"],
    "deadweight_tonnes": ["Deadweight [tonnes]"],
    "technical_efficiency": ["Technical efficiency"],
    "port_of_registry": ["Port of Registry"],
    "verifier_name": ["Verifier Name"],
}
NUMBERS = {c for c in HEADERS if c.endswith(("_mt", "_nm", "_hours", "_knots", "_tonnes"))}
#: Rows above the header where the first row isn't one.
BANNER_ROWS = 2


def load_report_sheets(rows: DataFrame) -> DataFrame:
    """One typed row per workbook row below the header: row_id, source_file and the ``HEADERS``.

    The first row is the header if its first cell names the IMO number, else the third is. The
    leftmost of several fitting headers counts. Absent columns and empty cells are null, and a
    workbook without a header gives no rows.
    """
    headers = _headers(rows).select("source_file", F.col("at").alias("header_at"), *[_position(n).alias(f"_{c}") for c, n in HEADERS.items()])
    below = rows.join(headers, "source_file").where(F.struct("row_number", "row_id") > F.col("header_at"))
    return below.select("row_id", "source_file", *[_typed(c).alias(c) for c in HEADERS])


def _headers(rows: DataFrame) -> DataFrame:
    """Each workbook's header row: source_file, at (its place) and names.

    Only the first rows of a workbook are ranked; Spark drops the others before the exchange.
    """
    order = Window.partitionBy("source_file").orderBy("row_number", "row_id")
    row = F.struct(F.struct("row_number", "row_id").alias("at"), F.col("cells").alias("names"))
    first = rows.withColumn("place", F.row_number().over(order)).where(F.col("place") <= BANNER_ROWS + 1)
    pick = lambda place: F.max(F.when(F.col("place") == place, row))
    found = first.groupBy("source_file").agg(pick(1).alias("top"), pick(BANNER_ROWS + 1).alias("below"))
    is_header = F.coalesce(F.get(F.col("top.names"), F.lit(0)).contains("IMO"), F.lit(False))
    return found.select("source_file", F.when(is_header, F.col("top")).otherwise(F.col("below")).alias("header")).select("source_file", "header.*")


def _position(names: list[str]) -> Column:
    """Where the leftmost header with one of ``names`` stands, from 0, or null."""
    trimmed = F.transform("names", lambda h: F.coalesce(strip_all(h), F.lit("")))
    places = [F.nullif(F.array_position(trimmed, name), F.lit(0)) for name in names]
    return F.array_min(F.array(*places)) - 1


def _typed(column: str) -> Column:
    cell = F.nullif(F.get("cells", F.col(f"_{column}").cast("int")), F.lit(""))
    if column == "reporting_period":
        return lenient_year(cell)
    return lenient_number(cell) if column in NUMBERS else cell
