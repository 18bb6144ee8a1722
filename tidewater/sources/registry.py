"""The ship design registry: a small dimension loaded as text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REGISTRY_COLUMNS = [
    "imo_number",
    "vessel_name",
    "design_type",
    "hull_type",
    "has_x_bow",
    "build_year",
    "owner",
    "ship_category",
]


def load_registry(lines: DataFrame) -> DataFrame:
    """The registry lines with lower-case column names and the text untouched."""
    by_lower = {c.lower(): c for c in lines.columns}
    return lines.select(
        *[
            (F.col(f"`{by_lower[c]}`") if c in by_lower else F.lit(None)).cast("string").alias(c)
            for c in REGISTRY_COLUMNS
        ]
    )
