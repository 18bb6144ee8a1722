"""Efficiency ratios and unit conversions as Column expressions.

Divisions sit inside their ``when`` guards so that ANSI mode never sees a zero
divisor, and every rounding is Spark's ``round`` (half away from zero).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Metres per second to knots.
KNOTS_PER_MS = 1.94384


def per_nm(mass_mt: Column, distance_nm: Column, decimals: int = 2) -> Column:
    """Kilograms per nautical mile from tonnes and miles; NULL unless distance > 0."""
    return F.when(distance_nm > 0, F.round(mass_mt * 1000 / distance_nm, decimals))


def co2_per_nm(co2_mt: Column, distance_nm: Column) -> Column:
    """CO2 kilograms per nautical mile, 2 decimals."""
    return per_nm(co2_mt, distance_nm, 2)


def fuel_per_nm(fuel_mt: Column, distance_nm: Column) -> Column:
    """Fuel kilograms per nautical mile, 2 decimals."""
    return per_nm(fuel_mt, distance_nm, 2)


def co2_per_dwt_nm(co2_mt: Column, distance_nm: Column, dwt: Column) -> Column:
    """CO2 grams per deadweight tonne and mile, 4 decimals; needs distance and DWT > 0."""
    return F.when(
        (distance_nm > 0) & (dwt > 0),
        F.round(co2_mt * 1e6 / (distance_nm * dwt), 4),
    )


def raw_co2_per_nm(co2_mt: Column, distance_nm: Column) -> Column:
    """Unrounded CO2 per mile, the ranking key of the efficiency percentile."""
    return F.when(distance_nm > 0, co2_mt / distance_nm)


def ms_to_knots(speed_ms: Column) -> Column:
    """Metres per second to knots, 1 decimal."""
    return F.round(speed_ms * KNOTS_PER_MS, 1)


def safe_ratio_pct(new: Column, old: Column) -> Column:
    """Percentage change from ``old`` to ``new``; NULL unless both are set and old > 0."""
    return F.when(new.isNotNull() & (old > 0), (new - old) / old * 100)
