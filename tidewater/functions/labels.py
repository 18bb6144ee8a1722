"""Sea-state and coastal-region labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sea-state labels by wave height in metres: the first strict upper bound that
# holds wins; heights of 14 m and more are 'Very high'; a NULL height is 'Unknown'.
SEA_STATE_BOUNDS = [
    (0.1, "Calm (glassy)"),
    (0.5, "Calm (rippled)"),
    (1.25, "Smooth"),
    (2.5, "Slight"),
    (4.0, "Moderate"),
    (6.0, "Rough"),
    (9.0, "Very rough"),
    (14.0, "High"),
]
SEA_STATE_TOP = "Very high"
SEA_STATE_UNKNOWN = "Unknown"
SEA_STATES = [label for _, label in SEA_STATE_BOUNDS] + [SEA_STATE_TOP, SEA_STATE_UNKNOWN]

# The sea states counted as rough weather for exposure reports.
ROUGH_SEA_STATES = ["Rough", "Very rough", "High", "Very high"]

# Named coastal boxes: (label, latitude from, latitude to, longitude from,
# longitude to), bounds inclusive, checked in this order.
COASTAL_BOXES = [
    ("Sunnmore", 62.0, 63.0, 4.0, 6.0),
    ("Bergen / Hordaland", 60.0, 61.0, 4.5, 6.0),
    ("Trondheim / Trondelag", 63.0, 64.0, 9.5, 11.0),
    ("Stavanger / Rogaland", 58.5, 59.5, 5.0, 6.5),
]
# Outside the boxes: west of this longitude is open sea, east of it the coast.
OFFSHORE_WEST_OF = 5.0
OFFSHORE_REGION = "Offshore Norwegian Sea"
OTHER_REGION = "Other Norwegian Coast"
REGIONS = [b[0] for b in COASTAL_BOXES] + [OFFSHORE_REGION, OTHER_REGION]


def sea_state(wave_height_m: Column) -> Column:
    """Label a wave height; NULL gives 'Unknown'."""
    expr = F.when(wave_height_m.isNull(), F.lit(SEA_STATE_UNKNOWN))
    for bound, label in SEA_STATE_BOUNDS:
        expr = expr.when(wave_height_m < bound, F.lit(label))
    return expr.otherwise(F.lit(SEA_STATE_TOP))


def in_box(lat: Column, lon: Column, box) -> Column:
    """True when the point lies inside one coastal box, edges included."""
    _, lat_lo, lat_hi, lon_lo, lon_hi = box
    return lat.between(lat_lo, lat_hi) & lon.between(lon_lo, lon_hi)


def coastal_region(lat: Column, lon: Column) -> Column:
    """The first coastal box holding the point, else offshore or other coast."""
    expr = None
    for box in COASTAL_BOXES:
        cond = in_box(lat, lon, box)
        expr = F.when(cond, F.lit(box[0])) if expr is None else expr.when(cond, F.lit(box[0]))
    return expr.when(lon < OFFSHORE_WEST_OF, F.lit(OFFSHORE_REGION)).otherwise(F.lit(OTHER_REGION))


def state_column_name(label: str) -> str:
    """Column name for a sea-state label: 'Calm (glassy)' -> 'calm_glassy'."""
    cleaned = "".join(ch if ch.isalnum() else " " for ch in label.lower())
    return "_".join(cleaned.split())
