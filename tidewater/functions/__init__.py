"""Column -> Column helpers built from Spark's own expressions (no Python UDFs)."""
from tidewater.functions.labels import (
    COASTAL_BOXES,
    REGIONS,
    ROUGH_SEA_STATES,
    SEA_STATES,
    coastal_region,
    in_box,
    sea_state,
)
from tidewater.functions.measures import (
    co2_per_dwt_nm,
    co2_per_nm,
    fuel_per_nm,
    ms_to_knots,
    raw_co2_per_nm,
    safe_ratio_pct,
)
from tidewater.functions.text import (
    bool_word,
    collapse_spaces,
    lenient_number,
    lenient_year,
    strip_all,
    truthy_flag,
    whole_number,
)
from tidewater.functions.timefn import format_time, hour_diff, to_utc, truncate

__all__ = [
    "COASTAL_BOXES",
    "REGIONS",
    "ROUGH_SEA_STATES",
    "SEA_STATES",
    "bool_word",
    "co2_per_dwt_nm",
    "co2_per_nm",
    "coastal_region",
    "collapse_spaces",
    "format_time",
    "fuel_per_nm",
    "hour_diff",
    "in_box",
    "lenient_number",
    "lenient_year",
    "ms_to_knots",
    "raw_co2_per_nm",
    "safe_ratio_pct",
    "sea_state",
    "strip_all",
    "to_utc",
    "truncate",
    "truthy_flag",
    "whole_number",
]
