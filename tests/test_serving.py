"""Served queries on a handful of made-up ships."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tidewater.operators import serving

FIELDS = (
    "imo_number string, vessel_name string, ship_type string, reporting_period int, has_x_bow boolean, "
    "is_registry_design boolean, co2_kg_per_nm double, total_co2_emissions_mt double"
)
SHIPS = [
    ("1", "Tern", "Ferry", 2021, True, True, 50.0, 9.0),
    ("1", "Tern", "Ferry", 2023, True, True, 40.0, 8.0),
    ("2", "Auk", "Ferry", 2022, False, False, 60.0, 7.0),
    ("2", "Auk", "Tanker", 2023, False, True, 70.0, 6.0),
    ("3", None, "Tanker", 2023, None, False, None, 5.0),
]


@pytest.fixture(scope="module")
def efficiency(spark):
    rest = {c: "double" for c in serving.HISTORY_COLUMNS} | {c: "string" for c in ("design_type", "hull_type", "ship_category")}
    rest |= {c: "double" for c in ("deadweight_tonnes", "gross_tonnage")}
    table = spark.createDataFrame(SHIPS, FIELDS)
    return table.withColumns({c: F.lit(None).cast(t) for c, t in rest.items() if c not in table.columns})


def test_vessels_are_listed_by_name_with_their_latest_matching_year(efficiency):
    def listed(**filters):
        return [(r.imo_number, r.latest_co2_kg_per_nm) for r in serving.list_vessels(efficiency, **filters).collect()]

    assert listed() == [("2", 70.0), ("1", 40.0), ("3", None)]
    assert listed(ship_type="Ferry") == [("2", 60.0), ("1", 40.0)]
    assert listed(has_x_bow=False) == [("2", 70.0)]
    assert listed(registry_only=True, offset=1) == [("1", 40.0)]
    assert listed(limit=1, ship_type="") == [("2", 70.0)]
    with pytest.raises(ValueError):
        serving.list_vessels(efficiency, limit=501)


def test_profile_and_history_of_one_ship(efficiency):
    assert [(r.imo_number, r.ship_type) for r in serving.vessel_profile(efficiency, "2").collect()] == [("2", "Tanker")]
    assert serving.vessel_profile(efficiency, "9").count() == 0
    years = lambda *bounds: [r.reporting_period for r in serving.vessel_emission_history(efficiency, "1", *bounds).collect()]
    assert years() == [2021, 2023] and years(2022) == [2023] and years(2021, 2022) == [2021] and years(0, 0) == [2021, 2023]


def test_recent_positions_come_newest_first(spark):
    rows = [(str(m), "7", datetime(2024, 5, 6, h)) for m, h in ((2, 1), (1, 3), (2, 3))] + [("5", "", datetime(2024, 5, 7))]
    voyages = spark.createDataFrame(rows, "mmsi string, imo_number string, received_at timestamp_ntz")
    voyages = voyages.withColumns({c: F.lit(None) for c in serving.RECENT_POSITION_COLUMNS if c not in voyages.columns})
    got = serving.vessel_recent_positions(voyages, "7", limit=2).collect()
    assert [(r.mmsi, r.received_at[:13].replace("T", " ")) for r in got] == [("1", "2024-05-06 03"), ("2", "2024-05-06 03")]
    assert serving.vessel_recent_positions(voyages, limit=2).count() == 2


def test_fleet_rows_are_ordered_and_filtered(spark):
    rows = [("Ferry", "X-BOW", 2022), ("Ferry", "Conventional", 2023), (None, "X-BOW", 2023), ("Tanker", "X-BOW", None)]
    overview = spark.createDataFrame(rows, "ship_type string, hull_type string, reporting_period int")
    overview = overview.withColumns({c: F.lit(0.0) for c in serving.FLEET_COLUMNS if c not in overview.columns})
    keys = lambda *filters: [tuple(r[:3]) for r in serving.fleet_efficiency(overview, *filters).collect()]
    assert keys() == [rows[3], rows[1], rows[2], rows[0]]
    assert keys("Ferry") == [rows[1], rows[0]] and keys(None, 2023) == [rows[1], rows[2]]


def test_regional_forecast_searches_names_and_starts_with_the_newest_day(spark):
    rows = [("Bergen / Hordaland", datetime(2024, 5, 6), 1.0), ("Bergen / Hordaland", datetime(2024, 5, 7), 2.0), ("Sunnmore", datetime(2024, 5, 7), 3.0)]
    table = spark.createDataFrame(rows, "region string, forecast_date timestamp_ntz, avg_wave_height_m double")
    names = ("max_wave_height_m", "avg_wind_speed_knots", "avg_water_temp_c", "dominant_sea_state")
    table = table.withColumns({c: F.lit(None) for c in names})
    waves = lambda *args: [r.avg_wave_height_m for r in serving.regional_weather_forecast(table, *args).collect()]
    assert waves() == [2.0, 3.0, 1.0] and waves("BERGEN") == [2.0, 1.0] and waves("", 1) == [2.0]
