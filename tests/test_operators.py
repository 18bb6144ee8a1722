"""Operators on small hand-made rows, checked against worked answers or brute force."""

import datetime as dt
import itertools
import math

from pyspark.sql import functions as F
from tidewater.operators import efficiency
from tidewater.operators.identity import identity_components
from tidewater.operators.nearest_weather import nearest_forecast

T = dt.datetime


def test_nearest_forecast_edges(spark):
    # Made-up positions and forecasts for the test.
    positions = spark.createDataFrame(
        [
            ("a", T(2024, 5, 6, 10, 59), 60.0, 5.0),  # only the 05:00 forecast is within 6 hour boundaries
            ("b", T(2024, 5, 6, 12, 0), 62.0, 5.0),  # latitude gap of exactly 2 to the only forecast: no match
            ("c", T(2024, 5, 6, 12, 0), 58.0, 2.0),  # near point 5 h off beats a farther point in the same hour
        ],
        "mmsi string, received_at timestamp_ntz, latitude double, longitude double",
    )
    weather = spark.createDataFrame(
        [
            (60.0, 5.0, T(2024, 5, 6, 5, 0), 1.0),
            (60.0, 5.0, T(2024, 5, 6, 16, 0), 2.0),
            (64.0, 5.0, T(2024, 5, 6, 12, 0), 3.0),
            (58.1, 2.0, T(2024, 5, 6, 7, 0), 4.0),
            (59.0, 2.5, T(2024, 5, 6, 12, 0), 5.0),
        ],
        "latitude double, longitude double, forecast_time timestamp_ntz, wave_height_m double",
    )
    got = {
        r.mmsi: r.wave_height_m
        for r in nearest_forecast(positions, weather, weather_columns=["wave_height_m"]).collect()
    }
    assert got == {"a": 1.0, "b": None, "c": 4.0}


def test_efficiency_rank_nulls_last_and_tied(spark):
    rows = [("1", "T", 2023, 100.0, d) for d in (100.0, 50.0, None, 0.0)] + [("9", "U", 2023, 5.0, 1.0)]
    emissions = spark.createDataFrame(
        rows, "imo_number string, ship_type string, reporting_period int, total_co2_emissions_mt double, distance_travelled_nm double"
    )
    for c in ["vessel_name", "time_at_sea_hours", "average_speed_knots", "deadweight_tonnes", "gross_tonnage", "eeoi",
              "total_fuel_consumption_mt"]:
        emissions = emissions.withColumn(c, F.lit(None).cast("double" if c != "vessel_name" else "string"))
    registry = spark.createDataFrame([], "imo_number string, design_type string, hull_type string, has_x_bow boolean, ship_category string")
    out = efficiency.vessel_efficiency(emissions, registry)
    ranks = [(r.ship_type, r.distance_travelled_nm, r.efficiency_rank_pct) for r in out.collect()]
    assert [r[2] for r in ranks if r[0] == "U"] == [0.0]
    by_dist = {r[1]: r[2] for r in ranks if r[0] == "T"}
    assert by_dist[100.0] == 0.0 and math.isclose(by_dist[50.0], 1 / 3)
    assert math.isclose(by_dist[None], 2 / 3) and math.isclose(by_dist[0.0], 2 / 3)


def _track_rows():
    # Made-up tracks: two ships, crossing midnight, with stops, fast jumps and silences.
    rows = []
    start = T(2024, 5, 6, 22, 0)
    speeds = [0.0, 0.2, 0.1, 0.0, 5.0, 6.0, 12.0, 0.3, 0.2, 102.3, 8.0, 9.0, None, 0.0, 0.0]
    for i, s in enumerate(speeds):
        rows.append(("111", start + dt.timedelta(minutes=15 * i), 60.0 + 0.01 * i, 5.0 + 0.02 * i, s))
    rows.append(("111", start + dt.timedelta(hours=8), 61.5, 5.5, 0.0))
    rows.append(("222", start, 62.0, 6.0, 3.0))
    rows.append(("222", start + dt.timedelta(minutes=1), 62.5, 6.0, 3.0))
    rows.append(("222", start + dt.timedelta(hours=3), 62.5, 6.01, 0.1))
    return rows


def _tracks_df(spark):
    return spark.createDataFrame(
        _track_rows(), "mmsi string, received_at timestamp_ntz, latitude double, longitude double, speed_knots double"
    )


def _brute_runs(pred):
    out = []
    rows = sorted(_track_rows())
    for mmsi, grp in itertools.groupby(rows, key=lambda r: r[0]):
        grp = list(grp)
        run = []
        for r in grp + [None]:
            if r is not None and pred(r[4]):
                run.append(r)
            else:
                if run:
                    out.append((mmsi, run))
                run = []
    return out


def test_identity_components_match_union_find(spark):
    links = [("m1", "i1"), ("m2", "i1"), ("m2", "i2"), ("m3", "i2"), ("m4", "i3"), ("m5", "i4"), ("m5", "i5"), ("m6", "i5")]
    df = spark.createDataFrame(links, "mmsi string, imo_number string")
    got = {(r.kind, r.value): (r.component, r.nodes, r.mmsis) for r in identity_components(df).collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for m, i in links:
        parent[find(("mmsi", m))] = find(("imo", i))
    groups = {}
    for node in parent:
        groups.setdefault(find(node), []).append(node)
    for members in groups.values():
        label = min(v for k, v in members if k == "mmsi")
        for node in members:
            assert got[node] == (label, len(members), sum(1 for k, _ in members if k == "mmsi"))
    assert len(got) == len(parent)
