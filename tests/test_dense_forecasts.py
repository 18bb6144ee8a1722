import datetime as dt
import random

from tidewater.operators.nearest_weather import WIDTHS, candidate_pairs, nearest_forecast

START = dt.datetime(2024, 5, 6)
SCHEMA = "latitude double, longitude double, forecast_time timestamp_ntz, wave_height_m double"


def plain(position, forecasts):
    """The wave height that the definition gives, by comparing all forecasts."""
    _, time, lat, lon = position
    best = None
    for wlat, wlon, at, height in forecasts:
        gap = abs((time.replace(minute=0) - at).total_seconds()) // 3600
        if abs(lat - wlat) < 2 and abs(lon - wlon) < 2 and gap < 6:
            key = (abs(lat - wlat) + abs(lon - wlon), gap, at, wlat, wlon, height)
            best = key if best is None else min(best, key)
    return best and best[-1]


def test_dense_sparse_and_empty_areas_equal_the_definition_with_few_candidates(spark):
    # Made-up forecasts: a lattice of 0.1 degrees, one of 0.4 degrees, and two points on their own.
    rng = random.Random(5)
    points = [(60 + i / 10, 4 + k / 10) for i in range(-20, 21) for k in range(-20, 21)]
    points += [(-20 + i * 0.4, -3 + k * 0.4) for i in range(10) for k in range(10)] + [(10.0, 10.0), (11.5, 10.0)]
    forecasts = [(a, b, START + dt.timedelta(hours=h), rng.random()) for a, b in points for h in (0, 3, 9)]
    box = lambda a, b, size: (a + rng.uniform(-size, size), b + rng.uniform(-size, size))
    places = [box(60, 4, 1.5) for _ in range(120)] + [box(60, 4, 4.5) for _ in range(40)]
    places += [box(-18, -1, 3.5) for _ in range(60)] + [box(10.5, 10, 3) for _ in range(30)] + [(60.05, 4.05), (60.0, 4.0)]
    rows = [(str(i), START + dt.timedelta(minutes=rng.randrange(1200)), *p) for i, p in enumerate(places)]
    positions = spark.createDataFrame(
        [*rows, ("none", START, None, 4.0)], "mmsi string, received_at timestamp_ntz, latitude double, longitude double"
    )
    weather = spark.createDataFrame(forecasts, SCHEMA)

    found = nearest_forecast(positions, weather, weather_columns=["wave_height_m"]).collect()
    assert {r.mmsi: r.wave_height_m for r in found} == {**{r[0]: plain(r, forecasts) for r in rows}, "none": None}

    pairs = candidate_pairs(positions, weather, "received_at", 2.0, 6, ["wave_height_m"])
    dense = pairs.where("_level = 0").groupBy("_pos").count().collect()
    # Three cells of a quarter degree hold 8 lattice points at most, each with up to three hours.
    assert len(dense) > 50 and max(r["count"] for r in dense) <= 8 * 8 * 3
    assert {r._level for r in pairs.select("_level").distinct().collect()} == set(range(len(WIDTHS)))


def test_positions_are_not_repeated_for_each_forecast_around_them(spark):
    positions = spark.createDataFrame([("a", START, 60.0, 4.0)] * 2, "mmsi string, received_at timestamp_ntz, latitude double, longitude double")
    weather = spark.createDataFrame([(60 + i / 9, 4.0, START + dt.timedelta(hours=h), float(i)) for i in range(9) for h in range(12)], SCHEMA)
    found = nearest_forecast(positions, weather, weather_columns=["wave_height_m"])
    # An aggregate above the join would sort every pair of a position and a forecast.
    assert "Aggregate" not in found._jdf.queryExecution().optimizedPlan().toString()
    assert [r.wave_height_m for r in found.collect()] == [0.0, 0.0]
