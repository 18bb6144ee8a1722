import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from tidewater.operators.identity import fill_missing_imo
from tidewater.operators.seakeeping import hull_speed_in_waves

SCHEMA = "mmsi string, received_at timestamp_ntz, latitude double, longitude double, imo_number string"


def test_missing_numbers_come_from_the_nearest_message(spark):
    rng, start = random.Random(4), datetime(2024, 5, 6, 22)
    heard = {}
    for _ in range(900):
        ship = rng.choice(["", "1", "1", "1", "2", "3", "4"])
        at = start + timedelta(minutes=rng.randrange(6000))
        imo = {"3": "", "4": rng.choice(["", "444"])}.get(ship, rng.choice(["", "0", "0", "", "111", "222"]))
        heard[ship, at] = (ship, at, 60.0, 5.0, imo)
    rows = [r for r in heard.values() if r[1].minute % 2 == 0]
    known = [r for r in heard.values() if r[4] not in ("", "0")]
    want = []
    for ship, at, lat, lon, imo in rows:
        near = min(((abs(k[1] - at), k[1], k[4]) for k in known if k[0] == ship != ""), default=None)
        if imo not in ("", "0"):
            want.append((ship, at, lat, lon, imo, False))
        else:
            want.append((ship, at, lat, lon, near[2] if near else "", near is not None))
    got = fill_missing_imo(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(list(heard.values()), SCHEMA))
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_each_ship_is_compared_with_itself_in_calm_water(spark):
    voyages = [
        ("a", 10.0, 1.0, "Slight"), ("a", 12.0, 1.2, "Slight"), ("a", 5.5, 3.0, "Rough"), ("a", 200.0, 3.0, "Rough"),
        ("b", 20.0, 0.5, "Smooth"), ("b", 10.0, 3.0, "Rough"), ("b", 12.0, 3.0, "Rough"), ("b", 0.5, 3.0, "Rough"),
        ("c", 9.0, 3.0, "Rough"), ("", 9.0, 0.1, "Smooth"), ("d", 8.0, None, None), ("e", 4.0, 1.0, "Slight"), ("e", 3.0, 3.0, "Rough"),
    ]
    links = [("a", "111", 5), ("a", "222", 5), ("b", "222", 9), ("b", "111", 10), ("e", "333", 1)]
    registry = [("111", "X-BOW"), ("111", "Conventional"), ("111", "X-BOW"), ("222", "Conventional"), (None, "X-BOW")]
    got = hull_speed_in_waves(
        spark.createDataFrame(voyages, "mmsi string, speed_knots double, wave_height_m double, sea_state string"),
        spark.createDataFrame(links, "mmsi string, imo_number string, positions long"),
        spark.createDataFrame(registry, "imo_number string, hull_type string"),
    )
    rows = defaultdict(tuple, {(r.hull_type, r.sea_state): (r.ships, r.positions, r.speed_ratio) for r in got.collect()})
    assert len(rows) == 5
    assert rows["X-BOW", "Rough"] == (2, 3, pytest.approx((0.5 + 0.55) / 2))
    assert rows["X-BOW", "Slight"] == (1, 2, pytest.approx(1.0)) and rows["X-BOW", "Smooth"] == (1, 1, pytest.approx(1.0))
    assert rows["Conventional", "Rough"] == (1, 1, pytest.approx(0.75)) and rows["Conventional", "Slight"][0] == 1


def test_no_search_looks_ahead_row_by_row(spark):
    # Spark goes through such a frame anew for every row, so a chatty ship's day would take its square.
    rows = spark.createDataFrame([("1", datetime(2024, 5, 6), 60.0, 5.0, "")], SCHEMA)
    plan = fill_missing_imo(rows, rows)._jdf.queryExecution().optimizedPlan().toString()
    assert "unboundedfollowing" not in plan
