"""Berth areas, voyages, the emission inventory and hull peers against plain Python on made-up rows."""

import math
import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from tidewater.operators import inventory, peers

DAY = datetime(2024, 5, 6)
STAY = "mmsi string, start_at timestamp_ntz, end_at timestamp_ntz, mean_latitude double, mean_longitude double"
TRACK = "mmsi string, received_at timestamp_ntz, latitude double, longitude double, speed_knots double"


def test_peers_are_nearest_in_size(spark):
    rng = random.Random(4)
    rows = [(f"{i:03d}", "Ferry" if i % 3 else "Tanker", 2022 + i % 2, "X-BOW" if i % 5 == 0 else "Conventional",
             float(rng.choice([rng.randrange(1, 3000), 50 * rng.randrange(1, 60)])), rng.random() + 1, 1.0, None) for i in range(300)]
    rows += [("900", "Tug", 2022, "X-BOW", 5.0, 1.0, 1.0, None), ("901", None, 2022, "X-BOW", 5.0, 1.0, 1.0, None)]
    table = spark.createDataFrame(rows, "imo_number string, ship_type string, reporting_period int, hull_type string, "
                                  "deadweight_tonnes double, co2_kg_per_nm double, total_co2_emissions_mt double, design_type string")
    want = {}
    for r in rows[:-1]:
        if r[3] == "X-BOW":
            near = min(((abs(p[4] - r[4]), p[0], p[5]) for p in rows if p[3] == "Conventional" and p[1:3] == r[1:3]), default=None)
            want[r[0]] = near and (near[1], pytest.approx((near[2] - r[5]) * 100 / near[2])) or (None, None)
    got = peers.matched_hull_comparison(table.withColumn("range", F.lit("own column"))).collect()
    assert {r.imo_number: (r.peer_imo_number, r.saving_pct) for r in got} == want and len(got) == len(want)
