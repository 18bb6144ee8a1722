import json
from datetime import datetime, timedelta

import pandas as pd

from tidewater.functions.labels import COASTAL_BOXES
from tidewater.streaming import jobs

START = datetime(2024, 5, 6, 12)


def land(spark, folder, number, positions):
    """Write one file of made-up messages: (seq, mmsi, minutes after START, latitude, longitude)."""
    rows = [
        (seq, START + timedelta(minutes=minutes), json.dumps({
            "MessageType": "PositionReport", "MetaData": {"MMSI": mmsi},
            "Message": {"PositionReport": {"Latitude": lat, "Longitude": lon}},
        }))
        for seq, mmsi, minutes, lat, lon in positions
    ]
    table = spark.createDataFrame(rows, "seq long, received_at timestamp, payload string")
    table.coalesce(1).write.mode("append").parquet(f"{folder}/{number}")


def test_late_rows_and_silent_ships_over_several_batches(spark, tmp_path):
    box = next(b for b in COASTAL_BOXES if b[0].startswith("Bergen"))
    inside, outside = (60.5, 5.0), (62.0, 2.0)
    batches = [
        [(1, "late", 0, *outside), (2, "silent", 1, *inside), (3, "late", 15, *inside)],
        [(4, "late", 5, *inside), (5, "late", 10, *outside), (6, "other", 16, *outside)],  # 10 and 5 minutes late
        [(7, "other", 60, *inside), (8, "other", 31 * 60, *outside)],
        [(9, "silent", 31 * 60 + 1, *inside), (10, "other", 31 * 60 + 2, *inside)],
    ]
    feed = str(tmp_path / "feed")
    for number, rows in enumerate(batches):
        land(spark, feed, number, rows)
        spark.read.parquet(f"{feed}/{number}").coalesce(1).write.mode("append").parquet(f"{feed}-all")
        got = jobs.region_entries(spark, f"{feed}-all", f"{tmp_path}/t", f"{tmp_path}/c")
        last = sorted((r.mmsi, r.region, r.entered_at) for r in got.collect())
    minute = lambda m: START + timedelta(minutes=m)
    want = [("late", minute(5)), ("late", minute(15)), ("other", minute(60)), ("other", minute(31 * 60 + 2)), ("silent", minute(1))]
    assert last == [(mmsi, box[0], at) for mmsi, at in want]
    again = jobs.region_entries(spark, f"{feed}-all", f"{tmp_path}/t", f"{tmp_path}/c")
    assert sorted((r.mmsi, r.region, r.entered_at) for r in again.collect()) == last


def test_waiting_ships_are_judged_together():
    waiting = json.dumps([[1_715_000_000_000_000, 1, 60.5, 5.0]])
    ships = pd.DataFrame({"mmsi": ["a", "b", "c"], "inside": ["0" * len(COASTAL_BOXES)] * 3, "waiting": [waiting, waiting, "[]"]})
    (found,) = jobs._waiting_entries(iter([ships]))
    assert found["mmsi"].tolist() == ["a", "b"]
