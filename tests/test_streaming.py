"""Streaming jobs: equal to their batch form, and restarts add nothing twice."""

import os
import tempfile

from pyspark.sql import functions as F
from tidewater.sources import ais
from tidewater.streaming import jobs


def _land(spark, sf001, n_files):
    """Split the sf0.01 messages by seq into ``n_files`` landed files, in arrival order."""
    folder = tempfile.mkdtemp(prefix="landed-")
    msgs = spark.read.parquet(f"{sf001}/ais_messages.parquet")
    top = msgs.agg(F.max("seq")).first()[0]
    step = top // n_files + 1
    paths = []
    for i in range(n_files):
        part = msgs.where((F.col("seq") >= i * step) & (F.col("seq") < (i + 1) * step))
        path = os.path.join(folder, f"part-{i}")
        part.coalesce(1).write.parquet(path)
        paths.append(path)
    return folder, paths, msgs


def _landing_dir(paths, upto):
    """A landing folder holding the first ``upto`` part files (as links)."""
    folder = tempfile.mkdtemp(prefix="landing-")
    for i, p in enumerate(paths[:upto]):
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                os.symlink(os.path.join(p, f), os.path.join(folder, f"{i:03d}-{f}"))
    return folder


def test_capture_restart_equals_batch(spark, sf001):
    _, paths, msgs = _land(spark, sf001, 3)
    out = tempfile.mkdtemp(prefix="capture-")
    landing = _landing_dir(paths, 2)
    first = jobs.capture_positions(spark, landing, f"{out}/t", f"{out}/c", max_files_per_trigger=1)
    again = jobs.capture_positions(spark, landing, f"{out}/t", f"{out}/c", max_files_per_trigger=1)
    assert len(first) == 2 and again == []
    for i, p in enumerate(paths[2:], start=2):
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                os.symlink(os.path.join(p, f), os.path.join(landing, f"{i:03d}-{f}"))
    third = jobs.capture_positions(spark, landing, f"{out}/t", f"{out}/c", max_files_per_trigger=1)
    assert len(third) == 1
    cols = [c for c in ais.RAW_POSITION_COLUMNS]
    got = jobs.read_positions(spark, f"{out}/t").select(*cols)
    want = ais.capture_rows(msgs).select(*cols)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_quarantine_and_capture_partition_the_messages(spark, sf001):
    msgs = spark.read.parquet(f"{sf001}/ais_messages.parquet")
    kept = ais.capture_rows(msgs, keep_seq=True).select("seq")
    rejected = ais.quarantine_rows(msgs).select("seq")
    assert kept.join(rejected, "seq").count() == 0
    assert kept.count() + rejected.count() == msgs.count()


def test_latest_position_stream_equals_batch(spark, sf001):
    _, paths, msgs = _land(spark, sf001, 2)
    landing = _landing_dir(paths, 2)
    out = tempfile.mkdtemp(prefix="latest-")
    got = jobs.latest_position(spark, landing, f"{out}/t", f"{out}/c", lateness="1 day", max_files=1)
    acc = ais.accepted_positions(msgs)
    best = F.max(F.struct(F.col("received_at_exact").alias("received_at"), "seq", "latitude", "longitude")).alias("b")
    want = acc.groupBy("mmsi", F.window(F.col("received_at_exact").cast("timestamp"), "1 minute").alias("w")).agg(best)
    want = want.select("mmsi", F.col("w.start").cast("timestamp_ntz").alias("window_start"), "b.received_at", "b.seq")
    got = got.select("mmsi", "window_start", "received_at", "seq")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_region_entries_stream_equals_brute_force(spark, sf001):
    from tidewater.functions.labels import COASTAL_BOXES

    _, paths, msgs = _land(spark, sf001, 2)
    landing = _landing_dir(paths, 2)
    out = tempfile.mkdtemp(prefix="entries-")
    got = jobs.region_entries(spark, landing, f"{out}/t", f"{out}/c", lateness="1 day", max_files=1)
    got = sorted((r.mmsi, r.region, r.entered_at) for r in got.collect())
    rows = ais.capture_rows(msgs).select("mmsi", "received_at", "latitude", "longitude").toPandas()
    want = []
    for mmsi, grp in rows.sort_values(["mmsi", "received_at"]).groupby("mmsi"):
        prev = [False] * len(COASTAL_BOXES)
        for r in grp.itertuples():
            now = [b[1] <= r.latitude <= b[2] and b[3] <= r.longitude <= b[4] for b in COASTAL_BOXES]
            want += [(mmsi, b[0], r.received_at.to_pydatetime()) for b, n, p in zip(COASTAL_BOXES, now, prev) if n and not p]
            prev = now
    assert got == sorted(want) and len(want) > 0


def test_snapshot_takes_an_area_ships_and_a_time_span(spark, sf001):
    _, paths, msgs = _land(spark, sf001, 2)
    landing, out = _landing_dir(paths, 2), tempfile.mkdtemp(prefix="snapshot-")
    start = msgs.agg(F.percentile_approx(F.col("received_at").cast("timestamp_ntz").cast("timestamp"), 0.5).cast("timestamp_ntz")).first()[0]
    some = [r.mmsi for r in ais.capture_rows(msgs).groupBy("mmsi").count().orderBy(F.desc("count"), "mmsi").limit(3).collect()]
    box = (59.0, 63.0, 1.0, 9.0)
    chosen = {"box": box, "ships": some, "start": start, "seconds": 7200.5, "max_files_per_trigger": 1}
    got = [jobs.capture_snapshot(spark, landing, f"{out}/t", f"{out}/c", **chosen).drop("loaded_at") for _ in range(2)]
    time = F.col("received_at").cast("timestamp_ntz")
    since = F.lit(start.isoformat()).cast("timestamp_ntz")
    inside = msgs.where((time >= since) & (time < since + F.expr("interval 7200.5 seconds")))
    want = ais.capture_rows(inside, box=box).where(F.col("mmsi").isin(some)).drop("loaded_at")
    assert want.count() > 0
    for rows in got:
        assert rows.exceptAll(want).count() == 0 == want.exceptAll(rows).count()


def test_open_sessions_come_from_the_saved_state(spark, sf0001, tmp_path):
    found = jobs.voyage_sessions(spark, f"{sf0001}/ais_messages.parquet", f"{tmp_path}/t", f"{tmp_path}/c")
    assert "from_json" not in found._jdf.queryExecution().optimizedPlan().toString()
