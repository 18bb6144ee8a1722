"""What jobs on the position feed leave on disk while they run."""

import datetime as dt
import json

import pytest

from tidewater.operators import staging
from tidewater.plans import catalog as C
from tidewater.plans import incremental, positions
from tidewater.session import prepare
from tidewater.sources import ais

START = dt.datetime(2024, 5, 6)


def message(ship, latitude, **report):
    """A position message made up for the test."""
    meta = {"MMSI": ship, "IMO": 9000000 + ship, "ShipName": f"S{ship}", "ShipType": 70, "Destination": "BERGEN"}
    return json.dumps({"MessageType": "PositionReport", "MetaData": meta, "Message": {"PositionReport": {"Latitude": latitude, "Longitude": 5.0, **report}}})


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    """Two ships with several arrivals in a second and a minute, some outside the area or broken."""
    folder = str(tmp_path_factory.mktemp("feed"))
    rows = [(seq, START + dt.timedelta(seconds=(seq * 7) % 90, milliseconds=seq), message(1 + seq % 2, 57.99 + seq % 5, Sog=float(seq))) for seq in range(120)]
    rows += [(200 + seq, START + dt.timedelta(seconds=seq), text) for seq, text in enumerate(["{", "[]", message(3, None), message(1, 80.0)])]
    spark.createDataFrame(rows, "seq long, received_at timestamp, payload string").write.parquet(f"{folder}/ais_messages.parquet")
    document = {"properties": {"timeseries": [{"time": "2024-05-06T00:00:00Z", "data": {"instant": {"details": {"sea_surface_wave_height": 1.0}}}}]}}
    spark.createDataFrame([(1, 60.0, 5.0, START, json.dumps(document))], "doc_id long, latitude double, longitude double, fetched_at timestamp, payload string").write.parquet(f"{folder}/forecast_docs.parquet")
    return folder


def plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_a_feed_is_captured_and_thinned_in_one_shuffle(spark, root):
    prepare(spark)
    staged = C.stg_positions(spark, root)
    assert plan(staged).count("Aggregate") == 1
    two_steps = staging.stage_positions(ais.capture_rows(C.messages(spark, root)))
    assert staged.columns == two_steps.columns == staging.STAGED_POSITION_COLUMNS
    rows = staged.drop("loaded_at").collect()
    assert len(rows) == 4 and sorted(map(tuple, rows)) == sorted(map(tuple, two_steps.drop("loaded_at").collect()))


@pytest.mark.parametrize("job", [positions.weather_exposure_per_ship, positions.speed_by_sea_state])
def test_only_columns_that_a_statistic_needs_are_shuffled(spark, root, job):
    found = job(spark, root)
    assert "destination#" not in plan(found)
    assert sum(r.positions for r in found.collect()) == 4


@pytest.mark.parametrize("job", [positions.hull_speed_in_waves])
def test_the_feed_is_read_once_for_all_that_is_built_from_it(spark, sf0001, monkeypatch, job):
    reads, messages = [], C.messages
    monkeypatch.setattr(C, "messages", lambda *args: reads.append(args) or messages(*args))
    assert job(spark, sf0001).count() > 0
    assert len(reads) == 1


def shuffle_files(spark):
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return {name for name in files.mkString("\n").split("\n") if "/shuffle_" in name}


@pytest.mark.parametrize("job", [ incremental.incremental_refresh])
def test_shuffle_files_of_finished_steps_are_removed(spark, sf0001, job):
    before = shuffle_files(spark)
    assert job(spark, sf0001).count() > 0
    assert not shuffle_files(spark) - before
