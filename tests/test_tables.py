"""Table sinks: replacement, empty input and upserts."""

import tempfile

import pytest

from tidewater.sources.tables import BatchLog, VersionedTable


def test_empty_replace_keeps_old_table(spark):
    path = tempfile.mkdtemp(prefix="table-") + "/t"
    table = VersionedTable(spark, path)
    assert table.replace(spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")) == 2
    assert table.replace(spark.createDataFrame([], "k int, v string")) == 0
    assert sorted(r.k for r in table.read().collect()) == [1, 2]


def test_upsert_keeps_newest_per_key_and_is_idempotent(spark):
    path = tempfile.mkdtemp(prefix="table-") + "/t"
    table = VersionedTable(spark, path)
    first = spark.createDataFrame([(1, 10, "a"), (2, 10, "b")], "k int, ts int, v string")
    second = spark.createDataFrame([(1, 20, "c"), (2, 5, "late"), (3, 1, "d")], "k int, ts int, v string")
    assert table.upsert(first, ["k"], ["ts"]) == 2
    assert table.upsert(second, ["k"], ["ts"]) == 3
    assert table.upsert(second, ["k"], ["ts"]) == 3
    assert sorted((r.k, r.v) for r in table.read().collect()) == [(1, "c"), (2, "b"), (3, "d")]


def test_failed_listing_stops_an_upsert_and_leaves_the_table_whole(spark, monkeypatch):
    path = tempfile.mkdtemp(prefix="table-") + "/t"
    table = VersionedTable(spark, path)
    table.upsert(spark.createDataFrame([(1, 1)], "k int, ts int"), ["k"], ["ts"])

    def fail(self, *paths):
        raise OSError("listing failed")

    with monkeypatch.context() as patched:
        patched.setattr(type(spark.read), "parquet", fail)
        with pytest.raises(OSError):
            table.upsert(spark.createDataFrame([(2, 1)], "k int, ts int"), ["k"], ["ts"])
    assert [r.k for r in table.read().collect()] == [1]


def test_log_without_batches_reads_as_an_empty_table(spark):
    log = BatchLog(spark, tempfile.mkdtemp(prefix="log-") + "/t")
    schema = spark.createDataFrame([], "k int, v string").schema
    assert log.read_latest(schema, ["k"]).schema.names == ["k", "v"]
    log.write_batch(spark.createDataFrame([], schema), 0)
    assert log.read_latest(schema, ["k"]).count() == 0
    assert log.write_batch(spark.createDataFrame([(1, "a")], schema), 1) == 1
    assert [tuple(r) for r in log.read_latest(schema, ["k"]).collect()] == [(1, "a")]
