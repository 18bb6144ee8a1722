import json

from pyspark.sql import functions as F

from tidewater.sources import ais
from tidewater.streaming import jobs


def test_json_validity_covers_the_whole_text(spark):
    # Made-up payloads, some of them broken on purpose.
    texts = {
        '{"a": 1}': True, "[1, 2]": True, "123": True, '"x"': True, "null": True, " {} ": True,
        '{"a": 1} trailing': False, '{"a": 1},{"b": 2}': False, '{"a": ': False, "": False, "1] [2": False,
        '1} {"a": 2': False, "abc": False,
    }
    rows = spark.createDataFrame([(t,) for t in texts], "payload string")
    got = {r.payload: r.valid for r in rows.select("payload", ais.is_json(F.col("payload")).alias("valid")).collect()}
    assert got == texts


def test_message_type_must_be_text(spark):
    payloads = [json.dumps({"MessageType": x}) for x in ("PositionReport", 5, None)] + ["{}"]
    rows = spark.createDataFrame(list(enumerate(payloads)), "seq long, payload string")
    parsed = ais.parse_messages(rows.withColumn("received_at", F.current_timestamp()))
    assert [r.message_type for r in parsed.orderBy("seq").collect()] == ["PositionReport", None, None, None]


def test_feed_without_accepted_messages_gives_empty_tables(spark, tmp_path):
    feed = str(tmp_path / "feed")
    row = spark.createDataFrame([(1, "{}")], "seq long, payload string").withColumn("received_at", F.current_timestamp())
    row.select("seq", "received_at", "payload").write.parquet(feed)
    jobs.capture_positions(spark, feed, f"{tmp_path}/a", f"{tmp_path}/ca")
    captured = jobs.read_positions(spark, f"{tmp_path}/a")
    assert captured.columns == [*ais.RAW_POSITION_COLUMNS, "loaded_at"] and captured.count() == 0
    current = jobs.current_positions(spark, feed, f"{tmp_path}/b", f"{tmp_path}/cb")
    assert current.columns == jobs.CURRENT_COLUMNS and current.count() == 0
    assert jobs.latest_position(spark, feed, f"{tmp_path}/c", f"{tmp_path}/cc").count() == 0
    assert jobs.voyage_sessions(spark, feed, f"{tmp_path}/d", f"{tmp_path}/cd").count() == 0
