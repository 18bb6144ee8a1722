"""Streaming jobs as ``(spark, root)`` functions.

Each run streams the landed ``ais_messages`` of ``root`` to completion
(``availableNow``) into a fresh folder under the session's checkpoint folder,
then returns the resulting table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.plans import catalog as C
from tidewater.session import prepare, scratch_path, table_path
from tidewater.streaming import jobs


def _paths(spark: SparkSession, root: str, name: str) -> tuple[str, str, str]:
    prepare(spark)
    base = scratch_path(spark, name)
    return table_path(root, "ais_messages"), f"{base}/table", f"{base}/checkpoint"


def capture_positions_stream(spark: SparkSession, root: str) -> DataFrame:
    messages, table, checkpoint = _paths(spark, root, "capture")
    jobs.capture_positions(spark, messages, table, checkpoint)
    return jobs.read_positions(spark, table)


def capture_snapshot(spark: SparkSession, root: str, **chosen) -> DataFrame:
    messages, table, checkpoint = _paths(spark, root, "snapshot")
    return jobs.capture_snapshot(spark, messages, table, checkpoint, **chosen)


def stream_latest_position(spark: SparkSession, root: str, grain: str = "1 minute") -> DataFrame:
    messages, table, checkpoint = _paths(spark, root, "latest-position")
    return jobs.latest_position(spark, messages, table, checkpoint, grain=grain)


def stream_message_counts(spark: SparkSession, root: str) -> DataFrame:
    messages, table, checkpoint = _paths(spark, root, "message-counts")
    return jobs.message_counts(spark, messages, table, checkpoint)


def stream_distinct_ships_approx(spark: SparkSession, root: str) -> DataFrame:
    messages, table, checkpoint = _paths(spark, root, "distinct-ships")
    return jobs.distinct_ships_approx(spark, messages, table, checkpoint)


def stream_voyage_sessions(spark: SparkSession, root: str, gap_minutes: float = 30.0) -> DataFrame:
    messages, table, checkpoint = _paths(spark, root, "voyage-sessions")
    return jobs.voyage_sessions(spark, messages, table, checkpoint, gap_minutes=gap_minutes)


def stream_region_entries(spark: SparkSession, root: str) -> DataFrame:
    messages, table, checkpoint = _paths(spark, root, "region-entries")
    return jobs.region_entries(spark, messages, table, checkpoint)


def stream_nearest_weather(spark: SparkSession, root: str) -> DataFrame:
    messages, table, checkpoint = _paths(spark, root, "nearest-weather")
    return jobs.nearest_weather(spark, messages, C.stg_weather(spark, root), table, checkpoint)


def stream_rejected_counts(spark: SparkSession, root: str) -> DataFrame:
    messages, table, checkpoint = _paths(spark, root, "rejected-counts")
    return jobs.rejected_counts(spark, messages, table, checkpoint)


def stream_current_positions(spark: SparkSession, root: str) -> DataFrame:
    messages, table, checkpoint = _paths(spark, root, "current-positions")
    return jobs.current_positions(spark, messages, table, checkpoint)


def stream_region_traffic(spark: SparkSession, root: str) -> DataFrame:
    messages, table, checkpoint = _paths(spark, root, "region-traffic")
    return jobs.region_traffic(spark, messages, table, checkpoint)
