"""Structured Streaming jobs over the landed position feed.

Every job reads landed message files as a stream, checkpoints source offsets
and operator state under a checkpoint folder, and writes each micro-batch with
``foreachBatch`` into a sink that tolerates replays:

- windowed counts run in *update* mode and land in a ``BatchLog`` keyed by
  window; readers keep each key's newest version. Counts of accepted
  positions are conditional aggregates over all parsed messages, not a filter,
  which the optimizer would push below the JSON parse and re-parse per field. Rows behind the watermark
  are dropped by Spark's state eviction, and every window, including those
  still open when the input ends, is in the table after the run;
- sessions need *append* mode (Spark closes a session once the watermark
  passes its end); sessions still open when the input ends are read from the
  saved state, which stays as it is for the next run;
- region entries keep per-ship state (the last box membership, and positions that
  late ones may still precede) with ``applyInPandasWithState``;
- enrichment and the current-position table are per-batch jobs inside
  ``foreachBatch``.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Iterator
from datetime import datetime

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tidewater.functions.labels import COASTAL_BOXES, coastal_region
from tidewater.operators.nearest_weather import WEATHER_COLUMNS, forecast_grid, nearest_in_grid
from tidewater.sources import ais
from tidewater.sources.tables import BatchLog, VersionedTable
from tidewater.streaming.source import DEFAULT_LATENESS, event_time, landed_stream, run_available

log = logging.getLogger(__name__)


def _ntz(col):
    return col.cast("timestamp_ntz")


def _log_sink(spark: SparkSession, path: str, counts: list | None = None):
    log = BatchLog(spark, path)

    def write(df: DataFrame, batch_id: int) -> None:
        n = log.write_batch(df, batch_id)
        if counts is not None:
            counts.append((batch_id, n))

    return log, write


# --- capture -------------------------------------------------------------------------


def capture_positions(
    spark: SparkSession,
    messages_path: str,
    table_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    box=ais.WATCHED_BOX,
    ships=(),
    span: Column | None = None,
) -> list[tuple[int, int]]:
    """Parse, keep the watched area and the last arrival per ship and second,
    and append each micro-batch to the raw positions log. Returns (batch, rows).

    ``ships`` and ``span``, a condition on the messages, narrow down what is captured.
    """
    counts: list[tuple[int, int]] = []
    _, write = _log_sink(spark, table_path, counts)

    def batch(df: DataFrame, batch_id: int) -> None:
        taken = df if span is None else df.where(span)
        write(ais.capture_rows(taken, box=box, keep_seq=True, mmsis=ships), batch_id)

    run_available(landed_stream(spark, messages_path, max_files_per_trigger), checkpoint, batch, "append")
    return counts


def capture_snapshot(
    spark: SparkSession,
    messages_path: str,
    table_path: str,
    checkpoint: str,
    box=ais.WATCHED_BOX,
    ships=(),
    start: datetime | None = None,
    seconds: float = 600.0,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Capture the messages received in ``seconds`` from ``start`` on, also those that land late.

    The default start is when the message with the lowest arrival number was received, so a
    restart should name the start. Rows and distinct ships captured are logged.
    """
    received = F.col("received_at").cast("timestamp_ntz")
    if start is None:
        start = spark.read.parquet(messages_path).agg(F.min_by(received, "seq")).first()[0]
    first = F.lit(start and start.isoformat()).cast("timestamp_ntz")
    span = (received >= first) & (received < first + F.make_dt_interval(secs=F.lit(seconds)))
    capture_positions(spark, messages_path, table_path, checkpoint, max_files_per_trigger, box, ships, span)
    rows = read_positions(spark, table_path)
    log.info("captured %d rows of %d ships", *rows.agg(F.count(F.lit(1)), F.count_distinct("mmsi")).first())
    return rows


def _captured(spark: SparkSession) -> DataFrame:
    """What capture makes of a feed without messages."""
    return ais.capture_rows(spark.createDataFrame([], "seq long, received_at timestamp, payload string"), keep_seq=True)


def read_arrivals(spark: SparkSession, table_path: str) -> DataFrame:
    """The raw positions table with all that was captured of a ship and second, for staging."""
    return BatchLog(spark, table_path).read_all(_captured(spark).schema)


def read_positions(spark: SparkSession, table_path: str) -> DataFrame:
    """The raw positions table: per ship and second, the highest arrival number."""
    rows = BatchLog(spark, table_path).read_latest(_captured(spark).schema, ["mmsi", "received_at"], ["seq"])
    return rows.select(*ais.RAW_POSITION_COLUMNS, "loaded_at")


# --- windowed counts (update mode, keyed log) -------------------------------------------


def _accepted_stream(spark: SparkSession, messages_path: str, lateness: str, max_files: int | None) -> DataFrame:
    parsed = ais.parse_messages(landed_stream(spark, messages_path, max_files))
    return parsed.withColumn("_et", event_time("received_at_exact")).withWatermark("_et", lateness)


def _run_keyed(spark, stream, out_path, checkpoint, key):
    _, write = _log_sink(spark, out_path)
    run_available(stream, checkpoint, write, "update")
    return BatchLog(spark, out_path).read_latest(stream.schema, key)


def latest_position(
    spark, messages_path, out_path, checkpoint, grain="1 minute", lateness=DEFAULT_LATENESS, max_files=None
) -> DataFrame:
    """Last position of each ship in each tumbling window of ``grain``."""
    rows = _accepted_stream(spark, messages_path, lateness, max_files)
    accepted = F.col("reason").isNull()
    best = F.max(
        F.when(accepted, F.struct(
            F.col("received_at_exact").alias("received_at"),
            "seq",
            "latitude",
            "longitude",
            "speed_knots",
            "course",
            "heading",
        ))
    ).alias("_b")
    agg = rows.groupBy("mmsi", F.window("_et", grain).alias("_w")).agg(best).select(
        "mmsi",
        _ntz(F.col("_w.start")).alias("window_start"),
        _ntz(F.col("_w.end")).alias("window_end"),
        "_b",
    )
    out = _run_keyed(spark, agg, out_path, checkpoint, ["mmsi", "window_start"])
    return out.where(F.col("_b").isNotNull()).select("mmsi", "window_start", "window_end", "_b.*")


def message_counts(spark, messages_path, out_path, checkpoint, lateness=DEFAULT_LATENESS, max_files=None) -> DataFrame:
    """Messages and accepted positions per minute and message type."""
    rows = _accepted_stream(spark, messages_path, lateness, max_files)
    mtype = F.when(F.col("reason") == ais.MALFORMED, F.lit("invalid")).otherwise(
        F.coalesce(F.col("message_type"), F.lit(""))
    )
    agg = (
        rows.groupBy(F.window("_et", "1 minute").alias("_w"), mtype.alias("message_type"))
        .agg(F.count(F.lit(1)).alias("messages"), F.count_if(F.col("reason").isNull()).alias("positions"))
        .select(_ntz(F.col("_w.start")).alias("window_start"), "message_type", "messages", "positions")
    )
    return _run_keyed(spark, agg, out_path, checkpoint, ["window_start", "message_type"])


def distinct_ships_approx(
    spark, messages_path, out_path, checkpoint, lateness=DEFAULT_LATENESS, rsd=0.01, max_files=None
) -> DataFrame:
    """HyperLogLog++ estimate of distinct ships per ten-minute window."""
    rows = _accepted_stream(spark, messages_path, lateness, max_files)
    accepted = F.col("reason").isNull()
    agg = (
        rows.groupBy(F.window("_et", "10 minutes").alias("_w"))
        .agg(
            F.approx_count_distinct(F.when(accepted, F.col("mmsi")), rsd).alias("ships"),
            F.count_if(accepted).alias("_accepted"),
        )
        .select(_ntz(F.col("_w.start")).alias("window_start"), "ships", "_accepted")
    )
    out = _run_keyed(spark, agg, out_path, checkpoint, ["window_start"])
    return out.where(F.col("_accepted") > 0).drop("_accepted")


def rejected_counts(spark, messages_path, out_path, checkpoint, lateness=DEFAULT_LATENESS, max_files=None) -> DataFrame:
    """Rejected messages per ten-minute window and reason (duplicates excluded)."""
    rows = _accepted_stream(spark, messages_path, lateness, max_files)
    agg = (
        rows.groupBy(F.window("_et", "10 minutes").alias("_w"), "reason")
        .agg(F.count(F.lit(1)).alias("rejected"))
        .select(_ntz(F.col("_w.start")).alias("window_start"), "reason", "rejected")
    )
    out = _run_keyed(spark, agg, out_path, checkpoint, ["window_start", "reason"])
    return out.where(F.col("reason").isNotNull())


def region_traffic(spark, messages_path, out_path, checkpoint, lateness=DEFAULT_LATENESS, max_files=None) -> DataFrame:
    """Exact distinct ships and positions per region in sliding ten-minute windows.

    Distinct counts are not available on streams, so each window keeps the set
    of its ships in state (bounded by the ships in one region and window).
    """
    rows = _accepted_stream(spark, messages_path, lateness, max_files)
    accepted = F.col("reason").isNull()
    region = coastal_region(F.col("latitude"), F.col("longitude"))
    agg = (
        rows.groupBy(F.window("_et", "10 minutes", "5 minutes").alias("_w"), region.alias("region"))
        .agg(
            F.size(F.collect_set(F.when(accepted, F.col("mmsi")))).cast("long").alias("ships"),
            F.count_if(accepted).alias("positions"),
        )
        .select(_ntz(F.col("_w.start")).alias("window_start"), "region", "ships", "positions")
    )
    out = _run_keyed(spark, agg, out_path, checkpoint, ["window_start", "region"])
    return out.where(F.col("positions") > 0)


# --- sessions (append mode plus those still open) ------------------------------------------


def voyage_sessions(
    spark, messages_path, out_path, checkpoint, gap_minutes=30.0, lateness=DEFAULT_LATENESS, max_files=None
) -> DataFrame:
    """Activity sessions per ship, split where the reporting gap exceeds ``gap_minutes``.

    A gap of exactly ``gap_minutes`` continues a session, so the session window
    is one microsecond longer than the gap.
    """
    gap_us = int(round(gap_minutes * 60 * 1_000_000)) + 1
    rows = _accepted_stream(spark, messages_path, lateness, max_files).where(F.col("reason").isNull())
    agg = (
        rows.groupBy("mmsi", F.session_window("_et", f"{gap_us} microseconds").alias("_s"))
        .agg(
            F.min("received_at_exact").alias("first_seen"),
            F.max("received_at_exact").alias("last_seen"),
            F.count(F.lit(1)).alias("positions"),
            F.min("latitude").alias("min_latitude"),
            F.max("latitude").alias("max_latitude"),
            F.min("longitude").alias("min_longitude"),
            F.max("longitude").alias("max_longitude"),
        )
        .drop("_s")
    )
    _, write = _log_sink(spark, out_path)
    run_available(agg, checkpoint, write, "append")
    closed = BatchLog(spark, out_path).read_all(agg.schema).select(*agg.columns)
    # The state holds open sessions only: ship, window, and the aggregates in their order. The
    # cast names them, as the state has several of the same name.
    fields = [f"{f.name}: {f.dataType.simpleString()}" for f in agg.schema]
    fields.insert(1, "window: struct<start: timestamp, end: timestamp>")
    state = spark.read.format("statestore").load(checkpoint)
    waiting = state.select(F.col("value").cast(f"struct<{', '.join(fields)}>").alias("session"))
    return closed.unionByName(waiting.select(*[f"session.{c}" for c in agg.columns]))


# --- region entries (per-ship state) ------------------------------------------------------

_ENTRY_SCHEMA = "mmsi string, region string, entered_at timestamp_ntz, latitude double, longitude double"
_ENTRY_COLUMNS = ["mmsi", "region", "entered_at", "latitude", "longitude"]
_WAITING_COLUMNS = ["received_at", "seq", "latitude", "longitude"]
# Last box membership, and the positions that earlier ones may still join, as JSON.
_STATE_SCHEMA = "inside string, waiting string"
_NOWHERE = "0" * len(COASTAL_BOXES)


def _entries(mmsi: str, rows: list[np.ndarray], inside: str) -> tuple[list[tuple], str]:
    """Box entries along ``rows``, a ship's positions after it was ``inside``; where it ends up."""
    at, seq, lat, lon = rows
    if not len(at):
        return [], inside
    order = np.lexsort((seq, at))
    # Of several positions in a second, the last to arrive counts.
    order = order[np.append(np.diff(at[order]) != 0, True)]
    at, lat, lon = at[order], lat[order], lon[order]
    now = np.column_stack([(lat >= b[1]) & (lat <= b[2]) & (lon >= b[3]) & (lon <= b[4]) for b in COASTAL_BOXES])
    before = np.vstack([np.array([ch == "1" for ch in inside]), now[:-1]])
    found = [(mmsi, COASTAL_BOXES[b][0], at[i], lat[i], lon[i]) for i, b in np.argwhere(now & ~before)]
    return found, "".join("1" if x else "0" for x in now[-1])


def _entry_rows(found: list[tuple]) -> pd.DataFrame:
    rows = pd.DataFrame(found, columns=_ENTRY_COLUMNS)
    return rows.assign(entered_at=rows["entered_at"].to_numpy(np.int64).view("datetime64[us]"))


def _load_waiting(text: str) -> list[np.ndarray]:
    """Times in microseconds, arrival numbers, latitudes and longitudes."""
    columns = list(zip(*json.loads(text), strict=True)) or [()] * len(_WAITING_COLUMNS)
    return [np.array(c, kind) for c, kind in zip(columns, (np.int64, np.int64, float, float), strict=True)]


def _entries_for_ship(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Emit a ship's entries in time order, as far as the watermark has passed."""
    inside, waiting = state.get if state.exists else (_NOWHERE, "[]")
    parts = [_load_waiting(waiting)]
    for b in () if state.hasTimedOut else batches:
        times = b["received_at"].to_numpy().astype("datetime64[us]").view(np.int64)
        parts.append([times, *(b[c].to_numpy() for c in _WAITING_COLUMNS[1:])])
    rows = [np.concatenate(c) for c in zip(*parts, strict=True)]
    # A position stands for its whole second, so it is settled when that is over.
    ends_ms = rows[0] // 1000 + 1000
    watermark = state.getCurrentWatermarkMs()
    settled = ends_ms <= watermark
    found, inside = _entries(key[0], [c[settled] for c in rows], inside)
    state.update((inside, json.dumps(list(zip(*(c[~settled].tolist() for c in rows), strict=True)))))
    if not settled.all():
        state.setTimeoutTimestamp(max(int(ends_ms[~settled].min()), watermark + 1))
    if found:
        yield _entry_rows(found)


def _waiting_entries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        ships = batch.itertuples()
        yield _entry_rows([e for ship in ships for e in _entries(ship.mmsi, _load_waiting(ship.waiting), ship.inside)[0]])


def region_entries(
    spark, messages_path, out_path, checkpoint, lateness=DEFAULT_LATENESS, max_files=None
) -> DataFrame:
    """Each time a ship enters one of the named coastal boxes.

    Positions up to ``lateness`` late take their place in the ship's track. Those that
    still wait for such rows at the end of the input are judged from the saved state, which
    stays as it is for the next run.
    """
    # The watermark also drops rows that are late by exactly its delay.
    rows = (
        _accepted_stream(spark, messages_path, f"{lateness} 1 second", max_files)
        .where(F.col("reason").isNull())
        .select("mmsi", "received_at", "seq", "latitude", "longitude", "_et")
    )
    entries = rows.groupBy("mmsi").applyInPandasWithState(
        _entries_for_ship, _ENTRY_SCHEMA, _STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout
    )
    _, write = _log_sink(spark, out_path)
    run_available(entries, checkpoint, write, "append")
    out = BatchLog(spark, out_path).read_all(entries.schema).select(*_ENTRY_COLUMNS)
    ships = spark.read.format("statestore").load(checkpoint).select("key.*", "value.groupState.*")
    return out.unionByName(ships.toDF("mmsi", "inside", "waiting").mapInPandas(_waiting_entries, _ENTRY_SCHEMA))


# --- per-batch jobs ----------------------------------------------------------------------


def nearest_weather(
    spark, messages_path, weather: DataFrame, out_path, checkpoint, max_files=None
) -> DataFrame:
    """Each captured position with its nearest forecast from a fixed forecast table."""
    grid = forecast_grid(weather)
    _, write = _log_sink(spark, out_path)

    def batch(df: DataFrame, batch_id: int) -> None:
        rows = ais.capture_rows(df, keep_seq=True).select("mmsi", "received_at", "seq", "latitude", "longitude")
        write(nearest_in_grid(rows, grid), batch_id)

    run_available(landed_stream(spark, messages_path, max_files), checkpoint, batch, "append")
    rows = _captured(spark).select("mmsi", "received_at", "seq", "latitude", "longitude")
    out = BatchLog(spark, out_path).read_latest(nearest_in_grid(rows, grid).schema, ["mmsi", "received_at"], ["seq"])
    return out.select("mmsi", "received_at", "latitude", "longitude", *WEATHER_COLUMNS)


CURRENT_COLUMNS = [
    "mmsi",
    "imo_number",
    "vessel_name",
    "latitude",
    "longitude",
    "speed_knots",
    "course",
    "heading",
    "destination",
    "received_at",
]


def current_positions(spark, messages_path, table_path, checkpoint, max_files=None) -> DataFrame:
    """A table of each ship's newest position, merged batch by batch.

    The table holds one row per ship, so each merge rewrites a small table; a
    row only replaces a newer one's place when its receive time is later, and
    replaying a batch leaves the same table.
    """
    table = VersionedTable(spark, table_path)

    def batch(df: DataFrame, batch_id: int) -> None:
        rows = ais.capture_rows(df, keep_seq=True).select(*CURRENT_COLUMNS, "seq")
        table.upsert(rows, ["mmsi"], ["received_at", "seq"])

    run_available(landed_stream(spark, messages_path, max_files), checkpoint, batch, "append")
    return (table.read() if table.exists() else _captured(spark)).select(*CURRENT_COLUMNS)
