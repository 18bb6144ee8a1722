"""Landed ocean-forecast documents -> hourly forecast rows.

A document is one fetch for one grid point. It is valid when the payload is
JSON holding a list ``properties.timeseries`` whose every entry has a ``time``;
an invalid document contributes nothing. Each entry becomes a row carrying the
*requested* point (not the provider's snapped geometry). Consecutive fetches
overlap, so the raw weather table keeps, per point and hour, the newest fetch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.timefn import to_utc
from tidewater.sources.ais import is_json

# Forecast detail key -> raw weather column.
MEASURES = [
    ("sea_surface_wave_height", "wave_height_m"),
    ("sea_surface_wave_from_direction", "wave_direction_deg"),
    ("sea_surface_wave_period_at_variance_spectral_density_maximum", "wave_period_s"),
    ("wind_speed", "wind_speed_ms"),
    ("wind_from_direction", "wind_direction_deg"),
    ("sea_water_temperature", "water_temperature_c"),
    ("sea_water_speed", "current_speed_ms"),
    ("sea_water_to_direction", "current_direction_deg"),
]

DOC_SCHEMA = "properties struct<timeseries string>"
ENTRY_SCHEMA = (
    "array<struct<time string, data struct<instant struct<details struct<"
    + ", ".join(f"{key} double" for key, _ in MEASURES)
    + ">>>>>"
)

RAW_WEATHER_COLUMNS = ["latitude", "longitude", "forecast_time"] + [c for _, c in MEASURES] + ["loaded_at"]

OK = "ok"
MALFORMED = "malformed_json"
NO_TIMESERIES = "no_timeseries"
ENTRY_WITHOUT_TIME = "entry_without_time"


def audit_documents(docs: DataFrame) -> DataFrame:
    """One row per document: its status and entry counts, plus the parsed entries.

    Columns: doc_id, latitude, longitude, fetched_at, status, entries,
    entries_without_wave and ``_entries`` (the parsed list, for flattening).
    """
    series_text = F.from_json(F.col("payload"), DOC_SCHEMA)["properties"]["timeseries"]
    parsed = docs.select(
        "doc_id",
        "latitude",
        "longitude",
        F.col("fetched_at").cast("timestamp_ntz").alias("fetched_at"),
        is_json(F.col("payload")).alias("_valid"),
        F.json_array_length(series_text).alias("_len"),
        F.from_json(series_text, ENTRY_SCHEMA).alias("_entries"),
    )
    listed = F.col("_len").isNotNull()
    all_timed = F.forall(F.col("_entries"), lambda e: e.isNotNull() & e["time"].isNotNull())
    status = (
        F.when(~F.col("_valid"), F.lit(MALFORMED))
        .when(~listed, F.lit(NO_TIMESERIES))
        .when(~F.coalesce(all_timed, F.lit(False)), F.lit(ENTRY_WITHOUT_TIME))
        .otherwise(F.lit(OK))
    )
    no_wave = F.size(
        F.filter(
            F.col("_entries"),
            lambda e: e.isNull() | e["data"]["instant"]["details"]["sea_surface_wave_height"].isNull(),
        )
    )
    return parsed.select(
        "doc_id",
        "latitude",
        "longitude",
        "fetched_at",
        status.alias("status"),
        F.when(F.col("_valid") & listed, F.col("_len")).cast("int").alias("entries"),
        F.when(F.col("_valid") & listed, no_wave).cast("int").alias("entries_without_wave"),
        "_entries",
    )


def forecast_entries(docs: DataFrame) -> DataFrame:
    """Every entry of every valid document, with the document's point, fetch time and id."""
    audited = audit_documents(docs)
    # Invalid documents explode an empty list: no filter for the optimizer to
    # push below the parse, so each payload is parsed once.
    exploded = audited.select(
        "doc_id",
        "latitude",
        "longitude",
        "fetched_at",
        F.explode(F.when(F.col("status") == OK, F.col("_entries"))).alias("e"),
    )
    details = F.col("e")["data"]["instant"]["details"]
    return exploded.select(
        "doc_id",
        "latitude",
        "longitude",
        "fetched_at",
        to_utc(F.col("e")["time"]).alias("forecast_time"),
        *[details[key].alias(col) for key, col in MEASURES],
    )


def newest_per_point_hour(entries: DataFrame) -> DataFrame:
    """Per point and forecast hour, the row of the latest fetch (then highest doc_id).

    ``max(struct(fetched_at, doc_id, ...))`` combines map-side, so repeated
    fetches of one point shrink before the shuffle.
    """
    measures = [c for _, c in MEASURES]
    best = F.max(F.struct("fetched_at", "doc_id", *measures)).alias("_b")
    return entries.groupBy("latitude", "longitude", "forecast_time").agg(best).select(
        "latitude",
        "longitude",
        "forecast_time",
        *[F.col(f"_b.{c}").alias(c) for c in measures],
        F.col("_b.fetched_at").alias("loaded_at"),
        F.col("_b.doc_id").alias("doc_id"),
    )


def ingest_forecasts(docs: DataFrame) -> DataFrame:
    """Raw weather rows: one per grid point and forecast hour, newest fetch winning."""
    return newest_per_point_hour(forecast_entries(docs)).select(*RAW_WEATHER_COLUMNS)


def newest_forecasts(rows: DataFrame) -> DataFrame:
    """One row per grid point and forecast hour of raw weather rows that also have a ``doc_id``.

    The newest fetch wins, then the highest ``doc_id``, in whatever order documents arrive.
    """
    key = ["latitude", "longitude", "forecast_time"]
    rest = [c for c in rows.columns if c not in (*key, "loaded_at", "doc_id")]
    best = F.max(F.struct("loaded_at", "doc_id", *rest)).alias("best")
    return rows.groupBy(*key).agg(best).select(*key, "best.*").select(*rows.columns)
