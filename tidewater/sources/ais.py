"""Landed position-feed messages -> position rows.

Each landed row is ``seq, received_at, payload`` with the message as JSON text.
Parsing is one ``from_json`` per row plus key checks, so it runs inside the scan
stage and works the same for a batch read and a stream.

A message becomes a position only when the payload is a JSON object and
``Message.PositionReport`` is a non-empty object; it is then kept when it lies
in the watched box. Rejected messages carry the first reason that applies, which
feeds the quarantine table and the rejection counters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.text import strip_all
from tidewater.functions.timefn import truncate

# The watched area: latitude 58-65 N, longitude 0-10 E, edges included.
WATCHED_BOX = (58.0, 65.0, 0.0, 10.0)

MESSAGE_SCHEMA = (
    "MessageType variant, "
    "MetaData struct<MMSI string, IMO string, ShipName string, ShipType int, Destination string>, "
    "Message struct<PositionReport string>"
)
REPORT_SCHEMA = (
    "Latitude double, Longitude double, Sog double, Cog double, "
    "TrueHeading double, NavigationalStatus int"
)

RAW_POSITION_COLUMNS = [
    "mmsi",
    "imo_number",
    "vessel_name",
    "ship_type",
    "latitude",
    "longitude",
    "speed_knots",
    "course",
    "heading",
    "destination",
    "navigation_status",
    "message_type",
    "received_at",
]

MALFORMED = "malformed_json"
NO_REPORT = "no_position_report"
OUTSIDE = "outside_area"
DUPLICATE = "duplicate"


def is_json(payload: Column) -> Column:
    """True when the whole text is one JSON value, scalars included.

    JSON functions stop after the first value. Text after it breaks the list or the object
    that the payload is put into here; no text can close both.
    """
    only_item = F.json_array_length(F.concat(F.lit("["), payload, F.lit("]"))) == 1
    is_member = F.json_object_keys(F.concat(F.lit('{"value":'), payload, F.lit("}"))).isNotNull()
    return F.coalesce(only_item & is_member, F.lit(False))


def _text_or_blank(value: Column, strip: bool) -> Column:
    return F.coalesce(strip_all(value) if strip else value, F.lit(""))


def parse_messages(messages: DataFrame, box=WATCHED_BOX, mmsis: list[str] | None = None) -> DataFrame:
    """Every landed message with its parsed fields and a rejection ``reason``.

    ``mmsis`` narrows the watched ships (an empty list or None watches all);
    a ship outside the list counts as outside the watched area.

    ``reason`` is NULL for accepted positions; ``received_at`` is cut to the
    second and ``received_at_exact`` keeps the receiver's sub-second time.
    Per-second de-duplication is not applied here.
    """
    lat_lo, lat_hi, lon_lo, lon_hi = box
    # Parse each payload once: the struct is its own projection, so the field
    # reads below share one parse instead of re-parsing per field.
    step = messages.select(
        F.col("seq"),
        F.col("received_at").cast("timestamp_ntz").alias("received_at_exact"),
        F.col("payload"),
        is_json(F.col("payload")).alias("_valid"),
        F.from_json(F.col("payload"), MESSAGE_SCHEMA).alias("_j"),
    )
    step = step.select(
        "*",
        F.from_json(F.col("_j.Message.PositionReport"), REPORT_SCHEMA).alias("_r"),
        (F.size(F.json_object_keys(F.col("_j.Message.PositionReport"))) > 0).alias("_has_report"),
    )
    meta = F.col("_j.MetaData")
    report = F.col("_r")
    parsed = step.select(
        "seq",
        "received_at_exact",
        "payload",
        "_valid",
        "_has_report",
        _text_or_blank(meta["MMSI"], False).alias("mmsi"),
        _text_or_blank(meta["IMO"], False).alias("imo_number"),
        _text_or_blank(meta["ShipName"], True).alias("vessel_name"),
        meta["ShipType"].alias("ship_type"),
        report["Latitude"].alias("latitude"),
        report["Longitude"].alias("longitude"),
        report["Sog"].alias("speed_knots"),
        report["Cog"].alias("course"),
        report["TrueHeading"].alias("heading"),
        _text_or_blank(meta["Destination"], True).alias("destination"),
        report["NavigationalStatus"].alias("navigation_status"),
        F.when(
            F.schema_of_variant("_j.MessageType") == "STRING", F.try_variant_get(F.col("_j.MessageType"), "$", "string")
        ).alias("message_type"),
    )
    inside = F.col("latitude").between(lat_lo, lat_hi) & F.col("longitude").between(lon_lo, lon_hi)
    if mmsis:
        inside = inside & F.col("mmsi").isin(list(mmsis))
    reason = (
        F.when(~F.col("_valid"), F.lit(MALFORMED))
        .when(~F.coalesce(F.col("_has_report"), F.lit(False)), F.lit(NO_REPORT))
        .when(~F.coalesce(inside, F.lit(False)), F.lit(OUTSIDE))
    )
    return parsed.select(
        "seq",
        "payload",
        "received_at_exact",
        truncate(F.col("received_at_exact"), "second").alias("received_at"),
        *[c for c in RAW_POSITION_COLUMNS if c != "received_at"],
        reason.alias("reason"),
    )


def accepted_positions(messages: DataFrame, box=WATCHED_BOX) -> DataFrame:
    """Parsed positions inside the watched box, before per-second de-duplication."""
    return parse_messages(messages, box).where(F.col("reason").isNull()).drop("reason", "payload")


def latest_arrival_per_second(positions: DataFrame, keep: Column | None = None) -> DataFrame:
    """Keep, per ship and second, the position with the highest ``seq``.

    An aggregate of ``max(struct(seq, ...))`` rather than a window: it combines
    map-side, so a ship that sends a large share of all messages is reduced
    before the shuffle instead of landing whole in one task. With ``keep``,
    only rows where it holds compete, and groups without such rows are dropped
    after the aggregate; parsed messages then need no filter that the optimizer
    would push below the parse (and so parse again).
    """
    payload_cols = [c for c in positions.columns if c not in ("mmsi", "received_at", "seq", "reason")]
    rec = F.struct(F.col("seq"), *[F.col(c) for c in payload_cols])
    best = F.max(rec if keep is None else F.when(keep, rec)).alias("_best")
    out = positions.groupBy("mmsi", "received_at").agg(best)
    if keep is not None:
        out = out.where(F.col("_best").isNotNull())
    return out.select("mmsi", "received_at", "_best.*")


def capture_rows(
    messages: DataFrame, loaded_at: Column | None = None, box=WATCHED_BOX, keep_seq: bool = False, mmsis=(),
    columns: list[str] = RAW_POSITION_COLUMNS,
) -> DataFrame:
    """Raw position rows: parsed, inside the box, last arrival per ship and second.

    ``mmsis`` names the ships to keep; none means all.
    ``keep_seq`` keeps the arrival number, which sinks use to resolve a ship and
    second seen again in a later micro-batch. Naming fewer ``columns`` keeps the others out of
    the shuffle; ``mmsi`` and ``received_at`` are always among them.
    """
    parsed = parse_messages(messages, box, mmsis).select("seq", *columns, "reason")
    kept = latest_arrival_per_second(parsed, F.col("reason").isNull())
    stamp = loaded_at if loaded_at is not None else F.localtimestamp()
    extra = ["seq"] if keep_seq else []
    return kept.select(*columns, stamp.alias("loaded_at"), *extra)


def arrivals(messages: DataFrame, box=WATCHED_BOX) -> DataFrame:
    """Every message as a raw position row with its arrival number and rejection ``reason``.

    For jobs that pick the last arrivals themselves.
    """
    parsed = parse_messages(messages, box).withColumn("loaded_at", F.localtimestamp())
    return parsed.select(*RAW_POSITION_COLUMNS, "loaded_at", "seq", "reason")


def quarantine_rows(messages: DataFrame, box=WATCHED_BOX) -> DataFrame:
    """Every message position capture does not keep, with the first reason that applies.

    Duplicates are in-box messages whose ship and second hold a higher ``seq``,
    found with a window over (mmsi, second), a group of a handful of rows. The
    final filter reads the window's output, so it stays above the parse.
    """
    parsed = parse_messages(messages, box)
    top_seq = F.max(F.when(F.col("reason").isNull(), F.col("seq"))).over(Window.partitionBy("mmsi", "received_at"))
    final = F.coalesce(F.col("reason"), F.when(F.col("seq") < top_seq, F.lit(DUPLICATE)))
    return (
        parsed.select("seq", F.col("received_at_exact").alias("received_at"), final.alias("reason"), "payload")
        .where(F.col("reason").isNotNull())
    )
