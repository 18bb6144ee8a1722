"""Position jobs over the landed feed messages (batch form)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators import berths, identity, inventory, nearest_weather, seakeeping, serving, staging, tracks, traffic
from tidewater.plans import catalog as C
from tidewater.session import materialize, prepare_steps
from tidewater.sources import ais

#: Which ship was where and when: all that the search for a position's forecast needs.
FIX = ["mmsi", "received_at", "latitude", "longitude"]


def stage_positions(spark: SparkSession, root: str) -> DataFrame:
    return C.stg_positions(spark, root)


def vessel_voyages(spark: SparkSession, root: str) -> DataFrame:
    return C.vessel_voyages(spark, root)


def vessel_recent_positions(spark: SparkSession, root: str, imo: str | None = None, limit: int = 100) -> DataFrame:
    return serving.vessel_recent_positions(C.vessel_voyages(spark, root), imo, limit)


def quarantine_position_messages(spark: SparkSession, root: str) -> DataFrame:
    return ais.quarantine_rows(C.messages(spark, root))


def daily_track_summary(spark: SparkSession, root: str) -> DataFrame:
    return tracks.daily_track_summary(C.stg_positions(spark, root))


def voyage_legs(spark: SparkSession, root: str) -> DataFrame:
    return tracks.voyage_legs(C.stg_positions(spark, root))


def stationary_periods(spark: SparkSession, root: str, min_minutes: float = 30.0) -> DataFrame:
    return tracks.stationary_periods(C.stg_positions(spark, root), min_minutes=min_minutes)


def berth_areas(spark: SparkSession, root: str, max_nm: float = 0.5) -> DataFrame:
    return berths.berth_areas(stationary_periods(spark, root), max_nm)


def _track(spark: SparkSession, root: str) -> DataFrame:
    """Staged positions, written once for jobs that go over them several times."""
    columns = ["mmsi", "received_at", "latitude", "longitude", "speed_knots"]
    return materialize(C.stg_positions(spark, root).select(*columns), "track")


def berth_to_berth_voyages(spark: SparkSession, root: str) -> DataFrame:
    track = _track(spark, root)
    stays = materialize(tracks.stationary_periods(track), "stays")
    return berths.berth_to_berth_voyages(track, stays, berths.berth_areas(stays))


def fill_missing_imo(spark: SparkSession, root: str) -> DataFrame:
    heard = materialize(C.raw_positions(spark, root), "positions")
    return identity.fill_missing_imo(staging.stage_positions(heard), heard)


def hull_speed_in_waves(spark: SparkSession, root: str) -> DataFrame:
    prepare_steps(spark)
    columns = [*FIX, "speed_knots"]
    heard = materialize(C.raw_positions(spark, root, [*columns, "imo_number", "vessel_name"]), "positions")
    voyages = nearest_weather.vessel_voyages(staging.stage_positions(heard, columns), C.stg_weather(spark, root))
    return seakeeping.hull_speed_in_waves(voyages, traffic.vessel_identity_links(heard), C.stg_registry(spark, root))


def emission_inventory(spark: SparkSession, root: str) -> DataFrame:
    rates = inventory.ship_rates(vessel_identity_links(spark, root), C.vessel_efficiency(spark, root))
    return inventory.emission_inventory(_track(spark, root), rates)


def implausible_jumps(spark: SparkSession, root: str, max_knots: float = 60.0) -> DataFrame:
    return tracks.implausible_jumps(C.stg_positions(spark, root), max_knots)


def coverage_gaps(spark: SparkSession, root: str, max_minutes: float = 60.0) -> DataFrame:
    return tracks.coverage_gaps(C.raw_positions(spark, root), max_minutes)


def ship_encounters(spark: SparkSession, root: str, max_nm: float = 0.5) -> DataFrame:
    return traffic.ship_encounters(_track(spark, root), max_nm)


def area_traffic_density(spark: SparkSession, root: str) -> DataFrame:
    return traffic.area_traffic_density(C.stg_positions(spark, root))


def approx_traffic_density(spark: SparkSession, root: str) -> DataFrame:
    return traffic.approx_traffic_density(C.stg_positions(spark, root))


def region_daily_traffic(spark: SparkSession, root: str) -> DataFrame:
    return traffic.region_daily_traffic(C.stg_positions(spark, root))


def vessel_identity_links(spark: SparkSession, root: str) -> DataFrame:
    return traffic.vessel_identity_links(C.raw_positions(spark, root))


def destination_traffic(spark: SparkSession, root: str) -> DataFrame:
    return traffic.destination_traffic(C.stg_positions(spark, root))


def approx_speed_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return traffic.approx_speed_quantiles(C.stg_positions(spark, root))


def weather_exposure_per_ship(spark: SparkSession, root: str) -> DataFrame:
    return traffic.weather_exposure_per_ship(C.vessel_voyages(spark, root, FIX))


def speed_by_sea_state(spark: SparkSession, root: str) -> DataFrame:
    return traffic.speed_by_sea_state(C.vessel_voyages(spark, root, [*FIX, "speed_knots", "ship_type_code"]))


# DuckDB reference SQL over the landed tables (registered as views under their
# names). Tests run it next to the jobs above and compare the results. The
# nearest-forecast reference is the plain theta join, independent of the grid.

RAW_POSITIONS_CTE = r"""
parsed AS (
    SELECT seq, received_at, payload,
           json_valid(payload) AS _valid,
           CASE WHEN json_valid(payload) THEN json_extract(payload, '$.Message.PositionReport') END AS _rep
    FROM ais_messages
),
accepted AS (
    SELECT seq, date_trunc('second', received_at) AS received_at,
        coalesce(json_extract_string(payload, '$.MetaData.MMSI'), '') AS mmsi,
        coalesce(json_extract_string(payload, '$.MetaData.IMO'), '') AS imo_number,
        coalesce(regexp_replace(json_extract_string(payload, '$.MetaData.ShipName'), '^\s+|\s+$', '', 'g'), '') AS vessel_name,
        TRY_CAST(json_extract(payload, '$.MetaData.ShipType') AS INTEGER) AS ship_type,
        TRY_CAST(json_extract(_rep, '$.Latitude') AS DOUBLE) AS latitude,
        TRY_CAST(json_extract(_rep, '$.Longitude') AS DOUBLE) AS longitude,
        TRY_CAST(json_extract(_rep, '$.Sog') AS DOUBLE) AS speed_knots,
        TRY_CAST(json_extract(_rep, '$.Cog') AS DOUBLE) AS course,
        TRY_CAST(json_extract(_rep, '$.TrueHeading') AS DOUBLE) AS heading,
        coalesce(regexp_replace(json_extract_string(payload, '$.MetaData.Destination'), '^\s+|\s+$', '', 'g'), '') AS destination,
        TRY_CAST(json_extract(_rep, '$.NavigationalStatus') AS INTEGER) AS navigation_status,
        json_extract_string(payload, '$.MessageType') AS message_type
    FROM parsed
    WHERE _valid AND json_type(_rep) = 'OBJECT' AND len(json_keys(_rep)) > 0
),
raw_positions AS (
    SELECT mmsi, imo_number, vessel_name, ship_type, latitude, longitude, speed_knots, course, heading,
           destination, navigation_status, message_type, received_at FROM (
        SELECT *, row_number() OVER (PARTITION BY mmsi, received_at ORDER BY seq DESC) AS _rn
        FROM accepted
        WHERE latitude BETWEEN 58 AND 65 AND longitude BETWEEN 0 AND 10)
    WHERE _rn = 1
),
stg_positions AS (
    SELECT mmsi, imo_number, vessel_name, ship_type AS ship_type_code, latitude, longitude, speed_knots,
           course, heading, destination, navigation_status, received_at
    FROM (
        SELECT *, row_number() OVER (PARTITION BY mmsi, date_trunc('minute', received_at)
                                     ORDER BY received_at DESC) AS _rn
        FROM raw_positions
        WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND mmsi IS NOT NULL)
    WHERE _rn = 1
)
"""

CAPTURE_POSITIONS_SQL = f"WITH {RAW_POSITIONS_CTE} SELECT * FROM raw_positions"

STAGE_POSITIONS_SQL = f"WITH {RAW_POSITIONS_CTE} SELECT * FROM stg_positions"


def _vessel_voyages_sql() -> str:
    from tidewater.plans.weather import RAW_WEATHER_CTE

    return f"""WITH {RAW_POSITIONS_CTE}, {RAW_WEATHER_CTE},
cands AS (
    SELECT p.*, w.forecast_time, w.latitude AS w_lat, w.longitude AS w_lon,
           w.wave_height_m, w.wind_speed_ms, w.wind_speed_knots, w.sea_state, w.water_temperature_c,
           row_number() OVER (
               PARTITION BY p.mmsi, p.received_at
               ORDER BY abs(p.latitude - w.latitude) + abs(p.longitude - w.longitude),
                        abs(date_diff('hour', date_trunc('hour', p.received_at), date_trunc('hour', w.forecast_time))),
                        w.forecast_time, w.latitude, w.longitude) AS _rn
    FROM stg_positions p LEFT JOIN stg_weather w
      ON abs(p.latitude - w.latitude) < 2 AND abs(p.longitude - w.longitude) < 2
     AND abs(date_diff('hour', date_trunc('hour', p.received_at), date_trunc('hour', w.forecast_time))) < 6
)
SELECT mmsi, imo_number, vessel_name, ship_type_code, latitude, longitude, speed_knots, course, heading,
       destination, navigation_status, received_at, date_trunc('day', received_at) AS voyage_date,
       wave_height_m, wind_speed_ms, wind_speed_knots, sea_state, water_temperature_c
FROM cands WHERE _rn = 1
"""


VESSEL_VOYAGES_SQL = _vessel_voyages_sql()

_REGION_CASE = """CASE
        WHEN latitude BETWEEN 62 AND 63 AND longitude BETWEEN 4 AND 6 THEN 'Sunnmore'
        WHEN latitude BETWEEN 60 AND 61 AND longitude BETWEEN 4.5 AND 6 THEN 'Bergen / Hordaland'
        WHEN latitude BETWEEN 63 AND 64 AND longitude BETWEEN 9.5 AND 11 THEN 'Trondheim / Trondelag'
        WHEN latitude BETWEEN 58.5 AND 59.5 AND longitude BETWEEN 5 AND 6.5 THEN 'Stavanger / Rogaland'
        WHEN longitude < 5 THEN 'Offshore Norwegian Sea'
        ELSE 'Other Norwegian Coast' END"""

AREA_TRAFFIC_DENSITY_SQL = f"""WITH {RAW_POSITIONS_CTE}
SELECT date_trunc('day', received_at) AS day,
       CAST(floor(latitude * 10) AS INTEGER) AS lat_cell, CAST(floor(longitude * 10) AS INTEGER) AS lon_cell,
       count(DISTINCT mmsi) AS ships, count(*) AS positions
FROM stg_positions GROUP BY ALL
"""

REGION_DAILY_TRAFFIC_SQL = f"""WITH {RAW_POSITIONS_CTE}
SELECT {_REGION_CASE} AS region, date_trunc('day', received_at) AS day,
       count(DISTINCT mmsi) AS ships, count(*) AS positions,
       avg(CASE WHEN speed_knots <= 102 THEN speed_knots END) AS avg_speed_knots
FROM stg_positions GROUP BY ALL
"""

DESTINATION_TRAFFIC_SQL = f"""WITH {RAW_POSITIONS_CTE},
d AS (SELECT trim(regexp_replace(upper(destination), '[[:space:]]+', ' ', 'g')) AS dest,
             date_trunc('day', received_at) AS day, mmsi FROM stg_positions)
SELECT dest, day, count(DISTINCT mmsi) AS ships, count(*) AS positions
FROM d WHERE dest IS NOT NULL AND dest <> '' GROUP BY ALL
"""

DAILY_TRACK_SUMMARY_SQL = f"""WITH {RAW_POSITIONS_CTE},
t AS (
    SELECT *, date_trunc('day', received_at) AS day,
           lag(latitude) OVER w AS plat, lag(longitude) OVER w AS plon
    FROM stg_positions
    WINDOW w AS (PARTITION BY mmsi, date_trunc('day', received_at) ORDER BY received_at)
)
SELECT mmsi, day, count(*) AS positions, min(received_at) AS first_seen, max(received_at) AS last_seen,
       min(latitude) AS min_latitude, max(latitude) AS max_latitude,
       min(longitude) AS min_longitude, max(longitude) AS max_longitude,
       avg(CASE WHEN speed_knots <= 102 THEN speed_knots END) AS avg_speed_knots,
       coalesce(sum(2 * 3440.065 * asin(sqrt(least(1.0,
           pow(sin(radians(latitude - plat) / 2), 2)
           + cos(radians(plat)) * cos(radians(latitude)) * pow(sin(radians(longitude - plon) / 2), 2))))), 0)
           AS distance_nm
FROM t GROUP BY mmsi, day
"""

QUARANTINE_POSITION_MESSAGES_SQL = f"""WITH {RAW_POSITIONS_CTE},
reasons AS (
    SELECT p.seq, p.received_at, p.payload,
        CASE WHEN NOT p._valid THEN 'malformed_json'
             WHEN json_type(p._rep) IS DISTINCT FROM 'OBJECT' OR len(json_keys(p._rep)) = 0 THEN 'no_position_report'
             WHEN NOT coalesce(a.latitude BETWEEN 58 AND 65 AND a.longitude BETWEEN 0 AND 10, false) THEN 'outside_area'
        END AS reason,
        a.mmsi, a.received_at AS second
    FROM parsed p LEFT JOIN accepted a ON a.seq = p.seq
),
ranked AS (
    SELECT *, max(CASE WHEN reason IS NULL THEN seq END) OVER (PARTITION BY mmsi, second) AS top
    FROM reasons
)
SELECT seq, received_at, coalesce(reason, CASE WHEN seq < top THEN 'duplicate' END) AS reason, payload
FROM ranked WHERE coalesce(reason, CASE WHEN seq < top THEN 'duplicate' END) IS NOT NULL
"""

ORACLE_SQL = {
    "area_traffic_density": AREA_TRAFFIC_DENSITY_SQL,
    "region_daily_traffic": REGION_DAILY_TRAFFIC_SQL,
    "destination_traffic": DESTINATION_TRAFFIC_SQL,
    "daily_track_summary": DAILY_TRACK_SUMMARY_SQL,
    "quarantine_position_messages": QUARANTINE_POSITION_MESSAGES_SQL,
    "capture_positions_stream": CAPTURE_POSITIONS_SQL,
    "stage_positions": STAGE_POSITIONS_SQL,
    "vessel_voyages": VESSEL_VOYAGES_SQL,
}
