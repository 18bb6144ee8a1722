from datetime import datetime

from pyspark.sql import functions as F

from tidewater.operators.nearest_weather import nearest_forecast

SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def test_a_hot_cell_is_split_and_gives_the_nearest_forecast(spark):
    noon = F.lit(datetime(2024, 5, 6, 12)).cast("timestamp_ntz")
    # Nearly all positions lie in one cell; forecasts lie on a dense lattice around it.
    positions = spark.range(0, 20_000, 1, 8).select(
        F.col("id").cast("string").alias("mmsi"),
        F.when(F.col("id") % 50 == 0, F.lit(40.0) + F.col("id") % 7 * 3).otherwise(60.0 + F.pmod(F.hash("id"), F.lit(1000)) / 1000).alias("latitude"),
        F.lit(5.04).alias("longitude"),
        noon.alias("received_at"),
    )
    weather = spark.range(20).select((60 + F.col("id") / 20).alias("latitude"), F.lit(5.0).alias("longitude"), noon.alias("forecast_time"), F.col("id").cast("double").alias("wave_height_m"))
    before = {k: spark.conf.get(k, None) for k in SETTINGS}
    try:
        for k, v in SETTINGS.items():
            spark.conf.set(k, v)
        found = nearest_forecast(positions, weather, weather_columns=["wave_height_m"])
        rows = found.collect()
        assert "skew=true" in found._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    assert len(rows) == 20_000
    for r in rows:
        if 60 <= r.latitude <= 61 and int(r.mmsi) % 50:
            assert abs(r.latitude - 60 - r.wave_height_m / 20) <= min(abs(r.latitude - 60 - k / 20) for k in range(20)) + 1e-9
