"""Declared schemas of the bike-share exports.

Jobs that read raw exports declare these instead of inferring types, so a
malformed file cannot silently change a column's type.
"""

from pyspark.sql.types import (ArrayType, BooleanType, DateType, DoubleType, IntegerType,
                               LongType, StringType, StructField, StructType, TimestampNTZType)

TRIPS = StructType([
    StructField("trip_id", LongType()),
    StructField("rider_id", LongType()),
    StructField("bike_id", LongType()),
    StructField("start_station_id", LongType()),
    StructField("end_station_id", LongType()),
    StructField("started_at", TimestampNTZType()),
    StructField("ended_at", TimestampNTZType()),
    StructField("received_at", TimestampNTZType()),
    StructField("distance_m", DoubleType()),
    StructField("fare_text", StringType()),
    StructField("bike_type", StringType()),
    StructField("props", StringType()),
])

DOCK_READINGS = StructType([
    StructField("reading_id", LongType()),
    StructField("station_id", LongType()),
    StructField("read_at", TimestampNTZType()),
    StructField("bikes_available", IntegerType()),
    StructField("ebikes_available", IntegerType()),
    StructField("docks_available", IntegerType()),
    StructField("status", StringType()),
    StructField("received_at", TimestampNTZType()),
])

STATIONS = StructType([
    StructField("station_id", LongType()),
    StructField("station_code", StringType()),
    StructField("name", StringType()),
    StructField("district", StringType()),
    StructField("lat", DoubleType()),
    StructField("lon", DoubleType()),
    StructField("capacity", IntegerType()),
    StructField("opened_on", DateType()),
    StructField("tags", ArrayType(StringType())),
])

RIDER_PROFILE = StructType([
    StructField("lang", StringType()),
    StructField("marketing_opt_in", BooleanType()),
    StructField("app", StringType()),
])

RIDERS = StructType([
    StructField("rider_id", LongType()),
    StructField("signup_at", TimestampNTZType()),
    StructField("plan", StringType()),
    StructField("birth_year", IntegerType()),
    StructField("home_district", StringType()),
    StructField("profile", RIDER_PROFILE),
])

RIDER_UPDATES = StructType([
    StructField("update_id", LongType()),
    StructField("rider_id", LongType()),
    StructField("changed_at", TimestampNTZType()),
    StructField("op", StringType()),
    StructField("plan", StringType()),
    StructField("home_district", StringType()),
])

TRIP_FEEDBACK = StructType([
    StructField("feedback_id", LongType()),
    StructField("trip_id", LongType()),
    StructField("submitted_at", TimestampNTZType()),
    StructField("rating", IntegerType()),
    StructField("comment", StringType()),
    StructField("tags", ArrayType(StringType())),
    StructField("channel", StringType()),
])

WEATHER_HOURLY = StructType([
    StructField("obs_at", TimestampNTZType()),
    StructField("revision", IntegerType()),
    StructField("temp_c", DoubleType()),
    StructField("precip_mm", DoubleType()),
    StructField("wind_kmh", DoubleType()),
    StructField("humidity_pct", IntegerType()),
    StructField("condition", StringType()),
])

BY_NAME = {
    "trips": TRIPS,
    "dock_readings": DOCK_READINGS,
    "stations": STATIONS,
    "riders": RIDERS,
    "rider_updates": RIDER_UPDATES,
    "trip_feedback": TRIP_FEEDBACK,
    "weather_hourly": WEATHER_HOURLY,
}
