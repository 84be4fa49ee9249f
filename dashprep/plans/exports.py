"""Clean trip export: latest record per trip, validated, written as a
table partitioned by start month with a quarantine beside it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dashprep.functions.timecols import month_start
from dashprep.plans.common import (SQL_BIKE_TYPE, SQL_CURRENT_TRIPS, SQL_DURATION, SQL_FARE,
                                   SQL_USABLE_DISTANCE, bike_type_norm, current_trips, duration_s,
                                   fare_eur, usable_distance)
from dashprep.session import fresh_folder
from dashprep.sources import schemas
from dashprep.sources.files import read_table, write_table

CLEAN_COLUMNS = ["trip_id", "rider_id", "bike_id", "start_station_id", "end_station_id", "started_at",
                 "ended_at", "duration_s", "distance_m", "fare_eur", "bike_type", "start_month"]

# Validation rules in the order they are reported; a trip gets the first
# reason that applies.
def rules() -> list:
    return [
        ("missing_start_time", F.col("started_at").isNull()),
        ("missing_start_station", F.col("start_station_id").isNull()),
        ("open_trip", F.col("ended_at").isNull()),
        ("ends_before_start", F.col("ended_at") <= F.col("started_at")),
    ]


def validate_latest(trips: DataFrame) -> DataFrame:
    """Latest record per trip with a ``reason`` column (null when valid)."""
    latest = current_trips(trips)
    reason = None
    for name, test in rules():
        reason = F.when(test, F.lit(name)) if reason is None else reason.when(test, F.lit(name))
    return latest.withColumn("reason", reason.otherwise(F.lit(None).cast("string")))


def clean_columns(valid: DataFrame) -> DataFrame:
    dist = F.when(usable_distance(), F.col("distance_m"))
    return valid.select(
        "trip_id", "rider_id", "bike_id", "start_station_id", "end_station_id", "started_at", "ended_at",
        duration_s().alias("duration_s"), dist.alias("distance_m"), fare_eur().alias("fare_eur"),
        bike_type_norm().alias("bike_type"), month_start("started_at").alias("start_month"))


def export_clean_trips(spark: SparkSession, source: str, clean_path: str, quarantine_path: str) -> None:
    """Read raw exports with the declared schema and (re)write the clean
    table and the quarantine.  A rerun replaces both outputs."""
    trips = read_table(spark, source, "parquet", schema=schemas.TRIPS)
    checked = validate_latest(trips).persist()
    write_table(clean_columns(checked.where(F.col("reason").isNull())), clean_path, "parquet",
                partition_by=["start_month"], mode="overwrite")
    write_table(checked.where(F.col("reason").isNotNull()).select("trip_id", "reason", "received_at"),
                quarantine_path, "parquet", mode="overwrite")
    checked.unpersist()


def trip_export_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the clean export into a fresh folder and return the clean table."""
    root = fresh_folder(spark, "trip-export")
    export_clean_trips(spark, f"{base_dir.rstrip('/')}/trips.parquet", f"{root}/clean",
                       f"{root}/quarantine")
    back = read_table(spark, f"{root}/clean", "parquet")
    return back.select(*CLEAN_COLUMNS)


# ------------------------------------------------- reference SQL (DuckDB)

TRIP_EXPORT_CLEAN_SQL = f"""
WITH {SQL_CURRENT_TRIPS}
SELECT trip_id, rider_id, bike_id, start_station_id, end_station_id, started_at, ended_at,
       {SQL_DURATION} AS duration_s, CASE WHEN {SQL_USABLE_DISTANCE} THEN distance_m END AS distance_m,
       {SQL_FARE} AS fare_eur, {SQL_BIKE_TYPE} AS bike_type,
       CAST(date_trunc('month', started_at) AS DATE) AS start_month
FROM cur
WHERE started_at IS NOT NULL AND start_station_id IS NOT NULL AND ended_at IS NOT NULL
  AND ended_at > started_at"""
