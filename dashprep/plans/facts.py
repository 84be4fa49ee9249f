"""The wide trip table behind the dashboard."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dashprep.functions.text import norm_category
from dashprep.functions.timecols import hour_start, month_start, wall_clock
from dashprep.operators.asof import asof_join
from dashprep.plans.common import SQL_CLEAN_DISTRICT, station_labels
from dashprep.plans.exports import TRIP_EXPORT_CLEAN_SQL, clean_columns, validate_latest
from dashprep.plans.weather import WEATHER_LATEST_REVISION_SQL, latest_weather
from dashprep.session import fresh_folder
from dashprep.sources.files import read_table, write_table
from dashprep.sources.tables import TableSet

FACT_COLUMNS = ["trip_id", "rider_id", "started_at", "duration_s", "distance_m", "fare_eur", "bike_type",
                "start_district", "end_district", "rider_plan", "temp_c", "precip_mm", "condition", "n_feedback",
                "mean_rating"]


def with_rider_plan(trips: DataFrame, riders: DataFrame, updates: DataFrame) -> DataFrame:
    """Add ``rider_plan``: the plan the rider held when the trip started.

    The rider table holds until the first change; after a delete there is no plan.
    """
    registered = riders.select("rider_id", wall_clock(datetime(1900, 1, 1)).alias("changed_at"),
                               F.lit(None).cast("long").alias("update_id"), "plan")
    deleted = F.lower(F.trim("op")) == "delete"
    changes = updates.select("rider_id", "changed_at", "update_id", F.when(~F.coalesce(deleted, F.lit(False)), F.col("plan")).alias("plan"))
    held = registered.unionByName(changes).withColumn("plan", norm_category("plan"))
    return asof_join(trips, held, ["rider_id"], "started_at", "changed_at", {"rider_plan": "plan"}, ties=["update_id"])


def trip_facts(trips: DataFrame, stations: DataFrame, riders: DataFrame, updates: DataFrame, weather: DataFrame,
               feedback: DataFrame) -> DataFrame:
    """Every valid trip with its districts, rider plan, weather and ratings.

    Each joined table is first reduced to one row per key, so no trip is lost or repeated.
    """
    valid = clean_columns(validate_latest(trips).where(F.col("reason").isNull()))
    districts = station_labels(stations).groupBy("station_id").agg(F.min("district_clean").alias("district"))
    hours = latest_weather(weather).select(F.col("obs_at").alias("hour"), "temp_c", "precip_mm", "condition")
    ratings = feedback.where(F.col("trip_id").isNotNull()).groupBy("trip_id").agg(
        F.count(F.lit(1)).alias("n_feedback"), F.avg(F.when(F.col("rating").between(1, 5), F.col("rating"))).alias("mean_rating"))
    out = with_rider_plan(valid, riders, updates)
    for side in ("start", "end"):
        out = out.join(districts.toDF(f"{side}_station_id", f"{side}_district"), f"{side}_station_id", "left")
    return (out.withColumn("hour", hour_start("started_at")).join(hours, "hour", "left").join(ratings, "trip_id", "left")
            .withColumn("n_feedback", F.coalesce("n_feedback", F.lit(0))).select(*FACT_COLUMNS))


def trip_fact_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the wide trip table by start month and return it."""
    t = TableSet(spark, base_dir)
    facts = trip_facts(t.trips, t.stations, t.riders, t.rider_updates, t.weather_hourly, t.trip_feedback)
    path = fresh_folder(spark, "trip-facts")
    write_table(facts.withColumn("start_month", month_start("started_at")), path, "parquet", partition_by=["start_month"])
    return read_table(spark, path, "parquet").select(*FACT_COLUMNS)


# ------------------------------------------------- reference SQL (DuckDB)

TRIP_FACT_TABLE_SQL = f"""
WITH clean AS ({TRIP_EXPORT_CLEAN_SQL}),
     sd AS (SELECT station_id, {SQL_CLEAN_DISTRICT} AS district FROM stations),
     w AS ({WEATHER_LATEST_REVISION_SQL}),
     f AS (SELECT trip_id, count(*) AS n, avg(rating) FILTER (rating BETWEEN 1 AND 5) AS rating FROM trip_feedback GROUP BY 1),
     held AS (SELECT c.trip_id, lower(trim(u.op)) = 'delete' AS gone, u.plan
              FROM clean c JOIN rider_updates u ON u.rider_id = c.rider_id AND u.changed_at <= c.started_at
              QUALIFY row_number() OVER (PARTITION BY c.trip_id ORDER BY u.changed_at DESC, u.update_id DESC) = 1)
SELECT c.trip_id, c.rider_id, c.started_at, c.duration_s, c.distance_m, c.fare_eur, c.bike_type,
       s.district AS start_district, e.district AS end_district,
       nullif(lower(trim(CASE WHEN h.trip_id IS NULL THEN r.plan WHEN NOT h.gone THEN h.plan END)), '') AS rider_plan,
       w.temp_c, w.precip_mm, w.condition, coalesce(f.n, 0) AS n_feedback, f.rating AS mean_rating
FROM clean c LEFT JOIN sd s ON s.station_id = c.start_station_id LEFT JOIN sd e ON e.station_id = c.end_station_id
LEFT JOIN held h ON h.trip_id = c.trip_id LEFT JOIN riders r ON r.rider_id = c.rider_id
LEFT JOIN w ON w.obs_at = date_trunc('hour', c.started_at) LEFT JOIN f ON f.trip_id = c.trip_id"""
