"""Fleet jobs: the workshop list of bikes by reported faults."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dashprep.operators.ordered import row_positions
from dashprep.plans.common import SQL_CURRENT_TRIPS, SQL_VALID_DISTANCE, current_trips, valid_distance
from dashprep.sources.tables import TableSet

# Feedback tags that report a fault.
FAULTS = ("brakes", "seat", "chain", "battery", "lights", "tyre", "bell")


def maintenance_list(trips: DataFrame, feedback: DataFrame) -> DataFrame:
    """Every bike ranked by reported faults, then by use."""
    current = current_trips(trips).select("trip_id", "bike_id", "started_at", "end_station_id", "distance_m")
    bikes = current.groupBy("bike_id").agg(
        F.count(F.lit(1)).alias("n_trips"),
        (F.coalesce(F.sum(F.when(valid_distance(), F.col("distance_m"))), F.lit(0.0)) / 1000).alias("km"),
        F.max(F.struct("started_at", "trip_id", "end_station_id")).alias("last"))
    tags = F.array_distinct(F.filter(F.transform("tags", lambda tag: F.lower(F.trim(tag))), lambda tag: tag.isin(*FAULTS)))
    reports = (feedback.select("trip_id", tags.alias("faults")).where(F.size("faults") > 0)
               .join(current.select("trip_id", "bike_id"), "trip_id"))
    n_reports = reports.groupBy("bike_id").agg(F.count(F.lit(1)).alias("n_fault_reports"))
    per_fault = reports.select("bike_id", F.explode("faults").alias("fault")).groupBy("bike_id", "fault").agg(
        F.count(F.lit(1)).alias("n"))
    top = per_fault.groupBy("bike_id").agg(F.min(F.struct((-F.col("n")).alias("fewer"), "fault"))["fault"].alias("top_fault"))
    listed = bikes.join(n_reports, "bike_id", "left").join(top, "bike_id", "left").select(
        "bike_id", "n_trips", "km", F.coalesce("n_fault_reports", F.lit(0)).alias("n_fault_reports"), "top_fault",
        F.col("last.end_station_id").alias("last_station_id"))
    placed = row_positions(listed, [F.desc("n_fault_reports"), F.desc("n_trips"), F.asc("bike_id")], "position")
    return placed.select((F.col("position") + 1).cast("int").alias("rank"), *listed.columns)


def bike_maintenance_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """Workshop list of all bikes."""
    t = TableSet(spark, base_dir)
    return maintenance_list(t.trips, t.trip_feedback)


# ------------------------------------------------- reference SQL (DuckDB)

_FAULTS = ", ".join(f"'{fault}'" for fault in FAULTS)
BIKE_MAINTENANCE_LIST_SQL = f"""
WITH {SQL_CURRENT_TRIPS},
     f AS (SELECT feedback_id, bike_id, list_distinct([lower(trim(x)) FOR x IN tags IF lower(trim(x)) IN ({_FAULTS})]) AS faults
           FROM trip_feedback t JOIN cur ON cur.trip_id = t.trip_id),
     r AS (SELECT bike_id, count(*) AS n FROM f WHERE len(faults) > 0 GROUP BY 1),
     k AS (SELECT bike_id, fault FROM (SELECT bike_id, unnest(faults) AS fault FROM f) GROUP BY 1, 2
           QUALIFY row_number() OVER (PARTITION BY bike_id ORDER BY count(*) DESC, fault) = 1),
     b AS (SELECT bike_id, count(*) AS n_trips, coalesce(sum(distance_m) FILTER ({SQL_VALID_DISTANCE}), 0) / 1000 AS km
           FROM cur GROUP BY 1),
     l AS (SELECT bike_id, end_station_id FROM cur
           QUALIFY row_number() OVER (PARTITION BY bike_id ORDER BY started_at DESC, trip_id DESC) = 1)
SELECT CAST(row_number() OVER (ORDER BY coalesce(r.n, 0) DESC, n_trips DESC, b.bike_id) AS INT) AS rank, b.bike_id, n_trips, km,
       coalesce(r.n, 0) AS n_fault_reports, k.fault AS top_fault, l.end_station_id AS last_station_id
FROM b LEFT JOIN r ON r.bike_id = b.bike_id LEFT JOIN k ON k.bike_id = b.bike_id LEFT JOIN l ON l.bike_id = b.bike_id"""
