"""Rider value and activity jobs for campaigns, and erasing deleted accounts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dashprep.functions.text import norm_category
from dashprep.functions.timecols import wall_clock
from dashprep.operators.clean import deduplicate
from dashprep.operators.ordered import smaller_counts
from dashprep.plans.common import SQL_CURRENT_TRIPS, SQL_FARE, current_trips, fare_eur
from dashprep.plans.riders import RIDER_AGE_BANDS_SQL, rider_age_bands
from dashprep.session import fresh_folder, materialize
from dashprep.sources.files import read_table, write_table
from dashprep.sources.tables import TableSet

SCORES = {"recency_score": "last_trip_at", "frequency_score": "n_trips", "spend_score": "spend_eur"}
FIFTHS = 5
PANEL_RANGE = (datetime(2026, 1, 1), datetime(2026, 7, 1))


def value_segments(trips: DataFrame) -> DataFrame:
    """Riders of current trips, placed in fifths by how lately, how often and for how much they ride."""
    riders = materialize(current_trips(trips).where(F.col("rider_id").isNotNull()).groupBy("rider_id").agg(
        F.max("started_at").alias("last_trip_at"), F.count(F.lit(1)).alias("n_trips"),
        F.coalesce(F.sum(fare_eur()), F.lit(0)).cast("decimal(18,2)").alias("spend_eur")))
    n = riders.count()
    placed = smaller_counts(riders, {f"below_{score}": value for score, value in SCORES.items()})
    return placed.select("rider_id", "last_trip_at", "n_trips", "spend_eur", *[
        (1 + F.floor(F.col(f"below_{score}") * FIFTHS / n)).cast("int").alias(score) for score in SCORES])


def rider_value_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recency, frequency and spend scores from 1 to 5 for each rider."""
    return value_segments(TableSet(spark, base_dir).trips)


def rider_activity_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Registered and active riders, trips and revenue per plan and age band for the panel's date range."""
    t = TableSet(spark, base_dir)
    inside = (F.col("started_at") >= wall_clock(PANEL_RANGE[0])) & (F.col("started_at") < wall_clock(PANEL_RANGE[1]))
    ridden = current_trips(t.trips).where(inside & F.col("rider_id").isNotNull()).groupBy("rider_id").agg(
        F.count(F.lit(1)).alias("trips"), F.sum(fare_eur()).alias("revenue"))
    riders = t.riders.select("rider_id", norm_category("plan").alias("plan")).join(
        rider_age_bands(spark, base_dir).select("rider_id", "age_band"), "rider_id").join(ridden, "rider_id", "left")
    panel = riders.groupBy("plan", "age_band").agg(
        F.count(F.lit(1)).alias("n_riders"), F.count("trips").alias("n_active"),
        F.coalesce(F.sum("trips"), F.lit(0)).alias("n_trips"), F.sum("revenue").cast("decimal(18,2)").alias("revenue_eur"))
    return panel.select("plan", "age_band", "n_riders", "n_active", (F.col("n_active") / F.col("n_riders")).alias("active_share"),
                        "n_trips", "revenue_eur")


def deleted_riders(updates: DataFrame) -> DataFrame:
    """Ids of the riders whose last change is a delete."""
    last = deduplicate(updates, ["rider_id"], [F.col("changed_at").desc(), F.col("update_id").desc()])
    return last.where((F.lower(F.trim("op")) == "delete") & F.col("rider_id").isNotNull()).select("rider_id")


def erase_riders(trips: DataFrame, feedback: DataFrame, erased: DataFrame, trips_path: str, feedback_path: str) -> None:
    """Write both tables without what identifies the ``erased`` riders.

    Their trips lose the rider_id and the feedback on these trips its comment;
    all other values and the number of rows stay.  The written trips are read
    again, and the job fails if a row is missing or an erased rider is left.
    """
    spark = trips.sparkSession
    erased = materialize(erased.distinct())
    found = erased.withColumn("erased", F.lit(True))
    # Trips without a rider need no lookup, which would gather them under one key.
    named = trips.where(F.col("rider_id").isNotNull()).join(found, "rider_id", "left")
    kept = named.withColumn("rider_id", F.when(F.col("erased").isNull(), F.col("rider_id"))).select(*trips.columns)
    write_table(kept.unionByName(trips.where(F.col("rider_id").isNull())), trips_path, "parquet")

    touched = trips.join(erased, "rider_id", "left_semi").select("trip_id").distinct().withColumn("erased", F.lit(True))
    cleared = feedback.join(touched, "trip_id", "left").withColumn(
        "comment", F.when(F.col("erased").isNull(), F.col("comment"))).select(*feedback.columns)
    write_table(cleared, feedback_path, "parquet")

    written = read_table(spark, trips_path, "parquet", schema=trips.schema)
    left = written.join(erased, "rider_id", "left_semi").count()
    if left:
        raise ValueError(f"{left} trips in {trips_path} still name an erased rider")
    for table, path in ((trips, trips_path), (feedback, feedback_path)):
        before, after = table.count(), read_table(spark, path, "parquet", schema=table.schema).count()
        if before != after:
            raise ValueError(f"{path} has {after} rows instead of {before}")


def rider_erasure(spark: SparkSession, base_dir: str) -> DataFrame:
    """The trip history after deleted accounts were erased from it."""
    t = TableSet(spark, base_dir)
    root = fresh_folder(spark, "erased-history")
    erase_riders(t.trips, t.trip_feedback, deleted_riders(t.rider_updates), f"{root}/trips", f"{root}/feedback")
    return read_table(spark, f"{root}/trips", "parquet", schema=t.trips.schema)


# ------------------------------------------------- reference SQL (DuckDB)

def _score_sql(value: str, name: str) -> str:
    return f"CAST(1 + (5 * (rank() OVER (ORDER BY {value}) - 1)) // count(*) OVER () AS INT) AS {name}"


RIDER_VALUE_SEGMENTS_SQL = f"""
WITH {SQL_CURRENT_TRIPS},
     g AS (SELECT rider_id, max(started_at) AS last_trip_at, count(*) AS n_trips,
                  CAST(coalesce(sum({SQL_FARE}), 0) AS DECIMAL(18,2)) AS spend_eur
           FROM cur WHERE rider_id IS NOT NULL GROUP BY 1)
SELECT *, {", ".join(_score_sql(value, score) for score, value in SCORES.items())} FROM g"""

RIDER_ACTIVITY_PANEL_SQL = f"""
WITH {SQL_CURRENT_TRIPS},
     a AS ({RIDER_AGE_BANDS_SQL}),
     g AS (SELECT rider_id, count(*) AS n, sum({SQL_FARE}) AS revenue FROM cur
           WHERE started_at >= TIMESTAMP '2026-01-01' AND started_at < TIMESTAMP '2026-07-01' GROUP BY 1)
SELECT nullif(lower(regexp_replace(plan, '^\\s+|\\s+$', '', 'g')), '') AS plan, a.age_band, count(*) AS n_riders,
       count(g.n) AS n_active, count(g.n) / count(*) AS active_share, CAST(coalesce(sum(g.n), 0) AS BIGINT) AS n_trips,
       CAST(sum(g.revenue) AS DECIMAL(18,2)) AS revenue_eur
FROM riders r JOIN a ON a.rider_id = r.rider_id LEFT JOIN g ON g.rider_id = r.rider_id GROUP BY 1, 2"""

RIDER_ERASURE_SQL = """
WITH e AS (SELECT rider_id FROM (SELECT * FROM rider_updates QUALIFY row_number() OVER (
                                     PARTITION BY rider_id ORDER BY changed_at DESC, update_id DESC) = 1)
           WHERE lower(trim(op)) = 'delete')
SELECT * REPLACE (CASE WHEN rider_id NOT IN (SELECT rider_id FROM e) THEN rider_id END AS rider_id) FROM trips"""
