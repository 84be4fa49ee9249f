"""Bounded-memory estimates for very large trip volumes: distinct riders,
duration percentiles and heavy-hitter routes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dashprep.functions.timecols import month_start
from dashprep.operators.sketches import approx_distinct, approx_quantiles, heavy_hitters
from dashprep.plans.common import bike_type_norm, closed, current_trips, duration_s
from dashprep.sources.tables import TableSet

PERCENTILES = [0.05, 0.25, 0.5, 0.75, 0.95]


def approx_distinct_riders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct riders per start station and month (theta sketch,
    exact up to 4096 riders per group, about 1.6 % error beyond)."""
    cur = current_trips(TableSet(spark, base_dir).trips).where(
        F.col("rider_id").isNotNull() & F.col("start_station_id").isNotNull())
    return cur.groupBy(F.col("start_station_id").alias("station_id"),
                       month_start("started_at").alias("month")).agg(
        F.count(F.lit(1)).alias("n_trips"),
        approx_distinct("rider_id").cast("bigint").alias("est_riders"))


def approx_duration_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate duration percentiles per bike type (rank error below n/1000)."""
    cur = current_trips(TableSet(spark, base_dir).trips).where(closed()).select(
        bike_type_norm().alias("bike_type"), duration_s().alias("d"))
    g = cur.groupBy("bike_type").agg(F.count(F.lit(1)).alias("n"),
                                     approx_quantiles("d", PERCENTILES, 1000).alias("q"))
    return g.select("bike_type", "n", *[F.col("q")[i].alias(name) for i, name in
                                        enumerate(["p05", "p25", "p50", "p75", "p95"])])


def approx_top_routes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Heavy-hitter routes from one pass with 2000 counters per task: every
    route with at least 0.5 % of trips is listed, none below 0.4 %, counts
    within 0.05 % of trips."""
    cur = current_trips(TableSet(spark, base_dir).trips).where(
        F.col("start_station_id").isNotNull() & F.col("end_station_id").isNotNull())
    hh = heavy_hitters(cur, ["start_station_id", "end_station_id"], k=2000, min_share=0.004,
                       max_rows=200, est_col="est_trips")
    return hh.select("start_station_id", "end_station_id", F.col("est_trips").cast("bigint"))
