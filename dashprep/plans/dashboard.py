"""Dashboard refresh: rebuild every panel table for one user selection and
publish them together."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dashprep.functions.text import norm_category
from dashprep.functions.timecols import hour_start, wall_clock
from dashprep.operators.charts import fixed_histogram
from dashprep.operators.combine import lookup_join
from dashprep.operators.panels import kpi_summary
from dashprep.plans.common import (bike_type_norm, closed, current_trips, duration_s, fare_eur,
                                   station_labels, with_station_district)
from dashprep.plans.stations import with_exact_median
from dashprep.plans.weather import latest_weather
from dashprep.session import checkpoint_root, fresh_folder
from dashprep.sources.files import read_table, write_table
from dashprep.sources.tables import TableSet


@dataclass(frozen=True)
class Selection:
    """What the user picked: a half-open start-time range, bike types and
    optionally districts (cleaned names)."""
    start: datetime = datetime(2026, 1, 1)
    end: datetime = datetime(2026, 7, 1)
    bike_types: Sequence[str] = ("classic", "electric")
    districts: Sequence[str] | None = None
    label: str = field(default="default")


def selected_trips(trips: DataFrame, stations: DataFrame, sel: Selection) -> DataFrame:
    cur = with_station_district(current_trips(trips), stations).withColumn("bike_type", bike_type_norm())
    cur = cur.where(F.col("bike_type").isin(list(sel.bike_types))
                    & (F.col("started_at") >= wall_clock(sel.start)) & (F.col("started_at") < wall_clock(sel.end)))
    if sel.districts is not None:
        cur = cur.where(F.col("district").isin(list(sel.districts)))
    return cur.withColumns({"fare_eur": fare_eur(), "duration_s": F.when(closed(), duration_s())})


def panels(spark: SparkSession, t: TableSet, sel: Selection) -> dict[str, DataFrame]:
    """Every panel table for ``sel``.  The selected trips are checkpointed
    once (a reliable checkpoint in the shared folder) and reused."""
    checkpoint_root(spark)
    chosen = selected_trips(t.trips, t.stations, sel).checkpoint(eager=True)
    span = sel.end - sel.start
    before = current_trips(t.trips).where(
        F.col("started_at").between(wall_clock(sel.start - span), wall_clock(sel.end))
        & bike_type_norm().isin(list(sel.bike_types)))
    if sel.districts is not None:
        before = with_station_district(before, t.stations).where(F.col("district").isin(list(sel.districts)))
    summary = chosen.groupBy("district", "bike_type").agg(
        F.count(F.lit(1)).alias("n_trips"), F.count_distinct("rider_id").alias("n_riders"),
        F.sum("fare_eur").cast("decimal(18,2)").alias("revenue_eur"),
        F.avg("duration_s").alias("mean_duration_s"))
    summary = with_exact_median(summary, chosen, "duration_s", ["district", "bike_type"], "median_duration_s")
    minutes = chosen.where(F.col("duration_s").isNotNull()).select((F.col("duration_s") / 60.0).alias("m"))
    kpis = kpi_summary(before, "started_at", (sel.start, sel.end), (sel.start - span, sel.start),
                       {"trips": ("count", F.lit(1)), "active_riders": ("count_distinct", F.col("rider_id")),
                        "revenue_eur": ("sum", fare_eur()),
                        "mean_duration_min": ("mean", F.when(closed(), duration_s() / 60.0))})
    routes = (chosen.where(F.col("start_station_id").isNotNull() & F.col("end_station_id").isNotNull())
              .groupBy("start_station_id", "end_station_id").agg(F.count(F.lit(1)).alias("n_trips")))
    order = [F.col("n_trips").desc(), F.col("start_station_id"), F.col("end_station_id")]
    top = routes.orderBy(*order).limit(20)
    top = top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "*")
    names = t.stations.select("station_id", "lat", "lon").join(
        station_labels(t.stations).select("station_id", "name_clean"), "station_id")
    dep = chosen.groupBy(F.col("start_station_id").alias("station_id")).agg(F.count(F.lit(1)).alias("departures"))
    arr = (chosen.where(F.col("ended_at").isNotNull())
           .groupBy(F.col("end_station_id").alias("station_id")).agg(F.count(F.lit(1)).alias("arrivals")))
    station_map = (names.join(dep, "station_id", "left").join(arr, "station_id", "left")
                   .na.fill(0, ["departures", "arrivals"]))
    rated = t.trip_feedback.where(F.col("rating").between(1, 5)).select("trip_id", "rating")
    ratings = (chosen.select("trip_id", F.col("start_station_id").alias("station_id")).join(rated, "trip_id")
               .groupBy("station_id").agg(F.count(F.lit(1)).alias("n_rated"),
                                          F.avg("rating").alias("mean_rating")))
    hourly = chosen.groupBy(hour_start("started_at").alias("obs_at")).agg(F.count(F.lit(1)).alias("departures"))
    weather = latest_weather(t.weather_hourly).where(
        (F.col("obs_at") >= wall_clock(sel.start)) & (F.col("obs_at") < wall_clock(sel.end)))
    demand = (lookup_join(weather, hourly, ["obs_at"], how="left", null_safe=False)
              .groupBy("condition").agg(F.count(F.lit(1)).alias("n_hours"),
                                        F.sum(F.coalesce("departures", F.lit(0))).alias("total_departures")))
    plans = t.riders.select("rider_id", norm_category("plan").alias("plan"))
    rider_plans = (lookup_join(chosen.select("rider_id", "fare_eur"), plans, ["rider_id"], null_safe=False)
                   .groupBy("plan").agg(F.count(F.lit(1)).alias("n_trips"),
                                        F.count_distinct("rider_id").alias("n_riders"),
                                        F.sum("fare_eur").cast("decimal(18,2)").alias("revenue_eur")))
    return {
        "district_summary": summary,
        "duration_histogram": fixed_histogram(minutes, "m", 0.0, 120.0, 4.0),
        "kpis": kpis,
        "top_routes": top,
        "station_map": station_map,
        "station_ratings": ratings,
        "weather_demand": demand,
        "rider_plans": rider_plans,
    }


def refresh(spark: SparkSession, base_dir: str, sel: Selection, root: str) -> DataFrame:
    """Write every panel below ``root`` and then a manifest naming them.

    Readers look for the manifest: a folder without one is an unfinished
    refresh, so all panels of a selection appear together.
    """
    t = TableSet(spark, base_dir)
    entries = []
    for name, df in panels(spark, t, sel).items():
        path = f"{root}/{name}"
        write_table(df, path, "parquet")
        entries.append((name, read_table(spark, path, "parquet").count(), path))
    manifest = spark.createDataFrame(entries, "panel string, n_rows bigint, path string").withColumns(
        {"selection": F.lit(sel.label), "published_at": F.current_timestamp()})
    write_table(manifest.coalesce(1), f"{root}/_manifest", "json")
    return read_table(spark, f"{root}/_manifest", "json",
                      schema="panel string, n_rows bigint, path string, selection string, "
                             "published_at timestamp")


def dashboard_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Refresh all panels for the default selection (first half of 2026,
    classic and electric bikes) into a new folder; returns the manifest."""
    return refresh(spark, base_dir, Selection(), fresh_folder(spark, "dashboard"))
