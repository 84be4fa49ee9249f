"""Availability jobs: what a station held when a trip began, demand lost at
empty stations, and the bikes to move between stations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dashprep.functions.timecols import duration_seconds, hour_start, month_start
from dashprep.operators.asof import asof_join
from dashprep.plans.activity import STATION_NET_FLOW_DAILY_SQL, station_net_flow_daily
from dashprep.plans.common import SQL_CURRENT_TRIPS, current_trips
from dashprep.plans.docks import DOCK_STATUS_HOURLY_SQL, distinct_readings, dock_status_hourly
from dashprep.sources.tables import TableSet

WEEKS = 4                   # of earlier outflow behind a plan


def start_availability(trips: DataFrame, readings: DataFrame) -> DataFrame:
    """Current trips with the last reading of their start station before they began."""
    known = distinct_readings(readings).where(F.col("bikes_available").isNotNull()).withColumnRenamed(
        "station_id", "start_station_id")
    asked = current_trips(trips).select("trip_id", "start_station_id", "started_at")
    found = asof_join(asked, known, ["start_station_id"], "started_at", "read_at",
                      {"reading_id": "reading_id", "bikes_available": "bikes_available",
                       "docks_available": "docks_available", "read_at": "read_at"}, ties=["reading_id"])
    return found.withColumn("reading_age_s", duration_seconds("started_at", "read_at")).drop("read_at")


def trip_start_availability(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each trip's start station last reported before the trip began."""
    t = TableSet(spark, base_dir)
    return start_availability(t.trips, t.dock_readings)


def lost_demand_estimate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Departures lost while stations stood empty, per station and month.

    An empty hour is compared with the mean of the same station, weekday and
    hour of day when there were bikes.
    """
    departures = (current_trips(TableSet(spark, base_dir).trips)
                  .groupBy(F.col("start_station_id").alias("station_id"), hour_start("started_at").alias("hour_start"))
                  .agg(F.count(F.lit(1)).alias("departures")))
    hours = (dock_status_hourly(spark, base_dir).select("station_id", "hour_start", "bikes_available")
             .join(departures, ["station_id", "hour_start"], "left")
             .withColumns({"departures": F.coalesce("departures", F.lit(0)), "month": month_start("hour_start"),
                           "slot": F.weekday("hour_start") * 24 + F.hour("hour_start")}))
    # Few (station, month, weekday, hour, departures) combinations stand for all hours.
    counts = hours.groupBy("station_id", "slot", "month", "departures").agg(
        F.count(F.lit(1)).alias("hours"), F.count_if(F.col("bikes_available") == 0).alias("empty"),
        F.count_if(F.col("bikes_available") > 0).alias("served"))
    usual = F.sum(F.col("departures") * F.col("served")).over(Window.partitionBy("station_id", "slot")) / F.nullif(
        F.sum("served").over(Window.partitionBy("station_id", "slot")), F.lit(0))
    lost = F.greatest(F.lit(0.0), F.coalesce(usual, F.lit(0.0)) - F.col("departures")) * F.col("empty")
    return counts.withColumn("lost", lost).groupBy("station_id", "month").agg(
        F.sum("hours").alias("n_hours"), F.sum("empty").alias("n_empty_hours"),
        F.sum(F.col("departures") * F.col("hours")).alias("n_departures"), F.sum("lost").alias("lost_departures"))


def station_rebalancing_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stations ranked by expected net outflow for each day, with the bikes to move.

    The expected outflow is the mean of the same weekday in the last four
    weeks; no more bikes are moved than the station has docks.
    """
    t = TableSet(spark, base_dir)
    ahead = F.explode(F.transform(F.sequence(F.lit(1), F.lit(WEEKS)), lambda week: F.date_add("day", week * 7)))
    expected = (station_net_flow_daily(spark, base_dir).select("station_id", (-F.col("net")).alias("outflow"), ahead.alias("day"))
                .groupBy("station_id", "day").agg((F.sum("outflow") / WEEKS).alias("expected_outflow")))
    day = F.to_date("started_at")
    span = t.trips.agg(F.date_add(F.min(day), 7 * WEEKS).alias("first"), F.date_add(F.max(day), 1).alias("last")).first()
    plan_days = (F.sequence(F.lit(span["first"]), F.lit(span["last"])) if span["first"] and span["first"] <= span["last"]
                 else F.array().cast("array<date>"))
    planned = (t.stations.select("station_id", "capacity", F.explode(plan_days).alias("day"))
               .join(expected, ["station_id", "day"], "left")
               .withColumn("expected_outflow", F.coalesce("expected_outflow", F.lit(0.0))))
    limit = F.when(F.col("capacity") >= 0, F.col("capacity"))
    bikes = F.when(limit.isNotNull(), F.greatest(-limit, F.least(limit, F.round("expected_outflow").cast("int"))))
    order = Window.partitionBy("day").orderBy(F.desc("expected_outflow"), "station_id")
    return planned.select("day", "station_id", F.row_number().over(order).alias("rank"), "expected_outflow", "capacity",
                          bikes.alias("bikes_to_move"))


# ------------------------------------------------- reference SQL (DuckDB)

TRIP_START_AVAILABILITY_SQL = f"""
WITH {SQL_CURRENT_TRIPS},
     r AS (SELECT DISTINCT reading_id, station_id, read_at, bikes_available, docks_available FROM dock_readings
           WHERE bikes_available IS NOT NULL),
     near AS (SELECT c.trip_id, r.* FROM cur c JOIN r ON r.station_id = c.start_station_id AND r.read_at <= c.started_at
              QUALIFY row_number() OVER (PARTITION BY c.trip_id ORDER BY r.read_at DESC, r.reading_id DESC) = 1)
SELECT c.trip_id, c.start_station_id, c.started_at, n.reading_id, n.bikes_available, n.docks_available,
       (epoch_us(c.started_at) - epoch_us(n.read_at)) / 1000000.0 AS reading_age_s
FROM cur c LEFT JOIN near n ON n.trip_id = c.trip_id"""

LOST_DEMAND_ESTIMATE_SQL = f"""
WITH s AS ({DOCK_STATUS_HOURLY_SQL}),
     {SQL_CURRENT_TRIPS},
     d AS (SELECT start_station_id AS station_id, date_trunc('hour', started_at) AS hour_start, count(*) AS n
           FROM cur GROUP BY 1, 2),
     h AS (SELECT s.station_id, s.hour_start, s.bikes_available AS bikes, coalesce(d.n, 0) AS n
           FROM s LEFT JOIN d ON d.station_id = s.station_id AND d.hour_start = s.hour_start),
     u AS (SELECT station_id, dayofweek(hour_start) AS wd, hour(hour_start) AS hd, avg(n) AS usual FROM h
           WHERE bikes > 0 GROUP BY 1, 2, 3)
SELECT h.station_id, CAST(date_trunc('month', h.hour_start) AS DATE) AS month, count(*) AS n_hours,
       count(*) FILTER (bikes = 0) AS n_empty_hours, CAST(sum(n) AS BIGINT) AS n_departures,
       coalesce(sum(greatest(0, coalesce(u.usual, 0) - n)) FILTER (bikes = 0), 0) AS lost_departures
FROM h LEFT JOIN u ON u.station_id = h.station_id AND wd = dayofweek(h.hour_start) AND hd = hour(h.hour_start)
GROUP BY 1, 2"""

STATION_REBALANCING_PLAN_SQL = f"""
WITH f AS ({STATION_NET_FLOW_DAILY_SQL}),
     days AS (SELECT CAST(unnest(generate_series(min(CAST(started_at AS DATE)) + 28, max(CAST(started_at AS DATE)) + 1,
                                                 INTERVAL 1 DAY)) AS DATE) AS day FROM trips),
     e AS (SELECT days.day, st.station_id, any_value(st.capacity) AS capacity, coalesce(sum(-f.net), 0) / 4 AS expected
           FROM days CROSS JOIN stations st LEFT JOIN f ON f.station_id = st.station_id
                AND f.day IN (days.day - 7, days.day - 14, days.day - 21, days.day - 28)
           GROUP BY 1, 2)
SELECT day, station_id, CAST(row_number() OVER (PARTITION BY day ORDER BY expected DESC, station_id) AS INT) AS rank,
       expected AS expected_outflow, capacity,
       CASE WHEN capacity >= 0 THEN greatest(-capacity, least(capacity, CAST(round(expected) AS INT))) END AS bikes_to_move
FROM e"""
