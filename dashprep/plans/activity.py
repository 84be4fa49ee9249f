"""Rider and station activity over time: running totals, outings, top
rides, routes, daily flows and gap-free departure series."""

from __future__ import annotations

from datetime import timedelta

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (IntegerType, LongType, StructField, StructType,
                               TimestampNTZType)

from dashprep.functions.timecols import hour_start
from dashprep.operators.ordered import rolling_stats, resample, running_agg, running_sum, top_n
from dashprep.session import checkpoint_root
from dashprep.plans.common import (SQL_CLOSED, SQL_CURRENT_TRIPS, SQL_DURATION, SQL_FARE, closed,
                                   current_trips, duration_s, fare_eur)
from dashprep.sources.tables import TableSet

# A rider's trips belong to one outing unless more than this much time
# passes without riding.
SESSION_GAP = timedelta(minutes=30)


def _rider_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    return current_trips(TableSet(spark, base_dir).trips).where(F.col("rider_id").isNotNull())


def cumulative_trips(trips: DataFrame) -> DataFrame:
    """Running trip count and fare per rider in start order (chunked by day,
    so one very active rider does not sort in a single task)."""
    out = running_sum(trips.select("rider_id", "trip_id", "started_at", fare_eur().alias("fare")),
                      ["rider_id"], [F.col("started_at"), F.col("trip_id")],
                      {"trip_seq": F.lit(1).cast("long"), "cum_fare_eur": F.col("fare")},
                      F.to_date("started_at"), keys_not_null=True)
    return out.select("rider_id", "trip_id", "started_at", F.col("trip_seq").cast("int"),
                      F.col("cum_fare_eur").cast("decimal(18,2)"))


def cumulative_rider_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running count and spend of each rider's trips."""
    return cumulative_trips(_rider_trips(spark, base_dir))


_SESSION_SCHEMA = StructType([
    StructField("rider_id", LongType()), StructField("cluster", LongType()),
    StructField("local_no", IntegerType()), StructField("session_start", TimestampNTZType()),
    StructField("session_end", TimestampNTZType()), StructField("n_trips", LongType()),
])


def _split_bursts(batches):
    """Apply the sequential outing rule to bursts sorted by rider, burst,
    start and trip; the state carries across Arrow batches of a task."""
    key = None
    no = 0
    start = last_end = None
    n = 0
    out: list[tuple] = []

    def close():
        out.append((key[0], key[1], no, start, last_end if last_end is not None else start, n))

    for pdf in batches:
        for rider, cluster, started, ended in zip(pdf["rider_id"], pdf["cluster"], pdf["started_at"],
                                                  pdf["ended_at"]):
            if key != (rider, cluster):
                if key is not None:
                    close()
                key, no, start, last_end, n = (rider, cluster), 1, started, None, 0
            else:
                end = last_end if last_end is not None else start
                if started > end + SESSION_GAP:
                    close()
                    no, start, last_end, n = no + 1, started, None, 0
            if not pd.isna(ended):
                last_end = ended if last_end is None else max(last_end, ended)
            n += 1
        if len(out) >= 10_000:
            yield pd.DataFrame(out, columns=_SESSION_SCHEMA.fieldNames())
            out = []
    if key is not None:
        close()
    if out:
        yield pd.DataFrame(out, columns=_SESSION_SCHEMA.fieldNames())


def trip_sessions(trips: DataFrame) -> DataFrame:
    """Outings: a trip starts a new one when it begins more than 30 minutes
    after the current outing's end (its latest ended_at, or its start when
    no trip has ended yet).

    A trip that begins more than 30 minutes after every earlier trip of the
    rider has started and ended always opens an outing, so it splits the
    rider's trips into independent bursts (a chunked running maximum finds
    them).  When every trip of a burst has ended, and not before it
    started, the burst is exactly one outing and is summarized by Spark;
    only the few bursts with open or backwards trips run the sequential
    rule in Python.  Outing numbers are offset by a chunked running count
    over the bursts, so no step holds a whole rider's history in one task.
    """
    checkpoint_root(trips.sparkSession)
    t = trips.select("rider_id", "trip_id", "started_at", "ended_at")
    order = [F.col("started_at"), F.col("trip_id")]
    day = F.to_date("started_at")
    reach = F.greatest(F.col("started_at"), F.coalesce(F.col("ended_at"), F.col("started_at")))
    prior = running_agg(t, ["rider_id"], order, {"prior_reach": reach}, day, "max", inclusive=False,
                        keys_not_null=True)
    opens = F.col("prior_reach").isNull() | (
        F.col("started_at") > F.col("prior_reach") + F.expr("INTERVAL 30 MINUTES"))
    flagged = prior.withColumn("opens", opens.cast("long"))
    clustered = running_sum(flagged, ["rider_id"], order, {"cluster": F.col("opens")}, day,
                            keys_not_null=True)
    odd_trip = F.col("ended_at").isNull() | (F.col("ended_at") < F.col("started_at"))
    # Both branches below and the outing numbering read the bursts; a
    # reliable checkpoint computes them once and cuts the lineage.
    clustered = clustered.withColumn(
        "odd", F.max(odd_trip.cast("int")).over(Window.partitionBy("rider_id", "cluster"))).checkpoint()
    regular = (clustered.where(F.col("odd") == 0).groupBy("rider_id", "cluster")
               .agg(F.lit(1).alias("local_no"), F.min("started_at").alias("session_start"),
                    F.max("ended_at").alias("session_end"), F.count(F.lit(1)).alias("n_trips")))
    irregular = (clustered.where(F.col("odd") == 1)
                 .select("rider_id", "cluster", "trip_id", "started_at", "ended_at")
                 .repartition("rider_id", "cluster")
                 .sortWithinPartitions("rider_id", "cluster", "started_at", "trip_id")
                 .mapInPandas(_split_bursts, _SESSION_SCHEMA))
    local = regular.select(*_SESSION_SCHEMA.fieldNames()).unionByName(irregular)
    per_cluster = local.groupBy("rider_id", "cluster").agg(
        F.count(F.lit(1)).alias("n_sessions"), F.min("session_start").alias("cluster_start"))
    offsets = running_agg(per_cluster, ["rider_id"], [F.col("cluster")],
                          {"before": F.col("n_sessions")}, F.to_date("cluster_start"), "sum",
                          inclusive=False, keys_not_null=True)
    out = local.join(offsets.select("rider_id", "cluster", "before"), ["rider_id", "cluster"])
    return out.select("rider_id",
                      (F.coalesce(F.col("before"), F.lit(0)) + F.col("local_no")).cast("int").alias("session_no"),
                      "session_start", "session_end", "n_trips")


def rider_trip_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each rider's trips grouped into outings."""
    return trip_sessions(_rider_trips(spark, base_dir))


def longest_trips_per_rider(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each rider's three longest closed rides, ties kept."""
    t = _rider_trips(spark, base_dir).where(closed()).select("rider_id", "trip_id",
                                                             duration_s().alias("duration_s"))
    return top_n(t, ["rider_id"], [F.col("duration_s").desc()], 3, ties=True).select(
        "rider_id", "trip_id", "duration_s", "rank")


def top_routes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty most travelled station-to-station routes."""
    cur = current_trips(TableSet(spark, base_dir).trips).where(
        F.col("start_station_id").isNotNull() & F.col("end_station_id").isNotNull())
    routes = cur.groupBy("start_station_id", "end_station_id").agg(
        F.count(F.lit(1)).alias("n_trips"), F.avg(F.when(closed(), duration_s())).alias("mean_duration_s"))
    order = [F.col("n_trips").desc(), F.col("start_station_id"), F.col("end_station_id")]
    top = routes.orderBy(*order).limit(20)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "start_station_id", "end_station_id", "n_trips", "mean_duration_s")


def station_net_flow_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily departures, arrivals and net inflow per station."""
    cur = current_trips(TableSet(spark, base_dir).trips)
    dep = (cur.where(F.col("start_station_id").isNotNull())
           .groupBy(F.col("start_station_id").alias("station_id"), F.to_date("started_at").alias("day"))
           .agg(F.count(F.lit(1)).alias("departures")))
    arr = (cur.where(F.col("end_station_id").isNotNull() & F.col("ended_at").isNotNull())
           .groupBy(F.col("end_station_id").alias("station_id"), F.to_date("ended_at").alias("day"))
           .agg(F.count(F.lit(1)).alias("arrivals")))
    both = dep.join(arr, ["station_id", "day"], "full")
    d, a = F.coalesce("departures", F.lit(0)), F.coalesce("arrivals", F.lit(0))
    return both.select("station_id", "day", d.alias("departures"), a.alias("arrivals"),
                       (a - d).alias("net"))


def _station_departures(spark: SparkSession, base_dir: str) -> DataFrame:
    return current_trips(TableSet(spark, base_dir).trips).where(F.col("start_station_id").isNotNull())


def hourly_station_departures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gap-free hourly departures and mean closed duration per station."""
    dep = _station_departures(spark, base_dir).select(
        F.col("start_station_id").alias("station_id"), hour_start("started_at").alias("hour_start"),
        F.when(closed(), duration_s()).alias("d"))
    out = resample(dep, "hour_start", "1 hour", [F.avg("d").alias("mean_duration_s")],
                   by=["station_id"], count_col="n_departures")
    return out.select("station_id", "hour_start", "n_departures", "mean_duration_s")


def rolling_daily_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily departures per station with a seven-day rolling sum and mean."""
    dep = _station_departures(spark, base_dir).select(
        F.col("start_station_id").alias("station_id"), F.to_date("started_at").alias("day"))
    daily = resample(dep, "day", "1 day", [], by=["station_id"], count_col="n_departures")
    out = rolling_stats(daily, "n_departures", ["station_id"], ["day"], 7, "sum_7d", "mean_7d")
    return out.select("station_id", "day", "n_departures", F.col("sum_7d").cast("bigint"), "mean_7d")


# ------------------------------------------------- reference SQL (DuckDB)

_CUR = SQL_CURRENT_TRIPS

CUMULATIVE_RIDER_TRIPS_SQL = f"""
WITH {_CUR}
SELECT rider_id, trip_id, started_at,
       CAST(row_number() OVER w AS INT) AS trip_seq,
       CAST(sum({SQL_FARE}) OVER w AS DECIMAL(18,2)) AS cum_fare_eur
FROM cur WHERE rider_id IS NOT NULL
WINDOW w AS (PARTITION BY rider_id ORDER BY started_at, trip_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

LONGEST_TRIPS_PER_RIDER_SQL = f"""
WITH {_CUR},
     v AS (SELECT rider_id, trip_id, {SQL_DURATION} AS duration_s FROM cur
           WHERE rider_id IS NOT NULL AND {SQL_CLOSED}),
     r AS (SELECT *, CAST(rank() OVER (PARTITION BY rider_id ORDER BY duration_s DESC) AS INT) AS rank FROM v)
SELECT * FROM r WHERE rank <= 3"""

TOP_ROUTES_SQL = f"""
WITH {_CUR},
     g AS (SELECT start_station_id, end_station_id, count(*) AS n_trips,
                  avg(CASE WHEN {SQL_CLOSED} THEN {SQL_DURATION} END) AS mean_duration_s
           FROM cur WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL GROUP BY 1, 2),
     r AS (SELECT *, row_number() OVER (ORDER BY n_trips DESC, start_station_id, end_station_id) AS rn FROM g)
SELECT CAST(rn AS INT) AS rank, start_station_id, end_station_id, n_trips, mean_duration_s
FROM r WHERE rn <= 20"""

STATION_NET_FLOW_DAILY_SQL = f"""
WITH {_CUR},
     d AS (SELECT start_station_id AS station_id, CAST(started_at AS DATE) AS day, count(*) AS n FROM cur
           WHERE start_station_id IS NOT NULL GROUP BY 1, 2),
     a AS (SELECT end_station_id AS station_id, CAST(ended_at AS DATE) AS day, count(*) AS n FROM cur
           WHERE end_station_id IS NOT NULL AND ended_at IS NOT NULL GROUP BY 1, 2)
SELECT coalesce(d.station_id, a.station_id) AS station_id, coalesce(d.day, a.day) AS day,
       coalesce(d.n, 0) AS departures, coalesce(a.n, 0) AS arrivals, coalesce(a.n, 0) - coalesce(d.n, 0) AS net
FROM d FULL JOIN a ON d.station_id = a.station_id AND d.day = a.day"""

HOURLY_STATION_DEPARTURES_SQL = f"""
WITH {_CUR},
     v AS (SELECT start_station_id AS station_id, date_trunc('hour', started_at) AS h,
                  CASE WHEN {SQL_CLOSED} THEN {SQL_DURATION} END AS d
           FROM cur WHERE start_station_id IS NOT NULL),
     b AS (SELECT station_id, min(h) AS lo, max(h) AS hi FROM v GROUP BY 1),
     grid AS (SELECT station_id, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS hour_start FROM b),
     g AS (SELECT station_id, h, count(*) AS n, avg(d) AS m FROM v GROUP BY 1, 2)
SELECT grid.station_id, grid.hour_start, coalesce(g.n, 0) AS n_departures, g.m AS mean_duration_s
FROM grid LEFT JOIN g ON g.station_id = grid.station_id AND g.h = grid.hour_start"""

ROLLING_DAILY_TRIPS_SQL = f"""
WITH {_CUR},
     v AS (SELECT start_station_id AS station_id, CAST(started_at AS DATE) AS day FROM cur
           WHERE start_station_id IS NOT NULL),
     b AS (SELECT station_id, min(day) AS lo, max(day) AS hi FROM v GROUP BY 1),
     grid AS (SELECT station_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM b),
     g AS (SELECT station_id, day, count(*) AS n FROM v GROUP BY 1, 2),
     s AS (SELECT grid.station_id, grid.day, coalesce(g.n, 0) AS n_departures FROM grid
           LEFT JOIN g ON g.station_id = grid.station_id AND g.day = grid.day)
SELECT station_id, day, n_departures,
       CAST(sum(n_departures) OVER w AS BIGINT) AS sum_7d, avg(n_departures) OVER w AS mean_7d
FROM s WINDOW w AS (PARTITION BY station_id ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)"""

# Sequential outing rule, stated directly with a recursive query: each step
# carries the open outing's start, latest end and trip count to the next trip.
RIDER_TRIP_SESSIONS_SQL = f"""
WITH RECURSIVE {_CUR},
     t AS (SELECT rider_id, started_at, ended_at,
                  row_number() OVER (PARTITION BY rider_id ORDER BY started_at, trip_id) AS i
           FROM cur WHERE rider_id IS NOT NULL),
     s(rider_id, i, session_no, session_start, last_end, n) AS (
         SELECT rider_id, i, 1, started_at, ended_at, 1 FROM t WHERE i = 1
         UNION ALL
         SELECT t.rider_id, t.i,
                CASE WHEN t.started_at > coalesce(s.last_end, s.session_start) + INTERVAL 30 MINUTE
                     THEN s.session_no + 1 ELSE s.session_no END,
                CASE WHEN t.started_at > coalesce(s.last_end, s.session_start) + INTERVAL 30 MINUTE
                     THEN t.started_at ELSE s.session_start END,
                CASE WHEN t.started_at > coalesce(s.last_end, s.session_start) + INTERVAL 30 MINUTE
                     THEN t.ended_at ELSE greatest(s.last_end, t.ended_at) END,
                CASE WHEN t.started_at > coalesce(s.last_end, s.session_start) + INTERVAL 30 MINUTE
                     THEN 1 ELSE s.n + 1 END
         FROM s JOIN t ON t.rider_id = s.rider_id AND t.i = s.i + 1)
SELECT rider_id, CAST(session_no AS INT) AS session_no, min(session_start) AS session_start,
       coalesce(max(last_end), min(session_start)) AS session_end, CAST(max(n) AS BIGINT) AS n_trips
FROM s GROUP BY rider_id, session_no"""
