"""Station and district jobs: cleaned registry, map points, district
summaries, origin-destination flows and filter choices."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dashprep.functions.text import clean_label, norm_category
from dashprep.functions.timecols import month_start, wall_clock
from dashprep.operators.charts import category_shares
from dashprep.operators.combine import lookup_join
from dashprep.operators.clean import filter_rows
from dashprep.operators.ordered import period_change, resample
from dashprep.operators.panels import filter_options
from dashprep.operators.quantiles import exact_quantiles
from dashprep.operators.summarize import subtotals
from dashprep.operators.ordered import top_n
from dashprep.plans.common import (SQL_BIKE_TYPE, SQL_CLEAN_DISTRICT, SQL_CLEAN_NAME, SQL_CLOSED,
                                   SQL_CURRENT_TRIPS, SQL_DURATION, SQL_FARE, SQL_STATION_DISTRICTS,
                                   SQL_VALID_DISTANCE, bike_type_norm, closed, current_trips,
                                   duration_s, fare_eur, station_labels, valid_distance,
                                   with_station_district)
from dashprep.sources.tables import TableSet


def clean_station_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Station names and districts normalized for display and grouping."""
    return TableSet(spark, base_dir).stations.transform(station_labels)


def station_map_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Located stations with cleaned name, capacity, departures and arrivals."""
    t = TableSet(spark, base_dir)
    cur = current_trips(t.trips)
    dep = cur.groupBy(F.col("start_station_id").alias("station_id")).agg(
        F.count(F.lit(1)).alias("departures"))
    arr = cur.where(F.col("ended_at").isNotNull()).groupBy(
        F.col("end_station_id").alias("station_id")).agg(F.count(F.lit(1)).alias("arrivals"))
    st = t.stations.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()
                          & ~((F.col("lat") == 0) & (F.col("lon") == 0)))
    pts = st.select("station_id", clean_label("name").alias("name_clean"), "lat", "lon", "capacity")
    out = pts.join(dep, "station_id", "left").join(arr, "station_id", "left")
    return out.select("station_id", "name_clean", "lat", "lon", "capacity",
                      F.coalesce("departures", F.lit(0)).alias("departures"),
                      F.coalesce("arrivals", F.lit(0)).alias("arrivals"))


def top_stations_per_district(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five busiest registered stations of each district by departures."""
    t = TableSet(spark, base_dir)
    dep = current_trips(t.trips).groupBy(F.col("start_station_id").alias("station_id")).agg(
        F.count(F.lit(1)).alias("n_departures"))
    st = t.stations.select("station_id", clean_label("district").alias("district"))
    joined = st.join(dep, "station_id", "left").withColumn(
        "n_departures", F.coalesce("n_departures", F.lit(0)))
    ranked = top_n(joined, ["district"], [F.col("n_departures").desc(), F.col("station_id").asc()], 5)
    return ranked.select("district", "rank", "station_id", "n_departures")


def _current_with_district(spark: SparkSession, base_dir: str) -> DataFrame:
    t = TableSet(spark, base_dir)
    return with_station_district(current_trips(t.trips), t.stations)


def district_revenue_shares(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue share of the top eight start districts plus a remainder row."""
    cur = _current_with_district(spark, base_dir).select("district", fare_eur().alias("fare_eur"))
    out = category_shares(cur, "district", F.coalesce(F.sum("fare_eur"), F.lit(0)), 8,
                          value_col="revenue_eur", value_type="decimal(18,2)")
    return out.select("district", "rank", "is_other", "revenue_eur", "share")


def district_station_subtotals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trips and revenue per start station, district subtotals, grand total."""
    cur = _current_with_district(spark, base_dir).select("district", "start_station_id",
                                                        fare_eur().alias("fare_eur"))
    out = subtotals(cur, ["district", "start_station_id"],
                    [F.count(F.lit(1)).alias("n_trips"),
                     F.sum("fare_eur").cast("decimal(18,2)").alias("revenue_eur")])
    return out.select("level", "district", "start_station_id", "n_trips", "revenue_eur")


def with_exact_median(summary: DataFrame, rows: DataFrame, value: str, by: list[str],
                      name: str) -> DataFrame:
    """Join the exact median of ``value`` per group onto a grouped summary
    (null when the group has no value)."""
    med = exact_quantiles(rows, value, by, [0.5], [name]).drop("n")
    return lookup_join(summary, med, by, how="left")


def district_summary_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """First half of 2026, classic and electric bikes: trips, riders,
    revenue and durations per start district and bike type."""
    cur = _current_with_district(spark, base_dir).withColumn("bike_type", bike_type_norm())
    sel = filter_rows(cur, isin={"bike_type": ["classic", "electric"]})
    sel = sel.where((F.col("started_at") >= wall_clock(datetime(2026, 1, 1)))
                    & (F.col("started_at") < wall_clock(datetime(2026, 7, 1))))
    sel = sel.withColumn("__d", F.when(closed(), duration_s()))
    summary = sel.groupBy("district", "bike_type").agg(
        F.count(F.lit(1)).alias("n_trips"),
        F.count_distinct("rider_id").alias("n_riders"),
        F.sum(fare_eur()).cast("decimal(18,2)").alias("revenue_eur"),
        F.avg("__d").alias("mean_duration_s"))
    out = with_exact_median(summary, sel, "__d", ["district", "bike_type"], "median_duration_s")
    return out.select("district", "bike_type", "n_trips", "n_riders", "revenue_eur", "mean_duration_s",
                      "median_duration_s")


def trip_stats_by_district(spark: SparkSession, base_dir: str) -> DataFrame:
    """Duration and distance statistics of closed trips per district and bike type."""
    cur = (_current_with_district(spark, base_dir).where(closed())
           .withColumns({"bike_type": bike_type_norm(), "__d": duration_s()}))
    d = F.col("__d")
    km = F.when(valid_distance(), F.col("distance_m") / 1000.0)
    summary = cur.groupBy("district", "bike_type").agg(
        F.count(F.lit(1)).alias("n_trips"),
        F.count_distinct("rider_id").alias("n_riders"),
        F.avg(d).alias("mean_s"), F.min(d).alias("min_s"),
        F.max(d).alias("max_s"), F.stddev_samp(d).alias("stddev_s"), F.sum(km).alias("total_km"))
    out = with_exact_median(summary, cur, "__d", ["district", "bike_type"], "median_s")
    return out.select("district", "bike_type", "n_trips", "n_riders", "mean_s", "median_s", "min_s",
                      "max_s", "stddev_s", "total_km")


def monthly_trip_change(spark: SparkSession, base_dir: str) -> DataFrame:
    """Month-over-month departures per start district over 2025-2026."""
    cur = _current_with_district(spark, base_dir).where(F.year("started_at").isin(2025, 2026))
    monthly = cur.select("district", month_start("started_at").alias("month"))
    series = resample(monthly, "month", "1 month", [], by=["district"], count_col="n_trips",
                      lo=F.lit(date(2025, 1, 1)), hi=F.lit(date(2026, 12, 1)))
    out = period_change(series, "n_trips", ["district"], ["month"])
    return out.select("district", "month", "n_trips", F.col("change").cast("bigint").alias("change"),
                      "pct_change")


def od_district_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trips between start and end districts with each flow's share of its origin."""
    t = TableSet(spark, base_dir)
    cur = with_station_district(current_trips(t.trips), t.stations, "start_station_id", "start_district")
    cur = with_station_district(cur, t.stations, "end_station_id", "end_district")
    pairs = cur.groupBy("start_district", "end_district").agg(F.count(F.lit(1)).alias("n_trips"))
    origin = F.sum("n_trips").over(Window.partitionBy("start_district"))
    return pairs.withColumn("share_of_origin", F.col("n_trips") / origin)


def trips_with_stations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every current trip with its start station's stored details."""
    t = TableSet(spark, base_dir)
    st = t.stations.select(F.col("station_id").alias("start_station_id"),
                           F.col("name").alias("station_name"), "district", "capacity")
    out = lookup_join(current_trips(t.trips), st, ["start_station_id"], how="left", null_safe=False)
    return out.select("trip_id", "start_station_id", "started_at", "station_name", "district", "capacity")


def filter_choices(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten most frequent values of the bike type, district and plan filters."""
    t = TableSet(spark, base_dir)
    return filter_options([
        ("bike_type", current_trips(t.trips), bike_type_norm()),
        ("district", t.stations, norm_category(clean_label("district"))),
        ("plan", t.riders, norm_category("plan")),
    ], 10)


def demand_anomalies(trips: DataFrame, stations: DataFrame, weeks: int = 8) -> DataFrame:
    """How unusual each day's departures were per start district.

    A day is compared with the same weekday of the ``weeks`` weeks before,
    days without trips included; earlier days have no usual value.
    """
    daily = with_station_district(current_trips(trips), stations).select("district", F.to_date("started_at").alias("day"))
    first, last = daily.agg(F.min("day"), F.max("day")).first()
    series = resample(daily, "day", "1 day", [], by=["district"], count_col="n_departures", lo=F.lit(first), hi=F.lit(last))
    earlier = Window.partitionBy("district", F.weekday("day")).orderBy("day").rowsBetween(-weeks, -1)
    full = F.date_diff("day", F.lit(first)) >= 7 * weeks
    usual, spread = F.avg("n_departures").over(earlier), F.stddev_samp("n_departures").over(earlier)
    scored = series.withColumns({"usual": F.when(full, usual), "spread": F.when(full, spread)})
    return scored.select("district", "day", "n_departures", "usual", "spread", F.try_divide(
        F.col("n_departures") - F.col("usual"), F.nullif(F.col("spread"), F.lit(0.0))).alias("score"))


def daily_demand_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily departures per start district with a score of how unusual they were."""
    t = TableSet(spark, base_dir)
    return demand_anomalies(t.trips, t.stations)


# ------------------------------------------------- reference SQL (DuckDB)

_CUR = SQL_CURRENT_TRIPS
_SD = SQL_STATION_DISTRICTS
_CURD = (f"{_CUR}, {_SD}, cd AS (SELECT cur.*, sd.district FROM cur "
         "LEFT JOIN sd ON cur.start_station_id = sd.station_id)")

CLEAN_STATION_NAMES_SQL = f"""
SELECT station_id, {SQL_CLEAN_NAME} AS name_clean, {SQL_CLEAN_DISTRICT} AS district_clean
FROM stations"""

STATION_MAP_POINTS_SQL = f"""
WITH {_CUR},
     dep AS (SELECT start_station_id AS sid, count(*) AS n FROM cur GROUP BY 1),
     arr AS (SELECT end_station_id AS sid, count(*) AS n FROM cur WHERE ended_at IS NOT NULL GROUP BY 1)
SELECT station_id, {SQL_CLEAN_NAME} AS name_clean, lat, lon, capacity,
       coalesce(dep.n, 0) AS departures, coalesce(arr.n, 0) AS arrivals
FROM stations LEFT JOIN dep ON dep.sid = station_id LEFT JOIN arr ON arr.sid = station_id
WHERE lat IS NOT NULL AND lon IS NOT NULL AND NOT (lat = 0 AND lon = 0)"""

TOP_STATIONS_PER_DISTRICT_SQL = f"""
WITH {_CUR}, {_SD},
     dep AS (SELECT start_station_id AS sid, count(*) AS n FROM cur GROUP BY 1),
     r AS (SELECT district, station_id, coalesce(dep.n, 0) AS n_departures,
                  row_number() OVER (PARTITION BY district ORDER BY coalesce(dep.n, 0) DESC, station_id)
                    AS rank
           FROM sd LEFT JOIN dep ON dep.sid = station_id)
SELECT district, CAST(rank AS INT) AS rank, station_id, n_departures FROM r WHERE rank <= 5"""

DISTRICT_REVENUE_SHARES_SQL = f"""
WITH {_CURD},
     per AS (SELECT district, CAST(coalesce(sum({SQL_FARE}), 0) AS DECIMAL(18,2)) AS revenue FROM cd
             GROUP BY 1),
     r AS (SELECT *, row_number() OVER (ORDER BY revenue DESC, district ASC NULLS LAST) AS rn FROM per),
     tot AS (SELECT sum(revenue) AS total FROM per),
     rows_ AS (SELECT district, CAST(rn AS INT) AS rank, false AS is_other, revenue FROM r WHERE rn <= 8
               UNION ALL
               SELECT NULL, NULL, true, CAST(sum(revenue) AS DECIMAL(18,2)) FROM r WHERE rn > 8
               HAVING count(*) > 0)
SELECT district, rank, is_other, revenue AS revenue_eur,
       CAST(revenue AS DOUBLE) / nullif(CAST((SELECT total FROM tot) AS DOUBLE), 0) AS share
FROM rows_"""

DISTRICT_STATION_SUBTOTALS_SQL = f"""
WITH {_CURD}
SELECT CAST(bit_count(grouping(district, start_station_id)) AS INT) AS level, district,
       start_station_id, count(*) AS n_trips, CAST(sum({SQL_FARE}) AS DECIMAL(18,2)) AS revenue_eur
FROM cd GROUP BY ROLLUP (district, start_station_id)"""

DISTRICT_SUMMARY_PANEL_SQL = f"""
WITH {_CURD},
     v AS (SELECT district, {SQL_BIKE_TYPE} AS bike_type, rider_id, {SQL_FARE} AS fare,
                  CASE WHEN {SQL_CLOSED} THEN {SQL_DURATION} END AS d
           FROM cd WHERE started_at >= TIMESTAMP '2026-01-01' AND started_at < TIMESTAMP '2026-07-01')
SELECT district, bike_type, count(*) AS n_trips, count(DISTINCT rider_id) AS n_riders,
       CAST(sum(fare) AS DECIMAL(18,2)) AS revenue_eur, avg(d) AS mean_duration_s,
       quantile_cont(d, 0.5) AS median_duration_s
FROM v WHERE bike_type IN ('classic', 'electric') GROUP BY 1, 2"""

TRIP_STATS_BY_DISTRICT_SQL = f"""
WITH {_CURD},
     v AS (SELECT district, {SQL_BIKE_TYPE} AS bike_type, rider_id, {SQL_DURATION} AS d,
                  CASE WHEN {SQL_VALID_DISTANCE} THEN distance_m / 1000.0 END AS km
           FROM cd WHERE {SQL_CLOSED})
SELECT district, bike_type, count(*) AS n_trips, count(DISTINCT rider_id) AS n_riders, avg(d) AS mean_s,
       quantile_cont(d, 0.5) AS median_s, min(d) AS min_s, max(d) AS max_s, stddev_samp(d) AS stddev_s,
       sum(km) AS total_km
FROM v GROUP BY 1, 2"""

MONTHLY_TRIP_CHANGE_SQL = f"""
WITH {_CURD},
     v AS (SELECT district, CAST(date_trunc('month', started_at) AS DATE) AS month FROM cd
           WHERE year(started_at) IN (2025, 2026)),
     ds AS (SELECT DISTINCT district FROM v),
     months AS (SELECT CAST(generate_series AS DATE) AS month
                FROM generate_series(DATE '2025-01-01', DATE '2026-12-01', INTERVAL 1 MONTH)),
     grid AS (SELECT district, month FROM ds, months),
     cnt AS (SELECT district, month, count(*) AS n FROM v GROUP BY 1, 2),
     s AS (SELECT grid.district, grid.month, coalesce(cnt.n, 0) AS n_trips FROM grid
           LEFT JOIN cnt ON grid.district IS NOT DISTINCT FROM cnt.district AND grid.month = cnt.month)
SELECT district, month, n_trips,
       n_trips - lag(n_trips) OVER (PARTITION BY district ORDER BY month) AS change,
       (n_trips - lag(n_trips) OVER (PARTITION BY district ORDER BY month))
         / nullif(lag(n_trips) OVER (PARTITION BY district ORDER BY month), 0) AS pct_change
FROM s"""

OD_DISTRICT_MATRIX_SQL = f"""
WITH {_CUR}, {_SD},
     p AS (SELECT s1.district AS start_district, s2.district AS end_district, count(*) AS n_trips
           FROM cur LEFT JOIN sd s1 ON cur.start_station_id = s1.station_id
           LEFT JOIN sd s2 ON cur.end_station_id = s2.station_id GROUP BY 1, 2)
SELECT start_district, end_district, n_trips,
       n_trips / sum(n_trips) OVER (PARTITION BY start_district) AS share_of_origin
FROM p"""

TRIPS_WITH_STATIONS_SQL = f"""
WITH {_CUR}
SELECT trip_id, start_station_id, started_at, s.name AS station_name, s.district, s.capacity
FROM cur LEFT JOIN stations s ON cur.start_station_id = s.station_id"""

FILTER_CHOICES_SQL = f"""
WITH {_CUR}, {_SD},
     v AS (SELECT 'bike_type' AS field, {SQL_BIKE_TYPE} AS value FROM cur
           UNION ALL SELECT 'district', nullif(lower(trim(district)), '') FROM sd
           UNION ALL SELECT 'plan', nullif(lower(regexp_replace(plan, '^\\s+|\\s+$', '', 'g')), '')
           FROM riders),
     c AS (SELECT field, value, count(*) AS n FROM v WHERE value IS NOT NULL GROUP BY 1, 2),
     r AS (SELECT *, row_number() OVER (PARTITION BY field ORDER BY n DESC, value) AS rank FROM c)
SELECT field, CAST(rank AS INT) AS rank, value, n FROM r WHERE rank <= 10"""


DAILY_DEMAND_ANOMALIES_SQL = f"""
WITH {SQL_CURRENT_TRIPS}, {SQL_STATION_DISTRICTS},
     v AS (SELECT sd.district, CAST(started_at AS DATE) AS day FROM cur LEFT JOIN sd ON sd.station_id = cur.start_station_id),
     b AS (SELECT min(day) AS lo, max(day) AS hi FROM v),
     g AS (SELECT d.district, CAST(unnest(generate_series(b.lo, b.hi, INTERVAL 1 DAY)) AS DATE) AS day
           FROM (SELECT DISTINCT district FROM v) d, b),
     n AS (SELECT district, day, count(*) AS n FROM v GROUP BY 1, 2),
     s AS (SELECT g.district, g.day, coalesce(n.n, 0) AS n FROM g
           LEFT JOIN n ON n.district IS NOT DISTINCT FROM g.district AND n.day = g.day),
     u AS (SELECT s.district, s.day, s.n, avg(p.n) AS usual, stddev_samp(p.n) AS spread
           FROM s LEFT JOIN s p ON p.district IS NOT DISTINCT FROM s.district AND s.day - p.day IN (7, 14, 21, 28, 35, 42, 49, 56)
                AND s.day - (SELECT lo FROM b) >= 56 GROUP BY 1, 2, 3)
SELECT district, day, n AS n_departures, usual, spread, (n - usual) / nullif(spread, 0) AS score FROM u"""
