"""Trip jobs: record-level cleaning views, summaries and chart data over
the trip exports."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dashprep.operators.charts import (box_stats, density_grid, fixed_histogram, histogram,
                                       scatter_sample, trendline)
from dashprep.operators.clean import (date_parts, derive_columns, filter_rows, flatten_column,
                                      handle_missing, is_finite)
from dashprep.operators.combine import concat_tables, lookup_join
from dashprep.operators.panels import kpi_summary, sort_page
from dashprep.operators.summarize import (describe_columns, pivot_table, subtotals,
                                          value_counts)
from dashprep.plans.common import (bike_type_norm, closed, current_trips, duration_s, fare_eur,
                                   usable_distance, valid_distance)
from dashprep.plans.common import SQL_BIKE_TYPE as _BT
from dashprep.plans.common import SQL_CLOSED as _CLOSED
from dashprep.plans.common import SQL_CURRENT_TRIPS as _CUR
from dashprep.plans.common import SQL_DURATION as _DUR
from dashprep.plans.common import SQL_FARE as _FARE
from dashprep.plans.common import SQL_FINITE_DISTANCE as _FIN
from dashprep.plans.common import SQL_USABLE_DISTANCE as _USABLE
from dashprep.plans.common import SQL_VALID_DISTANCE as _VALID
from dashprep.sources.tables import TableSet

TRIP_COLUMNS = ["trip_id", "rider_id", "bike_id", "start_station_id", "end_station_id",
                "started_at", "ended_at", "received_at", "distance_m", "fare_text", "bike_type",
                "props"]


def _trips(spark: SparkSession, base_dir: str) -> DataFrame:
    return TableSet(spark, base_dir).trips


def _current(spark: SparkSession, base_dir: str) -> DataFrame:
    return current_trips(_trips(spark, base_dir))


# ---------------------------------------------------------------- records

def dedupe_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current trips: the latest export of each trip, all columns."""
    return _current(spark, base_dir).select(*TRIP_COLUMNS)


def parse_fare_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed fare text as an amount in euros (null when unparseable)."""
    return _trips(spark, base_dir).select("trip_id", "received_at", "fare_text",
                                          fare_eur().alias("fare_eur"))


def derived_trip_columns(trips: DataFrame) -> DataFrame:
    dur = duration_s()
    speed = F.when(usable_distance() & (dur > 0), F.col("distance_m") / dur * F.lit(3.6))
    return derive_columns(trips, {"duration_s": dur}).select(
        "trip_id", "received_at", "duration_s", (F.col("duration_s") / 60.0).alias("duration_min"),
        speed.alias("speed_kmh"))


def trip_derived_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ride duration (s, min) and average speed of every trip record."""
    return derived_trip_columns(_trips(spark, base_dir))


def filter_trip_records(trips: DataFrame, bike_types, start, end, fare_fragment: str) -> DataFrame:
    tagged = trips.withColumn("__bike_type", bike_type_norm())
    kept = filter_rows(tagged, isin={"__bike_type": bike_types},
                       between={"started_at": (start, end)},
                       contains={"fare_text": fare_fragment})
    return kept.select(*TRIP_COLUMNS)


def filter_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    """Electric and cargo trips started in March 2026 whose fare text has '€'."""
    return filter_trip_records(_trips(spark, base_dir), ["electric", "cargo"],
                               datetime(2026, 3, 1), datetime(2026, 3, 31, 23, 59, 59, 999999),
                               "€")


def fill_missing_distance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing (null or NaN) distances filled with the bike type's mean."""
    trips = _trips(spark, base_dir).select("trip_id", "received_at", "distance_m",
                                           bike_type_norm().alias("bike_type_norm"))
    filled = handle_missing(trips, ["distance_m"], "group_mean", by=["bike_type_norm"],
                            flag_suffix="__filled")
    return filled.select("trip_id", "received_at", "bike_type_norm", "distance_m",
                         F.col("distance_m__filled").alias("was_filled"))


def trip_date_parts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calendar parts of each trip's start (weekday: Monday = 0)."""
    trips = _trips(spark, base_dir).select("trip_id", "received_at", "started_at")
    return date_parts(trips, "started_at").drop("started_at")


# JSON layout of the trip properties; key names match exactly.
TRIP_PROPS_SCHEMA = ("app STRING, ver STRING, promo STRING, battery_start INT, "
                     "device STRUCT<os: STRING, model: STRING>")


def flatten_trip_props(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trip properties JSON as typed columns; broken JSON gives nulls."""
    trips = _trips(spark, base_dir).select("trip_id", "received_at", "props")
    flat = flatten_column(trips, "props", json_schema=TRIP_PROPS_SCHEMA,
                          fields={"app": "app", "ver": "ver", "promo": "promo",
                                  "battery_start": "battery_start", "device_os": "device.os",
                                  "device_model": "device.model"})
    return flat.drop("props")


def late_arrival_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily count and share of trip records received more than a day late."""
    trips = _trips(spark, base_dir)
    ref = F.coalesce(F.col("ended_at"), F.col("started_at"))
    late = F.col("received_at") > ref + F.expr("INTERVAL 24 HOURS")
    return (trips.groupBy(F.to_date("started_at").alias("day"))
                 .agg(F.count(F.lit(1)).alias("n_records"),
                      F.count(F.when(late, F.lit(1))).alias("n_late"))
                 .withColumn("late_share", F.col("n_late") / F.col("n_records")))


def quality_report(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Per check, trip rows and failing rows (one aggregate pass for the
    row checks, one grouped pass for repeats and superseded records)."""
    known = stations.select(F.col("station_id").alias("start_station_id"),
                            F.lit(True).alias("__known"))
    rows = lookup_join(trips, known, ["start_station_id"], how="left", null_safe=False)
    bt = bike_type_norm()
    checks = {
        "open_trip": F.col("ended_at").isNull(),
        "ends_before_start": F.col("ended_at").isNotNull() & (F.col("ended_at") <= F.col("started_at")),
        "bad_distance": F.col("distance_m").isNull() | F.isnan("distance_m") | (F.col("distance_m") < 0),
        "bad_fare": fare_eur().isNull(),
        "unknown_station": F.col("start_station_id").isNull() | F.col("__known").isNull(),
        "bad_bike_type": F.coalesce(~bt.isin(["classic", "electric", "cargo"]), F.lit(True)),
    }
    row_checks = rows.agg(F.array(*[
        F.struct(F.lit(name).alias("check"), F.count(F.lit(1)).alias("n_rows"),
                 F.count(F.when(test, F.lit(1))).alias("n_bad"))
        for name, test in checks.items()]).alias("c")).select(F.explode("c").alias("c")).select("c.*")
    per_version = trips.groupBy("trip_id", "received_at").agg(F.count(F.lit(1)).alias("__n"))
    latest = F.max("received_at").over(Window.partitionBy("trip_id"))
    grouped = (per_version.withColumn("__superseded", F.col("received_at") < latest)
               .agg(F.sum("__n").alias("n_rows"),
                    F.sum(F.col("__n") - 1).alias("repeated"),
                    F.sum(F.when(F.col("__superseded"), F.col("__n")).otherwise(0)).alias("superseded")))
    group_checks = grouped.select(F.explode(F.array(
        F.struct(F.lit("repeated_record").alias("check"), F.col("n_rows"), F.col("repeated").alias("n_bad")),
        F.struct(F.lit("superseded").alias("check"), F.col("n_rows"), F.col("superseded").alias("n_bad")),
    )).alias("c")).select("c.*")
    return concat_tables([row_checks, group_checks]).select(
        "check", F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce(F.col("n_bad"), F.lit(0)).cast("bigint").alias("n_bad"))


def data_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of trip records failing each basic quality check."""
    t = TableSet(spark, base_dir)
    return quality_report(t.trips, t.stations)


# --------------------------------------------------------------- summaries

def station_activity_union(spark: SparkSession, base_dir: str) -> DataFrame:
    """Departures and arrivals stacked into one station activity table."""
    cur = _current(spark, base_dir)
    dep = cur.select("trip_id", F.lit("departure").alias("kind"),
                     F.col("start_station_id").alias("station_id"), F.col("started_at").alias("ts"),
                     "rider_id")
    arr = cur.where(F.col("ended_at").isNotNull()).select(
        "trip_id", F.lit("arrival").alias("kind"), F.col("end_station_id").alias("station_id"),
        F.col("ended_at").alias("ts"), "distance_m")
    return concat_tables([dep, arr]).select("trip_id", "kind", "station_id", "ts",
                                            F.col("rider_id").cast("bigint"),
                                            F.col("distance_m").cast("double"))


def bike_type_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count and share of each bike type among current trips, null included."""
    cur = _current(spark, base_dir).select(bike_type_norm().alias("bike_type"))
    return value_counts(cur, "bike_type")


def describe_trip_measures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact summary statistics of duration, distance and fare."""
    cur = _current(spark, base_dir).select(duration_s().alias("duration_s"), "distance_m",
                                          fare_eur().cast("double").alias("fare_eur"))
    return describe_columns(cur, ["duration_s", "distance_m", "fare_eur"], exact=True)


WEEKDAY_NAMES = ["mon", "tue", "wed", "thu", "fri", "sat", "sun"]


def hour_weekday_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current trips by start hour (rows, all 24) and weekday (columns)."""
    cur = _current(spark, base_dir).select(F.hour("started_at").alias("hour"),
                                          F.weekday("started_at").alias("wd"))
    wide = pivot_table(cur, ["hour"], "wd", list(range(7)), F.count(F.lit(1)),
                       names=WEEKDAY_NAMES, fill=0)
    hours = spark.range(24).select(F.col("id").cast("int").alias("hour"))
    out = hours.join(wide, "hour", "left")
    return out.select("hour", *[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n)
                                for n in WEEKDAY_NAMES])


def calendar_revenue_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trips and revenue by year, quarter and month with subtotals."""
    cur = _current(spark, base_dir).select(
        F.year("started_at").alias("year"), F.quarter("started_at").alias("quarter"),
        F.month("started_at").alias("month"), fare_eur().alias("fare_eur"))
    out = subtotals(cur, ["year", "quarter", "month"],
                    [F.count(F.lit(1)).alias("n_trips"),
                     F.sum("fare_eur").cast("decimal(18,2)").alias("revenue_eur")])
    return out.select("level", "year", "quarter", "month", "n_trips", "revenue_eur")


# -------------------------------------------------------------- chart data

def distance_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """50 equal-width bins of trip distance between the data's min and max."""
    cur = _current(spark, base_dir).where(valid_distance()).select("distance_m")
    return histogram(cur, "distance_m", 50)


def distance_duration_heatmap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trips per 500 m x 2 minute cell (0-20 km, 0-60 min)."""
    cur = (_current(spark, base_dir).where(closed() & is_finite("distance_m"))
           .select("distance_m", (duration_s() / 60.0).alias("minutes")))
    return density_grid(cur, "distance_m", "minutes", (0.0, 20000.0, 500.0), (0.0, 60.0, 2.0))


def duration_box_by_bike_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact box-plot statistics of ride duration per bike type."""
    cur = _current(spark, base_dir).where(closed()).select(
        bike_type_norm().alias("bike_type"), duration_s().alias("duration_s"))
    return box_stats(cur, "duration_s", ["bike_type"], exact=True)


def approx_box_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Box-plot statistics of duration per start station, approximate quartiles."""
    cur = _current(spark, base_dir).where(closed() & F.col("start_station_id").isNotNull()).select(
        F.col("start_station_id").alias("station_id"), duration_s().alias("duration_s"))
    return box_stats(cur, "duration_s", ["station_id"], exact=False, accuracy=1000)


def trip_scatter_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    """A repeatable 1000-trip sample for a distance-duration scatter plot."""
    cur = _current(spark, base_dir).where(closed() & valid_distance()).select(
        "trip_id", "distance_m", duration_s().alias("duration_s"))
    return scatter_sample(cur, "trip_id", 1000, 7)


def fare_distance_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least-squares fare on distance (km) per bike type."""
    cur = _current(spark, base_dir).select(
        bike_type_norm().alias("bike_type"),
        F.when(valid_distance(), F.col("distance_m") / 1000.0).alias("x"),
        fare_eur().cast("double").alias("y"))
    return trendline(cur, "x", "y", ["bike_type"])


def duration_chart_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ride minutes of trips started in 2026 in thirty 4-minute bins."""
    cur = (_current(spark, base_dir)
           .where(closed() & (F.year("started_at") == 2026))
           .select((duration_s() / 60.0).alias("minutes")))
    return fixed_histogram(cur, "minutes", 0.0, 120.0, 4.0)


# ------------------------------------------------------------------ panels

def monthly_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """December 2026 against November 2026: trips, riders, revenue, duration."""
    cur = _current(spark, base_dir)
    return kpi_summary(
        cur, "started_at", (datetime(2026, 12, 1), datetime(2027, 1, 1)),
        (datetime(2026, 11, 1), datetime(2026, 12, 1)),
        {"trips": ("count", F.lit(1)),
         "active_riders": ("count_distinct", F.col("rider_id")),
         "revenue_eur": ("sum", fare_eur()),
         "mean_duration_min": ("mean", F.when(closed(), duration_s() / 60.0))})


def trip_page(spark: SparkSession, base_dir: str) -> DataFrame:
    """Page 3 (25 rows) of current trips by fare, highest first."""
    cur = _current(spark, base_dir).select("trip_id", fare_eur().alias("fare_eur"), "started_at")
    page = sort_page(cur, [F.col("fare_eur").desc_nulls_last(), F.col("trip_id").asc()], 3, 25)
    return page.select("page_row", "trip_id", "fare_eur", "started_at")


def dashboard_entry_page(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 50 most recently started current trips."""
    cur = _current(spark, base_dir).select("trip_id", "started_at", "ended_at", "start_station_id",
                                          "bike_type", "fare_text")
    page = sort_page(cur, [F.col("started_at").desc(), F.col("trip_id").desc()], 0, 50,
                     row_col="__row")
    return page.select((F.col("__row") + 1).cast("int").alias("row_no"), "trip_id", "started_at",
                       "ended_at", "start_station_id", "bike_type", "fare_text")


# ------------------------------------------------- reference SQL (DuckDB)


_TRIP_COLS = ", ".join(TRIP_COLUMNS)

DEDUPE_TRIPS_SQL = f"WITH {_CUR} SELECT {_TRIP_COLS} FROM cur"

PARSE_FARE_TEXT_SQL = f"SELECT trip_id, received_at, fare_text, {_FARE} AS fare_eur FROM trips"

TRIP_DERIVED_COLUMNS_SQL = f"""
SELECT trip_id, received_at, {_DUR} AS duration_s, {_DUR} / 60.0 AS duration_min,
       CASE WHEN {_USABLE} AND {_DUR} > 0 THEN distance_m / {_DUR} * 3.6 END AS speed_kmh
FROM trips"""

FILTER_TRIPS_SQL = f"""
SELECT {_TRIP_COLS} FROM trips
WHERE {_BT} IN ('electric', 'cargo')
  AND started_at BETWEEN TIMESTAMP '2026-03-01 00:00:00' AND TIMESTAMP '2026-03-31 23:59:59.999999'
  AND contains(fare_text, '€')"""

FILL_MISSING_DISTANCE_SQL = f"""
WITH t AS (SELECT trip_id, received_at, {_BT} AS bike_type_norm,
                  CASE WHEN NOT isnan(distance_m) THEN distance_m END AS d FROM trips),
     m AS (SELECT bike_type_norm, avg(d) AS mean_d FROM t GROUP BY 1)
SELECT t.trip_id, t.received_at, t.bike_type_norm, coalesce(t.d, m.mean_d) AS distance_m,
       t.d IS NULL AS was_filled
FROM t LEFT JOIN m ON t.bike_type_norm IS NOT DISTINCT FROM m.bike_type_norm"""

TRIP_DATE_PARTS_SQL = """
SELECT trip_id, received_at, CAST(year(started_at) AS INT) AS year,
       CAST(quarter(started_at) AS INT) AS quarter, CAST(month(started_at) AS INT) AS month,
       CAST(day(started_at) AS INT) AS day, CAST(isodow(started_at) - 1 AS INT) AS weekday,
       CAST(hour(started_at) AS INT) AS hour
FROM trips"""

FLATTEN_TRIP_PROPS_SQL = """
WITH p AS (SELECT trip_id, received_at,
                  CASE WHEN json_valid(props) AND json_type(props) = 'OBJECT' THEN props END AS j
           FROM trips)
SELECT trip_id, received_at, json_extract_string(j, '$.app') AS app,
       json_extract_string(j, '$.ver') AS ver, json_extract_string(j, '$.promo') AS promo,
       TRY_CAST(json_extract(j, '$.battery_start') AS INT) AS battery_start,
       json_extract_string(j, '$.device.os') AS device_os,
       json_extract_string(j, '$.device.model') AS device_model
FROM p"""

LATE_ARRIVAL_REPORT_SQL = """
SELECT CAST(started_at AS DATE) AS day, count(*) AS n_records,
       count(*) FILTER (WHERE received_at > coalesce(ended_at, started_at) + INTERVAL 24 HOUR) AS n_late,
       (count(*) FILTER (WHERE received_at > coalesce(ended_at, started_at) + INTERVAL 24 HOUR))
         / count(*) AS late_share
FROM trips GROUP BY 1"""

DATA_QUALITY_REPORT_SQL = f"""
WITH t AS (SELECT trips.*, s.station_id AS known FROM trips
           LEFT JOIN stations s ON trips.start_station_id = s.station_id),
     g AS (SELECT trip_id, received_at, count(*) AS n,
                  max(received_at) OVER (PARTITION BY trip_id) AS latest
           FROM trips GROUP BY trip_id, received_at),
     n AS (SELECT count(*) AS n_rows FROM trips)
SELECT 'open_trip' AS "check", (SELECT n_rows FROM n) AS n_rows,
       count(*) FILTER (WHERE ended_at IS NULL) AS n_bad FROM t
UNION ALL SELECT 'ends_before_start', (SELECT n_rows FROM n),
       count(*) FILTER (WHERE ended_at IS NOT NULL AND ended_at <= started_at) FROM t
UNION ALL SELECT 'bad_distance', (SELECT n_rows FROM n),
       count(*) FILTER (WHERE distance_m IS NULL OR isnan(distance_m) OR distance_m < 0) FROM t
UNION ALL SELECT 'bad_fare', (SELECT n_rows FROM n), count(*) FILTER (WHERE {_FARE} IS NULL) FROM t
UNION ALL SELECT 'unknown_station', (SELECT n_rows FROM n),
       count(*) FILTER (WHERE start_station_id IS NULL OR known IS NULL) FROM t
UNION ALL SELECT 'bad_bike_type', (SELECT n_rows FROM n),
       count(*) FILTER (WHERE {_BT} IS NULL OR {_BT} NOT IN ('classic', 'electric', 'cargo')) FROM t
UNION ALL SELECT 'repeated_record', (SELECT n_rows FROM n), CAST(sum(n - 1) AS BIGINT) FROM g
UNION ALL SELECT 'superseded', (SELECT n_rows FROM n),
       CAST(coalesce(sum(n) FILTER (WHERE received_at < latest), 0) AS BIGINT) FROM g"""

STATION_ACTIVITY_UNION_SQL = f"""
WITH {_CUR}
SELECT trip_id, 'departure' AS kind, start_station_id AS station_id, started_at AS ts, rider_id,
       CAST(NULL AS DOUBLE) AS distance_m FROM cur
UNION ALL
SELECT trip_id, 'arrival', end_station_id, ended_at, CAST(NULL AS BIGINT), distance_m
FROM cur WHERE ended_at IS NOT NULL"""

BIKE_TYPE_COUNTS_SQL = f"""
WITH {_CUR}
SELECT {_BT} AS bike_type, count(*) AS n, count(*) / sum(count(*)) OVER () AS share
FROM cur GROUP BY 1"""

DESCRIBE_TRIP_MEASURES_SQL = f"""
WITH {_CUR},
     v AS (SELECT {_DUR} AS duration_s, distance_m, CAST({_FARE} AS DOUBLE) AS fare_eur FROM cur),
     l AS (SELECT 'duration_s' AS "column", duration_s AS x FROM v
           UNION ALL SELECT 'distance_m', distance_m FROM v
           UNION ALL SELECT 'fare_eur', fare_eur FROM v),
     f AS (SELECT "column", CASE WHEN x IS NOT NULL AND isfinite(x) THEN x END AS x FROM l)
SELECT "column", count(x) AS n, count(*) - count(x) AS n_missing, avg(x) AS mean,
       stddev_samp(x) AS stddev, min(x) AS min, quantile_cont(x, 0.25) AS q1,
       quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3, max(x) AS max
FROM f GROUP BY 1"""

HOUR_WEEKDAY_PIVOT_SQL = f"""
WITH {_CUR},
     c AS (SELECT hour(started_at) AS h, isodow(started_at) - 1 AS wd FROM cur),
     hours AS (SELECT CAST(range AS INT) AS hour FROM range(24))
SELECT hour,
       count(c.h) FILTER (WHERE wd = 0) AS mon, count(c.h) FILTER (WHERE wd = 1) AS tue,
       count(c.h) FILTER (WHERE wd = 2) AS wed, count(c.h) FILTER (WHERE wd = 3) AS thu,
       count(c.h) FILTER (WHERE wd = 4) AS fri, count(c.h) FILTER (WHERE wd = 5) AS sat,
       count(c.h) FILTER (WHERE wd = 6) AS sun
FROM hours LEFT JOIN c ON c.h = hours.hour GROUP BY hour"""

CALENDAR_REVENUE_ROLLUP_SQL = f"""
WITH {_CUR},
     v AS (SELECT CAST(year(started_at) AS INT) AS year, CAST(quarter(started_at) AS INT) AS quarter,
                  CAST(month(started_at) AS INT) AS month, {_FARE} AS fare FROM cur)
SELECT CAST(bit_count(grouping(year, quarter, month)) AS INT) AS level, year, quarter, month,
       count(*) AS n_trips, CAST(sum(fare) AS DECIMAL(18,2)) AS revenue_eur
FROM v GROUP BY ROLLUP (year, quarter, month)"""

DISTANCE_HISTOGRAM_SQL = f"""
WITH {_CUR},
     v AS (SELECT distance_m AS x FROM cur WHERE {_VALID}),
     b AS (SELECT min(x) AS lo, max(x) AS hi, count(*) AS n FROM v),
     idx AS (SELECT CASE WHEN lo = hi THEN 0
                         ELSE least(CAST(floor((x - lo) / ((hi - lo) / 50.0)) AS INT), 49) END AS bin
             FROM v, b),
     cnt AS (SELECT bin, count(*) AS n FROM idx GROUP BY bin),
     grid AS (SELECT CAST(range AS INT) AS bin FROM range(50))
SELECT grid.bin, lo + grid.bin * ((hi - lo) / 50.0) AS lo,
       CASE WHEN lo = hi THEN hi ELSE lo + (grid.bin + 1) * ((hi - lo) / 50.0) END AS hi,
       coalesce(cnt.n, 0) AS n
FROM grid CROSS JOIN b LEFT JOIN cnt ON cnt.bin = grid.bin
WHERE b.n > 0 AND (grid.bin = 0 OR b.lo <> b.hi)"""

DISTANCE_DURATION_HEATMAP_SQL = f"""
WITH {_CUR},
     v AS (SELECT distance_m AS x, {_DUR} / 60.0 AS y FROM cur WHERE {_CLOSED} AND {_FIN})
SELECT CAST(least(floor(x / 500.0), 39) AS INT) AS x_bin, CAST(least(floor(y / 2.0), 29) AS INT) AS y_bin,
       count(*) AS n
FROM v WHERE x >= 0 AND x <= 20000 AND y >= 0 AND y <= 60 GROUP BY 1, 2"""

DURATION_BOX_BY_BIKE_TYPE_SQL = f"""
WITH {_CUR},
     v AS (SELECT {_BT} AS bike_type, {_DUR} AS d FROM cur WHERE {_CLOSED}),
     q AS (SELECT bike_type, count(*) AS n, quantile_cont(d, 0.25) AS q1, quantile_cont(d, 0.5) AS median,
                  quantile_cont(d, 0.75) AS q3 FROM v GROUP BY 1)
SELECT q.bike_type, n, q1, median, q3, q3 - q1 AS iqr,
       min(d) FILTER (WHERE d >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
       max(d) FILTER (WHERE d <= q3 + 1.5 * (q3 - q1)) AS whisker_high,
       count(*) FILTER (WHERE d < q1 - 1.5 * (q3 - q1) OR d > q3 + 1.5 * (q3 - q1)) AS n_outliers
FROM q JOIN v ON q.bike_type IS NOT DISTINCT FROM v.bike_type
GROUP BY q.bike_type, n, q1, median, q3"""

TRIP_SCATTER_SAMPLE_SQL = f"""
WITH {_CUR}
SELECT trip_id, distance_m, {_DUR} AS duration_s FROM cur
WHERE {_CLOSED} AND {_VALID}
ORDER BY md5('7:' || CAST(trip_id AS VARCHAR)), trip_id LIMIT 1000"""

FARE_DISTANCE_TREND_SQL = f"""
WITH {_CUR},
     v AS (SELECT {_BT} AS bike_type, CASE WHEN {_VALID} THEN distance_m / 1000.0 END AS x,
                  CAST({_FARE} AS DOUBLE) AS y FROM cur),
     w AS (SELECT bike_type, CASE WHEN x IS NOT NULL AND y IS NOT NULL THEN x END AS x,
                  CASE WHEN x IS NOT NULL AND y IS NOT NULL THEN y END AS y FROM v),
     g AS (SELECT bike_type, count(x) AS n, covar_pop(x, y) AS cxy, var_pop(x) AS vx, var_pop(y) AS vy,
                  avg(x) AS mx, avg(y) AS my FROM w GROUP BY 1)
SELECT bike_type, n,
       CASE WHEN n >= 2 AND vx > 0 THEN cxy / vx END AS slope,
       CASE WHEN n >= 2 AND vx > 0 THEN my - (cxy / vx) * mx END AS intercept,
       CASE WHEN n >= 2 AND vx > 0 AND vy > 0 THEN cxy * cxy / (vx * vy) END AS r2
FROM g"""

DURATION_CHART_PANEL_SQL = f"""
WITH {_CUR},
     v AS (SELECT {_DUR} / 60.0 AS m FROM cur WHERE {_CLOSED} AND year(started_at) = 2026),
     cnt AS (SELECT CAST(least(floor(m / 4.0), 29) AS INT) AS bin, count(*) AS n FROM v
             WHERE m >= 0 AND m <= 120 GROUP BY 1),
     grid AS (SELECT CAST(range AS INT) AS bin FROM range(30))
SELECT grid.bin, grid.bin * 4.0 AS lo, (grid.bin + 1) * 4.0 AS hi, coalesce(cnt.n, 0) AS n
FROM grid LEFT JOIN cnt ON cnt.bin = grid.bin"""

MONTHLY_KPIS_SQL = f"""
WITH {_CUR},
     v AS (SELECT started_at >= TIMESTAMP '2026-12-01' AS is_cur, rider_id, {_FARE} AS fare,
                  CASE WHEN {_CLOSED} THEN {_DUR} / 60.0 END AS minutes
           FROM cur WHERE started_at >= TIMESTAMP '2026-11-01' AND started_at < TIMESTAMP '2027-01-01'),
     a AS (SELECT 'trips' AS metric, CAST(count(*) FILTER (WHERE is_cur) AS DOUBLE) AS current,
                  CAST(count(*) FILTER (WHERE NOT is_cur) AS DOUBLE) AS previous FROM v
           UNION ALL SELECT 'active_riders', CAST(count(DISTINCT rider_id) FILTER (WHERE is_cur) AS DOUBLE),
                  CAST(count(DISTINCT rider_id) FILTER (WHERE NOT is_cur) AS DOUBLE) FROM v
           UNION ALL SELECT 'revenue_eur', coalesce(CAST(sum(fare) FILTER (WHERE is_cur) AS DOUBLE), 0),
                  coalesce(CAST(sum(fare) FILTER (WHERE NOT is_cur) AS DOUBLE), 0) FROM v
           UNION ALL SELECT 'mean_duration_min', avg(minutes) FILTER (WHERE is_cur),
                  avg(minutes) FILTER (WHERE NOT is_cur) FROM v)
SELECT metric, current, previous, current - previous AS change,
       (current - previous) / nullif(previous, 0) AS pct_change
FROM a"""

TRIP_PAGE_SQL = f"""
WITH {_CUR},
     o AS (SELECT trip_id, {_FARE} AS fare_eur, started_at,
                  row_number() OVER (ORDER BY {_FARE} DESC NULLS LAST, trip_id ASC) - 1 AS pos FROM cur)
SELECT CAST(pos - 75 AS INT) AS page_row, trip_id, fare_eur, started_at FROM o
WHERE pos >= 75 AND pos < 100"""

DASHBOARD_ENTRY_PAGE_SQL = f"""
WITH {_CUR},
     o AS (SELECT *, row_number() OVER (ORDER BY started_at DESC, trip_id DESC) AS rn FROM cur)
SELECT CAST(rn AS INT) AS row_no, trip_id, started_at, ended_at, start_station_id, bike_type, fare_text
FROM o WHERE rn <= 50"""
