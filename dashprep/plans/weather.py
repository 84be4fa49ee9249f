"""Weather jobs: clean hourly observations, long form for charts, and
weather against demand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dashprep.functions.text import norm_category
from dashprep.functions.timecols import hour_start
from dashprep.operators.asof import interpolate
from dashprep.operators.clean import deduplicate, nan_to_null
from dashprep.operators.summarize import correlation_matrix, melt_table
from dashprep.plans.common import SQL_CURRENT_TRIPS, current_trips
from dashprep.sources.tables import TableSet

MEASURES = ["temp_c", "precip_mm", "wind_kmh", "humidity_pct"]


def melt_weather_measures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly weather measures in long form (NaN as null)."""
    w = TableSet(spark, base_dir).weather_hourly
    doubles = w.select("obs_at", "revision", *[nan_to_null(F.col(m).cast("double")).alias(m)
                                              for m in MEASURES])
    return melt_table(doubles, ["obs_at", "revision"], MEASURES, "measure", "value")


def latest_weather(weather: DataFrame) -> DataFrame:
    """One row per hour: the highest revision, NaN precipitation as null,
    condition trimmed and lower-cased."""
    top = deduplicate(weather, ["obs_at"], [F.col("revision").desc()])
    return top.select("obs_at", "revision", "temp_c", nan_to_null("precip_mm").alias("precip_mm"),
                      "wind_kmh", "humidity_pct", norm_category("condition").alias("condition"))


def weather_latest_revision(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean weather: the latest revision of each hour."""
    return latest_weather(TableSet(spark, base_dir).weather_hourly)


def fill_weather(weather: DataFrame) -> DataFrame:
    """One row per full hour between the first and the last observation:
    missing measures interpolated, the last known condition carried on."""
    seen = latest_weather(weather)
    first, last = F.min("obs_at"), F.max("obs_at")
    up = F.when(hour_start(first) == first, first).otherwise(hour_start(first) + F.expr("INTERVAL 1 HOUR"))
    hours = seen.agg(up.alias("lo"), hour_start(last).alias("hi")).where("lo <= hi").select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("obs_at"))
    filled = interpolate(hours, seen, "obs_at", MEASURES, ["condition"])
    observed = seen.select("obs_at", F.lit(True).alias("observed"))
    return filled.join(observed, "obs_at", "left").select(
        F.col("obs_at").alias("hour_start"), F.coalesce("observed", F.lit(False)).alias("was_observed"), *MEASURES, "condition")


def weather_gap_filling(spark: SparkSession, base_dir: str) -> DataFrame:
    """Complete hourly weather series for charts and forecasts."""
    return fill_weather(TableSet(spark, base_dir).weather_hourly)


def _hourly_demand(spark: SparkSession, base_dir: str) -> DataFrame:
    t = TableSet(spark, base_dir)
    dep = (current_trips(t.trips).groupBy(hour_start("started_at").alias("obs_at"))
           .agg(F.count(F.lit(1)).alias("departures")))
    hours = latest_weather(t.weather_hourly)
    return (hours.join(dep, "obs_at", "left")
                 .withColumn("departures", F.coalesce("departures", F.lit(0))))


def weather_demand_by_condition(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean hourly departures per weather condition."""
    h = _hourly_demand(spark, base_dir)
    return h.groupBy("condition").agg(
        F.count(F.lit(1)).alias("n_hours"), F.sum("departures").alias("total_departures"),
        (F.sum("departures") / F.count(F.lit(1))).alias("mean_departures"))


def weather_measure_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson correlations between weather measures and departures per hour."""
    h = _hourly_demand(spark, base_dir)
    return correlation_matrix(h, ["departures", "humidity_pct", "precip_mm", "temp_c", "wind_kmh"])


# ------------------------------------------------- reference SQL (DuckDB)

_LATEST = ("lw AS (SELECT obs_at, revision, temp_c, CASE WHEN isfinite(precip_mm) OR isinf(precip_mm) THEN precip_mm END "
           "AS precip_mm, wind_kmh, humidity_pct, "
           "nullif(lower(regexp_replace(condition, '^\\s+|\\s+$', '', 'g')), '') AS condition "
           "FROM weather_hourly QUALIFY row_number() OVER (PARTITION BY obs_at ORDER BY revision DESC) = 1)")
_DEMAND = (f"{SQL_CURRENT_TRIPS}, {_LATEST}, "
           "dep AS (SELECT date_trunc('hour', started_at) AS h, count(*) AS n FROM cur GROUP BY 1), "
           "hd AS (SELECT lw.*, coalesce(dep.n, 0) AS departures FROM lw LEFT JOIN dep ON dep.h = lw.obs_at)")

MELT_WEATHER_MEASURES_SQL = """
WITH w AS (SELECT obs_at, revision,
                  CASE WHEN isfinite(temp_c) OR isinf(temp_c) THEN temp_c END AS temp_c,
                  CASE WHEN isfinite(precip_mm) OR isinf(precip_mm) THEN precip_mm END AS precip_mm,
                  CASE WHEN isfinite(wind_kmh) OR isinf(wind_kmh) THEN wind_kmh END AS wind_kmh,
                  CAST(humidity_pct AS DOUBLE) AS humidity_pct FROM weather_hourly)
SELECT obs_at, revision, 'temp_c' AS measure, temp_c AS value FROM w
UNION ALL SELECT obs_at, revision, 'precip_mm', precip_mm FROM w
UNION ALL SELECT obs_at, revision, 'wind_kmh', wind_kmh FROM w
UNION ALL SELECT obs_at, revision, 'humidity_pct', humidity_pct FROM w"""

WEATHER_LATEST_REVISION_SQL = f"WITH {_LATEST} SELECT * FROM lw"

WEATHER_DEMAND_BY_CONDITION_SQL = f"""
WITH {_DEMAND}
SELECT condition, count(*) AS n_hours, CAST(sum(departures) AS BIGINT) AS total_departures,
       sum(departures) / count(*) AS mean_departures
FROM hd GROUP BY 1"""

_PAIRS = [(a, b) for i, a in enumerate(sorted(["departures", "humidity_pct", "precip_mm", "temp_c",
                                                "wind_kmh"]))
          for b in sorted(["departures", "humidity_pct", "precip_mm", "temp_c", "wind_kmh"])[i + 1:]]

WEATHER_MEASURE_CORRELATION_SQL = f"WITH {_DEMAND} " + " UNION ALL ".join(
    f"""SELECT '{a}' AS col_a, '{b}' AS col_b, count(x) AS n_pairs,
        CASE WHEN count(x) >= 2 AND var_samp(x) > 0 AND var_samp(y) > 0
             THEN covar_samp(x, y) / sqrt(var_samp(x) * var_samp(y)) END AS r
        FROM (SELECT CASE WHEN ok THEN CAST({a} AS DOUBLE) END AS x,
                     CASE WHEN ok THEN CAST({b} AS DOUBLE) END AS y
              FROM (SELECT *, {a} IS NOT NULL AND isfinite(CAST({a} AS DOUBLE)) AND {b} IS NOT NULL
                              AND isfinite(CAST({b} AS DOUBLE)) AS ok FROM hd))"""
    for a, b in _PAIRS)


def _interpolated_sql(measure: str) -> str:
    """One measure on the line between its nearest present neighbours."""
    return f"""
(SELECT CASE WHEN a.obs_at = b.obs_at THEN a.v
             ELSE a.v + (b.v - a.v) * epoch_us(h.hour_start - a.obs_at) / epoch_us(b.obs_at - a.obs_at) END
 FROM (SELECT obs_at, {measure} AS v FROM lw WHERE {measure} IS NOT NULL AND obs_at <= h.hour_start
       ORDER BY obs_at DESC LIMIT 1) a,
      (SELECT obs_at, {measure} AS v FROM lw WHERE {measure} IS NOT NULL AND obs_at >= h.hour_start
       ORDER BY obs_at LIMIT 1) b) AS {measure}"""


WEATHER_GAP_FILLING_SQL = f"""
WITH {_LATEST},
     h AS (SELECT unnest(generate_series(min(obs_at), max(obs_at), INTERVAL 1 HOUR)) AS hour_start FROM lw)
SELECT hour_start, hour_start IN (SELECT obs_at FROM lw) AS was_observed, {", ".join(map(_interpolated_sql, MEASURES))},
       (SELECT condition FROM lw WHERE condition IS NOT NULL AND obs_at <= h.hour_start
        ORDER BY obs_at DESC LIMIT 1) AS condition
FROM h"""
