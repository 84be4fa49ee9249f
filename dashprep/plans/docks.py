"""Dock snapshot jobs: hourly availability, empty episodes, utilization
and the file export round trip."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from dashprep.functions.text import norm_category
from dashprep.functions.timecols import hour_start
from dashprep.operators.combine import concat_tables, join_tables
from dashprep.operators.ordered import period_grid, running_sum
from dashprep.session import fresh_folder
from dashprep.sources import schemas
from dashprep.sources.files import read_table, write_table
from dashprep.sources.tables import TableSet

READING_COLUMNS = ["reading_id", "station_id", "read_at", "bikes_available", "ebikes_available",
                   "docks_available", "status", "received_at"]


def distinct_readings(readings: DataFrame) -> DataFrame:
    """One row per reading_id (repeats of a reading are identical copies)."""
    return readings.dropDuplicates(["reading_id"])


def status_norm(c: str = "status"):
    """Status text trimmed and upper-cased, empty as null."""
    return F.upper(norm_category(c))


def hourly_status(readings: DataFrame) -> DataFrame:
    """Per station and hour, from its first to its last reading hour, the
    latest reading before the hour's end, carried forward through hours
    without readings.

    Readings are first reduced to the latest one per station and hour
    (partial aggregation), so the forward fill runs over one row per hour.
    """
    r = readings.where(F.col("bikes_available").isNotNull()).withColumn("hour_start", hour_start("read_at"))
    latest = r.groupBy("station_id", "hour_start").agg(F.max(F.struct(
        "read_at", "reading_id", "bikes_available", "docks_available")).alias("last"))
    grid = period_grid(latest, ["station_id"], "hour_start", "1 hour")
    filled = grid.join(latest, ["station_id", "hour_start"], "left")
    w = (Window.partitionBy("station_id").orderBy("hour_start")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    carried = filled.withColumn("last", F.last("last", ignorenulls=True).over(w))
    return carried.select("station_id", "hour_start", "last.bikes_available", "last.docks_available",
                          F.col("last.read_at").alias("last_read_at"))


def dock_status_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly availability per station with the last snapshot carried forward."""
    return hourly_status(TableSet(spark, base_dir).dock_readings)


def empty_episodes(readings: DataFrame) -> DataFrame:
    """Maximal runs of consecutive readings with no bikes, per station.

    Each reading's run is numbered by the running count of non-empty
    readings up to it (a chunked running sum, so the busiest station is
    spread over its days).  A run ends at the next non-empty reading, found
    by its own running count.
    """
    # Every snapshot names its station, so station_id serves as a plain key.
    r = distinct_readings(readings).where(F.col("bikes_available").isNotNull())
    order = [F.col("read_at"), F.col("reading_id")]
    counted = running_sum(r, ["station_id"], order,
                          {"nz_count": (F.col("bikes_available") != 0).cast("long")},
                          F.to_date("read_at"), keys_not_null=True)
    runs = (counted.where(F.col("bikes_available") == 0)
            .groupBy("station_id", "nz_count")
            .agg(F.min("read_at").alias("empty_from"), F.count(F.lit(1)).alias("n_readings")))
    ends = (counted.where(F.col("bikes_available") != 0)
            .select("station_id", (F.col("nz_count") - 1).alias("nz_count"), F.col("read_at").alias("empty_until")))
    return (runs.join(ends, ["station_id", "nz_count"], "left")
                .select("station_id", "empty_from", "empty_until", "n_readings"))


def station_empty_episodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Episodes when a station reported no bikes."""
    return empty_episodes(TableSet(spark, base_dir).dock_readings)


def station_utilization(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily empty and full shares and mean bikes per registered station."""
    t = TableSet(spark, base_dir)
    r = join_tables(distinct_readings(t.dock_readings), t.stations.select("station_id"),
                    ["station_id"], "left_semi")
    bikes, docks = F.col("bikes_available"), F.col("docks_available")
    g = r.groupBy("station_id", F.to_date("read_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.count(F.when(bikes == 0, F.lit(1))).alias("__empty"), F.count(bikes).alias("__nb"),
        F.count(F.when(docks == 0, F.lit(1))).alias("__full"), F.count(docks).alias("__nd"),
        F.avg(bikes).alias("mean_bikes"))
    share = lambda a, b: F.try_divide(F.col(a).cast("double"), F.nullif(F.col(b), F.lit(0)).cast("double"))
    return g.select("station_id", "day", "n_readings", share("__empty", "__nb").alias("empty_share"),
                    share("__full", "__nd").alias("full_share"), "mean_bikes")


def export_roundtrip(readings: DataFrame, root: str) -> DataFrame:
    """Write readings as Parquet, CSV and JSON lines, each to a new folder
    below ``root`` partitioned by reading date, and read each back with the
    declared schema.  Writing into an existing folder fails."""
    spark = readings.sparkSession
    dated = readings.withColumn("read_date", F.to_date("read_at"))
    schema = StructType(list(schemas.DOCK_READINGS.fields) + [StructField("read_date", DateType())])
    parts = []
    for fmt in ("parquet", "csv", "json"):
        path = f"{root}/{fmt}"
        write_table(dated, path, fmt, partition_by=["read_date"])
        back = read_table(spark, path, fmt, schema=schema)
        parts.append(back.select(F.lit(fmt).alias("fmt"), *READING_COLUMNS, "read_date"))
    return concat_tables(parts)


def write_read_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Station snapshots exported to three formats and read back."""
    return export_roundtrip(TableSet(spark, base_dir).dock_readings, fresh_folder(spark, "roundtrip"))


# ------------------------------------------------- reference SQL (DuckDB)

_DR = ("r AS (SELECT DISTINCT * FROM dock_readings)")

DOCK_STATUS_HOURLY_SQL = f"""
WITH {_DR},
     v AS (SELECT station_id, date_trunc('hour', read_at) AS h, read_at, reading_id, bikes_available,
                  docks_available FROM r WHERE bikes_available IS NOT NULL),
     b AS (SELECT station_id, min(h) AS lo, max(h) AS hi FROM v GROUP BY 1),
     grid AS (SELECT station_id, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS hour_start FROM b),
     pick AS (SELECT g.station_id, g.hour_start, v.bikes_available, v.docks_available, v.read_at,
                     row_number() OVER (PARTITION BY g.station_id, g.hour_start
                                        ORDER BY v.read_at DESC, v.reading_id DESC) AS rn
              FROM grid g JOIN v ON v.station_id = g.station_id AND v.read_at < g.hour_start + INTERVAL 1 HOUR)
SELECT station_id, hour_start, bikes_available, docks_available, read_at AS last_read_at
FROM pick WHERE rn = 1"""

STATION_EMPTY_EPISODES_SQL = f"""
WITH {_DR},
     v AS (SELECT station_id, read_at, reading_id, bikes_available = 0 AS empty,
                  lag(bikes_available = 0) OVER w AS prev_empty
           FROM r WHERE bikes_available IS NOT NULL
           WINDOW w AS (PARTITION BY station_id ORDER BY read_at, reading_id)),
     g AS (SELECT *, sum(CASE WHEN empty AND coalesce(NOT prev_empty, true) THEN 1 ELSE 0 END)
                       OVER (PARTITION BY station_id ORDER BY read_at, reading_id) AS grp
           FROM v),
     nxt AS (SELECT *, lead(read_at) OVER (PARTITION BY station_id ORDER BY read_at, reading_id) AS next_at,
                   lead(empty) OVER (PARTITION BY station_id ORDER BY read_at, reading_id) AS next_empty
             FROM g)
SELECT station_id, min(read_at) AS empty_from,
       max(CASE WHEN next_empty IS DISTINCT FROM true THEN next_at END) AS empty_until,
       count(*) AS n_readings
FROM nxt WHERE empty GROUP BY station_id, grp"""

STATION_UTILIZATION_SQL = f"""
WITH {_DR}
SELECT station_id, CAST(read_at AS DATE) AS day, count(*) AS n_readings,
       (count(*) FILTER (WHERE bikes_available = 0)) / nullif(count(bikes_available), 0) AS empty_share,
       (count(*) FILTER (WHERE docks_available = 0)) / nullif(count(docks_available), 0) AS full_share,
       avg(bikes_available) AS mean_bikes
FROM r WHERE station_id IN (SELECT station_id FROM stations) GROUP BY 1, 2"""

WRITE_READ_ROUNDTRIP_SQL = """
SELECT f.fmt, d.*, CAST(d.read_at AS DATE) AS read_date
FROM dock_readings d, (VALUES ('parquet'), ('csv'), ('json')) f(fmt)"""
