"""Streaming dashboard jobs over arriving trip and dock exports.

Each job reads a folder that receives Parquet export files in
``received_at`` order, notes its progress in the checkpoint folder, and can be
stopped and restarted at any time: results after a restart equal those of
an uninterrupted run.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dashprep.functions.timecols import hour_start
from dashprep.operators.combine import lookup_join
from dashprep.plans.common import fare_eur, station_labels
from dashprep.plans.docks import READING_COLUMNS, status_norm
from dashprep.sources import schemas
from dashprep.streaming.tables import compact, read_earlier, read_latest, start_upsert, write_batch

TRIP_COLUMNS = [f.name for f in schemas.TRIPS.fields]
TRIP_KEY = (["trip_id"], ["received_at"])       # records of a trip, and which of them is newer
STATION_KEY = (["station_id"], ["read_at", "reading_id"])


def read_trip_stream(spark: SparkSession, source: str, files_per_batch: int = 1) -> DataFrame:
    """Trip export files as a stream, with the declared schema."""
    return (spark.readStream.schema(schemas.TRIPS).option("maxFilesPerTrigger", files_per_batch)
            .parquet(source))


def read_reading_stream(spark: SparkSession, source: str, bytes_per_batch: int = 1 << 30) -> DataFrame:
    """Dock snapshot files as a stream, with the declared schema.

    Files that have arrived are taken together, up to about
    ``bytes_per_batch``: a batch has fixed costs, whatever its size.
    """
    return (spark.readStream.schema(schemas.DOCK_READINGS)
            .option("maxBytesPerTrigger", bytes_per_batch).parquet(source))


# ------------------------------------------------------------ current trips

def start_current_trips(spark: SparkSession, source: str, table: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Maintain the current-trip table: the record with the greatest
    received_at per trip_id; late, older records are ignored."""
    return start_upsert(read_trip_stream(spark, source), table, *TRIP_KEY, checkpoint, trigger or {"availableNow": True})


def read_current_trips(spark: SparkSession, table: str) -> DataFrame:
    return read_latest(spark, table, *TRIP_KEY).select(*TRIP_COLUMNS)


# ------------------------------------------------------------ bike locations

def start_bike_locations(spark: SparkSession, source: str, table: str, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Maintain where and when each trip's bike was taken and docked.

    One record is kept per trip, not per bike: a later record can move a trip
    to another time or bike, and the bike's trip before it then counts again.
    """
    moves = read_trip_stream(spark, source).select("trip_id", "received_at", "bike_id", "started_at", "ended_at", "end_station_id")
    return start_upsert(moves, table, *TRIP_KEY, checkpoint, trigger or {"availableNow": True})


def read_bike_locations(spark: SparkSession, table: str) -> DataFrame:
    """Each bike's latest trip: whether it is in use, else where it was docked and since when."""
    last = read_latest(spark, table, *TRIP_KEY).groupBy("bike_id").agg(
        F.max(F.struct("started_at", "trip_id", "ended_at", "end_station_id")).alias("last")).select("bike_id", "last.*")
    in_use = F.col("ended_at").isNull()
    return last.select("bike_id", "trip_id", "started_at", in_use.alias("in_use"),
                       F.when(~in_use, F.col("end_station_id")).alias("station_id"), F.col("ended_at").alias("since"))


def compact_trip_table(spark: SparkSession, table: str) -> list[str]:
    """Merge a table that one of the trip streams maintains; see ``tables.compact``."""
    return compact(spark, table, *TRIP_KEY)


# ---------------------------------------------------- live station status

def start_station_status(spark: SparkSession, source: str, table: str, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Latest reading (greatest read_at, then reading_id) per station among
    readings with a bike count; late readings count, older never win."""
    stream = read_reading_stream(spark, source).where(F.col("bikes_available").isNotNull())
    return start_upsert(stream.select(*READING_COLUMNS), table, *STATION_KEY, checkpoint, trigger or {"availableNow": True})


def read_station_status(spark: SparkSession, table: str, stations: DataFrame) -> DataFrame:
    """The status table with cleaned station names (null if unregistered)."""
    cur = read_latest(spark, table, *STATION_KEY)
    names = station_labels(stations).select("station_id", "name_clean")
    out = lookup_join(cur, names, ["station_id"], how="left", null_safe=False)
    return out.select("station_id", "name_clean", "read_at", "bikes_available", "docks_available",
                      status_norm().alias("status"), "reading_id")


# ------------------------------------------------ counts over current trips

def start_trip_counts(spark: SparkSession, source: str, table: str, checkpoint: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Maintain the station, hour, day and fare of each trip's latest record,
    from which the counts below are read.

    A revision that moves a trip to another station, hour or day replaces the
    old values; repeats and late, older records change nothing.
    """
    facts = read_trip_stream(spark, source).select(
        "trip_id", "received_at", F.col("start_station_id").alias("station_id"),
        hour_start("started_at").alias("hour_start"), F.to_date("started_at").alias("day"),
        fare_eur().alias("fare_eur"))
    return start_upsert(facts, table, *TRIP_KEY, checkpoint, trigger or {"availableNow": True})


def read_hourly_counts(spark: SparkSession, table: str) -> DataFrame:
    """Current trips per start station and start hour."""
    trips = read_latest(spark, table, *TRIP_KEY)
    return trips.groupBy(F.col("station_id").alias("start_station_id"), "hour_start").agg(
        F.count(F.lit(1)).alias("n_trips"))


def read_daily_kpis(spark: SparkSession, table: str) -> DataFrame:
    """Current trips and revenue per start day."""
    trips = read_latest(spark, table, *TRIP_KEY)
    return trips.groupBy("day").agg(F.count(F.lit(1)).alias("n_trips"),
                                    F.sum("fare_eur").cast("decimal(18,2)").alias("revenue_eur"))


# ------------------------------------------------------- readings ingest

def _reading_checks(df: DataFrame) -> DataFrame:
    reason = (F.when(F.col("__known").isNull(), F.lit("unknown_station"))
               .when(F.col("bikes_available").isNull(), F.lit("missing_bikes"))
               .when(F.col("docks_available").isNull(), F.lit("missing_docks"))
               .when(F.col("bikes_available") < 0, F.lit("negative_bikes"))
               .when(F.col("docks_available") < 0, F.lit("negative_docks")))
    return df.withColumn("reason", reason)


def start_readings_ingest(spark: SparkSession, source: str, read_stations: Callable[[], DataFrame], table: str,
                          quarantine: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Load snapshots as they arrive: quarantine invalid readings with a
    reason and append valid ones to a table partitioned by reading date.

    A reading is taken however late it comes.  Repeats are found by looking
    for the batch's readings in the days of the table that it touches.  A
    replayed batch replaces its own files, so restarts neither lose nor
    repeat readings.  ``read_stations`` gives the stations registered by the
    time of each batch.
    """
    def sink(df: DataFrame, batch_id: int) -> None:
        known = read_stations().select("station_id", F.lit(True).alias("__known")).distinct()
        checked = _reading_checks(df.dropDuplicates(["reading_id"]).join(known, "station_id", "left")).persist()
        valid = checked.where(F.col("reason").isNull()).select(
            *READING_COLUMNS, F.to_date("read_at").alias("read_date")).withColumn("status", status_norm())
        days = valid.agg(F.min("read_date"), F.max("read_date")).first()
        earlier = read_earlier(table, batch_id, valid).where(F.col("read_date").between(*map(F.lit, days)))
        write_batch(valid.join(earlier.select("reading_id"), "reading_id", "left_anti"), table, batch_id,
                    partition_by=["read_date"])
        bad = checked.where(F.col("reason").isNotNull()).select(*READING_COLUMNS, "reason")
        seen = read_earlier(quarantine, batch_id, bad).select("reading_id")
        write_batch(bad.join(seen, "reading_id", "left_anti"), quarantine, batch_id)
        checked.unpersist()

    return (read_reading_stream(spark, source).writeStream.outputMode("append")
            .option("checkpointLocation", checkpoint)
            .foreachBatch(sink).trigger(**(trigger or {"availableNow": True})).start())


def read_ingested_readings(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(table).select(
        "reading_id", "station_id", "read_at", "read_date", "bikes_available", "ebikes_available",
        "docks_available", "status", "received_at")
