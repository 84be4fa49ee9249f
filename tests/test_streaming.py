"""Streaming jobs on made-up export files: repeats, a late older record, a
revision that moves a trip to another station and hour, and a restart from
the checkpoint between two deliveries."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from dashprep.plans.common import current_trips, fare_eur
from dashprep.sources import schemas
from dashprep.streaming import jobs

T0 = datetime(2026, 3, 2, 8, 0, 0)


def _trip(trip_id, station, start_min, received_min, fare, ended=True):
    start = T0 + timedelta(minutes=start_min)
    return (trip_id, 7, 100 + trip_id, station, 9, start, start + timedelta(minutes=12) if ended else None,
            T0 + timedelta(minutes=received_min), 1500.0, fare, "classic", None)


# Made-up trip exports for the test, delivered in two parts.
FIRST = [_trip(1, 10, 0, 20, "2.00"), _trip(2, 10, 5, 25, "1,50 €"), _trip(2, 10, 5, 25, "1,50 €"),
         _trip(3, 11, 70, 90, "FREE", ended=False)]
SECOND = [_trip(3, 12, 130, 200, "3.10"),      # revision: new station and hour
          _trip(1, 10, 0, 10, "9.99"),         # late, older record: ignored
          _trip(4, None, 200, 210, None)]


def _deliver(spark, rows, folder):
    spark.createDataFrame(rows, schemas.TRIPS).coalesce(1).write.parquet(folder)


def test_current_trips_and_counts_survive_a_restart(spark):
    root = tempfile.mkdtemp(prefix="dashprep-stream-")
    src = os.path.join(root, "source")
    table, deltas = os.path.join(root, "current"), os.path.join(root, "deltas")
    ck1, ck2 = os.path.join(root, "ck-current"), os.path.join(root, "ck-deltas")
    pattern = os.path.join(src, "part*")
    for part, rows in (("part0", FIRST), ("part1", SECOND)):
        _deliver(spark, rows, os.path.join(src, part))
        jobs.start_current_trips(spark, pattern, table, ck1).awaitTermination()
        jobs.start_trip_counts(spark, pattern, deltas, ck2).awaitTermination()

    batch = current_trips(spark.createDataFrame(FIRST + SECOND, schemas.TRIPS))
    got = sorted(map(tuple, jobs.read_current_trips(spark, table).collect()), key=repr)
    assert got == sorted(map(tuple, batch.collect()), key=repr)

    hourly = {(r.start_station_id, r.hour_start): r.n_trips for r in jobs.read_hourly_counts(spark, deltas).collect()}
    assert hourly == {(10, T0): 2, (12, T0 + timedelta(hours=2)): 1, (None, T0 + timedelta(hours=3)): 1}

    kpis = {r.day: (r.n_trips, r.revenue_eur) for r in jobs.read_daily_kpis(spark, deltas).collect()}
    want = batch.groupBy(F.to_date("started_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(fare_eur()).cast("decimal(18,2)").alias("rev")).collect()
    assert kpis == {r.day: (r.n, r.rev) for r in want}


def _reading(reading_id, station, day, received_day, bikes=3, docks=5):
    return (reading_id, station, T0 + timedelta(days=day), bikes, 1, docks, " ok ", T0 + timedelta(days=received_day))


def test_ingest_takes_late_readings_and_drops_repeats_across_batches(spark):
    root = tempfile.mkdtemp(prefix="dashprep-ingest-")
    source, table, bad = (os.path.join(root, name) for name in ("source", "table", "quarantine"))
    registered = [10]
    # Made-up snapshots: the third delivery is older than the second by days.
    deliveries = [[_reading(1, 10, 0, 0), _reading(1, 10, 0, 0), _reading(2, 99, 0, 0), _reading(3, 10, 0, 0, bikes=-1)],
                  [_reading(4, 10, 5, 5), _reading(1, 10, 0, 0), _reading(5, 10, 5, 5, docks=None), _reading(2, 99, 0, 0)],
                  [_reading(6, 10, 2, 2), _reading(7, 11, 2, 2), _reading(8, 10, 2, 2, bikes=None),
                   _reading(9, 10, 2, 2, docks=-4), _reading(4, 10, 5, 5)]]
    for i, rows in enumerate(deliveries):
        spark.createDataFrame(rows, schemas.DOCK_READINGS).coalesce(1).write.parquet(os.path.join(source, f"part{i}"))
        if i == 2:
            registered.append(11)                        # a station that opened since the start
        jobs.start_readings_ingest(
            spark, os.path.join(source, "part*"), lambda: spark.createDataFrame([(s,) for s in registered], "station_id long"),
            table, bad, os.path.join(root, "checkpoint")).awaitTermination()
    assert sorted(r.reading_id for r in jobs.read_ingested_readings(spark, table).collect()) == [1, 4, 6, 7]
    reasons = {r.reading_id: r.reason for r in spark.read.parquet(bad).collect()}
    assert reasons == {2: "unknown_station", 3: "negative_bikes", 5: "missing_docks", 8: "missing_bikes",
                       9: "negative_docks"}
    assert spark.read.parquet(bad).count() == len(reasons)


def test_files_that_arrived_together_are_one_batch(spark):
    root = tempfile.mkdtemp(prefix="dashprep-ingest-")
    source, table = os.path.join(root, "source"), os.path.join(root, "table")
    rows = [_reading(i, 10, i % 3, 0) for i in range(12)]          # made-up snapshots
    spark.createDataFrame(rows, schemas.DOCK_READINGS).repartition(4).write.parquet(os.path.join(source, "part0"))
    jobs.start_readings_ingest(spark, os.path.join(source, "part*"), lambda: spark.createDataFrame([(10,)], "station_id long"),
                               table, os.path.join(root, "quarantine"), os.path.join(root, "checkpoint")).awaitTermination()
    assert [name for name in os.listdir(table) if name.startswith("batch_id=")] == ["batch_id=0"]
    assert jobs.read_ingested_readings(spark, table).count() == len(rows)


def test_stream_goes_on_while_its_table_is_compacted(spark):
    root = tempfile.mkdtemp(prefix="dashprep-compact-")
    source, table, checkpoint = (os.path.join(root, name) for name in ("source", "table", "checkpoint"))
    # Made-up records: a revision moves trip 4 from bike 104 to bike 101, and a late one changes nothing.
    moved = (4, 7, 101, 11, 9, T0 + timedelta(minutes=300), None, T0 + timedelta(minutes=400), 1.0, None, "classic", None)
    deliveries = [FIRST, SECOND, [moved], [_trip(1, 99, 0, 5, "1.00"), _trip(5, 10, 9, 900, None)]]
    seen = []
    for i, rows in enumerate(deliveries):
        _deliver(spark, rows, os.path.join(source, f"part{i}"))
        jobs.start_bike_locations(spark, os.path.join(source, "part*"), table, checkpoint).awaitTermination()
        seen += rows
        batch = current_trips(spark.createDataFrame(seen, schemas.TRIPS)).collect()
        last = {}
        for r in sorted(batch, key=lambda r: (r.started_at, r.trip_id)):
            last[r.bike_id] = (r.bike_id, r.trip_id, r.started_at, r.ended_at is None, r.end_station_id if r.ended_at else None, r.ended_at)
        for times_compacted in range(3):
            assert sorted(map(tuple, jobs.read_bike_locations(spark, table).collect())) == sorted(last.values())
            replaced = jobs.compact_trip_table(spark, table)
            assert bool(replaced) == (times_compacted == 0 and i > 0)


def test_an_unfinished_merge_is_ignored(spark):
    root = tempfile.mkdtemp(prefix="dashprep-compact-")
    source, table, checkpoint = (os.path.join(root, name) for name in ("source", "table", "checkpoint"))
    for i, rows in enumerate((FIRST, SECOND)):
        _deliver(spark, rows, os.path.join(source, f"part{i}"))
        jobs.start_current_trips(spark, os.path.join(source, "part*"), table, checkpoint).awaitTermination()
    os.makedirs(os.path.join(table, "merged=1-half"))
    want = current_trips(spark.createDataFrame(FIRST + SECOND, schemas.TRIPS))
    assert sorted(map(repr, jobs.read_current_trips(spark, table).collect())) == sorted(map(repr, want.collect()))
