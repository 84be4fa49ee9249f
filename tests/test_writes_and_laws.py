"""Jobs that write tables: reruns replace their output, and the rider feed
jobs obey their laws (applying a feed twice changes nothing)."""

from __future__ import annotations

import glob
import os
import tempfile

from pyspark.sql import functions as F

from dashprep.operators.sketches import heavy_hitters
from dashprep.plans import estimates, exports, riders, stations, trips
from dashprep.sources.files import write_table
from dashprep.sources.tables import TableSet
from dashprep.sources.versions import read_current, write_version


def test_clean_export_rerun_replaces_output(spark, data_root):
    folder = os.path.join(data_root, "odd")
    root = tempfile.mkdtemp(prefix="dashprep-export-")
    clean, quarantine = os.path.join(root, "clean"), os.path.join(root, "quarantine")
    source = os.path.join(folder, "trips.parquet")
    exports.export_clean_trips(spark, source, clean, quarantine)
    first = sorted(map(tuple, spark.read.parquet(clean).collect()), key=repr)
    exports.export_clean_trips(spark, source, clean, quarantine)
    second = sorted(map(tuple, spark.read.parquet(clean).collect()), key=repr)
    assert first == second
    q = spark.read.parquet(quarantine)
    n_trips = spark.read.parquet(source).select("trip_id").distinct().count()
    assert len(first) + q.count() == n_trips
    assert q.where(F.col("reason").isNull()).count() == 0


def test_rider_feed_applied_twice_changes_nothing(spark, data_root):
    t = TableSet(spark, os.path.join(data_root, "odd"))
    once = riders.apply_rider_changes(t.riders, t.rider_updates)
    twice = riders.apply_rider_changes(once.drop("last_changed_at"), t.rider_updates)
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, twice.collect()), key=repr)


def test_plan_history_is_repeatable(spark, data_root):
    t = TableSet(spark, os.path.join(data_root, "odd"))
    a = riders.plan_history(t.riders, t.rider_updates).collect()
    b = riders.plan_history(t.riders, t.rider_updates.repartition(5)).collect()
    assert sorted(map(tuple, a), key=repr) == sorted(map(tuple, b), key=repr)
    current = [r for r in a if r.is_current]
    assert len({r.rider_id for r in current}) == len(current)


def test_riders_merge_in_place(spark, data_root):
    t = TableSet(spark, os.path.join(data_root, "sf0.001"))
    path = tempfile.mkdtemp(prefix="dashprep-riders-")
    write_version(t.riders, path)
    riders.merge_riders(spark, path, t.rider_updates)
    first = sorted(map(repr, read_current(spark, path).collect()))
    os.makedirs(os.path.join(path, "v0000000002-stopped"))       # a write that never finished
    assert sorted(map(repr, read_current(spark, path).collect())) == first
    riders.merge_riders(spark, path, t.rider_updates)
    assert sorted(map(repr, read_current(spark, path).collect())) == first


def test_large_partitions_are_written_by_several_tasks(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="dashprep-write-"), "table")
    df = spark.range(400_000).select("id", F.xxhash64("id").alias("x"),
                                     F.when(F.col("id") % 50 < 10, F.concat(F.lit("small"), F.col("id") % 50))
                                     .otherwise("large").alias("month"))
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    spark.conf.set(size, "500KB")
    try:
        write_table(df.repartition(16), path, partition_by=["month"])
    finally:
        spark.conf.unset(size)
    assert len(glob.glob(f"{path}/month=large/*.parquet")) > 2
    assert min(len(glob.glob(f"{path}/month=small{i}/*.parquet")) for i in range(10)) == 1
    assert spark.read.parquet(path).count() == 400_000


def test_queries_see_files_added_since_the_last_call(spark, data_root):
    """Nothing computed for one call is reused for the next over changed files."""
    source = os.path.join(data_root, "sf0.001")
    base = tempfile.mkdtemp(prefix="dashprep-growing-")
    for name in ("stations", "weather_hourly", "riders"):
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{base}/{name}.parquet")
    trips_table = spark.read.parquet(f"{source}/trips.parquet")
    half = F.pmod(F.xxhash64("trip_id"), F.lit(2))
    trips_table.where(half == 0).write.parquet(f"{base}/trips.parquet")
    queries = [trips.fill_missing_distance, trips.describe_trip_measures, trips.duration_box_by_bike_type,
               stations.district_revenue_shares, stations.trip_stats_by_district, estimates.approx_top_routes]
    for query in queries:
        query(spark, base).collect()
    trips_table.where(half == 1).write.mode("append").parquet(f"{base}/trips.parquet")
    for query in queries:
        got, want = (sorted(map(repr, query(spark, folder).collect())) for folder in (base, source))
        assert len(got) == len(want) and [r[:60] for r in got] == [r[:60] for r in want], query.__name__


def test_reports_on_empty_trips(spark, data_root):
    t = TableSet(spark, os.path.join(data_root, "sf0.001"))
    assert {(r.n_rows, r.n_bad) for r in trips.quality_report(t.trips.limit(0), t.stations).collect()} == {(0, 0)}
    routes = t.trips.limit(0).select("start_station_id", "end_station_id")
    assert heavy_hitters(routes, routes.columns, k=5, min_share=0.1, max_rows=5).count() == 0
