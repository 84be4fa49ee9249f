"""As-of joins, interpolation, counts of smaller values and blocked rolling
windows against plain Python, and what erasing riders promises."""

from __future__ import annotations

import random
import tempfile
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from dashprep.operators import ordered
from dashprep.operators.asof import asof_join, interpolate
from dashprep.operators.charts import box_stats, trendline
from dashprep.operators.clean import flatten_column, handle_missing
from dashprep.plans.campaigns import deleted_riders, erase_riders
from dashprep.sources.tables import TableSet

T0 = datetime(2026, 5, 1)


def _moment(rng):
    return T0 + timedelta(hours=rng.randrange(24 * 6))


def test_asof_join_matches_brute_force(spark):
    rng = random.Random(1)
    left = [(i, rng.choice([1, 1, 1, 2, 3, None]), rng.choice([_moment(rng)] * 9 + [None])) for i in range(300)]
    left += left[:5]                                     # repeated rows stay repeated
    right = [(rng.choice([1, 1, 2, None]), _moment(rng), i, rng.choice([None, i])) for i in range(120)]
    got = asof_join(spark.createDataFrame(left, "id int, k int, t timestamp_ntz"),
                    spark.createDataFrame(right, "k int, at timestamp_ntz, r int, v int"),
                    ["k"], "t", "at", {"found": "r", "v": "v"}, ties=["r"])
    assert got.columns == ["id", "k", "t", "found", "v"]
    want = []
    for row in left:
        near = [(at, r, v) for k, at, r, v in right if None not in row and k == row[1] and at <= row[2]]
        want.append((*row, *(max(near, key=lambda x: x[:2])[1:] if near else (None, None))))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)


def test_interpolation_between_distant_values(spark):
    series = [(T0, None, "a"), (T0 + timedelta(hours=2), 10.0, None), (T0 + timedelta(hours=3), float("nan"), "b"),
              (T0 + timedelta(hours=52), 60.0, None), (T0 + timedelta(hours=54), None, None)]
    times = spark.createDataFrame([(T0 + timedelta(hours=h),) for h in range(-1, 55)], "t timestamp_ntz")
    got = interpolate(times, spark.createDataFrame(series, "t timestamp_ntz, x double, c string"), "t", ["x"], ["c"])
    rows = {(r.t - T0) // timedelta(hours=1): (r.x, r.c) for r in got.collect()}
    assert len(rows) == 56
    for hour, (x, c) in rows.items():
        assert c == (None if hour < 0 else "a" if hour < 3 else "b")
        assert x is None if not 2 <= hour <= 52 else abs(x - (10 + hour - 2)) < 1e-9


def test_smaller_counts_and_positions(spark):
    values = [random.Random(2).choice([1, 1, 1, 5, 7, i]) for i in range(500)] + [None]
    df = spark.createDataFrame(list(enumerate(values)), "id int, v int").repartition(5)
    for r in ordered.smaller_counts(df, {"below": "v"}).collect():
        assert r.below == (None if r.v is None else sum(x < r.v for x in values if x is not None))
    placed = ordered.row_positions(df, [F.desc("v"), F.asc("id")], "at").orderBy("at").collect()
    order = sorted(range(501), key=lambda i: (values[i] is None, -(values[i] or 0), i))
    assert [(r.at, r.id) for r in placed] == list(enumerate(order))


def test_rolling_blocks_equal_one_window(spark, monkeypatch):
    rng = random.Random(3)
    rows = [(rng.choice(["a", "a", "a", "b", None]), i, _moment(rng), rng.choice([None, 1.0, 2.0, i / 7])) for i in range(400)]
    df = spark.createDataFrame(rows, "g string, id int, t timestamp_ntz, v double")
    whole = ordered.rolling_stats(df, "v", ["g"], ["t", "id"], 5)
    monkeypatch.setattr(ordered, "BLOCK_ROWS", 7)
    blocked = ordered.rolling_stats(df, "v", ["g"], ["t", "id"], 5, chunk=F.to_date("t"))
    assert blocked.columns == whole.columns
    for a, b in zip(whole.orderBy("id").collect(), blocked.orderBy("id").collect(), strict=True):
        assert a.id == b.id and a.rolling_sum == pytest.approx(b.rolling_sum) and a.rolling_mean == pytest.approx(b.rolling_mean)


def test_text_around_json_gives_nulls(spark):
    texts = ['{"app":"ios"}', ' {"app":"ios"}\n', '{"app":"ios"}] junk', '{"app":"ios"} junk', '{"app":"ios"},{"app":"x"}',
             '{"app":"ios"}]', '{"app":"ios"', "[1]", "", None]
    got = flatten_column(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, props string"), "props", "app string")
    assert [r.app for r in got.orderBy("id").collect()] == ["ios", "ios"] + [None] * 8


def test_charts_leave_non_finite_values_out(spark):
    rows = [(float(x), 2.0 * x + 1) for x in range(1, 8)] + [(float("nan"), 1.0), (float("inf"), 2.0), (3.0, float("nan")), (None, 4.0)]
    df = spark.createDataFrame(rows, "x double, y double").withColumn("g", F.lit("g"))
    for exact in (True, False):
        box = box_stats(df.where("y is not null and not isnan(y)"), "x", ["g"], exact=exact).first()
        assert (box.n, box.median, box.n_outliers) == (7, 4.0, 0)
    line = trendline(df, "x", "y").first()
    assert line.n == 7 and line.slope == pytest.approx(2) and line.intercept == pytest.approx(1) and line.r2 == pytest.approx(1)


def test_filling_with_group_means_does_not_shuffle_the_rows(spark):
    df = spark.range(50_000).select((F.col("id") % 3).alias("g"), F.when(F.col("id") % 5 > 0, F.col("id").cast("double")).alias("v"))
    filled = handle_missing(df, ["v"], "group_mean", by=["g"])
    assert filled.where("v is null").count() == 0
    plan = filled._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning" not in plan and "BroadcastHashJoin" in plan


def test_erased_riders_leave_no_trace(spark, data_root):
    t = TableSet(spark, f"{data_root}/odd")
    root = tempfile.mkdtemp(prefix="dashprep-erase-")
    erased = deleted_riders(t.rider_updates)
    erase_riders(t.trips, t.trip_feedback, erased, f"{root}/trips", f"{root}/feedback")
    trips, feedback = (spark.read.parquet(f"{root}/{name}") for name in ("trips", "feedback"))
    named = t.trips.join(erased, "rider_id", "left_semi")
    assert named.count() > 0 and trips.join(erased, "rider_id", "left_semi").count() == 0
    touched = t.trip_feedback.join(named, "trip_id", "left_semi")
    assert touched.where("comment is not null").count() > 0
    assert feedback.join(touched.select("feedback_id"), "feedback_id", "left_semi").where("comment is not null").count() == 0
    assert feedback.where("comment is not null").count() == t.trip_feedback.where("comment is not null").count() - touched.where(
        "comment is not null").count()
    erase_riders(trips, feedback, erased, f"{root}/trips2", f"{root}/feedback2")
    for name, once in (("trips", trips), ("feedback", feedback)):
        again = spark.read.parquet(f"{root}/{name}2")
        assert again.exceptAll(once).count() == once.exceptAll(again).count() == 0
