"""Estimates against exact answers, within the stated error bounds, and
the model jobs against simple baselines."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from dashprep.plans import dashboard, estimates, models, trips
from dashprep.plans.common import bike_type_norm, closed, current_trips, duration_s
from dashprep.sources.tables import TableSet


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def test_approx_distinct_riders_within_bounds(spark, folder):
    cur = current_trips(TableSet(spark, folder).trips).where(
        F.col("rider_id").isNotNull() & F.col("start_station_id").isNotNull())
    exact = {(r[0], r[1]): (r[2], r[3]) for r in cur.groupBy(
        "start_station_id", F.trunc(F.to_date("started_at"), "month")).agg(
        F.count(F.lit(1)), F.count_distinct("rider_id")).collect()}
    got = {(r.station_id, r.month): (r.n_trips, r.est_riders)
           for r in estimates.approx_distinct_riders(spark, folder).collect()}
    assert set(got) == set(exact)
    within5 = 0
    for key, (n, d) in exact.items():
        gn, est = got[key]
        assert gn == n
        if d <= 100:
            assert est == d
        err = abs(est - d) / d
        assert err <= 0.10
        within5 += err <= 0.05
    assert within5 >= 0.95 * len(exact)


def _ranks_ok(values, q, got):
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(r - target) <= 0.01 * n for r in ranks)


def test_approx_duration_quantiles_rank_error(spark, folder):
    cur = current_trips(TableSet(spark, folder).trips).where(closed()).select(
        bike_type_norm().alias("bike_type"), duration_s().alias("d"))
    groups = {}
    for r in cur.collect():
        groups.setdefault(r.bike_type, []).append(r.d)
    for row in estimates.approx_duration_quantiles(spark, folder).collect():
        values = sorted(groups[row.bike_type])
        assert row.n == len(values)
        for q, name in zip(estimates.PERCENTILES, ["p05", "p25", "p50", "p75", "p95"]):
            assert _ranks_ok(values, q, getattr(row, name)), (row.bike_type, name)


def test_approx_box_stats_consistent(spark, folder):
    cur = current_trips(TableSet(spark, folder).trips).where(
        closed() & F.col("start_station_id").isNotNull()).select(
        F.col("start_station_id").alias("s"), duration_s().alias("d"))
    groups = {}
    for r in cur.collect():
        groups.setdefault(r.s, []).append(r.d)
    for row in trips.approx_box_stats(spark, folder).collect():
        values = sorted(groups[row.station_id])
        assert row.n == len(values)
        for q, v in [(0.25, row.q1), (0.5, row.median), (0.75, row.q3)]:
            assert _ranks_ok(values, q, v)
        lo, hi = row.q1 - 1.5 * row.iqr, row.q3 + 1.5 * row.iqr
        inside = [v for v in values if lo <= v <= hi]
        assert row.whisker_low == min(inside) and row.whisker_high == max(inside)
        assert row.n_outliers == len(values) - len(inside)


def test_approx_top_routes_bounds(spark, folder):
    cur = current_trips(TableSet(spark, folder).trips).where(
        F.col("start_station_id").isNotNull() & F.col("end_station_id").isNotNull())
    exact = {(r[0], r[1]): r[2] for r in cur.groupBy("start_station_id", "end_station_id").count().collect()}
    n = sum(exact.values())
    got = {(r.start_station_id, r.end_station_id): r.est_trips
           for r in estimates.approx_top_routes(spark, folder).collect()}
    assert len(got) <= 200
    for key, c in exact.items():
        if c >= 0.005 * n:
            assert key in got
    for key, est in got.items():
        assert exact[key] >= 0.004 * n and abs(exact[key] - est) <= 0.001 * n


def test_zone_clusters_cover_located_stations(spark, folder):
    out = models.station_zone_clusters(spark, folder).collect()
    located = models.located_stations(TableSet(spark, folder).stations).count()
    assert len(out) == located == len({r.station_id for r in out})
    assert {r.zone for r in out} <= set(range(models.N_ZONES))


def test_forecast_beats_station_mean_on_held_out_weeks(spark, folder):
    out = models.demand_forecast_model(spark, folder)
    row = out.agg(F.count(F.lit(1)).alias("n"), F.min("forecast_departures").alias("lo"),
                  F.first("holdout_rmse").alias("rmse"), F.first("baseline_rmse").alias("base")).collect()[0]
    n_stations = TableSet(spark, folder).stations.count()
    assert row.n == n_stations * models.HORIZON_DAYS * 24
    assert row.lo >= 0 and row.rmse < row.base


def test_dashboard_refresh_publishes_every_panel(spark, folder):
    manifest = dashboard.dashboard_refresh(spark, folder).collect()
    assert {r.panel for r in manifest} == {"district_summary", "duration_histogram", "kpis", "top_routes",
                                           "rider_plans", "station_map", "station_ratings", "weather_demand"}
    hist = [r for r in manifest if r.panel == "duration_histogram"][0]
    assert hist.n_rows == 30
