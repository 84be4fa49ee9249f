"""Physical plans: filters and column pruning reach the Parquet scan, the
hot paths stay in the JVM, and frequent keys are cut down before shuffles."""

from __future__ import annotations

import os

from dashprep.plans import activity, orders, trips


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_prunes_columns_and_pushes_status_filter(spark, data_root):
    plan = _plan(orders.monthly_region_revenue(spark, os.path.join(data_root, "sf0.01")))
    assert "PushedFilters: [IsNotNull(o_orderstatus), EqualTo(o_orderstatus,F)" in plan
    assert "o_orderpriority" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_current_trips_limits_each_key_before_the_shuffle(spark, data_root):
    plan = _plan(trips.dedupe_trips(spark, os.path.join(data_root, "sf0.01")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_filter_trips_pushes_time_range(spark, data_root):
    plan = _plan(trips.filter_trips(spark, os.path.join(data_root, "sf0.01")))
    assert "PushedFilters: [IsNotNull(started_at), IsNotNull(fare_text), GreaterThanOrEqual(started_at" in plan


def test_running_totals_stay_in_the_jvm(spark, data_root):
    plan = _plan(activity.cumulative_rider_trips(spark, os.path.join(data_root, "sf0.01")))
    assert "Python" not in plan
