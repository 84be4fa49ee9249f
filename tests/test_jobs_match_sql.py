"""Every job with reference SQL returns the same rows as DuckDB running that
SQL over the same tables, on the small scale and on the table copy with
nulls, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest

from dashprep.plans import (activity, audits, availability, campaigns, docks, exports, facts, feedback, fleet, orders,
                            retail, riders, stations, trips, weather)
from tests.oracle import assert_same

JOBS = {
    "monthly_region_revenue": (orders.monthly_region_revenue, orders.MONTHLY_REGION_REVENUE_SQL),
}
for _module, _names in [
    (trips, ["dedupe_trips", "parse_fare_text", "trip_derived_columns", "filter_trips",
             "fill_missing_distance", "trip_date_parts", "flatten_trip_props", "late_arrival_report",
             "data_quality_report", "station_activity_union", "bike_type_counts",
             "describe_trip_measures", "hour_weekday_pivot", "calendar_revenue_rollup",
             "distance_histogram", "distance_duration_heatmap", "duration_box_by_bike_type",
             "trip_scatter_sample", "fare_distance_trend", "duration_chart_panel", "monthly_kpis",
             "trip_page", "dashboard_entry_page"]),
    (stations, ["clean_station_names", "station_map_points", "top_stations_per_district",
                "district_revenue_shares", "district_station_subtotals", "district_summary_panel",
                "trip_stats_by_district", "monthly_trip_change", "od_district_matrix",
                "trips_with_stations", "filter_choices", "daily_demand_anomalies"]),
    (availability, ["trip_start_availability", "lost_demand_estimate", "station_rebalancing_plan"]),
    (audits, ["fare_audit", "fleet_peak_usage", "station_bike_reconciliation"]),
    (campaigns, ["rider_value_segments", "rider_activity_panel", "rider_erasure"]),
    (facts, ["trip_fact_table"]),
    (fleet, ["bike_maintenance_list"]),
    (activity, ["cumulative_rider_trips", "rider_trip_sessions", "longest_trips_per_rider",
                "top_routes", "station_net_flow_daily", "hourly_station_departures",
                "rolling_daily_trips"]),
    (feedback, ["explode_feedback_tags", "feedback_search", "feedback_ingest",
                "feedback_rating_summary", "rating_distribution", "orphan_feedback",
                "trips_without_feedback"]),
    (docks, ["dock_status_hourly", "station_empty_episodes", "station_utilization",
             "write_read_roundtrip"]),
    (weather, ["melt_weather_measures", "weather_latest_revision", "weather_demand_by_condition",
               "weather_measure_correlation", "weather_gap_filling"]),
    (riders, ["rider_age_bands", "plan_mix_monthly", "rider_profile_upsert", "rider_plan_history",
              "rider_retention_cohorts"]),
    (exports, ["trip_export_clean"]),
    (retail, ["scan_orders", "events_round_trip", "lineitem_prices", "selected_parts",
              "latest_event_per_user_type", "event_date_parts", "customer_balance_bands", "event_props",
              "documents_with_labels", "accounts", "lineitem_flag_summary", "event_type_counts",
              "describe_lineitem", "priority_by_status", "melt_tax_discount", "order_subtotals",
              "lineitem_correlations", "hourly_events", "rolling_user_value",
              "monthly_status_revenue_change", "largest_orders_per_customer", "order_price_histogram",
              "event_value_box", "quantity_price_grid", "brand_revenue_shares", "event_sample",
              "price_quantity_trend", "part_filter_options", "order_kpis", "order_page",
              "exact_medians"]),
]:
    for _name in _names:
        JOBS[_name] = (getattr(_module, _name), getattr(_module, _name.upper() + "_SQL"))

# Jobs whose output grows with stations x hours; checked on the smallest scale only.
LARGE_OUTPUT = {"dock_status_hourly", "hourly_station_departures"}


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_job_matches_reference_sql(spark, data_root, name, scale):
    if scale == "odd" and name in LARGE_OUTPUT:
        pytest.skip("large output; covered on sf0.001")
    folder = os.path.join(data_root, scale)
    job, sql = JOBS[name]
    assert_same(job(spark, folder).collect(), sql, folder)
