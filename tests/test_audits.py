"""Fare audit, peak usage and bike reconciliation on small rows made up for the test."""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal

from dashprep.plans.audits import audit_fares, peak_usage, reconcile_bikes

T0 = datetime(2026, 5, 1, 22)
TRIPS = ("trip_id long, rider_id long, start_station_id long, end_station_id long, started_at timestamp_ntz, "
         "ended_at timestamp_ntz, received_at timestamp_ntz, fare_text string, bike_type string")


def _trip(number, start, end, rider=1, kind="classic", stations=(7, 8), fare="1.00", received=0):
    at = [None if h is None else T0 + timedelta(hours=h) for h in (start, end)]
    return (number, rider, *stations, *at, T0 + timedelta(days=9, hours=received), fare, kind)


def test_fares_follow_the_latest_price_list(spark):
    listed = [(1, T0, "Member ", "classic", 100, 10, 30, None), (2, T0 + timedelta(hours=2), "member", "CLASSIC", 200, 10, 0, 5),
              (3, T0 + timedelta(hours=2), "member", "classic", 300, None, None, None), (4, T0, "", "classic", 1, 1, 1, 1),
              (5, T0, "walk-up", None, 1, 1, 1, 1)]
    tariffs = spark.createDataFrame(listed, "tariff_id long, valid_from timestamp_ntz, rider_kind string, bike_type string, "
                                            "unlock_cents int, minute_cents int, free_minutes int, surcharge_cents int")
    trips = [_trip(1, 0, 1), _trip(1, 0, 1), _trip(2, 2, 2.001), _trip(3, -1, 1), _trip(4, 1, None), _trip(5, 0, 1, rider=None),
             _trip(6, 1, 0.5), _trip(7, 0, 1, kind=" "), _trip(8, 1, 2, fare="n/a")]
    rows = {r.trip_id: tuple(r)[1:] for r in audit_fares(spark.createDataFrame(trips, TRIPS), tariffs).collect()}
    one, four = Decimal("1.00"), Decimal("4.00")
    assert rows == {1: (1, 60, one, four, Decimal("-3.00")), 2: (3, 1, one, Decimal("3.00"), Decimal("-2.00")),
                    3: (None, 120, one, None, None), 4: (1, None, one, None, None), 5: (None, 60, one, None, None),
                    6: (1, None, one, None, None), 7: (None, 60, one, None, None), 8: (1, 60, None, four, None)}
    assert audit_fares(spark.createDataFrame(trips, TRIPS), tariffs.limit(0)).count() == 8


def test_peak_counts_rides_over_midnight_and_no_handover(spark):
    trips = [_trip(1, 0, 1), _trip(2, 1, 28), _trip(3, 3, 4), _trip(4, 49, 51, kind=None), _trip(5, 5, None)]
    rows = {(r.bike_type, r.day.day): (r.peak_in_use, r.peak_at, r.ride_hours)
            for r in peak_usage(spark.createDataFrame(trips, TRIPS)).collect()}
    midnight = {d: datetime(2026, 5, d) for d in (1, 2, 3)}
    assert rows == {("classic", 1): (1, T0, 2.0), ("classic", 2): (2, T0 + timedelta(hours=3), 25.0),
                    ("classic", 3): (1, midnight[3], 2.0), (None, 1): (0, midnight[1], 0.0), (None, 2): (0, midnight[2], 0.0),
                    (None, 3): (1, T0 + timedelta(hours=49), 1.0)}
    assert peak_usage(spark.createDataFrame([], TRIPS)).count() == 0


def test_readings_explain_each_trip_once(spark):
    readings = [(1, 7, 0, 5), (1, 7, 0, 5), (2, 7, 2, 3), (3, 7, 2, 4), (4, 7, 40, 4), (5, 7, 1, None), (6, 7, 1, -1), (7, 8, 0, 1)]
    readings = spark.createDataFrame([(r, s, T0 + timedelta(hours=h), n) for r, s, h, n in readings],
                                     "reading_id long, station_id long, read_at timestamp_ntz, bikes_available int")
    trips = [_trip(1, 0, 1), _trip(2, 2, 30), _trip(2, 2, 30), _trip(3, 1, 39, stations=(8, 7)), _trip(4, 3, None, stations=(None, None))]
    rows = reconcile_bikes(readings, spark.createDataFrame(trips, TRIPS)).orderBy("reading_id").collect()
    assert [(r.reading_id, r.bikes_before, r.departures, r.arrivals, r.unexplained) for r in rows] == [
        (2, 5, 1, 0, -1), (3, 3, 0, 0, 1), (4, 4, 0, 1, -1)]
