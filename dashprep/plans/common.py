"""Views shared by the bike-share jobs: current trips, normalized bike
type, parsed fare, ride duration and the start station's district."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dashprep.functions.money import parse_fare
from dashprep.functions.text import clean_label, norm_category
from dashprep.functions.timecols import duration_seconds
from dashprep.operators.clean import deduplicate, is_finite
from dashprep.operators.combine import lookup_join

# Bike types the fleet has.
BIKE_TYPES = ("classic", "electric", "cargo")


def current_trips(trips: DataFrame) -> DataFrame:
    """One record per trip: the latest export (greatest ``received_at``).

    Records equal in ``trip_id`` and ``received_at`` are identical, so the
    choice is unique and does not depend on row order or partitioning.
    """
    return deduplicate(trips, ["trip_id"], [F.col("received_at").desc()])


def bike_type_norm(c: str = "bike_type") -> Column:
    return norm_category(c)


def fare_eur(c: str = "fare_text") -> Column:
    return parse_fare(c)


def duration_s() -> Column:
    return duration_seconds("ended_at", "started_at")


def closed() -> Column:
    """A trip that ended after it started."""
    return F.col("ended_at").isNotNull() & (F.col("ended_at") > F.col("started_at"))


def valid_distance(c: str = "distance_m") -> Column:
    """A finite, non-negative distance."""
    return is_finite(c) & (F.col(c) >= 0)


def usable_distance(c: str = "distance_m") -> Column:
    """A distance that is present, not NaN and not negative (infinity kept)."""
    return F.col(c).isNotNull() & ~F.isnan(c) & (F.col(c) >= 0)


def station_labels(stations: DataFrame) -> DataFrame:
    """station_id with its cleaned name and district."""
    return stations.select("station_id", clean_label("name").alias("name_clean"),
                           clean_label("district").alias("district_clean"))


def with_station_district(trips: DataFrame, stations: DataFrame, station_col: str = "start_station_id",
                          out: str = "district") -> DataFrame:
    """Attach the cleaned district of ``station_col``; null when the station
    is null, unregistered or has no district.  The station registry is
    broadcast after a size check."""
    dims = stations.select(F.col("station_id").alias(station_col),
                           clean_label("district").alias(out))
    return lookup_join(trips, dims, [station_col], how="left", null_safe=False)


# DuckDB fragments used by the reference SQL of the trip jobs.  They state
# the same rules as the expressions above, independently of Spark.
SQL_BIKE_TYPE = "nullif(lower(regexp_replace(bike_type, '^\\s+|\\s+$', '', 'g')), '')"
SQL_FARE_REST = ("replace(regexp_replace(regexp_replace(regexp_replace(fare_text, '\\s+', '', 'g'),"
                 " '€', '', 'g'), 'EUR', '', 'gi'), ',', '.')")
SQL_FARE = (f"(CASE WHEN regexp_full_match({SQL_FARE_REST}, '[0-9]+(\\.[0-9]{{1,2}})?') "
            f"THEN TRY_CAST({SQL_FARE_REST} AS DECIMAL(10,2)) "
            f"WHEN upper({SQL_FARE_REST}) = 'FREE' THEN CAST(0 AS DECIMAL(10,2)) END)")
SQL_DURATION = "((epoch_us(ended_at) - epoch_us(started_at)) / 1000000.0)"
SQL_CLOSED = "(ended_at IS NOT NULL AND ended_at > started_at)"
SQL_FINITE_DISTANCE = "(distance_m IS NOT NULL AND isfinite(distance_m))"
SQL_VALID_DISTANCE = f"({SQL_FINITE_DISTANCE} AND distance_m >= 0)"
SQL_USABLE_DISTANCE = "((isfinite(distance_m) OR isinf(distance_m)) AND distance_m >= 0)"
SQL_CURRENT_TRIPS = ("cur AS (SELECT * FROM trips QUALIFY row_number() OVER "
                     "(PARTITION BY trip_id ORDER BY received_at DESC) = 1)")
SQL_CLEAN_DISTRICT = ("nullif(lower(regexp_replace(regexp_replace(nfc_normalize(district), '\\s+', ' ', 'g'),"
                      " '^ | $', '', 'g')), '')")
SQL_CLEAN_NAME = SQL_CLEAN_DISTRICT.replace("district", "name")
SQL_STATION_DISTRICTS = f"sd AS (SELECT station_id, {SQL_CLEAN_DISTRICT} AS district FROM stations)"
