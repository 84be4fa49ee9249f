"""Jobs that compare records with each other: fares with the price list, the
bikes in use with the time of day, and station readings with trips."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dashprep.functions.text import norm_category
from dashprep.operators.ordered import neighbor_values, running_sum
from dashprep.plans.common import (SQL_BIKE_TYPE, SQL_CLOSED, SQL_CURRENT_TRIPS, SQL_FARE, bike_type_norm, closed,
                                   current_trips, fare_eur)
from dashprep.plans.docks import distinct_readings
from dashprep.session import materialize
from dashprep.sources.tables import TableSet

MINUTE = 60_000_000         # microseconds
DAY = 1440 * MINUTE


def _micros(start: str | Column, end: str | Column) -> Column:
    return F.timestamp_diff("MICROSECOND", start, end)


def price_periods(tariffs: DataFrame) -> DataFrame:
    """The price list as periods that do not overlap, per kind of rider and bike type.

    An entry holds until the next one; of entries with the same start the one
    with the greatest id counts.  Entries without a kind or type hold for nobody.
    """
    listed = tariffs.select("tariff_id", "valid_from", norm_category("rider_kind").alias("rider_kind"),
                            norm_category("bike_type").alias("priced_type"),
                            *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                              for c in ("unlock_cents", "minute_cents", "free_minutes", "surcharge_cents")])
    same = ["rider_kind", "priced_type"]
    latest = (listed.dropna(subset=same)
              .withColumn("_last", F.max("tariff_id").over(Window.partitionBy(*same, "valid_from")))
              .where("tariff_id = _last").drop("_last"))
    return latest.withColumn("valid_until", F.lead("valid_from").over(Window.partitionBy(*same).orderBy("valid_from")))


def audit_fares(trips: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Every current trip with the fare charged and the fare by the price list.

    Price periods do not overlap, so each trip meets one at most and none is repeated.
    """
    used = _micros("started_at", "ended_at")
    ridden = current_trips(trips).select(
        "trip_id", "started_at", bike_type_norm().alias("type"), fare_eur().alias("charged_eur"),
        F.when(F.col("rider_id").isNull(), "walk-up").otherwise("member").alias("kind"),
        F.when(closed(), F.ceil(used / MINUTE)).cast("long").alias("minutes"))
    prices = price_periods(tariffs)
    priced = ridden.join(prices, (F.col("kind") == F.col("rider_kind")) & (F.col("type") == F.col("priced_type"))
                         & (F.col("valid_from") <= F.col("started_at"))
                         & (F.col("valid_until").isNull() | (F.col("valid_until") > F.col("started_at"))), "left")
    beyond = F.greatest(F.col("minutes") - F.col("free_minutes"), F.lit(0))
    cents = F.col("unlock_cents") + F.col("minute_cents") * beyond + F.col("surcharge_cents") * F.col("minutes")
    expected = F.when(F.col("minutes").isNotNull(), (cents.cast("decimal(20,0)") / 100).cast("decimal(18,2)"))
    return priced.withColumn("expected_eur", expected).select(
        "trip_id", "tariff_id", "minutes", "charged_eur", "expected_eur",
        (F.col("charged_eur") - F.col("expected_eur")).cast("decimal(18,2)").alias("difference_eur"))


def fare_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Check every trip's fare against the price list."""
    t = TableSet(spark, base_dir)
    return audit_fares(t.trips, t.tariffs)


def peak_usage(trips: DataFrame) -> DataFrame:
    """Per bike type and day, the most bikes in use at once, when that was first so, and the hours ridden.

    Starts and ends are changes to a running count, which midnights divide
    into days.  The hours follow from the same changes, so a ride over many
    days is not repeated for each.
    """
    change = F.explode(F.array(
        F.struct(F.col("started_at").alias("moment"), F.lit(1).alias("change"), F.lit(1).alias("started")),
        F.struct(F.col("ended_at").alias("moment"), F.lit(-1).alias("change"), F.lit(0).alias("started"))))
    changes = materialize(current_trips(trips).where(closed()).select(bike_type_norm().alias("bike_type"), change.alias("c"))
                          .groupBy("bike_type", "c.moment").agg(F.sum("c.change").alias("change"), F.max("c.started").alias("started")))
    starts = changes.where("started = 1").groupBy("bike_type").agg(
        F.min(F.to_date("moment")).alias("first"), F.max(F.to_date("moment")).alias("last"))
    span = starts.agg(F.min("first").alias("first"), F.max("last").alias("last"))       # one row
    midnights = starts.select("bike_type").crossJoin(F.broadcast(span)).select(
        "bike_type", F.explode(F.sequence("first", "last").cast("array<timestamp_ntz>")).alias("moment"),
        F.lit(0).cast("long").alias("change"), F.lit(1).alias("midnight"))
    line = changes.drop("started").withColumn("midnight", F.lit(0)).unionByName(midnights).groupBy("bike_type", "moment").agg(
        F.sum("change").alias("change"), F.max("midnight").alias("midnight"))
    counted = running_sum(line, ["bike_type"], [F.col("moment")], {"in_use": F.col("change")}, F.to_date("moment"))
    next_day = F.date_add(F.to_date("moment"), 1).cast("timestamp_ntz")
    ridden = F.when(F.col("midnight") == 1, F.col("in_use") * DAY).otherwise(F.col("change") * _micros("moment", next_day))
    days = counted.groupBy("bike_type", F.to_date("moment").alias("day")).agg(
        F.min(F.struct((-F.col("in_use")).alias("fewer"), "moment")).alias("peak"), F.sum(ridden).alias("ridden"),
        F.max("midnight").alias("within"))
    return days.where("within = 1").select("bike_type", "day", (-F.col("peak.fewer")).alias("peak_in_use"),
                                           F.col("peak.moment").alias("peak_at"), (F.col("ridden") / (60.0 * MINUTE)).alias("ride_hours"))


def fleet_peak_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily peak of bikes in use per bike type."""
    return peak_usage(TableSet(spark, base_dir).trips)


def reconcile_bikes(readings: DataFrame, trips: DataFrame) -> DataFrame:
    """Each station reading with the bikes that trips do not explain since the one before it.

    Readings and trips lie on one time line per station.  What happened
    between two readings is the difference of two running counts, so no trip
    counts twice.
    """
    known = distinct_readings(readings).where("bikes_available >= 0").select(
        "station_id", F.col("read_at").alias("moment"), F.lit(1).alias("side"), "reading_id", "bikes_available")
    current = current_trips(trips)
    moves = [current.select(F.col(f"{side}_station_id").alias("station_id"), F.col({"start": "started_at", "end": "ended_at"}[side]).alias("moment"),
                            F.lit(0).alias("side"), F.lit(int(side == "start")).alias("out"), F.lit(int(side == "end")).alias("in"))
             .dropna(subset=["station_id", "moment"]) for side in ("start", "end")]
    line = known.unionByName(moves[0].unionByName(moves[1]), allowMissingColumns=True)
    day = F.to_date("moment")
    counted = running_sum(line, ["station_id"], [F.col("moment"), F.col("side")],
                          {"out_so_far": F.coalesce("out", F.lit(0)), "in_so_far": F.coalesce("in", F.lit(0))}, day,
                          keys_not_null=True).where("side = 1").drop("side", "out", "in")
    pairs = neighbor_values(counted, ["station_id"], ["moment", "reading_id"], day,
                            ["moment", "bikes_available", "out_so_far", "in_so_far"], keys_not_null=True)
    departures = F.col("out_so_far") - F.col("prev_out_so_far")
    arrivals = F.col("in_so_far") - F.col("prev_in_so_far")
    return pairs.where(F.col("prev_moment").isNotNull()).select(
        "station_id", "reading_id", F.col("prev_moment").alias("previous_read_at"), F.col("moment").alias("read_at"),
        F.col("prev_bikes_available").alias("bikes_before"), "bikes_available", departures.alias("departures"),
        arrivals.alias("arrivals"),
        (F.col("bikes_available") - (F.col("prev_bikes_available") + arrivals - departures)).alias("unexplained"))


def station_bike_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bikes that appeared at or vanished from stations without a trip."""
    t = TableSet(spark, base_dir)
    return reconcile_bikes(t.dock_readings, t.trips)


# ------------------------------------------------- reference SQL (DuckDB)

FARE_AUDIT_SQL = f"""
WITH {SQL_CURRENT_TRIPS},
     c AS (SELECT trip_id, started_at, {SQL_BIKE_TYPE} AS type, {SQL_FARE} AS charged,
                  CASE WHEN rider_id IS NULL THEN 'walk-up' ELSE 'member' END AS kind,
                  CASE WHEN {SQL_CLOSED} THEN (epoch_us(ended_at) - epoch_us(started_at) + 59999999) // 60000000 END AS minutes
           FROM cur),
     p AS (SELECT c.trip_id, t.* FROM c JOIN tariffs t ON t.valid_from <= c.started_at
             AND lower(trim(t.bike_type)) = c.type AND lower(trim(t.rider_kind)) = c.kind
           QUALIFY row_number() OVER (PARTITION BY c.trip_id ORDER BY t.valid_from DESC, t.tariff_id DESC) = 1),
     e AS (SELECT c.trip_id, p.tariff_id, c.minutes, c.charged,
                  CASE WHEN p.tariff_id IS NOT NULL THEN CAST(CAST(coalesce(p.unlock_cents, 0)
                       + coalesce(p.minute_cents, 0) * greatest(minutes - coalesce(p.free_minutes, 0), 0)
                       + coalesce(p.surcharge_cents, 0) * minutes AS DECIMAL(18,2)) * 0.01 AS DECIMAL(18,2)) END AS expected
           FROM c LEFT JOIN p ON p.trip_id = c.trip_id)
SELECT trip_id, tariff_id, minutes, charged AS charged_eur, CASE WHEN minutes IS NOT NULL THEN expected END AS expected_eur,
       CAST(charged - CASE WHEN minutes IS NOT NULL THEN expected END AS DECIMAL(18,2)) AS difference_eur
FROM e"""

FLEET_PEAK_USAGE_SQL = f"""
WITH {SQL_CURRENT_TRIPS},
     c AS (SELECT coalesce({SQL_BIKE_TYPE}, '?') AS type, started_at AS s, ended_at AS e FROM cur WHERE {SQL_CLOSED}),
     d AS (SELECT type, CAST(day AS DATE) AS day FROM (SELECT DISTINCT type FROM c),
             (SELECT unnest(generate_series(min(date_trunc('day', s)), max(date_trunc('day', s)), INTERVAL 1 DAY)) AS day FROM c)),
     m AS (SELECT type, s AS t, 1 AS n FROM c UNION ALL SELECT type, e, -1 FROM c UNION ALL SELECT type, CAST(day AS TIMESTAMP), 0 FROM d),
     r AS (SELECT type, t, sum(n) OVER (PARTITION BY type ORDER BY t) AS n FROM m),
     p AS (SELECT type, CAST(t AS DATE) AS day, n, t FROM r
           QUALIFY row_number() OVER (PARTITION BY type, CAST(t AS DATE) ORDER BY n DESC, t) = 1),
     h AS (SELECT d.type, d.day, sum(epoch_us(least(e, CAST(day + 1 AS TIMESTAMP))) - epoch_us(greatest(s, CAST(day AS TIMESTAMP)))) AS us
           FROM d JOIN c ON c.type = d.type AND s < CAST(day + 1 AS TIMESTAMP) AND e > CAST(day AS TIMESTAMP) GROUP BY 1, 2)
SELECT nullif(d.type, '?') AS bike_type, d.day, CAST(p.n AS BIGINT) AS peak_in_use, p.t AS peak_at, coalesce(h.us, 0) / 3.6e9 AS ride_hours
FROM d JOIN p ON p.type = d.type AND p.day = d.day LEFT JOIN h ON h.type = d.type AND h.day = d.day"""

STATION_BIKE_RECONCILIATION_SQL = f"""
WITH {SQL_CURRENT_TRIPS},
     r AS (SELECT DISTINCT reading_id, station_id, read_at, bikes_available FROM dock_readings WHERE bikes_available >= 0),
     q AS (SELECT *, lag(read_at) OVER w AS previous, lag(bikes_available) OVER w AS before FROM r
           WINDOW w AS (PARTITION BY station_id ORDER BY read_at, reading_id)),
     o AS (SELECT reading_id, count(*) AS n FROM q JOIN cur ON start_station_id = station_id AND started_at > previous
             AND started_at <= read_at GROUP BY 1),
     i AS (SELECT reading_id, count(*) AS n FROM q JOIN cur ON end_station_id = station_id AND ended_at > previous
             AND ended_at <= read_at GROUP BY 1)
SELECT station_id, q.reading_id, previous AS previous_read_at, read_at, before AS bikes_before, bikes_available,
       coalesce(o.n, 0) AS departures, coalesce(i.n, 0) AS arrivals,
       bikes_available - (before + coalesce(i.n, 0) - coalesce(o.n, 0)) AS unexplained
FROM q LEFT JOIN o ON o.reading_id = q.reading_id LEFT JOIN i ON i.reading_id = q.reading_id WHERE previous IS NOT NULL"""
