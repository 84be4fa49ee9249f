"""Model jobs for the map and planning views: service zones from k-means
and an hourly departure forecast per station."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dashprep.functions.timecols import hour_start
from dashprep.operators.combine import lookup_join
from dashprep.plans.common import current_trips, station_labels
from dashprep.plans.weather import latest_weather
from dashprep.session import materialize
from dashprep.sources.tables import TableSet

N_ZONES = 12
SEED = 7


def located_stations(stations: DataFrame) -> DataFrame:
    return stations.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()
                          & ~((F.col("lat") == 0) & (F.col("lon") == 0)))


def zone_clusters(stations: DataFrame, trips: DataFrame, k: int = N_ZONES) -> DataFrame:
    """Service zones: k-means over standardized latitude, longitude and
    log departures of each located station (Spark ML, iterative)."""
    dep = current_trips(trips).groupBy(F.col("start_station_id").alias("station_id")).agg(
        F.count(F.lit(1)).alias("departures"))
    st = located_stations(stations).select("station_id", "lat", "lon")
    pts = (st.join(dep, "station_id", "left")
             .withColumn("departures", F.coalesce("departures", F.lit(0)))
             .withColumn("log_dep", F.log1p(F.col("departures").cast("double"))))
    pts = materialize(pts)
    zoning = Pipeline(stages=[
        VectorAssembler(inputCols=["lat", "lon", "log_dep"], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=SEED, featuresCol="features", predictionCol="zone", maxIter=50),
    ])
    model = zoning.fit(pts)
    zoned = model.transform(pts).drop("raw", "features")
    centers = zoned.groupBy("zone").agg(F.avg("lat").alias("zone_lat"), F.avg("lon").alias("zone_lon"),
                                        F.count(F.lit(1)).alias("zone_stations"))
    names = station_labels(stations).select("station_id", "name_clean")
    out = zoned.join(centers, "zone").join(names, "station_id", "left")
    return out.select("station_id", "name_clean", "lat", "lon", "departures",
                      F.col("zone").cast("int").alias("zone"), "zone_lat", "zone_lon", "zone_stations")


def station_zone_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stations grouped into service zones by location and demand."""
    t = TableSet(spark, base_dir)
    return zone_clusters(t.stations, t.trips)


# ---------------------------------------------------------------- forecast

HOLDOUT_DAYS = 28
HORIZON_DAYS = 7
CONDITIONS = ["clear", "cloudy", "rain", "storm", "fog", "snow"]


def _features(df: DataFrame) -> DataFrame:
    """Calendar and weather features of (station, hour) rows."""
    h = F.col("hour_start")
    cond = F.col("condition")
    return df.withColumns({
        "hod": F.hour(h).cast("double"),
        "dow": F.weekday(h).cast("double"),
        "moy": (F.month(h) - 1).cast("double"),
        **{f"is_{c}": F.coalesce((cond == F.lit(c)).cast("double"), F.lit(0.0)) for c in CONDITIONS},
        "temp": F.coalesce(F.col("temp_c"), F.lit(15.0)),
        "rain_mm": F.coalesce(F.col("precip_mm"), F.lit(0.0)),
        "wind": F.coalesce(F.col("wind_kmh"), F.lit(10.0)),
        "humid": F.coalesce(F.col("humidity_pct").cast("double"), F.lit(60.0)),
    })


def _design(train_rows: DataFrame):
    encoder = OneHotEncoder(inputCols=["hod", "dow", "moy"], outputCols=["hod_v", "dow_v", "moy_v"],
                            dropLast=True)
    assembler = VectorAssembler(outputCol="features", inputCols=[
        "station_level", "hod_v", "dow_v", "moy_v", *[f"is_{c}" for c in CONDITIONS],
        "temp", "rain_mm", "wind", "humid"])
    lr = LinearRegression(featuresCol="features", labelCol="departures", predictionCol="pred",
                          solver="normal", regParam=0.01)
    return Pipeline(stages=[encoder, assembler, lr]).fit(train_rows)


def forecast_departures(trips: DataFrame, weather: DataFrame, stations: DataFrame) -> DataFrame:
    """Hourly departures per registered station: a linear model on calendar,
    weather and the station's own mean level, fitted on all but the last
    four weeks, scored on them (held-out RMSE and a station-mean baseline),
    and used to forecast the week after the data with typical weather for
    each month and hour.  Training rows are station x hour, so their number
    follows the calendar span, not the trip volume."""
    dep = (current_trips(trips).where(F.col("start_station_id").isNotNull())
           .groupBy(F.col("start_station_id").alias("station_id"), hour_start("started_at").alias("hour_start"))
           .agg(F.count(F.lit(1)).alias("departures")))
    hours = latest_weather(weather).withColumnRenamed("obs_at", "hour_start")
    last_hour = hours.select(F.max("hour_start")).scalar()
    cutoff = last_hour - F.expr(f"INTERVAL {HOLDOUT_DAYS} DAYS")
    st = stations.select("station_id")
    # Every registered station with every hour of the weather range, generated
    # per station from scalar bounds rather than by a join of all pairs.
    first_hour = hours.select(F.min("hour_start")).scalar()
    station_hours = st.select("station_id", F.explode(F.sequence(
        first_hour, last_hour, F.expr("INTERVAL 1 HOUR"))).alias("hour_start"))
    rows = (lookup_join(station_hours.hint("merge"), hours, ["hour_start"], how="inner", null_safe=False)
            .join(dep, ["station_id", "hour_start"], "left")
            .withColumn("departures", F.coalesce(F.col("departures"), F.lit(0)).cast("double")))
    rows = _features(rows).withColumn("is_train", F.col("hour_start") < cutoff)
    level = (rows.where("is_train").groupBy("station_id")
             .agg(F.avg("departures").alias("station_level")))
    rows = materialize(rows.join(level, "station_id", "left").withColumn(
        "station_level", F.coalesce("station_level", F.lit(0.0))))
    model = _design(rows.where("is_train"))
    test = model.transform(rows.where(~F.col("is_train")))
    err = test.select(
        F.sqrt(F.avg((F.col("pred") - F.col("departures")) ** 2)).alias("rmse"),
        F.sqrt(F.avg((F.col("station_level") - F.col("departures")) ** 2)).alias("baseline_rmse"))
    rmse = err.select(F.struct("rmse", "baseline_rmse")).scalar()
    typical = (rows.groupBy(F.month("hour_start").alias("m"), F.hour("hour_start").alias("h"))
               .agg(F.avg("temp").alias("temp_c"), F.avg("rain_mm").alias("precip_mm"),
                    F.avg("wind").alias("wind_kmh"), F.avg("humid").alias("humidity_pct"),
                    *[F.avg(f"is_{c}").alias(f"typical_{c}") for c in CONDITIONS]))
    future = (st.join(level, "station_id", "left")
                .withColumn("station_level", F.coalesce("station_level", F.lit(0.0)))
                .select("station_id", "station_level", F.explode(F.sequence(
                    last_hour + F.expr("INTERVAL 1 HOUR"),
                    last_hour + F.expr(f"INTERVAL {HORIZON_DAYS * 24} HOURS"),
                    F.expr("INTERVAL 1 HOUR"))).alias("hour_start")))
    future = (future.withColumns({"m": F.month("hour_start"), "h": F.hour("hour_start")})
              .join(typical, ["m", "h"], "left").withColumn("condition", F.lit(None).cast("string")))
    # A condition counts by its share of the month's weather at that hour.
    scored = model.transform(_features(future).withColumns(
        {f"is_{c}": F.coalesce(f"typical_{c}", F.lit(0.0)) for c in CONDITIONS}))
    return scored.select("station_id", "hour_start",
                         F.greatest(F.col("pred"), F.lit(0.0)).alias("forecast_departures"),
                         rmse.getField("rmse").alias("holdout_rmse"),
                         rmse.getField("baseline_rmse").alias("baseline_rmse"))


def demand_forecast_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forecast of hourly departures per station for the week after the data."""
    t = TableSet(spark, base_dir)
    return forecast_departures(t.trips, t.weather_hourly, t.stations)
