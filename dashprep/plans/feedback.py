"""Feedback jobs: tag rows, comment search, cleaned feedback, ratings per
station and bike type, and the links between feedback and trips."""

from __future__ import annotations

import unicodedata

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dashprep.functions.text import fold_accents, nfc, norm_category, squish, strip_ws
from dashprep.operators.combine import join_tables
from dashprep.plans.common import (SQL_BIKE_TYPE, SQL_CURRENT_TRIPS, bike_type_norm,
                                   current_trips)
from dashprep.session import fresh_folder
from dashprep.sources.files import read_table, write_table
from dashprep.sources.tables import TableSet


def explode_feedback_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per tag and position; entries without tags keep one null row."""
    fb = TableSet(spark, base_dir).trip_feedback
    return fb.select("feedback_id", F.posexplode_outer("tags").alias("pos", "tag")).select(
        "feedback_id", F.col("pos").cast("int").alias("pos"), "tag")


def fold_text(text: str) -> str:
    """Python form of ``fold_accents`` for a search term given by the user."""
    decomposed = unicodedata.normalize("NFD", text)
    return "".join(ch for ch in decomposed if not unicodedata.combining(ch)).lower()


def search_comments(feedback: DataFrame, term: str) -> DataFrame:
    """Entries whose comment contains ``term``, ignoring case and accents."""
    hit = fold_accents("comment").contains(F.lit(fold_text(term)))
    return feedback.where(F.col("comment").isNotNull() & hit).select(
        "feedback_id", "trip_id", "submitted_at", "rating", "comment")


def feedback_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feedback whose comment mentions 'freno' (brake)."""
    return search_comments(TableSet(spark, base_dir).trip_feedback, "freno")


def clean_feedback(feedback: DataFrame, trips: DataFrame) -> DataFrame:
    """Validated rating, normalized comment, tags and channel, and whether
    the trip is known."""
    tags = F.coalesce(F.col("tags"), F.array().cast("array<string>"))
    tags = F.transform(tags, lambda t: F.lower(strip_ws(t)))
    tags = F.array_sort(F.array_distinct(F.filter(tags, lambda t: t.isNotNull() & (t != F.lit("")))))
    known = trips.select("trip_id").distinct().withColumn("trip_known", F.lit(True))
    out = feedback.select(
        "feedback_id", "trip_id", "submitted_at",
        F.when(F.col("rating").between(1, 5), F.col("rating")).alias("rating"),
        F.nullif(squish(nfc("comment")), F.lit("")).alias("comment"),
        tags.alias("tags"), norm_category("channel").alias("channel"))
    out = out.join(known, "trip_id", "left")
    return out.select("feedback_id", "trip_id", "submitted_at", "rating", "comment", "tags", "channel",
                      F.coalesce("trip_known", F.lit(False)).alias("trip_known"))


def feedback_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean the feedback, write it as a Parquet table and return the table."""
    t = TableSet(spark, base_dir)
    path = fresh_folder(spark, "feedback-clean")
    write_table(clean_feedback(t.trip_feedback, t.trips), path, "parquet")
    return read_table(spark, path, "parquet")


def _rated_with_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    t = TableSet(spark, base_dir)
    cur = current_trips(t.trips).select("trip_id", "start_station_id",
                                        bike_type_norm().alias("bike_type"))
    return t.trip_feedback.select("feedback_id", "trip_id", "rating").join(cur, "trip_id", "inner")


def feedback_rating_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feedback volume, mean rating and share of low ratings per start station."""
    fb = _rated_with_trip(spark, base_dir).where(F.col("start_station_id").isNotNull())
    rated = F.col("rating").between(1, 5)
    g = fb.groupBy(F.col("start_station_id").alias("station_id")).agg(
        F.count(F.lit(1)).alias("n_feedback"),
        F.count(F.when(rated, F.lit(1))).alias("n_rated"),
        F.avg(F.when(rated, F.col("rating"))).alias("mean_rating"),
        F.count(F.when(rated & (F.col("rating") <= 2), F.lit(1))).alias("__low"))
    return g.select("station_id", "n_feedback", "n_rated", "mean_rating",
                    F.try_divide(F.col("__low").cast("double"),
                                 F.nullif(F.col("n_rated"), F.lit(0)).cast("double")).alias("low_share"))


def rating_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ratings one to five per bike type of the rated trip, with shares."""
    fb = _rated_with_trip(spark, base_dir).where(F.col("rating").between(1, 5))
    counts = fb.groupBy("bike_type", "rating").agg(F.count(F.lit(1)).alias("n"))
    totals = fb.groupBy("bike_type").agg(F.count(F.lit(1)).alias("__total"))
    grid = totals.select("bike_type", "__total",
                         F.explode(F.sequence(F.lit(1), F.lit(5))).alias("rating"))
    cond = grid["bike_type"].eqNullSafe(counts["bike_type"]) & (grid["rating"] == counts["rating"])
    joined = grid.join(counts, cond, "left")
    n = F.coalesce(counts["n"], F.lit(0))
    return joined.select(grid["bike_type"], grid["rating"].cast("int").alias("rating"), n.alias("n"),
                         (n / grid["__total"]).alias("share"))


def orphan_feedback(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feedback whose trip_id matches no trip record."""
    t = TableSet(spark, base_dir)
    fb = t.trip_feedback.select("feedback_id", "trip_id", "submitted_at", "rating")
    return join_tables(fb, t.trips.select("trip_id"), ["trip_id"], "left_anti").select(
        "feedback_id", "trip_id", "submitted_at", "rating")


def trips_without_feedback(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current trips that received no feedback."""
    t = TableSet(spark, base_dir)
    cur = current_trips(t.trips).select("trip_id", "rider_id", "started_at")
    return join_tables(cur, t.trip_feedback.select("trip_id"), ["trip_id"], "left_anti")


# ------------------------------------------------- reference SQL (DuckDB)

_CUR = SQL_CURRENT_TRIPS

EXPLODE_FEEDBACK_TAGS_SQL = """
SELECT feedback_id, CAST(p.pos AS INT) AS pos, p.tag
FROM trip_feedback,
     LATERAL (SELECT CAST(NULL AS INT) AS pos, CAST(NULL AS VARCHAR) AS tag
              WHERE tags IS NULL OR len(tags) = 0
              UNION ALL
              SELECT i - 1, tags[i] FROM range(1, coalesce(len(tags), 0) + 1) r(i)) p"""

FEEDBACK_SEARCH_SQL = """
SELECT feedback_id, trip_id, submitted_at, rating, comment FROM trip_feedback
WHERE comment IS NOT NULL AND contains(lower(strip_accents(comment)), 'freno')"""

FEEDBACK_RATING_SUMMARY_SQL = f"""
WITH {_CUR},
     f AS (SELECT cur.start_station_id AS station_id, rating FROM trip_feedback
           JOIN cur USING (trip_id) WHERE cur.start_station_id IS NOT NULL)
SELECT station_id, count(*) AS n_feedback, count(*) FILTER (WHERE rating BETWEEN 1 AND 5) AS n_rated,
       avg(rating) FILTER (WHERE rating BETWEEN 1 AND 5) AS mean_rating,
       (count(*) FILTER (WHERE rating BETWEEN 1 AND 2))
         / nullif(count(*) FILTER (WHERE rating BETWEEN 1 AND 5), 0) AS low_share
FROM f GROUP BY 1"""

RATING_DISTRIBUTION_SQL = f"""
WITH {_CUR},
     f AS (SELECT {SQL_BIKE_TYPE} AS bike_type, rating FROM trip_feedback JOIN cur USING (trip_id)
           WHERE rating BETWEEN 1 AND 5),
     t AS (SELECT bike_type, count(*) AS total FROM f GROUP BY 1),
     g AS (SELECT bike_type, total, CAST(r.range AS INT) AS rating FROM t, range(1, 6) r),
     c AS (SELECT bike_type, rating, count(*) AS n FROM f GROUP BY 1, 2)
SELECT g.bike_type, g.rating, coalesce(c.n, 0) AS n, coalesce(c.n, 0) / g.total AS share
FROM g LEFT JOIN c ON g.bike_type IS NOT DISTINCT FROM c.bike_type AND g.rating = c.rating"""

ORPHAN_FEEDBACK_SQL = """
SELECT feedback_id, trip_id, submitted_at, rating FROM trip_feedback f
WHERE NOT EXISTS (SELECT 1 FROM trips t WHERE t.trip_id = f.trip_id)"""

TRIPS_WITHOUT_FEEDBACK_SQL = f"""
WITH {_CUR}
SELECT trip_id, rider_id, started_at FROM cur
WHERE NOT EXISTS (SELECT 1 FROM trip_feedback f WHERE f.trip_id = cur.trip_id)"""

FEEDBACK_INGEST_SQL = """
SELECT feedback_id, trip_id, submitted_at,
       CASE WHEN rating BETWEEN 1 AND 5 THEN rating END AS rating,
       nullif(regexp_replace(regexp_replace(nfc_normalize(comment), '\\s+', ' ', 'g'), '^ | $', '', 'g'), '')
         AS comment,
       coalesce(list_sort(list_distinct(list_filter(list_transform(tags, lambda t: lower(regexp_replace(t, '^\\s+|\\s+$', '', 'g'))),
                                                    lambda t: t IS NOT NULL AND t <> ''))),
                CAST([] AS VARCHAR[])) AS tags,
       nullif(lower(regexp_replace(channel, '^\\s+|\\s+$', '', 'g')), '') AS channel,
       EXISTS (SELECT 1 FROM trips t WHERE t.trip_id = f.trip_id) AS trip_known
FROM trip_feedback f"""
