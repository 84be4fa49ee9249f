"""Rider jobs: age bands, plan mix, applying the change feed, plan history
and retention cohorts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dashprep.functions.text import norm_category
from dashprep.functions.timecols import month_start
from dashprep.operators.clean import bin_values, deduplicate
from dashprep.operators.combine import lookup_join
from dashprep.operators.ordered import neighbor_values
from dashprep.plans.common import SQL_CURRENT_TRIPS, current_trips
from dashprep.session import fresh_folder
from dashprep.sources.files import read_table, write_table
from dashprep.sources.tables import TableSet
from dashprep.sources.versions import read_current, write_version

# Age bands of the demographic panels: edges in years and their labels.
AGE_EDGES = [0, 18, 25, 35, 45, 55, 65, 120]
AGE_LABELS = ["<18", "18-24", "25-34", "35-44", "45-54", "55-64", "65+"]
REFERENCE_YEAR = 2026


def rider_age_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each rider's age in the reference year and its band."""
    r = TableSet(spark, base_dir).riders.select(
        "rider_id", (F.lit(REFERENCE_YEAR) - F.col("birth_year")).cast("int").alias("age"))
    return bin_values(r, "age", AGE_EDGES, AGE_LABELS, "age_band", close_last=True)


def plan_mix_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly trips by rider plan with each plan's share of the month."""
    t = TableSet(spark, base_dir)
    plans = t.riders.select("rider_id", norm_category("plan").alias("plan"))
    cur = current_trips(t.trips).select("rider_id", month_start("started_at").alias("month"))
    joined = lookup_join(cur, plans, ["rider_id"], how="left", null_safe=False)
    g = joined.groupBy("month", "plan").agg(F.count(F.lit(1)).alias("n_trips"))
    month_total = F.sum("n_trips").over(Window.partitionBy("month"))
    return g.withColumn("share", F.col("n_trips") / month_total)


def _ordered_changes(updates: DataFrame) -> DataFrame:
    return updates.withColumn("op", F.lower(F.trim(F.col("op"))))


def apply_rider_changes(riders: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply the change feed: the last change per rider (by changed_at, then
    update_id) decides.  Deletes remove the rider; inserts and updates set
    plan and home_district (nulls included); an unknown rider gets its
    earliest change time as signup_at.  Riders without changes stay as
    they are, also those whose last applied change is newer than the feed's.
    Applying the same feed again changes nothing."""
    if "last_changed_at" not in riders.columns:
        riders = riders.withColumn("last_changed_at", F.lit(None).cast("timestamp_ntz"))
    ch = _ordered_changes(updates)
    last = deduplicate(ch, ["rider_id"], [F.col("changed_at").desc(), F.col("update_id").desc()])
    first_seen = ch.groupBy("rider_id").agg(F.min("changed_at").alias("__first"))
    last = last.join(first_seen, "rider_id").select(
        "rider_id", F.col("op").alias("__op"), F.col("plan").alias("__plan"),
        F.col("home_district").alias("__district"), F.col("changed_at").alias("__changed"), "__first")
    merged = riders.join(last, "rider_id", "full")
    has_change = F.col("__op").isNotNull() & F.coalesce(F.col("__changed") >= F.col("last_changed_at"), F.lit(True))
    out = merged.where(~(has_change & (F.coalesce(F.col("__op"), F.lit("")) == "delete"))).select(
        "rider_id",
        F.when(F.col("signup_at").isNotNull() | ~has_change, F.col("signup_at"))
         .otherwise(F.col("__first")).alias("signup_at"),
        F.when(has_change, F.col("__plan")).otherwise(F.col("plan")).alias("plan"),
        "birth_year",
        F.when(has_change, F.col("__district")).otherwise(F.col("home_district")).alias("home_district"),
        "profile",
        F.when(has_change, F.col("__changed")).otherwise(F.col("last_changed_at")).alias("last_changed_at"))
    return out


def merge_riders(spark: SparkSession, path: str, updates: DataFrame) -> None:
    """Apply a change feed to the versioned rider table at ``path``."""
    write_version(apply_rider_changes(read_current(spark, path), updates), path)


def rider_profile_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """A rider table after the change feed was merged into it in place."""
    t = TableSet(spark, base_dir)
    path = fresh_folder(spark, "riders")
    write_version(t.riders, path)
    merge_riders(spark, path, t.rider_updates)
    return read_current(spark, path)


def plan_history(riders: DataFrame, updates: DataFrame) -> DataFrame:
    """Validity intervals of each rider's (plan, home_district).

    The state after any insert or update equals that change's values, so a
    change opens a version exactly when the previous event was a delete (or
    there was none) or carried different values; no sequential pass is
    needed, only the previous event and the next boundary per rider.  Both
    are found per (rider, day), so a rider with most of the feed is still
    spread over many tasks.
    """
    base = riders.select("rider_id", F.col("signup_at").alias("ts"), F.lit(0).alias("src"),
                         F.lit(None).cast("long").alias("update_id"), F.lit("insert").alias("op"),
                         "plan", "home_district")
    ch = _ordered_changes(updates).select("rider_id", F.col("changed_at").alias("ts"),
                                          F.lit(1).alias("src"), "update_id", "op", "plan",
                                          "home_district")
    # Rider rows and changes always carry rider_id, so it serves as a plain key.
    ev = base.unionByName(ch)
    order = ["src", "ts", "update_id"]
    # The rider-table row comes before every change, so it gets the earliest chunk.
    chunk = F.when(F.col("src") == 0, F.lit(date(1900, 1, 1))).otherwise(F.to_date("ts"))
    ev = neighbor_values(ev, ["rider_id"], order, chunk, ["op", "plan", "home_district"], "prev", "prev_",
                         keys_not_null=True)
    is_upsert = F.col("op").isin("insert", "update")
    starts = is_upsert & (
        F.col("prev_op").isNull() | (F.col("prev_op") == "delete")
        | ~(F.col("plan").eqNullSafe(F.col("prev_plan"))
            & F.col("home_district").eqNullSafe(F.col("prev_home_district"))))
    bounds = ev.withColumn("is_start", starts).where(F.col("is_start") | (F.col("op") == "delete"))
    bounds = neighbor_values(bounds, ["rider_id"], order, chunk, ["ts"], "next", "next_",
                             keys_not_null=True)
    versions = (bounds.where(F.col("is_start"))
                      .withColumnRenamed("next_ts", "valid_to")
                      .where(F.col("valid_to").isNull() | (F.col("valid_to") != F.col("ts"))))
    return versions.select("rider_id", F.col("ts").alias("valid_from"), "valid_to", "plan",
                           "home_district", F.col("valid_to").isNull().alias("is_current"))


def rider_plan_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Plan and district history as validity intervals, written as a table."""
    t = TableSet(spark, base_dir)
    path = fresh_folder(spark, "rider-history")
    write_table(plan_history(t.riders, t.rider_updates), path, "parquet")
    return read_table(spark, path, "parquet")


def retention_cohorts(trips: DataFrame) -> DataFrame:
    """Monthly retention of riders by the month of their first trip.

    Works on distinct (rider, month) pairs; the offset grid is generated per
    cohort up to the last month with any trip, without a cross join.
    """
    act = (trips.where(F.col("rider_id").isNotNull())
           .select("rider_id", month_start("started_at").alias("month")).distinct())
    first = act.groupBy("rider_id").agg(F.min("month").alias("cohort_month"))
    # Offsets run up to the last month with any trip, riders or not.
    last_month = trips.select(F.max(month_start("started_at"))).scalar()
    rm = act.join(first, "rider_id").withColumn(
        "month_offset", F.months_between("month", "cohort_month").cast("int"))
    active = rm.groupBy("cohort_month", "month_offset").agg(F.count(F.lit(1)).alias("active_riders"))
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    grid = sizes.select("cohort_month", "cohort_size", F.explode(F.sequence(
        F.lit(0), F.months_between(last_month, F.col("cohort_month")).cast("int"))).alias("month_offset"))
    out = grid.join(active, ["cohort_month", "month_offset"], "left")
    return out.select("cohort_month", F.col("month_offset").cast("int"), "cohort_size",
                      F.coalesce("active_riders", F.lit(0)).alias("active_riders"),
                      (F.coalesce("active_riders", F.lit(0)) / F.col("cohort_size")).alias("retention"))


def rider_retention_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Retention per first-trip cohort and month offset."""
    return retention_cohorts(current_trips(TableSet(spark, base_dir).trips))


# ------------------------------------------------- reference SQL (DuckDB)

RIDER_AGE_BANDS_SQL = """
SELECT rider_id, CAST(2026 - birth_year AS INT) AS age,
       CASE WHEN 2026 - birth_year >= 0 AND 2026 - birth_year < 18 THEN '<18'
            WHEN 2026 - birth_year >= 18 AND 2026 - birth_year < 25 THEN '18-24'
            WHEN 2026 - birth_year >= 25 AND 2026 - birth_year < 35 THEN '25-34'
            WHEN 2026 - birth_year >= 35 AND 2026 - birth_year < 45 THEN '35-44'
            WHEN 2026 - birth_year >= 45 AND 2026 - birth_year < 55 THEN '45-54'
            WHEN 2026 - birth_year >= 55 AND 2026 - birth_year < 65 THEN '55-64'
            WHEN 2026 - birth_year >= 65 AND 2026 - birth_year <= 120 THEN '65+' END AS age_band
FROM riders"""

PLAN_MIX_MONTHLY_SQL = f"""
WITH {SQL_CURRENT_TRIPS},
     v AS (SELECT CAST(date_trunc('month', started_at) AS DATE) AS month,
                  nullif(lower(regexp_replace(r.plan, '^\\s+|\\s+$', '', 'g')), '') AS plan
           FROM cur LEFT JOIN riders r ON cur.rider_id = r.rider_id),
     g AS (SELECT month, plan, count(*) AS n_trips FROM v GROUP BY 1, 2)
SELECT month, plan, n_trips, n_trips / sum(n_trips) OVER (PARTITION BY month) AS share FROM g"""

RIDER_PROFILE_UPSERT_SQL = """
WITH ch AS (SELECT *, lower(trim(op)) AS op2 FROM rider_updates),
     last AS (SELECT * FROM ch QUALIFY row_number() OVER (PARTITION BY rider_id
                                                          ORDER BY changed_at DESC, update_id DESC) = 1),
     first AS (SELECT rider_id, min(changed_at) AS first_at FROM ch GROUP BY 1),
     m AS (SELECT coalesce(r.rider_id, l.rider_id) AS rider_id, r.signup_at, r.plan, r.birth_year,
                  r.home_district, r.profile, l.op2, l.plan AS new_plan, l.home_district AS new_district,
                  l.changed_at, f.first_at
           FROM riders r FULL JOIN last l ON r.rider_id = l.rider_id
           LEFT JOIN first f ON f.rider_id = l.rider_id)
SELECT rider_id,
       CASE WHEN signup_at IS NOT NULL OR op2 IS NULL THEN signup_at ELSE first_at END AS signup_at,
       CASE WHEN op2 IS NOT NULL THEN new_plan ELSE plan END AS plan, birth_year,
       CASE WHEN op2 IS NOT NULL THEN new_district ELSE home_district END AS home_district, profile,
       changed_at AS last_changed_at
FROM m WHERE op2 IS DISTINCT FROM 'delete'"""

RIDER_PLAN_HISTORY_SQL = """
WITH ev AS (SELECT rider_id, signup_at AS ts, 0 AS src, CAST(NULL AS BIGINT) AS update_id, 'insert' AS op,
                   plan, home_district FROM riders
            UNION ALL
            SELECT rider_id, changed_at, 1, update_id, lower(trim(op)), plan, home_district
            FROM rider_updates),
     m AS (SELECT *, op IN ('insert', 'update') AND (
                    lag(op) OVER w IS NULL OR lag(op) OVER w = 'delete'
                    OR plan IS DISTINCT FROM lag(plan) OVER w
                    OR home_district IS DISTINCT FROM lag(home_district) OVER w) AS is_start
           FROM ev WINDOW w AS (PARTITION BY rider_id ORDER BY src, ts, update_id)),
     b AS (SELECT *, lead(ts) OVER (PARTITION BY rider_id ORDER BY src, ts, update_id) AS valid_to
           FROM m WHERE is_start OR op = 'delete')
SELECT rider_id, ts AS valid_from, valid_to, plan, home_district, valid_to IS NULL AS is_current
FROM b WHERE is_start AND (valid_to IS NULL OR valid_to <> ts)"""

RIDER_RETENTION_COHORTS_SQL = f"""
WITH {SQL_CURRENT_TRIPS},
     act AS (SELECT DISTINCT rider_id, CAST(date_trunc('month', started_at) AS DATE) AS month FROM cur
             WHERE rider_id IS NOT NULL),
     first AS (SELECT rider_id, min(month) AS cohort_month FROM act GROUP BY 1),
     sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM first GROUP BY 1),
     lastm AS (SELECT CAST(date_trunc('month', max(started_at)) AS DATE) AS m FROM cur),
     grid AS (SELECT cohort_month, cohort_size, CAST(o.range AS INT) AS month_offset
              FROM sizes, lastm, range(0, datediff('month', cohort_month, lastm.m) + 1) o),
     a AS (SELECT f.cohort_month, CAST(datediff('month', f.cohort_month, act.month) AS INT) AS month_offset,
                  count(*) AS n FROM act JOIN first f USING (rider_id) GROUP BY 1, 2)
SELECT grid.cohort_month, grid.month_offset, cohort_size, coalesce(a.n, 0) AS active_riders,
       coalesce(a.n, 0) / cohort_size AS retention
FROM grid LEFT JOIN a ON a.cohort_month = grid.cohort_month AND a.month_offset = grid.month_offset"""
