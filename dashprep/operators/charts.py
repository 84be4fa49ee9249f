"""Chart data: tables small enough to draw, computed where the data lives.

The output size is set by bins, groups or a limit, never by the input size,
so the caller can collect the result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dashprep.operators.clean import is_finite
from dashprep.operators.combine import lookup_join
from dashprep.operators.quantiles import exact_quantiles
from dashprep.session import materialize


def _bin_grid(spark: SparkSession, bins: int) -> DataFrame:
    return spark.range(bins).select(F.col("id").cast("int").alias("bin"))


def histogram(df: DataFrame, col: str, bins: int,
              bounds: tuple[float, float] | None = None) -> DataFrame:
    """Equal-width histogram, empty bins included.

    Bin ``b`` covers ``[lo + b w, lo + (b + 1) w)``; the last bin also holds
    the upper bound.  Without ``bounds`` they are the min and max of the
    finite values (two scalar subqueries); if they are equal there is one
    bin with ``lo = hi``; with no finite value there are no rows.  With
    ``bounds``, values outside them are left out and all bins are returned.
    """
    spark = df.sparkSession
    x = F.col(col).cast("double")
    vals = df.where(is_finite(col)).select(x.alias("__x"))
    if bounds is None:
        stats = vals.select(F.struct(F.min("__x").alias("lo"), F.max("__x").alias("hi"),
                                     F.count(F.lit(1)).alias("n"))).scalar()
        lo, hi, n_all = stats.getField("lo"), stats.getField("hi"), stats.getField("n")
        n_bins = F.when(lo == hi, F.lit(1)).otherwise(F.lit(bins))
    else:
        lo, hi = F.lit(float(bounds[0])), F.lit(float(bounds[1]))
        vals = vals.where((F.col("__x") >= lo) & (F.col("__x") <= hi))
        n_all = F.lit(1)
        n_bins = F.lit(bins)
    width = (hi - lo) / F.lit(float(bins))
    idx = F.when(lo == hi, F.lit(0)).otherwise(
        F.least(F.floor((F.col("__x") - lo) / width), F.lit(bins - 1))).cast("int")
    counts = vals.select(idx.alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("n"))
    grid = (_bin_grid(spark, bins)
            .where((F.col("bin") < n_bins) & (n_all > 0))
            .select("bin",
                    (lo + F.col("bin") * width).alias("lo"),
                    F.when(lo == hi, hi).otherwise(lo + (F.col("bin") + 1) * width).alias("hi")))
    return (grid.join(counts, "bin", "left")
                .select("bin", "lo", "hi", F.coalesce(F.col("n"), F.lit(0)).alias("n")))


def bin_index(x: Column, lo: float, hi: float, width: float) -> Column:
    """Fixed bins ``floor((x - lo) / width)`` over ``[lo, hi]``; ``hi`` falls
    in the last bin; values outside are null."""
    last = int(round((hi - lo) / width)) - 1
    return (F.when((x >= F.lit(lo)) & (x <= F.lit(hi)),
                   F.least(F.floor((x - F.lit(lo)) / F.lit(width)), F.lit(last)))
             .cast("int"))


def fixed_histogram(df: DataFrame, col: str, lo: float, hi: float, width: float) -> DataFrame:
    """Histogram with fixed edges; all bins returned, empty ones with 0."""
    n_bins = int(round((hi - lo) / width))
    x = F.col(col).cast("double")
    counts = (df.select(bin_index(x, lo, hi, width).alias("bin")).where(F.col("bin").isNotNull())
                .groupBy("bin").agg(F.count(F.lit(1)).alias("n")))
    grid = _bin_grid(df.sparkSession, n_bins).select(
        "bin", (F.lit(lo) + F.col("bin") * F.lit(width)).alias("lo"),
        (F.lit(lo) + (F.col("bin") + 1) * F.lit(width)).alias("hi"))
    return (grid.join(counts, "bin", "left")
                .select("bin", "lo", "hi", F.coalesce(F.col("n"), F.lit(0)).alias("n")))


def density_grid(df: DataFrame, x: str, y: str, x_bins: tuple[float, float, float],
                 y_bins: tuple[float, float, float]) -> DataFrame:
    """Counts of non-empty heatmap cells; each axis is ``(lo, hi, width)``
    with the upper edge in the last bin; values outside are left out."""
    xb = bin_index(F.col(x).cast("double"), *x_bins)
    yb = bin_index(F.col(y).cast("double"), *y_bins)
    return (df.select(xb.alias("x_bin"), yb.alias("y_bin"))
              .where(F.col("x_bin").isNotNull() & F.col("y_bin").isNotNull())
              .groupBy("x_bin", "y_bin").agg(F.count(F.lit(1)).alias("n")))


def box_stats(df: DataFrame, col: str, by: Sequence[str], exact: bool = False,
              accuracy: int = 10000) -> DataFrame:
    """Box-plot statistics per group over its finite values.

    Quartiles are exact (linear interpolation at ``p (n - 1)``, by
    ``exact_quantiles``) or approximate (``percentile_approx``, rank error
    below ``n / accuracy``).
    Whiskers are the furthest values within 1.5 IQR of the box; outliers
    are the values beyond.  Two aggregate passes: quartiles, then whiskers
    over the rows with their group's quartiles joined in.
    """
    v = F.when(is_finite(col), F.col(col).cast("double"))
    if exact:
        quart = exact_quantiles(df.withColumn(col, v), col, list(by), [0.25, 0.5, 0.75], ["q1", "median", "q3"])
    else:
        qs = F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy).cast("array<double>")
        quart = (df.groupBy(*by).agg(F.count(v).alias("n"), qs.alias("__qs"))
                   .select(*by, "n", F.col("__qs")[0].alias("q1"), F.col("__qs")[1].alias("median"),
                           F.col("__qs")[2].alias("q3")))
    # Written once, so that the whiskers belong to the quartiles returned.
    quart = materialize(quart.withColumn("iqr", F.col("q3") - F.col("q1")))
    fences = quart.select(*by, (F.col("q1") - 1.5 * F.col("iqr")).alias("__lo"),
                          (F.col("q3") + 1.5 * F.col("iqr")).alias("__hi"))
    rows = lookup_join(df.select(*by, v.alias("__v")), fences, list(by), how="inner")
    inside = (F.col("__v") >= F.col("__lo")) & (F.col("__v") <= F.col("__hi"))
    whisk = rows.groupBy(*by).agg(
        F.min(F.when(inside, F.col("__v"))).alias("whisker_low"),
        F.max(F.when(inside, F.col("__v"))).alias("whisker_high"),
        F.count(F.when(~inside, F.lit(1))).alias("n_outliers"))
    out = lookup_join(quart, whisk, list(by), how="left")
    return out.select(*by, "n", "q1", "median", "q3", "iqr", "whisker_low", "whisker_high",
                      F.coalesce(F.col("n_outliers"), F.lit(0)).alias("n_outliers"))


def category_shares(df: DataFrame, col: str, metric: Column, n: int,
                    order_nulls_last: bool = True, value_col: str = "value",
                    value_type: str | None = None) -> DataFrame:
    """Top ``n`` categories by ``metric`` (ties by category, null last) plus
    one remainder row flagged ``is_other``, each with its share of the total.

    The per-category aggregate is small; the top rows come from a bounded
    sort-limit and the remainder and total from scalar subqueries.
    """
    per = df.groupBy(col).agg(metric.alias(value_col))
    if value_type:
        per = per.withColumn(value_col, F.col(value_col).cast(value_type))
    # One row per category, read by the main query and three scalar
    # subqueries: written once so the input is aggregated once.
    per = materialize(per)
    order = [F.col(value_col).desc(), F.col(col).asc_nulls_last() if order_nulls_last else F.col(col).asc()]
    total = per.select(F.sum(value_col)).scalar()
    n_cat = per.select(F.count(F.lit(1))).scalar()
    top = per.orderBy(*order).limit(n)
    top_sum = top.select(F.sum(value_col)).scalar()
    w = Window.orderBy(*order)
    ranked = top.select(col, F.row_number().over(w).cast("int").alias("rank"),
                        F.lit(False).alias("is_other"), value_col)
    rest = (df.sparkSession.range(1)
              .where(n_cat > F.lit(n))
              .select(F.lit(None).cast(per.schema[col].dataType).alias(col),
                      F.lit(None).cast("int").alias("rank"), F.lit(True).alias("is_other"),
                      (total - top_sum).cast(per.schema[value_col].dataType).alias(value_col)))
    both = ranked.unionByName(rest)
    return both.withColumn("share", F.try_divide(F.col(value_col).cast("double"),
                                                 F.nullif(total.cast("double"), F.lit(0.0))))


def scatter_sample(df: DataFrame, key: str, n: int, seed: int | str) -> DataFrame:
    """At most ``n`` rows chosen by the MD5 digest of ``'<seed>:<key>'``.

    The choice depends only on the key, so it is the same under any
    partitioning or row order.  Planned as a bounded top-n: each task keeps
    ``n`` rows.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))
    return df.withColumn("__digest", digest).orderBy("__digest", key).limit(n).drop("__digest")


def trendline(df: DataFrame, x: str, y: str, by: Sequence[str] = ()) -> DataFrame:
    """Least-squares slope and intercept of ``y`` on ``x`` and R squared.

    Rows need two finite values.  slope and intercept are null below two rows or
    when x is constant; r2 also when y is constant.
    """
    xs, ys = F.col(x).cast("double"), F.col(y).cast("double")
    both = is_finite(x) & is_finite(y)
    xv, yv = F.when(both, xs), F.when(both, ys)
    g = df.groupBy(*by).agg(
        F.count(xv).alias("n"), F.covar_pop(xv, yv).alias("__cxy"), F.var_pop(xv).alias("__vx"),
        F.var_pop(yv).alias("__vy"), F.avg(xv).alias("__mx"), F.avg(yv).alias("__my"))
    ok = (F.col("n") >= 2) & (F.col("__vx") > 0)
    slope = F.when(ok, F.col("__cxy") / F.col("__vx"))
    return g.select(
        *by, "n", slope.alias("slope"),
        F.when(ok, F.col("__my") - slope * F.col("__mx")).alias("intercept"),
        F.when(ok & (F.col("__vy") > 0),
               F.col("__cxy") * F.col("__cxy") / (F.col("__vx") * F.col("__vy"))).alias("r2"))
