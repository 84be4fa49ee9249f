"""Summaries and reshaping: grouped metrics, value counts, column
descriptions, pivots, melts, subtotals and correlations.

All of them aggregate with partial (map-side) aggregation, so a frequent
group key costs one partial row per task rather than one task holding the
group.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dashprep.operators.clean import is_finite
from dashprep.operators.combine import lookup_join
from dashprep.operators.quantiles import exact_quantiles


def _agg_expr(fn: str, col: str | None) -> Column:
    c = F.col(col) if col not in (None, "*") else None
    if fn == "count":
        return F.count(F.lit(1)) if c is None else F.count(c)
    table = {
        "count_distinct": F.count_distinct,
        "sum": F.sum,
        "mean": F.avg,
        "min": F.min,
        "max": F.max,
        "stddev": F.stddev_samp,
    }
    return table[fn](c)


def metric_columns(metrics: Mapping[str, tuple[str, str | None]]) -> list[Column]:
    """``{"out": ("fn", "col")}`` to aggregate expressions.

    Functions: count, count_distinct, sum, mean, min, max, stddev (sample).  Nulls are skipped; an all-null sum is null.
    """
    return [_agg_expr(fn, col).alias(name) for name, (fn, col) in metrics.items()]


def group_summary(df: DataFrame, by: Sequence[str],
                  metrics: Mapping[str, tuple[str, str | None]]) -> DataFrame:
    """One row per group (null keys form their own group) with the metrics.

    Beside the functions of ``metric_columns`` there is ``median``, exact and
    without holding a group's values in one task.
    """
    plain = {name: m for name, m in metrics.items() if m[0] != "median"}
    out = df.groupBy(*by).agg(F.count(F.lit(1)).alias("__n"), *metric_columns(plain))
    for name, (fn, col) in metrics.items():
        if fn == "median":
            out = lookup_join(out, exact_quantiles(df, col, by, [0.5], [name]).drop("n"), by)
    return out.select(*by, *metrics)


def value_counts(df: DataFrame, col: str, n_col: str = "n", share_col: str = "share") -> DataFrame:
    """Count and share of each value, null included as its own value.

    The total is a scalar subquery over the same grouped counts, whose
    shuffle Spark reuses.
    """
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias(n_col))
    total = counts.select(F.sum(n_col)).scalar()
    return counts.withColumn(share_col, F.try_divide(F.col(n_col).cast("double"), total))


_DESCRIBE = ("n", "n_missing", "mean", "stddev", "min", "q1", "median", "q3", "max")


def describe_columns(df: DataFrame, cols: Sequence[str], exact: bool = False,
                     accuracy: int = 10000, name_col: str = "column") -> DataFrame:
    """Per numeric column: count of present (finite) values, missing, mean,
    sample deviation, min, quartiles, max.

    Moments come from one aggregate pass.  Exact quartiles interpolate
    linearly at position ``p (n - 1)`` and are computed on the long form
    (column, value) by ``exact_quantiles``, so no column's values need to
    fit one task; approximate ones use ``percentile_approx``.
    """
    exprs = []
    for c in cols:
        v = F.when(is_finite(c), F.col(c).cast("double"))
        fields = [F.lit(c).alias(name_col), F.count(v).alias("n"),
                  (F.count(F.lit(1)) - F.count(v)).alias("n_missing"), F.avg(v).alias("mean"),
                  F.stddev_samp(v).alias("stddev"), F.min(v).alias("min"), F.max(v).alias("max")]
        if not exact:
            fields.append(F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy).cast("array<double>").alias("qs"))
        exprs.append(F.struct(*fields).alias(f"__d{len(exprs)}"))
    wide = df.agg(*exprs)
    long = wide.select(F.explode(F.array(*[F.col(f"__d{i}") for i in range(len(cols))])).alias("d"))
    stats = long.select("d.*")
    if exact:
        values = df.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias(name_col), F.when(is_finite(c), F.col(c).cast("double")).alias("x"))
            for c in cols])).alias("e")).select("e.*")
        qs = exact_quantiles(values, "x", [name_col], [0.25, 0.5, 0.75], ["q1", "median", "q3"]).drop("n")
        stats = stats.join(qs, name_col, "left")
    else:
        stats = stats.select("*", F.col("qs")[0].alias("q1"), F.col("qs")[1].alias("median"),
                             F.col("qs")[2].alias("q3"))
    return stats.select(name_col, "n", "n_missing", "mean", "stddev", "min", "q1", "median", "q3", "max")


def pivot_table(df: DataFrame, index: Sequence[str], column: str, values: Sequence,
                metric: Column, names: Sequence[str] | None = None,
                fill: object | None = None) -> DataFrame:
    """Long to wide: one row per index, one column per listed value.

    The pivot values must be given, which saves an extra pass to discover
    them and fixes the output schema.  ``fill`` replaces empty cells (use 0
    for counts).
    """
    wide = df.groupBy(*index).pivot(column, list(values)).agg(metric)
    names = list(names) if names is not None else [str(v) for v in values]
    wide = wide.withColumnsRenamed({str(v): n for v, n in zip(values, names)})
    if fill is not None:
        wide = wide.withColumns({n: F.coalesce(F.col(n), F.lit(fill)) for n in names})
    return wide


def melt_table(df: DataFrame, ids: Sequence[str], cols: Sequence[str],
               var: str = "variable", value: str = "value", value_type: str | None = None) -> DataFrame:
    """Wide to long: one row per input row and listed column."""
    src = df
    if value_type is not None:
        src = df.withColumns({c: F.col(c).cast(value_type) for c in cols})
    return src.unpivot(list(ids), list(cols), var, value)


def subtotals(df: DataFrame, levels: Sequence[str], metrics: Sequence[Column],
              level_col: str = "level") -> DataFrame:
    """Rollup over ``levels`` (outermost first) with a level number.

    ``level`` is 0 for the finest rows and grows by one for each rolled-up
    key, so a subtotal is never confused with a group whose key is null.
    """
    gid = F.grouping_id(*levels)
    # grouping_id sets one bit per rolled-up key; for a rollup the number of
    # rolled-up keys is the bit count.
    return (df.rollup(*levels).agg(*metrics, gid.alias("__gid"))
              .withColumn(level_col, F.bit_count(F.col("__gid")).cast("int"))
              .drop("__gid"))


def correlation_matrix(df: DataFrame, cols: Sequence[str], a_col: str = "col_a",
                       b_col: str = "col_b") -> DataFrame:
    """Pearson r for each unordered pair of columns (names in sorted order).

    Each pair uses only rows where both values are present and finite.  r is
    null below two pairs or when either variance is zero.  Every row is
    expanded into one (pair, x, y) entry per pair and aggregated by pair,
    with partial aggregation, so the plan stays small for any column count.
    """
    names = sorted(cols)
    pairs = []
    for i, a in enumerate(names):
        for b in names[i + 1:]:
            both = is_finite(a) & is_finite(b)
            pairs.append(F.struct(F.lit(a).alias(a_col), F.lit(b).alias(b_col),
                                  F.when(both, F.col(a).cast("double")).alias("x"),
                                  F.when(both, F.col(b).cast("double")).alias("y")))
    long = df.select(F.explode(F.array(*pairs)).alias("p")).select("p.*")
    n = F.count("x")
    var_x, var_y = F.var_samp("x"), F.var_samp("y")
    r = F.when((n >= 2) & (var_x > 0) & (var_y > 0),
               F.try_divide(F.covar_samp("x", "y"), F.sqrt(var_x * var_y)))
    return long.groupBy(a_col, b_col).agg(n.alias("n_pairs"), r.alias("r"))
