"""Order and time operators: gap-free resampling, rolling and running
aggregates, period-over-period change and per-group top-n.

Windows over raw rows are partitioned by a key *and* a time chunk where the
result allows it (``running_sum``), so that one very frequent key is spread
over many tasks instead of sorting in one.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dashprep.session import materialize


BLOCK_ROWS = 100_000        # rows of a group that one task rolls over


def period_grid(df: DataFrame, by: Sequence[str], period: str, step: str,
                lo: Column | None = None, hi: Column | None = None) -> DataFrame:
    """Every period from each group's first to its last ``period`` value.

    ``step`` is an interval literal such as ``'1 hour'``, ``'1 day'`` or
    ``'1 month'``.  Fixed bounds ``lo``/``hi`` replace the group's own.  The
    grid grows with the time span of a group, not with its row count.
    """
    bounds = df.groupBy(*by).agg(F.min(period).alias("__lo"), F.max(period).alias("__hi"))
    if lo is not None:
        bounds = bounds.withColumn("__lo", lo)
    if hi is not None:
        bounds = bounds.withColumn("__hi", hi)
    seq = F.sequence(F.col("__lo"), F.col("__hi"), F.expr(f"INTERVAL {step}"))
    # The planner sizes an exploded grid like its input, which can be far
    # smaller; the hint keeps the grid from being broadcast.
    return bounds.select(*by, F.explode(seq).alias(period)).hint("merge")


def resample(df: DataFrame, period: str, step: str, metrics: Sequence[Column],
             by: Sequence[str] = (), count_col: str = "n",
             lo: Column | None = None, hi: Column | None = None) -> DataFrame:
    """One row per group and calendar period, gaps included.

    ``period`` names a column already truncated to the period.  Periods
    without rows have ``count_col`` 0 and the other metrics null.
    """
    agg = df.groupBy(*by, period).agg(F.count(F.lit(1)).alias(count_col), *metrics)
    grid = period_grid(df, by, period, step, lo, hi)
    keys = [*by, period]
    right = agg.withColumnsRenamed({k: f"__r_{k}" for k in keys})
    cond = None
    for k in keys:
        test = grid[k].eqNullSafe(right[f"__r_{k}"])
        cond = test if cond is None else cond & test
    joined = grid.join(right, cond, "left").drop(*[f"__r_{k}" for k in keys])
    return joined.withColumn(count_col, F.coalesce(F.col(count_col), F.lit(0)))


def rolling_stats(df: DataFrame, col: str, by: Sequence[str], order_by: Sequence[str | Column],
                  n: int | None = None, sum_col: str = "rolling_sum",
                  mean_col: str = "rolling_mean", chunk: Column | None = None) -> DataFrame:
    """Sum and mean over the last ``n`` rows (partial frames at the start),
    or over all earlier rows when ``n`` is None.

    A series of one row per period (see ``resample``) fits one task.  For
    others pass a ``chunk`` that does not decrease along the order: rows are
    then numbered across chunks and dealt into blocks, each with the few rows
    before it, so that a frequent group is spread over many tasks.
    """
    if n is not None and chunk is not None:
        size = max(BLOCK_ROWS, n)
        d = running_sum(df, by, [F.col(c) if isinstance(c, str) else c for c in order_by], {"row_": F.lit(1)}, chunk)
        d = d.withColumns({"block_": F.floor((F.col("row_") - 1) / size), "extra_": F.lit(False)})
        ahead = d.where((F.col("row_") - 1) % size >= size - n + 1).withColumns(
            {"block_": F.col("block_") + 1, "extra_": F.lit(True)})
        w = Window.partitionBy(*by, "block_").orderBy("row_").rowsBetween(-(n - 1), Window.currentRow)
        out = d.unionByName(ahead).withColumns({sum_col: F.sum(col).over(w), mean_col: F.avg(col).over(w)})
        return out.where(~F.col("extra_")).drop("row_", "block_", "extra_")
    start = Window.unboundedPreceding if n is None else -(n - 1)
    w = Window.partitionBy(*by).orderBy(*order_by).rowsBetween(start, Window.currentRow)
    return df.withColumns({sum_col: F.sum(col).over(w), mean_col: F.avg(col).over(w)})


def period_change(df: DataFrame, col: str, by: Sequence[str], order_by: Sequence[str | Column],
                  periods: int = 1, change_col: str = "change",
                  pct_col: str = "pct_change") -> DataFrame:
    """Change from the row ``periods`` earlier, absolute and relative.

    The relative change is null when the earlier value is null or zero.
    Apply to a gap-free series so that rows are periods.
    """
    w = Window.partitionBy(*by).orderBy(*order_by)
    prev = F.lag(col, periods).over(w)
    return (df.withColumn("__prev", prev)
              .withColumn(change_col, F.col(col) - F.col("__prev"))
              .withColumn(pct_col, F.try_divide(F.col(change_col).cast("double"),
                                                F.nullif(F.col("__prev"), F.lit(0)).cast("double")))
              .drop("__prev"))


def top_n(df: DataFrame, by: Sequence[str], order_by: Sequence[Column], n: int,
          ties: bool = False, rank_col: str = "rank") -> DataFrame:
    """The best ``n`` rows of each group; with ``ties`` every row ranked
    ``<= n`` (``rank``), so ties may give more rows.

    Spark plans the filter as a group limit: every map task keeps at most
    ``n`` rows (plus ties) per group before the shuffle, so a frequent group
    is cut down before it reaches one task.
    """
    w = Window.partitionBy(*by).orderBy(*order_by)
    fn = F.rank() if ties else F.row_number()
    return df.withColumn(rank_col, fn.over(w).cast("int")).where(F.col(rank_col) <= n)


def _group_key(by: Sequence[str]) -> Column:
    """One non-null text key per group (null key values included), so that
    windows and joins on it share one hash partitioning."""
    if not by:
        return F.lit("")
    return F.to_json(F.struct(*[F.col(c) for c in by]), {"ignoreNullFields": "false"})


def running_agg(df: DataFrame, by: Sequence[str], order_by: Sequence[Column],
                values: Mapping[str, Column], chunk: Column, fn: str = "sum",
                inclusive: bool = True, keys_not_null: bool = False) -> DataFrame:
    """Running sums or maxima per group in ``order_by`` order.

    ``chunk`` must not decrease along ``order_by`` within a group (for
    example the day of the ordering timestamp).  Rows are scanned within
    (group, chunk) windows; chunk totals (a partial aggregation) are
    combined in order per group in a window over one row per chunk, and
    each row adds its chunk's offset.  A group holding a third of all rows
    is thus spread over as many tasks as it has chunks, and the offsets
    join reuses the (group, chunk) partitioning of the row windows.  Nulls are skipped;
    the result is null while every input so far is null.  With
    ``inclusive=False`` the current row is left out.  With
    ``keys_not_null`` the group columns are used as they are; otherwise a
    text key stands for them so that a null key is a group of its own.
    """
    agg = {"sum": F.sum, "max": F.max}[fn]
    d = df.withColumn("__chunk", chunk)
    if keys_not_null:
        g = list(by)
    else:
        d, g = d.withColumn("__g", _group_key(by)), ["__g"]
    end = Window.currentRow if inclusive else -1
    w_local = (Window.partitionBy(*g, "__chunk").orderBy(*order_by)
               .rowsBetween(Window.unboundedPreceding, end))
    local = d.withColumns({f"__loc_{o}": agg(v).over(w_local) for o, v in values.items()})
    totals = d.groupBy(*g, "__chunk").agg(*[agg(v).alias(f"__tot_{o}") for o, v in values.items()])
    w_prev = (Window.partitionBy(*g).orderBy("__chunk")
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select(*g, "__chunk",
                            *[agg(f"__tot_{o}").over(w_prev).alias(f"__off_{o}") for o in values])
    joined = local.join(offsets, [*g, "__chunk"], "left")

    def combine(o: str) -> Column:
        loc, off = F.col(f"__loc_{o}"), F.col(f"__off_{o}")
        if fn == "max":
            return F.greatest(loc, off)
        return (F.when(loc.isNull() & off.isNull(), F.lit(None))
                 .otherwise(F.coalesce(off, F.lit(0)) + F.coalesce(loc, F.lit(0))))

    out = joined.withColumns({o: combine(o) for o in values})
    return out.drop(*[c for c in out.columns if c.startswith("__")])


def running_sum(df: DataFrame, by: Sequence[str], order_by: Sequence[Column],
                values: Mapping[str, Column], chunk: Column, keys_not_null: bool = False) -> DataFrame:
    """Inclusive running sums per group; see ``running_agg``."""
    return running_agg(df, by, order_by, values, chunk, "sum", inclusive=True,
                       keys_not_null=keys_not_null)


def neighbor_values(df: DataFrame, by: Sequence[str], order_cols: Sequence[str], chunk: Column,
                    cols: Sequence[str], direction: str = "prev", prefix: str = "prev_",
                    keys_not_null: bool = False) -> DataFrame:
    """The previous (``lag``) or next (``lead``) row's ``cols`` per group,
    in ascending ``order_cols`` order.

    ``chunk`` must not decrease along the order.  Neighbours are found in
    (group, chunk) windows; the first (or last) row of a chunk takes its
    neighbour from the nearest chunk, found in a window over one row per
    chunk.  A frequent group is therefore spread over its chunks.
    ``keys_not_null`` is as for ``running_agg``.
    """
    fn = F.lag if direction == "prev" else F.lead
    d = df.withColumn("__chunk", chunk)
    if keys_not_null:
        g = list(by)
    else:
        d, g = d.withColumn("__g", _group_key(by)), ["__g"]
    w = Window.partitionBy(*g, "__chunk").orderBy(*order_cols)
    d = d.withColumns({prefix + c: fn(c).over(w) for c in cols})
    d = d.withColumn("__edge", fn(F.lit(1)).over(w).isNull())
    rec = F.struct(*[F.col(c) for c in cols])
    key = F.struct(*[F.col(c) for c in order_cols])
    pick = F.max_by(rec, key) if direction == "prev" else F.min_by(rec, key)
    per_chunk = d.groupBy(*g, "__chunk").agg(pick.alias("__rec"))
    wc = Window.partitionBy(*g).orderBy("__chunk")
    per_chunk = per_chunk.select(*g, "__chunk", fn("__rec").over(wc).alias("__near"))
    joined = d.join(per_chunk, [*g, "__chunk"], "left")
    out = joined.withColumns({prefix + c: F.when(F.col("__edge"), F.col(f"__near.{c}"))
                              .otherwise(F.col(prefix + c)) for c in cols})
    return out.drop(*[c for c in out.columns if c.startswith("__")])


def smaller_counts(df: DataFrame, cols: Mapping[str, str]) -> DataFrame:
    """For each row, how many rows have a strictly smaller value.

    ``cols`` maps new columns to value columns; null values get null.  Equal
    values are counted first, then ranges of values are added up in order, so
    no task sees all rows.  ``df`` is read once for each column.
    """
    for out, value in cols.items():
        counts = df.where(F.col(value).isNotNull()).groupBy(F.col(value).alias("value")).agg(F.count(F.lit(1)).alias("times"))
        # Written, so that the ranges stay the same in both passes over them.
        ranged = materialize(counts.repartitionByRange("value").withColumn("part", F.spark_partition_id()))
        before = running_agg(ranged, [], [F.col("value")], {"before": F.col("times")}, F.col("part"), inclusive=False,
                             keys_not_null=True)
        before = before.select(F.col("value").alias(value), F.coalesce("before", F.lit(0)).alias(out))
        df = df.join(before, value, "left")
    return df


def row_positions(df: DataFrame, order_by: Sequence[Column], out: str) -> DataFrame:
    """Number all rows from 0 under a total order.

    Rows are sorted by range over all tasks and numbered inside each one; the
    number of rows before each task gives their positions.
    """
    ordered = materialize(df.orderBy(*order_by).withColumn("__id", F.monotonically_increasing_id()))
    task, row = F.shiftright("__id", 33), F.col("__id").bitwiseAND((1 << 33) - 1)
    before = (ordered.groupBy(task.alias("__task")).agg(F.count(F.lit(1)).alias("__n"))
              .select("__task", (F.sum("__n").over(Window.orderBy("__task")) - F.col("__n")).alias("__before")))
    return (ordered.withColumn("__task", task).join(before, "__task").withColumn(out, F.col("__before") + row)
            .drop("__id", "__task", "__before"))
