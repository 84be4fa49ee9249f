"""Dashboard data: filter choices, headline figures and table pages."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dashprep.functions.timecols import wall_clock
from dashprep.operators.combine import concat_tables
from dashprep.operators.ordered import row_positions, top_n

NEAR_ROWS = 10_000          # rows from the start within which a page needs no full sort


def filter_options(fields: Sequence[tuple[str, DataFrame, Column]], limit: int) -> DataFrame:
    """The ``limit`` most frequent values of each field, ties by value.

    ``fields`` lists ``(field name, table, value expression)``; null values
    are left out.  Output: field, rank, value, n.
    """
    parts = []
    for name, df, value in fields:
        parts.append(df.select(F.lit(name).alias("field"), value.cast("string").alias("value"))
                       .where(F.col("value").isNotNull()))
    counts = concat_tables(parts).groupBy("field", "value").agg(F.count(F.lit(1)).alias("n"))
    ranked = top_n(counts, ["field"], [F.col("n").desc(), F.col("value").asc()], limit)
    return ranked.select("field", "rank", "value", "n")


def kpi_summary(df: DataFrame, ts: str, current: tuple, previous: tuple,
                metrics: Mapping[str, tuple[str, Column]]) -> DataFrame:
    """Each metric over two half-open time ranges ``[start, end)`` and its change.

    ``metrics`` maps a name to ``(kind, column)`` with kind ``count``,
    ``count_distinct``, ``sum`` (0 when empty) or ``mean``.  One aggregate
    pass computes both ranges.  pct_change is null when the previous value
    is 0 or null.
    """
    t = F.col(ts)
    in_cur = (t >= wall_clock(current[0])) & (t < wall_clock(current[1]))
    in_prev = (t >= wall_clock(previous[0])) & (t < wall_clock(previous[1]))
    scoped = df.where(in_cur | in_prev).withColumn("__cur", in_cur)

    def agg(kind: str, col: Column, mask: Column) -> Column:
        v = F.when(mask, col)
        if kind == "count":
            return F.count(v).cast("double")
        if kind == "count_distinct":
            return F.count_distinct(v).cast("double")
        if kind == "sum":
            return F.coalesce(F.sum(v).cast("double"), F.lit(0.0))
        if kind == "mean":
            return F.avg(v).cast("double")
        raise ValueError(kind)

    cells = []
    for name, (kind, col) in metrics.items():
        cells.append(F.struct(F.lit(name).alias("metric"),
                              agg(kind, col, F.col("__cur")).alias("current"),
                              agg(kind, col, ~F.col("__cur")).alias("previous")))
    wide = scoped.agg(F.array(*cells).alias("m"))
    long = wide.select(F.explode("m").alias("m")).select("m.*")
    change = F.col("current") - F.col("previous")
    return long.withColumns({
        "change": change,
        "pct_change": F.try_divide(change, F.nullif(F.col("previous"), F.lit(0.0))),
    })


def sort_page(df: DataFrame, order_by: Sequence[Column], page: int, size: int,
              row_col: str = "page_row") -> DataFrame:
    """Zero-based page ``page`` of ``size`` rows under a total order.

    ``order_by`` must end with a unique key so that pages neither overlap nor
    skip rows.  Pages near the start come from a bounded sort, in which each
    task keeps only the rows up to the page's end.  For later pages all rows
    are sorted by range over all tasks and numbered, so they cost the same.
    """
    first = page * size
    if first + size <= NEAR_ROWS:
        top = df.orderBy(*order_by).limit(first + size)
        placed = top.withColumn(row_col, F.row_number().over(Window.orderBy(*order_by)) - 1 - first)
        return placed.where(F.col(row_col) >= 0)
    placed = row_positions(df, order_by, "__pos").where(F.col("__pos").between(first, first + size - 1))
    return placed.withColumn(row_col, (F.col("__pos") - first).cast("int")).drop("__pos")
