"""Bounded-memory estimates for very large inputs: distinct counts,
quantiles and heavy hitters.  Each is a mergeable summary built with
partial aggregation, so memory per task does not grow with the data."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from dashprep.session import materialize


def approx_distinct(col: str | Column, lg_nom_entries: int = 12) -> Column:
    """Estimated distinct count from a theta sketch.

    The sketch is exact until it holds ``2 ** lg_nom_entries`` distinct
    values; beyond that the relative error is about ``1 / sqrt(2 ** lg)``
    (1.6 % at the default).
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.theta_sketch_estimate(F.theta_sketch_agg(c, lg_nom_entries))


def approx_quantiles(col: str | Column, probs: Sequence[float], accuracy: int = 1000) -> Column:
    """Approximate quantiles, each an actual value whose rank is within
    ``n / accuracy`` of the exact one (``percentile_approx``)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.percentile_approx(c.cast("double"), list(probs), accuracy)


def _misra_gries(counts: dict, k: int) -> dict:
    """Keep at most ``k`` counters: subtract the (k+1)-th largest count from
    every counter and drop those that reach zero (mergeable summary)."""
    if len(counts) <= k:
        return counts
    cut = sorted(counts.values(), reverse=True)[k]
    return {key: c - cut for key, c in counts.items() if c > cut}


def heavy_hitters(df: DataFrame, keys: Sequence[str], k: int, min_share: float,
                  max_rows: int, est_col: str = "est") -> DataFrame:
    """Frequent key combinations from one pass with ``k`` counters per task.

    Each task folds its Arrow batches into a Misra-Gries summary of at most
    ``k`` counters; summaries are merged by adding counters.  Estimates
    never exceed the true count and fall short by at most ``N / (k + 1)``
    (N = rows with all keys present).  Output: keys whose estimate is at
    least ``min_share * N``, the largest ``max_rows`` of them.
    """
    key_fields = [df.schema[c] for c in keys]
    out_schema = StructType([StructField(f.name, f.dataType) for f in key_fields]
                            + [StructField("__count", LongType()), StructField("__rows", LongType())])
    names = list(keys)

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict = {}
        rows = 0
        for batch in batches:
            batch = batch.dropna(subset=names)
            rows += len(batch)
            if batch.empty:
                continue
            for key, c in batch.groupby(names, sort=False).size().items():
                key = key if isinstance(key, tuple) else (key,)
                counts[key] = counts.get(key, 0) + int(c)
            counts = _misra_gries(counts, k)
        recs = [list(key) + [c, 0] for key, c in counts.items()]
        recs.append([None] * len(names) + [0, rows])
        yield pd.DataFrame(recs, columns=names + ["__count", "__rows"])

    # The summaries are tiny (k counters per task); writing them keeps the
    # one pass over the input from being repeated for the row total.
    parts = materialize(df.select(*names).mapInPandas(summarize, out_schema))
    total = parts.select(F.sum("__rows")).scalar()
    merged = (parts.where(F.col("__count") > 0).groupBy(*names)
                   .agg(F.sum("__count").alias(est_col)))
    keep = merged.where(F.col(est_col) >= F.lit(min_share) * total)
    return keep.orderBy(F.col(est_col).desc(), *names).limit(max_rows)
