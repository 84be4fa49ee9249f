"""Joins and unions.

The planner decides how a join runs: it broadcasts a side only below
``spark.sql.autoBroadcastJoinThreshold`` bytes, and adaptive execution
re-plans with measured sizes and splits skewed partitions.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lookup_join(big: DataFrame, small: DataFrame, keys: Sequence[str], how: str = "left",
                null_safe: bool = True) -> DataFrame:
    """Join a lookup table (statistics, a dimension) onto a large table.

    Keys match null-safely by default, so a null group finds its own
    statistics.  The planner picks the join from measured sizes.
    """
    if not null_safe:
        return big.join(small, list(keys), how)
    renamed = small.withColumnsRenamed({k: f"__key_{k}" for k in keys})
    cond = None
    for k in keys:
        test = big[k].eqNullSafe(renamed[f"__key_{k}"])
        cond = test if cond is None else cond & test
    joined = big.join(renamed, cond if cond is not None else F.lit(True), how)
    return joined.drop(*[f"__key_{k}" for k in keys])


def join_tables(left: DataFrame, right: DataFrame, on: Sequence[str] | Column, how: str = "inner",
                suffixes: tuple[str, str] = ("_left", "_right")) -> DataFrame:
    """Equi-join (inner, left, right, full, semi, anti).

    With a list of key names, other columns present on both sides are
    suffixed instead of clashing.  Null keys never match (SQL semantics).
    """
    if isinstance(on, Column):
        return left.join(right, on, how)
    keys = list(on)
    if how not in ("semi", "left_semi", "anti", "left_anti"):
        clash = (set(left.columns) & set(right.columns)) - set(keys)
        left = left.withColumnsRenamed({c: c + suffixes[0] for c in clash})
        right = right.withColumnsRenamed({c: c + suffixes[1] for c in clash})
    return left.join(right, keys, how)


def concat_tables(dfs: Sequence[DataFrame], distinct: bool = False) -> DataFrame:
    """Stack tables by column name; a column missing from a table is null there."""
    out = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)
    return out.distinct() if distinct else out
