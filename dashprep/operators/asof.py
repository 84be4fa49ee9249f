"""Joins and fills by nearest time: the last record before a moment, and
values between two observations.

Both put the moments and the records on one time line and carry the nearest
record along it with chunked running maxima, so that neither a frequent key
nor a long series has to be sorted in one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dashprep.functions.timecols import wall_clock
from dashprep.operators.clean import nan_to_null
from dashprep.operators.ordered import running_agg


def asof_join(left: DataFrame, right: DataFrame, by: Sequence[str], left_time: str, right_time: str,
              values: Mapping[str, str], ties: Sequence[str] = ()) -> DataFrame:
    """Attach to each left row the right row of the same keys that is the
    latest at or before ``left_time``.

    Of right rows with equal times the one with the greatest ``ties`` counts.
    ``values`` maps new columns to right columns; they are null where a key or
    the time is null or no record is early enough.  Every left row is returned
    exactly once.
    """
    by = list(by)
    usable = F.col(left_time).isNotNull()
    for key in by:
        usable = usable & F.col(key).isNotNull()
    record = F.struct(F.col(right_time).alias("at"), *[F.col(t).alias(f"tie{i}") for i, t in enumerate(ties)],
                      *[F.col(c).alias(f"value{i}") for i, c in enumerate(values.values())])
    known = right.where(F.col(right_time).isNotNull()).select(
        *by, F.col(right_time).alias("moment"), F.lit(0).alias("side"), record.alias("record"))
    asked = left.where(usable).select(*by, F.col(left_time).alias("moment"), F.lit(1).alias("side"),
                                      F.struct("*").alias("left_row"))
    line = known.unionByName(asked, allowMissingColumns=True)
    found = running_agg(line, by, [F.col("moment"), F.col("side")], {"latest": F.col("record")}, F.to_date("moment"),
                        fn="max", keys_not_null=True).where(F.col("side") == 1)
    found = found.select("left_row.*", *[F.col(f"latest.value{i}").alias(name) for i, name in enumerate(values)])
    return found.unionByName(left.where(~usable), allowMissingColumns=True)


def interpolate(times: DataFrame, series: DataFrame, time: str, linear: Sequence[str],
                carried: Sequence[str] = ()) -> DataFrame:
    """Values of a series at the given ``times``, one row each.

    ``linear`` columns lie on the straight line between the nearest rows on
    both sides that have a value (null and NaN are missing), and are null
    where one side has none.  ``carried`` columns keep the last value that is
    not null.
    """
    start = wall_clock(datetime(2000, 1, 1))

    def micros(column: str) -> Column:
        return F.timestamp_diff("MICROSECOND", start, F.col(column))

    observed = series.select(time, F.lit(0).alias("side"), *[nan_to_null(F.col(c).cast("double")).alias(c) for c in linear],
                             *carried)
    line = observed.unionByName(times.select(time, F.lit(1).alias("side")), allowMissingColumns=True).withColumn(
        "moment", micros(time))

    def nearest(column: str, sign: int) -> Column:
        return F.when(F.col(column).isNotNull(), F.struct((F.col("moment") * sign).alias("at"), F.col(column).alias("value")))

    day = F.unix_date(F.to_date(time))
    line = running_agg(line, [], [F.col("moment"), F.col("side")],
                       {f"{c}_before": nearest(c, 1) for c in [*linear, *carried]}, day, fn="max", keys_not_null=True)
    line = running_agg(line, [], [F.col("moment").desc(), F.col("side")],
                       {f"{c}_after": nearest(c, -1) for c in linear}, -day, fn="max", keys_not_null=True)

    def between(column: str) -> Column:
        before, after = F.col(f"{column}_before"), F.col(f"{column}_after")
        share = (F.col("moment") - before["at"]) / (-after["at"] - before["at"])
        return F.when(before["at"] == -after["at"], before["value"]).otherwise(
            before["value"] + (after["value"] - before["value"]) * share)

    return line.where(F.col("side") == 1).select(
        time, *[between(c).alias(c) for c in linear], *[F.col(f"{c}_before.value").alias(c) for c in carried])
