"""Exact quantiles without holding a group in one task.

Spark's exact ``percentile`` keeps every distinct value of a group in one
aggregation buffer, so a group with a third of all rows lands in one task.
Here equal values are counted first, which also takes the weight off a
frequent value.  The counts are range-partitioned by (group, value), which
spreads even a single group evenly.  Adding up each partition's rows gives
its first rank, and running counts inside the partitions then find the values
at the wanted positions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dashprep.operators.combine import lookup_join
from dashprep.session import materialize


def exact_quantiles(df: DataFrame, value: str, by: Sequence[str], probs: Sequence[float],
                    names: Sequence[str], partitions: int | None = None) -> DataFrame:
    """Exact quantiles of ``value`` per group (null values skipped), each
    the order statistic at position ``p (n - 1)`` counted from 0,
    interpolating linearly between neighbours.  One row per group that has
    a value: ``by`` columns, ``n`` and one column per name.

    The range-partitioned counts are checkpointed, so that partition numbers
    stay the same in both passes over them.
    """
    by = list(by)
    n_parts = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = (df.select(*by, F.col(value).cast("double").alias("__v")).where(F.col("__v").isNotNull())
                .groupBy(*by, "__v").agg(F.count(F.lit(1)).alias("__c")))
    ranged = materialize(counts.repartitionByRange(n_parts, *by, "__v").withColumn("__pid", F.spark_partition_id()))
    group = Window.partitionBy(*by)
    parts = ranged.groupBy(*by, "__pid").agg(F.sum("__c").alias("__rows")).select(
        *by, "__pid", F.sum("__rows").over(group).alias("n"),
        (F.sum("__rows").over(group.orderBy("__pid")) - F.col("__rows")).alias("__before"))
    upto = F.sum("__c").over(Window.partitionBy(*by, "__pid").orderBy("__v"))
    ranks = lookup_join(ranged.withColumn("__upto", upto), parts, [*by, "__pid"], how="inner").select(
        *by, "__v", "n", (F.col("__before") + F.col("__upto")).alias("__end"), "__c")

    def value_at(rank):
        return F.max(F.when((rank < F.col("__end")) & (rank >= F.col("__end") - F.col("__c")), F.col("__v")))

    wanted = []
    for p, name in zip(probs, names):
        position = F.lit(float(p)) * (F.col("n") - 1)
        wanted += [value_at(F.floor(position)).alias(f"__lo_{name}"), value_at(F.ceil(position)).alias(f"__hi_{name}")]
    found = ranks.groupBy(*by, "n").agg(*wanted)

    def between(p, name):
        position = F.lit(float(p)) * (F.col("n") - 1)
        low, high = F.col(f"__lo_{name}"), F.col(f"__hi_{name}")
        return F.when(low == high, low).otherwise(low + (position - F.floor(position)) * (high - low)).alias(name)

    return found.select(*by, "n", *[between(p, name) for p, name in zip(probs, names)])
