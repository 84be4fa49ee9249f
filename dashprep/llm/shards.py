"""Shuffle a table into shards by a computable permutation.

Rows get global numbers in the order of their ids.  A Feistel network over
the next even power of two permutes the numbers, walking the cycle until the
result falls inside the table.  Position p goes to shard p mod n, slot
p div n, so row counts differ by one at most, and both directions can be
computed from the seed and the number of rows alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dashprep.llm.text import mix, read_columns, text_or_empty
from dashprep.session import materialize

ROUNDS = 6


def _keys(seed: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        return mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(seed))


def permute(numbers: np.ndarray, size: int, seed: int = 0, inverse: bool = False) -> np.ndarray:
    """Move each number below ``size`` to its place in the seed's permutation, or back."""
    half = np.uint64(max(1, (max(1, size - 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = _keys(seed)
    out = numbers.astype(np.uint64)
    walking = np.arange(len(out))
    while len(walking):
        left, right = out[walking] >> half, out[walking] & mask
        for key in keys[::-1] if inverse else keys:
            if inverse:
                left, right = right ^ (mix(left + key) & mask), left
            else:
                left, right = right, left ^ (mix(right + key) & mask)
        out[walking] = (left << half) | right
        walking = walking[out[walking] >= size]
    return out.astype(np.int64)


def number_rows(df: DataFrame, order_by: str, name: str = "row") -> DataFrame:
    """Add each row's global number, from 0, in the order of a column.

    The sorted rows are checkpointed, so that their partitions stay as they
    are while one small row per partition gives the number of rows before it.
    """
    ordered = materialize(df.orderBy(F.col(order_by).asc_nulls_first()))
    part = ordered.select("*", F.spark_partition_id().alias("_part"),
                          F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1).alias("_at"))
    counts, before = [], 0
    for number, n in sorted(part.groupBy("_part").count().collect()):
        counts.append((number, before))
        before += n
    starts = df.sparkSession.createDataFrame(counts, "_part int, _before bigint")
    return part.join(F.broadcast(starts), "_part").withColumn(name, F.col("_before") + F.col("_at")).drop(
        "_part", "_before", "_at")


def assign_shards(df: DataFrame, n_shards: int, id_col: str = "doc_id", seed: int = 0) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (from 0, without gaps) to every row.

    The same ids, seed and number of shards give the same places under any
    partitioning.  Rows are numbered by id, nulls first; rows that share an
    id are numbered in any order among themselves.  Existing columns named
    ``shard`` or ``slot`` are replaced.  Pass only the columns to be moved.
    """
    numbered = number_rows(df.drop("shard", "slot"), id_col, "_row")
    size = numbered.count()

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = permute(batch.column("_row").to_numpy(), size, seed)
            columns = [c for c, f in zip(batch.columns, batch.schema) if f.name != "_row"]
            names = [f.name for f in batch.schema if f.name != "_row"]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array((at % n_shards).astype(np.int32)), pa.array(at // n_shards)],
                [*names, "shard", "slot"])

    schema = numbered.drop("_row").withColumns(
        {"shard": F.lit(0), "slot": F.lit(0).cast("long")}).schema
    return numbered.mapInArrow(place, schema)


def shard_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Place of every document in 24 shards of equal row counts, with its size and checksum."""
    text = text_or_empty("text")
    rows = read_columns(spark, base_dir, "documents", "doc_id", "text").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return assign_shards(rows, 24).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
