"""Merge-on-read tables maintained by streaming queries.

A stream upserts by key: each micro-batch writes the latest record of every
key it touched to a folder of its own, ``batch_id=<n>``; readers keep the
newest record per key.  The stream itself holds no state, since the table can
tell old records from new ones.

``compact`` merges all batches so far into one folder while the stream goes
on.  Readers then start from the newest complete merged folder and add the
batches after it, so a compaction that stops half-way changes nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from dashprep.operators.clean import deduplicate
from dashprep.sources.files import write_table

BATCH_COL = "batch_id"


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: Sequence[str] = ()) -> None:
    """Write one micro-batch below ``<path>/batch_id=<n>``, replacing any
    earlier attempt of the same batch."""
    write_table(df, f"{path}/{BATCH_COL}={batch_id}", "parquet", partition_by=partition_by,
                mode="overwrite")


def _newest(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    return deduplicate(df, list(keys), [F.col(c).desc() for c in order])


def start_upsert(stream: DataFrame, path: str, keys: Sequence[str], order: Sequence[str], checkpoint: str, trigger: dict,
                 query_name: str | None = None) -> StreamingQuery:
    """Append the newest record (by ``order``) of each key in each micro-batch.

    Records that are equal in ``keys`` and ``order`` must be identical.
    """
    writer = (stream.writeStream.outputMode("append")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, batch_id: write_batch(_newest(df, keys, order), path, batch_id))
              .trigger(**trigger))
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start()


def _complete_folders(spark: SparkSession, path: str, kind: str) -> dict[str, int]:
    """Complete folders ``<kind>=<n>...`` of the table with their numbers."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/{kind}=*/_SUCCESS")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern)
    names = [f.getPath().getParent().getName() for f in found or []]
    return {f"{path}/{name}": int(name.split("=")[1].split("-")[0]) for name in names}


def table_folders(spark: SparkSession, path: str) -> tuple[list[str], int]:
    """The folders that make up the table now, and the last batch they hold."""
    merged = _complete_folders(spark, path, "merged")
    start = max(merged, key=merged.get, default=None)
    upto = merged.get(start, -1)
    batches = {folder: n for folder, n in _complete_folders(spark, path, BATCH_COL).items() if n > upto}
    return [*([start] if start else []), *batches], max([upto, *batches.values()])


def read_latest(spark: SparkSession, path: str, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The current table: the newest record per key across all batches."""
    return _newest(spark.read.parquet(*table_folders(spark, path)[0]), keys, order)


def compact(spark: SparkSession, path: str, keys: Sequence[str], order: Sequence[str]) -> list[str]:
    """Merge the table into one record per key, in place.

    May run at any moment, also while a stream writes to the table.  Returns
    the folders that readers no longer need; remove them when no earlier read
    is still running.
    """
    folders, upto = table_folders(spark, path)
    if len(folders) > 1:
        merged = _newest(spark.read.parquet(*folders), keys, order)
        write_table(merged, f"{path}/merged={upto}-{uuid.uuid4().hex}", "parquet")
    return [] if len(folders) < 2 else folders


def read_earlier(path: str, batch_id: int, like: DataFrame) -> DataFrame:
    """What the batches before ``batch_id`` wrote, with the columns of ``like``."""
    if batch_id == 0:
        return like.limit(0)
    schema = StructType([*like.schema.fields, StructField(BATCH_COL, LongType())])
    return (like.sparkSession.read.schema(schema).parquet(path)
            .where(F.col(BATCH_COL) < batch_id).drop(BATCH_COL))
