"""Remove lines that an earlier document already has.

The keys of all lines seen so far live in sorted runs: each run is bucketed
and sorted by key, so a new batch is merged against it without shuffling the
run again.  A batch keeps the keys that no run holds and adds them as a run
of its own; when a level has ``fanout`` runs they are merged into one run of
the next level, which keeps the number of runs logarithmic in the batches.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dashprep.llm.text import read_columns, saved, text_or_empty
from dashprep.session import fresh_folder

MIN_LENGTH = 10             # shorter lines, such as list marks, may repeat


def line_key(line: bytes, min_length: int = MIN_LENGTH) -> bytes | None:
    """Digest of a line without outer white space and with A-Z lower-cased; None if it is short."""
    line = line.strip().lower()
    if len(line) < min_length or len(line) < 4 * min_length and len(line.decode()) < min_length:
        return None
    return hashlib.blake2b(line, digest_size=16).digest()


def line_keys(docs: DataFrame, id_col: str, text_col: str, min_length: int = MIN_LENGTH) -> DataFrame:
    """The distinct line keys of each document as (key, owner)."""
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owners, found = [], []
            for owner, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                own = {line_key(line, min_length) for line in text.as_py().encode().split(b"\n")} - {None}
                owners += [owner] * len(own)
                found += own
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), pa.array(owners, pa.int64())],
                                             ["key", "owner"])

    source = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long"), text_or_empty(text_col))
    return source.mapInArrow(keys, "key binary, owner bigint")


class LineRuns:
    """Levelled sorted runs of (key, owner); every key is in one run only."""

    def __init__(self, spark: SparkSession, fanout: int = 3):
        self.spark = spark
        self.fanout = fanout
        self.levels: list[list[DataFrame]] = []

    def runs(self) -> list[DataFrame]:
        return [run for level in self.levels for run in level]

    def owners(self) -> DataFrame:
        return reduce(DataFrame.union, self.runs())

    def add(self, keys: DataFrame) -> None:
        """Add the keys that no run has yet; the smallest owner in the batch holds a key."""
        new = keys.groupBy("key").agg(F.min("owner").alias("owner"))
        for run in self.runs():
            new = new.join(run, "key", "left_anti")
        self._place(self._sorted_run(new), 0)

    def _place(self, run: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(run)
        if len(self.levels[level]) == self.fanout:
            merged = self._sorted_run(reduce(DataFrame.union, self.levels[level])
                                      .repartition(self._buckets(), "key"))
            self.levels[level] = []
            self._place(merged, level + 1)

    def _buckets(self) -> int:
        return int(self.spark.conf.get("spark.sql.shuffle.partitions"))

    def _sorted_run(self, keys: DataFrame) -> DataFrame:
        """Write a run bucketed like Spark's own shuffle by key, so that merges need no exchange."""
        name = f"line_run_{uuid.uuid4().hex}"
        (keys.write.bucketBy(self._buckets(), "key").sortBy("key")
         .option("path", fresh_folder(self.spark, "line-run")).saveAsTable(name))
        run = self.spark.table(name)
        run.schema                                       # resolve the files before the name goes
        self.spark.sql(f"DROP TABLE {name}")             # the files of an external table stay
        return run


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        min_length: int = MIN_LENGTH, batches: int = 4) -> DataFrame:
    """Keep each repeated line only in the document with the smallest id.

    Lines are compared without outer white space and with A-Z lower-cased;
    those under ``min_length`` code points always stay, and so do repeats
    within the document that keeps the line.  Returns the columns of ``docs``
    with the new text, and ``n_lines`` (before) and ``n_dropped``, which
    replace columns of these names.  Null and empty texts count as one empty
    line; a null text stays null.  Rows without an id keep their text and do
    not count as holders.  Rows that share an id are treated as one document.
    Ids are whole numbers; documents are added in ``batches`` ranges of ids.
    """
    spark = docs.sparkSession
    keys = saved(line_keys(docs, id_col, text_col, min_length), "line-keys")
    bounds = keys.approxQuantile("owner", [i / batches for i in range(1, batches)], 0.01)
    runs = LineRuns(spark)
    edges = [None, *sorted(set(bounds)), None]
    for low, high in zip(edges, edges[1:]):
        batch = keys if low is None else keys.where(F.col("owner") > low)
        runs.add(batch if high is None else batch.where(F.col("owner") <= high))

    held = runs.owners().withColumnRenamed("owner", "holder")
    repeats = (keys.join(held, "key").where("owner <> holder")
               .groupBy("owner").agg(F.collect_list("key").alias("keys")))
    columns = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    rest = [c for c in columns if c != text_col]
    joined = (docs.select(F.struct(*rest).alias("rest"), F.col(text_col).cast("string").alias("text"),
                          F.col(id_col).cast("long").alias("owner"))
              .join(repeats, "owner", "left").select("rest", "text", "keys"))

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, before, dropped = [], [], []
            for text, gone in zip(batch.column(1), batch.column(2)):
                text, gone = text.as_py(), set(gone.as_py() or ())
                lines = (text or "").split("\n")
                kept = [x for x in lines if line_key(x.encode(), min_length) not in gone] if gone else lines
                texts.append(text if text is None else "\n".join(kept))
                before.append(len(lines))
                dropped.append(len(lines) - len(kept))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(texts, pa.string()), pa.array(before, pa.int64()),
                 pa.array(dropped, pa.int64())], ["rest", "text", "n_lines", "n_dropped"])

    schema = joined.select("rest", "text", F.lit(0).cast("long").alias("n_lines"),
                           F.lit(0).cast("long").alias("n_dropped")).schema
    done = joined.mapInArrow(rewrite, schema)
    return done.select(*(F.col("text").alias(c) if c == text_col else F.col("rest")[c].alias(c) for c in columns),
                       "n_lines", "n_dropped")


def line_dedup_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: lines before, lines dropped, and a digest of the text that stays."""
    docs = read_columns(spark, base_dir, "documents", "doc_id", "text")
    return drop_repeated_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(text_or_empty("text"), 256).alias("kept_sha256"))
