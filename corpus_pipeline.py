"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, sf_dir), works on every document that the one
before kept, and returns a DataFrame.  ``run`` writes each stage's result
below the session's checkpoint folder and reads it back for the next, so that
no work is repeated and a lost executor costs no more than its tasks.  All
stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dashprep.llm import decontamination, language, line_dedup, near_duplicates, packing
from dashprep.llm.text import read_columns, saved
from dashprep.sources.tables import table_path

MIN_LANGUAGE_SHARE = 0.5    # of a document's letters


def keep_readable(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents without letters and those in which no language has half of the letters.

    Null and empty texts have no letters.  Documents without an id go too,
    since later stages could not tell them apart.  Repeated rows stay.
    """
    model = language.train_languages(docs)
    found = language.label_languages(docs, model).where(
        (F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= MIN_LANGUAGE_SHARE))
    return docs.join(found.select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take lines out that an earlier document has, and documents of which nothing is left.

    Texts without lines to drop stay as they are, null and empty ones included.
    """
    kept = line_dedup.drop_repeated_lines(docs)
    emptied = (F.col("n_dropped") > 0) & (F.trim(F.regexp_replace("text", r"\s+", " ")) == "")
    return kept.where(~F.coalesce(emptied, F.lit(False))).withColumn(
        "n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates.

    Rows that share an id are one document.  Texts without words are like no
    other and stay.
    """
    kept = near_duplicates.near_duplicate_groups(docs).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that hold a benchmark item; without items, all stay."""
    items = read_columns(spark, sf_dir, "benchmark", "item_id", "text")
    leaks = decontamination.leaked_items(docs, items).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents that are left into sequences of tokens; null texts count as empty."""
    return packing.pack_documents(docs, packing.default_tokenizer())


STAGES = [
    ("language", keep_readable),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name)
    return docs
