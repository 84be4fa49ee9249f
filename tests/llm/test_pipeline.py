"""The corpus pipeline on the small tables: each stage's decisions take effect, clean documents stay."""

import pytest
from pyspark.sql import functions as F

corpus_pipeline = pytest.importorskip("corpus_pipeline")


def test_stages(spark, data_root):
    base = f"{data_root}/odd"
    docs = spark.read.parquet(f"{base}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.saved(stage(spark, docs, base), name)
        if name != "packing":
            assert docs.columns == columns
            assert docs.count() == docs.select("doc_id").distinct().count()
        counts.append(docs.select("doc_id").distinct().count())
    assert counts[0] > counts[1] >= counts[2] > counts[3] > counts[4] == counts[5]
    assert counts[5] > 0.7 * counts[0]
    full = docs.groupBy("sequence_id").agg(F.sum(F.size("ids")).alias("n"))
    assert full.where("n < 2048").count() == 1 and full.where("n > 2048").count() == 0
