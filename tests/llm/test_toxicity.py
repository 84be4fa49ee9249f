"""Toxicity scores on labelled texts that the model has not seen, and on odd rows."""

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from dashprep.llm import toxicity


def test_ngrams_match_slices_of_the_text(monkeypatch):
    monkeypatch.setattr(toxicity, "LENGTHS", (2, 3))
    texts = ["Añ b", "", None, "x\ty😀"]
    row, bucket, size = toxicity.ngrams(pa.array(texts))
    assert size.tolist() == [5, 1, 1, 5]                 # a space before each text counts

    def slices(text):
        text = f" {text or ''} ".lower().replace("\t", " ")
        return [text[i:i + n] for n in (2, 3) for i in range(len(text) - n + 1)]

    assert np.bincount(row, minlength=4).tolist() == [len(slices(t)) for t in texts]
    known = {}                                           # equal slices share a bucket, others do not
    for i, text in enumerate(texts):
        for part, b in zip(slices(text), bucket[row == i]):
            assert known.setdefault(part, b) == b
    assert len(set(known.values())) == len(known)


def test_held_out_documents(spark, data_root):
    report = toxicity.toxicity_report(spark, os.path.join(data_root, "sf0.1"))
    assert report.columns == ["doc_id", "held_out", "score", "predicted"]
    labels = spark.read.parquet(os.path.join(data_root, "sf0.1", "labels.parquet")).select("doc_id", "toxic")
    rows = report.join(labels, "doc_id").where("held_out").collect()
    caught = [r.predicted for r in rows if r.toxic == 1]
    wrong = [r.predicted for r in rows if r.toxic == 0]
    assert len(caught) > 100 and np.mean(caught) > 0.85 and np.mean(wrong) < 0.02


def test_odd_rows(spark):
    # Invented labelled texts: some hold a made-up insult.
    docs = [(i, ("zorgle " * (i % 3) + "plain words of no harm ") * 5, "clash") for i in range(90)]
    docs = spark.createDataFrame([*docs, (None, "zorgle", "x"), (500, None, "x"), (501, "", "x"), (502, "zorgle", "x"),
                                  (502, "zorgle", "x"), (503, "zorgle " * 50_000, "x")],
                                 "doc_id bigint, text string, score string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(90)] + [(None, 1), (500, None), (501, 7)],
                                   "doc_id bigint, toxic int")
    model = toxicity.train_toxicity(docs, labels)
    scored = toxicity.score_toxicity(docs, model)
    assert scored.columns == ["doc_id", "score"] and scored.count() == docs.count()
    score = {r.doc_id: r.score for r in scored.collect()}
    assert score[1] > 0.5 > score[0] and score[503] > 0.5 and 0 <= score[500] == score[501] <= 1

    nothing = toxicity.train_toxicity(docs, labels.where(F.lit(False)))
    assert {r.score for r in toxicity.score_toxicity(docs, nothing).collect()} == {0.5}
    assert toxicity.score_toxicity(docs.limit(0), model).count() == 0
