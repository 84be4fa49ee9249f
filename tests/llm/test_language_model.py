"""Language-model scores against plain counts, normalisation and held-out gain."""

import math
from collections import Counter

import numpy as np
import pytest

from dashprep.llm import language_model as lm
from tests.llm import brute


def test_base_score_and_counts(spark, monkeypatch):
    monkeypatch.setattr(lm, "COMMON_WORDS", 6)           # most words take the way of rare ones
    texts = ["A b c a", "b B\tb  é É", None, "", "x " * 500, "the end"] + [f"word{i % 7} w" for i in range(40)]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate([*texts, "new b new"])],
                                 "doc_id int, text string, score string")
    got = lm.score_texts(docs, docs.where(f"doc_id < {len(texts)}")).collect()
    count = Counter(w for t in texts for w in [*brute.words(t), None])
    total = sum(count.values())
    assert len(got) == len(texts) + 1
    for r in got:
        tokens = [*brute.words([*texts, "new b new"][r.doc_id]), None]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(t in count for t in tokens), total)
        assert r.base_score == pytest.approx(sum(
            math.log10((count[t] + 1) / (total + len(count) + 1)) for t in tokens))
        assert r.score < 0


def test_probabilities_are_normalised(spark):
    texts = [" ".join(f"w{i * i % (j + 5)}{'aeiou'[i % 5]}" for i in range(60)) for j in range(40)]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    model = lm.train_log_bilinear(docs, lm.count_words(docs))
    counts, numbers = model.counts, np.arange(model.words)
    assert counts.clusters > 1 and len(counts.own) < counts.distinct
    for one, two in [(0, 0), (3, 1), (model.words - 1, counts.single + 1)]:
        log = model.log_probabilities(numbers, np.full(model.words, one), np.full(model.words, two))
        assert (10.0 ** log).sum() == pytest.approx(1, abs=1e-4)


def test_model_grows_with_the_corpus(spark):
    used = []
    for copies in (1, 10):
        texts = [" ".join(f"w{(i * i + j) % 997}" for i in range(200)) for j in range(20 * copies)]
        docs = spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1)
        used.append(len(lm.count_words(docs).own))
    assert used[1] > 2 * used[0]


def test_every_token_is_learned_from_once(spark, monkeypatch):
    learned = spark.sparkContext.accumulator(0)

    def count(self, two, one, word, rng, rate):
        learned.add(len(word))

    monkeypatch.setattr(lm.LogBilinear, "learn", count)
    docs = spark.createDataFrame([(f"w{i} a b",) for i in range(50)] + [("",), ("x " * 5000,)], "text string").repartition(3)
    lm.train_log_bilinear(docs, lm.count_words(docs))
    assert learned.value == 50 * 4 + 1 + 5001


def test_context_helps_on_held_out_documents(spark, data_root):
    rows = lm.language_model_report(spark, f"{data_root}/sf0.01").where("held_out").collect()
    assert len(rows) > 100
    assert sum(r.score for r in rows) > 0.97 * sum(r.base_score for r in rows)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id int, text string")
    assert lm.score_texts(docs.limit(0), docs).count() == 0
    row = lm.score_texts(docs, docs.limit(0)).first()
    assert (row.n_tokens, row.n_known, row.train_tokens) == (3, 0, 0)
