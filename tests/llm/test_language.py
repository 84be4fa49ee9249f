"""Language labels: accuracy on held-out documents, spans of mixed text, odd rows."""

import random
import tracemalloc

import numpy as np
import pytest

from dashprep.llm import language


def sentence(rng, lang, n):
    """Invented words from syllables that mark a language."""
    parts = {"aa": ["tha", "ing", "ou", "ea", "wh"], "bb": ["ción", "ñe", "lla", "qu", "os"], "cc": ["жи", "ло", "ка", "ст"]}
    return " ".join("".join(rng.choices(parts[lang], k=rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [(sentence(rng, lang, 60), lang) for lang in ("aa", "bb", "cc") for _ in range(30)]
    return language.train_languages(spark.createDataFrame([*rows, (None, "aa"), ("zz", None)], "text string, lang string"))


def test_held_out_accuracy(spark, data_root):
    got = language.language_report(spark, f"{data_root}/sf0.01").join(
        spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "lang"), "doc_id")
    rows = got.where("held_out").collect()
    assert len(rows) > 100 and np.mean([r.lang == r.lang_pred for r in rows]) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)


def test_spans_of_mixed_text(spark, model):
    rng = random.Random(2)
    first, second = sentence(rng, "aa", 30), sentence(rng, "bb", 20)
    text = f"{first}. 12 {second}!"
    rows = [(1, text, "x"), (1, text, "x"), (2, None, "x"), (3, "12 + 3\n", "x"), (4, "", "x"), (5, "жиложи", "x"),
            (6, sentence(rng, "cc", 40_000), "x")]
    got = language.label_languages(spark.createDataFrame(rows, "doc_id int, text string, score string"), model)
    found = {r.doc_id: r for r in got.collect()}
    assert got.count() == 7
    assert [tuple(s) for s in found[1].spans] == [
        ("aa", 0, len(first)), ("bb", len(first) + 5, len(text) - 1)]
    assert [found[i].lang_pred for i in range(1, 7)] == ["aa", "und", "und", "und", "cc", "cc"]
    assert found[2].score == 0 and found[2].spans == [] and found[5].score == 1


def test_path_is_the_best_of_all_paths(model):
    words = language.read_words(["thaing lla ños ou", "", "qu"])
    score = np.add.reduceat(model.scores[words.trigrams], words.letters)
    allowed = model.scripts[words.script]
    score = np.where(allowed, score, score - 1e4)
    def value(path, start):
        return sum(score[start + i, p] for i, p in enumerate(path)) - language.SWITCH_PENALTY * sum(
            a != b for a, b in zip(path, path[1:]))
    best = max(np.ndindex(3, 3, 3, 3), key=lambda p: value(p, 0))
    assert value(tuple(model.path(words)[:4]), 0) == pytest.approx(value(best, 0))


def test_without_training_rows(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id int, text string").selectExpr("*", "string(null) lang")
    model = language.train_languages(docs)
    assert language.label_languages(docs, model).first().lang_pred == "und"
    assert language.label_languages(docs.limit(0), model).count() == 0


def test_rare_letters_are_letters():
    words = language.read_words(["\U00031000\U00031001 12", "12 !?"])
    assert (words.starts.tolist(), words.ends.tolist()) == ([0], [2])


def test_scores_of_letters_do_not_lie_in_memory_at_once():
    languages = [f"l{i}" for i in range(40)]
    model = language.LanguageModel(languages, np.zeros((language.BUCKETS, 40), np.float32),
                                   np.ones((language.N_SCRIPTS, 40), bool))
    words = language.read_words(["abcdefghijklmnopqrst " * 500] * 100)     # a million letters: 160 MB of scores
    tracemalloc.start()
    try:
        path = model.path(words)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert path.tolist() == [0] * 50_000
    assert peak < 110 << 20
