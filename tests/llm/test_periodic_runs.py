"""Runs of repeated words against a search over all periods."""

import hashlib
import random
import re

import numpy as np
import pytest

from dashprep.llm.periodic_runs import find_runs, periodic_runs, run_digests


def brute_runs(words, min_length=12):
    """Every stretch with its smallest period, by trying all periods at all places."""
    best = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > start and end + period - start >= max(min_length, 2 * period):
                best.setdefault((start, end + period - start), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in best.items())


@pytest.mark.parametrize("min_length", [1, 5, 12])
def test_matches_all_periods(min_length):
    rng = random.Random(min_length)
    for _ in range(400):
        words = []
        while len(words) < rng.randrange(80):
            block = rng.choices(range(rng.choice([1, 2, 3, 50])), k=rng.randrange(1, 12))
            words += block * rng.choice([1, 1, 2, 3, 7])
            words = words[:len(words) - rng.randrange(3)]
        assert list(map(tuple, find_runs(np.array([*words, -1]), min_length).tolist())) == brute_runs(words, min_length)


def fold(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def test_documents(spark):
    rng = random.Random(5)
    texts = [None, "", " \n", "one", "a " * 30_000, ("Ha ha \t" * 9) + "é é", "x y z " * 3 + "x y z", "x y z " * 4 + "x",
             "the same end " * 5, "the same end " * 5, " ".join(str(i) for i in range(20_000)) + " 5 6 7" * 9]
    texts += [" ".join(rng.choices("abc", k=60)) + " d e f g h i j k" * rng.randrange(4) for _ in range(50)]
    docs = spark.createDataFrame([(i % 59, t, "clash") for i, t in enumerate(texts)], "doc_id int, text string, runs string")
    found = periodic_runs(docs)
    assert found.columns == ["doc_id", "runs", "collapsed"]

    def expected(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = brute_runs(words) if len(words) < 1000 else {"a": [(0, 30_000, 1)], "0": [(20_000, 27, 3)]}[words[0]]
        return runs, fold(words, runs)

    want = sorted((i % 59, *expected(t)) for i, t in enumerate(texts))
    assert sorted((r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in found.collect()) == want

    digests = sorted(map(tuple, run_digests(found).collect()), key=str)
    again = []
    for doc, runs, collapsed in want:
        start, length, period = min(runs, key=lambda r: (-r[1], r[0], r[2])) if runs else (None,) * 3
        lines = "".join(f"{a},{b},{c}\n" for a, b, c in runs)
        again.append((doc, len(runs), start, length, period, 1000 * length // period if runs else None,
                      hashlib.sha256(lines.encode()).hexdigest(), hashlib.sha256(collapsed.encode()).hexdigest()))
    assert digests == sorted(again, key=str)
    assert periodic_runs(docs.limit(0)).count() == 0
