"""Hard negatives against all inner products."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from dashprep.llm import hard_negatives as hn


def brute(rows, is_anchor, positives=5, negatives=3):
    out = []
    for i, (anchor, label, values) in enumerate(rows):
        if not is_anchor(anchor):
            continue
        scored = sorted((-sum(a * b for a, b in zip(values, v)), other, k, tag)
                        for k, (other, tag, v) in enumerate(rows) if k != i)
        for score, positive, _, _ in [s for s in scored if s[3] == label][:positives]:
            near = [s for s in scored if s[3] != label and 50 * -score <= 100 * -s[0] <= 95 * -score][:negatives]
            out += [(anchor, positive, rank, s[1], -score, -s[0]) for rank, s in enumerate(near, 1)]
    return sorted(out)


@pytest.mark.parametrize("seed", [0, 1])
def test_matches_all_inner_products(spark, monkeypatch, seed):
    monkeypatch.setattr(hn, "PART_VALUES", 1500)
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(4, 20)) * 60
    labels = rng.choice(4, 500, p=[0.7, 0.1, 0.1, 0.1])
    values = (centres[rng.integers(0, 4, 500)] + rng.normal(size=(500, 20)) * 50).astype(int)
    values[50:70] = values[40]                           # copies, some with other labels
    rows = [(i, int(label), v.tolist()) for i, (label, v) in enumerate(zip(labels, values))]
    rows += [(500, 1, []), (501, 1, [7]), (502, 2, [0] * 20), (503, 9, [5] * 20), (510, 2, [2**40] * 20), (40, 3, [3] * 20)]
    table = spark.createDataFrame(rows, "id bigint, label bigint, values array<bigint>")
    got = hn.mine_hard_negatives(table, F.col("id") % 10 == 0)
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert sorted(map(tuple, got.collect())) == brute(rows, lambda i: i % 10 == 0)


def test_bounds_hold_and_leave_rows_out():
    rng = np.random.default_rng(2)
    values = rng.integers(-200, 200, (2000, 64))
    turn = hn.rotation(64)
    codes = hn.Codes(*[np.arange(2000)] * 3, values, *hn.encode(values.astype(float), turn))
    for anchor in values[:50]:
        low, high = hn.score_bounds(anchor, codes, turn)
        scores = values @ anchor
        assert (low <= scores).all() and (scores <= high).all()
        assert (high < (anchor @ anchor) * 0.9).mean() > 0.5


def test_many_anchors_are_bounded_at_once(monkeypatch):
    monkeypatch.setattr(hn, "PAIRS", 1000)               # three anchors at a time
    values, turn = np.random.default_rng(3).integers(-200, 200, (300, 20)), hn.rotation(20)
    codes = hn.Codes(*[np.arange(300)] * 3, values, *hn.encode(values.astype(float), turn))
    bounds = list(hn.all_bounds(values[:10], codes, turn))
    assert len(bounds) == 10
    for anchor, (low, high) in zip(values, bounds):
        assert ((low <= values @ anchor) & (values @ anchor <= high)).all()


def test_odd_rows(spark):
    rows = [(0, [0.5, 0.25], 1), (1, [1.0, None], 1), (2, [float("nan"), 1.0], 1), (3, [float("inf"), 1.0], 1), (4, None, 1),
            (5, [0.5, 0.3], None), (None, [1.0, 1.0], 1), (6, [0.5, 0.1], 1), (7, [0.4, 0.1], 2), (8, [-0.001, 0.0], 2)]
    table = spark.createDataFrame([(*r, "clash") for r in rows], "vec_id int, embedding array<float>, label int, rank string")
    vectors = hn.labelled_vectors(table)
    assert sorted(map(tuple, vectors.collect())) == [(0, 1, [128, 64]), (6, 1, [128, 25]), (7, 2, [102, 25]), (8, 2, [-1, 0])]
    assert list(map(tuple, hn.mine_hard_negatives(vectors, F.col("id") == 0).collect())) == [
        (0, 6, 1, 7, 128 * 128 + 64 * 25, 128 * 102 + 64 * 25)]
    assert hn.mine_hard_negatives(vectors.limit(0), F.col("id") == 0).count() == 0
