"""Shards: a permutation that is whole, even and reproducible."""

import numpy as np
import pytest

from dashprep.llm import shards


@pytest.mark.parametrize("size", [1, 2, 3, 17, 64, 65, 5000])
def test_permutation_and_its_inverse(size):
    numbers = np.arange(size)
    places = shards.permute(numbers, size, seed=7)
    assert sorted(places) == list(range(size))
    assert (shards.permute(places, size, seed=7, inverse=True) == numbers).all()


def test_permutation_looks_random():
    places = shards.permute(np.arange(20_000), 20_000)
    assert abs(np.corrcoef(places, np.arange(20_000))[0, 1]) < 0.03
    assert (places != shards.permute(np.arange(20_000), 20_000, seed=1)).mean() > 0.99


def test_places_do_not_depend_on_partitions(spark):
    rows = spark.range(1003).selectExpr("id * 7 as doc_id", "'old' as slot", "id % 3 as x")
    one, many = (shards.assign_shards(rows.repartition(n), 24).collect() for n in (1, 9))
    assert {tuple(r) for r in one} == {tuple(r) for r in many} and len(one) == 1003
    by_shard = {}
    for r in one:
        by_shard.setdefault(r.shard, []).append(r.slot)
    assert len(by_shard) == 24 and {len(s) for s in by_shard.values()} == {41, 42}
    assert all(sorted(s) == list(range(len(s))) for s in by_shard.values())


def test_null_and_repeated_ids_and_empty_tables(spark):
    rows = spark.createDataFrame([(None,), (None,), (5,), (5,), (5,)], "doc_id bigint")
    got = shards.assign_shards(rows, 2).collect()
    assert sorted((r.shard, r.slot) for r in got) == [(0, 0), (0, 1), (0, 2), (1, 0), (1, 1)]
    assert shards.assign_shards(rows.limit(0), 2).count() == 0
