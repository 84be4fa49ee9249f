"""Repeated lines and near-duplicate documents against brute force."""

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from dashprep.llm import line_dedup, near_duplicates
from dashprep.llm import text as text_module
from dashprep.llm.components import connected_components
from tests.llm import brute

SCHEMA = "doc_id bigint, text string, n_lines string"


def corpus(seed=3, families=12):
    """Invented documents: families of edited copies, a shared passage, and odd rows."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(3000)]
    passage = rng.choices(vocabulary, k=60)
    texts = [None, "", "  \n\t ", "one", "ONE", "two words", "Two  Words\n", "a\n" * 30, "x" * 20000, "é ñ É ñ ü"]
    for _ in range(families):
        base = rng.choices(vocabulary, k=rng.choice([7, 40, 150, 600]))
        for _ in range(rng.choice([1, 3, 8])):
            copy = list(base)
            for _ in range(rng.choice([0, 0, 1, 2, 3, 6])):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            if rng.random() < 0.3:
                copy += passage
            text = " ".join(copy)
            texts.append(text.upper() if rng.random() < 0.2 else text.replace(" w1", "\nw1"))
    ids = rng.sample(range(10_000), len(texts))
    return list(zip(ids, texts))


def test_repeated_lines_stay_in_the_first_document(spark):
    rows = corpus() + [(20_000, "Shared line of text\nshort\néééééé"),
                       (20_001, " shared LINE of text\t\nshort\néééééé"),
                       (20_002, "only here, twice\nonly here, twice")]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA)
    got = line_dedup.drop_repeated_lines(docs)
    assert got.columns == ["doc_id", "text", "n_lines", "n_dropped"]
    want = brute.kept_lines(rows)
    texts = dict(rows)
    for r in got.collect():
        n, dropped, digest = want[r.doc_id]
        assert (r.n_lines, r.n_dropped) == (n, dropped)
        assert (r.text is None) == (texts[r.doc_id] is None)
        assert brute.hashlib.sha256((r.text or "").encode()).hexdigest() == digest


def test_runs_are_compacted_and_hold_each_key_once(spark):
    runs = line_dedup.LineRuns(spark, fanout=2)
    for start in range(5):
        keys = [(bytes([k]), 100 * start + k) for k in range(10 * start, 10 * start + 20)]
        runs.add(spark.createDataFrame(keys, "key binary, owner bigint"))
    assert [len(level) for level in runs.levels] == [1, 0, 1]
    owners = {bytes(r.key)[0]: r.owner for r in runs.owners().collect()}
    assert runs.owners().count() == len(owners) == 60
    assert owners[5] == 5 and owners[15] == 15 and owners[25] == 125


def test_documents_without_an_id_keep_their_lines(spark):
    docs = spark.createDataFrame([(None, "a line that repeats"), (1, "a line that repeats")], "doc_id bigint, text string")
    assert line_dedup.drop_repeated_lines(docs).where("n_dropped > 0").count() == 0


@pytest.mark.parametrize("percent", [80, 85])
def test_groups_match_all_pairs(spark, percent):
    rows = corpus(seed=percent, families=25)
    sets = {doc: brute.shingles(text) for doc, text in rows}
    label = brute.components(list(sets), lambda a, b: bool(sets[a] and sets[b]) and
                             100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]))
    got = near_duplicates.near_duplicate_groups(
        spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA), percent=percent).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {
        doc: (len(sets[doc]), label[doc], label[doc] == doc) for doc in sets}


def test_block_links_connect_what_all_pairs_connect():
    rng = np.random.default_rng(1)
    base = rng.integers(0, 1 << 62, 300)
    sets = []
    for edits in rng.integers(0, 60, 80):
        copy = base.copy()
        copy[rng.integers(0, 300, edits)] = rng.integers(0, 1 << 62, edits)
        sets.append(np.unique(copy))
    plain = [set(s.tolist()) for s in sets]
    want = brute.components(range(80), lambda a, b: 100 * len(plain[a] & plain[b]) >= 85 * len(plain[a] | plain[b]))
    links = set(near_duplicates.similar_links(sets, 85))
    assert len(links) < 80
    assert brute.components(range(80), lambda a, b: (a, b) in links or (b, a) in links) == want


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id bigint, text string")
    assert line_dedup.drop_repeated_lines(empty).count() == 0
    assert near_duplicates.near_duplicate_groups(empty).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(50, 50), (None, 3), (60, 61)], "x int, y int")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {**{i: 1 for i in range(2, 41)}, 61: 60}


def test_sketches_of_many_texts_need_little_memory():
    class Task:
        """Runs the function on one batch of rows in this process."""

        def mapInArrow(self, function, schema):
            return function(iter([batch]))

    rng = random.Random(5)
    texts = [" ".join(f"w{rng.randrange(50_000)}" for _ in range(400)) for _ in range(2000)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), pa.array(texts)], ["id", "text"])
    text_module._powers.cache_clear()
    tracemalloc.start()
    try:
        rows = sum(part.num_rows for part in near_duplicates._sketches(Task(), 80, near_duplicates.SKETCH))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert rows == len(texts)
    assert peak < 80 << 20
