"""Leaked benchmark items against a comparison of all windows."""

import random
import re
from collections import Counter

from dashprep.llm import decontamination as dc


def bag(words):
    return Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))


def similarity(a, b):
    a, b = bag(a), bag(b)
    return sum((a & b).values()) / max(1, sum((a | b).values()))


def words(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def test_all_similar_windows_are_found(spark):
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(500)]
    items = {i: " ".join(rng.choices(vocabulary, k=rng.choice([5, 12, 40, 90, 200]))) for i in range(30)}
    items |= {30: "too short", 31: None, 32: "a b a b a b a b a b a b", 33: items[3]}
    docs = {100: None, 101: "", 102: "!?", 103: items[32] + " a b", 104: "a b " * 3000}
    for i in range(60):
        passage = words(items[i % 30])
        for _ in range(rng.choice([0, 0, 1, 2])):
            passage[rng.randrange(len(passage))] = rng.choice(vocabulary)
        text = rng.choices(vocabulary, k=rng.choice([0, 30, 400])) + passage[rng.choice([0, 0, 2]):] + rng.choices(
            vocabulary, k=rng.choice([0, 50]))
        docs[i] = rng.choice([" ", ", ", "\n"]).join(text).upper()
    table = spark.createDataFrame([(i, t, "clash") for i, t in docs.items()] + [(None, items[0], "x"), (1, docs[1], "x")],
                                  "doc_id int, text string, item_id string")
    got = dc.leaked_items(table, spark.createDataFrame([*items.items(), (3, items[3])], "item_id int, text string")).collect()
    want = {}
    for d, text in docs.items():
        w = words(text)
        for i, item in items.items():
            own = words(item)
            if len(own) >= 5 and set(bag(own)) & set(bag(w)):
                best = max(similarity(w[s:s + len(own)], own) for s in range(max(1, len(w) - len(own) + 1)))
                if best >= 0.8:
                    want[d, i] = round(best, 9)
    assert len(want) > 30
    assert {(r.doc_id, r.item_id): round(r.similarity, 9) for r in got} == want and len(got) == len(want)


def test_passages_just_above_the_threshold_are_found(spark):
    rng = random.Random(5)                               # made-up items, each leaked with other last words
    items = {i: [f"w{rng.randrange(10**6)}" for _ in range(rng.randint(30, 80))] for i in range(300)}
    leaks = {i: own[:-((len(own) - 4) // 9)] + [f"v{rng.randrange(10**6)}" for _ in range((len(own) - 4) // 9)]
             for i, own in items.items()}
    assert all(0.8 <= similarity(leaks[i], own) < 0.9 for i, own in items.items())
    docs = spark.createDataFrame([(i, " ".join(["before", *w, "after"])) for i, w in leaks.items()], "doc_id int, text string")
    table = spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()], "item_id int, text string")
    assert {(r.doc_id, r.item_id) for r in dc.leaked_items(docs, table).collect()} == {(i, i) for i in items}


def test_blocks_find_every_fingerprint_within_the_radius(spark):
    rng = random.Random(6)
    items = [(i, 9, rng.getrandbits(64) - (1 << 63)) for i in range(40)]
    windows = []
    for i in range(400):
        flips = sum(1 << bit for bit in rng.sample(range(64), rng.randrange(26)))
        windows.append((i, rng.choice([9, 9, 9, 8]), ((items[i % 40][2] ^ flips) + (1 << 63)) % (1 << 64) - (1 << 63)))
    got = dc.near_fingerprints(spark.createDataFrame(windows, "_window int, length int, print bigint"),
                               spark.createDataFrame(items, "_row int, length int, print bigint")).collect()
    want = {(w, r) for w, n, a in windows for r, m, b in items if n == m and ((a ^ b) % (1 << 64)).bit_count() <= dc.RADIUS}
    assert len(got) == len(want) > 100 and {tuple(x) for x in got} == want


def test_fingerprint_is_the_majority_of_each_bit(spark):
    rng = random.Random(7)
    rows = [[rng.getrandbits(64) - (1 << 63) for _ in range(n)] for n in (1, 2, 7, 300)]
    got = spark.createDataFrame([(i, r) for i, r in enumerate(rows)], "i int, shingles array<bigint>").select(
        "i", dc._fingerprint("shingles").alias("print")).collect()
    for r in got:
        own = rows[r.i]
        assert r.print % (1 << 64) == sum(1 << bit for bit in range(64) if 2 * sum(x >> bit & 1 for x in own) > len(own))


def test_no_python_in_the_plan(spark):
    docs = spark.createDataFrame([(1, "one two three four five six")], "doc_id int, text string")
    found = dc.leaked_items(docs, docs.withColumnRenamed("doc_id", "item_id"))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan and found.count() == 1
    assert dc.leaked_items(docs.limit(0), docs.withColumnRenamed("doc_id", "item_id")).count() == 0
    assert dc.leaked_items(docs, docs.limit(0).withColumnRenamed("doc_id", "item_id")).count() == 0
