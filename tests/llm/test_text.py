"""Word hashes: the same wherever a word lies, in little memory."""

import random
import tracemalloc

import numpy as np
import pyarrow as pa

from dashprep.llm import text


def test_hashes_do_not_depend_on_the_parts_that_are_hashed_at_once(monkeypatch):
    rng = random.Random(6)
    texts = ["".join(rng.choices("abC é\n", k=k)) for k in (0, 1, 40, 900)] + [None, "x" * 5000 + " Y", "é" * 63 + " a b"]
    whole, first = text.word_hashes(pa.array(texts))
    for size in (1, 7, 64, 1000):
        monkeypatch.setattr(text, "HASHED_BYTES", size)
        hashes, same_first = text.word_hashes(pa.array(texts))
        assert np.array_equal(hashes, whole) and np.array_equal(first, same_first)
    alone, _ = text.word_hashes(pa.array(["y", "X" * 5000]))
    assert alone.tolist() == whole[first[5]:first[6]][::-1].tolist()


def test_hashing_many_words_needs_little_memory():
    texts = pa.array([" ".join(f"word{i}" for i in range(400))] * 1400)     # 4 MB
    text._powers.cache_clear()
    tracemalloc.start()
    try:
        hashes, _ = text.word_hashes(texts)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(hashes) == 400 * 1400
    assert peak < 50 << 20
