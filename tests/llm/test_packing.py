"""Packing: every token once, little padding, neighbours together, the tokenizer's own ids."""

import random
import struct
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from dashprep.llm import packing, related

TEXTS = [None, "", " ", "one", "a  b", "a b ", "line\n next\n\n  x\t y", "it's 12,5 €!", "ñandú  ", "x" * 30_000,
         "<|endoftext|> is text", " lead", "\n a \n", "a   b", "tab \t end"]


@pytest.fixture(scope="module")
def path():
    return packing.default_tokenizer()


def test_words_give_the_ids_of_whole_texts(path):
    with open(path, encoding="utf-8") as file:
        encode = packing.Encoder(file.read())
    assert encode.by_word
    tokenizer = Tokenizer.from_file(path)
    rng = random.Random(1)
    texts = [t or "" for t in TEXTS] + ["".join(rng.choices("ab'sé1, .\n\t <|½ж中­", k=40)) for _ in range(6000)]
    texts += ["Hello, world... it's FINE! ok?yes a.b, it'll don't; x,, Ünï 12. end."]
    ids, first = encode(pa.array(texts))
    for text, start, end in zip(texts, first, first[1:]):
        assert ids[start:end].tolist() == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_pieces_make_up_the_documents_and_fill_the_sequences(spark, path, monkeypatch):
    monkeypatch.setattr(packing, "SHARD_BYTES", 40_000)
    rng = random.Random(2)
    texts = TEXTS + [" ".join(rng.choices(["alpha", "beta", "gamma", "delta"], k=rng.randint(1, 900))) for _ in range(60)]
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    packed = packing.pack_documents(spark.createDataFrame(rows, "doc_id int, text string, ids string"), path, window=256)
    tokenizer = Tokenizer.from_file(path)
    pieces = packed.collect()
    for i, text in enumerate(texts):
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert all(p.ids_crc32 == zlib.crc32(struct.pack(f"<{len(p.ids)}I", *p.ids)) for p in own)
        assert [x for p in own for x in p.ids] == ids and {p.doc_tokens for p in own} == {len(ids)}
        assert [p.start for p in own] == [sum(len(q.ids) for q in own[:j]) for j in range(len(own))]
    sequences = {}
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append((p.offset, len(p.ids)))
    for own in sequences.values():
        own.sort()
        assert [a for a, _ in own] == [sum(n for _, n in own[:j]) for j in range(len(own))]
    sizes = [sum(n for _, n in own) for own in sequences.values()]
    assert max(sizes) == 256 and sum(s < 256 for s in sizes) <= len({s >> 32 for s in sequences})


def test_neighbours_share_rare_words():
    texts = pa.array(["red fox runs", "blue whale sings", "the red fox", "blue whale", "nothing shared"])
    index = packing.LexicalIndex(texts)
    unused = [False, True, True, True, True]
    assert index.neighbours(0, pa.array(unused).to_numpy(zero_copy_only=False)).tolist() == [2]
    assert packing.packing_order(index, [3, 3, 3, 2, 2], 10) == [0, 2, 1, 3, 4]


def test_all_words_of_a_seed_count():
    rare, shared = [f"rare{i}" for i in range(40)], [f"shared{i}" for i in range(40)]
    index = packing.LexicalIndex(pa.array([" ".join(rare + shared), " ".join(rare), " ".join(shared), " ".join(shared[:20])]))
    unused = pa.array([False, False, True, True]).to_numpy(zero_copy_only=False)
    assert index.neighbours(0, unused).tolist() == [2, 3]


def test_related_documents_share_sequences_in_a_large_corpus(spark, path, monkeypatch):
    monkeypatch.setattr(packing, "SHARD_BYTES", 20_000)
    rng = random.Random(3)
    common = [f"common{i}" for i in range(50)]
    rows = [(i, " ".join(rng.choices(common, k=60) + [f"topic{i % 200}x{j}" for j in range(12)])) for i in range(400)]
    packed = packing.pack_documents(spark.createDataFrame(rows, "doc_id int, text string"), path, window=2048).collect()
    shard = {p.doc_id: p.sequence_id >> 32 for p in packed}
    assert len(shard) == 400 and len(set(shard.values())) > 5
    assert all(shard[i] == shard[i + 200] for i in range(200))


def test_best_neighbours_of_related_documents_are_within_reach(spark, data_root):
    texts = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet").select("doc_id", "text").orderBy("doc_id").toArrow()
    ids, texts = texts["doc_id"].to_numpy(), pa.concat_arrays(texts["text"].chunks)
    table = spark.createDataFrame(pa.table({"key": ids, "text": texts}))
    documents, corpus = related.read_corpus(table)
    shard = {r.key: r.shard for r in related.place_together(documents, corpus, 200, 1 << 20).collect()}
    assert len(shard) == len(ids)
    index = packing.LexicalIndex(texts, corpus)
    words, row, term, *_ = related.postings(texts)
    held = np.split(term, np.searchsorted(row, np.arange(1, len(ids))))
    together = []
    for seed in range(0, len(ids), 10):
        near = index.neighbours(seed, np.arange(len(ids)) != seed)[:1]
        if len(near) and len(np.intersect1d(held[seed], held[near[0]])) >= 0.3 * len(np.union1d(held[seed], held[near[0]])):
            together.append(shard[ids[seed]] == shard[ids[near[0]]])
    assert len(together) > 100 and np.mean(together) >= 0.9


def test_frequent_words_are_counted_over_all_documents(spark):
    rng = random.Random(4)
    rows = [(i, " ".join(["every"] * 2 + (["half"] if i % 2 else []) + rng.choices([f"w{j}" for j in range(5000)], k=20)))
            for i in range(4000)]
    documents, corpus = related.read_corpus(spark.createDataFrame(rows, "key bigint, text string").repartition(7))
    assert corpus.documents == documents.count() == 4000 and 22 <= corpus.mean_length <= 23
    held = dict(zip(corpus.words.tolist(), corpus.holders.tolist()))
    assert sorted(held.values()) == [2000, 4000]


def test_empty_table(spark, path):
    assert packing.pack_documents(spark.createDataFrame([], "doc_id int, text string"), path).count() == 0
