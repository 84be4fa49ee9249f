"""Place documents that share rare words in the same shard, in time that grows with the corpus.

Each document keeps its words with the smallest hashes.  Of these, the first
that a few other documents keep too names its group, so documents with much in
common mostly name the same one.  Groups are dealt into shards of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dashprep.llm.text import blocks, saved, word_hashes

K1, B = 1.2, 0.75           # BM25's usual constants
SKETCH = 24                 # words that a document keeps
FREQUENT = 1_000            # a word in more than one of so many documents is frequent
FEW = 50                    # but not with fewer holders than this


@dataclass
class Corpus:
    """What BM25 needs to know of all documents.

    ``words`` are the frequent ones, sorted, with the number of documents that
    hold them, exact to one in ``2 * FREQUENT`` documents.  There are at most
    ``2 * FREQUENT`` times as many as different words in a document.
    """

    documents: int
    mean_length: float
    words: np.ndarray
    holders: np.ndarray

    def weights(self, words: np.ndarray, term: np.ndarray, tf: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Weight of each posting, given its word's number, its count and its document's length.

        The holders of rare words are counted among the documents at hand,
        where groups keep most of them together.
        """
        held = np.bincount(term, minlength=len(words))
        if len(self.words):
            at = np.searchsorted(self.words, words).clip(0, len(self.words) - 1)
            held = np.where(self.words[at] == words, self.holders[at], held)
        rarity = np.log1p(np.maximum(0, self.documents - held + 0.5) / (held + 0.5))
        return rarity[term] * tf * (K1 + 1) / (tf + K1 * (1 - B + B * length / max(1.0, self.mean_length)))


def postings(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Different words; row, word number and count of each posting by row; words of each text."""
    hashes, first = word_hashes(texts)
    term, words = pd.factorize(hashes.view(np.int64))
    row = np.repeat(np.arange(len(texts)), np.diff(first))
    pairs, tf = np.unique(row * max(1, len(words)) + term, return_counts=True)
    row, term = np.divmod(pairs, max(1, len(words)))
    return words, row, term, tf, np.diff(first)


def sketches(words: np.ndarray, row: np.ndarray, term: np.ndarray, n: int) -> pa.ListArray:
    """The ``SKETCH`` smallest word hashes of each text."""
    order = np.lexsort((words[term], row))
    row, kept = row[order], words[term[order]]
    place = np.arange(len(row)) - np.searchsorted(row, np.arange(n))[row]
    row, kept = row[place < SKETCH], kept[place < SKETCH]
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(n + 1)), pa.int32()), pa.array(kept, pa.int64()))


def _merged(words: list[np.ndarray], held: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    number, different = pd.factorize(np.concatenate(words))
    return different, np.bincount(number, np.concatenate(held), len(different)).astype(np.int64)


def read_corpus(texts: DataFrame) -> tuple[DataFrame, Corpus]:
    """(key, bytes, sketch) of each row of (key, text), and the corpus's frequent words."""
    schema = "key bigint, bytes bigint, length bigint, sketch array<bigint>, word bigint, holders bigint"
    names = [field.split()[0] for field in schema.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, words, held = 0, [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for block in blocks(batches):
            different, row, term, _, length = postings(block.column(1))
            n = block.num_rows
            size = pc.binary_length(block.column(1)).cast(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [block.column(0), size, pa.array(length), sketches(different, row, term, n),
                 pa.nulls(n, pa.int64()), pa.nulls(n, pa.int64())], names)
            seen += n
            different, counts = _merged([*words, different], [*held, np.bincount(term, minlength=len(different))])
            words, held = [different], [counts]
        often = held[0] > seen / (2 * FREQUENT)
        n = int(often.sum())
        empty = [pa.nulls(n, pa.int64())] * 3 + [pa.nulls(n, pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays([*empty, pa.array(words[0][often]), pa.array(held[0][often])], names)

    found = saved(texts.mapInArrow(read, schema), "word-sketches")
    documents = found.where("key is not null").select("key", "bytes", "sketch", "length")
    n, length = documents.agg(F.count("*"), F.sum("length")).first()
    frequent = found.where("word is not null").groupBy("word").agg(F.sum("holders").alias("holders")).where(
        F.col("holders") > max(FEW, n // FREQUENT)).orderBy("word").toArrow()
    return documents.drop("length"), Corpus(n, (length or 0) / max(1, n), frequent["word"].to_numpy(), frequent["holders"].to_numpy())


def place_together(documents: DataFrame, corpus: Corpus, n_shards: int, part_bytes: int) -> DataFrame:
    """(key, shard) of each key: documents that name the same word share a shard.

    A document names its first kept word that is not frequent and that another
    document keeps, or its very first word if there is none.  Groups beyond
    ``part_bytes`` are dealt into several parts.
    """
    frequent = documents.sparkSession.createDataFrame(pa.table({"word": corpus.words}))
    kept = documents.select("key", F.explode("sketch").alias("word")).join(F.broadcast(frequent), "word", "left_anti")
    shared = kept.groupBy("word").agg(F.collect_set("key").alias("keys")).where(F.size("keys") > 1)
    named = shared.select("word", F.explode("keys").alias("key")).groupBy("key").agg(F.min("word").alias("named"))
    groups = documents.groupBy("key").agg(F.sum("bytes").alias("bytes"), F.first(F.get("sketch", F.lit(0))).alias("first"))
    groups = saved(groups.join(named, "key", "left").select(
        "key", "bytes", F.coalesce("named", "first", "key").alias("group")), "word-groups")
    large = groups.groupBy("group").agg(F.ceil(F.sum("bytes") / part_bytes).alias("parts")).where("parts > 1")
    part = F.pmod(F.xxhash64("key"), F.coalesce("parts", F.lit(1)))
    return groups.join(large, "group", "left").select("key", F.pmod(F.xxhash64("group", part), F.lit(n_shards)).alias("shard"))
