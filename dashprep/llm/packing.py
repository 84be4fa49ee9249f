"""Pack tokenized documents into training sequences of related text.

Documents that share rare words are placed in the same shard of bounded size,
which has an inverted index with BM25 weights by the whole corpus's word
counts.  A seed document fills a window of tokens, then its best unused
neighbours follow until the window is full; the document that is cut at the
end of a window is the seed of the next.  Only the last window of a shard can
have padding.
"""

from __future__ import annotations

import json
import os
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from dashprep.llm.related import Corpus, place_together, postings, read_corpus
from dashprep.llm.text import read_columns, text_or_empty

WINDOW = 2048
END_ID = 1
SHARD_BYTES = 2 << 20
DENSE = 8                   # a word in more than one of so many documents of a shard has a row of weights
BROADCAST_KEYS = 2_000_000  # documents whose shards are sent to every task
CACHED_WORDS = 200_000

# White space that is more than one space before a word: the tokenizer must see it as a whole.
_WHITE = r"[\s\x0b\x1c-\x1f\x{85}\p{Z}]"
_LOOSE_SPACE = rf"{_WHITE} {_WHITE}|{_WHITE} $|  "
# Byte-level models write visible Latin-1 characters as themselves, other bytes as characters from 256 upwards.
_HIDDEN = [*range(33), *range(127, 161), 173]
_SPACE_SIGN = "\u0120"
# How they cut a text before merging.
_SPLIT = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
ENCODED_AT_ONCE = 20_000    # words



class Encoder:
    """Token ids of texts, with a cache of words.

    A byte-level tokenizer never joins characters across a single space, so
    each different word is encoded once, with the space before it.  Other
    tokenizers, and texts with loose white space, are encoded whole.
    """

    def __init__(self, tokenizer: str):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        cut = self.tokenizer.pre_tokenizer
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.by_word = (isinstance(cut, ByteLevel) and cut.use_regex and not self.tokenizer.normalizer
                        and all("<" in t and " " not in t for t in self.added))
        model = json.loads(tokenizer)["model"]
        vocabulary = model["vocab"]
        merged = ["".join(m if isinstance(m, list) else m.split(" ")) for m in model.get("merges", [])]
        first = vocabulary.get(merged[0], 0) if merged else 0
        self.ranked = None
        # If ids follow the order of merges, they serve as ranks for an encoder that is several times as fast.
        if self.by_word and merged and all(vocabulary[m] == first + i for i, m in enumerate(merged)):
            signs = {256 + i: byte for i, byte in enumerate(_HIDDEN)}
            ranks = {bytes(signs.get(ord(c), ord(c)) for c in token): i for token, i in vocabulary.items()
                     if token not in self.added}
            self.ranked = tiktoken.Encoding("by-rank", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.begins = np.zeros(max(vocabulary.values()) + 1, bool)      # ids that start with a space
        self.begins[[i for token, i in vocabulary.items() if token.startswith(_SPACE_SIGN)]] = True
        self.cache: dict[str, bytes] = {}

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _words(self, words: list[str]) -> list[bytes]:
        """Ids of each word with a space before it."""
        if len(self.cache) > CACHED_WORDS:
            self.cache.clear()
        new = [w for w in words if w not in self.cache]
        odd = [w for w in new if not self.ranked or "<" in w and any(t in w for t in self.added)]
        self.cache.update((w, self._whole(" " + w)) for w in odd)
        new = [w for w in new if w not in self.cache] if odd else new
        for i in range(0, len(new), ENCODED_AT_ONCE):
            some = new[i:i + ENCODED_AT_ONCE]
            ids = np.array(self.ranked.encode_ordinary(" " + " ".join(some)), "<u4")
            # Each word's first id is the only one that starts with a space.
            starts = (np.flatnonzero(self.begins[ids]) * 4).tolist()
            ids = ids.tobytes()
            self.cache.update((w, ids[a:b]) for w, a, b in zip(some, starts, [*starts[1:], len(ids)], strict=True))
        return [self.cache[w] for w in words]

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and the number of ids before each text (one more at the end)."""
        texts = texts.cast(pa.large_string())
        whole = pc.match_substring_regex(texts, _LOOSE_SPACE) if self.by_word else pa.array([True] * len(texts))
        words = pc.split_pattern(pc.if_else(whole, "", texts), " ")
        first = words.offsets.to_numpy()
        heads = pc.if_else(whole, texts, words.flatten().take(words.offsets[:-1]))
        coded = words.flatten().dictionary_encode()
        # By way of numpy, which makes strings several times as fast as to_pylist.
        heads, different = (column.to_numpy(zero_copy_only=False).tolist() for column in (heads, coded.dictionary))
        chunks = [*map(self._whole, heads), *self._words(different)]
        chunk = coded.indices.to_numpy() + len(texts)
        chunk[first[:-1]] = np.arange(len(texts))

        lengths = np.fromiter(map(len, chunks), np.int64, len(chunks)) // 4
        begins = np.cumsum(lengths) - lengths
        places = np.concatenate([[0], np.cumsum(lengths[chunk])])
        at = np.repeat(begins[chunk] - places[:-1], lengths[chunk]) + np.arange(places[-1])
        return np.frombuffer(b"".join(chunks), "<u4")[at], places[first]


@lru_cache(maxsize=1)
def _encoder(tokenizer: str) -> Encoder:
    """One encoder for each worker process, so that its cache lasts."""
    return Encoder(tokenizer)


class LexicalIndex:
    """BM25 postings of a shard's documents, weighted by the whole corpus if one is given."""

    def __init__(self, texts: pa.Array, corpus: Corpus | None = None):
        words, row, term, tf, length = postings(texts)
        self.n = len(texts)
        held = np.bincount(term, minlength=len(words))
        corpus = corpus or Corpus(self.n, length.mean() if self.n else 1.0, words[:0], held[:0])
        weight = corpus.weights(words, term, tf, length[row]).astype(np.float32)
        common = held[term] > 1                          # other words find nothing
        row, term, weight = row[common], term[common], weight[common]
        # Words of many documents have a row of weights each, others a list of postings.
        number = np.cumsum(held * DENSE > self.n) - 1
        dense = held[term] * DENSE > self.n
        self.table = np.zeros((number[-1] + 1 if len(words) else 0, self.n), np.float32)
        self.table[number[term[dense]], row[dense]] = weight[dense]
        self.dense_terms, self.dense_start = number[term[dense]], np.searchsorted(row[dense], np.arange(self.n + 1))
        row, term, weight = row[~dense], term[~dense], weight[~dense]
        self.terms, self.term_start = term, np.searchsorted(row, np.arange(self.n + 1))
        order = np.argsort(term, kind="stable")
        self.post_rows, self.post_weights = row[order], weight[order]
        self.post_start = np.searchsorted(term[order], np.arange(len(words) + 1))

    def neighbours(self, seed: int, unused: np.ndarray) -> np.ndarray:
        """Unused documents that share words with the seed, best first; all of its words count."""
        terms = self.terms[self.term_start[seed]:self.term_start[seed + 1]]
        start = self.post_start[terms]
        sizes = self.post_start[terms + 1] - start
        at = np.repeat(start - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
        score = self.table[self.dense_terms[self.dense_start[seed]:self.dense_start[seed + 1]]].sum(axis=0)
        score = score + np.bincount(self.post_rows[at], self.post_weights[at], self.n)
        found = np.flatnonzero((score > 0) & unused)
        return found[np.argsort(-score[found], kind="stable")]


def packing_order(index: LexicalIndex, lengths: np.ndarray, window: int) -> list[int]:
    """The order in which a shard's documents fill its windows."""
    unused = np.ones(len(lengths), bool)
    order, filled, following = [], 0, iter(())
    fallback = iter(range(len(lengths)))
    while len(order) < len(lengths):
        document = next((d for d in following if unused[d]), None)
        if document is None:
            document = next(d for d in fallback if unused[d])
            seed = True
        else:
            seed = False
        order.append(document)
        unused[document] = False
        crossed = filled // window != (filled + int(lengths[document])) // window
        filled += int(lengths[document])
        if seed or crossed:
            following = iter(index.neighbours(document, unused).tolist())
    return order


def pack_documents(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                   window: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """Cut all documents into pieces and place them in sequences of ``window`` tokens.

    Returns (id_col, start, ids, ids_crc32, doc_tokens, sequence_id, offset):
    ``ids`` are the piece's tokens, ``ids_crc32`` is the checksum of their
    little-endian 32-bit values, ``start`` counts the document's tokens
    before the piece and ``offset`` the sequence's.  Each document ends with ``end_id``; null and
    empty texts consist of it alone.  Repeated rows are packed each; other
    columns are ignored.  Sequences are full but for the last of each shard
    of about ``SHARD_BYTES`` of text.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    source = docs.select(F.col(id_col), text_or_empty(text_col).alias("text"))
    size = source.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 0
    n_shards = size // SHARD_BYTES or 1                  # no shard is much smaller, so few windows have padding

    def pack(table: pa.Table, corpus: Corpus | None = None) -> pa.Table:
        encode = _encoder(shared.value)
        table = table.sort_by([(id_col, "ascending")])
        texts = pa.concat_arrays(table["text"].chunks)
        ids, first = encode(texts)
        ids = np.insert(ids, first[1:], end_id)
        first = first + np.arange(len(first))
        lengths = np.diff(first)
        rows, starts, places, at = [], [], [], 0
        for row in packing_order(LexicalIndex(texts, corpus), lengths, window):
            start = 0
            while start < lengths[row]:
                rows.append(row)
                starts.append(start)
                places.append(at)
                n = min(int(lengths[row]) - start, window - at % window)
                start, at = start + n, at + n
        places = np.array([*places, at])
        pieces = [ids[a:a + n] for a, n in zip(first[rows] + starts, np.diff(places))]
        return pa.table({
            id_col: table[id_col].take(pa.array(rows)), "start": pa.array(starts, pa.int64()),
            "ids": pa.ListArray.from_arrays(pa.array(places, pa.int32()), np.concatenate(pieces).view(np.int32)),
            "ids_crc32": pa.array([zlib.crc32(p) for p in pieces], pa.int64()),
            "doc_tokens": pa.array(lengths[rows]),
            "sequence_id": pa.array(places[:-1] // window + (table["shard"][0].as_py() << 32)),
            "offset": pa.array(places[:-1] % window)})

    id_type = source.schema[0].dataType.simpleString()
    schema = (f"`{id_col}` {id_type}, start bigint, ids array<int>, ids_crc32 bigint, doc_tokens bigint, "
              "sequence_id bigint, offset bigint")
    if n_shards == 1:
        return source.withColumn("shard", F.lit(0).cast("long")).groupBy("shard").applyInArrow(lambda t: pack(t), schema)

    key = F.xxhash64(id_col, F.crc32(F.col("text").cast("binary"))).alias("key")
    documents, corpus = read_corpus(source.select(key, "text"))
    shards = place_together(documents, corpus, n_shards, SHARD_BYTES // 8)
    if corpus.documents <= BROADCAST_KEYS:
        shards = F.broadcast(shards)
    known = docs.sparkSession.sparkContext.broadcast(corpus)
    placed = source.select("*", key).join(shards, "key").drop("key")
    return placed.groupBy("shard").applyInArrow(lambda table: pack(table, known.value), schema)


def default_tokenizer() -> str:
    """The byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packing_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each piece of every document lies, with a checksum of its token ids."""
    packed = pack_documents(read_columns(spark, base_dir, "documents", "doc_id", "text"), default_tokenizer())
    return packed.select("doc_id", "start", F.size("ids").cast("long").alias("length"), "ids_crc32", "doc_tokens",
                         "sequence_id", "offset")
