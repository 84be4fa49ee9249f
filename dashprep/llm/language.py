"""Label the language of every word and document, also in mixed-language text.

A model holds, per language, the frequencies of hashed letter trigrams and of
scripts.  In a text, the script of a word narrows the candidate languages,
trigrams score the word in each of them, and the Viterbi algorithm picks the
best sequence of languages, where each switch costs a penalty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dashprep.llm.text import SMALL_BLOCK_BYTES, blocks, read_columns, text_or_empty

BUCKETS = 1 << 14           # hashed trigrams: bounds the model at BUCKETS numbers a language
SWITCH_PENALTY = 12.0       # log-probability a change of language has to gain
MIN_SCRIPT_SHARE = 0.01     # of a language's letters, for the script to be one of its own
BLOCK_BYTES = 4 << 20
WORDS_AT_ONCE = 20_000      # whose letters are scored together
UNKNOWN = "und"

# First and last code point of the scripts that tell languages apart; other letters form script 1.
SCRIPTS = {
    "Latin": [(0x41, 0x24F), (0x1E00, 0x1EFF)],
    "Greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x400, 0x52F)],
    "Armenian": [(0x530, 0x58F)],
    "Hebrew": [(0x590, 0x5FF)],
    "Arabic": [(0x600, 0x6FF), (0x750, 0x77F)],
    "Devanagari": [(0x900, 0x97F)],
    "Bengali": [(0x980, 0x9FF)],
    "Tamil": [(0xB80, 0xBFF)],
    "Thai": [(0xE00, 0xE7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Kana": [(0x3040, 0x30FF)],
    "Han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0x20000, 0x2FA1F)],
    "Hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
}
N_SCRIPTS = len(SCRIPTS) + 2


@lru_cache(maxsize=1)
def _script_of() -> np.ndarray:
    """Script number of every code point; 0 for what is not a letter."""
    table = np.zeros(0x110000, np.uint8)
    for number, ranges in enumerate(SCRIPTS.values(), 2):
        for first, last in ranges:
            table[first:last + 1] = number
    letter = np.fromiter((chr(c).isalpha() for c in range(len(table))), bool, len(table))
    return np.where(letter, np.maximum(table, 1), 0).astype(np.uint8)


@dataclass
class Words:
    """Words (runs of letters) of a block of texts, by code point."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray      # where each text begins
    first: np.ndarray        # number of words before each text
    script: np.ndarray       # of each word's first letter
    trigrams: np.ndarray     # bucket of the trigram around each letter
    letters: np.ndarray      # number of letters before each word


def read_words(texts: list[str]) -> Words:
    codes = np.frombuffer(("\n".join(texts) + "\n").encode("utf-32-le"), np.uint32)
    offsets = np.cumsum([0] + [len(t) + 1 for t in texts])
    script = _script_of()[codes]
    letter = np.concatenate([[False], script > 0, [False]])
    starts = np.flatnonzero(letter[1:-1] & ~letter[:-2])
    ends = np.flatnonzero(letter[1:-1] & ~letter[2:]) + 1
    low = np.where((codes >= 65) & (codes <= 90), codes + 32, codes) * (script > 0)
    low = np.concatenate([[0], low, [0]]).astype(np.uint32)
    mixed = (low[:-2] * np.uint32(0x9E3779B1)) ^ (low[1:-1] * np.uint32(0x85EBCA77)) ^ (low[2:] * np.uint32(0xC2B2AE3D))
    mixed = (mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
    return Words(starts, ends, offsets, np.searchsorted(starts, offsets), script[starts],
                 (mixed[letter[1:-1]] >> np.uint32(18)).astype(np.uint16), np.cumsum(ends - starts) - (ends - starts))


@dataclass
class LanguageModel:
    languages: list[str]
    scores: np.ndarray       # (BUCKETS, languages): log-probability of a trigram
    scripts: np.ndarray      # (N_SCRIPTS, languages): whether the language uses the script

    def path(self, words: Words) -> np.ndarray:
        """Number of each word's language on the best path through its text."""
        n = len(words.starts)
        score = np.zeros((n, len(self.languages)), np.float32)
        cuts = np.append(words.letters, len(words.trigrams))
        for a in range(0, n, WORDS_AT_ONCE):             # letters have a row of scores each
            b = min(n, a + WORDS_AT_ONCE)
            score[a:b] = np.add.reduceat(self.scores[words.trigrams[cuts[a]:cuts[b]]], cuts[a:b] - cuts[a])
        allowed = self.scripts[words.script]
        score = np.where(allowed | ~allowed.any(axis=1, keepdims=True), score, score - 1e4).astype(np.float32)
        counts = np.diff(words.first)
        order = np.argsort(-counts, kind="stable")
        begin, counts = words.first[:-1][order], counts[order]
        active = np.searchsorted(-counts, -np.arange(counts[0] if len(counts) else 0), "left")
        best = np.zeros(n, np.int32)                     # where a switch would come from
        stay = np.zeros((n, len(self.languages)), bool)
        total = np.zeros((len(counts), len(self.languages)), np.float32)
        for t, live in enumerate(active.tolist()):       # word t of all texts that have it
            at, now = begin[:live] + t, total[:live]
            top = now.argmax(axis=1)
            switched = now[np.arange(live), top][:, None] - SWITCH_PENALTY
            best[at], stay[at] = top, now >= switched
            np.maximum(now, switched, out=now)
            now += score[at]
            now -= now.max(axis=1, keepdims=True)
        label = np.zeros(n, np.int32)
        current = total.argmax(axis=1)
        for t in range(len(active) - 1, -1, -1):
            live = active[t]
            at, now = begin[:live] + t, current[:live]
            label[at] = now
            current[:live] = np.where(stay[at, now], now, best[at])
        return label


def train_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Fit a model on all documents with a text and a language.

    Tasks count trigrams and scripts per language; only the summed counts, of
    a size that depends on the number of languages, reach the driver.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in blocks(batches, block_bytes=SMALL_BLOCK_BYTES):
            langs = batch.column(0).to_pylist()
            words = read_words(batch.column(1).to_pylist())
            cuts = np.append(words.letters, len(words.trigrams))[words.first]
            for lang, a, b, w, v in zip(langs, cuts, cuts[1:], words.first, words.first[1:]):
                own = totals.setdefault(lang, np.zeros(BUCKETS + N_SCRIPTS, np.int64))
                own[:BUCKETS] += np.bincount(words.trigrams[a:b], minlength=BUCKETS)
                own[BUCKETS:] += np.bincount(words.script[w:v], (words.ends - words.starts)[w:v],
                                             N_SCRIPTS).astype(np.int64)
        for lang, own in totals.items():
            at = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at), pa.string()), pa.array(at, pa.int64()),
                                              pa.array(own[at], pa.int64())], ["lang", "feature", "n"])

    labelled = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(lang_col).cast("string"), F.col(text_col).cast("string"))
    rows = (labelled.mapInArrow(count, "lang string, feature bigint, n bigint")
            .groupBy("lang", "feature").agg(F.sum("n").alias("n")).toArrow())
    languages, column = np.unique(np.array(rows["lang"].to_pylist(), object), return_inverse=True)
    counts = np.zeros((BUCKETS + N_SCRIPTS, max(1, len(languages))))
    counts[rows["feature"].to_numpy(), column] = rows["n"].to_numpy()
    trigrams, scripts = counts[:BUCKETS] + 0.5, counts[BUCKETS:]
    return LanguageModel([str(x) for x in languages] or [UNKNOWN],
                         np.log(trigrams / trigrams.sum(axis=0)).astype(np.float32),
                         scripts >= MIN_SCRIPT_SHARE * np.maximum(1, scripts.sum(axis=0)))


def label_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Language of each document and the spans of its languages.

    Returns (id_col, lang_pred, score, spans): ``spans`` is an array of
    (lang, start, end) in code points, end exclusive, and ``lang_pred`` the
    language with the most letters (the first by name if tied), whose share of
    all letters is ``score``.  Texts that are null or have no letter are
    ``und`` with score 0 and no spans; so is every text if the model knows no
    language.  Repeated rows are labelled each; other columns are ignored.
    """
    source = docs.select(F.col(id_col), text_or_empty(text_col).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    item = pa.struct([("lang", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array(model.languages, object)
        for batch in blocks(batches, block_bytes=max(1, 4 * BLOCK_BYTES // (3 + len(names)))):
            words = read_words(batch.column(1).to_pylist())
            path = model.path(words)
            row = np.repeat(np.arange(batch.num_rows), np.diff(words.first))
            letters = np.bincount(row * len(names) + path, words.ends - words.starts,
                                  batch.num_rows * len(names)).reshape(-1, len(names))
            all_letters = letters.sum(axis=1)
            top = letters.argmax(axis=1)
            score = letters[np.arange(len(top)), top] / np.maximum(1, all_letters)
            change = np.flatnonzero(np.diff(row, prepend=-1) | np.diff(path, prepend=-1))
            last = np.append(change[1:], len(path)) - 1
            origin = words.offsets[row[change]] if len(change) else change
            spans = pa.StructArray.from_arrays(
                [pa.array(names[path[change]], pa.string()), pa.array(words.starts[change] - origin, pa.int64()),
                 pa.array(words.ends[last] - origin if len(change) else change, pa.int64())], fields=list(item))
            starts = np.searchsorted(row[change], np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.where(all_letters > 0, names[top], UNKNOWN), pa.string()),
                 pa.array(score, pa.float64()), pa.ListArray.from_arrays(pa.array(starts), spans)],
                [id_col, "lang_pred", "score", "spans"])

    id_type = source.schema[0].dataType.simpleString()
    return source.mapInArrow(label, f"`{id_col}` {id_type}, lang_pred string, score double, "
                                    "spans array<struct<lang:string,start:bigint,end:bigint>>")


def language_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of those with a language."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = read_columns(spark, base_dir, "documents", "doc_id", "text", "lang")
    model = train_languages(docs.where(~held_out))
    return label_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
