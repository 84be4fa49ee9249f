"""Vectorized word and shingle hashing for Arrow text columns.

A word is a run of characters other than space and the ASCII controls tab to
carriage return; letters A-Z count as a-z, other characters as themselves.
Hashes are 64 bits wide and depend only on the word, so they can be compared
across tasks and runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dashprep.session import fresh_folder
from dashprep.sources.tables import table_path

BLOCK_BYTES = 2 << 20       # text handled at once; longer texts form a block of their own
SMALL_BLOCK_BYTES = 512 << 10  # where arrays made from a block are many times its size
HASHED_BYTES = 64 << 10     # hashed at once; longer words are hashed whole
BASE = np.uint64(0x9E3779B97F4A7C15)
STEP = np.uint64(0xC2B2AE3D27D4EB4F)

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def read_columns(spark: SparkSession, base_dir: str, name: str, *columns: str) -> DataFrame:
    """The named columns of one table of the folder ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, name)).select(*columns)


def saved(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once below the shared checkpoint folder and read back.

    Later reads do not repeat the work, and survive the loss of executors.
    """
    folder = fresh_folder(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def text_or_empty(column: str):
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def blocks(batches: Iterator[pa.RecordBatch], column: int = 1,
           block_bytes: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``block_bytes`` of text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        groups = np.cumsum(sizes, dtype=np.int64) // block_bytes
        cuts = [0, *(np.flatnonzero(np.diff(groups)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            yield batch.slice(start, end - start)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a string column and where each text begins (one more at the end)."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(32))


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE and of its inverse modulo 2**64, for n a power of two."""
    def powers(base: int) -> np.ndarray:
        out = np.ones(n, np.uint64)
        done, factor = 1, np.uint64(base)
        while done < n:
            out[done:2 * done] = out[:done] * factor
            factor, done = factor * factor, 2 * done
        return out
    with np.errstate(over="ignore"):
        return powers(int(BASE)), powers(pow(int(BASE), -1, 1 << 64))


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte start and end of every word, and the number of words before each text."""
    word = np.concatenate([[False], ~_SPACE[data], [False]])
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(word[1:] & (~word[:-1] | edge))
    ends = np.flatnonzero(word[:-1] & (~word[1:] | edge))
    return starts, ends, np.searchsorted(starts, offsets)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each span of bytes, with A-Z lower-cased; starts and ends are in order.

    Running sums take many times the size of the bytes, so they cover a part of them at once.
    """
    sums = np.zeros(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        origin = starts[at]
        until = max(at + 1, int(np.searchsorted(ends, origin + HASHED_BYTES, "right")))
        part = _LOWER[data[origin:ends[until - 1]]].astype(np.uint64)
        power, inverse = _powers(1 << max(HASHED_BYTES, len(part)).bit_length())
        running = np.zeros(len(part) + 1, np.uint64)
        np.cumsum((part + np.uint64(1)) * power[:len(part)], out=running[1:])
        first, last = starts[at:until] - origin, ends[at:until] - origin
        sums[at:until] = (running[last] - running[first]) * inverse[first]
        at = until
    return mix(sums + (ends - starts).astype(np.uint64) * STEP)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word in order, and the number of words before each text."""
    data, offsets = text_bytes(texts)
    starts, ends, first = word_spans(data, offsets)
    return hash_spans(data, starts, ends), first


def shingle_sets(texts: pa.Array, words: int = 5) -> list[np.ndarray]:
    """Sorted distinct hashes (63 bits) of each text's runs of ``words`` words.

    A text with fewer words has one shingle, its whole sequence; a text
    without words has none.
    """
    hashes, first = word_hashes(texts)
    padded = np.concatenate([hashes, np.zeros(words, np.uint64)])
    end = np.repeat(first[1:], np.diff(first))
    at = np.arange(len(hashes))
    shingles = np.zeros(len(hashes), np.uint64)
    for j in range(words):
        factor = np.uint64(pow(int(STEP), j + 1, 1 << 64))
        shingles += np.where(at + j < end, padded[j:j + len(hashes)], np.uint64(0)) * factor
    shingles = mix(shingles + np.minimum(end - at, words).astype(np.uint64)) >> np.uint64(1)
    shingles = shingles.astype(np.int64)
    last = np.maximum(first[1:] - words + 1, np.minimum(first[:-1] + 1, first[1:]))
    return [np.unique(shingles[a:b]) for a, b in zip(first[:-1], last)]
