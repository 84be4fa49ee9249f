"""Find stretches of words that repeat with a period, and fold them.

A run is the longest stretch in which words a period apart are equal, with its
smallest period.  The suffixes of a text fall into classes that share their
first words.  Going from the longest shared beginnings to shorter ones, classes
are united, each holding its positions in order.  Two positions that become
neighbours in a class no further apart than the words they share begin a run.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dashprep.llm.text import blocks

MIN_LENGTH = 12             # words of a run


def shared_beginnings(words: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Neighbouring suffixes in sorted order that share ``least`` or more words, and how many.

    Suffixes are sorted by their first 1, 2, 4, ... words; those that differ
    from all others already are left where they are.
    """
    n = len(words)
    _, rank = np.unique(words, return_inverse=True)
    order = np.argsort(rank, kind="stable")
    rank[order] = np.searchsorted(rank[order], rank[order])
    ranks, length = [rank.astype(np.int32)], 1
    at = np.arange(n)                                    # places in the order that are not settled
    while True:
        start = rank[order[at]]
        same = np.append(start[1:] == start[:-1], False)
        at = at[same | np.append(False, same[:-1])]
        if not len(at):
            break
        suffix = order[at]
        after = np.where(suffix + length < n, rank[np.minimum(suffix + length, n - 1)] + 1, 0)
        group = rank[suffix]
        by = np.lexsort((after, group))
        suffix, after, group = suffix[by], after[by], group[by]
        order[at] = suffix
        new = np.append(True, (group[1:] != group[:-1]) | (after[1:] != after[:-1]))
        rank = rank.copy()
        rank[suffix] = at[new][np.cumsum(new) - 1]
        ranks.append(rank.astype(np.int32))
        length *= 2
    # Only suffixes that agree in as many words as the largest power of two up to ``least`` can share enough.
    level = ranks[min(len(ranks) - 1, least.bit_length() - 1)][order]
    near = np.flatnonzero(level[1:] == level[:-1])
    left, right = order[near], order[near + 1]
    shared = np.zeros(len(near), np.int64)
    for k in range(len(ranks) - 1, -1, -1):
        a, b = left + shared, right + shared
        equal = (a < n) & (b < n)
        equal &= ranks[k][np.minimum(a, n - 1)] == ranks[k][np.minimum(b, n - 1)]
        shared += equal.astype(np.int64) << k
    enough = shared >= least
    return left[enough], right[enough], shared[enough]


def find_runs(words: np.ndarray, min_length: int = MIN_LENGTH) -> np.ndarray:
    """Start, length and period of each run of at least ``min_length`` words and two periods.

    ``words`` are numbers; the rows are sorted by start, then period.
    """
    found: list[tuple[int, int, int]] = []
    left, right, shared = shared_beginnings(words, max(1, -(-min_length // 2)))
    order = np.argsort(-shared, kind="stable")
    nodes = np.unique(np.concatenate([left, right]))
    root = list(range(len(nodes)))
    members: list[list[int] | None] = [[p] for p in nodes.tolist()]
    for a, b, length in zip(np.searchsorted(nodes, left[order]).tolist(), np.searchsorted(nodes, right[order]).tolist(),
                            shared[order].tolist()):
        while root[a] != a:
            root[a] = a = root[root[a]]
        while root[b] != b:
            root[b] = b = root[root[b]]
        if len(members[a]) < len(members[b]):
            a, b = b, a
        root[b] = a
        large, small = members[a], members[b]
        members[b] = None
        for position in small:
            insort(large, position)
        own = set(small) if len(small) > 1 else ()
        for position in small:
            i = bisect_left(large, position)
            if i and position - large[i - 1] <= length and large[i - 1] not in own:
                found.append((large[i - 1], length, position - large[i - 1]))
            if i + 1 < len(large) and large[i + 1] - position <= length and large[i + 1] not in own:
                found.append((position, length, large[i + 1] - position))
    runs = np.array(found, np.int64).reshape(-1, 3)
    start, period = runs[:, 0], runs[:, 2]
    runs[:, 1] += period
    # A run begins where the word before differs from the one a period later.
    begins = (start == 0) | (words[start - 1] != words[start - 1 + period])
    runs = runs[begins & (runs[:, 1] >= min_length)]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def repeated_words(runs: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` words lie in a run behind its first period."""
    edge = np.zeros(n + 1, np.int64)
    np.add.at(edge, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edge, runs[:, 0] + runs[:, 1], -1)
    return np.cumsum(edge[:-1]) > 0


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  min_length: int = MIN_LENGTH) -> DataFrame:
    """Runs of each whole text, and the text with each run folded to its first period.

    Returns (id_col, runs, collapsed), one row per document.  ``runs`` has
    structs of start (a word's number, from 0), length and period in words,
    sorted by start, then period.  Words are separated by spaces and the ASCII
    controls tab to carriage return, and compared exactly.  ``collapsed``
    joins the words that are left by single spaces.  Null and empty texts have
    no runs and an empty ``collapsed``.  Repeated rows are treated each; other
    columns are ignored.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            texts = [text.split() for text in batch.column(1).cast(pa.large_binary()).to_pylist()]
            first = np.cumsum([0, *(len(words) + 1 for words in texts)])
            # One sequence for all texts: no word is shared between them, and each ends with a number of its own.
            numbers = np.empty(first[-1], np.int64)
            used = 0
            for words, start in zip(texts, first.tolist()):
                known: dict[bytes, int] = {}
                numbers[start:start + len(words)] = [known.setdefault(w, used + len(known)) for w in words]
                used += len(known)
                numbers[start + len(words)] = used
                used += 1
            runs = find_runs(numbers, min_length)
            cuts = np.searchsorted(runs[:, 0], first)
            collapsed = []
            for words, start, a, b in zip(texts, first.tolist(), cuts.tolist(), cuts[1:].tolist()):
                runs[a:b, 0] -= start
                if a < b:
                    repeated = repeated_words(runs[a:b], len(words)).tolist()
                    words = [w for w, drop in zip(words, repeated) if not drop]
                collapsed.append(b" ".join(words))
            values = pa.StructArray.from_arrays(list(map(pa.array, runs.T.copy())), ["start", "length", "period"])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), values),
                 pa.array(collapsed, pa.binary())], [id_col, "runs", "collapsed"])

    source = docs.select(F.col(id_col), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    schema = (f"`{id_col}` {source.schema[0].dataType.simpleString()}, "
              "runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed binary")
    return source.mapInArrow(find, schema).withColumn("collapsed", F.col("collapsed").cast("string"))


def run_digests(found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Number of runs of each document, its longest one, and digests of all runs and of the folded text.

    Of runs of equal length, the first by start, then period, is the longest;
    its columns are null where there is none.
    """
    runs = F.transform("runs", lambda r: F.struct((-r["length"]).alias("shorter"), r["start"].alias("start"),
                                                  r["period"].alias("period")))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    longest = found.withColumn("longest", F.array_min(runs))
    length, period = -F.col("longest")["shorter"], F.col("longest")["period"]
    return longest.select(
        id_col, F.size("runs").cast("long").alias("n_runs"), F.col("longest")["start"].alias("start"),
        length.alias("length"), period.alias("period"),
        F.floor(length * 1000 / period).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
