"""Mine hard negatives: rows of another label that score just below an anchor's positives.

Every vector is turned by a random rotation and kept as one sign bit for each
component, with its length and its alignment: the cosine between the vector
and its code.  Anchors are rotated too, and many at a time are multiplied with
the codes.  The alignment splits the true product into a part along the code,
which is known, and a rest that the Cauchy-Schwarz inequality bounds.  Only
rows whose interval can hold a wanted score are scored exactly.

Anchors and vectors are dealt into parts of bounded size, and each part of one
meets each part of the other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dashprep.llm.text import saved

PART_VALUES = 1 << 22       # components of the vectors or anchors of a part
LEAST_ROWS = 4_096          # vectors of a part, if there are fewer parts than cores
PAIRS = 1 << 20             # anchors times vectors whose bounds are held at once
LIMITS = np.iinfo(np.int64)


def rotation(width: int) -> np.ndarray:
    """A random rotation (the same for a given width)."""
    q, r = np.linalg.qr(np.random.default_rng(width).normal(size=(width, width)))
    return q * np.sign(np.diag(r))


@dataclass
class Codes:
    """Vectors with their one-bit codes."""

    rows: np.ndarray         # number of each row
    ids: np.ndarray
    labels: np.ndarray
    values: np.ndarray
    bits: np.ndarray         # packed signs of the rotated components
    norms: np.ndarray
    aligned: np.ndarray      # cosine between vector and code

    def some(self, at: np.ndarray) -> Codes:
        return Codes(*(column[at] for column in vars(self).values()))

    @staticmethod
    def read(table: pa.Table, width: int) -> Codes:
        def flat(name: str, kind: type) -> np.ndarray:
            return np.frombuffer(b"".join(table[name].to_pylist()), kind)
        n = table.num_rows
        return Codes(*(table[c].to_numpy() for c in ("row", "id", "label")), flat("values", np.int64).reshape(n, width),
                     flat("code", np.uint8).reshape(n, -(-width // 8)), *(table[c].to_numpy() for c in ("norm", "aligned")))


def encode(values: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed signs, length and alignment of each row's vector."""
    turned = values @ turn.T
    norms = np.sqrt((turned**2).sum(axis=1))
    product = np.abs(turned).sum(axis=1) / np.sqrt(values.shape[1])
    return np.packbits(turned > 0, axis=1), norms, np.divide(product, norms, out=np.zeros(len(norms)), where=norms > 0)


def score_bounds(anchors: np.ndarray, codes: Codes, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest inner product that each vector can have with the anchor, or with each row of anchors."""
    turned = anchors.astype(float) @ turn.T
    signs = np.unpackbits(codes.bits, axis=1, count=len(turn)) * 2.0 - 1
    along = turned @ signs.T / np.sqrt(len(turn))
    square = (turned**2).sum(axis=-1, keepdims=True)
    rest = np.sqrt(np.maximum(0, square - along**2)) * np.sqrt(np.maximum(0, 1 - codes.aligned**2))
    margin = (rest + 1e-9 * np.sqrt(square)) * codes.norms            # the second part for rounding
    along *= codes.norms * codes.aligned
    return along - margin, along + margin


def all_bounds(anchors: np.ndarray, codes: Codes, turn: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The bounds of each anchor in turn."""
    step = max(1, PAIRS // max(1, len(codes.rows)))
    for start in range(0, len(anchors), step):
        yield from zip(*score_bounds(anchors[start:start + step], codes, turn))


def exact_scores(anchor: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers, without overflow."""
    most = len(anchor) * int(max(1, np.abs(anchor.astype(float)).max(initial=0))) * int(
        max(1, np.abs(values.astype(float)).max(initial=0)))
    if most < 2**62:
        return values @ anchor
    return values.astype(object) @ anchor.astype(object)


def best_rows(scores: np.ndarray, codes: Codes, at: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores, ties to the smaller id, and whose they are."""
    if len(at) > k and scores.dtype != object:           # most rows are too low to be sorted
        some = scores >= np.partition(scores, -k)[-k]
        scores, at = scores[some], at[some]
    top = np.lexsort((codes.rows[at], codes.ids[at], -scores))[:k]
    return scores[top], at[top]


def encoded_vectors(vectors: DataFrame) -> tuple[DataFrame, int]:
    """(row, id, label, values, code, norm, aligned) of each row of (id, label, values), written once; the width."""
    width = max(1, vectors.agg(F.max(F.size("values"))).first()[0] or 0)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = rotation(width)
        for batch in batches:
            values = np.zeros((batch.num_rows, width), np.int64)
            sizes = np.diff(batch.column(2).offsets.to_numpy())
            values[np.arange(width) < sizes[:, None]] = batch.column(2).flatten().to_numpy()
            bits, norms, aligned = encode(values.astype(float), turn)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([v.tobytes() for v in values], pa.binary()),
                 pa.array([b.tobytes() for b in bits], pa.binary()), pa.array(norms), pa.array(aligned)],
                ["id", "label", "values", "code", "norm", "aligned"])

    coded = vectors.select("id", "label", "values").mapInArrow(
        code, "id bigint, label bigint, values binary, code binary, norm double, aligned double")
    return saved(coded.select(F.monotonically_increasing_id().alias("row"), "*"), "vector-codes"), width


def _meet(anchors: DataFrame, vectors: DataFrame, width: int, search: Callable[[pa.Table, pa.Table], pa.Table],
          schema: str) -> DataFrame:
    """``search`` applied to each part of the anchors with each part of the vectors."""
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    part_rows = max(1, PART_VALUES // width)
    n = vectors.count()
    n_shards = max(1, -(-n // part_rows), min(3 * cores, n // LEAST_ROWS))
    n_blocks = max(1, -(-anchors.count() // part_rows))

    def dealt(table: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        return table.withColumn(own, F.pmod(F.xxhash64("row"), F.lit(n_own)).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(n_other - 1))))

    left = dealt(anchors, "block", n_blocks, "shard", n_shards)
    right = dealt(vectors, "shard", n_shards, "block", n_blocks)
    return left.groupBy("shard", "block").cogroup(right.groupBy("shard", "block")).applyInArrow(search, schema)


def mine_hard_negatives(vectors: DataFrame, is_anchor, positives: int = 5, negatives: int = 3,
                        low: int = 50, high: int = 95) -> DataFrame:
    """For each anchor and each of its best rows of the same label, the best rows of other labels within a range.

    ``vectors`` has (id, label, values): whole numbers and an array of whole
    numbers, whose missing components count as 0.  ``is_anchor`` is a
    condition on these columns.  Higher inner products come first, ties by
    smaller id.  A negative's score is from ``low`` to ``high`` percent of the
    positive's; where that is negative, there is none.

    Returns (anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score), ranks from 1; there are fewer rows where fewer exist.
    Every row counts on its own, also if others have the same id or values; no
    row is its own partner.  Scores beyond 64 bits count as the nearest number
    of 64 bits.
    """
    coded, width = encoded_vectors(vectors)
    anchors = coded.where(is_anchor).select("row", "id", "label", "values")
    by_score = [F.desc("score"), F.asc("other"), F.asc("other_row")]

    def anchor_values(table: pa.Table) -> np.ndarray:
        return np.frombuffer(b"".join(table["values"].to_pylist()), np.int64).reshape(table.num_rows, width)

    def result(columns: list[list[np.ndarray]], names: list[str], scored: int) -> pa.Table:
        merged = [np.concatenate(c) if c else np.zeros(0, np.int64) for c in zip(*columns)] or [np.zeros(0, np.int64)] * len(names)
        merged[scored] = np.array([min(max(int(s), LIMITS.min), LIMITS.max) for s in merged[scored]], np.int64)
        return pa.table({name: pa.array(c, pa.int64()) for name, c in zip(names, merged)})

    def same_label(left: pa.Table, right: pa.Table) -> pa.Table:
        every, turn, found = Codes.read(right, width), rotation(width), []
        rows, labels, anchors = left["row"].to_numpy(), left["label"].to_numpy(), anchor_values(left)
        for label in np.unique(labels):
            codes, own = every.some(np.flatnonzero(every.labels == label)), np.flatnonzero(labels == label)
            for row, anchor, (least, most) in zip(rows[own], anchors[own], all_bounds(anchors[own], codes, turn)):
                other = codes.rows != row
                if other.sum() > positives:
                    other &= most >= np.partition(least[other], -positives)[-positives]
                at = np.flatnonzero(other)
                scores, at = best_rows(exact_scores(anchor, codes.values[at]), codes, at, positives)
                found.append([np.full(len(at), row), codes.rows[at], codes.ids[at], scores])
        return result(found, ["row", "other_row", "other", "score"], 3)

    best = _meet(anchors, coded, width, same_label, "row bigint, other_row bigint, other bigint, score bigint")
    best = best.withColumn("place", F.row_number().over(Window.partitionBy("row").orderBy(*by_score)))
    best = best.where(F.col("place") <= positives).groupBy("row").agg(
        F.sort_array(F.collect_list(F.struct("place", "other", "score"))).alias("positives"))
    best = saved(anchors.join(best, "row"), "anchor-positives")

    def other_labels(left: pa.Table, right: pa.Table) -> pa.Table:
        codes, turn, found, anchors = Codes.read(right, width), rotation(width), [], anchor_values(left)
        for row, label, anchor, wanted, (least, most) in zip(left["row"].to_pylist(), left["label"].to_pylist(), anchors,
                                                             left["positives"].to_pylist(), all_bounds(anchors, codes, turn)):
            ranges = [(p["place"], -(-low * p["score"] // 100), high * p["score"] // 100) for p in wanted if p["score"] >= 0]
            other, reach = codes.labels != label, np.zeros(len(least), bool)
            for _, floor, top in ranges:
                # Where enough rows are surely inside the range, the best of it reach the least score of these.
                sure = least[other & (least >= floor) & (most <= top)]
                start = np.partition(sure, -negatives)[-negatives] if len(sure) >= negatives else floor
                reach |= (most >= start) & (least <= top)
            at = np.flatnonzero(other & reach)
            scores = exact_scores(anchor, codes.values[at])
            for place, floor, top in ranges:
                inside = (scores >= floor) & (scores <= top)
                near, rows = best_rows(scores[inside], codes, at[inside], negatives)
                found.append([np.full(len(rows), row), np.full(len(rows), place), codes.rows[rows], codes.ids[rows], near])
        return result(found, ["row", "place", "other_row", "other", "score"], 4)

    near = _meet(best, coded, width, other_labels, "row bigint, place bigint, other_row bigint, other bigint, score bigint")
    near = near.withColumn("rank", F.row_number().over(Window.partitionBy("row", "place").orderBy(*by_score))).where(
        F.col("rank") <= negatives)
    pairs = best.select("row", F.col("id").alias("anchor_id"), F.inline("positives").alias("place", "positive_id", "positive_score"))
    return near.join(pairs, ["row", "place"]).select(
        "anchor_id", "positive_id", "rank", F.col("other").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))


def labelled_vectors(embeddings: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                     label_col: str = "label", scale: int = 256) -> DataFrame:
    """(id, label, values): components times ``scale``, rounded down.

    Rows without an id or a label, or with a missing or non-finite component, are left out.
    """
    vector = F.col(vector_col).cast("array<double>")
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return embeddings.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & vector.isNotNull() & whole).select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
        F.transform(vector, lambda x: F.floor(x * scale)).alias("values"))
