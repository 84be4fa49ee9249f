"""Exact top-k inner-product search with MaxScore.

Vectors are dealt into shards, queries into blocks, and every block meets
every shard.  A vector's components are its terms.  Per query, terms are
ordered by the most they can add to a score.  Those that cannot lift a vector
to the current k-th best score on their own are non-essential: only vectors
with essential terms are scored, and the others' terms are probed only while
a vector can still compete.  The best of all shards are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from dashprep.llm.text import read_columns, saved

SHARD = 16_384              # vectors of a shard
QUERIES = 1_024             # queries of a block
STEP = 2_048                # vectors scored before the k-th best score is raised


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    rows = [np.asarray(v.values) for v in column]
    out = np.zeros((len(rows), width), np.int64)
    for i, row in enumerate(rows):
        out[i, :len(row)] = row
    return out


def best_scores(query: np.ndarray, vectors: np.ndarray, lows: np.ndarray, highs: np.ndarray,
                floor: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``vectors`` whose score may reach ``floor``, with their exact scores.

    ``lows`` and ``highs`` bound each component over the rows, zero included.
    """
    bound = np.maximum(query * lows, query * highs)
    order = np.argsort(bound, kind="stable")
    reach = np.cumsum(bound[order])
    essential = order[reach >= floor]                    # the others cannot reach the floor together
    rows = np.flatnonzero(vectors[:, essential].any(axis=1)) if len(essential) < len(order) else np.arange(len(vectors))
    score = vectors[:, essential] @ query[essential]
    score = score[rows]
    for i in range(len(order) - len(essential) - 1, -1, -1):
        compete = score + reach[i] >= floor
        rows, score = rows[compete], score[compete]
        score = score + vectors[rows, order[i]] * query[order[i]]
    return rows, score


def _search(queries: pa.Table, vectors: pa.Table, k: int) -> pa.Table:
    found: list[tuple[np.ndarray, ...]] = []
    if queries.num_rows and vectors.num_rows:
        width = max(len(v) for t in (queries, vectors) for v in t["values"])
        left, right = _matrix(queries["values"], width), _matrix(vectors["values"], width)
        most = width * int(max(1, np.abs(left).max(initial=0))) * int(max(1, np.abs(right).max(initial=0)))
        kind = np.float64 if most < 2**53 else object    # exact either way
        left, right = left.astype(kind), right.astype(kind)
        ids, own = vectors["id"].to_numpy(), queries["id"].to_numpy()
        parts = [slice(i, i + STEP) for i in range(0, len(right), STEP)]
        bounds = [(np.minimum(right[p].min(axis=0), 0), np.maximum(right[p].max(axis=0), 0)) for p in parts]
        for query, own_id in zip(left, own):
            best, best_ids, floor = np.zeros(0, kind), np.zeros(0, np.int64), -np.inf
            for part, (low, high) in zip(parts, bounds):
                rows, score = best_scores(query, right[part], low, high, floor)
                other = ids[part][rows] != own_id
                best = np.concatenate([best, score[other]])
                best_ids = np.concatenate([best_ids, ids[part][rows][other]])
                top = np.lexsort((best_ids, -best))[:k]
                best, best_ids = best[top], best_ids[top]
                floor = best[-1] if len(best) == k else -np.inf
            found.append((np.full(len(best), own_id), best_ids, best))
    query_ids, vec_ids, scores = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, int),) * 3
    limits = np.iinfo(np.int64)
    return pa.table({"query_id": pa.array(query_ids, pa.int64()), "vec_id": pa.array(vec_ids, pa.int64()),
                     "score": pa.array([min(max(int(s), limits.min), limits.max) for s in scores], pa.int64())})


def top_inner_products(queries: DataFrame, vectors: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query, ties to the smaller id.

    Both tables have (id, values): whole-number ids and arrays of whole
    numbers, where missing components count as 0.  A query does not find
    vectors with its own id.  Returns (query_id, rank, vec_id, score), with
    ranks from 1; there are fewer than ``k`` rows if there are fewer vectors.
    """
    n_shards = -(-vectors.count() // SHARD) or 1
    n_blocks = -(-queries.count() // QUERIES) or 1
    shard, block = (F.pmod(F.xxhash64("id"), F.lit(n)) for n in (n_shards, n_blocks))
    left = queries.select("id", "values", block.alias("block"), F.explode(F.sequence(F.lit(0), F.lit(n_shards - 1))).alias("shard"))
    right = vectors.select("id", "values", shard.alias("shard"), F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("block"))
    left, right = (t.select("id", "values", F.col("shard").cast("long"), F.col("block").cast("long")) for t in (left, right))

    found = left.groupBy("shard", "block").cogroup(right.groupBy("shard", "block")).applyInArrow(
        lambda a, b: _search(a, b, k), "query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def scaled_vectors(embeddings: DataFrame, id_col: str, vector_col: str, scale: int = 64) -> DataFrame:
    """(id, values): components times ``scale``, rounded down; rows with a missing or non-finite component are left out."""
    def finite(x):
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))

    vector = F.col(vector_col).cast("array<double>")
    return embeddings.where(F.col(id_col).isNotNull() & vector.isNotNull() & F.forall(vector, finite)).select(
        F.col(id_col).cast("long").alias("id"), F.transform(vector, lambda x: F.floor(x * scale)).alias("values"))


def vector_search_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = saved(scaled_vectors(read_columns(spark, base_dir, "embeddings", "vec_id", "embedding"),
                                   "vec_id", "embedding"), "vectors")
    return top_inner_products(vectors.where("id % 20 = 0"), vectors)
