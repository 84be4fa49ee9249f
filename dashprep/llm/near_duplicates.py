"""Find groups of near-duplicate documents with bottom-k sketches.

A document is its set of five-word shingles, hashed once; its sketch is the
``SKETCH`` smallest hashes.  Equal sets form one class at the start, and only
class representatives are compared.

1. Inverted lists of retained hashes generate overlaps.  Similar sets share
   most of their sketch, so each sketch lists only its rarest hashes, as many
   as needed to meet every similar one in at least one list.  Passages that
   many documents share are frequent and seldom listed.
2. Each list names a hub, the member whose hashes are shared most.  Members
   are first compared with their hub: the union of both sketches estimates
   the similarity, and full sets decide.
3. Members that their hub does not link are compared with the others of the
   hub's group, block against block.  Members linked to the hub need no
   comparison with each other.  A block returns links that connect its
   members, not all pairs.

The links then yield connected components.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dashprep.llm.components import connected_components
from dashprep.llm.text import SMALL_BLOCK_BYTES, blocks, read_columns, saved, shingle_sets, text_or_empty

SKETCH = 64
BLOCK = 400                 # members of a hub's group compared in one task, twice
BROADCAST_IDS = 4_000_000   # ids of compared documents sent to every task, 32 MB at most
# Deviations that an estimate or an overlap may fall short of its expected value before a pair is
# given up: a chance under one in a million for a pair at the threshold.
DEVIATIONS = 5.2


def _least_overlap(size: int, percent: int, k: int) -> int:
    """Retained hashes that a set of ``size`` shares at least with the sketch of any similar set."""
    share = percent / 100
    if size <= share * k:                                # both sketches hold whole sets
        return math.ceil(share * size - 1e-9)
    kept = min(size, k)
    return max(1, math.floor(share * kept - DEVIATIONS * math.sqrt(kept * share * (1 - share))))


def _sketches(docs: DataFrame, percent: int, k: int) -> DataFrame:
    """(id, n_shingles, digest of the whole set, sketch, listed): one row per document."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, block_bytes=SMALL_BLOCK_BYTES):
            sets = shingle_sets(batch.column(1))
            sizes = [len(s) for s in sets]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(sizes, pa.int64()),
                pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                pa.array([s[:k] for s in sets], pa.list_(pa.int64())),
                pa.array([min(n, k) - _least_overlap(n, percent, k) + 1 for n in sizes], pa.int64()),
            ], ["id", "n_shingles", "digest", "sketch", "listed"])

    return docs.mapInArrow(
        sketch, "id bigint, n_shingles bigint, digest binary, sketch array<bigint>, listed bigint")


def _hub_members(sketches: DataFrame) -> DataFrame:
    """(hub, id): similar documents are in the group of at least one common hub."""
    values = sketches.select("id", "listed", F.size("sketch").alias("kept"), F.explode("sketch").alias("value"))
    shared = values.groupBy("value").count().where("count > 1")
    rare_first = (values.join(shared, "value").groupBy("id", "listed", "kept")
                  .agg(F.sort_array(F.collect_list(F.struct("count", "value"))).alias("values"),
                       F.sum("count").alias("weight")))
    listed = F.greatest(F.lit(0), F.col("listed") - F.col("kept") + F.size("values")).cast("int")
    lists = rare_first.select("id", "weight", F.explode(F.slice("values", F.lit(1), listed)["value"]).alias("value"))
    hubs = (lists.groupBy("value").agg(F.max(F.struct("weight", -F.col("id"))).alias("top"), F.count("*").alias("n"))
            .where("n > 1").select("value", (-F.col("top")["col2"]).alias("hub")))
    return lists.join(hubs, "value").where("id <> hub").select("hub", "id").distinct()


def _gram(sets: list[np.ndarray], width: int = 8192) -> np.ndarray:
    """Sizes of all pairwise intersections."""
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, col, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = count[col] > 1
    row, col = row[common], (np.cumsum(count > 1) - 1)[col[common]]
    order = np.argsort(col, kind="stable")
    row, col = row[order], col[order]
    total = np.diag([float(len(s)) for s in sets]).astype(np.float32)
    same = np.zeros_like(total)
    for start in range(0, int(col[-1]) + 1 if len(col) else 0, width):
        a, b = np.searchsorted(col, [start, start + width])
        part = np.zeros((len(sets), width), np.float32)
        part[row[a:b], col[a:b] - start] = 1
        same += part @ part.T
    np.fill_diagonal(same, np.diag(total))
    return same


def _estimates(sketches: list[np.ndarray], k: int) -> np.ndarray:
    """Similarity of all pairs, estimated on the part of the union that both sketches cover."""
    last = np.array([s[-1] if len(s) == k else np.iinfo(np.int64).max for s in sketches])
    covered = np.stack([np.searchsorted(s, last, "right") for s in sketches]).astype(np.float32)
    common = _gram(sketches)
    return common / (covered + covered.T - common)


def similar_links(sets: list[np.ndarray], percent: int, k: int = SKETCH) -> list[tuple[int, int]]:
    """Links between rows of ``sets`` that connect all those connected by similar pairs."""
    share = percent / 100
    likely = _estimates([s[:k] for s in sets], k) >= share - DEVIATIONS * math.sqrt(share * (1 - share) / k)
    np.fill_diagonal(likely, False)
    rows = np.flatnonzero(likely.any(axis=1))
    if not len(rows):
        return []
    same = _gram([sets[r] for r in rows])
    size = np.diag(same)
    linked = likely[np.ix_(rows, rows)] & (100 * same >= percent * (size[:, None] + size[None, :] - same))
    np.fill_diagonal(linked, True)
    label, before = np.arange(len(rows)), None
    while before is None or (label != before).any():
        before, label = label, np.where(linked, label[None, :], len(rows)).min(axis=1)
    return [(int(rows[i]), int(rows[j])) for i, j in enumerate(label) if i != j]


def _group_links(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links within hubs' groups, but for those between two members that are ``near`` their hub."""
    sizes = members.groupBy("hub", "near").count().select(
        "hub", "near", F.ceil(F.col("count") / BLOCK).cast("int").alias("n_blocks"), "count")
    open_hubs = (sizes.groupBy("hub").agg(F.sum("count").alias("n"), F.max(~F.col("near")).alias("open"))
                 .where("open and n > 1").select("hub"))
    parts = sizes.join(open_hubs, "hub").select("hub", "near", "n_blocks", F.explode(F.sequence(
        F.lit(0), F.col("n_blocks") - 1)).alias("part"))
    left, right = parts.alias("l"), parts.alias("r")
    cells = left.join(right, "hub").where(
        "not (l.near and r.near) and (l.near, l.part) <= (r.near, r.part)").select(
        "hub", F.struct("l.near", "l.part").alias("a"), F.struct("r.near", "r.part").alias("b"))
    cells = cells.select("hub", "a", "b", F.explode(F.array_distinct(F.array("a", "b"))).alias("own"))
    placed = members.join(sizes.select("hub", "near", "n_blocks"), ["hub", "near"]).select(
        "hub", "id", F.struct("near", F.pmod(F.hash("id"), "n_blocks").alias("part")).alias("own"))
    rows = placed.join(cells, ["hub", "own"]).select("id", F.xxhash64("hub", "a", "b").alias("cell")).join(sets, "id")

    def compare(table: pa.Table) -> pa.Table:
        ids = table["id"].to_numpy()
        found = similar_links([s.values.to_numpy() for s in table["shingles"]], percent)
        return pa.table({"a": pa.array([ids[i] for i, _ in found], pa.int64()),
                         "b": pa.array([ids[j] for _, j in found], pa.int64())})

    return rows.select("cell", "id", "shingles").groupBy("cell").applyInArrow(compare, "a bigint, b bigint")


def _whole_sets(docs: DataFrame, ids: DataFrame) -> DataFrame:
    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, block_bytes=SMALL_BLOCK_BYTES):
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(shingle_sets(batch.column(1)), pa.list_(pa.int64()))], ["id", "shingles"])

    if ids.count() <= BROADCAST_IDS:                     # else the texts move to their ids
        ids = F.broadcast(ids)
    return docs.join(ids, "id", "left_semi").mapInArrow(shingles, "id bigint, shingles array<bigint>")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` / 100 or more.

    Returns (id_col, n_shingles, component_id, kept): ``component_id`` is the
    smallest id reachable over links, and the document with that id is kept.
    Texts with fewer than five words count as one shingle; null texts and
    texts without words have none and stay alone.  Ids are whole numbers and
    should be unique: rows that share an id are one node.  Rows without an id
    are left out; other columns are ignored.
    """
    k, share = SKETCH, percent / 100
    docs = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), text_or_empty(text_col).alias("text"))
    sketches = saved(_sketches(docs, percent, k), "sketches")
    classes = sketches.where("n_shingles > 0").groupBy("digest").agg(F.min("id").alias("first_id"))
    firsts = sketches.where("n_shingles > 0").join(classes.select(F.col("first_id").alias("id")), "id", "left_semi")
    pairs = saved(_hub_members(firsts), "hub-members")

    ids = saved(pairs.select("id").union(pairs.select("hub")).distinct(), "compared-ids")
    sets = saved(_whole_sets(docs, ids), "shingle-sets")
    hub_sets = sets.toDF("hub", "hub_shingles")
    sketch, hub_sketch = F.slice("shingles", 1, k), F.slice("hub_shingles", 1, k)
    union = F.slice(F.array_sort(F.array_union(sketch, hub_sketch)), 1, k)
    estimate = F.size(F.array_intersect(F.array_intersect(sketch, hub_sketch), union)) / F.size(union)
    same = F.size(F.array_intersect("shingles", "hub_shingles"))
    linked = 100 * same >= percent * (F.size("shingles") + F.size("hub_shingles") - same)
    likely = estimate >= share - DEVIATIONS * math.sqrt(share * (1 - share) / k)
    members = saved(pairs.join(sets, "id").join(hub_sets, "hub")
                    .select("hub", "id", F.when(likely, linked).otherwise(False).alias("near")), "members")

    links = members.where("near").select("id", "hub").union(_group_links(members, sets, percent))
    found = connected_components(links)
    labelled = classes.join(found, F.col("first_id") == F.col("node"), "left").select(
        "digest", F.coalesce("component", "first_id").alias("component_id"))
    result = sketches.select("id", "n_shingles", "digest").join(labelled, "digest", "left")
    component = F.coalesce("component_id", "id")
    return result.select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
                         (F.col("id") == component).alias("kept"))


def near_duplicate_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate group of every document, at a similarity of 0.85."""
    return near_duplicate_groups(read_columns(spark, base_dir, "documents", "doc_id", "text"), percent=85)
