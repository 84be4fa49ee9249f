"""Find benchmark items that leaked into documents.

Item-sized windows of a document are compared with the items by SimHash
fingerprints over their five-word shingles, counted as often as they occur.
Fingerprints are cut into blocks.  Two that differ in no more than ``RADIUS``
bits differ in at most ``BLOCK_ERRORS`` bits of some block, so looking up each
block with that many bits flipped finds them all.  The exact similarity of the
shingles then decides.

A window that reaches the wanted similarity holds at least that share of the
item's shingles, and may be moved to begin with one of them without losing
any.  So only windows at such places get a fingerprint.

All steps are DataFrame expressions.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dashprep.llm.text import read_columns, saved

SHINGLE = 5
BROADCAST_SHINGLES = 500_000
BROADCAST_KEYS = 2_000_000
BLOCKS = (11, 11, 11, 11, 10, 10)       # bits of a fingerprint's blocks
BLOCK_ERRORS = 2
RADIUS = len(BLOCKS) * (BLOCK_ERRORS + 1) - 1       # 17 bits


def _word_hashes(df: DataFrame, key: str, text_col: str) -> DataFrame:
    """(key, hashes): hashes of the words (letters and digits, lower case) of each text."""
    words = F.split(F.lower(F.coalesce(F.col(text_col).cast("string"), F.lit(""))), r"[^\p{L}\p{N}]+")
    return df.where(F.col(key).isNotNull()).select(
        key, F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w)).alias("hashes"))


def _shingles(hashes: str) -> Column:
    size = F.size(hashes)
    return F.when(size >= SHINGLE, F.transform(
        F.sequence(F.lit(1), F.greatest(F.lit(1), size - SHINGLE + 1)),
        lambda i: F.xxhash64(F.slice(hashes, i, F.lit(SHINGLE))))).otherwise(F.array().cast("array<bigint>"))


def _fingerprint(shingles: str) -> Column:
    """SimHash: bit i is set if more than half of the shingles have it.

    Each sum counts two bits at once, in its lower and its upper half.
    """
    bits = F.lit(0).cast("long")
    for low in range(32):
        both = F.aggregate(shingles, F.lit(0).cast("long"), lambda total, x: total + F.shiftrightunsigned(x, low).bitwiseAND(
            F.lit((1 << 32) + 1)))
        for bit, count in ((low, both.bitwiseAND(F.lit((1 << 32) - 1))), (low + 32, F.shiftrightunsigned(both, 32))):
            mask = (1 << bit) - (1 << 64 if bit == 63 else 0)
            bits = bits.bitwiseOR(F.when(2 * count > F.size(shingles), F.lit(mask).cast("long")).otherwise(F.lit(0).cast("long")))
    return bits


def _block_keys(fingerprint: str, errors: int) -> Column:
    """Array of (block, value) with up to ``errors`` bits of each block's value flipped."""
    keys, start = [], 0
    for block, width in enumerate(BLOCKS):
        value = F.shiftrightunsigned(fingerprint, start).bitwiseAND(F.lit((1 << width) - 1)).cast("int")
        flips = [sum(1 << bit for bit in some) for n in range(errors + 1) for some in combinations(range(width), n)]
        keys.append(F.transform(F.lit(flips), lambda flip: F.struct(
            F.lit(block).alias("block"), value.bitwiseXOR(flip).alias("value"))))
        start += width
    return F.concat(*keys)


def near_fingerprints(windows: DataFrame, items: DataFrame) -> DataFrame:
    """(_window, _row) of windows and items of equal length whose fingerprints differ in up to ``RADIUS`` bits."""
    wanted = items.select("_row", "length", F.col("print").alias("item_print"), F.inline(_block_keys("print", BLOCK_ERRORS)))
    if wanted.count() <= BROADCAST_KEYS:
        wanted = F.broadcast(wanted)
    met = windows.select("_window", "length", "print", F.inline(_block_keys("print", 0))).join(wanted, ["length", "block", "value"])
    return met.where(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS).select("_window", "_row").distinct()


def _numbered(shingles: str) -> Column:
    """Each shingle with the number of times it came before, so that sets of these compare as bags."""
    return F.transform(shingles, lambda x, i: F.struct(x.alias("shingle"), F.size(F.filter(
        F.slice(shingles, F.lit(1), i), lambda y: y == x)).alias("before")))


def leaked_items(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 item_id_col: str = "item_id", item_text_col: str = "text", similarity: float = 0.8) -> DataFrame:
    """Benchmark items with a similar passage in a document.

    Returns (id_col, item_id_col, word, similarity), one row per document and
    item: the first word, from 0, of the most similar window as long as the
    item, and its similarity, the sum of the smaller over the sum of the
    larger shingle counts.  Items under five words are too short to tell a
    leak from chance and match nothing, as do null and empty texts.  A window at
    the least similarity may have a fingerprint beyond ``RADIUS`` bits and be
    missed; more similar ones are not, but for rare exceptions.  Rows
    without an id are left out; rows that share an id count as one document,
    and repeated items are reported once.  Other columns are ignored.
    """
    items = _word_hashes(items.withColumnRenamed(item_id_col, "_item"), "_item", item_text_col).where(
        F.size("hashes") >= SHINGLE).distinct()
    items = saved(items.select(F.monotonically_increasing_id().alias("_row"), "_item", F.size("hashes").alias("length"),
                               _shingles("hashes").alias("shingles")).withColumn("print", _fingerprint("shingles")),
                  "benchmark-items")
    least = F.greatest(F.lit(1), F.ceil(F.size("shingles") * F.lit(similarity) - 1e-9)).cast("int")
    listed = items.select("_row", "length", least.alias("least"), F.explode(F.array_distinct("shingles")).alias("shingle"))
    if listed.count() <= BROADCAST_SHINGLES:
        listed = F.broadcast(listed)

    docs = docs.withColumnRenamed(id_col, "_doc")
    places = (_word_hashes(docs, "_doc", text_col).select("_doc", F.posexplode(_shingles("hashes")).alias("at", "shingle"))
              .join(listed, "shingle").groupBy("_doc", "_row", "length", "least")
              .agg(F.array_sort(F.collect_set("at")).alias("places")))
    # From a window's first place on, enough others must follow within its length.
    begins = F.filter("places", lambda at, i: F.get("places", i + F.col("least") - 1) <= at + F.col("length") - SHINGLE)
    shared = saved(places.select("_doc", "_row", "length", begins.alias("begins")).where(F.size("begins") > 0),
                   "window-begins")
    last = F.greatest(F.lit(0), F.size("hashes") - F.col("length"))
    begins = F.array_distinct(F.transform("begins", lambda at: F.least(at, last)))
    found = _word_hashes(docs.join(shared.select("_doc").distinct(), "_doc", "left_semi"), "_doc", text_col)
    windows = (found.join(shared, "_doc")
               .select("_doc", "length", "hashes", F.explode(begins).alias("word"))
               .select("_doc", "length", "word", F.slice("hashes", F.col("word") + 1, F.col("length")).alias("window")).distinct()
               .select(F.monotonically_increasing_id().alias("_window"), "_doc", "length", "word", _shingles("window").alias("found")))
    windows = saved(windows.withColumn("print", _fingerprint("found")), "item-sized-windows")
    near = (near_fingerprints(windows, items).join(windows.select("_window", "_doc", "word", "found"), "_window")
            .join(items.select("_row", "_item", "shingles"), "_row"))
    bags = near.select("_doc", "_item", "word", _numbered("found").alias("found"), _numbered("shingles").alias("shingles"))
    measured = bags.select("_doc", "_item", "word", (
        F.size(F.array_intersect("found", "shingles")) / F.size(F.array_union("found", "shingles"))).alias("similarity"))
    best = measured.where(F.col("similarity") >= similarity).groupBy("_doc", "_item").agg(
        F.max(F.struct("similarity", -F.col("word"))).alias("best"))
    return best.select(F.col("_doc").alias(id_col), F.col("_item").alias(item_id_col),
                       (-F.col("best")["col2"]).alias("word"), F.col("best")["similarity"].alias("similarity"))


def decontamination_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document that holds a passage of the benchmark, with the item."""
    return leaked_items(read_columns(spark, base_dir, "documents", "doc_id", "text"),
                        read_columns(spark, base_dir, "benchmark", "item_id", "text"))
