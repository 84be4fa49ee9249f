"""Score texts for toxicity with a linear classifier of character n-grams.

A text's features are the rates of its n-grams, hashed into a fixed number of
buckets.  Each is scaled by its naive Bayes log-count ratio: how much more
often toxic training texts hold it than others do, less what chance explains.
Logistic regression on the scaled features learns how much each one counts.

The ratios come from all labelled texts; the regression is fitted on a sample
of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dashprep.llm.text import _LOWER, _SPACE, blocks, mix, read_columns, text_bytes, text_or_empty

LENGTHS = (4, 6)            # characters of an n-gram
BUCKETS = 1 << 18
SAMPLE_ROWS = 4_000         # labelled texts that the regression is fitted on, on average
BROADCAST_LABELS = 5_000_000  # labels sent to every task; more are joined by a shuffle
PER_CHARACTERS, EXTRA_CHARACTERS = 600, 200
ERRORS = 2                  # standard errors by which a ratio is brought nearer to 0
EPOCHS, BATCH, RATE, DECAY = 10, 64, 0.01, 0.02
THRESHOLD = 0.3             # scores from here on count as toxic
_STEP = 0x9E3779B97F4A7C15


def characters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """One number for each character, and where each text begins (one more at the end).

    White space counts as a space, A-Z as a-z.  A space is put before each
    text and after the last.
    """
    data, offsets = text_bytes(texts)
    data = np.where(_SPACE[data], np.uint8(32), _LOWER[data])
    inner = (data & 0xC0) == 0x80                        # bytes that continue a character
    inner[offsets[:-1][offsets[:-1] < len(data)]] = False
    starts = np.flatnonzero(~inner)
    codes = data[starts].astype(np.uint64)
    follows = np.ones(len(starts), bool)
    for j in range(1, 4):
        at = np.minimum(starts + j, max(0, len(data) - 1))
        follows &= (starts + j < len(data)) & inner[at]
        codes |= np.where(follows, data[at], 0).astype(np.uint64) << np.uint64(8 * j)
    first = np.searchsorted(starts, offsets)
    return np.append(np.insert(codes, first[:-1], 32), np.uint64(32)), first + np.arange(len(first))


def ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number and bucket of every n-gram, and the number of characters of each text."""
    codes, first = characters(texts)
    row = np.repeat(np.arange(len(texts)), np.diff(first))
    last = first[1:][row]                                # the space after the text
    hashes, at, rows, buckets = np.zeros(len(row), np.uint64), np.arange(len(row)), [], []
    for n in range(1, max(LENGTHS) + 1):
        fits = at + n - 1 <= last
        row, last, at = row[fits], last[fits], at[fits]
        hashes = hashes[fits] + codes[at + n - 1] * np.uint64(pow(_STEP, n, 1 << 64))
        if n in LENGTHS:
            rows.append(row)
            buckets.append((mix(hashes + np.uint64(n)) % np.uint64(BUCKETS)).astype(np.int64))
    return np.concatenate(rows), np.concatenate(buckets), np.diff(first)


@dataclass
class ToxicityModel:
    weights: np.ndarray      # of each bucket, its ratio included
    intercept: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability that each text is toxic."""
        row, bucket, size = ngrams(texts)
        total = np.bincount(row, self.weights[bucket], len(texts))
        return _probability(self.intercept + total * PER_CHARACTERS / (size + EXTRA_CHARACTERS))


def _probability(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def log_count_ratios(labelled: DataFrame) -> np.ndarray:
    """Log of how much more often toxic texts hold each bucket, from rows of (toxic, text).

    Ratios that lie within ``ERRORS`` standard errors of 0 are 0.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((2, BUCKETS + 1), np.int64)      # texts with each bucket, and texts
        for batch in blocks(batches):
            toxic = batch.column(0).to_numpy(zero_copy_only=False)
            row, bucket, _ = ngrams(batch.column(1))
            row, bucket = np.divmod(np.unique(row * BUCKETS + bucket), BUCKETS)
            for label in (0, 1):
                held[label, :BUCKETS] += np.bincount(bucket[toxic[row] == label], minlength=BUCKETS)
                held[label, BUCKETS] += (toxic == label).sum()
        some = np.flatnonzero(held.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(some), *map(pa.array, held[:, some])], ["bucket", "clean", "toxic"])

    rows = labelled.mapInArrow(count, "bucket bigint, clean bigint, toxic bigint").groupBy("bucket").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).toArrow()
    held = np.zeros((2, BUCKETS + 1))
    for label, name in enumerate(("clean", "toxic")):
        held[label, rows["bucket"].to_numpy()] = rows[name].to_numpy()
    share = (held[:, BUCKETS:] + 1) / (held[:, BUCKETS] + 1).sum()
    held = held[:, :BUCKETS] + share / 2                 # a bucket that no text holds has ratio 0
    ratio = np.log(held[1] / held[0]) - np.log(share[1] / share[0])
    return np.sign(ratio) * np.maximum(0, np.abs(ratio) - ERRORS * np.sqrt((1 / held).sum(axis=0)))


def fit(first: np.ndarray, bucket: np.ndarray, value: np.ndarray, toxic: np.ndarray, ratios: np.ndarray) -> ToxicityModel:
    """Logistic regression on the values of the buckets that each text holds; ``first`` tells where each text begins."""
    rng = np.random.default_rng(0)
    share = (toxic.sum() + 1) / (len(toxic) + 2)
    start = 0.3                                          # close to plain naive Bayes
    weights = np.append(np.full(BUCKETS, start), np.log(share / (1 - share)))
    mean, square, step = np.zeros_like(weights), np.zeros_like(weights), 0
    for epoch in range(EPOCHS if len(toxic) else 0):
        order = rng.permutation(len(toxic))
        for rows in np.split(order, range(BATCH, len(order), BATCH)):
            step += 1
            sizes = first[rows + 1] - first[rows]
            owner = np.repeat(np.arange(len(rows)), sizes)
            at = np.arange(len(owner)) - (np.cumsum(sizes) - sizes)[owner] + first[rows][owner]
            held, scaled = bucket[at], value[at] * ratios[bucket[at]]
            score = np.bincount(owner, weights[held] * scaled, len(rows)) + weights[-1]
            error = (_probability(score) - toxic[rows]) / len(rows)
            gradient = np.append(np.bincount(held, error[owner] * scaled, BUCKETS)
                                 + DECAY / len(toxic) * (weights[:-1] - start), error.sum())
            mean = 0.9 * mean + 0.1 * gradient           # Adam
            square = 0.999 * square + 0.001 * gradient * gradient
            weights -= RATE * (1 - epoch / EPOCHS) * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return ToxicityModel(weights[:-1] * ratios, float(weights[-1]))


def train_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic", sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Learn from the documents that have a label of 0 or 1; other labels and null ids are ignored.

    A document with several labels counts once for each.  The regression sees
    about ``sample_rows`` of them, chosen by a hash of their ids.  Without any
    labelled document, every text scores one half.
    """
    marks = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic")).where(
        F.col("id").isNotNull() & F.col("toxic").isin(0, 1))
    n = marks.count()

    def labelled(keep) -> DataFrame:
        texts = docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text"))
        wanted = marks.where(keep)
        return texts.where(keep).join(F.broadcast(wanted) if n <= BROADCAST_LABELS else wanted, "id").select("toxic", "text")

    ratios = log_count_ratios(labelled(F.lit(True)))
    shared = docs.sparkSession.sparkContext.broadcast(ratios != 0)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            row, bucket, size = ngrams(batch.column(1))
            useful = shared.value[bucket]
            keys, times = np.unique(row[useful] * BUCKETS + bucket[useful], return_counts=True)
            row, bucket = np.divmod(keys, BUCKETS)
            cuts = pa.array(np.searchsorted(row, np.arange(batch.num_rows + 1)), pa.int32())
            values = times * PER_CHARACTERS / (size[row] + EXTRA_CHARACTERS)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(cuts, pa.array(bucket, pa.int32())),
                 pa.ListArray.from_arrays(cuts, pa.array(values, pa.float32()))], ["toxic", "buckets", "values"])

    sampled = F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(1_000_000 * min(1.0, sample_rows / max(1, n)))
    sample = labelled(sampled).mapInArrow(features, "toxic int, buckets array<int>, values array<float>").toArrow()
    buckets, values = (pa.concat_arrays(sample[name].chunks) if sample.num_rows else pa.array([], sample[name].type)
                       for name in ("buckets", "values"))
    return fit(buckets.offsets.to_numpy().astype(np.int64), buckets.values.to_numpy(), values.values.to_numpy(),
               sample["toxic"].to_numpy(), ratios)


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Returns (id_col, score), one row per document: the probability that its whole text is toxic.

    Null and empty texts are scored as texts without characters.  Repeated
    rows are scored each; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(shared.value.scores(batch.column(1)))],
                                             [id_col, "score"])

    source = docs.select(F.col(id_col), text_or_empty(text_col).alias("text"))
    return source.mapInArrow(score, f"`{id_col}` {source.schema[0].dataType.simpleString()}, score double")


def toxicity_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every document, learning from the labels of about three quarters of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = read_columns(spark, base_dir, "documents", "doc_id", "text")
    model = train_toxicity(docs.where(~held_out), read_columns(spark, base_dir, "labels", "doc_id", "toxic").where(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
