"""Score texts with a log-bilinear language model trained by noise-contrastive estimation.

The model predicts each word from the vectors of the two words before it, in
three factors: the word's class, the word within the class, and, for words
without a vector, their share of the class by counts over the whole corpus.
The most frequent words are a class each, further ones lie in equal clusters,
and all others share a class by their last letters.  Each factor is
normalised, so the probabilities of all words, one unseen word per class of
endings included, sum to 1.

The words that have a vector grow with the corpus, and every token is learned
from once.  Spark tasks learn from their own texts, and the changes that they
make to a vector are averaged, weighted by how often each task used it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dashprep.llm.text import (_LOWER, blocks, hash_spans, read_columns, saved, text_bytes, text_or_empty,
                               word_spans)

ENDINGS = 64                # classes of the words without a vector, by their last letters
COMMON_WORDS = 200_000      # words whose counts every task holds; the rest are joined
WIDTH = 24
ROUNDS = 3                  # times that the tasks' models are averaged; each text is learned from in one of them
BATCH, NOISE, WORD_NOISE = 2048, 32, 4
RATE = 0.1
SLICE = 8192                # tokens scored at once
ROWS = 512                  # vectors that are averaged together
END = -1                    # stands for the end of a text among word hashes, which are not negative


def words_with_vectors(tokens: int) -> int:
    """How many words get a vector of their own in a corpus of this many tokens."""
    return 2 + round(4 * tokens ** 0.4)


@dataclass
class Tokens:
    words: np.ndarray        # hash of each token; END after the words of each text
    endings: np.ndarray      # class of each token by its last two letters
    first: np.ndarray        # number of tokens before each text


def read_tokens(texts: pa.Array) -> Tokens:
    data, offsets = text_bytes(texts)
    starts, ends, first = word_spans(data, offsets)
    hashes = (hash_spans(data, starts, ends) >> np.uint64(1)).astype(np.int64)
    last = _LOWER[data[ends - 1]].astype(np.int64)
    before = np.where(ends - starts > 1, _LOWER[data[np.maximum(ends - 2, 0)]], 0).astype(np.int64)
    return Tokens(np.insert(hashes, first[1:], END), np.insert((last * 31 + before * 17) % ENDINGS, first[1:], 0),
                  first + np.arange(len(first)))


@dataclass
class WordCounts:
    """Counts over the training texts; ``table`` has (word, ending, n) for every word.

    Words with a vector are numbered: first those that are a class each, the
    end of a text leading, then the clusters.  The classes of endings follow.
    """

    table: DataFrame | None
    tokens: int
    distinct: int
    common: np.ndarray       # the most frequent words, sorted by hash
    common_n: np.ndarray
    own: np.ndarray          # words with a vector, sorted by hash, and their numbers
    own_number: np.ndarray
    own_n: np.ndarray        # their counts, by number
    single: int              # how many of them are a class each
    cluster: int             # words in each cluster; the last may have fewer
    rest: np.ndarray         # tokens and distinct words of each class of endings

    @property
    def clusters(self) -> int:
        return -(-(len(self.own) - self.single) // self.cluster)

    def numbers(self, tokens: Tokens) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.own, tokens.words), len(self.own) - 1)
        return np.where(self.own[at] == tokens.words, self.own_number[at], len(self.own) + tokens.endings)

    def classes(self, numbers: np.ndarray) -> np.ndarray:
        """The class of each numbered word: single words, then clusters, then endings."""
        clustered = self.single + (numbers - self.single) // self.cluster
        return np.where(numbers < self.single, numbers,
                        np.where(numbers < len(self.own), clustered, numbers - len(self.own) + self.single + self.clusters))


def count_words(texts: DataFrame) -> WordCounts:
    """Count every token of a one-column table of texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, 0):
            tokens = read_tokens(batch.column(0))
            words, at, n = np.unique(tokens.words, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(tokens.endings[at]), pa.array(n)],
                                             ["word", "ending", "n"])

    table = saved(texts.mapInArrow(count, "word bigint, ending bigint, n bigint")
                  .groupBy("word", "ending").agg(F.sum("n").alias("n")), "word-counts")
    # How many words are how frequent, in steps of about a twentieth: the words above a step are found without a sort.
    step = F.floor(F.log2("n") * 16).cast("int")
    sizes = table.groupBy("ending", step.alias("step")).agg(F.sum("n").alias("n"), F.count("*").alias("words")).toArrow()
    endings, steps, n, words = (sizes[c].to_numpy() for c in ("ending", "step", "n", "words"))
    rest = np.zeros((ENDINGS, 2))
    np.add.at(rest, endings, np.stack([n, words], axis=1))
    tokens, distinct = int(n.sum()), int(words.sum())
    wanted = words_with_vectors(tokens)
    at_least = np.bincount(steps, words, minlength=1)[::-1].cumsum()[::-1]
    lowest = int(np.argmax(np.append(at_least, 0) <= COMMON_WORDS + wanted))
    top = table.where((step >= lowest) | (F.col("word") == END)).toArrow()
    order = np.lexsort((top["word"].to_numpy(), -top["n"].to_numpy()))
    words, endings, n = (top[c].to_numpy()[order] for c in ("word", "ending", "n"))
    by_hash = np.argsort(words)

    own = np.flatnonzero(words != END)[:wanted - 1]
    np.subtract.at(rest, endings[own], np.stack([n[own], np.ones(len(own))], axis=1))
    ends = int(n[words == END].sum())
    rest[0] -= ends, ends > 0
    size = max(1, round(len(own) ** 0.5))
    clustered = own[size:]
    clustered = clustered[np.lexsort((words[clustered], endings[clustered]))]     # like endings lie together
    own = np.concatenate([own[:size], clustered])
    hashes, own_n = np.append(END, words[own]), np.append(ends, n[own])
    number = np.argsort(hashes)
    return WordCounts(table, tokens, distinct, words[by_hash], n[by_hash], hashes[number], number, own_n,
                      len(hashes) - len(clustered), size, rest)


class LogBilinear:
    """Vectors of the model, all in one array, and what is needed to train and to use them.

    Its rows are the vectors of the word before, those of the word before
    that, the classes, and the words in clusters.  The last column is the bias
    of a class or word, which the constant 1 of the word before multiplies.
    """

    def __init__(self, counts: WordCounts):
        self.counts = counts
        self.words = len(counts.own) + ENDINGS
        n = np.concatenate([counts.own_n, counts.rest[:, 0]]) + 0.1
        of = counts.classes(np.arange(self.words))
        of_class = np.bincount(of, n)
        self.class_share = of_class / of_class.sum()
        clustered = slice(counts.single, len(counts.own))
        self.share = (n / of_class[of])[clustered]                    # of each word in its cluster
        self.sums = np.append(0, np.cumsum(self.share))
        self.classes = slice(2 * self.words, 2 * self.words + len(of_class))
        self.members = self.classes.stop
        rows = self.members + len(self.share)
        self.vectors = np.random.default_rng(0).normal(0, 0.1, (rows, WIDTH + 1)).astype(np.float32)
        self.vectors[:self.words, WIDTH] = 1
        self.vectors[self.words:2 * self.words, WIDTH] = 0
        self.vectors[self.classes, WIDTH] = np.log(self.class_share)
        self.vectors[self.members:, WIDTH] = np.log(self.share)

    def contexts(self, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        return self.vectors[one] + self.vectors[self.words + two]

    def start_learning(self) -> None:
        self.square = np.full(self.vectors.shape, 1e-6, np.float32)
        self.used = np.zeros(len(self.vectors), np.float32)
        self.log_class_noise = np.log(NOISE * self.class_share).astype(np.float32)
        self.log_noise = np.log(WORD_NOISE * self.share).astype(np.float32)
        self.class_of = self.counts.classes(np.arange(self.words))

    def _change(self, rows: np.ndarray, gradient: np.ndarray, rate: float) -> None:
        """One step against the summed gradient of each row, by its own past gradients; equal rows are adjacent."""
        cuts = np.append(0, np.flatnonzero(rows[1:] != rows[:-1]) + 1)
        self.used[rows[cuts]] += np.diff(cuts, append=len(rows))
        total, rows = np.add.reduceat(gradient, cuts), rows[cuts]
        square = self.square.take(rows, axis=0) + total * total
        self.square[rows] = square
        self.vectors[rows] -= np.float32(rate) * total / np.sqrt(square)

    def learn(self, two: np.ndarray, one: np.ndarray, word: np.ndarray, rng: np.random.Generator, rate: float) -> None:
        """Tell the words that follow these contexts from draws by frequency, for classes and within clusters.

        All tokens meet the same drawn classes, and those of a cluster the same drawn words.
        """
        order = np.argsort(word, kind="stable")                       # so that classes and clusters lie together
        two, one, word = two[order], one[order], word[order]
        context, of = self.contexts(one, two), self.classes.start + self.class_of[word]
        times = rng.multinomial(NOISE, self.class_share)
        drawn = np.flatnonzero(times)
        noise, true = self.vectors[self.classes.start + drawn], self.vectors.take(of, axis=0)
        error = times[drawn].astype(np.float32) / (1 + np.exp(self.log_class_noise[drawn] - context @ noise.T))
        miss = _missing(context, true, self.log_class_noise[of - self.classes.start])
        back = error @ noise + miss * true
        changes = [(of, miss * context), (self.classes.start + drawn, error.T @ context)]

        inside = slice(*np.searchsorted(word, [self.counts.single, len(self.counts.own)]))
        if inside.start < inside.stop:
            target, context = word[inside] - self.counts.single, context[inside]
            cluster = target // self.counts.cluster
            cuts = np.flatnonzero(np.diff(cluster, prepend=-1))
            first = cluster[cuts] * self.counts.cluster
            low, high = self.sums[first, None], self.sums[np.minimum(first + self.counts.cluster, len(self.share)), None]
            draws = np.sort(low + rng.random((len(cuts), WORD_NOISE)) * (high - low))
            drawn = np.clip(np.searchsorted(self.sums, draws, "right") - 1, 0, len(self.share) - 1)
            at = np.repeat(np.arange(len(cuts)), np.diff(cuts, append=len(target)))
            noise, true = self.vectors[self.members + drawn].take(at, axis=0), self.vectors.take(self.members + target, axis=0)
            error = 1 / (1 + np.exp(self.log_noise[drawn][at] - np.einsum("tw,tmw->tm", context, noise)))
            miss = _missing(context, true, self.log_noise[target])
            back[inside] += np.einsum("tm,tmw->tw", error, noise) + miss * true
            apart = np.add.reduceat((error[:, :, None] * context[:, None, :]).reshape(len(target), -1), cuts)
            changes += [(self.members + target, miss * context), (self.members + drawn.ravel(), apart.reshape(-1, WIDTH + 1))]
        back[:, WIDTH] = 0                                            # the constant stays
        for before, start in ((one, 0), (two, self.words)):
            order = np.argsort(before, kind="stable")
            changes.append((start + before[order], back.take(order, axis=0)))
        for rows, gradient in changes:
            self._change(rows, gradient, rate)

    def log_probabilities(self, numbers: np.ndarray, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        """log10 probability of each numbered word, or of its class of endings, after the two before it."""
        out, of = np.empty(len(numbers)), self.counts.classes(numbers)
        classes = self.vectors[self.classes].T.copy()
        for start in range(0, len(numbers), SLICE):
            part = slice(start, start + SLICE)
            out[part] = _log_share(self.contexts(one[part], two[part]) @ classes, of[part])
        inside = np.flatnonzero((numbers >= self.counts.single) & (numbers < len(self.counts.own)))
        inside = inside[np.argsort(of[inside], kind="stable")]
        cuts = np.flatnonzero(np.diff(of[inside], prepend=-1))
        for start, end in zip(cuts, np.append(cuts[1:], len(inside))):
            first = (of[inside[start]] - self.counts.single) * self.counts.cluster
            members = self.vectors[self.members + first:self.members + min(first + self.counts.cluster, len(self.share))]
            for begin in range(start, end, SLICE):
                at = inside[begin:min(begin + SLICE, end)]
                out[at] += _log_share(self.contexts(one[at], two[at]) @ members.T, numbers[at] - self.counts.single - first)
        return out / np.log(10)


def _missing(context: np.ndarray, true: np.ndarray, log_noise: np.ndarray) -> np.ndarray:
    """By how much the probability that each true vector is no draw falls short of 1, as a negative column."""
    return (1 / (1 + np.exp(log_noise - np.einsum("tw,tw->t", context, true))) - 1)[:, None]


def _log_share(scores: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Natural logarithm of the chosen column's share of each row's exponentials."""
    scores -= scores.max(axis=1, keepdims=True)
    picked = scores[np.arange(len(scores)), chosen]
    return picked - np.log(np.exp(scores, out=scores).sum(axis=1))


def words_before(numbers: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The word before each token and the one before that; texts start after two ends."""
    one, two = np.roll(numbers, 1), np.roll(numbers, 2)
    starts = first[:-1]
    one[starts] = two[starts] = 0
    two[starts[np.diff(first) > 1] + 1] = 0
    return one, two


def train_log_bilinear(texts: DataFrame, counts: WordCounts) -> LogBilinear:
    """Train on a one-column table of texts, in parallel on its partitions.

    Each text belongs to one round, by its hash, in which its task learns from
    all of its tokens.  The tasks of a round start from the same model.
    """
    model = LogBilinear(replace(counts, table=None))
    for number in range(ROUNDS if counts.tokens else 0):
        own = texts.where(F.pmod(F.xxhash64(texts.columns[0]), F.lit(ROUNDS)) == number)
        model.vectors += _averaged_changes(own, model, number)
    return model


def _averaged_changes(texts: DataFrame, model: LogBilinear, number: int) -> np.ndarray:
    shared = texts.sparkSession.sparkContext.broadcast(model)
    rate = RATE * (1 - number / ROUNDS)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        rng, start = np.random.default_rng([number, task]), shared.value
        own = LogBilinear.__new__(LogBilinear)
        vars(own).update(vars(start), vectors=start.vectors.copy())
        own.start_learning()
        for batch in blocks(batches, 0):
            tokens = read_tokens(batch.column(0))
            words = own.counts.numbers(tokens)
            one, two = words_before(words, tokens.first)
            for at in np.split(rng.permutation(len(words)), range(BATCH, len(words), BATCH)):
                own.learn(two[at], one[at], words[at], rng, rate)
        change = np.column_stack([(own.vectors - start.vectors) * own.used[:, None], own.used])
        for first in range(0, len(change), ROWS):
            rows = change[first:first + ROWS]
            if rows[:, -1].any():
                yield pa.RecordBatch.from_arrays([pa.array([first]), pa.array([task]), pa.array([rows.tobytes()])],
                                                 ["first", "task", "rows"])

    def add(parts: pa.Table) -> pa.Table:
        parts = parts.sort_by("task")                                 # the same sum on every run
        total = sum(np.frombuffer(rows.as_buffer(), np.float32).astype(np.float64) for rows in parts["rows"])
        return pa.table({"first": parts["first"][:1], "task": parts["task"][:1],
                         "rows": pa.array([total.astype(np.float32).tobytes()], pa.binary())})

    schema = "first bigint, task bigint, rows binary"
    changes = texts.mapInArrow(learn, schema)
    # In two steps, so that no task adds up the vectors of all others.
    changes = changes.groupBy("first", F.floor(F.col("task") / 64)).applyInArrow(lambda key, parts: add(parts), schema)
    total = np.zeros((len(model.vectors), WIDTH + 2), np.float32)
    for row in changes.groupBy("first").applyInArrow(lambda key, parts: add(parts), schema).collect():
        total[row.first:row.first + ROWS] = np.frombuffer(row.rows, np.float32).reshape(-1, WIDTH + 2)
    return total[:, :-1] / np.maximum(total[:, -1:], 1)


def score_texts(docs: DataFrame, training: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """log10 probability of each text under models learned from ``training``.

    Returns (id_col, n_tokens, n_known, train_tokens, base_score, score): the
    words and the end of each text are its tokens, ``n_known`` of which occur
    in training; ``base_score`` is the add-one unigram model and ``score`` the
    log-bilinear one.  Null and empty texts have one token, their end.
    Repeated rows are scored each; other columns are ignored.  With no
    training rows, every word is unknown.
    """
    training = training.select(text_or_empty(text_col).alias("text"))
    counts = count_words(training)
    shared = docs.sparkSession.sparkContext.broadcast(train_log_bilinear(training, counts))

    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        counts = model.counts
        log_rest = np.log10(counts.rest.sum(axis=1) + 1)              # words of each class of endings and one unseen
        for batch in blocks(batches):
            tokens = read_tokens(batch.column(1))
            numbers, first = counts.numbers(tokens), tokens.first
            at = np.minimum(np.searchsorted(counts.common, tokens.words), max(0, len(counts.common) - 1))
            common = counts.common[at] == tokens.words if len(counts.common) else np.zeros(len(at), bool)
            log_n = np.where(common, np.log10(counts.common_n[at] + 1.0) if len(counts.common) else 0.0, 0.0)
            score = model.log_probabilities(numbers, *words_before(numbers, first))
            score += np.where(numbers >= len(counts.own), log_n - log_rest[tokens.endings], 0.0)
            rest = np.flatnonzero(~common)
            cuts = np.searchsorted(rest, first).astype(np.int32)
            total = [np.add.reduceat(v, first[:-1]) for v in (log_n, score, common.astype(np.int64))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.diff(first)), *map(pa.array, total),
                 pa.ListArray.from_arrays(pa.array(cuts), pa.array(tokens.words[rest]))],
                [id_col, "n_tokens", "log_n", "class_score", "common", "rest"])

    source = docs.select(F.col(id_col), text_or_empty(text_col).alias("text"))
    id_type = source.schema[0].dataType.simpleString()
    scored = saved(source.mapInArrow(local, f"`{id_col}` {id_type}, n_tokens bigint, log_n double, class_score double, "
                                            "common bigint, rest array<bigint>")
                   .withColumn("_row", F.monotonically_increasing_id()), "scored-texts")
    # Rare words: their counts are too many for a task and are joined.
    rare = (scored.select("_row", F.explode("rest").alias("word")).groupBy("_row", "word").agg(F.count("*").alias("times"))
            .join(counts.table.select("word", "n"), "word")
            .groupBy("_row").agg(F.sum("times").alias("rare"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("rare_log")))
    rare_log = F.coalesce("rare_log", F.lit(0.0))
    return scored.drop("rest").join(rare, "_row", "left").select(
        id_col, "n_tokens", (F.col("common") + F.coalesce("rare", F.lit(0))).alias("n_known"),
        F.lit(counts.tokens).cast("long").alias("train_tokens"),
        (F.col("log_n") + rare_log - F.col("n_tokens") * float(np.log10(counts.tokens + counts.distinct + 1))).alias("base_score"),
        (F.col("class_score") + rare_log).alias("score"))


def language_model_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every document, learning from about six sevenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    docs = read_columns(spark, base_dir, "documents", "doc_id", "text")
    return score_texts(docs, docs.where(~held_out)).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
