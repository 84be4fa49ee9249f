"""Find credentials in documents with a trigram index.

Every rule's regular expression is turned into a Boolean query over
three-byte sequences that any match must contain.  Documents are indexed in
blocks: the postings of the queried trigrams are intersected, and only the
candidates are searched with the regular expression itself.  A rule whose
matches need no fixed trigram, such as a run of hexadecimal digits, searches
every document.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import product
from re import _constants as rc
from re import _parser as regex_parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dashprep.llm.text import _LOWER, blocks, read_columns, text_bytes, text_or_empty

MAX_CHOICES = 128           # alternatives of a pattern spelled out before it counts as a gap


@dataclass(frozen=True)
class Rule:
    """A kind of secret; ``group`` of a match must have ``min_length`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @cached_property
    def regex(self) -> re.Pattern:
        return re.compile(self.pattern)

    @cached_property
    def query(self) -> list[frozenset[bytes]]:
        return trigram_query(self.pattern)


# Assignments, access keys and hexadecimal keys, then token formats with a fixed prefix.
BASE_RULES = (
    Rule("assign", r"(?ai)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]+", 0, 24),
)
RULES = BASE_RULES + (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("repository_token", r"gh[opsu]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("cloud_key", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("web_token", r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)


def _texts(nodes) -> list[tuple[str | None, ...]]:
    """What a parsed pattern can match, as alternatives of literal characters and gaps (None)."""
    out: list[tuple[str | None, ...]] = [()]
    for op, value in nodes:
        if op is rc.LITERAL:
            choices = [(chr(value),)]
        elif op is rc.IN and all(kind is rc.LITERAL for kind, _ in value):
            choices = [(chr(code),) for _, code in value]
        elif op is rc.BRANCH:
            choices = [text for branch in value[1] for text in _texts(branch)]
        elif op is rc.SUBPATTERN:
            choices = _texts(value[3])
        elif op in (rc.MAX_REPEAT, rc.MIN_REPEAT) and value[1] == 1:
            choices = [(), *_texts(value[2])] if value[0] == 0 else _texts(value[2])
        elif op in (rc.AT, rc.ASSERT, rc.ASSERT_NOT):
            choices = [()]
        else:
            choices = [(None,)]
        if len(out) * len(choices) > MAX_CHOICES:
            choices = [(None,)]
        out = [a + b for a, b in product(out, choices)]
    return out


def trigram_query(pattern: str) -> list[frozenset[bytes]]:
    """Alternatives, one of which must have all its trigrams in any text that matches.

    Trigrams are of lower-cased text.  The empty list means that nothing is
    mandatory and every text has to be searched.
    """
    found = set()
    for text in _texts(regex_parser.parse(pattern)):
        runs = "".join("\0" if c is None else c for c in text).encode().lower().split(b"\0")
        found.add(frozenset(run[i:i + 3] for run in runs for i in range(len(run) - 2)))
    if frozenset() in found:
        return []
    return sorted((q for q in found if not any(other < q for other in found)), key=sorted)


class TrigramIndex:
    """Postings of the given trigrams over one block of texts."""

    def __init__(self, trigrams: list[bytes]):
        self.number = {t: i + 1 for i, t in enumerate(trigrams)}
        self.table = np.zeros(1 << 24, np.uint16)
        for trigram, i in self.number.items():
            self.table[int.from_bytes(trigram)] = i

    def add(self, texts: pa.Array) -> None:
        data, offsets = text_bytes(texts)
        low = _LOWER[data].astype(np.uint32)
        found = self.table[(low[:-2] << 16) | (low[1:-1] << 8) | low[2:]]
        at = np.flatnonzero(found)
        row = np.searchsorted(offsets, at, "right") - 1
        pairs = np.unique(found[at].astype(np.int64) * len(texts) + row)
        cuts = np.searchsorted(pairs, np.arange(1, len(self.number) + 2) * len(texts))
        self.postings = {t: pairs[cuts[i - 1]:cuts[i]] % len(texts) for t, i in self.number.items()}
        self.size = len(texts)

    def candidates(self, query: list[frozenset[bytes]]) -> np.ndarray:
        """Rows that have all trigrams of one alternative; all rows if the query is empty."""
        if not query:
            return np.arange(self.size)
        found = np.zeros(self.size, bool)
        for trigrams in query:
            lists = sorted((self.postings[t] for t in trigrams), key=len)
            rows = lists[0]
            for other in lists[1:]:
                rows = np.intersect1d(rows, other, assume_unique=True)
            found[rows] = True
        return np.flatnonzero(found)


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per document with its secrets in order.

    Returns ``id_col`` and ``secrets``, an array of (kind, start, end) by
    start and then by order of ``rules``; positions count code points and the
    end is exclusive.  Matches of one rule do not overlap.  Null and empty
    texts have an empty array; repeated rows are reported as often as they
    occur; other columns are ignored.
    """
    source = docs.select(F.col(id_col), text_or_empty(text_col).alias("text"))
    item = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = TrigramIndex(sorted({t for rule in rules for q in rule.query for t in q}))
        for batch in blocks(batches):
            index.add(batch.column(1))
            texts = batch.column(1).to_pylist()
            spans: list[list[tuple]] = [[] for _ in texts]
            for order, rule in enumerate(rules):
                for row in index.candidates(rule.query).tolist():
                    for m in rule.regex.finditer(texts[row]):
                        if m.end(rule.group) - m.start(rule.group) >= rule.min_length:
                            spans[row].append((m.start(), order, m.end()))
            found = [[{"kind": rules[k].kind, "start": a, "end": b} for a, k, b in sorted(s)] for s in spans]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(item))],
                                             [id_col, "secrets"])

    id_type = source.schema[0].dataType.simpleString()
    return source.mapInArrow(
        search, f"`{id_col}` {id_type}, secrets array<struct<kind:string,start:bigint,end:bigint>>")


def secret_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets of every document: counts of the base kinds, a digest of their spans, and all spans as text."""
    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of_kinds(*kinds):
        return F.filter("secrets", lambda s: s["kind"].isin(*kinds))

    found = find_secrets(read_columns(spark, base_dir, "documents", "doc_id", "text"))
    kinds = [rule.kind for rule in BASE_RULES]
    return found.select(
        "doc_id",
        *(F.size(of_kinds(k)).cast("long").alias(f"n_{k}") for k in kinds),
        F.sha2(joined(of_kinds(*kinds)), 256).alias("base_sha256"),
        joined(F.col("secrets")).alias("spans"))
