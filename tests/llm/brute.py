"""Plain re-statements of what the operators compute, for small inputs."""

import hashlib
import re
from itertools import combinations


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def shingles(text, n=5):
    w = words(text)
    return {tuple(w[i:i + n]) for i in range(max(1, len(w) - n + 1))} if w else set()


def components(ids, linked):
    label = {i: i for i in ids}
    for a, b in combinations(sorted(ids), 2):
        if linked(a, b):
            x, y = sorted((label[a], label[b]))
            label = {i: x if c == y else c for i, c in label.items()}
    return label


def kept_lines(rows, min_length=10):
    """{doc_id: (lines, dropped, digest)} after dropping lines an earlier document has."""
    def key(line):
        return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(" \t\n\v\f\r"))

    owner = {}
    for doc, text in rows:
        for line in (text or "").split("\n"):
            if len(key(line)) >= min_length:
                owner[key(line)] = min(doc, owner.get(key(line), doc))
    out = {}
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if owner.get(key(x), doc) == doc]
        out[doc] = (len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest())
    return out
