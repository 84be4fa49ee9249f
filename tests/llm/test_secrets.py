"""Secret scanning against a plain search of every text.  All credentials here are made up for the tests."""

import re

from dashprep.llm import secrets

TEXTS = [
    None, "", "no secrets", "password = hunter22", "PassWord:'abc12'", "token: token: abcdefgh",
    "secret=secret=abcdef api_key=\"A1b2C3d4\" APIKEY : zzzzzzzz", "AKIA" + "A1" * 8 + " AKIASHORT",
    "éü deadbeefdeadbeefdeadbeef", "Key toKen=abcdefgh", "passwdpasswd=" + "x" * 50_000,
    "ghp_" + "a1B2" * 9 + "\n-----BEGIN RSA PRIVATE KEY-----", "token" + " " * 3000 + "=", "AKIA" * 9,
]


def test_every_span_of_a_full_search_is_found(spark):
    rows = [(i, t, "clash") for i, t in enumerate(TEXTS)] + [(3, TEXTS[3], "clash")]
    got = secrets.find_secrets(spark.createDataFrame(rows, "doc_id int, text string, secrets string")).collect()
    assert len(got) == len(rows)
    for row in got:
        want = [(m.start(), k, m.end()) for k, rule in enumerate(secrets.RULES)
                for m in re.finditer(rule.pattern, TEXTS[row.doc_id] or "")
                if len(m.group(rule.group)) >= rule.min_length]
        assert [(s.kind, s.start, s.end) for s in row.secrets] == [
            (secrets.RULES[k].kind, a, b) for a, k, b in sorted(want)]
    assert sum(len(r.secrets) for r in got) >= 9


def test_mandatory_trigrams():
    query = {rule.kind: rule.query for rule in secrets.RULES}
    assert query["access"] == [frozenset({b"aki", b"kia"})]
    assert query["hex"] == []
    assert frozenset({b"tok", b"oke", b"ken"}) in query["assign"] and len(query["assign"]) == 6
    assert secrets.trigram_query("ab[cd]e|xyz") == sorted(
        [frozenset({b"abc", b"bce"}), frozenset({b"abd", b"bde"}), frozenset({b"xyz"})], key=sorted)
    assert secrets.trigram_query("ab*c") == []


def test_empty_table(spark):
    assert secrets.find_secrets(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
