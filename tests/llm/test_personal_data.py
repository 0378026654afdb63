"""Personal data against plain patterns, and what contexts teach. All numbers and addresses are made up."""

from __future__ import annotations

import hashlib
import os
import random
import re

from cohortlab.llm import queries
from cohortlab.llm.personal_data import certain_spans, digits_of, passes_luhn, personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
CHECKS = {
    "email": lambda text: True,
    "ip": lambda text: all(int(part) <= 255 for part in text.split(".")),
    "card": lambda text: 16 <= len(digits_of(text)) <= 19 and passes_luhn(digits_of(text)),
    "phone": lambda text: 8 <= len(digits_of(text)) <= 15,
}


def plain_spans(text):
    return [(k, m.start(), m.end()) for k, name in enumerate(PATTERNS) for m in re.finditer(PATTERNS[name], text) if CHECKS[name](m[0])]


def test_certain_spans_are_the_patterns_matches():
    rng = random.Random(2)
    pieces = ["a", "b.c", "@", "@x.de", "+", "+49 ", "1", "255", "256", ".", "-", " ", "é", "(030)", "4111 1111 1111 1111", "12.34.56.78", "000"]
    for _ in range(20_000):
        text = "".join(rng.choices(pieces, k=rng.randrange(12)))
        assert [*certain_spans(text)] == plain_spans(text), text
    assert passes_luhn("4111111111111111") and not passes_luhn("4111111111111112")


def test_long_runs_are_read_once():
    for text in ("a" * 500_000 + "@", "a@" * 200_000, "1" * 500_000, "1." * 200_000, "+1 " * 200_000, "12 " * 200_000 + "a"):
        assert len([*certain_spans(text)]) <= 100_000


def test_tables(spark, data_root):
    for name in ("sf0.001", "odd"):
        folder = os.path.join(data_root, name)
        expected = []
        for row in queries.documents(spark, folder).collect():
            found = plain_spans(row.text or "")
            places = ",".join(f"{[*PATTERNS][kind]}:{start}:{stop}" for kind, start, stop in found)
            counts = [sum(kind == k for kind, _, _ in found) for k in range(4)]
            expected.append((row.doc_id, *counts, hashlib.sha256(places.encode()).hexdigest()))
        key = lambda row: tuple(map(str, row))
        assert sorted((tuple(r)[:-1] for r in queries.find_personal_data(spark, folder).collect()), key=key) == sorted(expected, key=key)


def test_contexts_teach_loose_forms(spark):
    """Numbers after "call me at" are mostly phone numbers; those after "order" and "the" are not."""
    texts = [f"Please call me at +49 30 55500{i:02}. The weather is fine." for i in range(12)]
    texts += [f"Please call me at 030 55501{i:02}." for i in range(12)] + ["My desk: 030-5550103, the other one is 030 7770000."]
    texts += [f"order 77812{i:03} has left the 44412{i:03}" for i in range(12)] + ["the +49 30 1234567"] * 9
    texts += [f"Mail: anna{i}@example.org" for i in range(6)] + ["mail:otto at example dot org", "look at this dot over there"]
    texts += [None, "", "+", "@"]
    docs = spark.createDataFrame([(i, text, "x", 1) for i, text in enumerate(texts)], "doc_id long, text string, spans string, row int")
    found = {r.doc_id: [(s.kind, (texts[r.doc_id] or "")[s.start : s.stop], s.certain) for s in r.spans] for r in personal_data(docs).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        if i < 12:
            assert found[i] == [("phone", f"+49 30 55500{i:02}", True)]
        elif i < 24:
            assert found[i] == [("phone", f"030 55501{i - 12:02}", False)]
        elif i == 24:  # known from another text
            assert found[i] == [("phone", "030-5550103", False)]
        elif text and text.startswith("order"):
            assert found[i] == []
    assert found[texts.index("mail:otto at example dot org")] == [("email", "otto at example dot org", False)]
    assert all(not found[texts.index(text)] for text in (None, "", "+", "@", "look at this dot over there"))
    assert personal_data(docs.limit(0)).count() == 0
