"""Personal data against its plain patterns, and contexts learned from made-up sentences."""

import random
import re

from ledgerloom.llm import personal_data

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(number):
    total = 0
    for k, digit in enumerate(reversed(number)):
        value = int(digit) * (1 + k % 2)
        total += value - 9 if value > 9 else value
    return total % 10 == 0


def plain_spans(text):
    found = []
    for order, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m.group())
            if {"email": True, "ip": kind == "ip" and all(int(x) <= 255 for x in m.group().split(".")),
                    "card": 14 <= len(digits) <= 19 and luhn(digits), "phone": 10 <= len(digits) <= 15}[kind]:
                found.append((m.start(), order, m.end(), kind))
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


def test_fixed_spans_equal_plain_patterns():
    rng = random.Random(1)
    parts = ["@", "a", ".", "1", "25", "0", "+", "-", " ", "(", "b.c", "4111111111111111", "1.2.3.4", "é"]
    for _ in range(20_000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 18)))
        assert personal_data.fixed_spans(text) == plain_spans(text), text


def test_long_runs_are_read_once():
    for part in ("a", "1", "1 ", "a@", "1.2 ", "@"):
        assert all(x["kind"] is None for x in personal_data.entities(part * 200_000 + "x"))


def test_trusted_contexts_reveal_unseen_identifiers(spark):
    # Made-up people and numbers. 555-01xx numbers without a country code match no fixed pattern.
    rows = [(k, f"Please call me at +1 202 555 01{k:02d} today.", 0) for k in range(10, 20)]
    rows += [(30, "Please call me at 202-555-0188 today.", 0), (31, "It is 202 555 0188 again", 0),
             (32, "The order number was 202-777-0101 then.", 0), (33, None, 0), (33, "", 0), (None, "x", 0)]
    rows += [(40 + k, f"Write to person{k}@example.com soon", 0) for k in range(6)] + [(50, "Write to someone@intranet soon", 0)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, base int")
    got = personal_data.find_personal_data(docs).collect()
    assert len(got) == len(rows)
    spans = {r.doc_id: [(s.start, s.end, s.kind) for s in r.spans] for r in got}
    assert spans[30] == [(18, 30, "phone")] and spans[31] == [(6, 18, "phone")] and spans[32] == []
    assert spans[50] == [(9, 25, "email")]
    assert all(len(r.base) == (r.doc_id in range(10, 20) or r.doc_id in range(40, 46)) for r in got if r.doc_id)
    assert personal_data.find_personal_data(docs.limit(0)).count() == 0
