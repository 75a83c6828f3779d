"""Phrase counts of transducers against plain counting."""

import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from ledgerloom.llm import phrases
from ledgerloom.llm.common import documents


def plain_collocations(rows):
    counts = defaultdict(Counter)
    for lang, text in rows:
        own = counts["und" if lang is None else lang]
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            own[()] += len(words)
            for size in (1, 2, 3):
                own.update(tuple(words[k:k + size]) for k in range(len(words) - size + 1))
    found = set()
    for lang, own in counts.items():
        longer = Counter()
        for phrase, n in own.items():
            if len(phrase) == 3 and n >= 10:
                for part in (phrase[:2], phrase[1:]):
                    longer[part] = max(longer[part], n)
        for phrase, a in own.items():
            if len(phrase) > 1 and a >= 10 and 100 * longer[phrase] < 50 * a:
                score, k = min((10 ** 6 * a * a // (own[phrase[:k]] * own[phrase[k:]]), k) for k in range(1, len(phrase)))
                found.add((lang, " ".join(phrase), a, own[phrase[:k]], own[phrase[k:]], own[()], score))
    return found


@pytest.mark.parametrize("batch, characters", [(1 << 21, 1 << 23), (3_000, 20_000)])
def test_collocations_equal_plain_counting(spark, data_root, monkeypatch, batch, characters):
    monkeypatch.setattr(phrases, "BATCH_WORDS", batch)
    monkeypatch.setattr(phrases, "RANGE_CHARACTERS", characters)
    odd = spark.createDataFrame(
        [("x", "one two\tthree. one\vtwo")] * 12 + [(None, "é É a\x01b \xa0 a\x01b"), ("", "in in in in " * 9), ("x", None), ("x", " \n"),
         ("long", "over and over again " * 50_000)] + [("und", "É a\x01b")] * 10, "lang string, text string")
    docs = documents(spark, os.path.join(data_root, "sf0.001")).select("lang", "text").unionByName(odd)
    got = phrases.collocations(docs).collect()
    assert len(got) == len(set(got)) and set(map(tuple, got)) == plain_collocations(docs.collect())
    assert phrases.collocations(docs.limit(0)).count() == 0


def test_the_first_phrases_are_ranked(spark, data_root):
    folder = os.path.join(data_root, "odd")
    got = phrases.top_collocations(spark, folder, first=50).collect()
    wanted = plain_collocations(documents(spark, folder).select("lang", "text").collect())
    for lang in {row[0] for row in wanted}:
        own = sorted((row for row in wanted if row[0] == lang), key=lambda row: (-row[6], -row[2], row[1].encode()))[:50]
        assert [(r.lang, r.phrase, r.a, r.l, r.r, r.n, r.score) for r in sorted(got, key=lambda r: r["rank"]) if r.lang == lang] == own


def test_cut_parts_unite_to_the_whole():
    rng = np.random.default_rng(2)
    words = [b"a", b"b", b"c", b"en"]
    tokens = rng.integers(-1, 3, 500)
    whole = phrases.Transducer.of_texts(tokens, np.full(500, 3), words)
    ends = sorted({tuple([b"en", *(words[k] for k in rng.integers(0, 3, 3))]) for _ in range(6)})
    parts = [part for _, part in whole.cut([(b"de", b"b", b"b", b"b"), *ends, (b"fr", b"a", b"a", b"a")])]
    assert len(parts) == len(ends) + 1
    again = phrases.Transducer.union(phrases.Transducer.unpacked(part.packed()) for part in parts)
    assert again.words == whole.words
    assert all((a == b).all() for x, y in zip(again.levels, whole.levels) for a, b in zip(x, y))
