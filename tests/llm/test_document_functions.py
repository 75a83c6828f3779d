"""Functions over a whole documents table against plain Python statements of their results."""

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from ledgerloom.llm import fingerprints, language_id, line_dedup, mixing, near_duplicates, outliers, packing, quality, secret_scan
from ledgerloom.sources.tables import load

SPACES = "\x20\x09-\x0D"
WORD = re.compile(f"[^{SPACES}]+")


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def texts_of(spark, folder):
    return {r.doc_id: r.text or "" for r in load(spark, folder, "documents").collect()}


def results(df, *columns):
    assert set(columns) <= set(df.columns)
    rows = df.collect()
    return rows, {r.doc_id: r for r in rows}


def lowered(text):
    return re.sub("[A-Z]", lambda m: m.group().lower(), text)


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def test_languages(spark, folder):
    rows, found = results(language_id.document_languages(spark, folder), "doc_id", "held_out", "lang_pred", "score")
    docs = {r.doc_id: r for r in load(spark, folder, "documents").collect()}
    assert len(rows) == len(found) == len(docs)
    assert all(r.held_out == is_held_out(r.doc_id) and 0 <= r.score <= 1 for r in rows)
    lettered = {k for k, r in docs.items() if any(c.isalpha() for c in r.text or "")}
    assert {r.doc_id for r in rows if r.lang_pred == "und"} == set(docs) - lettered
    judged = [k for k in lettered if is_held_out(k) and docs[k].lang is not None]
    assert np.mean([found[k].lang_pred == docs[k].lang for k in judged]) >= 0.95


def test_quality(spark, folder):
    rows, found = results(quality.document_quality(spark, folder), "doc_id", "held_out", "score", "predicted")
    assert len(rows) == len(found) == load(spark, folder, "documents").count()
    assert all(r.held_out == is_held_out(r.doc_id) and 0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in rows)
    judged = [(found[r.doc_id].score, r.quality) for r in load(spark, folder, "labels").collect()
              if r.quality is not None and r.doc_id in found and is_held_out(r.doc_id)]
    good, bad = ([score for score, label in judged if label == wanted] for wanted in (1, 0))
    assert np.mean([g > b for g in good for b in bad]) >= 0.9


def test_fingerprints(spark, folder):
    rows, found = results(fingerprints.document_fingerprints(spark, folder), "doc_id", "n_chars", "edited_sha256",
                          "fingerprint", "edited_fingerprint", "near_edited", "near_next")
    texts = texts_of(spark, folder)
    order = sorted(texts, reverse=True)
    by_text = defaultdict(set)
    for k, doc_id in enumerate(order):
        text, after, row = texts[doc_id], texts[order[(k + 1) % len(order)]], found[doc_id]
        half = len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        assert (row.n_chars, row.edited_sha256) == (len(text), sha(edited))
        assert 0 <= row.near_edited <= 1 and 0 <= row.near_next <= 1
        by_text[text].add(row.fingerprint)
        by_text[edited].add(row.edited_fingerprint)
    assert len(rows) == len(texts) and all(len(same) == 1 for same in by_text.values())


def test_lines(spark, folder):
    rows, found = results(line_dedup.documents_without_repeated_lines(spark, folder), "doc_id", "n_lines", "n_dropped", "kept_sha256")
    texts = texts_of(spark, folder)
    keys = {k: [lowered(line.strip(" \t\n\x0b\x0c\r")) for line in text.split("\n")] for k, text in texts.items()}
    holders = defaultdict(set)
    for doc_id, own in keys.items():
        for key in own:
            holders[key].add(doc_id)
    assert len(rows) == len(texts)
    for doc_id, text in texts.items():
        kept = [line for line, key in zip(text.split("\n"), keys[doc_id])
                if len(key) < 20 or len(holders[key]) < 3 or max(holders[key]) == doc_id]
        row = found[doc_id]
        assert (row.n_lines, row.n_dropped, row.kept_sha256) == (len(keys[doc_id]), len(keys[doc_id]) - len(kept), sha("\n".join(kept)))


def test_near_duplicates(spark, folder):
    rows, found = results(near_duplicates.document_groups(spark, folder), "doc_id", "fingerprint", "component_id")
    prints = {}
    for doc_id, text in texts_of(spark, folder).items():
        words = WORD.findall(lowered(text))
        shingles = [" ".join(words[k:k + 3]) for k in range(max(len(words) - 2, 1))] if words else []
        hashes = np.array([xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles], np.uint64)
        prints[doc_id] = sum(1 << b for b in range(64) if 2 * int((hashes >> np.uint64(b) & np.uint64(1)).sum()) > len(hashes))
    groups = {}
    for first in sorted(prints):  # the smallest id of a group reaches all others
        todo = [first] if first not in groups else []
        while todo:
            at = todo.pop()
            groups[at] = first
            todo += [k for k in prints if k not in groups and k not in todo and (prints[k] ^ prints[at]).bit_count() <= 2]
    assert len(rows) == len(prints)
    assert {k: (r.fingerprint, r.component_id) for k, r in found.items()} == {k: (f"{p:016x}", groups[k]) for k, p in prints.items()}


def test_mix(spark, folder):
    rows, found = results(mixing.document_mix(spark, folder), "doc_id", "size", "source_size", "target", "taken")
    docs = load(spark, folder, "documents").collect()
    sizes, longest, taken = Counter(), Counter(), Counter()
    for doc in docs:
        row, size = found[doc.doc_id], len(WORD.findall(doc.text or ""))
        assert row.size == size and row.taken <= 3 * size and (size == 0 or row.taken % size == 0)
        sizes[doc.source] += size
        longest[doc.source] = max(longest[doc.source], size)
        taken[doc.source] += row.taken
    weights = dict(zip(sorted(sizes, key=lambda s: (s is None, s or "")), (5, 2, 1) * len(sizes)))
    targets, open_sources = {}, set(sizes)
    while open_sources:
        rest, share = sum(sizes.values()) - sum(targets.values()), sum(weights[s] for s in open_sources)
        over = {s for s in open_sources if rest * weights[s] / share > 3 * sizes[s]}
        targets |= {s: 3 * sizes[s] if s in over else rest * weights[s] / share for s in over or open_sources}
        open_sources -= over or open_sources
    assert len(rows) == len(docs)
    for doc in docs:
        assert found[doc.doc_id].source_size == sizes[doc.source]
        assert found[doc.doc_id].target == pytest.approx(targets[doc.source])
    # No sample of whole documents can come nearer than the longest one allows.
    assert all(abs(taken[s] - targets[s]) <= max(0.05 * targets[s], longest[s]) for s in sizes)


def test_secrets(spark, folder):
    rows, found = results(secret_scan.document_secrets(spark, folder), "doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans")
    patterns = {
        "assign": (r"""(?:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 8),
        "access": ("AKIA[A-Z0-9]+", 0, 16),
        "hex": ("[0-9a-f]+", 0, 32)}
    texts = texts_of(spark, folder)
    assert len(rows) == len(texts)
    for doc_id, text in texts.items():
        base = sorted((m.start(), order, f"{kind}:{m.start()}:{m.end()}")
                      for order, (kind, (pattern, group, least)) in enumerate(patterns.items())
                      for m in re.finditer(pattern, text, re.ASCII) if len(m.group(group)) >= least)
        row = found[doc_id]
        assert row.base_sha256 == sha(",".join(x for _, _, x in base))
        assert [row.n_assign, row.n_access, row.n_hex] == [sum(order == k for _, order, _ in base) for k in range(3)]
        assert {x for _, _, x in base} <= set(row.spans.split(","))


def test_word_statistics(spark, folder):
    rows, found = results(outliers.document_verdicts(spark, folder), "doc_id", "n_words", "word_chars", "n_symbols",
                          "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    texts = texts_of(spark, folder)
    assert len(rows) == len(texts)
    for doc_id, text in texts.items():
        words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
        windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        often = Counter(windows)
        repeated = {k + j for k, window in enumerate(windows) if often[window] > 1 for j in range(5)}
        row = found[doc_id]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert row.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
        assert not (row.base_failed and row.kept)
    assert sum(r.kept for r in rows) > len(rows) / 2


def test_packing(spark, folder):
    rows, _ = results(packing.packed_documents(spark, folder), "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    wanted, total = set(), 0
    for doc_id, text in texts_of(spark, folder).items():
        ids = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4")
        total += len(ids)
        wanted |= {(doc_id, k // 4096, k, len(ids[k:k + 4096]), zlib.crc32(ids[k:k + 4096].tobytes())) for k in range(0, len(ids), 4096)}
    assert len(rows) == len(wanted) and {(r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows} == wanted
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        ends = np.cumsum([length for _, length in sorted(places)])
        assert ends[-1] <= 4096 and [offset for offset, _ in sorted(places)] == [0, *ends[:-1]]
    assert len(sequences) <= -(-total // 4096) + 1
