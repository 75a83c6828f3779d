"""Corpus operators on small made-up rows, against brute-force versions where there are any."""

import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerloom.llm import (chat, fingerprints, language_id, line_dedup, mixing, near_duplicates, outliers, packing,
                            quality, secret_scan)
from ledgerloom.llm.common import documents
from ledgerloom.llm.components import connected_components

SCHEMA = "doc_id bigint, text string, lang string, source string, size int, simhash string"
LINE = "This line stands in several documents."


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls, empty and blank texts, copies, a very long text, and columns whose names the
    operators use themselves."""
    texts = [None, "", " \n\t ", "the cat sat", "the cat sat", f"{LINE}\none", f"two\n  {LINE.upper()} ", f"{LINE}\n{LINE}",
             "1234 5678", "word " * 300_000, "ein Haus am See", "ÄÖÜ ß \U0001F600 é it's"]
    return spark.createDataFrame([(k, t, ["en", "de", None][k % 3], ["a", None][k % 2], 7, "x") for k, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def corpus(spark, data_root):
    return documents(spark, os.path.join(data_root, "sf0.001"))


def by_id(df):
    return {row.doc_id: row for row in df.collect()}


def test_language(spark, odd, corpus):
    model = language_id.train(corpus.filter("doc_id % 2 = 0"))
    rows = language_id.predict(corpus.filter("doc_id % 2 = 1"), model).collect()
    assert np.mean([r.lang == r.language.code for r in rows]) > 0.95
    got = by_id(language_id.predict(odd, model))
    assert all(got[k].language == ("und", 0.0) for k in (0, 1, 2, 8)) and got[3].language.code != "und"
    nothing = language_id.train(odd.limit(0))
    assert {r.language.code for r in language_id.predict(odd, nothing).collect()} == {"und"}


def test_quality(spark, odd):
    good = [(k, f"plain words number {k} and some more of them", 1) for k in range(60)]
    bad = [(100 + k, f"BUY!!! {k} $$$ NOW!!! ### $$$ {k}", 0) for k in range(60)]
    rows = spark.createDataFrame(good + bad, "doc_id bigint, text string, quality int")
    model = quality.train(rows.filter("doc_id % 3 > 0"), rows.select("doc_id", "quality"))
    held = quality.score(rows.filter("doc_id % 3 = 0"), model).collect()
    assert all((r.quality_score > 0.5) == bool(r.quality) for r in held)
    assert all(0 <= r.quality_score <= 1 for r in quality.score(odd, model).collect())
    unlabelled = quality.train(rows, rows.select("doc_id", "quality").limit(0))
    assert quality.score(odd, unlabelled).first().quality_score == pytest.approx(0.5)


def test_fingerprints(odd, corpus):
    for docs in (odd, corpus, odd.limit(1), odd.limit(0)):
        texts = sorted(((r.doc_id, r.text or "") for r in docs.collect()), reverse=True)
        got = by_id(fingerprints.compare_with_next(docs))
        assert len(got) == len(texts)
        for k, (doc_id, text) in enumerate(texts):
            after, half = texts[(k + 1) % len(texts)][1], len(text) // 2
            edited = text[:len(text) - half] + after[:half]
            assert got[doc_id].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
            assert got[doc_id].fingerprint == fingerprints.as_text(fingerprints.fingerprint(text))
            assert got[doc_id].near_next == 1.0 or text != after


def test_chunks_resist_shifts():
    text = " ".join(str(k * k) for k in range(3000))
    own = fingerprints.fingerprint(text)
    assert fingerprints.containment(own, fingerprints.fingerprint("moved " + text)) > 0.98
    assert fingerprints.cuts(text.encode())[-1] == len(text)


def expected_lines(docs, least=3):
    def key(line):
        return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(" \t\n\x0b\x0c\r"))

    holders = {}
    for doc_id, text in docs.items():
        for line in text.split("\n"):
            if len(key(line)) >= 20:
                holders.setdefault(key(line), set()).add(doc_id)
    return {i: "\n".join(line for line in t.split("\n") if len(holders.get(key(line), ())) < least or max(holders[key(line)]) == i)
            for i, t in docs.items()}


@pytest.mark.parametrize("filter_bytes, group_lines", [(64 << 20, 1_000_000), (-1, 3)])
def test_line_index_takes_and_gives_up_documents(odd, monkeypatch, filter_bytes, group_lines):
    monkeypatch.setattr(line_dedup, "FILTER_BYTES", filter_bytes)
    monkeypatch.setattr(line_dedup, "GROUP_LINES", group_lines)
    texts = {r.doc_id: r.text or "" for r in odd.collect()}
    kept = lambda docs, index: {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(docs, index).collect()}
    whole = line_dedup.LineIndex.build(odd)
    assert kept(odd, whole) == expected_lines(texts) != texts
    grown = line_dedup.LineIndex.build(odd.filter("doc_id < 7")).insert(odd.filter("doc_id >= 7"))
    assert kept(odd, grown) == expected_lines(texts)
    assert {r.n_docs for r in grown.insert(odd).counts.collect()} == {r.n_docs for r in whole.counts.collect()}
    less = grown.delete(odd.filter("doc_id = 7"))
    rest = {i: t for i, t in texts.items() if i != 7}
    assert kept(odd.filter("doc_id != 7"), less) == expected_lines(rest) == rest
    assert kept(odd.limit(0), line_dedup.LineIndex.build(odd.limit(0))) == {}


def test_filters_split_as_the_index_grows(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "SHARD_LINES", 10)
    monkeypatch.setattr(line_dedup, "FILTER_BYTES", -1)
    docs = spark.createDataFrame([(k, "\n".join(f"a line of some length {j}" for j in range(k, 50))) for k in range(9)], "doc_id int, text string")
    grown = line_dedup.LineIndex.build(docs.limit(0)).insert(docs)
    assert grown.shards > 4 and grown.filters.count() == grown.shards
    assert {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(docs, grown).collect()} == expected_lines(
        {r.doc_id: r.text for r in docs.collect()})


def test_cuckoo_filter():
    keys = [hashlib.md5(str(k).encode()).digest() for k in range(3000)]
    held = line_dedup.CuckooFilter()
    for key in keys[:2000]:
        held.insert(key)
    assert held.contains(keys[:2000]).all() and held.contains(keys[2000:]).mean() < 0.01
    for key in keys[:1000]:
        held.delete(key)
    assert held.contains(keys[1000:2000]).all() and held.contains(keys[:1000]).mean() < 0.01


def test_cuckoo_filter_keeps_digests_that_resemble_deleted_ones():
    # Few fingerprints and buckets, so that many digests share them across tables.
    rng = np.random.default_rng(5)
    keys = [np.array([rng.integers(0, 4096), rng.integers(1, 200)], np.uint64).tobytes() for _ in range(3000)]
    keys = list(dict.fromkeys(keys))
    held = line_dedup.CuckooFilter()
    for key in keys:
        held.insert(key)
    assert len(held.tables) > 2
    order = rng.permutation(len(keys))
    for k in order[:2000]:
        held.delete(keys[k])
    assert held.contains([keys[k] for k in order[2000:]]).all()


def test_tree_links_what_brute_force_links(spark, monkeypatch):
    rng = np.random.default_rng(1)
    points = [int(x) for x in rng.integers(0, 1 << 63, 1500)]
    for _ in range(1500):  # chains and dense groups of close fingerprints
        points.append(points[int(rng.integers(0, len(points)))] ^ (1 << int(rng.integers(0, 63))) ^ (1 << int(rng.integers(0, 63))))
    points = np.unique(np.array(points, np.uint64))
    group = {int(p): int(p) for p in points}

    def find(x):
        while group[x] != x:
            x = group[x]
        return x

    for a, b in zip(*np.nonzero(np.bitwise_count(points[:, None] ^ points) <= 2)):
        x, y = sorted((find(int(points[a])), find(int(points[b]))))
        group[y] = x
    monkeypatch.setattr(near_duplicates, "SHARD", 300)
    monkeypatch.setattr(near_duplicates, "LEAF", 32)
    rows = spark.createDataFrame([(int(p),) for p in points], "simhash bigint")
    found = {r.node: r.component for r in connected_components(near_duplicates.close_links(rows, 2)).collect()}
    assert all(found.get(int(p), int(p)) == find(int(p)) for p in points)


def test_fingerprints_around_one_centre_are_parted(spark, monkeypatch):
    rng = np.random.default_rng(4)
    centre = int(rng.integers(0, 1 << 62))
    points = np.unique(np.array([centre ^ sum(1 << int(b) for b in rng.choice(63, 4, replace=False)) for _ in range(6000)], np.uint64))
    close = np.triu(np.bitwise_count(points[:, None] ^ points) <= 2, 1)
    parts = near_duplicates.leaves(points, 2, 64)
    assert max(map(len, parts)) < len(points) / 8
    met = np.zeros_like(close)
    for part in parts:
        at = np.searchsorted(points, part)
        met[np.ix_(at, at)] = True
    assert close.any() and met[close].all()

    monkeypatch.setattr(near_duplicates, "SHARD", 500)
    rows = spark.createDataFrame([(int(p),) for p in points], "simhash bigint")
    found = {r.node: r.component for r in connected_components(near_duplicates.close_links(rows, 2)).collect()}
    group = np.arange(len(points))
    while True:  # every point takes the smallest number among its neighbours
        low = np.minimum(group, np.where(close | close.T, group, len(points)).min(axis=1))
        if (low == group).all():
            break
        group = low
    assert all(found.get(int(p), int(p)) == int(points[g]) for p, g in zip(points, group))


def test_near_duplicates_of_odd_rows(odd):
    got = by_id(near_duplicates.near_duplicate_groups(odd, 3, 2))
    assert len(got) == odd.count() and {got[k].component_id for k in (0, 1, 2)} == {0}
    assert got[4].component_id == 3 and got[0].simhash == 0
    assert near_duplicates.near_duplicate_groups(odd.limit(0), 3, 2).count() == 0


def test_mixing(odd, corpus):
    assert mixing.targets({"a": 10, "b": 100, None: 90}) == {"a": 30.0, "b": pytest.approx(340 / 3), None: pytest.approx(170 / 3)}
    plan = mixing.plan_mix(corpus).collect()
    assert sum({r.source: r.target for r in plan}.values()) == pytest.approx(sum(r["size"] for r in plan))
    assert max(r.copies for r in plan) <= 3
    for docs in (odd, odd.limit(0)):
        plan = mixing.plan_mix(docs).collect()
        assert len(plan) == docs.count() and mixing.mix(docs).count() == sum(r.copies for r in plan)
        assert mixing.mix(docs).columns == docs.columns


def test_mix_takes_rows_without_or_with_shared_ids_like_others(spark):
    rows = [(None if k % 2 else k // 7, "word " * (1 + k % 5), "abc"[k % 3]) for k in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, source string").repartition(5)
    sizes = {s: sum(len(text.split()) for _, text, source in rows if source == s) for s in "abc"}
    taken = {r.source: r.n for r in mixing.mix(docs).groupBy("source").agg(F.sum(F.size(F.split(F.trim("text"), " "))).alias("n")).collect()}
    for source, target in mixing.targets(sizes).items():
        assert taken[source] == pytest.approx(target, rel=0.01)


def test_secrets(spark, odd, tmp_path):
    # Made-up credentials.
    text = "Token: 'abcdefgh1' x secret=short AKIA0123456789AB " + "0af" * 12 + " https://me:pw@host"
    docs = spark.createDataFrame([(1, text), (2, text), (3, None)], "doc_id bigint, text string")
    ledger = f"file:{tmp_path}/ledger"
    got = by_id(secret_scan.scan(docs, ledger))
    assert [s.kind for s in got[1].spans] == ["assign", "access", "hex", "url_login"] and got[1].spans == got[2].spans
    assert secret_scan.spans("eyJ" * 200_000) == []  # ends soon on runs of starts
    assert got[3].spans == [] and spark.read.parquet(ledger).count() == 2
    assert by_id(secret_scan.scan(docs, ledger)) == got and spark.read.parquet(ledger).count() == 2
    assert secret_scan.scan(odd, ledger).count() == odd.count()


def test_secrets_with_dashes_and_of_any_length():
    # Made-up credentials.
    key = ("-----BEGIN RSA PRIVATE KEY-----\nProc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00FF\n\nbm90IGEga2V5\n"
           "-----END RSA PRIVATE KEY-----")
    login = f"https://{'u' * 150}:{'Zy-' * 300}@"
    assert secret_scan.spans(f"a {key} b {key}") == [(2, 2 + len(key), "private_key"), (5 + len(key), 5 + 2 * len(key), "private_key")]
    assert secret_scan.spans(f"see {login}host") == [(4, 4 + len(login), "url_login")]
    for start in ("-----BEGIN PRIVATE KEY-----", "-----BEGIN PRIVATE KEY-----" + "- " * 20, "abc://u:", "abc://" + "u" * 50):
        assert secret_scan.spans(start * 50_000) == []  # ends soon on runs of starts
    assert secret_scan.spans("abc://u:" + "p" * 2_000_000) == secret_scan.spans("-----BEGIN PRIVATE KEY-----" + "- " * 1_000_000) == []


def repeated_words(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
    counts = Counter(windows)
    return len({k + j for k, w in enumerate(windows) if counts[w] > 1 for j in range(5)})


def test_training_is_bounded(spark, corpus, data_root):
    labels = spark.read.parquet(os.path.join(data_root, "sf0.001", "labels.parquet"))
    few = quality.train(corpus, labels, most_columns=5000)
    assert 0 < np.count_nonzero(few.weights) < np.count_nonzero(quality.train(corpus, labels).weights)
    with pytest.raises(ValueError, match="more than 2 different"):
        language_id.train(corpus, most_languages=2)


def test_quality_rules(odd, corpus, monkeypatch):
    for docs in (odd.filter("doc_id != 9"), corpus, odd.limit(0)):
        texts = {r.doc_id: r.text or "" for r in docs.collect()}
        got = by_id(outliers.judge(docs))
        assert {i: r.n_repeat_words for i, r in got.items()} == {i: repeated_words(t) for i, t in texts.items()}
    kept = {i: r.kept for i, r in by_id(outliers.judge(corpus)).items()}
    assert 0.5 < np.mean(list(kept.values())) < 1
    monkeypatch.setattr(outliers, "SENT_GROUPS", -1)  # as with too many groups to broadcast
    assert {i: r.kept for i, r in by_id(outliers.judge(corpus)).items()} == kept


def test_small_groups_lean_on_wider_ones(spark):
    rng = np.random.default_rng(3)
    names = list(outliers.STATISTICS)
    # As many documents in the wider group as count in a small one's estimate.
    wide, own = rng.normal(size=(outliers.PRIOR, 5)), rng.normal(2, 3, size=(7, 5))

    def moments(rows, level, part):
        return outliers.moments(spark.createDataFrame(
            [(level, part, "all", *map(float, row)) for row in rows],
            ", ".join(["level int, part string, wider string", *(f"{n} double" for n in names)])))

    found = outliers.with_roots(outliers.leaning(moments(own, 1, "small"), moments(wide, 0, "all"))).first()
    both = np.concatenate([wide, own])
    spread = np.cov(both.T, bias=True) * outliers.CORE_SCALE + np.diag([least ** 2 for least in outliers.STATISTICS.values()])
    root = np.linalg.cholesky(spread)
    assert [found[f"mean{i}"] for i in range(5)] == pytest.approx(both.mean(axis=0))
    assert [found[f"root{i}{j}"] for i in range(5) for j in range(i + 1)] == pytest.approx([root[i, j] for i in range(5) for j in range(i + 1)])


def test_a_source_is_judged_by_its_own_habits(spark):
    # Made-up texts: one small source always uses symbols, the others never do.
    def text(k, symbols):
        return " ".join(f"word{(7 * k + i) % 997}" for i in range(60 + k % 40)) + " #" * symbols

    rows = [(k, text(k, 0), "en", "plain") for k in range(300)]
    rows += [(1000 + k, text(k, 12 + k % 5), "en", "code") for k in range(60)]
    rows += [(2000, text(1, 14), "en", "plain"), (2001, text(1, 0), "en", None), (2002, text(2, 0), None, None)]
    got = by_id(outliers.judge(spark.createDataFrame(rows, "doc_id int, text string, lang string, source string")))
    assert [k for k, r in got.items() if not r.kept] == [2000] and len(got) == len(rows)


def test_packing(odd):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    whole = Tokenizer.from_file(path)
    pieces = packing.pack(packing.token_pieces(odd, path, capacity=64), capacity=64).collect()
    for row in odd.filter("doc_id != 9").collect():
        ids = np.array(whole.encode(row.text or "", add_special_tokens=False).ids + [packing.END], "<u4")
        own = sorted((p for p in pieces if p.doc_id == row.doc_id), key=lambda p: p.piece)
        assert [p.ids_crc32 for p in own] == [zlib.crc32(ids[k:k + 64].tobytes()) for k in range(0, len(ids), 64)]
    sequences = {}
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for parts in sequences.values():
        ends = np.cumsum([0, *(n for _, n in sorted(parts))])
        assert [at for at, _ in sorted(parts)] == ends[:-1].tolist() and ends[-1] <= 64
    assert packing.pack(packing.token_pieces(odd.limit(0), path)).count() == 0


@pytest.mark.parametrize("name, by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)])
def test_encoder_equals_the_tokenizer(name, by_word):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    with open(path, encoding="utf-8") as file:
        encoder = packing.WordEncoder(file.read())
    whole = Tokenizer.from_file(path)
    assert encoder.by_word == by_word
    for text in ("", "Don't  STOP, it's\n\n\tfine_here (ÄÖ) 42", "İstanbul \u200b e\u0301 \U0001F600!!!"):
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids


def test_breeding_improves_on_best_fit():
    rng = np.random.default_rng(3)
    lengths = [int(x) for _ in range(60) for a, b in [np.sort(rng.integers(20, 80, 2))] for x in (a, b - a + 1, 101 - b - 1 + 0) if x > 0]
    bins = packing.breed(lengths, 100, [1], None)
    assert sorted(i for b in bins for i in b) == list(range(len(lengths)))
    assert all(sum(lengths[i] for i in b) <= 100 for b in bins)
    assert len(bins) <= len(packing.best_fit([], range(len(lengths)), lengths, 100))


def test_chats(spark):
    # Made-up transcripts. Some answers have no marker, in training as in the last test.
    text = "User: how are you?\nBot: fine\nand you?\nUser: good"
    labels = ["+user", "+assistant", "assistant", "+user"]
    bare = text.replace("Bot: ", "")
    rows = spark.createDataFrame([((bare if k % 4 == 0 else text).replace("good", f"good {k}"), labels) for k in range(60)], "transcript string, labels array<string>")
    model = chat.train(rows)
    tests = spark.createDataFrame([(1, text), (2, None), (3, " \n"), (4, "User: hm?\nfine\nUser: ok")], "chat int, transcript string")
    got = [[(t.role, t.text) for t in r.turns] for r in chat.format_chats(tests, model).collect()]
    assert got[0] == [("user", "how are you?"), ("assistant", "fine\nand you?"), ("user", "good")]
    assert got[1] == got[2] == [] and [role for role, _ in got[3]] == ["user", "assistant", "user"]
    assert chat.render([{"role": "user", "text": "x"}]) == "<|im_start|>user\nx<|im_end|>\n"
    assert chat.format_chats(tests.limit(0), chat.train(rows.limit(0))).count() == 0


def test_only_markers_of_speakers_leave_a_chat(spark):
    # Made-up transcripts. "Note:" opens some turns without a marker, and other lines.
    names = [("User", "Assistant"), ("Customer Support", "Representative"), ("User 1", "Bot"), ("[user]", "[bot]")]
    rows = []
    for k in range(80):
        user, bot = (name if name[0] == "[" else f"{name}:" for name in names[k % 4])
        note = "Note: it is late" if k % 5 == 0 else f"{bot} it is late"
        rows.append((f"{user} how are you {k}?\n{bot} fine\nNote: tired\n{user} why?\n{note}",
                     ["+user", "+assistant", "assistant", "+user", "+assistant"]))
    model = chat.train(spark.createDataFrame(rows, "transcript string, labels array<string>"))

    def said(line):
        return chat.turns(line, model)[0]["text"]

    for line in ("Note: it is late", "(laughs) no", "[a] or [b]?", "https://host/x?", "**Bold** start", "- one"):
        assert said(line) == line
    for marker in ("User:", "user 1:", "Customer Support:", "Representative:", "### Assistant:", "[bot]", "[user]:", "**Bot:**",
                   "**Bot**:", "> * User:"):
        for text in ("**Short answer** yes", "* one", "Note: yes", "yes"):
            assert said(f"{marker} {text}") == text
    assert said("**Bot: all of it**") == "**all of it**"
    assert chat.split_marker("* " * 200_000)[0] == chat.split_marker("a " * 200_000)[0] == chat.split_marker("*" * 400_000)[0] == ""


def test_pipeline_keeps_the_columns_of_documents(spark, odd):
    from corpus_pipeline import STAGES

    docs = odd
    for name, stage in STAGES[:-1]:
        docs = stage(spark, docs, "")
        assert docs.columns == odd.columns, name
    packed = STAGES[-1][1](spark, docs, "")
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count() > 0
    for _, stage in STAGES:
        assert stage(spark, odd.limit(0), "").count() == 0


def test_only_near_duplicates_leave_the_pipeline(spark):
    from corpus_pipeline import without_near_duplicates

    texts = [" ".join(hashlib.md5(f"{k} {j}".encode()).hexdigest()[:6] for j in range(30)) for k in range(6)]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[2]), (5, texts[2]), (5, texts[3]), (5, texts[4]), (4, texts[4]),
            (7, texts[5]), (7, texts[5])]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    kept = [tuple(r) for r in without_near_duplicates(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted(
        [(None, texts[0]), (None, texts[1]), (5, texts[2]), (5, texts[3]), (4, texts[4]), (7, texts[5])], key=str)


def test_short_texts_stay_when_many_languages_share_their_words(spark):
    from corpus_pipeline import known_language

    rows = [(k, "ok", lang) for k, lang in enumerate(("da", "de", "en", "nl", "sv"))] + [(9, "12 34", "en")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    assert sorted(r.doc_id for r in known_language(spark, docs, "").collect()) == [0, 1, 2, 3, 4]
