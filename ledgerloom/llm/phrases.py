"""Phrases whose words stand together more often than chance, mined with count transducers.

A transducer is an acyclic automaton that reads a phrase word by word and gives its count:
the weight of its last transition. Each batch of texts makes one from its sorted phrases.
They are cut at fixed phrases into ranges, and those of a range are united, with weights
added, into counts over all texts. Where a phrase needs the counts of its parts, an automaton
of the parts is composed with the transducers of the ranges that hold them.
"""

from __future__ import annotations

import math
import pickle
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.llm.common import documents
from ledgerloom.operators.ordering import stable

LONGEST = 3  # words in a phrase
LEAST = 10  # times that a phrase occurs; rarer ones are also no part of a commoner one
COVERED = 50  # per cent: a phrase goes if a longer one that holds it occurs so often
BATCH_WORDS = 1 << 19
RANGE_CHARACTERS = 1 << 22  # of text whose phrases one task unites, about
MOST_RANGES = 50_000
PARTS = 64
SAMPLES = 20  # phrases looked at for each range to place its ends
BREAK = b"\xff"  # between pieces; no UTF-8 text holds this byte
# A-Z becomes a-z, a tab a space, and what parts pieces a break.
TABLE = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz " + BREAK * 10)

Level = tuple[np.ndarray, np.ndarray, np.ndarray]


def words_of(text: str) -> list[bytes]:
    """Words of a text in order, with a BREAK between pieces."""
    return text.encode("utf-8", "surrogatepass").translate(TABLE).replace(BREAK, b" \xff ").split()


def merged(parent: np.ndarray, label: np.ndarray, weight: np.ndarray, width: int, combine: np.ufunc) -> tuple[Level, np.ndarray]:
    """Transitions sorted by the one before and the word, equal ones with combined weights,
    and where each given one went."""
    codes = parent.astype(np.int64) * width + label
    order = np.argsort(codes, kind="stable")
    codes = codes[order]
    first = np.ones(len(codes), bool)
    first[1:] = codes[1:] != codes[:-1]
    at = np.empty(len(codes), np.int64)
    at[order] = np.cumsum(first) - 1
    starts = np.flatnonzero(first)
    weights = combine.reduceat(weight[order], starts) if len(starts) else weight[:0]
    return (parent[order][starts], label[order][starts], weights), at


@dataclass
class Transducer:
    """``words`` in byte order. ``levels``: for phrases of one symbol, two and so on, the
    transition before the last one, the last word and the count. The first symbol of every
    phrase is its language, so the language alone has the number of all words."""

    words: list[bytes]
    levels: list[Level]

    @classmethod
    def of_texts(cls, tokens: np.ndarray, languages: np.ndarray, words: list[bytes]) -> Transducer:
        """Count the phrases of ``tokens`` (numbers of ``words``, -1 for a break)."""
        tokens = np.concatenate((tokens, np.full(LONGEST, -1)))
        rows, node, levels = np.flatnonzero(tokens >= 0), None, []
        for k in range(LONGEST + 1):
            label = tokens[rows + k - 1] if k else languages[rows]
            rows, label, node = (x[label >= 0] for x in (rows, label, np.zeros(len(rows), np.int64) if node is None else node))
            level, node = merged(node, label, np.ones(len(rows), np.int64), len(words), np.add)
            levels.append(level)
        return cls(words, levels)

    @classmethod
    def of_phrases(cls, words: list[bytes], phrases: np.ndarray, weight: np.ndarray) -> Transducer:
        """An automaton of rows of word numbers, filled up with -1, each with its largest weight."""
        rows, node, levels = np.arange(len(phrases)), np.zeros(len(phrases), np.int64), []
        ends = (phrases >= 0).sum(axis=1) - 1
        for k in range(LONGEST + 1):
            keep = phrases[rows, k] >= 0
            rows, node = rows[keep], node[keep]
            level, node = merged(node, phrases[rows, k], np.where(ends[rows] == k, weight[rows], 0), len(words), np.maximum)
            levels.append(level)
        return cls(words, levels)

    @classmethod
    def union(cls, parts: Iterable[Transducer], combine: np.ufunc = np.add) -> Transducer:
        """All phrases of ``parts``, with combined weights."""
        parts = list(parts)
        words = sorted(set().union(*(part.words for part in parts)))
        place = {word: k for k, word in enumerate(words)}
        labels = [np.fromiter(map(place.__getitem__, part.words), np.int32, len(part.words)) for part in parts]
        nodes, levels = [np.zeros(1, np.int64) for _ in parts], []
        for k in range(LONGEST + 1):
            own = [part.levels[k] for part in parts]
            level, at = merged(np.concatenate([n[p] for n, (p, _, _) in zip(nodes, own)]),
                               np.concatenate([names[x] for names, (_, x, _) in zip(labels, own)]),
                               np.concatenate([w for _, _, w in own]).astype(np.int64), len(words), combine)
            nodes = np.split(at, np.cumsum([len(p) for p, _, _ in own])[:-1])
            levels.append(level)
        return cls(words, levels)

    def chosen(self, keep: list[np.ndarray]) -> Transducer:
        """Only the marked transitions. Those that lead to one stay too, without a weight."""
        levels, below = [], None
        for (parent, label, weight), own in zip(reversed(self.levels), reversed(keep)):
            on_path = own.copy()
            if below is not None:
                on_path[below] = True
            levels.append((parent[on_path], label[on_path], np.where(own, weight, 0)[on_path], np.cumsum(on_path) - 1))
            below = parent[on_path]
        levels.reverse()
        used = np.unique(np.concatenate([label for _, label, _, _ in levels]))
        moved = [np.zeros(1, np.int64), *(at for _, _, _, at in levels)]
        return Transducer([self.words[k] for k in used],
                          [(at[parent], np.searchsorted(used, label), weight) for at, (parent, label, weight, _) in zip(moved, levels)])

    def cut(self, ends: list[tuple[bytes, ...]]) -> Iterator[tuple[int, Transducer]]:
        """The parts between neighbouring phrases of ``ends``, by number. A phrase stands
        before those that it begins; ``ends`` have LONGEST words."""
        cuts = []
        for end in ends:
            node, at = 0, []
            for k, ((parent, label, _), word) in enumerate(zip(self.levels, end)):
                place = bisect_left(self.words, word)
                known = node is not None and place < len(self.words) and self.words[place] == word
                if node is None:  # the phrases that go on from those before the cut
                    at.append(int(np.searchsorted(parent, at[-1])))
                    continue
                low, high = np.searchsorted(parent, (node, node + 1))
                found = low + int(np.searchsorted(label[low:high], place))
                node = found if known and found < high and label[found] == place else None
                at.append(found + (node is not None and k < LONGEST))
            cuts.append(at)
        cuts = [[0] * (LONGEST + 1), *cuts, [len(label) for _, label, _ in self.levels]]
        for number, (start, stop) in enumerate(zip(cuts, cuts[1:])):
            if start != stop:
                yield number, self.slice(start, stop)

    def slice(self, start: list[int], stop: list[int]) -> Transducer:
        """Transitions ``start`` to ``stop`` of each level and, without weights, those before them."""
        levels, first = [], None
        for (parent, label, weight), a, b in reversed(list(zip(self.levels, start, stop))):
            low, high = (a, b) if first is None else (min(a, first[0]), max(b, first[1]))
            weight = weight[low:high].copy()
            weight[:a - low], weight[b - low:] = 0, 0
            levels.append((low, parent[low:high], label[low:high], weight))
            first = (int(parent[low]), int(parent[high - 1]) + 1) if high > low else None
        levels.reverse()
        used = np.unique(np.concatenate([label for _, _, label, _ in levels]))
        before = [0, *(low for low, _, _, _ in levels)]
        return Transducer([self.words[k] for k in used],
                          [(parent - low, np.searchsorted(used, label), weight) for low, (_, parent, label, weight) in zip(before, levels)])

    def composed(self, counts: Transducer) -> Transducer:
        """The phrases of this automaton with their weights in ``counts``, 0 for unknown ones."""
        place = {word: k for k, word in enumerate(counts.words)}
        names = np.array([place.get(word, -1) for word in self.words], np.int64)
        node, levels = np.zeros(1, np.int64), []
        for (parent, label, _), (p, x, w) in zip(self.levels, counts.levels):
            codes = p.astype(np.int64) * len(counts.words) + x
            wanted = np.where((node[parent] >= 0) & (names[label] >= 0), node[parent] * len(counts.words) + names[label], -1)
            at = np.minimum(np.searchsorted(codes, wanted), max(len(codes) - 1, 0))
            known = codes[at] == wanted if len(codes) else np.zeros(len(wanted), bool)
            levels.append((parent, label, np.where(known, w[at] if len(w) else 0, 0)))
            node = np.where(known, at, -1)
        return Transducer(self.words, levels)

    def phrases(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each level, rows of word numbers, filled up with -1, and their weights."""
        rows = np.full((1, 0), -1)
        for k, (parent, label, weight) in enumerate(self.levels):
            rows = np.column_stack((rows[parent], label))
            yield np.pad(rows, ((0, 0), (0, LONGEST - k)), constant_values=-1), weight

    def packed(self) -> bytes:
        """Bytes that ``unpacked`` reads, with numbers as small as they fit."""
        small = [tuple(x.astype(np.min_scalar_type(int(x.max()) if len(x) else 0)) for x in level) for level in self.levels]
        return pickle.dumps((self.words, small), protocol=5)

    @classmethod
    def unpacked(cls, data: bytes) -> Transducer:
        words, levels = pickle.loads(data)
        return cls(words, [(parent, label, weight.astype(np.int64)) for parent, label, weight in levels])


class Numbers(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def text_transducers(batches: Iterator[pd.DataFrame]) -> Iterator[Transducer]:
    """Transducers of about BATCH_WORDS words each, from rows of lang and text."""
    numbers, tokens, languages, size = Numbers({BREAK: 0}), [], [], 0

    def flushed() -> Transducer:
        words = sorted(word for word in numbers if word != BREAK)
        place = {word: k for k, word in enumerate(words)}
        moved = np.array([place.get(word, -1) for word in numbers], np.int32)
        return Transducer.of_texts(moved[np.concatenate(tokens)],
                                   moved[np.repeat([x for x, _ in languages], [n for _, n in languages])], words)

    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"]):
            found = words_of(text)
            if not found:
                continue
            found.append(BREAK)
            tokens.append(np.fromiter(map(numbers.__getitem__, found), np.int32, len(found)))
            languages.append((numbers[lang.encode("utf-8", "surrogatepass")], len(found)))
            size += len(found)
            if size >= BATCH_WORDS:
                yield flushed()
                numbers, tokens, languages, size = Numbers({BREAK: 0}), [], [], 0
    if size:
        yield flushed()


def range_ends(texts: DataFrame) -> list[tuple[bytes, ...]]:
    """Phrases that part the ranges, from a few phrases of some documents. They only decide
    which task counts what."""
    n, characters = texts.agg(F.count("*"), F.sum(F.length("text"))).first()
    ranges = min(MOST_RANGES, math.ceil((characters or 0) / RANGE_CHARACTERS))
    if ranges < 2:
        return []

    def some(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for lang, text in zip(batch["lang"], batch["text"]):
                words = words_of(text)
                places = np.linspace(0, len(words) - LONGEST, SAMPLES).astype(int) if len(words) >= LONGEST else ()
                found += [[lang.encode("utf-8", "surrogatepass"), *words[k:k + LONGEST]] for k in places if BREAK not in words[k:k + LONGEST]]
            yield pd.DataFrame({"phrase": pd.Series(found, dtype=object)})

    rows = texts.sample(min(1.0, 2 * max(ranges, 50) / n), seed=0).mapInPandas(some, "phrase array<binary>").collect()
    phrases = sorted(tuple(bytes(word) for word in row.phrase) for row in rows)
    return sorted({phrases[k * len(phrases) // ranges] for k in range(1, ranges)}) if phrases else []


def parts_of(counts: Transducer) -> Transducer:
    """The parts whose counts the phrases of ``counts`` are compared with. The weight of a
    part is the count of the commonest phrase that has one word more and holds it."""
    rows, weights = [np.full((0, LONGEST + 1), -1)], [np.zeros(0, np.int64)]
    for length, (phrases, weight) in enumerate(counts.phrases()):
        phrases, weight = phrases[weight >= LEAST], weight[weight >= LEAST]
        for start in range(1, length + 1) if length > 1 else ():
            for stop in range(start + 1, length + 2):
                if stop - start < length:
                    part = np.full_like(phrases, -1)
                    part[:, 0] = phrases[:, 0]
                    part[:, 1:1 + stop - start] = phrases[:, start:stop]
                    rows.append(part)
                    weights.append(weight)
        if length > 1:  # the number of all words
            rows.append(np.where(np.arange(LONGEST + 1) == 0, phrases, -1))
            weights.append(np.zeros(len(phrases), np.int64))
    return Transducer.of_phrases(counts.words, np.concatenate(rows), np.concatenate(weights))


def scored(counts: Transducer, parts: Transducer, covers: Transducer) -> pd.DataFrame:
    """Candidates among the phrases of ``counts`` with their lowest-scoring cut."""
    known = {}
    for phrases, weight in parts.phrases():
        known.update((tuple(parts.words[k] for k in row if k >= 0), n) for row, n in zip(phrases.tolist(), weight.tolist()))
    longer = [weight for _, _, weight in counts.composed(covers).levels]
    out = []
    for length, (phrases, weight) in enumerate(counts.phrases()):
        keep = np.flatnonzero((weight >= LEAST) & (100 * longer[length] < COVERED * weight)) if length > 1 else ()
        for row, a in zip(phrases[keep].tolist(), weight[keep].tolist()) if length > 1 else ():
            lang, *words = (counts.words[k] for k in row if k >= 0)
            cuts = []
            for k in range(1, length):
                left, right = known[lang, *words[:k]], known[lang, *words[k:]]
                cuts.append((1_000_000 * a * a // (left * right), k, left, right))
            score, _, left, right = min(cuts)
            out.append((lang.decode("utf-8", "surrogatepass"), b" ".join(words).decode("utf-8", "surrogatepass"),
                        a, left, right, known[(lang,)], score))
    return pd.DataFrame(out, columns=["lang", "phrase", "a", "l", "r", "n", "score"])


def collocations(docs: DataFrame) -> DataFrame:
    """lang, phrase, its count ``a``, those of its two parts ``l`` and ``r``, the number of
    all words ``n`` and ``score`` (a * a / (l * r) in millionths, of the cut where it is
    lowest) for every phrase of two or three words that occurs at least LEAST times in a
    language, but for those that mostly occur within a longer one.

    Phrases don't reach over punctuation or line ends. Null texts are empty, and a null
    language counts as ``und``. A task holds the distinct phrases of one range, or one batch.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    ends = range_ends(texts)
    piece = "range int, source int, data binary"

    def pieces(transducer: Transducer, source: int = -1) -> pd.DataFrame:
        return pd.DataFrame([(k, source, part.packed()) for k, part in transducer.cut(ends)], columns=["range", "source", "data"])

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for transducer in text_transducers(batches):
            yield pieces(transducer)

    def unite(rows: pd.DataFrame) -> pd.DataFrame:
        whole = Transducer.union(map(Transducer.unpacked, rows["data"]))
        common = whole.chosen([weight >= LEAST for _, _, weight in whole.levels])
        return pd.DataFrame({"range": rows["range"].iloc[:1], "source": -1, "data": [common.packed()]})

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for number, data in zip(batch["range"], batch["data"]):
                yield pieces(parts_of(Transducer.unpacked(data)), number)

    def answer(counts: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        """The wanted counts for each range that asked, and for this range how often its
        phrases occur within longer ones."""
        if not len(asked) or not len(counts):
            return pd.DataFrame(columns=["range", "source", "data"])
        own = Transducer.unpacked(counts["data"].iloc[0])
        wanted = [Transducer.unpacked(data) for data in asked["data"]]
        return pd.DataFrame([
            *((number, 0, part.composed(own).packed()) for number, part in zip(asked["source"], wanted)),
            (asked["range"].iloc[0], 1, Transducer.union(wanted, np.maximum).packed())], columns=["range", "source", "data"])

    def judge(counts: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        if not len(answers) or not len(counts):
            return pd.DataFrame(columns=["lang", "phrase", "a", "l", "r", "n", "score"])
        parts, covers = (Transducer.union(map(Transducer.unpacked, answers["data"][answers["source"] == kind]), np.maximum)
                         if (answers["source"] == kind).any() else Transducer([], [(np.zeros(0, np.int64),) * 3] * (LONGEST + 1))
                         for kind in (0, 1))
        return scored(Transducer.unpacked(counts["data"].iloc[0]), parts, covers)

    counts = stable(texts.mapInPandas(count, piece).groupBy("range").applyInPandas(unite, piece))
    by_range = counts.groupBy("range")
    answers = by_range.cogroup(counts.mapInPandas(ask, piece).groupBy("range")).applyInPandas(answer, piece)
    return by_range.cogroup(answers.groupBy("range")).applyInPandas(
        judge, "lang string, phrase string, a bigint, l bigint, r bigint, n bigint, score bigint")


def top_collocations(spark: SparkSession, folder: str, first: int = 2000) -> DataFrame:
    """The first phrases of every language by score, then by count.

    A language's phrases are ranked in PARTS parts before the first ones of these are ranked
    together, so that no task gets all phrases of a language.
    """
    order = F.desc("score"), F.desc("a"), F.asc("phrase")
    part = F.pmod(F.xxhash64("phrase"), F.lit(PARTS))
    own = F.row_number().over(Window.partitionBy("lang", part).orderBy(*order))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("bigint")
    found = collocations(documents(spark, folder)).withColumn("rank", own).filter(F.col("rank") <= first)
    return (found.withColumn("rank", rank).filter(F.col("rank") <= first)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
