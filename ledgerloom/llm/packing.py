"""Packing of tokenized documents into as few training sequences as possible, by a
grouping genetic algorithm.

Documents are dealt out to blocks, and for each block several islands breed packings.
A child takes over whole well-filled sequences from one parent; what they hold leaves the
other parent's sequences, and pieces that lose their place go where they fit best. Between
epochs the best packing of each island migrates to the next one.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.common import documents, per_text
from ledgerloom.operators.ordering import stable

CAPACITY = 4096
END = 1  # id that closes a document
ISLANDS, EPOCHS, PARENTS, CHILDREN = 3, 2, 4, 6
LOOKUP = 1 << 20  # characters whose new words are encoded together
BLOCK_SEQUENCES, BLOCK_PIECES = 1500, 50_000  # a block's sequences and pieces, about

# A word of Latin letters with punctuation behind it, if any. Such words are encoded in two
# parts, since many words share them.
PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-^`{-~]*)")


class WordEncoder:
    """Token ids of texts, as little-endian 32-bit numbers.

    Some tokenizers drop white space and case and part letters from punctuation. A text's ids
    are then those of its words one after the other, and words that were seen before need no
    second look. Other tokenizers, told by PROBE, get whole texts."""

    PROBE = "Ab, cD\n\n e"

    def __init__(self, tokenizer: str, most_words: int = 600_000, most_parts: int = 1_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.words: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {}
        self.most_words, self.most_parts = most_words, most_parts
        self.by_word = self.whole(self.PROBE) == b"".join(map(self.whole, ("ab", ",", "cd", "e")))

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        return next(self.encode_all([text]))

    def encode_all(self, texts: Iterable[str]) -> Iterator[bytes]:
        """Ids of each text. New words are looked up for about LOOKUP characters at once."""
        if not self.by_word:
            yield from map(self.whole, texts)
            return
        group, size = [], 0
        for text in texts:
            group.append(text.replace("\n", " ").split(" "))
            size += len(text)
            if size >= LOOKUP:
                yield from self.joined(group)
                group, size = [], 0
        yield from self.joined(group)

    def joined(self, group: list[list[str]]) -> Iterator[bytes]:
        every = set().union(*group)
        if new := every.difference(self.words):
            self.learn(new, every)
        for words in group:
            yield b"".join(map(self.words.__getitem__, words))

    def learn(self, new: set[str], needed: set[str]) -> None:
        if len(self.words) > self.most_words:
            self.words.clear()
            new = needed
        if len(self.parts) > self.most_parts:
            self.parts.clear()
        known, parts, later = self.words, self.parts, []
        parts[""] = b""
        for word in new:
            letters, rest = found.groups() if (found := PLAIN.fullmatch(word)) else (word, "")
            if found:
                letters = letters.lower()
            try:
                known[word] = parts[letters] + parts[rest]
            except KeyError:
                later.append((word, letters, rest))
        unknown = list({part for _, *both in later for part in both if part not in parts})
        for part, encoded in zip(unknown, self.tokenizer.encode_batch_fast(unknown, add_special_tokens=False)):
            parts[part] = struct.pack(f"<{len(ids := encoded.ids)}I", *ids)
        for word, letters, rest in later:
            known[word] = parts[letters] + parts[rest]


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """doc_id, ``piece``, ``start``, ``length`` and ``ids_crc32`` of every document's pieces:
    its ids and END, cut every ``capacity`` tokens. A null text has the END only.

    ``tokenizer`` is the path of a vocabulary in the driver's reach; executors get its
    content. ``with_ids`` adds the ids themselves.
    """
    with open(tokenizer, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast({"vocabulary": file.read()})

    def cut(texts: list[str]) -> pd.DataFrame:
        # A worker process keeps broadcast values from task to task, and so its encoder.
        encoder = shared.value.get("encoder") or shared.value.setdefault("encoder", WordEncoder(shared.value["vocabulary"]))
        out = []
        for ids in encoder.encode_all(texts):
            ids += END.to_bytes(4, "little")
            out.append([{"start": k // 4, "length": len(part) // 4, "ids_crc32": zlib.crc32(part),
                         "ids": np.frombuffer(part, "<u4").tolist() if with_ids else None}
                        for k in range(0, len(ids), 4 * capacity) for part in [ids[k:k + 4 * capacity]]])
        return pd.DataFrame({"pieces": out})

    kind = "pieces array<struct<start: bigint, length: bigint, ids_crc32: bigint, ids: array<bigint>>>"
    found = docs.select("doc_id", per_text(cut, kind)(F.col("text")).alias("found"))
    return found.select("doc_id", F.posexplode("found.pieces").alias("piece", "p")).select(
        "doc_id", "piece", "p.start", "p.length", "p.ids_crc32", *["p.ids"] * with_ids)


def best_fit(bins: list[list[int]], items: Iterable[int], lengths: list[int], capacity: int) -> list[list[int]]:
    """Put each item into the fullest of ``bins`` that has room for it, or a new one."""
    free = sorted((capacity - sum(lengths[i] for i in bin), k) for k, bin in enumerate(bins))
    for item in items:
        at = bisect_left(free, (lengths[item], -1))
        if at == len(free):
            room, k = capacity, len(bins)
            bins.append([])
        else:
            room, k = free.pop(at)
        bins[k].append(item)
        insort(free, (room - lengths[item], k))
    return bins


def fitness(bins: list[list[int]], lengths: list[int], capacity: int) -> float:
    """Higher for fewer bins; among as many, for a more uneven fill, which leaves room."""
    fill = sum((sum(lengths[i] for i in bin) / capacity) ** 2 for bin in bins)
    return fill / max(len(bins), 1) - len(bins)


def cross(mother: list[list[int]], father: list[list[int]], lengths: list[int], capacity: int,
          rng: np.random.Generator) -> list[list[int]]:
    """A child with some of the father's best-filled bins and, as far as they go with
    these, the mother's."""
    full = sorted(father, key=lambda bin: -sum(lengths[i] for i in bin))[:max(1, len(father) // 2)]
    taken = [full[k] for k in np.flatnonzero(rng.random(len(full)) < 0.5)]
    placed = {i for bin in taken for i in bin}
    kept = [bin for bin in mother if placed.isdisjoint(bin)]
    displaced = [i for bin in mother if not placed.isdisjoint(bin) for i in bin if i not in placed]
    # The emptiest bins are dissolved as well, since they are the ones to save.
    kept.sort(key=lambda bin: -sum(lengths[i] for i in bin))
    emptiest = kept[len(kept) - len(kept) // 20:]
    displaced += [i for bin in emptiest for i in bin]
    bins = [list(bin) for bin in kept[:len(kept) - len(emptiest)] + taken]
    return best_fit(bins, sorted(displaced, key=lambda i: -lengths[i]), lengths, capacity)


def breed(lengths: list[int], capacity: int, seed: list[int], migrant: list[list[int]] | None) -> list[list[int]]:
    """The best packing that an island finds in one epoch. It ends at once when no packing
    could have fewer bins."""
    rng = np.random.default_rng(seed)
    least = -(-sum(lengths) // capacity)
    longest_first = sorted(range(len(lengths)), key=lambda i: -lengths[i])
    population = [migrant] if migrant else []
    while len(population) < PARENTS:
        # After the longest-first order, variants of it with some noise in the lengths.
        order = longest_first if not population else np.argsort(
            -np.array(lengths) * rng.uniform(0.8, 1.0, len(lengths)), kind="stable").tolist()
        population.append(best_fit([], order, lengths, capacity))
        if len(population[-1]) <= least:
            return population[-1]
    population.sort(key=lambda bins: -fitness(bins, lengths, capacity))
    for _ in range(CHILDREN):
        if len(population[0]) <= least:
            break
        mother, father = (population[k] for k in rng.permutation(PARENTS)[:2])
        population[-1] = cross(mother, father, lengths, capacity, rng)
        population.sort(key=lambda bins: -fitness(bins, lengths, capacity))
    return population[0]


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` of 1 to ``capacity``.

    A sequence's rows follow each other without gaps from offset 0. Every row is packed,
    repeated ones too.
    """
    pieces = stable(pieces).withColumn("row", F.monotonically_increasing_id())
    full = pieces.filter(F.col("length") == capacity).select(
        "*", (-1 - F.col("row")).alias("sequence_id"), F.lit(0).cast("bigint").alias("offset"))
    rest = pieces.filter(F.col("length") < capacity)
    total = rest.agg(F.count("*").alias("n"), F.coalesce(F.sum("length"), F.lit(0)).alias("tokens")).first()
    blocks = 1 + int(max(total.n / BLOCK_PIECES, total.tokens / capacity / BLOCK_SEQUENCES))
    tasks = min(blocks * ISLANDS, max(int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1))
    items = stable(rest.groupBy(F.pmod(F.xxhash64("row"), F.lit(blocks)).alias("block"))
                   .agg(F.collect_list(F.struct("row", F.col("length").cast("int").alias("length"))).alias("items")))

    def epoch(batch: pd.DataFrame) -> pd.DataFrame:
        out = []
        for block, island, number, lengths, migrant in zip(*(batch[c] for c in ("block", "island", "epoch", "lengths", "migrant"))):
            lengths = lengths.tolist()
            start = None
            if migrant is not None:
                start = [[] for _ in range(max(migrant) + 1)]
                for item, bin in enumerate(migrant):
                    start[bin].append(item)
            bins = breed(lengths, capacity, [block, island, number], start)
            places = np.zeros((2, len(lengths)), int)
            for k, bin in enumerate(bins):
                places[0, bin] = k
                places[1, bin] = np.cumsum([0, *(lengths[i] for i in bin[:-1])])
            out.append((places[0].tolist(), places[1].tolist(), fitness(bins, lengths, capacity)))
        return pd.DataFrame(out, columns=["bins", "offsets", "fitness"])

    def epochs(batches):
        for batch in batches:
            yield pd.concat([batch[["block", "island"]], epoch(batch)], axis=1)

    islands = items.select("block", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"),
                           F.col("items.length").alias("lengths"))
    best = None
    for number in range(EPOCHS):
        if best is None:
            start = islands.withColumn("migrant", F.lit(None).cast("array<int>"))
        else:
            start = islands.join(best.select("block", ((F.col("island") + 1) % ISLANDS).alias("island"),
                                             F.col("bins").alias("migrant")), ["block", "island"])
        best = stable(start.withColumn("epoch", F.lit(number)).repartition(tasks, "block", "island").mapInPandas(
            epochs, "block bigint, island int, bins array<int>, offsets array<int>, fitness double"))
    chosen = best.groupBy("block").agg(F.max_by(F.struct("bins", "offsets"), F.struct("fitness", "island")).alias("best"))
    placed = (items.join(chosen, "block")
              .select("block", F.explode(F.arrays_zip("items.row", "best.bins", "best.offsets")).alias("x"))
              .select(F.col("x.row").alias("row"), (F.shiftleft("block", 32) + F.col("x.bins")).alias("sequence_id"),
                      F.col("x.offsets").cast("bigint").alias("offset")))
    return rest.join(placed, "row").unionByName(full).drop("row")


def packed_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Where the pieces of every document lie in the training sequences. ``tokenizer``
    defaults to word_bpe_49k.json in the folder that TOKENIZER_DIR names."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(token_pieces(documents(spark, folder), tokenizer))
