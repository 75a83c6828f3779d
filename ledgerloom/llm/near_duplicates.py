"""Near-duplicate documents by SimHash.

Texts whose 64-bit fingerprints differ in few bits are linked. Vantage-point trees find
the pairs: a tree's node parts the fingerprints by their Hamming distance to one of them,
at a radius. Two fingerprints that are close to each other have similar distances to that
point, so only those just inside the radius can have partners outside. They go to both
parts, and every pair meets in some leaf. Fingerprints that crowd around one centre, which
no radius parts, are dealt out by blocks of equal bits instead.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ledgerloom.llm.common import documents, per_text
from ledgerloom.llm.components import connected_components
from ledgerloom.operators.ordering import stable

SEED = 42
SHARD = 50_000  # fingerprints that one task searches, about
SAMPLE = 20_000  # fingerprints that shape the shards
LEAF = 256
WIDTH = 1 << 14  # fingerprints that LEAF others are compared with at once


def simhash(text: str, shingle_words: int) -> int:
    """Fingerprint of a text: each bit is the majority's among the hashes of its shingles.

    Words are parted by ASCII white space, A-Z counts as a-z, and shingles that occur
    again count again. A text with fewer words is one shingle; one without words has
    fingerprint 0.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    shingles = zip(*(words[k:] for k in range(shingle_words))) if len(words) >= shingle_words else [words]
    hashes = np.fromiter(map(xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), np.uint64)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 14):
        bits = np.unpackbits(hashes[start:start + (1 << 14)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += np.add.reduce(bits, axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def with_fingerprint(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Add ``simhash``, a bigint with the fingerprint's bits; nulls count as empty texts. A
    column of that name is replaced."""

    def batch(texts: list[str]) -> pd.DataFrame:
        return pd.DataFrame({"bits": np.array([simhash(x, shingle_words) for x in texts], np.uint64).view(np.int64)})

    return (docs.withColumn("simhash", per_text(batch, "bits bigint")(F.col("text")))
            .withColumn("simhash", F.col("simhash.bits")))


def part(points: np.ndarray, vantage: np.uint64, radius: int, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Which points a node's inner and outer part hold. A pair with one point inside and
    one outside differs by at most ``max_bits`` only if the inner one lies that close to
    the radius; it then is in the outer part too."""
    distance = np.bitwise_count(points ^ vantage).astype(int)
    return distance <= radius, distance > radius - max_bits


def best_node(points: np.ndarray, max_bits: int) -> tuple[np.uint64, int] | None:
    """Vantage point and radius that leave the smallest larger part; None if no choice
    shrinks it by a tenth."""
    best, node = 0.9 * len(points), None
    for vantage in points[:: max(1, len(points) // 8)][:8]:
        counts = np.bincount(np.bitwise_count(points ^ vantage), minlength=65)
        inner = np.cumsum(counts)
        outer = len(points) - np.concatenate((np.zeros(max_bits, int), inner))[:65]
        larger = np.maximum(inner, outer)
        if larger.min() < best:
            best, node = larger.min(), (vantage, int(larger.argmin()))
    return node


def block_masks(max_bits: int) -> list[np.uint64]:
    """Masks of which one at least covers only equal bits of any two points that differ by
    at most ``max_bits``: of that many blocks and two more, two are equal."""
    blocks = [sum(1 << int(bit) for bit in bits) for bits in np.array_split(np.arange(64), max_bits + 2)]
    return [np.uint64(a | b) for a, b in combinations(blocks, 2)]


def by_blocks(points: np.ndarray, max_bits: int, size: int) -> list[np.ndarray]:
    """Parts of about ``size`` points, more only if more are equal in two blocks. Every
    close pair meets in one of them."""
    found = []
    for mask in block_masks(max_bits):
        order = np.argsort(points & mask)
        same = (points & mask)[order]
        found += np.split(points[order], np.unique(np.searchsorted(same, same[::size]))[1:])
    return found


def leaves(points: np.ndarray, max_bits: int, size: int) -> list[np.ndarray]:
    """The leaves of a vantage-point tree over distinct points."""
    found, todo = [], [points]
    while todo:
        points = todo.pop()
        node = best_node(points, max_bits) if len(points) > size else None
        if node is not None:
            todo += [points[x] for x in part(points, *node, max_bits)]
        elif len(points) > 16 * size:
            found += by_blocks(points, max_bits, size)
        else:
            found.append(points)
    return found


def leaf_links(points: np.ndarray, max_bits: int) -> list[tuple[np.ndarray, np.uint64]]:
    """(points, first point) of each cluster in a leaf: all that chains of close points
    connect."""
    crowded = np.concatenate([
        sum((np.bitwise_count(points[k:k + LEAF, None] ^ points[j:j + WIDTH]) <= max_bits).sum(axis=1)
            for j in range(0, len(points), WIDTH)) > 1
        for k in range(0, len(points), LEAF)])
    rest, found = points[crowded], []
    while len(rest):
        first, rest = rest[0], rest[1:]
        reached, cluster = [first], []
        while reached:
            close = np.bitwise_count(rest ^ reached.pop()) <= max_bits
            if close.any():
                cluster.append(rest[close])
                reached.extend(rest[close])
                rest = rest[~close]
        found.append((np.concatenate(cluster), first))
    return found


def close_links(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a``, ``b`` that connect exactly those of the distinct values of ``simhash``
    that chains of pairs with at most ``max_bits`` different bits connect.

    The upper levels of the tree are laid out on a sample of about SAMPLE fingerprints and
    deal all fingerprints out to shards; each shard then grows its own lower levels. A
    part that no node shrinks gets several shards for each mask of bit blocks, and points
    that are equal under a mask share one.
    """
    total = fingerprints.count()
    share = min(1.0, SAMPLE / max(total, 1))
    sample = np.sort(np.array([row[0] for row in fingerprints.filter(
        F.pmod(F.xxhash64("simhash"), F.lit(1_000_003)) <= int(1_000_003 * share)).collect()], np.int64)).view(np.uint64)
    np.random.default_rng(0).shuffle(sample)
    nodes: list[tuple[np.uint64, int, int, int]] = []  # vantage point, radius, inner and outer node
    shards = 0
    masks = block_masks(max_bits)
    spread: dict[int, int] = {}  # first shard of a part that is dealt out by blocks: shards for each mask

    def grow(points: np.ndarray) -> int:
        """Add the tree over a part of the sample; returns its node, or minus its first shard."""
        nonlocal shards
        node = best_node(points, max_bits) if len(points) > SHARD * share else None
        if node is None:
            first = shards + 1
            if len(points) > 2 * SHARD * share:
                spread[first] = -int(-len(points) // (SHARD * share))
            shards += len(masks) * spread[first] if first in spread else 1
            return -first
        at = len(nodes)
        nodes.append((*node, 0, 0))
        inner, outer = part(points, *node, max_bits)
        nodes[at] = (*node, grow(points[inner]), grow(points[outer]))
        return at

    root = grow(sample)

    def shards_of(values: pd.Series) -> pd.Series:
        points = values.to_numpy(np.int64).view(np.uint64)
        out: list[list[int]] = [[] for _ in points]
        todo = [(root, np.arange(len(points)))]
        while todo:
            at, rows = todo.pop()
            if -at in spread:
                for k, mask in enumerate(masks):
                    # A hash of all bits under the mask.
                    mixed = ((points[rows] & mask) % np.uint64(4_294_967_291) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)
                    for row, shard in zip(rows, (mixed % np.uint64(spread[-at])).tolist()):
                        out[row].append(-at + k * spread[-at] + shard)
            elif at < 0:
                for row in rows:
                    out[row].append(-at)
            else:
                vantage, radius, *below = nodes[at]
                todo += [(k, rows[x]) for k, x in zip(below, part(points[rows], vantage, radius, max_bits))]
        return pd.Series(out)

    def search(shard: pd.DataFrame) -> pd.DataFrame:
        points = shard["simhash"].to_numpy(np.int64).view(np.uint64)
        clusters = [x for leaf in leaves(points, max_bits, LEAF) for x in leaf_links(leaf, max_bits)]
        a = np.concatenate([np.zeros(0, np.uint64), *(x for x, _ in clusters)])
        b = np.repeat(np.array([x for _, x in clusters], np.uint64), [len(x) for x, _ in clusters])
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)}).drop_duplicates()

    shards_of.__annotations__ = {"values": pd.Series, "return": pd.Series}
    return (fingerprints.select("simhash", F.explode(F.pandas_udf(shards_of, "array<int>")("simhash")).alias("shard"))
            .groupBy("shard").applyInPandas(search, "a bigint, b bigint"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """doc_id, ``simhash`` and ``component_id``, the smallest doc_id that links reach from a
    document, for every row of ``docs``. Documents without words are linked like any
    others. Only fingerprints are compared, each distinct one once."""
    hashed = stable(with_fingerprint(docs.select("doc_id", "text"), shingle_words).select("doc_id", "simhash"))
    distinct = stable(hashed.groupBy("simhash").agg(F.min("doc_id").alias("first_doc")))
    linked = connected_components(close_links(distinct, max_bits))
    own = distinct.join(linked.withColumnRenamed("node", "simhash"), "simhash", "left").withColumn(
        "component", F.coalesce("component", "simhash"))
    first = own.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    return hashed.join(own.join(first, "component").select("simhash", "component_id"), "simhash")


def document_groups(spark: SparkSession, folder: str, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicate_groups(documents(spark, folder), shingle_words, max_bits).select(
        "doc_id", F.lpad(F.lower(F.hex("simhash")), 16, "0").alias("fingerprint"), "component_id")
