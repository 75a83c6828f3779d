"""Document fingerprints by content-defined chunking.

A text is cut where a rolling hash of its last 32 bytes has some zero bits, so an edit
changes only the chunks around it, wherever they then lie. The fingerprint is the set of
the chunks' digests and lengths.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.llm.common import documents

# Chunk lengths in bytes. Up to NORMAL a cut needs HARD zero bits, beyond it only EASY
# ones, which draws lengths towards NORMAL.
SHORTEST, NORMAL, LONGEST = 16, 64, 255
HARD, EASY = 7, 5
GEAR = np.array([xxhash.xxh32_intdigest(bytes([x]), seed=1) for x in range(256)], np.uint32)


def cuts(data: bytes) -> list[int]:
    """Ends of the chunks of ``data``, ascending."""
    easy: list[int] = []
    hard: list[int] = []
    for start in range(0, len(data), 1 << 20):
        before = min(start, 31)
        hashes = GEAR[np.frombuffer(data, np.uint8, min(len(data) - start, 1 << 20) + before, start - before)]
        for width in (1, 2, 4, 8, 16):  # doubles the number of bytes that a hash covers
            hashes[width:] += hashes[:-width] << np.uint32(width)
        hashes = hashes[before:]
        found = np.flatnonzero(hashes < 1 << (32 - EASY))
        easy += (found + start + 1).tolist()
        hard += (found[hashes[found] < 1 << (32 - HARD)] + start + 1).tolist()
    ends, at = [], 0
    while at < len(data):
        k = bisect_left(hard, at + SHORTEST)
        if k == len(hard) or hard[k] > at + NORMAL:
            k, end = bisect_right(easy, at + NORMAL), min(at + LONGEST, len(data))
            at = min(easy[k], end) if k < len(easy) else end
        else:
            at = hard[k]
        ends.append(at)
    return ends


def fingerprint(text: str) -> np.ndarray:
    """The distinct chunks of a text, ascending: 56 bits of digest, then 8 of length."""
    data = text.encode("utf-8", "surrogatepass")
    ends = cuts(data)
    starts = [0, *ends[:-1]]
    digests = np.array([xxhash.xxh3_64_intdigest(data[a:b]) for a, b in zip(starts, ends)], np.uint64)
    lengths = np.array(ends, np.uint64) - np.array(starts[:len(ends)], np.uint64)
    return np.unique(digests << np.uint64(8) | lengths)


def as_text(chunks: np.ndarray) -> str:
    """16 hexadecimal digits for each chunk."""
    return chunks.astype(">u8").tobytes().hex()


def containment(chunks: np.ndarray, other: np.ndarray) -> float:
    """Share of the bytes of the first fingerprint's chunks that the second has too; an
    empty text is contained in an empty one only."""
    if not len(chunks):
        return float(not len(other))
    common = np.intersect1d(chunks, other, assume_unique=True)
    return float((common & np.uint64(255)).sum() / (chunks & np.uint64(255)).sum())


def with_next(docs: DataFrame) -> DataFrame:
    """Deal documents out so that each partition can be read in descending order of doc_id
    and ends with a copy of the document that comes after it (``ahead`` is true).

    The last document is followed by the first. Null ids come last; rows with the same id
    are ordered by text. Only the ids are read to find the bounds of the partitions, and
    each text moves once.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"),
                       F.coalesce(F.col("doc_id").cast("double"), F.lit(float("-inf"))).alias("place"))
    inner = rows.filter("doc_id is not null").approxQuantile(
        "place", [i / parts for i in range(1, parts)], 0.1 / parts) if parts > 1 else []
    splits = [float("-inf"), *sorted(set(inner)), float("inf")]
    if len(splits) > 2:
        rows = Bucketizer(splits=splits, inputCol="place", outputCol="part").transform(rows)
    else:
        rows = rows.withColumn("part", F.lit(0.0))
    # One row for each partition: its first document also goes to the one read before it.
    firsts = rows.groupBy("part").agg(F.max("place").alias("place"))
    order = Window.orderBy("part")
    firsts = firsts.select("place", F.coalesce(F.lead("part").over(order), F.min("part").over(Window.partitionBy()))
                           .alias("before"))
    return (rows.join(F.broadcast(firsts), "place", "left")
            .select("doc_id", "text", "place", F.posexplode(F.when(F.col("before").isNull(), F.array("part"))
                                                            .otherwise(F.array("part", "before"))).alias("ahead", "part"))
            .withColumn("ahead", F.col("ahead") == 1)
            .repartitionById(len(splits) - 1, F.col("part").cast("int"))
            .sortWithinPartitions("ahead", F.desc("place"), F.desc("doc_id"), "text"))


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprint every text, and the text that results when the last half of its
    characters gives way to the first as many (or all) of the next document's; with the
    containment of the fingerprint in the edited text's and in the next document's."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            out = []
            for doc_id, text, ahead in zip(batch["doc_id"], batch["text"], batch["ahead"]):
                chunks = fingerprint(text)
                if held:
                    last_id, last, last_chunks = held
                    half = len(last) // 2
                    edited = last[:len(last) - half] + text[:half]
                    edited_chunks = fingerprint(edited)
                    out.append((last_id, len(last), hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest(),
                                as_text(last_chunks), as_text(edited_chunks),
                                containment(last_chunks, edited_chunks), containment(last_chunks, chunks)))
                held = None if ahead else (doc_id, text, chunks)
                if ahead:
                    break
            yield pd.DataFrame(out, columns=["doc_id", "n_chars", "edited_sha256", "fingerprint",
                                             "edited_fingerprint", "near_edited", "near_next"])

    return with_next(docs).select("doc_id", "text", "ahead").mapInPandas(
        compare, "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, "
                 "edited_fingerprint string, near_edited double, near_next double")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and its edited text."""
    return compare_with_next(documents(spark, folder))
