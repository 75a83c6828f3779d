"""Removal of lines that many documents share, with an index that can take documents in
and give them up again.

The index holds, for every line long enough to matter, an exact count of the documents
that have it and the last of them. In front of these counts stand cuckoo filters, one for
each shard of the lines' digests, with the lines that are repeated. A filter answers for
most lines without a look at the counts, and unlike a Bloom filter it can forget one.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.common import SPACE, documents, per_text
from ledgerloom.operators.ordering import stable

SHORTEST = 20  # characters; shorter lines are never removed
SHARD_LINES = 100_000  # repeated lines in one filter, about
FILTER_BYTES = 64 << 20  # filters up to this size in all are sent to every task
GROUP_LINES = 1_000_000  # lines that ask one filter in one task, about


def line_key(line: str) -> bytes | None:
    """Digest of a line without the white space around it and with A-Z in lower case;
    None for short lines."""
    line = line.strip(SPACE)
    if len(line) < SHORTEST:
        return None
    return xxhash.xxh3_128_digest(line.encode("utf-8", "surrogatepass").lower())


class CuckooFilter:
    """A set of digests that may find a digest that it does not hold, but never misses
    one that it does. Each table has buckets of four 16-bit fingerprints; a fingerprint
    lies in one of two buckets. When a table is full, another of twice its size follows."""

    def __init__(self, tables: Iterable[bytes] = ()):
        self.tables = [np.frombuffer(x, np.uint16).reshape(-1, 4).copy() for x in tables]

    def places(self, keys: Iterable[bytes], table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        words = np.frombuffer(b"".join(keys), np.uint64).reshape(-1, 2)
        marks = np.maximum(words[:, 1] & np.uint64(0xFFFF), np.uint64(1))
        last = np.uint64(len(table) - 1)
        first = words[:, 0] & last
        return marks.astype(np.uint16), first, first ^ (marks * np.uint64(0x5BD1E995) & last)

    def contains(self, keys: list[bytes]) -> np.ndarray:
        found = np.zeros(len(keys), bool)
        for table in self.tables:
            marks, first, second = self.places(keys, table)
            found |= (table[first] == marks[:, None]).any(axis=1) | (table[second] == marks[:, None]).any(axis=1)
        return found

    def insert(self, key: bytes) -> None:
        if not self.tables or not self._place(self.tables[-1], key):
            self.tables.append(np.zeros((2 * len(self.tables[-1]) if self.tables else 64, 4), np.uint16))
            self._place(self.tables[-1], key)

    def _place(self, table: np.ndarray, key: bytes, moves: int = 200) -> bool:
        marks, first, second = (int(x[0]) for x in self.places([key], table))
        mark, at, path = marks, first, []
        for bucket in (first, second):
            if len(free := np.flatnonzero(table[bucket] == 0)):
                table[bucket, free[0]] = mark
                return True
        for move in range(moves):  # push another fingerprint on to its other bucket
            slot = (mark + move) % 4
            path.append((at, slot, int(table[at, slot])))
            mark, table[at, slot] = int(table[at, slot]), mark
            at ^= mark * 0x5BD1E995 & (len(table) - 1)
            if len(free := np.flatnonzero(table[at] == 0)):
                table[at, free[0]] = mark
                return True
        for bucket, slot, old in reversed(path):
            table[bucket, slot] = old
        return False

    def delete(self, key: bytes) -> None:
        """Forget a digest that was inserted before.

        Digests that share a fingerprint and a bucket in one table share them in all smaller
        tables too, but not in larger ones. So the largest table that has the fingerprint
        gives it up; what then stays still stands for the other digest.
        """
        for table in reversed(self.tables):
            marks, first, second = (int(x[0]) for x in self.places([key], table))
            for bucket in (first, second):
                if len(found := np.flatnonzero(table[bucket] == marks)):
                    table[bucket, found[0]] = 0
                    return


def document_lines(docs: DataFrame) -> DataFrame:
    """doc_id and ``keys``, the digests of a document's lines, each once."""

    def keys(texts: list[str]) -> pd.DataFrame:
        return pd.DataFrame({"keys": [list({key for line in text.split("\n") if (key := line_key(line))})
                                      for text in texts]})

    return docs.select("doc_id", per_text(keys, "keys array<binary>")(F.col("text")).alias("found")).select(
        "doc_id", "found.keys")


@dataclass
class LineIndex:
    """lines: doc_id, keys. counts: key, n_docs, last_doc. filters: shard, tables. A change
    returns a new index and leaves the old one valid. Null doc_ids are not indexed, and
    rows that share a doc_id are one document."""

    lines: DataFrame
    counts: DataFrame
    filters: DataFrame
    shards: int
    at_least: int

    @classmethod
    def build(cls, docs: DataFrame, at_least: int = 3) -> LineIndex:
        """Index all of ``docs``; lines count as repeated from ``at_least`` documents on."""
        lines = stable(document_lines(docs.filter("doc_id is not null")))
        counts = stable(cls.count(lines.select("doc_id", F.explode("keys").alias("key"))))
        repeated = counts.filter(F.col("n_docs") >= at_least)
        none = docs.sparkSession.createDataFrame([], "shard bigint, tables array<binary>")
        index = cls(lines, counts, none, 1 + repeated.count() // SHARD_LINES, at_least)
        return index._updated(lines, counts, repeated.select("key", F.lit(True).alias("added")))

    @staticmethod
    def count(keys: DataFrame) -> DataFrame:
        """Documents with each key and the last of them, from rows of doc_id and ``key``."""
        return keys.groupBy("key").agg(
            F.count_distinct("doc_id").alias("n_docs"), F.max("doc_id").alias("last_doc"))

    def shard(self, key: str) -> Column:
        return F.conv(F.substring(F.hex(key), 1, 8), 16, 10).cast("bigint") % self.shards

    def _updated(self, lines: DataFrame, counts: DataFrame, changes: DataFrame) -> LineIndex:
        """The index with new lines and counts, after its filters took in or gave up the
        lines in ``changes``."""

        def update(old: pd.DataFrame, new: pd.DataFrame) -> pd.DataFrame:
            held = CuckooFilter(old["tables"].iloc[0] if len(old) else ())
            for key, added in zip(new["key"], new["added"]):
                (held.insert if added else held.delete)(key)
            shard = (old if len(old) else new)["shard"].iloc[0]
            return pd.DataFrame({"shard": [shard], "tables": [[x.tobytes() for x in held.tables]]})

        filters = (self.filters.groupBy("shard")
                   .cogroup(changes.withColumn("shard", self.shard("key")).groupBy("shard"))
                   .applyInPandas(update, "shard bigint, tables array<binary>"))
        return LineIndex(lines, counts, stable(filters), self.shards, self.at_least)

    def _recounted(self, lines: DataFrame, touched: DataFrame, recounted: DataFrame) -> LineIndex:
        """The index over ``lines``, with new counts for the lines in ``touched``. Those that
        no document has any more are not in ``recounted``."""
        counts = stable(self.counts.join(touched, "key", "left_anti").unionByName(recounted))
        is_repeated = F.coalesce(F.col("n_docs"), F.lit(0)) >= self.at_least
        before = touched.join(self.counts, "key", "left").select("key", is_repeated.alias("before"))
        after = touched.join(recounted, "key", "left").select("key", is_repeated.alias("added"))
        changes = before.join(after, "key").filter("before != added").select("key", "added")
        repeated = counts.filter(F.col("n_docs") >= self.at_least)
        shards = 1 + repeated.count() // SHARD_LINES
        if shards < 2 * self.shards:
            return self._updated(lines, counts, changes)
        # The filters have outgrown their tasks: begin anew with more of them.
        anew = LineIndex(lines, counts, self.filters.limit(0), shards, self.at_least)
        return anew._updated(lines, counts, repeated.select("key", F.lit(True).alias("added")))

    def insert(self, docs: DataFrame) -> LineIndex:
        """Take in documents. Those whose ids the index holds already are left out, so doing it
        twice changes nothing; to replace a document, delete it first."""
        fresh = docs.filter("doc_id is not null").join(self.lines.select("doc_id"), "doc_id", "left_anti")
        new = stable(document_lines(fresh))
        added = stable(self.count(new.select("doc_id", F.explode("keys").alias("key"))))
        # No document is counted twice, so the old counts of these lines and the new ones add up.
        both = self.counts.join(added, "key", "left_semi").unionByName(added).groupBy("key").agg(
            F.sum("n_docs").alias("n_docs"), F.max("last_doc").alias("last_doc"))
        return self._recounted(self.lines.unionByName(new), added.select("key"), stable(both))

    def delete(self, doc_ids: DataFrame) -> LineIndex:
        """Give up the documents with these ids, as if they had never been inserted."""
        ids = doc_ids.select("doc_id")
        touched = stable(self.lines.join(ids, "doc_id", "left_semi").select(F.explode("keys").alias("key")).distinct())
        rest = stable(self.lines.join(ids, "doc_id", "left_anti"))
        # The last document with a line may be gone, so these lines are counted from the rest.
        own = rest.select("doc_id", F.explode("keys").alias("key")).join(touched, "key", "left_semi")
        return self._recounted(rest, touched, stable(self.count(own)))

    def repeated_lines(self) -> DataFrame:
        """doc_id and ``drop``: digests of the lines that a document must lose, which are
        the repeated ones, except in the largest doc_id that has them.

        The filters first sort out lines that are not repeated; the exact counts decide on the
        rest. Filters of up to FILTER_BYTES in all are sent to every task. Beyond that, each
        shard's lines go to its own filter, in groups of about GROUP_LINES, so that a shard
        with very frequent lines is split.
        """
        size = self.filters.select(F.sum(F.aggregate("tables", F.lit(0), lambda n, x: n + F.length(x)))).first()[0]
        keys = self._found_by_all_filters() if (size or 0) <= FILTER_BYTES else self._found_by_own_filter()
        repeated = self.counts.filter(F.col("n_docs") >= self.at_least)
        return (keys.join(repeated, "key")
                .filter("doc_id != last_doc").groupBy("doc_id").agg(F.collect_set("key").alias("drop")))

    def _found_by_all_filters(self) -> DataFrame:
        """doc_id and ``key`` of the lines that the filters, sent to every task, find."""
        shards = self.shards
        shared = self.lines.sparkSession.sparkContext.broadcast(
            {row.shard: [bytes(x) for x in row.tables] for row in self.filters.collect()})

        def maybe_repeated(keys: pd.Series) -> pd.Series:
            every = [key for row in keys for key in row]
            owner = np.frombuffer(b"".join(every), ">u4").reshape(-1, 4)[:, 0] % shards
            found = np.zeros(len(every), bool)
            for shard, tables in shared.value.items():
                own = np.flatnonzero(owner == shard)
                found[own] = CuckooFilter(tables).contains([every[i] for i in own])
            ends = np.cumsum([0, *map(len, keys)])
            return pd.Series([[every[i] for i in a + np.flatnonzero(found[a:b])] for a, b in zip(ends, ends[1:])])

        maybe_repeated.__annotations__ = {"keys": pd.Series, "return": pd.Series}
        found = F.pandas_udf(maybe_repeated, "array<binary>").asNondeterministic()
        return self.lines.select("doc_id", F.explode(found("keys")).alias("key"))

    def _found_by_own_filter(self) -> DataFrame:
        """doc_id and ``key`` of the lines that their shard's filter finds."""
        sizes = self.counts.groupBy(self.shard("key").alias("shard")).agg(F.sum("n_docs").alias("n"))
        groups = stable(sizes.select("shard", F.ceil(F.col("n") / GROUP_LINES).cast("bigint").alias("groups")))
        id_type = self.lines.schema["doc_id"].dataType.simpleString()
        # The group of a line follows from its document, so that one line's copies spread out.
        lines = (self.lines.select("doc_id", F.explode("keys").alias("key")).withColumn("shard", self.shard("key"))
                 .join(F.broadcast(groups), "shard")
                 .withColumn("part", F.pmod(F.xxhash64("doc_id"), F.col("groups"))).drop("groups"))
        filters = (self.filters.join(groups, "shard")
                   .select("shard", "tables", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("groups") - 1)).alias("part")))

        def ask(held: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
            if not len(held) or not len(asked):
                return asked.iloc[:0][["doc_id", "key"]]
            return asked.loc[CuckooFilter(held["tables"].iloc[0]).contains(list(asked["key"])), ["doc_id", "key"]]

        return filters.groupBy("shard", "part").cogroup(lines.groupBy("shard", "part")).applyInPandas(
            ask, f"doc_id {id_type}, key binary")


def drop_repeated_lines(docs: DataFrame, index: LineIndex) -> DataFrame:
    """Remove the lines that ``index`` finds repeated from the ``text`` of its documents.

    Adds ``n_lines`` (before) and ``n_dropped``; columns of these names are replaced. A
    null text becomes an empty one, which is one empty line. Rows with a null doc_id keep
    all their lines.
    """

    def rewrite(texts: pd.Series, drops: pd.Series) -> pd.DataFrame:
        out = []
        for text, drop in zip(texts, drops):
            if drop is None:
                out.append((None, 0))
                continue
            lines, gone = text.split("\n"), set(drop)
            kept = [line for line in lines if line_key(line) not in gone]
            out.append(("\n".join(kept), len(lines) - len(kept)))
        return pd.DataFrame(out, columns=["text", "n"])

    rewrite.__annotations__ = {"texts": pd.Series, "drops": pd.Series, "return": pd.DataFrame}
    others = [F.col("d")[c].alias(c) for c in docs.columns if c not in ("text", "n_lines", "n_dropped")]
    text = F.coalesce("d.text", F.lit(""))
    # Only documents that lose lines send their text to Python.
    changed = F.pandas_udf(rewrite, "text string, n bigint").asNondeterministic()(
        F.when(F.col("drop").isNotNull(), text), "drop")
    return (docs.select(F.struct(*docs.columns).alias("d"), F.col("doc_id").alias("id"))
            .join(index.repeated_lines().withColumnRenamed("doc_id", "id"), "id", "left")
            .select("d", changed.alias("new"))
            .select(*others, F.coalesce("new.text", text).alias("text"),
                    (F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit(""))) + 1).cast("bigint").alias("n_lines"),
                    F.col("new.n").alias("n_dropped")))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Line counts of every document and a digest of what stays of it."""
    docs = documents(spark, folder).select("doc_id", "text")
    return drop_repeated_lines(docs, LineIndex.build(docs)).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
