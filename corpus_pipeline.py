"""Turns the documents table into packed training sequences.

Each stage takes (session, documents, folder of tables) and works on all that the one
before it kept. ``run`` writes every stage's result to the shared folder and goes on from
there, so a lost executor costs one stage's work at most. A stage's result is removed once
the next one is written, so that only the last stays.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm import language_id, line_dedup, mixing, near_duplicates, packing
from ledgerloom.llm.common import documents
from ledgerloom.session import shared_dir


def nested(docs: DataFrame) -> DataFrame:
    """doc_id and text, with all other columns in one, so that none clashes with columns
    that a stage adds."""
    return docs.select("doc_id", "text", F.struct(*(c for c in docs.columns if c != "text")).alias("rest"))


def restored(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """``rows`` with the columns of ``docs`` again."""
    return rows.select(*(F.col("text") if c == "text" else F.col("rest")[c].alias(c) for c in docs.columns))


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language can be told; those without a letter go. The probability of
    the likeliest language sets no limit: it is low for short texts, not for strange ones."""
    found = language_id.predict(nested(docs), language_id.train(docs))
    return restored(found.filter(F.col("language.code") != language_id.UNKNOWN), docs)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that at least three share; the last one keeps them.
    ``n_chars`` follows the text."""
    rows = restored(line_dedup.drop_repeated_lines(nested(docs), line_dedup.LineIndex.build(docs)), docs)
    return rows.withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns) if "n_chars" in docs.columns else rows


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates: that with the smallest doc_id, or any
    if none has one. Documents without a doc_id, or with that of others, are judged by their
    texts like all others."""
    path = f"{shared_dir(spark).rstrip('/')}/ledgerloom/rows-{uuid.uuid4().hex}"
    # Written out, since the numbers differ whenever Spark cuts the rows differently.
    nested(docs).withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    rows = spark.read.parquet(path)
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    groups = near_duplicates.near_duplicate_groups(rows.select(place.alias("doc_id"), "text"), shingle_words=3, max_bits=2)
    first = groups.filter("doc_id.row = component_id.row").select("doc_id.row")
    return restored(rows.join(first, "row", "left_semi"), docs)


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mix(docs)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Places of all documents in sequences of at most 4096 tokens."""
    return packing.pack(packing.token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))


STAGES = [
    ("language ID", known_language),
    ("line dedup", without_repeated_lines),
    ("SimHash near-dedup", without_near_duplicates),
    ("mixing", mixed),
    ("packing", packed),
]


def remove(spark: SparkSession, path: str) -> None:
    """Remove a folder from the store that Spark reads it from."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(where, True)


def run(spark: SparkSession, folder: str) -> DataFrame:
    base = f"{shared_dir(spark).rstrip('/')}/ledgerloom/corpus-{uuid.uuid4().hex}"
    docs = documents(spark, folder)
    for number, (_, stage) in enumerate(STAGES):
        path = f"{base}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        if number:
            remove(spark, f"{base}/{number - 1}")
        docs = spark.read.parquet(path)
    return docs
