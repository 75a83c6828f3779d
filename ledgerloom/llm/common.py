"""Helpers that the corpus operators share."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.session import shared_dir
from ledgerloom.sources.tables import load

# The white space that separates words: space, tab, newline, vertical tab, form feed,
# carriage return. A word is any run of other characters.
SPACE = " \t\n\x0b\x0c\r"


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "documents")


def numbered(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` as ``d``, with a number ``row`` of its own. The rows are written
    to the cluster's shared folder, since the numbers differ whenever Spark cuts rows
    differently; ids won't do, as some rows may lack one or share it."""
    path = f"{shared_dir(docs.sparkSession).rstrip('/')}/ledgerloom/rows-{uuid.uuid4().hex}"
    rows = docs.select(F.struct(*docs.columns).alias("d"), F.monotonically_increasing_id().alias("row"))
    rows.write.parquet(path)
    return docs.sparkSession.read.schema(rows.schema).parquet(path)


def held_out(doc_id: Column) -> Column:
    """True for the quarter of documents that models never learn labels from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def per_text(function: Callable[[Iterable[str]], pd.DataFrame], schema: str) -> Callable[[Column], Column]:
    """A column function from texts to structs, computed in Arrow batches.

    ``function`` gets a batch of texts, nulls as empty texts, and returns one row for
    each. The result is marked as not deterministic so that a filter on it does not make
    Spark compute it a second time.
    """

    def batches(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            yield function(["" if text is None else text for text in batch])

    # The annotations choose the kind of function; they are set here as objects because
    # this module keeps its own annotations as text.
    batches.__annotations__ = {"texts": Iterator[pd.Series], "return": Iterator[pd.DataFrame]}
    return F.pandas_udf(batches, schema).asNondeterministic()


def sampled(rows: DataFrame, key: str, at_most: int) -> DataFrame:
    """About ``at_most`` rows (all, if there are fewer), chosen by a hash of ``key``, so
    that every run over the same rows takes the same ones."""
    total = rows.count()
    if total <= at_most:
        return rows
    return rows.filter(F.pmod(F.xxhash64(key), F.lit(1_000_003)) < int(1_000_003 * at_most / total))


def pieces(text: str, overlap: int, size: int = 1 << 20) -> Iterator[str]:
    """A text in pieces of ``size`` characters, each with the first ``overlap``
    characters of the next, so that arrays over one piece stay small and every run of
    ``overlap + 1`` characters lies in exactly one piece."""
    for start in range(0, max(len(text) - overlap, 1), size):
        yield text[start:start + size + overlap]
