"""Scans of documents for credentials, with a ledger of what was scanned before.

A text is a blob, addressed by its SHA-256, and a document is a path that leads to one, as
an earlier version of it was. A blob is scanned once for each version of the rules, however
many documents hold it and however often the scan runs; findings then reach all of its
documents by the address.
"""

from __future__ import annotations

import re
import uuid

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ledgerloom.llm.common import documents, per_text
from ledgerloom.session import shared_dir

# Kind, pattern, group whose length counts, and its least length. The first three are the
# base kinds; a match that is too short is dropped with all that it covers.
RULES = (
    ("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 8),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
    ("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----[^-]*(?:-(?!----)[^-]*)*-----END [A-Z ]*PRIVATE KEY-----", 0, 1),
    ("url_login", r"[a-z][a-z0-9+.]{1,20}://[^\s/:@]+:[^\s/@]+@", 0, 1),
    ("web_token", r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}", 0, 1),
)
BASE = ("assign", "access", "hex")
RULE_VERSION = 3  # to be raised with every change of RULES
PATTERNS = [(kind, re.compile(pattern, re.ASCII), group, least) for kind, pattern, group, least in RULES]
# A text without any of these holds no match of the kind and needs no search for it.
HINTS = {"assign": ("passw", "secret", "token", "apikey", "api_key"), "access": ("akia",),
         "private_key": ("private key",), "url_login": ("://",), "web_token": ("eyj",)}


def spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of all findings in characters, by start, then in order of RULES."""
    lower, found = text.lower(), []
    for order, (kind, pattern, group, least) in enumerate(PATTERNS):
        if kind in HINTS and not any(hint in lower for hint in HINTS[kind]):
            continue
        found += [(m.start(), order, m.end(), kind) for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


def scan(docs: DataFrame, ledger: str) -> DataFrame:
    """doc_id and ``spans`` (start, end, kind) for every row of ``docs``.

    ``ledger`` is a folder of Parquet files in reach of all executors, made by the first
    scan. It gets a row for each blob that this scan reads for the first time under the
    present rules, also if it finds nothing. Null texts count as empty.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    paths = docs.select("doc_id", F.sha2(text, 256).alias("blob"))
    kind = "blob string, rule_version int, spans array<struct<start: bigint, end: bigint, kind: string>>"
    try:
        known = spark.read.schema(kind).parquet(ledger)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        known = spark.createDataFrame([], kind)
    # One document stands for all that hold the same unseen blob; only its text moves.
    unseen = (paths.groupBy("blob").agg(F.min("doc_id").alias("doc_id"))
              .join(known.filter(F.col("rule_version") == RULE_VERSION).select("blob"), "blob", "left_anti"))

    def search(texts: list[str]) -> pd.DataFrame:
        return pd.DataFrame({"spans": [[dict(zip(("start", "end", "kind"), x)) for x in spans(text)] for text in texts]})

    blobs = docs.select(F.col("doc_id").alias("id"), text.alias("text"))
    (unseen.join(blobs, F.col("doc_id").eqNullSafe(F.col("id")))
     .filter(F.sha2("text", 256) == F.col("blob"))
     .select("blob", F.lit(RULE_VERSION).alias("rule_version"), per_text(search, kind.split(", ", 2)[2])(F.col("text")).alias("found"))
     .select("blob", "rule_version", "found.spans")
     .write.mode("append").parquet(ledger))
    findings = (spark.read.schema(kind).parquet(ledger)
                .filter((F.col("rule_version") == RULE_VERSION) & (F.size("spans") > 0))
                .groupBy("blob").agg(F.first("spans").alias("spans")))
    return paths.join(findings, "blob", "left").select(
        "doc_id", F.coalesce("spans", F.array().cast("array<struct<start: bigint, end: bigint, kind: string>>")).alias("spans"))


def joined(found: str) -> Column:
    return F.array_join(F.transform(found, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def count_of(kind: str) -> Column:
    return F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("bigint").alias(f"n_{kind}")


def document_secrets(spark: SparkSession, folder: str, ledger: str | None = None) -> DataFrame:
    """Findings in every document: counts of the base kinds and all places. Without a
    ``ledger`` the scan begins a new one in the cluster's shared folder."""
    ledger = ledger or f"{shared_dir(spark).rstrip('/')}/ledgerloom/secrets-{uuid.uuid4().hex}"
    found = scan(documents(spark, folder), ledger).withColumn("base", F.filter("spans", lambda x: x["kind"].isin(*BASE)))
    return found.select("doc_id", *map(count_of, BASE), F.sha2(joined("base"), 256).alias("base_sha256"), joined("spans").alias("spans"))
