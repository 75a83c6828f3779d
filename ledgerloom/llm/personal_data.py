"""Personal data in texts: fixed patterns first, then contexts learned from what they find.

E-mail addresses, IP addresses, card and phone numbers that the fixed patterns find are
seeds. The words around them are contexts, and a context that mostly stands around known
identifiers is trusted: what else it surrounds is an identifier too, wherever it occurs, and
may make further contexts trusted. Contexts and identifiers form a graph that Spark scores
round by round.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.common import documents, per_text
from ledgerloom.llm.secret_scan import count_of, joined
from ledgerloom.operators.ordering import stable

KINDS = ("email", "ip", "card", "phone")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
# No match begins within a run of digits, and none gives characters back, so that long runs
# are read once.
IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
# What else may be an identifier: a name with an @ sign, or digits with a few signs between.
HANDLE = re.compile(r"(?<![^\s,;:<>()\"'])[^\s,;:<>()\"'@]++@[^\s,;:<>()\"'@]++")
NUMBER = re.compile(r"(?<!\w)(?<![0-9][\x20./-])[0-9](?:[\x20./-]?[0-9])++(?!\w)")
DIGITS = range(6, 20)  # of such a number
CONTEXT = 60  # characters on either side that may hold a context's words
ROUNDS = 4
LEAST_KNOWN = 3  # different known identifiers in a trusted context
LEAST_SHARE = 0.7  # of all the different ones in it, and one more


def digits(text: str) -> str:
    return "".join(filter(str.isdigit, text))


def passes_luhn(number: str) -> bool:
    doubled = (2 * int(d) for d in number[-2::-2])
    return (sum(map(int, number[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Places of ``[A-Za-z0-9._%+-]+@`` before a domain. The part before each @ is read once."""
    end = last = 0
    for found in DOMAIN.finditer(text):
        at = found.start()
        last = max(end, text.rfind("@", last, at) + 1, last)
        start = last + len(text[last:at].rstrip(LOCAL))
        if start < at:
            yield start, found.end()
            end = found.end()
        last = at + 1


def fixed_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of all that the fixed patterns find, by start, then in order of KINDS."""
    found = [(start, 0, end) for start, end in emails(text)] if "@" in text else []
    found += [(m.start(), 1, m.end()) for m in IP.finditer(text)
              if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m.groups())]
    for m in CARD.finditer(text):
        if m.end() - m.start() < 40 and 14 <= len(number := digits(m.group())) <= 19 and passes_luhn(number):
            found.append((m.start(), 2, m.end()))
    if "+" in text:
        found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 10 <= len(digits(m.group())) <= 15]
    return [(start, end, KINDS[kind]) for start, kind, end in sorted(found)]


def contexts(text: str, start: int, end: int) -> list[str]:
    """The two words before a place, and the words on both sides, without their case and
    outer signs. Only places with such words have a context."""
    def plain(words: list[str]) -> list[str]:
        return [word for w in words if (word := re.sub(r"\d+", "0", w.lower().strip(".,;:!?()[]<>\"'*#")))]

    before = plain(text[max(0, start - CONTEXT):start].split()[-2:])
    after = plain(text[end:end + CONTEXT].split()[:1])
    sign = "@" if "@" in text[start:end] else "0"  # a context of numbers says nothing of names
    return ([f"{sign} {' '.join(before)} _"] if len(before) == 2 else []) + (
        [f"{sign} {before[-1]} _ {after[0]}"] if before and after else [])


def entities(text: str) -> list[dict]:
    """Everything in a text that is or may be an identifier: its place, its ``kind`` if a
    fixed pattern found it, its ``value`` without signs and case, and its contexts."""
    spans = [(start, end, kind) for start, end, kind in fixed_spans(text)]
    others = [m.span() for m in HANDLE.finditer(text)] if "@" in text else []
    others += [m.span() for m in NUMBER.finditer(text) if m.end() - m.start() < 40 and len(digits(m.group())) in DIGITS]
    taken = iter([*spans, (len(text) + 1, len(text) + 1, "")])
    reached, ahead = 0, next(taken)
    for start, end in sorted(others):  # those that overlap no fixed span
        while ahead[0] < end:
            reached, ahead = max(reached, ahead[1]), next(taken)
        if start >= reached:
            spans.append((start, end, None))
            reached = end
    return [{"start": start, "end": end, "kind": kind, "contexts": contexts(text, start, end),
             "value": text[start:end].lower() if "@" in text[start:end] else digits(text[start:end])} for start, end, kind in spans]


def learned_values(found: DataFrame) -> DataFrame:
    """``value`` and ``kind`` of the identifiers that trusted contexts reveal.

    ``found`` has value, kind (null if unknown) and context. A context is trusted if known
    identifiers of one kind make up LEAST_SHARE of the different ones in it; each round
    counts those that the one before revealed as known. Each pair of context and identifier
    counts once, however often it occurs.
    """
    edges = stable(found.groupBy("context", "value").agg(F.max("kind").alias("kind")))
    known = edges.filter("kind is not null").select("value", "kind").distinct().groupBy("value").agg(F.min("kind").alias("kind"))
    learned = known.limit(0)
    for _ in range(ROUNDS):
        labelled = edges.drop("kind").join(known.unionByName(learned), "value", "left")
        kinds = labelled.groupBy("context").agg(F.count("*").alias("n"), *(F.count_if(F.col("kind") == k).alias(k) for k in KINDS))
        best = F.array_max(F.array(*(F.struct(F.col(k).alias("n"), F.lit(k).alias("kind")) for k in KINDS)))
        trusted = (kinds.select("context", "n", best.alias("best"))
                   .filter((F.col("best.n") >= LEAST_KNOWN) & (F.col("best.n") >= LEAST_SHARE * (F.col("n") + 1)))
                   .select("context", F.col("best.kind").alias("kind")))
        more = stable(edges.drop("kind").join(trusted, "context").groupBy("value").agg(F.min("kind").alias("kind"))
                      .join(known, "value", "left_anti"))
        if more.count() == learned.count():
            return more
        learned = more
    return learned


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` with ``spans`` (start, end, kind), all personal data in its text
    by place, and ``base``, those of the fixed patterns, instead of the text. Columns of these
    names are replaced. Null texts are empty; rows that share a doc_id are documents of
    their own."""
    span = "array<struct<start: bigint, end: bigint, kind: string, value: string, contexts: array<string>>>"

    def search(texts: list[str]) -> pd.DataFrame:
        return pd.DataFrame({"found": [entities(text) for text in texts]})

    others = [c for c in docs.columns if c not in ("spans", "base", "text")]
    scanned = stable(docs.select(F.struct(*others).alias("row"), per_text(search, f"found {span}")(F.col("text")).alias("new"))
                     .select("row", "new.found", F.monotonically_increasing_id().alias("number")))
    places = scanned.select("number", F.explode("found").alias("x")).select("number", "x.*")
    learned = learned_values(places.select("value", "kind", F.explode("contexts").alias("context")))
    added = (places.filter("kind is null").drop("kind").join(learned, "value")
             .groupBy("number").agg(F.collect_list(F.struct("start", "end", "kind")).alias("added")))

    def sorted_spans(spans):
        order = F.transform(spans, lambda x: F.struct(
            x["start"].alias("start"), F.array_position(F.array(*map(F.lit, KINDS)), x["kind"]).alias("order"),
            x["end"].alias("end"), x["kind"].alias("kind")))
        return F.transform(F.array_sort(order), lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"), x["kind"].alias("kind")))

    base = F.transform(F.filter("found", lambda x: x["kind"].isNotNull()),
                       lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"), x["kind"].alias("kind")))
    return (scanned.join(added, "number", "left").withColumn("base", base)
            .withColumn("spans", F.when(F.col("added").isNull(), F.col("base")).otherwise(sorted_spans(F.concat("base", "added"))))
            .select("row.*", "base", "spans"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    found = find_personal_data(documents(spark, folder).select("doc_id", "text"))
    return found.withColumn("every", F.col("spans")).withColumn("spans", F.col("base")).select(
        "doc_id", *map(count_of, KINDS), F.sha2(joined("base"), 256).alias("base_sha256"), joined("every").alias("spans"))
