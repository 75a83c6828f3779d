"""Text quality: a linear support vector machine on n-gram indicators that are scaled by
their naive Bayes log-count ratios."""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.common import documents, held_out, per_text, pieces, sampled
from ledgerloom.operators.ordering import stable
from ledgerloom.sources.tables import load

BITS = 17  # character trigrams are hashed into 2 ** BITS columns
RUNS = (2, 3, 4)  # lengths of runs of one repeated word that have a column of their own
COLUMNS = (1 << BITS) + len(RUNS)
GOLDEN = np.uint32(0x9E3779B1)


@dataclass
class QualityModel:
    weights: np.ndarray  # by column, log-count ratios included
    bias: float
    slope: float  # the probability of label 1 is a logistic function of the margin
    offset: float


def indicators(text: str, seen: np.ndarray) -> np.ndarray:
    """Columns of the n-grams that occur in a text, each once.

    These are its character trigrams, case kept, and n-grams of one word repeated.
    ``seen`` is scratch space of COLUMNS zeros, and holds zeros again afterwards.
    """
    for piece in pieces(f" {text} ", overlap=2):
        codes = np.frombuffer(piece.encode("utf-32-le", "surrogatepass"), np.uint32)
        a, b, c = codes[:-2], codes[1:-1], codes[2:]
        seen[(((a * GOLDEN + b) * GOLDEN + c) * GOLDEN) >> np.uint32(32 - BITS)] = True
    words = text.split()
    repeats = bytes(map(eq, words, words[1:]))
    for k, length in enumerate(RUNS):
        seen[(1 << BITS) + k] = b"\1" * (length - 1) in repeats
    found = np.flatnonzero(seen)
    seen[found] = False
    return found.astype(np.int32)


def fit_hinge(rows: list[np.ndarray], ratios: np.ndarray, labels: np.ndarray, cost: float,
              passes: int = 20) -> tuple[np.ndarray, float]:
    """Weights and bias that minimise |w|^2 / 2 + cost * (sum of hinge losses), by dual
    coordinate descent: each step solves for the multiplier of one row exactly. ``rows``
    lists the columns that each row has, whose values are ``ratios``; labels are 1 and -1."""
    weights, bias = np.zeros(len(ratios)), 0.0
    norms = np.array([np.dot(ratios[x], ratios[x]) + 1 for x in rows])
    multipliers = np.zeros(len(rows))
    order = np.random.default_rng(0)
    for _ in range(passes):
        largest = 0.0
        for i in order.permutation(len(rows)):
            columns, label = rows[i], labels[i]
            values = ratios[columns]
            slack = 1 - label * (np.dot(weights[columns], values) + bias)
            new = min(max(multipliers[i] + slack / norms[i], 0.0), cost)
            if step := (new - multipliers[i]) * label:
                weights[columns] += step * values
                bias += step
                multipliers[i] = new
                largest = max(largest, abs(step))
        if largest < 1e-3 * cost:
            break
    return weights * ratios, bias


def fit_probability(margins: np.ndarray, labels: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and offset of a logistic function from margins to the share of label 1. The
    targets stay a little away from 0 and 1, as after one more row of either label."""
    good, bad = (labels > 0).sum(), (labels < 0).sum()
    targets = np.where(labels > 0, (good + 1) / (good + 2), 1 / (bad + 2))
    x = np.stack((margins, np.ones_like(margins)))
    fit = np.array([1.0, 0.0])
    for _ in range(steps):
        share = 1 / (1 + np.exp(-np.clip(fit @ x, -30, 30)))
        slopes = (x * (share * (1 - share) + 1e-6)) @ x.T + 1e-6 * np.eye(2)
        step = np.linalg.solve(slopes, x @ (targets - share))
        fit += step
        if np.abs(step).max() < 1e-6:
            break
    return max(float(fit[0]), 0.0), float(fit[1])


def train(docs: DataFrame, labels: DataFrame, at_most: int = 8000, cost: float = 0.01,
          most_columns: int = 50_000_000) -> QualityModel:
    """Learn ``labels.quality`` (0 or 1) from the texts of labelled documents.

    About ``at_most`` labelled documents are used, chosen by a hash of doc_id. The driver
    receives a list of column numbers for each; should these be more than ``most_columns``
    in all, as with very long texts, it takes fewer documents. A fifth of them sets the
    probabilities. Documents without a text count as empty ones. With one label only,
    or none, every score is that label's share (0.5 for none).
    """
    known = labels.select("doc_id", "quality").filter("doc_id is not null and quality in (0, 1)")
    chosen = F.broadcast(sampled(known, "doc_id", at_most))

    def columns(texts: list[str]) -> pd.DataFrame:
        seen = np.zeros(COLUMNS, bool)
        return pd.DataFrame({"columns": [indicators(text, seen) for text in texts]})

    known = stable(docs.select("doc_id", "text").join(chosen, "doc_id")
                   .withColumn("found", per_text(columns, "columns array<int>")(F.col("text")))
                   .select("doc_id", "quality", "found.columns"))
    total = known.agg(F.sum(F.size("columns").cast("bigint"))).first()[0] or 0
    if total > most_columns:
        # Not the hash that chose the documents, whose values here are no longer spread evenly.
        place = F.pmod(F.xxhash64("doc_id", F.lit("columns")), F.lit(1_000_003))
        known = known.filter(place < int(1_000_003 * most_columns / total))
    found = known.toPandas().sort_values("doc_id", ignore_index=True)
    rows, quality = list(found["columns"]), found["quality"].to_numpy(int) * 2 - 1
    if len(set(quality)) < 2:
        share = (quality.mean() + 1) / 2 if len(quality) else 0.5
        return QualityModel(np.zeros(COLUMNS), 0.0, 0.0, float(np.log((share + 0.01) / (1.01 - share))))

    def fit(part: np.ndarray) -> tuple[np.ndarray, float]:
        counts = {label: np.ones(COLUMNS) for label in (1, -1)}
        for i in part:
            counts[quality[i]][rows[i]] += 1
        ratios = np.log(counts[1] / counts[1].sum()) - np.log(counts[-1] / counts[-1].sum())
        return fit_hinge([rows[i] for i in part], ratios, quality[part], cost)

    rest, fifth = (np.flatnonzero((np.arange(len(rows)) % 5 == 0) == x) for x in (False, True))
    if len(set(quality[fifth])) < 2 or len(set(quality[rest])) < 2:
        rest = fifth = np.arange(len(rows))
    weights, bias = fit(rest)
    margins = np.array([weights[rows[i]].sum() + bias for i in fifth])
    slope, offset = fit_probability(margins, quality[fifth])
    return QualityModel(weights, bias, slope, offset)


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``quality_score``, the probability that a text has label 1; nulls count as
    empty texts. A column of that name is replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))

    def batch(texts: list[str]) -> pd.DataFrame:
        model, seen = QualityModel(**shared.value), np.zeros(COLUMNS, bool)
        margins = np.array([model.weights[indicators(text, seen)].sum() for text in texts]) + model.bias
        return pd.DataFrame({"score": 1 / (1 + np.exp(-np.clip(model.slope * margins + model.offset, -30, 30)))})

    return (docs.withColumn("quality_score", per_text(batch, "score double")(F.col("text")))
            .withColumn("quality_score", F.col("quality_score.score")))


def document_quality(spark: SparkSession, folder: str, good_from: float = 0.7) -> DataFrame:
    """Quality of every document, learned from three quarters of the labelled ones."""
    docs, labels = documents(spark, folder), load(spark, folder, "labels")
    model = train(docs, labels.filter(~held_out(F.col("doc_id"))))
    return (score(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("quality_score").alias("score"),
                    (F.col("quality_score") >= good_from).cast("int").alias("predicted")))
