"""Language identification: multinomial naive Bayes over hashed character trigrams."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.common import documents, held_out, per_text, pieces

UNKNOWN = "und"
BITS = 16  # trigrams are hashed into 2 ** BITS columns
GOLDEN = np.uint32(0x9E3779B1)  # 2 ** 32 over the golden ratio: spreads the hash's bits


@dataclass
class LanguageModel:
    languages: list[str]
    prior: np.ndarray  # log share of each language
    log_prob: np.ndarray  # log probability of each trigram column, by language


def text_blocks(texts: Iterable[str], size: int = 1 << 20) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Trigram columns of many texts at once.

    Yields (text numbers, bounds, columns): the trigrams of the i-th listed text are
    ``columns[bounds[2 * i]:bounds[2 * i + 1]]``. Texts are lower-cased and get a blank on
    either side; a long one is spread over several entries with the same number.
    """
    held: list[str] = []
    numbers: list[int] = []

    def block():
        codes = np.frombuffer("".join(held).encode("utf-32-le", "surrogatepass"), np.uint32)
        a, b, c = codes[:-2], codes[1:-1], codes[2:]
        columns = (((a * GOLDEN + b) * GOLDEN + c) * GOLDEN) >> np.uint32(32 - BITS)
        ends = np.cumsum([len(x) for x in held])
        starts = np.concatenate(([0], ends[:-1]))
        return np.array(numbers), np.stack((starts, ends - 2), axis=1).ravel(), columns

    length = 0
    for number, text in enumerate(texts):
        if not text:
            continue
        for piece in pieces(f" {text.lower()} ", overlap=2):
            held.append(piece)
            numbers.append(number)
            length += len(piece)
            if length >= size:
                yield block()
                held, numbers, length = [], [], 0
    if held:
        yield block()


def train(docs: DataFrame, per_language: int = 5000, smoothing: float = 0.1, most_languages: int = 200) -> LanguageModel:
    """Learn from the text of documents whose ``lang`` is known.

    At most about ``per_language`` documents of each language are read, chosen by a hash
    of their text; the shares of the languages are counted over all of them. Rows
    without a text or a language teach nothing.

    The driver holds 2 ** BITS numbers for each language. More than ``most_languages``
    different values of ``lang`` are an error: such a column hardly names languages.
    """
    known = docs.select("text", "lang").filter("text is not null and lang is not null")
    shares = {row.lang: row["count"] for row in known.groupBy("lang").count().limit(most_languages + 1).collect()}
    if len(shares) > most_languages:
        raise ValueError(f"lang has more than {most_languages} different values; clean the column or raise most_languages")
    languages = sorted(shares)
    if not languages:
        return LanguageModel([], np.zeros(0), np.zeros((0, 1 << BITS)))
    limit = F.element_at(F.create_map(*[
        F.lit(x) for lang in languages
        for x in (lang, int(1_000_003 * min(1, per_language / shares[lang])))]), F.col("lang"))
    sample = known.filter(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) <= limit)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                counts = total.setdefault(lang, np.zeros(1 << BITS, np.int64))
                for _, bounds, columns in text_blocks(texts):
                    own = [columns[start:end] for start, end in bounds.reshape(-1, 2)]
                    counts += np.bincount(np.concatenate(own), minlength=1 << BITS)
        for lang, counts in total.items():
            seen = np.flatnonzero(counts)
            yield pd.DataFrame({"lang": lang, "ngram": seen, "n": counts[seen]})

    rows = (sample.mapInPandas(count, "lang string, ngram int, n bigint")
            .groupBy("lang", "ngram").agg(F.sum("n").alias("n")).toPandas())
    counts = np.full((len(languages), 1 << BITS), smoothing)
    counts[[languages.index(x) for x in rows["lang"]], rows["ngram"]] += rows["n"]
    prior = np.array([shares[x] for x in languages], float)
    return LanguageModel(languages, np.log(prior / prior.sum()),
                         np.log(counts / counts.sum(axis=1, keepdims=True)))


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``language``: a struct of the likeliest language and its probability.

    A text without any letter, null and empty ones included, is ``und`` with probability
    0, and so is every text if the model knows no language. A column that is already
    called ``language`` is replaced.

    The model's matrix, 2 ** BITS numbers for each language, goes to every executor.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))

    def score(texts: list[str]) -> pd.DataFrame:
        model = LanguageModel(**shared.value)
        if not model.languages:
            return pd.DataFrame({"code": [UNKNOWN] * len(texts), "score": 0.0})
        logs = np.tile(model.prior, (len(texts), 1))
        for numbers, bounds, columns in text_blocks(texts):
            for k, table in enumerate(model.log_prob):
                # One more value, since the last bound may lie just behind the trigrams.
                values = np.append(table[columns], 0.0)
                np.add.at(logs[:, k], numbers, np.add.reduceat(values, bounds)[::2])
        best = logs.argmax(axis=1)
        share = 1 / np.exp(logs - logs.max(axis=1, keepdims=True)).sum(axis=1)
        return pd.DataFrame({"code": np.array(model.languages, object)[best], "score": share})

    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    found = per_text(score, "code string, score double")(F.col("text"))
    return (docs.withColumn("language", found)
            .withColumn("language", F.when(letters, F.col("language")).otherwise(
                F.struct(F.lit(UNKNOWN).alias("code"), F.lit(0.0).alias("score")))))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = documents(spark, folder)
    model = train(docs.filter(~held_out(F.col("doc_id"))))
    return (predict(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                    F.col("language.code").alias("lang_pred"), F.col("language.score").alias("score")))
