"""Quality rules: fixed limits on word statistics, then robust multivariate outliers.

For each language and source, the minimum-covariance-determinant method looks for the
three quarters of the documents whose statistics scatter least. Documents too far from
these, by Mahalanobis distance, are rejected. Everything here is a Spark expression.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.common import SPACE, documents
from ledgerloom.operators.ordering import stable

WINDOW = 5  # words in a row that count as repeated if they are found again
FEWEST_WORDS, MOST_REPEATED = 10, 20  # words; per cent of the words
# The compared statistics and the least standard deviation that is taken for each, so that
# a source where hardly any document has symbols doesn't reject the first one that does.
STATISTICS = {"length": 0.5, "word_length": 0.15, "symbols": 0.02, "repeated_lines": 0.02, "repeated_words": 0.03}
PAIRS = [(i, j) for i in range(len(STATISTICS)) for j in range(i + 1)]
CORE = 0.75  # share of a group's documents that the estimate rests on
# The covariance of the nearest three quarters of five normal variables is too small by this
# factor: 0.75 / P(chi2(7) <= quantile(chi2(5), 0.75)).
CORE_SCALE = 1.41
CUTOFF = 37.0  # squared distance that one of a million normal vectors exceeds
STEPS = 4
GROUPS = ("lang", "source")
PRIOR = 50  # documents' worth of the wider group's estimate that counts in a group's own
SENT_GROUPS = 50_000  # up to so many groups, their estimates are sent to all tasks


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once, however often the body names it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def repeated_words(words: Column) -> Column:
    """Words that lie in a window of WINDOW words which the list holds more than once."""

    def covered(windows: Column) -> Column:
        """Windows are compared with their neighbours in order of their hashes; then each
        repeated one adds the words up to the next."""
        by_hash = F.array_sort(F.transform(windows, lambda x, i: F.struct(x.alias("hash"), i.alias("at"))))
        again = bind(by_hash, lambda all_: F.filter(all_, lambda x, i: F.coalesce(
            x["hash"] == F.get(all_, i - 1)["hash"], F.lit(False)) | F.coalesce(
            x["hash"] == F.get(all_, i + 1)["hash"], F.lit(False))))
        places = F.array_sort(F.transform(again, lambda x: x["at"]))
        return bind(places, lambda at: F.aggregate(
            F.transform(at, lambda x, i: F.least(F.lit(WINDOW), F.coalesce(F.get(at, i + 1) - x, F.lit(WINDOW)))),
            F.lit(0), lambda total, x: total + x))

    def windows(hashes: Column) -> Column:
        return F.transform(F.slice(hashes, 1, F.greatest(F.size(hashes) - (WINDOW - 1), F.lit(0))),
                           lambda x, i: F.xxhash64(x, *(F.get(hashes, i + k) for k in range(1, WINDOW))))

    return bind(bind(F.transform(words, lambda x: F.xxhash64(x)), windows),
                lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(covered(w)))


def with_statistics(docs: DataFrame) -> DataFrame:
    """doc_id, lang, source and the word statistics of every row's whole text; null texts
    have no words."""
    text = F.coalesce("text", F.lit(""))
    trimmed = F.btrim(text, F.lit(SPACE))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(SPACE)) != "")
    counts = bind(words, lambda w: F.struct(
        F.size(w).alias("n_words"), F.length(F.array_join(w, "")).alias("word_chars"), repeated_words(w).alias("n_repeat_words")))
    return (docs.select("doc_id", "lang", "source", counts.alias("w"),
                        F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).alias("n_symbols"),
                        bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines"))
            .select("doc_id", "lang", "source", *(F.col(c).cast("bigint").alias(c.removeprefix("w.")) for c in (
                "w.n_words", "w.word_chars", "n_symbols", "n_dup_lines", "w.n_repeat_words")))
            .withColumn("base_failed", (F.col("n_words") < FEWEST_WORDS)
                        | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))))


def groups() -> Column:
    """The groups that a document belongs to: all documents, its language, and its language
    and source. Each comes with its level and with the group that it is a part of."""
    names = [F.to_json(F.array(*GROUPS[:level])) if level else F.lit("") for level in range(len(GROUPS) + 1)]
    return F.array(*(F.struct(F.lit(level).alias("level"), name.alias("part"), names[max(level - 1, 0)].alias("wider"))
                     for level, name in enumerate(names)))


def squared_distance(rows: DataFrame, estimates: DataFrame) -> DataFrame:
    """Add ``distance``, the squared Mahalanobis distance from the part's estimate. It is
    the length of the solution of a triangular system, whose matrix ``estimates`` holds."""
    joined = rows.join(estimates, "part")
    for i, name in enumerate(STATISTICS):
        rest = "".join(f" - root{i}{j} * solved{j}" for j in range(i))
        joined = joined.withColumn(f"solved{i}", F.expr(f"({name} - mean{i}{rest}) / root{i}{i}"))
    return joined.selectExpr(*rows.columns, " + ".join(f"solved{i} * solved{i}" for i in range(len(STATISTICS))) + " AS distance")


def moments(core: DataFrame) -> DataFrame:
    """Number, mean and covariance of each part's rows."""
    names = list(STATISTICS)
    return core.groupBy("level", "part", "wider").agg(
        F.count("*").alias("n"), *(F.expr(f"avg({name}) AS mean{i}") for i, name in enumerate(names)),
        *(F.expr(f"covar_pop({names[i]}, {names[j]}) AS cov{i}{j}") for i, j in PAIRS))


def leaning(own: DataFrame, wider: DataFrame) -> DataFrame:
    """The moments ``own`` after PRIOR documents that scatter as the ``wider`` part says are
    added to every part."""
    names = [*(f"mean{i}" for i in range(len(STATISTICS))), *(f"cov{i}{j}" for i, j in PAIRS)]
    usual = wider.selectExpr("part AS wider", *(f"{name} AS usual_{name}" for name in names))
    mixed = {name: f"share * {name} + (1 - share) * usual_{name}" for name in names}
    for i, j in PAIRS:  # parts whose means lie apart scatter more together than each by itself
        mixed[f"cov{i}{j}"] += f" + share * (1 - share) * (mean{i} - usual_mean{i}) * (mean{j} - usual_mean{j})"
    return (own.withColumn("share", F.col("n") / (F.col("n") + PRIOR)).join(usual, "wider")
            .selectExpr("level", "part", "wider", "n", *(f"{value} AS {name}" for name, value in mixed.items())))


def with_roots(found: DataFrame) -> DataFrame:
    """``part``, its mean and the triangular root of its covariance, by Cholesky's method."""
    least = list(STATISTICS.values())
    for i, j in PAIRS:
        rest = f"cov{i}{j} * {CORE_SCALE}D" + "".join(f" - root{i}{k} * root{j}{k}" for k in range(j))
        found = found.withColumn(f"root{i}{j}", F.expr(f"sqrt({rest} + {least[i] ** 2}D)" if i == j else f"({rest}) / root{j}{j}"))
    return found.select("part", *(c for c in found.columns if c.startswith(("mean", "root"))))


def core_estimates(vectors: DataFrame, sent: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Estimate of every part from the share CORE of its documents that scatter least.

    The search starts from the documents closest to the part's medians; each step then takes
    those closest to the last estimate, which never increases the determinant of the
    covariance. All parts, narrow and wide, take each step together.
    """
    rows = vectors.select(F.explode("groups").alias("group"), *STATISTICS).select("group.*", *STATISTICS)
    quarters = F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))
    middle = stable(rows.groupBy("part").agg(
        *(F.percentile(F.round(name, 3), quarters).alias(f"q{i}") for i, name in enumerate(STATISTICS))))
    distant = rows.join(sent(middle), "part").withColumn("distance", sum(
        F.abs(F.col(name) - F.col(f"q{i}")[1]) / (F.col(f"q{i}")[2] - F.col(f"q{i}")[0] + least)
        for i, (name, least) in enumerate(STATISTICS.items()))).select(*rows.columns, "distance")
    # Rounded logarithms take few different values, so a part of any size is counted in little memory.
    rank = F.round(F.log1p("distance"), 3)
    for _ in range(STEPS):
        limits = distant.groupBy("part").agg(F.percentile(rank, F.lit(CORE)).alias("limit"))
        own = stable(moments(distant.join(sent(limits), "part").filter(rank <= F.col("limit"))))
        levels = [own.filter("level = 0")]
        for level in range(1, len(GROUPS) + 1):
            levels.append(leaning(own.filter(F.col("level") == level), levels[-1]))
        estimates = stable(with_roots(reduce(DataFrame.unionByName, levels)))
        distant = squared_distance(rows, sent(estimates))
    return estimates


def judge(docs: DataFrame) -> DataFrame:
    """Statistics of every row of ``docs``, with ``base_failed`` and ``kept``.

    Documents are judged with those of the same language and source; null languages and
    sources are groups of their own. The fewer documents a group has, the more its estimate
    leans on that of its language, and this one on that of all documents.
    """
    rows = stable(with_statistics(docs))
    passed = rows.filter(~F.col("base_failed"))
    # Estimates are sent to all tasks as long as there are few groups; beyond that, Spark decides.
    sent = F.broadcast if passed.select(*GROUPS).distinct().count() <= SENT_GROUPS else lambda table: table
    means = stable(passed.groupBy(F.col("lang").alias("l")).agg((F.sum("word_chars") / F.sum("n_words")).alias("usual")))
    # Shares are taken as if the text had some more ordinary words, for short texts' sake.
    words = F.col("n_words")
    vectors = stable(passed.join(sent(means), F.col("lang").eqNullSafe(F.col("l"))).select(
        F.struct(*rows.columns).alias("row"), groups().alias("groups"), F.log1p(words).alias("length"),
        ((F.col("word_chars") - F.col("usual") * words) / (words + 100)).alias("word_length"),
        *((F.col(c) / (words + 20)).alias(name) for c, name in (
            ("n_symbols", "symbols"), ("n_dup_lines", "repeated_lines"), ("n_repeat_words", "repeated_words")))))
    narrowest = vectors.withColumn("part", F.element_at("groups", -1)["part"])
    judged = (squared_distance(narrowest, sent(core_estimates(vectors, sent)))
              .select("row.*", (F.col("distance") <= CUTOFF).alias("kept"), "distance"))
    return judged.unionByName(rows.filter("base_failed").select("*", F.lit(False).alias("kept"),
                                                                F.lit(None).cast("double").alias("distance")))


def document_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Word statistics of every document and whether it stays in the corpus."""
    return judge(documents(spark, folder)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")
