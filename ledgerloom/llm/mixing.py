"""Mixing sources to target weights by systematic sampling.

Every document of a source is expected as often as the source's target exceeds its size.
Laid end to end, these expected copies make a line for each source; a document is taken
once for every whole number, moved by one random offset, that its stretch covers.

Where a few long documents hold most of a source, a single draw can miss its target by two
fifths. So each source draws OFFSETS offsets and keeps the one that comes nearest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.llm.common import documents, numbered
from ledgerloom.operators.ordering import stable

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)  # of the sources in order, over and over
MOST = 3.0  # times that a source may be repeated
OFFSETS = 16  # offsets drawn for each source; the one that comes nearest to the target counts


def targets(sizes: dict[str | None, int], weights: tuple[float, ...] = WEIGHTS, most: float = MOST) -> dict:
    """Target size of every source: shares of the whole by weight, in code point order with
    null last. None exceeds ``most`` times its source's size; the others share the excess
    by weight."""
    ordered = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(ordered)}
    found, left = {}, float(sum(sizes.values()))
    # In order of the share at which a source reaches its limit, one pass settles all.
    rest = sum(weight.values())
    for s in sorted(ordered, key=lambda s: most * sizes[s] / weight[s]):
        found[s] = min(most * sizes[s], left * weight[s] / rest)
        left -= found[s]
        rest -= weight[s]
    return found


def copies(rank: Column, rate: Column, offset: Column) -> Column:
    """Whole numbers between the ends of a document's stretch."""
    return (F.floor((rank + 1) * rate + offset) - F.floor(rank * rate + offset)).cast("bigint")


def plan_mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: float = MOST) -> DataFrame:
    """doc_id, source, ``size`` in words, ``source_size``, ``target`` and ``copies`` for every
    row. Null texts have no words. Each row is a document of its own.

    Documents lie on their source's line by size, so that a sample has long and short
    ones in proportion. The driver gets one row for each source. Ranks are counted in
    slices of the ordered rows, so a source may hold most of them.
    """
    spark = docs.sparkSession
    order = ["source", "size", "doc_id"]
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sizes = stable(docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0))
                               .cast("bigint").alias("size")))
    by_source = {row.source: row.size for row in sizes.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    goals = spark.createDataFrame(
        [(s, by_source[s], t, t / by_source[s] if by_source[s] else 0.0) for s, t in targets(by_source, weights, most).items()],
        "source string, source_size bigint, target double, rate double")
    sliced = stable(sizes.repartitionByRange(parts, *order).withColumn("slice", F.spark_partition_id()))
    before = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = sliced.groupBy("source", "slice").count().select(
        F.col("source").alias("s"), F.col("slice").alias("k"), F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    ranked = (sliced.withColumn("own", F.row_number().over(Window.partitionBy("source", "slice").orderBy("size", "doc_id")) - 1)
              .join(starts, F.col("source").eqNullSafe(F.col("s")) & (F.col("slice") == F.col("k")))
              .select(*order, (F.col("own") + F.col("start")).alias("rank")))
    ranked = stable(ranked.join(goals.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))).drop("s"))
    offsets = [F.pmod(F.xxhash64("source", F.lit(k)), F.lit(1 << 20)) / (1 << 20) for k in range(OFFSETS)]
    misses = ranked.groupBy("source").agg(F.first("target").alias("goal"), *[
        F.sum(copies(F.col("rank"), F.col("rate"), u) * F.col("size")).alias(f"taken{k}") for k, u in enumerate(offsets)])
    best = misses.select(F.col("source").alias("s"), F.array_min(F.array(*[
        F.struct(F.abs(F.col(f"taken{k}") - F.col("goal")).alias("miss"), F.lit(k).alias("draw"))
        for k in range(OFFSETS)])).getField("draw").alias("draw"))
    offset = F.pmod(F.xxhash64("source", F.col("draw")), F.lit(1 << 20)) / (1 << 20)
    return (ranked.join(best, F.col("source").eqNullSafe(F.col("s")))
            .select("doc_id", "source", "size", "source_size", "target",
                    copies(F.col("rank"), F.col("rate"), offset).alias("copies")))


def mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: float = MOST) -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it, also if they lack a doc_id or
    share one."""
    rows = numbered(docs)
    plan = plan_mix(rows.select(F.col("row").alias("doc_id"), "d.source", "d.text"), weights, most)
    return (rows.join(plan.filter("copies > 0").select(F.col("doc_id").alias("row"), "copies"), "row")
            .select("d", F.explode(F.sequence(F.lit(1).cast("bigint"), "copies")))
            .select("d.*"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes from every document, repeats counted."""
    return plan_mix(documents(spark, folder)).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
