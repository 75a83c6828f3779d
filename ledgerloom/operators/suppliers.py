"""Suppliers: the same one under several names, the busiest ones, and invoices that are
missing between others."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.ordering import last_values, stable

PIECE = 3  # characters of a name that are compared as one


def plain_name(name: str) -> Column:
    """Lower case, with one space for every run of signs and none at the ends."""
    return F.btrim(F.regexp_replace(F.lower(name), r"[^\p{L}\p{M}\p{Nd}]+", " "))


def name_pieces(name: str) -> Column:
    """Distinct runs of PIECE characters; a shorter name is one piece."""
    starts = F.sequence(F.lit(1), F.greatest(F.length(name) - PIECE + 1, F.lit(1)))
    return F.array_distinct(F.transform(starts, lambda k: F.substring(F.col(name), k, F.lit(PIECE))))


def similar_names(names: DataFrame, per_cent: int) -> DataFrame:
    """``name_a``, ``name_b`` and ``similarity`` of all pairs of distinct names that share at
    least ``per_cent`` of their pieces, each name with itself included.

    Names are only compared if they share one of their rarest pieces: of n pieces, a similar
    name can lack so few that one of the first n - ceil(n * share) + 1 must be in both. With
    the pieces in order of rarity, frequent ones hardly ever bring names together.
    """
    pieces = names.select("name", F.explode(name_pieces("name")).alias("piece"))
    often = pieces.groupBy("piece").agg(F.count("*").alias("n"))
    ranked = (pieces.join(often, "piece").groupBy("name")
              .agg(F.array_sort(F.collect_list(F.struct("n", "piece"))).getField("piece").alias("pieces")))
    size = F.size("pieces")
    least = F.ceil(size * per_cent / F.lit(100.0) - 1e-9).cast("int")
    sets = stable(ranked.withColumn("rare", F.slice("pieces", F.lit(1), size - least + 1)))
    a = sets.select(F.col("name").alias("name_a"), F.col("pieces").alias("pieces_a"), F.col("rare").alias("rare_a"), F.explode("rare").alias("piece"))
    b = sets.select(F.col("name").alias("name_b"), F.col("pieces").alias("pieces_b"), F.col("rare").alias("rare_b"), F.explode("rare").alias("piece"))
    sizes = F.size("pieces_a"), F.size("pieces_b")
    both = F.size(F.array_intersect("pieces_a", "pieces_b"))
    return (a.join(b, "piece")
            .where((F.least(*sizes) * 100 >= F.greatest(*sizes) * per_cent) & (F.col("name_a") <= F.col("name_b"))
                   & (F.col("piece") == F.get(F.array_intersect("rare_a", "rare_b"), F.lit(0))))  # a pair meets once
            .select("name_a", "name_b", both.alias("both"), (sizes[0] + sizes[1] - both).alias("either"))
            .where(F.col("both") * 100 >= F.col("either") * per_cent)
            .select("name_a", "name_b", (F.col("both") / F.col("either")).alias("similarity")))


def supplier_aliases(journal: DataFrame, per_cent: int = 75) -> DataFrame:
    """Pairs of supplier codes and names that are alike: one code with two spellings, or two
    codes with equal or similar names. Each distinct name is compared once, however many
    codes or lines have it."""
    entries = stable(journal.where(F.col("supplier_code").isNotNull())
                     .select("supplier_code", plain_name("supplier_name").alias("name")).where("name != ''").distinct())
    alike = similar_names(entries.select("name").distinct(), per_cent)
    first = entries.select(F.col("supplier_code").alias("code_1"), F.col("name").alias("name_a"))
    second = entries.select(F.col("supplier_code").alias("code_2"), F.col("name").alias("name_b"))
    one, two = F.struct(F.col("code_1").alias("code"), F.col("name_a").alias("name")), F.struct(
        F.col("code_2").alias("code"), F.col("name_b").alias("name"))
    # Equal names meet in both orders, so only one of them counts.
    return (alike.join(first, "name_a").join(second, "name_b")
            .where((F.col("name_a") != F.col("name_b")) | (F.col("code_1") < F.col("code_2")))
            .select(F.least(one, two).alias("a"), F.greatest(one, two).alias("b"), "similarity")
            .select(F.col("a.code").alias("code_a"), F.col("a.name").alias("name_a"),
                    F.col("b.code").alias("code_b"), F.col("b.name").alias("name_b"), "similarity"))


def frequent_suppliers(ledger: DataFrame, share: float = 0.01, tracked: int = 10_000) -> DataFrame:
    """Suppliers with at least ``share`` of a period's lines, with estimated counts.

    A sketch of ``tracked`` counters for each period is filled by every task and merged, so a
    period may have any number of suppliers and lines. Its counts are wrong by less than
    3.5 / tracked of the lines; the limit lies 5% below ``share``, so that none is missed.
    """
    most = int(1.2 / share)  # more can't pass the limit
    return (ledger.where(F.col("supplier_code").isNotNull()).groupBy("period_sort")
            .agg(F.count("*").alias("period_lines"),
                 F.call_function("approx_top_k", F.col("supplier_code"), F.lit(most), F.lit(tracked)).alias("top"))
            .select("period_sort", "period_lines", F.inline("top"))
            .where(F.col("count") >= 0.95 * share * F.col("period_lines"))
            .select("period_sort", F.col("item").alias("supplier_code"), F.col("count").alias("supplier_lines"), "period_lines"))


def invoice_number_gaps(ledger: DataFrame) -> DataFrame:
    """Runs of numbers that are missing between two invoices of the same series.

    The series is the text before the digits that end an invoice number. Numbers are compared
    with the one before in slices of the ordered numbers, so one series may hold most of them.
    """
    digits = F.regexp_extract("invoice_no", r"([0-9]+)\z", 1)
    numbers = (ledger.select("invoice_no").distinct().where(F.length(digits).between(1, 18))
               .select(F.expr("left(invoice_no, length(invoice_no) - length(regexp_extract(invoice_no, '([0-9]+)\\\\z', 1)))").alias("series"),
                       digits.cast("bigint").alias("number")).distinct())
    before = last_values(numbers.withColumn("last", F.col("number")), ["series"], ["number"], ["last"], own_row=False)
    return before.where("number > last + 1").select(
        "series", (F.col("last") + 1).alias("first_missing"), (F.col("number") - 1).alias("last_missing"),
        (F.col("number") - F.col("last") - 1).alias("missing"))
