"""Amounts set against each other: supplier debits against credits, shared costs against
the cost centres that bear them. All arithmetic is exact, to the cent."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.operators.ordering import last_values, running_offsets, stable

MONEY = "decimal(38,2)"


def open_items(ledger: DataFrame) -> DataFrame:
    """supplier_code, side, date, invoice_no and the positive ``amount`` of each item.

    A negative debit is a credit, a negative credit a debit. Amounts of one supplier and
    side with the same date and invoice number are one item.
    """
    debit, credit = (F.coalesce(f"{side}_accounted_amount", F.lit(0)) for side in ("debit", "credit"))
    amounts = F.array(*[F.struct(F.when(value > 0, side).otherwise(other).alias("side"), F.abs(value).alias("amount"))
                        for value, side, other in ((debit, "debit", "credit"), (credit, "credit", "debit"))])
    return (ledger.where(F.col("supplier_code").isNotNull())
            .select("supplier_code", "date", "invoice_no", F.inline(amounts)).where("amount > 0")
            .groupBy("supplier_code", "side", "date", "invoice_no").agg(F.sum("amount").cast(MONEY).alias("amount")))


def settle(ledger: DataFrame) -> DataFrame:
    """Settle each supplier's debits with its credits, both oldest first.

    Laid end to end in order, the items of a side cover a stretch from 0 to their total.
    Where a debit's and a credit's stretch overlap, one settles the other, and what reaches
    beyond the other side's total stays open. Each overlap begins where one of the two items
    begins, so one ordered pass over both sides finds all of them, in slices: a supplier with
    most of the lines is split over many tasks, and no two items are paired in vain.
    """
    place = F.struct(F.col("date").isNull().alias("undated"), "date", F.col("invoice_no").isNull().alias("unnumbered"), "invoice_no")
    laid = running_offsets(open_items(ledger).withColumn("place", place), ["supplier_code", "side"], "place", "amount")
    item = F.struct(F.col("offset").cast(MONEY).alias("start"), (F.col("offset") + F.col("amount")).cast(MONEY).alias("end"),
                    "date", "invoice_no")
    items = stable(laid.select("supplier_code", "side", F.col("group_total").cast(MONEY).alias("total"), item.alias("item")))

    starts = items.select("supplier_code", F.col("item.start").alias("at"), "side",
                          *[F.when(F.col("side") == side, F.col("item")).alias(side) for side in ("debit", "credit")])
    met = last_values(starts, ["supplier_code"], ["at", "side"], ["debit", "credit"])
    settled = (met.where("debit is not null and credit is not null")
               .withColumn("amount", (F.least("debit.end", "credit.end") - F.col("at")).cast(MONEY)).where("amount > 0")
               .select("supplier_code", F.lit("settled").alias("kind"), *_sides(F.col("debit"), F.col("credit")), "amount"))

    other = F.when(F.col("side") == "debit", "credit").otherwise("debit")
    totals = items.groupBy("supplier_code", other.alias("side")).agg(F.max("total").alias("covered"))
    rest = (F.col("item.end") - F.greatest("item.start", F.coalesce("covered", F.lit(0).cast(MONEY)))).cast(MONEY)
    of_side = [F.when(F.col("side") == side, F.col("item")) for side in ("debit", "credit")]
    left = (items.join(totals, ["supplier_code", "side"], "left").withColumn("amount", rest).where("amount > 0")
            .select("supplier_code", F.concat(F.lit("open "), "side").alias("kind"), *_sides(*of_side), "amount"))
    return settled.unionByName(left)


def _sides(debit: Column, credit: Column) -> list[Column]:
    return [side.getField(field).alias(f"{name}_{field}") for name, side in (("debit", debit), ("credit", credit))
            for field in ("date", "invoice_no")]


def allocate_shared_cost(ledger: DataFrame, shared: str) -> DataFrame:
    """Split the net cost of the centre ``shared`` in each period over the others with a
    positive net, in proportion to it, so that the shares add up to the cent.

    Shares are first cut to whole cents. The cents that are left then go to the largest cut
    fractions, ties to the lower code. Without a centre to bear it, ``shared`` keeps its net.
    """
    zero = F.lit(0).cast(MONEY)
    net = F.coalesce(F.sum("debit_accounted_amount"), zero) - F.coalesce(F.sum("credit_accounted_amount"), zero)
    nets = stable(ledger.dropna(subset=["period_sort", "cost_center_code"])
                  .groupBy("period_sort", "cost_center_code").agg(net.cast(MONEY).alias("own_cost")))
    cost = nets.where((F.col("cost_center_code") == shared) & (F.col("own_cost") != 0)).select(
        "period_sort", F.col("own_cost").alias("shared"))
    bearers = nets.where((F.col("cost_center_code") != shared) & (F.col("own_cost") > 0))
    totals = bearers.groupBy("period_sort").agg(F.sum("own_cost").cast(MONEY).alias("total"))

    def cents(c: str) -> Column:
        return (F.abs(c) * 100).cast("decimal(38,0)")

    product = (cents("shared") * cents("own_cost")).cast("decimal(38,0)")
    split = (bearers.join(cost.join(totals, "period_sort"), "period_sort")
             .withColumn("cut", (product % cents("total")).cast("decimal(38,0)"))
             .withColumn("whole", ((product - F.col("cut")) / cents("total")).cast("decimal(38,0)")))
    period = Window.partitionBy("period_sort")
    left = cents("shared") - F.sum("whole").over(period)
    first = F.row_number().over(period.orderBy(F.desc("cut"), "cost_center_code"))
    share = (F.col("whole") + F.when(first <= left, 1).otherwise(0)) * F.signum("shared").cast("int")
    shares = split.select("period_sort", "cost_center_code", "own_cost", (share / 100).cast(MONEY).alias("share"))
    kept = cost.join(totals, "period_sort", "left_anti").select(
        "period_sort", F.lit(shared).alias("cost_center_code"), zero.alias("own_cost"), F.col("shared").alias("share"))
    return shares.unionByName(kept)
