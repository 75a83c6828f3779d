"""Budgets over time: the versions of every line, and the budget in force at a posting."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.cleaning import nan_to_null
from ledgerloom.operators.expense import period_month
from ledgerloom.operators.ordering import last_values

VALUES = ("cost_center_code", "account_code", "activity_name", "month", "plan")


def distinct_versions(versions: DataFrame) -> DataFrame:
    """Rows of one refresh and line are copies; one stays."""
    return versions.dropDuplicates(["refreshed_at", "line_id"])


def line_history(versions: DataFrame) -> DataFrame:
    """Turn whole refreshes into the versions of each line, with the time each one held.

    A version ends at the first refresh that lacks the line or holds it with other values. A
    line has at most one row for each refresh, so its rows are few however many lines there are.
    """
    refreshes = versions.select("refreshed_at").distinct()
    # One row for each refresh of the whole table, so a single task orders them.
    following = refreshes.withColumn("next_refresh", F.lead("refreshed_at").over(Window.orderBy("refreshed_at")))
    by_time = Window.partitionBy("line_id").orderBy("refreshed_at")
    before = F.lag(F.struct("next_refresh", *VALUES)).over(by_time)
    same = before.getField("next_refresh") == F.col("refreshed_at")
    for name in VALUES:
        same = same & before.getField(name).eqNullSafe(F.col(name))
    runs = (distinct_versions(versions).join(following, "refreshed_at")
            .withColumn("starts", (~F.coalesce(same, F.lit(False))).cast("int"))
            .withColumn("run", F.sum("starts").over(by_time)))
    first = F.min_by(F.struct(*VALUES), "refreshed_at")
    return (runs.groupBy("line_id", "run")
            .agg(F.min("refreshed_at").alias("valid_from"), F.max_by("next_refresh", "refreshed_at").alias("valid_to"),
                 first.alias("line"))
            .select("line_id", "valid_from", "valid_to", "line.*"))


def budget_at_posting(ledger: DataFrame, versions: DataFrame) -> DataFrame:
    """Add to every ledger line the refresh in force at its date, and the plan that this
    refresh held for its cost centre, account and period.

    The distinct dates find their refresh in one ordered pass together with the refreshes;
    plans are summed to one row for each refresh and key before the join.
    """
    refreshes = versions.select("refreshed_at").distinct()
    # Dates and refreshes in one order; a refresh stands before postings of the same instant.
    times = (ledger.select("date").dropna().distinct().select(
                F.lit(0).alias("all"), F.col("date").alias("at"), F.lit(1).alias("posting"), F.lit(None).cast("timestamp_ntz").alias("refreshed_at"))
             .unionByName(refreshes.select(F.lit(0).alias("all"), F.col("refreshed_at").alias("at"), F.lit(0).alias("posting"), "refreshed_at")))
    in_force = (last_values(times, ["all"], ["at", "posting"], ["refreshed_at"]).where("posting = 1")
                .select(F.col("at").alias("date"), "refreshed_at"))
    keys = ["refreshed_at", "cost_center_code", "account_code", "month"]
    plans = (distinct_versions(versions).withColumn("plan", nan_to_null("plan")).dropna(subset=[*keys, "plan"])
             .groupBy(*keys).agg(F.sum("plan").alias("plan")))
    lines = ledger.select("period_sort", "date", "invoice_no", "cost_center_code", "account_code", "debit_accounted_amount",
                          "credit_accounted_amount", period_month("period_sort").alias("month"))
    return (lines.join(in_force, "date", "left").join(plans, keys, "left")
            .select("period_sort", "date", "invoice_no", "cost_center_code", "account_code", "debit_accounted_amount",
                    "credit_accounted_amount", "refreshed_at", "plan"))
