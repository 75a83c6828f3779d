"""Budget reshape queries over the decoded wide budget workbooks (budget_grid).

Each function takes a session and the folder holding the tables and returns a lazy
DataFrame; jobs that store tables write them under the session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom import specs
from ledgerloom.functions.cleaning import safe_name
from ledgerloom.operators import reshape as rs
from ledgerloom.plans import jobs
from ledgerloom.sinks.store import job_store
from ledgerloom.sources import grid as gd
from ledgerloom.sources.tables import load


def _grid(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "budget_grid")


def plan_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Plan and the five derived metrics per cost centre, account and month."""
    return rs.plan_metrics(_grid(spark, folder))


def unpivot_months(spark: SparkSession, folder: str) -> DataFrame:
    """One row per budget line and month position with the raw month cell."""
    return rs.unpivot_months(gd.budget_rows(_grid(spark, folder)))


def budget_master(spark: SparkSession, folder: str) -> DataFrame:
    """The long master table as the reshape computes it (nothing stored)."""
    return rs.budget_master(_grid(spark, folder))


def budget_master_carry(spark: SparkSession, folder: str) -> DataFrame:
    """Reshape variant carrying each row's own metric cells, plan as raw text."""
    return rs.budget_master_carry(_grid(spark, folder))


def budget_reshape(spark: SparkSession, folder: str) -> DataFrame:
    """Run the reshape job: store the master and the month tables; return the master."""
    store = job_store(spark, "budget_reshape")
    result = jobs.reshape_budget(_grid(spark, folder), store, f"{store.root}/budget_months")
    return result.master


def write_master(spark: SparkSession, folder: str) -> DataFrame:
    """Store the master table (replacing earlier versions) and read it back."""
    store = job_store(spark, "write_master")
    return store.replace("budget_master", rs.budget_master(_grid(spark, folder)))


def write_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Write one partition per month label with the five metrics; read them back."""
    from ledgerloom.sinks.writers import write_by_month as write

    store = job_store(spark, "write_by_month")
    master = rs.derive_metrics(rs.budget_master(_grid(spark, folder)))
    return write(master, f"{store.root}/budget_months")


def month_major_order(spark: SparkSession, folder: str) -> DataFrame:
    """Rank of each master row in month-major order."""
    return rs.month_major_order(_grid(spark, folder))


def safe_names(spark: SparkSession, folder: str) -> DataFrame:
    """File-safe form of every distinct month header label."""
    headers = gd.header_rows(_grid(spark, folder), specs.BUDGET_HEADER_ROW, specs.BUDGET_SHEET)
    labels = headers.select(F.explode(F.array(*[gd.cell(p, "header")
                                                for p in specs.MONTH_POSITIONS])).alias("label"))
    return (labels.where(F.col("label").isNotNull()).distinct()
            .select("label", safe_name("label").alias("safe")))


def select_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Id and month cells of each budget data row picked by position."""
    positions = specs.BUDGET_ID_POSITIONS + specs.MONTH_POSITIONS
    return gd.select_positions(gd.budget_data(_grid(spark, folder)), positions)


def text_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every budget cell as text with missing-value tokens as NULL."""
    return gd.text_scan(_grid(spark, folder))


def promote_header(spark: SparkSession, folder: str) -> DataFrame:
    """Budget cells named by their sheet's header row, in long form."""
    return gd.promote_header(_grid(spark, folder), specs.BUDGET_HEADER_ROW)


def header_probe(spark: SparkSession, folder: str) -> DataFrame:
    """Header cells of every budget and monthly sheet."""
    return gd.header_probe({
        "budget": (_grid(spark, folder), specs.BUDGET_HEADER_ROW),
        "monthly": (load(spark, folder, "monthly_grid"), specs.MONTHLY_HEADER_ROW),
    })


def budget_files_missing_sheet(spark: SparkSession, folder: str) -> DataFrame:
    """Budget workbooks that have no sheet named as the reshape expects."""
    return jobs.files_missing_sheet(_grid(spark, folder))
