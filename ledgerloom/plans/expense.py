"""Expense queries: cleaning the long budget sheet, refreshing and upserting the
stored expense table, and plan reports over it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom import specs
from ledgerloom.functions import cleaning as fc
from ledgerloom.operators import expense as ex
from ledgerloom.operators import merge as mg
from ledgerloom.operators import reshape as rs
from ledgerloom.plans import jobs
from ledgerloom.sinks.store import job_store
from ledgerloom.sources import grid as gd
from ledgerloom.sources.catalog import column_rules
from ledgerloom.sources.tables import load, table_path

KEYS = ("source_file", "row_no")


def _sheet(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "expense_sheet")


def _distinct_sheet(spark: SparkSession, folder: str) -> DataFrame:
    return _sheet(spark, folder).dropDuplicates(list(KEYS))


# --- cleaners over the long sheet --------------------------------------------

def clean_text(spark: SparkSession, folder: str) -> DataFrame:
    """Department codes and account names of each sheet row, trimmed, blanks as NULL, cut to 20 and 100 characters."""
    return _distinct_sheet(spark, folder).select(
        *KEYS, fc.clean_text("department_code", 20).alias("department_code"),
        fc.clean_text("account_name", 100).alias("account_name"))


def clean_code(spark: SparkSession, folder: str) -> DataFrame:
    """Account codes of each sheet row, trimmed and blanks as NULL, never cut."""
    return _distinct_sheet(spark, folder).select(*KEYS, fc.clean_code("account_code").alias("account_code"))


def parse_int(spark: SparkSession, folder: str) -> DataFrame:
    """Item numbers of each sheet row as integers (plain decimal text, truncated)."""
    return _distinct_sheet(spark, folder).select(*KEYS, fc.parse_int("item_no").alias("item_no"))


def parse_decimal(spark: SparkSession, folder: str) -> DataFrame:
    """Plan amounts of each sheet row as doubles; unparseable text is NULL."""
    return _distinct_sheet(spark, folder).select(*KEYS, fc.parse_decimal("plan").alias("plan"))


def coerce_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Plan amounts of each sheet row as doubles, 0 when unparseable (as the reshape does)."""
    return _distinct_sheet(spark, folder).select(*KEYS, fc.coerce_plan("plan").alias("plan"))


def month_to_date(spark: SparkSession, folder: str) -> DataFrame:
    """Month labels of each sheet row as the first day of that month in the budget year."""
    return _distinct_sheet(spark, folder).select(*KEYS, fc.month_to_date("month").alias("month"))


def apply_cleaning_spec(spark: SparkSession, folder: str) -> DataFrame:
    """Typed expense rows from the long sheet, one per sheet row."""
    return ex.apply_cleaning_spec(_distinct_sheet(spark, folder))


def filter_month(spark: SparkSession, folder: str, label: str = "April") -> DataFrame:
    """Sheet rows whose month label equals ``label`` exactly."""
    return rs.filter_month(_sheet(spark, folder), label)


def distinct_months(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct month labels numbered in order of first appearance."""
    return rs.distinct_months(_sheet(spark, folder))


def drop_null_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned upsert keys of each sheet row, rows with a missing key part removed."""
    return ex.drop_null_keys(_sheet(spark, folder))


def align_to_target(spark: SparkSession, folder: str) -> DataFrame:
    """Sheet columns paired with the stored expense columns present in the catalog."""
    return ex.align_to_target(spark, _sheet(spark, folder).columns,
                              load(spark, folder, "column_catalog"))


# --- stored expense table -----------------------------------------------------

def normalize_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """The stored expense table with NaN turned into NULL in plan and metrics."""
    return ex.normalize_nulls(load(spark, folder, "expense"))


def derive_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """The stored expense table with the five metrics recomputed from plan."""
    return rs.derive_metrics(load(spark, folder, "expense"))


def plan_by_cost_center(spark: SparkSession, folder: str) -> DataFrame:
    """Lines and plan per cost centre and month of the stored expense table."""
    return ex.plan_by_cost_center(load(spark, folder, "expense"))


def plan_vs_actual(spark: SparkSession, folder: str) -> DataFrame:
    """Plan against actual net spend per month, cost centre and account."""
    return ex.plan_vs_actual(load(spark, folder, "expense"), load(spark, folder, "ledger"))


def budget_year_to_date(spark: SparkSession, folder: str) -> DataFrame:
    """Budget planned and spent so far, and what remains, by cost centre, account and month."""
    return ex.year_to_date(plan_vs_actual(spark, folder))


def refresh_changes(spark: SparkSession, folder: str) -> DataFrame:
    """What a refresh would add, remove and keep in the stored expense table; writes nothing."""
    rules = column_rules(load(spark, folder, "column_catalog"), specs.EXPENSE_TABLE)
    accepted = ex.refresh_rows(_sheet(spark, folder), rules).where("accepted")
    return ex.refresh_changes(load(spark, folder, "expense"), accepted)


def _store_with_expense(spark: SparkSession, folder: str, job: str):
    store = job_store(spark, job)
    store.register("expense", table_path(folder, "expense"))
    return store


def expense_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh job; returns the accepted rows that now form the expense table."""
    store = job_store(spark, "expense_refresh")
    result = jobs.refresh_expense(_sheet(spark, folder), load(spark, folder, "column_catalog"), store)
    if not result.loaded:
        raise jobs.LoadRefused("expense refresh refused: input empty or too many rejects")
    return result.table


def full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh job against an existing table; returns the table after the job, which is
    the old table when the load is refused."""
    store = _store_with_expense(spark, folder, "full_refresh")
    result = jobs.refresh_expense(_sheet(spark, folder), load(spark, folder, "column_catalog"), store)
    return result.table


def refresh_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh job against an existing table; returns its one-row report with the number
    of rows stored afterwards."""
    store = _store_with_expense(spark, folder, "refresh_summary")
    result = jobs.refresh_expense(_sheet(spark, folder), load(spark, folder, "column_catalog"), store)
    return result.summary.crossJoin(F.broadcast(result.table.agg(F.count("*").alias("stored_rows"))))


def budget_month_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Budget months with a plan and without any line, per cost centre and account."""
    return ex.month_coverage(load(spark, folder, "expense"))


def expense_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert job; returns the expense table after the merge."""
    store = _store_with_expense(spark, folder, "expense_upsert")
    return jobs.upsert_expense(load(spark, folder, "monthly_grid"), store).table


def budget_cycle(spark: SparkSession, folder: str) -> DataFrame:
    """Reshape, refresh and upsert end to end; returns the final expense table."""
    store = job_store(spark, "budget_cycle")
    result = jobs.budget_cycle(load(spark, folder, "budget_grid"), load(spark, folder, "monthly_grid"),
                               load(spark, folder, "column_catalog"), store,
                               f"{store.root}/budget_months")
    return result.upsert.table


def month_end_close(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh, monthly updates and ledger load in one job; returns plan against actual."""
    store = _store_with_expense(spark, folder, "month_end_close")
    store.register("ledger", table_path(folder, "ledger"), [n for n, _ in specs.LEDGER_COLUMNS])
    return jobs.close_month(_sheet(spark, folder), load(spark, folder, "monthly_grid"), load(spark, folder, "ledger_export"),
                            load(spark, folder, "column_catalog"), store).comparison


# --- monthly updates ----------------------------------------------------------

def _monthly(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "monthly_grid")


def select_rename(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert columns of the monthly sheets picked by header and renamed (raw text)."""
    return mg.select_rename(_monthly(spark, folder))


def require_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Required headers missing from each monthly sheet."""
    required = tuple(h for _, h in specs.MONTHLY_HEADERS)
    return gd.require_columns(_monthly(spark, folder), required)


def last_write_wins(spark: SparkSession, folder: str) -> DataFrame:
    """One row per update key: the metrics of the latest sheet row."""
    return mg.latest_per_key(mg.valid_source_rows(_monthly(spark, folder)))


def update_matched(spark: SparkSession, folder: str) -> DataFrame:
    """The stored expense table with matching keys' metrics overwritten, flagged."""
    latest = mg.latest_per_key(mg.valid_source_rows(_monthly(spark, folder)))
    return mg.update_matched(load(spark, folder, "expense"), latest)


def insert_unmatched(spark: SparkSession, folder: str) -> DataFrame:
    """Update keys that match no stored row, with their metrics."""
    latest = mg.latest_per_key(mg.valid_source_rows(_monthly(spark, folder)))
    return mg.insert_unmatched(load(spark, folder, "expense"), latest)


def upsert_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Updates, inserts, dropped rows and skipped sheets of one upsert."""
    return mg.upsert_counts(_monthly(spark, folder), load(spark, folder, "expense"))


def upsert_key_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """Per update key, the number of stored rows it overwrites."""
    return mg.key_fanout(_monthly(spark, folder), load(spark, folder, "expense"))


def long_code_misses(spark: SparkSession, folder: str) -> DataFrame:
    """Update rows whose account code is cut to 20 characters, and whether the cut key matches."""
    return mg.long_code_misses(_monthly(spark, folder), load(spark, folder, "expense"))


def require_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Data-row count per load input and whether a job may start on it."""
    return ex.require_rows(_sheet(spark, folder), _monthly(spark, folder),
                           load(spark, folder, "ledger_export"))


def refresh_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Long-sheet rows the refresh would reject, with every broken rule."""
    rules = column_rules(load(spark, folder, "column_catalog"), specs.EXPENSE_TABLE)
    rows = ex.refresh_rows(_sheet(spark, folder), rules)
    return rows.where(~F.col("accepted")).select(*KEYS, "reasons")


def upsert_dropped_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly update rows dropped because a key part is missing after cleaning."""
    return mg.source_rows(_monthly(spark, folder)).where(~F.col("key_ok")).select(*KEYS)


def upsert_skipped_files(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly update sheets skipped whole for a missing required header."""
    return mg.sheet_status(_monthly(spark, folder)).where(~F.col("ok")).select("source_file", "sheet")
