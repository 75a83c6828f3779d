"""General-ledger queries: export cleaning, validation, loading and ledger reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom import specs
from ledgerloom.functions import cleaning as fc
from ledgerloom.operators import ledger as lg
from ledgerloom.plans import jobs
from ledgerloom.sinks.store import TableStore, job_store
from ledgerloom.sources import grid as gd
from ledgerloom.sources.catalog import column_rules, target_schema as catalog_types
from ledgerloom.sources.tables import TABLES, load, table_path

KEYS = ("source_file", "row_no")


def _export(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "ledger_export")


def _ledger(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "ledger")


def _checked(spark: SparkSession, folder: str) -> DataFrame:
    rules = column_rules(load(spark, folder, "column_catalog"), specs.LEDGER_TABLE)
    return lg.with_reasons(lg.candidates(_export(spark, folder)), rules)


# --- cleaners over the export ---------------------------------------------------

def parse_amount(spark: SparkSession, folder: str) -> DataFrame:
    """Debit and credit of each export line as exact values and as the ledger stores them."""
    lines = lg.distinct_lines(_export(spark, folder))
    out = lines.select(
        *KEYS,
        fc.amount_value("debit_accounted_amount").alias("debit_value"),
        fc.amount_value("credit_accounted_amount").alias("credit_value"))
    return out.select(*KEYS, "debit_value", lg.stored_amount(F.col("debit_value")).alias("debit_stored"),
                      "credit_value", lg.stored_amount(F.col("credit_value")).alias("credit_stored"))


def repair_code(spark: SparkSession, folder: str) -> DataFrame:
    """Sub-account and site codes repaired twice, as the ledger load stores them."""
    once = lg.distinct_lines(_export(spark, folder)).select(
        *KEYS, *[fc.repair_code_once(c).alias(c) for c in lg.REPAIRED_CODES])
    return once.select(*KEYS, *[fc.repair_code_once(c).alias(c) for c in lg.REPAIRED_CODES])


def split_period(spark: SparkSession, folder: str) -> DataFrame:
    """Year, month name and sort key of each export line's accounting period."""
    p = fc.split_period("period")
    return lg.distinct_lines(_export(spark, folder)).select(
        *KEYS, *[p.getField(f).alias(f) for f in ("period_year", "period_month", "period_sort")])


def parse_date(spark: SparkSession, folder: str) -> DataFrame:
    """Posting date of each export line as a timestamp."""
    return lg.distinct_lines(_export(spark, folder)).select(*KEYS, fc.parse_date("date").alias("date"))


def drop_blank_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Export lines that are not blank."""
    return lg.drop_blank_rows(_export(spark, folder))


def head_rows(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The first ``n`` lines of every export file in sheet order."""
    return lg.head_rows(_export(spark, folder), n)


def row_range_scan(spark: SparkSession, folder: str, first_row: int = 1014,
                   last_row: int = 2013) -> DataFrame:
    """Export lines within a range of sheet rows."""
    return gd.row_range(_export(spark, folder), first_row, last_row)


def count_non_null(spark: SparkSession, folder: str) -> DataFrame:
    """Lines and filled Period cells per export file."""
    return lg.count_non_null(_export(spark, folder))


def workbook_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per export file: last row, estimated data rows and filled periods in the first 10,000."""
    return lg.workbook_profile(_export(spark, folder))


def ledger_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Total debit, credit and difference of the export before loading."""
    return lg.balance(_export(spark, folder))


def export_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Export lines that repeat an earlier line, with the first line of their group."""
    return lg.repeated_lines(_export(spark, folder))


def period_date_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Export lines posted in a different month than their period."""
    return lg.period_date_mismatch(_export(spark, folder))


# --- validation -------------------------------------------------------------------

def quarantine_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Export lines the stored ledger cannot hold, with every reason."""
    return lg.quarantine(_checked(spark, folder))


def dry_run_load(spark: SparkSession, folder: str) -> DataFrame:
    """Violations per stored-ledger column over all load candidates; nothing written."""
    rules = column_rules(load(spark, folder, "column_catalog"), specs.LEDGER_TABLE)
    return lg.dry_run(lg.candidates(_export(spark, folder)), rules)


def error_budget(spark: SparkSession, folder: str) -> DataFrame:
    """Whether a ledger load may proceed: rows, errors, flagged batches, refusal."""
    return lg.error_budget(_checked(spark, folder))


def load_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Processed, inserted and rejected rows of a ledger load, success % and status."""
    return lg.load_summary(_checked(spark, folder))


def batch_subtotals(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, successes, errors, debit and credit per batch of 1,000 export rows."""
    return lg.batch_subtotals(_checked(spark, folder))


def target_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Each catalog column with its Spark type, length limit and nullability."""
    return catalog_types(load(spark, folder, "column_catalog"))


# --- loading ------------------------------------------------------------------------

def _store_with_ledger(spark: SparkSession, folder: str, job: str) -> TableStore:
    store = job_store(spark, job)
    store.register("ledger", table_path(folder, "ledger"), [n for n, _ in specs.LEDGER_COLUMNS])
    return store


def _load_job(spark: SparkSession, folder: str, job: str) -> jobs.LedgerLoadResult:
    store = _store_with_ledger(spark, folder, job)
    return jobs.load_ledger(_export(spark, folder), load(spark, folder, "column_catalog"), store)


def ledger_load(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger load job; returns the rows it appended."""
    return _load_job(spark, folder, "ledger_load").appended


def append_load(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger load job; returns the whole stored ledger after the append."""
    return _load_job(spark, folder, "append_load").table


def ledger_catch_up(spark: SparkSession, folder: str) -> DataFrame:
    """Catch-up job: appends the export lines that the stored ledger lacks and returns them."""
    store = _store_with_ledger(spark, folder, "ledger_catch_up")
    return jobs.catch_up_ledger(_export(spark, folder), load(spark, folder, "column_catalog"), store)


def ledger_restatement(spark: SparkSession, folder: str, period: str = "202501") -> DataFrame:
    """Restatement job: the export's lines of ``period`` replace those stored for it; returns
    the whole ledger afterwards."""
    store = _store_with_ledger(spark, folder, "ledger_restatement")
    return jobs.restate_ledger(_export(spark, folder), load(spark, folder, "column_catalog"), store, period)


# --- stored ledger reports ------------------------------------------------------------

def count_period_suffix(spark: SparkSession, folder: str, suffix: str = "25") -> DataFrame:
    """Stored ledger rows whose period ends with ``suffix``."""
    return lg.period_suffix_count(_ledger(spark, folder), suffix)


def ledger_balance_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, debit, credit and net of the stored ledger per period."""
    return lg.balance_by(_ledger(spark, folder), ["period_sort"])


def ledger_balance_by_account(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, debit, credit and net of the stored ledger per account and cost centre."""
    return lg.balance_by(_ledger(spark, folder), ["account_code", "cost_center_code"])


def supplier_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, distinct invoices and net spend per supplier."""
    return lg.supplier_spend(_ledger(spark, folder))


def ledger_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Stored ledger rows occurring more than once, with their count."""
    return lg.duplicate_rows(_ledger(spark, folder))


def ledger_distinct_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct invoices and suppliers per period."""
    return lg.distinct_approx(_ledger(spark, folder))


def ledger_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 95th percentile debit per account."""
    return lg.amount_quantiles(_ledger(spark, folder))


def conform_actual(spark: SparkSession, folder: str) -> DataFrame:
    """The stored ledger projected onto the typed actual table, over-long text dropped."""
    return lg.conform_actual(_ledger(spark, folder))


def row_count(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of every input and stored table (Parquet footers answer most of it)."""
    frames = [load(spark, folder, t).select(F.lit(t).alias("table_name")) for t in TABLES]
    union = frames[0]
    for f in frames[1:]:
        union = union.unionByName(f)
    counts = union.agg(*[F.count_if(F.col("table_name") == t).alias(t) for t in TABLES])
    stack = F.array(*[F.struct(F.lit(t).alias("table_name"), F.col(t).alias("rows"))
                      for t in TABLES])
    return counts.select(F.inline(stack))


def ledger_file_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Debit and credit of each export file against what the load appends and quarantines."""
    return lg.file_reconciliation(_export(spark, folder), _checked(spark, folder))
