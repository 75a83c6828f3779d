"""Continuous jobs run over the given tables as landed files, until caught up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom import specs
from ledgerloom.sinks.store import job_store
from ledgerloom.sources.catalog import column_rules
from ledgerloom.sources.tables import load, table_path
from ledgerloom.streaming import ingest


def landed(folder: str, table: str) -> str:
    """A table's path as a pattern, which a stream may read whether it is one file or a
    folder of part files; a plain path must be a folder."""
    return table_path(folder, table).removesuffix("t") + "[t]"


def ledger_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the ledger export into the stored ledger; return the rows appended."""
    store = job_store(spark, "ledger_stream")
    store.register("ledger", table_path(folder, "ledger"), [n for n, _ in specs.LEDGER_COLUMNS])
    rules = column_rules(load(spark, folder, "column_catalog"), specs.LEDGER_TABLE)
    run = ingest.StreamRun(store, "ledger_stream")
    return ingest.ingest_ledger(spark, landed(folder, "ledger_export"), rules, run)


def monthly_stream_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Stream monthly update sheets into the expense table; return the final table."""
    store = job_store(spark, "monthly_stream")
    store.register("expense", table_path(folder, "expense"))
    run = ingest.StreamRun(store, "monthly_stream")
    return ingest.upsert_monthly(spark, landed(folder, "monthly_grid"), run)


def budget_stream_reshape(spark: SparkSession, folder: str) -> DataFrame:
    """Stream budget workbooks into the master and month tables; return the master."""
    store = job_store(spark, "budget_stream")
    run = ingest.StreamRun(store, "budget_stream")
    return ingest.reshape_budget(spark, landed(folder, "budget_grid"), run, f"{store.root}/budget_months")


def late_posting_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the journal into totals per accounting period; return the final totals."""
    run = ingest.StreamRun(job_store(spark, "late_postings"), "late_postings")
    return ingest.track_postings(spark, landed(folder, "journal"), run)
