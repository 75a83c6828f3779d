"""Continuous versions of the load jobs, built on Structured Streaming.

Landed files are read with the file stream source. Each micro-batch is written by
``foreachBatch`` into partitions named after its id, so a batch that is replayed after a
failure replaces what it wrote before. Rows that earlier batches wrote already are left
out by a join with their identities, which needs no state in memory.

Stream progress and written rows live under the store root, in the cluster's shared
folder.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from ledgerloom import specs
from ledgerloom.operators import ledger as lg
from ledgerloom.operators import merge as mg
from ledgerloom.operators import reshape as rs
from ledgerloom.operators.expense import period_month
from ledgerloom.operators.ordering import stable
from ledgerloom.sinks.store import TableStore
from ledgerloom.functions.cleaning import safe_name
from ledgerloom.sinks.months import month_part, months_of, rewrite_months
from ledgerloom.sinks.writers import MONTH_FILE, check_labels
from ledgerloom.sources.catalog import ColumnRule

LEDGER_NAMES = [n for n, _ in specs.LEDGER_COLUMNS]
LINE_KEYS = lg.LINE_KEYS


@dataclass
class StreamRun:
    """Where a stream keeps its progress and how much it reads per micro-batch."""

    store: TableStore
    name: str
    max_files_per_trigger: int | None = None

    @property
    def checkpoint(self) -> str:
        return f"{self.store.root}/_streams/{self.name}"

    def rows_path(self, table: str) -> str:
        return f"{self.store.root}/{table}/data/{self.name}"


BATCH = "_batch"
BUCKET, KEY_BUCKETS = "_bucket", 256


def read_landed(spark: SparkSession, landing: str, run: StreamRun) -> DataFrame:
    """Stream of the Parquet files landing anywhere below a folder (one subfolder per
    delivery is fine); the schema is taken from the files already there."""
    schema = spark.read.option("recursiveFileLookup", "true").parquet(landing).schema
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if run.max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(run.max_files_per_trigger))
    return reader.parquet(landing)


def _run(stream: DataFrame, run: StreamRun, handler) -> None:
    query = (stream.writeStream.foreachBatch(handler)
             .option("checkpointLocation", run.checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def _write_batch(run: StreamRun, table: str, rows: DataFrame, batch_id: int, *parts: str) -> str:
    """Write a batch's rows into its own partitions of the stream's folder for ``table``;
    a replay replaces them."""
    path = run.rows_path(table)
    (rows.withColumn(BATCH, F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*parts, BATCH).parquet(path))
    return path


def _register(store: TableStore, table: str, path: str, columns: list[str] | None = None,
              schema: StructType | None = None) -> None:
    """Make the stream's folder a part of ``table``, once."""
    state = store.current(table)
    if state is None or path not in state[1]:
        store.commit_segment(table, path, columns, append=True, schema=schema)


def _keys_bucket() -> F.Column:
    return F.pmod(F.xxhash64("source_file"), F.lit(KEY_BUCKETS)).cast("int")


def _write_keys(run: StreamRun, table: str, rows: DataFrame, batch_id: int) -> None:
    """Note which (source_file, row_no) a batch wrote to ``table``, in buckets by file."""
    keys = rows.select(*LINE_KEYS).distinct().withColumn(BUCKET, _keys_bucket())
    _write_batch(run, f"{table}_keys", keys.hint("rebalance", BUCKET), batch_id, BUCKET)


def _unwritten(run: StreamRun, table: str, batch: DataFrame, batch_id: int) -> DataFrame:
    """Rows of a batch whose (source_file, row_no) no earlier batch wrote to ``table``. Only
    the buckets of the batch's own files are read, however much was written before."""
    schema = f"source_file string, row_no bigint, {BUCKET} int, {BATCH} int"
    try:
        keys = run.store.spark.read.schema(schema).parquet(run.rows_path(f"{table}_keys"))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return batch
    buckets = [r[0] for r in batch.select(_keys_bucket()).distinct().collect()]
    earlier = keys.where(F.col(BUCKET).isin(buckets) & (F.col(BATCH) < batch_id)).select(*LINE_KEYS)
    return batch.join(earlier, list(LINE_KEYS), "left_anti")


# ---------------------------------------------------------------------------
# Ledger export -> stored ledger
# ---------------------------------------------------------------------------

def ingest_ledger(spark: SparkSession, landing: str, rules: list[ColumnRule], run: StreamRun,
                  table: str = "ledger") -> DataFrame:
    """Clean, quarantine and append landed ledger export files until caught up.

    Returns the rows this stream has appended (over all its runs so far). Running
    debit and credit totals over every candidate are in ``<table>_stream_totals``.
    """
    stage = f"{table}_stream_totals"

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = _unwritten(run, stage, batch, batch_id)
        checked = lg.with_reasons(lg.candidates(fresh), rules)
        status = F.when(F.col("accepted"), F.lit("accepted")).otherwise(F.lit("rejected"))
        out = checked.select("source_file", "row_no", *LEDGER_NAMES, "debit_value", "credit_value",
                             "reasons", status.alias("status"))
        path = _write_batch(run, stage, out, batch_id, "status")
        written = spark.read.schema(out.schema).parquet(path)
        kinds = {r.status for r in written.select("status").distinct().collect()}
        if "accepted" in kinds:
            _register(run.store, table, f"{path}/status=accepted", LEDGER_NAMES)
        if "rejected" in kinds:
            _register(run.store, f"{table}_quarantine", f"{path}/status=rejected",
                      ["source_file", "row_no", "reasons"])
        _register(run.store, stage, path, ["debit_value", "credit_value"], out.schema)
        _write_keys(run, stage, spark.read.schema(f"source_file string, row_no bigint, {BATCH} int").parquet(path)
                    .where(F.col(BATCH) == batch_id), batch_id)

    _run(read_landed(spark, landing, run), run, handle)
    return appended_ledger_rows(run, table)


def appended_ledger_rows(run: StreamRun, table: str) -> DataFrame:
    """Rows that the stream appended to ``table`` (earlier content excluded)."""
    path = f"{run.rows_path(f'{table}_stream_totals')}/status=accepted"
    state = run.store.current(table)
    if state is None or path not in state[1]:
        return run.store.spark.createDataFrame([], ", ".join(f"{n} {t}" for n, t in specs.LEDGER_COLUMNS))
    return run.store.spark.read.parquet(path).select(*LEDGER_NAMES)


def running_totals(store: TableStore, table: str = "ledger") -> DataFrame:
    """Total debit, credit and difference over every candidate ingested so far."""
    rows = store.read(f"{table}_stream_totals")
    return rows.agg(
        F.coalesce(F.sum("debit_value"), F.lit(0)).cast("decimal(38,2)").alias("total_debit"),
        F.coalesce(F.sum("credit_value"), F.lit(0)).cast("decimal(38,2)").alias("total_credit"),
    ).withColumn("difference", (F.col("total_debit") - F.col("total_credit")).cast("decimal(38,2)"))


# ---------------------------------------------------------------------------
# Monthly update sheets -> expense table
# ---------------------------------------------------------------------------

LATEST = "expense_latest_updates"


def upsert_monthly(spark: SparkSession, landing: str, run: StreamRun,
                   table: str = "expense") -> DataFrame:
    """Merge landed monthly update files into the expense table until caught up.

    Each file arrives whole. The latest row per key seen so far (with its file and
    row) is kept as a table, so files arriving out of order end in the same table as one
    batch upsert. A batch applies all latest rows of its months, and only then stores
    them: doing so twice gives the same tables, wherever the first attempt stopped.

    The key includes the month, so both tables are kept as one segment per month and
    a batch rewrites only the months its updates touch.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            store = run.store
            latest = mg.latest_per_key(mg.valid_source_rows(batch))
            months = months_of(latest)
            if store.exists(LATEST):
                known = store.read(LATEST).where(month_part().isin(*months))
                latest = mg.latest_per_key(known.unionByName(latest))
            latest = stable(latest)
            rewrite_months(store, table, months, lambda current: mg.upsert(current, latest))
            rewrite_months(store, LATEST, months, lambda current: latest)
            skipped = mg.sheet_status(batch).where(~F.col("ok")).select("source_file", "sheet")
            dropped = mg.source_rows(batch).where(~F.col("key_ok")).select("source_file", "row_no")
            for name, rows in (("skipped_files", skipped), ("dropped_rows", dropped)):
                _register(store, name, _write_batch(run, name, rows, batch_id), rows.columns, rows.schema)
        finally:
            batch.unpersist()

    _run(read_landed(spark, landing, run), run, handle)
    return run.store.read(table)


# ---------------------------------------------------------------------------
# Wide budget workbooks -> master and month tables
# ---------------------------------------------------------------------------

def reshape_budget(spark: SparkSession, landing: str, run: StreamRun, month_path: str,
                   table: str = "budget_master") -> DataFrame:
    """Append each landed workbook's long rows to the master table and to its months.

    Month rows are written under ``month_file=<label>/_batch=<id>``, so a replayed batch
    rewrites only its own folder and month tables stay current without rewriting
    earlier files' rows. Labels that would share a file name stop the stream.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = rs.budget_master(batch)
        fresh = stable(_unwritten(run, table, rows, batch_id))
        months = rs.derive_metrics(fresh).where(F.col("month").isNotNull())
        check_labels(months, month_path)
        (months.withColumn(MONTH_FILE, safe_name("month")).withColumn(BATCH, F.lit(batch_id))
         .hint("rebalance", MONTH_FILE).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(MONTH_FILE, BATCH).parquet(month_path))
        _register(run.store, table, _write_batch(run, table, fresh, batch_id), rows.columns, rows.schema)
        _write_keys(run, table, fresh, batch_id)

    _run(read_landed(spark, landing, run), run, handle)
    return run.store.read(table)


def month_tables(spark: SparkSession, month_path: str) -> DataFrame:
    """All month rows written so far, with their label (partition columns dropped)."""
    return spark.read.parquet(month_path).drop(MONTH_FILE, BATCH)


# ---------------------------------------------------------------------------
# Journal entries -> running totals per period
# ---------------------------------------------------------------------------

TOTALS = ("lines", "debit", "credit")


def judged_entries(journal: DataFrame) -> DataFrame:
    """Entries with a sortable period, and whether they were made after its end."""
    late = F.coalesce(F.date_format("entered_at", "yyyyMM") > F.col("period_sort"), F.lit(False))
    return journal.where(period_month("period_sort").isNotNull()).withColumn("late", late)


def track_postings(spark: SparkSession, landing: str, run: StreamRun, table: str = "period_totals") -> DataFrame:
    """Keep totals per accounting period up to date while journal entries land, late entries
    counted apart, and write the late ones to ``<table>_late``. Returns the totals so far.

    The stream's state is one row for each period, so it stays small however long the stream
    runs, and nothing has to expire: an entry counts however late it is. Each batch replaces
    the stored totals by the whole state; doing so twice changes nothing. Late entries go
    through Spark's file sink, which shows each batch once.
    """
    entries = judged_entries(read_landed(spark, landing, run))
    late = (entries.where("late").drop("late").writeStream.format("parquet").option("path", run.rows_path(f"{table}_late"))
            .option("checkpointLocation", f"{run.checkpoint}_late").trigger(availableNow=True).start())
    late.awaitTermination()

    counts = [total.alias(f"{prefix}{name}") for prefix, chosen in (("", ~F.col("late")), ("late_", F.col("late")))
              for name, total in zip(TOTALS, (F.count_if(chosen), *(
                  F.coalesce(F.sum(F.when(chosen, F.col(c))), F.lit(0)).cast("decimal(38,2)") for c in ("debit_amount", "credit_amount"))))]
    totals = entries.groupBy("period_sort").agg(*counts)
    query = (totals.writeStream.outputMode("complete").foreachBatch(lambda state, _: run.store.replace(table, state))
             .option("checkpointLocation", run.checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return run.store.read(table) if run.store.exists(table) else spark.createDataFrame([], totals.schema)


def late_entries(run: StreamRun, table: str = "period_totals") -> DataFrame:
    """The late entries that ``track_postings`` wrote."""
    return run.store.spark.read.parquet(run.rows_path(f"{table}_late"))
