"""Continuous jobs over files landing in several batches, out of order, with restarts
and repeated deliveries, end with the same tables as the batch jobs."""

import os
import uuid

from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.errors import StreamingQueryException

from ledgerloom import specs
from ledgerloom.operators import merge as mg
from ledgerloom.operators import reshape as rs
from ledgerloom.plans import jobs, streams
from ledgerloom.sinks.store import TableStore, job_store
from ledgerloom.sources.catalog import column_rules
from ledgerloom.sources.tables import load, table_path
from ledgerloom.streaming import ingest
from support import same_rows


def land(df, folder, parts, order_col):
    """Write ``df`` as ``parts`` files, whole source files per part, newest files first."""
    files = [r.source_file for r in df.select("source_file").distinct().orderBy(F.desc("source_file")).collect()]
    for i in range(parts):
        chunk = files[i::parts]
        if chunk:
            df.where(F.col("source_file").isin(chunk)).coalesce(1).write.parquet(f"{folder}/part-{i:03d}")
    return [f"{folder}/part-{i:03d}" for i in range(parts)]


def stream_folder(spark):
    return os.path.join(spark.sparkContext.getCheckpointDir(), "landing-" + uuid.uuid4().hex[:8])


class Stopped(Exception):
    """Stands for a job that is killed."""


def run_with_stops(monkeypatch, spark, job, register=lambda store: None):
    """Run ``job(store, run)`` so that it stops after its first write, starts again, stops
    after the second write of that attempt, and so on until an attempt gets through."""
    root = job_store(spark, "stopped-stream").root
    write = DataFrameWriter.parquet, DataFrameWriter.json
    for stop_after in range(1, 40):
        left = [stop_after]

        def stopping(original):
            def call(self, *args, **kwargs):
                original(self, *args, **kwargs)
                left[0] -= 1
                if left[0] == 0:
                    raise Stopped
            return call

        monkeypatch.setattr(DataFrameWriter, "parquet", stopping(write[0]))
        monkeypatch.setattr(DataFrameWriter, "json", stopping(write[1]))
        store = TableStore(spark, root)
        register(store)
        try:
            result = job(store, ingest.StreamRun(store, "stream", max_files_per_trigger=1))
        except (Stopped, StreamingQueryException):
            continue
        finally:
            monkeypatch.setattr(DataFrameWriter, "parquet", write[0])
            monkeypatch.setattr(DataFrameWriter, "json", write[1])
        assert stop_after > 2
        return store, result
    raise AssertionError("the stream never got through")


def test_ledger_stream_survives_stops_and_repeats_nothing(spark, data_root, monkeypatch):
    folder = os.path.join(data_root, "sf0.001")
    export, catalog = load(spark, folder, "ledger_export"), load(spark, folder, "column_catalog")
    landing = stream_folder(spark)
    export.coalesce(1).write.parquet(f"{landing}/a")
    export.where("row_no % 2 = 0").coalesce(1).write.parquet(f"{landing}/b")  # delivered again
    rules = column_rules(catalog, specs.LEDGER_TABLE)
    store, appended = run_with_stops(monkeypatch, spark, lambda store, run: ingest.ingest_ledger(spark, landing, rules, run))
    batch = jobs.load_ledger(export, catalog, job_store(spark, "batch-ledger"))
    ok, msg = same_rows(appended.collect(), batch.appended.collect())
    assert ok, msg
    ok, msg = same_rows(store.read("ledger").collect(), batch.appended.collect())
    assert ok, msg
    assert ingest.running_totals(store).first() == batch.totals.first()


def test_monthly_stream_survives_stops(spark, data_root, monkeypatch):
    folder = os.path.join(data_root, "odd")
    grid, expense = load(spark, folder, "monthly_grid"), load(spark, folder, "expense")
    landing = stream_folder(spark)
    land(grid, landing, 2, "source_file")
    _, final = run_with_stops(monkeypatch, spark, lambda store, run: ingest.upsert_monthly(spark, landing, run),
                              lambda store: store.register("expense", table_path(folder, "expense")))
    expected = mg.upsert(expense, mg.latest_per_key(mg.valid_source_rows(grid)))
    ok, msg = same_rows(final.collect(), expected.collect())
    assert ok, msg


def test_budget_stream_survives_stops(spark, data_root, monkeypatch):
    grid = load(spark, os.path.join(data_root, "sf0.001"), "budget_grid")
    landing = stream_folder(spark)
    grid.coalesce(1).write.parquet(f"{landing}/a")
    grid.where("row_no < 10").coalesce(1).write.parquet(f"{landing}/b")  # a partial re-delivery
    months = os.path.join(stream_folder(spark), "months")
    _, master = run_with_stops(monkeypatch, spark, lambda store, run: ingest.reshape_budget(spark, landing, run, months))
    expected = rs.budget_master(grid)
    ok, msg = same_rows(master.collect(), expected.collect())
    assert ok, msg
    by_month = rs.derive_metrics(expected).where(F.col("month").isNotNull())
    ok, msg = same_rows(ingest.month_tables(spark, months).select(*by_month.columns).collect(), by_month.collect())
    assert ok, msg


def test_stream_reads_a_table_of_part_files(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    tables = stream_folder(spark)
    for name in ("ledger_export", "ledger", "column_catalog"):
        load(spark, folder, name).repartition(3).write.parquet(table_path(tables, name))
    ok, msg = same_rows(streams.ledger_stream_ingest(spark, tables).collect(),
                        streams.ledger_stream_ingest(spark, folder).collect())
    assert ok, msg


def test_late_postings_survive_stops_and_are_written_once(spark, data_root, monkeypatch):
    folder = os.path.join(data_root, "sf0.001")
    journal = load(spark, folder, "journal")
    landing = stream_folder(spark)
    for k in range(3):
        journal.where(F.col("line_id") % 3 == k).coalesce(1).write.parquet(f"{landing}/{k}")
    store, totals = run_with_stops(monkeypatch, spark, lambda store, run: ingest.track_postings(spark, landing, run))
    ok, msg = same_rows(totals.collect(), streams.late_posting_stream(spark, folder).collect())
    assert ok, msg
    late = ingest.late_entries(ingest.StreamRun(store, "stream"))
    expected = ingest.judged_entries(journal).where("late").select("line_id")
    assert late.count() == late.select("line_id").distinct().count() == expected.count() > 0
