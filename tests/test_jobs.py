"""Load jobs: staging, refusal gates, quarantine and one-step replace on the table store."""

import pytest
from pyspark.sql import functions as F

from ledgerloom import specs
from ledgerloom.operators import ledger as lg
from ledgerloom.plans import expense, jobs
from ledgerloom.sinks.store import job_store


def catalog(spark):
    rows = [("expense", i, n, {"string": "nvarchar", "bigint": "bigint", "date": "date",
                                "double": "float"}[t], 10 if n == "account_code" else
             (-1 if t == "string" else None), None, None, "YES")
            for i, (n, t) in enumerate(specs.EXPENSE_COLUMNS, start=1)]
    rows += [("oracle", i, n, "varchar" if t == "string" else
              ("decimal" if t.startswith("decimal") else "datetime2"),
              255 if t == "string" else None, 18 if t.startswith("decimal") else None,
              2 if t.startswith("decimal") else None, "YES")
             for i, (n, t) in enumerate(specs.LEDGER_COLUMNS, start=1)]
    return spark.createDataFrame(rows, "table_name string, ordinal_position int, column_name string, "
                                       "data_type string, character_maximum_length int, "
                                       "numeric_precision int, numeric_scale int, is_nullable string")


SHEET_COLS = ["source_file", "row_no", "department_code", "department_name", "account_code",
              "account_name", "running_code", "activity_name", "project_no", "item_no", "unique_ref",
              "month", "plan", "target_reduction", "ratio_plan_mc", "ratio_result_mc",
              "ratio_plan_assy", "ratio_result_assy"]


def sheet(spark, n, bad):
    rows = []
    for i in range(n):
        # made-up account codes; the first `bad` rows exceed the 10-character limit
        account = "5" * 12 if i < bad else "5100"
        rows.append(("f.xlsx", i + 2, f"D{i:06d}", "name", account, "acct", "R1", "act", "P1", "1", "u",
                     "April", "10", None, None, None, None, None))
    return spark.createDataFrame(rows, ", ".join(f"{c} {'bigint' if c == 'row_no' else 'string'}"
                                                 for c in SHEET_COLS))


def test_refresh_gate(spark):
    store = job_store(spark, "refresh-test")
    ok = jobs.refresh_expense(sheet(spark, 100, 50), catalog(spark), store)
    assert ok.loaded and ok.table.count() == 50
    assert store.read("expense_rejects").count() == 50
    refused = jobs.refresh_expense(sheet(spark, 100, 51), catalog(spark), store)
    assert not refused.loaded
    assert refused.table.count() == 50  # old rows intact
    empty = jobs.refresh_expense(sheet(spark, 0, 0), catalog(spark), store)
    assert not empty.loaded and store.read("expense").count() == 50


def test_refresh_needs_a_shared_column(spark):
    store = job_store(spark, "refresh-columns")
    unrelated = spark.createDataFrame([("f", 1, "x")], "source_file string, row_no bigint, other string")
    with pytest.raises(ValueError):
        jobs.refresh_expense(unrelated, catalog(spark), store)
    assert not store.exists("expense")


def export(spark, rows):
    cols = ["source_file", "row_no"] + list(specs.LEDGER_DATA_COLUMNS)
    return spark.createDataFrame(rows, ", ".join(
        f"{c} {'bigint' if c == 'row_no' else 'string'}" for c in cols))


def line(row_no, debit="10", credit=None, period="Apr-25"):
    return ("gl.xlsx", row_no, period, "2025-04-15 00:00:00", "INV1", "5100", "acct", "1.2E+3", "D1",
            "dept", debit, credit, "desc", "line", "me", "ops", "V1", "sup", "001")


def test_ledger_load_reads_each_row_once(spark):
    rows = [line(14 + i) for i in range(2500)]
    rows += [line(20)]  # the same file row delivered twice
    rows += [("gl.xlsx", 3000) + (None,) * 17]  # a blank row
    rows += [line(3001, debit="123456789012345678901")]  # does not fit decimal(18,2)
    store = job_store(spark, "ledger-test")
    result = jobs.load_ledger(export(spark, rows), catalog(spark), store)
    assert result.appended.count() == 2500
    assert store.read("ledger").count() == 2500
    q = result.quarantine.collect()
    assert [(r.row_no, list(r.reasons)) for r in q] == [(3001, ["overflow:debit_accounted_amount"])]
    totals = result.totals.first()
    assert str(totals.total_debit) == "123456789012345703901.00"
    summary = result.summary.first()
    assert (summary.processed, summary.inserted, summary.errors) == (2501, 2500, 1)
    again = jobs.load_ledger(export(spark, rows), catalog(spark), store)
    assert again.table.count() == 5000  # appends are not de-duplicated


def test_batches_and_error_budget(spark):
    rows = [line(14 + i, debit="1" * 30 if i < 11 else "5") for i in range(1500)]
    rules = __import__("ledgerloom.sources.catalog", fromlist=["x"]).column_rules(catalog(spark), "oracle")
    checked = lg.with_reasons(lg.candidates(export(spark, rows)), rules)
    batches = {r.batch_no: (r.rows, r.errors) for r in lg.batch_subtotals(checked).collect()}
    assert batches == {0: (1000, 11), 1: (500, 0)}
    budget = lg.error_budget(checked).first()
    assert (budget.processed, budget.errors, budget.flagged_batches, budget.refused) == (1500, 11, 1, False)


def test_store_keeps_previous_version_on_failure(spark):
    store = job_store(spark, "store-test")
    store.replace("t", spark.range(3))
    bad = spark.range(3).select((F.col("id") / F.lit(0)).cast("int").alias("id")).select(
        F.assert_true(F.col("id").isNull() & F.lit(False)).alias("id"))
    with pytest.raises(Exception):
        store.replace("t", bad)
    assert sorted(r.id for r in store.read("t").collect()) == [0, 1, 2]
    store.append("t", spark.range(3, 5))
    assert store.read("t").count() == 5


def test_ledger_refusal_gate_keeps_old_rows(spark):
    # made-up export where 3 of 4 lines carry amounts too large for the ledger
    rows = [line(14, debit="1" * 30), line(15, debit="2" * 30), line(16, debit="3" * 30), line(17)]
    store = job_store(spark, "ledger-gate")
    store.register("ledger", _existing_ledger(spark, store.root))
    result = jobs.load_ledger(export(spark, rows), catalog(spark), store, refuse_over_share=True)
    assert result.appended.count() == 0 and store.read("ledger").count() == 1
    assert result.summary.first().ok is False
    assert result.quarantine.count() == 3


def test_restatement_replaces_one_period(spark):
    store = job_store(spark, "ledger-restate")
    for first, period in ((14, "Jan-25"), (24, "Feb-25"), (34, "Mar-25")):
        jobs.load_ledger(export(spark, [line(first + k, debit=str(k + 1), period=period) for k in range(5)]),
                         catalog(spark), store)
    before = store.current("ledger")[1]
    table = store.read("ledger")
    assert table._jdf.queryExecution().executedPlan().toString().count("FileScan parquet") == 1

    # made-up correction: a repeated line, the same file under another name, one line too large
    lines = [line(14, "7", period="Feb-25"), line(15, "7", period="Feb-25"), line(16, "8", period="Feb-25"),
             line(17, "9", period="Jan-25"), line(18, "1" * 30, period="Feb-25")]
    corrected = export(spark, lines + [("copy.xlsx", *row[1:]) for row in lines])
    for _ in range(2):  # a second run changes nothing
        table = jobs.restate_ledger(corrected, catalog(spark), store, "202502")
        assert sorted((r.period_sort, int(r.debit_accounted_amount)) for r in table.collect()) == sorted(
            [(p, k) for p in ("202501", "202503") for k in range(1, 6)] + [("202502", k) for k in (7, 7, 8)])
        assert {before[0], before[2]} < set(store.current("ledger")[1])  # other months' files stay in place
        assert store.read("ledger_quarantine").count() == 2
    version = store.current("ledger")[0]
    assert jobs.restate_ledger(corrected, catalog(spark), store, "202507").count() == 13
    assert store.current("ledger")[0] == version


def test_refused_refresh_is_reported(spark, tmp_path):
    # made-up sheet whose rows mostly carry account codes that are too long
    sheet(spark, 10, 6).write.parquet(str(tmp_path / "expense_sheet.parquet"))
    catalog(spark).write.parquet(str(tmp_path / "column_catalog.parquet"))
    schema = ", ".join(f"{n} {t}" for n, t in specs.EXPENSE_COLUMNS)
    spark.createDataFrame([tuple([None] * len(specs.EXPENSE_COLUMNS))] * 3, schema).write.parquet(
        str(tmp_path / "expense.parquet"))
    report = expense.refresh_summary(spark, str(tmp_path)).first()
    assert (report.processed, report.inserted, report.errors) == (10, 0, 6)
    assert (report.success_pct, report.ok, report.stored_rows) == (0.0, False, 3)


def _existing_ledger(spark, root):
    path = f"{root}/existing-ledger"
    schema = ", ".join(f"{n} {t}" for n, t in specs.LEDGER_COLUMNS)
    spark.createDataFrame([tuple([None] * len(specs.LEDGER_COLUMNS))], schema).write.parquet(path)
    return path
