"""Cases that the shared test tables hardly show, on made-up rows."""

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from ledgerloom import specs
from ledgerloom.functions import cleaning as fc
from ledgerloom.operators import expense as ex
from ledgerloom.operators import ledger as lg
from ledgerloom.plans import jobs
from ledgerloom.sinks.store import job_store
from ledgerloom.sinks.writers import write_by_month
from ledgerloom.sources import grid as gd
from test_jobs import catalog, export, line, sheet

GRID = "source_file string, sheet string, row_no bigint, cells array<string>"


def test_required_header_is_missed_beside_a_blank_cell(spark):
    grid = spark.createDataFrame([("f", "s", 1, ["Month", None])], GRID)
    row = gd.require_columns(grid, ("Month", "Account Code")).first()
    assert (row.missing, row.ok) == (["Account Code"], False)


def test_text_with_a_final_newline_is_no_number(spark):
    rows = spark.createDataFrame([("1.2E+3\n",), ("1.2E+3",)], "c string")
    assert [r[0] for r in rows.select(fc.repair_code("c")).collect()] == ["1.2E+3\n", "1200"]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_dates_do_not_depend_on_the_time_zone(spark, zone):
    texts = ["2025-03-09 02:30:00", "9-mar-25", "3/9/2025", "2025-02-30", "2025-03-09 25:00:00", None]
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "c string").select(fc.parse_date("c")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    day = dt.datetime(2025, 3, 9)
    assert got == [day.replace(hour=2, minute=30), day, day, None, None, None]


def test_empty_strings_count_as_values(spark):
    rows = spark.createDataFrame([("202504", "", "a"), ("202504", "x", "a")], "period_sort string, invoice_no string, supplier_code string")
    assert lg.distinct_approx(rows).first().invoices == 2


def test_month_tables_do_not_overwrite_each_other(spark):
    path = os.path.join(spark.sparkContext.getCheckpointDir(), "months-" + uuid.uuid4().hex)
    months = lambda *rows: spark.createDataFrame(rows, "month string, n int")
    assert sorted(map(tuple, write_by_month(months(("a/b", 1), ("", 2), (None, 3)), path).collect())) == [("", 2), ("a/b", 1)]
    with pytest.raises(ValueError, match="share the file name"):
        write_by_month(months(("a_b", 4)), path)
    assert [tuple(r) for r in write_by_month(months(("c", 5)), path).collect()] == [("c", 5)]
    assert [tuple(r) for r in write_by_month(months(("a/b", 6)), path).collect()] == [("a/b", 6)]


def budget(spark, *months):
    header = ["No."] + ["h"] * 10 + list(months)
    return spark.createDataFrame([("f", "Living cost merge", 3, header),
                                  ("f", "Living cost merge", 4, ["1"] * len(header))], GRID)


def test_jobs_without_rows_leave_tables_alone(spark):
    store = job_store(spark, "empty-jobs")
    months = f"{store.root}/months"
    jobs.reshape_budget(budget(spark, "January", "February"), store, months)
    before = store.read("budget_master").count()
    with pytest.raises(jobs.LoadRefused):
        jobs.reshape_budget(budget(spark).where("row_no < 4"), store, months)
    with pytest.raises(ValueError, match="share the file name"):
        jobs.reshape_budget(budget(spark, "a/b", "a_b"), store, months)
    assert store.read("budget_master").count() == before > 0
    with pytest.raises(jobs.LoadRefused):
        jobs.upsert_expense(budget(spark).limit(0), store)


def test_reject_tables(spark):
    store = job_store(spark, "rejects")
    jobs.refresh_expense(sheet(spark, 10, 4), catalog(spark), store)
    assert store.read("expense_rejects").count() == 4
    jobs.refresh_expense(sheet(spark, 10, 0), catalog(spark), store)
    assert store.read("expense_rejects").count() == 0  # they tell of the last refresh
    for _ in range(2):
        jobs.load_ledger(export(spark, [line(14), line(15, debit="1" * 30)]), catalog(spark), store)
    assert store.read("ledger_quarantine").count() == 2  # like the ledger, appended to


def test_late_postings(spark):
    got = lg.period_date_mismatch(export(spark, [line(14), line(15, period="Mar-25")])).collect()
    assert [(r.row_no, r.period_sort, r.date_month) for r in got] == [(15, "202503", "202504")]


def test_file_reconciliation(spark):
    from ledgerloom.sources.catalog import column_rules

    rows = export(spark, [line(14, debit="5"), line(14, debit="5"), line(15, debit="1" * 22), ("b.xlsx", 14) + (None,) * 17])
    checked = lg.with_reasons(lg.candidates(rows), column_rules(catalog(spark), "oracle"))
    got = {r.source_file: r for r in lg.file_reconciliation(rows, checked).collect()}
    one = got["gl.xlsx"]
    assert (one.source_rows, one.appended_rows, one.quarantined_rows) == (2, 1, 1)
    assert one.source_debit == one.appended_debit + one.quarantined_debit and one.appended_debit == 5
    assert tuple(got["b.xlsx"])[1:] == (0,) * 9
    # An amount too large for any total leaves the others as they are.
    rows = export(spark, [line(14, debit="1e40"), line(15, debit="7")])
    checked = lg.with_reasons(lg.candidates(rows), column_rules(catalog(spark), "oracle"))
    one = lg.file_reconciliation(rows, checked).first()
    assert (one.source_debit, one.appended_debit, one.quarantined_debit, one.quarantined_rows) == (7, 7, 0, 1)


def test_month_coverage(spark):
    day = lambda m: dt.date(2025, m, 15)
    rows = [("a", "1", day(2), 5.0), ("a", "1", day(3), 0.0), ("a", "1", dt.date(2024, 1, 1), 7.0), ("a", "1", None, 1.0),
            (None, "1", day(1), float("nan"))]
    got = {r.cost_center_code: r for r in ex.month_coverage(spark.createDataFrame(
        rows, "cost_center_code string, account_code string, month date, plan double")).collect()}
    first = lambda *months: [dt.date(2025, m, 1) for m in months]
    assert got["a"].planned_months == first(2) and got["a"].missing_months == first(1, *range(4, 13))
    assert got[None].planned_months == [] and got[None].missing_months == first(*range(2, 13))


def test_ledger_lines_from_a_decoded_sheet(spark):
    # a made-up export sheet: columns in reverse order, one more in front, one header missing
    names = [n for n in specs.LEDGER_HEADERS if n != "issuer"][::-1]
    values = dict(zip(specs.LEDGER_DATA_COLUMNS, line(14)[2:]))
    grid = spark.createDataFrame(
        [("gl.xlsx", "s", 1, ["General ledger"]), ("gl.xlsx", "s", 13, ["No."] + [specs.LEDGER_HEADERS[n] for n in names]),
         ("gl.xlsx", "s", 14, ["1"] + [values[n] for n in names]), ("gl.xlsx", "s", 15, []),
         ("gl.xlsx", "s", 16, ["3", "#N/A", " 007"])], GRID)
    got = {r.row_no: r for r in gd.ledger_sheet_lines(grid).collect()}
    assert got[14].asDict() == {"source_file": "gl.xlsx", "row_no": 14, **values, "issuer": None}
    assert set(got) == {14, 15, 16} and set(tuple(got[15])[2:]) == {None}
    assert (got[16].supplier_site_code, got[16].supplier_name) == (None, " 007")
    assert gd.ledger_sheet_lines(grid).columns == export(spark, [line(14)]).columns


def test_unrelated_sheets_are_refused(spark):
    for grid in ([("f", "s", 1, ["Name", None]), ("f", "s", 2, ["x", "y"])], [("f", "s", 2, ["no header row"])]):
        with pytest.raises(Exception, match="none of the expected headers in sheet s of f"):
            gd.budget_sheet_lines(spark.createDataFrame(grid, GRID)).collect()


def test_catching_up_repeats_nothing(spark):
    store = job_store(spark, "catch-up")
    store.replace("ledger", spark.createDataFrame([], ", ".join(f"{n} {t}" for n, t in specs.LEDGER_COLUMNS)))
    bad = line(16, debit="1" * 30)
    rows = [line(14), line(15), bad, line(17, debit=None, credit="3")]  # the file truly holds its first line twice
    assert jobs.catch_up_ledger(export(spark, rows), catalog(spark), store).count() == 3
    again = rows + [("copy.xlsx",) + r[1:] for r in rows if r != bad] + [("copy.xlsx",) + line(30)[1:], line(40, debit="8")]
    new = jobs.catch_up_ledger(export(spark, again), catalog(spark), store).collect()
    assert sorted(int(r.debit_accounted_amount) for r in new) == [8, 10]  # the copy holds that line three times
    version = store.current("ledger")
    assert jobs.catch_up_ledger(export(spark, again), catalog(spark), store).count() == 0
    assert store.current("ledger") == version and store.read("ledger").count() == 5
    assert store.read("ledger_quarantine").count() == 1


def test_refresh_changes(spark):
    day = dt.date(2025, 4, 1)
    rows = lambda *r: spark.createDataFrame(r, "month date, cost_center_code string, account_code string, plan double")
    got = ex.refresh_changes(rows((day, "a", None, 1.0), (day, "a", None, float("nan")), (day, "b", "1", 2.0)),
                             rows((day, "a", None, 5.0), (None, "b", "1", None))).collect()
    assert {tuple(r) for r in got} == {(day, "a", None, 2, 1, 1.0, 5.0, "kept"), (day, "b", "1", 1, 0, 2.0, 0.0, "removed"),
                                       (None, "b", "1", 0, 1, 0.0, 0.0, "added")}


def test_year_to_date(spark):
    rows = [(dt.date(2025, 2, 15), "a", "1", 10.0, 0), (dt.date(2025, 2, 1), "a", "1", 0.0, 4), (dt.date(2025, 12, 1), "a", "1", 5.0, 20),
            (dt.date(2024, 12, 1), "b", "1", 9.0, 9)]
    got = ex.year_to_date(spark.createDataFrame(rows, "month date, cost_center_code string, account_code string, plan double, actual int")
                          .withColumn("actual", F.col("actual").cast("decimal(38,2)"))).orderBy("month").collect()
    assert [r.month.month for r in got] == list(range(1, 13)) and {r.year_plan for r in got} == {15.0}
    assert [(r.plan_to_date, int(r.actual_to_date), r.remaining) for r in got] == [(0, 0, 15)] + [(10, 4, 11)] * 10 + [(15, 24, -9)]


def test_refused_loads_leave_their_tables_in_the_close(spark):
    store = job_store(spark, "close")
    jobs.refresh_expense(sheet(spark, 4, 0), catalog(spark), store)
    jobs.load_ledger(export(spark, [line(14)]), catalog(spark), store)
    headers = [h for _, h in specs.MONTHLY_HEADERS]
    updates = spark.createDataFrame([("m", "s", 1, headers), ("m", "s", 2, ["May", "D9", "5100"] + ["1"] * 5)], GRID)
    bad = export(spark, [line(14, debit="1" * 30)])
    with pytest.raises(jobs.LoadRefused):
        jobs.close_month(sheet(spark, 4, 0), updates.where("row_no = 1"), bad, catalog(spark), store)
    assert store.read("ledger").count() == 1 and not store.exists("ledger_quarantine")
    result = jobs.close_month(sheet(spark, 4, 4), updates, bad, catalog(spark), store)
    assert not result.refresh.loaded and not result.ledger.summary.first().ok
    got = {(r.month.month, r.cost_center_code): (r.plan, int(r.actual)) for r in result.comparison.collect()}
    assert got == {**{(4, f"D{i:06d}"): (10.0, 0) for i in range(4)}, (5, "D9"): (0.0, 0), (4, "D1"): (0.0, 10)}
