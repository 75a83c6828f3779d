"""Physical plans: no Python in the data path, filters reach the scan, results do not
depend on the number of partitions."""

import contextlib
import io
import os
import re

from pyspark.sql import functions as F

from ledgerloom import specs
from ledgerloom.functions.cleaning import parse_date
from ledgerloom.operators import expense as ex
from ledgerloom.operators import ledger as lg
from ledgerloom.plans import budget, expense, ledger
from ledgerloom.sources import grid as gd


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def longest_method(df):
    """Bytes of the longest method generated for ``df``; the JVM compiles none of over 8,000."""
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        df.explain("codegen")
    return max(int(n) for n in re.findall(r"maxMethodCodeSize:([0-9]+)", text.getvalue()))


def test_no_python_evaluation(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    for fn in (budget.plan_metrics, expense.apply_cleaning_spec, expense.update_matched,
               ledger.quarantine_rows, ledger.batch_subtotals):
        text = plan_text(fn(spark, folder))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text, fn.__name__


def test_filters_pushed_to_scan(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    text = plan_text(ledger.row_range_scan(spark, folder))
    assert "PushedFilters: [IsNotNull(row_no), GreaterThanOrEqual(row_no,1014)" in text


def test_partition_count_independence(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    results = []
    for n in ("1", "5"):
        spark.conf.set("spark.sql.shuffle.partitions", n)
        results.append(sorted(map(tuple, ledger.batch_subtotals(spark, folder).collect()), key=repr))
    spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert results[0] == results[1]


def test_dates_are_cast_rather_than_parsed_by_format(spark):
    texts = spark.createDataFrame([("7-sEp-25",)], "c string").repartition(1)
    dates = texts.select(parse_date("c").cast("string"))
    assert "gettimestamp" not in plan_text(dates).lower()
    assert dates.first()[0] == "2025-09-07 00:00:00"


def test_missing_ledger_rows_are_fetched_without_sorting_them(spark):
    stored = spark.range(2).select(*[F.lit(None).cast(kind).alias(name) for name, kind in specs.LEDGER_COLUMNS])
    lines = stored.withColumns({"source_file": F.lit("a"), "row_no": F.lit(1), "row": F.monotonically_increasing_id()})
    assert "ShuffledHashJoin [row#" in plan_text(lg.missing_rows(lines, stored))


def test_head_rows_ranks_only_lines_near_the_top(spark):
    numbers = {"dense": range(14, 2000), "sparse": range(5000, 5_000_000, 5000), "short": (3, 1)}
    rows = [(f, r) for f, rs in numbers.items() for r in rs]
    lines = spark.createDataFrame(rows + rows[:5], "source_file string, row_no bigint")
    head = lg.head_rows(lines, 3)
    assert "BroadcastHashJoin" in plan_text(head).split("WindowGroupLimit")[-1]
    assert sorted(map(tuple, head.collect())) == [
        ("dense", 14), ("dense", 15), ("dense", 16), ("short", 1), ("short", 3),
        ("sparse", 5000), ("sparse", 10000), ("sparse", 15000)]


def test_sheet_rows_are_not_shuffled_to_meet_their_header(spark):
    sheets = spark.createDataFrame([("a", "s", 1, ["L", "K"]), ("a", "s", 2, ["y", "x"])],
                                   "source_file string, sheet string, row_no bigint, cells array<string>")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        lines = gd.lines_by_header(sheets, 1, {"k": "K", "l": "L"})
        assert "hashpartitioning" not in plan_text(lines)
        assert [tuple(r) for r in lines.collect()] == [("a", 2, "x", "y")]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_ledger_cleaning_is_short_enough_to_be_compiled(spark, data_root):
    export = spark.read.parquet(os.path.join(data_root, "sf0.001", "ledger_export.parquet"))
    assert longest_method(lg.delivered(export)) < 8000


def test_budget_cleaning_is_short_enough_to_be_compiled(spark, data_root):
    sheet = spark.read.parquet(os.path.join(data_root, "sf0.001", "expense_sheet.parquet"))
    assert longest_method(ex.apply_cleaning_spec(sheet)) < 8000
