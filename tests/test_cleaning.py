"""Hand-derived vectors for every cleaner, evaluated as Spark column expressions."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerloom.functions import cleaning as fc


def run(spark, fn, values, kind="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {kind}")
    return [r.out for r in df.select("i", fn(F.col("v")).alias("out")).orderBy("i").collect()]


def test_clean_text(spark):
    got = run(spark, lambda c: fc.clean_text(c, 3),
              [" A1 ", "\tA\n", "abcdef", "ab cd", "ค่าไฟ", " NaN ", "", None, " x　"])
    assert got == ["A1", "A", "abc", "ab ", "ค่า", None, None, None, "x"]


def test_clean_code(spark):
    got = run(spark, fc.clean_code, [" 0012 ", "123456789012345678901", "nan", "NAN"])
    assert got == ["0012", "123456789012345678901", None, None]


def test_parse_int(spark):
    got = run(spark, fc.parse_int, ["007", "12.7", "-12.7", ".5", "+5", "1e3", "1,000", "1-2",
                                    "1.2.3", "99999999999999999999", " 42 ", None, "-.5"])
    assert got == [7, 12, -12, 0, None, None, None, None, None, None, 42, None, 0]


def test_parse_decimal_and_coerce(spark):
    got = run(spark, fc.parse_decimal, [" 1.5 ", "1e3", "1,234.50", "1d", "", "inf", "5."])
    assert got == [1.5, 1000.0, None, None, None, None, 5.0]
    got = run(spark, fc.coerce_plan, ["1.5", "1,234.50", "-", None])
    assert got == [1.5, 0.0, 0.0, 0.0]


def test_amounts(spark):
    values = ["1,234.50", "-7", "1e3", "(500)", "", None, "0.00", "abc", "1.005",
              "123456789012345678901"]
    got = run(spark, fc.amount_value, values)
    assert got == [Decimal("1234.50"), Decimal("-7.00"), Decimal("1000.00"), Decimal("0.00"),
                   Decimal("0.00"), Decimal("0.00"), Decimal("0.00"), Decimal("0.00"),
                   Decimal("1.01"), Decimal("123456789012345678901.00")]
    stored = run(spark, fc.amount_stored, values)
    assert stored[:3] == [Decimal("1234.50"), Decimal("-7.00"), Decimal("1000.00")]
    assert stored[3:] == [None] * 5 + [Decimal("1.01"), None]
    assert run(spark, fc.amount_overflows, values) == [False] * 9 + [True]


def test_repair_code_once(spark):
    got = run(spark, fc.repair_code_once,
              ["1.23457E+11", "1.5e-3", "1e3", "123.0", "1.00", "00123", "A.0", "SITE-1", "1.0.0",
               "1.5E-7", None, "-2.5E+2"])
    assert got == ["123457000000", "0.0015", "1e3", "123", "1.00", "00123", "A", "SITE-1", "1.0",
                   "1.5E-7", None, "-250"]


def test_repair_keeps_every_digit_of_long_codes(spark):
    got = run(spark, fc.repair_code_once,
              ["1E+40", "12345678901234567.5e+0", "123456789012345678901234567890123456789012345e-2", "-.5e+1", "+12.50e-1", "1e-4", "9.9e-5"])
    assert got == ["1" + "0" * 40, "12345678901234567.5", "1234567890123456789012345678901234567890123.45", "-5", "1.25", "0.0001", "9.9e-5"]


def test_repair_code_twice(spark):
    assert run(spark, fc.repair_code, ["1.0.0", "1.23457E+11"]) == ["1", "123457000000"]


def test_month_to_date(spark):
    got = run(spark, fc.month_to_date, ["04", "April", "Apr-26", "Summary", "Dec-Jan", "4.0", "13",
                                        "2025-04-01 00:00:00", " nan ", None, "+4", "-4"])
    d = lambda m: dt.date(2025, m, 1)
    assert got == [d(4), d(4), d(4), d(3), d(1), None, None, None, None, None, d(4), None]


def test_split_period(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(
        ["Apr-25", "APR-25", "Apr-2025", "Apr-", "Apr25", "2025-04-01", None])], "i int, v string")
    rows = df.select("i", fc.split_period("v").alias("p")).orderBy("i").collect()
    got = [tuple(r.p) for r in rows]
    assert got == [("2025", "April", "202504"), ("2025", "", "2025"), ("202025", "April", "20202504"),
                   ("20", "April", "2004"), (None, None, None), (None, None, None), (None, None, None)]


def test_parse_date_shapes(spark):
    got = run(spark, fc.parse_date, ["2025-001-01", "2025-04-01 1:02:03", "01-Apr-025", "1/1/25",
                                     "20251-01-01", "29-Feb-24", "29-Feb-25", "2025-4-1"])
    assert got == [None, None, None, None, None, dt.datetime(2024, 2, 29), None,
                   dt.datetime(2025, 4, 1)]


def test_parse_date(spark):
    got = run(spark, fc.parse_date, ["2025-04-01 10:30:00", "01-APR-25", "4/1/2025", "2025-02-31",
                                     "junk", None, " 15-apr-2025 "])
    assert got == [dt.datetime(2025, 4, 1, 10, 30), dt.datetime(2025, 4, 1), dt.datetime(2025, 4, 1),
                   None, None, None, dt.datetime(2025, 4, 15)]


def test_safe_name(spark):
    assert run(spark, fc.safe_name, ["a/b\\c:d"]) == ["a_b_c_d"]


def test_nan_to_null_and_metrics(spark):
    got = run(spark, fc.nan_to_null, [float("nan"), float("inf"), 1.0, None], "double")
    assert got[0] is None and got[1] == float("inf") and got[2:] == [1.0, None]
    plan = [10000.0]
    assert [run(spark, lambda c, m=m: fc.metric(c, m), plan, "double")[0]
            for m in ("target_reduction", "ratio_plan_MC", "ratio_result_MC",
                      "ratio_plan_ASSY", "ratio_result_ASSY")] == pytest.approx([1000, 5, 3, 2, 1])


def test_na_tokens(spark):
    df = spark.createDataFrame([(["NaN", " NaN", "007", "", "#N/A", None, "nan "],)], "cells array<string>")
    got = df.select(fc.na_tokens_to_null("cells").alias("c")).first().c
    assert got == [None, " NaN", "007", None, None, None, "nan "]


def test_add_and_reorder_columns(spark):
    from ledgerloom.operators.reshape import add_missing_columns, reorder_columns

    df = spark.createDataFrame([("a", 1.0)], "b string, plan double")
    out = reorder_columns(add_missing_columns(df, {"plan": "double", "ratio_plan_MC": "double"}),
                          ["ratio_plan_MC", "missing", "b"])
    assert out.columns == ["ratio_plan_MC", "b", "plan"]
    assert out.first().asDict() == {"ratio_plan_MC": None, "b": "a", "plan": 1.0}
    assert dict(out.dtypes)["ratio_plan_MC"] == "double"
