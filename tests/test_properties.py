"""Property checks: cleaners against plain-Python statements of the same rules on
generated text, and row-count invariants of the jobs."""

import datetime as dt
import math
import os
import re
from decimal import ROUND_HALF_UP, Context, Decimal, InvalidOperation

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerloom import specs
from ledgerloom.functions import cleaning as fc
from ledgerloom.operators import ledger as lg
from ledgerloom.operators import reshape as rs
from ledgerloom.sources.catalog import column_rules
from ledgerloom.sources.grid import budget_rows
from ledgerloom.sources.tables import load

NUMBER = re.compile(r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?")
PIECES = st.sampled_from(["0", "1", "7", "12", ".", "-", "+", "e", "E", ",", " ", "\t", " ",
                          "nan", "NaN", "apr", "Dec", "jan", "May", "x", "/", ":", "13", "2025"])
TEXTS = st.lists(st.lists(PIECES, max_size=6).map("".join), min_size=30, max_size=80)


def spark_values(spark, fn, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r.out for r in df.select("i", fn(F.col("v")).alias("out")).orderBy("i").collect()]


def py_strip(v):
    return None if v is None else v.strip()


def py_clean(v, n=None):
    s = py_strip(v)
    if s is None or s == "" or s.lower() == "nan":
        return None
    return s if n is None else s[:n]


def py_decimal(v):
    s = py_strip(v)
    return float(s) if s is not None and NUMBER.fullmatch(s) else None


def py_int(v):
    s = py_strip(v)
    if s is None or not re.fullmatch(r"-?([0-9]+[.]?[0-9]*|[.][0-9]+)", s):
        return None
    whole = int(Decimal(s).to_integral_value(rounding="ROUND_DOWN"))
    return whole if -2**63 <= whole < 2**63 else None


def py_month(v):
    s = py_clean(v)
    if s is None:
        return None
    if re.fullmatch(r"[+-]?[0-9]+", s) and 1 <= int(s) <= 12:
        return dt.date(specs.BUDGET_YEAR, int(s), 1)
    for i, a in enumerate(specs.MONTH_ABBREVIATIONS, start=1):
        if a in s.lower():
            return dt.date(specs.BUDGET_YEAR, i, 1)
    return None


def py_amount(v):
    if v is None:
        return Decimal("0.00")
    t = v.replace(",", "").strip()
    if t == "" or not NUMBER.fullmatch(t):
        return Decimal("0.00")
    try:
        value = Decimal(t).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return value if len(value.as_tuple().digits) <= 38 else None


CODE_PIECES = st.sampled_from(["1", "23", "0", "5", ".", ".0", "e+", "E-", "e", "+", "-", "11",
                               "3", "A", "-1", "0.0"])
CODES = st.lists(st.lists(CODE_PIECES, max_size=5).map("".join), min_size=30, max_size=80)
PERIOD_PIECES = st.sampled_from(["Apr", "APR", "Dec", "Sep", "-", "25", "2025", " ", "x", ""])
PERIODS = st.lists(st.lists(PERIOD_PIECES, max_size=4).map("".join), min_size=30, max_size=80)
WIDE = Context(prec=120)


def py_repair_once(v):
    if v is None:
        return None
    out = v
    if NUMBER.fullmatch(v) and re.search("e[+-]", v.lower()):
        power = v.lower().split("e")[1][1:].lstrip("0")
        if not v.lower().split("e")[0].strip("+-.0"):
            out = "0"
        elif len(power) <= 4:
            exact = WIDE.create_decimal(v).normalize(WIDE)
            if abs(exact) >= Decimal("1e-4"):
                out = format(exact, "f")
    return out[:-2] if out.endswith(".0") else out


def py_period(v):
    if v is None or len(v.split("-")) != 2:
        return (None, None, None)
    first, second = v.split("-")
    name, number = specs.PERIOD_MONTHS.get(first, ("", ""))
    year = "20" + second
    return (year, name, year + number)


@settings(max_examples=6, deadline=None)
@given(CODES, PERIODS)
def test_code_and_period_rules(spark, codes, periods):
    codes = codes + ["1.23457E+11", "1.5e-3", "-2.5E+2", "1.5E-7", "0e+0", "0e+120", "-0E+5",
                     "1e+123", "1e+2323", "1e+99999", "1e-0000000004", None]
    assert spark_values(spark, fc.repair_code_once, codes) == [py_repair_once(v) for v in codes]
    got = [tuple(p) if p is not None else None for p in spark_values(spark, fc.split_period, periods)]
    assert got == [py_period(v) for v in periods]


@settings(max_examples=6, deadline=None)
@given(TEXTS)
def test_text_rules(spark, values):
    values = values + ["0E120", "-.0e+99", "1e-50", None]
    assert spark_values(spark, lambda c: fc.clean_text(c, 3), values) == [py_clean(v, 3) for v in values]
    assert spark_values(spark, fc.parse_decimal, values) == [py_decimal(v) for v in values]
    assert spark_values(spark, fc.parse_int, values) == [py_int(v) for v in values]
    assert spark_values(spark, fc.month_to_date, values) == [py_month(v) for v in values]
    assert spark_values(spark, fc.amount_value, values) == [py_amount(v) for v in values]


def test_long_rows_are_twelve_per_data_row(spark, data_root):
    for scale in ("sf0.001", "odd"):
        grid = load(spark, os.path.join(data_root, scale), "budget_grid")
        assert rs.budget_master(grid).count() == 12 * budget_rows(grid).count()


def test_accepted_plus_rejected_is_every_candidate(spark, data_root):
    folder = os.path.join(data_root, "odd")
    rules = column_rules(load(spark, folder, "column_catalog"), specs.LEDGER_TABLE)
    cands = lg.candidates(load(spark, folder, "ledger_export"))
    checked = lg.with_reasons(cands, rules)
    assert lg.accepted_rows(checked).count() + lg.quarantine(checked).count() == cands.count()
    summary = lg.load_summary(checked).first()
    assert summary.processed == summary.inserted + summary.errors == cands.count()
