"""Reports on made-up ledger lines, against plain-Python versions of their rules."""

import datetime as dt
import random
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators import expense, history, settlement, suppliers
from ledgerloom.operators.ordering import last_values

LEDGER = ("supplier_code string, date timestamp_ntz, invoice_no string, period_sort string, cost_center_code string, "
          "debit_accounted_amount decimal(18,2), credit_accounted_amount decimal(18,2)")


def day(n):
    return dt.datetime(2025, 1, 1) + dt.timedelta(days=n)


def entry(supplier="V1", date=None, invoice=None, period="202501", center="D1", debit=None, credit=None):
    money = [None if x is None else Decimal(str(x)) for x in (debit, credit)]
    return (supplier, date, invoice, period, center, *money)


def test_last_values_across_slices(spark):
    rng = random.Random(3)
    rows = [(rng.choice("aaaab"), k, rng.choice([None, None, None, k])) for k in range(300)]
    df = spark.createDataFrame(rows, "g string, at int, v int").repartition(5)
    for own_row in (True, False):
        last, expected = {}, set()
        for g, at, v in sorted(rows):
            if own_row and v is not None:
                last[g] = v
            expected.add((g, at, last.get(g)))
            last[g] = last.get(g) if v is None else v
        assert {tuple(r) for r in last_values(df, ["g"], ["at"], ["v"], own_row, slices=7).collect()} == expected


def plain_settlement(rows):
    items = defaultdict(Counter)
    for supplier, date, invoice, _, _, debit, credit in rows:
        for amount in (debit or 0, -(credit or 0)):
            if amount and supplier is not None:
                items[supplier, amount > 0][date, invoice] += abs(amount)
    found = Counter()
    for supplier in {s for s, _ in items}:
        sides = [[[key, amount] for key, amount in sorted(items[supplier, side].items(), key=lambda x: (
            x[0][0] is None, x[0][0] or day(0), x[0][1] is None, x[0][1] or ""))] for side in (True, False)]
        debits, credits = sides
        while debits and credits:
            amount = min(debits[0][1], credits[0][1])
            found[supplier, "settled", *debits[0][0], *credits[0][0], amount] += 1
            for side in sides:
                side[0][1] -= amount
                if not side[0][1]:
                    side.pop(0)
        found.update((supplier, "open debit", *key, None, None, amount) for key, amount in debits)
        found.update((supplier, "open credit", None, None, *key, amount) for key, amount in credits)
    return found


def test_settlement_of_a_supplier_with_most_lines(spark):
    rng = random.Random(5)
    rows = [entry(rng.choice(["V1"] * 5 + ["V2", None]), rng.choice([None, day(rng.randrange(40))]), rng.choice([None, "a", "b", "B"]),
                  debit=rng.choice([None, 0, rng.randrange(-300, 900) / 100]), credit=rng.choice([None, rng.randrange(-300, 900) / 100]))
            for _ in range(400)] + [entry("only debit", day(1), "x", debit=5)] * 2
    got = Counter(map(tuple, settlement.settle(spark.createDataFrame(rows, LEDGER).repartition(3)).collect()))
    assert got == plain_settlement(rows)
    assert settlement.settle(spark.createDataFrame([], LEDGER)).count() == 0


def test_shared_cost_adds_up_to_the_cent(spark):
    rows = [entry(period="1", center="H", debit="100.00"), *(entry(period="1", center=f"D{k}", debit=1) for k in (3, 1, 2)),
            entry(period="1", center="D4", credit=9), entry(period="1", center="D5", debit=2, credit=2),
            entry(period="2", center="H", credit="0.05"), entry(period="2", center="D2", debit=1), entry(period="2", center="D1", debit=1),
            entry(period="3", center="H", debit=7), entry(period="3", center="D1", credit=1), entry(period="4", center="D1", debit=1),
            entry(period="5", center="H", debit=1, credit=1), entry(period="5", center="D1", debit=1), entry(period=None, center="H", debit=5)]
    got = {(r.period_sort, r.cost_center_code): (r.own_cost, r.share)
           for r in settlement.allocate_shared_cost(spark.createDataFrame(rows, LEDGER), "H").collect()}
    money = lambda a, b: (Decimal(a), Decimal(b))
    assert got == {("1", "D1"): money("1", "33.34"), ("1", "D2"): money("1", "33.33"), ("1", "D3"): money("1", "33.33"),
                   ("2", "D1"): money("1", "-0.03"), ("2", "D2"): money("1", "-0.02"), ("3", "H"): money("0", "7")}


VERSIONS = ("refreshed_at timestamp_ntz, line_id bigint, cost_center_code string, account_code string, activity_name string, "
            "month date, plan double")


def version(refresh, line, plan, center="D1"):
    return (day(refresh), line, center, "7", None, dt.date(2025, 1, 1), plan)


def test_line_history(spark):
    nan = float("nan")
    rows = [version(1, 1, 5.0), version(2, 1, 5.0), version(2, 1, 5.0), version(3, 1, 6.0), version(4, 1, 5.0),  # goes back
            version(1, 2, nan), version(2, 2, nan), version(4, 2, nan),  # misses a refresh
            version(1, 3, 0.0), version(2, 3, -0.0), version(3, 3, None), version(4, 3, None), version(2, 4, 1.0, None)]
    got = {(r.line_id, r.valid_from, r.valid_to) for r in history.line_history(spark.createDataFrame(rows, VERSIONS)).collect()}
    assert got == {(1, day(1), day(3)), (1, day(3), day(4)), (1, day(4), None), (2, day(1), day(3)), (2, day(4), None),
                   (3, day(1), day(3)), (3, day(3), None), (4, day(2), day(3))}


def test_budget_in_force(spark):
    versions = spark.createDataFrame(
        [version(1, 1, 5.0), version(1, 1, 5.0), version(1, 2, 2.0), version(1, 3, float("nan")), version(3, 1, None)], VERSIONS)
    lines = [entry(date=date, invoice=str(k), period=period, center=center) + ("7",) for k, (date, period, center) in enumerate([
        (day(0), "202501", "D1"), (day(1), "202501", "D1"), (day(2), "202501", "D1"), (day(3), "202501", "D1"), (None, "202501", "D1"),
        (day(2), "202502", "D1"), (day(2), "2025", "D1"), (day(2), None, "D1"), (day(2), "202501", None), (day(2), "202501", "D1 ")])] * 2
    got = history.budget_at_posting(spark.createDataFrame(lines, LEDGER + ", account_code string"), versions).collect()
    assert len(got) == 20
    assert {r.invoice_no: (r.refreshed_at, r.plan) for r in got} == {
        "0": (None, None), "1": (day(1), 7.0), "2": (day(1), 7.0), "3": (day(3), None), "4": (None, None),
        **{str(k): (day(1), None) for k in range(5, 10)}}


def test_aliases_equal_comparing_all_names(spark):
    rng = random.Random(7)
    names = ["Acme Tools (Thai) Co., Ltd.", "ACME tools thai co ltd", "Acme Tool Thai Co Ltd", "a", "A.", "--", "", None, "ab", "Åsa & Söner"]
    names += ["".join(rng.choice("ab ") for _ in range(rng.randrange(1, 14))) for _ in range(120)]
    rows = [(f"S{rng.randrange(60)}", name) for name in names for _ in range(2)] + [(None, "a"), ("S1", "acme tools thai co ltd")]
    plain = lambda name: " ".join("".join(c if c.isalnum() else " " for c in name.lower()).split())
    entries = sorted({(code, plain(name)) for code, name in rows if code and name and plain(name)})
    pieces = {name: {name[k:k + 3] for k in range(max(len(name) - 2, 1))} for _, name in entries}
    expected = {(*a, *b, len(pieces[a[1]] & pieces[b[1]]) / len(pieces[a[1]] | pieces[b[1]])) for k, a in enumerate(entries)
                for b in entries[k + 1:] if 4 * len(pieces[a[1]] & pieces[b[1]]) >= 3 * len(pieces[a[1]] | pieces[b[1]])}
    journal = spark.createDataFrame(rows, "supplier_code string, supplier_name string")
    got = suppliers.supplier_aliases(journal).collect()
    assert len(got) == len(expected) > 50 and {tuple(r) for r in got} == expected


def test_frequent_suppliers_keep_their_bounds(spark):
    # 30,000 suppliers with one line each beside a few busy ones, more than the sketch tracks.
    busy = {f"V{k}": n for k, n in enumerate((40_000, 1_500, 1_001, 850, 700))}
    rows = spark.range(30_000).select(F.concat(F.lit("rare"), "id").alias("supplier_code"))
    for code, n in busy.items():
        rows = rows.unionByName(spark.range(n).select(F.lit(code).alias("supplier_code")))
    total = 30_000 + sum(busy.values())
    ledger = rows.unionByName(spark.range(9).select(F.lit(None).cast("string").alias("supplier_code"))).repartition(6).withColumn(
        "period_sort", F.lit(None).cast("string"))
    got = {r.supplier_code: r for r in suppliers.frequent_suppliers(ledger).collect()}
    exact = {code: n for code, n in busy.items()}
    assert {code for code, n in exact.items() if n >= 0.01 * total} <= set(got) <= {code for code, n in exact.items() if n >= 0.009 * total}
    assert all(r.period_lines == total and abs(r.supplier_lines - exact[code]) <= 0.001 * total for code, r in got.items())


def test_invoice_gaps(spark):
    numbers = ["INV25-007", "INV25-10", "INV25-10", "INV25-0010", "7", "9", "x", None, "A" + "1" * 19, "A1", "A3\n", "é-1", "é-" + "9" * 18]
    numbers += [f"hot{k}" for k in range(500) if k % 50]
    rows = spark.createDataFrame([(n,) for n in numbers], "invoice_no string").repartition(4)
    got = {tuple(r) for r in suppliers.invoice_number_gaps(rows).collect()}
    assert got == {("INV25-", 8, 9, 2), ("", 8, 8, 1), ("é-", 2, 10 ** 18 - 2, 10 ** 18 - 3), *(("hot", k, k, 1) for k in range(50, 500, 50))}


def test_every_level_of_the_rollup_adds_up(spark):
    rows = [(dt.date(2025, m, 1), center, account, float(m), Decimal(m)) for m in (1, 2) for center in "xy" for account in "12"]
    got = expense.rollup(spark.createDataFrame(rows, "month date, cost_center_code string, account_code string, plan double, actual decimal(38,2)"))
    levels = defaultdict(float)
    for r in got.collect():
        levels[r.month is None, r.cost_center_code is None, r.account_code is None] += r.plan
    assert len(levels) == 8 and set(levels.values()) == {12.0}
