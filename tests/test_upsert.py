"""The upsert on a hand-built case: last write wins, NULLs overwrite, NULL keys never match."""

import datetime as dt

from ledgerloom import specs
from ledgerloom.operators import merge as mg

HEADER = ["Month", "Department Code", "Account Code", "Target reduction (Start from Jul'25)",
          "ratio_plan_MC", "ratio_result_MC", "ratio_plan_ASSY", "ratio_result_ASSY"]
APR = dt.date(2025, 4, 1)


def expense_frame(spark, rows):
    schema = ", ".join(f"{n} {t}" for n, t in specs.EXPENSE_COLUMNS)
    full = []
    for cc, plan, m in rows:
        full.append((cc, None, "5100" if cc else None, None, None, None, None, None, None,
                     APR if cc else None, plan, m, m, m, m, m))
    return spark.createDataFrame(full, schema)


def grid(spark, files):
    rows = []
    for name, header, data in files:
        rows.append((name, "Sheet1", 1, header))
        for i, cells in enumerate(data, start=2):
            rows.append((name, "Sheet1", i, cells))
    return spark.createDataFrame(rows, "source_file string, sheet string, row_no bigint, cells array<string>")


def update(cc, m):
    return ["April", cc, "5100"] + ([None if m is None else str(m)] * 5)


def test_upsert_case(spark):
    target = expense_frame(spark, [("A", 100.0, 1.0), ("A", 200.0, 2.0), ("B", 300.0, 3.0),
                                   ("C", 400.0, 4.0), (None, 500.0, 5.0)])
    source = grid(spark, [
        ("april.xlsx", HEADER, [update("A", 10), update("D", 40), update("A", 11), update("B", None),
                                update("D", 41), update(None, 99), []]),
        # made-up sheet missing a required header: skipped whole
        ("broken.xlsx", HEADER[:-1], [update("A", 77)]),
    ])
    latest = mg.latest_per_key(mg.valid_source_rows(source))
    result = mg.upsert(target, latest)
    got = sorted((r.cost_center_code or "", r.plan, r.target_reduction) for r in result.collect())
    assert got == sorted([("A", 100.0, 11.0), ("A", 200.0, 11.0), ("B", 300.0, None),
                          ("C", 400.0, 4.0), ("", 500.0, 5.0), ("D", None, 41.0)])
    counts = mg.upsert_counts(source, target).first().asDict()
    assert counts == {"updates": 4, "inserts": 1, "dropped": 2, "skipped_files": 1}


def test_upsert_is_repeatable(spark):
    target = expense_frame(spark, [("A", 100.0, 1.0)])
    source = grid(spark, [("m.xlsx", HEADER, [update("A", 10), update("E", 50)])])
    latest = mg.latest_per_key(mg.valid_source_rows(source))
    once = mg.upsert(target, latest)
    twice = mg.upsert(once, latest)
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, twice.collect()), key=repr)


def test_latest_does_not_depend_on_partitioning(spark):
    rows = [update("A", i) for i in range(50)]
    source = grid(spark, [("m.xlsx", HEADER, rows)])
    for n in (1, 7):
        latest = mg.latest_per_key(mg.valid_source_rows(source.repartition(n)))
        assert [r.target_reduction for r in latest.collect()] == [49.0]
