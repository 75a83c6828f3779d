"""Running sums in range slices equal a brute-force running sum."""

import random

from pyspark.sql import functions as F

from ledgerloom.operators import ordering
from ledgerloom.operators.ordering import running_offsets


def test_running_offsets_match_brute_force(spark):
    rnd = random.Random(7)
    rows = [(g, f"file-{i:04d}", rnd.randint(0, 50)) for g in ("a", "b", "c") for i in range(rnd.randint(1, 40))]
    rows += [("hot", f"file-{i:04d}", 3) for i in range(300)]  # one group with most rows
    df = spark.createDataFrame(rows, "g string, f string, n bigint")
    got = {(r.g, r.f): (r.offset, r.group_total)
           for r in running_offsets(df, ["g"], "f", "n", slices=5).collect()}
    expected = {}
    for g in {r[0] for r in rows}:
        members = sorted((f, n) for gg, f, n in rows if gg == g)
        total, acc = sum(n for _, n in members), 0
        for f, n in members:
            expected[(g, f)] = (acc, total)
            acc += n
    assert got == expected
    ungrouped = {r.f: r.offset for r in running_offsets(df.where(F.col("g") == "hot"), [], "f", "n", 4).collect()}
    assert ungrouped == {f: 3 * i for i, f in enumerate(sorted(ungrouped))}


def test_one_row_is_kept_for_each_key(spark):
    rows = spark.createDataFrame([("a", 1, "x"), ("a", 1, "y"), ("a", 2, "x"), (None, 1, "z"), (None, 1, "z")],
                                 "file string, n int, text string")
    kept = ordering.one_per_key(rows, ["file", "n"])
    assert kept.columns == rows.columns
    assert sorted(((r.file, r.n) for r in kept.collect()), key=repr) == [("a", 1), ("a", 2), (None, 1)]
