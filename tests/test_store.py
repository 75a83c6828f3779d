"""Table store: versions, appends onto a registered dataset, empty tables, missing parts."""

import os
import re

import pytest

from ledgerloom.sinks.months import rewrite_months
from ledgerloom.sinks.store import job_store
from ledgerloom.sinks.writers import write_by_month


def rows(df):
    return sorted(r.id for r in df.collect())


def test_append_keeps_the_registered_dataset(spark):
    store = job_store(spark, "store-append")
    base = os.path.join(store.root, "external")
    spark.range(3).write.parquet(base)
    store.register("t", base)
    store.append("t", spark.range(10, 12))
    assert rows(store.read("t")) == [0, 1, 2, 10, 11]
    assert rows(spark.read.parquet(base)) == [0, 1, 2]


def test_empty_table_reads_back(spark):
    store = job_store(spark, "store-empty")
    out = store.replace("e", spark.range(5).where("id < 0"))
    assert out.count() == 0 and out.columns == ["id"]


def test_missing_segment_is_an_error(spark):
    store = job_store(spark, "store-missing")
    store.replace("t", spark.range(3))
    store.append("t", spark.range(3, 6))
    lost = store.current("t")[1][1].removeprefix("file:")
    os.rename(lost, lost + "-elsewhere")
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        store.read("t").collect()


def test_many_appends_are_read_in_one_scan(spark):
    store = job_store(spark, "store-scans")
    for k in range(10):
        store.append("t", spark.range(k, k + 1).coalesce(1))
    table = store.read("t")
    assert str(table._jdf.queryExecution().executedPlan().toString()).count("FileScan parquet") == 1
    assert rows(table) == list(range(10))


def test_a_months_files_follow_its_size(spark):
    store = job_store(spark, "store-months")
    lines = spark.range(1300).selectExpr("id", "add_months(date'2025-01-01', int(id % 13)) AS month").repartition(32)
    rewrite_months(store, "t", set(), lambda current: lines)
    assert len(store.read("t").inputFiles()) == len(store.current("t")[1]) == 13
    assert store.read("t").count() == 1300
    changed = lines.where("month = '2025-03-01'").limit(7)
    rewrite_months(store, "t", {"2025-03-01"}, lambda current: changed)
    assert store.read("t").count() == 1207 and len(store.read("t").inputFiles()) == 13


def test_writing_a_month_reads_only_that_month(spark):
    path = job_store(spark, "months").root
    lines = spark.range(120).selectExpr("id", "concat('m/', id % 12) AS month")
    assert write_by_month(lines, path).count() == 120
    again = write_by_month(lines.where("month = 'm/3'").limit(4), path)
    plan = again._jdf.queryExecution().executedPlan().toString()
    assert again.count() == 4 and re.search(r"month_file#\d+ = m_3\)\], PushedFilters", plan)
    assert spark.read.parquet(path).count() == 114
    with pytest.raises(ValueError, match="share the file name"):
        write_by_month(spark.createDataFrame([(1, "m_3")], "id bigint, month string"), path)
