"""Stored tables that are kept as one segment per budget month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ledgerloom.sinks.store import TableStore

MONTH_PART = "_month_part"


def month_part() -> F.Column:
    return F.coalesce(F.date_format(F.col("month"), "yyyy-MM-dd"), F.lit("none"))


def _segment_month(segment: str) -> str | None:
    marker = f"/{MONTH_PART}="
    return segment.rsplit(marker, 1)[1] if marker in segment else None


def months_of(df: DataFrame) -> set[str]:
    """Distinct month partition values of ``df`` (one per budget month, a small set)."""
    return {str(r[0]) for r in df.select(month_part()).distinct().collect()}


def rewrite_months(store: TableStore, table: str, months: set[str], new_rows) -> None:
    """Replace only the month segments of ``table`` named in ``months``.

    ``new_rows(current)`` receives the current rows of those months and returns their
    new rows (which must fall in the same months). Other months' segments are kept as
    they are. A table whose content is not yet split by month is rewritten once,
    split by month.
    """
    state = store.current(table)
    segments = state[1] if state else []
    split = bool(segments) and all(_segment_month(s) is not None for s in segments)
    if split:
        keep = [s for s in segments if _segment_month(s) not in months]
        touched = [s for s in segments if _segment_month(s) in months]
    else:
        keep, touched = [], segments
    if touched:
        current = store.read_segments(table, touched)
    else:
        schema = store.read(table).schema if segments else None
        current = store.spark.createDataFrame([], schema) if schema is not None else None
    rows = new_rows(current)
    path = store.staging_path(table)
    # A month's rows are gathered first, so its number of files follows its size.
    (rows.withColumn(MONTH_PART, month_part()).hint("rebalance", MONTH_PART)
     .write.partitionBy(MONTH_PART).parquet(path))
    stored = store.spark.read.schema(StructType([*rows.schema, StructField(MONTH_PART, StringType())])).parquet(path)
    written = sorted(r[0] for r in stored.select(MONTH_PART).distinct().collect())
    store.commit_segments(table, keep + [f"{path}/{MONTH_PART}={m}" for m in written],
                          list(rows.columns), rows.schema)
