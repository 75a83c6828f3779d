"""Wide budget sheet -> long budget lines, and the plan metrics derived from them.

The unpivot is a Generate over a fixed 12-element array per row: no shuffle, and
the whole scan -> unpivot -> project runs as one codegen stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom import specs
from ledgerloom.functions.cleaning import clean_text, coerce_plan, metric, month_to_date
from ledgerloom.operators.ordering import running_offsets
from ledgerloom.sources.grid import budget_data, budget_rows, cell, column_by_header

def unpivot_months(rows: DataFrame, positions: tuple[int, ...] = specs.MONTH_POSITIONS,
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per data row and month position: month = header cell, value = cell text.

    ``rows`` are budget data rows with ``cells`` and ``header``; empty month cells
    still give a row. Columns in ``keep`` are carried along.
    """
    months = F.array(*[
        F.struct(F.lit(p).alias("month_pos"), cell(p, "header").alias("month"),
                 cell(p).alias("value"))
        for p in positions])
    return rows.select("source_file", "row_no", *keep, F.inline(months))


def _ids(rows: DataFrame) -> DataFrame:
    return rows.withColumns({
        name: cell(p) for name, p in zip(specs.BUDGET_ID_COLUMNS, specs.BUDGET_ID_POSITIONS)})


def budget_master(grid: DataFrame) -> DataFrame:
    """Long master table: twelve rows per budget data row, plan coerced, metrics NULL."""
    rows = _ids(budget_rows(grid))
    long = unpivot_months(rows, keep=specs.BUDGET_ID_COLUMNS)
    return long.select(
        "source_file", "row_no", "month_pos", *specs.BUDGET_ID_COLUMNS, "month",
        coerce_plan("value").alias("plan"),
        *[F.lit(None).cast("double").alias(m) for m in specs.METRIC_COLUMNS],
    )


def budget_master_carry(grid: DataFrame) -> DataFrame:
    """Reshape variant: plan stays raw text and each row's own metric cells (found by
    header name) are repeated on all twelve of its month rows."""
    rows = _ids(budget_rows(grid)).withColumns({
        m: column_by_header(specs.METRIC_HEADERS[m]) for m in specs.METRIC_COLUMNS})
    long = unpivot_months(rows, keep=specs.BUDGET_ID_COLUMNS + specs.METRIC_COLUMNS)
    return long.select(
        "source_file", "row_no", "month_pos", *specs.BUDGET_ID_COLUMNS, "month",
        F.col("value").alias("plan"), *specs.METRIC_COLUMNS)


def derive_metrics(df: DataFrame, plan: str = "plan") -> DataFrame:
    """Replace the five metrics with plan * rate; a NULL or NaN plan gives NULL."""
    p = F.when(~F.isnan(F.col(plan)), F.col(plan))
    return df.withColumns({m: metric(p, m) for m in specs.METRIC_COLUMNS})


def plan_metrics(grid: DataFrame) -> DataFrame:
    """Plan and the five metrics summed per (cost centre, account, budget month).

    Hash aggregation with a map-side partial step, so a hot cost centre is combined
    before the shuffle.
    """
    rows = budget_rows(grid).withColumns({
        "cost_center_code": clean_text(cell(1), specs.UPSERT_KEY_LENGTH),
        "account_code": clean_text(cell(3), None),
    })
    long = unpivot_months(rows, keep=("cost_center_code", "account_code"))
    lines = long.select(
        "cost_center_code", "account_code", month_to_date("month").alias("month"),
        coerce_plan("value").alias("plan"))
    return lines.groupBy("cost_center_code", "account_code", "month").agg(
        F.sum("plan").alias("plan"),
        *[F.sum(metric(F.col("plan"), m)).alias(m) for m in specs.METRIC_COLUMNS],
        F.count(F.lit(1)).alias("lines"),
    )


def add_missing_columns(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Add every absent column of ``columns`` (name -> Spark type) as typed NULLs."""
    return df.withColumns({name: F.lit(None).cast(typ) for name, typ in columns.items()
                           if name not in df.columns})


def reorder_columns(df: DataFrame, order: list[str]) -> DataFrame:
    """Columns in the order given, ignoring names the frame lacks; the rest follow."""
    first = [c for c in order if c in df.columns]
    return df.select(*first, *[c for c in df.columns if c not in first])


def filter_month(sheet: DataFrame, label: str, column: str = "month") -> DataFrame:
    """Rows whose month label equals ``label`` exactly."""
    return sheet.where(F.col(column) == F.lit(label))


def distinct_months(sheet: DataFrame, column: str = "month") -> DataFrame:
    """Distinct non-null month labels numbered by first occurrence in sheet order.

    Labels are reduced map-side to their first (source_file, row_no); the numbering is
    a running count over those rows, computed in range slices.
    """
    first = (sheet.where(F.col(column).isNotNull())
             .groupBy(column)
             .agg(F.min(F.struct("source_file", "row_no")).alias("first"),
                  F.lit(1).alias("one")))
    numbered = running_offsets(first, [], "first", "one")
    return numbered.select(column, (F.col("offset") + 1).cast("int").alias("first_seen"))


def month_major_order(grid: DataFrame) -> DataFrame:
    """Rank of every master row in month-major order: month_pos, source_file, row_no.

    Computed without a global sort: every data row appears once per month position, so
    seq = month index * data rows + rows of earlier files + rank within the file. File
    offsets are running sums over per-file counts computed in range slices; the
    per-file rank runs within one file, bounded by the sheet's row limit.
    """
    rows = budget_data(grid).select("source_file", "row_no")
    per_file = rows.groupBy("source_file").agg(F.count(F.lit(1)).alias("n"))
    offsets = running_offsets(per_file, [], "source_file", "n").select(
        "source_file", F.col("offset").alias("file_offset"), F.col("group_total").alias("total"))
    ranked = rows.withColumn(
        "in_file", F.row_number().over(Window.partitionBy("source_file").orderBy("row_no")))
    positions = F.array(*[F.struct(F.lit(i).alias("month_index"), F.lit(p).alias("month_pos"))
                          for i, p in enumerate(specs.MONTH_POSITIONS)])
    return (ranked.join(offsets, "source_file")
            .select("source_file", "row_no", "file_offset", "total", "in_file",
                    F.inline(positions))
            .select("source_file", "row_no", "month_pos",
                    (F.col("month_index") * F.col("total") + F.col("file_offset")
                     + F.col("in_file")).cast("bigint").alias("seq")))
