"""Long budget sheet -> typed expense rows, checked against the target definition."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom import specs
from ledgerloom.functions.cleaning import (
    clean_code,
    clean_text,
    month_to_date,
    nan_to_null,
    parse_decimal,
    parse_int,
)
from ledgerloom.sources.catalog import ColumnRule, reasons_column, violation_checks

EXPENSE_NAMES = [name for name, _ in specs.EXPENSE_COLUMNS]
EXPENSE_TYPES = dict(specs.EXPENSE_COLUMNS)


def _cleaner(kind: str, c: F.Column, length: int | None) -> F.Column:
    if kind == "text":
        return clean_text(c, length)
    if kind == "code":
        return clean_code(c)
    if kind == "int":
        return parse_int(c)
    if kind == "month":
        # In a lambda the long month rule stays out of the code generated for a row, which the
        # JVM compiles only while it is short.
        return F.get(F.transform(F.array(c), lambda text: month_to_date(text)), F.lit(0))
    if kind == "decimal":
        return nan_to_null(parse_decimal(c))
    raise ValueError(f"unknown cleaner {kind!r}")


def apply_cleaning_spec(sheet: DataFrame, spec=specs.EXPENSE_SPEC,
                        keep: tuple[str, ...] = ("source_file", "row_no")) -> DataFrame:
    """One select applying each column's cleaner; absent source columns become NULL."""
    present = set(sheet.columns)
    cols = []
    for source, target, kind, length in spec:
        if source in present:
            cols.append(_cleaner(kind, F.col(source), length).alias(target))
        else:
            cols.append(F.lit(None).cast(EXPENSE_TYPES[target]).alias(target))
    return sheet.select(*[k for k in keep if k in present], *cols)


def align_to_target(spark: SparkSession, source_columns: list[str], catalog: DataFrame,
                    table: str = specs.EXPENSE_TABLE, spec=specs.EXPENSE_SPEC) -> DataFrame:
    """Mapping pairs whose source column exists and whose target is in the catalog.

    Raises when no pair survives, so a load never starts on an unrelated sheet.
    """
    pairs = [(s, t) for s, t, _, _ in spec if s in set(source_columns)]
    mapping = spark.createDataFrame(pairs, "source_column string, target_column string")
    targets = (catalog.where(F.col("table_name") == table)
               .select(F.col("column_name").alias("target_column"), "ordinal_position"))
    kept = mapping.join(targets, "target_column").select(
        "source_column", "target_column", "ordinal_position")
    if kept.isEmpty():
        raise ValueError(f"no column of the sheet maps to a column of {table!r}")
    return kept


def check_rows(rows: DataFrame, rules: list[ColumnRule]) -> DataFrame:
    """Add ``reasons`` (every definition the row breaks) and ``accepted``.

    Columns the definition does not list are set to NULL, as the table would leave
    them.
    """
    targets = {r.column_name for r in rules}
    keep = [c for c in rows.columns if c not in EXPENSE_TYPES]
    rows = rows.select(*keep, *[
        F.col(c) if c in targets else F.lit(None).cast(EXPENSE_TYPES[c]).alias(c)
        for c in EXPENSE_NAMES])
    checks = violation_checks(rules, EXPENSE_NAMES)
    return (rows.withColumn("reasons", reasons_column(checks))
            .withColumn("accepted", F.size("reasons") == 0))


def refresh_rows(sheet: DataFrame, rules: list[ColumnRule],
                 spec=specs.EXPENSE_SPEC) -> DataFrame:
    """Cleaned, distinct sheet rows with ``reasons`` and ``accepted``."""
    rows = apply_cleaning_spec(
        sheet.repartition("source_file", "row_no").dropDuplicates(["source_file", "row_no"]), spec)
    return check_rows(rows, rules)


def rows_from_master(master: DataFrame) -> DataFrame:
    """Expense rows from the long master table: texts cleaned as the refresh cleans
    them, month labels as dates, plan kept, metrics NULL."""
    by_name = {s: (t, kind, n) for s, t, kind, n in specs.EXPENSE_SPEC}
    cols = []
    for source in specs.BUDGET_ID_COLUMNS + ("month",):
        target, kind, n = by_name[source]
        cols.append(_cleaner(kind, F.col(source), n).alias(target))
    out = master.select("source_file", "row_no", "month_pos", *cols, "plan",
                        *[F.lit(None).cast("double").alias(m) for m in specs.METRIC_COLUMNS])
    return out.select("source_file", "row_no", "month_pos", *EXPENSE_NAMES)


def expense_values(rows: DataFrame) -> DataFrame:
    """Stored expense columns, in table order."""
    return rows.select(*EXPENSE_NAMES)


def normalize_nulls(expense: DataFrame) -> DataFrame:
    """NaN -> NULL in plan and the five metrics; everything else unchanged."""
    return expense.withColumns({c: nan_to_null(c) for c in specs.EXPENSE_NUMERIC})


def drop_null_keys(sheet: DataFrame) -> DataFrame:
    """Cleaned key columns of every sheet row, rows with a missing key part removed."""
    keys = sheet.select(
        "source_file", "row_no",
        month_to_date("month").alias("month"),
        clean_text("department_code", specs.UPSERT_KEY_LENGTH).alias("cost_center_code"),
        clean_text("account_code", specs.UPSERT_KEY_LENGTH).alias("account_code"))
    return keys.dropna(subset=list(specs.UPSERT_KEYS))


def plan_by_cost_center(expense: DataFrame) -> DataFrame:
    """Lines and planned amount per cost centre and month (NULL and NaN plans ignored)."""
    return (expense.groupBy("cost_center_code", "month")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum(nan_to_null("plan")).alias("plan")))


def month_coverage(expense: DataFrame, year: int = 2025) -> DataFrame:
    """Per cost centre and account: the year's months with a plan, and those without any
    row. A plan of 0 is an empty cell that the reshape filled."""
    months = F.sequence(F.make_date(F.lit(year), F.lit(1), F.lit(1)), F.make_date(F.lit(year), F.lit(12), F.lit(1)),
                        F.expr("interval 1 month"))
    month = F.when(F.year("month") == year, F.trunc("month", "month"))
    planned = F.coalesce(nan_to_null("plan") != 0, F.lit(False))
    return (expense.groupBy("cost_center_code", "account_code")
            .agg(F.sort_array(F.collect_set(F.when(planned, month))).alias("planned_months"), F.collect_set(month).alias("seen"))
            .select("cost_center_code", "account_code", "planned_months",
                    F.array_except(months, "seen").alias("missing_months")))


def period_month(period_sort: str) -> F.Column:
    """First day of the month that a sortable period ('yyyyMM') names, NULL for other text."""
    year, month = F.substring(period_sort, 1, 4).try_cast("int"), F.substring(period_sort, 5, 2).try_cast("int")
    return F.when(F.col(period_sort).rlike(r"^[0-9]{6}\z") & month.between(1, 12), F.make_date(year, month, F.lit(1)))


def plan_vs_actual(expense: DataFrame, ledger: DataFrame) -> DataFrame:
    """Plan against actual net spend per month, cost centre and account.

    Both sides are aggregated to one row per key before the full outer join, so the
    join never sees more than one row per key on either side.
    """
    keys = ["month", "cost_center_code", "account_code"]
    plan = (expense.dropna(subset=keys).groupBy(*keys)
            .agg(F.coalesce(F.sum(nan_to_null("plan")), F.lit(0.0)).alias("plan")))
    actual = (ledger.withColumn("month", period_month("period_sort")).dropna(subset=keys)
              .groupBy(*keys)
              .agg((F.coalesce(F.sum("debit_accounted_amount"), F.lit(0))
                    - F.coalesce(F.sum("credit_accounted_amount"), F.lit(0)))
                   .cast("decimal(38,2)").alias("actual")))
    joined = plan.join(actual, keys, "full")
    return joined.select(
        *keys, F.coalesce("plan", F.lit(0.0)).alias("plan"),
        F.coalesce("actual", F.lit(0).cast("decimal(38,2)")).cast("decimal(38,2)").alias("actual"),
    ).withColumn("variance", F.col("actual").cast("double") - F.col("plan"))


def rollup(comparison: DataFrame) -> DataFrame:
    """Plan and spend added up over every subset of month, cost centre and account; a NULL
    means all. ``comparison`` has one row for each of their combinations, without NULLs, so
    the eight copies that Spark makes of a row are of these, not of the stored lines."""
    return (comparison.cube("month", "cost_center_code", "account_code")
            .agg(F.sum("plan").alias("plan"), F.sum("actual").cast("decimal(38,2)").alias("actual"))
            .withColumn("variance", F.col("actual").cast("double") - F.col("plan")))


def year_to_date(comparison: DataFrame, year: int = specs.BUDGET_YEAR) -> DataFrame:
    """Plan and spend from January up to each month of ``year``, and what remains of the
    year's plan, from the rows of ``plan_vs_actual``.

    One aggregate reduces a cost centre and account to its twelve running totals, so every
    pair has all months, also those without plan or spend.
    """
    in_year = comparison.where(F.year("month") == year)
    month = F.month("month")
    zero = F.lit(0).cast("decimal(38,2)")
    totals = in_year.groupBy("cost_center_code", "account_code").agg(*[
        total for m in range(1, 13) for total in (
            F.sum(F.when(month <= m, F.col("plan")).otherwise(0.0)).alias(f"plan_{m}"),
            F.sum(F.when(month <= m, F.col("actual")).otherwise(zero)).cast("decimal(38,2)").alias(f"actual_{m}"))])
    months = F.array(*[F.struct(F.make_date(F.lit(year), F.lit(m), F.lit(1)).alias("month"),
                                F.col(f"plan_{m}").alias("plan_to_date"), F.col(f"actual_{m}").alias("actual_to_date"))
                       for m in range(1, 13)])
    return (totals.select("cost_center_code", "account_code", F.col("plan_12").alias("year_plan"), F.inline(months))
            .select("cost_center_code", "account_code", "month", "plan_to_date", "actual_to_date", "year_plan",
                    (F.col("year_plan") - F.col("actual_to_date").cast("double")).alias("remaining")))


def refresh_changes(stored: DataFrame, accepted: DataFrame) -> DataFrame:
    """Lines and plan per month, cost centre and account in the stored expense table and in
    the rows that would replace it. A NULL key part equals another NULL."""
    sides = [rows.select(*specs.UPSERT_KEYS, nan_to_null("plan").alias("plan"), F.lit(new).alias("new"))
             for rows, new in ((stored, False), (accepted, True))]
    new = F.col("new")
    plan = lambda side: F.coalesce(F.sum(F.when(side, F.col("plan"))), F.lit(0.0))
    return (sides[0].unionByName(sides[1]).groupBy(*specs.UPSERT_KEYS)
            .agg(F.count_if(~new).alias("old_lines"), F.count_if(new).alias("new_lines"),
                 plan(~new).alias("old_plan"), plan(new).alias("new_plan"))
            .withColumn("status", F.when(F.col("old_lines") == 0, "added")
                        .when(F.col("new_lines") == 0, "removed").otherwise("kept")))


def require_rows(expense_sheet: DataFrame, monthly_grid: DataFrame,
                 ledger_export: DataFrame) -> DataFrame:
    """Data-row count per load input and whether a job may start on it."""
    from ledgerloom.operators.ledger import is_blank_line

    counts = (expense_sheet.select(F.lit("expense_sheet").alias("source"))
              .unionByName(monthly_grid.where((F.col("row_no") >= 2) & (F.size("cells") > 0))
                           .select(F.lit("monthly_grid").alias("source")))
              .unionByName(ledger_export.where(~is_blank_line())
                           .select(F.lit("ledger_export").alias("source"))))
    agg = counts.agg(*[F.count_if(F.col("source") == s).alias(s)
                       for s in ("expense_sheet", "monthly_grid", "ledger_export")])
    stack = F.array(*[F.struct(F.lit(s).alias("source"), F.col(s).alias("rows"))
                      for s in ("expense_sheet", "monthly_grid", "ledger_export")])
    return agg.select(F.inline(stack)).withColumn("ok", F.col("rows") > 0)
