"""General-ledger export cleaning, validation against the target definition, and totals.

An export line is identified by (source_file, row_no); lines delivered twice are exact
copies, so de-duplication keeps one per identity. All checks and totals are column
expressions and hash aggregates with map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom import specs
from ledgerloom.functions.cleaning import (
    amount_from_text,
    amount_text,
    amount_value,
    parse_date,
    repair_code,
    split_period,
    strip,
)
from ledgerloom.operators.ordering import one_per_key
from ledgerloom.sources.catalog import ColumnRule, reasons_column, violation_checks

LINE_KEYS = ("source_file", "row_no")
LEDGER_NAMES = tuple(name for name, _ in specs.LEDGER_COLUMNS)
# Codes that spreadsheets mangle into scientific notation or a trailing '.0'.
REPAIRED_CODES = ("sub_account_code", "supplier_site_code")


def distinct_lines(export: DataFrame) -> DataFrame:
    """One row per (source_file, row_no): a line read twice counts once."""
    return one_per_key(export, list(LINE_KEYS))


def is_blank_line(columns: tuple[str, ...] = specs.LEDGER_DATA_COLUMNS) -> F.Column:
    """All data columns NULL (an empty string is not NULL)."""
    return F.coalesce(*[F.col(c) for c in columns]).isNull()


def drop_blank_rows(export: DataFrame) -> DataFrame:
    return export.where(~is_blank_line())


def clean_lines(lines: DataFrame) -> DataFrame:
    """Cleaned ledger columns plus the identity, exact amount values and overflow flags."""
    period = split_period("period")
    # Texts that several cleaners read are prepared once in their own projection.
    lines = lines.withColumns({
        "_date": strip("date"),
        "_debit": amount_text("debit_accounted_amount"),
        "_credit": amount_text("credit_accounted_amount"),
    })
    first = lines.select(
        *LINE_KEYS, "period",
        period.getField("period_year").alias("period_year"),
        period.getField("period_month").alias("period_month"),
        period.getField("period_sort").alias("period_sort"),
        parse_date("_date").alias("date"),
        "invoice_no", "account_code", "account_name",
        repair_code("sub_account_code").alias("sub_account_code"),
        F.col("department").alias("cost_center_code"),
        F.col("department_name").alias("cost_center_name"),
        "description", "line_description", "issuer",
        F.col("issuance_dept").alias("issuanee_dept"),
        "supplier_code", "supplier_name",
        repair_code("supplier_site_code").alias("supplier_site_code"),
        amount_from_text("debit_accounted_amount", "_debit").alias("debit_value"),
        amount_from_text("credit_accounted_amount", "_credit").alias("credit_value"),
    )
    return first.withColumns({
        # Other texts than numbers are 0, so only a number can be too large.
        "debit_overflow": F.col("debit_value").try_cast("decimal(18,2)").isNull(),
        "credit_overflow": F.col("credit_value").try_cast("decimal(18,2)").isNull(),
        "debit_accounted_amount": stored_amount(F.col("debit_value")),
        "credit_accounted_amount": stored_amount(F.col("credit_value")),
    })


def stored_amount(value: F.Column) -> F.Column:
    """An exact amount as the ledger stores it: decimal(18,2), NULL when 0 or too large."""
    v = value.try_cast("decimal(18,2)")
    return F.when(v != 0, v)


def candidates(export: DataFrame) -> DataFrame:
    """The rows a ledger load considers: distinct, non-blank, cleaned."""
    return delivered(distinct_lines(export))


def delivered(export: DataFrame) -> DataFrame:
    """Non-blank lines, cleaned, each as often as it was delivered."""
    return clean_lines(drop_blank_rows(export))


def with_reasons(cands: DataFrame, rules: list[ColumnRule]) -> DataFrame:
    """Add ``reasons`` (every broken column, ordinal order) and ``accepted``."""
    checks = violation_checks(
        rules, list(LEDGER_NAMES),
        overflow={"debit_accounted_amount": F.col("debit_overflow"),
                  "credit_accounted_amount": F.col("credit_overflow")})
    return (cands.withColumn("reasons", reasons_column(checks))
            .withColumn("accepted", F.size("reasons") == 0))


def accepted_rows(checked: DataFrame) -> DataFrame:
    """Accepted candidates in the stored ledger's column order."""
    return checked.where("accepted").select(*LEDGER_NAMES)


def quarantine(checked: DataFrame) -> DataFrame:
    return checked.where(~F.col("accepted")).select(*LINE_KEYS, "reasons")


def file_reconciliation(export: DataFrame, checked: DataFrame) -> DataFrame:
    """Rows, debit and credit per export file: of its candidates, of those that a load
    appends and of those that it quarantines. Files without candidates show zeros.

    An amount that decimal(38,2) cannot hold counts as 0; a sum that it cannot hold is NULL.
    """
    def sums(name: str, chosen: F.Column) -> list[F.Column]:
        amounts = [F.try_sum(F.when(chosen & F.col(f"{side}_value").isNotNull(), F.col(f"{side}_value")).otherwise(F.lit(0).cast("decimal(38,2)")))
                   .try_cast("decimal(38,2)").alias(f"{name}_{side}") for side in ("debit", "credit")]
        return [F.count_if(chosen).alias(f"{name}_rows"), *amounts]

    accepted = F.col("accepted")
    found = checked.groupBy("source_file").agg(F.lit(True).alias("_found"), *sums("source", F.lit(True)),
                                               *sums("appended", accepted), *sums("quarantined", ~accepted))
    columns = [c for c in found.columns if c not in ("source_file", "_found")]
    return (export.select("source_file").distinct().join(found, "source_file", "left")
            .select("source_file", *(F.when(F.col("_found"), F.col(c)).otherwise(F.lit(0).cast(found.schema[c].dataType)).alias(c)
                                     for c in columns)))


def dry_run(cands: DataFrame, rules: list[ColumnRule]) -> DataFrame:
    """Violations per target column, one aggregate pass, nothing written."""
    checks = violation_checks(
        rules, list(LEDGER_NAMES),
        overflow={"debit_accounted_amount": F.col("debit_overflow"),
                  "credit_accounted_amount": F.col("credit_overflow")})
    per_column: dict[int, list[F.Column]] = {}
    for rule, _, cond in checks:
        per_column.setdefault(rule.ordinal_position, []).append(cond)
    aggs = []
    for rule in rules:
        conds = per_column.get(rule.ordinal_position)
        broken = F.lit(False)
        for cond in conds or []:
            broken = broken | cond
        aggs.append(F.count_if(broken).alias(f"v{rule.ordinal_position}"))
    counts = cands.agg(*aggs)
    stack = F.array(*[F.struct(F.lit(r.ordinal_position).alias("ordinal_position"),
                               F.lit(r.column_name).alias("column_name"),
                               F.col(f"v{r.ordinal_position}").alias("violations"))
                      for r in rules])
    return counts.select(F.inline(stack))


def batch_numbers(first_row: int = specs.LEDGER_FIRST_DATA_ROW,
                  size: int = specs.LEDGER_BATCH_SIZE) -> F.Column:
    return F.floor((F.col("row_no") - first_row) / size).cast("bigint")


def batch_subtotals(checked: DataFrame) -> DataFrame:
    """Rows, successes, errors and exact debit/credit sums per file batch of 1,000 rows."""
    return (checked.withColumn("batch_no", batch_numbers())
            .groupBy("source_file", "batch_no")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if("accepted").alias("successes"),
                 F.count_if(~F.col("accepted")).alias("errors"),
                 _dec_sum("debit_value").alias("debit"),
                 _dec_sum("credit_value").alias("credit")))


def _dec_sum(c: str) -> F.Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("decimal(38,2)")


def error_budget(checked: DataFrame, batch_limit: int = specs.BATCH_ERROR_LIMIT,
                 share: float = specs.REFUSE_ERROR_SHARE) -> DataFrame:
    """One row deciding whether the load may go ahead."""
    per_batch = (checked.withColumn("batch_no", batch_numbers())
                 .groupBy("source_file", "batch_no")
                 .agg(F.count(F.lit(1)).alias("rows"),
                      F.count_if(~F.col("accepted")).alias("errors")))
    totals = per_batch.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("processed"),
        F.coalesce(F.sum("errors"), F.lit(0)).cast("bigint").alias("errors"),
        F.count_if(F.col("errors") > batch_limit).alias("flagged_batches"))
    return totals.withColumn(
        "refused", (F.col("processed") == 0) | (F.col("errors") > F.col("processed") * share))


def load_summary(checked: DataFrame, share: float = specs.REFUSE_ERROR_SHARE) -> DataFrame:
    """Processed, inserted, errors, success percentage and overall status, one row."""
    counts = checked.agg(F.count(F.lit(1)).alias("processed"),
                         F.count_if("accepted").alias("inserted"))
    return counts.select(
        "processed", "inserted", (F.col("processed") - F.col("inserted")).alias("errors"),
        F.when(F.col("processed") == 0, F.lit(0.0))
        .otherwise(F.col("inserted") * 100.0 / F.col("processed")).alias("success_pct"),
        ((F.col("inserted") > 0)
         & ((F.col("processed") - F.col("inserted")) <= F.col("processed") * share)).alias("ok"))


def balance(lines: DataFrame) -> DataFrame:
    """Total debit, total credit and difference of the export before loading."""
    lines = drop_blank_rows(distinct_lines(lines))
    totals = lines.agg(
        _dec_sum(amount_value("debit_accounted_amount")).alias("total_debit"),
        _dec_sum(amount_value("credit_accounted_amount")).alias("total_credit"))
    return totals.withColumn(
        "difference", (F.col("total_debit") - F.col("total_credit")).cast("decimal(38,2)"))


def count_non_null(export: DataFrame) -> DataFrame:
    """Rows and rows with a Period value per export file."""
    return (distinct_lines(export).groupBy("source_file")
            .agg(F.count(F.lit(1)).alias("rows"), F.count("period").alias("period_filled")))


def workbook_profile(export: DataFrame, header_row: int = specs.LEDGER_HEADER_ROW,
                     sample_rows: int = 10_000) -> DataFrame:
    """Per file: last row, estimated data rows and filled periods among the first rows."""
    first, last = header_row + 1, header_row + sample_rows
    return (distinct_lines(export).groupBy("source_file")
            .agg(F.max("row_no").alias("max_row"),
                 F.count_if(F.col("row_no").between(first, last)
                            & F.col("period").isNotNull()).alias("period_filled"))
            .select("source_file", "max_row",
                    (F.col("max_row") - header_row).alias("estimated_rows"), "period_filled"))


def head_rows(export: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` rows of every file in sheet order.

    Row numbers are dealt out to a few classes by hash. The smallest of each class are rows
    of the file, so the ``n``-th of these is no smaller than the file's ``n``-th row. Lines
    beyond it are dropped as they are read; only the rest, hardly more than ``n`` a file, is
    ranked. A file with fewer classes than ``n`` is ranked whole.
    """
    classes = F.pmod(F.xxhash64("row_no"), F.lit(8 * n))
    smallest = export.groupBy("source_file", classes.alias("class")).agg(F.min("row_no").alias("row_no"))
    bounds = (smallest.groupBy("source_file").agg(F.sort_array(F.collect_list("row_no")).alias("rows"))
              .select("source_file", F.get("rows", F.lit(n - 1)).alias("_bound")).where("_bound IS NOT NULL"))
    # One row for each file.
    near = (export.join(F.broadcast(bounds), "source_file", "left")
            .where(F.coalesce(F.col("row_no") <= F.col("_bound"), F.lit(True))).select(*export.columns))
    w = Window.partitionBy("source_file").orderBy("row_no")
    return (near.withColumn("_rank", F.dense_rank().over(w))
            .where(F.col("_rank") <= n).drop("_rank").dropDuplicates(list(LINE_KEYS)))


def period_suffix_count(ledger: DataFrame, suffix: str) -> DataFrame:
    return (ledger.where(F.col("period").endswith(suffix))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(suffix).alias("suffix"), "rows"))


def _net_aggs():
    debit = F.coalesce(F.sum("debit_accounted_amount"), F.lit(0)).cast("decimal(38,2)")
    credit = F.coalesce(F.sum("credit_accounted_amount"), F.lit(0)).cast("decimal(38,2)")
    return debit, credit


def balance_by(ledger: DataFrame, keys: list[str]) -> DataFrame:
    """Lines, debit, credit and net of the stored ledger per key (NULL keys group)."""
    debit, credit = _net_aggs()
    return (ledger.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("lines"), debit.alias("debit"), credit.alias("credit"))
            .withColumn("net", (F.col("debit") - F.col("credit")).cast("decimal(38,2)")))


def supplier_spend(ledger: DataFrame) -> DataFrame:
    """Per supplier: lines, distinct invoices and net spend."""
    debit, credit = _net_aggs()
    return (ledger.groupBy("supplier_code")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_distinct("invoice_no").alias("invoices"),
                 (debit - credit).cast("decimal(38,2)").alias("net")))


def distinct_approx(ledger: DataFrame, lg_k: int = 14) -> DataFrame:
    """Approximate distinct invoices and suppliers per period with HLL sketches.

    The sketches merge map-side, so a busy period costs one small sketch per task.
    With lg_k = 14 the relative standard error is about 0.8%, so 5% is over six
    standard errors; below a few hundred values the sketch keeps exact coupons. The
    sketch passes over empty strings, so every value gets a sign in front.
    """
    return (ledger.groupBy("period_sort")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), "invoice_no"), lg_k)).alias("invoices"),
                 F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), "supplier_code"), lg_k)).alias("suppliers"),
                 F.count(F.lit(1)).alias("lines")))


def amount_quantiles(ledger: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of debit amounts per account."""
    debit = F.col("debit_accounted_amount").cast("double")
    q = F.percentile_approx(debit, [0.5, 0.95], accuracy)
    return (ledger.where(F.col("debit_accounted_amount").isNotNull())
            .groupBy("account_code")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("account_code", "n", F.get("q", 0).alias("p50"), F.get("q", 1).alias("p95")))


def duplicate_rows(ledger: DataFrame) -> DataFrame:
    """Distinct stored rows occurring more than once, with their number of copies."""
    return (ledger.groupBy(*ledger.columns).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def repeated_lines(export: DataFrame) -> DataFrame:
    """Export lines equal in all data columns to an earlier line (file, then row order).

    The scan reduces a line to the SHA-256 digest of its data columns (as a JSON list,
    which keeps nulls and the columns' bounds), so no wide row is shuffled. Groups of
    equal lines are reduced to their first identity and joined back, so a huge group of
    copies is split across tasks rather than held by one window.
    """
    digest = F.unhex(F.sha2(F.to_json(F.array(*specs.LEDGER_DATA_COLUMNS)), 256)).alias("digest")
    lines = drop_blank_rows(export).select(*LINE_KEYS, digest).dropDuplicates(list(LINE_KEYS))
    firsts = (lines.groupBy("digest").agg(F.min(F.struct(*LINE_KEYS)).alias("first"), F.count(F.lit(1)).alias("n"))
              .where(F.col("n") > 1))
    return (lines.join(firsts, "digest").where(F.struct(*LINE_KEYS) != F.col("first"))
            .select(*LINE_KEYS, F.col("first.source_file").alias("first_file"), F.col("first.row_no").alias("first_row")))


def row_digest() -> F.Column:
    """SHA-256 of all stored ledger columns of a row; equal rows have equal digests, NULLs
    included."""
    texts = [F.col(name).cast(kind).cast("string") for name, kind in specs.LEDGER_COLUMNS]
    return F.unhex(F.sha2(F.to_json(F.array(*texts)), 256))


def missing_rows(accepted: DataFrame, ledger: DataFrame) -> DataFrame:
    """The accepted lines that ``ledger`` does not hold yet, in its columns.

    A row is due as often as the file that holds it most often does, less its copies in
    the ledger; a line read twice counts once. ``accepted`` has a number of its own for each
    row in ``row``. Digests are shuffled once for all counts. The wide rows are then fetched
    by number, with the numbers as the hashed side, so that they need no sort.
    """
    lines = (accepted.select(row_digest().alias("digest"), *LINE_KEYS, "row").repartition("digest")
             .groupBy("digest", *LINE_KEYS).agg(F.min("row").alias("row")))
    per_file = lines.groupBy("digest", "source_file").agg(F.count(F.lit(1)).alias("n"), F.min("row").alias("row"))
    due = per_file.groupBy("digest").agg(F.max("n").alias("due"), F.min("row").alias("row"))
    held = ledger.select(row_digest().alias("digest")).groupBy("digest").agg(F.count(F.lit(1)).alias("held"))
    missing = (due.join(held, "digest", "left")
               .select("row", (F.col("due") - F.coalesce("held", F.lit(0))).alias("times")).where("times > 0"))
    return (accepted.select("row", *LEDGER_NAMES).join(missing.hint("shuffle_hash"), "row")
            .select(*LEDGER_NAMES, F.explode(F.sequence(F.lit(1), F.col("times").cast("int")))).select(*LEDGER_NAMES))


def period_date_mismatch(export: DataFrame) -> DataFrame:
    """Lines posted in a different month than their accounting period."""
    lines = drop_blank_rows(distinct_lines(export))
    sort = split_period("period").getField("period_sort")
    date_month = F.date_format(parse_date("date"), "yyyyMM")
    out = lines.select("source_file", "row_no", sort.alias("period_sort"),
                       date_month.alias("date_month"))
    return out.where(F.col("period_sort").isNotNull() & F.col("date_month").isNotNull()
                     & (F.length("period_sort") == 6)
                     & (F.col("period_sort") != F.col("date_month")))


def conform_actual(ledger: DataFrame, columns=specs.ACTUAL_COLUMNS) -> DataFrame:
    """Stored ledger rows projected onto the typed 'actual' table, over-long text dropped."""
    projected = ledger.select(*[
        (F.to_date("date") if name == "date"
         else F.lit(None).cast(typ) if name == "combined_acc_code"
         else F.col(name).cast(typ)).alias(name)
        for name, typ, _ in columns])
    ok = F.lit(True)
    for name, _, limit in columns:
        if limit is not None:
            ok = ok & F.coalesce(F.length(name) <= limit, F.lit(True))
    return projected.where(ok)
