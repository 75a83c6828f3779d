"""Monthly metric updates merged into the stored expense table by key.

Key = (month, cost_center_code, account_code). Per key the latest source row wins;
every stored row with that key takes its five metrics; keys matching no stored row
are inserted. Plan at scale:

* latest-per-key is a hash aggregate with ``max_by`` (map-side partial aggregation),
  so a hot key is combined before the shuffle instead of landing in one task;
* stored keys are reduced with a distinct aggregate before the anti join and the
  fan-out count, so the stored side is one row per key there;
* the update is a left join of the stored table to the one-row-per-key updates:
  adaptive execution broadcasts the updates when their measured size is small and
  otherwise splits skewed stored-side partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom import specs
from ledgerloom.functions.cleaning import clean_text, month_to_date, parse_decimal, strip
from ledgerloom.sources.grid import header_positions, header_rows

KEYS = list(specs.UPSERT_KEYS)
METRICS = list(specs.METRIC_COLUMNS)
EXPENSE_NAMES = [name for name, _ in specs.EXPENSE_COLUMNS]


def _by_header(grid: DataFrame, header_row: int, how: str) -> DataFrame:
    """Data rows with the cell of every upsert header picked as ``raw_<name>``."""
    names = dict(specs.MONTHLY_HEADERS)
    positions = header_positions(grid, header_row, names)
    rows = grid.where(F.col("row_no") > header_row).join(positions, ["source_file", "sheet"], how)
    return rows.select("source_file", "row_no", "complete", *[
        F.get(F.col("cells"), F.col(f"pos_{name}")).alias(f"raw_{name}") for name in names])


def select_rename(grid: DataFrame, header_row: int = specs.MONTHLY_HEADER_ROW) -> DataFrame:
    """Monthly sheet cells picked by header name and given their stored names (raw text)."""
    rows = _by_header(grid, header_row, "left")
    return rows.select("source_file", "row_no", *[
        F.col(f"raw_{name}").alias(name) for name, _ in specs.MONTHLY_HEADERS])


def sheet_status(grid: DataFrame, header_row: int = specs.MONTHLY_HEADER_ROW) -> DataFrame:
    """Per (source_file, sheet): ok when its header row holds every required header.

    Sheets without a header row are listed too, as not ok.
    """
    required = [h for _, h in specs.MONTHLY_HEADERS]
    headers = header_rows(grid, header_row).select(
        "source_file", "sheet",
        F.forall(F.array(*[F.lit(h) for h in required]),
                 lambda h: F.array_contains(F.col("header"), h)).alias("ok"))
    sheets = grid.select("source_file", "sheet").distinct()
    return sheets.join(headers, ["source_file", "sheet"], "left").select(
        "source_file", "sheet", F.coalesce("ok", F.lit(False)).alias("ok"))


def source_rows(grid: DataFrame, header_row: int = specs.MONTHLY_HEADER_ROW) -> DataFrame:
    """Cleaned data rows of sheets that carry all required headers.

    Adds ``key_ok`` (no key part NULL) and ``account_code_raw`` (stripped, uncut).
    """
    raw = _by_header(grid, header_row, "inner").where("complete")
    out = raw.select(
        "source_file", "row_no",
        month_to_date("raw_month").alias("month"),
        clean_text("raw_cost_center_code", specs.UPSERT_KEY_LENGTH).alias("cost_center_code"),
        clean_text("raw_account_code", specs.UPSERT_KEY_LENGTH).alias("account_code"),
        strip("raw_account_code").alias("account_code_raw"),
        *[parse_decimal(f"raw_{m}").alias(m) for m in METRICS],
    )
    return out.withColumn("key_ok", F.col("month").isNotNull()
                          & F.col("cost_center_code").isNotNull()
                          & F.col("account_code").isNotNull())


def valid_source_rows(grid: DataFrame) -> DataFrame:
    return source_rows(grid).where("key_ok")


def latest_per_key(src: DataFrame) -> DataFrame:
    """One row per key: the metrics (NULLs included) of the row last in file/row order."""
    order = F.struct("source_file", "row_no")
    payload = F.struct(*METRICS, "source_file", "row_no")
    return (src.groupBy(*KEYS).agg(F.max_by(payload, order).alias("latest"))
            .select(*KEYS, *[F.col(f"latest.{c}").alias(c)
                             for c in METRICS + ["source_file", "row_no"]]))


def stored_keys(expense: DataFrame) -> DataFrame:
    """Distinct non-NULL keys of the stored table (reduced map-side)."""
    return expense.select(*KEYS).dropna().distinct()


def update_matched(expense: DataFrame, latest: DataFrame) -> DataFrame:
    """Every stored row; rows whose key has an update take its metrics, matched = true."""
    updates = latest.select(*KEYS, *[F.col(m).alias(f"new_{m}") for m in METRICS],
                            F.lit(True).alias("matched"))
    joined = expense.join(updates, KEYS, "left")
    hit = F.coalesce(F.col("matched"), F.lit(False))
    return joined.select(*[
        F.when(hit, F.col(f"new_{c}")).otherwise(F.col(c)).alias(c) if c in METRICS else F.col(c)
        for c in EXPENSE_NAMES], hit.alias("matched"))


def insert_unmatched(expense: DataFrame, latest: DataFrame) -> DataFrame:
    """Update keys that match no stored row, with their metrics."""
    return latest.join(stored_keys(expense), KEYS, "left_anti").select(*KEYS, *METRICS)


def upsert(expense: DataFrame, latest: DataFrame) -> DataFrame:
    """The whole expense table after applying the updates."""
    updated = update_matched(expense, latest).drop("matched")
    inserted = insert_unmatched(expense, latest)
    filler = {c: F.lit(None).cast(t) for c, t in specs.EXPENSE_COLUMNS if c not in KEYS + METRICS}
    return updated.unionByName(inserted.withColumns(filler).select(*EXPENSE_NAMES))


def upsert_counts(grid: DataFrame, expense: DataFrame) -> DataFrame:
    """updates, inserts, dropped rows and skipped files of one upsert, as one row.

    Each count comes from its own branch of a tagged union, so one global aggregate
    (partial per task) yields all four without a cross join.
    """
    src = source_rows(grid)
    valid = src.where("key_ok")
    inserts = insert_unmatched(expense, latest_per_key(valid))
    status = sheet_status(grid)
    tagged = (valid.select(F.lit("valid").alias("kind"))
              .unionByName(src.where(~F.col("key_ok")).select(F.lit("dropped").alias("kind")))
              .unionByName(inserts.select(F.lit("insert").alias("kind")))
              .unionByName(status.where(~F.col("ok")).select(F.lit("skipped").alias("kind"))))
    c = tagged.agg(*[F.count_if(F.col("kind") == k).alias(k)
                     for k in ("valid", "dropped", "insert", "skipped")])
    return c.select((F.col("valid") - F.col("insert")).alias("updates"),
                    F.col("insert").alias("inserts"), F.col("dropped"),
                    F.col("skipped").alias("skipped_files"))


def key_fanout(grid: DataFrame, expense: DataFrame) -> DataFrame:
    """Per distinct update key: how many stored rows it will overwrite."""
    keys = valid_source_rows(grid).select(*KEYS).distinct()
    counts = expense.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("target_rows"))
    return keys.join(counts, KEYS, "left").select(
        *KEYS, F.coalesce("target_rows", F.lit(0)).cast("bigint").alias("target_rows"))


def long_code_misses(grid: DataFrame, expense: DataFrame,
                     length: int = specs.UPSERT_KEY_LENGTH) -> DataFrame:
    """Update rows whose account code is cut before matching, and whether the cut key hits."""
    long_rows = (valid_source_rows(grid)
                 .where(F.length("account_code_raw") > length))
    hits = stored_keys(expense).withColumn("matched", F.lit(True))
    return long_rows.join(hits, KEYS, "left").select(
        "source_file", "row_no", "account_code_raw",
        F.col("account_code").alias("account_code_cut"),
        F.coalesce("matched", F.lit(False)).alias("matched"))
