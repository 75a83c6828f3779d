"""End-to-end load jobs: reshape, refresh, upsert, ledger load and the budget cycle.

Each job takes input DataFrames and a TableStore, stages what it writes, checks it,
and only then commits, so a refused or failed run leaves stored tables untouched.
Staged candidates are written once, partitioned by ``status``; the accepted
partition becomes the table segment and the other one the reject table, so the
input is cleaned and validated in a single pass. Only one-row reports and counts
reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom import specs
from ledgerloom.operators import expense as ex
from ledgerloom.operators import ledger as lg
from ledgerloom.operators import merge as mg
from ledgerloom.operators import reshape as rs
from ledgerloom.operators.ordering import stable
from ledgerloom.sinks.months import months_of, rewrite_months
from ledgerloom.sinks.store import TableStore
from ledgerloom.sinks.writers import check_labels, write_by_month
from ledgerloom.sources.catalog import column_rules

EXPENSE_NAMES = [n for n, _ in specs.EXPENSE_COLUMNS]
LEDGER_NAMES = [n for n, _ in specs.LEDGER_COLUMNS]


STATUS, ACCEPTED, REJECTED = "status", "accepted", "rejected"


class LoadRefused(RuntimeError):
    """A load whose input is empty or too error-heavy; nothing was replaced."""


@dataclass
class StageCounts:
    accepted: int
    rejected: int

    @property
    def processed(self) -> int:
        return self.accepted + self.rejected


def _stage(store: TableStore, name: str, checked: DataFrame) -> tuple[str, StageCounts]:
    """Write checked rows once, partitioned by status ('accepted' or 'rejected'); count
    each side from the written data (partition values only, no column data is read)."""
    path = store.staging_path(name)
    status = F.when(F.col("accepted"), F.lit(ACCEPTED)).otherwise(F.lit(REJECTED))
    staged = checked.withColumn(STATUS, status).drop("accepted")
    staged.write.partitionBy(STATUS).parquet(path)
    counts = {r[STATUS]: r["count"]
              for r in _read_stage(store, path, staged).groupBy(STATUS).count().collect()}
    return path, StageCounts(counts.get(ACCEPTED, 0), counts.get(REJECTED, 0))


def _read_stage(store: TableStore, path: str, staged: DataFrame) -> DataFrame:
    """Staged rows with their known schema (an empty stage holds no data files)."""
    return store.spark.read.schema(staged.schema).parquet(path)


def _summary(store: TableStore, counts: StageCounts, loaded: bool) -> DataFrame:
    processed, inserted = counts.processed, (counts.accepted if loaded else 0)
    errors = counts.rejected
    pct = inserted * 100.0 / processed if processed else 0.0
    ok = loaded and inserted > 0 and errors <= processed * specs.REFUSE_ERROR_SHARE
    return store.spark.createDataFrame(
        [(processed, inserted, errors, pct, ok)],
        "processed bigint, inserted bigint, errors bigint, success_pct double, ok boolean")


def _require(rows: DataFrame, what: str) -> None:
    """Stop a job whose input has no data rows before it writes anything."""
    if rows.isEmpty():
        raise LoadRefused(f"{what} has no data rows; nothing was written")


# ---------------------------------------------------------------------------
# Reshape
# ---------------------------------------------------------------------------

@dataclass
class ReshapeResult:
    master: DataFrame
    months: DataFrame
    missing_sheet: DataFrame


def files_missing_sheet(grid: DataFrame, sheet: str = specs.BUDGET_SHEET) -> DataFrame:
    """Workbooks that have no sheet with the expected name."""
    return (grid.groupBy("source_file")
            .agg(F.count_if(F.col("sheet") == sheet).alias("n"))
            .where(F.col("n") == 0).select("source_file"))


def reshape_budget(grid: DataFrame, store: TableStore, month_path: str) -> ReshapeResult:
    """Wide sheets -> stored master table (replaced) and per-month tables with metrics.

    The new master is staged first; without rows, or with month labels that would share a
    file, the job stops there and the old tables stay.
    """
    rows = rs.budget_master(grid)
    path = store.staging_path("budget_master")
    rows.write.parquet(path)
    staged = store.spark.read.schema(rows.schema).parquet(path)
    _require(staged, "the budget grid")
    check_labels(staged, month_path)
    master = store.commit_segment("budget_master", path, schema=rows.schema)
    months = write_by_month(rs.derive_metrics(master), month_path)
    return ReshapeResult(master, months, files_missing_sheet(grid))


# ---------------------------------------------------------------------------
# Expense refresh
# ---------------------------------------------------------------------------

@dataclass
class RefreshResult:
    table: DataFrame
    summary: DataFrame
    loaded: bool


def _refresh(store: TableStore, checked: DataFrame, table: str) -> RefreshResult:
    path, counts = _stage(store, table, checked)
    # The reject table always tells of the last refresh, so one without rejects empties it.
    staged = _read_stage(store, path, checked.drop("accepted").withColumn(STATUS, F.lit("")))
    store.replace(f"{table}_rejects", staged.where(F.col(STATUS) == REJECTED).select("source_file", "row_no", "reasons"))
    refused = counts.processed == 0 or counts.rejected > counts.processed * specs.REFUSE_ERROR_SHARE
    if refused:
        current = store.read(table) if store.exists(table) else None
        return RefreshResult(current, _summary(store, counts, False), False)
    if counts.accepted:
        out = store.commit_segment(table, f"{path}/{STATUS}={ACCEPTED}", EXPENSE_NAMES)
    else:
        out = store.replace(table, checked.limit(0).select(*EXPENSE_NAMES))
    return RefreshResult(out, _summary(store, counts, True), True)


def refresh_expense(sheet: DataFrame, catalog: DataFrame, store: TableStore,
                    table: str = "expense") -> RefreshResult:
    """Replace the expense table with the validated, cleaned rows of the long sheet.

    The target's columns are checked first (no shared column: error before anything
    is written). The load is refused when the input is empty or rejects exceed half
    of it; the old table then stays as it was.
    """
    ex.align_to_target(sheet.sparkSession, sheet.columns, catalog)
    rules = column_rules(catalog, specs.EXPENSE_TABLE)
    return _refresh(store, ex.refresh_rows(sheet, rules), table)


# ---------------------------------------------------------------------------
# Upsert
# ---------------------------------------------------------------------------

@dataclass
class UpsertResult:
    table: DataFrame
    counts: DataFrame
    skipped_files: DataFrame
    dropped_rows: DataFrame


def _require_updates(monthly_grid: DataFrame) -> None:
    _require(monthly_grid.where((F.col("row_no") > specs.MONTHLY_HEADER_ROW) & (F.size("cells") > 0)),
             "the monthly grid")


def upsert_expense(monthly_grid: DataFrame, store: TableStore,
                   table: str = "expense") -> UpsertResult:
    """Merge the monthly metric sheets into the stored expense table in one step.

    The table is kept as one segment per month, and only months with updates are written
    anew.
    """
    _require_updates(monthly_grid)
    current = store.read(table)
    latest = stable(mg.latest_per_key(mg.valid_source_rows(monthly_grid)))
    rewrite_months(store, table, months_of(latest), lambda rows: mg.upsert(rows, latest))
    out = store.read(table)
    # Segments are immutable, so the counts still see the version before the merge.
    counts_row = mg.upsert_counts(monthly_grid, current)
    skipped = mg.sheet_status(monthly_grid).where(~F.col("ok")).select("source_file", "sheet")
    dropped = mg.source_rows(monthly_grid).where(~F.col("key_ok")).select("source_file", "row_no")
    return UpsertResult(out, counts_row, skipped, dropped)


# ---------------------------------------------------------------------------
# Ledger load
# ---------------------------------------------------------------------------

@dataclass
class LedgerLoadResult:
    appended: DataFrame
    table: DataFrame
    quarantine: DataFrame
    totals: DataFrame
    summary: DataFrame
    period_rows: DataFrame


def _checked_lines(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    return lg.with_reasons(lines, column_rules(catalog, specs.LEDGER_TABLE)).select(
        "source_file", "row_no", *LEDGER_NAMES, "debit_value", "credit_value", "reasons", "accepted")


def load_ledger(export: DataFrame, catalog: DataFrame, store: TableStore,
                table: str = "ledger", period_suffix: str = "25",
                refuse_over_share: bool = False) -> LedgerLoadResult:
    """Clean the export, quarantine rows the table cannot hold, append the rest.

    Totals cover every candidate, rejected ones included. With
    ``refuse_over_share`` the append is skipped when rejects exceed half the rows.
    """
    checked = _checked_lines(lg.candidates(export), catalog)
    path, counts = _stage(store, table, checked)
    staged = _read_stage(store, path, checked.drop("accepted").withColumn(STATUS, F.lit("")))
    quarantine = staged.where(F.col(STATUS) == REJECTED).select("source_file", "row_no", "reasons")
    if counts.rejected:  # like the ledger itself, its quarantine grows with every load
        store.commit_segment(f"{table}_quarantine", f"{path}/{STATUS}={REJECTED}",
                             quarantine.columns, append=True, schema=quarantine.schema)
    totals = staged.agg(
        F.coalesce(F.sum("debit_value"), F.lit(0)).cast("decimal(38,2)").alias("total_debit"),
        F.coalesce(F.sum("credit_value"), F.lit(0)).cast("decimal(38,2)").alias("total_credit"),
    ).withColumn("difference", (F.col("total_debit") - F.col("total_credit")).cast("decimal(38,2)"))
    refused = refuse_over_share and (
        counts.processed == 0 or counts.rejected > counts.processed * specs.REFUSE_ERROR_SHARE)
    appended = staged.where(F.col(STATUS) == ACCEPTED).select(*LEDGER_NAMES)
    if counts.accepted and not refused:
        out = store.commit_segment(table, f"{path}/{STATUS}={ACCEPTED}", LEDGER_NAMES, append=True,
                                   schema=appended.schema)
    else:
        out = store.read(table) if store.exists(table) else None
        appended = appended.limit(0)
    period_rows = lg.period_suffix_count(out, period_suffix) if out is not None else None
    return LedgerLoadResult(appended, out, quarantine, totals,
                            _summary(store, counts, not refused), period_rows)


def _stage_delivered(store: TableStore, table: str, checked: DataFrame) -> DataFrame:
    """Write checked lines as they are read, with a number of their own in ``row``. Lines
    delivered twice stay, so nothing is shuffled or sorted yet."""
    path = store.staging_path(table)
    numbered = checked.withColumn("row", F.monotonically_increasing_id())
    numbered.write.parquet(path)
    return _read_stage(store, path, numbered)


def _quarantine_once(store: TableStore, table: str, staged: DataFrame) -> None:
    """Add the rejected lines that the table's quarantine does not hold yet."""
    quarantine = f"{table}_quarantine"
    rejected = staged.where(~F.col("accepted")).select("source_file", "row_no", "reasons").dropDuplicates(list(lg.LINE_KEYS))
    if store.exists(quarantine):
        rejected = rejected.join(store.read(quarantine), rejected.columns, "left_anti")
    if not rejected.isEmpty():
        store.append(quarantine, rejected)


def catch_up_ledger(export: DataFrame, catalog: DataFrame, store: TableStore,
                    table: str = "ledger") -> DataFrame:
    """Append only the accepted lines that the stored ledger does not hold yet; returns them.

    A file delivered again, or a second run, adds neither ledger rows nor quarantined ones.
    """
    staged = _stage_delivered(store, table, _checked_lines(lg.delivered(export), catalog))
    _quarantine_once(store, table, staged)
    rows = lg.missing_rows(staged.where("accepted"), store.read(table))
    segment = store.staging_path(table)
    rows.write.parquet(segment)
    appended = store.spark.read.schema(rows.schema).parquet(segment)
    if not appended.isEmpty():
        store.commit_segment(table, segment, LEDGER_NAMES, append=True, schema=rows.schema)
    return appended


def restate_ledger(export: DataFrame, catalog: DataFrame, store: TableStore, period: str,
                   table: str = "ledger") -> DataFrame:
    """Replace the stored lines of one accounting period (``period`` as in period_sort) by the
    accepted lines that a corrected export has for it; returns the whole ledger.

    Old and new lines change places in one commit. Without a corrected line the ledger stays
    as it was. A line that several files deliver goes in as often as the file that holds it
    most often does. Only the segments that hold lines of the period are written anew, so a
    ledger that is loaded month by month is mostly left in place.
    """
    checked = _checked_lines(lg.delivered(export), catalog).where(~F.col("accepted") | (F.col("period_sort") == period))
    staged = _stage_delivered(store, table, checked)
    _quarantine_once(store, table, staged)
    ledger, accepted = store.read(table), staged.where("accepted")
    if accepted.isEmpty():
        return ledger
    lines = lg.missing_rows(accepted, ledger.limit(0))
    corrected = store.staging_path(table)
    lines.write.parquet(corrected)
    touched = store.segments_with(table, F.col("period_sort") == period)
    segments = [s for s in store.current(table)[1] if s not in touched]
    if touched:
        others = store.staging_path(table)
        (store.read_segments(table, touched).where(~F.col("period_sort").eqNullSafe(period))
         .write.parquet(others))
        segments.append(others)
    store.commit_segments(table, [*segments, corrected], LEDGER_NAMES, lines.schema)
    return store.read(table)


# ---------------------------------------------------------------------------
# Budget cycle
# ---------------------------------------------------------------------------

@dataclass
class CycleResult:
    reshape: ReshapeResult
    refresh: RefreshResult
    upsert: UpsertResult


def budget_cycle(budget_grid: DataFrame, monthly_grid: DataFrame, catalog: DataFrame,
                 store: TableStore, month_path: str) -> CycleResult:
    """Reshape the wide sheets, refresh the expense table from the master, apply updates."""
    reshaped = reshape_budget(budget_grid, store, month_path)
    rules = column_rules(catalog, specs.EXPENSE_TABLE)
    refreshed = _refresh(store, ex.check_rows(ex.rows_from_master(reshaped.master), rules),
                         "expense")
    if not refreshed.loaded:
        raise LoadRefused("expense refresh refused; the monthly updates were not applied")
    upserted = upsert_expense(monthly_grid, store)
    return CycleResult(reshaped, refreshed, upserted)


# ---------------------------------------------------------------------------
# Month-end close
# ---------------------------------------------------------------------------

@dataclass
class CloseResult:
    comparison: DataFrame
    refresh: RefreshResult
    upsert: UpsertResult
    ledger: LedgerLoadResult


def close_month(sheet: DataFrame, monthly_grid: DataFrame, export: DataFrame, catalog: DataFrame,
                store: TableStore) -> CloseResult:
    """Refresh the expense table, apply the monthly updates to it, load the ledger export and
    compare plan with actual spend.

    A refused refresh or ledger load leaves its table as it was, and the close goes on with
    that; the summaries tell. Without monthly updates it stops before anything is written.
    """
    _require_updates(monthly_grid)
    refreshed = refresh_expense(sheet, catalog, store)
    upserted = upsert_expense(monthly_grid, store)
    loaded = load_ledger(export, catalog, store, refuse_over_share=True)
    return CloseResult(ex.plan_vs_actual(upserted.table, loaded.table), refreshed, upserted, loaded)
