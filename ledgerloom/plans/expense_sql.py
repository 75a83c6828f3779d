"""Reference SQL (DuckDB) stating what the expense and monthly-update queries return."""

from __future__ import annotations

from ledgerloom import specs
from ledgerloom.plans.ledger_sql import CHECKED, LEDGER_NAMES
from ledgerloom.plans.sql_fragments import (
    BUDGET_ROWS,
    EXPENSE_NAMES,
    EXPENSE_SELECT,
    MASTER,
    MONTHLY_SOURCE,
    REQUIRED_HEADERS,
    clean,
    clean_text,
    coerce_plan,
    metric,
    month_to_date,
    nan_to_null,
    parse_decimal,
    parse_int,
    q,
)

METRICS = specs.METRIC_COLUMNS
KEYS = "month, cost_center_code, account_code"
DISTINCT_SHEET = "sheet AS (SELECT DISTINCT * FROM expense_sheet)"
EXPENSE_TYPES = dict(specs.EXPENSE_COLUMNS)
_DUCK_TYPES = {"string": "VARCHAR", "bigint": "BIGINT", "date": "DATE", "double": "DOUBLE"}


def _cleaned(kind: str, source: str, n: int | None) -> str:
    if kind == "text":
        return clean_text(source, n)
    if kind == "code":
        return clean(source)
    if kind == "int":
        return parse_int(source)
    if kind == "month":
        return month_to_date(source)
    return parse_decimal(source)


CLEANED_COLUMNS = ", ".join(f"{_cleaned(kind, s, n)} AS {t}" for s, t, kind, n in specs.EXPENSE_SPEC)


def _violations(table: str) -> str:
    """SQL condition: the row breaks a length or NOT NULL rule of ``table``'s catalog entry."""
    parts = []
    for name, typ in specs.EXPENSE_COLUMNS:
        rule = f"FROM column_catalog WHERE table_name = {q(table)} AND column_name = {q(name)}"
        if typ == "string":
            limit = f"(SELECT character_maximum_length {rule})"
            parts.append(f"COALESCE({limit} <> -1 AND length({name}) > {limit}, false)")
        parts.append(f"COALESCE((SELECT is_nullable {rule}) = 'NO' AND {name} IS NULL, false)")
    return " OR ".join(parts)


def _reasons(table: str) -> str:
    """SQL list of 'length:<column>' / 'null:<column>' for every rule the row breaks."""
    parts = []
    for name, typ in specs.EXPENSE_COLUMNS:
        rule = f"FROM column_catalog WHERE table_name = {q(table)} AND column_name = {q(name)}"
        if typ == "string":
            limit = f"(SELECT character_maximum_length {rule})"
            parts.append(f"CASE WHEN COALESCE({limit} <> -1 AND length({name}) > {limit}, false) "
                         f"THEN {q('length:' + name)} END")
        parts.append(f"CASE WHEN COALESCE((SELECT is_nullable {rule}) = 'NO' AND {name} IS NULL, false) "
                     f"THEN {q('null:' + name)} END")
    return "list_filter([" + ", ".join(parts) + "], lambda r: r IS NOT NULL)"


REFRESH_ROWS = f"""
{DISTINCT_SHEET},
cleaned AS (SELECT source_file, row_no, {CLEANED_COLUMNS} FROM sheet),
checked AS (SELECT *, ({_violations(specs.EXPENSE_TABLE)}) AS rejected FROM cleaned),
gate AS (SELECT count(*) AS processed, count(*) FILTER (WHERE rejected) AS errors FROM checked)"""

CLEAN_TEXT_SQL = f"""
WITH {DISTINCT_SHEET}
SELECT source_file, row_no, {clean_text('department_code', 20)} AS department_code,
       {clean_text('account_name', 100)} AS account_name FROM sheet
"""

CLEAN_CODE_SQL = f"""
WITH {DISTINCT_SHEET}
SELECT source_file, row_no, {clean('account_code')} AS account_code FROM sheet
"""

PARSE_INT_SQL = f"""
WITH {DISTINCT_SHEET}
SELECT source_file, row_no, {parse_int('item_no')} AS item_no FROM sheet
"""

PARSE_DECIMAL_SQL = f"""
WITH {DISTINCT_SHEET}
SELECT source_file, row_no, {parse_decimal('plan')} AS plan FROM sheet
"""

COERCE_PLAN_SQL = f"""
WITH {DISTINCT_SHEET}
SELECT source_file, row_no, {coerce_plan('plan')} AS plan FROM sheet
"""

MONTH_TO_DATE_SQL = f"""
WITH {DISTINCT_SHEET}
SELECT source_file, row_no, {month_to_date('month')} AS month FROM sheet
"""

APPLY_CLEANING_SPEC_SQL = f"""
WITH {DISTINCT_SHEET}
SELECT source_file, row_no, {CLEANED_COLUMNS} FROM sheet
"""

FILTER_MONTH_SQL = "SELECT * FROM expense_sheet WHERE month = 'April'"

DISTINCT_MONTHS_SQL = """
WITH firsts AS (
  SELECT month, source_file, row_no,
         row_number() OVER (PARTITION BY month ORDER BY source_file, row_no) AS rn
  FROM expense_sheet WHERE month IS NOT NULL)
SELECT month, CAST(row_number() OVER (ORDER BY source_file, row_no) AS INTEGER) AS first_seen
FROM firsts WHERE rn = 1
"""

DROP_NULL_KEYS_SQL = f"""
WITH keys AS (
  SELECT source_file, row_no, {month_to_date('month')} AS month,
         {clean_text('department_code', 20)} AS cost_center_code,
         {clean_text('account_code', 20)} AS account_code
  FROM expense_sheet)
SELECT * FROM keys WHERE month IS NOT NULL AND cost_center_code IS NOT NULL AND account_code IS NOT NULL
"""

_MAPPING = ", ".join(f"({q(s)}, {q(t)})" for s, t, _, _ in specs.EXPENSE_SPEC)

ALIGN_TO_TARGET_SQL = f"""
WITH mapping(source_column, target_column) AS (VALUES {_MAPPING}),
present AS (SELECT column_name FROM (DESCRIBE expense_sheet))
SELECT m.source_column, m.target_column, c.ordinal_position
FROM mapping m JOIN present p ON p.column_name = m.source_column
JOIN column_catalog c ON c.table_name = 'expense' AND c.column_name = m.target_column
"""

NORMALIZE_NULLS_SQL = "SELECT " + ", ".join(
    nan_to_null(c) + f" AS {c}" if c in specs.EXPENSE_NUMERIC else c for c in EXPENSE_NAMES) + " FROM expense"

DERIVE_METRICS_SQL = "SELECT " + ", ".join(
    f"{metric(nan_to_null('plan'), c)} AS {c}" if c in METRICS else c
    for c in EXPENSE_NAMES) + " FROM expense"

PLAN_BY_COST_CENTER_SQL = f"""
SELECT cost_center_code, month, count(*)::BIGINT AS lines, sum({nan_to_null('plan')}) AS plan
FROM expense GROUP BY ALL
"""

def _plan_vs_actual_sql(expense: str, ledger: str) -> str:
    return f"""
WITH plan AS (
  SELECT {KEYS}, COALESCE(sum({nan_to_null('plan')}), 0.0) AS plan FROM {expense}
  WHERE month IS NOT NULL AND cost_center_code IS NOT NULL AND account_code IS NOT NULL
  GROUP BY ALL),
actual AS (
  SELECT {KEYS},
         CAST(COALESCE(sum(debit_accounted_amount), 0) - COALESCE(sum(credit_accounted_amount), 0)
              AS DECIMAL(38,2)) AS actual
  FROM (SELECT *, CASE WHEN regexp_full_match(period_sort, '[0-9]{{6}}')
                        AND CAST(substring(period_sort, 5, 2) AS INTEGER) BETWEEN 1 AND 12
                       THEN make_date(CAST(substring(period_sort, 1, 4) AS INTEGER),
                                      CAST(substring(period_sort, 5, 2) AS INTEGER), 1) END AS month
        FROM {ledger})
  WHERE month IS NOT NULL AND cost_center_code IS NOT NULL AND account_code IS NOT NULL
  GROUP BY ALL)
SELECT COALESCE(p.month, a.month) AS month,
       COALESCE(p.cost_center_code, a.cost_center_code) AS cost_center_code,
       COALESCE(p.account_code, a.account_code) AS account_code,
       COALESCE(p.plan, 0.0) AS plan, COALESCE(a.actual, 0)::DECIMAL(38,2) AS actual,
       CAST(COALESCE(a.actual, 0) AS DOUBLE) - COALESCE(p.plan, 0.0) AS variance
FROM plan p FULL JOIN actual a
  ON p.month = a.month AND p.cost_center_code = a.cost_center_code AND p.account_code = a.account_code
"""


PLAN_VS_ACTUAL_SQL = _plan_vs_actual_sql("expense", "ledger")

BUDGET_YEAR_TO_DATE_SQL = f"""
WITH rows AS (SELECT * FROM ({PLAN_VS_ACTUAL_SQL}) WHERE year(month) = 2025),
pairs AS (SELECT DISTINCT cost_center_code, account_code FROM rows),
months AS (SELECT make_date(2025, m::INTEGER, 1) AS month FROM range(1, 13) r(m))
SELECT p.cost_center_code, p.account_code, m.month,
       COALESCE(sum(r.plan) FILTER (WHERE r.month <= last_day(m.month)), 0.0) AS plan_to_date,
       COALESCE(sum(r.actual) FILTER (WHERE r.month <= last_day(m.month)), 0)::DECIMAL(38,2) AS actual_to_date,
       sum(r.plan) AS year_plan,
       sum(r.plan) - COALESCE(sum(r.actual) FILTER (WHERE r.month <= last_day(m.month)), 0)::DOUBLE AS remaining
FROM pairs p CROSS JOIN months m
JOIN rows r ON r.cost_center_code = p.cost_center_code AND r.account_code = p.account_code
GROUP BY ALL
"""

EXPENSE_REFRESH_SQL = f"""
WITH {REFRESH_ROWS}
SELECT {EXPENSE_SELECT} FROM checked
WHERE NOT rejected AND (SELECT processed > 0 AND errors <= processed * 0.5 FROM gate)
"""

FULL_REFRESH_SQL = f"""
WITH {REFRESH_ROWS},
go AS (SELECT processed > 0 AND errors <= processed * 0.5 AS ok FROM gate)
SELECT {EXPENSE_SELECT} FROM checked WHERE NOT rejected AND (SELECT ok FROM go)
UNION ALL
SELECT {EXPENSE_SELECT} FROM expense WHERE NOT (SELECT ok FROM go)
"""

REFRESH_CHANGES_SQL = f"""
WITH {REFRESH_ROWS},
old_side AS (SELECT {KEYS}, count(*) AS lines, sum({nan_to_null('plan')}) AS plan FROM expense GROUP BY ALL),
new_side AS (SELECT {KEYS}, count(*) AS lines, sum({nan_to_null('plan')}) AS plan FROM checked WHERE NOT rejected GROUP BY ALL),
keys AS (SELECT {KEYS} FROM old_side UNION SELECT {KEYS} FROM new_side)
SELECT k.*, COALESCE(o.lines, 0)::BIGINT AS old_lines, COALESCE(n.lines, 0)::BIGINT AS new_lines,
       COALESCE(o.plan, 0.0) AS old_plan, COALESCE(n.plan, 0.0) AS new_plan,
       CASE WHEN o.lines IS NULL THEN 'added' WHEN n.lines IS NULL THEN 'removed' ELSE 'kept' END AS status
FROM keys k
LEFT JOIN old_side o ON k.month IS NOT DISTINCT FROM o.month AND k.account_code IS NOT DISTINCT FROM o.account_code
  AND k.cost_center_code IS NOT DISTINCT FROM o.cost_center_code
LEFT JOIN new_side n ON k.month IS NOT DISTINCT FROM n.month AND k.account_code IS NOT DISTINCT FROM n.account_code
  AND k.cost_center_code IS NOT DISTINCT FROM n.cost_center_code
"""

_METRIC_LIST = ", ".join(METRICS)

LAST_WRITE_WINS_SQL = f"""
WITH {MONTHLY_SOURCE}
SELECT {KEYS}, {_METRIC_LIST}, source_file, row_no FROM latest
"""

UPDATE_MATCHED_SQL = f"""
WITH {MONTHLY_SOURCE}
SELECT {', '.join(f'CASE WHEN l.month IS NOT NULL THEN l.{c} ELSE e.{c} END AS {c}' if c in METRICS else f'e.{c}' for c in EXPENSE_NAMES)},
       l.month IS NOT NULL AS matched
FROM expense e LEFT JOIN latest l
  ON e.month = l.month AND e.cost_center_code = l.cost_center_code AND e.account_code = l.account_code
"""

INSERT_UNMATCHED_SQL = f"""
WITH {MONTHLY_SOURCE}
SELECT {KEYS}, {_METRIC_LIST} FROM latest l
WHERE NOT EXISTS (SELECT 1 FROM expense e WHERE e.month = l.month
                  AND e.cost_center_code = l.cost_center_code AND e.account_code = l.account_code)
"""


def _upsert_sql(target: str) -> str:
    filler = ", ".join(
        f"{k} AS {c}" if c in ("month", "cost_center_code", "account_code") or c in METRICS
        else f"CAST(NULL AS {_DUCK_TYPES[EXPENSE_TYPES[c]]}) AS {c}"
        for c in EXPENSE_NAMES for k in [c])
    updated = ", ".join(
        f"CASE WHEN l.month IS NOT NULL THEN l.{c} ELSE e.{c} END AS {c}" if c in METRICS else f"e.{c}"
        for c in EXPENSE_NAMES)
    return f"""
SELECT {updated}
FROM {target} e LEFT JOIN latest l
  ON e.month = l.month AND e.cost_center_code = l.cost_center_code AND e.account_code = l.account_code
UNION ALL
SELECT {filler} FROM latest l
WHERE NOT EXISTS (SELECT 1 FROM {target} e WHERE e.month = l.month
                  AND e.cost_center_code = l.cost_center_code AND e.account_code = l.account_code)
"""


EXPENSE_UPSERT_SQL = f"WITH {MONTHLY_SOURCE}\n{_upsert_sql('expense')}"

# The close: refresh (or the old table), monthly updates, ledger load (or the old ledger).
MONTH_END_CLOSE_SQL = f"""
WITH refreshed AS ({FULL_REFRESH_SQL}),
new_expense AS (WITH {MONTHLY_SOURCE} {_upsert_sql('refreshed')}),
new_ledger AS (
  WITH {CHECKED}
  SELECT {', '.join(LEDGER_NAMES)} FROM ledger
  UNION ALL
  SELECT {', '.join(LEDGER_NAMES)} FROM flagged
  WHERE accepted AND (SELECT count(*) FILTER (WHERE NOT accepted) <= count(*) * 0.5 FROM flagged))
SELECT * FROM ({_plan_vs_actual_sql('new_expense', 'new_ledger')})
"""

UPSERT_COUNTS_SQL = f"""
WITH {MONTHLY_SOURCE},
sheets AS (SELECT DISTINCT source_file, sheet FROM monthly_grid),
skipped AS (SELECT s.* FROM sheets s LEFT JOIN monthly_hdr h
            ON s.source_file = h.source_file AND s.sheet = h.sheet WHERE NOT COALESCE(h.ok, false)),
inserts AS (SELECT * FROM latest l WHERE NOT EXISTS (
              SELECT 1 FROM expense e WHERE e.month = l.month
              AND e.cost_center_code = l.cost_center_code AND e.account_code = l.account_code))
SELECT ((SELECT count(*) FROM monthly_valid) - (SELECT count(*) FROM inserts))::BIGINT AS updates,
       (SELECT count(*) FROM inserts)::BIGINT AS inserts,
       ((SELECT count(*) FROM monthly_src) - (SELECT count(*) FROM monthly_valid))::BIGINT AS dropped,
       (SELECT count(*) FROM skipped)::BIGINT AS skipped_files
"""

UPSERT_KEY_FANOUT_SQL = f"""
WITH {MONTHLY_SOURCE},
keys AS (SELECT DISTINCT {KEYS} FROM monthly_valid)
SELECT k.month, k.cost_center_code, k.account_code,
       (SELECT count(*) FROM expense e WHERE e.month = k.month AND e.cost_center_code = k.cost_center_code
        AND e.account_code = k.account_code)::BIGINT AS target_rows
FROM keys k
"""

LONG_CODE_MISSES_SQL = f"""
WITH {MONTHLY_SOURCE}
SELECT v.source_file, v.row_no, v.account_code_raw, v.account_code AS account_code_cut,
       EXISTS (SELECT 1 FROM expense e WHERE e.month = v.month AND e.cost_center_code = v.cost_center_code
               AND e.account_code = v.account_code) AS matched
FROM monthly_valid v WHERE length(v.account_code_raw) > {specs.UPSERT_KEY_LENGTH}
"""

SELECT_RENAME_SQL = f"""
WITH hdr AS (SELECT source_file, sheet, cells AS header FROM monthly_grid WHERE row_no = 1)
SELECT g.source_file, g.row_no,
       {', '.join(f"g.cells[list_position(h.header, {q(hd)})] AS {n}" for n, hd in specs.MONTHLY_HEADERS)}
FROM monthly_grid g LEFT JOIN hdr h ON g.source_file = h.source_file AND g.sheet = h.sheet
WHERE g.row_no > 1
"""

REQUIRE_COLUMNS_SQL = f"""
SELECT source_file, sheet,
       list_filter({REQUIRED_HEADERS}, lambda h: NOT list_contains(cells, h)) AS missing,
       len(list_filter({REQUIRED_HEADERS}, lambda h: NOT list_contains(cells, h))) = 0 AS ok
FROM monthly_grid WHERE row_no = 1
"""

REQUIRE_ROWS_SQL = f"""
SELECT 'expense_sheet' AS source, count(*)::BIGINT AS rows, count(*) > 0 AS ok FROM expense_sheet
UNION ALL
SELECT 'monthly_grid', count(*)::BIGINT, count(*) > 0 FROM monthly_grid WHERE row_no >= 2 AND len(cells) > 0
UNION ALL
SELECT 'ledger_export', count(*)::BIGINT, count(*) > 0 FROM ledger_export
WHERE COALESCE({', '.join(specs.LEDGER_DATA_COLUMNS)}) IS NOT NULL
"""

# The cycle: reshape -> clean the master as the refresh does -> validate -> upsert.
_MASTER_CLEAN = ", ".join(
    f"{_cleaned(kind, s, n)} AS {t}" for s, t, kind, n in specs.EXPENSE_SPEC
    if s in specs.BUDGET_ID_COLUMNS + ("month",))
BUDGET_CYCLE_SQL = f"""
WITH {BUDGET_ROWS}, {MASTER},
cleaned AS (
  SELECT {_MASTER_CLEAN}, plan,
         {', '.join(f'CAST(NULL AS DOUBLE) AS {m}' for m in METRICS)}
  FROM master),
ordered AS (SELECT {EXPENSE_SELECT} FROM cleaned),
checked AS (SELECT *, ({_violations(specs.EXPENSE_TABLE)}) AS rejected FROM ordered),
refreshed AS (SELECT {EXPENSE_SELECT} FROM checked WHERE NOT rejected),
{MONTHLY_SOURCE}
{_upsert_sql('refreshed')}
"""

REFRESH_REJECTS_SQL = f"""
WITH {DISTINCT_SHEET},
cleaned AS (SELECT source_file, row_no, {CLEANED_COLUMNS} FROM sheet),
checked AS (SELECT source_file, row_no, {_reasons(specs.EXPENSE_TABLE)} AS reasons FROM cleaned)
SELECT * FROM checked WHERE len(reasons) > 0
"""

UPSERT_DROPPED_ROWS_SQL = f"""
WITH {MONTHLY_SOURCE}
SELECT source_file, row_no FROM monthly_src
WHERE month IS NULL OR cost_center_code IS NULL OR account_code IS NULL
"""

UPSERT_SKIPPED_FILES_SQL = f"""
WITH {MONTHLY_SOURCE},
sheets AS (SELECT DISTINCT source_file, sheet FROM monthly_grid)
SELECT s.source_file, s.sheet FROM sheets s LEFT JOIN monthly_hdr h
  ON s.source_file = h.source_file AND s.sheet = h.sheet WHERE NOT COALESCE(h.ok, false)
"""

QUERIES = {
    "refresh_rejects": REFRESH_REJECTS_SQL,
    "upsert_dropped_rows": UPSERT_DROPPED_ROWS_SQL,
    "upsert_skipped_files": UPSERT_SKIPPED_FILES_SQL,
    "clean_text": CLEAN_TEXT_SQL,
    "clean_code": CLEAN_CODE_SQL,
    "parse_int": PARSE_INT_SQL,
    "parse_decimal": PARSE_DECIMAL_SQL,
    "coerce_plan": COERCE_PLAN_SQL,
    "month_to_date": MONTH_TO_DATE_SQL,
    "apply_cleaning_spec": APPLY_CLEANING_SPEC_SQL,
    "filter_month": FILTER_MONTH_SQL,
    "distinct_months": DISTINCT_MONTHS_SQL,
    "drop_null_keys": DROP_NULL_KEYS_SQL,
    "align_to_target": ALIGN_TO_TARGET_SQL,
    "normalize_nulls": NORMALIZE_NULLS_SQL,
    "derive_metrics": DERIVE_METRICS_SQL,
    "plan_by_cost_center": PLAN_BY_COST_CENTER_SQL,
    "plan_vs_actual": PLAN_VS_ACTUAL_SQL,
    "budget_year_to_date": BUDGET_YEAR_TO_DATE_SQL,
    "refresh_changes": REFRESH_CHANGES_SQL,
    "month_end_close": MONTH_END_CLOSE_SQL,
    "expense_refresh": EXPENSE_REFRESH_SQL,
    "full_refresh": FULL_REFRESH_SQL,
    "last_write_wins": LAST_WRITE_WINS_SQL,
    "update_matched": UPDATE_MATCHED_SQL,
    "insert_unmatched": INSERT_UNMATCHED_SQL,
    "expense_upsert": EXPENSE_UPSERT_SQL,
    "upsert_counts": UPSERT_COUNTS_SQL,
    "upsert_key_fanout": UPSERT_KEY_FANOUT_SQL,
    "long_code_misses": LONG_CODE_MISSES_SQL,
    "select_rename": SELECT_RENAME_SQL,
    "require_columns": REQUIRE_COLUMNS_SQL,
    "require_rows": REQUIRE_ROWS_SQL,
    "budget_cycle": BUDGET_CYCLE_SQL,
}
