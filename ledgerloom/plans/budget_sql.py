"""Reference SQL (DuckDB) stating what the budget reshape queries return."""

from __future__ import annotations

from ledgerloom import specs
from ledgerloom.plans.sql_fragments import (
    BUDGET_ROWS,
    MASTER,
    NA_LIST,
    cell,
    clean_text,
    coerce_plan,
    metric,
    month_to_date,
    q,
    safe_name,
)

METRICS = specs.METRIC_COLUMNS

PLAN_METRICS_SQL = f"""
WITH {BUDGET_ROWS},
lines AS (
  SELECT {clean_text(cell(1), specs.UPSERT_KEY_LENGTH)} AS cost_center_code,
         {clean_text(cell(3), None)} AS account_code,
         {month_to_date('month')} AS month,
         {coerce_plan('value')} AS plan
  FROM budget_long)
SELECT cost_center_code, account_code, month, sum(plan) AS plan,
       {', '.join(f"sum({metric('plan', m)}) AS {m}" for m in METRICS)},
       count(*)::BIGINT AS lines
FROM lines GROUP BY ALL
"""

UNPIVOT_MONTHS_SQL = f"""
WITH {BUDGET_ROWS}
SELECT source_file, row_no, CAST(month_pos AS INTEGER) AS month_pos, month, value FROM budget_long
"""

BUDGET_MASTER_SQL = f"""
WITH {BUDGET_ROWS}, {MASTER}
SELECT * FROM master
"""

MONTH_TABLES_SQL = f"""
WITH {BUDGET_ROWS}, {MASTER}
SELECT source_file, row_no, month_pos, {', '.join(specs.BUDGET_ID_COLUMNS)}, month, plan,
       {', '.join(f"{metric('plan', m)} AS {m}" for m in METRICS)}
FROM master WHERE month IS NOT NULL
"""

_CARRY_METRICS = ", ".join(
    f"cells[list_position(header, {q(specs.METRIC_HEADERS[m])})] AS {m}" for m in METRICS)

BUDGET_MASTER_CARRY_SQL = f"""
WITH {BUDGET_ROWS}
SELECT source_file, row_no, CAST(month_pos AS INTEGER) AS month_pos,
       {', '.join(f"{cell(p)} AS {n}" for n, p in zip(specs.BUDGET_ID_COLUMNS, specs.BUDGET_ID_POSITIONS))},
       month, value AS plan, {_CARRY_METRICS}
FROM budget_long
"""

MONTH_MAJOR_ORDER_SQL = f"""
WITH {BUDGET_ROWS}
SELECT source_file, row_no, CAST(month_pos AS INTEGER) AS month_pos,
       row_number() OVER (ORDER BY month_pos, source_file, row_no)::BIGINT AS seq
FROM budget_long
"""

SAFE_NAME_SQL = f"""
WITH {BUDGET_ROWS},
labels AS (
  SELECT DISTINCT header[m.month_pos + 1] AS label
  FROM budget_hdr CROSS JOIN (VALUES {', '.join(f'({p})' for p in specs.MONTH_POSITIONS)}) AS m(month_pos))
SELECT label, {safe_name('label')} AS safe FROM labels WHERE label IS NOT NULL
"""

SELECT_POSITIONS_SQL = f"""
WITH {BUDGET_ROWS}
SELECT source_file, row_no,
       [{', '.join(cell(p) for p in specs.BUDGET_ID_POSITIONS + specs.MONTH_POSITIONS)}] AS picked
FROM budget_rows
"""

TEXT_SCAN_SQL = f"""
SELECT source_file, sheet, row_no,
       list_transform(cells, lambda x: CASE WHEN list_contains({NA_LIST}, x) THEN NULL ELSE x END) AS cells
FROM budget_grid
"""

PROMOTE_HEADER_SQL = f"""
WITH hdr AS (SELECT source_file, sheet, cells AS header FROM budget_grid
             WHERE row_no = {specs.BUDGET_HEADER_ROW}),
rows AS (SELECT g.source_file, g.sheet, g.row_no, g.cells, h.header
         FROM budget_grid g JOIN hdr h ON g.source_file = h.source_file AND g.sheet = h.sheet
         WHERE g.row_no > {specs.BUDGET_HEADER_ROW}),
pos AS (SELECT *, unnest(range(len(header))) AS position FROM rows)
SELECT source_file, sheet, row_no, CAST(position AS INTEGER) AS position,
       header[position + 1] AS header, cells[position + 1] AS value
FROM pos
"""

HEADER_PROBE_SQL = f"""
WITH hdr AS (
  SELECT 'budget' AS grid, source_file, sheet, cells AS header FROM budget_grid
  WHERE row_no = {specs.BUDGET_HEADER_ROW}
  UNION ALL
  SELECT 'monthly' AS grid, source_file, sheet, cells AS header FROM monthly_grid
  WHERE row_no = {specs.MONTHLY_HEADER_ROW}),
pos AS (SELECT *, unnest(range(len(header))) AS position FROM hdr)
SELECT grid, source_file, sheet, CAST(position AS INTEGER) AS position, header[position + 1] AS header
FROM pos
"""

BUDGET_FILES_MISSING_SHEET_SQL = f"""
SELECT source_file FROM budget_grid GROUP BY source_file
HAVING count(*) FILTER (WHERE sheet = {q(specs.BUDGET_SHEET)}) = 0
"""

QUERIES = {
    "budget_files_missing_sheet": BUDGET_FILES_MISSING_SHEET_SQL,
    "plan_metrics": PLAN_METRICS_SQL,
    "unpivot_months": UNPIVOT_MONTHS_SQL,
    "budget_reshape": BUDGET_MASTER_SQL,
    "write_master": BUDGET_MASTER_SQL,
    "write_by_month": MONTH_TABLES_SQL,
    "budget_reshape_carry": BUDGET_MASTER_CARRY_SQL,
    "month_major_order": MONTH_MAJOR_ORDER_SQL,
    "safe_name": SAFE_NAME_SQL,
    "select_positions": SELECT_POSITIONS_SQL,
    "text_scan": TEXT_SCAN_SQL,
    "promote_header": PROMOTE_HEADER_SQL,
    "header_probe": HEADER_PROBE_SQL,
}
