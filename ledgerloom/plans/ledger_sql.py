"""Reference SQL (DuckDB) stating what the ledger queries return.

The two approximate reports (distinct counts and quantiles) have no entry: their
result is only defined within an error bound, which tests check directly.
"""

from __future__ import annotations

from ledgerloom import specs
from ledgerloom.plans.sql_fragments import (
    amount_overflows,
    amount_value,
    parse_date,
    period_parts,
    q,
    repair_once,
    stored,
)

DATA = specs.LEDGER_DATA_COLUMNS
LEDGER_NAMES = [n for n, _ in specs.LEDGER_COLUMNS]
NOT_BLANK = f"COALESCE({', '.join(DATA)}) IS NOT NULL"
LINES = "lines AS (SELECT DISTINCT * FROM ledger_export)"
_P = period_parts("period")

# Cleaned candidates of a load: distinct, non-blank lines.
CANDIDATES = f"""
{LINES},
step1 AS (
  SELECT source_file, row_no, period,
         {_P['period_year']} AS period_year, {_P['period_month']} AS period_month,
         {_P['period_sort']} AS period_sort,
         {parse_date('date')} AS date,
         invoice_no, account_code, account_name,
         {repair_once('sub_account_code')} AS sub_account_code,
         department AS cost_center_code, department_name AS cost_center_name,
         description, line_description, issuer, issuance_dept AS issuanee_dept,
         supplier_code, supplier_name,
         {repair_once('supplier_site_code')} AS supplier_site_code,
         {amount_value('debit_accounted_amount')} AS debit_value,
         {amount_value('credit_accounted_amount')} AS credit_value,
         {amount_overflows('debit_accounted_amount')} AS debit_overflow,
         {amount_overflows('credit_accounted_amount')} AS credit_overflow
  FROM lines WHERE {NOT_BLANK}),
cands AS (
  SELECT * REPLACE ({repair_once('sub_account_code')} AS sub_account_code,
                    {repair_once('supplier_site_code')} AS supplier_site_code),
         {stored('debit_value')} AS debit_accounted_amount,
         {stored('credit_value')} AS credit_accounted_amount
  FROM step1)"""

_TYPES = dict(specs.LEDGER_COLUMNS)


def _checks() -> list[tuple[int, str, str]]:
    """(ordinal, reason, condition) for every catalog rule of the stored ledger."""
    out = []
    for i, name in enumerate(LEDGER_NAMES, start=1):
        rule = f"FROM column_catalog WHERE table_name = {q(specs.LEDGER_TABLE)} AND column_name = {q(name)}"
        if _TYPES[name] == "string":
            limit = f"(SELECT character_maximum_length {rule})"
            out.append((i, f"length:{name}",
                        f"COALESCE({limit} <> -1 AND length({name}) > {limit}, false)"))
        if name in specs.LEDGER_AMOUNTS:
            flag = "debit_overflow" if name.startswith("debit") else "credit_overflow"
            out.append((i, f"overflow:{name}", flag))
        out.append((i, f"null:{name}", f"COALESCE((SELECT is_nullable {rule}) = 'NO' AND {name} IS NULL, false)"))
    return out


_REASONS = "list_filter([" + ", ".join(
    f"CASE WHEN {cond} THEN {q(reason)} END" for _, reason, cond in _checks()) + "], lambda r: r IS NOT NULL)"

CHECKED = f"""{CANDIDATES},
checked AS (SELECT *, {_REASONS} AS reasons FROM cands),
flagged AS (SELECT *, len(reasons) = 0 AS accepted FROM checked)"""

QUARANTINE_ROWS_SQL = f"""
WITH {CHECKED}
SELECT source_file, row_no, reasons FROM flagged WHERE NOT accepted
"""

_PER_COLUMN = ", ".join(
    f"({pos}, {q(name)}, count(*) FILTER (WHERE "
    + " OR ".join([cond for p, _, cond in _checks() if p == pos] or ["false"]) + "))"
    for pos, name in enumerate(LEDGER_NAMES, start=1))

DRY_RUN_LOAD_SQL = f"""
WITH {CANDIDATES},
counts AS (SELECT [{', '.join(
    f"count(*) FILTER (WHERE {' OR '.join([c for p, _, c in _checks() if p == pos] or ['false'])})"
    for pos in range(1, len(LEDGER_NAMES) + 1))}] AS v FROM cands),
cat AS (SELECT ordinal_position, column_name FROM column_catalog WHERE table_name = {q(specs.LEDGER_TABLE)})
SELECT c.ordinal_position, c.column_name, (SELECT v FROM counts)[c.ordinal_position]::BIGINT AS violations
FROM cat c
"""

BATCH = f"CAST(floor((row_no - {specs.LEDGER_FIRST_DATA_ROW}) / {specs.LEDGER_BATCH_SIZE}) AS BIGINT)"

ERROR_BUDGET_SQL = f"""
WITH {CHECKED},
batches AS (SELECT source_file, {BATCH} AS batch_no, count(*) AS rows,
                   count(*) FILTER (WHERE NOT accepted) AS errors
            FROM flagged GROUP BY ALL)
SELECT COALESCE(sum(rows), 0)::BIGINT AS processed, COALESCE(sum(errors), 0)::BIGINT AS errors,
       count(*) FILTER (WHERE errors > {specs.BATCH_ERROR_LIMIT})::BIGINT AS flagged_batches,
       COALESCE(sum(rows), 0) = 0 OR COALESCE(sum(errors), 0) > COALESCE(sum(rows), 0) * 0.5 AS refused
FROM batches
"""

LOAD_SUMMARY_SQL = f"""
WITH {CHECKED},
c AS (SELECT count(*) AS processed, count(*) FILTER (WHERE accepted) AS inserted FROM flagged)
SELECT processed::BIGINT AS processed, inserted::BIGINT AS inserted,
       (processed - inserted)::BIGINT AS errors,
       CASE WHEN processed = 0 THEN 0.0 ELSE inserted * 100.0 / processed END AS success_pct,
       inserted > 0 AND (processed - inserted) <= processed * 0.5 AS ok
FROM c
"""

BATCH_SUBTOTALS_SQL = f"""
WITH {CHECKED}
SELECT source_file, {BATCH} AS batch_no, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE accepted)::BIGINT AS successes,
       count(*) FILTER (WHERE NOT accepted)::BIGINT AS errors,
       COALESCE(sum(debit_value), 0)::DECIMAL(38,2) AS debit,
       COALESCE(sum(credit_value), 0)::DECIMAL(38,2) AS credit
FROM flagged GROUP BY ALL
"""

LEDGER_LOAD_SQL = f"""
WITH {CHECKED}
SELECT {', '.join(LEDGER_NAMES)} FROM flagged WHERE accepted
"""

APPEND_LOAD_SQL = f"""
WITH {CHECKED}
SELECT {', '.join(LEDGER_NAMES)} FROM ledger
UNION ALL
SELECT {', '.join(LEDGER_NAMES)} FROM flagged WHERE accepted
"""

_SAME_ROW = " AND ".join(f"d.{n} IS NOT DISTINCT FROM h.{n}" for n in LEDGER_NAMES)
LEDGER_CATCH_UP_SQL = f"""
WITH {CHECKED},
per_file AS (SELECT source_file, {', '.join(LEDGER_NAMES)}, count(*) AS n FROM flagged WHERE accepted GROUP BY ALL),
due AS (SELECT {', '.join(LEDGER_NAMES)}, max(n) AS due FROM per_file GROUP BY ALL),
held AS (SELECT {', '.join(LEDGER_NAMES)}, count(*) AS held FROM ledger GROUP BY ALL),
missing AS (SELECT d.*, d.due - COALESCE(h.held, 0) AS times FROM due d LEFT JOIN held h ON {_SAME_ROW})
SELECT {', '.join(LEDGER_NAMES)} FROM (SELECT *, unnest(range(times)) FROM missing WHERE times > 0)
"""

LEDGER_RESTATEMENT_SQL = f"""
WITH {CHECKED},
per_file AS (SELECT source_file, {', '.join(LEDGER_NAMES)}, count(*) AS n FROM flagged
             WHERE accepted AND period_sort = '202501' GROUP BY ALL),
corrected AS (SELECT {', '.join(LEDGER_NAMES)}, max(n) AS times FROM per_file GROUP BY ALL)
SELECT {', '.join(LEDGER_NAMES)} FROM ledger
WHERE period_sort IS DISTINCT FROM '202501' OR NOT EXISTS (SELECT 1 FROM corrected)
UNION ALL
SELECT {', '.join(LEDGER_NAMES)} FROM (SELECT *, unnest(range(times)) FROM corrected)
"""

PARSE_AMOUNT_SQL = f"""
WITH {LINES},
v AS (SELECT source_file, row_no, {amount_value('debit_accounted_amount')} AS debit_value,
             {amount_value('credit_accounted_amount')} AS credit_value FROM lines)
SELECT source_file, row_no, debit_value, {stored('debit_value')} AS debit_stored,
       credit_value, {stored('credit_value')} AS credit_stored FROM v
"""

REPAIR_CODE_SQL = f"""
WITH {LINES},
once AS (SELECT source_file, row_no, {repair_once('sub_account_code')} AS sub_account_code,
                {repair_once('supplier_site_code')} AS supplier_site_code FROM lines)
SELECT source_file, row_no, {repair_once('sub_account_code')} AS sub_account_code,
       {repair_once('supplier_site_code')} AS supplier_site_code FROM once
"""

SPLIT_PERIOD_SQL = f"""
WITH {LINES}
SELECT source_file, row_no, {_P['period_year']} AS period_year, {_P['period_month']} AS period_month,
       {_P['period_sort']} AS period_sort FROM lines
"""

PARSE_DATE_SQL = f"""
WITH {LINES}
SELECT source_file, row_no, {parse_date('date')} AS date FROM lines
"""

DROP_BLANK_ROWS_SQL = f"SELECT * FROM ledger_export WHERE {NOT_BLANK}"

HEAD_ROWS_SQL = f"""
WITH {LINES}
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY source_file ORDER BY row_no) AS rn FROM lines)
WHERE rn <= 10
"""

ROW_RANGE_SCAN_SQL = "SELECT * FROM ledger_export WHERE row_no BETWEEN 1014 AND 2013"

COUNT_NON_NULL_SQL = f"""
WITH {LINES}
SELECT source_file, count(*)::BIGINT AS rows, count(period)::BIGINT AS period_filled
FROM lines GROUP BY ALL
"""

WORKBOOK_PROFILE_SQL = f"""
WITH {LINES}
SELECT source_file, max(row_no) AS max_row, max(row_no) - {specs.LEDGER_HEADER_ROW} AS estimated_rows,
       count(*) FILTER (WHERE row_no BETWEEN {specs.LEDGER_HEADER_ROW + 1} AND {specs.LEDGER_HEADER_ROW + 10000}
                        AND period IS NOT NULL)::BIGINT AS period_filled
FROM lines GROUP BY ALL
"""

LEDGER_BALANCE_SQL = f"""
WITH {LINES},
v AS (SELECT {amount_value('debit_accounted_amount')} AS d, {amount_value('credit_accounted_amount')} AS c
      FROM lines WHERE {NOT_BLANK})
SELECT COALESCE(sum(d), 0)::DECIMAL(38,2) AS total_debit, COALESCE(sum(c), 0)::DECIMAL(38,2) AS total_credit,
       (COALESCE(sum(d), 0) - COALESCE(sum(c), 0))::DECIMAL(38,2) AS difference
FROM v
"""

EXPORT_DUPLICATE_ROWS_SQL = f"""
WITH {LINES},
ranked AS (
  SELECT source_file, row_no,
         first_value(source_file) OVER w AS first_file, first_value(row_no) OVER w AS first_row,
         row_number() OVER w AS rn
  FROM lines WHERE {NOT_BLANK}
  WINDOW w AS (PARTITION BY {', '.join(DATA)} ORDER BY source_file, row_no))
SELECT source_file, row_no, first_file, first_row FROM ranked WHERE rn > 1
"""

PERIOD_DATE_MISMATCH_SQL = f"""
WITH {LINES},
v AS (SELECT source_file, row_no, {_P['period_sort']} AS period_sort,
             strftime({parse_date('date')}, '%Y%m') AS date_month
      FROM lines WHERE {NOT_BLANK})
SELECT * FROM v WHERE period_sort IS NOT NULL AND date_month IS NOT NULL
  AND length(period_sort) = 6 AND period_sort <> date_month
"""

TARGET_SCHEMA_SQL = """
SELECT table_name, ordinal_position, column_name,
       CASE WHEN lower(data_type) IN ('nvarchar', 'varchar', 'nchar', 'char', 'text', 'ntext') THEN 'string'
            WHEN lower(data_type) = 'bigint' THEN 'bigint'
            WHEN lower(data_type) = 'int' THEN 'int'
            WHEN lower(data_type) = 'smallint' THEN 'smallint'
            WHEN lower(data_type) = 'date' THEN 'date'
            WHEN lower(data_type) IN ('datetime2', 'datetime') THEN 'timestamp_ntz'
            WHEN lower(data_type) = 'float' THEN 'double'
            WHEN lower(data_type) = 'real' THEN 'float'
            WHEN lower(data_type) = 'bit' THEN 'boolean'
            WHEN lower(data_type) IN ('decimal', 'numeric')
              THEN 'decimal(' || numeric_precision || ',' || numeric_scale || ')' END AS spark_type,
       CASE WHEN character_maximum_length <> -1 THEN character_maximum_length END AS max_length,
       is_nullable = 'YES' AS nullable
FROM column_catalog
"""

COUNT_PERIOD_SUFFIX_SQL = """
SELECT '25' AS suffix, count(*)::BIGINT AS rows FROM ledger WHERE suffix(period, '25')
"""


def _balance_by(keys: str) -> str:
    return f"""
SELECT {keys}, count(*)::BIGINT AS lines,
       COALESCE(sum(debit_accounted_amount), 0)::DECIMAL(38,2) AS debit,
       COALESCE(sum(credit_accounted_amount), 0)::DECIMAL(38,2) AS credit,
       (COALESCE(sum(debit_accounted_amount), 0) - COALESCE(sum(credit_accounted_amount), 0))::DECIMAL(38,2) AS net
FROM ledger GROUP BY ALL
"""


SUPPLIER_SPEND_SQL = """
SELECT supplier_code, count(*)::BIGINT AS lines, count(DISTINCT invoice_no)::BIGINT AS invoices,
       (COALESCE(sum(debit_accounted_amount), 0) - COALESCE(sum(credit_accounted_amount), 0))::DECIMAL(38,2) AS net
FROM ledger GROUP BY ALL
"""

LEDGER_DUPLICATE_ROWS_SQL = f"""
SELECT {', '.join(LEDGER_NAMES)}, count(*)::BIGINT AS copies FROM ledger GROUP BY ALL HAVING count(*) > 1
"""

_ACTUAL_LIMITS = " AND ".join(
    f"COALESCE(length({n}) <= {lim}, true)" for n, _, lim in specs.ACTUAL_COLUMNS
    if lim is not None and n != "combined_acc_code")

CONFORM_ACTUAL_SQL = f"""
SELECT CAST(date AS DATE) AS date, invoice_no, account_name, cost_center_code, cost_center_name,
       description, line_description, issuer, issuanee_dept, supplier_code, supplier_name,
       supplier_site_code, debit_accounted_amount, credit_accounted_amount,
       CAST(NULL AS VARCHAR) AS combined_acc_code
FROM ledger WHERE {_ACTUAL_LIMITS}
"""

ROW_COUNT_SQL = " UNION ALL ".join(
    f"SELECT {q(t)} AS table_name, count(*)::BIGINT AS rows FROM {t}"
    for t in ("budget_grid", "monthly_grid", "expense_sheet", "expense", "ledger_export",
              "ledger", "column_catalog"))

QUERIES = {
    "quarantine_rows": QUARANTINE_ROWS_SQL,
    "dry_run_load": DRY_RUN_LOAD_SQL,
    "error_budget": ERROR_BUDGET_SQL,
    "load_summary": LOAD_SUMMARY_SQL,
    "batch_subtotals": BATCH_SUBTOTALS_SQL,
    "ledger_load": LEDGER_LOAD_SQL,
    "append_load": APPEND_LOAD_SQL,
    "ledger_catch_up": LEDGER_CATCH_UP_SQL,
    "ledger_restatement": LEDGER_RESTATEMENT_SQL,
    "parse_amount": PARSE_AMOUNT_SQL,
    "repair_code": REPAIR_CODE_SQL,
    "split_period": SPLIT_PERIOD_SQL,
    "parse_date": PARSE_DATE_SQL,
    "drop_blank_rows": DROP_BLANK_ROWS_SQL,
    "head_rows": HEAD_ROWS_SQL,
    "row_range_scan": ROW_RANGE_SCAN_SQL,
    "count_non_null": COUNT_NON_NULL_SQL,
    "workbook_profile": WORKBOOK_PROFILE_SQL,
    "ledger_balance": LEDGER_BALANCE_SQL,
    "export_duplicate_rows": EXPORT_DUPLICATE_ROWS_SQL,
    "period_date_mismatch": PERIOD_DATE_MISMATCH_SQL,
    "target_schema": TARGET_SCHEMA_SQL,
    "count_period_suffix": COUNT_PERIOD_SUFFIX_SQL,
    "ledger_balance_by_period": _balance_by("period_sort"),
    "ledger_balance_by_account": _balance_by("account_code, cost_center_code"),
    "supplier_spend": SUPPLIER_SPEND_SQL,
    "ledger_duplicate_rows": LEDGER_DUPLICATE_ROWS_SQL,
    "conform_actual": CONFORM_ACTUAL_SQL,
    "row_count": ROW_COUNT_SQL,
}
