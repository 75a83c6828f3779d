"""DuckDB SQL text for the cleaning rules, used to state what the queries return.

The reference SQL of each query (in the *_sql modules beside the query modules) is
assembled from these fragments so that every rule is written once. Tests run that
SQL with DuckDB over the same Parquet tables and compare it with the Spark result.
"""

from __future__ import annotations

from ledgerloom import specs
from ledgerloom.functions.cleaning import LEDGER_DATE_SHAPES, WHITESPACE

WS = "(" + " || ".join(f"chr({ord(c)})" for c in WHITESPACE) + ")"
NUM = "'[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'"
NA_LIST = "[" + ", ".join("'" + t.replace("'", "''") + "'" for t in specs.NA_TOKENS) + "]"


def q(text: str) -> str:
    """A SQL string literal."""
    return "'" + text.replace("'", "''") + "'"


def strip(x: str) -> str:
    return f"trim({x}, {WS})"


def clean(x: str) -> str:
    s = strip(x)
    return f"(CASE WHEN {s} <> '' AND lower({s}) <> 'nan' THEN {s} END)"


def clean_text(x: str, n: int | None) -> str:
    return clean(x) if n is None else f"substring({clean(x)}, 1, {n})"


def parse_decimal(x: str) -> str:
    s = strip(x)
    return f"(CASE WHEN regexp_full_match({s}, {NUM}) THEN TRY_CAST({s} AS DOUBLE) END)"


def coerce_plan(x: str) -> str:
    return f"COALESCE({parse_decimal(x)}, 0.0)"


def parse_int(x: str) -> str:
    s = strip(x)
    digits = f"regexp_extract({s}, '^-?([0-9]*)', 1)"
    return (f"(CASE WHEN regexp_full_match({s}, '-?([0-9]+[.]?[0-9]*|[.][0-9]+)') "
            f"THEN TRY_CAST(regexp_extract({s}, '^(-?)', 1) || "
            f"CASE WHEN {digits} = '' THEN '0' ELSE {digits} END AS BIGINT) END)")


def month_to_date(x: str) -> str:
    c = clean(x)
    num = f"(CASE WHEN regexp_full_match({c}, '[+-]?[0-9]+') THEN TRY_CAST({c} AS INTEGER) END)"
    by_num = f"(CASE WHEN {num} BETWEEN 1 AND 12 THEN {num} END)"
    by_name = "(CASE " + " ".join(
        f"WHEN contains(lower({c}), '{a}') THEN {i}"
        for i, a in enumerate(specs.MONTH_ABBREVIATIONS, start=1)) + " END)"
    return f"make_date({specs.BUDGET_YEAR}, COALESCE({by_num}, {by_name}), 1)"


def nan_to_null(x: str) -> str:
    return f"(CASE WHEN isnan({x}) THEN NULL ELSE {x} END)"


def metric(plan: str, name: str) -> str:
    rate, divisor = specs.METRIC_RATES[name]
    return f"({plan} * {rate} / {divisor})" if divisor else f"({plan} * {rate})"


def amount_text(x: str) -> str:
    return strip(f"replace({x}, ',', '')")


def amount_value(x: str) -> str:
    t = amount_text(x)
    return (f"(CASE WHEN {x} IS NULL OR {t} = '' THEN 0::DECIMAL(38,2) "
            f"WHEN regexp_full_match({t}, {NUM}) THEN TRY_CAST({t} AS DECIMAL(38,2)) "
            f"ELSE 0::DECIMAL(38,2) END)")


def amount_overflows(x: str) -> str:
    t = amount_text(x)
    return (f"COALESCE(regexp_full_match({t}, {NUM}) "
            f"AND TRY_CAST({t} AS DECIMAL(18,2)) IS NULL, false)")


def stored(v: str) -> str:
    d = f"TRY_CAST({v} AS DECIMAL(18,2))"
    return f"(CASE WHEN {d} <> 0 THEN {d} END)"


def repair_once(c: str) -> str:
    sci = f"(regexp_full_match({c}, {NUM}) AND regexp_matches({c}, '[eE][+-]0*[0-9]{{1,4}}$'))"
    whole, fraction, power = (f"regexp_extract({c}, '^[+-]?([0-9]*)[.]?([0-9]*)[eE]([+-][0-9]+)$', {k})" for k in (1, 2, 3))
    point = f"(length({whole}) + TRY_CAST({power} AS BIGINT))"
    padded = (f"(repeat('0', greatest(-{point}, 0) + 1) || {whole} || {fraction} || "
              f"repeat('0', greatest({point} - length({whole} || {fraction}), 0)))")
    before = f"ltrim(left({padded}, greatest({point}, 0) + 1), '0')"
    after = f"rtrim(substring({padded}, greatest({point}, 0) + 2), '0')"
    zero = f"regexp_full_match({c}, '[+-]?(0+[.]?0*|[.]0+)([eE][+-]?[0-9]+)?')"
    expanded = (f"(CASE WHEN {before} = '' AND starts_with({after}, '0000') THEN {c} ELSE "
                f"CASE WHEN {c}[1] = '-' THEN '-' ELSE '' END || CASE WHEN {before} = '' THEN '0' ELSE {before} END || "
                f"CASE WHEN {after} = '' THEN '' ELSE '.' || {after} END END)")
    r = (f"(CASE WHEN {zero} AND regexp_matches({c}, '[eE][+-]') THEN '0' WHEN {sci} THEN {expanded} ELSE {c} END)")
    return f"(CASE WHEN suffix({r}, '.0') THEN left({r}, length({r}) - 2) ELSE {r} END)"


def period_parts(c: str) -> dict[str, str]:
    parts = f"string_split({c}, '-')"
    ok = f"({c} IS NOT NULL AND len({parts}) = 2)"
    year = f"('20' || {parts}[2])"
    name = "(CASE " + " ".join(f"WHEN {parts}[1] = {q(k)} THEN {q(n)}"
                               for k, (n, _) in specs.PERIOD_MONTHS.items()) + " ELSE '' END)"
    num = "(CASE " + " ".join(f"WHEN {parts}[1] = {q(k)} THEN {q(m)}"
                              for k, (_, m) in specs.PERIOD_MONTHS.items()) + " ELSE '' END)"
    return {"period_year": f"(CASE WHEN {ok} THEN {year} END)",
            "period_month": f"(CASE WHEN {ok} THEN {name} END)",
            "period_sort": f"(CASE WHEN {ok} THEN {year} || {num} END)"}


# Ledger date formats in DuckDB's strptime notation, with the exact text shape each
# accepts (the same shapes as the Spark rule).
DATE_FORMATS = (
    ("%Y-%m-%d", LEDGER_DATE_SHAPES[0][1]),
    ("%Y-%m-%d %H:%M:%S", LEDGER_DATE_SHAPES[1][1]),
    ("%d-%b-%y", LEDGER_DATE_SHAPES[2][1]),
    ("%d-%b-%Y", LEDGER_DATE_SHAPES[3][1]),
    ("%m/%d/%Y", LEDGER_DATE_SHAPES[4][1]),
)


def parse_date(x: str) -> str:
    s = strip(x)
    branches = " ".join(f"WHEN regexp_matches({s}, {q(shape)}) THEN try_strptime({s}, {q(fmt)})"
                        for fmt, shape in DATE_FORMATS)
    return f"CAST((CASE {branches} END) AS TIMESTAMP)"


def safe_name(x: str) -> str:
    return f"replace(replace(replace({x}, '/', '_'), chr(92), '_'), ':', '_')"


def cell(p: int, cells: str = "cells") -> str:
    """0-based cell position -> DuckDB 1-based list element (NULL past the end)."""
    return f"{cells}[{p + 1}]"


MONTH_POSITIONS_VALUES = "(VALUES " + ", ".join(f"({p})" for p in specs.MONTH_POSITIONS) + ") AS m(month_pos)"

# Data rows of the wide budget sheet with their sheet's header row attached.
BUDGET_ROWS = f"""
budget_hdr AS (
  SELECT source_file, sheet, cells AS header FROM budget_grid
  WHERE row_no = {specs.BUDGET_HEADER_ROW} AND sheet = {q(specs.BUDGET_SHEET)}),
budget_rows AS (
  SELECT g.source_file, g.row_no, g.cells, h.header
  FROM budget_grid g LEFT JOIN budget_hdr h ON g.source_file = h.source_file AND g.sheet = h.sheet
  WHERE g.sheet = {q(specs.BUDGET_SHEET)} AND g.row_no > {specs.BUDGET_HEADER_ROW}),
budget_long AS (
  SELECT r.*, m.month_pos, r.header[m.month_pos + 1] AS month, r.cells[m.month_pos + 1] AS value
  FROM budget_rows r CROSS JOIN {MONTH_POSITIONS_VALUES})"""

BUDGET_IDS = ", ".join(f"{cell(p)} AS {n}"
                       for n, p in zip(specs.BUDGET_ID_COLUMNS, specs.BUDGET_ID_POSITIONS))

MASTER = f"""
master AS (
  SELECT source_file, row_no, CAST(month_pos AS INTEGER) AS month_pos, {BUDGET_IDS}, month,
         {coerce_plan('value')} AS plan,
         {', '.join(f'CAST(NULL AS DOUBLE) AS {m}' for m in specs.METRIC_COLUMNS)}
  FROM budget_long)"""

REQUIRED_HEADERS = "[" + ", ".join(q(h) for _, h in specs.MONTHLY_HEADERS) + "]"

# Cleaned source rows of monthly sheets that have every required header.
MONTHLY_SOURCE = f"""
monthly_hdr AS (
  SELECT source_file, sheet, cells AS header,
         list_has_all(cells, {REQUIRED_HEADERS}) AS ok
  FROM monthly_grid WHERE row_no = {specs.MONTHLY_HEADER_ROW}),
monthly_rows AS (
  SELECT g.source_file, g.row_no, g.cells, h.header
  FROM monthly_grid g JOIN monthly_hdr h ON g.source_file = h.source_file AND g.sheet = h.sheet
  WHERE g.row_no > {specs.MONTHLY_HEADER_ROW} AND h.ok),
monthly_raw AS (
  SELECT source_file, row_no,
         {', '.join(f"cells[list_position(header, {q(h)})] AS raw_{n}" for n, h in specs.MONTHLY_HEADERS)}
  FROM monthly_rows),
monthly_src AS (
  SELECT source_file, row_no,
         {month_to_date('raw_month')} AS month,
         {clean_text('raw_cost_center_code', specs.UPSERT_KEY_LENGTH)} AS cost_center_code,
         {clean_text('raw_account_code', specs.UPSERT_KEY_LENGTH)} AS account_code,
         {strip('raw_account_code')} AS account_code_raw,
         {', '.join(f"{parse_decimal('raw_' + m)} AS {m}" for m in specs.METRIC_COLUMNS)}
  FROM monthly_raw),
monthly_valid AS (
  SELECT * FROM monthly_src
  WHERE month IS NOT NULL AND cost_center_code IS NOT NULL AND account_code IS NOT NULL),
latest AS (
  SELECT month, cost_center_code, account_code, {', '.join(specs.METRIC_COLUMNS)}, source_file, row_no
  FROM (SELECT *, row_number() OVER (PARTITION BY month, cost_center_code, account_code
                                     ORDER BY source_file DESC, row_no DESC) AS rn
        FROM monthly_valid)
  WHERE rn = 1)"""

EXPENSE_NAMES = [n for n, _ in specs.EXPENSE_COLUMNS]
EXPENSE_SELECT = ", ".join(EXPENSE_NAMES)
