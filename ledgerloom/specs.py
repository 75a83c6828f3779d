"""Layouts, column mappings and constants shared by the budget and ledger jobs.

Everything a job needs to know about the shape of its sheets lives here, as plain
data, so that a different layout is a different argument rather than different code.
"""

from __future__ import annotations

# Cell texts that a spreadsheet reader treats as missing values (compared exactly,
# case-sensitive, without stripping).
NA_TOKENS = (
    "", "NA", "N/A", "n/a", "#N/A", "#N/A N/A", "#NA", "<NA>", "NULL", "null",
    "None", "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

# Month abbreviations in calendar order (lower case) and the English names and
# two-digit numbers used for ledger periods such as 'Apr-25'.
MONTH_ABBREVIATIONS = ("jan", "feb", "mar", "apr", "may", "jun",
                       "jul", "aug", "sep", "oct", "nov", "dec")
PERIOD_MONTHS = {
    "Jan": ("January", "01"), "Feb": ("February", "02"), "Mar": ("March", "03"),
    "Apr": ("April", "04"), "May": ("May", "05"), "Jun": ("June", "06"),
    "Jul": ("July", "07"), "Aug": ("August", "08"), "Sep": ("September", "09"),
    "Oct": ("October", "10"), "Nov": ("November", "11"), "Dec": ("December", "12"),
}

# Budget year that month labels are placed in.
BUDGET_YEAR = 2025

# Date formats tried in order for ledger dates (month-first for slashed dates).
LEDGER_DATE_FORMATS = ("yyyy-M-d", "yyyy-M-d HH:mm:ss", "d-MMM-yy", "d-MMM-yyyy", "M/d/yyyy")

# ---------------------------------------------------------------------------
# Wide budget sheet (one workbook sheet per division)
# ---------------------------------------------------------------------------
BUDGET_SHEET = "Living cost merge"
BUDGET_HEADER_ROW = 3
# 0-based cell positions of the nine id columns and their long-table names.
BUDGET_ID_POSITIONS = tuple(range(1, 10))
BUDGET_ID_COLUMNS = ("department_code", "department_name", "account_code", "account_name",
                     "running_code", "activity_name", "project_no", "item_no", "unique_ref")
# Month cells: January-June, then July-December (the annual and half-year totals between
# them are skipped).
MONTH_POSITIONS = tuple(range(11, 17)) + tuple(range(18, 24))

# The five plan metrics, in stored-name order, with the header they carry in sheets.
METRIC_COLUMNS = ("target_reduction", "ratio_plan_MC", "ratio_result_MC",
                  "ratio_plan_ASSY", "ratio_result_ASSY")
METRIC_HEADERS = {
    "target_reduction": "Target reduction (Start from Jul'25)",
    "ratio_plan_MC": "ratio_plan_MC",
    "ratio_result_MC": "ratio_result_MC",
    "ratio_plan_ASSY": "ratio_plan_ASSY",
    "ratio_result_ASSY": "ratio_result_ASSY",
}
# Each metric is plan * multiplier / divisor, evaluated left to right.
METRIC_RATES = {
    "target_reduction": (0.1, None),
    "ratio_plan_MC": (0.05, 100.0),
    "ratio_result_MC": (0.03, 100.0),
    "ratio_plan_ASSY": (0.02, 100.0),
    "ratio_result_ASSY": (0.01, 100.0),
}

# ---------------------------------------------------------------------------
# Long budget sheet and the stored expense table
# ---------------------------------------------------------------------------
# Stored expense columns, in table order, with Spark types.
EXPENSE_COLUMNS = (
    ("cost_center_code", "string"), ("cost_center_name", "string"), ("account_code", "string"),
    ("account_name", "string"), ("running_code", "string"), ("activity_name", "string"),
    ("project_no", "string"), ("item_no", "bigint"), ("unique_field", "string"),
    ("month", "date"), ("plan", "double"), ("target_reduction", "double"),
    ("ratio_plan_MC", "double"), ("ratio_result_MC", "double"),
    ("ratio_plan_ASSY", "double"), ("ratio_result_ASSY", "double"),
)
EXPENSE_NUMERIC = ("plan",) + METRIC_COLUMNS

# Long sheet column -> (stored column, cleaner, length). Cleaners: text (strip, null
# blanks, cut to length), code (text without cutting), int, month, decimal.
EXPENSE_SPEC = (
    ("department_code", "cost_center_code", "text", 20),
    ("department_name", "cost_center_name", "text", 100),
    ("account_code", "account_code", "code", None),
    ("account_name", "account_name", "text", 100),
    ("running_code", "running_code", "text", 30),
    ("activity_name", "activity_name", "text", 255),
    ("project_no", "project_no", "text", 50),
    ("item_no", "item_no", "int", None),
    ("unique_ref", "unique_field", "text", 100),
    ("month", "month", "month", None),
    ("plan", "plan", "decimal", None),
    ("target_reduction", "target_reduction", "decimal", None),
    ("ratio_plan_mc", "ratio_plan_MC", "decimal", None),
    ("ratio_result_mc", "ratio_result_MC", "decimal", None),
    ("ratio_plan_assy", "ratio_plan_ASSY", "decimal", None),
    ("ratio_result_assy", "ratio_result_ASSY", "decimal", None),
)

# Long sheet column -> header it carries in the workbook, whose header is in row 1.
EXPENSE_SHEET_HEADER_ROW = 1
EXPENSE_SHEET_HEADERS = {
    "department_code": "Department Code", "department_name": "Department Name",
    "account_code": "Account Code", "account_name": "Account Name",
    "running_code": "Running Code", "activity_name": "Activity Name",
    "project_no": "Project No", "item_no": "Item No.", "unique_ref": "Unique",
    "month": "Month", "plan": "Plan",
    **{name.lower(): header for name, header in METRIC_HEADERS.items()},
}

# ---------------------------------------------------------------------------
# Monthly metric update sheets
# ---------------------------------------------------------------------------
MONTHLY_HEADER_ROW = 1
UPSERT_KEYS = ("month", "cost_center_code", "account_code")
UPSERT_KEY_LENGTH = 20
# Stored name -> sheet header, in the order the upsert requires them.
MONTHLY_HEADERS = (
    ("month", "Month"),
    ("cost_center_code", "Department Code"),
    ("account_code", "Account Code"),
    ("target_reduction", "Target reduction (Start from Jul'25)"),
    ("ratio_plan_MC", "ratio_plan_MC"),
    ("ratio_result_MC", "ratio_result_MC"),
    ("ratio_plan_ASSY", "ratio_plan_ASSY"),
    ("ratio_result_ASSY", "ratio_result_ASSY"),
)

# ---------------------------------------------------------------------------
# General-ledger export and the stored ledger
# ---------------------------------------------------------------------------
LEDGER_HEADER_ROW = 13
LEDGER_FIRST_DATA_ROW = 14
LEDGER_DATA_COLUMNS = (
    "period", "date", "invoice_no", "account_code", "account_name", "sub_account_code",
    "department", "department_name", "debit_accounted_amount", "credit_accounted_amount",
    "description", "line_description", "issuer", "issuance_dept", "supplier_code",
    "supplier_name", "supplier_site_code",
)
# Export column -> header it carries in the workbook.
LEDGER_HEADERS = {
    "period": "Period", "date": "Date", "invoice_no": "Invoice No.",
    "account_code": "Account Code", "account_name": "Account Name",
    "sub_account_code": "Sub Account Code", "department": "Department",
    "department_name": "Department Name",
    "debit_accounted_amount": "Debit Accounted Amount",
    "credit_accounted_amount": "Credit Accounted Amount", "description": "Description",
    "line_description": "Line Description", "issuer": "Issuer",
    "issuance_dept": "Issuance Dept.", "supplier_code": "Supplier Code",
    "supplier_name": "Supplier Name", "supplier_site_code": "Supplier Site Code",
}
# Stored ledger columns, in table order, with Spark types.
LEDGER_COLUMNS = (
    ("period", "string"), ("period_year", "string"), ("period_month", "string"),
    ("period_sort", "string"), ("date", "timestamp_ntz"), ("invoice_no", "string"),
    ("account_code", "string"), ("account_name", "string"), ("sub_account_code", "string"),
    ("cost_center_code", "string"), ("cost_center_name", "string"), ("description", "string"),
    ("line_description", "string"), ("issuer", "string"), ("issuanee_dept", "string"),
    ("supplier_code", "string"), ("supplier_name", "string"), ("supplier_site_code", "string"),
    ("debit_accounted_amount", "decimal(18,2)"), ("credit_accounted_amount", "decimal(18,2)"),
)
LEDGER_AMOUNTS = ("debit_accounted_amount", "credit_accounted_amount")
LEDGER_BATCH_SIZE = 1000
# Name of the stored ledger in the column catalog.
LEDGER_TABLE = "oracle"
EXPENSE_TABLE = "expense"

# ---------------------------------------------------------------------------
# The typed 'actual' table: (column, type, maximum length or None)
# ---------------------------------------------------------------------------
ACTUAL_COLUMNS = (
    ("date", "date", None), ("invoice_no", "string", 50), ("account_name", "string", 100),
    ("cost_center_code", "string", 50), ("cost_center_name", "string", 100),
    ("description", "string", None), ("line_description", "string", None),
    ("issuer", "string", 100), ("issuanee_dept", "string", 100), ("supplier_code", "string", 50),
    ("supplier_name", "string", 100), ("supplier_site_code", "string", 50),
    ("debit_accounted_amount", "decimal(18,2)", None),
    ("credit_accounted_amount", "decimal(18,2)", None),
    ("combined_acc_code", "string", 100),
)

# Load gates: a batch is flagged above this many rejects, and a load is refused when
# rejects exceed this share of the processed rows.
BATCH_ERROR_LIMIT = 10
REFUSE_ERROR_SHARE = 0.5

# Largest number of data rows in one workbook sheet (the row limit less the header).
SHEET_DATA_ROW_LIMIT = 1_048_575
