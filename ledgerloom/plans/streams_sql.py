"""Reference SQL (DuckDB) for the continuous jobs: once caught up, each ends with the
same rows as its batch counterpart."""

from ledgerloom.plans.budget_sql import BUDGET_MASTER_SQL
from ledgerloom.plans.expense_sql import EXPENSE_UPSERT_SQL
from ledgerloom.plans.ledger_sql import LEDGER_LOAD_SQL

QUERIES = {
    "ledger_stream_ingest": LEDGER_LOAD_SQL,
    "monthly_stream_upsert": EXPENSE_UPSERT_SQL,
    "budget_stream_reshape": BUDGET_MASTER_SQL,
}
