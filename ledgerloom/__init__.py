"""Budget and general-ledger preparation on Spark.

Reads decoded workbook sheets or tables, reshapes wide monthly budgets into long
tables, cleans codes, amounts, months and periods, derives plan metrics, and loads
results by full refresh, append or keyed upsert with reject tables and debit/credit
reconciliation. Every job is a composition of DataFrame operations.
"""

__version__ = "0.1.0"
